"""Simple-8b encoding of unsigned 64-bit integers, with block-level random access.

The top four bits of each word are a selector that determines how many equal-width values are packed
into the other 60. A value that does not fit is written as ``ESCAPE`` and stored in a separate
table. A stream consists of little-endian 64-bit words:

    encoded words
    escapes      (position, value) for each escaped value
    block table  (first word, first position) for each block, plus an end sentinel
    trailer      counts of encoded words, escapes and block table rows; ``MAGIC``
"""

from typing import BinaryIO

import numpy as np

# Number of values per word, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])

PAYLOAD_BITS = 60
ESCAPE = (1 << PAYLOAD_BITS) - 1
BLOCK_SIZE = 1024
MAGIC = int.from_bytes(b"SIMPLE8B", "little")

_WORD_DTYPE = np.dtype("<u8")


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack values up to ``ESCAPE``. Return the words and each block's first word index."""
    selectors = _densest_selectors(values)
    # Each word's start depends on the previous word, so vectorize across blocks instead.
    is_start = np.zeros(len(values), bool)
    positions = block_starts = np.arange(0, len(values), BLOCK_SIZE)
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        positions = positions[(positions % BLOCK_SIZE > 0) & (positions < len(values))]

    starts = np.flatnonzero(is_start)
    word_selectors = selectors[starts]
    words = np.empty(len(starts), _WORD_DTYPE)
    for selector, count, rows in _group_by_selector(word_selectors):
        packed = np.full(len(rows), selector << PAYLOAD_BITS, _WORD_DTYPE)
        value_offsets = starts[rows]
        for slot in range(count):
            packed |= values[slot:][value_offsets] << (slot * (PAYLOAD_BITS // count))
        words[rows] = packed
    return words, np.searchsorted(starts, block_starts)


def decode(words: np.ndarray) -> np.ndarray:
    """Unpack a sequence of Simple-8b words into their values."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    ends = np.cumsum(SELECTOR_COUNTS[selectors])
    values = np.empty(ends[-1] if len(ends) else 0, _WORD_DTYPE)
    for _, count, rows in _group_by_selector(selectors):
        packed = words[rows]
        value_offsets = ends[rows] - count
        width = PAYLOAD_BITS // count
        for slot in range(count):
            values[slot:][value_offsets] = packed >> (slot * width) & ((1 << width) - 1)
    return values


def _group_by_selector(selectors: np.ndarray):
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        yield selector, int(SELECTOR_COUNTS[selector]), np.flatnonzero(
            selectors == selector
        )


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values within the same block."""
    masks = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        masks |= masks >> shift
    widths = np.pad(
        np.bitwise_count(masks), (0, -len(values) % BLOCK_SIZE), constant_values=64
    )
    max_widths = widths.reshape(-1, BLOCK_SIZE)
    window = 1
    selectors = np.full(max_widths.shape, len(SELECTOR_COUNTS) - 1, np.uint8)
    for count in SELECTOR_COUNTS[-2::-1].tolist():
        max_widths = np.maximum(
            max_widths[:, : window - count], max_widths[:, count - window :]
        )
        window = count
        selectors[:, : max_widths.shape[1]] -= max_widths <= PAYLOAD_BITS // count
    return selectors.ravel()


class StreamWriter:
    """Writes a Simple-8b stream to a file, keeping only the block table and escapes in memory."""

    def __init__(self, file: BinaryIO):
        self.size = 0
        self._file, self._n_words = file, 0
        self._blocks = []
        self._escapes = [np.empty((0, 2), _WORD_DTYPE)]

    def append(self, values: np.ndarray) -> None:
        """Encode and write values, starting a new block."""
        values = values.astype(_WORD_DTYPE)
        escape_indices = np.flatnonzero(values >= ESCAPE)
        self._escapes.append(
            np.column_stack(
                [
                    (self.size + escape_indices).astype(_WORD_DTYPE),
                    values[escape_indices],
                ]
            )
        )
        values[escape_indices] = ESCAPE
        words, first_words = encode(values)
        positions = self.size + BLOCK_SIZE * np.arange(len(first_words))
        self._blocks.append(np.column_stack([self._n_words + first_words, positions]))
        self._file.write(words.tobytes())
        self.size += len(values)
        self._n_words += len(words)

    def finish(self) -> None:
        """Write the escapes, block table and trailer, which are required to read the stream."""
        escapes = np.concatenate(self._escapes)
        blocks = np.concatenate([*self._blocks, [[self._n_words, self.size]]])
        for section in (
            escapes,
            blocks,
            [self._n_words, len(escapes), len(blocks), MAGIC],
        ):
            self._file.write(np.array(section, _WORD_DTYPE).tobytes())


class StreamReader:
    """Random-access reader that decodes only the blocks overlapping the requested range."""

    def __init__(self, file: BinaryIO):
        self._file = file
        total_words = file.seek(0, 2) // _WORD_DTYPE.itemsize
        if total_words < 4 or self._words(total_words - 1, 1)[0] != MAGIC:
            raise ValueError("The file is not a complete Simple-8b stream.")
        n_words, n_escapes, n_blocks = self._words(total_words - 4, 3).tolist()
        tables = self._words(n_words, 2 * (n_escapes + n_blocks)).reshape(-1, 2)
        self._escaped_at = tables[:n_escapes, 0].astype(int)
        self._escaped = tables[:n_escapes, 1]
        self._first_words, self._positions = tables[n_escapes:].T.astype(int)
        self.size = int(self._positions[-1])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the values from position ``start`` (inclusive) to ``stop`` (exclusive)."""
        first_block = np.searchsorted(self._positions, start, "right") - 1
        start_word, stop_word = self._first_words[
            [first_block, np.searchsorted(self._positions, stop)]
        ].tolist()
        values = decode(self._words(start_word, stop_word - start_word))[
            start - self._positions[first_block] :
        ]
        escape_slice = slice(*np.searchsorted(self._escaped_at, [start, stop]))
        values[self._escaped_at[escape_slice] - start] = self._escaped[escape_slice]
        return values[: stop - start]

    def _words(self, word_offset: int, count: int) -> np.ndarray:
        self._file.seek(word_offset * _WORD_DTYPE.itemsize)
        return np.frombuffer(self._file.read(count * _WORD_DTYPE.itemsize), _WORD_DTYPE)

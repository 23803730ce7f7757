"""Token counting using vectorized BPE merges over batches of pre-tokens."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardlight.llm.ragged import Ragged, concat_ranges, run_offsets
from wardlight.llm.texts import add_text_metrics
from wardlight.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    TOKENIZE_CHUNK_BYTES,
    Encoder,
    CachingEncoder,
    is_byte_level_bpe,
    read_tokenizer,
    broadcast_encoder,
)

_NO_MERGE = np.iinfo(np.uint32).max


def count_tokens(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, using a byte-level BPE tokenizer file.

    Counts match the ``tokenizers`` library when it inserts no special tokens; a special token that
    appears in the text counts as one token. Each row is counted independently of its id, with no
    shuffle. Null and empty texts count as 0. Existing ``n_bytes`` and ``n_tokens`` columns are
    replaced, and empty input gives empty output.
    """
    tokenizer_json = read_tokenizer(tokenizer)
    if not is_byte_level_bpe(json.loads(tokenizer_json)):
        raise ValueError(
            "Tokens can be counted only for a plain byte-level BPE tokenizer."
        )
    encode = broadcast_encoder(documents.sparkSession, tokenizer_json, merging_encoder)

    def compute_counts(texts: Ragged) -> dict:
        return {"n_bytes": texts.lengths, "n_tokens": encode(texts).lengths}

    return add_text_metrics(
        documents,
        lambda: compute_counts,
        "n_bytes long, n_tokens long",
        TOKENIZE_CHUNK_BYTES,
    )


def merging_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder that uses ``BpeMerger`` instead of the library's BPE implementation."""
    tokenizer_config = json.loads(tokenizer_json)
    return CachingEncoder(tokenizer_config, BpeMerger(tokenizer_config))


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 upward."""
    replacements = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and not c.isspace() else next(replacements)
        for c in characters
    ]


class BpeMerger:
    """Applies a BPE merge table to a batch of pre-tokens using vectorized operations."""

    def __init__(self, tokenizer_config: dict):
        vocabulary = tokenizer_config["model"]["vocab"]
        special_tokens = tokenizer_config["added_tokens"]
        merges = [
            m.split(" ") if isinstance(m, str) else m
            for m in tokenizer_config["model"]["merges"]
        ]
        self._of_byte = np.array(
            [vocabulary[symbol] for symbol in _build_byte_alphabet()], TOKEN_ID_DTYPE
        )
        self._pairs = pd.Index(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64
        )
        self._merged = np.array([vocabulary[a + b] for a, b in merges], TOKEN_ID_DTYPE)
        self._specials = pa.array(
            [token["content"] for token in special_tokens], pa.large_binary()
        )
        self._special_ids = np.array(
            [token["id"] for token in special_tokens], TOKEN_ID_DTYPE
        )

    def __call__(self, pre_tokens: Ragged) -> Ragged:
        """Return the token ids of each pre-token after applying all merges.

        In each iteration, every pre-token merges all occurrences of its lowest-ranked pair.
        Pre-tokens with no merges left leave the active set, so the arrays shrink over time.
        """
        symbols = self._first_symbols(pre_tokens)
        rows = np.arange(len(pre_tokens))
        ranks = self._ranks_at(symbols.values, np.arange(len(symbols.values)))
        finished = [symbols.take(rows[:0])]
        finished_rows = [rows[:0]]
        while len(rows):
            ranks[symbols.offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, symbols.offsets[:-1])
            lengths = symbols.lengths
            is_active = min_ranks != _NO_MERGE
            finished.append(symbols.take(np.flatnonzero(~is_active)))
            finished_rows.append(rows[~is_active])

            keep_mask = np.repeat(is_active, lengths)
            positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols.values[positions], keep_mask[positions + 1] = (
                self._merged[ranks[positions]],
                False,
            )
            is_merged = np.zeros(len(keep_mask), bool)
            is_merged[positions] = True

            new_lengths = lengths - np.diff(np.searchsorted(positions, symbols.offsets))
            symbols = Ragged.of_lengths(
                symbols.values[keep_mask], new_lengths[is_active]
            )
            rows = rows[is_active]
            ranks = ranks[keep_mask]
            positions = np.flatnonzero(is_merged[keep_mask])
            for changed in (positions - 1, positions):
                ranks[changed] = self._ranks_at(symbols.values, changed)
        return Ragged.concat(finished).take(np.argsort(np.concatenate(finished_rows)))

    def _first_symbols(self, pre_tokens: Ragged) -> Ragged:
        """Return the initial symbols: one per byte, or a single symbol for a special token."""
        special_indices = (
            pc.index_in(pre_tokens.to_binary(), self._specials).fill_null(-1).to_numpy()
        )
        lengths = np.where(special_indices < 0, pre_tokens.lengths, 1)
        data = pre_tokens.values[concat_ranges(pre_tokens.offsets[:-1], lengths)]
        symbols = Ragged.of_lengths(self._of_byte[data], lengths)
        special_rows = np.flatnonzero(special_indices >= 0)
        symbols.values[symbols.offsets[special_rows]] = self._special_ids[
            special_indices[special_rows]
        ]
        return symbols

    def _ranks_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Look up the rank of the pair at each position. A miss (-1) wraps to ``_NO_MERGE``."""
        pairs = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="clip"
        )
        return self._pairs.get_indexer(pairs).astype(np.uint32)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, where pairs overlap as in ``aaaa``."""
    run_lengths = np.diff(run_offsets(positions - np.arange(len(positions))))
    return positions[concat_ranges(0, run_lengths) & 1 == 0]

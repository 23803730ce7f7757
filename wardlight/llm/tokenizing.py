"""Batch tokenization with byte-level BPE tokenizers.

These tokenizers split a text into pre-tokens (roughly words with their leading space) and encode
each independently. Most pre-tokens repeat, so each worker caches them and encodes only new ones.
"""

import json
import os
import re
from collections.abc import Callable
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from wardlight.llm.ragged import Ragged, dictionary_encode, lengths_to_offsets
from wardlight.llm.texts import classify_characters, is_utf8_continuation

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Token ids are serialized as binary values, four little-endian bytes per id.
TOKEN_ID_DTYPE = np.dtype("<u4")

TOKENIZE_CHUNK_BYTES = 2 << 20
REMEMBERED_BYTES = 4 << 20

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# English contraction suffixes (after the apostrophe) that form their own pre-token.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Maps rows of bytes to rows of token ids.
Encoder = Callable[[Ragged], Ragged]


def read_tokenizer(path: str | None) -> str:
    """Read a ``tokenizers`` JSON file as text, defaulting to the one in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR.")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def broadcast_encoder(
    spark: SparkSession, tokenizer_json: str, build: Callable[[str], Encoder]
) -> Encoder:
    """Return an encoder that is built once per Python worker and cached in the broadcast value.

    The library retains megabytes for every tokenizer it builds, so building one per task would
    eventually exhaust executor memory.
    """
    broadcast = spark.sparkContext.broadcast({"json": tokenizer_json})

    def encode(texts: Ragged) -> Ragged:
        worker_cache = broadcast.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = build(worker_cache["json"])
        return worker_cache["encoder"](texts)

    return encode


def is_byte_level_bpe(config: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE and splits text like ``PreTokenizer``."""
    splitter = config["pre_tokenizer"] or {}
    model = config["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), splitter.get("type")) == ("BPE", "ByteLevel")
        and splitter.get("use_regex", True)
        and not (config["normalizer"] or splitter["add_prefix_space"])
        and not any(model.get(option) for option in model_options)
        and not any(
            token[key] for token in config["added_tokens"] for key in token_options
        )
    )


def _kind_of(splitter: pre_tokenizers.ByteLevel, character: str) -> int:
    """Classify a character using the library, whose Unicode version may differ from Python's."""
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(splitter.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


class PreTokenizer:
    """Splits texts into special tokens, contractions and runs of the same character class."""

    def __init__(self, config: dict):
        self._kind_of = cache(
            partial(_kind_of, pre_tokenizers.ByteLevel(add_prefix_space=False))
        )
        special_tokens = [token["content"].encode() for token in config["added_tokens"]]
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special = re.compile(b"|".join(longest_first) or rb"\A(?!)")

    def __call__(self, texts: Ragged) -> Ragged:
        """Return the same bytes with one row per pre-token."""
        data = texts.values
        offsets = texts.offsets.tolist()
        special_spans = [
            match.span()
            for start, end in zip(offsets, offsets[1:])
            for match in self._special.finditer(data, start, end)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets + [offset for span in special_spans for offset in span]] = (
            True
        )

        kinds = classify_characters(data, self._kind_of)
        is_split = is_boundary.copy()
        is_split[1:-1] |= kinds[1:] != kinds[:-1]

        # Split off the last character of a whitespace run; a plain space joins the next pre-token.
        last = np.flatnonzero(
            (kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        is_split[last + 1] = data[last] != ord(" ")
        while (is_continuation := is_utf8_continuation(data[last])).any():
            last -= is_continuation
        is_split[last] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, byte in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + step]]
                matches = matches[data[matches + step] == byte]
            is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True

        for start, end in special_spans:
            is_split[start + 1 : end] = False
        return Ragged(data, np.flatnonzero(is_split))


class CachingEncoder:
    """Encodes texts, calling ``encode_uncached`` only for pre-tokens missing from the cache."""

    def __init__(self, config: dict, encode_uncached: Encoder):
        self._split = PreTokenizer(config)
        self._encode_new = encode_uncached
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids = Ragged.of_binary(self._known, TOKEN_ID_DTYPE)

    def __call__(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        if self._known.nbytes > REMEMBERED_BYTES:
            self._forget()
        pre_tokens = self._split(texts)
        n_cached = len(self._known)
        codes, self._known = dictionary_encode(
            pa.concat_arrays([self._known, pre_tokens.to_binary()])
        )
        new_ids = self._encode_new(Ragged.of_binary(self._known[n_cached:]))
        self._ids = Ragged.concat([self._ids, new_ids])
        ids = self._ids.take(codes[n_cached:])
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(pre_tokens.offsets, texts.offsets)]
        )


def library_encoder(tokenizer_json: str) -> Encoder:
    """Build a ``tokenizers``-backed encoder that adds no special tokens, truncation or padding."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str | list[str]) -> np.ndarray:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return np.array(
            tokenizer.encode_batch_fast([text], **options)[0].ids, TOKEN_ID_DTYPE
        )

    def to_strings(texts: Ragged) -> list[str]:
        return (
            texts.to_binary()
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def encode_texts(texts: Ragged) -> Ragged:
        rows = [encode(text) for text in to_strings(texts)]
        return Ragged.of_lengths(np.concatenate(rows), [len(row) for row in rows])

    if not is_byte_level_bpe(config):
        return encode_texts

    # The input is already pre-tokenized, so disable the library's regex splitting.
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(np.int64)

    def encode_pre_tokens(pre_tokens: Ragged, batch_size: int = 256) -> Ragged:
        words = to_strings(pre_tokens)
        batches = [
            encode(words[i : i + batch_size]) for i in range(0, len(words), batch_size)
        ]
        ids = np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *batches])
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(token_bytes[ids]), pre_tokens.offsets),
        )

    return CachingEncoder(config, encode_pre_tokens)


def append_end_id(ids: Ragged, end_id: int) -> Ragged:
    """Append ``end_id`` to each row."""
    return Ragged.of_lengths(
        np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
    )

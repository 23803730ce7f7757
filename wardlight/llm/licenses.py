"""License detection by aligning documents with templates and measuring template coverage."""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.license_templates import TEMPLATES, LicenseTemplate
from wardlight.llm.patience import align
from wardlight.llm.ragged import Ragged, dictionary_encode
from wardlight.llm.texts import classify_characters, find_runs, add_text_metrics

# Maximum number of document words a match may span per template word.
MAX_MATCH_LENGTH_RATIO = 1.5

_MATCH_SCHEMA = (
    "license: string, category: string, coverage: double, start: long, end: long"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add each text's ``matches`` and the best match's ``license``, ``category`` and ``coverage``.

    Words are case-insensitive alphanumeric runs. Each candidate region is aligned with its
    template, and coverage is the fraction of template words that align. Matches are ranked by
    aligned word count, then coverage, then template order, and a match suppresses any lower-ranked
    ones that overlap it. ``start`` and ``end`` are byte offsets.

    Rows are scanned independently, regardless of id and without a shuffle. Texts with no match,
    including null and empty ones, get a null license and coverage 0. Empty input produces empty
    output. Existing columns with any of the four output names are replaced.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("The least coverage must lie above 0 and up to 1.")
    make_scanner = partial(_LicenseScanner, templates, min_coverage)
    scanned = add_text_metrics(
        documents, make_scanner, f"matches array<struct<{_MATCH_SCHEMA}>>"
    )
    best_match = F.get("matches", 0)
    license_columns = {"license": best_match.license, "category": best_match.category}
    return scanned.withColumns(
        license_columns | {"coverage": F.zeroifnull(best_match.coverage)}
    )


class _LicenseMatch(NamedTuple):
    aligned: int
    coverage: float
    row: int
    first_word: int
    last_word: int
    template: LicenseTemplate


class _CompiledTemplate:
    """A template encoded as word ids, with alignment seeds. Every match must contain a seed.

    A template with a ``name`` uses that phrase as its seed. Otherwise, a match can omit at most k
    words, so it must contain one of any k + 1 template words. The longest words are used as seeds
    because they are the least likely to occur by chance.
    """

    def __init__(
        self, template: LicenseTemplate, vocabulary: pa.Array, min_coverage: float
    ):
        starts, _, words = _words(
            Ragged.of_binary(pa.array([template.text, template.name]))
        )
        word_ids, name_ids = starts.holding(_to_word_ids(words, vocabulary))
        self._template = template
        self._words = word_ids.tolist()
        self._needed = math.ceil(min_coverage * len(word_ids) - 1e-9)
        if len(name_ids):
            self._seeds = [(pos, name_ids) for pos in _find_phrase(word_ids, name_ids)]
        else:
            lengths = Ragged.of_binary(words).lengths[: len(word_ids)]
            seed_positions = np.argsort(-lengths, kind="stable")[
                : len(word_ids) - self._needed + 1
            ]
            self._seeds = [(pos, word_ids[pos : pos + 1]) for pos in seed_positions]
        if not self._seeds:
            raise ValueError(
                f"A template of {template.license} is empty or lacks its name."
            )

    def matches(self, texts: Ragged) -> Iterator[_LicenseMatch]:
        """Yield matches by aligning the window around each seed hit that is not already matched."""
        matched_positions = set()
        for template_pos, seed in self._seeds:
            for hit_pos in _find_phrase(texts.values, seed).tolist():
                row = np.searchsorted(texts.offsets, hit_pos, "right") - 1
                row_start, row_end = texts.offsets[row : row + 2].tolist()
                if hit_pos in matched_positions or hit_pos + len(seed) > row_end:
                    continue
                window_start = max(
                    row_start, hit_pos - int(MAX_MATCH_LENGTH_RATIO * template_pos)
                )
                window_end = min(
                    row_end,
                    hit_pos
                    + int(MAX_MATCH_LENGTH_RATIO * (len(self._words) - template_pos)),
                )
                aligned = [
                    window_start + i
                    for i, _ in align(
                        texts.values[window_start:window_end].tolist(), self._words
                    )
                ]
                if len(aligned) >= self._needed:
                    matched_positions.update(aligned)
                    coverage = len(aligned) / len(self._words)
                    yield _LicenseMatch(
                        len(aligned),
                        coverage,
                        row,
                        aligned[0],
                        aligned[-1],
                        self._template,
                    )


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        template_texts = pa.array(
            [template.text for template in templates], pa.string()
        )
        _, self._vocabulary = dictionary_encode(
            _words(Ragged.of_binary(template_texts))[2]
        )
        self._wordings = [
            _CompiledTemplate(template, self._vocabulary, min_coverage)
            for template in templates
        ]

    def __call__(self, texts: Ragged) -> dict:
        starts, ends, words = _words(texts)
        word_ids = starts.holding(_to_word_ids(words, self._vocabulary))
        candidates = [
            match for compiled in self._wordings for match in compiled.matches(word_ids)
        ]
        candidates.sort(key=lambda match: (-match.aligned, -match.coverage))
        matches = [[] for _ in range(len(texts))]
        is_matched = np.zeros(len(ends), bool)
        for _, coverage, row, first, last, template in candidates:
            if not is_matched[first : last + 1].any():
                is_matched[first : last + 1] = True
                span = (
                    starts.values[first] - texts.offsets[row],
                    ends[last] - texts.offsets[row],
                )
                matches[row].append(
                    (template.license, template.category, coverage, *span)
                )
        return {"matches": matches}


def _words(texts: Ragged) -> tuple[Ragged, np.ndarray, pa.Array]:
    """Tokenize texts and return the word start offsets, end offsets and lowercased words."""
    starts, words = find_runs(
        texts, classify_characters(texts.values, str.isalnum).view(bool)
    )
    ends = starts.values + Ragged.of_binary(words).lengths
    return starts, ends, pc.utf8_lower(words.view(pa.large_string()))


def _to_word_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def _find_phrase(word_ids: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(
        word_ids[: max(len(word_ids) - len(phrase) + 1, 0)] == phrase[0]
    )
    for offset, word_id in enumerate(phrase):
        positions = positions[word_ids[positions + offset] == word_id]
    return positions

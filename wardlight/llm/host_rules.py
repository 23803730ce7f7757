"""Rule-based quality filtering at the document and host level."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.ragged import Ragged, dictionary_encode, merge_spans, concat_ranges
from wardlight.llm.texts import (
    find_runs,
    is_ascii_whitespace,
    is_utf8_continuation,
    add_text_metrics,
    split_words,
)
from wardlight.operators.joins import lookup_join
from wardlight.session import checkpoint

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Characters typical of markup and spam, counted in n_symbols.
SYMBOLS = b"#*$%&|<>"

REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Per-document quality thresholds and the maximum failure rate allowed per host."""

    min_words: int = 20
    max_repeat_pct: int = 30
    max_symbol_pct: int = 10
    max_failure_rate: float = 0.5


def add_text_statistics(documents: DataFrame) -> DataFrame:
    """Add or replace the statistics used by the quality rules. All are 0 for null or empty text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words covered by 8-grams repeated within the text.
    """
    schema = ", ".join(f"{name} long" for name in STATISTIC_COLUMNS)
    return add_text_metrics(documents, lambda: _compute_text_statistics, schema)


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host name without a leading ``www.``, or null if it has none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def apply_host_rules(
    documents: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``host``, statistics, rule results and final ``kept`` flag.

    ``base_failed`` flags texts that are too short or too repetitive, and ``rule_failed`` also flags
    those with too many symbols. ``host_failure_rate`` is the host's failure rate, shrunk towards the
    global rate with an empirical beta prior so that a host is not rejected on a small sample. A
    document is kept unless it fails a base rule or its host's rate exceeds the maximum.

    All rows are counted, including those with null or duplicate ids. Rows with a null host have a
    null rate and are filtered on the base rules only. Null and empty texts fail, and long texts are
    not truncated. Other columns are ignored, and empty input produces empty output.
    """
    n_words, word_chars, n_symbols, _, n_repeat_words = map(F.col, STATISTIC_COLUMNS)
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_pct * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    rule_failed = base_failed | (100 * n_symbols > rules.max_symbol_pct * word_chars)
    flagged = checkpoint(
        add_text_statistics(documents.select("doc_id", host.alias("host"), "text"))
        .drop("text")
        .withColumns({"base_failed": base_failed, "rule_failed": rule_failed})
    )
    host_counts = checkpoint(
        flagged.dropna(subset="host")
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.count_if("rule_failed").alias("failures"))
    )
    prior_mean, prior_strength = fit_beta_prior(host_counts)
    smoothed_rate = (F.col("failures") + prior_mean * prior_strength) / (
        F.col("n") + prior_strength
    )
    host_rates = host_counts.select("host", smoothed_rate.alias("host_failure_rate"))
    host_failed = F.coalesce(
        F.col("host_failure_rate") > rules.max_failure_rate, F.lit(False)
    )
    return (
        lookup_join(flagged, host_rates, ["host"], "doc_id")
        .select(*flagged.columns, "host_failure_rate")
        .withColumns(
            {"host_failed": host_failed, "kept": ~F.col("base_failed") & ~host_failed}
        )
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to per-host ``failures`` out of ``n`` and return its mean and strength.

    Uses Kleinman's method of moments, which estimates within-host correlation from the
    overdispersion of the rates. Strength is a pseudo-count of documents, capped at the total
    document count and floored at 2, the strength of a uniform prior.
    """
    n = F.col("n").cast("double")
    failures = F.col("failures").cast("double")
    sums = map(F.sum, (n, failures, n * n, failures * failures / n))
    n_hosts, n_docs, n_failed, sum_n_sq, weighted_rate_sq = host_counts.agg(
        F.count("*"), *sums
    ).first()
    if not n_hosts:
        return 0.0, 2.0
    mean = n_failed / n_docs
    excess_dispersion = (
        weighted_rate_sq - n_docs * mean**2 - mean * (1 - mean) * (n_hosts - 1)
    )
    max_excess = mean * (1 - mean) * (n_docs - sum_n_sq / n_docs - (n_hosts - 1))
    strength = (
        max_excess / excess_dispersion - 1
        if min(excess_dispersion, max_excess) > 1e-9
        else n_docs
    )
    return mean, max(2.0, min(strength, n_docs))


def _compute_text_statistics(texts: Ragged) -> dict:
    words, vocabulary = split_words(texts)

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return words.holding(vocabulary.holding(byte_mask).sums()[words.values]).sums()

    return {
        "n_words": words.lengths,
        "word_chars": count_per_text(~is_utf8_continuation(vocabulary.values)),
        "n_symbols": count_per_text(np.isin(vocabulary.values, list(SYMBOLS))),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: Ragged) -> np.ndarray:
    starts, lines = find_runs(texts, texts.values != ord("\n"))
    line_ids, distinct_lines = dictionary_encode(lines)
    distinct_lines = Ragged.of_binary(distinct_lines)
    has_word = distinct_lines.holding(~is_ascii_whitespace(distinct_lines.values)).sums(
        bool
    )
    keys = np.sort((starts.owners() << 32 | line_ids)[has_word[line_ids]])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Ragged) -> np.ndarray:
    """Count words covered by repeated n-grams, using prefix doubling for collision-free ids."""
    text_idx = words.owners()
    ngram_ids, _ = dictionary_encode(text_idx << 32 | words.values)
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.lengths - REPEAT_WINDOW + 1, 0)
    )
    ngram_size = 1
    while ngram_size < REPEAT_WINDOW:
        step = min(ngram_size, REPEAT_WINDOW - ngram_size)
        ngram_ids = dictionary_encode(ngram_ids[:-step] << 32 | ngram_ids[step:])[0]
        ngram_size = ngram_size + step
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids[starts]] > 1]
    span_starts, span_ends = merge_spans(repeat_starts, repeat_starts + REPEAT_WINDOW)
    return np.bincount(
        text_idx[concat_ranges(span_starts, span_ends - span_starts)],
        minlength=len(words),
    )

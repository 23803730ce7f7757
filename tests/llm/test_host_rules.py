"""Tests for rule statistics and for host filtering by empirical Bayes smoothed failure rates."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_by_key, values
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    make_df,
    extract_words,
)
from wardlight.llm.host_rules import (
    STATISTIC_COLUMNS,
    fit_beta_prior,
    extract_host,
    apply_host_rules,
)
from wardlight.llm.jobs import rule_verdicts
from wardlight.sources.tables import read_table


def reference_text_statistics(text: str | None) -> tuple:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def assert_counts_match(result_df, rows):
    actual = result_df.select("doc_id", *STATISTIC_COLUMNS, "base_failed").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (i, *reference_text_statistics(text)) for i, text in rows
    )


def test_statistics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng, fragments = random.Random(0), ["a ", "a ", "é\n", "#| ", "\n", " \n", "\r\n"]
    rows = make_edge_case_rows() + [
        (i, "".join(rng.choices(fragments, k=i % 90))) for i in range(100, 400)
    ]
    for input_rows in (rows, [(1, None)], [(1, "a b")], []):
        assert_counts_match(
            apply_host_rules(make_documents_df(spark, input_rows), F.col("host")),
            input_rows,
        )


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    mean, strength = fit_beta_prior(
        make_df(spark, zip(sizes, failures), "n long, failures long")
    )
    assert (mean, strength) == pytest.approx((0.2, 10), rel=0.1)


def test_drops_large_failing_host_but_keeps_small_host_after_smoothing(spark):
    host_counts = {f"fine{i}": (2, 18) for i in range(20)}
    host_counts |= {"bad": (40, 20), "small": (2, 1), None: (50, 1)}
    host_texts = [
        (host, text)
        for host, (n_failing, n_passing) in host_counts.items()
        for text in ["short"] * n_failing + [make_random_text(1, 30)] * n_passing
    ]
    rows = [(i, *row) for i, row in enumerate(host_texts)]
    pages_df = make_df(spark, rows, "doc_id long, site string, text string")
    result_df = apply_host_rules(pages_df, F.col("site"))
    assert result_df.filter("base_failed and kept").isEmpty()
    rows_by_host = collect_by_key(
        result_df.filter("not base_failed").drop("doc_id").distinct(), "host"
    )
    assert [host for host, row in rows_by_host.items() if not row.kept] == ["bad"]
    assert (
        0.1
        < rows_by_host["fine0"].host_failure_rate
        < rows_by_host["small"].host_failure_rate
        < 0.5
    )
    assert rows_by_host[None].host_failure_rate is None


def test_extracts_host_from_url(spark):
    rows = enumerate(["https://WWW.Example.org:8/a?b", "no url", None])
    urls_df = make_df(spark, rows, "n long, url string")
    assert values(urls_df.orderBy("n"), extract_host("url")) == [
        "example.org",
        None,
        None,
    ]


def test_job_keeps_passing_documents_from_passing_sources(spark, medium_dir):
    result_df = rule_verdicts(spark, medium_dir)
    docs_df = read_table(spark, medium_dir, "documents").select("doc_id", "text")
    assert_counts_match(result_df, docs_df.collect())
    assert result_df.filter("kept = base_failed").isEmpty()

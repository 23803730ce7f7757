"""Tests for license detection, classification and template coverage."""

import random
import re
from itertools import combinations

import pytest

from tests.helpers import collect_by_key
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
)
from wardlight.llm.jobs import document_licenses
from wardlight.llm.license_templates import TEMPLATES
from wardlight.llm.licenses import scan_licenses
from wardlight.llm.patience import align, longest_increasing_subsequence
from wardlight.sources.tables import read_table

MIT = TEMPLATES[0].text


def run_license_scan(spark, texts) -> list:
    rows_by_id = collect_by_key(
        scan_licenses(make_documents_df(spark, enumerate(texts))), "doc_id"
    )
    return [rows_by_id[i] for i in range(len(texts))]


@pytest.mark.parametrize("seed", range(10))
def test_longest_increasing_subsequence_is_optimal(seed):
    values = random.Random(seed).sample(range(10), 10)
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert (
        subsequence
        == sorted(subsequence)
        == [value for value in values if value in subsequence]
    )
    assert all(
        list(longer) != sorted(longer)
        for longer in combinations(values, len(subsequence) + 1)
    )


def test_aligns_repeated_words_between_anchors():
    assert align("aXa-Ya", "aXaYa") == [(0, 0), (1, 1), (2, 2), (4, 3), (5, 4)]
    assert align("ZXY", "XYZ") == [(1, 0), (2, 1)]
    assert align("abab", "abab") == [(i, i) for i in range(4)]
    assert align("", "ab") == align("cd", "ab") == []


def test_detects_each_template_embedded_in_other_text(spark):
    texts = [
        f"{make_random_text(1, 200)}\n{template.text.upper()}\n{make_random_text(2, 200)}"
        for template in TEMPLATES
    ]
    for template, row in zip(TEMPLATES, run_license_scan(spark, texts)):
        assert (row.license, row.category, row.coverage) == (
            template.license,
            template.category,
            1,
        )
        (match,) = row.matches
        matched_text = row.text.encode()[match.start : match.end].decode()
        assert matched_text == template.text.upper().strip("\n./")


def test_coverage_decreases_with_edits_and_depends_on_word_order(spark):
    words = MIT.split()
    commented, edited, shuffled, partial = run_license_scan(
        spark,
        [
            MIT.replace("\n", "\n * ").replace(
                "any person", "any kind and honest person"
            ),
            replace_random_words(MIT, 3, 6),
            " ".join(random.Random(0).sample(words, len(words))),
            " ".join(words[30:]),
        ],
    )
    assert commented.coverage == 1 and 0.85 < edited.coverage < 0.96
    assert shuffled.license is partial.license is None


def test_long_template_detection_does_not_depend_on_any_single_word(spark):
    words = re.findall(r"\w+", MIT)
    longest_word_indices = sorted(
        range(len(words)), key=lambda index: -len(words[index])
    )[: len(words) // 5]
    masks = [*([index] for index in range(len(words))), longest_word_indices]
    texts = [
        " ".join("x" if i in mask else word for i, word in enumerate(words))
        for mask in masks
    ]
    actual = [(row.license, row.coverage) for row in run_license_scan(spark, texts)]
    assert actual == [
        ("MIT", pytest.approx(1 - len(mask) / len(words))) for mask in masks
    ]


def test_consecutive_copies_each_match_with_full_coverage(spark):
    (row,) = run_license_scan(spark, [MIT * 3])
    assert [(match.license, match.coverage) for match in row.matches] == [
        ("MIT", 1)
    ] * 3


def test_detects_multiple_notices_and_ignores_incidental_mentions(spark):
    notices = "All rights reserved. All rights reserved. Licensed under CC BY-NC 4.0."
    mentions = "Released under pressure, mit der License. All seats and rights were reserved at MIT"
    notices_row, mentions_row, fragment_row = run_license_scan(
        spark, [notices, mentions, "License. The"]
    )
    assert [m.license[:10] for m in notices_row.matches] == [
        "CC-BY-NC-4",
        "LicenseRef",
        "LicenseRef",
    ]
    assert mentions_row.matches == fragment_row.matches == []


def test_scans_edge_case_rows_without_truncation(spark):
    rows = [*make_edge_case_rows(), (99, make_random_text(1, 150_000) + MIT)]
    results = scan_licenses(make_documents_df(spark, rows)).collect()
    assert sorted((row.coverage, row.license) for row in results)[-2:] == [
        (0, None),
        (1, "MIT"),
    ]
    assert len(results) == len(rows)
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_job_matches_substring_search(spark, medium_dir):
    phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    rows_by_id = collect_by_key(document_licenses(spark, medium_dir), "doc_id")
    assert any(row.licenses for row in rows_by_id.values())
    for row in read_table(spark, medium_dir, "documents").collect():
        assert rows_by_id[row.doc_id].licenses == [
            name for name, p in phrases.items() if p in row.text
        ]

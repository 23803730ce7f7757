"""Tests that batched tokenization matches the tokenizers library's output for each full text."""

import os
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import get_physical_plan, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_ragged_texts,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
)
from wardlight.llm import tokenizing
from wardlight.llm.jobs import token_counts
from wardlight.llm.token_counts import count_tokens, merging_encoder
from wardlight.llm.tokenizing import library_encoder, broadcast_encoder
from wardlight.sources.tables import read_table

FRAGMENTS = [*" \n\t  'sdmtaé1!=", "re", "ll", "ve", "  ", "the", "<|endoftext|>", "<|"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20
).map("".join)


@pytest.fixture(scope="module")
def encoders(tokenizer):
    return library_encoder(tokenizer.to_str()), merging_encoder(tokenizer.to_str())


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_encoders_match_library_on_arbitrary_text(encoders, ids_of, texts):
    for encode in encoders:
        assert [ids.tolist() for ids in encode(to_ragged_texts(texts))] == list(
            map(ids_of, texts)
        )


def test_encoders_are_correct_after_cache_eviction(encoders, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 500)
    for encode in encoders:
        for text in (
            make_random_text(1, 300),
            make_random_text(1, 400),
            make_random_text(2, 3000).replace(" ", ""),
            "=" * 9999,
        ):
            assert encode(to_ragged_texts([text]))[0].tolist() == ids_of(text)


def test_broadcast_encoder_is_built_once_per_worker(spark):
    def build_encoder(_: str):
        build_id = f"{os.getpid()} {uuid.uuid4()}"
        return lambda _: build_id

    encode = broadcast_encoder(spark, "{}", build_encoder)
    build_ids = set(
        values(
            spark.range(100, numPartitions=100), F.udf(lambda row: encode(row))("id")
        )
    )
    assert len(build_ids) == len({build_id.split()[0] for build_id in build_ids}) < 100


def test_non_byte_level_tokenizer_supports_encoding_but_not_counting(
    spark, tokenizer_dir
):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    word_tokenizer = Tokenizer.from_file(path)
    for text, ids in zip(
        EDGE_CASE_TEXTS,
        library_encoder(word_tokenizer.to_str())(to_ragged_texts(EDGE_CASE_TEXTS)),
    ):
        assert (
            ids.tolist()
            == word_tokenizer.encode(text or "", add_special_tokens=False).ids
        )
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents_df(spark, []), path)


def test_counts_bytes_and_tokens_for_each_edge_case_row(spark, ids_of):
    rows = count_tokens(make_documents_df(spark, make_edge_case_rows())).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert row.n_bytes == len((row.text or "").encode())
        assert row.n_tokens == len(ids_of(row.text))
        assert row.fields == "own"
    assert count_tokens(make_documents_df(spark, [])).collect() == []


def test_invalid_utf8_is_counted_as_replacement_characters(spark, ids_of):
    invalid_df = spark.range(1).select(F.lit(b"a \xff b").cast("string").alias("text"))
    assert count_tokens(invalid_df).select("n_tokens").first()[0] == len(
        ids_of("a � b")
    )


def test_job_counts_all_documents_without_shuffle(spark, medium_dir, ids_of):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    counts = {doc_id: len(ids_of(text)) for doc_id, text in texts.items()}
    result_df = token_counts(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    expected = [(i, len(texts[i].encode()), n, n > 1024) for i, n in counts.items()]
    assert sorted(result_df.collect()) == sorted(expected)

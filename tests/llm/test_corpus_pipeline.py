"""End-to-end tests that each pipeline stage correctly transforms the previous stage's output."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import make_documents_df, make_edge_case_rows, make_df
from tests.llm.test_near_duplicates import brute_force_duplicate_clusters
from tests.llm.test_packing import count_contiguous_sequences
from tests.llm.test_repeats import brute_force_remove_repeats
from wardlight.sources.tables import read_table, get_table_path


def test_each_stage_transforms_previous_stage_output(spark, small_dir, folder, ids_of):
    chunks = corpus_pipeline.run(spark, small_dir, folder.root).collect()
    stage_dfs = [folder.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(
        df.dtypes == read_table(spark, small_dir, "documents").dtypes
        for df in stage_dfs
    )
    assert all(df.filter("n_chars != length(text)").isEmpty() for df in stage_dfs)
    filtered, deduped, passage_deduped, mixed = (
        df.select("doc_id", "text").collect() for df in stage_dfs
    )

    labels = read_table(spark, small_dir, "labels").collect()
    assert (
        np.mean([(row.doc_id in dict(filtered)) == row.quality for row in labels])
        >= 0.95
    )
    assert (
        set(dict(deduped))
        == set(brute_force_duplicate_clusters(filtered).values())
        != set(dict(filtered))
    )
    for doc_id, spans, expected_bytes in brute_force_remove_repeats(deduped):
        assert abs(
            len(dict(passage_deduped).get(doc_id, "").encode()) - len(expected_bytes)
        ) <= 6 * len(spans)

    def count_words(rows):
        return sum(len(text.split()) for _, text in rows)

    assert set(mixed) <= set(passage_deduped) and max(Counter(mixed).values()) == 2
    assert count_words(mixed) == pytest.approx(
        1.5 * count_words(passage_deduped), rel=0.05
    )
    token_counts = Counter(
        i for row in chunks for i in np.frombuffer(row.ids, "<u4").tolist()
    )
    assert token_counts == Counter(i for _, text in mixed for i in [*ids_of(text), 0])
    assert (
        count_contiguous_sequences(chunks, 2048) <= 1.05 * token_counts.total() / 2048
    )


def make_full_documents_df(spark, rows):
    """Create documents with the full schema, adding columns that are null for some rows."""
    has_high_id = F.col("doc_id") > 5
    columns = {"lang": F.when(~has_high_id, "en"), "source": F.when(has_high_id, "a")}
    return make_documents_df(spark, rows).withColumns(
        columns | {"n_chars": F.length("text").cast("long")}
    )


@pytest.fixture
def unlabelled_dir(spark, tmp_path):
    make_df(spark, [], "doc_id long, quality int").write.parquet(
        get_table_path(str(tmp_path), "labels")
    )
    return str(tmp_path)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_input(
    spark, unlabelled_dir, folder, rows
):
    docs_df = make_full_documents_df(spark, rows)
    docs_df.write.parquet(get_table_path(unlabelled_dir, "documents"))
    assert corpus_pipeline.run(spark, unlabelled_dir, folder.root).isEmpty() == (
        not rows
    )
    assert Counter(folder.read("quality_classifier").collect()) == Counter(
        docs_df.collect()
    )
    mixed_df = folder.read("source_mixing")
    assert mixed_df.dtypes == docs_df.dtypes
    assert mixed_df.filter(
        "score != 'own' or copies != 'own' or kept != 'own'"
    ).isEmpty()


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, unlabelled_dir):
    docs_df = make_full_documents_df(spark, make_edge_case_rows())
    input_counts = Counter(docs_df.collect())
    passage_deduped = corpus_pipeline.cut_repeated_passages(
        spark, docs_df, unlabelled_dir
    ).collect()
    assert [row.doc_id for row in input_counts - Counter(passage_deduped)] == [
        2**63 - 1
    ]
    assert len(passage_deduped) == input_counts.total() - 1
    mixed_counts = Counter(
        corpus_pipeline.mix_to_target_weights(spark, docs_df, unlabelled_dir).collect()
    )
    assert {mixed_counts[row] / count for row, count in input_counts.items()} == {1, 2}

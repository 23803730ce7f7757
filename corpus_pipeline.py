"""Five-stage pipeline from raw documents to packed training sequences, persisting each stage.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, including extra columns of any name. Every stage
processes texts of any length without truncation, treats null text as empty, passes through nulls
in other columns, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.classifier import SubwordClassifier
from wardlight.llm.jobs import (
    MIN_QUALITY_SCORE,
    size_and_quality_columns,
    read_training_labels,
    assign_weights_round_robin,
)
from wardlight.llm.mixing import mix_sources
from wardlight.llm.near_duplicates import remove_near_duplicates
from wardlight.llm.packing import pack_documents
from wardlight.llm.repeats import deduplicate_passages
from wardlight.session import ARROW_BATCH_CONFIG, build_session
from wardlight.sources.folder import Folder
from wardlight.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Scores depend only on the text, so duplicate rows and null ids need no special handling. Texts
    with no words are kept, and all documents are kept if there are no labels.
    """
    _set_small_arrow_batch_size(spark)
    model = SubwordClassifier.fit(docs, read_training_labels(spark, sf_dir))
    scored_df = model.score(docs.select("text", F.struct("*").alias("row")))
    return scored_df.filter(F.col("score") >= MIN_QUALITY_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster.

    Texts with no words form a single cluster. Rows that share an id are deduplicated to one row;
    rows with a null id are all kept.
    """
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each duplicate passage from all but its first document, and recompute ``n_chars``.

    Documents that become blank are dropped, but those that were already blank are kept. Rows that
    share an id are not deduplicated against each other, and rows with a null id are unchanged.
    """
    _set_small_arrow_batch_size(spark)
    return deduplicate_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights, returning one row per sampled copy.

    A null source is treated like any other, and a source with no words contributes no rows.
    Duplicate rows are either all sampled or all skipped.
    """
    sized_df = docs.select(
        "doc_id", "source", *size_and_quality_columns(), F.struct("*").alias("document")
    )
    mixed_df = mix_sources(sized_df, assign_weights_round_robin(docs))
    return mixed_df.select(
        F.inline(F.array_repeat("document", F.col("copies").cast("int")))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids, sequence id and offset within that sequence.

    Every row is packed, so each copy from the mixing stage gets its own positions. An empty text
    produces only the end-of-text token.
    """
    return pack_documents(docs)


def _set_small_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one.

    The setting must outlast the stage call: evaluation is lazy, so texts reach the Python workers
    only when the caller writes the result.
    """
    for key, value in ARROW_BATCH_CONFIG.items():
        spark.conf.set(key, spark.conf.get(key, value))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output under its stage name."""
    folder = Folder.for_job(spark, "corpus", output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = folder.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and labels"
    )
    parser.add_argument("output", help="the folder to store each stage's result in")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)

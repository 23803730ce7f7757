"""Job entry points that run each corpus operator on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.classifier import SubwordClassifier, TrainingConfig
from wardlight.llm.host_rules import STATISTIC_COLUMNS, QualityRules, apply_host_rules
from wardlight.llm.licenses import scan_licenses
from wardlight.llm.maxscore import quantize, top_k_search
from wardlight.llm.mixing import mix_sources
from wardlight.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from wardlight.llm.packing import (
    DEFAULT_SEQUENCE_CAPACITY,
    split_documents,
    place_pieces,
)
from wardlight.llm.repeats import WINDOW_BYTES, find_repeated_passages
from wardlight.llm.texts import WORD_PATTERN
from wardlight.llm.token_counts import count_tokens
from wardlight.llm.token_files import read_token_files, write_token_files
from wardlight.llm.tokenizing import TOKEN_ID_DTYPE
from wardlight.operators.ordering import with_position
from wardlight.session import checkpoint
from wardlight.sources.folder import Folder
from wardlight.sources.tables import read_table

MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    capacity: int = DEFAULT_SEQUENCE_CAPACITY,
) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    pieces = split_documents(
        read_table(spark, data_dir, "documents"), tokenizer, capacity
    )
    checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place_pieces(checkpoint(checksums), capacity)


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold)
    )
    return clusters.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = WINDOW_BYTES
) -> DataFrame:
    """Remove passages seen in earlier documents and summarize the removed and remaining text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return find_repeated_passages(documents, window).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def best_matches(
    spark: SparkSession, data_dir: str, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Find the top ``k`` matches for each embedding whose id is a multiple of ``query_step``."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors.filter(F.col("vec_id") % query_step == 0), vectors, k)


def document_licenses(
    spark: SparkSession, data_dir: str, min_coverage: float = 0.8
) -> DataFrame:
    """Detect the licenses in each document and report the template coverage of the best match."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), min_coverage=min_coverage
    )
    licenses = F.array_sort(F.array_distinct("matches.license")).alias("licenses")
    return scanned.select("doc_id", "license", "category", "coverage", licenses)


def source_mix(
    spark: SparkSession,
    data_dir: str,
    budget: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """Resample sources to their target weights and count the words sampled from each document."""
    documents = read_table(spark, data_dir, "documents")
    doc_stats = checkpoint(
        documents.select("doc_id", "source", *size_and_quality_columns())
    )
    mixed = mix_sources(
        doc_stats, assign_weights_round_robin(documents), budget, max_epochs, seed
    )
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, max_examples: int = TrainingConfig.max_examples
) -> DataFrame:
    """Train a quality classifier on the labelled training split and score all documents."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir)
    model = SubwordClassifier.fit(documents, labels, TrainingConfig(max_examples))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return model.score(documents).select("doc_id", _is_held_out(), "score", predicted)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 1024
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the token limit."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def rule_verdicts(
    spark: SparkSession,
    data_dir: str,
    max_failure_rate: float = QualityRules.max_failure_rate,
) -> DataFrame:
    """Apply the document- and host-level quality rules, using ``source`` as the host."""
    documents = read_table(spark, data_dir, "documents")
    flagged = apply_host_rules(
        documents, F.col("source"), QualityRules(max_failure_rate=max_failure_rate)
    )
    detail_columns = ("rule_failed", "host", "host_failure_rate", "host_failed")
    return flagged.select(
        "doc_id", *STATISTIC_COLUMNS, "base_failed", "kept", *detail_columns
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write token ids to binary shards, then read them back and list the documents they contain."""
    folder = Folder.for_job(spark, "token_shards", output)
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, end_id, tokenizer
    )
    n_tokens = (
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens")
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(folder).select("doc_id", "start", n_tokens, checksum)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality labels from a data directory, excluding the 20% held-out test split."""
    labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return labels.select("doc_id", F.col("quality").alias("label"))


def size_and_quality_columns() -> tuple[Column, Column]:
    """Return columns for word count and a quality weight that decays from 1 with symbol density."""
    n_words, n_symbol_runs = (
        F.zeroifnull(F.regexp_count("text", F.lit(pattern))).cast("long")
        for pattern in (WORD_PATTERN, "[#*$%&|<>]+")
    )
    return n_words.alias("size"), (1 / (1 + 9 * n_symbol_runs / (n_words + 1))).alias(
        "quality"
    )


def assign_weights_round_robin(
    documents: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS
) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = documents.select("source").distinct()
    ranked = with_position(sources, [], [F.asc_nulls_last("source")], "place")
    weight = F.lit(list(weights))[((F.col("place") - 1) % len(weights)).cast("int")]
    return ranked.select("source", weight.alias("weight"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")

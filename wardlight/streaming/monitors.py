"""Streaming data quality, drift and model metrics for incoming encounters and predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.functions.arithmetic import percent, ratio_or_zero
from wardlight.functions.dates import utc_date
from wardlight.functions.lookups import first_match
from wardlight.functions.outcome import has_valid_outcome
from wardlight.functions.probabilities import predicted_class, route_by_confidence
from wardlight.operators import support
from wardlight.operators.cohort import get_unlabelled_encounters
from wardlight.operators.counting import aggregate_per_column, with_column_totals
from wardlight.operators.prediction_log import is_correct, deduplicate_predictions
from wardlight.plans.preprocessing import RAW_SUPPORT_RULES
from wardlight.schema import (
    EARLY_CLASS,
    ENCOUNTER_SCHEMA,
    MISSING_MARKER,
    OUTCOME,
    PREDICTION_SCHEMA,
    text_columns,
)
from wardlight.sources.folder import Folder
from wardlight.sources.tables import (
    TEST_TABLE,
    TRAIN_TABLE,
    read_train,
    read_table_stream,
)
from wardlight.streaming.sinks import KeyedTable, finish, start, start_append_stream


def stream_quality_counters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running counts of missing values per outcome and column in ``counters``.

    Encounters without a valid outcome are grouped under ``missing`` or ``invalid`` and appended to
    ``quarantined_outcomes``.
    """
    folder = Folder.for_job(spark, "quality-counters", output)
    stream_df = read_table_stream(
        spark, data_dir, TRAIN_TABLE, ENCOUNTER_SCHEMA, files_per_batch
    )
    outcome = first_match(
        [(has_valid_outcome(), F.col(OUTCOME)), (F.isnull(OUTCOME), "missing")],
        "invalid",
    )
    string_columns = text_columns(stream_df)

    def is_missing_marker(name: str) -> Column:
        """Return whether the value equals the missing marker, or null if the value is null."""
        return (
            F.col(name) == MISSING_MARKER
            if name in string_columns
            else F.when(F.isnotnull(name), False)
        )

    row_count = F.count("*")
    null_count = F.count_if(F.isnull("value"))
    marker_count = F.count_if("value")
    counters_df = aggregate_per_column(
        stream_df.withColumn("outcome", outcome),
        {
            name: is_missing_marker(name)
            for name in stream_df.columns
            if name != OUTCOME
        },
        [
            row_count.alias("n"),
            null_count.alias("null_count"),
            marker_count.alias("marker_count"),
            percent(null_count + marker_count, row_count).alias("missing_pct"),
        ],
        by=["outcome"],
    ).select("outcome", "column_name", "n", "null_count", "marker_count", "missing_pct")

    table = KeyedTable(
        folder, "counters", counters_df.schema, ["outcome", "column_name"]
    )
    finish(
        table.follow(counters_df),
        start_append_stream(
            get_unlabelled_encounters(stream_df), folder, "quarantined_outcomes"
        ),
    )
    return table.read()


def stream_category_support(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count incoming encounters per fitted category to monitor drift from the training set.

    The first run persists the fitted ``support`` table and later runs reuse it, so the categories
    in ``category_counts`` remain stable across runs.
    """
    folder = Folder.for_job(spark, "category-drift", output)
    rules = RAW_SUPPORT_RULES
    if not folder.has("support/_fitted"):
        folder.write("support", support.fit_support(read_train(spark, data_dir), rules))
        folder.write_json("support/_fitted", {})
    support_df = folder.read("support")
    schema_ddl = (
        "feature string, category string, n long, unseen_rows long, train_share double"
    )
    keys = ["feature", "category"]
    table = KeyedTable(folder, "category_counts", StructType.fromDDL(schema_ddl), keys)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        comparison_df = support.compare_with_support(batch_df, support_df, rules)
        table.merge(
            _aggregate_category_counts(comparison_df), batch_id, _merge_category_counts
        )

    stream_df = read_table_stream(
        spark, data_dir, TEST_TABLE, ENCOUNTER_SCHEMA, files_per_batch
    )
    features_df = stream_df.select(*(rule.column for rule in rules))
    finish(
        start(features_df.writeStream.foreachBatch(update_counts), folder, table.name)
    )
    return table.read()


def _aggregate_category_counts(comparison_df: DataFrame) -> DataFrame:
    return (
        with_column_totals(comparison_df, [F.sum("train_rows").alias("train_total")])
        .groupBy(F.col("column_name").alias("feature"), "category")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("train_rows") == 0, F.col("n")).otherwise(0)).alias(
                "unseen_rows"
            ),
            ratio_or_zero(F.sum("train_rows"), F.max("train_total")).alias(
                "train_share"
            ),
        )
        .filter(F.col("n") > 0)
    )


def _merge_category_counts(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return (
        stored.unionByName(arrived)
        .groupBy("feature", "category", "train_share")
        .agg(F.sum("n").alias("n"), F.sum("unseen_rows").alias("unseen_rows"))
    )


def stream_daily_pilot_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each model's daily volume, alerts and accuracy in ``daily_metrics`` during a pilot.

    Each prediction is counted once, on its UTC scoring date, even if it is late or duplicated. No
    watermark is set, so deduplication state is retained in RocksDB for the duration of the pilot.
    """
    folder = Folder.for_job(spark, "pilot-metrics", output)
    stream_df = read_table_stream(
        spark, data_dir, "predictions", PREDICTION_SCHEMA, files_per_batch
    )
    predictions_df = deduplicate_predictions(
        stream_df,
        utc_date("scored_at").alias("score_date"),
        "label",
        predicted_class().alias("predicted"),
        (route_by_confidence() == "auto").alias("is_auto"),
    )
    correct_flag = is_correct().cast("int")
    daily_metrics_df = predictions_df.groupBy("model", "score_date").agg(
        F.count("*").alias("n"),
        F.count_if(F.isnull("predicted")).alias("failed_rows"),
        F.count_if(F.col("predicted") == EARLY_CLASS).alias("alerts"),
        F.count_if("is_auto").alias("auto_rows"),
        F.count(correct_flag).alias("labelled_rows"),
        F.avg(correct_flag).alias("accuracy"),
        F.avg(F.when(F.col("label") == EARLY_CLASS, correct_flag)).alias("recall_lt30"),
    )
    table = KeyedTable(
        folder, "daily_metrics", daily_metrics_df.schema, ["model", "score_date"]
    )
    finish(table.follow(daily_metrics_df, large_state=True))
    return table.read()

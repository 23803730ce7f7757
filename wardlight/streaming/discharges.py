"""Streaming inference on discharge records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.probabilities import confidence, route_by_confidence
from wardlight.models.linear import LinearModel
from wardlight.schema import EARLY_CLASS, ENCOUNTER_ID, ENCOUNTER_SCHEMA, OUTCOME
from wardlight.sources.folder import Folder
from wardlight.sources.tables import TEST_TABLE, read_table, read_table_stream
from wardlight.streaming.sinks import finish, start_append_stream


def stream_score_discharges(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming encounters with the saved linear model and append the results to ``scores``.

    Predicted early readmissions are flagged as alerts, and low-confidence predictions are routed
    to clinician review.
    """
    folder = Folder.for_job(spark, "discharges", output)
    model = LinearModel.from_table(read_table(spark, data_dir, "model_weights"))
    stream_df = read_table_stream(
        spark, data_dir, TEST_TABLE, ENCOUNTER_SCHEMA, files_per_batch
    )
    scores_df = model.score(stream_df.drop(OUTCOME)).select(
        ENCOUNTER_ID,
        "predicted",
        confidence().alias("confidence"),
        "p2",
        (F.col("predicted") == EARLY_CLASS).alias("is_alert"),
        route_by_confidence().alias("route"),
    )
    finish(start_append_stream(scores_df, folder, "scores"))
    return folder.read_or_empty("scores", scores_df.schema)

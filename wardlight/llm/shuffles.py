"""Keeping the shuffles of corpus-sized jobs even and short-lived."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlight.session import ARROW_BATCH_CONFIG, checkpoint, default_settings


def join_skewed_aggregate(
    rows: DataFrame, summary: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join rows to an aggregate of their keys, however many of them share one key.

    Adaptive execution splits a skewed partition only if both sides come straight from a shuffle.
    An aggregate does not, unless it is stored first.
    """
    return rows.join(checkpoint(summary), list(on))


def checkpoint_and_release(frame: DataFrame) -> DataFrame:
    """Store a frame of corpus-sized work, and hold no more memory and disk than that takes.

    Texts reach Python in small batches, and the shuffle files behind the frame are freed now rather
    than at some later clean-up.
    """
    with default_settings(frame.sparkSession, ARROW_BATCH_CONFIG):
        stored = checkpoint(frame)
    frame.rdd.cleanShuffleDependencies(blocking=True)
    return stored

"""Select the top feature contributions for each prediction, row by row and without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.lookups import name_at

# Effects sort by descending absolute contribution, with ties broken by feature index.
EFFECT_TYPE = "struct<sort_key:double,feature_no:int,contribution:double>"


def effect(feature_index: Column, contribution: Column) -> Column:
    """Build an ``EFFECT_TYPE`` struct from a feature's contribution."""
    return F.struct(
        (-F.abs(contribution)).alias("sort_key"),
        feature_index.alias("feature_no"),
        contribution.alias("contribution"),
    )


def constant_effect(feature_index: int, contribution: float) -> dict:
    """Build an ``EFFECT_TYPE`` dict from a constant contribution, for use with ``nested_literal``."""
    return {
        "sort_key": -abs(contribution),
        "feature_no": feature_index,
        "contribution": contribution,
    }


def explode_top_effects(
    df: DataFrame, effects: Column, feature_names: Sequence[str], top_n: int
) -> DataFrame:
    """Explode each row's ``top_n`` effects into ``driver_rank``, ``feature`` and ``contribution``."""
    top_effects = F.posexplode(F.slice(F.sort_array(effects), 1, top_n)).alias(
        "_place", "_effect"
    )
    return df.select("*", top_effects).select(
        *df.columns,
        (F.col("_place") + 1).alias("driver_rank"),
        name_at(feature_names, F.col("_effect.feature_no")).alias("feature"),
        "_effect.contribution",
    )

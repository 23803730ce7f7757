"""Categorical feature selection based on the output of ``association.run_chi_square_tests``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.lookups import first_match
from wardlight.operators.ordering import global_rank

ALPHA = 0.02
MIN_EFFECT_SIZE = 0.02
P_VALUE_DECIMALS = 6
EFFECT_DECIMALS = 4


def meets_selection_thresholds(
    alpha: float = ALPHA, min_effect: float = MIN_EFFECT_SIZE
) -> Column:
    """Return whether a feature is significant at ``alpha`` with Cramer's V above ``min_effect``."""
    return (F.col("p_value") < alpha) & (F.col("cramers_v") > min_effect)


def select_features(
    chi_square_df: DataFrame,
    alpha: float = ALPHA,
    min_effect: float = MIN_EFFECT_SIZE,
    max_features: int | None = None,
    protected: Sequence[str] = (),
) -> DataFrame:
    """Add a selection ``decision`` and an ``is_kept`` flag for each feature.

    ``protected`` features count towards ``max_features`` first and are always kept, even if they
    exceed it. Features that meet the thresholds are ``selected`` by descending effect size up to
    the limit, and marked ``over_cap`` beyond it. All others are marked ``failed``.
    """
    is_protected = F.col("feature").isin(*protected)
    meets_thresholds = meets_selection_thresholds(alpha, min_effect)
    rules = [(is_protected, "protected"), (~meets_thresholds, "failed")]
    if max_features is not None:
        effect_size = F.round("cramers_v", EFFECT_DECIMALS)
        rank = global_rank(
            is_protected.desc(), meets_thresholds.desc(), effect_size.desc(), "feature"
        )
        rules.append((rank > max_features, "over_cap"))
    return chi_square_df.withColumn(
        "decision", first_match(rules, "selected")
    ).withColumn("is_kept", F.col("decision").isin("protected", "selected"))


def get_dropped_features(selection_df: DataFrame) -> list[str]:
    """Return the names of the features that ``select_features`` did not keep."""
    return [
        row.feature
        for row in selection_df.filter(~F.col("is_kept")).select("feature").collect()
    ]


def threshold_sweep(
    chi_square_df: DataFrame, max_alpha_permille: int = 100, max_effect_pct: int = 30
) -> DataFrame:
    """Return the features kept for each combination of significance level and minimum effect size.

    P-values and effect sizes are rounded to their reported precision before comparison.
    """
    rounded_stats = F.struct(
        "feature",
        F.round("p_value", P_VALUE_DECIMALS).alias("p_value"),
        F.round("cramers_v", EFFECT_DECIMALS).alias("effect"),
    )
    alpha = F.col("alpha_permille") / 1000
    min_effect = F.col("min_v_pct") / 100
    passing_tests = F.filter(
        "tests", lambda test: (test.p_value < alpha) & (test.effect > min_effect)
    )
    return (
        chi_square_df.agg(F.sort_array(F.collect_list(rounded_stats)).alias("tests"))
        .withColumn(
            "alpha_permille", F.explode(F.sequence(F.lit(1), F.lit(max_alpha_permille)))
        )
        .withColumn("min_v_pct", F.explode(F.sequence(F.lit(1), F.lit(max_effect_pct))))
        .select(
            "alpha_permille",
            "min_v_pct",
            F.size(passing_tests).alias("n_kept"),
            passing_tests.feature.alias("kept_features"),
        )
    )

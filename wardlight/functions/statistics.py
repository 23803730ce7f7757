"""Statistical functions that are not built into Spark SQL."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_skewness(values: Column) -> Column:
    """Return a bias-corrected skewness aggregate: null for fewer than three values, 0 if constant."""
    n = F.count(values).cast("double")
    corrected = F.skewness(values) * F.try_divide(F.sqrt(n * (n - 1)), n - 2)
    return F.when(n >= 3, F.coalesce(corrected, F.lit(0.0)))


def pearson(a: str, b: str) -> list[Column]:
    """Return the ``n`` and ``correlation`` aggregates over rows where both columns are non-null.

    A constant column gives a null correlation, whereas Spark's ``corr`` fails in ANSI mode.
    """
    denominator = F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b))
    correlation = F.try_divide(F.regr_sxy(a, b), denominator)
    return [F.regr_count(a, b).alias("n"), correlation.alias("correlation")]


def chi_square_p_value(chi2: Column, dof: Column) -> Column:
    """Return the chi-square upper-tail probability, or 1 for zero degrees of freedom.

    Uses the regularised upper incomplete gamma function from Commons Math, which ships with Spark.
    """
    p_value = F.java_method(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        dof / 2.0,
        chi2 / 2.0,
    )
    return F.when(dof > 0, p_value.cast("double")).otherwise(1.0)


def apply_yates_correction(abs_diff: Column) -> Column:
    """Apply Yates's continuity correction to ``abs(observed - expected)``."""
    return F.greatest(abs_diff - 0.5, F.lit(0.0))

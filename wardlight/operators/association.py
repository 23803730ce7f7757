"""Association and correlation measures between features and the outcome, and between features.

Categorical columns are never one-hot encoded. Every statistic is computed from counts, and no
contingency table is collected into a single task, regardless of its cardinality.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.arithmetic import (
    sum_columns,
    all_not_null,
    to_indicator,
    ratio_or_zero,
)
from wardlight.functions.outcome import CLASS_COUNT_COLUMNS, class_counts
from wardlight.functions.statistics import chi_square_p_value, apply_yates_correction
from wardlight.operators.counting import (
    Columns,
    reindex_by_column_name,
    to_column_map,
    aggregate_per_column,
    value_counts,
    with_column_totals,
)
from wardlight.operators.joins import lookup_join
from wardlight.schema import (
    CLASSES,
    OUTCOME,
    OUTCOME_TAGS,
    get_numeric_columns,
    text_columns,
)
from wardlight.session import checkpoint
from wardlight.sources.tables import create_small_dataframe

# Number of Arrow batches a task processes at a time. Spark's default batch size is 10,000 rows.
BATCHES_PER_COUNT = 24

_CLASS_TOTAL_COLUMNS = tuple(f"total_{tag}" for tag in OUTCOME_TAGS)
_CORRELATION_COLUMNS = tuple(f"corr_{tag}" for tag in OUTCOME_TAGS)


def get_text_feature_columns(cohort: DataFrame) -> list[str]:
    """Return the names of the text columns, excluding the outcome."""
    return [name for name in text_columns(cohort) if name != OUTCOME]


def run_chi_square_tests(cohort: DataFrame, features: Sequence[str]) -> DataFrame:
    """Run a chi-square test of each text ``feature`` against the label and compute Cramér's V.

    Nulls are excluded per feature. Yates' continuity correction applies only to 2 × 2 tables.
    With fewer than two distinct values or outcomes, the statistic is 0 and the p-value is 1.
    """
    is_not_null = F.isnotnull("value")
    class_totals = [
        F.sum(F.when(is_not_null, F.col(name)).otherwise(0))
        for name in CLASS_COUNT_COLUMNS
    ]
    n_categories = F.count("value")
    n_outcomes = sum_columns(to_indicator(total > 0) for total in class_totals)
    min_dim_dof = F.greatest(F.least(n_categories, n_outcomes) - 1, F.lit(0))
    contingency_df = with_column_totals(
        value_counts(cohort, features, class_counts()),
        [
            *(
                total.alias(name)
                for total, name in zip(class_totals, _CLASS_TOTAL_COLUMNS)
            ),
            F.sum(F.when(is_not_null, F.col("n")).otherwise(0)).alias("rows"),
            n_categories.alias("n_categories"),
            min_dim_dof.alias("shorter_side"),
            F.when(min_dim_dof > 0, (n_categories - 1) * (n_outcomes - 1))
            .otherwise(0)
            .alias("dof"),
        ],
    )

    def chi_square_term(observed_col: str, class_total_col: str) -> Column:
        expected = ratio_or_zero(
            F.col("n").cast("double") * F.col(class_total_col), F.col("rows")
        )
        residual = F.abs(F.col(observed_col) - expected)
        residual = F.when(
            F.col("dof") == 1, apply_yates_correction(residual)
        ).otherwise(residual)
        return ratio_or_zero(residual * residual, expected)

    cell_terms = sum_columns(
        map(chi_square_term, CLASS_COUNT_COLUMNS, _CLASS_TOTAL_COLUMNS)
    )
    valid_terms = F.when(is_not_null & (F.col("dof") > 0), cell_terms)
    by_feature = contingency_df.groupBy(
        "column_name", "rows", "n_categories", "shorter_side", "dof"
    )
    results_df = by_feature.agg(F.sum(valid_terms).alias("chi2"))
    chi2 = F.col("chi2")
    return (
        reindex_by_column_name(results_df, features)
        .fillna(0)
        .select(
            F.col("column_name").alias("feature"),
            F.col("rows").alias("n"),
            "n_categories",
            "dof",
            chi2,
            chi_square_p_value(chi2, F.col("dof")).alias("p_value"),
            F.sqrt(ratio_or_zero(chi2, F.col("rows") * F.col("shorter_side"))).alias(
                "cramers_v"
            ),
        )
    )


def _count_value_pairs(strings_df: DataFrame) -> DataFrame:
    """Count co-occurrences of the non-null values ``a`` and ``b`` for each column ``pair`` index.

    Fourteen columns produce 105 pairs, so exploding would hash 210 strings per row. Instead, each
    task dictionary-encodes a chunk of rows once and counts pairs of integer codes.
    """

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_COUNT)):
            columns = []
            for column in pa.Table.from_batches(chunk).columns:
                encoded = column.dictionary_encode(
                    null_encoding="encode"
                ).combine_chunks()
                columns.append(
                    (encoded.indices.to_numpy().astype(np.int64), encoded.dictionary)
                )
            pairs = combinations_with_replacement(columns, 2)
            for pair_index, ((a_codes, a_values), (b_codes, b_values)) in enumerate(
                pairs
            ):
                cell_codes, counts = np.unique(
                    a_codes * len(b_values) + b_codes, return_counts=True
                )
                yield pa.record_batch(
                    {
                        "pair": np.full(len(cell_codes), pair_index, np.int32),
                        "a": a_values.take(cell_codes // len(b_values)),
                        "b": b_values.take(cell_codes % len(b_values)),
                        "count": counts,
                    }
                )

    return (
        strings_df.mapInArrow(count_chunks, "pair int, a string, b string, count long")
        .filter(all_not_null(["pair", "a", "b"]))
        .groupBy("pair", "a", "b")
        .agg(F.sum("count").alias("count"))
    )


def _build_symmetric_matrix(
    pair_stats_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Expand per-``pair`` rows to both column orders. Missing pairs get nulls and an ``n`` of 0."""
    cells = [
        {"column_a": a, "column_b": b, "pair": pair_index}
        for pair_index, pair in enumerate(
            combinations_with_replacement(column_names, 2)
        )
        for a, b in sorted({pair, pair[::-1]})
    ]
    grid_df = create_small_dataframe(
        pair_stats_df.sparkSession, cells, "column_a string, column_b string, pair int"
    )
    return (
        grid_df.join(F.broadcast(pair_stats_df), "pair", "left")
        .drop("pair")
        .fillna({"n": 0})
    )


def cramers_v_matrix(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute bias-corrected Cramér's V (Bergsma, 2013) for every ordered pair of columns.

    Each pair uses the ``n`` rows where neither is null. Only non-empty cells are counted, using
    χ²/n = Σ observed² / (row total × column total) − 1.
    """
    strings_df = frame.select(*(F.col(name).cast("string") for name in columns))
    cell_counts_df = checkpoint(_count_value_pairs(strings_df))
    a_totals_df = cell_counts_df.groupBy("pair", "a").agg(
        F.sum("count").alias("a_total")
    )
    share_of_a = F.col("count") / F.col("a_total")
    contingency_stats_df = (
        lookup_join(cell_counts_df, a_totals_df, ["pair", "a"], spread_by="b")
        .groupBy("pair", "b")
        .agg(
            F.sum("count").alias("b_total"),
            F.sum(F.col("count") * share_of_a).alias("squares"),
            F.sum(share_of_a).alias("a_shares"),
            F.max("a_total").alias("a_largest"),
        )
        .groupBy("pair")
        .agg(
            F.sum("b_total").alias("n"),
            F.round(F.sum("a_shares")).alias("a_values"),
            F.count("*").cast("double").alias("b_values"),
            F.max("a_largest").alias("a_largest"),
            F.max("b_total").alias("b_largest"),
            F.greatest(
                F.sum(F.col("squares") / F.col("b_total")) - 1, F.lit(0.0)
            ).alias("phi2"),
        )
    )
    pair_stats_df = contingency_stats_df.select(
        "pair", "n", _bias_corrected_cramers_v().alias("cramers_v")
    )
    return _build_symmetric_matrix(pair_stats_df, columns).fillna({"cramers_v": 0.0})


def _bias_corrected_cramers_v() -> Column:
    n = F.col("n").cast("double")
    r = F.col("a_values")
    k = F.col("b_values")
    phi2 = F.col("phi2")
    # All four cells of a 2 × 2 table have the same absolute residual, φ × scale.
    a, b = F.col("a_largest"), F.col("b_largest")
    scale = F.sqrt(a * (n - a) * b * (n - b)) / n
    yates_phi = F.try_divide(apply_yates_correction(F.sqrt(phi2) * scale), scale)
    phi2 = F.when((r == 2) & (k == 2), yates_phi**2).otherwise(phi2)

    numerator = F.greatest(phi2 * (n - 1) - (r - 1) * (k - 1), F.lit(0.0))
    denominator = F.least((r - 1) * (n - r), (k - 1) * (n - k))
    return F.sqrt(ratio_or_zero(numerator, denominator))


def pearson_matrix(frame: DataFrame, columns: Columns) -> DataFrame:
    """Compute the Pearson ``correlation`` for every ordered pair of columns.

    Each pair uses the ``n`` rows where neither is null. The correlation is null if either column
    is constant over those rows.
    """
    numeric_df = frame.select(
        *(v.cast("double").alias(name) for name, v in to_column_map(columns).items())
    )
    moments_df = checkpoint(_compute_pairwise_moments(numeric_df))
    # Shift by one chunk's mean so large values keep their precision and constants are exactly 0.
    origins_df = moments_df.groupBy("pair").agg(
        *(F.max_by(f"mean_{side}", "n").alias(f"origin_{side}") for side in "ab")
    )

    def comoment(x: str, y: str) -> Column:
        n = F.col("n")
        dx, dy = (F.col(f"mean_{side}") - F.col(f"origin_{side}") for side in (x, y))
        return F.sum(F.col(x + y) + n * dx * dy) - F.sum(n * dx) * F.sum(
            n * dy
        ) / F.sum(n)

    correlation = F.try_divide(
        comoment("a", "b"), F.sqrt(comoment("a", "a") * comoment("b", "b"))
    )
    pair_stats_df = (
        moments_df.join(F.broadcast(origins_df), "pair")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"), correlation.alias("correlation"))
    )
    return _build_symmetric_matrix(pair_stats_df, numeric_df.columns)


def _compute_pairwise_moments(numeric_df: DataFrame) -> DataFrame:
    """Compute ``n``, both means and the centred sums of products per chunk and column ``pair``.

    A single aggregation over nine columns would need about 500 buffer values, too many for Spark's
    code generation.
    """

    def mean_centre(values: np.ndarray) -> tuple[float, np.ndarray]:
        shifted = values - values[0]
        return values[0] + shifted.mean(), shifted - shifted.mean()

    def compute_chunk_moments(chunk: pa.Table) -> Iterator[dict]:
        columns = [
            (column.to_numpy(), column.is_valid().to_numpy())
            for column in chunk.columns
        ]
        for pair_index, ((a, a_valid), (b, b_valid)) in enumerate(
            combinations_with_replacement(columns, 2)
        ):
            if (both_valid := a_valid & b_valid).any():
                (mean_a, a), (mean_b, b) = mean_centre(a[both_valid]), mean_centre(
                    b[both_valid]
                )
                products = {"aa": a @ a, "ab": a @ b, "bb": b @ b}
                yield {
                    "pair": pair_index,
                    "n": len(a),
                    "mean_a": mean_a,
                    "mean_b": mean_b,
                    **products,
                }

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_COUNT)):
            if moments := list(compute_chunk_moments(pa.Table.from_batches(chunk))):
                yield pa.RecordBatch.from_pylist(moments)

    schema = "pair long, n long, mean_a double, mean_b double, aa double, ab double, bb double"
    return numeric_df.mapInArrow(process_batches, schema)


def class_correlations(cohort: DataFrame) -> DataFrame:
    """Correlate each numeric column and each category with each class indicator.

    ``influence_score`` is the sum of the three absolute correlations. A correlation is null if
    either variable is constant.
    """
    numeric_columns = [name for name in get_numeric_columns(cohort) if name != "label"]
    correlations_df = _point_biserial_correlations(cohort, numeric_columns).unionByName(
        _phi_correlations(cohort, get_text_feature_columns(cohort))
    )
    score = sum_columns(F.zeroifnull(F.abs(name)) for name in _CORRELATION_COLUMNS)
    return correlations_df.withColumn("influence_score", score)


def _point_biserial_correlations(
    cohort: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute point-biserial correlations from the difference between class and overall means."""
    value = F.col("value").cast("double")
    n = F.count(value)
    mean = F.avg(value)
    stddev = F.stddev_pop(value)
    aggs = [F.lit(None).cast("string").alias("category")]
    for k in CLASSES:
        class_value = F.when(F.col("label") == k, value)
        odds = F.try_divide(F.count(class_value), n - F.count(class_value))
        correlation = F.try_divide((F.avg(class_value) - mean) * F.sqrt(odds), stddev)
        aggs.append(correlation.alias(_CORRELATION_COLUMNS[k]))
    return reindex_by_column_name(aggregate_per_column(cohort, columns, aggs), columns)


def _phi_correlations(cohort: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute phi coefficients for each category's indicator. Nulls count as 0 in every indicator."""
    class_totals = [
        F.sum(n).cast("double").alias(name)
        for n, name in zip(CLASS_COUNT_COLUMNS, _CLASS_TOTAL_COLUMNS)
    ]
    contingency_df = with_column_totals(
        checkpoint(value_counts(cohort, columns, class_counts())),
        [F.sum("n").cast("double").alias("rows"), *class_totals],
    )
    n, total_rows = F.col("n"), F.col("rows")

    def phi(joint_count_col: str, class_total_col: str, output_col: str) -> Column:
        class_total = F.col(class_total_col)
        denominator = F.sqrt(
            n * (total_rows - n) * class_total * (total_rows - class_total)
        )
        return F.try_divide(
            total_rows * F.col(joint_count_col) - n * class_total, denominator
        ).alias(output_col)

    return contingency_df.filter(F.isnotnull("value")).select(
        "column_name",
        F.col("value").cast("string").alias("category"),
        *map(phi, CLASS_COUNT_COLUMNS, _CLASS_TOTAL_COLUMNS, _CORRELATION_COLUMNS),
    )

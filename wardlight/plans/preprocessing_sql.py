"""DuckDB reference queries for the preprocessing jobs."""

from wardlight.plans.common_sql import (
    TRAIN_TEST_CTE,
    INTEGER_COLUMNS,
    TEXT_FEATURES,
    render_per_column,
    melt,
)
from wardlight.schema import COUNT_COLUMNS

_STANDARDIZE_TEMPLATE = """(@ - (SELECT avg(@) FROM encounters))
    / (SELECT coalesce(nullif(stddev_pop(@), 0), 1) FROM encounters) AS @"""
STANDARDIZED_COUNTS = f"""
WITH {TRAIN_TEST_CTE}
SELECT dataset, encounter_id, {render_per_column(_STANDARDIZE_TEMPLATE, COUNT_COLUMNS)} FROM both_sets"""


def _skewness(column: str) -> str:
    return f"""CASE WHEN count({column}) < 3 THEN NULL WHEN min({column}) = max({column}) THEN 0
        ELSE skewness({column}) END"""


SKEW_AUDIT = f"""
WITH {TRAIN_TEST_CTE}, cells AS (
    SELECT *, if(dataset = 'train', value::DOUBLE, NULL) AS x, ln(1 + abs(x)) AS logged
    FROM ({melt("both_sets", COUNT_COLUMNS, "dataset")})
), measured AS (
    SELECT column_name AS feature, {_skewness("x")} AS skew_before,
        {_skewness("logged")} AS skew_logged, skew_before >= 1 AND min(value) >= 0 AS use_log
    FROM cells GROUP BY feature
)
SELECT feature, skew_before, if(use_log, skew_logged, skew_before) AS skew_after,
    if(use_log, 'log1p', 'none') AS transform_applied
FROM measured"""


def category_support_ctes(table: str, rules: list[tuple[str, int, int, str]]) -> str:
    """Build the ``mapped`` and ``donated`` CTEs, which collapse rare categories.

    ``mapped`` holds the category of each value in the columns covered by ``rules``. ``donated``
    also reassigns one training row to the fallback category if it would otherwise occur only in
    test. Each rule is a tuple of (column, minimum row count, maximum categories, fallback).
    """
    unpivot_sql = melt(
        table,
        [rule[0] for rule in rules],
        "dataset, encounter_id",
        "coalesce(@, 'nan')",
    )
    return f"""
    rules(column_name, minimum, top, fallback) AS (VALUES {", ".join(map(str, rules))}),
    ruled_cells AS ({unpivot_sql}),
    ranked AS (
        SELECT column_name, value, count(*) AS train_rows,
            row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS place
        FROM ruled_cells WHERE dataset = 'train' GROUP BY column_name, value
    ), mapped AS (
        SELECT *, if(train_rows >= minimum AND place <= top, value, fallback) AS category
        FROM ruled_cells JOIN rules USING (column_name) LEFT JOIN ranked USING (column_name, value)
    ), donated AS (
        SELECT * REPLACE (if(
            dataset = 'train'
            AND max(if(category = fallback, dataset, NULL)) OVER (PARTITION BY column_name) = 'test'
            AND 1 = row_number() OVER (
                PARTITION BY column_name, dataset ORDER BY place DESC, encounter_id
            ), fallback, category) AS category)
        FROM mapped
    )"""


RAW_SUPPORT_CTE = category_support_ctes(
    "both_sets",
    [
        ("medical_specialty", 30, 140, "medical_specialty_Other"),
        ("diag_1", 25, 180, "diag_1_Other"),
        ("payer_code", 1, 2**62, "payer_code_Other"),
    ],
)

SUPPORT_REPORT = f"""
WITH {TRAIN_TEST_CTE}, {RAW_SUPPORT_CTE}
SELECT column_name AS feature,
    count(DISTINCT value) FILTER (dataset = 'train') AS train_unique_before,
    count(DISTINCT category) FILTER (dataset = 'train') AS train_unique_after,
    count(DISTINCT value) FILTER (dataset = 'test') AS test_unique_before,
    count(DISTINCT category) FILTER (dataset = 'test') AS test_unique_after,
    count(*) FILTER (train_rows IS NULL) AS unseen_test_rows,
    count(*) FILTER (dataset = 'train' AND category = fallback) AS train_fallback_rows,
    count(*) FILTER (dataset = 'test' AND category = fallback) AS test_fallback_rows
FROM donated GROUP BY feature"""

FEATURE_NAMES = f"""
WITH features AS (
    SELECT DISTINCT column_name, value, column_name || '_' || coalesce(value, 'nan') AS raw_name
    FROM ({melt("encounters", TEXT_FEATURES)})
    UNION ALL SELECT name, NULL, name FROM unnest({INTEGER_COLUMNS[2:]}) AS numbers(name)
), based AS (
    SELECT raw_name, trim(regexp_replace(raw_name, '[^0-9A-Za-z_]+', '_', 'g'), '_') AS base,
        row_number() OVER (
            ORDER BY list_position({TEXT_FEATURES + INTEGER_COLUMNS}, column_name), value NULLS LAST
        ) - 1 AS feature_index
    FROM features
), named AS (
    SELECT feature_index, raw_name, concat_ws(
        '_', base, nullif(row_number() OVER (PARTITION BY base ORDER BY feature_index) - 1, 0)
    ) AS safe_name
    FROM based
)
SELECT *, count(*) OVER (PARTITION BY safe_name) > 1 AS still_clashes FROM named"""

_HIGH_CARDINALITY_COLUMNS = ["race", "age", "payer_code", "medical_specialty", "diag_1"]
POOLED_INDICATORS = f"""
WITH {TRAIN_TEST_CTE},
cells AS ({melt("both_sets", _HIGH_CARDINALITY_COLUMNS, "dataset, encounter_id", "coalesce(@, 'nan')")}),
levels AS (
    SELECT column_name, value, 100 * count(*) >= (SELECT count(*) FROM encounters)
        AND row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) <= 9
        AS frequent
    FROM cells WHERE dataset = 'train' GROUP BY column_name, value
), named AS (
    SELECT column_name, value, column_name || '_' || if(frequent, value, 'infrequent') AS name
    FROM levels
    QUALIFY value IS DISTINCT FROM min(value) FILTER (frequent) OVER (PARTITION BY column_name)
)
SELECT dataset, encounter_id,
    coalesce(list(name ORDER BY name) FILTER (name IS NOT NULL), []) AS active_categories
FROM cells LEFT JOIN named USING (column_name, value) GROUP BY dataset, encounter_id"""

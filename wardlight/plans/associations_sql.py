"""DuckDB reference queries for association statistics and feature selection, computed per cell."""

from collections.abc import Sequence

from wardlight.plans.common_sql import (
    COHORT_CTE,
    INTEGER_COLUMNS,
    LABEL_EXPR,
    TEXT_FEATURES,
    melt,
)
from wardlight.schema import COUNT_COLUMNS, OUTCOME_TAGS


def _chi_square(pairs_sql: str, group_by: str) -> str:
    """Build SQL for n, r, c and chi2 over each group's full r x c table of ``a`` against ``b``."""
    return f"""
    WITH observed AS (
        SELECT {group_by}, a, b, count(*) AS o FROM ({pairs_sql})
        WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL
    ), shapes AS (
        SELECT {group_by}, sum(o)::BIGINT AS n, count(DISTINCT a) AS r, count(DISTINCT b) AS c
        FROM observed GROUP BY ALL
    ), grid AS (
        SELECT {group_by}, n, r, c, a_total * b_total / n AS e,
            greatest(abs(coalesce(o, 0) - e) - if(r = 2 AND c = 2, 0.5, 0), 0) AS gap
        FROM shapes
        JOIN (SELECT {group_by}, a, sum(o) AS a_total FROM observed GROUP BY ALL) USING ({group_by})
        JOIN (SELECT {group_by}, b, sum(o) AS b_total FROM observed GROUP BY ALL) USING ({group_by})
        LEFT JOIN observed USING ({group_by}, a, b)
    )
    SELECT {group_by}, n, r, c, sum(gap * gap / e) AS chi2 FROM grid GROUP BY ALL"""


def independence_tests(melted_sql: str) -> str:
    """Build SQL for a chi-square test of each melted column against ``label``.

    The p-value is computed by series expansion.
    """
    pairs_sql = (
        f"SELECT column_name AS feature, value AS a, label AS b FROM ({melted_sql})"
    )
    return f"""
    SELECT feature, n, r AS n_categories, chi2, (r - 1) * (c - 1) AS dof,
        if(dof = 0, 0, sqrt(chi2 / (n * (least(r, c) - 1)))) AS cramers_v,
        if(dof = 0 OR chi2 = 0, 1, greatest(0, 1 - list_sum(list_transform(
            range((chi2 + 200)::BIGINT),
            lambda i: exp((dof / 2 + i) * ln(chi2 / 2) - chi2 / 2 - lgamma(dof / 2 + i + 1))
        )))) AS p_value,
        p_value < 0.02 AND cramers_v > 0.02 AS passes
    FROM ({_chi_square(pairs_sql, "feature")})"""


_TESTS_CTE = f"{COHORT_CTE}, tests AS ({independence_tests(melt('cohort', TEXT_FEATURES, 'label'))})"

CHI_SQUARE_TESTS = f"""
WITH {_TESTS_CTE}
SELECT feature, n, dof, chi2, round(tests.p_value, 6) AS p_value, cramers_v,
    tests.p_value < 0.02 AS is_significant, passes AS is_kept
FROM tests"""

SELECTED_FEATURES = f"""
WITH {_TESTS_CTE}, placed AS (
    SELECT *, feature IN ('gender', 'a1cresult') AS protected, row_number() OVER (
        PARTITION BY protected, passes ORDER BY round(cramers_v, 4) DESC, feature
    ) AS place
    FROM tests
)
SELECT feature, cramers_v, CASE WHEN protected THEN 'protected' WHEN NOT passes THEN 'failed'
        WHEN place <= 8 THEN 'selected' ELSE 'over_cap' END AS decision,
    decision IN ('protected', 'selected') AS is_kept
FROM placed"""

THRESHOLD_SWEEP = f"""
WITH {_TESTS_CTE}, swept AS (
    SELECT *, round(p_value, 6) < alpha_permille / 1000 AND round(cramers_v, 4) > min_v_pct / 100
        AS kept
    FROM (
        SELECT *, unnest(range(1, 31))::INT AS min_v_pct
        FROM (SELECT *, unnest(range(1, 101))::INT AS alpha_permille FROM tests)
    )
)
SELECT alpha_permille, min_v_pct, (count(*) FILTER (kept))::INT AS n_kept,
    coalesce(list(feature ORDER BY feature) FILTER (kept), []) AS kept_features
FROM swept GROUP BY 1, 2"""


def _column_pairs_sql(table: str, columns: Sequence[str], value: str) -> str:
    melted_sql = melt(table, columns, "encounter_id", value)
    return f"""
    SELECT x.column_name AS column_a, y.column_name AS column_b, x.value AS a, y.value AS b
    FROM ({melted_sql}) AS x JOIN ({melted_sql}) AS y USING (encounter_id)"""


_KEY_CATEGORIES = """race gender age payer_code medical_specialty admission_source_id
    diag_1 diag_2 diag_3 a1cresult insulin med_change diabetesmed readmitted""".split()
_CATEGORY_PAIRS = _column_pairs_sql("encounters", _KEY_CATEGORIES, "@::VARCHAR")

ASSOCIATION_MATRIX = f"""
SELECT column_a, column_b, n, if(n > 1 AND d > 0, sqrt(phi / d), 0) AS cramers_v FROM (
    SELECT *, nullif(n - 1, 0) AS m, greatest(chi2 / n - (r - 1) * (c - 1) / m, 0) AS phi,
        least(r - 1 - pow(r - 1, 2) / m, c - 1 - pow(c - 1, 2) / m) AS d
    FROM ({_chi_square(_CATEGORY_PAIRS, "column_a, column_b")})
)"""


def _correlation(a: str, b: str) -> str:
    return (
        f"CASE WHEN regr_sxx({a}, {b}) * regr_syy({a}, {b}) > 0 THEN corr({a}, {b}) END"
    )


CORRELATION_MATRIX = f"""
WITH variables AS (SELECT *, {LABEL_EXPR} AS readmitted_target FROM encounters)
SELECT column_a, column_b, count(a + b) AS n, {_correlation("a", "b")} AS correlation
FROM ({_column_pairs_sql("variables", [*COUNT_COLUMNS, "readmitted_target"], "@::DOUBLE")})
GROUP BY 1, 2"""

OUTCOME_CORRELATIONS = f"""
SELECT column_a AS column_name, n, correlation,
    (row_number() OVER (ORDER BY round(abs(correlation), 12) DESC NULLS LAST, column_a))::INT
        AS strength_rank
FROM ({CORRELATION_MATRIX}) WHERE column_b = 'readmitted_target' AND column_a != column_b"""


def feature_influence_sql(
    table: str, numeric_columns: Sequence[str], text_columns: Sequence[str]
) -> str:
    """Build SQL for the class correlations of a labelled table, using explicit one-hot encoding."""
    correlations = ", ".join(
        f"{_correlation('x', f'(label = {k})::INT')} AS corr_{tag}"
        for k, tag in enumerate(OUTCOME_TAGS)
    )
    return f"""
    SELECT column_name, category, {correlations},
        list_sum([0, abs(corr_no), abs(corr_gt30), abs(corr_lt30)]) AS influence_score
    FROM (
        WITH cells AS ({melt(table, text_columns, "label")})
        SELECT column_name, category, (value IS NOT DISTINCT FROM category)::DOUBLE AS x, label
        FROM cells JOIN (
            SELECT DISTINCT column_name, value AS category FROM cells WHERE value IS NOT NULL
        ) USING (column_name)
        UNION ALL SELECT column_name, NULL, value, label
        FROM ({melt(table, numeric_columns, "label", "@::DOUBLE")})
    ) GROUP BY 1, 2"""


FEATURE_INFLUENCE = f"WITH {COHORT_CTE} {feature_influence_sql('cohort', INTEGER_COLUMNS, TEXT_FEATURES)}"

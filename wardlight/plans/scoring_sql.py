"""DuckDB reference queries for the saved linear model's scores and per-term contributions."""

from wardlight.plans.common_sql import TEXT_FEATURES, render_per_column, melt
from wardlight.schema import COUNT_COLUMNS


def build_term_values_sql(table: str) -> str:
    """Build a query for the ``raw`` value and null-imputed ``x`` of each encounter and term."""
    unpivot_sql = melt(
        table, [*TEXT_FEATURES, *COUNT_COLUMNS], "encounter_id", "@::VARCHAR"
    )
    return f"""
    SELECT encounter_id, weights.*, CASE WHEN weights.column_name IS NULL THEN 1
            WHEN category IS NOT NULL THEN (value IS NOT DISTINCT FROM category)::INT
            WHEN weights.column_name IN {COUNT_COLUMNS} THEN try_cast(value AS DOUBLE) END AS raw,
        coalesce(raw, center) AS x
    FROM ({unpivot_sql} UNION ALL SELECT NULL, NULL, encounter_id FROM {table}) AS cells
    JOIN model_weights AS weights ON weights.column_name IS NOT DISTINCT FROM cells.column_name"""


SCORED_CTES = f"""terms AS ({build_term_values_sql("holdout_encounters")}), scored AS (
    SELECT encounter_id, {render_per_column("sum(w@ * (x - center) / spread) AS s@", "012")},
        {render_per_column("exp(s@ - greatest(s0, s1, s2)) AS e@", "012")},
        {render_per_column("e@ / (e0 + e1 + e2) AS p@", "012")},
        CASE greatest(s0, s1, s2) WHEN s0 THEN 0 WHEN s1 THEN 1 ELSE 2 END AS predicted
    FROM terms GROUP BY encounter_id
)"""

LINEAR_SCORES = f"""
WITH {SCORED_CTES}
SELECT encounter_id, p0, p1, p2, predicted, p1 + p2 AS readmission_score FROM scored"""

LINEAR_CONTRIBUTIONS = f"""
WITH {SCORED_CTES}, contributions AS (
    SELECT encounter_id, predicted, term,
        [w0, w1, w2][predicted + 1] * (x - background) / spread AS contribution
    FROM terms JOIN scored USING (encounter_id) JOIN (
        SELECT term, avg(x) AS background FROM ({build_term_values_sql("encounters")}) GROUP BY term
    ) USING (term)
    WHERE column_name IS NOT NULL
)
SELECT encounter_id,
    (row_number() OVER (PARTITION BY encounter_id ORDER BY abs(contribution) DESC, term))::INT
        AS driver_rank,
    predicted, term, contribution
FROM contributions QUALIFY driver_rank <= 10"""

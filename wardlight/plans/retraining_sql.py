"""DuckDB reference query for the drift report."""

from wardlight.plans.common_sql import TRAIN_TEST_CTE, melt
from wardlight.schema import COUNT_COLUMNS, ENCOUNTER_COLUMNS

COLUMN_DRIFT = f"""
WITH {TRAIN_TEST_CTE}, counted AS (
    SELECT column_name, value, column_name IN {COUNT_COLUMNS} AS is_count,
        count(*) FILTER (dataset = 'train') AS a, count(*) FILTER (dataset = 'test') AS b
    FROM ({melt("both_sets", ENCOUNTER_COLUMNS[2:], "dataset", "nullif(@::VARCHAR, '?')")})
    GROUP BY ALL
), gaps AS (
    SELECT column_name, is_count,
        abs(if(is_count, sum(a) OVER upto, a) / nullif(sum(a) OVER whole, 0)
            - if(is_count, sum(b) OVER upto, b) / nullif(sum(b) OVER whole, 0)) AS gap
    FROM counted WHERE NOT is_count OR value IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name),
        upto AS (PARTITION BY column_name ORDER BY try_cast(value AS BIGINT))
)
FROM (
    SELECT column_name,
        sum(if(value IS NULL, a, 0)) / nullif(sum(a), 0) AS train_missing_share,
        sum(if(value IS NULL, b, 0)) / nullif(sum(b), 0) AS test_missing_share,
        sum(if(value IS NOT NULL AND a = 0, b, 0))::BIGINT AS unseen_rows
    FROM counted GROUP BY column_name
) LEFT JOIN (
    SELECT column_name, if(is_count, max(gap), sum(gap) / 2) AS distance
    FROM gaps GROUP BY column_name, is_count
) USING (column_name)"""

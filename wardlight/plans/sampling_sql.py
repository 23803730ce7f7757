"""DuckDB reference query for class weights. Randomized jobs use property tests instead."""

from wardlight.plans.common_sql import COHORT_CTE

CLASS_WEIGHTS = f"""
WITH {COHORT_CTE}
SELECT encounter_id, label, (label > 0)::INT AS label_binary,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
        AS class_weight
FROM cohort"""

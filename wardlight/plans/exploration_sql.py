"""DuckDB SQL query for the feature influence table of the enriched cohort."""

from wardlight.plans import common_sql as common
from wardlight.plans.associations_sql import feature_influence_sql
from wardlight.plans.features_sql import COMORBIDITY_COLUMNS
from wardlight.schema import DRUG_COLUMNS

_DERIVED_NUMERIC_COLUMNS = (
    """has_circulatory has_respiratory has_kidney diabetes_complications
    med_adjusted_binary count_adjusted_up count_adjusted_down adj_med_ratio""".split()
)
_NUMERIC_COLUMNS = [
    name for name in common.INTEGER_COLUMNS if name != "admission_source_id"
]
_CATEGORICAL_COLUMNS = [*common.TEXT_FEATURES, "admission_source_id", "specialty_logic"]

ENRICHED_FEATURE_INFLUENCE = f"""
WITH {common.COHORT_CTE}, grouped AS (
    SELECT * REPLACE (
            {common.GROUPED_DIAGNOSES}, {common.PAYER_GROUP} AS payer_code,
            {common.FINE_SOURCE_GROUP} AS admission_source_id
        ),
        {common.SPECIALTY_GROUP} AS specialty_logic,
        {common.DOSE_CHANGED}::INT AS med_adjusted_binary,
        {common.count_drugs("contains(drug, 'Up')")} AS count_adjusted_up,
        {common.count_drugs("contains(drug, 'Down')")} AS count_adjusted_down
    FROM cohort {common.SPECIALTY_JOIN}
), enriched AS (
    SELECT * REPLACE ({common.render_per_column("if(@ = 'No', 'No', 'Yes') AS @", DRUG_COLUMNS)}),
        {COMORBIDITY_COLUMNS},
        (count_adjusted_up + count_adjusted_down) / nullif(num_medications, 0) AS adj_med_ratio
    FROM grouped
) {feature_influence_sql("enriched", _NUMERIC_COLUMNS + _DERIVED_NUMERIC_COLUMNS, _CATEGORICAL_COLUMNS)}"""

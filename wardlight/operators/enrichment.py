"""Clinical features of each encounter, as steps for ``DataFrame.transform``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions import care_context, medications, utilisation
from wardlight.functions.arithmetic import clipped_ratio, to_indicator
from wardlight.functions.diagnoses import disease_categories
from wardlight.functions.lookups import map_to_group
from wardlight.functions.text import cross_categories, fill_null, concat_sorted
from wardlight.operators.joins import lookup_join
from wardlight.schema import DIAGNOSIS_COLUMNS, ENCOUNTER_ID

MEDICATION_FEATURES = (
    "count_titrated_up",
    "count_titrated_down",
    "med_was_adjusted",
    "adjustment_intensity",
    "any_diabetes_medication",
    "insulin_active",
)


def group_diagnoses(
    frame: DataFrame, columns: Sequence[str] = DIAGNOSIS_COLUMNS
) -> DataFrame:
    """Replace diagnosis codes with their disease categories."""
    group_exprs = {name: F.col("_groups")[i] for i, name in enumerate(columns)}
    with_groups_df = frame.withColumn("_groups", disease_categories(F.array(*columns)))
    return with_groups_df.withColumns(group_exprs).drop("_groups")


def with_specialty_group(encounters: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add ``specialty_group`` from the lookup table, defaulting to ``Other_Unknown``."""
    joined_df = lookup_join(
        encounters, lookup_df, ["medical_specialty"], spread_by=ENCOUNTER_ID
    )
    specialty_group = fill_null("specialty_group", "Other_Unknown")
    return joined_df.select(
        *encounters.columns, specialty_group.alias("specialty_group")
    )


def with_medication_features(encounters: DataFrame) -> DataFrame:
    """Add the ``MEDICATION_FEATURES`` columns. Drug states must match exactly."""
    states = F.col("_drug_states")
    n_up, n_down = (
        medications.count_equal_to(states, state) for state in medications.DOSE_CHANGES
    )
    features = {
        "count_titrated_up": n_up,
        "count_titrated_down": n_down,
        "med_was_adjusted": to_indicator(n_up + n_down > 0),
        "adjustment_intensity": clipped_ratio(n_up + n_down, F.col("num_medications")),
        "any_diabetes_medication": to_indicator(
            medications.any_equal_to(states, medications.PRESCRIBED_STATES)
        ),
        "insulin_active": to_indicator(
            F.col("insulin").isin(*medications.PRESCRIBED_STATES)
        ),
    }
    with_states_df = encounters.withColumn("_drug_states", medications.drug_states())
    return with_states_df.withColumns(features).drop("_drug_states")


def with_burden_features(encounters: DataFrame) -> DataFrame:
    """Add the age band and five numeric features for disease burden and treatment intensity."""
    return encounters.withColumns(
        {
            "age_band": F.trim("age"),
            "med_was_adjusted": to_indicator(medications.has_dose_change(trim=True)),
            "num_prev_visits": utilisation.prior_visits(),
            "intensity_of_care": utilisation.intensity_of_care(),
            "lab_med_ratio": utilisation.lab_med_ratio(),
            "is_a1c_high": to_indicator(care_context.a1c_group() == "High"),
        }
    )


def specialty_by_age(specialty_column: str = "medical_specialty") -> Column:
    """Return the feature cross of specialty and age band, filling nulls with ``Unknown``."""
    return cross_categories(
        fill_null(specialty_column, "Unknown"), fill_null("age", "Unknown")
    )


def interaction_columns() -> dict[str, Column]:
    """Return the three interaction features. Requires the 0/1 ``med_was_adjusted`` column."""
    med_change = map_to_group(
        F.col("med_was_adjusted"), {"MedAdjusted": [1], "NoMedChange": [0]}, None
    )
    codes = [
        F.replace(fill_null(name, "Missing"), F.lit(" ")) for name in DIAGNOSIS_COLUMNS
    ]
    return {
        "age_specialty_interaction": specialty_by_age(),
        "a1c_med_interaction": cross_categories(
            fill_null("a1cresult", "None"), med_change
        ),
        "comorbidity_interaction": concat_sorted(codes, "_"),
    }


def with_diagnosis_combination(
    encounters: DataFrame, top_n: int = 20, reference_df: DataFrame | None = None
) -> DataFrame:
    """Add ``diag_combination``, the set of diagnoses of each encounter.

    Sets outside the ``top_n`` most frequent become ``Other_Combination``. Frequencies are computed
    on ``reference_df`` if given, otherwise on ``encounters``.
    """
    combination = concat_sorted(DIAGNOSIS_COLUMNS, " + ", distinct=True).alias(
        "_combination"
    )
    top_combinations_df = (
        (encounters if reference_df is None else reference_df)
        .groupBy(combination)
        .count()
        .orderBy(F.desc("count"), "_combination")
        .limit(top_n)
    )
    is_frequent = F.col("_combination").isin(
        [row[0] for row in top_combinations_df.collect()]
    )
    return (
        encounters.select("*", combination)
        .withColumn("diag_combination", F.when(is_frequent, F.col("_combination")))
        .fillna({"diag_combination": "Other_Combination"})
        .drop("_combination")
    )

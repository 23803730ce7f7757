"""Healthcare utilisation features for an encounter. Denominators are clipped to a minimum of 1."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.arithmetic import sum_columns, clipped_ratio

PRIOR_VISIT_COLUMNS = ("number_outpatient", "number_emergency", "number_inpatient")


def prior_visits() -> Column:
    """Return the total number of visits in the preceding year, treating null counts as 0."""
    return sum_columns(F.zeroifnull(name).cast("long") for name in PRIOR_VISIT_COLUMNS)


def intensity_of_care() -> Column:
    """Return the number of lab tests and procedures per day in hospital."""
    total_procedures = F.col("num_lab_procedures").cast("double") + F.col(
        "num_procedures"
    )
    return clipped_ratio(total_procedures, F.col("time_in_hospital"))


def lab_med_ratio() -> Column:
    """Return the number of lab tests per medication."""
    return clipped_ratio(F.col("num_lab_procedures"), F.col("num_medications"))


def procedure_diversification() -> Column:
    """Return the number of procedures per diagnosis."""
    return clipped_ratio(F.col("num_procedures"), F.col("number_diagnoses"))


def care_ratios() -> dict[str, Column]:
    """Return the three utilisation ratios, keyed by feature name."""
    return {
        "intensity_of_care": intensity_of_care(),
        "lab_med_ratio": lab_med_ratio(),
        "procedure_diversification": procedure_diversification(),
    }

"""Column names, outcome classes and input table schemas."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ENCOUNTER_ID = "encounter_id"
PATIENT_ID = "patient_nbr"
OUTCOME = "readmitted"
ID_COLUMNS = (ENCOUNTER_ID, PATIENT_ID)
REQUIRED_COLUMNS = (*ID_COLUMNS, OUTCOME)

# Outcome values in class index order, and the corresponding tags used in column names.
OUTCOMES = ("NO", ">30", "<30")
OUTCOME_TAGS = ("no", "gt30", "lt30")
CLASSES = (0, 1, 2)
EARLY_CLASS = 2

MISSING_MARKER = "?"

# Array column in encoded tables that lists the one-hot indicators set to 1.
ACTIVE_CATEGORIES = "active_categories"

COUNT_COLUMNS = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
)
CODE_COLUMNS = ("admission_type_id", "discharge_disposition_id", "admission_source_id")
DIAGNOSIS_COLUMNS = ("diag_1", "diag_2", "diag_3")

# Diabetes drugs; each column holds No, Steady, Up or Down.
DRUG_COLUMNS = (
    "metformin",
    "repaglinide",
    "nateglinide",
    "chlorpropamide",
    "glimepiride",
    "acetohexamide",
    "glipizide",
    "glyburide",
    "tolbutamide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "miglitol",
    "troglitazone",
    "tolazamide",
    "examide",
    "citoglipton",
    "insulin",
    "glyburide_metformin",
    "glipizide_metformin",
    "glimepiride_pioglitazone",
    "metformin_rosiglitazone",
    "metformin_pioglitazone",
)

ENCOUNTER_COLUMNS = (
    *ID_COLUMNS,
    "race",
    "gender",
    "age",
    "weight",
    *CODE_COLUMNS,
    "time_in_hospital",
    "payer_code",
    "medical_specialty",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    *DIAGNOSIS_COLUMNS,
    "number_diagnoses",
    "max_glu_serum",
    "a1cresult",
    *DRUG_COLUMNS,
    "med_change",
    "diabetesmed",
    OUTCOME,
)

_NUMBER_TYPES = {
    **dict.fromkeys(ID_COLUMNS, LongType()),
    **dict.fromkeys(CODE_COLUMNS + COUNT_COLUMNS, IntegerType()),
}
ENCOUNTER_SCHEMA = StructType(
    [
        StructField(name, _NUMBER_TYPES.get(name, StringType()))
        for name in ENCOUNTER_COLUMNS
    ]
)

EXTRACT_LINE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("exported_at", TimestampType()),
        StructField("line_text", StringType()),
    ]
)

PROBABILITY_COLUMNS = ("p0", "p1", "p2")
PREDICTION_SCHEMA = StructType(
    [
        StructField(ENCOUNTER_ID, LongType()),
        StructField("model", StringType()),
        StructField("scored_at", TimestampType()),
        StructField("label", IntegerType()),
        *(StructField(name, DoubleType()) for name in PROBABILITY_COLUMNS),
    ]
)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]

"""ICD-9 diagnosis codes grouped into disease categories."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.arithmetic import to_indicator
from wardlight.functions.lookups import first_match

NO_DIAGNOSIS = "no_diag"

# Inclusive ICD-9 code ranges and their disease categories.
ICD9_CATEGORIES = (
    (1, 139, "Infectious_Parasitic"),
    (140, 239, "Neoplasms"),
    (240, 249, "Endocrine_Metabolic_Other"),
    (250, 250, "Diabetes"),
    (251, 279, "Endocrine_Metabolic_Other"),
    (280, 289, "Blood_Diseases"),
    (290, 319, "Mental_Disorders"),
    (320, 389, "Nervous_System"),
    (390, 459, "Circulatory"),
    (460, 519, "Respiratory"),
    (580, 629, "Genitourinary"),
    (800, 999, "Injury_Poisoning"),
)

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def disease_categories(codes: Column) -> Column:
    """Map each code in an array to its disease category, which is never null.

    Codes that fall between two ranges, such as 250.83, map to ``Other``.
    """
    return F.zip_with(codes, F.transform(codes, _parse_numeric_code), _categorize_code)


def disease_category(code: Column) -> Column:
    """Map a single code to its disease category. See ``disease_categories``."""
    return disease_categories(F.array(code))[0]


def _parse_numeric_code(code: Column) -> Column:
    """Parse a decimal code as a double. A plain cast would accept malformed codes like ``1d``."""
    return F.when(code.rlike(_DECIMAL_PATTERN), code.try_cast("double"))


def _categorize_code(code: Column, number: Column) -> Column:
    range_rules = [
        (number.between(low, high), name) for low, high, name in ICD9_CATEGORIES
    ]
    is_missing = code.isNull() | (F.trim(code) == NO_DIAGNOSIS)
    is_supplemental = code.substr(1, 1).isin("E", "V", "e", "v")
    return first_match(
        [
            *range_rules,
            (is_missing, "None"),
            (is_supplemental, "External_Supplemental"),
        ],
        "Other",
    )


def comorbidities(group_columns: Sequence[str]) -> dict[str, Column]:
    """Return 0/1 flags for the high-risk diseases among an encounter's disease categories."""

    def has_category(category: str) -> Column:
        return F.lit(category).isin(*map(F.col, group_columns))

    has_circulatory = has_category("Circulatory")
    has_kidney = has_category("Genitourinary")
    return {
        "has_circulatory": to_indicator(has_circulatory),
        "has_respiratory": to_indicator(has_category("Respiratory")),
        "has_kidney": to_indicator(has_kidney),
        "diabetes_complications": to_indicator(
            has_category("Diabetes") & (has_circulatory | has_kidney)
        ),
    }

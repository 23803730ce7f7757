"""Category groupings for admission type, admission source, payer and A1C result."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.arithmetic import any_of
from wardlight.functions.lookups import first_match, map_to_group

# Admission type codes by group.
ADMISSION_TYPES = {"Emergency": (1,), "Urgent": (2,), "Elective": (3,)}

# Admission source codes by group. The minor groups are reported, but too small to model.
ADMISSION_SOURCES = {
    "Physician_Referral": (1, 2, 3),
    "Transfer_Hospital": (4, 5, 6, 10, 18, 22, 25),
    "Emergency_Room": (7,),
    "Court_Law": (8, 9),
    "Transfer_Facility": (11, 12, 13, 14),
}
MINOR_ADMISSION_SOURCES = ("Court_Law", "Transfer_Facility")

# Substrings of the upper-cased payer code by insurance group. The first matching group is used.
PAYER_CODE_SUBSTRINGS = {
    "Medicare": ("MC", "MEDICARE"),
    "Medicaid": ("MD", "MEDICAID"),
    "Commercial": ("BC", "BLUE", "HM", "COMMERCIAL", "PO", "UN"),
    "Self_Pay": ("SP", "SELF"),
}

# A1C test results by level.
A1C_LEVELS = {"Normal": ("Norm",), "High": (">7", ">8")}


def admission_type_group() -> Column:
    """Map ``admission_type_id`` to its group."""
    return map_to_group(F.col("admission_type_id"), ADMISSION_TYPES, "Other_Admission")


def admission_source_group(keep_minor: bool = False) -> Column:
    """Map ``admission_source_id`` to its group. Minor groups become ``Other_Source`` unless kept."""
    groups = {
        name: codes
        for name, codes in ADMISSION_SOURCES.items()
        if keep_minor or name not in MINOR_ADMISSION_SOURCES
    }
    return map_to_group(F.col("admission_source_id"), groups, "Other_Source")


def payer_group() -> Column:
    """Map ``payer_code`` to its insurance group, ignoring case."""
    code = F.coalesce(F.upper("payer_code"), F.lit("UNKNOWN"))
    substring_rules = [
        (any_of(map(code.contains, substrings)), name)
        for name, substrings in PAYER_CODE_SUBSTRINGS.items()
    ]
    return first_match(
        [(code == "UNKNOWN", "Unknown"), *substring_rules], "Other_Insurance"
    )


def a1c_group() -> Column:
    """Map ``a1cresult`` to its level. Null and unrecognised values become ``Not_Tested``."""
    return map_to_group(F.col("a1cresult"), A1C_LEVELS, "Not_Tested")

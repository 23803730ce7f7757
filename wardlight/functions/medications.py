"""Features derived from an encounter's drug columns.

The columns are processed as one array. A separate expression per drug and feature would make
the generated methods too large for the JVM to compile.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.arithmetic import sum_columns, any_of
from wardlight.schema import DRUG_COLUMNS

DOSE_CHANGES = ("Up", "Down")
PRESCRIBED_STATES = ("Up", "Down", "Steady")
NOT_PRESCRIBED = "No"


def drug_states(trim: bool = False) -> Column:
    """Return an array of the drug column values other than ``No``, typically one or two."""
    drugs = map(F.trim, DRUG_COLUMNS) if trim else DRUG_COLUMNS
    return F.array_remove(F.array(*drugs), NOT_PRESCRIBED)


def count_equal_to(states: Column, target: str) -> Column:
    """Count the ``drug_states`` equal to ``target``."""
    return F.size(states) - F.size(F.array_remove(states, target))


def any_equal_to(states: Column, targets: Sequence[str]) -> Column:
    """Return whether any of the ``drug_states`` is in ``targets``. Never null."""
    return any_of(F.array_contains(states, state) for state in targets).eqNullSafe(True)


def count_containing(states: Column, substring: str) -> Column:
    """Count the ``drug_states`` containing ``substring``. ``Up/Down`` matches both directions."""
    return F.size(F.filter(states, lambda state: state.contains(substring)))


def changes_per_medication(states: Column) -> Column:
    """Divide the dose change count by ``num_medications``. Null if the denominator is 0 or null."""
    change_count = sum_columns(
        count_containing(states, direction) for direction in DOSE_CHANGES
    )
    return F.try_divide(change_count, F.col("num_medications"))


def has_dose_change(trim: bool = False) -> Column:
    """Return whether the dose of any drug was increased or decreased. Never null."""
    return F.arrays_overlap(drug_states(trim), F.lit(list(DOSE_CHANGES))).eqNullSafe(
        True
    )


def is_possibly_prescribed(drug: Column) -> Column:
    """Return true for any drug value other than ``No``, including null."""
    return ~drug.eqNullSafe(NOT_PRESCRIBED)

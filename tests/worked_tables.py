"""Synthetic test tables small enough to compute every expected result by hand."""

from datetime import UTC, datetime
from math import log
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import csv_line, make_encounter, write_train_test_tables, write_table
from wardlight.schema import ENCOUNTER_COLUMNS, EXTRACT_LINE_SCHEMA, PREDICTION_SCHEMA

# The encounter tables are transposed: one column per line, with a dash for null.
TRAIN = """
encounter_id         1      2       3       4      5     6      7
patient_nbr          1      2       3       4      4     6      7
readmitted           NO     NO      NO      >30    >30   <30    no
race                 A      A       A       B      B     B      ?
gender               F      F       F       M      M     -      M
age                  young  young   old     old    old   old    old
admission_type_id    1      1       1       2      2     3      9
admission_source_id  7      7       1       8      4     7      7
payer_code           MC     MC      ?       SP     -     BC     MC
medical_specialty    Heart  Heart   ?       Heart  -     Heart  Heart
time_in_hospital     1      2       3       4      5     6      21
num_lab_procedures   10     10      20      30     30    50     -
num_procedures       0      0       1       2      0     4      0
num_medications      2      2       4       4      0     5      1
number_diagnoses     2      3       1       3      2     3      2
diag_1               250    428     250.83  V57    428   ?      428
diag_2               428    250     ?       486    428   428    250
diag_3               ?      ?       ?       585    -     428    ?
a1cresult            Norm   -       -       >7     >8    >8     -
insulin              No     Steady  No      Up     Up    Down   No
metformin            No     No      No      No     Down  No     No
med_change           No     No      No      Ch     Ch    ?      No
"""
TEST = """
encounter_id         7   11   12   13  14
patient_nbr          7   4    12   13  13
readmitted           NO  >30  <30  NO  >30
race                 A   B    C    ?   -
payer_code           MC  MC   WC   SP  MC
time_in_hospital     6   6    14   -   4
"""

LATE_EVENING_TIMESTAMP = datetime(2024, 1, 1, 23, 30, tzinfo=UTC)

# Model a has ties, a duplicate, an unlabelled row and an unscored row. Model b never predicts class 2.
PREDICTIONS = [
    ("a", 7, 0, 1.0, 0.0, 0.0),
    ("a", 11, 1, 0.5, 0.25, 0.25),
    ("a", 12, 2, 0.0, 0.25, 0.75),
    ("a", 12, 2, 0.0, 0.25, 0.75),
    ("a", 13, 0, 0.5, 0.5, 0.0),
    ("a", 14, 1, 0.25, 0.625, 0.125),
    ("a", 15, None, 0.0, 0.125, 0.875),
    ("a", 16, 0, None, None, None),
    ("b", 7, 0, 0.75, 0.25, 0.0),
    ("b", 12, 2, 0.5, 0.125, 0.375),
]

HEADER = ",".join(ENCOUNTER_COLUMNS)
DELIVERIES = {
    1: [
        HEADER,
        *(csv_line(make_encounter(encounter_id)) for encounter_id in (21, 22, 23)),
        csv_line(make_encounter(24, race="A, B"), age="N/A"),
        csv_line(make_encounter(25, readmitted="<30")),
        csv_line(make_encounter(26), time_in_hospital="3 days"),
        csv_line(make_encounter(27), encounter_id=""),
        "28,28",
    ],
    2: [HEADER, csv_line(make_encounter(21, readmitted=">30"))],
    3: [HEADER.replace("readmitted", "ward"), csv_line(make_encounter(29))],
}
CODEBOOK = [
    "admission_type_id,description",
    "1,Emergency",
    '2," Urgent, by day "',
    "3,NULL",
    ",",
    "admission_source_id,description",
    "7,Emergency Room",
]

SMALL_TABLES = {
    "codebook_lines": {"line_no": range(1, len(CODEBOOK) + 1), "line_text": CODEBOOK},
    "specialty_groups": {
        "medical_specialty": ["Heart"],
        "specialty_group": ["Cardiology"],
    },
    "fold_predictions": {
        "encounter_id": [1, 2, 3, 4] * 2,
        "model": ["a"] * 4 + ["a_tuned"] * 4,
        "fold": [0, 0, 1, 1] * 2,
        "label": [0, 2, 0, 2] * 2,
        "predicted": [0, 2, 0, 0] + [0, 2, 0, 2],
    },
    # Baseline odds are 2:1:1. Race B multiplies class 1 odds by 5; two extra days double class 2 odds.
    "model_weights": {
        "term": ["intercept", "days", "race=B"],
        "column_name": [None, "time_in_hospital", "race"],
        "category": [None, None, "B"],
        "center": [0.0, 6.0, 0.0],
        "spread": [1.0, 2.0, 1.0],
        "w0": [log(2), 0.0, 0.0],
        "w1": [0.0, 0.0, log(5)],
        "w2": [0.0, log(2), 0.0],
    },
}


def _parse_encounters(table_text: str) -> list[dict]:
    names, *rows = zip(*map(str.split, table_text.strip().splitlines()))
    defaults = make_encounter(0)

    def parse_cell(name: str, cell: str):
        return None if cell == "-" else type(defaults[name])(cell)

    return [
        defaults | {name: parse_cell(name, cell) for name, cell in zip(names, row)}
        for row in rows
    ]


def write_example_tables(data_dir: Path) -> str:
    """Write all example tables and return the data directory path."""
    lines = [
        dict(
            zip(
                EXTRACT_LINE_SCHEMA.names,
                (file_id, line_no, LATE_EVENING_TIMESTAMP.replace(day=file_id), text),
            )
        )
        for file_id, file_lines in DELIVERIES.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    prediction_columns = (
        "scored_at",
        "model",
        "encounter_id",
        "label",
        "p0",
        "p1",
        "p2",
    )
    predictions = [
        dict(zip(prediction_columns, (LATE_EVENING_TIMESTAMP, *row)))
        for row in PREDICTIONS
    ]
    write_table(data_dir / "extract_lines.parquet", lines, EXTRACT_LINE_SCHEMA)
    write_table(data_dir / "predictions.parquet", predictions, PREDICTION_SCHEMA)
    for name, columns in SMALL_TABLES.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return write_train_test_tables(
        data_dir, _parse_encounters(TRAIN), _parse_encounters(TEST)
    )

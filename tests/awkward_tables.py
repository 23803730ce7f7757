"""A full set of small edge-case input tables: nulls, ties, hot keys, extremes and malformed text.

All data is synthetic, and the text is intentionally corrupted.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa

from tests.helpers import csv_line, make_encounter, write_train_test_tables, write_table
from wardlight.schema import (
    COUNT_COLUMNS,
    DIAGNOSIS_COLUMNS,
    ENCOUNTER_COLUMNS,
    EXTRACT_LINE_SCHEMA,
    PREDICTION_SCHEMA,
)

HEADER = ",".join(ENCOUNTER_COLUMNS)
MIDNIGHT = datetime(2025, 3, 3, tzinfo=UTC)
INT32_MAX = 2**31 - 1
PLACEHOLDER_PATIENT_ID = 9

EDGE_CASE_DIAGNOSIS_CODES = [
    *"250 250.83 139.5 139 140 249.5 +460 .5 999. 4.28E+02 1e999 -5 E909 v57 1d 41O 0x1A".split(),
    *[
        "NaN",
        "Infinity",
        "4_1",
        "４２８",
        " V12",
        " 414",
        "486 ",
        "\t414",
        "4 14",
        "427,31",
    ],
    *["no_diag", " no_diag ", "?", "?", "?", "", "nan", "diag_1_Other", None],
]
EDGE_CASE_DRUG_STATES = ["No"] * 3 + [
    "Steady",
    "Up",
    "Down",
    " Up",
    "No ",
    "no",
    "Up/Down",
    "?",
    "",
    None,
]
EDGE_CASE_AGES = [
    "[60-70)",
    " [70-80)",
    "(70 80]",
    "70_80_1",
    "band_[70-80)",
    "?",
    None,
]
EDGE_CASE_SPECIALTIES = ["heart", 'Burns, "acute"', "外科", "?", "note " * 400, None]
COLUMN_VALUE_CHOICES = {
    "race": ["GroupA"] * 6 + ["groupa", "?", None, "nan", "", "～", "\U0001f600"],
    "gender": ["Male", "Female", None],
    "age": ["[70-80)"] * 4 + EDGE_CASE_AGES,
    "weight": ["?", "?", ">200", None],
    "admission_type_id": [1, 1, 2, 3, 9, None],
    "discharge_disposition_id": [1, 2, 3, 77, None],
    "admission_source_id": [1, 4, 7, 8, 11, 25, 26, None],
    "payer_code": [
        "MC",
        "md/mc",
        "medicaid",
        "unknown",
        "UNKNOWN ",
        "self",
        "un",
        "?",
        "",
        None,
    ],
    "medical_specialty": ["Heart"] * 8 + EDGE_CASE_SPECIALTIES,
    "max_glu_serum": [None, None, ">300"],
    "a1cresult": [None, None, "Norm", ">7", ">8", "norm", "?", "Missing", "None"],
    "metformin": EDGE_CASE_DRUG_STATES,
    "insulin": EDGE_CASE_DRUG_STATES,
    "acarbose": ["No"] * 150 + ["Steady"],
    "med_change": ["Ch", "No"],
    "diabetesmed": ["Yes", "No"],
    "readmitted": ["NO"] * 9 + [">30"] * 5 + ["<30"] * 3 + ["no", "> 30", "?", None],
}


def make_edge_case_encounter(rng: random.Random, encounter_id: int) -> dict:
    encounter = make_encounter(
        encounter_id,
        **{name: rng.choice(choices) for name, choices in COLUMN_VALUE_CHOICES.items()},
    )
    encounter["patient_nbr"] = rng.choice(
        [PLACEHOLDER_PATIENT_ID, encounter_id, encounter_id % 50]
    )
    for name in COUNT_COLUMNS:
        encounter[name] = rng.choice([0, 0, 0, 1, 1, 2, 3, 3, 9, 40, None])
    if rng.random() < 0.01:
        encounter |= {"num_lab_procedures": INT32_MAX, "number_outpatient": INT32_MAX}
    if rng.random() < 0.02:
        encounter |= {"time_in_hospital": -2, "num_medications": -1}
    encounter["number_emergency"] = 4
    use_common_codes = rng.random() < 0.4
    for name, common_code in zip(
        DIAGNOSIS_COLUMNS, rng.sample(["250", "414", "599"], 3)
    ):
        encounter[name] = (
            common_code if use_common_codes else rng.choice(EDGE_CASE_DIAGNOSIS_CODES)
        )
    # Non-null for only two outcome classes, so that its contingency table is 2x2.
    encounter["miglitol"] = (
        rng.choice(["No", "Up"]) if encounter["readmitted"] != "<30" else None
    )
    return encounter


def make_malformed_lines(encounter: dict) -> list[str | None]:
    valid_line = csv_line(encounter)
    numbers = [
        "3 days",
        " 3",
        "3.0",
        "+3",
        "-0",
        "007",
        '"3"',
        "２",
        "2147483648",
        '"NA"',
        "?",
    ]
    texts = [
        '"open',
        '"a,""b"""',
        '""',
        '"None"',
        " None",
        "5'11\"",
        '"a"b',
        "a\\",
        "#N/A N/A",
    ]
    return [
        *[
            None,
            "",
            HEADER,
            valid_line[:40],
            valid_line + ",",
            valid_line.replace(",", ";"),
        ],
        *(csv_line(encounter, time_in_hospital=number) for number in numbers),
        *(csv_line(encounter, race=text) for text in texts),
        *(
            csv_line(encounter, encounter_id=text)
            for text in ["", "NULL", "9223372036854775808"]
        ),
        csv_line(encounter, encounter_id="", number_diagnoses="x"),
        csv_line(encounter, readmitted='"NO'),
    ]


def _make_deliveries(rng: random.Random) -> list[dict]:
    swapped_header = HEADER.replace("race,gender", "gender,race")
    headers = [HEADER] * 4 + [
        swapped_header,
        HEADER + ",x,x,",
        HEADER[13:].upper(),
        "",
        None,
        "absent",
    ]
    rows = [{"file_id": 99, "line_no": 1, "exported_at": MIDNIGHT, "line_text": HEADER}]
    for file_id, header in enumerate(headers):
        n_encounters = 120 if header == HEADER else 3
        encounters = [
            make_edge_case_encounter(rng, rng.randrange(300))
            for _ in range(n_encounters)
        ]
        lines = [
            header,
            *map(csv_line, encounters),
            *make_malformed_lines(encounters[0]),
        ]
        exported_at = MIDNIGHT - timedelta(hours=file_id // 2)
        rows += [
            {
                "file_id": file_id,
                "line_no": line_no,
                "exported_at": exported_at,
                "line_text": text,
            }
            for line_no, text in enumerate(lines, start=1)
            if text != "absent"
        ]
    rng.shuffle(rows)
    return rows


def _make_predictions(rng: random.Random) -> list[dict]:
    def make_prediction(
        encounter_id: int, model: str, label: int | None, probs: list
    ) -> dict:
        timestamp = MIDNIGHT + timedelta(microseconds=rng.choice([-1, 0, 5e10, 9e10]))
        return dict(
            zip(
                PREDICTION_SCHEMA.names, [encounter_id, model, timestamp, label, *probs]
            )
        )

    rows = []
    for encounter_id in range(880, 1230):
        label = rng.choice([0, 0, 0, 1, 1, 2, None])
        for model, steps in (("coarse", 10), ("fine", 10**9)):
            low, high = sorted(rng.randint(0, steps) for _ in range(2))
            probs = [low / steps, (high - low) / steps, (steps - high) / steps]
            probs = [None if rng.random() < 0.02 else prob for prob in probs]
            rows += [make_prediction(encounter_id, model, label, probs)] * rng.choice(
                [1, 1, 3]
            )
        rows.append(
            make_prediction(encounter_id, "never_early", label, [0.5, 0.5, 0.0])
        )
    rows += [
        make_prediction(900 + i, "all_right", 0, [0.8, 0.1, 0.1]) for i in range(5)
    ]
    rows += [
        make_prediction(900 + i, "all_early", 2, [0.1 * i, 0.4, 0.3]) for i in range(2)
    ]
    rows += [make_prediction(900, "unlabelled", None, [0.2, 0.2, 0.6])] * 700
    rows.append(make_prediction(900, "failed", 1, [None] * 3))
    rng.shuffle(rows)
    return rows


def _make_fold_predictions(rng: random.Random) -> list[dict]:
    rows = []
    for encounter_id in range(60):
        fold = rng.choice([0, 0, 1, 2])
        random_class = rng.randrange(3)
        label = rng.randrange(2 if fold == 2 else 3)
        predictions = {
            "coarse": random_class,
            "Twin": random_class,
            "never_early": 0,
            "fine": 1,
            "fine_tuned": random_class,
        }
        for model, predicted in predictions.items():
            keys = {"encounter_id": encounter_id, "model": model, "fold": fold}
            rows.append(keys | {"label": label, "predicted": predicted})
    return rows


CODEBOOK = [
    "1,before any list",
    "admission_type_id,description",
    '2," Quoted, with ""quotes"" "',
    "1,first entry",
    "1,repeated entry",
    "3, NULL ",
    "3,too late",
    "9,  ",
    "x,not a code",
    "99999999999,too large",
    ",",
    "",
    "admission_source_id,description",
    "7,Séjour  court",
    "4",
    "admission_type_id,description",
    "2,repeated in a second part",
    "5,null",
]


def _make_model_weights(rng: random.Random) -> list[dict]:
    terms = [("intercept", None, None), *((name, name, None) for name in COUNT_COLUMNS)]
    for name in ("race", "age", "insulin", "payer_code"):
        categories = sorted(set(COLUMN_VALUE_CHOICES[name]) - {None})[1:]
        terms += [
            (f"{name}={value}", name, value) for value in [*categories, "never seen"]
        ]
    terms.append(("race=GroupA again", "race", "GroupA"))
    return [
        {"term": term, "column_name": column, "category": category}
        | {"center": rng.random() if column else 0.0}
        | {"spread": rng.uniform(0.3, 9) if column else 1.0}
        | {f"w{k}": rng.uniform(-1, 1) for k in range(3)}
        for term, column, category in terms
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    train = [make_edge_case_encounter(rng, encounter_id) for encounter_id in range(900)]
    test = [
        make_edge_case_encounter(rng, encounter_id) for encounter_id in range(890, 1200)
    ]
    test[0] |= {
        "payer_code": "unseen",
        "race": "unseen",
        "diag_1": "777",
        "number_inpatient": -1,
    }
    write_train_test_tables(data_dir, train, test)

    string_type = pa.string()
    int_type = pa.int32()
    double_type = pa.float64()
    specialties = [
        ("Heart", "Cardiology"),
        ("外科", "Surgery"),
        ("Unknown", "Unlisted"),
    ]
    weight_columns = dict.fromkeys(["center", "spread", "w0", "w1", "w2"], double_type)
    fold_columns = dict.fromkeys(["fold", "label", "predicted"], int_type)
    tables = {
        "extract_lines": (_make_deliveries(rng), EXTRACT_LINE_SCHEMA),
        "predictions": (_make_predictions(rng), PREDICTION_SCHEMA),
        "fold_predictions": (
            _make_fold_predictions(rng),
            pa.schema(
                {"encounter_id": pa.int64(), "model": string_type} | fold_columns
            ),
        ),
        "codebook_lines": (
            [
                {"line_no": line_no, "line_text": line}
                for line_no, line in enumerate(CODEBOOK, 1)
            ][::-1],
            pa.schema({"line_no": pa.int64(), "line_text": string_type}),
        ),
        "specialty_groups": (
            [
                {"medical_specialty": name, "specialty_group": group}
                for name, group in specialties
            ],
            pa.schema(
                {"medical_specialty": string_type, "specialty_group": string_type}
            ),
        ),
        "model_weights": (
            _make_model_weights(rng),
            pa.schema(
                dict.fromkeys(["term", "column_name", "category"], string_type)
                | weight_columns
            ),
        ),
    }
    for name, (rows, schema) in tables.items():
        write_table(data_dir / f"{name}.parquet", rows, schema)

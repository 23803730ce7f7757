"""Helpers for building small test tables and comparing results."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from wardlight.schema import CLASSES, DRUG_COLUMNS, ENCOUNTER_COLUMNS, ENCOUNTER_SCHEMA


def make_encounter(encounter_id: int, **overrides) -> dict:
    """Build a synthetic encounter from default values and the given overrides."""
    defaults = {
        f.name: "x" if f.dataType == StringType() else 1 for f in ENCOUNTER_SCHEMA
    }
    ids = {"encounter_id": encounter_id, "patient_nbr": encounter_id}
    return (
        defaults
        | dict.fromkeys(DRUG_COLUMNS, "No")
        | ids
        | {"readmitted": "NO"}
        | overrides
    )


def csv_line(stay: dict, **raw_fields: str) -> str:
    """Format an encounter as a CSV line; ``raw_fields`` are inserted verbatim, without quoting."""

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if {",", '"'} & set(text) else text

    return ",".join(
        raw_fields.get(name, format_field(stay[name])) for name in ENCOUNTER_COLUMNS
    )


def write_table(
    path: Path, rows: Iterable[dict], schema: StructType | pa.Schema
) -> None:
    """Write rows to a single Parquet file."""
    arrow_schema = to_arrow_schema(schema) if isinstance(schema, StructType) else schema
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)


def write_train_test_tables(
    data_dir: Path, train: Iterable[dict], test: Iterable[dict] = ()
) -> str:
    """Write the training and holdout encounter tables, and return the data directory."""
    write_table(data_dir / "encounters.parquet", train, ENCOUNTER_SCHEMA)
    write_table(data_dir / "holdout_encounters.parquet", test, ENCOUNTER_SCHEMA)
    return str(data_dir)


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict keyed by one column or a tuple of columns; keys must be unique."""
    rows = df.collect()
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def values(df: DataFrame, column) -> list:
    """Collect one column or expression as a list, in row order."""
    return [row[0] for row in df.select(column).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def pairwise_auc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    """Compute ROC AUC by comparing every positive row with every negative row."""
    score_diffs = scores[is_positive][:, None] - scores[~is_positive]
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def macro_auc(predictions: pd.DataFrame) -> float:
    """Compute the macro-averaged one-vs-rest ROC AUC over the labelled rows."""
    labelled = predictions.dropna(subset="label")
    aucs = [
        pairwise_auc(labelled[f"p{k}"].to_numpy(), (labelled.label == k).to_numpy())
        for k in CLASSES
    ]
    return float(np.mean(aucs))


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(query))


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    assert_same_rows(result, run_sql(query, data_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names and rows, ignoring row order and allowing a float tolerance."""
    sides = (actual, expected)
    tables = [side.toArrow() if isinstance(side, DataFrame) else side for side in sides]
    assert tables[0].column_names == tables[1].column_names
    assert len(tables[0]) == len(tables[1])
    fields_floats_last = sorted(
        tables[0].schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (f.name, "ascending")
        for f in fields_floats_last
        if not pa.types.is_nested(f.type)
    ]
    for actual_row, expected_row in zip(
        *(table.sort_by(sort_keys).to_pylist() for table in tables)
    ):
        mismatches = {
            name: expected_row[name]
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{actual_row} should have {mismatches}"


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected

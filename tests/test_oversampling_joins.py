"""Tests that oversampling never broadcasts an encounter table, regardless of its estimated size."""

from tests.helpers import make_encounter, get_physical_plan, write_train_test_tables
from wardlight.plans import sampling


def make_imbalanced_encounters() -> list[dict]:
    outcomes = ["NO"] * 30 + ["<30"] * 10
    return [
        make_encounter(i, readmitted=outcome, num_medications=i)
        for i, outcome in enumerate(outcomes)
    ]


def test_oversampling_joins_neighbours_without_broadcast(spark, tmp_path):
    synthetic_df = sampling.oversample_minority_classes(
        spark, write_train_test_tables(tmp_path, make_imbalanced_encounters())
    )
    assert len(synthetic_df.collect()) == 20
    assert "Broadcast" not in get_physical_plan(synthetic_df)

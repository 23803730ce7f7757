"""Tests for nearest-neighbour search (checked against brute force) and SMOTE oversampling."""

import numpy as np
import pytest

from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    make_encounter,
    write_train_test_tables,
)
from wardlight.operators import balancing, neighbours
from wardlight.operators.cells import find_k_nearest
from wardlight.plans import sampling
from wardlight.schema import COUNT_COLUMNS, OUTCOMES
from wardlight.sources.tables import read_train


def make_skewed_points(n_rows: int) -> np.ndarray:
    """Return count vectors with many ties: a third are identical and two are extreme outliers."""
    points = np.random.default_rng(5).poisson([30, 4, 0.5], (n_rows, 3)).astype(float)
    points[::3] = points[0]
    points[[1, 2], 0] = 2**31 - 1
    return points


def squared_distances(point: np.ndarray, others: np.ndarray) -> np.ndarray:
    return ((others - point) ** 2).sum(axis=1)


@pytest.mark.parametrize("held_rows", [4, 1500])
def test_find_k_nearest_matches_brute_force_within_distance_limit(held_rows):
    candidates = make_skewed_points(held_rows)
    queries = make_skewed_points(200) + 0.25
    max_sq_dists = np.tile([np.inf, 1.0], 100)
    all_sq_dists, all_indices = find_k_nearest(queries, candidates, 6, max_sq_dists)
    for query, limit, sq_dists, indices in zip(
        queries, max_sq_dists, all_sq_dists, all_indices
    ):
        expected = np.sort(squared_distances(query, candidates))[:6]
        assert np.sort(sq_dists[indices >= 0]) == pytest.approx(
            expected[expected < limit]
        )
        assert squared_distances(
            query, candidates[indices[indices >= 0]]
        ) == pytest.approx(sq_dists[indices >= 0])


@pytest.mark.parametrize("salts", [1, 6])
def test_neighbours_are_exact_across_cells_and_salts(spark, monkeypatch, salts):
    monkeypatch.setattr(neighbours, "MIN_CELL_POINTS", 50)
    monkeypatch.setattr(neighbours, "ROWS_PER_SALT", 3000 // salts)
    points = make_skewed_points(3000)
    labels = np.where(np.arange(3000) < 2993, np.arange(3000) % 2, 2)
    rows = zip(labels.tolist(), range(3000), points.tolist())
    df = spark.createDataFrame(rows, "label int, id long, point array<double>")
    neighbours_by_id = collect_by_key(neighbours.nearest_rows(df, 5, 3000), "id")
    assert len(neighbours_by_id) == 3000
    for row_id, neighbour_ids in neighbours_by_id.values():
        same_class_sq_dists = np.sort(
            squared_distances(points[row_id], points[labels == labels[row_id]])
        )
        assert len(set(neighbour_ids) - {row_id}) == 5
        assert set(labels[neighbour_ids]) == {labels[row_id]}
        assert squared_distances(
            points[row_id], points[neighbour_ids]
        ) == pytest.approx(same_class_sq_dists[1:6])


def test_synthetic_rows_interpolate_same_class_neighbours_and_balance_classes(
    spark, awkward_dir
):
    encounters = read_train(spark, awkward_dir).dropna(subset=COUNT_COLUMNS).toPandas()
    encounters = encounters.set_index("encounter_id")
    classes = [
        encounters.loc[encounters.readmitted == name, list(COUNT_COLUMNS)]
        for name in OUTCOMES
    ]
    synthetic = sampling.oversample_minority_classes(spark, awkward_dir).toArrow()
    assert_same_rows(
        synthetic, sampling.oversample_minority_classes(spark, awkward_dir)
    )

    synthetic = synthetic.to_pandas()
    assert set(synthetic.label) == {1, 2}
    assert synthetic.gap.between(0, 1).all() and synthetic.gap.mean() == pytest.approx(
        0.5, abs=0.1
    )
    for label, rows in synthetic.groupby("label"):
        members = classes[label].astype(float)
        assert sorted(rows.sample_no) == list(
            range(1, len(classes[0]) - len(members) + 1)
        )
        for row in rows.itertuples():
            base, neighbour = members.loc[[row.base_id, row.neighbour_id]].to_numpy()
            fifth_nearest = np.sort(squared_distances(base, members.to_numpy()))[5]
            assert row.base_id != row.neighbour_id
            assert ((neighbour - base) ** 2).sum() <= fifth_nearest * (1 + 1e-12)
            assert row.synthetic_counts == pytest.approx(
                base + row.gap * (neighbour - base)
            )


def test_class_with_too_few_neighbours_is_not_oversampled(spark, tmp_path):
    encounters = [
        make_encounter(i, readmitted="<30" if i < 5 else "NO") for i in range(30)
    ]
    assert sampling.oversample_minority_classes(
        spark, write_train_test_tables(tmp_path, encounters)
    ).isEmpty()


def test_smote_copies_categorical_values_and_balances_classes(spark):
    rows = [(i, int(i < 10), f"ward {i}", None if i == 3 else i) for i in range(50)]
    train_df = spark.createDataFrame(
        rows, "encounter_id long, label int, ward string, days int"
    )
    balanced = balancing.oversample_with_smote(train_df).toPandas()
    assert balanced.label.value_counts().to_dict() == {0: 40, 1: 40}
    assert (balanced.ward == "ward " + balanced.encounter_id.astype(str)).all()
    assert balanced.days.notna().all()

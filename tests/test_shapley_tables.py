"""Tests that Shapley lookup tables for leaf groups match per-leaf computation on random trees."""

import numpy as np
import pytest

from wardlight.models import shapley
from wardlight.models.tree_paths import Condition


def make_random_paths(
    rng: np.random.Generator, depth: int, path: dict
) -> list[list[Condition]]:
    if not depth:
        return [[*path.values(), *[Condition(0)] * (4 - len(path))]]
    feature = int(rng.integers(4))
    threshold = float(rng.integers(8))
    _, low, high, fraction = path.get(feature, Condition(feature))
    branches = (
        (low, min(threshold, high), fraction * 0.3),
        (max(low, threshold), high, fraction * 0.7),
    )
    child_paths = (path | {feature: Condition(feature, *branch)} for branch in branches)
    return [
        leaf
        for child_path in child_paths
        for leaf in make_random_paths(rng, depth - 1, child_path)
    ]


@pytest.mark.parametrize("splits", [4, shapley.TABLE_SPLITS])
def test_grouped_shapley_values_match_per_leaf_values(monkeypatch, splits):
    monkeypatch.setattr(shapley, "TABLE_SPLITS", splits)
    monkeypatch.setattr(shapley, "LOOKUP_ROWS", 1000)
    rng = np.random.default_rng(1)
    leaves = np.array(
        [leaf for depth in (7, 0, 3) for leaf in make_random_paths(rng, depth, {})]
    )
    paths = dict(zip(Condition._fields, leaves.T))
    paths |= {
        "feature": paths["feature"].astype(int),
        "value": rng.random((3, len(leaves))),
    }
    x = rng.integers(0, 9, (2500, 4)).astype(float)
    classes = rng.integers(0, 3, 2500)
    expected = shapley._shapley_values_per_leaf(paths, x, classes)
    assert len(list(shapley._leaf_groups(paths))) < len(leaves) / 2
    assert (
        np.abs(shapley._compute_shapley_values(paths, x, classes) - expected).max()
        < 1e-12
    )

"""Tests for feature contributions: exact Shapley values for trees, log odds for linear models."""

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pytest
from wardlight.plans import scoring

FEATURES = ["a", "b", "c", "d"]


def coalition_value(paths: dict, x: np.ndarray, coalition: set) -> np.ndarray:
    """Return the expected class scores, marginalising over features outside the coalition."""
    feature_values = np.take(x, paths["feature"])
    in_bounds = (paths["low"] < feature_values) & (feature_values <= paths["high"])
    leaf_weights = np.where(
        np.isin(paths["feature"], list(coalition)), in_bounds, paths["share"]
    ).prod(axis=0)
    return paths["value"] @ leaf_weights


def shapley_value(paths: dict, x: np.ndarray, feature: int) -> np.ndarray:
    other_features = set(range(len(x))) - {feature}
    return sum(
        (
            coalition_value(paths, x, {*coalition, feature})
            - coalition_value(paths, x, set(coalition))
        )
        / (len(x) * comb(len(other_features), size))
        for size in range(len(x))
        for coalition in combinations(other_features, size)
    )


def probability_class_scores(p0: float, p1: float, p2: float) -> list[float]:
    return [p0, p1, p2]


def log_odds_class_scores(p0: float, p1: float, p2: float) -> list[float]:
    readmitted_logit = np.log((p1 + p2) / p0)
    early_logit = np.log(p2 / p1)
    return [
        -readmitted_logit,
        readmitted_logit - early_logit,
        readmitted_logit + early_logit,
    ]


def test_representative_cases_of_new_logistic_model_are_confidence_extremes(
    spark, small_dir, folder
):
    cases = scoring.explain_representative_cases(
        spark, small_dir, folder.root
    ).toPandas()
    scores = (
        scoring.score_trained_model(spark, small_dir, folder.path("model"))
        .toPandas()
        .dropna()
    )
    confidence = scores[["p0", "p1", "p2"]].max(axis=1)
    is_correct = scores.label == scores.predicted
    expected = {
        "confident_correct": confidence[is_correct].max(),
        "least_confident": confidence.min(),
        "confident_error": confidence[~is_correct].max(),
    }
    assert len(cases) == 30
    assert dict(zip(cases.reason, cases.confidence)) == pytest.approx(expected)

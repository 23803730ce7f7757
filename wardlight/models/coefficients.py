"""Logistic regression diagnostics: coefficients, convergence and per-row feature contributions."""

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.arithmetic import to_indicator
from wardlight.functions.lookups import nested_literal
from wardlight.models.risk_model import RiskModel
from wardlight.models.training_set import TrainingSet
from wardlight.operators.attribution import effect, explode_top_effects
from wardlight.schema import CLASSES, PROBABILITY_COLUMNS


def parameters(model: RiskModel) -> np.ndarray:
    """Return one row per training class: its intercept, then its standardised coefficients.

    Only the differences between intercepts matter, so they are centred to sum to 0.
    """
    if not model.classifier:
        return np.zeros((1, 1 + len(model.design.features())))
    intercepts = model.classifier.interceptVector.toArray()
    coefficients = model.classifier.coefficientMatrix.toArray()
    return np.column_stack([intercepts - intercepts.mean(), coefficients])


def max_abs_gradient(model: RiskModel, training_set: TrainingSet) -> float:
    """Return the max absolute gradient of the weighted, regularised mean loss (0 at the optimum).

    MLlib also stops when a line search fails, so the iteration count doesn't prove convergence.
    """
    with_intercept = F.array_prepend(vector_to_array(F.col("features")), 1.0)
    residuals = [
        F.col(PROBABILITY_COLUMNS[k]) - to_indicator(F.col("label") == class_index)
        for class_index, k in enumerate(model.classes)
    ]
    gradient_df = (
        model.predict_vectors(training_set.vectors)
        .select("*", F.posexplode(with_intercept).alias("feature", "x"))
        .groupBy("feature")
        .agg(
            *(F.sum(F.col("weight") * residual * F.col("x")) for residual in residuals)
        )
    )
    gradient = np.array(sorted(gradient_df.collect()))[:, 1:].T
    gradient[:, 1:] += parameters(model)[:, 1:] / model.learner.c
    return float(np.abs(gradient).max() / training_set.rows)


def explain_logistic(
    scored_df: DataFrame, model: RiskModel, background_df: DataFrame, top: int = 10
) -> DataFrame:
    """Explode each scored row into the ``top`` features contributing most to its predicted class.

    A feature's ``contribution`` to the class score is its coefficient times its deviation from
    its mean in the feature table ``background_df``.
    """
    mean = (
        model.design.transform(background_df)
        .agg(Summarizer.mean(F.col("features")))
        .first()[0]
    )
    class_coefs = np.zeros((len(CLASSES), len(mean)))
    class_coefs[model.classes] = parameters(model)[:, 1:]
    coefs = nested_literal(class_coefs.tolist(), "array<array<double>>")[
        F.col("predicted")
    ]
    baseline = nested_literal(mean.toArray().tolist(), "array<double>")
    effects = F.transform(
        vector_to_array(F.col("features")),
        lambda x, i: effect(i, coefs[i] * (x - baseline[i])),
    )
    feature_names = [str(feature) for feature in model.design.features()]
    return explode_top_effects(scored_df, effects, feature_names, top).drop("features")

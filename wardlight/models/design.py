"""One-hot and target encoders that turn a feature table into the MLlib ``features`` vector.

Both standardise numeric columns with the training mean and standard deviation, and impute nulls
with the mean. Every training category is encoded, however rare; null or unseen ones encode as 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import sqrt
from typing import ClassVar, NamedTuple, Self

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.arithmetic import to_indicator
from wardlight.functions.lookups import map_lookup
from wardlight.functions.text import fill_null
from wardlight.operators.cohort import drop_non_feature_columns
from wardlight.operators.counting import value_counts
from wardlight.operators.quality import require_columns
from wardlight.operators.scaling import ScalerParams, fit_standard_scaler, standardize
from wardlight.schema import ACTIVE_CATEGORIES, get_numeric_columns, text_columns
from wardlight.session import collect_bounded

# Bounds the model size: every task holds the full model, with a coefficient or risk per category.
MAX_CATEGORIES = 1_000_000
_TOO_MANY_CATEGORIES_MESSAGE = (
    "categories to model; pool the rare ones with build_feature_tables"
)

# Smoothing: each category's risk shrinks towards the cohort mean with this pseudo-count.
PRIOR_ROWS = 50

ClassSizes = dict[int, int]


class Feature(NamedTuple):
    """One element of the feature vector: a column, or the indicator for one of its categories."""

    column_name: str
    category: str | None = None

    def __str__(self) -> str:
        return (
            self.column_name
            if self.category is None
            else f"{self.column_name}={self.category}"
        )


@dataclass(frozen=True)
class IndicatorDesign:
    """One-hot encoding for linear models: unit-variance indicators, then the numeric columns.

    Indicators aren't centred, which keeps the vectors sparse and only shifts the intercepts. If
    ``is_encoded`` is set, the indicators in the table's ``active_categories`` are used as is.
    """

    kind: ClassVar[str] = "indicators"

    text_columns: list[str]
    is_encoded: bool
    shares: dict[str, float]
    scales: ScalerParams

    @classmethod
    def fit(cls, train_df: DataFrame, class_sizes: ClassSizes) -> Self:
        """Fit on a feature table, given its row count per class."""
        features_df = drop_non_feature_columns(train_df)
        n_rows = sum(class_sizes.values())
        text_cols = text_columns(features_df)
        is_encoded = ACTIVE_CATEGORIES in features_df.columns
        names_df = features_df.select(
            F.explode(_indicator_names(text_cols, is_encoded)).alias("name")
        )
        counts_df = names_df.filter(F.col("name") != "").groupBy("name").count()
        counts = sorted(
            collect_bounded(counts_df, MAX_CATEGORIES, _TOO_MANY_CATEGORIES_MESSAGE)
        )
        frequencies = {name: count / n_rows for name, count in counts}
        return cls(
            text_cols,
            is_encoded,
            frequencies,
            fit_standard_scaler(features_df, get_numeric_columns(features_df)),
        )

    def features(self) -> list[Feature]:
        """Return the features in vector order."""
        indicators = [Feature(*name.split("=", 1)) for name in self.shares]
        return [*indicators, *map(Feature, self.scales)]

    def value_of(self, feature: Feature) -> Column:
        """Return an expression for a feature's unscaled value in a feature table."""
        if str(feature) not in self.shares:
            return F.col(feature.column_name)
        names = _indicator_names(self.text_columns, self.is_encoded)
        return to_indicator(F.array_contains(names, str(feature)))

    def factors(self) -> list[float]:
        """Return each indicator's scaling factor, i.e. its value when active."""
        return [1 / (sqrt(freq * (1 - freq)) or 1) for freq in self.shares.values()]

    def places(self, column: str) -> dict[str, int]:
        """Map each category of a string column to its indicator's index in the vector."""
        prefix = f"{column}="
        indexed = enumerate(self.shares)
        return {
            name[len(prefix) :]: index
            for index, name in indexed
            if name.startswith(prefix)
        }

    def numbered(self, df: DataFrame) -> DataFrame:
        """Index an unencoded table's categories (-1 if unknown) and standardise numeric columns."""
        require_columns(df, [*self.text_columns, *self.scales], "The feature table")
        index_cols = {
            name: F.coalesce(
                map_lookup(F.col(name), self.places(name), "int"), F.lit(-1)
            )
            for name in self.text_columns
        }
        return (
            standardize(df, self.scales)
            .fillna(0.0, list(self.scales))
            .withColumns(index_cols)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with the ``features`` vector."""
        categorical_cols = self.text_columns + (
            [ACTIVE_CATEGORIES] if self.is_encoded else []
        )
        require_columns(df, [*categorical_cols, *self.scales], "The feature table")
        if not self.shares:
            return _assemble_features(df.drop(*categorical_cols), [], self.scales)
        factors = self.factors()
        stages = [
            CountVectorizerModel.from_vocabulary(
                list(self.shares), "_names", "_hot", binary=True
            ),
            ElementwiseProduct(
                scalingVec=Vectors.dense(factors), inputCol="_hot", outputCol="_z"
            ),
        ]
        df = df.withColumn(
            "_names", _indicator_names(self.text_columns, self.is_encoded)
        )
        for stage in stages:
            df = stage.transform(df).drop(stage.getInputCol())
        return _assemble_features(df.drop(*categorical_cols), ["_z"], self.scales)


@dataclass(frozen=True)
class RiskOrderDesign:
    """Target encoding for tree models: a risk per string column, then the numeric columns.

    A category's risk is its smoothed mean label minus the training mean. A single split can then
    separate the high-risk categories, and trees search one feature per column, not one per value.
    """

    kind: ClassVar[str] = "risk_order"

    risks: dict[str, dict[str, float]]
    scales: ScalerParams

    @classmethod
    def fit(cls, train_df: DataFrame, class_sizes: ClassSizes) -> Self:
        """Fit on a feature table, given its row count per class."""
        features_df = drop_non_feature_columns(train_df)
        n_rows = sum(class_sizes.values())
        risks = {name: {} for name in text_columns(features_df)}
        mean_label = sum(k * size for k, size in class_sizes.items()) / n_rows
        n = F.count("*")
        risk = (F.sum("label") - n * mean_label) / (n + PRIOR_ROWS)
        risks_df = value_counts(train_df, list(risks), [risk.alias("risk")]).dropna(
            subset="value"
        )
        for row in sorted(
            collect_bounded(risks_df, MAX_CATEGORIES, _TOO_MANY_CATEGORIES_MESSAGE)
        ):
            risks[row.column_name][row.value] = row.risk
        return cls(
            risks, fit_standard_scaler(features_df, get_numeric_columns(features_df))
        )

    def features(self) -> list[Feature]:
        """Return the features in vector order."""
        return [*map(Feature, self.risks), *map(Feature, self.scales)]

    def value_of(self, feature: Feature) -> Column:
        """Return an expression for a feature's unscaled value in a feature table."""
        column = F.col(feature.column_name)
        risks = self.risks.get(feature.column_name)
        return (
            column
            if risks is None
            else F.zeroifnull(map_lookup(column, risks, "double"))
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with the ``features`` vector."""
        require_columns(df, [*self.risks, *self.scales], "The feature table")
        risk_cols = {name: self.value_of(Feature(name)) for name in self.risks}
        return _assemble_features(
            df.withColumns(risk_cols), list(risk_cols), self.scales
        )


Design = IndicatorDesign | RiskOrderDesign
DESIGNS_BY_KIND = {design.kind: design for design in (IndicatorDesign, RiskOrderDesign)}


def _indicator_names(text_cols: Sequence[str], is_encoded: bool) -> Column:
    """Build an array of each row's ``column=category`` names, with empty strings for nulls."""
    name_exprs = [
        fill_null(F.concat(F.lit(f"{name}="), name), "") for name in text_cols
    ]
    names = F.array(*name_exprs).cast("array<string>")
    return F.concat(names, ACTIVE_CATEGORIES) if is_encoded else names


def _assemble_features(
    df: DataFrame, encoded_cols: Sequence[str], scales: ScalerParams
) -> DataFrame:
    """Assemble encoded and numeric columns into a vector. A remaining null or NaN fails the job."""
    input_cols = [*encoded_cols, *scales]
    imputed_df = standardize(df, scales).fillna(0.0, list(scales))
    assembler = VectorAssembler(
        inputCols=input_cols, outputCol="features", handleInvalid="error"
    )
    # Clear the assembler's per-element metadata, which would be serialized with every task.
    return (
        assembler.transform(imputed_df).withMetadata("features", {}).drop(*input_cols)
    )

"""Scoring and explanation for a linear model published as a table of weights.

The weights are compiled into column expressions, so scoring needs no join or shuffle and works on
both batch and streaming DataFrames.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.arithmetic import sum_columns, to_indicator
from wardlight.functions.lookups import map_lookup, nested_literal
from wardlight.functions.probabilities import arg_max, softmax
from wardlight.operators.attribution import (
    EFFECT_TYPE,
    effect,
    constant_effect,
    explode_top_effects,
)
from wardlight.operators.counting import value_counts
from wardlight.operators.quality import DataQualityError, require_columns
from wardlight.schema import CLASSES, PROBABILITY_COLUMNS
from wardlight.session import collect_bounded, run_concurrently
from wardlight.sources.tables import create_small_dataframe

MAX_TERMS = 100_000


@dataclass(frozen=True)
class Term:
    """A model term that adds ``weights[k] * (x - center) / spread`` to the score of class k.

    For the intercept, which has no column, x is 1. For a categorical term, x is 1 where the column
    equals the category and 0 elsewhere. For a numeric term, x is the value, or ``center`` if null.
    Strings are never parsed as numbers, so a diagnosis code can't be mistaken for a quantity.
    """

    name: str
    column: str | None
    category: str | None
    center: float
    spread: float
    weights: tuple[float, ...]

    def value(self) -> Column:
        """Return x for a non-intercept term, without imputing null numeric values."""
        column = F.col(self.column)
        if self.category is None:
            return F.when(F.typeof(column) != "string", column.cast("double"))
        return to_indicator(column == self.category)

    def x(self) -> Column:
        """Return x for a non-intercept term, imputing nulls with ``center``."""
        return F.coalesce(self.value(), F.lit(self.center))

    def change(self, k: int, x: float, baseline: float) -> float:
        """Return the change in the score of class k from ``baseline`` to ``x``."""
        return self.weights[k] * (x - baseline) / self.spread


class LinearModel:
    """A multinomial linear model over the raw encounter columns."""

    def __init__(self, terms: Sequence[Term]):
        terms = sorted(terms, key=lambda term: term.name)
        self.intercepts = [term for term in terms if term.column is None]
        self.features = [term for term in terms if term.column is not None]
        self.feature_no = {term: index for index, term in enumerate(self.features)}
        self.numbers = [term for term in self.features if term.category is None]
        self.indicators = [term for term in self.features if term.category is not None]
        self.by_category: dict[str, dict[str, list[Term]]] = {}
        for term in self.indicators:
            self.by_category.setdefault(term.column, {}).setdefault(
                term.category, []
            ).append(term)

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> Self:
        """Load the model from a weights table with one row per term."""
        fields = ["term", "column_name", "category", "center", "spread"]
        terms_df = weights_df.select(*fields, F.array(*(f"w{k}" for k in CLASSES)))
        rows = collect_bounded(terms_df, MAX_TERMS, "model terms")
        return cls([Term(*row[:-1], tuple(row[-1])) for row in rows])

    def strongest_terms(self, count: int) -> list[Term]:
        """Return the top non-intercept terms by mean absolute weight, breaking ties by name."""
        return sorted(
            self.features, key=lambda t: -sum(map(abs, t.weights)) / len(CLASSES)
        )[:count]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p0``, ``p1``, ``p2`` and ``predicted``. Raises if a term's column is missing."""
        require_columns(
            df, [term.column for term in self.features], "The table to score"
        )
        # The base score has all indicators at 0; one lookup per string column adds the active ones.
        lifts = {f"_{column}_lift": self._lift(column) for column in self.by_category}
        scaled = [
            (term, (term.x() - term.center) / term.spread) for term in self.numbers
        ]
        scores = {}
        for k in CLASSES:
            base_score = sum(term.change(k, 1, term.center) for term in self.intercepts)
            base_score += sum(
                term.change(k, 0, term.center) for term in self.indicators
            )
            addends = [F.col(name)[k] for name in lifts] + [
                z * t.weights[k] for t, z in scaled
            ]
            scores[f"_score_{k}"] = sum_columns([F.lit(float(base_score)), *addends])
        probabilities = dict(zip(PROBABILITY_COLUMNS, softmax(list(scores))))
        return (
            df.withColumns(lifts)
            .withColumns(scores)
            .withColumns(probabilities | {"predicted": arg_max(list(scores))})
            .drop(*lifts, *scores)
        )

    def _lift(self, column: str) -> Column:
        """Look up how much a string column's active indicators add to each class score."""
        lifts_by_category = {
            category: [sum(term.change(k, 1, 0) for term in terms) for k in CLASSES]
            for category, terms in self.by_category[column].items()
        }
        lift = map_lookup(F.col(column), lifts_by_category, "array<double>")
        return F.coalesce(lift, nested_literal([0] * len(CLASSES), "array<double>"))

    def background(self, df: DataFrame) -> dict[str, float]:
        """Return the mean of each term's x over ``df``, keyed by term name."""
        spark = df.sparkSession
        keys = [
            {"column_name": term.column, "value": term.category}
            for term in self.indicators
        ]
        keys_df = create_small_dataframe(
            spark, keys, "column_name string, value string"
        )
        counts_df = value_counts(df, list(self.by_category))
        counts_df = counts_df.join(F.broadcast(keys_df), keys_df.columns, "semi")
        stats_df = df.agg(F.count("*"), *(F.avg(term.x()) for term in self.numbers))
        count_rows, (n_rows, *means) = run_concurrently(
            spark, [counts_df.collect, stats_df.first]
        )
        if not n_rows:
            raise DataQualityError("An explanation needs at least one background row.")
        counts = {(column, value): n for column, value, n in count_rows}
        freqs = {
            t.name: counts.get((t.column, t.category), 0) / n_rows
            for t in self.indicators
        }
        return freqs | {term.name: mean for term, mean in zip(self.numbers, means)}

    def explain(
        self, scored_df: DataFrame, background: Mapping[str, float], top: int
    ) -> DataFrame:
        """Explode each row into the ``top`` terms contributing most to its ``predicted`` class.

        ``contribution`` is the ``term``'s effect at the row's x relative to its ``background``
        mean. ``driver_rank`` ranks by absolute contribution from 1, breaking ties by term name.
        """

        def numeric_effect(term: Term) -> Column:
            weight = nested_literal(term.weights, "array<double>")[F.col("predicted")]
            contribution = weight * (term.x() - background[term.name]) / term.spread
            return effect(F.lit(self.feature_no[term]), contribution)

        effects = F.concat(
            F.array(*map(numeric_effect, self.numbers)).cast(f"array<{EFFECT_TYPE}>"),
            *self._indicator_effects(background, top),
        )
        names = [term.name for term in self.features]
        return explode_top_effects(scored_df, effects, names, top).withColumnRenamed(
            "feature", "term"
        )

    def _indicator_effects(
        self, background: Mapping[str, float], top: int
    ) -> list[Column]:
        """Return, per string column, the indicator effects that could rank in a row's ``top``.

        The effects depend only on the class and the column value, so they are precomputed. Few
        indicators can be active at once, so the largest inactive effects give a lower bound on
        every row's top effects, and anything below it is pruned.
        """
        max_active = sum(
            max(map(len, term_map.values())) for term_map in self.by_category.values()
        )

        def compute_deltas(k: int, terms: Sequence[Term], x: int) -> dict[Term, float]:
            return {term: term.change(k, x, background[term.name]) for term in terms}

        def prune(deltas: dict[Term, float], cutoff: float) -> list[dict]:
            candidates = [
                term for term, delta in deltas.items() if abs(delta) >= cutoff
            ]
            return [
                constant_effect(self.feature_no[term], deltas[term])
                for term in candidates
            ]

        by_value = defaultdict(lambda: defaultdict(list))
        defaults = defaultdict(list)
        for k in CLASSES:
            inactive = compute_deltas(k, self.indicators, 0)
            cutoff = min(
                [*sorted(map(abs, inactive.values()), reverse=True), 0.0][
                    : top + max_active
                ]
            )
            for column, term_map in self.by_category.items():
                base = {
                    t: d
                    for t, d in inactive.items()
                    if t.column == column and abs(d) >= cutoff
                }
                defaults[column].append(prune(base, cutoff))
                for value, active in term_map.items():
                    by_value[column][value].append(
                        prune(base | compute_deltas(k, active, 1), cutoff)
                    )
        predicted = F.col("predicted")
        effects_type = f"array<{EFFECT_TYPE}>"
        return [
            F.coalesce(
                map_lookup(F.col(name), by_value[name], f"array<{effects_type}>")[
                    predicted
                ],
                nested_literal(defaults[name], f"array<{effects_type}>")[predicted],
            )
            for name in self.by_category
        ]

"""Exact Shapley values (TreeSHAP) for random forest and gradient-boosted tree predictions.

These are the path-dependent values of Lundberg et al. (2020): an excluded feature follows both
branches of its splits in proportion to the training weight. A leaf's sum over all coalitions is
the integral from 0 to 1 of a polynomial with one factor per feature on its path (Owen, 1972),
which Gauss-Legendre quadrature computes exactly. Each task processes its own rows in blocks.

Adjacent leaves share most of their splits. Their combined contributions are precomputed for every
combination of split outcomes, so each row needs one lookup for the whole group.
"""

from collections.abc import Callable, Iterator
from math import ceil, isfinite

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.functions.lookups import name_at
from wardlight.models.batches import gathered
from wardlight.models.risk_model import RiskModel
from wardlight.models.tree_paths import extract_leaf_paths
from wardlight.session import register_pickle_by_value
from wardlight.sources.folder import Folder

register_pickle_by_value(__name__)

# Leaves and rows per block, sized so that the working arrays roughly fill the CPU cache.
BLOCK_LEAVES = 32
BLOCK_ROWS = 512

# A group's lookup table covers up to TABLE_SPLITS splits and is built once per BATCH_CELLS values.
TABLE_SPLITS = 11
BATCH_CELLS = 4_000_000
LOOKUP_ROWS = 16_384

PathArrays = dict[str, np.ndarray]

# Leaf indices, and the (feature, threshold) of every split that bounds them.
LeafGroup = tuple[list[int], list[tuple[int, float]]]


def explain_trees(
    scored_df: DataFrame, model: RiskModel, model_dir: Folder, top: int = 10
) -> DataFrame:
    """Explode each scored row into the ``top`` features contributing most to its predicted class.

    Over all features, a row's ``contribution`` values sum to that class's score, as defined by
    ``extract_leaf_paths``, minus the weighted mean score on the training data.
    """
    paths = scored_df.sparkSession.sparkContext.broadcast(
        extract_leaf_paths(model, model_dir)
    )
    batch_size = ceil(BATCH_CELLS / len(model.design.features()))

    def explain_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, batch_size):
            explained = _select_top_contributions(batch, paths.value, top)
            yield from gathered([explained], LOOKUP_ROWS)

    new_fields = StructType.fromDDL("driver_rank int, feature int, contribution double")
    return (
        scored_df.withColumn("features", vector_to_array(F.col("features")))
        .mapInArrow(
            explain_partition,
            StructType([*scored_df.drop("features").schema, *new_fields]),
        )
        .withColumn(
            "feature", name_at(map(str, model.design.features()), F.col("feature"))
        )
    )


def _select_top_contributions(
    batch: pa.RecordBatch, paths: PathArrays, top: int
) -> pa.RecordBatch:
    features = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
    values = _compute_shapley_values(paths, features, batch["predicted"].to_numpy())
    top_features = np.argsort(-np.abs(values), axis=1, kind="stable")[:, :top]
    row_indices, ranks = np.indices(top_features.shape, dtype=np.int32).reshape(2, -1)
    return (
        batch.drop_columns("features")
        .take(row_indices)
        .append_column("driver_rank", pa.array(ranks + 1))
        .append_column("feature", pa.array(top_features.ravel(), pa.int32()))
        .append_column(
            "contribution", pa.array(values[row_indices, top_features.ravel()])
        )
    )


def _compute_shapley_values(
    paths: PathArrays, features: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return each feature's contribution to each row's class score, shaped (row, feature)."""
    if len(features) < 2**TABLE_SPLITS:
        return _shapley_values_per_leaf(paths, features, classes)
    columns = features.T.copy()
    classes = classes.astype(np.uint16)
    values = np.zeros_like(columns)
    is_ungrouped = np.ones(paths["value"].shape[1], bool)
    for leaves, splits in _leaf_groups(paths):
        is_ungrouped[leaves] = False
        tables = _build_group_tables(
            {name: array[:, leaves] for name, array in paths.items()}, splits
        )
        for start in range(0, len(features), LOOKUP_ROWS):
            rows = slice(start, start + LOOKUP_ROWS)
            table_index = classes[rows].copy()
            for feature, threshold in reversed(splits):
                table_index += table_index
                table_index += columns[feature, rows] > threshold
            table_index = table_index.astype(np.intp)
            for feature, table in tables.items():
                values[feature, rows] += table.take(table_index)
    long_paths = {name: array[:, is_ungrouped] for name, array in paths.items()}
    return values.T + _shapley_values_per_leaf(long_paths, features, classes)


def _leaf_groups(paths: PathArrays) -> Iterator[LeafGroup]:
    """Yield runs of leaves that fit one lookup table, skipping any leaf with too many splits."""
    leaves, splits = [], set()
    by_leaf = zip(*(paths[name].T.tolist() for name in ("feature", "low", "high")))
    for leaf, (features, lows, highs) in enumerate(by_leaf):
        leaf_splits = {
            (f, bound)
            for f, bound in zip(features * 2, lows + highs)
            if isfinite(bound)
        }
        if len(leaf_splits) > TABLE_SPLITS:
            continue
        if len(splits | leaf_splits) > TABLE_SPLITS:
            yield leaves, sorted(splits)
            leaves, splits = [], set()
        leaves.append(leaf)
        splits |= leaf_splits
    if leaves:
        yield leaves, sorted(splits)


def _build_group_tables(
    paths: PathArrays, splits: list[tuple[int, float]]
) -> dict[int, np.ndarray]:
    """Build each feature's contribution table, indexed by class and split-outcome bitmask.

    Bit i is set when the threshold of split i is exceeded.
    """
    low_bits, high_bits = np.zeros((2, *paths["feature"].shape, 1), np.uint16)
    for bit, (feature, threshold) in enumerate(splits):
        low_bits[(paths["feature"] == feature) & (paths["low"] == threshold)] = 1 << bit
        high_bits[(paths["feature"] == feature) & (paths["high"] == threshold)] = (
            1 << bit
        )
    bitmasks = np.arange(2 ** len(splits), dtype=np.uint16)
    satisfied = (bitmasks & low_bits == low_bits) & (bitmasks & high_bits == 0)
    contribs = _build_contribution_lookup(paths["share"][:, :, None], len(bitmasks))(
        satisfied
    )
    indices = {
        feature: np.nonzero(paths["feature"] == feature) for feature, _ in splits
    }
    return {
        f: (paths["value"][:, idx[1]] @ contribs[idx]).ravel()
        for f, idx in indices.items()
    }


def _shapley_values_per_leaf(
    paths: PathArrays, features: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Compute Shapley values without group tables, for small batches or long paths."""
    values = np.zeros_like(features)
    row_blocks = [
        slice(start, start + BLOCK_ROWS)
        for start in range(0, len(features), BLOCK_ROWS)
    ]
    transposed_blocks = [features[rows].T.copy() for rows in row_blocks]
    for start in range(0, paths["value"].shape[1], BLOCK_LEAVES):
        leaf_block = {
            name: array[:, start : start + BLOCK_LEAVES]
            for name, array in paths.items()
        }
        get_contribs = _build_contribution_lookup(
            leaf_block["share"][:, :, None], len(features)
        )
        feature_one_hot = np.eye(features.shape[1])[leaf_block["feature"].ravel()]
        for rows, columns in zip(row_blocks, transposed_blocks):
            x = columns[leaf_block["feature"]]
            satisfied = (leaf_block["low"][:, :, None] < x) & (
                x <= leaf_block["high"][:, :, None]
            )
            contribs = get_contribs(satisfied)
            contribs *= leaf_block["value"].T.take(classes[rows], axis=1)
            values[rows] += (
                contribs.reshape(len(feature_one_hot), -1).T @ feature_one_hot
            )
    return values


def _build_contribution_lookup(
    cover_ratio: np.ndarray, n_rows: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping condition outcomes to their Shapley values for reaching the leaf.

    All arrays are shaped (condition, leaf, row). When there are at least as many rows as outcome
    combinations, every combination is precomputed once.
    """
    path_length, n_leaves, _ = cover_ratio.shape

    def compute_contribs(satisfied: np.ndarray) -> np.ndarray:
        delta, integral = satisfied - cover_ratio, 0.0
        for point, weight in zip(
            *np.polynomial.legendre.leggauss((path_length + 1) // 2)
        ):
            factors = cover_ratio + delta * ((point + 1) / 2)
            integral += weight / 2 * factors.prod(axis=0) / factors
        return delta * integral

    if n_rows < 2**path_length:
        return compute_contribs
    bits = (2 ** np.arange(path_length)).astype(np.min_scalar_type(2**path_length))[
        :, None, None
    ]
    table = compute_contribs(np.arange(2**path_length) & bits > 0).reshape(
        path_length, -1
    )
    leaf_offsets = 2**path_length * np.arange(n_leaves)[:, None]

    def look_up_contribs(satisfied: np.ndarray) -> np.ndarray:
        bitmask = (satisfied * bits).sum(axis=0, dtype=bits.dtype)
        return table.take(leaf_offsets + bitmask, axis=1, mode="clip")

    return look_up_contribs

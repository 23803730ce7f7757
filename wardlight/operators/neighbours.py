"""Exact k-nearest-neighbour search in low dimensions, implemented as a spatial join.

A k-d tree built on a sample partitions the space into cells with equal point counts, and rows are
shuffled by cell. A row's neighbours within its own cell give an upper bound on the distance to its
true neighbours. The row is replicated only to other cells within that radius, and the per-cell
results are merged. The sample affects load balancing only, never the resulting distances.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wardlight.functions.randomness import random_fraction, random_index
from wardlight.operators.cells import CellTree, find_k_nearest
from wardlight.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

MIN_CELLS = 24
MIN_CELL_POINTS = 2_000
MAX_CELL_POINTS = 64_000
SAMPLE_PER_CELL = 32
MAX_SAMPLE = 4_000_000
ROWS_PER_SALT = 1_000_000

_POINT_SCHEMA = "label int, id long, point array<double>"
_NEAREST_FIELD = "nearest array<struct<square:double,id:long>>"

ArrowRows = pa.Table | pa.RecordBatch
TreesByLabel = dict[int, dict[str, np.ndarray]]


def nearest_rows(points: DataFrame, k: int, size: int) -> DataFrame:
    """Return each ``id`` with ``neighbour_ids``, the ``k`` nearest other rows with the same label.

    ``points`` has ``size`` rows, each with a low-cardinality int ``label``, a unique long ``id``
    and a ``point`` array of doubles. Neighbours are sorted by ascending Euclidean distance.
    """
    # Duplicate points are each other's nearest neighbours. Only the first k + 1 per salt enter the
    # search, so a heavily duplicated point cannot skew a cell.
    salt = random_index(ceil(size / ROWS_PER_SALT), "copies", 0, "id")
    duplicates_window = Window.partitionBy(
        F.xxhash64("point"), "label", salt, "point"
    ).orderBy("id")
    previous_ids = F.array(
        *(F.lag("id", offset).over(duplicates_window) for offset in range(1, k + 1))
    )
    duplicate_ids = F.when(F.row_number().over(duplicates_window) > k + 1, previous_ids)
    df = checkpoint(
        points.select("label", "id", "point", duplicate_ids.alias("neighbour_ids"))
    )
    is_resolved = F.isnotnull("neighbour_ids")

    candidates_df = _find_candidate_neighbours(
        df.filter(~is_resolved).drop("neighbour_ids"), k + 1, size
    )
    ids_by_distance = F.sort_array(F.flatten(F.collect_list("nearest"))).id
    neighbour_ids = F.slice(F.array_remove(ids_by_distance, F.col("id")), 1, k)
    neighbours_df = candidates_df.groupBy("id").agg(
        neighbour_ids.alias("neighbour_ids")
    )
    return neighbours_df.unionByName(
        df.filter(is_resolved).select(*neighbours_df.columns)
    )


def _find_candidate_neighbours(points: DataFrame, k: int, size: int) -> DataFrame:
    """For each ``id``, find the ``nearest`` rows in every cell that may contain a top-k match."""
    sc = points.sparkSession.sparkContext
    points_per_cell = min(max(size // MIN_CELLS, MIN_CELL_POINTS), MAX_CELL_POINTS)
    trees = sc.broadcast(_build_kd_trees(points, size, points_per_cell))
    # Cells are hash-partitioned. Using several partitions per full cell keeps collisions rare.
    num_partitions = (
        min(sc.defaultParallelism, ceil(size / points_per_cell))
        + 4 * size // MAX_CELL_POINTS
    )

    def group_by_cell(df: DataFrame) -> GroupedData:
        return df.repartition(num_partitions, "label", "cell").groupBy("label", "cell")

    assigned_df = points.mapInArrow(
        lambda batches: _place(batches, trees.value), f"{_POINT_SCHEMA}, cell long"
    )
    own_cell_df = group_by_cell(assigned_df).applyInArrow(
        lambda cell_rows: _search_own_cell(cell_rows, trees.value, k),
        f"{_POINT_SCHEMA}, cell long, {_NEAREST_FIELD}, reach double, other_cells array<long>",
    )
    own_cell_df = checkpoint(own_cell_df)
    queries_df = own_cell_df.select(
        "label", "id", "point", "reach", F.explode("other_cells").alias("cell")
    )
    cross_cell_df = (
        group_by_cell(queries_df)
        .cogroup(group_by_cell(own_cell_df.select(*assigned_df.columns)))
        .applyInArrow(
            lambda queries, cell_rows: _search_neighbouring_cell(queries, cell_rows, k),
            f"id long, {_NEAREST_FIELD}",
        )
    )
    return cross_cell_df.unionByName(own_cell_df.select(*cross_cell_df.columns))


def _build_kd_trees(points: DataFrame, size: int, points_per_cell: int) -> TreesByLabel:
    """Build one k-d tree per label from a sample capped at roughly ``MAX_SAMPLE`` points."""
    sample_rate = min(SAMPLE_PER_CELL / points_per_cell, MAX_SAMPLE / size)
    sample = (
        points.filter(random_fraction("cells", 0, "id") < sample_rate)
        .toArrow()
        .sort_by("id")
    )
    return {
        label: vars(CellTree.grow(_to_point_matrix(rows), SAMPLE_PER_CELL))
        for label, rows in _group_by_label(sample)
    }


def _get_tree(trees: TreesByLabel, label: int) -> CellTree:
    """Return the label's tree, or a single-cell tree if the label was too rare to be sampled."""
    return (
        CellTree(**trees[label])
        if label in trees
        else CellTree.grow(np.empty((0, 0)), 1)
    )


def _group_by_label(rows: ArrowRows) -> Iterator[tuple[int, ArrowRows]]:
    labels = rows["label"].to_numpy()
    return ((int(label), rows.filter(labels == label)) for label in np.unique(labels))


def _to_point_matrix(rows: ArrowRows) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["point"])).reshape(len(rows), -1)


def _place(
    batches: Iterator[pa.RecordBatch], trees: TreesByLabel
) -> Iterator[pa.RecordBatch]:
    """Assign each row to the ``cell`` that contains its point."""
    for batch in batches:
        for label, rows in _group_by_label(batch):
            cell_ids = _get_tree(trees, label).cell_of(_to_point_matrix(rows))
            yield rows.append_column("cell", pa.array(cell_ids))


def _search_own_cell(cell_rows: pa.Table, trees: TreesByLabel, k: int) -> pa.Table:
    """Add each row's in-cell neighbours, its search radius and the other cells in that radius."""
    cell_rows = cell_rows.sort_by("id")
    points = _to_point_matrix(cell_rows)
    sq_distances, indices = find_k_nearest(
        points, points, k, np.full(len(points), np.inf)
    )
    tree = _get_tree(trees, cell_rows["label"][0].as_py())
    sq_radii = sq_distances[:, -1]
    row_indices, cell_ids = tree.other_cells_within(points, sq_radii)
    other_cells = _to_list_array(
        np.bincount(row_indices, minlength=len(points)),
        pa.array(cell_ids[np.argsort(row_indices)]),
    )
    return (
        cell_rows.append_column(
            "nearest", _to_neighbour_lists(cell_rows, sq_distances, indices)
        )
        .append_column("reach", pa.array(sq_radii))
        .append_column("other_cells", other_cells)
    )


def _search_neighbouring_cell(
    queries: pa.Table, cell_rows: pa.Table, k: int
) -> pa.Table:
    """Find a cell's nearest rows within each query's radius, dropping queries with no match."""
    sq_distances = np.empty((0, k))
    indices = np.empty((0, k), np.int64)
    cell_rows = cell_rows.sort_by("id")
    if len(queries) and len(cell_rows):
        sq_radii = queries["reach"].to_numpy()
        sq_distances, indices = find_k_nearest(
            _to_point_matrix(queries), _to_point_matrix(cell_rows), k, sq_radii
        )
    matched_rows = np.flatnonzero((indices >= 0).any(axis=1))
    nearest = _to_neighbour_lists(
        cell_rows, sq_distances[matched_rows], indices[matched_rows]
    )
    return pa.table({"id": queries["id"].take(matched_rows), "nearest": nearest})


def _to_neighbour_lists(
    cell_rows: pa.Table, sq_distances: np.ndarray, indices: np.ndarray
) -> pa.Array:
    """Convert the output of ``find_k_nearest`` to lists of (squared distance, id) structs."""
    is_valid = indices >= 0
    fields = [sq_distances[is_valid], cell_rows["id"].to_numpy()[indices[is_valid]]]
    return _to_list_array(
        is_valid.sum(axis=1), pa.StructArray.from_arrays(fields, ["square", "id"])
    )


def _to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )

"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingle bags.

1. Exact duplicates are linked up front, and only one representative of each is processed further.
2. Texts are assigned to LSH buckets by bands of their BagMinHash signatures. Buckets that share
   the same shortest text, their pivot, form a group.
3. Each task verifies the multiset overlaps within a group, skipping pairs that are already
   connected. A group too large for one task is split into blocks, with the pivot replicated to each.
4. An edge between two blocks matters only if it merges two clusters. The few texts that share
   enough shingles with other clusters to do so are compared across pairs of blocks.

Each step emits at most one edge per input text, regardless of how many texts are similar.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.bag_minhash import (
    bags_to_sets,
    compute_lsh_band_keys,
    build_shingle_bags,
    compute_minhash_signatures,
)
from wardlight.llm.components import connected_components
from wardlight.llm.ragged import (
    Ragged,
    dictionary_encode,
    lengths_to_offsets,
    iter_chunk_slices,
    run_offsets,
)
from wardlight.llm.shuffles import checkpoint_and_release, join_skewed_aggregate
from wardlight.llm.texts import add_text_metrics, iter_text_chunks, valid_utf8_text
from wardlight.session import checkpoint, get_shuffle_partitions

_SKETCH_CHUNK_POINTS = 1 << 17


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_size) ** bands``:
    by default 3 in a million at 0.8, and under one in a trillion at 0.9. The block size limits only
    bound the memory and runtime of a task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    block_shingles: int = 1 << 19
    block_texts: int = 1024

    def least_overlap(self, size, other_size):
        """Return the minimum overlap for bags of these sizes to match, minus a float tolerance."""
        return (size + other_size) * (self.threshold / (1 + self.threshold)) - 1e-6


def cluster_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id``, the smallest id in its connected component.

    Two texts are linked if the similarity of their bags of word shingles is at least the threshold;
    every edge is verified against the bags. Words must match exactly. A text shorter than a shingle
    counts as one shingle, so null, empty and blank texts form a single cluster. Rows with the same
    id are treated as versions of one document and share its cluster. Rows with a null id and extra
    columns are ignored, long texts are not truncated, and empty input gives empty output.
    """
    texts = documents.select(F.col("doc_id").cast("long"), valid_utf8_text()).dropna(
        subset="doc_id"
    )
    sketches = checkpoint_and_release(
        add_text_metrics(
            texts,
            lambda: partial(_compute_sketches, likeness),
            "size long, bands array<long>",
        )
        .withColumn("digest", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
        .drop("text")
    )
    distinct_sketches = checkpoint(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n_copies"),
            *(F.first(name).alias(name) for name in ("size", "bands")),
        )
    )
    representatives = distinct_sketches.filter("n_copies > 1").select(
        "digest", F.col("doc_id").alias("original")
    )
    exact_edges = sketches.join(representatives, "digest").select("doc_id", "original")

    members = checkpoint_and_release(_group_by_pivot(distinct_sketches))
    groups = checkpoint(
        members.groupBy("pivot").agg(_n_fine_blocks(likeness).alias("n_blocks"))
    )
    candidate_ids = members.select(
        F.explode(F.array("pivot", "doc_id")).alias("doc_id")
    ).distinct()
    texts = checkpoint_and_release(texts.join(candidate_ids, "doc_id", "semi"))
    clusters = connected_components(
        _verify_candidates(_blocks(members, groups), texts, likeness).union(exact_edges)
    )
    split_groups = groups.filter("n_blocks > 1")
    if not split_groups.isEmpty():
        unresolved = _find_unresolved_members(
            members.join(split_groups, "pivot", "semi"), clusters, texts, likeness
        )
        cross_block_edges = _verify_candidates(
            _assign_block_pairs(unresolved, likeness), texts, likeness
        )
        clusters = connected_components(cross_block_edges.union(clusters))
    return _with_class_id(sketches.select("doc_id").distinct(), clusters)


def remove_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, plus all rows with a null id."""
    clusters = cluster_near_duplicates(documents, likeness)
    rows = documents.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    return (
        rows.join(clusters.filter("doc_id = class_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min_by("row", F.xxhash64("row.text")).alias("row"))
        .select("row.*")
        .union(documents.filter(F.isnull("doc_id")))
    )


def _compute_sketches(likeness: SimilarityConfig, texts: Ragged) -> dict:
    bags, counts = build_shingle_bags(texts, likeness.shingle_words)
    n_registers = likeness.bands * likeness.band_size
    band_keys = []
    for rows in iter_chunk_slices(
        lengths_to_offsets(bags.lengths + n_registers), _SKETCH_CHUNK_POINTS
    ):
        start, stop = bags.offsets[[rows.start, rows.stop]]
        chunk = Ragged.of_lengths(bags.values[start:stop], bags.lengths[rows])
        band_keys.append(
            compute_lsh_band_keys(
                compute_minhash_signatures(chunk, counts[start:stop], n_registers),
                likeness.bands,
            )
        )
    bands = Ragged.of_lengths(
        np.concatenate(band_keys).ravel(), np.full(len(texts), likeness.bands)
    )
    return {"size": bags.holding(counts).sums(), "bands": bands.to_lists()}


def _build_shingle_sets(texts: Ragged, likeness: SimilarityConfig) -> Ragged:
    return bags_to_sets(*build_shingle_bags(texts, likeness.shingle_words))


def _group_by_pivot(sketches: DataFrame) -> DataFrame:
    """Return each ``doc_id`` and its ``size`` once per ``pivot`` of its buckets, except itself."""
    banded = sketches.select("doc_id", "size", F.explode("bands").alias("band"))
    pivots = (
        banded.groupBy("band")
        .agg(
            F.min(F.struct("size", "doc_id"))["doc_id"].alias("pivot"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    return (
        join_skewed_aggregate(banded, pivots, ["band"])
        .filter(F.col("doc_id") != F.col("pivot"))
        .groupBy("pivot", "doc_id")
        .agg(F.min("size").alias("size"))
    )


def _n_blocks(likeness: SimilarityConfig, condition: Column | None = None) -> Column:
    """Build an aggregate for the number of blocks the texts need, filtered by any ``condition``."""
    size = F.col("size") if condition is None else F.when(condition, F.col("size"))
    required_blocks = F.greatest(
        F.sum(size) / likeness.block_shingles, F.count(size) / likeness.block_texts
    )
    return F.least(F.ceil(required_blocks), F.count(size))


def _n_fine_blocks(likeness: SimilarityConfig, split_factor: int = 8) -> Column:
    """Build an aggregate for a group's block count, scaled by ``split_factor`` if it is oversized.

    Oversized groups are split into smaller blocks because most of their texts match the pivot.
    """
    required_blocks = _n_blocks(likeness)
    return F.when(
        required_blocks > 1, F.least(required_blocks * split_factor, F.count("*"))
    ).otherwise(1)


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("pivot", "doc_id"), F.col(n_blocks_col))


def _blocks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each member to one block of its group, and replicate the pivot to every block."""
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    return (
        members.join(groups, "pivot")
        .select("pivot", "doc_id", _assign_block("n_blocks").alias("block"))
        .union(groups.select("pivot", F.col("pivot").alias("doc_id"), all_blocks))
        .select(F.xxhash64("pivot", "block").alias("tile"), "doc_id")
        .withColumn("class_id", F.col("doc_id"))
    )


def _find_unresolved_members(
    members: DataFrame,
    clusters: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return the members that could still match a different cluster in their group.

    A text's overlap with any other cluster is bounded by the number of its shingles that occur
    outside its own cluster. This prunes texts that share only boilerplate without any pairwise
    comparison.
    """

    def compute_shingles(chunk: Ragged) -> dict:
        return {"shingles": _build_shingle_sets(chunk, likeness).to_lists()}

    member_clusters = _with_class_id(members.select("doc_id").distinct(), clusters)
    shingles = checkpoint_and_release(
        add_text_metrics(
            member_clusters.join(texts, "doc_id"),
            lambda: compute_shingles,
            "shingles array<long>",
        ).drop("text")
    ).select("doc_id", "class_id", F.explode("shingles").alias("shingle"))
    is_cross_cluster = (F.min("class_id") < F.max("class_id")).alias("crosses")
    cross_cluster_shingles = (
        shingles.groupBy("shingle").agg(is_cross_cluster).filter("crosses")
    )
    shared_counts = (
        join_skewed_aggregate(shingles, cross_cluster_shingles, ["shingle"])
        .groupBy("doc_id", "class_id")
        .agg(F.count("*").alias("shared"))
    )
    min_match_size = F.col("size") * likeness.threshold
    candidates = checkpoint_and_release(
        members.join(shared_counts, "doc_id").filter(
            F.col("shared") >= likeness.least_overlap(F.col("size"), min_match_size)
        )
    )
    groups = (
        candidates.groupBy("pivot", "class_id")
        .agg(F.count("*").alias("n"), F.min("size").alias("size"))
        .groupBy("pivot")
        .agg(
            F.max(F.struct("n", "class_id")).alias("main"),
            F.min("size").alias("least_size"),
        )
    )
    return checkpoint(
        join_skewed_aggregate(candidates, groups, ["pivot"])
        .filter(
            F.col("shared")
            >= likeness.least_overlap(F.col("size"), F.col("least_size"))
        )
        .withColumn("is_main", F.col("class_id") == F.col("main.class_id"))
        .select("pivot", "doc_id", "size", "class_id", "is_main")
    )


def _assign_block_pairs(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Assign tiles so any two members of a group share one, unless both are in its top cluster.

    The top cluster, flagged by ``is_main``, is the largest one in the group.
    """
    is_main = F.col("is_main")
    n_others = F.col("n_others")
    groups = members.groupBy("pivot").agg(
        _n_blocks(likeness, ~is_main).alias("n_others"),
        _n_blocks(likeness, is_main).alias("n_main"),
    )
    block = F.when(is_main, n_others + _assign_block("n_main")).otherwise(
        _assign_block("n_others")
    )
    n_partners = F.when(is_main, n_others).otherwise(n_others + F.col("n_main"))
    tile = F.xxhash64(
        "pivot", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        join_skewed_aggregate(members, groups.filter(n_others > 0), ["pivot"])
        .withColumns(
            {"block": block, "partner": F.explode(F.sequence(F.lit(0), n_partners - 1))}
        )
        .select(tile.alias("tile"), "doc_id", "class_id")
    )


def _with_class_id(doc_ids: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = doc_ids.join(
        clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined.select("doc_id", F.coalesce("root", "doc_id").alias("class_id"))


def _verify_candidates(
    tile_assignments: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges connecting all clusters that have similar texts in the same ``tile``."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            chunks = iter_text_chunks(table["text"].combine_chunks())
            shingle_sets = Ragged.concat(
                [_build_shingle_sets(chunk, likeness) for _, chunk in chunks]
            )
            old_ids, tile_offsets = table["class_id"].to_numpy(), run_offsets(
                table["tile"].to_numpy()
            )
            tile_rows = Ragged(np.arange(len(table)), tile_offsets)
            new_ids = np.concatenate(
                [
                    _merge_similar_classes(shingle_sets.take(r), old_ids[r], likeness)
                    for r in tile_rows
                ]
            )
            yield pa.record_batch({"before": old_ids, "after": new_ids}).filter(
                old_ids != new_ids
            )

    return checkpoint_and_release(
        tile_assignments.join(texts, "doc_id")
        .select("tile", "class_id", "text")
        .repartition(get_shuffle_partitions(tile_assignments.sparkSession), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_partition, "before long, after long")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile into small tables, never splitting a tile across tables."""
    pending_batches = []
    for batch in batches:
        for rows, _ in iter_text_chunks(batch["text"]):
            table = pa.Table.from_batches([*pending_batches, batch[rows]])
            last_tile_start = run_offsets(table["tile"].to_numpy())[-2]
            pending_batches = table[last_tile_start:].to_batches()
            if last_tile_start:
                yield table[:last_tile_start]
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _merge_similar_classes(
    shingle_sets: Ragged, cluster_ids: np.ndarray, likeness: SimilarityConfig
) -> np.ndarray:
    """Merge clusters linked by a pair of similar texts in a tile and return the updated ids."""
    shingle_ids, distinct_shingles = dictionary_encode(shingle_sets.values)
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    shared = Ragged.of_lengths(
        shingle_ids[is_shared], shingle_sets.holding(is_shared).sums()
    )
    min_overlap = likeness.least_overlap(
        shingle_sets.lengths[:, None], shingle_sets.lengths
    )
    is_candidate = np.triu(
        np.minimum.outer(shared.lengths, shared.lengths) >= min_overlap, 1
    )
    in_row = np.zeros(len(distinct_shingles), bool)
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(
            is_candidate[row] & (cluster_ids != cluster_ids[row])
        )
        if len(candidates):
            in_row[shared[row]], candidate_sets = True, shared.take(candidates)
            matches = candidates[
                candidate_sets.holding(in_row[candidate_sets.values]).sums()
                >= min_overlap[row, candidates]
            ]
            in_row[shared[row]] = False
            cluster_ids[(cluster_ids[:, None] == cluster_ids[matches]).any(axis=1)] = (
                cluster_ids[row]
            )
    return cluster_ids

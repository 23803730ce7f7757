"""Exact top-k inner product search using MaxScore (Turtle and Flood, 1995) on a sharded index."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.llm.ragged import Ragged, run_offsets
from wardlight.session import get_shuffle_partitions

# Below this many queries, an extra block is not worth the cost of rebuilding a shard's index.
_SMALL_QUERY_COUNT = 256


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Convert each ``embedding`` to ``terms`` (dimensions) and ``weights`` (``floor(scale * x)``).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    return embeddings.filter(
        F.forall(components, lambda x: F.abs(x) < math.inf)
    ).select(
        "vec_id",
        F.transform(components, lambda _, dimension: dimension).alias("terms"),
        F.transform(components, lambda x: F.floor(x * scale)).alias("weights"),
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_postings: int = 1 << 20,
    block_queries: int = 1 << 14,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id``, distinct ``terms`` and their signed integer ``weights``.
    Candidates are partitioned into shards and queries into blocks, so neither input has to fit in
    memory. Every block is searched against every shard, and the per-shard results are merged.

    Ties are broken by the smaller id, and a query never matches its own id. Missing terms have
    weight 0, so vectors may be empty or differ in length. Duplicate candidates are ranked
    separately, duplicate queries are deduplicated, and rows with a null id are dropped. Other
    columns are ignored, and the result is empty if either input is. Weights large enough for a
    score to overflow 64 bits raise an error.
    """
    queries = _select_vector_columns(queries).distinct()
    candidates = _select_vector_columns(candidates)
    n_postings = candidates.agg(F.sum(F.size("terms") + 1)).first()[0] or 0
    n_shards = n_postings // shard_postings + 1
    n_queries = queries.count()
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    # Candidates are replicated to every block, so only use smaller blocks to fill idle task slots.
    n_blocks_for_parallelism = min(
        n_partitions // n_shards, n_queries // _SMALL_QUERY_COUNT + 1
    )
    n_blocks = max(n_queries // block_queries + 1, n_blocks_for_parallelism)
    n_partitions = min(n_partitions, 4 * n_shards * n_blocks)

    def hash_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def group_by_tile(vectors: DataFrame, shard: Column, block: Column):
        # An explicit partition count stops Spark from coalescing tiles, which are small but slow.
        tiled = vectors.withColumns({"shard": shard, "block": block})
        return tiled.repartition(n_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = np.hstack([np.empty((4, 0), np.int64), *_search_shard(shard, block, k)])
        return pa.table(list(hits), ["query_id", "variant", "vec_id", "score"])

    renamed_queries = queries.toDF("vec_id", "query_terms", "query_weights")
    variants = renamed_queries.withColumn(
        "variant", F.xxhash64("query_terms", "query_weights")
    )
    hits = (
        group_by_tile(candidates, hash_bucket(n_shards), explode_buckets(n_blocks))
        .cogroup(
            group_by_tile(variants, explode_buckets(n_shards), hash_bucket(n_blocks))
        )
        .applyInArrow(
            search_tile, "query_id long, variant long, vec_id long, score long"
        )
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _select_vector_columns(df: DataFrame) -> DataFrame:
    column_types = {"vec_id": "long", "terms": "array<long>", "weights": "array<long>"}
    return df.select(
        *(F.col(name).cast(dtype) for name, dtype in column_types.items())
    ).dropna()


def _list_column_to_ragged(column: pa.ChunkedArray) -> Ragged:
    lists = column.combine_chunks()
    return Ragged.of_lengths(
        lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> Iterator[np.ndarray]:
    if not len(shard) or not len(block):
        return
    shard = shard.sort_by("vec_id")
    postings = _list_column_to_ragged(shard["terms"]), _list_column_to_ragged(
        shard["weights"]
    )
    index = InvertedIndex(shard["vec_id"].to_numpy(), *postings)
    query_ids = block["vec_id"].to_pylist()
    variants = block["variant"].to_pylist()
    vectors = zip(
        _list_column_to_ragged(block["query_terms"]),
        _list_column_to_ragged(block["query_weights"]),
    )
    for query_id, variant, (terms, weights) in zip(query_ids, variants, vectors):
        hit_ids, scores = index.search(terms, weights, k, query_id)
        yield np.vstack(np.broadcast_arrays(query_id, variant, hit_ids, scores))


class InvertedIndex:
    """Maps each term to its posting list of rows and weights. Rows must be sorted by id."""

    def __init__(self, ids: np.ndarray, terms: Ragged, weights: Ragged):
        order = np.flatnonzero(weights.values)
        order = order[np.argsort(terms.values[order], kind="stable")]
        offsets = run_offsets(terms.values[order])
        self._ids = ids
        self._terms = terms.values[order[offsets[:-1]]]
        self._rows = Ragged(terms.owners()[order], offsets)
        self._weights = Ragged(weights.values[order], offsets)
        self._postings = self._rows.owners() * len(ids) + self._rows.values
        self._highest = np.maximum.reduceat(self._weights.values, offsets[:-1]).clip(
            min=0
        )
        self._lowest = np.minimum.reduceat(self._weights.values, offsets[:-1]).clip(
            max=0
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, skip_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows.

        The threshold is a score that at least ``k`` rows are known to reach. Terms whose upper
        bounds sum to less than the threshold are non-essential: no row can reach it on those terms
        alone. Only the essential posting lists are traversed. The non-essential ones are probed
        for rows that can still reach the threshold.
        """
        list_ids, weights, bounds = self._by_falling_bound(terms, weights)
        remaining_bounds = np.append(np.cumsum(bounds[::-1])[::-1], 0)
        rows = np.flatnonzero(self._ids != skip_id)
        scores = np.zeros(len(self._ids), np.int64)

        threshold, cursor = np.iinfo(np.int64).min, 0
        while cursor < len(list_ids) and remaining_bounds[cursor] >= threshold:
            np.add.at(
                scores,
                self._rows[list_ids[cursor]],
                weights[cursor] * self._weights[list_ids[cursor]],
            )
            cursor += 1
            if cursor.bit_count() == 1 and len(rows) > k:
                current_top_rows = rows[np.argpartition(scores[rows], -k)[-k:]]
                remaining_scores = weights[cursor:] @ self._probe(
                    list_ids[cursor:, None], current_top_rows
                )
                threshold = max(
                    threshold, (scores[current_top_rows] + remaining_scores).min()
                )

        for term_index in range(cursor, len(list_ids)):
            rows = rows[scores[rows] + remaining_bounds[term_index] >= threshold]
            scores[rows] += weights[term_index] * self._probe(
                list_ids[term_index], rows
            )
        rows = rows[scores[rows] >= threshold]
        top_rows = rows[np.argsort(-scores[rows], kind="stable")[:k]]
        return self._ids[top_rows], scores[top_rows]

    def _by_falling_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> list[np.ndarray]:
        """Return a query's posting list ids, weights and upper bounds, by descending bound."""
        is_indexed = np.isin(terms, self._terms)
        list_ids, weights = (
            np.searchsorted(self._terms, terms[is_indexed]),
            weights[is_indexed],
        )
        max_weights = self._highest[list_ids]
        min_weights = self._lowest[list_ids]
        if (
            np.abs(weights.astype(float))
            @ np.maximum(max_weights, -min_weights.astype(float))
            >= 2.0**62
        ):
            raise OverflowError("Scores do not fit in 64 bits; scale the weights down.")
        bounds = np.maximum(weights * max_weights, weights * min_weights)
        return [
            values[np.argsort(-bounds, kind="stable")]
            for values in (list_ids, weights, bounds)
        ]

    def _probe(self, list_ids: np.ndarray | int, rows: np.ndarray) -> np.ndarray:
        """Look up row weights in posting lists by binary search, returning 0 for absent rows."""
        lookup_keys = list_ids * len(self._ids) + rows
        positions = np.searchsorted(self._postings, lookup_keys).clip(
            max=len(self._postings) - 1
        )
        return np.where(
            self._postings[positions] == lookup_keys, self._weights.values[positions], 0
        )

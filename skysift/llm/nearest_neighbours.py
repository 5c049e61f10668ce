"""Approximate nearest neighbour search using forests of random-projection trees.

Vectors are hash-partitioned by id into shards and queries into blocks, both of bounded size, so
neither dense clusters nor duplicate vectors can overload a task. Each task indexes a shard and
searches it for a block of queries. All trees in a forest share one priority queue, which always
visits the leaf closest to the query next, and the vectors in the visited leaves are ranked by exact
distance. Spark then merges the per-shard results.

The number of leaves to visit depends on the data, so each forest calibrates it on its own vectors.
"""

import heapq
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from skysift.errors import require_positive
from skysift.llm.buckets import flat
from skysift.llm.hashing import HashGroups, hash_spans, concat_ranges
from skysift.llm.rows import deduplicate_by_key
from skysift.llm.texts import arrow_schema
from skysift.operators.execution import task_count
from skysift.operators.ranking import top_per_group

# Vector components per shard or query block: 32,768 vectors of dimension 64, or 2,048 of 1,024.
VALUES_PER_SHARD = 1 << 21
MIN_SHARDS = 8
LEAF_SIZE = 64
CALIBRATION_QUERIES = 48

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    n_trees: int = 16,
    target_recall: float = 0.97,
) -> DataFrame:
    """Find each query's ``k`` nearest vectors: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Ranks start at 1, the score is the exact Euclidean
    distance in double precision, and ties go to the smaller id. A query never matches its own id or
    a vector of another dimension; if it has fewer than ``k`` candidates, all are returned. Vectors
    that are null, all zero, or have a null or non-finite component are excluded. Rows with a null id
    are dropped, duplicate ids keep the greatest vector, and other columns are ignored.
    """
    require_positive(k=k, n_trees=n_trees)
    if not 0 < target_recall <= 1:
        raise ValueError(f"a recall cannot be {target_recall}")
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    n_blocks = _partition_count(queries)
    n_shards = max(MIN_SHARDS, _partition_count(vectors))
    n_tasks = max(task_count(vectors.sparkSession), n_shards)
    schema = arrow_schema(_CANDIDATE_SCHEMA)

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        keys = {
            "length": size("embedding"),
            bucket_col: pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int"),
            replica_col: explode(sequence(lit(0), lit(n_replicas - 1))),
        }
        return (
            df.withColumns(keys)
            .repartition(n_tasks, *sorted(keys))
            .groupBy(*sorted(keys))
        )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return schema.empty_table()
        forest = Forest(*_to_ids_and_matrix(shard), k, n_trees, target_recall)
        query_ids, query_vectors = _to_ids_and_matrix(block)
        vec_ids, scores = zip(*map(forest.nearest, query_ids, query_vectors))
        repeated_query_ids = np.repeat(query_ids, list(map(len, vec_ids)))
        return pa.table(
            [repeated_query_ids, np.concatenate(vec_ids), np.concatenate(scores)],
            schema=schema,
        )

    blocks = partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
    shards = partition_and_replicate(vectors, "shard", n_shards, "block", n_blocks)
    candidates = blocks.cogroup(shards).applyInArrow(search_shard, _CANDIDATE_SCHEMA)
    ranked = top_per_group(candidates, ["query_id"], ["score", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    # Spark orders NaN above infinity, so checking the maximum catches both.
    is_valid = (
        has_no_nulls
        & (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
    )
    # Re-alias the columns to avoid ambiguous references when both inputs are the same DataFrame.
    aliased = df.selectExpr("bigint(vec_id) AS vec_id", "embedding AS embedding")
    return deduplicate_by_key(aliased, "vec_id", "embedding").filter(is_valid)


def _partition_count(df: DataFrame) -> int:
    (n_values,) = df.agg(F.sum(size("embedding"))).first()
    return math.ceil((n_values or 1) / VALUES_PER_SHARD)


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    return table["vec_id"].to_numpy(), flat(table["embedding"]).astype(float).reshape(
        len(table), -1
    )


class Forest:
    """An index over vectors sorted by ascending id. Duplicate vectors are indexed as one point."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        n_trees: int,
        target_recall: float,
    ):
        offsets = np.arange(len(vectors) + 1) * vectors[0].nbytes
        self._copies = HashGroups(
            hash_spans(vectors.view(np.uint8).ravel(), offsets[:-1], offsets[1:])
        )
        self._ids, self._points, self._k = (
            ids[self._copies.order],
            vectors[self._copies.leaders],
            k,
        )
        self._random = np.random.default_rng(0)
        self._roots = [self._grow(np.arange(len(self._points))) for _ in range(n_trees)]
        self.n_leaves = self._leaves_needed(target_recall)

    def nearest(
        self, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the nearest vectors found, excluding ``query_id``."""
        is_candidate = np.zeros(len(self._points), bool)
        for leaf in itertools.islice(self._leaves(query), self.n_leaves):
            is_candidate[leaf] = True
        indices, distances = self._closest(query, np.flatnonzero(is_candidate))
        n_copies = np.minimum(self._copies.sizes[indices], self._k + 1)
        ids = self._ids[concat_ranges(self._copies.starts[indices], n_copies)]
        distances = np.repeat(distances, n_copies)
        order = np.lexsort((ids, distances))
        top_k = order[ids[order] != query_id][: self._k]
        return ids[top_k], distances[top_k]

    def _closest(
        self, query: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the ``k + 1`` nearest candidates, including ties."""
        deltas = self._points.take(indices, axis=0)
        deltas -= query
        distances = np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
        kth = min(self._k, len(indices) - 1)
        is_nearest = distances <= np.partition(distances, kth)[kth]
        return indices[is_nearest], distances[is_nearest]

    def _grow(self, indices: np.ndarray) -> tuple | np.ndarray:
        """Build a subtree: a leaf, or a median split along the line through two random points."""
        if len(indices) <= max(LEAF_SIZE, 2 * self._k + 1):
            return indices
        point_a, point_b = self._points[self._random.choice(indices, 2, replace=False)]
        normal = (point_a - point_b) / (np.linalg.norm(point_a - point_b) or 1)
        projections = self._points.take(indices, axis=0) @ normal
        mid = len(indices) // 2
        order = np.argpartition(projections, [mid - 1, mid])
        threshold = float(projections[order[mid - 1 : mid + 1]].mean())
        return (
            normal,
            threshold,
            self._grow(indices[order[:mid]]),
            self._grow(indices[order[mid:]]),
        )

    def _leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every tree's leaves, ordered by the summed squared margins of the splits crossed."""
        queue = [(0.0, i, root) for i, root in enumerate(self._roots)]
        tiebreaker = itertools.count(len(queue))
        while queue:
            cost, _, node = heapq.heappop(queue)
            while isinstance(node, tuple):
                normal, threshold, left, right = node
                margin = float(query.dot(normal)) - threshold
                node, far_child = (right, left) if margin > 0 else (left, right)
                heapq.heappush(
                    queue, (cost + margin * margin, next(tiebreaker), far_child)
                )
            yield node

    def _leaves_needed(self, target_recall: float) -> int:
        """Estimate how many leaves to visit to reach ``target_recall``, using sampled points."""
        all_indices = np.arange(len(self._points))
        leaf_ranks = [1]
        for query_idx in self._random.permutation(all_indices)[
            :CALIBRATION_QUERIES
        ].tolist():
            query = self._points[query_idx]
            missing = set(self._closest(query, all_indices)[0].tolist()) - {query_idx}
            leaves = enumerate(self._leaves(query), 1)
            while missing:
                rank, leaf = next(leaves)
                found = missing.intersection(leaf.tolist())
                leaf_ranks += [rank] * len(found)
                missing -= found
        return int(np.quantile(leaf_ranks, target_recall, method="higher"))

from collections import defaultdict

import numpy as np
import pytest

from skysift.llm import nearest_neighbours as search
from skysift.llm import queries
from skysift.llm.nearest_neighbours import Forest, nearest_neighbours
from skysift.operators.execution import create_local_table
from tests.helpers import INF, NAN, get_executed_plan, read_rows


def make_embeddings(spark, rows):
    return create_local_table(
        spark, rows, "vec_id bigint, embedding array<float>, score string"
    )


def collect_ranked_neighbours(df) -> dict[int, list[tuple]]:
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(df.collect()):
        neighbours[query_id].append((score, vec_id))
        assert rank == len(neighbours[query_id]) and neighbours[query_id] == sorted(
            neighbours[query_id]
        )
    return neighbours


def compute_recall(neighbours: dict, vectors: np.ndarray) -> float:
    """Return recall@10, asserting that scores are exact distances. IDs are row indices."""
    hits = []
    for query_id, pairs in neighbours.items():
        distances = np.linalg.norm(vectors - vectors[query_id].astype(float), axis=1)
        distances[query_id] = INF
        scores, ids = map(list, zip(*pairs))
        assert (
            scores == pytest.approx(distances[ids], rel=1e-12) and len(set(ids)) == 10
        )
        hits += [vec_id in ids for vec_id in np.argsort(distances, kind="stable")[:10]]
    return np.mean(hits)


def test_job_achieves_90_percent_recall(spark, large_dir):
    rows = sorted(read_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"])
    result_df = queries.embedding_neighbours(spark, large_dir)
    neighbours = collect_ranked_neighbours(result_df)
    assert sorted(neighbours) == list(
        range(0, len(rows), 100)
    ) and "Cartesian" not in get_executed_plan(result_df)
    assert (
        compute_recall(neighbours, np.array([row["embedding"] for row in rows])) >= 0.9
    )


def test_handles_multiple_shards_blocks_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(search, "VALUES_PER_SHARD", 2400)
    vectors = np.random.default_rng(0).normal(size=(3000, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    df = make_embeddings(spark, [(i, vector, None) for i, vector in enumerate(vectors)])
    neighbours = collect_ranked_neighbours(
        nearest_neighbours(df.filter("vec_id % 8 = 0"), df)
    )
    assert len(neighbours) == 375 and compute_recall(neighbours, vectors) >= 0.9
    assert neighbours[24] == [(0, vec_id) for vec_id in range(0, 33, 3) if vec_id != 24]


@pytest.mark.parametrize(("n_factors", "most_leaves"), [(64, 400), (4, 24)])
def test_forest_adapts_probed_leaf_count_to_data(n_factors, most_leaves):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(8000, n_factors)) @ rng.normal(size=(n_factors, 64))
    forest = Forest(np.arange(len(vectors)), vectors, 10, 16, 0.97)
    neighbours = {i: list(zip(*forest.nearest(i, vectors[i])[::-1])) for i in range(50)}
    assert compute_recall(neighbours, vectors) >= 0.9 and forest.n_leaves <= most_leaves


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, NAN], [1, INF], [-INF, 1]]
    rows = [
        (1, [1, 0]),
        (3, [1, 2]),
        (2, [1, -2]),
        (2, [1, -2]),
        (None, [1, 0]),
        (4, [1, 0, 0]),
    ]
    df = make_embeddings(
        spark, [(*row, "extra") for row in [*rows, *enumerate(invalid_vectors, 10)]]
    )
    expected = {1: [(2, 2), (2, 3)], 2: [(2, 1), (4, 3)], 3: [(2, 1), (4, 2)]}
    assert collect_ranked_neighbours(nearest_neighbours(df, df)) == expected
    assert nearest_neighbours(df, make_embeddings(spark, [])).isEmpty()
    assert nearest_neighbours(make_embeddings(spark, []), df).isEmpty()

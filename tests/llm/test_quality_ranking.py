from collections import Counter

import numpy as np
from numpy.testing import assert_allclose

from skysift.llm import queries
from skysift.llm.quality_ranking import minimise_pair_loss, rank_quality
from skysift.operators.execution import create_local_table
from tests.helpers import index_by_key, read_rows, collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    with_conflicting_columns,
)


def make_uppercase_text(seed: int, n_upper: int) -> str:
    """Build synthetic low-quality text whose first `n_upper` words are uppercase and end in !!."""
    words = make_random_text(seed, 100).split()
    return " ".join([f"{word.upper()}!!" for word in words[:n_upper]] + words[n_upper:])


def make_labels(spark, rows):
    return create_local_table(spark, rows, "doc_id bigint, quality int")


def test_recovers_true_weights_from_sampled_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([1.5, -0.5, 0])
    differences = rng.normal(size=(40_000, 3))
    wins = rng.random(len(differences)) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted_weights = minimise_pair_loss(differences * np.where(wins, 1, -1)[:, None])
    assert_allclose(fitted_weights, true_weights, atol=0.06)


def test_ranks_by_preferences_and_applies_quantile_cutoff(spark):
    docs = make_documents(
        spark, [make_uppercase_text(0, n_upper) for n_upper in range(100)]
    )
    pairs = [(a, a + 9) for a in range(0, 90, 3)] + [(None, 1), (5, 777)]
    preferences = create_local_table(spark, pairs, "winner_id bigint, loser_id bigint")
    ranked_df = rank_quality(
        docs, preferences=preferences, reject_share=0.25, pass_mark=0.3
    )
    result = index_by_key(ranked_df, "doc_id")
    assert sorted(result, key=lambda doc_id: -result[doc_id]["strength"]) == list(
        range(100)
    )
    assert [result[doc_id]["kept"] for doc_id in range(100)] == [True] * 75 + [
        False
    ] * 25
    assert result[74]["score"] > 0.3 > result[75]["score"]


def test_keeps_high_quality_documents_despite_label_noise(spark):
    texts = [make_uppercase_text(seed, 100 * (seed % 5 == 0)) for seed in range(300)]
    rows = [(doc_id, int(doc_id % 5 > 0 and doc_id % 29 > 0)) for doc_id in range(200)]
    labels = make_labels(spark, [*rows, (None, 1), (1, None), (999, 0)])
    result = index_by_key(
        rank_quality(make_documents(spark, texts), labels, max_pairs=500), "doc_id"
    )
    assert all(row["kept"] == (doc_id % 5 > 0) for doc_id, row in result.items())


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(0, 200_000),
        (None, "lost"),
        (4, "one"),
        (50, "one"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "score quality features kept"
    )
    result = index_by_key(
        rank_quality(docs, make_labels(spark, [(0, 0), (8, 0), (7, 1), (11, 1)])),
        "doc_id",
    )
    assert set(result) == {*range(12), 50} and all(
        0 <= r["score"] <= 1 for r in result.values()
    )
    assert (
        result[0]["score"] == result[1]["score"]
        and result[4]["score"] == result[50]["score"]
    )
    unranked = collect_rows(rank_quality(docs, make_labels(spark, [(1, 1)])))
    assert len(unranked) == 13 and all(row["kept"] for row in unranked)
    assert rank_quality(make_documents(spark, []), make_labels(spark, [])).isEmpty()


def test_predicts_held_out_labels(spark, large_dir):
    result = index_by_key(queries.quality_scores(spark, large_dir), "doc_id")
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in result.values())
    held_out = [
        row
        for row in read_rows(large_dir, "labels")
        if result[row["doc_id"]]["held_out"]
    ]
    confusion = Counter(
        (row["quality"], result[row["doc_id"]]["predicted"]) for row in held_out
    )
    for label in (0, 1):
        assert (
            confusion[label, label]
            >= 0.95 * (confusion[label, 0] + confusion[label, 1])
            > 0
        )

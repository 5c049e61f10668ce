import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skysift.llm import buckets, jaccard_join
from skysift.llm.components import connected_components
from skysift.llm.divide_skip import InvertedIndex
from skysift.llm.jaccard_join import link_similar_documents
from skysift.operators.execution import create_local_table, materialize
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    ascii_lower,
    make_random_text,
    with_conflicting_columns,
    split_words,
)


def reference_groups(
    texts: dict[int, str | None], width: int, threshold_pct: int
) -> list[tuple]:
    shingles, postings = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[i : i + width]) for i in starts}
        for shingle in shingles[doc_id]:
            postings[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in postings.values() for pair in itertools.combinations(ids, 2)
    )
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (a, b), n in overlaps.items():
        if (
            100 * n >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - n)
            and b not in groups[a]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(groups[doc_id])) for doc_id in texts
    )


def make_overlapping_corpus() -> dict[int, str | None]:
    """Build near-threshold clusters, a long chain, excerpts, duplicates and a shared passage."""
    base = make_random_text(1, 150)
    long_text = make_random_text(2, 500).split()
    passage = make_random_text(3, 60)
    texts = [apply_random_edits(base, seed, 1 + seed % 5) for seed in range(90)]
    texts += [" ".join(long_text[i : i + 100]) for i in range(0, 300, 6)]
    texts += [" ".join(long_text[-n:]) for n in (8, 11, 12, 20, 23, 27, 43, 50, 70)]
    texts += [
        f"{passage} {make_random_text(seed, seed % 14)}" for seed in range(100, 140)
    ]
    texts += [
        make_random_text(4, 30),
        make_random_text(4, 30).upper(),
        make_random_text(4, 30).replace(" ", "\n"),
    ] * 5
    texts += [make_random_text(seed, 12, 2) for seed in range(40)] + EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, -20))


@pytest.mark.parametrize(("width", "percent", "shard_docs"), [(4, 85, 4), (2, 55, 256)])
def test_groups_match_all_pairs_reference(
    spark, monkeypatch, width, percent, shard_docs
):
    monkeypatch.setattr(jaccard_join, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(buckets, "TEXT_BYTES_PER_CHUNK", 8000)
    texts = make_overlapping_corpus()
    result_df = link_similar_documents(
        make_documents(spark, texts.items()), width, percent / 100
    )
    assert sorted(result_df.collect()) == reference_groups(texts, width, percent)


def test_applies_exact_threshold_and_handles_edge_case_rows(spark):
    words = [f"w{i}" for i in range(40)]
    long_text = make_random_text(1, 200_000, 10**9)
    rows = [
        (1, " ".join(words[:20])),
        (2, " ".join(words[:17])),
        (None, "lost"),
        (7, "lost"),
    ]
    rows += [(3, " ".join(words[20:])), (4, " ".join(words[24:])), (4, "a"), (1, None)]
    rows += [(5, long_text), (5, long_text), (6, apply_random_edits(long_text, 0, 9))]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "n_shingles component_id shard count"
    )
    result = (
        link_similar_documents(docs, 1, 0.85).select("doc_id", "component_id").collect()
    )
    assert sorted(result) == [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 5), (7, 7)]


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert link_similar_documents(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        link_similar_documents(make_documents(spark, []), threshold=0)


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(0, 10**6), st.integers(1, 30), st.integers(1, 120))
def test_divide_skip_finds_all_documents_meeting_min_overlap(seed, n_docs, n_shingles):
    rng = np.random.default_rng(seed)
    has_shingle = rng.random((n_docs + 1, n_shingles)) < rng.random(n_shingles)
    has_shingle = has_shingle[:, rng.integers(n_shingles, size=n_shingles)]
    has_shingle[:, 0] = True
    query, docs = has_shingle[0], has_shingle[1:]
    overlaps = (docs & query).sum(axis=1)
    min_overlaps = np.maximum(1, int(np.median(overlaps)) + rng.integers(-1, 3, n_docs))
    candidate_mask = rng.random(n_docs) < 0.8
    index = InvertedIndex(docs.nonzero()[1].astype(np.uint64), docs.sum(axis=1))
    matches = index.search(
        np.flatnonzero(query).astype(np.uint64), min_overlaps, candidate_mask
    )
    assert (
        list(matches)
        == np.flatnonzero(candidate_mask & (overlaps >= min_overlaps)).tolist()
    )


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(100), 100)
    edges = [*itertools.pairwise(nodes), (500, 501), (501, 500), (7, 7)]
    result_df = connected_components(
        create_local_table(spark, edges, "a long, b long"), materialize
    )
    assert sorted(result_df.collect()) == [
        *((node, 0) for node in range(1, 100)),
        (501, 500),
    ]

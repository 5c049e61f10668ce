import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from skysift.llm import language_model, queries
from skysift.llm.language_model import Smoothing, score_documents
from tests.helpers import index_by_key, collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    make_random_text,
    with_conflicting_columns,
    split_words,
)

BEGIN, END = 0, 1


def reference_scores(
    texts: list, train_texts: list, smoothing: Smoothing
) -> list[dict]:
    """Score texts by interpolating token probabilities directly, without states or failure arcs."""
    context_size = len(smoothing.weights)

    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = [BEGIN] * context_size + split_words(ascii_lower(text)) + [END]
        return [
            tuple(tokens[i - context_size : i + 1])
            for i in range(context_size, len(tokens))
        ]

    ngram_counts = Counter(
        ngram[n:]
        for text in train_texts
        for ngram in extract_ngrams(text)
        for n in range(len(ngram))
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
    total = context_counts[()] + smoothing.added_count * (
        sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )

    def score_ngram(ngram: tuple, weights: tuple) -> float:
        p = (ngram_counts[ngram[-1:]] + smoothing.added_count) / total
        for n, weight in enumerate(weights, 2):
            if context_count := context_counts[ngram[-n:-1]]:
                p = weight * ngram_counts[ngram[-n:]] / context_count + (1 - weight) * p
        return math.log10(p)

    return [
        {
            "n_tokens": len(doc_ngrams),
            "n_known": sum(ngram_counts[ngram[-1:]] > 0 for ngram in doc_ngrams),
            "train_tokens": context_counts[()],
            "base_score": sum(score_ngram(ngram, ()) for ngram in doc_ngrams),
            "score": sum(score_ngram(ngram, smoothing.weights) for ngram in doc_ngrams),
        }
        for doc_ngrams in map(extract_ngrams, texts)
    ]


@pytest.mark.parametrize("weights", [(), (0.25, 0.25), (0.7, 0.5, 0.2)])
def test_automaton_scores_match_direct_interpolation(spark, monkeypatch, weights):
    monkeypatch.setattr(language_model, "LARGE_CHUNK_BYTES", 2000)
    texts = [
        make_random_text(seed, 7 * seed, 3 + seed) for seed in range(40)
    ] + EDGE_CASE_TEXTS * 2
    texts += [make_random_text(1, 300, 5).upper(), make_random_text(2, 30_000, 40)]
    smoothing = Smoothing(weights=weights)
    scores = score_documents(
        make_documents(spark, texts), expr("doc_id % 3 > 0"), smoothing
    )
    result = index_by_key(scores, "doc_id")
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3]
    for doc_id, expected in enumerate(reference_scores(texts, train_texts, smoothing)):
        expected |= {"doc_id": doc_id, "held_out": doc_id % 3 == 0}
        assert result[doc_id] == pytest.approx(expected, rel=1e-10)


def test_handles_edge_case_rows(spark):
    rows = [(None, "a b"), (1, "a"), (1, "a")]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "score chunk texts is_training"
    )
    result = collect_rows(score_documents(docs, expr("doc_id > 0")))
    summary = Counter(
        (row["doc_id"], row["held_out"], row["n_known"]) for row in result
    )
    assert (
        summary == {(None, True, 2): 1, (1, False, 2): 2}
        and result[0]["train_tokens"] == 4
    )
    untrained = collect_rows(score_documents(docs, lit(False)))
    assert {(row["n_known"], row["base_score"], row["score"]) for row in untrained} == {
        (0, 0, 0)
    }
    assert score_documents(make_documents(spark, []), lit(True)).isEmpty()


def test_outperforms_unigram_baseline_on_held_out_documents(spark, large_dir):
    result = collect_rows(queries.language_model_scores(spark, large_dir))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 10 == 0) for r in result
    )
    held_out = [row for row in result if row["held_out"]]
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )
    assert result[0]["train_tokens"] == sum(
        row["n_tokens"] for row in result if not row["held_out"]
    )

import itertools
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skysift.llm import queries
from skysift.llm.language_id import (
    identify_languages,
    train_language_model,
    viterbi_spans,
)
from skysift.operators.execution import create_local_table
from tests.helpers import index_by_key, read_rows, collect_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

# Synthetic training sentences.
SENTENCES = {
    "en": "the weather was fine and they walked through the woods with their neighbours",
    "de": "das Wetter war schön und sie gingen mit ihren Nachbarn durch den Wald",
    "ru": "погода была хорошей и они гуляли по лесу с соседями",
    "ja": "天気が良かったので 隣人と森を歩きました",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [*SENTENCES.items(), (None, "unlabelled"), ("xx", None), ("yy", "123")]
    return train_language_model(
        create_local_table(spark, rows, "lang string, text string")
    )


def test_segments_mixed_language_text_into_spans(spark, model):
    segments = [("de", SENTENCES["de"]), ("ru", "по лесу")]
    segments += [("en", f"{SENTENCES['en']}, " * 2 + "fine")]
    text = " 12 ".join(segment for _, segment in segments)
    loanword_text = SENTENCES["en"].replace("woods", "Wald")
    result = index_by_key(
        identify_languages(make_documents(spark, ["é", text, loanword_text], 1), model),
        "doc_id",
    )
    spans = [
        (span["lang"], text[span["start"] : span["stop"]])
        for span in result[1]["spans"]
    ]
    assert spans == segments
    assert result[1]["lang_pred"] == "en" and 0.5 < result[1]["score"] < 0.8
    assert [span["lang"] for span in result[2]["spans"]] == ["en"] and result[2][
        "score"
    ] > 0.99


def test_unseen_words_fall_back_to_unicode_script(spark, model):
    result = index_by_key(
        identify_languages(make_documents(spark, ["щфъ", "カタカナ", "λόγος"]), model),
        "doc_id",
    )
    assert [result[i]["lang_pred"] for i in range(2)] == ["ru", "ja"]
    assert (
        result[0]["score"] == 1
        and result[2]["lang_pred"] in SENTENCES
        and result[2]["score"] < 0.5
    )


def test_handles_edge_case_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 ... 3 😀",
        f"{SENTENCES['de']} " * 4000,
        (None, "the"),
        (0, None),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "lang lang_pred score found"
    )
    result = collect_rows(identify_languages(docs, model))
    assert len(result) == len(texts) and all(0 <= row["score"] <= 1 for row in result)
    undetermined = [row for row in result if row["lang_pred"] == "und"]
    assert sorted(row["doc_id"] for row in undetermined) == [
        0,
        0,
        1,
        2,
        3,
        len(EDGE_CASE_TEXTS),
    ]
    assert all(row["score"] == 0 and not row["spans"] for row in undetermined)
    assert identify_languages(make_documents(spark, []), model).isEmpty()
    assert (
        identify_languages(make_documents(spark, [None]), model).first().lang_pred
        == "und"
    )
    untrained_model = train_language_model(docs.filter("false"))
    assert {
        row[1:3] for row in identify_languages(docs, untrained_model).collect()
    } == {("und", 0)}


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=4), st.integers(0, 1000))
def test_viterbi_finds_optimal_path(lengths, seed):
    scores = np.random.default_rng(seed).normal(size=(sum(lengths), 3))
    starts, labels = viterbi_spans(scores, np.array(lengths), 0.8)
    predicted = np.repeat(labels, np.diff(starts, append=len(scores)))
    for rows in np.split(np.arange(len(scores)), np.cumsum(lengths)[:-1]):
        best_path = max(
            map(list, itertools.product(range(3), repeat=len(rows))),
            key=lambda path: scores[rows, path].sum()
            - 0.8 * np.count_nonzero(np.diff(path)),
        )
        assert predicted[rows].tolist() == best_path


def test_identifies_language_of_held_out_documents(spark, small_dir):
    ground_truth = index_by_key(read_rows(small_dir, "documents"), "doc_id")
    result = collect_rows(queries.document_languages(spark, small_dir))
    hits = Counter(
        r["lang_pred"] == ground_truth[r["doc_id"]]["lang"]
        for r in result
        if r["held_out"]
    )
    assert len(result) == len(ground_truth) and hits[True] >= 0.97 * hits.total() > 0

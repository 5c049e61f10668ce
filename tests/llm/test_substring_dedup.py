import pytest

from skysift.llm import buckets
from skysift.llm.substring_dedup import remove_repeated_passages
from tests.helpers import index_by_key
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    with_conflicting_columns,
    split_words,
)


def reference_removed_positions(
    texts: dict[int, str | None], width: int
) -> dict[int, set[int]]:
    """Return the word positions to remove from each document, computed by brute force."""
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = [
            " ".join(words[i : i + width]) for i in range(len(words) - width + 1)
        ]
        starts = [i for i, window in enumerate(windows) if window in seen]
        removed[doc_id] = {
            start + offset for start in starts for offset in range(width)
        }
        seen.update(windows)
    return removed


def get_remaining_words(text: str | None, removed: set[int]) -> list[str]:
    return [word for i, word in enumerate(split_words(text)) if i not in removed]


@pytest.mark.parametrize(("width", "chunk_bytes"), [(1, 500), (5, 500), (5, 1 << 22)])
def test_removal_matches_brute_force(spark, monkeypatch, width, chunk_bytes):
    monkeypatch.setattr(buckets, "TEXT_BYTES_PER_CHUNK", chunk_bytes)
    texts = (
        [make_random_text(seed, seed, 4) for seed in range(60)]
        + EDGE_CASE_TEXTS * 2
        + ["a b " * 40] * 30
    )
    texts = {doc_id * 37 % 211 - 50: text for doc_id, text in enumerate(texts)}
    actual = index_by_key(
        remove_repeated_passages(make_documents(spark, texts.items()), width), "doc_id"
    )
    assert actual.keys() == texts.keys()
    for doc_id, removed in reference_removed_positions(texts, width).items():
        row, text = actual[doc_id], texts[doc_id]
        assert split_words(row["text"]) == get_remaining_words(text, removed)
        assert (row["n_words"], row["n_removed"]) == (
            len(split_words(text)),
            len(removed),
        )
        boundaries = sorted(removed ^ {i + 1 for i in removed})
        assert [
            boundary for interval in row["removed"] for boundary in interval.values()
        ] == boundaries
        assert removed or row["text"] == text


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [
        "a b c",
        "x\n a\tb c\ny  z ",
        " p\nq a b c\n",
        "a b c  r",
        " a b c ",
        "u v w u v w",
    ]
    actual = index_by_key(
        remove_repeated_passages(make_documents(spark, texts), 3), "doc_id"
    )
    expected = ["a b c", "x\n y  z ", " p\nq", "r", "", "u v w u v w"]
    assert [actual[doc_id]["text"] for doc_id in range(len(texts))] == expected


def test_detects_duplicate_passage_in_long_document(spark):
    passage = make_random_text(1, 50)
    short_passage = make_random_text(2, 49)
    texts = [
        f"{passage} x {short_passage}",
        f"{make_random_text(3, 900_000)} {passage} y {short_passage}",
    ]
    actual = index_by_key(
        remove_repeated_passages(make_documents(spark, texts)).drop("text"), "doc_id"
    )
    assert (
        actual[1]["removed"] == [{"start": 900_000, "stop": 900_050}]
        and not actual[0]["removed"]
    )


def test_handles_nulls_duplicate_ids_column_conflicts_and_empty_input(spark):
    rows = [(None, "a b"), (2, "a b"), (2, "a b"), (3, "c d"), (3, None), (4, "c d e")]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "removed n_words repeats bucket picked"
    )
    actual = index_by_key(remove_repeated_passages(docs_df, 2), "doc_id")
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == {
        2: "a b",
        3: "c d",
        4: "e",
    }
    assert (
        actual[4]["n_words"] == 3
        and actual[4]["repeats"] == actual[4]["picked"] == "extra"
    )
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()

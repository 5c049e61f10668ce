from collections import Counter

import pytest

from skysift.llm import queries
from skysift.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.helpers import index_by_key, get_executed_plan, read_rows, collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    with_conflicting_columns,
    split_words,
)


def reference_metrics(
    text: str | None, limits: QualityThresholds = QualityThresholds()
) -> dict:
    words = split_words(text)
    n_chars = sum(map(len, words))

    def find_repeated_positions(n: int, include_first: bool) -> set[int]:
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        seen = set()
        positions = set()
        for i, ngram in enumerate(ngrams):
            if ngram in seen or include_first and counts[ngram] > 1:
                positions.update(range(i, i + n))
            seen.add(ngram)
        return positions

    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    dup_line_chars = sum(
        (n - 1) * len("".join(split_words(line))) for line, n in line_counts.items()
    )
    dup_line_ratio = dup_line_chars / max(n_chars, 1)
    dup_ngram_ratios = [
        sum(len(words[i]) for i in find_repeated_positions(n, False)) / max(n_chars, 1)
        for n, _ in limits.ngram_shares
    ]
    base_failed = len(words) < 50 or 100 * len(
        find_repeated_positions(3, True)
    ) > 50 * len(words)
    ngrams_passed = all(
        ratio <= limit
        for ratio, (_, limit) in zip(dup_ngram_ratios, limits.ngram_shares)
    )
    return {
        "n_words": len(words),
        "word_chars": n_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "n_repeat_words": len(find_repeated_positions(3, True)),
        "base_failed": base_failed,
        "kept": not base_failed
        and ngrams_passed
        and dup_line_ratio <= limits.line_share,
        "dup_line_share": dup_line_ratio,
        "dup_ngram_shares": dup_ngram_ratios,
    }


def test_metrics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a a a a",
        make_random_text(0, 120_000, 30),
    ]
    texts += [
        make_random_text(seed, 20 * seed, seed).replace("w1 ", "wé\n")
        for seed in range(2, 14)
    ]
    result = index_by_key(apply_quality_rules(make_documents(spark, texts)), "doc_id")
    assert result == {
        i: {"doc_id": i, **reference_metrics(text)} for i, text in enumerate(texts)
    }


def test_each_rule_rejects_independently(spark):
    long_line = "an-enormously-long-line-of-one-word-" * 5
    phrase = " ".join(f"lengthy-repeated-word-number-{i}" for i in range(10))
    texts = [
        make_random_text(1, 50),
        make_random_text(1, 49),
        make_random_text(2, 60) + f"\n{long_line}" * 3,
    ]
    texts += [
        f"{phrase} {make_random_text(3, 40)} {phrase}",
        "{0} {1} {0}".format(make_random_text(4, 15), make_random_text(5, 30)),
    ]
    result = index_by_key(apply_quality_rules(make_documents(spark, texts)), "doc_id")
    flags = [(result[i]["base_failed"], result[i]["kept"]) for i in range(5)]
    assert flags == [
        (False, True),
        (True, False),
        (False, False),
        (False, False),
        (False, True),
    ]


def test_preserves_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [(None, "a"), (1, "b"), (1, "b")]), "kept measures"
    )
    result = collect_rows(apply_quality_rules(docs))
    assert Counter(row["doc_id"] for row in result) == {None: 1, 1: 2}
    assert apply_quality_rules(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        QualityThresholds(ngram_shares=((2, 0.5),))


def test_keeps_high_quality_sample_documents_without_shuffle(spark, large_dir):
    result_df = queries.repetition_verdicts(spark, large_dir)
    result = index_by_key(result_df, "doc_id")
    high_quality = [
        result[row["doc_id"]]
        for row in read_rows(large_dir, "labels")
        if row["quality"]
    ]
    kept_flags = [row["kept"] for row in high_quality if not row["base_failed"]]
    assert sum(kept_flags) >= 0.99 * len(
        kept_flags
    ) > 0 and "Exchange" not in get_executed_plan(result_df)

"""Rule-based quality filters for short and repetitive texts.

Line hashes and rolling hashes of word n-grams of several lengths measure how many of a text's
characters duplicate earlier content. Each text is evaluated independently, so there is no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from skysift.llm.hashing import HashGroups, RollingHash, hash_spans, prefix_sums
from skysift.llm.texts import Words, chunked_udf, sanitize_text, translate

SYMBOLS = b"#*$%&|<>"
MIN_NGRAM_LENGTH = 3

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, base_failed boolean, kept boolean, dup_line_share double,
    dup_ngram_shares array<double>"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to be kept. Shares are fractions of its word characters.

    ``ngram_shares`` pairs each n-gram length with the maximum share that duplicates may cover. The
    defaults tolerate a refrain, or a notice repeated in the header and footer of a short page.
    """

    min_words: int = 50
    repeat_word_percent: int = 50
    line_share: float = 0.30
    ngram_shares: tuple[tuple[int, float], ...] = (
        (3, 0.40),
        (5, 0.35),
        (7, 0.32),
        (10, 0.30),
    )

    def __post_init__(self):
        if min((n for n, _ in self.ngram_shares), default=0) < MIN_NGRAM_LENGTH:
            raise ValueError(
                f"name at least one n-gram length, and none below {MIN_NGRAM_LENGTH}"
            )


def apply_quality_rules(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`repetition_metrics` for every row of ``docs``.

    Null and duplicate ids pass through, and other columns are ignored.
    """
    metrics = docs.select(
        "doc_id", repetition_metrics("text", limits).alias("measures")
    )
    return metrics.select("doc_id", "measures.*")


def repetition_metrics(
    text_col: str = "text", limits: QualityThresholds = QualityThresholds()
) -> Column:
    """Return a struct of repetition metrics for a text column, including the ``kept`` flag.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (:data:`SYMBOLS`).
    - ``n_dup_lines``, ``dup_line_share``: count and share of non-blank lines seen earlier.
    - ``n_repeat_words``: words in repeated trigrams, including the first occurrence.
    - ``dup_ngram_shares``: for each n-gram length, the share covered by n-grams seen earlier.
    - ``base_failed``: too few words or too many repeated words. ``kept``: all thresholds are met.

    Thresholds are inclusive. Null or empty text has 0 for every metric and fails as too short.
    """
    return chunked_udf(partial(_compute_metrics, limits=limits), _METRICS_SCHEMA)(
        sanitize_text(text_col)
    )


def _compute_metrics(texts: pa.Array, limits: QualityThresholds) -> dict:
    words = Words(texts)
    continuation_word_idx = (
        np.searchsorted(words.starts, words.continuation_bytes()) - 1
    )
    extra_bytes = np.bincount(continuation_word_idx, minlength=len(words.starts))
    char_offsets = prefix_sums(words.ends - words.starts - extra_bytes)
    word_chars = np.diff(char_offsets[words.bounds])
    rolling_hash = RollingHash(words.hashes())

    def group_ngrams(starts: np.ndarray, n: int) -> HashGroups:
        return HashGroups(
            words.within_text(rolling_hash.of(starts, n), words.owners[starts])
        )

    def count_covered(starts: np.ndarray, n: int, offsets: np.ndarray) -> np.ndarray:
        stops = np.minimum(starts + n, np.append(starts[1:], len(words.starts)))
        return words.per_text(words.owners[starts], offsets[stops] - offsets[starts])

    window_starts = words.window_starts(MIN_NGRAM_LENGTH)
    groups = group_ngrams(window_starts, MIN_NGRAM_LENGTH)
    repeated = window_starts[groups.spread(groups.sizes > 1)]
    n_repeat_words = count_covered(
        repeated, MIN_NGRAM_LENGTH, np.arange(len(char_offsets))
    )

    lengths, max_shares = zip(*limits.ngram_shares)
    shares = np.empty((len(texts), len(lengths)))
    for i, n in enumerate(lengths):
        # A longer n-gram can only repeat where the shortest one does.
        starts = repeated[repeated + n <= words.bounds[words.owners[repeated] + 1]]
        duplicates = np.delete(starts, group_ngrams(starts, n).leaders)
        shares[:, i] = count_covered(duplicates, n, char_offsets) / np.maximum(
            word_chars, 1
        )

    line_starts, line_stops = _find_duplicate_lines(words)
    line_text_idx = words.owners[line_starts]
    line_chars = words.per_text(
        line_text_idx, char_offsets[line_stops] - char_offsets[line_starts]
    )
    line_share = line_chars / np.maximum(word_chars, 1)
    symbol_offsets = np.flatnonzero(translate(words.data, _IS_SYMBOL).view(bool))
    too_repetitive = 100 * n_repeat_words > limits.repeat_word_percent * words.counts
    base_failed = (words.counts < limits.min_words) | too_repetitive
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.text_bounds)),
        "n_dup_lines": words.per_text(line_text_idx),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (line_share <= limits.line_share)
        & (shares <= max_shares).all(axis=1),
        "dup_line_share": line_share,
        "dup_ngram_shares": pa.FixedSizeListArray.from_arrays(
            shares.ravel(), len(lengths)
        ),
    }


def _find_duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return start and stop word indices of lines that duplicate an earlier line of their text."""
    bounds = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    line_starts = np.searchsorted(words.starts, bounds)
    lines = np.flatnonzero(np.diff(line_starts))
    hashes = hash_spans(words.data, bounds[lines], bounds[lines + 1])
    groups = HashGroups(words.within_text(hashes, words.owners[line_starts[lines]]))
    duplicates = np.delete(lines, groups.leaders)
    return line_starts[duplicates], line_starts[duplicates + 1]

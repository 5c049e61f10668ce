"""Substring deduplication: remove long passages that already appear in an earlier document.

Every sliding window of words gets a Rabin-Karp hash, and Spark groups equal hashes. Windows that
also occur in a document with a smaller id are joined back to their documents, merged into maximal
intervals and removed. The text itself is shuffled only once, for that join.

One 64-bit hash identifies a window and a second one selects its bucket. This keeps the collision
probability per window near 1e-13, regardless of corpus size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from skysift.errors import require_positive
from skysift.llm.buckets import compare_in_buckets, flat, nest_by_key
from skysift.llm.hashing import BASES, HashGroups, RollingHash, mix64, prefix_sums
from skysift.llm.rows import deduplicate_by_key
from skysift.llm.texts import Words, chunked_udf, bytes_to_texts, sanitize_text
from skysift.operators.execution import materialize

_DEDUP_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start:int,stop:int>>"


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove from ``text`` every word window that also occurs under a smaller ``doc_id``.

    Windows are matched against the original input, and repeats confined to one document are
    ignored. The remaining text keeps its whitespace. Null texts and texts shorter than a window are
    unchanged, and a full duplicate becomes empty. Adds ``n_words`` (before removal), ``n_removed``
    and ``removed`` (half-open intervals of word indices), overwriting any columns with those names.
    Other columns pass through. Null ids are dropped, and duplicate ids keep the maximum text.
    """
    require_positive(window_words=window_words)
    docs = deduplicate_by_key(docs, "doc_id", "text")
    # Force a sort-merge join: runs of indices compress so well that Spark might broadcast them.
    repeats = materialize(find_repeated_windows(docs, window_words)).hint("merge")
    dedup_udf = chunked_udf(
        partial(_remove_passages, width=window_words), _DEDUP_SCHEMA
    )
    result = col("removed")
    return (
        docs.drop("removed")
        .join(repeats.withColumnRenamed("repeats", "removed"), "doc_id", "left")
        .withColumn("removed", dedup_udf(sanitize_text(), "removed"))
        .withColumns(
            {
                "text": when(result["n_removed"] > 0, result["text"]).otherwise(
                    col("text")
                ),
                **{name: result[name] for name in ("n_words", "n_removed", "removed")},
            }
        )
    )


def find_repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """Return ``repeats`` per ``doc_id``: the first start of each window seen under a smaller id."""
    return compare_in_buckets(
        docs,
        partial(_find_repeats_in_chunk, width=width),
        _find_repeats_in_bucket,
        _group_repeats_by_document,
        arrays="hashes array<bigint>, doc_ids array<bigint>, starts array<int>",
        schema="doc_id bigint, repeats array<int>",
    )


def _find_repeats_in_chunk(doc_ids: np.ndarray, texts: pa.Array, width: int) -> tuple:
    """Return the repeats within a chunk, plus the bucket hashes and entries to shuffle.

    Only a window's first occurrence in the chunk is shuffled, as no other can be the corpus's first.
    """
    words = Words(texts)
    word_hashes = words.hashes()
    positions = words.window_starts(width)
    hashes = RollingHash(word_hashes).of(positions, width)
    text_idx = words.owners[positions]
    starts = (positions - words.bounds[text_idx]).astype(np.int32)
    groups = HashGroups(hashes)
    is_first, is_repeat = np.zeros((2, len(positions)), bool)
    is_first[groups.leaders] = True
    is_repeat[groups.order[1:]] = np.diff(text_idx[groups.order]) != 0
    first_idx = np.flatnonzero(is_first)
    repeat_idx = np.flatnonzero(is_repeat & ~is_first)
    findings, entries = (
        {"doc_ids": doc_ids[text_idx[idx]], "starts": starts[idx]}
        for idx in (repeat_idx, first_idx)
    )
    entries["hashes"] = hashes[first_idx].view(np.int64)
    return (
        findings,
        RollingHash(word_hashes, BASES[1]).of(positions[first_idx], width),
        entries,
    )


def _find_repeats_in_bucket(entries: pa.Table) -> dict:
    groups = HashGroups(flat(entries["hashes"]))
    doc_ids = flat(entries["doc_ids"])
    counts = groups.sizes[groups.sizes > 1]
    shared_idx = groups.order[np.repeat(groups.sizes > 1, groups.sizes)]
    min_doc_ids = np.minimum.reduceat(doc_ids[shared_idx], prefix_sums(counts)[:-1])
    repeat_idx = shared_idx[doc_ids[shared_idx] > np.repeat(min_doc_ids, counts)]
    return {
        "doc_ids": doc_ids[repeat_idx],
        "starts": flat(entries["starts"])[repeat_idx],
    }


def _group_repeats_by_document(findings: pa.Table) -> pa.Table:
    doc_ids = flat(findings["doc_ids"])
    order = HashGroups(mix64(doc_ids)).order
    return pa.table(
        nest_by_key("doc_id", doc_ids[order], repeats=flat(findings["starts"])[order])
    )


def _remove_passages(texts: pa.Array, repeats: pa.Array, width: int) -> dict:
    words = Words(texts)
    matches = (
        words.bounds[pc.list_parent_indices(repeats).to_numpy()]
        + repeats.flatten().to_numpy()
    )
    starts, stops = _merge_windows(
        words, _find_all_occurrences(words, matches, width), width
    )
    text_idx = words.owners[starts]
    intervals = pa.StructArray.from_arrays(
        [
            (endpoints - words.bounds[text_idx]).astype(np.int32)
            for endpoints in (starts, stops)
        ],
        ["start", "stop"],
    )
    return {
        "text": _remove_intervals(words, starts, stops),
        "n_words": words.counts,
        "n_removed": words.per_text(text_idx, stops - starts),
        "removed": pa.ListArray.from_arrays(
            prefix_sums(words.per_text(text_idx)), intervals
        ),
    }


def _find_all_occurrences(words: Words, matches: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted starts of all windows equal to one of ``matches`` in the same text."""
    starts = words.window_starts(width)
    starts = starts[(words.per_text(words.owners[matches]) > 0)[words.owners[starts]]]
    groups = HashGroups(
        words.within_text(
            RollingHash(words.hashes()).of(starts, width), words.owners[starts]
        )
    )
    is_match = np.zeros(len(words.starts), bool)
    is_match[matches] = True
    return starts[groups.spread(groups.totals(is_match[starts]) > 0)]


def _merge_windows(
    words: Words, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows into word intervals. ``starts`` must be sorted."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > width) | (np.diff(words.owners[starts]) != 0)
    return starts[is_boundary[:-1]], starts[is_boundary[1:]] + width


def _remove_intervals(words: Words, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Remove the word intervals. Unaffected texts are returned empty to avoid transferring them."""
    text_idx = words.owners[starts]
    # Remove the whitespace after each interval, and also before it if the interval ends the text.
    is_last = stops == words.bounds[text_idx + 1]
    previous_end = np.maximum(
        np.append(0, words.ends)[starts], words.text_bounds[text_idx]
    )
    byte_starts = np.where(is_last, previous_end, words.starts[starts])
    byte_ends = np.where(
        is_last, words.text_bounds[text_idx + 1], np.append(words.starts, 0)[stops]
    )
    keep_mask = np.repeat(words.per_text(text_idx) > 0, np.diff(words.text_bounds))
    keep_mask[words.text_bounds[1:] - 1] = False
    for start, end in zip(byte_starts.tolist(), byte_ends.tolist()):
        keep_mask[start:end] = False
    lengths = np.add.reduceat(keep_mask, words.text_bounds[:-1], dtype=np.int64)
    return bytes_to_texts(words.data[keep_mask], prefix_sums(lengths))

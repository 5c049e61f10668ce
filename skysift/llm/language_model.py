"""Score texts with an n-gram language model represented as a weighted backoff automaton.

Each context seen in training is a state, each n-gram is an arc with its smoothed log-probability,
and a failure arc leads from a context to the next shorter one. Scoring is a single left-to-right
pass that tracks the state and sums the arc weights.

The model keeps every training n-gram, so it grows with the corpus and does not fit in one task.
Instead, documents are split into chunks, and each chunk receives only the states and arcs that its
own texts can reach. One shuffle per n-gram length handles both training and lookup: a chunk sends
its distinct n-grams with their local training counts and receives the corpus-wide counts. N-grams
are identified by 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from skysift.errors import require_positive
from skysift.llm.buckets import (
    bucket_count,
    group_by_bucket,
    assign_buckets,
    flat,
    nest_by_key,
)
from skysift.llm.hashing import (
    HashGroups,
    RollingHash,
    mix64,
    concat_ranges,
    prefix_sums,
)
from skysift.llm.texts import (
    LARGE_CHUNK_BYTES,
    Words,
    texts_to_bytes,
    iter_chunks,
    bytes_to_texts,
    sanitize_text,
)
from skysift.operators.execution import materialize, scratch_tables, task_count

# Tokens per lane. Lanes are traversed in lockstep so that NumPy can vectorize each step.
LANE_TOKENS = 128
CHUNKS_PER_TASK = 4

_CHUNK_SCHEMA = "doc_ids array<bigint>, is_training array<boolean>, texts array<string>, n_bytes bigint"
_REQUEST_SCHEMA = "bucket int, hashes array<bigint>, counts array<int>, chunk bigint"
_REPLY_SCHEMA = (
    "chunk bigint, bucket int, counts binary, n_seen bigint, n_distinct bigint"
)
_SCORE_SCHEMA = """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double"""
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class Smoothing(NamedTuple):
    """Additive smoothing for unigrams and Jelinek-Mercer interpolation for higher orders.

    ``weights`` holds the interpolation weight of each n-gram order, starting with bigrams; the
    remaining probability mass goes to the failure arc. Two weights define a trigram model.
    """

    added_count: float = 0.1
    weights: tuple[float, ...] = (0.25, 0.25)


def score_documents(
    docs: DataFrame, is_training: Column, smoothing: Smoothing = Smoothing()
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score every row of ``docs``.

    Tokens are the ASCII-lowercased words of ``text`` plus an end token; a null or empty text has
    only the end token. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, and the log10 probability of the text under the full model
    (``score``) and the unigram model (``base_score``). Both are 0 if there are no training rows.
    Null and duplicate ids pass through, duplicate rows each count, and other columns are ignored.
    """
    require_positive(added_count=smoothing.added_count)
    if not all(0 < weight < 1 for weight in smoothing.weights):
        raise ValueError(
            f"interpolation weights must lie between 0 and 1: {smoothing.weights}"
        )
    spark = docs.sparkSession
    order = len(smoothing.weights) + 1
    rows = docs.select(
        col("doc_id").cast("bigint"), is_training.eqNullSafe(True), sanitize_text()
    )
    with scratch_tables(spark) as write_scratch:
        chunks = rows.toDF("doc_ids", "is_training", "texts").mapInArrow(
            _split_into_chunks, _CHUNK_SCHEMA
        )
        chunks_with_id = chunks.withColumn("chunk", monotonically_increasing_id())
        corpus = write_scratch(
            chunks_with_id,
            **_COMPRESSION_OPTIONS,
            **{"parquet.block.row.count.limit": "2"},
        )
        partition_id = shiftright("chunk", 33)
        chunk_idx = col("chunk") % 2**33
        n_chunks, n_bytes, max_chunk_idx = corpus.agg(
            count("*"), F.sum("n_bytes"), F.max(chunk_idx)
        ).first()
        n_buckets = bucket_count(spark, n_bytes or 0)
        # The longest n-grams have the largest shuffle, so run them first while disk usage is lowest.
        counts = [
            write_scratch(
                _lookup_corpus_counts(corpus, n, order, n_buckets),
                **_COMPRESSION_OPTIONS,
            )
            for n in range(order, 0, -1)
        ]
        totals = [
            n or 0 for n in counts[-1].agg(F.sum("n_seen"), F.sum("n_distinct")).first()
        ]

        def score_group(chunk: pa.Table, replies: pa.Table) -> pa.Table:
            return _score_chunk(chunk, replies, n_buckets, smoothing, *totals)

        n_tasks = max(task_count(spark), n_chunks // CHUNKS_PER_TASK)
        # Chunks are few and large, so assign them round-robin; hash partitioning would cause skew.
        task_id = (
            (partition_id * ((max_chunk_idx or 0) + 1) + chunk_idx) % n_tasks
        ).cast("int")
        grouped_chunks, grouped_replies = (
            df.withColumn("task", task_id)
            .repartitionById(n_tasks, "task")
            .groupBy("task", "chunk")
            for df in (corpus, reduce(DataFrame.union, counts))
        )
        return materialize(
            grouped_chunks.cogroup(grouped_replies).applyInArrow(
                score_group, _SCORE_SCHEMA
            )
        )


def _split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_chunks(batch["texts"], LARGE_CHUNK_BYTES):
            chunk = batch[rows]
            arrays = [
                pa.ListArray.from_arrays([0, len(chunk)], column)
                for column in chunk.columns
            ]
            yield pa.record_batch(
                [*arrays, [chunk.nbytes]], [*chunk.column_names, "n_bytes"]
            )


def _lookup_corpus_counts(
    corpus: DataFrame, n: int, order: int, n_buckets: int
) -> DataFrame:
    """Return corpus-wide n-gram training counts for each chunk and bucket, in request order."""
    requests = corpus.mapInArrow(
        partial(_build_count_requests, n=n, order=order, n_buckets=n_buckets),
        _REQUEST_SCHEMA,
    )
    return (
        group_by_bucket(requests, n_buckets)
        .applyInArrow(_build_count_replies, _REPLY_SCHEMA)
        .withColumn("n", lit(n))
    )


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], n: int, order: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        tokens = _Tokens(chunk, order)
        hashes, groups = tokens.ngrams(n)
        training_mask = np.repeat(tokens.is_training, tokens.lengths + order - 1)
        counts = groups.totals(
            training_mask & tokens.is_scored if n == 1 else training_mask
        ).astype(np.int32)
        sort_idx, buckets = assign_buckets(hashes, n_buckets)
        columns = nest_by_key(
            "bucket",
            buckets,
            hashes=hashes[sort_idx].view(np.int64),
            counts=counts[sort_idx],
        )
        yield pa.record_batch(
            columns | {"chunk": pa.repeat(chunk["chunk"][0], len(columns["bucket"]))}
        )


def _build_count_replies(requests: pa.Table) -> pa.Table:
    """Sum a bucket's counts by n-gram. Only the first reply carries the bucket-level totals."""
    groups = HashGroups(flat(requests["hashes"]))
    totals = groups.totals(flat(requests["counts"]))
    offsets = prefix_sums(pc.list_value_length(requests["counts"]).to_numpy())
    is_first = np.arange(len(requests)) == 0
    return pa.table(
        {
            "chunk": requests["chunk"],
            "bucket": requests["bucket"],
            "counts": bytes_to_texts(
                groups.spread(totals), offsets * totals.itemsize, pa.binary()
            ),
            "n_seen": is_first * totals.sum(),
            "n_distinct": is_first * np.count_nonzero(totals),
        }
    )


def _score_chunk(
    chunk: pa.Table,
    replies: pa.Table,
    n_buckets: int,
    smoothing: Smoothing,
    n_seen: int,
    n_distinct: int,
) -> pa.Table:
    order = len(smoothing.weights) + 1
    tokens = _Tokens(chunk, order)

    def get_ngrams_with_counts(n: int) -> _Ngrams:
        hashes, groups = tokens.ngrams(n)
        packed_counts = replies.filter(pc.equal(replies["n"], n)).sort_by("bucket")[
            "counts"
        ]
        counts = np.empty(len(hashes), np.int64)
        counts[assign_buckets(hashes, n_buckets)[0]] = texts_to_bytes(
            packed_counts.combine_chunks()
        )[0].view(np.int64)
        return _Ngrams(groups.numbers(), groups.leaders, counts)

    levels = [get_ngrams_with_counts(n) for n in range(1, order + 1)]
    symbols, _, counts = levels[0]
    # Start tokens are not counted in training, but as contexts they occur as often as the end token.
    counts[symbols[: order - 1]] = counts[symbols[-1]]
    unigram_probs = (counts + smoothing.added_count) / (
        n_seen + smoothing.added_count * (n_distinct + 1)
    )
    automaton = _BackoffAutomaton(levels, unigram_probs, smoothing.weights)
    return pa.table(
        {
            "doc_id": chunk["doc_ids"][0].values,
            "held_out": ~tokens.is_training,
            "n_tokens": tokens.lengths,
            "n_known": tokens.per_text(np.sign(counts)[symbols]),
            "train_tokens": np.full(len(tokens.lengths), n_seen),
            "base_score": tokens.per_text(np.log10(unigram_probs)[symbols]),
            "score": tokens.per_text(automaton.traverse(symbols)),
        }
    )


class _Ngrams(NamedTuple):
    """The distinct n-grams of one length in a chunk."""

    ending_at: np.ndarray
    first_end: np.ndarray
    counts: np.ndarray


class _Tokens:
    """A chunk's concatenated tokens, with ``order - 1`` start tokens before each text as context."""

    def __init__(self, chunk: pa.Table | pa.RecordBatch, order: int):
        words = Words(pc.ascii_lower(chunk["texts"][0].values))
        self.is_training = chunk["is_training"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = words.counts + 1
        offsets = prefix_sums(words.counts + order)
        end_hash, *start_hashes = mix64(np.arange(1, order + 1))
        hashes = np.full(offsets[-1], end_hash)
        self.is_scored = np.ones(offsets[-1], bool)
        hashes[concat_ranges(offsets[:-1] + order - 1, words.counts)] = words.hashes()
        for i, start_hash in enumerate(start_hashes):
            hashes[offsets[:-1] + i], self.is_scored[offsets[:-1] + i] = (
                start_hash,
                False,
            )
        self._hashes = hashes

    def ngrams(self, n: int) -> tuple[np.ndarray, HashGroups]:
        """Return the distinct n-gram hashes and their end positions, grouped by hash."""
        rolling_hash = RollingHash(np.pad(self._hashes, (n - 1, 0)))
        hashes = rolling_hash.of(np.arange(len(self._hashes)), n)
        groups = HashGroups(hashes)
        return hashes[groups.leaders], groups

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's words and end token."""
        return np.add.reduceat(values[self.is_scored], prefix_sums(self.lengths)[:-1])


class _BackoffAutomaton:
    """The subset of the model reachable from one chunk. State 0 is the empty context."""

    def __init__(
        self,
        levels: Sequence[_Ngrams],
        unigram_probs: np.ndarray,
        weights: Sequence[float],
    ):
        symbols, _, counts = levels[0]
        self._n_symbols = len(unigram_probs)
        self._memory = len(weights)
        self._failure = np.zeros(1, np.int64)
        self._failure_weight = np.zeros(1)
        # One entry per n-gram of the current length; unseen tokens self-loop on the empty context.
        source = suffix_states = np.zeros(len(unigram_probs), np.int64)
        probs = unigram_probs
        is_arc = np.ones(len(unigram_probs), bool)
        arcs = []
        for level, next_level, weight in zip(
            levels, [*levels[1:], None], [*weights, None]
        ):
            states = len(self._failure) + np.arange(len(level.counts))
            target = (
                np.where(level.counts > 0, states, 0) if next_level else suffix_states
            )
            label = source * self._n_symbols + symbols[level.first_end]
            arcs.append((label[is_arc], target[is_arc], np.log10(probs[is_arc])))
            if next_level:
                self._failure = np.append(self._failure, suffix_states)
                backoff_weights = np.full(len(states), np.log10(1 - weight))
                self._failure_weight = np.append(self._failure_weight, backoff_weights)
                context, suffix = (
                    level.ending_at[next_level.first_end - shift] for shift in (1, 0)
                )
                mle_probs = next_level.counts / np.maximum(level.counts[context], 1)
                probs = weight * mle_probs + (1 - weight) * probs[suffix]
                source = states[context]
                suffix_states = states[suffix]
                is_arc = next_level.counts > 0
        labels, targets, arc_weights = map(np.concatenate, zip(*arcs))
        order = HashGroups(labels << 63 - int(labels.max()).bit_length()).order
        self._labels = labels[order]
        self._targets = targets[order]
        self._weights = arc_weights[order]
        n_arcs = np.bincount(
            self._labels // self._n_symbols, minlength=len(self._failure)
        )
        self._last_arc = np.cumsum(n_arcs) - 1

    def traverse(self, symbols: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each symbol given the preceding symbols.

        A state depends only on the last ``order - 1`` tokens, so a lane that starts that many
        tokens early reaches its first token in the same state as a sequential pass would.
        """
        scores = np.zeros(len(symbols))
        starts = np.arange(0, len(symbols), LANE_TOKENS)
        states = np.zeros(len(starts), np.int64)
        for step in range(-self._memory, LANE_TOKENS):
            active_lanes = np.flatnonzero(
                (starts + step >= 0) & (starts + step < len(symbols))
            )
            while len(active_lanes):
                pos = starts[active_lanes] + step
                state = states[active_lanes]
                label = state * self._n_symbols + symbols[pos]
                # Most states have a single arc, so try the last arc before a binary search.
                arc = self._last_arc[state]
                misses = np.flatnonzero(self._labels[arc] != label)
                arc[misses] = np.searchsorted(self._labels, label[misses], "right") - 1
                has_arc = self._labels[arc] == label
                states[active_lanes] = np.where(
                    has_arc, self._targets[arc], self._failure[state]
                )
                if step >= 0:
                    scores[pos] += np.where(
                        has_arc, self._weights[arc], self._failure_weight[state]
                    )
                active_lanes = active_lanes[~has_arc]
        return scores

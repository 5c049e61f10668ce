"""Pack documents into training sequences of equal length and similar attention cost.

With attention masked at document boundaries, a piece of n tokens costs about ``n + n * n / scale``.
A sequence with one long piece is therefore slower than one with many short pieces, and delays its
batch. To balance the cost, pieces are assigned longest first to the cheapest sequence they fit in.

Documents are hash-partitioned, regardless of source, into groups of a few hundred sequences, and
each group is tokenized and packed by one task. This is the only shuffle.
"""

import heapq
import math
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from skysift.errors import require_positive
from skysift.llm.rows import deduplicate_by_key, total_text_bytes
from skysift.llm.texts import (
    Words,
    texts_to_bytes,
    iter_chunks,
    bytes_to_texts,
    release_memory,
    sanitize_text,
    translate,
)
from skysift.llm.word_cache import (
    ID_TYPE,
    TOKENIZED_BYTES,
    WordCache,
    cache_per_worker,
    read_tokenizer,
)
from skysift.operators.execution import task_count

GROUP_BYTES = 4 << 20
GROUPS_PER_TASK = 4
TEXTS_PER_CALL = 2048

_PLACEMENT_COLUMNS = ("start", "length", "sequence_id", "offset")
_PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, sequence_id bigint, offset bigint,
    doc_tokens bigint, token_ids binary"""
_IS_PUNCTUATION = bytes(byte in b".,;:!?#$%&*" for byte in range(256))
# Detects whether case, whitespace or adjacent words affect the ids a tokenizer gives a word.
_PROBE_TEXT = " The  CAT'S\tpaws,\n\n12 3\r\n-- é\x0b<s>\x0cΣ 语言 a. b;1 c:) d!! e?' f# g$ h% i&j k*"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = 4096,
    attention_scale: float = 12288,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return one row per document piece, with its ``token_ids`` and its position in a sequence.

    Each document is encoded with the ``tokenizers`` file and terminated with ``eos_id``, giving
    ``doc_tokens`` tokens. A piece holds ``length`` of them from ``start`` and is placed at
    ``offset`` in ``sequence_id``. A document is split only if it exceeds the sequence length or no
    sequence has enough capacity left, and each group wastes less than one sequence.
    ``attention_scale`` is the length at which attention accounts for half of the cost.

    A null or empty text encodes to just ``eos_id``. Ties go to the smaller id, so the result does
    not depend on row order. Rows with a null id are dropped, duplicate ids keep the greatest text,
    and other columns are ignored.
    """
    require_positive(
        sequence_length=sequence_length,
        attention_scale=attention_scale,
        group_bytes=group_bytes,
    )
    spark = docs.sparkSession
    docs = deduplicate_by_key(
        docs.select(col("doc_id").cast("bigint"), "text"), "doc_id", "text"
    )
    get_encoder = cache_per_worker(
        spark, read_tokenizer(spark, tokenizer_path), _Encoder
    )
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()

    def pack_group(group: pa.Table) -> pa.Table:
        release_memory()
        group = group.sort_by("doc_id")
        texts = group["text"].combine_chunks()
        encode = get_encoder().encode
        ids = pa.concat_arrays(
            [encode(texts[rows]) for rows in iter_chunks(texts, TOKENIZED_BYTES)]
        )
        data, doc_offsets = texts_to_bytes(
            pc.binary_join_element_wise(ids, eos_bytes, b"")
        )
        tokens, doc_offsets = data.view(ID_TYPE), doc_offsets // ID_TYPE.itemsize
        doc_lengths = np.diff(doc_offsets)
        placements = assign_to_sequences(
            doc_lengths.tolist(), sequence_length, attention_scale
        )
        doc_idx, start, length, sequence_idx, offset = np.array(list(placements)).T
        pieces = [
            tokens[pos : pos + n].tobytes()
            for pos, n in zip(doc_offsets[doc_idx] + start, length)
        ]
        sequence_id = (group["group"][0].as_py() << 32) + sequence_idx
        return pa.table(
            {
                "doc_id": group["doc_id"].take(doc_idx),
                **dict(zip(_PLACEMENT_COLUMNS, (start, length, sequence_id, offset))),
                "doc_tokens": doc_lengths[doc_idx],
                "token_ids": pieces,
            }
        )

    n_groups = max(1, math.ceil(total_text_bytes(docs) / group_bytes))
    n_tasks = min(n_groups, max(task_count(spark), n_groups // GROUPS_PER_TASK))
    group_id = pmod(xxhash64("doc_id"), lit(n_groups)).cast("int")
    partitioned = docs.select(
        "doc_id", sanitize_text(), group_id.alias("group")
    ).repartitionById(n_tasks, "group")
    return partitioned.groupBy("group").applyInArrow(pack_group, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Merge pieces into one row per ``sequence_id``: ``token_ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)),
            "pieces.doc_id",
            "pieces.length",
        )
        .toDF("sequence_id", "token_ids", "doc_ids", "lengths")
    )


def assign_to_sequences(
    doc_lengths: list[int], capacity: int, attention_scale: float
) -> Iterator[tuple]:
    """Pack documents into the fewest sequences; yield (document, start, length, sequence, offset)."""
    n_sequences = math.ceil(sum(doc_lengths) / capacity)
    costs = np.zeros(n_sequences)
    free_space = np.full(n_sequences, capacity)
    pending = [(-doc_length, doc_idx) for doc_idx, doc_length in enumerate(doc_lengths)]
    heapq.heapify(pending)
    while pending:
        neg_remaining, doc_idx = heapq.heappop(pending)
        remaining = -neg_remaining
        length = min(remaining, int(free_space.max()))
        sequence_idx = int(np.where(free_space >= length, costs, np.inf).argmin())
        yield doc_idx, doc_lengths[
            doc_idx
        ] - remaining, length, sequence_idx, capacity - int(free_space[sequence_idx])
        free_space[sequence_idx] -= length
        costs[sequence_idx] += length + length * length / attention_scale
        if length < remaining:
            heapq.heappush(pending, (length - remaining, doc_idx))


class _Encoder:
    """Encodes per word with a cache if the tokenizer discards whitespace, otherwise per text."""

    def __init__(self, model: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._case_matters = "|".join(
            [r"\pM", *(rf"\Q{token.content}\E" for token in added_tokens)]
        )
        self._cache = WordCache(self._encode_each)
        probe = pa.array([_PROBE_TEXT])
        strategies = (
            lambda texts: self._by_word(self._folded(texts)),
            self._by_word,
            self._by_text,
        )
        self.encode = next(
            strategy
            for strategy in strategies
            if strategy(probe) == self._by_text(probe)
        )

    def _folded(self, texts: pa.Array) -> pa.Array:
        """Lowercase ASCII letters and split off punctuation to reduce the number of distinct words.

        Texts that contain a combining mark or a special token are left unchanged.
        """
        data, offsets = texts_to_bytes(pc.ascii_lower(texts))
        is_punctuation = translate(data, _IS_PUNCTUATION).view(bool)
        splits = np.flatnonzero((data[:-1] - ord("a") < 26) & is_punctuation[1:]) + 1
        normalized = bytes_to_texts(
            np.insert(data, splits, ord(" ")),
            offsets + np.searchsorted(splits, offsets),
        )
        keep_original = pc.match_substring_regex(
            texts, self._case_matters, ignore_case=True
        )
        return pc.if_else(keep_original, texts, normalized)

    def _by_word(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        return self._cache.encode(
            words.strings(np.arange(len(words.starts))), words.bounds
        )

    def _by_text(self, texts: pa.Array) -> pa.Array:
        return pa.array(list(self._encode_each(texts.to_pylist())), pa.binary())

    def _encode_each(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts[start : start + TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skysift.llm import queries, word_cache
from skysift.llm.packing import assemble_sequences, assign_to_sequences, pack_documents
from skysift.llm.word_cache import unpack_ids
from tests.helpers import index_by_key, read_rows, collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    with_conflicting_columns,
)


def get_sequence_lengths(pieces: list[dict]) -> dict[int, int]:
    """Return each sequence's length, asserting that its pieces are contiguous and non-empty."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return lengths


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_token_ids_match_reference_tokenizer(spark, monkeypatch, file_name):
    monkeypatch.setattr(word_cache, "MAX_CACHED_WORDS", 50)
    path = queries.tokenizer_path(file_name)
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b <|startoftext|> ΟΔΟΣ it 's ́a İ",
        make_random_text(0, 20_000),
    ]
    texts += ["<|ENDOFTEXT|>", "J\u030c", "IT'S A.B,c's? X!'re e\u037e K\u212a$5"]
    texts += [make_random_text(seed, seed) for seed in range(80)]
    packed_df = pack_documents(
        make_documents(spark, texts), path, 2, 128, group_bytes=40_000
    )
    pieces = collect_rows(
        packed_df.withColumn("token_ids", unpack_ids("token_ids")).orderBy("start")
    )
    ids_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece["start"] == len(ids_by_doc[piece["doc_id"]])
        ids_by_doc[piece["doc_id"]] += piece["token_ids"]
    encoded = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], False, False
    )
    assert ids_by_doc == {
        doc_id: [*encoding.ids, 2] for doc_id, encoding in enumerate(encoded)
    }
    assert all(
        piece["doc_tokens"] == len(ids_by_doc[piece["doc_id"]]) for piece in pieces
    )
    assert max(get_sequence_lengths(pieces).values()) == 128

    sequences = index_by_key(assemble_sequences(packed_df), "sequence_id")
    for piece in pieces:
        ids = np.frombuffer(sequences[piece["sequence_id"]]["token_ids"], "<u4")
        assert ids[piece["offset"] :][: piece["length"]].tolist() == piece["token_ids"]


def test_assignment_prefers_lowest_cost_over_fewest_tokens():
    # With [6] and [4, 3] assigned, the second sequence has more tokens but costs less (32 vs. 42).
    assignments = {
        doc: sequence
        for doc, _, _, sequence, _ in assign_to_sequences([6, 4, 3, 2], 10, 1)
    }
    assert assignments == {0: 0, 1: 1, 2: 1, 3: 1}
    assert list(assign_to_sequences([6, 4, 3, 2], 10, math.inf))[-1] == (3, 0, 2, 0, 6)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=40))
def test_packs_all_tokens_into_fewest_sequences(sizes):
    field_names = ("doc", "start", "length", "sequence_id", "offset")
    pieces = [
        dict(zip(field_names, piece)) for piece in assign_to_sequences(sizes, 16, 8)
    ]
    tokens = [(p["doc"], p["start"] + i) for p in pieces for i in range(p["length"])]
    assert sorted(tokens) == [
        (doc, i) for doc, size in enumerate(sizes) for i in range(size)
    ]
    lengths = get_sequence_lengths(pieces)
    assert len(lengths) == math.ceil(sum(sizes) / 16) and max(lengths.values()) <= 16


def test_handles_edge_case_rows(spark):
    path = queries.tokenizer_path(queries.PACKING_TOKENIZER)
    rows = [(None, "lost"), (1, "a b"), (1, "a b"), (2, "c d"), (3, None)]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "group start token_ids"
    )
    result = (
        pack_documents(docs, path, 2).select("doc_id", "length", "offset").collect()
    )
    assert sorted(result) == [(1, 3, 0), (2, 3, 3), (3, 1, 6)]
    assert pack_documents(make_documents(spark, []), path, 2).isEmpty()


def test_job_has_high_packing_efficiency_and_valid_checksums(spark, small_dir):
    pieces = collect_rows(queries.packed_pieces(spark, small_dir))
    lengths = get_sequence_lengths(pieces)
    assert max(lengths.values()) == 4096 and sum(lengths.values()) > 0.99 * 4096 * len(
        lengths
    )
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    docs = read_rows(small_dir, "documents")
    encoded = tokenizer.encode_batch(
        [doc["text"] for doc in docs], add_special_tokens=False
    )
    ids_by_doc = {
        doc["doc_id"]: np.array([*e.ids, 2], "<u4") for doc, e in zip(docs, encoded)
    }
    assert sum(lengths.values()) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        expected_ids = ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(expected_ids.tobytes())

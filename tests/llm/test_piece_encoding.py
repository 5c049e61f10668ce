import functools
import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from skysift.errors import MissingInputError
from skysift.llm import queries
from skysift.llm.piece_encoding import PieceCodec, decode_documents, encode_documents
from tests.helpers import index_by_key, read_rows, collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"ab.=-▁\n\r\té語😀1\x00́�",
    " ",
    "  ",
    " " * 7,
    "the",
    "ing",
    "<s>",
    "<0x41>",
]


@functools.cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )


@functools.cache
def codec() -> PieceCodec:
    return PieceCodec(library().serialized_model_proto())


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encode_and_decode_match_sentencepiece_for_arbitrary_text(texts):
    expected = [library().encode(text, add_bos=True, add_eos=True) for text in texts]
    encoded = codec().encode(pa.array(texts), add_markers=True)
    assert encoded.to_pylist() == list(map(packed, expected))
    assert codec().decode(encoded).to_pylist() == list(map(library().decode, expected))


def test_encode_matches_sentencepiece_for_vocabulary_and_repeated_characters():
    pieces = [library().id_to_piece(piece_id) for piece_id in range(len(library()))]
    texts = pieces + [a + b for a, b in zip(pieces[::5], pieces[::-3])]
    texts += [f"x{char * n}x" for char in " -=*.ab" for n in range(70)]
    encoded = codec().encode(pa.array(texts), add_markers=False).to_pylist()
    assert encoded == list(map(packed, library().encode(texts, num_threads=1)))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.just(0) | st.integers(3, 300) | st.integers(3, 31_999)))
def test_decode_matches_sentencepiece_for_arbitrary_ids(ids):
    decoded = codec().decode(pa.array([packed([1]), packed([1, *ids, 2]), b""]))
    assert decoded.to_pylist() == ["", library().decode([1, *ids, 2]), ""]


def test_edge_case_rows_round_trip(spark):
    path = queries.tokenizer_path(queries.PIECE_MODEL)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_random_text(0, 500_000), "ab" * 50_000]),
        (None, "a"),
        (4, "one"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "token_ids encoded")
    decoded = decode_documents(encode_documents(docs, path), path).collect()
    assert Counter(decoded) == Counter((doc_id, text or "") for doc_id, text in rows)
    no_markers_df = encode_documents(
        make_documents(spark, [None]), path, add_markers=False, decode_again=True
    )
    assert collect_rows(no_markers_df) == [
        {"doc_id": 0, "token_ids": b"", "n_tokens": 0, "decoded": ""}
    ]
    assert encode_documents(make_documents(spark, []), path).isEmpty()
    with pytest.raises(MissingInputError):
        encode_documents(docs, f"{path}.absent")


def test_job_hashes_token_ids_and_decoded_text(spark, small_dir):
    result = index_by_key(queries.piece_round_trips(spark, small_dir), "doc_id")
    for doc in read_rows(small_dir, "documents"):
        ids = library().encode(doc["text"], add_bos=True, add_eos=True)
        assert result[doc["doc_id"]] == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(packed(ids)).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                library().decode(ids).encode()
            ).hexdigest(),
        }

"""Encode and decode with a SentencePiece BPE model, matching the library's output exactly.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is the BPE encoding
of its own characters. A word can therefore be encoded left to right without running merges on all
of it: take the longest piece found by an Aho-Corasick automaton that is compatible with the previous
piece, and backtrack if there is none. Failed positions are recorded in a bitfield and never retried.

Texts are encoded within their input partitions, with no shuffle.
"""

import functools
import math
import re
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from sentencepiece import SentencePieceProcessor

from skysift.errors import ModelError
from skysift.llm.texts import texts_to_bytes, chunked_udf, bytes_to_texts, sanitize_text
from skysift.llm.word_cache import (
    ID_TYPE,
    TOKENIZED_BYTES,
    WordCache,
    cache_per_worker,
    read_tokenizer,
)

SPACE_MARK = "▁"
MAX_CACHED_PAIRS = 1 << 17

# Detects models that normalize text, discard whitespace, lack byte fallback or are not BPE.
_PROBE_TEXT = "  Unbelievably ﬁne   tokenisation,\r\n\t１2 été \U000e0041 "
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_documents(
    docs: DataFrame,
    model_path: str,
    add_markers: bool = True,
    decode_again: bool = False,
) -> DataFrame:
    """Encode each row of ``docs``, returning ``doc_id``, packed ``token_ids`` and ``n_tokens``.

    ``add_markers`` wraps each text in the BOS and EOS ids; a null or empty text has no other tokens.
    ``decode_again`` adds a ``decoded`` column with the round-tripped text. Null and duplicate ids
    pass through, and other columns are ignored. Raises :class:`ModelError` unless the model uses
    BPE with byte fallback and no text normalization.
    """
    get_codec = _shared_codec(docs, model_path)

    def encode_chunk(texts: pa.Array) -> dict:
        ids = get_codec().encode(texts, add_markers)
        columns = {
            "token_ids": ids,
            "n_tokens": pc.divide(pc.binary_length(ids), ID_TYPE.itemsize),
        }
        return columns | ({"decoded": get_codec().decode(ids)} if decode_again else {})

    schema = "token_ids binary, n_tokens bigint" + (
        ", decoded string" if decode_again else ""
    )
    encoded = chunked_udf(encode_chunk, schema, TOKENIZED_BYTES)(sanitize_text())
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's packed ``token_ids``, returning ``doc_id`` and ``text`` (empty for null).

    Each byte piece that is not part of a valid UTF-8 sequence becomes a replacement character.
    """
    get_codec = _shared_codec(encoded, model_path)
    decode_udf = chunked_udf(
        lambda ids: {"text": get_codec().decode(ids)}, "text string"
    )
    decoded = decode_udf(coalesce("token_ids", lit(b"")))
    return encoded.select("doc_id", decoded["text"].alias("text"))


def _shared_codec(df: DataFrame, model_path: str):
    model = read_tokenizer(df.sparkSession, model_path)
    (ids,) = (
        PieceCodec(model).encode(pa.array([_PROBE_TEXT]), add_markers=False).to_pylist()
    )
    if ids != _pack_ids(SentencePieceProcessor(model_proto=model).encode(_PROBE_TEXT)):
        raise ModelError(f"{model_path} is not a merge model that leaves text as it is")
    return cache_per_worker(df.sparkSession, model, PieceCodec)


def _pack_ids(ids: list[int]) -> bytes:
    return np.array([token_id for token_id in ids if token_id >= 0], ID_TYPE).tobytes()


class PieceCodec:
    """Encoder and decoder for a model's vocabulary, storing ``SPACE_MARK`` as a plain space."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self._begin = _pack_ids([processor.bos_id()])
        self._end = _pack_ids([processor.eos_id()])
        self._scores = {}
        self._ids = {}
        self._byte_ids = {}
        surfaces = []
        self._opens_word = np.zeros(len(processor), bool)
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            if processor.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:-1]))
                self._byte_ids[surfaces[-1][0]] = _pack_ids([token_id])
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._scores[piece], self._ids[piece] = processor.get_score(
                    token_id
                ), _pack_ids([token_id])
                self._opens_word[token_id] = piece[0] == " "
        merged_pieces = [piece for piece in self._scores if len(piece) > 1]
        if len(self._byte_ids) < 256:
            raise ModelError("the model has no byte pieces to fall back on")
        # Text can be split into words between any two characters that are never adjacent in a piece.
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[:, 0x80:0xC0] = False
        self._is_cut[
            *zip(
                *{pair for piece in merged_pieces for pair in pairwise(piece.encode())}
            )
        ] = False
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in merged_pieces:
            self._automaton.add_word(piece)
        self._automaton.make_automaton()
        self._compatible = functools.lru_cache(MAX_CACHED_PAIRS)(self._survive_merging)
        self._cache = WordCache(lambda words: map(self.encode_word, words))

    def encode(self, texts: pa.Array, add_markers: bool) -> pa.Array:
        """Encode each text as packed token ids."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        data, text_offsets = texts_to_bytes(prefixed)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self._cache.encode(
            bytes_to_texts(data, word_offsets),
            np.searchsorted(word_offsets, text_offsets),
        )
        return (
            pc.binary_join_element_wise(self._begin, ids, self._end, b"")
            if add_markers
            else ids
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text."""
        data, offsets = texts_to_bytes(packed_ids)
        ids = data.view(ID_TYPE)
        data, piece_offsets = texts_to_bytes(self._surfaces.take(ids))
        offsets = piece_offsets[offsets // ID_TYPE.itemsize]
        texts = bytes_to_texts(data, offsets, pa.binary())
        # Strip the leading space added during encoding, which is in the first non-empty piece.
        first_piece_idx = np.searchsorted(piece_offsets, offsets[:-1], "right") - 1
        has_leading_space = np.append(self._opens_word[ids], False)[first_piece_idx]
        texts = pc.if_else(
            has_leading_space, pc.binary_replace_slice(texts, 0, 1, b""), texts
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array([_ESCAPED_BYTE.sub("�", text) for text in escaped])

    def encode_word(self, word: str) -> bytes:
        """Encode one word as packed token ids using backtracking."""
        n_chars = len(word)
        ids = self._ids
        is_compatible = self._compatible
        longest_match = [1] * (n_chars + 1)
        for last_idx, length in self._automaton.iter(word):
            longest_match[last_idx + 1 - length] = length
        failed_positions = bytearray(n_chars // 8 + 1)
        pieces, pos, piece = [""], 0, word[: longest_match[0]]
        while pos < n_chars:
            end = pos + len(piece)
            if not failed_positions[end >> 3] >> (end & 7) & 1 and is_compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                pos, piece = end, word[end : end + longest_match[end]]
                continue
            while len(piece) == 1:
                failed_positions[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)
            piece = piece[:-1]
            while len(piece) > 1 and piece not in ids:
                piece = piece[:-1]
        return b"".join(
            [ids.get(piece) or self._as_bytes(piece) for piece in pieces[1:]]
        )

    def _as_bytes(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE merging (highest score first, then leftmost) reproduces both pieces."""
        parts = ["", *left, *right, ""]
        get_score = self._scores.get
        no_merge = -math.inf
        merge_scores = [
            no_merge,
            *(get_score(a + b, no_merge) for a, b in zip(parts[1:], parts[2:-1])),
            no_merge,
        ]
        while (best_score := max(merge_scores)) > no_merge:
            pos = merge_scores.index(best_score)
            parts[pos] += parts.pop(pos + 1)
            del merge_scores[pos]
            for i in (pos - 1, pos):
                if parts[i] and parts[i + 1]:
                    merge_scores[i] = get_score(parts[i] + parts[i + 1], no_merge)
        return parts[1:-1] == ([left, right] if left else [right])

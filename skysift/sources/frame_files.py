"""Decoder for single-band FITS sky frames: a header of 80-byte cards, then big-endian pixels."""

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skysift.functions.arrays import extend_schema, map_batches
from skysift.functions.text import DECIMAL_PATTERN
from skysift.schemas import PROJECTION

CARD_BYTES = 80
BLOCK_BYTES = 2880
# Header keywords for the tangent projection, in the same order as the PROJECTION columns.
PROJECTION_CARDS = (
    "CRVAL1",
    "CRVAL2",
    "CRPIX1",
    "CRPIX2",
    "CD1_1",
    "CD1_2",
    "CD2_1",
    "CD2_2",
)

_COLUMNS = {
    "field_id": "bigint",
    "band": "string",
    **dict.fromkeys(PROJECTION, "double"),
    "h": "int",
    "w": "int",
    "pixels": "array<float>",
    "problem": "string",
}


def decode_frames(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with band, projection, size and pixels, or set ``problem`` on failure.

    ``field_id`` is the value of the FIELD card if it is a 64-bit integer, and null otherwise.
    """
    passthrough_cols = files.drop("file_bytes").columns

    def decode_batch(batch: pa.RecordBatch):
        frames = []
        for content in batch["file_bytes"].to_pylist():
            try:
                frames.append(_read_frame(content))
            except ValueError as exc:
                frames.append({"problem": str(exc)})
        decoded = {name: [frame.get(name) for frame in frames] for name in _COLUMNS}
        yield {**{name: batch[name] for name in passthrough_cols}, **decoded}

    decoded_ddl = ", ".join(map(" ".join, _COLUMNS.items()))
    return map_batches(
        files, decode_batch, extend_schema(files, passthrough_cols, decoded_ddl)
    )


def _read_header(content: bytes) -> tuple[dict[str, str], int]:
    """Return the raw text after ``=`` in each keyword's first card, and the data's byte offset."""
    cards = {}
    for offset in range(0, len(content) - CARD_BYTES + 1, CARD_BYTES):
        card = content[offset : offset + CARD_BYTES].decode("latin-1")
        keyword = card[:8].rstrip(" ")
        if keyword == "END":
            return cards, (offset // BLOCK_BYTES + 1) * BLOCK_BYTES
        if card[8:10] == "= ":
            cards.setdefault(keyword, card[10:].strip(" "))
    raise ValueError("no END card")


def _parse_numeric_card(cards: dict[str, str], keyword: str) -> float:
    text = cards.get(keyword, "").partition("/")[0].strip(" ").upper().replace("D", "E")
    if not (re.fullmatch(DECIMAL_PATTERN, text) and math.isfinite(float(text))):
        raise ValueError(f"no numeric {keyword}")
    return float(text)


def _parse_field_id(cards: dict[str, str]) -> int | None:
    text = cards.get("FIELD", "").partition("/")[0].strip(" ")
    is_int64 = re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


def _parse_string_card(cards: dict[str, str], keyword: str) -> str:
    if keyword not in cards:
        raise ValueError(f"no {keyword}")
    quoted = re.match(r"'((?:[^']|'')*)'", cards[keyword])
    text = quoted[1].replace("''", "'") if quoted else cards[keyword].partition("/")[0]
    return text.rstrip(" ")


def _read_frame(content: bytes) -> dict:
    cards, data_offset = _read_header(content)
    if (
        _parse_numeric_card(cards, "BITPIX") != -32
        or _parse_numeric_card(cards, "NAXIS") != 2
    ):
        raise ValueError("not a two-dimensional float32 image")
    h = _parse_numeric_card(cards, "NAXIS2")
    w = _parse_numeric_card(cards, "NAXIS1")
    if not all(dim >= 1 and dim.is_integer() for dim in (h, w)):
        raise ValueError("no positive size")
    if len(content) < data_offset + 4 * h * w:
        raise ValueError("data cut short")
    return {
        "field_id": _parse_field_id(cards),
        "band": _parse_string_card(cards, "FILTER"),
        **{
            name: _parse_numeric_card(cards, card)
            for name, card in zip(PROJECTION, PROJECTION_CARDS)
        },
        "h": int(h),
        "w": int(w),
        "pixels": np.frombuffer(content, ">f4", int(h * w), data_offset).astype("<f4"),
    }

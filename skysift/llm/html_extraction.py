"""Extract the main text of web pages by diffing each against its nearest neighbour on the site.

Pages with similar paths share a template. Each page is paired with the nearest other path on its
host, their lines are aligned by longest common subsequence (LCS), and shared lines are removed.

Diffing alone would keep adverts and comments, which vary between pages, and would remove all of an
article that a site publishes twice. Explicit markup therefore overrides it: content marked as
boilerplate or outside a marked article is also removed, and the prose of a marked article is kept.

Only line hashes are sorted and paired. Range partitioning spreads a large host over many tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    struct,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from skysift.llm.html_lines import BODY, MAIN, extract_visible_lines
from skysift.llm.rows import deduplicate_by_key
from skysift.llm.texts import chunked_udf, sanitize_text
from skysift.operators.execution import materialize, scratch_tables
from skysift.operators.ranking import with_sorted_position

# The per-line fields needed to diff two pages. A page's outline is an array of these records.
OUTLINE_DTYPE = np.dtype(
    [("hash", "<u8"), ("size", "<u4"), ("may_stay", "?"), ("must_stay", "?")]
)

_HOST_AND_PATH = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each ``page_id`` with its ``url`` and ``blocks``, its main text lines in page order.

    ``partner_id`` is the page it was compared with, and ``n_shared`` is the number of shared lines
    removed. Ties go to the earlier of two equally near paths, and to the smallest id among pages
    with the same path. A page with no URL, or no other path on its host, is filtered by markup
    alone; null or empty ``html`` yields no blocks. Rows with a null id are dropped, duplicate ids
    keep the greatest HTML, and other columns are ignored.
    """
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html", "url"
    )
    outline = chunked_udf(_build_outlines, "outline binary")(sanitize_text("html"))[
        "outline"
    ]
    compare_udf = chunked_udf(
        _compare_outlines, "stays array<boolean>, n_shared bigint"
    )
    with scratch_tables(pages.sparkSession) as store:
        outlines = store(
            pages.select("page_id", *_parse_url("url"), outline.alias("outline")),
            **{"parquet.block.row.count.limit": "100000"},
        )
        paired = _with_neighbours(outlines)
        diff = compare_udf("outline", "nearest.outline", "second.outline").alias(
            "verdict"
        )
        diffs = materialize(
            paired.select("page_id", col("nearest.page_id").alias("partner_id"), diff)
        )
    # Reparsing the HTML is cheaper than writing out all the text and reading it back.
    lines = chunked_udf(_extract_candidate_lines, "lines array<string>")(
        sanitize_text("html")
    )["lines"]
    masked_lines = zip_with(
        "lines", "verdict.stays", lambda line, keep: when(keep, line)
    )
    # Force a sort-merge join: diffs scale with the page count, but compress so well that Spark
    # might broadcast them.
    return (
        pages.select("page_id", "url", lines.alias("lines"))
        .join(diffs.hint("merge"), "page_id")
        .withColumn("blocks", array_compact(masked_lines))
        .select("page_id", "url", "blocks", "partner_id", "verdict.n_shared")
    )


def _parse_url(url_col: str) -> tuple[Column, Column]:
    """Return the normalized ``host`` and ``path`` of a URL column."""
    host, path = (regexp_extract(url_col, _HOST_AND_PATH, group) for group in (1, 2))
    host = regexp_replace(lower(host), r"^www\.|:(80|443)$", "")
    return nullif(host, lit("")).alias("host"), rtrim(path, lit("/")).alias("path")


def _with_neighbours(outlines: DataFrame) -> DataFrame:
    """Add the pages at the two adjacent paths on the same host as ``nearest`` and ``second``."""
    first_page = min_by(struct("page_id", "path", "outline"), "page_id").alias("page")
    paths = outlines.filter("host IS NOT NULL").groupBy("host", "path").agg(first_page)
    # Replicate each path to its own sort position and the two adjacent ones.
    replicated = with_sorted_position(paths, "host", "path").selectExpr(
        "host", "page", "position", "explode(array(-1, 0, 1)) AS shift"
    )
    adjacent = replicated.groupBy("host", col("position") + col("shift")).agg(
        expr("any_value(if(shift = 0, page.path, NULL), true)").alias("path"),
        expr("any_value(if(shift = 1, page, NULL), true)").alias("before"),
        expr("any_value(if(shift = -1, page, NULL), true)").alias("after"),
    )
    after_is_nearer = _common_prefix_length(
        "path", "after.path"
    ) > _common_prefix_length("path", "before.path")
    neighbours = adjacent.select(
        "host",
        "path",
        when(after_is_nearer, col("after")).otherwise(col("before")).alias("nearest"),
        when(after_is_nearer, col("before")).otherwise(col("after")).alias("second"),
    )
    return outlines.join(neighbours, ["host", "path"], "left")


def _common_prefix_length(path_col: str, other_col: str) -> Column:
    """Return the common prefix length of two paths, or -1 if either is null. Paths contain no #."""
    combined = concat(path_col, lit("#"), other_col)
    return coalesce(length(regexp_extract(combined, r"^([^#]*)[^#]*+#\1", 1)), lit(-1))


def _classify_lines(page: str) -> list[tuple[str, bool, bool]]:
    """Return each line's text, whether its markup allows keeping it, and whether it requires it."""
    lines = extract_visible_lines(page)
    best_zone = max([BODY, *(line.zone for line in lines)])
    classified = []
    for text, zone, is_prose, is_link in lines:
        may_keep = zone == best_zone and (zone >= MAIN or not is_link)
        classified.append(
            (text, may_keep, may_keep and zone >= MAIN and is_prose and not is_link)
        )
    return classified


def _build_outlines(pages: pa.Array) -> dict:
    def build_outline(page: str) -> bytes:
        lines = _classify_lines(page)
        rows = [
            (xxh3_64_intdigest(text.encode()), len(text), *flags)
            for text, *flags in lines
        ]
        return np.array(rows, OUTLINE_DTYPE).tobytes()

    return {"outline": [build_outline(page) for page in pages.to_pylist()]}


def _extract_candidate_lines(pages: pa.Array) -> dict:
    classified = map(_classify_lines, pages.to_pylist())
    return {
        "lines": [
            [text for text, may_keep, _ in lines if may_keep] for lines in classified
        ]
    }


def _compare_outlines(*outlines: pa.Array) -> dict:
    keep_masks, n_shared = [], []
    for row in zip(*(column.to_pylist() for column in outlines)):
        current, nearest, second = (
            np.frombuffer(outline or b"", OUTLINE_DTYPE) for outline in row
        )
        drop_mask = (
            _find_template_lines(current, nearest, second) & ~current["must_stay"]
        )
        keep_masks.append(~drop_mask[current["may_stay"]])
        n_shared.append(np.count_nonzero(drop_mask))
    return {"stays": keep_masks, "n_shared": n_shared}


def _find_template_lines(
    current: np.ndarray, nearest: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Flag the lines shared with the nearest page, except those from a duplicated article."""
    shared = align_lines(current["hash"].tolist(), nearest["hash"].tolist())
    sizes = current["size"].astype(np.int64) * current["may_stay"]
    if len(second) and 2 * (sizes @ shared) > sizes.sum():
        shared &= align_lines(current["hash"].tolist(), second["hash"].tolist())
    return shared if sizes @ shared < sizes.sum() else shared & ~current["may_stay"]


def align_lines(left: list[int], right: list[int]) -> np.ndarray:
    """Return a mask of the items of ``left`` in a longest common subsequence with ``right``.

    Uses Hirschberg's algorithm for linear memory; common prefixes and suffixes match directly.
    """
    aligned = np.zeros(len(left), bool)
    common = set(left) & set(right)
    indices = [i for i, item in enumerate(left) if item in common]
    a = [left[i] for i in indices]
    b = [item for item in right if item in common]
    stack = [(0, len(a), 0, len(b))]
    while stack:
        a_start, a_end, b_start, b_end = stack.pop()
        while a_start < a_end and b_start < b_end and a[a_start] == b[b_start]:
            aligned[indices[a_start]] = True
            a_start, b_start = a_start + 1, b_start + 1
        while a_start < a_end and b_start < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            aligned[indices[a_end]] = True
        if a_end - a_start == 1:
            aligned[indices[a_start]] = a[a_start] in b[b_start:b_end]
        elif a_start < a_end and b_start < b_end:
            a_mid = (a_start + a_end) // 2
            b_slice = np.array(b[b_start:b_end], np.uint64)
            forward = _lcs_lengths(a[a_start:a_mid], b_slice)
            backward = _lcs_lengths(a[a_mid:a_end][::-1], b_slice[::-1])
            b_split = b_start + int((forward + backward[::-1]).argmax())
            stack += [
                (a_start, a_mid, b_start, b_split),
                (a_mid, a_end, b_split, b_end),
            ]
    return aligned


def _lcs_lengths(a: list[int], b: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``a`` and each prefix of ``b``."""
    row = np.zeros(len(b) + 1, np.int32)
    for item in a:
        np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == item)), out=row[1:])
    return row

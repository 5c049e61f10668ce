"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

No link is missed, and a large group of duplicates is never expanded into all its pairs:

1. Group by shingle to count how many of each document's shingles occur elsewhere. Most documents
   share too few to reach the threshold and are pruned.
2. Deduplicate identical shingle sets, keeping one representative of each.
3. Partition the remaining documents into small shards, co-locating similar ones, and search each
   shard's inverted index with DivideSkip. A search skips documents already linked to its query.
4. Apply prefix filtering: two similar documents share one of their rarest shingles. Each document
   uses those to probe every other shard where it might join a larger component than its own.

Shingles are identified by 64-bit hashes. The work is quadratic only among documents whose pairwise
similarities all fall just below the threshold; even then every task stays small.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skysift.errors import require_positive
from skysift.llm.buckets import compare_in_buckets, flat
from skysift.llm.components import connected_components
from skysift.llm.divide_skip import InvertedIndex
from skysift.llm.hashing import (
    HashGroups,
    RollingHash,
    concat_ranges,
    run_starts,
    prefix_sums,
)
from skysift.llm.rows import deduplicate_by_key, allow_skew_join
from skysift.llm.texts import Words, chunked_udf, sanitize_text
from skysift.operators.execution import Store, materialize, scratch_tables
from skysift.operators.membership import KeyFilter
from skysift.operators.skew import repartition_and_group

# Approximate capacity, in documents or shingles, of a shard and of each batch of probes against it.
SHARD_DOCS = 256
SHARD_SHINGLES = 500_000


def link_similar_documents(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest connected id.

    A document's shingles are its distinct runs of ``shingle_words`` words, ASCII-lowercased; a
    shorter text is one shingle. Two documents are linked if their Jaccard similarity is at least
    ``threshold``, in exact arithmetic. A null or wordless text has no shingles and no links. Rows
    with a null id are dropped, duplicate ids keep the greatest text, and other columns are
    ignored.
    """
    require_positive(shingle_words=shingle_words)
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    if not 0 < min_jaccard <= 1:
        raise ValueError(f"a similarity threshold cannot be {threshold}")
    docs = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    with scratch_tables(docs.sparkSession) as store:
        counts = store(_count_shared_shingles(docs, shingle_words))
        candidates = counts.filter(
            col("n_shared") >= greatest(_min_overlap(min_jaccard), lit(1))
        )
        sets = store(
            _build_shingle_sets(
                KeyFilter(candidates.select("doc_id")).listed(docs), shingle_words
            )
        )
        representatives = store(_find_representatives(sets))
        distinct_sets = KeyFilter(
            representatives.filter("doc_id = stand_in").select("doc_id")
        ).listed(sets)
        roots = _find_components(
            _with_shards(store(_with_prefixes(distinct_sets, min_jaccard))),
            min_jaccard,
            store,
        )
        return materialize(
            counts.join(
                representatives.join(roots, "stand_in", "left"), "doc_id", "left"
            ).select(
                "doc_id",
                "n_shingles",
                coalesce("root", "stand_in", "doc_id").alias("component_id"),
            )
        )


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text, in text order.

    The arrays hold each shingle's hash, its text index, and whether two earlier texts contain it.
    """
    words = Words(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, width)
    starts = concat_ranges(words.bounds[:-1], words.counts - widths + 1)
    hashes = RollingHash(words.hashes()).of(starts, widths[words.owners[starts]])
    text_idx = words.owners[starts]
    order = HashGroups(hashes).order
    distinct = order[run_starts(words.within_text(hashes, text_idx)[order])]
    is_distinct, seen_twice = np.zeros((2, len(starts)), bool)
    is_distinct[distinct] = True
    seen_twice[distinct[2:]] = hashes[distinct[2:]] == hashes[distinct[:-2]]
    return hashes[is_distinct], text_idx[is_distinct], seen_twice[is_distinct]


def _count_shared_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Count each document's shingles (``n_shingles``) and those possibly shared (``n_shared``).

    Only half of each hash is shuffled, so ``n_shared`` may slightly overcount, never undercount.
    """

    def process_chunk(doc_ids: np.ndarray, texts: pa.Array) -> tuple:
        # A bucket needs only two occurrences to detect a shared shingle; count the rest locally.
        hashes, text_idx, seen_twice = _shingles(texts, width)
        sizes, shared = (
            np.bincount(idx, minlength=len(texts))
            for idx in (text_idx, text_idx[seen_twice])
        )
        keys = hashes[~seen_twice]
        entries = {
            "halves": (keys >> 32).astype(np.int32),
            "doc_ids": doc_ids[text_idx[~seen_twice]],
        }
        return {"doc_ids": doc_ids, "sizes": sizes, "shared": shared}, keys, entries

    def process_bucket(entries: pa.Table) -> dict:
        groups = HashGroups(flat(entries["halves"]).astype(np.int64) << 32)
        return {"doc_ids": flat(entries["doc_ids"])[groups.spread(groups.sizes > 1)]}

    def aggregate_by_document(partials: pa.Table) -> pa.Table:
        # A document has one partial result from its chunk, plus one per shingle shared in a bucket.
        chunk_rows = partials.filter(pc.is_valid(partials["sizes"]))
        doc_ids, n_partials = np.unique(flat(partials["doc_ids"]), return_counts=True)
        order = np.argsort(flat(chunk_rows["doc_ids"]))
        sizes = flat(chunk_rows["sizes"])[order]
        shared = flat(chunk_rows["shared"])[order] + n_partials - 1
        return pa.table({"doc_id": doc_ids, "n_shingles": sizes, "n_shared": shared})

    shuffle_schema = "halves array<int>, doc_ids array<bigint>, sizes array<bigint>, shared array<bigint>"
    output_schema = "doc_id bigint, n_shingles bigint, n_shared bigint"
    return compare_in_buckets(
        docs,
        process_chunk,
        process_bucket,
        aggregate_by_document,
        shuffle_schema,
        output_schema,
    )


def _build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def build_sets(texts: pa.Array) -> dict:
        hashes, text_idx, _ = _shingles(texts, width)
        offsets = prefix_sums(np.bincount(text_idx, minlength=len(texts)))
        return {"shingles": pa.ListArray.from_arrays(offsets, hashes.view(np.int64))}

    shingles = sort_array(
        chunked_udf(build_sets, "shingles array<bigint>")(sanitize_text())["shingles"]
    )
    sets = docs.select(col("doc_id").cast("bigint"), shingles.alias("shingles"))
    return sets.withColumn("n_shingles", size("shingles").cast("bigint"))


def _min_overlap(ratio: Fraction) -> Column:
    """Return ``ceil(n_shingles * ratio)`` using integer arithmetic."""
    numerator, denominator = ratio.as_integer_ratio()
    return expr(f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}")


def _find_representatives(sets: DataFrame) -> DataFrame:
    """Map each document to its representative, ``stand_in``: the smallest id with the same set."""
    hash_cols = (xxhash64(lit(seed), "shingles") for seed in (1, 2))
    fingerprints = sets.select("doc_id", *hash_cols).toDF("doc_id", "a", "b")
    min_ids = fingerprints.groupBy("a", "b").agg(F.min("doc_id").alias("stand_in"))
    return fingerprints.join(allow_skew_join(min_ids, "a"), ["a", "b"]).select(
        "doc_id", "stand_in"
    )


def _with_prefixes(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Keep the sets that can reach the threshold and add a ``prefix`` of their rarest shingles.

    Two linked sets share a prefix shingle that is among the first ``n_core`` of the smaller set.
    Shingles unique to one set are the rarest, and are omitted.
    """
    postings = sets.select("doc_id", "n_shingles", explode("shingles").alias("shingle"))
    doc_freqs = postings.groupBy("shingle").count().filter("count > 1")
    rarest_first = sort_array(collect_list(struct("count", "shingle")))
    sorted_sets = (
        postings.join(allow_skew_join(doc_freqs, "shingle"), "shingle")
        .repartition("doc_id")
        .groupBy("doc_id", "n_shingles")
        .agg(rarest_first["shingle"].alias("shingles"))
    )
    prefix_length = size("shingles") - _min_overlap(min_jaccard) + 1
    return sorted_sets.filter(prefix_length > 0).withColumns(
        {
            "prefix": F.slice("shingles", 1, prefix_length.cast("int")),
            "n_core": size("shingles")
            - _min_overlap(2 * min_jaccard / (1 + min_jaccard))
            + 1,
            "min_hash": array_min("shingles"),
            "load": greatest(lit(SHARD_SHINGLES // SHARD_DOCS), size("shingles")),
        }
    )


def _with_shards(records: DataFrame) -> DataFrame:
    """Assign a ``shard`` by MinHash, which similar sets tend to share, splitting oversized groups.

    The shards of a split group form a binary tree, and ``parent`` is each shard's parent in it.
    """
    shard_counts = records.groupBy("min_hash").agg(
        _required_shard_count().alias("n_parts")
    )
    salt = pmod(xxhash64("doc_id"), col("n_parts")) + 1
    return records.join(
        allow_skew_join(shard_counts, "min_hash"), "min_hash"
    ).withColumns(
        {
            "shard": xxhash64("min_hash", salt),
            "parent": when(salt > 1, xxhash64("min_hash", shiftright(salt, 1))),
        }
    )


def _required_shard_count() -> Column:
    return ceil(F.sum("load") / SHARD_SHINGLES)


def _find_components(
    records: DataFrame, min_jaccard: Fraction, store: Store
) -> DataFrame:
    """Map each ``stand_in`` to ``root``, the smallest id in its connected component."""
    records = store(records)
    singletons = records.withColumns({"component": col("doc_id"), "party": lit(0)})
    parent_probes = singletons.filter("parent IS NOT NULL").withColumn(
        "shard", col("parent")
    )
    local_roots = connected_components(
        _search_shards(singletons, parent_probes, min_jaccard, among_members=True),
        store,
    )

    labels = records.join(local_roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id", coalesce("root", "doc_id").alias("component")
    )
    sizes = allow_skew_join(
        local_roots.groupBy(col("root").alias("component")).count(), "component"
    )
    labels = store(labels.join(sizes, "component", "left").fillna(0, "count"))
    probe_targets = store(_find_cross_shard_probes(records.join(labels, "doc_id")))
    shard_filter = KeyFilter(probe_targets.select("shard").distinct())
    if not shard_filter.n_keys:
        return local_roots.toDF("stand_in", "root")
    # Most sets are neither probes nor in a probed shard, so filter them out before the shuffle.
    probe_records = (
        KeyFilter(probe_targets.select("doc_id").distinct())
        .candidates(records)
        .drop("shard")
    )
    batch_counts = allow_skew_join(
        probe_targets.groupBy("shard").agg(_required_shard_count().alias("n_parties")),
        "shard",
    )
    members = (
        shard_filter.candidates(records)
        .join(labels, "doc_id")
        .join(batch_counts, "shard")
        .withColumn("party", explode(sequence(lit(0), col("n_parties") - 1)))
    )
    probes = (
        probe_targets.join(batch_counts, "shard")
        .withColumn("party", pmod(xxhash64("shard", "doc_id"), col("n_parties")))
        .join(labels, "doc_id")
        .join(probe_records, "doc_id")
    )
    global_roots = connected_components(
        _search_shards(members, probes, min_jaccard, among_members=False), store
    )
    return labels.join(
        global_roots.toDF("component", "root"), "component", "left"
    ).select(
        col("doc_id").alias("stand_in"), coalesce("root", "component").alias("root")
    )


def _find_cross_shard_probes(labelled: DataFrame) -> DataFrame:
    """Find the other shards where a document's prefix overlaps that of a larger component.

    A shingle's largest component never probes for that shingle, and is dropped before the join
    with the shingle's shards. This keeps the cost of an already linked group linear in its size.
    """
    postings = labelled.select(
        "*", struct("count", "component").alias("rank"), posexplode("prefix")
    ).selectExpr(
        "doc_id", "load", "shard", "rank", "col AS shingle", "pos < n_core AS is_core"
    )
    targets = postings.groupBy("shingle", "shard", "is_core").agg(F.max("rank"))
    targets = targets.toDF("shingle", "host", "host_core", "host_rank")
    top_ranks = targets.groupBy("shingle").agg(F.max("host_rank").alias("top_rank"))
    lower_ranked = postings.join(
        allow_skew_join(top_ranks, "shingle"), "shingle"
    ).filter("rank < top_rank")
    return (
        allow_skew_join(lower_ranked, "shingle")
        .join(targets, "shingle")
        .filter("rank < host_rank AND shard != host AND (is_core OR host_core)")
        .selectExpr("doc_id", "load", "host AS shard")
        .distinct()
    )


def _search_shards(
    members: DataFrame, probes: DataFrame, min_jaccard: Fraction, among_members: bool
) -> DataFrame:
    """Return component edges between each shard's members and each batch (``party``) of probes."""
    numerator, denominator = min_jaccard.as_integer_ratio()

    def find_edges(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("is_visitor", "ascending"), ("doc_id", "ascending")])
        n_members = len(rows) - pc.sum(rows["is_visitor"]).as_py()
        sizes = rows["n_shingles"].to_numpy()
        old_labels = rows["component"].to_numpy()
        counts = pc.list_value_length(rows["shingles"]).to_numpy()
        shingles = flat(rows["shingles"]).view(np.uint64)
        offsets = prefix_sums(counts)
        index = InvertedIndex(shingles[: offsets[n_members]], counts[:n_members])
        labels = old_labels.copy()
        for query in range(1 if among_members else n_members, len(rows)):
            min_overlap = -(
                -numerator
                * (sizes[:n_members] + sizes[query])
                // (numerator + denominator)
            )
            is_candidate = np.minimum(counts[:n_members], counts[query]) >= min_overlap
            is_candidate &= labels[:n_members] != labels[query]
            is_candidate[query:] = False
            for doc in index.search(
                shingles[offsets[query] : offsets[query + 1]], min_overlap, is_candidate
            ):
                low, high = sorted((labels[doc], labels[query]))
                labels[labels == high] = low
                is_candidate &= labels[:n_members] != low
        return pa.table({"node": old_labels, "root": labels}).filter(
            old_labels != labels
        )

    columns = ["shard", "party", "doc_id", "component", "n_shingles", "shingles"]
    rows = members.select(*columns, lit(False).alias("is_visitor")).union(
        probes.select(*columns, lit(True))
    )
    return repartition_and_group(rows, "shard", "party").applyInArrow(
        find_edges, "node long, root long"
    )

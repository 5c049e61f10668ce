"""Text quality scoring and filtering with a Bradley-Terry model.

A text's strength is a weighted sum of its features, and it is preferred to another with probability
``sigmoid(strength - other strength)``. The weights minimise the logistic loss on the feature
differences of preference pairs. Pairs only determine a relative order, so the rejection threshold
is set at a quantile of the strengths of the whole corpus.

The texts are read once and never shuffled: all later steps work on their features.
"""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
)

from skysift.errors import require_positive
from skysift.llm.buckets import flat
from skysift.llm.hashing import HashGroups, RollingHash
from skysift.llm.rows import deduplicate_by_key
from skysift.llm.texts import Words, chunked_udf, sanitize_text, translate
from skysift.operators.execution import materialize, scratch_tables
from skysift.operators.quantiles import values_at_ranks

MAX_PAIRS = 50_000
PAIRS_PER_DOCUMENT = 8
RIDGE = 1e-3
# Character classes whose frequencies are used as features. All other bytes form one extra class.
CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".",
    ",;:",
    "!?",
    "|\t",
    "#*$%&<>=+~^\\{}",
    "\"'()[]-_/@`",
)
# Inclusive upper bounds of the word length bins, in bytes. Longer words go in one extra bin.
WORD_LENGTHS = (1, 3, 6, 12, 24)
# Bin width and absolute clipping bound for the histogram of labelled strengths.
STRENGTH_STEP, MAX_STRENGTH = 1 / 32, 128

_KIND_OF_BYTE = bytes(
    next(
        (kind for kind, chars in enumerate(CHARACTER_KINDS, 1) if chr(byte) in chars), 0
    )
    for byte in range(256)
)


def rank_quality(
    docs: DataFrame,
    labels: DataFrame | None = None,
    preferences: DataFrame | None = None,
    reject_share: float | None = None,
    pass_mark: float = 0.5,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return ``strength``, a monotonic ``score`` from 0 to 1, and ``kept`` for each ``doc_id``.

    The model is trained on ``preferences`` (``winner_id, loser_id``) if given, otherwise on
    positive/negative pairs sampled from ``labels`` (``doc_id``, ``quality`` 1 or 0). ``max_pairs``
    limits only the training sample; all other statistics are computed over every row.

    The lowest-ranked ``reject_share`` of ``docs`` is rejected, but ties at the threshold are kept.
    It defaults to the fraction below the strength that best separates the labels. Scores are
    shifted so that a document is kept if and only if its score is at least ``pass_mark``.

    With no training pairs, all documents tie and are kept. Null labels are ignored, and null text
    is scored as empty. Rows with a null id are dropped, duplicate ids keep the maximum text or
    label, and other columns are ignored.
    """
    require_positive(max_pairs=max_pairs)
    if labels is None and (preferences is None or reject_share is None):
        raise ValueError("give labels, or else both preferences and a share to reject")
    if not (0 < pass_mark < 1 and 0 <= (reject_share or 0) < 1):
        raise ValueError(
            "the pass mark and the share to reject must lie between 0 and 1"
        )
    docs = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    with scratch_tables(docs.sparkSession) as store:
        features = store(docs.select("doc_id", text_features().alias("features")))
        if labels is not None:
            valid_labels = (
                labels.filter("quality IN (0, 1)")
                .groupBy("doc_id")
                .agg(F.max("quality"))
            )
            labels = store(
                valid_labels.toDF("doc_id", "quality").join(
                    features, "doc_id", "left_semi"
                )
            )
        if preferences is None:
            preferences = sample_preferences(labels, max_pairs)
        strength = fit_strength(features, preferences, max_pairs)
        ranked = materialize(features.select("doc_id", strength.alias("strength")))
        if reject_share is None:
            reject_share = _estimate_reject_share(ranked, labels)
    margin = col("strength") - _quantile_threshold(ranked, reject_share)
    score = pass_mark / (pass_mark + (1 - pass_mark) * exp(-margin))
    return ranked.withColumn("score", score).withColumn(
        "kept", col("score") >= pass_mark
    )


def text_features(text_col: str = "text") -> Column:
    """Build a feature vector from a text's length, characters, word lengths and repetition."""
    return chunked_udf(_extract_features, "features array<double>")(
        sanitize_text(text_col)
    )["features"]


def sample_preferences(labels: DataFrame, max_pairs: int) -> DataFrame:
    """Deterministically sample up to ``max_pairs`` positive (winner) and negative (loser) pairs."""

    def sample_ids(quality: int) -> np.ndarray:
        ids = labels.filter(col("quality") == quality).select(
            col("doc_id").cast("bigint")
        )
        return (
            ids.orderBy(xxhash64("doc_id"))
            .limit(max_pairs)
            .toArrow()["doc_id"]
            .to_numpy()
        )

    pos_ids, neg_ids = sample_ids(1), sample_ids(0)
    n_pairs = min(
        max_pairs,
        PAIRS_PER_DOCUMENT * max(len(pos_ids), len(neg_ids)),
        len(pos_ids) * len(neg_ids),
    )
    losers = np.random.default_rng(0).permutation(np.resize(neg_ids, n_pairs))
    pairs = pa.table({"winner_id": np.resize(pos_ids, n_pairs), "loser_id": losers})
    return labels.sparkSession.createDataFrame(pairs)


def fit_strength(features: DataFrame, preferences: DataFrame, max_pairs: int) -> Column:
    """Fit a linear strength expression over ``features``, centred on the mean pair midpoint."""
    id_cols = ["winner_id", "loser_id"]
    pairs = (
        preferences.select(*id_cols)
        .dropna()
        .orderBy(xxhash64(*id_cols))
        .limit(max_pairs)
    )
    pairs = np.column_stack([ids.to_numpy() for ids in pairs.toArrow().columns])
    training_ids = features.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pairs)})
    )
    sample = (
        features.join(broadcast(training_ids), "doc_id").toArrow().sort_by("doc_id")
    )
    doc_ids = sample["doc_id"].to_numpy()
    pairs = np.searchsorted(doc_ids, pairs[np.isin(pairs, doc_ids).all(axis=1)])
    if not len(pairs):
        return lit(0.0)
    winners, losers = flat(sample["features"]).reshape(len(sample), -1)[pairs.T]
    weights = minimise_pair_loss(winners - losers)
    midpoint = float((winners + losers).mean(axis=0) @ weights / 2)
    terms = (
        f"features[{i}] * {weight!r}D" for i, weight in enumerate(weights.tolist())
    )
    return expr(" + ".join(terms)) - midpoint


def minimise_pair_loss(differences: np.ndarray) -> np.ndarray:
    """Return the weights that minimise ridge-penalised logistic loss, using damped Newton steps."""
    scale = np.sqrt((differences**2).mean(axis=0)) + 0.01
    x = differences / scale
    weights = np.zeros(differences.shape[1])

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, -(x @ w)).mean() + RIDGE * (w @ w) / 2

    while True:
        p_error = np.exp(-np.logaddexp(0, x @ weights))
        hessian = (x.T * (p_error * (1 - p_error))) @ x / len(x) + RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, p_error @ x / len(x) - RIDGE * weights)
        previous_loss = loss(weights)
        while loss(weights + step) > previous_loss:
            step /= 2
        weights += step
        if previous_loss - loss(weights) < 1e-12:
            return weights / scale


def _estimate_reject_share(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of all documents below the threshold with the fewest label errors."""
    clipped = greatest(least("strength", lit(MAX_STRENGTH)), lit(-MAX_STRENGTH))
    binned = ranked.select("doc_id", floor(clipped / STRENGTH_STEP).alias("step"))
    net_counts = (
        binned.join(labels, "doc_id").groupBy("step").agg(F.sum(2 * col("quality") - 1))
    )
    net_counts = np.array(sorted(net_counts.collect())).reshape(-1, 2)
    split_idx = int(np.append(0, net_counts[:-1, 1].cumsum()).argmin())
    if not split_idx:
        return 0.0
    threshold = float(net_counts[split_idx - 1 : split_idx + 1, 0].mean())
    return binned.agg(avg((col("step") < threshold).cast("double"))).first()[0]


def _quantile_threshold(ranked: DataFrame, quantile: float) -> float:
    """Return the midpoint of the two strengths on either side of ``quantile``."""
    cutoff_rank = f"least(bigint(round({float(quantile)!r}D * n_values)), n_values - 1)"
    ranks = expr(f"array({cutoff_rank} - 1, {cutoff_rank})")
    values = ranked.select(lit(0).alias("corpus"), col("strength").alias("value"))
    bounds = [row.value for row in values_at_ranks(values, ["corpus"], ranks).collect()]
    return math.fsum(bounds) / 2 if len(bounds) == 2 else min(bounds, default=0) - 1


def _extract_features(texts: pa.Array) -> dict:
    words = Words(texts)
    n_bytes = np.diff(words.text_bounds)
    n_words = np.maximum(words.counts, 1)

    def count_bins(
        bins: np.ndarray, n_bins: int, items_per_text: np.ndarray
    ) -> np.ndarray:
        flat_idx = np.repeat(np.arange(len(texts)) * n_bins, items_per_text) + bins
        return np.bincount(flat_idx, minlength=len(texts) * n_bins).reshape(-1, n_bins)

    char_counts = count_bins(
        translate(words.data, _KIND_OF_BYTE), len(CHARACTER_KINDS) + 1, n_bytes
    )
    lengths = words.ends - words.starts
    length_counts = count_bins(
        sum(lengths > edge for edge in WORD_LENGTHS),
        len(WORD_LENGTHS) + 1,
        words.counts,
    )
    hashes = words.within_text(words.hashes(), words.owners)
    trigram_starts = words.window_starts(3)
    repeats = [
        np.flatnonzero(hashes[1:] == hashes[:-1]),
        np.delete(np.arange(len(hashes)), HashGroups(hashes).leaders),
        np.delete(
            trigram_starts,
            HashGroups(RollingHash(hashes).of(trigram_starts, 3)).leaders,
        ),
    ]
    n_repeats = np.column_stack([words.per_text(words.owners[idx]) for idx in repeats])
    fractions = np.hstack(
        [
            char_counts / n_bytes[:, None],
            np.hstack([length_counts, n_repeats]) / n_words[:, None],
        ]
    )
    # Square roots help a linear model distinguish small fractions from zero.
    features = np.column_stack(
        [np.log10(n_words), fractions, np.sqrt(fractions)]
    ).astype(np.float32)
    return {
        "features": pa.FixedSizeListArray.from_arrays(
            features.ravel(), features.shape[1]
        )
    }

"""Identify the language of each text, and of each span in mixed-language texts.

A word's script determines its candidate languages, and its character n-grams give it a naive Bayes
score for each of them. The Viterbi algorithm then labels all words of a text jointly, with a
penalty for every language switch, so that an isolated loanword does not start a new span.

The model counts hashed n-grams, so its size depends on the number of languages and not on the
corpus. Training shuffles only per-task counts, and prediction needs no shuffle.
"""

import functools
import sys
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skysift.errors import require_positive
from skysift.llm.hashing import HashGroups, prefix_sums
from skysift.llm.texts import (
    LARGE_CHUNK_BYTES,
    Words,
    texts_to_bytes,
    chunked_udf,
    iter_chunks,
    sanitize_text,
)
from skysift.operators.execution import collect_bounded, materialize

UNDETERMINED = "und"
NGRAM_LENGTHS = 4
NGRAM_BITS = 17
# Each language adds half a megabyte to the broadcast model.
MAX_LANGUAGES = 512
# Minimum fraction of a language's words in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.01
# Smoothing weight of the n-gram distribution pooled over all languages.
POOLED_SHARE = 0.01
# The Unicode blocks of each script. A mixed-script word is assigned to the last one listed.
SCRIPTS = {
    "Latin": ((0x41, 0x2AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F),),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x590, 0x5FF),),
    "Arabic": ((0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Tamil": ((0xB80, 0xBFF),),
    "Thai": ((0xE00, 0xE7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Ethiopic": ((0x1200, 0x139F),),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
    "Kana": ((0x3040, 0x30FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
}

_NO_LETTER = 0
_OTHER_SCRIPT = 1
_N_SCRIPTS = len(SCRIPTS) + 2
_N_NGRAMS = 1 << NGRAM_BITS
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start:int,stop:int,lang:string>>"


class _Scorer(NamedTuple):
    """Log-probabilities with one column per language, most frequent language first."""

    languages: list[str]
    by_ngram: np.ndarray
    by_script: np.ndarray


def train_language_model(docs: DataFrame) -> DataFrame:
    """Count the n-grams and scripts of ``text`` by ``lang``, returning ``lang, feature, n``.

    Rows with a null text or language are dropped, and duplicate rows are counted each time.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitize_text()
    )
    counts = labelled.mapInArrow(_count_features, "lang string, feature int, n bigint")
    return materialize(counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")))


def identify_languages(
    docs: DataFrame, model: DataFrame, switch_penalty: float = 12
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for every row of ``docs``.

    ``spans`` are half-open code point ranges with their language. ``lang_pred`` is the language
    with the most letters, and ``score`` is its fraction of the letters times its probability over
    its spans. Ties and texts in a script that no language uses resolve to the language with the
    most training words. A null text, a text without letters, or an empty model yields ``und`` with
    score 0. Null and duplicate ids pass through, and other columns are ignored.
    """
    require_positive(switch_penalty=switch_penalty)
    broadcast_scorer = docs.sparkSession.sparkContext.broadcast(
        tuple(_load_scorer(model))
    )

    def predict(texts: pa.Array) -> dict:
        return _predict(texts, _Scorer(*broadcast_scorer.value), switch_penalty)

    # The score matrix has an entry per word and language, so use smaller chunks for more languages.
    chunk_bytes = LARGE_CHUNK_BYTES // max(2, len(broadcast_scorer.value[0]) // 2)
    prediction = chunked_udf(predict, _PREDICTION_SCHEMA, chunk_bytes)(sanitize_text())
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def _load_scorer(model: DataFrame) -> _Scorer:
    neg_word_counts = (
        model.filter(col("feature") >= _N_NGRAMS).groupBy("lang").agg(-F.sum("n"))
    )
    neg_word_counts = collect_bounded(neg_word_counts, "languages", MAX_LANGUAGES)
    languages = [
        lang for lang, _ in sorted(neg_word_counts, key=lambda row: row[::-1])
    ] or [UNDETERMINED]
    table = model.toArrow()
    counts = np.zeros((_N_NGRAMS + _N_SCRIPTS, len(languages)), np.float32)
    lang_idx = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
    counts[table["feature"].to_numpy(), lang_idx] = table["n"].to_numpy()
    ngram_probs, script_probs = (
        n / np.maximum(n.sum(axis=0), 1) for n in np.split(counts, [_N_NGRAMS])
    )
    pooled = ngram_probs.mean(axis=1, keepdims=True)
    # Divide by the pooled probability, so an n-gram unseen in training favours no language.
    ratio = np.divide(
        ngram_probs, pooled, out=np.ones_like(ngram_probs), where=pooled > 0
    )
    uses_script = script_probs >= MIN_SCRIPT_SHARE
    is_candidate = uses_script | ~uses_script.any(axis=1, keepdims=True)
    return _Scorer(
        languages,
        np.log(POOLED_SHARE + (1 - POOLED_SHARE) * ratio) / NGRAM_LENGTHS,
        np.where(is_candidate, 0, -np.inf),
    )


class _NormalizedWords:
    """Code points of lowercased, space-padded words, with non-letters replaced by spaces."""

    def __init__(self, words: pa.Array):
        padded = pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")
        self.bounds = prefix_sums(pc.utf8_length(padded).to_numpy())
        code_points = np.frombuffer(
            texts_to_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        scripts = _lookup_scripts(code_points)
        self._points = np.where(scripts == _NO_LETTER, np.uint32(32), code_points)
        self.scripts = np.maximum.reduceat(scripts, self.bounds[:-1])
        self.n_letters = np.diff(prefix_sums(scripts != _NO_LETTER)[self.bounds])

    def ngrams(self) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the feature id at each character, or 0 if there is none."""
        code_points = self._points
        is_space = self._points == 32
        hashes = np.zeros_like(code_points)
        is_valid = np.ones(len(code_points), bool)
        is_boundary = is_space & np.roll(is_space, 1)
        for n in range(NGRAM_LENGTHS):
            hashes = ((hashes ^ hashes >> 15) + np.roll(code_points, -n)) * np.uint32(
                0x9E3779B1
            )
            if n:
                is_valid &= ~np.roll(is_boundary, -n)
            yield (hashes >> 32 - NGRAM_BITS) * (is_valid if n else ~is_space)


def _lookup_scripts(code_points: np.ndarray) -> np.ndarray:
    """Return the script id of each code point."""
    table = np.full(sys.maxunicode + 1, _OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPTS.values(), _OTHER_SCRIPT + 1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    present = np.flatnonzero(np.bincount(code_points)).tolist()
    table[[code_point for code_point in present if not chr(code_point).isalpha()]] = (
        _NO_LETTER
    )
    return table[code_points]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(functools.partial(np.zeros, _N_NGRAMS + _N_SCRIPTS))
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = counts_by_lang[lang.as_py()]
            for chunk in iter_chunks(texts, LARGE_CHUNK_BYTES):
                words = Words(texts[chunk])
                word_groups = HashGroups(words.hashes())
                vocab = _NormalizedWords(words.strings(word_groups.leaders))
                weights = np.repeat(
                    word_groups.sizes.astype(float), np.diff(vocab.bounds)
                )
                for features in vocab.ngrams():
                    counts[:_N_NGRAMS] += np.bincount(features, weights, _N_NGRAMS)
                counts[_N_NGRAMS:] += np.bincount(
                    vocab.scripts, word_groups.sizes, _N_SCRIPTS
                )
    for lang, counts in counts_by_lang.items():
        counts[[0, _N_NGRAMS + _NO_LETTER]] = 0
        feature_ids = np.flatnonzero(counts).astype(np.int32)
        columns = [
            pa.repeat(lang, len(feature_ids)),
            feature_ids,
            counts[feature_ids].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["lang", "feature", "n"])


def _predict(texts: pa.Array, scorer: _Scorer, penalty: float) -> dict:
    words = Words(texts)
    word_groups = HashGroups(words.hashes())
    vocab = _NormalizedWords(words.strings(word_groups.leaders))
    char_scores = sum(
        scorer.by_ngram.take(features, axis=0) for features in vocab.ngrams()
    )
    vocab_scores = np.add.reduceat(char_scores, vocab.bounds[:-1])
    vocab_scores = vocab_scores + scorer.by_script[vocab.scripts]
    vocab_idx = word_groups.numbers()
    alpha_word_idx = np.flatnonzero(vocab.n_letters[vocab_idx])
    vocab_idx = vocab_idx[alpha_word_idx]
    text_idx = words.owners[alpha_word_idx]
    word_scores = vocab_scores.take(vocab_idx, axis=0)
    starts, labels = viterbi_spans(word_scores, words.per_text(text_idx), penalty)
    span_text_idx = text_idx[starts]

    letter_counts, log_likelihoods = np.zeros((2, len(texts), len(scorer.languages)))
    np.add.at(
        letter_counts,
        (span_text_idx, labels),
        np.add.reduceat(vocab.n_letters[vocab_idx], starts),
    )
    best_lang = letter_counts.argmax(axis=1)
    is_best_lang = labels == best_lang[span_text_idx]
    np.add.at(
        log_likelihoods,
        span_text_idx[is_best_lang],
        np.add.reduceat(word_scores, starts)[is_best_lang],
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    letter_share = letter_counts.max(axis=1) / np.maximum(letter_counts.sum(axis=1), 1)
    languages = np.array([*scorer.languages, UNDETERMINED], object)
    predicted = languages[np.where(letter_share > 0, best_lang, -1)]
    score = letter_share * odds[np.arange(len(texts)), best_lang] / odds.sum(axis=1)

    continuation_offsets = words.continuation_bytes()
    last_word_idx = alpha_word_idx[np.append(starts, len(alpha_word_idx))[1:] - 1]
    text_start, start, stop = (
        (byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)).astype(
            np.int32
        )
        for byte_offsets in (
            words.text_bounds[span_text_idx],
            words.starts[alpha_word_idx[starts]],
            words.ends[last_word_idx],
        )
    )
    fields = [
        start - text_start,
        stop - text_start,
        pa.array(languages[labels], pa.string()),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "stop", "lang"])
    return {
        "lang_pred": predicted,
        "score": np.where(predicted == UNDETERMINED, 0, score),
        "spans": pa.ListArray.from_arrays(
            prefix_sums(words.per_text(span_text_idx)), spans
        ),
    }


def viterbi_spans(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the language of each span on each text's Viterbi path.

    ``scores`` has one row per word, in text order, and one column per language. Decoding is
    vectorized across texts, one word position at a time.
    """
    offsets = prefix_sums(lengths)
    longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
    first_idx = offsets[longest_first]
    last_idx = offsets[longest_first + 1] - 1
    n_active = np.searchsorted(-lengths[longest_first], -np.arange(1, lengths.max()))
    path_scores = scores.copy()
    current = scores[first_idx]
    for step, n in enumerate(n_active.tolist(), 1):
        word_idx = first_idx[:n] + step
        current = current[:n]
        switch_scores = np.maximum.reduce(current, axis=1, keepdims=True) - penalty
        path_scores[word_idx] = current = np.maximum(
            current, switch_scores
        ) + scores.take(word_idx, axis=0)

    # For each word and language, find where the last span starts on the best path ending there.
    best_lang = path_scores.argmax(axis=1)
    is_start = np.roll(
        path_scores < np.take_along_axis(path_scores, best_lang[:, None], 1) - penalty,
        1,
        axis=0,
    )
    is_start[first_idx] = True
    backpointers = np.maximum.accumulate(
        is_start * np.arange(len(scores), dtype=np.int32)[:, None]
    )
    labels = np.full(len(scores), -1)
    while len(last_idx):
        starts = backpointers[last_idx, best_lang[last_idx]]
        labels[starts] = best_lang[last_idx]
        first_idx, last_idx = (
            first_idx[starts > first_idx],
            starts[starts > first_idx] - 1,
        )
    return np.flatnonzero(labels >= 0), labels[labels >= 0]

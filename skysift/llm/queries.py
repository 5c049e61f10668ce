"""Jobs that run each text operator, with its production settings, on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``. Texts and
token ids are reported as hashes, which makes two runs cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    regexp_replace,
    sha2,
    trim,
)

from skysift.errors import MissingInputError
from skysift.llm.html_extraction import extract_main_text
from skysift.llm.jaccard_join import link_similar_documents
from skysift.llm.language_id import identify_languages, train_language_model
from skysift.llm.language_model import score_documents
from skysift.llm.nearest_neighbours import nearest_neighbours
from skysift.llm.packing import pack_documents
from skysift.llm.piece_encoding import encode_documents
from skysift.llm.quality_ranking import rank_quality
from skysift.llm.quality_rules import apply_quality_rules
from skysift.llm.substring_dedup import remove_repeated_passages
from skysift.llm.texts import sanitize_text
from skysift.operators.execution import spread

PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3
QUERY_SAMPLE_INTERVAL = 100


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, partitioned across all cores even if it is one small file."""
    return spread(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the 20% held out to evaluate the ranking."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~in_fold(0, of=5))


def in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Resolve a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    if not (base_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise MissingInputError(
            f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return f"{base_dir}/{file_name}"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on pairs of labelled documents, then predict every document's quality and label."""
    docs = read_documents(spark, data_dir)
    labels = read_training_labels(spark, data_dir)
    return rank_quality(docs, labels, pass_mark=QUALITY_THRESHOLD).select(
        "doc_id",
        in_fold(0, of=5).alias("held_out"),
        "score",
        col("kept").cast("int").alias("predicted"),
        "strength",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return link_similar_documents(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and hash the result."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir), window_words=50)
    normalised_text = trim(regexp_replace(sanitize_text(), r"\s(?:\s+|(?<! ))", " "))
    digest = sha2(normalised_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents, then predict languages and spans for all of them."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, of=3)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on 90% of the documents, then score all of them."""
    return score_documents(
        read_documents(spark, data_dir), is_training=~in_fold(0, of=10)
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and flag whether it passes the quality rules."""
    return apply_quality_rules(read_documents(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each piece."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(read_documents(spark, data_dir), tokenizer, END_ID)
    return with_checksums(pieces).drop("token_ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids so that readers can verify them."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through SentencePiece, and hash the token ids and decoded text."""
    model = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_documents(
        read_documents(spark, data_dir), model, decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = spread(spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id")
    return (
        extract_main_text(pages)
        .withColumn("text", array_join("blocks", " "))
        .withColumn("n_chars", length("text").cast("bigint"))
        .select("page_id", "url", "text", "n_chars", "partner_id", "n_shared")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each id that is a multiple of 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors, k=10
    )


JOBS = (
    quality_scores,
    near_duplicate_groups,
    repeated_passage_removal,
    document_languages,
    language_model_scores,
    repetition_verdicts,
    packed_pieces,
    piece_round_trips,
    page_texts,
    embedding_neighbours,
)

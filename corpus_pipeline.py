"""Corpus pipeline: filter, deduplicate, tokenize and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the columns of
``docs``, including extra columns with any name. Empty input produces empty output. From the second
stage on, ``doc_id`` is the primary key: rows with a null ID are dropped, and duplicate IDs are
resolved by keeping the row whose text sorts last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from skysift.llm import queries
from skysift.llm.jaccard_join import link_similar_documents
from skysift.llm.packing import pack_documents
from skysift.llm.quality_ranking import rank_quality
from skysift.llm.quality_rules import repetition_metrics
from skysift.llm.rows import deduplicate_by_key
from skysift.llm.substring_dedup import remove_repeated_passages
from skysift.operators.execution import broadcast_if_small
from skysift.sources.workspace import Workspace


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and short texts."""
    return docs.filter(repetition_metrics("text")["kept"])


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality ranker trained on their labels; keep all if unlabelled."""
    ranked_df = rank_quality(docs, queries.read_training_labels(spark, sf_dir))
    return _exclude_documents(docs, ranked_df.filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Clustering uses a Jaccard threshold of 0.8 on five-word shingles. Empty texts are kept.
    """
    components_df = link_similar_documents(docs, shingle_words=5, threshold=0.8)
    return _exclude_documents(docs, components_df.filter("doc_id != component_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a lower ID.

    No documents are dropped. Null text stays null, and ``n_chars`` is updated if the text changes.
    """
    # Nest the extra columns in a struct to avoid name collisions with the operator's output.
    extra_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    extras = struct(
        "doc_id", *(col(f"`{name.replace('`', '``')}`") for name in extra_cols)
    )
    cleaned_df = remove_repeated_passages(
        docs.select("doc_id", "text", extras.alias("others"))
    )
    columns = {name: col("others")[name] for name in extra_cols}
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            columns["n_chars"]
        )
    return cleaned_df.select(
        *(columns[c].alias(c) if c in columns else c for c in docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment with its token IDs and 4,096-token sequence position."""
    tokenizer_path = queries.tokenizer_path(queries.PACKING_TOKENIZER)
    return queries.with_checksums(pack_documents(docs, tokenizer_path, queries.END_ID))


STAGES = [
    ("quality_rules", drop_repetitive),
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each output to Parquet, and return the final one.

    If ``out_dir`` is set, outputs are retained and an interrupted run resumes after the last
    completed stage.
    """
    workspace = Workspace(spark, out_dir)
    workspace.claim(job="corpus_pipeline", data_dir=str(sf_dir))
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not workspace.has(name):
            workspace.write(name, stage(spark, docs, sf_dir))
        docs = workspace.read(name)
    return docs


def _exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    rejected_ids = broadcast_if_small(rejected_df.select("doc_id"))
    docs = deduplicate_by_key(docs, "doc_id", "text")
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )

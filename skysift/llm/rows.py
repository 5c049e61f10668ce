"""DataFrame helpers shared by the text operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, octet_length, struct


def deduplicate_by_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Keep the row with the maximum ``order_cols`` for each ``key``, dropping null keys.

    The key column is checked for duplicates first, so full rows are not shuffled if it is unique.
    """
    non_null_df = df.filter(col(key).isNotNull())
    if not non_null_df.groupBy(key).count().filter("count > 1").count():
        return non_null_df
    max_row = max_by(struct("*"), struct(*order_cols))
    return non_null_df.groupBy(key).agg(max_row.alias("picked")).select("picked.*")


def allow_skew_join(df: DataFrame, key: str) -> DataFrame:
    """Enable skew join handling by hiding existing partitioning on an integer ``key`` from Spark.

    Spark only splits skewed partitions if it shuffles both sides for that specific join. A join of
    rows with their own aggregates reuses the partitioning, so one task would get an entire hot key.
    """
    return df.withColumn(key, col(key).bitwiseXOR(0))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus one byte per row so that empty texts count too."""
    return docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0

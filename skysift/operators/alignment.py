"""Lining up catalogue rows and images by object id.

A catalogue may list an object many times, so it is reduced to one row per object before any
join with the image store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, try_divide

from skysift.operators import execution
from skysift.operators.execution import broadcast_if_small, collect_bounded
from skysift.operators.ranking import first_per_key, with_sorted_position


def object_positions(catalog: DataFrame) -> DataFrame:
    """Each object once, with the ``row_no`` and position of its first row."""
    return first_per_key(
        catalog.select("objid", "row_no", "ra", "decl"), "objid", "row_no"
    )


def join_objects(images: DataFrame, objects: DataFrame) -> DataFrame:
    """The images of unique ``objects``, with their columns.

    The objects are counted. Few are broadcast, so that no image moves; many are joined by sorting,
    which can spill. Either way, images are not broadcast for their small compressed size.
    """
    objects, n_objects = execution.materialize_counted(objects)
    method = "broadcast" if n_objects <= execution.MAX_BROADCAST_ROWS else "merge"
    return images.join(objects.hint(method), "objid")


def select_images(images: DataFrame, examples: DataFrame) -> DataFrame:
    """The images of a few chosen objects, picked out without shuffling the others."""
    return images.join(
        broadcast_if_small(examples.select("objid")), "objid", "left_semi"
    )


def pending_queue(catalog: DataFrame, images: DataFrame) -> DataFrame:
    """The objects without a stored image, numbered by ``queue_no`` in catalogue order."""
    pending = object_positions(catalog).join(
        images.select("objid"), "objid", "left_anti"
    )
    queue_no = (col("position") + 1).alias("queue_no")
    return with_sorted_position(pending, "row_no").select(*pending.columns, queue_no)


def image_coverage(
    catalog: DataFrame, images: DataFrame, n_examples: int = 5
) -> DataFrame:
    """One row: catalogue rows with and without an image, the first without, and unlisted images."""
    listed = catalog.groupBy("objid").agg(
        count("*").alias("n"), F.min("row_no").alias("row_no")
    )
    stored = images.selectExpr("objid", "true AS stored")

    def first_ids(rows: DataFrame) -> list[int]:
        first = rows.select("objid", "row_no").orderBy("row_no").limit(n_examples)
        return [row.objid for row in collect_bounded(first, "examples")]

    # The first missing rows can only belong to the objects that go missing first.
    earliest = first_ids(listed.join(stored, "objid", "left").filter("stored IS NULL"))
    first_missing = first_ids(catalog.filter(col("objid").isin(earliest)))
    n_rows = expr("coalesce(sum(n), 0)")
    n_with_image = expr("coalesce(sum(n) FILTER (WHERE stored), 0)")
    return listed.join(stored, "objid", "full").agg(
        n_rows.alias("n_rows"),
        n_with_image.alias("n_with_image"),
        (n_rows - n_with_image).alias("n_missing"),
        try_divide(100.0 * n_with_image, n_rows).alias("coverage_pct"),
        lit(first_missing).cast("array<bigint>").alias("first_missing"),
        count("stored").alias("n_images"),
        count_if(col("n").isNull()).alias("n_unlisted"),
    )

"""Jobs that ingest raw files into typed tables, quarantine invalid input, and export images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from skysift.errors import require_positive
from skysift.operators.execution import (
    cached,
    materialize,
    observe_metrics,
    scratch_tables,
    task_count,
)
from skysift.operators.membership import KeyFilter
from skysift.operators.profile import value_counts
from skysift.operators.ranking import first_per_key
from skysift.plans.outputs import write_and_count
from skysift.schemas import TABLE_SCHEMAS
from skysift.sources.catalog_text import type_catalog
from skysift.sources.frame_files import decode_frames
from skysift.sources.image_export import OUTCOMES, export_images, read_exported
from skysift.sources.image_files import decode_images, file_inventory, inspect_images
from skysift.sources.tables import read_repartitioned, read_table
from skysift.sources.vote_files import VOTE_COLUMNS, parse_vote_lines
from skysift.sources.workspace import Workspace

IMAGE_STORE = "images/store"
SURVEY_FRAMES = "images/survey_frames"
REJECTED_FRAMES = "quarantine/survey_frames"


def vote_file_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    header_map: tuple[str, ...] = (),
) -> DataFrame:
    """Load raw vote CSV files into the typed table ``raw/votes``, mapping columns by header.

    Rejected lines and files go to ``quarantine/vote_lines`` and ``quarantine/vote_files`` with a
    rejection reason. ``header_map`` lists header aliases, such as ``dec=decl``.
    """
    aliases = dict(entry.partition("=")[::2] for entry in header_map)
    lines = read_repartitioned(spark, data_dir, "vote_lines")
    lineage_cols = ("file_name", "line_no")
    workspace = Workspace(spark, out_dir)
    with cached(parse_vote_lines(lines, aliases)) as parsed:
        rejected = parsed.filter("problem IS NOT NULL")
        rejected_files = rejected.filter("file_problem IS NOT NULL").groupBy(
            "file_name", "problem"
        )
        tables = {
            "raw/votes": parsed.filter("problem IS NULL").select(
                *lineage_cols, *VOTE_COLUMNS.values()
            ),
            "quarantine/vote_lines": rejected.select(
                *lineage_cols, "problem", "line_text"
            ),
            "quarantine/vote_files": rejected_files.agg(count("*").alias("n_lines")),
        }
        counts = write_and_count(workspace, tables)
    metric_names = ("n_loaded", "n_rejected_lines", "n_rejected_files")
    workspace.report("vote_files", **dict(zip(metric_names, counts)))
    return workspace.read("raw/votes")


def catalog_text_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast the catalogue's string columns into ``raw/catalog``, counting parse errors per row."""
    typed = type_catalog(read_repartitioned(spark, data_dir, "catalog_text"))
    typed, observation = observe_metrics(
        typed, n_rows=count("*"), n_unreadable=F.sum("n_unreadable")
    )
    workspace = Workspace(spark, out_dir)
    stored = workspace.write("raw/catalog", typed)
    workspace.report("catalog_text", **observation.get, columns=dict(stored.dtypes))
    return stored


def image_file_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the objects that have image files, based on file names; writes ``images/inventory``."""
    inventory, observation = observe_metrics(
        file_inventory(read_table(spark, data_dir, "image_files")),
        n_objects=count("*"),
        n_files=expr("coalesce(sum(n_files), 0)"),
    )
    workspace = Workspace(spark, out_dir)
    stored = workspace.write("images/inventory", inventory)
    workspace.report("image_files", **observation.get)
    return stored


def image_file_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode per-object array files into ``images/decoded`` and flag unreadable files.

    Unreadable files are listed in ``quarantine/image_files`` with a rejection reason.
    """
    files = inspect_images(read_repartitioned(spark, data_dir, "image_files"))
    tables = {
        "images/decoded": decode_images(files),
        "quarantine/image_files": files.select(
            "file_path", "objid", "problem"
        ).dropna(),
    }
    workspace = Workspace(spark, out_dir)
    n_readable, n_unreadable = write_and_count(workspace, tables)
    workspace.report("image_decoding", n_readable=n_readable, n_unreadable=n_unreadable)
    decoded, quarantined = map(workspace.read, tables)
    return decoded.unionByName(quarantined, allowMissingColumns=True).selectExpr(
        "file_path", "objid", "problem IS NULL AS readable", "h", "w", "pixels"
    )


def frame_file_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode single-band sky frame files and their projections into ``images/frames``.

    The stored table also includes ``field_id`` where the header provides one. Unreadable files are
    listed in ``quarantine/frame_files`` with a rejection reason.
    """
    files = read_table(spark, data_dir, "image_files").filter(
        col("file_path").endswith(".fits")
    )
    workspace = Workspace(spark, out_dir)
    with scratch_tables(spark) as write_scratch:
        frames = write_scratch(decode_frames(files.select("file_path", "file_bytes")))
        tables = {
            "images/frames": frames.filter("problem IS NULL").drop("problem"),
            "quarantine/frame_files": frames.select("file_path", "problem").dropna(),
        }
        n_readable, n_unreadable = write_and_count(workspace, tables)
    workspace.report("frame_decoding", n_readable=n_readable, n_unreadable=n_unreadable)
    return workspace.read("images/frames").drop("field_id")


def ingest_survey_frames(workspace: Workspace, frame_files: DataFrame) -> DataFrame:
    """Incrementally decode new frame files into ``images/survey_frames`` and return that table.

    Files that are not valid frames or have no field ID go to ``quarantine/survey_frames``.
    """

    def get_high_watermark(name: str, column: str) -> int | None:
        return (
            workspace.read(name).agg(F.max(column)).first()[0]
            if workspace.has(name)
            else None
        )

    def filter_new_files(df: DataFrame, watermark: int | None) -> DataFrame:
        return df if watermark is None else df.filter(col("file_id") > watermark)

    rejection_reason = coalesce(
        "problem", when(col("field_id").isNull(), "no integer FIELD")
    )
    with scratch_tables(workspace.spark) as write_scratch:
        decoded = write_scratch(
            decode_frames(
                filter_new_files(
                    frame_files, get_high_watermark(SURVEY_FRAMES, "frame_id")
                )
            )
        )
        rejected = decoded.select(
            "file_id", "file_path", rejection_reason.alias("problem")
        )
        rejected = filter_new_files(
            rejected.dropna(), get_high_watermark(REJECTED_FRAMES, "file_id")
        )
        workspace.write(REJECTED_FRAMES, rejected, append=True)
        frames = decoded.filter("field_id IS NOT NULL").withColumnRenamed(
            "file_id", "frame_id"
        )
        workspace.write(
            SURVEY_FRAMES,
            frames.select(*TABLE_SCHEMAS["sky_frames"].names),
            append=True,
        )
    return workspace.read(SURVEY_FRAMES)


def image_store_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append downloaded images for objects missing from the image store, and return the store.

    ``images/store`` is initialised from the cutouts. Each run appends new objects atomically, using
    the earliest readable file for each, so the job is idempotent and safe to restart.
    """
    files = inspect_images(read_table(spark, data_dir, "image_files"))
    cutouts = read_repartitioned(spark, data_dir, "cutouts").selectExpr(
        "*", "string(NULL) AS file_path"
    )
    workspace = Workspace(spark, out_dir)
    store = workspace.stage(IMAGE_STORE, lambda: workspace.write(IMAGE_STORE, cutouts))
    # Select files by ID, timestamp and path first, then fetch the bytes of only those files.
    metadata = materialize(files.select("objid", "modified_at", "file_path", "problem"))
    earliest = first_per_key(
        metadata.filter("problem IS NULL"), "objid", "modified_at", "file_path"
    )
    path_filter = KeyFilter(
        earliest.join(store.select("objid"), "objid", "left_anti").select("file_path")
    )
    if path_filter.n_keys:
        new_images = decode_images(path_filter.listed(files))
        workspace.write(IMAGE_STORE, new_images.select(*store.columns), append=True)
    n_files, n_unreadable = metadata.selectExpr("count(*)", "count(problem)").first()
    counts = {"n_added": path_filter.n_keys, "n_unreadable": n_unreadable}
    workspace.report("image_merge", **counts, n_skipped=n_files - sum(counts.values()))
    return workspace.read(IMAGE_STORE)


def image_file_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    subfolders: int = 1,
) -> DataFrame:
    """Write every whole image as ``export/images/<objid>.npy``, for training tools outside Spark.

    A rerun skips finished files. Millions of files are better spread over several ``subfolders``.
    Returns the files as read back; ``export/outcomes`` lists what became of each image.
    """
    require_positive(subfolders=subfolders)
    workspace = Workspace(spark, out_dir)
    export_dir = workspace.path("export/images")
    exported = export_images(
        read_repartitioned(spark, data_dir, "cutouts"), export_dir, subfolders
    )
    exported = workspace.write("export/outcomes", exported)
    counts = dict.fromkeys(OUTCOMES, 0) | value_counts(exported, "outcome")
    workspace.report("image_export", **counts)
    return read_exported(exported.repartition(task_count(spark), "objid"), export_dir)


JOBS = (
    vote_file_ingest,
    catalog_text_ingest,
    image_file_inventory,
    image_file_decode,
    frame_file_decode,
    image_store_merge,
    image_file_export,
)

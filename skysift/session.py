"""SparkSession builder with defaults tuned for the jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.app.name": "skysift",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The jobs build wide expressions and run many short queries in one session, so disable
    # call-site capture, enlarge the codegen cache and use a single class loader.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Send images to Python workers over Unix sockets. On a cluster the socket path may be too long.
LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, and wide catalogue rows generate them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Image rows are tens of kilobytes wide and compress well, so use small batches and
    # allow even small files to be split across cores.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.files.openCostInBytes": "256k",
}
# Spark decodes 4096 rows per batch by default, which can exhaust the heap for raw images.
IMAGE_SCAN_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "128"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    ``settings`` override all defaults here, and spark-submit options override :data:`SQL_DEFAULTS`.
    """
    builder = SparkSession.builder.config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    _set_conf_defaults(spark, SQL_DEFAULTS)
    return spark


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size for wide rows, unless the session already configures it."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    _set_conf_defaults(spark, {conf_key: SQL_DEFAULTS[conf_key]})


def limit_scan_batch_size(spark: SparkSession) -> None:
    """Limit the Parquet reader batch size, unless the session already configures it."""
    _set_conf_defaults(spark, IMAGE_SCAN_SETTINGS)


def _set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)

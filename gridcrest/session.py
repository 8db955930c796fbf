"""SparkSession defaults and helpers for materializing intermediate results in the shared checkpoint directory."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridcrest.sources.filesystem import qualified_path, temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These settings do not affect results; the library works with any session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. The master and resources come from spark-submit."""
    return (
        SparkSession.builder.appName("gridcrest")
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def build_local_session(
    cores: int = 8, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, tuned so that inputs of a few megabytes still use every core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Reduce overhead that dominates short tasks: zeroing large pages, checksum files and per-session class loaders.
        "spark.buffer.pageSize": "4m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.artifact.isolation.enabled": "false",
        # Use one task per core for shuffles, scans and file listings.
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(local_settings | (settings or {}))


def _is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def get_parallelism(spark: SparkSession) -> int:
    """Return enough tasks to use every core. A cluster may scale up, so use at least its shuffle partition count."""
    sc = spark.sparkContext
    if _is_local(sc.master):
        return sc.defaultParallelism
    return max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def apply_with_settings(
    df: DataFrame, settings: dict[str, str], func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transformation whose SQL functions depend on session settings, without modifying the current session.

    The transformation is analyzed in a cloned session, then ``ReplaceExpressions`` rewrites each runtime-replaceable
    function to its underlying call. That call takes the setting as an argument, so it behaves the same in any session.
    """
    spark = df.sparkSession
    jvm_sql = df.sparkSession._jvm.org.apache.spark.sql
    cloned_session = spark._jsparkSession.cloneSession()
    for key, value in settings.items():
        cloned_session.conf().set(key, value)
    result_df = func(
        DataFrame(
            jvm_sql.classic.Dataset.ofRows(
                cloned_session, df._jdf.queryExecution().analyzed()
            ),
            spark,
        )
    )
    plan = jvm_sql.catalyst.optimizer.ReplaceExpressions.apply(
        result_df._jdf.queryExecution().analyzed()
    )
    return DataFrame(jvm_sql.classic.Dataset.ofRows(spark._jsparkSession, plan), spark)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is shared by all executors.

    A local session defaults to a temporary directory that is deleted at process exit. A cluster must configure one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    active_dir = sc.getCheckpointDir()
    if active_dir is None or (
        configured_dir
        and not active_dir.startswith(
            qualified_path(spark, configured_dir).rstrip("/") + "/"
        )
    ):
        sc.setCheckpointDir(configured_dir or _get_local_temp_dir(sc.master))
    return sc.getCheckpointDir()


def _get_local_temp_dir(master: str) -> str:
    if not _is_local(master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors of {master} share."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="gridcrest-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup within the block, so that Spark deletes a write's shuffle files as soon as it finishes.

    Otherwise the files remain until driver garbage collection, so a multi-step job accumulates them from every step.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING).lower() == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint, so that it can be reused and survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    with releasing_shuffles(frame.sparkSession):
        # A DataFrame captures the shuffle cleanup setting at creation, so create a new one inside the block.
        return frame.select("*").checkpoint()


def materialize_with_stats(frame: DataFrame) -> DataFrame:
    """Like ``measured``, but keep the table in the checkpoint directory so that lazy results can still read it."""
    path = make_scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def measured(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield the DataFrame as a temporary Parquet table in the checkpoint directory, deleting it on exit.

    Unlike a checkpoint, a Parquet table has size statistics at join planning time. Spark broadcasts it if it is small,
    which avoids shuffling the large table that it filters, and otherwise shuffles both sides.
    """
    spark = frame.sparkSession
    with temporary_folder(spark, get_checkpoint_dir(spark)) as path:
        with releasing_shuffles(spark):
            frame.write.parquet(path)
        yield spark.read.schema(frame.schema).parquet(path)

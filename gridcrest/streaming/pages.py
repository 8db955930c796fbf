"""Streaming ingestion of the load landing folder: store pages on arrival and mark each series ready once complete."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridcrest.frames import group_and_aggregate, repartition_for_compute, union_by_name
from gridcrest.functions.calendar import utc_now
from gridcrest.functions.literals import literal
from gridcrest.functions.parsing import matches
from gridcrest.session import materialize, measured
from gridcrest.sources import landing, manifests, pages
from gridcrest.sources.filesystem import qualified_uri
from gridcrest.sources.strict_json import is_object
from gridcrest.sources.warehouse import LiveTables
from gridcrest.streaming.runner import start

_RUN_KEY = ["respondent", "run_folder"]
_FOLDER_COLUMNS = (
    f"{landing.OWNER_EXPR} AS respondent",
    f"{landing.RUN_FOLDER_EXPR} AS run_folder",
    f"{landing.SUBFOLDER_EXPR} AS series_folder",
)
_IS_MANIFEST = matches(
    "file_path", f"{manifests.RUN_MANIFEST_PATH}|{manifests.SERIES_MANIFEST_PATH}"
)
_FILE_NOTIFICATION_SCHEMA = "file_path string, size_bytes bigint"


def readiness(landed_files: DataFrame) -> DataFrame:
    """Return page and row counts per series folder with pages, and whether they match what its completed run declares."""
    series_stats = group_and_aggregate(
        landed_files,
        [*_RUN_KEY, "series_folder"],
        "count(is_broken) AS n_pages",
        "count_if(is_broken) AS broken_pages",
        "coalesce(sum(n_rows), 0) AS n_rows",
        "max(declared_rows) AS declared_rows",
        "any(run_complete) AS run_complete",
    )
    is_ready = f"any(run_complete) OVER (PARTITION BY {', '.join(_RUN_KEY)}) AND broken_pages = 0 AND n_rows = declared_rows"
    return series_stats.selectExpr(
        "* EXCEPT (run_complete)", f"({is_ready}) IS TRUE AS is_ready"
    ).filter("n_pages > 0")


def ingest_pages(live: LiveTables, files: DataFrame) -> DataFrame:
    """Append the rows of the page files, and return the series metadata found in each page and manifest.

    Rows are written under the number of the batch that will record their files. If the job stops between the two
    writes, the retry still sees the files as new and overwrites these rows. Each page is therefore stored exactly once,
    regardless of which stream ingests it.
    """
    envelopes = materialize(pages.page_envelopes(files.filter(pages.IS_PAGE)))
    page_rows = pages.page_rows(envelopes).selectExpr(
        "*", f"{literal(utc_now())} AS loaded_at_utc"
    )
    live.page_rows.write(page_rows, live.landed_files.next_batch())
    objects_expr = f"filter(elements, element -> {is_object('element')})"
    return union_by_name(
        envelopes.selectExpr(
            "file_path",
            "elements IS NULL AS is_broken",
            f"bigint(array_size({objects_expr})) AS n_rows",
        ),
        manifests.series_manifests(files).selectExpr(
            "manifest_path AS file_path", "downloaded_rows AS declared_rows"
        ),
        manifests.run_manifests(files).selectExpr(
            "manifest_path AS file_path", "status = 'complete' AS run_complete"
        ),
    )


def _unread(listing: DataFrame, ingested_files: DataFrame) -> DataFrame:
    """Return the listed pages that are not yet ingested, and the manifests that are new or have changed size."""
    known_sizes = ingested_files.selectExpr("file_path", "size_bytes AS known_size")
    is_new = f"{pages.IS_PAGE} AND known_size IS NULL OR {_IS_MANIFEST} AND NOT known_size <=> size_bytes"
    return (
        listing.join(known_sizes, "file_path", "left")
        .filter(is_new)
        .select("file_path", "size_bytes")
    )


def notify_files_landed(files: DataFrame, checkpoint: str) -> None:
    """Notify the stream at ``checkpoint`` of landed files, given their relative ``file_path`` and ``size_bytes``."""
    notifications = files.selectExpr(
        "file_path", "bigint(size_bytes) AS size_bytes"
    ).hint("rebalance")
    notifications.write.mode("append").parquet(f"{checkpoint}/announced")


def start_readiness_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    live: LiveTables,
    every: str | None = None,
    poll: bool = True,
) -> StreamingQuery:
    """Start a stream that keeps ``live.page_rows`` and ``live.readiness`` up to date. Files must land atomically.

    The stream reads file notifications rather than the folder, because Spark's file source would skip empty and hidden
    files and track every path on the driver. Tasks list the folder at startup and, with ``poll``, on every trigger.
    Polling is unnecessary if the downloader calls ``notify_files_landed`` itself. Duplicate notifications are harmless.
    """
    uri = qualified_uri(spark, landing_dir)

    def discover_files() -> None:
        notify_files_landed(
            _unread(landing.list_files(spark, landing_dir), live.landed_files.read()),
            checkpoint,
        )

    def ingest_files(notifications: DataFrame) -> None:
        affected_runs = notifications.select(*_RUN_KEY)
        new_files = materialize(
            repartition_for_compute(
                _unread(notifications, live.landed_files.read(affected_runs)),
                "file_path",
            )
        )
        file_metadata = ingest_pages(
            live, landing.LandingFolder(uri, new_files.select("file_path")).read()
        )
        live.landed_files.upsert(
            new_files.join(file_metadata, "file_path", "left").selectExpr(
                "*", *_FOLDER_COLUMNS
            )
        )
        live.readiness.merge(
            affected_runs, readiness(live.landed_files.read(affected_runs))
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        files = group_and_aggregate(
            batch_df, ["file_path"], "max(size_bytes) AS size_bytes"
        )
        with measured(files.selectExpr("*", *_FOLDER_COLUMNS)) as notifications:
            if not notifications.isEmpty():
                ingest_files(notifications)
        if every and poll:
            discover_files()

    discover_files()
    notification_stream = spark.readStream.schema(_FILE_NOTIFICATION_SCHEMA).parquet(
        f"{checkpoint}/announced"
    )
    return start(notification_stream, process_batch, f"{checkpoint}/stream", every)

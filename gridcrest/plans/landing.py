"""Queries that parse and validate files in the landing directories."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridcrest.frames import union_by_name
from gridcrest.functions.literals import literal
from gridcrest.jobs.verify import verify_files
from gridcrest.operators import landing_checks
from gridcrest.plans.dataset import DEFAULT_OPTIONS, Dataset, Options
from gridcrest.sources import manifests, pages, station_files

_ARCHIVE_TABLES = {"load": "load_files", "weather": "weather_files"}


def _union_feeds[Files](
    read_fn: Callable[[str], Files], transform_fn: Callable[[Files], DataFrame]
) -> DataFrame:
    dfs_by_feed = {
        feed: transform_fn(read_fn(archive_table))
        for feed, archive_table in _ARCHIVE_TABLES.items()
    }
    return union_by_name(
        *(
            df.selectExpr(f"{literal(feed)} AS feed", "*")
            for feed, df in dfs_by_feed.items()
        )
    )


def read_run_manifests(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Parse the run manifests in both landing directories into a typed catalog, including unreadable manifests."""
    return _union_feeds(
        Dataset(spark, data_dir, options).landed_files, manifests.run_manifests
    ).select(
        "feed",
        "owner",
        "run_folder",
        "readable",
        "run_id",
        "status",
        "series_types",
        "query_start",
        "query_end",
        "error_message",
        "started_at_utc",
        "completed_at_utc",
        "bad_time",
    )


def read_series_manifests(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Read the manifest metadata for each series of each landed load run."""
    files_df = Dataset(spark, data_dir, options).landed_files("load_files")
    return manifests.series_manifests(files_df).drop("manifest_path", "manifest_json")


def parse_load_pages(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Parse the landed JSON pages into one raw row per observation, with lineage columns."""
    return pages.page_rows(
        pages.page_envelopes(
            Dataset(spark, data_dir, options).landed_files("load_files")
        )
    )


def parse_station_files(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Parse the station files into one row of strings per reading, regardless of each file's column order."""
    return station_files.station_rows(
        Dataset(spark, data_dir, options).landing("weather_files").pieces()
    )


def newest_complete_runs(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the latest complete run per respondent and weather area, which the loaders use by default."""
    return _union_feeds(
        Dataset(spark, data_dir, options).landed_files, manifests.newest_complete_runs
    )


def file_fingerprints(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute the size and checksum of every landed file."""
    return _union_feeds(
        Dataset(spark, data_dir, options).landing, landing_checks.file_fingerprints
    )


def verify_landings(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Classify landed files as new, unchanged, changed or missing against the first checksums in the warehouse."""
    return verify_files(
        Dataset(spark, data_dir, options).warehouse,
        file_fingerprints(spark, data_dir, options),
    )


def check_manifests(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find load runs whose manifests are incomplete, are inconsistent or reference missing pages."""
    files_df = Dataset(spark, data_dir, options).files("load_files")
    return landing_checks.check_manifests(
        files_df,
        manifests.run_manifests(files_df),
        manifests.series_manifests(files_df),
    )


def check_pages(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find pages that are misnamed, malformed, prematurely empty or inconsistent with the declared total."""
    files_df = Dataset(spark, data_dir, options).files("load_files")
    return landing_checks.check_pages(
        manifests.series_manifests(files_df), pages.page_envelopes(files_df)
    )


def check_page_rows(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find page records that are malformed, belong to another respondent or series, or duplicate a period."""
    return landing_checks.check_page_rows(
        pages.page_envelopes(Dataset(spark, data_dir, options).files("load_files"))
    )


def profile_station_files(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Profile each station file's columns, row counts, date range and data quality issues."""
    return landing_checks.profile_station_files(
        Dataset(spark, data_dir, options).landing("weather_files").pieces()
    )


def check_station_coverage(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Check that each complete weather run has a file per station and year, and that its weights sum to one."""
    data = Dataset(spark, data_dir, options)
    return landing_checks.check_station_coverage(
        data.files("weather_files"), data.table("weather_stations")
    )

"""Schemas and readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

_FILE_ARCHIVE_SCHEMA = "file_path string, file_text string, landed_at_utc timestamp_ntz"

SCHEMAS = {
    "load_landed": """
        run_id string, source_file string, source_page int, source_offset bigint, period_text string,
        respondent string, respondent_name string, series_type string, series_name string, value_text string,
        value_units string, loaded_at_utc timestamp_ntz""",
    "load_runs": """
        run_id string, respondent string, dataset string, endpoint string, query_start string, query_end string,
        frequency string, status string, source_directory string, started_at_utc timestamp_ntz,
        completed_at_utc timestamp_ntz, loaded_at_utc timestamp_ntz, error_message string""",
    "load_series_runs": """
        run_id string, series_type string, series_name string, server_total bigint, downloaded_rows bigint,
        page_count int""",
    "load_files": _FILE_ARCHIVE_SCHEMA,
    "bulk_demand": """
        respondent string, ts_utc timestamp_ntz, adjusted_demand_mw double, source_file string,
        published_at_utc timestamp_ntz""",
    "respondents": "respondent string, respondent_name string, area string",
    "weather_stations": "station string, source_id string, station_name string, area string, weight double",
    "weather_obs": """
        source_id string, date_text string, temperature_text string, quality_code string, report_type string,
        received_at_utc timestamp_ntz""",
    "weather_files": _FILE_ARCHIVE_SCHEMA,
    "curtail_sites": """
        site_id bigint, respondent string, site_name string, curtailable_mw double, capture_share double,
        event_cost double""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(
        f"SELECT inline(from_json('[]', 'array<struct<{schema}>>')) LIMIT 0"
    )

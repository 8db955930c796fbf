"""Data quality checks and audits of the stored data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridcrest.frames import union_by_name
from gridcrest.functions.literals import literal
from gridcrest.operators import features, load, quality, revisions, weather
from gridcrest.plans.dataset import DEFAULT_OPTIONS, Dataset, Options
from gridcrest.session import materialize

# Maps each raw table to its logical primary key and the column used to group check results.
RAW_KEYS = {
    "load_landed": (("run_id", "series_type", "period_text"), "respondent"),
    "weather_obs": (("source_id", "date_text"), "source_id"),
    "bulk_demand": (("respondent", "ts_utc", "published_at_utc"), "respondent"),
}


def warehouse_checks(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Run the acceptance checks per respondent: declared row counts, uniqueness, quarantine rate, series per hour."""
    data = Dataset(spark, data_dir, options)
    current_df = materialize(
        data.current(lineage=False).select(*load.VALUE_COLUMNS, "reason")
    )
    valid_df = current_df.filter("reason IS NULL")
    return quality.warehouse_checks(
        data.table("load_runs"),
        quality.miscounted_series(data.landed, data.table("load_series_runs")),
        valid_df,
        current_df.filter("reason IS NOT NULL"),
        load.build_hourly_load(valid_df),
    )


def reconcile_counts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Reconcile stored row counts with declared row counts for each run and series."""
    data = Dataset(spark, data_dir, options)
    return quality.reconcile_counts(data.landed, data.table("load_series_runs"))


def check_keys(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Check the raw tables for null, duplicate and conflicting keys, since Parquet does not enforce key constraints."""
    data = Dataset(spark, data_dir, options)
    return union_by_name(
        *(
            quality.check_keys(data.table(name), key_cols, group_col).selectExpr(
                f"{literal(name)} AS table_name", "*"
            )
            for name, (key_cols, group_col) in RAW_KEYS.items()
        )
    )


def check_day_coverage(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find local days with some or all hours missing. Gaps are reported, never imputed."""
    return quality.check_day_coverage(Dataset(spark, data_dir, options).load_hours())


def weather_audit(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Summarize each area's station readings: valid, rejected and duplicate counts, and the range covered."""
    return weather.build_audit_summary(
        Dataset(spark, data_dir, options).classified_observations()
    )


def feature_audit(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    first: date = date(2022, 7, 15),
    last: date = date(2022, 8, 5),
) -> DataFrame:
    """Return the forecast, running cutoff and actual peak over a date range for manual data leakage review."""
    data = Dataset(spark, data_dir, options).for_dates(date(first.year, 1, 1), last)
    return features.build_feature_audit(data.load_days(), first, last)


def check_leakage(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Check that each summer's cutoff never decreases and increases only after a higher peak on the previous day."""
    daily_df = Dataset(spark, data_dir, options).load_days()
    daily_df = materialize(
        daily_df.select(
            "respondent",
            "date_local",
            "summer_year",
            "s2d_top5_cutoff",
            "daily_peak_mw",
        )
    )
    return features.check_leakage(daily_df, daily_df)


def revision_summary(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Summarize how much later runs revise published values and how often an invalid version supersedes a valid one."""
    return revisions.revision_summary(Dataset(spark, data_dir, options).versions())


def label_restatements(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare each complete summer's peak days as of that autumn with its peak days after all later revisions."""
    return revisions.label_restatements(
        Dataset(spark, data_dir, options).for_summers().versions(), options.as_of
    )

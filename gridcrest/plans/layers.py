"""Queries that write the staging tables and marts and return the stored results."""

from pyspark.sql import DataFrame, SparkSession

from gridcrest.jobs import build, staging
from gridcrest.operators import coincidence, features, load, marts, weather
from gridcrest.plans.dataset import DEFAULT_OPTIONS, Dataset, Options
from gridcrest.sources.warehouse import COMPOSITES, DAILY_MART, FEED, LOAD_HOURLY


def stage_load_readings(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Stage the current, valid reading for each respondent, series and hour, with typed values and lineage."""
    data = Dataset(spark, data_dir, options)
    with staging.resolving(data.current_days()) as current_df:
        patched_df = staging.with_patches(load.unpack_days(current_df), data.patches())
        return staging.write_readings(data.warehouse, patched_df).drop(
            *staging.UNPATCHED_DEFAULTS
        )


def stage_load_quarantine(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Quarantine the current load readings that fail validation, with their rejection reasons."""
    data = Dataset(spark, data_dir, options)
    return staging.write_quarantine(data.warehouse, data.current())


def stage_load_hourly(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Stage the four series pivoted into columns, with the forecast aligned to the hour it predicts."""
    data = Dataset(spark, data_dir, options)
    return staging.write_hourly(data.warehouse, data.series())


def weather_quarantine(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Quarantine invalid station readings with their rejection reasons, and write valid ones to a separate table."""
    data = Dataset(spark, data_dir, options)
    _, rejected_df = staging.split_observations(
        data.warehouse, data.classified_observations()
    )
    return rejected_df


def station_hours(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each station's valid reading nearest to each whole hour."""
    hourly_df = weather.station_hours(Dataset(spark, data_dir, options).station_days())
    return hourly_df.select("station", "ts_utc", "observed_at_utc", "temp_c")


def stage_weather_composite(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Stage each area's hourly population-weighted temperature from the observation feed."""
    data = Dataset(spark, data_dir, options)
    return staging.rebuild_feed_composite(
        data.warehouse, data.table("weather_stations")
    ).drop("source")


def hourly_mart(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the hourly mart of demand, forecast, temperature and local calendar columns from the two staging tables."""
    data = Dataset(spark, data_dir, options)
    if not data.warehouse.is_current(LOAD_HOURLY):
        staging.write_hourly(data.warehouse, data.series())
    if options.weather == FEED and not data.warehouse.has(COMPOSITES[FEED]):
        staging.rebuild_feed_composite(data.warehouse, data.table("weather_stations"))
    return build.write_hourly_mart(
        data.warehouse, data.table("respondents"), options.weather
    )


def daily_mart(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the daily mart of peak demand, peak hour, forecast peak and temperatures per local day."""
    data = Dataset(spark, data_dir, options)
    return data.warehouse.replace(
        DAILY_MART, marts.daily_mart(data.hourly()), weather=options.weather
    )


def summer_labels(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the label mart, ranking each summer's days by peak demand and labelling the top five."""
    data = Dataset(spark, data_dir, options)
    return build.write_label_mart(
        data.warehouse, data.for_summers().daily_peaks(), options.as_of
    )


def summer_features(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the mart of point-in-time features for the morning of each summer day, excluding that day's actual peak."""
    data = Dataset(spark, data_dir, options)
    return build.write_feature_mart(
        data.warehouse, data.for_summers().daily(), options.weather
    )


def feature_coverage(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Summarize the feature row count, respondent count and date range of each summer."""
    return features.summarize_feature_coverage(
        Dataset(spark, data_dir, options).load_days()
    )


def peak_days(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each summer's top five days and their peak hours. Results for an incomplete summer are provisional."""
    return (
        Dataset(spark, data_dir, options)
        .labels()
        .filter("is_top5")
        .select(
            "respondent",
            "summer_year",
            "peak_rank",
            "date_local",
            "hour_of_peak",
            "daily_peak_mw",
            "is_complete_summer",
        )
    )


def system_peak_hours(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the peak hour of each summer's top five system-wide days, with the number of regions reporting in it."""
    hourly_df = (
        Dataset(spark, data_dir, options)
        .for_series(load.DEMAND)
        .for_summers()
        .reading_hours()
    )
    return coincidence.find_system_peaks(coincidence.select_summer_demand(hourly_df))


def coincident_peak_shares(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute each region's share of the system peaks and the resulting capacity charge."""
    hourly_df = (
        Dataset(spark, data_dir, options)
        .for_series(load.DEMAND)
        .for_summers()
        .reading_hours()
    )
    return coincidence.compute_peak_shares(
        coincidence.select_summer_demand(hourly_df), options.as_of, options.prices
    )

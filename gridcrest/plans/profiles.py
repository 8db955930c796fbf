"""Data profiling and descriptive statistics queries."""

from pyspark.sql import DataFrame, SparkSession

from gridcrest.operators import profiles
from gridcrest.operators.load import DEMAND
from gridcrest.plans.dataset import DEFAULT_OPTIONS, Dataset, Options


def demand_summary(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Summarize hourly demand per respondent: count, missing values, range, mean and exact quartiles."""
    return profiles.summarize_column(
        Dataset(spark, data_dir, options).load_hours(), "demand_mw", "mw"
    )


def hourly_profile(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute each respondent's mean demand by local hour of day."""
    return profiles.compute_hourly_profile(
        Dataset(spark, data_dir, options).reading_hours()
    )


def demand_temperature_sample(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Draw a reproducible uniform sample of each respondent's hours for plotting demand against temperature."""
    return profiles.sample_temperature_hours(
        Dataset(spark, data_dir, options).hourly(), options.seed
    )


def approx_demand_quantiles(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate yearly demand quantiles using sketches, which are cheap enough for monitoring."""
    return profiles.approx_demand_quantiles(
        Dataset(spark, data_dir, options).for_series(DEMAND).reading_hours()
    )


def approx_landed_profile(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate the number of distinct hours in the raw store and how many times each was ingested."""
    return profiles.approx_landed_profile(Dataset(spark, data_dir, options).landed)


def season_inventory(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List each respondent's available summers and their usable data coverage."""
    return profiles.summarize_seasons(Dataset(spark, data_dir, options).labels())


def peak_histogram(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute a histogram of daily peaks in complete summers, using 2,000 MW bins."""
    return profiles.compute_peak_histogram(Dataset(spark, data_dir, options).labels())

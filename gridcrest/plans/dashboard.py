"""Queries that publish the dashboard feeds and return them as read back from their CSV files."""

from pyspark.sql import DataFrame, SparkSession

from gridcrest.jobs.publish import publish_dashboard
from gridcrest.operators import classifier, dashboard
from gridcrest.plans.dataset import DEFAULT_OPTIONS, Dataset, Options
from gridcrest.session import materialize
from gridcrest.sources import csv_feeds as feeds


def summer_days_feed(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish the peak load, peak hour and label for each day of the complete summers."""
    dataset = Dataset(spark, data_dir, options)
    return dataset.warehouse.publish(
        feeds.SUMMER_DAYS, dashboard.build_summer_days_feed(dataset.labels())
    )


def outcome_feed(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish the backtest probabilities and each day's outcome at the chosen threshold."""
    dataset = Dataset(spark, data_dir, options)
    days = materialize(dataset.summer_days())
    predictions = dataset.warehouse.publish(
        feeds.PEAK_PROBABILITIES, classifier.run_backtest(days)
    )
    return dataset.warehouse.publish(
        feeds.OUTCOMES, dashboard.build_outcome_feed(predictions, days)
    )


def dashboard_headlines(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish all four views together and return each respondent's record peak, peaks caught, savings and tail risk."""
    dataset = Dataset(spark, data_dir, options)
    return publish_dashboard(
        dataset.warehouse, dataset.summer_days(), options.seed, options.prices
    )

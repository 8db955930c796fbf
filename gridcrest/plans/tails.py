"""Extreme value analysis of peak demand."""

from pyspark.sql import DataFrame, SparkSession

from gridcrest.operators import tails
from gridcrest.plans.dataset import DEFAULT_OPTIONS, Dataset, Options
from gridcrest.sources.csv_feeds import TAIL_PARAMETERS


def peak_clusters(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Decluster runs of extreme summer days into independent events, each with its maximum peak."""
    return tails.peak_clusters(Dataset(spark, data_dir, options).labels())


def tail_fit(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Fit a generalized Pareto distribution to each respondent's extreme events and publish the parameters."""
    data = Dataset(spark, data_dir, options)
    return data.warehouse.publish(TAIL_PARAMETERS, tails.fit_tails(data.labels()))


def return_levels(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate the 5-, 10- and 20-summer return levels of peak demand, with 95% confidence intervals."""
    return tails.return_levels(
        tails.fit_tails(Dataset(spark, data_dir, options).labels())
    )


def tail_sensitivity(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Measure the sensitivity of the 10-summer return level to the tail threshold."""
    return tails.tail_sensitivity(Dataset(spark, data_dir, options).labels())


def tail_density(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare the empirical and fitted densities of the threshold excesses."""
    return tails.tail_density(
        tails.fit_tails(Dataset(spark, data_dir, options).labels())
    )


def tail_diagnostics(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report each fit's likelihood and information criteria, and test whether an exponential tail is sufficient."""
    return tails.tail_diagnostics(
        tails.fit_tails(Dataset(spark, data_dir, options).labels())
    )


def exceedance_rate(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate how many times per summer peak demand exceeds each planning level."""
    return tails.exceedance_rate(
        tails.fit_tails(Dataset(spark, data_dir, options).labels())
    )

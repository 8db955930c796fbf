"""Publish the dashboard feeds."""

from pyspark.sql import DataFrame

from gridcrest.operators import classifier, dashboard, profiles, savings, tails
from gridcrest.session import materialize
from gridcrest.sources import csv_feeds as feeds
from gridcrest.sources.warehouse import HEADLINES, Warehouse


def publish_dashboard(
    warehouse: Warehouse,
    days_df: DataFrame,
    seed: int,
    prices: savings.Prices = savings.DEFAULT_PRICES,
) -> DataFrame:
    """Write the feeds for the four views (peak days, backtest, payoff, tail risk) and return the headline metrics.

    The summer days are materialized first and the backtest runs once, so all feeds are consistent even if the
    warehouse is updated concurrently. The feeds are committed atomically.
    """
    days_df = materialize(days_df)
    scored_df = materialize(classifier.run_backtest(days_df))
    tail_fits_df = materialize(tails.fit_tails(days_df))

    with warehouse.transaction():
        summer_days_df = warehouse.publish(
            feeds.SUMMER_DAYS, dashboard.build_summer_days_feed(days_df)
        )
        warehouse.publish(
            feeds.OUTCOMES, dashboard.build_outcome_feed(scored_df, days_df)
        )
        bootstrap_df = savings.bootstrap(
            savings.compute_classifier_savings(scored_df, prices), seed
        )
        replicates_df = warehouse.publish(feeds.SAVINGS_REPLICATES, bootstrap_df)
        warehouse.publish(
            feeds.SAVINGS_HISTOGRAM, savings.compute_savings_histogram(replicates_df)
        )
        warehouse.publish(feeds.TAIL_PARAMETERS, tail_fits_df)
        warehouse.publish(
            feeds.PEAK_HISTOGRAM, profiles.compute_peak_histogram(days_df)
        )

        comparison_df = savings.compare_strategies(
            savings.compute_summer_savings(days_df, scored_df, prices)
        )
        percentiles_df = savings.compute_savings_percentiles(replicates_df)
        headlines_df = dashboard.build_headline_metrics(
            summer_days_df,
            comparison_df,
            tails.return_levels(tail_fits_df),
            percentiles_df,
        )
        return warehouse.replace(HEADLINES, headlines_df)

"""Queries that forecast hourly demand and evaluate forecast accuracy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridcrest.operators import accuracy, additive
from gridcrest.operators.load import DEMAND, FORECAST
from gridcrest.plans.dataset import DEFAULT_OPTIONS, Dataset, Options
from gridcrest.session import materialize
from gridcrest.sources import csv_feeds as feeds
from gridcrest.sources.warehouse import DEMAND_MODELS


def _get_naive_test_hours(data: Dataset) -> DataFrame:
    test_year = data.options.test_year
    hourly_df = (
        data.for_series(DEMAND, FORECAST)
        .for_dates(*accuracy.naive_test_dates(test_year))
        .load_hours()
    )
    return accuracy.naive_test_hours(hourly_df, test_year)


def _compute_error_regimes(data: Dataset) -> DataFrame:
    return accuracy.error_regimes(data.for_series(DEMAND, FORECAST).load_hours())


def _materialize_model_input(data: Dataset) -> DataFrame:
    return materialize(
        data.hourly().filter("demand_mw IS NOT NULL AND temp_composite_c IS NOT NULL")
    )


def _fit_and_save_models(data: Dataset, hours: DataFrame | None = None) -> DataFrame:
    test_year = data.options.test_year
    if hours is None:
        hours = _materialize_model_input(
            data.for_series(DEMAND).for_dates(last=date(test_year - 1, 12, 31))
        )
    return data.warehouse.replace(
        DEMAND_MODELS, additive.fit(hours.filter(f"year(date_local) < {test_year}"))
    )


def seasonal_naive(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Predict each hour's demand as the demand exactly one week earlier."""
    hourly_df = accuracy.with_naive_forecast(
        Dataset(spark, data_dir, options).load_hours()
    )
    return hourly_df.select(
        "respondent", "ts_utc", "demand_mw", "forecast_mw", "pred_naive"
    )


def baseline_accuracy(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute the error and bias of the seasonal naive and operator forecasts in the test year."""
    return accuracy.forecast_accuracy(
        _get_naive_test_hours(Dataset(spark, data_dir, options))
    )


def naive_dm_test(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Run a Diebold-Mariano test of the operator forecast against seasonal naive, allowing for autocorrelation."""
    return accuracy.diebold_mariano(
        _get_naive_test_hours(Dataset(spark, data_dir, options)), "pred_naive"
    )


def alignment_scan(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Score the published forecast against demand at nearby hour offsets to detect misaligned timestamps."""
    return accuracy.alignment_scan(Dataset(spark, data_dir, options).readings())


def error_regimes(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish the operator forecast's error by month, hour and day type, along with each respondent's overall bias."""
    data = Dataset(spark, data_dir, options)
    regimes_df = data.warehouse.publish(
        feeds.ERROR_REGIMES, _compute_error_regimes(data)
    )
    data.warehouse.publish(feeds.FORECAST_BIAS, accuracy.overall_bias(regimes_df))
    return regimes_df


def forecast_bias(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute the operator forecast's overall error and bias per respondent."""
    return accuracy.overall_bias(
        _compute_error_regimes(Dataset(spark, data_dir, options))
    )


def worst_regimes(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each respondent's twelve highest-error regimes among those with enough samples."""
    return accuracy.worst_regimes(
        _compute_error_regimes(Dataset(spark, data_dir, options))
    )


def additive_forecast(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Fit and save each respondent's demand model, and publish its predictions for the test year."""
    data = Dataset(spark, data_dir, options)
    hourly_df = _materialize_model_input(
        data.for_series(DEMAND, FORECAST).for_dates(
            last=date(options.test_year, 12, 31)
        )
    )
    predictions_df = additive.predict(
        hourly_df.filter(f"year(date_local) = {options.test_year}"),
        _fit_and_save_models(data, hourly_df),
    )
    return data.warehouse.publish(feeds.DEMAND_PREDICTIONS, predictions_df)


def head_to_head(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare the published model predictions with the operator forecast by month."""
    return accuracy.head_to_head(additive_forecast(spark, data_dir, options))


def additive_dm_test(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Run a Diebold-Mariano test of the published model predictions against the operator forecast."""
    return accuracy.diebold_mariano(
        additive_forecast(spark, data_dir, options), "pred_gam"
    )


def additive_fit_summary(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Summarize each demand model's in-sample goodness of fit and complexity."""
    return additive.summarize_fit(
        _fit_and_save_models(Dataset(spark, data_dir, options))
    )


def additive_partial_effects(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute each demand model's partial effects for temperature, hour, season and weekday."""
    return additive.compute_partial_effects(
        _fit_and_save_models(Dataset(spark, data_dir, options))
    )


def additive_term_tests(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute each smooth term's degrees of freedom, significance and confidence band."""
    return additive.compute_term_significance(
        _fit_and_save_models(Dataset(spark, data_dir, options))
    )


def final_holdout_accuracy(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Evaluate all three forecasts on the years after the test year, which were held out from model selection."""
    data = Dataset(spark, data_dir, options)
    hourly_df = materialize(
        data.for_series(DEMAND, FORECAST).hourly().filter("demand_mw IS NOT NULL")
    )
    # Repartition once so that the one-week lag window, the model join and the yearly aggregation share a shuffle.
    recent_df = hourly_df.filter(
        f"year(date_local) >= {options.test_year}"
    ).repartition("respondent")
    holdout_df = accuracy.with_naive_forecast(recent_df).filter(
        f"year(date_local) > {options.test_year}"
    )
    return accuracy.yearly_accuracy(
        additive.predict(holdout_df, _fit_and_save_models(data, hourly_df))
    )

"""Queries that predict peak days with the rule and the classifier, and backtest both strategies."""

from pyspark.sql import DataFrame, SparkSession

from gridcrest.functions.calendar import last_complete_summer
from gridcrest.operators import alarms, classifier, profiles, rules, stress, thresholds
from gridcrest.operators import shared_classifier as shared
from gridcrest.plans.dataset import DEFAULT_OPTIONS, Dataset, Options
from gridcrest.session import materialize
from gridcrest.sources import csv_feeds as feeds
from gridcrest.sources.warehouse import SHARED_CLASSIFIER


def rule_alarms(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the recommended rule's daily alarm decisions and the peak threshold used for each."""
    return rules.compute_rule_alarms(
        Dataset(spark, data_dir, options).load_days()
    ).select(
        "respondent",
        "date_local",
        "summer_year",
        "df_peak_mw",
        "floor_mw",
        "bar_mw",
        "alarm",
        "is_top5",
    )


def rule_backtest(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish the recommended rule's peaks caught and alarms raised for each complete summer."""
    dataset = Dataset(spark, data_dir, options)
    return dataset.warehouse.publish(
        feeds.RULE_SCORES,
        alarms.compute_summer_scores(rules.compute_rule_alarms(dataset.load_days())),
    )


def buffer_sweep(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare peaks caught and alarms raised across safety buffers, with and without weekend alarms."""
    return rules.sweep_buffers(Dataset(spark, data_dir, options).load_days())


def buffer_scores(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Break down the buffer sweep by summer to show the years in which a buffer misses peaks."""
    return rules.compute_buffer_scores(Dataset(spark, data_dir, options).load_days())


def missed_peaks(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the peak days missed by a weekday-only rule, with diagnostic columns."""
    return rules.find_missed_peaks(Dataset(spark, data_dir, options).load_days())


def season_folds(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Build leave-one-summer-out folds, with early-season cutoffs imputed from the training summers only."""
    usable_days = classifier.filter_usable_days(
        Dataset(spark, data_dir, options).summer_days()
    )
    return classifier.build_season_folds(usable_days).select(*classifier.FOLD_COLUMNS)


def classifier_penalty_path(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each fold's cross-validation results along the ridge penalty path, and the selected step."""
    return classifier.extract_penalty_path(
        classifier.fit_folds(season_folds(spark, data_dir, options))
    )


def classifier_backtest(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish each summer day's peak probability, predicted by a classifier trained with that summer held out."""
    dataset = Dataset(spark, data_dir, options)
    return dataset.warehouse.publish(
        feeds.PEAK_PROBABILITIES, classifier.run_backtest(dataset.summer_days())
    )


def probability_summary(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute the range, mean and quartiles of each respondent's backtest probabilities as a sanity check."""
    return profiles.summarize_column(
        classifier_backtest(spark, data_dir, options), "p_hat", "p"
    )


def class_separation(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare the distribution of backtest probabilities on peak and non-peak days."""
    return thresholds.summarize_class_separation(
        classifier_backtest(spark, data_dir, options)
    )


def threshold_frontier(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare peaks caught and alarms per summer across 30 probability thresholds."""
    return thresholds.compute_threshold_frontier(
        classifier_backtest(spark, data_dir, options)
    )


def operating_points(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the top thresholds for fewest alarms at full recall, and for highest recall within the alarm budget."""
    return thresholds.select_operating_points(
        threshold_frontier(spark, data_dir, options)
    )


def nested_threshold(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish each summer's score at a threshold selected using only the other summers."""
    dataset = Dataset(spark, data_dir, options)
    scores = thresholds.score_nested_threshold(
        classifier.run_backtest(dataset.summer_days())
    )
    return dataset.warehouse.publish(feeds.NESTED_SCORES, scores)


def outcome_counts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count caught peaks, missed peaks, false alarms and true negatives for the rule and the classifier."""
    days = materialize(Dataset(spark, data_dir, options).summer_days())
    decisions = alarms.union_strategies(
        rule=rules.compute_rule_alarms(days),
        classifier=thresholds.with_alarm(classifier.run_backtest(days)),
    )
    return alarms.count_outcomes(decisions)


def shared_classifier(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Fit and store one classifier for all respondents, and score the latest complete summer with it."""
    dataset = Dataset(spark, data_dir, options)
    days = materialize(
        shared.normalize_days(
            dataset.summer_days(), last_complete_summer(options.as_of)
        )
    )
    model = dataset.warehouse.replace(
        SHARED_CLASSIFIER, shared.fit(days.filter("NOT is_test"))
    )
    return shared.score(days.filter("is_test"), model).select(
        "respondent", "date_local", "is_top5", "p_hat"
    )


def live_peak_scores(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Score the incomplete summer's days with a classifier trained on all complete summers."""
    return thresholds.with_alarm(
        classifier.compute_live_scores(Dataset(spark, data_dir, options).summer_days())
    )


def noisy_temperatures(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Generate 61 reproducible replicates of the classifier's input, with simulated temperature forecast error."""
    return stress.noisy_temperatures(Dataset(spark, data_dir, options).summer_days())


def noise_stress(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Rerun the full classifier backtest on each noisy replicate and publish the scores."""
    dataset = Dataset(spark, data_dir, options)
    return dataset.warehouse.publish(
        feeds.STRESS_REPLICATES, stress.noise_stress(dataset.summer_days())
    )


def stress_summary(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Summarise the classifier's peaks caught and alarms raised at each noise level."""
    return stress.stress_summary(noise_stress(spark, data_dir, options))

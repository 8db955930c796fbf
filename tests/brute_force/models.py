"""Reference implementations of the statistical methods, each following its mathematical definition."""

import math
from statistics import median

import numpy as np

FEATURES = ["df_vs_cutoff", "temp_fc_max", "days_left", "recent_max_7d", "is_weekend"]


def build_feature_matrix(days):
    return np.array(
        [[day[name] for name in FEATURES] for day in days], dtype=float
    ).reshape(-1, len(FEATURES))


def labels(days):
    return np.array([day["is_top5"] for day in days], dtype=float)


def fit_ridge_logistic(x, y, penalty):
    """Fit a ridge logistic regression without a warm start and return a function that predicts probabilities."""
    non_constant = x.max(axis=0) > x.min(axis=0)
    mean = x[:, non_constant].mean(axis=0)
    std = x[:, non_constant].std(axis=0)

    def build_design_matrix(rows):
        return np.column_stack(
            [np.ones(len(rows)), (rows[:, non_constant] - mean) / std]
        )

    z = build_design_matrix(x)
    ridge = np.diag([0.0] + [penalty] * non_constant.sum())
    beta = np.r_[math.log(y.mean() / (1 - y.mean())), np.zeros(non_constant.sum())]
    for _ in range(500):
        p = 1 / (1 + np.exp(-z @ beta))
        step = np.linalg.solve(
            (z.T * p * (1 - p)) @ z / len(y) + ridge,
            z.T @ (p - y) / len(y) + ridge @ beta,
        )
        beta -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return lambda rows: 1 / (1 + np.exp(-build_design_matrix(rows) @ beta))


def compute_penalty_path(train_rows):
    """Cross-validate 100 penalties with 10 folds.

    Return the path as (penalty, deviance, standard error) tuples, and the index chosen by the one-standard-error rule.
    """
    train_rows = sorted(train_rows, key=lambda day: (day["is_top5"], day["date_local"]))
    x = build_feature_matrix(train_rows)
    y = labels(train_rows)
    features = x[:, x.max(axis=0) > x.min(axis=0)]
    max_penalty = np.abs(
        ((features - features.mean(axis=0)) / features.std(axis=0)).T @ (y - y.mean())
    ).max() / (0.001 * len(y))
    fold_ids = np.arange(len(y)) % 10
    path = []
    for step in range(100):
        penalty = max_penalty * 0.0001 ** (step / 99)
        deviances = []
        for held_out in (fold_ids == fold for fold in range(10)):
            p = fit_ridge_logistic(x[~held_out], y[~held_out], penalty)(x[held_out])
            deviances.append(-2 * np.log(np.where(y[held_out] == 1, p, 1 - p)).mean())
        mean = np.average(deviances, weights=np.bincount(fold_ids))
        path.append(
            (
                penalty,
                mean,
                math.sqrt(
                    np.average((deviances - mean) ** 2, weights=np.bincount(fold_ids))
                    / 9
                ),
            )
        )
    _, min_deviance, std_error = min(path, key=lambda step: step[1])
    return path, next(
        i for i, step in enumerate(path) if step[1] <= min_deviance + std_error
    )


def classify(train_rows, test_rows, penalty=None):
    if penalty is None:
        path, selected_index = compute_penalty_path(train_rows)
        penalty = path[selected_index][0]
    return fit_ridge_logistic(
        build_feature_matrix(train_rows), labels(train_rows), penalty
    )(build_feature_matrix(test_rows))


def has_min_class_counts(train_rows):
    return 5 <= sum(day["is_top5"] for day in train_rows) <= len(train_rows) - 5


def fill_cutoffs(days, default_cutoff):
    return [
        day
        | {
            "df_vs_cutoff": day["df_peak_mw"]
            - (day["s2d_top5_cutoff"] or default_cutoff)
        }
        for day in days
    ]


def summarize_alarms(days, tau):
    """Return the total number of peak days detected, and the median and maximum alarm count per summer."""
    years = {day["summer_year"] for day in days}
    alarm_counts = [
        sum(day["p_hat"] > tau for day in days if day["summer_year"] == year)
        for year in years
    ]
    return (
        sum(day["p_hat"] > tau and day["is_top5"] for day in days),
        float(median(alarm_counts)),
        max(alarm_counts),
    )


def cluster_maxima(peaks, threshold):
    maxima, in_cluster = [], False
    for peak in peaks:
        if peak > threshold:
            maxima.append(max(maxima.pop(), peak) if in_cluster else peak)
        in_cluster = peak > threshold
    return maxima


def pareto_neg_log_likelihood(excesses, sigma, xi):
    """Return the generalized Pareto negative log-likelihood for an array of scales and a single non-zero shape."""
    sigma = np.atleast_1d(sigma)
    z = xi * np.asarray(excesses) / sigma[:, None]
    with np.errstate(invalid="ignore", divide="ignore"):
        loss = len(excesses) * np.log(sigma) + (1 + 1 / xi) * np.log1p(z).sum(axis=1)
    return np.where((z > -1).all(axis=1), loss, np.inf)


def fit_pareto(excesses):
    """Estimate the generalized Pareto scale and shape with a coarse-to-fine grid search."""

    def grid_search(loss_fn, low, high, n_points, n_passes):
        for _ in range(n_passes):
            grid = np.linspace(low, high, n_points)
            losses = loss_fn(grid)
            best = int(np.argmin(losses))
            low = grid[max(best - 1, 0)]
            high = grid[min(best + 1, n_points - 1)]
            n_points = 22
        return grid[best], losses[best]

    def fit_scale(xi):
        return grid_search(
            lambda log_scales: pareto_neg_log_likelihood(
                excesses, max(excesses) * np.exp(log_scales), xi
            ),
            -12,
            1,
            200,
            8,
        )

    xi, loss = grid_search(
        lambda shapes: [fit_scale(shape)[1] for shape in shapes], -0.9999, 4.03, 150, 7
    )
    if len(excesses) * math.log(max(excesses)) <= loss:
        return max(excesses), -1.0
    return max(excesses) * math.exp(fit_scale(xi)[0]), xi


def pareto_covariance(excesses, sigma, xi):
    """Estimate the parameter covariance as the inverse of a finite-difference Hessian."""
    steps = np.diag([sigma * 1e-4, 1e-4])

    def second_derivative(a, b):
        terms = (
            i
            * j
            * pareto_neg_log_likelihood(excesses, *([sigma, xi] + i * a + j * b))[0]
            for i in (1, -1)
            for j in (1, -1)
        )
        return sum(terms) / (4 * a.sum() * b.sum())

    return np.linalg.inv([[second_derivative(a, b) for b in steps] for a in steps])


def student_t_p_value(t, dof):
    """Return the two-sided p-value of Student's t by numerically integrating its density."""
    angles = np.linspace(0, math.atan(abs(t) / math.sqrt(dof)), 200_001)
    normalizer = (
        2
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
    return 1 - normalizer * np.trapezoid(np.cos(angles) ** (dof - 1), angles)


def diebold_mariano(hourly_rows, challenger_col):
    """Run four Diebold-Mariano tests for one respondent, yielding (slice, power, n, horizon, statistic, p-value)."""
    hourly_rows = sorted(
        (row for row in hourly_rows if row["forecast_mw"] is not None),
        key=lambda row: row["ts_utc"],
    )
    tests = [
        ("year", range(13), 2),
        ("jul_aug", (7, 8), 2),
        ("jul_aug", (7, 8), 1),
        ("apr_may", (4, 5), 2),
    ]
    for slice_name, months, power in tests:
        rows = [row for row in hourly_rows if row["ts_local"].month in months]
        n = len(rows)
        if n <= 24:
            continue
        actual, baseline, challenger = (
            np.array([row[c] for row in rows])
            for c in ("demand_mw", "forecast_mw", challenger_col)
        )
        loss_diff = (
            np.abs(actual - challenger) ** power - np.abs(actual - baseline) ** power
        )
        autocov = [
            (loss_diff[k:] - loss_diff.mean())
            @ (loss_diff[: n - k] - loss_diff.mean())
            / n
            for k in range(24)
        ]
        h = 24 if autocov[0] + 2 * sum(autocov[1:]) > 0 else 1
        variance = (autocov[0] + 2 * sum(autocov[1:h])) / n
        if variance <= 0:
            yield slice_name, power, n, h, None, None
            continue
        statistic = float(
            loss_diff.mean()
            / math.sqrt(variance)
            * math.sqrt((n + 1 - 2 * h + h * (h - 1) / n) / n)
        )
        yield slice_name, power, n, h, statistic, float(
            student_t_p_value(statistic, n - 1)
        )

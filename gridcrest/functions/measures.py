"""Metric and numeric expressions shared by several analyses."""

# The 97.5th percentile of the standard normal distribution, for two-sided 95% intervals.
Z_95 = 1.959964


def percentage_error(prediction: str, actual: str = "demand_mw") -> str:
    """Compute the absolute error as a percentage of the actual value."""
    return f"try_divide(100 * abs({prediction} - {actual}), {actual})"


def mape(prediction: str, actual: str = "demand_mw") -> str:
    """Build an aggregate for the mean absolute percentage error over rows where both values are non-null."""
    return f"avg({percentage_error(prediction, actual)})"


def round_for_ranking(mean: str) -> str:
    """Round off floating-point error caused by summation order, so that equal means tie when ranked."""
    return f"round({mean}, 10)"


def bin_floor(value: str, width: int) -> str:
    """Round the value down to a multiple of ``width``."""
    return f"(floor({value} / {width}) * {width})"


def sorted_median(values: str) -> str:
    """Compute the median of a sorted array, averaging the two middle values if its length is even."""
    middle_index = f"(size({values}) - 1) / 2"
    return f"((get({values}, int(floor({middle_index}))) + get({values}, int(ceil({middle_index})))) / 2)"

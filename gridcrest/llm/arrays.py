"""Arrow and NumPy idioms for the code that runs inside tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]


def map_batches(
    rows: DataFrame, function: Callable[..., Iterable[dict]], schema: str, *arguments
) -> DataFrame:
    """Run ``function(batches, *arguments)`` on each partition. It yields dicts of columns that follow ``schema``."""
    output = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output)

    def run(batches):
        for columns in function(batches, *arguments):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(run, output)


def slice_batches(
    batches: Batches, column: str, size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into slices with about ``size`` bytes in one column, which bounds a task's memory."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts, counts = runs(np.cumsum(lengths, dtype=np.int64) // size)
        yield from map(batch.slice, starts, counts)


def run_heads(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of every run of equal values."""
    starts = np.flatnonzero(run_heads(values))
    return starts, np.diff(starts, append=len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; on short integer arrays several times faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_heads(ordered)]


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs ``(i, j)`` with ``j < counts[i]``, as two arrays."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def expand_counts_chunked(
    counts: np.ndarray, size: int = 1 << 18
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of :func:`expand`, about ``size`` at a time. Those of one ``i`` stay together."""
    for first, n_owners in zip(*runs((np.cumsum(counts) - counts) // size)):
        owners, places = expand_counts(counts[first : first + n_owners])
        yield owners + first, places


def search_sorted(
    known: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted array, and whether it is there at all."""
    places = np.searchsorted(known, values)
    return places, (
        known.take(places, mode="clip") == values
        if len(known)
        else np.zeros(len(values), bool)
    )

"""Extend candidate maximal repeats within one text, grouping evenly spaced occurrences into series.

A periodic region of m periods contains about m distinct substrings but m^2 / 2 occurrences. Its start positions are
therefore stored as a single series, which emits each substring once. A start position is split off from its series
when its substring extends past the end of the region.
"""

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_128, xxh3_128_digest

# A substring that keeps repeating is tested against this many times more end positions in the next pass.
_GROWTH_FACTOR = 8


class OccurrenceSeries(NamedTuple):
    """A substring of ``length`` bytes that occurs ``n_places`` times, every ``step`` bytes from ``start``.

    The text keeps that period up to byte offset ``reach``. The next pass extends the substring over ``stride`` more
    end positions.
    """

    start: int
    step: int
    n_places: int
    length: int
    reach: int
    stride: int


def _find_period_end(data: np.ndarray, start: int, step: int) -> int:
    """Return the first offset from ``start + step`` whose byte differs from one step earlier, or the text length."""
    chunk_size = 1024
    while True:
        shifted = data[start + step : start + step + chunk_size]
        mismatches = np.append(
            shifted != data[start : start + len(shifted)], len(shifted) < chunk_size
        )
        if mismatches.any():
            return start + step + int(mismatches.argmax())
        chunk_size *= _GROWTH_FACTOR


def build_initial_series(
    content: bytes, starts: list[int], min_length: int
) -> Iterator[OccurrenceSeries]:
    """Group start positions into series. ``starts`` must include every occurrence of each start's window.

    A start's step is the distance to the next occurrence of its window. The end of its period therefore depends only
    on the bytes between the start and that end, so identical substrings are extended the same way wherever they occur.
    """
    data = np.frombuffer(content, np.uint8)
    view = memoryview(content)
    steps = {}
    next_occurrence = {}
    period_ends = {0: len(content)}
    for start in sorted(starts, reverse=True):
        digest = xxh3_128_digest(view[start : start + min_length])
        steps[start], next_occurrence[digest] = (
            next_occurrence.get(digest, start) - start,
            start,
        )
    while steps:
        start, step = steps.popitem()
        if period_ends.get(step, 0) < start + step + min_length:
            period_ends[step] = _find_period_end(data, start, step)
        n_occurrences = (period_ends[step] - min_length - start) // step if step else 1
        for i in range(1, n_occurrences):
            del steps[start + i * step]
        yield OccurrenceSeries(
            start, step, n_occurrences, min_length - 1, period_ends[step], 1
        )


def extend_series(
    content: bytes, ends: list[int], series: OccurrenceSeries
) -> Iterator[tuple[OccurrenceSeries, bytes]]:
    """Extend a series to each of its next end positions, yielding the resulting series and their substring digests.

    Only the longest substring from each start has a nonzero ``stride``. An occurrence that breaks the period stops
    there and restarts as its own series with a stride of one.
    """
    start, step, n_occurrences, length, period_end, stride = series
    view = memoryview(content)
    first_end_idx = bisect_right(ends, start + length)
    hasher = xxh3_128(view[start : start + length])
    for rank, end in enumerate(ends[first_end_idx : first_end_idx + stride], 1):
        while n_occurrences and end + (n_occurrences - 1) * step > period_end:
            n_occurrences -= 1
            split_start = start + n_occurrences * step
            if (next_end_idx := bisect_right(ends, split_start + length)) < len(ends):
                substring = view[split_start : ends[next_end_idx]]
                yield OccurrenceSeries(
                    split_start, 0, 1, len(substring), len(content), 1
                ), xxh3_128_digest(substring)
        if not n_occurrences:
            return
        hasher.update(view[start + length : end])
        length = end - start
        next_stride = _GROWTH_FACTOR * stride if rank == stride else 0
        yield OccurrenceSeries(
            start, step, n_occurrences, length, period_end, next_stride
        ), hasher.digest()


def get_common_byte(content: bytes, series: OccurrenceSeries, offset: int) -> int:
    """Return the byte at ``offset`` from every occurrence in a series, or -1 if they differ or any is out of bounds."""
    first = series.start + offset
    last = first + (series.n_places - 1) * series.step
    return (
        content[first]
        if first >= 0 and last < len(content) and content[first] == content[last]
        else -1
    )

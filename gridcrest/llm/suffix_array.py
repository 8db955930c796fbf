"""Find maximal repeats in a bounded batch of short strings with an enhanced suffix array (Abouelhoda et al., 2004)."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridcrest.llm.arrays import expand_counts, run_heads

_NO_BYTE = -1


class SuffixArray(NamedTuple):
    """Byte-sorted suffixes, each with its ``string`` index, ``offset``, ``size`` and preceding byte (``left``).

    ``lcp[i]`` is the length of the longest common prefix (LCP) of suffixes i - 1 and i. It has one more entry than the
    other arrays and is 0 at both ends.
    """

    string: np.ndarray
    offset: np.ndarray
    size: np.ndarray
    left: np.ndarray
    lcp: np.ndarray


def build_suffix_array(
    strings: Sequence[bytes], suffix_counts: np.ndarray
) -> SuffixArray:
    """Sort the first ``suffix_counts[i]`` suffixes of each string. Common prefixes never cross string boundaries."""
    lengths = np.fromiter(map(len, strings), np.int64)
    width = lengths.max()
    data = np.frombuffer(b"".join(strings) + bytes(width), np.uint8)
    string_index, offset = expand_counts(suffix_counts)
    position, size = (np.cumsum(lengths) - lengths)[string_index] + offset, lengths[
        string_index
    ] - offset
    padded = (
        sliding_window_view(data, width)[position]
        * np.tri(width + 1, width, -1, np.uint8)[size]
    )
    order = np.lexsort((size, padded.view(f"S{width}").ravel()))
    string_index, offset, position, size, padded = (
        values[order] for values in (string_index, offset, position, size, padded)
    )
    mismatch = padded[1:] != padded[:-1]
    lcp = np.minimum(
        np.where(mismatch.any(axis=1), mismatch.argmax(axis=1), width),
        np.minimum(size[1:], size[:-1]),
    )
    left = np.where(offset > 0, data[position - 1].astype(np.int16), _NO_BYTE)
    return SuffixArray(
        string_index, offset, size, left, np.concatenate([[0], lcp, [0]])
    )


def find_maximal_intervals(
    suffix_array: SuffixArray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, length)`` for each node of the LCP interval tree that is a maximal repeat.

    An interval ends where the LCP drops, so its substring is right-maximal. It is also left-maximal if its suffixes
    have different preceding bytes, or if one of them is at the start of a string.
    """
    lcp = np.where(suffix_array.lcp >= min_length, suffix_array.lcp, 0)
    left_changes = np.cumsum(
        run_heads(suffix_array.left) | (suffix_array.left == _NO_BYTE)
    ).tolist()
    boundaries = np.flatnonzero(run_heads(lcp))
    stack = [(0, 0)]
    for boundary, depth in zip(boundaries.tolist(), lcp[boundaries].tolist()):
        start = boundary - 1
        while depth < stack[-1][0]:
            length, start = stack.pop()
            if left_changes[start] != left_changes[boundary - 1]:
                yield start, boundary, length
        if depth > stack[-1][0]:
            stack.append((depth, start))


def find_repeat_groups(
    suffix_array: SuffixArray, copy_counts: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the :func:`find_maximal_intervals` rows, plus a leaf for each string repeated only by its duplicates."""
    is_unique = suffix_array.size > np.maximum(
        suffix_array.lcp[:-1], suffix_array.lcp[1:]
    )
    leaves = np.flatnonzero(
        (suffix_array.offset == 0) & (copy_counts[suffix_array.string] > 1) & is_unique
    )
    internal_nodes = np.fromiter(
        find_maximal_intervals(suffix_array, min_length), np.dtype((np.int64, 3))
    )
    return np.vstack(
        [
            internal_nodes,
            np.column_stack([leaves, leaves + 1, suffix_array.size[leaves]]),
        ]
    )

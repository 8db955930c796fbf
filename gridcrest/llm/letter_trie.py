"""A trie that indexes words by their letter-group counts, for finding words at edit distance one.

An edit removes at most one letter from a word and adds at most one. Across all groups, a neighbour's counts therefore
have a total deficit of at most one and a total surplus of at most one relative to the word's own counts.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridcrest.llm.arrays import expand_counts_chunked, search_sorted, run_heads, runs

# Batch sizes: the number of search paths expanded at once, and the number of code points compared at once.
_PATHS = 1 << 16
_MAX_COMPARISON_SIZE = 1 << 21

# Edit budget used by a search path. For two equal-length neighbours with different counts, the deficit precedes the
# surplus in only one search direction.
_NOTHING, _DEFICIT, _BOTH = range(3)


def to_code_points(words: pa.Array) -> np.ndarray:
    """Convert equal-length words to a matrix of code points with one row per word."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words), pa.scalar("", words.type)
    )[0].as_py()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4").reshape(len(words), -1)


def _count_letter_groups(words: np.ndarray, groups: Sequence[str]) -> np.ndarray:
    """Return letter counts with one column per word and one row per group, plus a last row for other code points."""
    group_lookup = np.full(max(map(ord, "".join(groups))) + 2, len(groups))
    for group_id, letters in enumerate(groups):
        group_lookup[list(map(ord, letters))] = group_id
    flat_indices = (
        group_lookup.take(words, mode="clip") * len(words)
        + np.arange(len(words))[:, None]
    )
    return np.bincount(
        flat_indices.ravel(), minlength=(len(groups) + 1) * len(words)
    ).reshape(-1, len(words))


def _argsort_by_counts(counts: np.ndarray) -> np.ndarray:
    return np.lexsort(counts[::-1].astype(np.min_scalar_type(counts.max())))


def _is_one_edit_apart(queries: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Check for each row whether substituting or deleting one code point of the query produces the word."""
    if queries.shape == words.shape:
        return (queries != words).sum(axis=1) == 1
    in_common_prefix = np.logical_and.accumulate(queries[:, :-1] == words, axis=1)
    return (in_common_prefix | (queries[:, 1:] == words)).all(axis=1)


class LetterTrie:
    """An index of equal-length words, given as rows of code points. Each level is a sorted array of edge keys.

    An edge key encodes a node's parent and count. A leaf can hold many anagrams, but a single edit leaves one half of
    a word unchanged. Each leaf's words are therefore indexed by the hash of each half, and a query is compared only
    with words that share a half with it.
    """

    def __init__(self, words: np.ndarray, groups: Sequence[str]):
        self.words = words
        self.groups = groups
        self.length = words.shape[1]
        counts = _count_letter_groups(words, groups)
        order = _argsort_by_counts(counts)
        nodes = np.zeros(len(words), np.int64)
        self.levels = []
        for level_counts in counts[:, order]:
            edges = self._edges(nodes, level_counts)
            is_new = run_heads(edges)
            self.levels.append(edges[is_new])
            nodes = np.cumsum(is_new) - 1

        self._weights = np.random.default_rng(0).integers(
            1 << 64, size=self.length, dtype=np.uint64
        )
        self._shelves = []
        for hashes in self._half_hashes(words):
            keys = nodes << 32 | hashes[order]
            key_order = keys.argsort()
            self._shelves.append((keys[key_order], order[key_order]))

    def _edges(self, parents: np.ndarray, counts: np.ndarray) -> np.ndarray:
        # Searches look up counts from -1 to length + 1. Neither extreme may collide with an adjacent parent's child.
        return parents * (self.length + 2) + counts

    def _half_hashes(self, words: np.ndarray) -> list[np.ndarray]:
        mid = self.length // 2
        sums = (
            words[:, :mid] @ self._weights[:mid],
            words[:, mid - self.length :] @ self._weights[mid:],
        )
        return [(total >> 32).astype(np.int64) for total in sums]

    def reach(self, counts: np.ndarray, budget: int) -> Iterator[np.ndarray]:
        """Search depth-first for each column of ``counts``. Yields arrays with rows (column index, leaf, cost)."""
        initial_paths = np.zeros((3, counts.shape[1]), np.int64)
        initial_paths[0] = np.arange(counts.shape[1])
        stack = [(0, initial_paths)]
        while stack:
            depth, paths = stack.pop()
            if depth == len(self.levels):
                yield paths
                continue
            column, node, cost = paths
            exact_edges = self._edges(node, counts[depth, column])
            under_budget = np.flatnonzero(cost < budget)
            fuzzy_edges = exact_edges[under_budget] + np.where(
                cost[under_budget] == _NOTHING, -1, 1
            )
            frontier = np.concatenate(
                [paths, paths[:, under_budget] + [[0], [0], [1]]], axis=1
            )
            frontier[1], exists = search_sorted(
                self.levels[depth], np.concatenate([exact_edges, fuzzy_edges])
            )
            frontier = frontier.compress(exists, axis=1)
            stack += [
                (depth + 1, frontier[:, start : start + _PATHS])
                for start in range(0, frontier.shape[1], _PATHS)
            ]

    def near(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row indices of queries and of indexed words at edit distance one from them.

        Queries must have the trie's word length or be one code point longer. The third array flags symmetric matches,
        where searching for the word would also find the query. That happens only if their counts are equal.
        """
        counts = _count_letter_groups(queries, self.groups)
        hashes = self._half_hashes(queries)
        order = _argsort_by_counts(counts)
        run_starts, run_lengths = runs(
            np.cumsum(np.diff(counts[:, order], prepend=0).any(axis=0))
        )
        budget = _BOTH if queries.shape[1] == self.length else _DEFICIT
        for columns, leaves, costs in self.reach(counts[:, order[run_starts]], budget):
            for paths, offsets in expand_counts_chunked(run_lengths[columns]):
                rows = order[run_starts[columns[paths]] + offsets]
                for matched, word_rows in self._verify(
                    queries, rows, [leaves[paths] << 32 | h[rows] for h in hashes]
                ):
                    yield rows[matched], word_rows, costs[paths[matched]] == _NOTHING

    def _verify(
        self, queries: np.ndarray, rows: np.ndarray, lookup_keys: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of (query, leaf) candidates with a word one edit away, and the rows of those words."""
        mid = self.length // 2
        for is_suffix, ((index_keys, index_rows), query_keys) in enumerate(
            zip(self._shelves, lookup_keys)
        ):
            bucket_starts, exists = search_sorted(index_keys, query_keys)
            hits = np.flatnonzero(exists)
            bucket_sizes = (
                np.searchsorted(index_keys, query_keys[hits], "right")
                - bucket_starts[hits]
            )
            for hit_indices, offsets in expand_counts_chunked(
                bucket_sizes, _MAX_COMPARISON_SIZE // self.length + 1
            ):
                candidates = hits[hit_indices]
                word_rows = index_rows[bucket_starts[candidates] + offsets]
                query_words = queries[rows[candidates]]
                candidate_words = self.words[word_rows]
                is_match = _is_one_edit_apart(query_words, candidate_words)
                if is_suffix:
                    is_match &= (query_words[:, :mid] != candidate_words[:, :mid]).any(
                        axis=1
                    )
                yield candidates[is_match], word_rows[is_match]

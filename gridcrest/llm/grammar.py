"""A run-length grammar built by recompression (Jeż, 2015), with longest common extension queries (I, 2017)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridcrest.llm.arrays import expand_counts, runs


class _BoundaryContext(NamedTuple):
    """The context on one side of each word boundary: the highest-level ``symbol`` that starts or ends there, and the
    number of consecutive ``copies`` of it in that direction within the parent block."""

    symbol: np.ndarray
    copies: np.ndarray


class Grammar:
    """A run-length grammar for a sequence of small integers, whose first and last values must each occur only once.

    Block and pair compression alternate until one symbol remains. Both depend only on a symbol's neighbours, so equal
    substrings are parsed identically except near their ends. Rule ``s`` is either the pair ``first[s] last[s]``, with a
    ``power`` of one, or ``power[s]`` repetitions of ``first[s]``, in which case ``last[s]`` equals ``first[s]``. For a
    terminal (a word), ``first`` and ``last`` are the symbol itself.
    """

    def __init__(self, words: np.ndarray):
        alphabet = np.arange(words.max() + 1)
        self.n_symbols = 0
        self.first, self.last, self.power, self.length = np.zeros(
            (4, len(alphabet) + len(words)), np.int32
        )
        self._add_rules(alphabet, alphabet, 1, 1)
        self._after, self._before = (
            _BoundaryContext(*np.ones((2, len(words)), np.int32)) for _ in range(2)
        )

        rng = np.random.default_rng(0)
        symbols = words.astype(np.int32)
        starts = np.arange(len(words))
        while len(symbols) > 1:
            symbols, starts = self._compress_blocks(symbols, starts)
            symbols, starts = self._compress_pairs(
                symbols, starts, rng.integers(2, size=self.n_symbols, dtype=bool)
            )

    def _add_rules(self, first: np.ndarray, last: np.ndarray, power, length) -> int:
        """Append rules and return the id of the first new rule."""
        new_ids = slice(self.n_symbols, self.n_symbols + len(first))
        (
            self.first[new_ids],
            self.last[new_ids],
            self.power[new_ids],
            self.length[new_ids],
        ) = (first, last, power, length)
        self.n_symbols = new_ids.stop
        return new_ids.start

    def _compress_blocks(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each maximal run of a repeated symbol with a new nonterminal."""
        inner = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        if not len(inner):
            return symbols, starts
        run_starts, n_inner = runs(inner - np.arange(len(inner)))
        block_ids, offsets = expand_counts(n_inner)
        self._before.copies[starts[inner]], self._after.copies[starts[inner]] = (
            offsets + 1,
            n_inner[block_ids] - offsets,
        )
        heads = inner[run_starts] - 1
        codes, base, power = _factorize_pairs(symbols[heads], n_inner + 1)
        parents = codes + self._add_rules(base, base, power, self.length[base] * power)
        return self._join(symbols, starts, inner, heads, parents)

    def _compress_pairs(
        self, symbols: np.ndarray, starts: np.ndarray, is_left: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each adjacent (left, right) symbol pair with a new nonterminal. Such pairs never overlap."""
        left_mask = is_left[symbols]
        heads = np.flatnonzero(left_mask[:-1] > left_mask[1:])
        codes, first, last = _factorize_pairs(symbols[heads], symbols[heads + 1])
        parents = codes + self._add_rules(
            first, last, 1, self.length[first] + self.length[last]
        )
        return self._join(symbols, starts, heads + 1, heads, parents)

    def _join(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        inner: np.ndarray,
        heads: np.ndarray,
        parents: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Record the boundary before each ``inner`` symbol, drop those symbols and replace ``heads`` with ``parents``."""
        boundaries = starts[inner]
        self._before.symbol[boundaries], self._after.symbol[boundaries] = (
            symbols[inner - 1],
            symbols[inner],
        )
        symbols[heads] = parents
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[inner] = False
        keep_indices = np.flatnonzero(keep_mask)
        return symbols[keep_indices], starts[keep_indices]

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, backwards: bool = False
    ) -> np.ndarray:
        """Return the longest common extension in words for each pair of distinct positions, forwards or ``backwards``.

        Equal symbols are skipped whole, by as many repetitions as both sides share. When two symbols differ, the longer
        is expanded, until two terminals mismatch. A backward match covers the words just before the positions.
        """
        context, child, sign = (
            (self._before, self.last, -1) if backwards else (self._after, self.first, 1)
        )
        positions = np.stack([left, right])
        match_lengths = np.zeros(len(left), np.int64)
        pending = np.arange(len(left))
        symbols = context.symbol[positions]
        copies = context.copies[positions]
        while len(pending):
            lengths = self.length[symbols]
            is_equal = symbols[0] == symbols[1]
            max_lengths = lengths.max(axis=0)
            to_expand = (lengths == max_lengths) & ~is_equal
            copies[to_expand], symbols[to_expand] = (
                self.power[symbols[to_expand]],
                child[symbols[to_expand]],
            )

            matched = pending[is_equal]
            match_lengths[matched] += max_lengths[is_equal] * copies[:, is_equal].min(
                axis=0
            )
            next_positions = positions[:, matched] + sign * match_lengths[matched]
            symbols[:, is_equal], copies[:, is_equal] = (
                context.symbol[next_positions],
                context.copies[next_positions],
            )

            active = np.flatnonzero(is_equal | (max_lengths > 1))
            pending = pending[active]
            symbols = symbols[:, active]
            copies = copies[:, active]
        return match_lengths


def _factorize_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode pairs, returning each pair's zero-based code and the left and right values for each code."""
    encoded = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
    unique_pairs = encoded.dictionary.to_numpy()
    return encoded.indices.to_numpy(), unique_pairs >> 32, unique_pairs & 0xFFFFFFFF

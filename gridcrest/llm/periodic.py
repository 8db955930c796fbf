"""Find and collapse periodic runs of words, such as those produced by looping text generators or keyword stuffing.

In a run of period q, every word except the last q equals the word q positions later. Sampling positions with a step
equal to the minimum number of such words is therefore guaranteed to hit the run. The step grows with q, so the samples
for all periods form a harmonic sum of O(n log n) positions. At each one, longest common extension queries on the
text's grammar give the exact extent of the period in both directions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridcrest.llm.arrays import (
    Batches,
    expand_counts_chunked,
    map_batches,
    run_heads,
    slice_batches,
)
from gridcrest.llm.grammar import Grammar

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = """
    doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
    collapsed string"""

# Compare exponents (length / period) by cross-multiplying to avoid rounding errors.
_STRONGEST_RUN_EXPR = """aggregate(runs, get(runs, 0), (best, run) ->
    IF(run.length * best.period > best.length * run.period, run, best))"""


@dataclass(frozen=True)
class RunThresholds:
    """The minimum number of ``words`` and of complete ``periods`` required to report a run."""

    words: int = 24
    periods: int = 3

    def __post_init__(self):
        if self.periods < 2:
            raise ValueError("A run has at least two periods.")

    def length(self, period: np.ndarray) -> np.ndarray:
        return np.maximum(self.words, self.periods * period)


def _generate_candidates(
    text_starts: np.ndarray, word_counts: np.ndarray, shortest: RunThresholds
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate positions and periods in bounded chunks, given each text's start offset and word count."""
    for text_indices, periods in expand_counts_chunked(
        np.where(word_counts >= shortest.words, word_counts // shortest.periods, 0)
    ):
        periods += 1
        steps = shortest.length(periods) - periods
        grid_starts = text_starts[text_indices] + steps - 1
        for grid_indices, sample_indices in expand_counts_chunked(
            (word_counts[text_indices] - periods) // steps
        ):
            yield grid_starts[grid_indices] + sample_indices * steps[
                grid_indices
            ], periods[grid_indices]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate (start, end, period) columns by start and end, keeping the smallest period.

    By the Fine-Wilf theorem, a span that repeats at least twice with each of two periods also has their greatest
    common divisor as a period. Searching with a multiple of a run's period therefore finds the same run.
    """
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, run_heads(runs[0]) | run_heads(runs[1])]


def _search_runs(
    word_ids: np.ndarray,
    text_starts: np.ndarray,
    word_counts: np.ndarray,
    shortest: RunThresholds,
) -> np.ndarray:
    """Return the start, end and period of every run, sorted by start and period."""
    grammar = Grammar(word_ids)
    run_chunks = [np.zeros((3, 0), np.int64)]
    for positions, periods in _generate_candidates(text_starts, word_counts, shortest):
        hits = np.flatnonzero(word_ids[positions] == word_ids[positions + periods])
        positions = positions[hits]
        periods = periods[hits]
        starts = positions - grammar.common_extension(
            positions, positions + periods, backwards=True
        )
        ends = (
            positions
            + periods
            + grammar.common_extension(positions, positions + periods)
        )
        run_chunks.append(
            _deduplicate_runs(
                np.stack([starts, ends, periods])[
                    :, ends - starts >= shortest.length(periods)
                ]
            )
        )
    runs = _deduplicate_runs(np.concatenate(run_chunks, axis=1))
    return runs[:, np.lexsort([runs[2], runs[0]])]


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and the index of each word's source text."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(is_word),
        tokens.value_parent_indices().filter(is_word).to_numpy(),
    )


def _group_by_text(
    values: pa.Array, text_indices: np.ndarray, n_texts: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(n_texts + 1)), values
    )


def _scan(batches: Batches, shortest: RunThresholds) -> Iterator[dict]:
    for batch in slice_batches(batches, "text"):
        words, text_indices = _tokenize(batch["text"])
        word_counts = np.bincount(text_indices, minlength=len(batch))
        # All texts share one grammar. Unique sentinel values stop extensions from crossing text boundaries.
        sentinel_positions = np.concatenate([[0], np.cumsum(word_counts + 1)])
        word_positions = np.arange(len(words)) + text_indices + 1
        sequence = np.empty(sentinel_positions[-1] + 1, np.int32)
        sequence[sentinel_positions] = np.arange(len(sentinel_positions))
        sequence[word_positions] = words.dictionary_encode().indices.to_numpy() + len(
            sentinel_positions
        )

        starts, ends, periods = _search_runs(
            sequence, sentinel_positions[:-1] + 1, word_counts, shortest
        )
        run_text_indices = np.searchsorted(sentinel_positions, starts) - 1
        runs = pa.StructArray.from_arrays(
            [starts - sentinel_positions[run_text_indices] - 1, ends - starts, periods],
            _RUN_FIELDS,
        )
        n_opened, n_closed = (
            np.bincount(bounds, minlength=len(sequence))
            for bounds in (starts + periods, ends)
        )
        keep_mask = np.cumsum(n_opened - n_closed)[word_positions] == 0
        yield {
            "doc_id": batch["doc_id"],
            "n_words": word_counts,
            "runs": _group_by_text(runs, run_text_indices, len(batch)),
            "collapsed": pc.binary_join(
                _group_by_text(
                    words.filter(keep_mask), text_indices[keep_mask], len(batch)
                ),
                pa.scalar(" ", words.type),
            ),
        }


def find_runs(docs: DataFrame, shortest: RunThresholds = RunThresholds()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs``, ``collapsed`` text and ``strongest`` run per row, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. A run is a periodic span, reported with its smallest
    ``period``, that cannot be extended in either direction. Its ``start`` and ``length`` are measured in words. Runs
    may nest and overlap, and are sorted by start and then period. The strongest run has the most periods, with ties
    going to the first, and is null if there are no runs. The collapsed text drops every word that follows the first
    period within any run, and joins the rest with single spaces.

    Texts are searched in full for every period, using memory proportional to the longest text. Null texts are treated
    as empty. Duplicate rows and null ids are preserved, and other columns are ignored. Empty input returns no rows.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return map_batches(texts, _scan, _RESULT_SCHEMA, shortest).selectExpr(
        "*", f"{_STRONGEST_RUN_EXPR} AS strongest"
    )

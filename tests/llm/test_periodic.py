"""Test that the grammar round-trips its input and that periodic run detection matches a brute-force search."""

import random
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcrest.llm import periodic
from gridcrest.llm.grammar import Grammar
from tests.llm import brute_force as plain
from tests.llm.texts import (
    make_corpus_df,
    get_physical_plan,
    generate_text,
    with_edge_cases,
)
from tests.support import collect_dicts, sort_tuples

repetitive_sequences = st.recursive(
    st.lists(st.integers(2, 4), max_size=4),
    lambda children: st.lists(
        st.builds(list.__mul__, children, st.integers(1, 4)), max_size=3
    ).map(lambda parts: sum(parts, [])),
    max_leaves=6,
).map(lambda words: words[:150])


def make_fibonacci_words(n_steps):
    previous, current = ["a"], ["a", "b"]
    for _ in range(n_steps):
        previous, current = current, current + previous
    return current


def expand_symbol(grammar, symbol):
    if grammar.length[symbol] == 1:
        return [symbol]
    head = expand_symbol(grammar, grammar.first[symbol])
    power = grammar.power[symbol]
    return (
        head * power
        if power > 1
        else head + expand_symbol(grammar, grammar.last[symbol])
    )


@settings(deadline=None)
@given(repetitive_sequences)
def test_grammar_round_trips_and_computes_longest_common_extensions(sequence):
    words = [0, *sequence, 1]
    grammar = Grammar(np.array(words))
    assert expand_symbol(grammar, grammar.n_symbols - 1) == words

    def common_prefix_length(a, b):
        return len(list(takewhile(bool, map(int.__eq__, a, b))))

    left, right = (indices + 1 for indices in np.triu_indices(len(words) - 1, 1))
    assert list(grammar.common_extension(left, right)) == [
        common_prefix_length(words[i:], words[j:]) for i, j in zip(left, right)
    ]
    assert list(grammar.common_extension(left, right, backwards=True)) == [
        common_prefix_length(words[i - 1 :: -1], words[j - 1 :: -1])
        for i, j in zip(left, right)
    ]


def test_repetitive_text_compresses_to_small_grammar():
    assert Grammar(np.array([0, *[2, 3, 4, 3] * 250_000, 1])).n_symbols < 40
    assert (
        Grammar(
            np.array([0, *(2 + (word == "a") for word in make_fibonacci_words(25)), 1])
        ).n_symbols
        < 200
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(repetitive_sequences, min_size=1, max_size=3),
    st.integers(1, 24),
    st.integers(2, 4),
)
def test_runs_match_reference_for_any_threshold(texts, min_words, min_periods):
    texts = [list(map(str, words)) for words in texts]
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": list(map(" ".join, texts))}
    )
    [result_batch] = periodic._scan(
        [batch], periodic.RunThresholds(min_words, min_periods)
    )
    for words, runs, collapsed in zip(
        texts,
        result_batch["runs"].to_pylist(),
        result_batch["collapsed"].to_pylist(),
        strict=True,
    ):
        expected = plain.find_periodic_runs(words, min_words, min_periods)
        assert [
            tuple(run.values()) for run in runs
        ] == expected and collapsed == plain.collapse_runs(words, expected)


def test_handles_nested_tied_and_borderline_runs_and_edge_case_rows(spark):
    rng = random.Random(3)
    unit = generate_text(1, 11) + " "
    texts = [
        " ".join(make_fibonacci_words(13)),
        ("x " * 30 + "y\t\n") * 3,
        "a b " * 12 + "c d " * 12,
        *("go " * 23, "go " * 24, "go " * 12, "Go " + "go " * 23, "é é " * 24),
        *(
            unit * 3,
            (unit * 3).rsplit(" ", 2)[0],
            f"{generate_text(2, 40)} {unit * 5}{generate_text(3, 40)}",
        ),
        *(" ".join(rng.choices("ab", [9, 1], k=400)) for _ in range(20)),
    ]
    rows, expected = with_edge_cases(texts), []
    for doc_id, text in rows:
        words = plain.split_words(text)
        runs = plain.find_periodic_runs(words)
        expected.append(
            (
                doc_id,
                len(words),
                runs,
                plain.collapse_runs(words, runs),
                plain.get_max_exponent_run(runs),
            )
        )
    result_df = periodic.find_runs(make_corpus_df(spark, rows))
    assert sort_tuples(result_df.collect()) == sort_tuples(
        expected
    ) and "Exchange" not in get_physical_plan(result_df)


def test_finds_long_and_short_periods_in_very_long_texts(spark):
    unit = generate_text(4, 100_000)
    rows = [(1, f"lead {unit} {unit} {unit} end"), (2, "again " * 400_000)]
    first, second = sorted(
        collect_dicts(periodic.find_runs(make_corpus_df(spark, rows))),
        key=lambda row: row["doc_id"],
    )
    assert first["runs"] == [{"start": 1, "length": 300_000, "period": 100_000}]
    assert first["collapsed"] == f"lead {unit} end"
    assert (
        second["runs"] == [{"start": 0, "length": 400_000, "period": 1}]
        and second["collapsed"] == "again"
    )


def test_handles_empty_input_and_rejects_single_period_threshold(spark):
    assert periodic.find_runs(make_corpus_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two periods"):
        periodic.RunThresholds(periods=1)

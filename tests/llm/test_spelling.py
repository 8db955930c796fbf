"""Test the letter trie against an all-pairs comparison, and spelling groups against brute-force edit enumeration."""

import random
from itertools import combinations, permutations, product

import numpy as np
import pyarrow as pa
import pytest

from gridcrest.llm import letter_trie, spelling
from tests.llm import brute_force as plain
from tests.llm.texts import make_corpus_df, generate_text, with_edge_cases
from tests.support import make_df, collect_tuples

SHAPES = [
    spelling.TrieConfig(),
    spelling.TrieConfig(("en", "é"), 1, 40),
    spelling.TrieConfig(("x", "e", "n", "t"), 4, 15),
]


def make_occurrences_df(spark, words):
    return make_df(
        spark,
        "word string, n string, form string",
        [(word, "clash", "clash") for word in words],
    )


@pytest.mark.parametrize("shape", SHAPES)
def test_finds_each_one_edit_pair_once_for_any_trie_config(spark, shape):
    rng = random.Random(1)
    words = {"".join(rng.choices("eéntx𝒳", k=rng.randint(1, 6))) for _ in range(1500)}
    words |= {
        *map("".join, permutations("entxé")),
        "e" * 300,
        "e" * 301,
        "e" * 150 + "n" + "e" * 149,
    }
    vocabulary_df = make_df(
        spark, "word string, n bigint", [(word, 1) for word in words]
    )
    actual = [
        tuple(sorted(pair))
        for pair in collect_tuples(
            spelling.find_one_edit_pairs(vocabulary_df, shape), "word", "other"
        )
    ]
    assert sorted(actual) == [
        pair
        for pair in combinations(sorted(words), 2)
        if plain.is_one_edit_apart(*pair)
    ]


def test_trie_search_returns_only_leaves_within_budget(monkeypatch):
    monkeypatch.setattr(letter_trie, "_PATHS", 2)
    words = list(map("".join, product("abcd", repeat=4)))
    trie = letter_trie.LetterTrie(letter_trie.to_code_points(pa.array(words)), "abc")
    leaves = sorted({tuple(map(word.count, "abcd")) for word in words})

    def find_reachable_leaves(counts, budget):
        return sorted(
            leaves[leaf]
            for paths in trie.reach(np.array([counts]).T, budget)
            for leaf in paths[1]
        )

    assert find_reachable_leaves([2, 0, 2, 0], letter_trie._BOTH) == [
        (1, 0, 2, 1),
        (1, 0, 3, 0),
        (1, 1, 2, 0),
        (2, 0, 1, 1),
        (2, 0, 2, 0),
    ]
    assert find_reachable_leaves([2, 0, 2, 1], letter_trie._DEFICIT) == [
        (1, 0, 2, 1),
        (2, 0, 1, 1),
        (2, 0, 2, 0),
    ]


def test_group_variants_resolves_canonical_forms_ties_and_chains(spark):
    counts = {
        **{
            "stations": 2000,
            "station": 200,
            "statiom": 20,
            "ztatiom": 2,
            "xtatiom": 3,
            "tation": 9000,
            "stationz": 1,
        },
        **{
            "balance": 2,
            "balancz": 30,
            "balancé": 30,
            "swapped": 50,
            "swappde": 2,
            None: 3,
            "": 3,
        },
    }
    words = [word for word, n in counts.items() for _ in range(n)]
    actual = collect_tuples(spelling.group_variants(make_occurrences_df(spark, words)))
    assert actual == plain.find_spelling_groups(words)
    assert {
        ("ztatiom", "statiom", "stations", 2, 2, 20),
        ("xtatiom", None, "xtatiom", 3, 2, None),
        ("balance", "balancz", "balancz", 2, 2, 30),
        ("swappde", None, "swappde", 2, 0, None),
    } < set(actual)


def test_groups_dense_vocabulary_with_custom_thresholds(spark):
    rng = random.Random(2)
    words = [
        "".join(rng.choices("enta", [12, 4, 2, 1], k=rng.randint(2, 6)))
        for _ in range(20_000)
    ]
    actual_df = spelling.group_variants(
        make_occurrences_df(spark, words),
        min_length=3,
        min_count=1,
        ratio=3,
        shape=SHAPES[1],
    )
    assert collect_tuples(actual_df) == plain.find_spelling_groups(words, 3, 1, 3)


def test_extracts_words_from_full_texts_and_edge_cases(spark):
    long_word = "ab" * 20_000
    texts = [
        "ÉLÉPHANT's Straßen-bahnhof, short 12345678 naïvetéŒuvres",
        f"{generate_text(0, 100_000, 'a b')} {long_word}",
    ]
    docs_df = make_corpus_df(
        spark, with_edge_cases([*texts, f"{long_word}c {long_word}"])
    )
    words_df = spelling.extract_words(docs_df)
    assert {
        word for [word] in collect_tuples(words_df.filter("doc_id = 0"), "word")
    } == {"ÉlÉphant", "straßen", "bahnhof", "naïveté"}
    assert collect_tuples(
        spelling.group_variants(words_df).selectExpr("length(word)", "n", "n_near")
    ) == [*[(7, 3, 0)] * 3, (8, 3, 0), (40_000, 3, 1), (40_001, 2, 1)]


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    words_df = spelling.extract_words(make_corpus_df(spark, []))
    assert spelling.group_variants(words_df).collect() == []
    with pytest.raises(ValueError, match="twice"):
        spelling.group_variants(words_df, ratio=1)
    with pytest.raises(ValueError, match="disjoint"):
        spelling.TrieConfig(("ab", "bc", "d", "e"))

"""Test license detection with the positional index against a brute-force scan of every word position."""

import random
import re
from math import log

from numpy import sign

from gridcrest.llm import licenses, queries
from tests.llm.texts import (
    make_corpus_df,
    get_physical_plan,
    generate_text,
    with_edge_cases,
    write_corpus,
)
from tests.support import assert_close, collect_dicts, sort_tuples, collect_tuples

PHRASE_LABELS = dict(zip(queries.BASE_PHRASES, ["mit", "apache-2", "cc-by-nc"]))
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_scan(doc_id, text):
    words = reference_tokenize(text)
    matches = [
        (pos, label)
        for phrase, label in PHRASE_LABELS.items()
        for pos in range(len(words))
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_detects_base_phrases_in_edge_case_and_long_texts(spark, tmp_path):
    rows = with_edge_cases(
        [
            "CC_BY-NC cc by cc by nc nc",
            "under the MIT\nlicense; Apache License, Version 2",
            "under the mİt license, under the mit licenseé, apache license version 20, the mit license under",
            f"{generate_text(1, 150_000)} under the MIT license",
            "cc by nc " * 3000,
        ]
    )
    actual = collect_dicts(
        queries.license_notices(spark, write_corpus(tmp_path, documents=rows))
    )
    assert collect_tuples(actual, *BASE_COLUMNS) == sort_tuples(
        reference_scan(*row) for row in rows
    )
    assert all(
        row["labels"] == row["base_labels"]
        and (0 < row["score"] <= 1) == bool(row["labels"])
        for row in actual
    )


def test_matches_reference_on_sample_data_without_python_udfs(spark, sample_dir, table):
    result_df = queries.license_notices(spark, sample_dir)
    assert collect_tuples(result_df, *BASE_COLUMNS) == sort_tuples(
        reference_scan(row["doc_id"], row["text"]) for row in table("documents")
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_each_template_matches_only_itself(spark):
    result_df = licenses.detect_licenses(
        make_corpus_df(
            spark, enumerate(template.text for template in licenses.TEMPLATES)
        )
    )
    expected = [
        (doc_id, [template.label], 1)
        for doc_id, template in enumerate(licenses.TEMPLATES)
    ]
    assert collect_tuples(result_df, "doc_id", "labels", "score") == expected


def test_key_phrases_are_required_and_optional_words_only_raise_score(spark):
    templates = [
        licenses.LicenseTemplate("own", "[share freely] among friends [but never sell]")
    ]
    texts = [
        "share freely among friends",
        "share freely with us but never sell",
        "but sell never, freely share",
    ]
    result_df = licenses.detect_licenses(
        make_corpus_df(spark, enumerate(texts)), templates
    )
    assert [
        (labels, round(7 * score))
        for _, labels, score in collect_tuples(result_df, "doc_id", "labels", "score")
    ] == [
        ([], 0),
        (["own"], 5),
        ([], 0),
    ]


def test_key_phrases_must_be_in_order_and_within_slack(spark):
    templates = [
        licenses.LicenseTemplate("own", "[share freely] among friends [but never sell]")
    ]
    texts = [f"share freely {'x ' * gap}but never sell" for gap in range(14)] + [
        "but never sell share freely"
    ]
    result_df = licenses.detect_licenses(
        make_corpus_df(spark, enumerate(texts)), templates
    )
    assert collect_tuples(result_df.where("size(labels) > 0"), "doc_id") == [
        (gap,) for gap in range(3 + licenses.SLACK_WORDS)
    ]

    lgpl_notice = "under the terms of the GNU Lesser General Public License, either version 2 of the License"
    two_notices_df = make_corpus_df(
        spark,
        [(1, f"{licenses.TEMPLATES[8].text} {generate_text(1, 500)} {lgpl_notice}")],
    )
    assert collect_tuples(licenses.detect_licenses(two_notices_df), "labels") == [
        (["gpl-3", "lgpl"],)
    ]


def reference_matches(words, template):
    def idf_weight(word):
        return log(
            1
            + len(licenses.TEMPLATES)
            / sum(
                word in reference_tokenize(other.text) for other in licenses.TEMPLATES
            )
        )

    template_words = reference_tokenize(template.text)
    phrase_matches = re.finditer(r"\[.*?\]", template.text)
    phrases = {
        len(reference_tokenize(template.text[: match.start()])): reference_tokenize(
            match[0]
        )
        for match in phrase_matches
    }
    hits = [
        (offset, pos)
        for offset, phrase in phrases.items()
        for pos in range(len(words))
        if words[pos:][: len(phrase)] == phrase
    ]
    for offset, pos in hits:
        gaps = [
            (other_offset - offset, other_pos - pos) for other_offset, other_pos in hits
        ]
        matched_gaps = {
            expected
            for expected, actual in gaps
            if sign(expected) == sign(actual)
            and abs(expected - actual) <= licenses.SLACK_WORDS
        }
        if len(matched_gaps) == len(phrases):
            matched_words = [
                word
                for _, word in set(enumerate(template_words, pos - offset))
                & set(enumerate(words))
            ]
            yield pos, template.label, " ".join(phrases[offset]), sum(
                map(idf_weight, matched_words)
            ) / sum(map(idf_weight, template_words))


def test_matches_and_scores_equal_reference_on_corrupted_notices(spark):
    # Corrupt the notices on purpose by randomly dropping some words and inserting filler after others.
    rng = random.Random(7)

    def corrupt_notice(template):
        word_variants = (
            [word, "", word + " x" * rng.randint(1, 11)]
            for word in template.text.split()
        )
        return " ".join(
            rng.choices(variants, [25, 1, 2])[0] for variants in word_variants
        )

    rows = with_edge_cases(
        [
            " ".join(map(corrupt_notice, rng.choices(licenses.TEMPLATES, k=4)))
            for _ in range(120)
        ]
    )
    expected = [
        (doc_id, *match)
        for doc_id, text in rows
        for template in licenses.TEMPLATES
        for match in reference_matches(reference_tokenize(text), template)
    ]
    assert {label for _, _, label, *_ in expected} == {
        template.label for template in licenses.TEMPLATES
    }
    assert_close(
        collect_tuples(
            licenses.detect_licenses(make_corpus_df(spark, rows)).selectExpr(
                "doc_id", "inline(matches)"
            )
        ),
        expected,
    )

"""Detect license notices with a positional inverted index, using only built-in Spark functions.

Each key phrase of each template is indexed by its words with the highest inverse document frequency (IDF) and their
positions. Document words are joined to each phrase's rarest word, and hits are intersected with the phrase's other
postings by relative position. The remaining candidates are verified word for word. A template matches where all its
key phrases occur at the expected positions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from gridcrest.frames import group_and_aggregate
from gridcrest.functions.literals import literals
from gridcrest.llm.corpus import select_keyed_texts, lower_ascii

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed individually because Java's
# regex engine uses a lookup table for listed characters but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"r'[^{_SEPARATORS}]+'"
_POSTINGS_PER_PHRASE = 2

# The distance between a notice's key phrases may differ from the template by up to this many words.
SLACK_WORDS = 8


class LicenseTemplate(NamedTuple):
    """The standard text of a license notice, with required key phrases in square brackets."""

    label: str
    text: str


# Standard notices of common public licenses, and the opening grants of licenses that are usually quoted in full.
TEMPLATES = (
    LicenseTemplate("mit", "Released [under the MIT License]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), [to deal in the Software without restriction]',
    ),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate("apache-2", "Licensed under the [Apache License, Version 2].0"),
    LicenseTemplate("apache-2", "[SPDX-License-Identifier: Apache-2].0"),
    LicenseTemplate(
        "gpl-2",
        "This work is licensed under the [GNU General Public License, version 2]",
    ),
    LicenseTemplate(
        "gpl-3",
        "This work is licensed under the [GNU General Public License, version 3]",
    ),
    LicenseTemplate(
        "gpl-2",
        "under the terms of the [GNU General Public License as published] by the Free Software Foundation;"
        " [either version 2 of the License]",
    ),
    LicenseTemplate(
        "gpl-3",
        "under the terms of the [GNU General Public License as published] by the Free Software Foundation,"
        " [either version 3 of the License]",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the [GNU Lesser General Public License]"
    ),
    LicenseTemplate(
        "agpl", "under the terms of the [GNU Affero General Public License]"
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2].0",
    ),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted provided]"
        " that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute [this software for any purpose with or without fee]",
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software released into the public domain]",
    ),
    LicenseTemplate("cc-by", "Licensed under [CC BY 4.0]"),
    LicenseTemplate("cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    LicenseTemplate("cc-by-nd", "Licensed under [CC BY-ND] 4.0"),
    LicenseTemplate("cc-by-nc", "Licensed under [CC BY-NC] 4.0"),
    LicenseTemplate(
        "cc-by-nc",
        "licensed under a [Creative Commons Attribution-NonCommercial] 4.0 International License",
    ),
    LicenseTemplate("cc0", "[CC0 1.0] Universal Public Domain Dedication"),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
)


def _tokenize(text_expr: str) -> str:
    return f"regexp_extract_all({lower_ascii(text_expr)}, {_WORD_PATTERN}, 0)"


def _build_phrase_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return one row per key phrase with its words, its offset in the template (``place``), the template's IDF-weighted
    words and the phrase's ``postings``. The index size depends only on the templates, not on the documents.
    """
    if not templates or not all("[" in template.text for template in templates):
        raise ValueError(
            "At least one template is needed, and each must have a key phrase."
        )
    rows = ", ".join(
        f"({literals([template_id, *template])})"
        for template_id, template in enumerate(templates)
    )
    templates_df = spark.sql(
        f"SELECT * FROM VALUES {rows} AS templates(template, label, text)"
    )
    tokens = templates_df.selectExpr(
        "template", f"posexplode({_tokenize('text')}) AS (position, word)"
    )
    idf = group_and_aggregate(
        tokens,
        ["word"],
        f"ln(1 + {len(templates)} / size(collect_set(template))) AS idf",
    )
    template_words = group_and_aggregate(
        tokens.join(idf, "word"),
        ["template"],
        "sort_array(collect_list(struct(position, word, idf))) AS wording",
    )
    parts = templates_df.selectExpr(
        "template", "label", r"split(text, r'[\[\]]') AS parts"
    )
    phrases = parts.selectExpr(
        "*", "explode(sequence(1, size(parts) - 1, 2)) AS part"
    ).selectExpr(
        "template",
        "label",
        "size(parts) DIV 2 AS n_phrases",
        f"{_tokenize('parts[part]')} AS phrase",
        f"size({_tokenize("array_join(slice(parts, 1, part), ' ')")}) AS place",
    )
    ranked_expr = """sort_array(transform(slice(wording, place + 1, size(phrase)),
        w -> struct(w.idf AS idf, length(w.word) AS length, w.word AS word, w.position AS position)), false)"""
    return phrases.join(template_words, "template").selectExpr(
        "*", f"slice({ranked_expr}, 1, {_POSTINGS_PER_PHRASE}) AS postings"
    )


def _find_phrase_matches(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Find every key phrase occurrence, scored by the IDF-weighted fraction of template words that match around it."""
    postings = index.selectExpr(
        "template",
        "place",
        "size(wording) AS span",
        "postings",
        "postings[0].word AS word",
    )
    words = texts.selectExpr("doc_key", f"{_tokenize('text')} AS words")
    hits = words.selectExpr("*", "posexplode_outer(words) AS (at, word)").join(
        broadcast(postings), "word"
    )
    hits = hits.withColumn("origin", expr("at - postings[0].position"))
    for rank in range(1, _POSTINGS_PER_PHRASE):
        posting_expr = f"get(postings, {rank})"
        hits = hits.filter(
            f"{posting_expr} IS NULL OR get(words, origin + {posting_expr}.position) = {posting_expr}.word"
        )
    passage_expr = (
        "slice(words, greatest(origin, 0) + 1, span + least(origin, 0)) AS passage"
    )
    candidates = hits.selectExpr(
        "doc_key", "template", "place", "origin", passage_expr
    ).distinct()
    aligned = candidates.join(broadcast(index), ["template", "place"])
    aligned = aligned.withColumn(
        "passage", expr("concat(array_repeat('', -least(origin, 0)), passage)")
    )
    sum_idf = "aggregate({}, 0D, (total, w) -> total + w.idf)".format
    return aligned.filter(
        "slice(passage, place + 1, size(phrase)) = phrase"
    ).selectExpr(
        "doc_key",
        "template",
        "place",
        "n_phrases",
        "origin",
        f"""struct(
            bigint(origin + place) AS start, label, array_join(phrase, ' ') AS phrase,
            {sum_idf("filter(wording, w -> get(passage, w.position) = w.word)")} / {sum_idf("wording")} AS score
        ) AS match""",
    )


def _filter_complete_notices(phrase_matches: DataFrame) -> DataFrame:
    """Keep matches whose template's other key phrases all occur in order, within ``SLACK_WORDS`` of their offsets."""
    window_spec = f"""PARTITION BY doc_key, template ORDER BY origin
        RANGE BETWEEN {SLACK_WORDS} PRECEDING AND {SLACK_WORDS} FOLLOWING"""
    windowed = phrase_matches.selectExpr(
        "*", f"collect_list(struct(place, match.start)) OVER ({window_spec}) AS near"
    )
    in_order_expr = "filter(near, other -> sign(other.place - place) = sign(other.start - match.start))"
    return windowed.filter(f"size(array_distinct({in_order_expr}.place)) = n_phrases")


def detect_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, sorted ``labels``, their ``matches`` and the best ``score`` for every row.

    A match is one occurrence of a key phrase, with its zero-based word offset ``start``, ``label``, ``phrase`` and
    ``score``: the IDF-weighted fraction of the template that matches the surrounding text word for word. Matching is
    case-insensitive for A-Z only. Texts are scanned in full. Null texts and texts without a notice get empty lists and
    a score of 0. Duplicate rows and null ids are preserved, and other columns are ignored. Only short passages around
    hits are shuffled. Empty input returns no rows.
    """
    texts = select_keyed_texts(docs)
    phrase_matches = _find_phrase_matches(
        texts, _build_phrase_index(docs.sparkSession, templates)
    )
    doc_matches = group_and_aggregate(
        _filter_complete_notices(phrase_matches),
        ["doc_key"],
        "sort_array(collect_list(match)) AS matches",
    )
    word_counts = texts.selectExpr(
        "doc_key",
        f"bigint(regexp_count(coalesce(text, ''), {_WORD_PATTERN})) AS n_words",
    )
    joined = word_counts.join(doc_matches, "doc_key", "left").withColumn(
        "matches", expr("coalesce(matches, array())")
    )
    return joined.selectExpr(
        "doc_key.doc_id",
        "n_words",
        "sort_array(array_distinct(matches.label)) AS labels",
        "matches",
        "coalesce(array_max(matches.score), 0D) AS score",
    )

"""Document quality rules: a table of thresholds compiled into a single projection of built-in functions."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from gridcrest.functions.literals import literal, literals

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for on was with as be this by are at from have not
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par sur au pas avec
    de la que el en y los del se las por un para con no una su al es lo
""".split()


class QualityRule(NamedTuple):
    """Inclusive bounds that a document's measure must satisfy to pass. ``None`` means unbounded on that side."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    QualityRule("n_words", low=50),
    QualityRule("repeat_word_ratio", high=0.5),
    QualityRule("mean_word_length", low=3, high=10),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("letterless_word_ratio", high=0.25),
    QualityRule("stop_word_ratio", low=0.02),
    QualityRule("dup_line_ratio", high=0.5),
    QualityRule("bullet_line_ratio", high=0.9),
    QualityRule("ellipsis_line_ratio", high=0.3),
)

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def _bind_variables(body: str, **bindings: str) -> str:
    """Bind variables in a SQL expression so each is evaluated once per row, however often lambdas reference it."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _named_struct(fields: dict[str, str]) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def _repeat_word_count_expr() -> str:
    """Return SQL that counts the words covered by repeated trigrams. Sorting makes equal trigrams adjacent."""
    count_expr = _bind_variables(
        "size(array_distinct(flatten(transform(_repeated, w -> array(w.at, w.at + 1, w.at + 2)))))",
        _windows="""sort_array(transform(sequence(0, size(_words) - 3),
            i -> named_struct('gram', concat_ws(' ', _words[i], _words[i + 1], _words[i + 2]), 'at', i)))""",
        _repeated="filter(_windows, (w, i) -> w.gram IN (get(_windows, i - 1).gram, get(_windows, i + 1).gram))",
    )
    return f"IF(size(_words) > 3, {count_expr}, 0)"


def _counts(stop_words: Iterable[str]) -> dict[str, str]:
    normalized = f"btrim(lower(w), {literal('.,;:!?()\"')})"
    return {
        "n_words": "size(_words)",
        "word_chars": "length(concat_ws('', _words))",
        "n_symbols": "regexp_count(_text, '[#*$%&|<>]')",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_repeat_words": _repeat_word_count_expr(),
        "n_letterless_words": r"regexp_count(concat(' ', _text), r'\s[^\s\p{L}]++(?!\S)')",
        "n_stop_words": f"size(filter(_words, w -> {normalized} IN ({literals(sorted(set(stop_words)) or [None])})))",
        "n_lines": "size(_lines)",
        "n_bullet_lines": r"size(filter(_lines, line -> left(ltrim(line), 1) IN ('-', '*', '•')))",
        "n_ellipsis_lines": r"size(filter(_lines, line -> right(rtrim(line), 4) RLIKE r'(\.\.\.|…)\s?\z'))",
    }


def _rule_failure_expr(rule: QualityRule, measures: dict[str, str]) -> str:
    if rule.measure not in measures:
        raise ValueError(
            f"Unknown measure {rule.measure!r}; choose from {', '.join(measures)}."
        )
    bounds = {"<": rule.low, ">": rule.high}
    checks = [
        f"{measures[rule.measure]} {op} {literal(bound)}"
        for op, bound in bounds.items()
        if bound is not None
    ]
    return f"IF({' OR '.join(checks) or 'false'}, {literal(rule.measure)}, NULL)"


def compile_rules(
    rules: Sequence[QualityRule] = RULES, stop_words: Iterable[str] = STOP_WORDS
) -> Column:
    """Compile rules over the ``text`` column into a struct of all counts and ratios, ``failed_rules`` and ``kept``.

    Words are split on ASCII whitespace, and blank lines are not counted. Null text is treated as empty, and a ratio
    with a zero denominator is 0.
    """
    counts = _counts(stop_words)
    measures = {name: f"bigint(_counts.{name})" for name in counts}
    measures |= {
        name: f"_counts.{numer} / greatest(_counts.{denom}, 1)"
        for name, (numer, denom) in RATIOS.items()
    }
    failures = (
        ", ".join(_rule_failure_expr(rule, measures) for rule in rules)
        or "string(NULL)"
    )
    return expr(
        _bind_variables(
            _named_struct(
                measures | {"failed_rules": "_failed", "kept": "size(_failed) = 0"}
            ),
            _text="coalesce(string(text), '')",
            _words=r"regexp_extract_all(_text, r'\S+', 0)",
            _lines=r"filter(split(_text, '\n'), line -> line RLIKE r'\S')",
            _counts=_named_struct(counts),
            _failed=f"filter(array({failures}), name -> name IS NOT NULL)",
        )
    )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`compile_rules` for every row, without a shuffle or Python UDFs.

    Rows are evaluated independently, so duplicate rows and null ids are preserved. Other columns are ignored. Texts
    are never truncated and take O(n log n) time in their length. Empty input returns no rows.
    """
    return docs.select(
        "doc_id", compile_rules(rules, stop_words).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, with all their columns.

    Null or empty text fails. Duplicate rows are either all kept or all dropped. Empty input returns no rows.
    """
    return docs.filter(compile_rules(rules, stop_words).kept)

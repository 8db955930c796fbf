"""Detect and redact PII using regex matching, checksum validation and context-based scoring."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2

# Words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)

_CARD_CONTEXT_WORDS = (
    "amex card carte credit diners karte mastercard payment tarjeta visa"
)
_PHONE_CONTEXT_WORDS = "call fax mobile phone tel telefon teléfono téléphone"

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if "0" <= character <= "9"]


def passes_luhn(found: str, min_digits: int, max_digits: int) -> bool:
    digits = _extract_digits(found)[::-1]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return min_digits <= len(digits) <= max_digits and total % 10 == 0


def passes_mod_97(found: str) -> bool:
    iban = found.replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(digits) % 97 == 1


def is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


class Recognizer(NamedTuple):
    """Detection rules for one kind of PII.

    ``pattern`` finds non-overlapping candidate spans from left to right. It runs only on texts that match ``trigger``,
    a prefilter regex without lookarounds that must match whenever ``pattern`` does. Spans that pass the ``confirm``
    validator get ``score`` as their base score. A fallback recognizer skips spans that start inside a span from an
    earlier recognizer. Set ``may_overrun`` if the pattern can capture trailing words: a rejected span is then retried,
    dropping one word from the end each time.
    """

    kind: str
    trigger: str
    pattern: str
    score: float
    context_words: str
    confirm: Callable[[str], bool] = bool
    is_fallback: bool = False
    may_overrun: bool = False


# The lookbehinds and possessive quantifiers do not change the matches; they keep matching time linear on long runs of
# one character.
RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        "contact correo courriel email kontakt mail write",
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        "address host ip server",
        is_ip_address,
    ),
    Recognizer(
        "card",
        "([0-9][ -]?){16}",
        r"[0-9](?:[ -]?[0-9]++)++",
        0.8,
        _CARD_CONTEXT_WORDS,
        lambda found: passes_luhn(found, 16, 19),
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_CONTEXT_WORDS,
        lambda found: 8 <= len(_extract_digits(found)) <= 15,
    ),
    # The two patterns above merge adjacent numbers into a single match that fails validation, so these need fallbacks.
    Recognizer(
        "adjacent_card",
        "([0-9][ -]?){17}",
        r"\b[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        0.6,
        _CARD_CONTEXT_WORDS,
        lambda found: passes_luhn(found, 16, 16),
        is_fallback=True,
    ),
    Recognizer(
        "adjacent_phone",
        r"\+[0-9]",
        r"\+[0-9]{1,3} ?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b",
        0.7,
        _PHONE_CONTEXT_WORDS,
        is_fallback=True,
    ),
    Recognizer(
        "short_card",
        "([0-9][ -]?){13}",
        r"[0-9](?:[ -]?[0-9]++)++",
        0.4,
        _CARD_CONTEXT_WORDS,
        lambda found: passes_luhn(found, 13, 15),
    ),
    Recognizer(
        "local_phone",
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?<![\w+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        0.4,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.8,
        "account bank compte cuenta iban konto transfer",
        passes_mod_97,
        may_overrun=True,
    ),
    Recognizer(
        "ssn",
        "-[0-9]{2}-",
        r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b",
        0.4,
        "security social ssn tax",
    ),
    Recognizer(
        "access_key",
        "A[KS]IA",
        r"\bA[KS]IA[A-Z0-9]{16}\b",
        0.8,
        "access credentials key",
    ),
    Recognizer(
        "secret",
        "[=:]",
        r"""(?i)(?:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?\K[^\s"']{8,}+""",
        0.4,
        "apikey key passwd password secret token",
        lambda found: bool(_extract_digits(found)),
    ),
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def _validate_match(found: str, recognizer: Recognizer) -> str:
    """Return the prefix of a candidate match that passes validation, or an empty string if none does."""
    while found and not recognizer.confirm(found):
        found = found.rpartition(" ")[0] if recognizer.may_overrun else ""
    return found


def _score_span(text: str, start: int, end: int, recognizer: Recognizer) -> float:
    context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = set(regex.findall(r"\p{L}+", context.lower()))
    bonus = CONTEXT_BONUS * bool(words.intersection(recognizer.context_words.split()))
    penalty = CONTEXT_PENALTY * bool(words & NEGATIVE_CONTEXT_WORDS)
    return round(min(recognizer.score + bonus - penalty, 1.0), 2)


def _find_valid_spans(text: str, recognizer: Recognizer) -> Iterator[Span]:
    matches = regex.finditer(recognizer.pattern, text)
    while match := next(matches, None):
        if validated := _validate_match(match[0], recognizer):
            start = match.start()
            end = match.start() + len(validated)
            yield Span(
                recognizer.kind, start, end, _score_span(text, start, end, recognizer)
            )
            if end < match.end():
                matches = regex.finditer(recognizer.pattern, text, pos=end)


def _scan(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.trigger)
        ).to_pylist():
            covered = (
                {
                    pos
                    for span in spans_by_row[row]
                    for pos in range(span.start, span.end)
                }
                if recognizer.is_fallback
                else ()
            )
            spans = _find_valid_spans(texts[row].as_py(), recognizer)
            spans_by_row[row] += [
                span
                for span in spans
                if span.score >= min_score and span.start not in covered
            ]
    return spans_by_row


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    return arrow_udf(func, return_type)(col("text").cast("string"))


def find_spans(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (kind, start, end, score) for every row, with spans in recognizer and start order.

    Offsets are in code points, and ends are exclusive. Spans of different kinds may overlap. At the default
    ``min_score``, kinds with a base score of 0.4 require a context word, and those with 0.7 or more are always kept.
    Texts are scanned in full, and null texts have no spans. Duplicate rows and null ids are preserved, and other
    columns are ignored. Empty input returns no rows.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_scan(texts, recognizers, min_score), _SPANS_TYPE)

    return_type = (
        "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
    )
    return docs.select(
        "doc_id", _apply_text_udf(detect_spans, return_type).alias("spans")
    )


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each span that :func:`find_spans` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named after the kind of the earliest span (the longest on ties).
    Null texts, duplicate rows and all other columns are preserved. Empty input returns no rows.
    """

    def redact_texts(texts: pa.Array) -> pa.Array:
        spans_by_row = _scan(texts, recognizers, min_score)
        redacted = [
            _mask_spans(texts[row].as_py(), spans)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        return pc.replace_with_mask(
            texts,
            pa.array(map(bool, spans_by_row), pa.bool_()),
            pa.array(redacted, texts.type),
        )

    return docs.withColumn("text", _apply_text_udf(redact_texts, "string"))

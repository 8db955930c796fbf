"""Parse JSON files against a declared schema, without the type coercion of Spark's JSON reader.

Spark's reader ignores trailing text after the first value, coerces numbers to strings, and cannot distinguish a null
from a missing key. Validation must detect all three, so files are parsed as variants and each field is type-checked.
"""

from pyspark.sql import DataFrame

from gridcrest.frames import with_columns_no_pushdown
from gridcrest.functions.literals import literal, literals
from gridcrest.session import apply_with_settings

# Accepted variant types, as reported by schema_of_variant, for each declared type.
_ACCEPTED_VARIANT_TYPES = {
    "string": ("STRING",),
    "int": ("BIGINT",),
    "bigint": ("BIGINT",),
    "array<string>": ("ARRAY<STRING>", "ARRAY<VOID>"),
    "array<int>": ("ARRAY<BIGINT>", "ARRAY<VOID>"),
}

# Variants can lose precision on decimals and very large integers, so each is wrapped as [sentinel, "original text"]
# before parsing. The sentinel is itself a decimal and every input decimal is wrapped, so no input can collide with it.
_NUMBER_SENTINEL = "0.5"
_NUMBER_END_PATTERN = "(?![0-9.eE+-])"
_NEXT_INEXACT_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]{{1,19}}+{_NUMBER_END_PATTERN})*+)'
    rf"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?){_NUMBER_END_PATTERN}"
)
_WRAPPED_NUMBER_PATTERN = rf'\[\Q{_NUMBER_SENTINEL}\E,"([-+.eE0-9]++)"\]'


def parse_documents(files_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and the parsed ``document``, which is null unless the text is exactly one JSON value.

    The text is parsed as the first element of an array, followed by its checksum. Trailing text displaces the checksum
    and is therefore detected. For duplicate keys, the last value wins.
    """
    wrapped_expr = f"""regexp_replace(file_text, {literal(_NEXT_INEXACT_NUMBER_PATTERN)}, '$1[{_NUMBER_SENTINEL},"$2"]')"""
    pair_expr = f"try_cast(try_parse_json(concat('[', {wrapped_expr}, ',', crc32(file_text), ']')) AS ARRAY<VARIANT>)"
    parsed_df = apply_with_settings(
        files_df,
        {"spark.sql.variant.allowDuplicateKeys": "true"},
        lambda df: with_columns_no_pushdown(
            df, seal="crc32(file_text)", pair=pair_expr
        ),
    )
    is_valid = "size(pair) = 2 AND try_cast(get(pair, 1) AS BIGINT) = seal"
    return parsed_df.selectExpr(
        "file_path", f"IF({is_valid}, pair[0], NULL) AS document"
    )


def is_object(value: str) -> str:
    return f"(try_cast({value} AS MAP<STRING, VARIANT>) IS NOT NULL)"


def extract_array(document: str, path: str) -> str:
    """Build SQL that extracts the array at a dotted path, or null if the value is not an array."""
    is_wrapped = (
        f"schema_of_variant({extract_value(document, f'{path}[0]')}) = 'DECIMAL(1,1)'"
    )
    return f"IF({is_wrapped}, NULL, try_variant_get({document}, '$.{path}', 'array<variant>'))"


def to_text(value: str) -> str:
    """Build SQL that converts a variant to text: strings decoded, numbers verbatim, and arrays and objects as JSON."""
    has_wrapped = f"contains(string({value}), '[{_NUMBER_SENTINEL},') AND schema_of_variant({value}) != 'STRING'"
    return f"IF({has_wrapped}, {to_canonical_json(value)}, string({value}))"


def to_canonical_json(value: str) -> str:
    """Build SQL that serializes a variant to JSON with sorted keys, preserving the original text of numbers."""
    return f"regexp_replace(to_json({value}), {literal(_WRAPPED_NUMBER_PATTERN)}, '$1')"


def extract_value(document: str, path: str) -> str:
    """Build SQL that extracts the value at a dotted path: SQL null if missing, a variant null if it is JSON null."""
    return f"try_variant_get({document}, '$.{path}')"


def strict_cast(value: str, data_type: str) -> str:
    """Build SQL that casts a variant to ``data_type``, or returns null if its JSON type does not match."""
    return f"IF(schema_of_variant({value}) IN ({literals(_ACCEPTED_VARIANT_TYPES[data_type])}), try_cast({value} AS {data_type}), NULL)"


def extract_typed_columns(
    document: str, schema: dict[str, tuple[str, str]]
) -> list[str]:
    """Build one SQL expression per column in ``schema``, which maps column names to a JSON path and a data type."""
    return [
        f"{strict_cast(extract_value(document, path), data_type)} AS {name}"
        for name, (path, data_type) in schema.items()
    ]

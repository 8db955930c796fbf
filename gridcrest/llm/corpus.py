"""Shared Spark helpers for the corpus operators: document keys, intermediate tables and skew-aware joins."""

from collections.abc import Sequence
from contextlib import ExitStack
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from gridcrest.functions.literals import literals
from gridcrest.session import make_scratch_path, get_checkpoint_dir, get_parallelism
from gridcrest.sources.filesystem import temporary_folder

# Identifies documents even if ids are null or duplicated. Structs compare null fields as equal, so joins are null-safe.
DOC_KEY = "named_struct('doc_id', bigint(doc_id), 'text_hash', xxhash64(text))"

# A key is salted if it has more than HOT_ROWS rows and is among the MAX_HOT_KEYS most frequent keys.
HOT_ROWS = 2000
MAX_HOT_KEYS = 1000

MAX_BROADCAST_ROWS = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_key`` and ``text``, so that input columns cannot collide with an operator's internal ones."""
    return docs.selectExpr(f"{DOC_KEY} AS doc_key", "string(text) AS text")


def lower_ascii(text: str) -> str:
    """Return a SQL expression that lowercases only A-Z, using the much faster ``lower`` when the text is all ASCII."""
    translate_expr = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(octet_length({text}) = length({text}), lower({text}), {translate_expr})"


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. This truncates lineage, so shuffle files can be deleted at once."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared storage, so it is computed once, survives executor loss and has a known size."""
    return _materialize(df, make_scratch_path(df.sparkSession, "corpus"))


class Workspace(ExitStack):
    """Context manager for intermediate tables in shared storage, which are deleted on exit."""

    def table(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        return _materialize(
            df, self.enter_context(temporary_folder(spark, get_checkpoint_dir(spark)))
        )


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Hint a narrow, materialized table for a broadcast join up to ``max_rows`` rows, or a sort-merge join otherwise."""
    return table.hint("broadcast" if table.count() <= max_rows else "merge")


def hot_key_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Join facts to a materialized lookup table, salting hot keys. ``size`` names its column of fact counts per key.

    Fact rows with a hot key are salted by input partition id, and only the lookup rows for hot keys are replicated. An
    unsalted key has at most ``HOT_ROWS`` fact rows or ``1 / MAX_HOT_KEYS`` of the total.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    frequent_keys = (
        lookup.filter(f"{size} > {HOT_ROWS}")
        .selectExpr(f"{key_hash} AS key_hash", size)
        .distinct()
    )
    hot_hashes = [
        row.key_hash
        for row in frequent_keys.orderBy(desc(size), "key_hash")
        .limit(MAX_HOT_KEYS)
        .collect()
    ]
    if not hot_hashes:
        return facts.join(lookup, list(keys), how)
    n_salts_expr = f"IF({key_hash} IN ({literals(hot_hashes)}), {get_parallelism(facts.sparkSession)}, 1)"
    salted_facts = facts.selectExpr(
        "*", f"spark_partition_id() % {n_salts_expr} AS _salt"
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {n_salts_expr} - 1)) AS _salt"
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Like :func:`hot_key_join`, but broadcast a narrow lookup of up to ``max_rows`` rows to avoid shuffling facts."""
    if lookup.count() <= max_rows:
        return facts.join(lookup.hint("broadcast"), list(keys), how)
    return hot_key_join(facts, lookup, keys, size, how)

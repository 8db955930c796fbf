"""DataFrame helpers used throughout the library."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampNTZType

from gridcrest.functions.calendar import epoch_seconds
from gridcrest.functions.literals import Value, literals
from gridcrest.session import get_parallelism
from gridcrest.skew import HOT_KEY_FRACTION, Summarizer

# Maximum size of a Bloom filter in 64-bit words, regardless of the number of keys.
_SIEVE_WORDS = 1 << 20


def group_and_aggregate(
    df: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``, both given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_values(df: DataFrame, name: str, values: Iterable[Value]) -> DataFrame:
    """Repeat every row for each value of a fixed parameter grid, so that a sweep runs as one job rather than a loop."""
    return df.selectExpr("*", f"explode(array({literals(values)})) AS {name}")


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark plans this as a window group limit on both sides of the shuffle: each task emits at most one row per key, so
    a key with many versions or duplicates does not cause skew.
    """
    ranked_df = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS _place",
    )
    return ranked_df.where("_place = 1").drop("_place")


def with_columns_no_pushdown(df: DataFrame, **column_exprs: str) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown on them.

    A filter on an ordinary column is pushed below the projection, which re-evaluates the expression for every
    reference. A filter on a generator's output is not pushed down, while filters on other columns still reach the scan.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in column_exprs.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def repartition_for_compute(df: DataFrame, *keys: str, waves: int = 1) -> DataFrame:
    """Repartition by keys across all cores, ahead of compute-heavy work on a small input.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce such work into very few tasks. ``waves``
    is the number of tasks per core; using several balances long-running work.
    """
    return df.repartition(waves * get_parallelism(df.sparkSession), *keys)


def pack_hours(df: DataFrame, *value_cols: str) -> DataFrame:
    """Pack hourly rows into one row per UTC day and combination of the other columns, to cut shuffle and sort cost.

    ``ts_utc`` becomes the timestamp minus its hour component, ``hours`` is a bitmask of the hours present, and each of
    ``value_cols`` becomes an array indexed by hour. Duplicate hours keep the minimum value.
    """
    hour_expr = (
        f"coalesce(int(pmod({epoch_seconds('ts_utc')}, 86400) DIV 3600), 0) AS hour"
    )
    with_hour_df = df.selectExpr("*", hour_expr).withColumn(
        "ts_utc", F.expr("ts_utc - CAST(hour AS INTERVAL HOUR)")
    )
    pivot_template = ", ".join(
        f"min({{0}}) FILTER (WHERE hour = {hour})" for hour in range(24)
    )
    array_exprs = [
        f"array({pivot_template.format(column)}) AS {column}" for column in value_cols
    ]
    return group_and_aggregate(
        with_hour_df,
        df.drop(*value_cols).columns,
        "bit_or(shiftleft(1, hour)) AS hours",
        *array_exprs,
    )


def unpack_hours(days: DataFrame, *value_cols: str) -> DataFrame:
    """Expand the output of ``pack_hours`` back into hourly rows. A null array yields null for every hour."""
    hourly_df = cross_join_values(days, "hour", range(24)).where(
        "getbit(hours, hour) = 1"
    )
    column_exprs = {"ts_utc": "ts_utc + CAST(hour AS INTERVAL HOUR)"} | {
        column: f"{column}[hour]" for column in value_cols
    }
    return hourly_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).drop("hour", "hours")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    summary: Summarizer | None = None,
) -> DataFrame:
    """Join a fact table, which may be heavily skewed on the first join key, to a lookup table with few rows per key.

    If the lookup table is within the session's broadcast threshold, Spark broadcasts it and the fact table is not
    shuffled. Otherwise, the join is salted.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(lookup_df, list(keys), how)
    return salted_join(fact_df, lookup_df, keys, how, summary)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    summary: Summarizer | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot values of the first join key to spread their rows across tasks.

    Hot values come from the ``summary`` stored with the fact table, or else from a scan of that column. Their fact
    rows are salted by source partition id, which also spreads exact duplicates, and only their lookup rows are
    replicated. AQE alone is not enough: it measures skew in compressed bytes, and duplicates compress to almost
    nothing.
    """
    hot_values = (
        summary().hot_values()
        if summary
        else fact_df.freqItems([keys[0]], HOT_KEY_FRACTION).first()[0]
    )
    num_salts = f"IF({keys[0]} IN ({literals(hot_values or [None])}), {get_parallelism(fact_df.sparkSession)}, 1)"
    salted_df = fact_df.selectExpr("*", f"spark_partition_id() % {num_salts} AS _salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _bloom_filter_rows(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Return the rows that may match a key (``left_semi``), or those that definitely match none (``left_anti``).

    Each key sets one bit in a bounded-size Bloom filter, which is broadcast, so ``df`` is not shuffled. Timestamps are
    hashed by date, which keeps the filter sparse. Hash collisions only cause false positives.
    """
    same_type_fields = [
        field
        for field in keys_df.schema
        if field.dataType == df.schema[field.name].dataType
    ]
    hash_inputs = [
        f"date({field.name})" if field.dataType == TimestampNTZType() else field.name
        for field in same_type_fields
    ]
    hash_expr = f"xxhash64({', '.join(['0', *hash_inputs])}) AS _hash"
    word_index = f"(_hash & {_SIEVE_WORDS - 1})"
    bit_mask = "shiftleft(1L, int(shiftrightunsigned(_hash, 58)))"
    bloom_df = group_and_aggregate(
        keys_df.selectExpr(hash_expr),
        [f"{word_index} AS _word"],
        f"bit_or({bit_mask}) AS _bits",
    )
    is_bit_set = F.expr(f"{word_index} = _word AND (_bits & {bit_mask}) != 0")
    return (
        df.selectExpr("*", hash_expr)
        .join(bloom_df.hint("broadcast"), is_bit_set, how)
        .drop("_hash")
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of ``semi_join_keys`` without shuffling ``df``. Follow with an exact join to drop false positives."""
    return (
        df.join(keys_df, keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else _bloom_filter_rows(df, keys_df, "left_semi")
    )


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join on all columns of ``keys_df``. Above the broadcast threshold, only Bloom filter matches are shuffled."""
    candidates_df = (
        df if fits_broadcast(keys_df) else _bloom_filter_rows(df, keys_df, "left_semi")
    )
    return candidates_df.join(keys_df, keys_df.columns, "left_semi")


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join_keys`` excludes. May scan a stored table twice, which is cheaper than a shuffle."""
    if fits_broadcast(keys_df):
        return df.join(keys_df, keys_df.columns, "left_anti").select(df.columns)
    unmatched_df = _bloom_filter_rows(df, keys_df, "left_anti")
    candidates_df = _bloom_filter_rows(df, keys_df, "left_semi")
    return union_by_name(
        unmatched_df, candidates_df.join(keys_df, keys_df.columns, "left_anti")
    )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], list[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group, returning the key columns followed by ``schema``. Each group must fit in memory."""
    output_schema = StructType(
        [df.schema[key] for key in keys] + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_group(key, group):
        key_values = {name: value.as_py() for name, value in zip(keys, key)}
        return pa.Table.from_pylist(
            [record | key_values for record in func(group)], arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(process_group, output_schema)

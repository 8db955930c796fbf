"""Bucketed Parquet folders, which can be joined or aggregated on the bucket column without a shuffle.

Spark reads bucketing metadata only from its catalog, so a folder is registered as an external table just long enough
to write it or to plan its scan. Dropping the table does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridcrest.functions.literals import literal
from gridcrest.sources.filesystem import qualified_path


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.gridcrest_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(
    df: DataFrame,
    folder: str,
    bucket_column: str,
    n_buckets: int,
    order: Sequence[str],
    **options: str,
) -> None:
    """Write a new folder with one sorted file per bucket. Input that is already partitioned this way is not shuffled."""
    spark = df.sparkSession
    writer = (
        df.repartition(n_buckets, bucket_column)
        .write.bucketBy(n_buckets, bucket_column)
        .sortBy(*order)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=qualified_path(spark, folder), **options
        )


def read_buckets(
    spark: SparkSession, folder: str, schema: str, bucket_column: str, n_buckets: int
) -> DataFrame:
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({bucket_column}) INTO {n_buckets} BUCKETS
                LOCATION {literal(qualified_path(spark, folder))}"""
        )
        return spark.table(table_name)

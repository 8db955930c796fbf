"""Helpers for starting streaming queries and replaying historical data through them."""

import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridcrest.functions.calendar import epoch_seconds
from gridcrest.session import materialize
from gridcrest.sources import filesystem

REPLAY_BATCHES = 3


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"5 minutes"``; without one, process the available data and stop.

    ``process_batch`` receives each micro-batch and a batch number that is stable across retries. Spark's batch IDs
    restart at 0 for every new checkpoint, so the number's upper 32 bits come from a hash of the checkpoint metadata.
    """

    def process_with_batch_no(batch_df: DataFrame, batch_id: int) -> None:
        checkpoint_metadata = filesystem.read_text(
            batch_df.sparkSession, f"{checkpoint}/metadata"
        )
        process_batch(
            batch_df, zlib.crc32(checkpoint_metadata.encode()) >> 1 << 32 | batch_id
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_with_batch_no)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Split a DataFrame into consecutive batches of similar size by arrival time, which must not be null."""
    arrival_seconds = epoch_seconds(arrival_col)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.selectExpr(f"{arrival_seconds} AS arrival").approxQuantile(
            "arrival", probabilities, 0.01
        )
        if probabilities
        else []
    )
    for lower, upper in pairwise([-(2**62), *sorted(set(map(int, boundaries))), 2**62]):
        yield df.filter(f"{arrival_seconds} > {lower} AND {arrival_seconds} <= {upper}")


def replay(
    df: DataFrame,
    arrival_col: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    work_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job's live tables by replaying historical rows in arrival order.

    ``start_query`` takes a stream and a checkpoint, and is restarted from that checkpoint after each batch is written.
    The stream's input and checkpoint persist in ``work_dir``, so a later replay sends only the rows added since.
    """
    spark = df.sparkSession
    input_dir = f"{work_dir}/arrivals"
    if filesystem.exists(spark, input_dir):
        df = materialize(df.exceptAll(spark.read.schema(df.schema).parquet(input_dir)))
    for batch_df in split_by_arrival_time(df, arrival_col, num_batches):
        batch_df.write.mode("append").parquet(input_dir)
        start_query(
            spark.readStream.schema(df.schema).parquet(input_dir),
            f"{work_dir}/checkpoint",
        ).awaitTermination()

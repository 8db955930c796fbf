"""Simulate executor loss in a local session by dropping completed shuffle output while a job still needs it."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Event

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister the first map task's output once for each new shuffle, forcing Spark to recompute it.

    The other map outputs are kept, so the result changes if the retried task partitions its rows differently. Yields
    the IDs of the affected shuffles.
    """
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffle_statuses = tracker.shuffleStatuses()
    stop_event = Event()
    affected_ids = set()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, shuffle_statuses.keys().mkString(" ").split()))

    def drop_map_outputs(preexisting_ids: set[int]) -> None:
        while not stop_event.wait(0.002):
            for shuffle_id in get_shuffle_ids() - preexisting_ids - affected_ids:
                # A shuffle may have been cleaned up since it was listed, or have no tasks at all.
                with suppress(Py4JJavaError, IndexError):
                    if map_status := shuffle_statuses.apply(shuffle_id).mapStatuses()[
                        0
                    ]:
                        tracker.unregisterMapOutput(
                            shuffle_id, 0, map_status.location()
                        )
                        affected_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs, get_shuffle_ids())
        try:
            yield affected_ids
        finally:
            stop_event.set()
        future.result()

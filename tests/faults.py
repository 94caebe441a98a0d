"""Fault injection that simulates executor loss in a running local Spark session."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event


@contextmanager
def losing_shuffle_files(spark):
    """Unregister the map outputs written so far, once for each shuffle created within the block.

    Yields the IDs of the affected shuffles. Spark must rerun the tasks that wrote those outputs.
    """
    sc = spark.sparkContext._jsc.sc()
    shuffle_statuses = sc.env().mapOutputTracker().shuffleStatuses()
    baseline_id = sc.newShuffleId()
    affected_ids = set()
    stop_event = Event()

    def drop_map_outputs():
        while not stop_event.wait(0.01):
            for shuffle_id in (
                set(map(int, shuffle_statuses.keys().mkString(" ").split()))
                - affected_ids
            ):
                status = shuffle_id > baseline_id and shuffle_statuses.get(shuffle_id)
                if (
                    status
                    and status.isDefined()
                    and status.get().numAvailableMapOutputs()
                ):
                    status.get().removeOutputsOnExecutor(sc.env().executorId())
                    affected_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield affected_ids
        finally:
            stop_event.set()
        future.result()

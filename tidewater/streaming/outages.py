"""Sensors that fall silent: an alarm while the silence lasts, and the list of all outages.

Each sensor keeps its first and last reading, its outages and a timer in Spark's state store. The
timer raises the alarm when the feed's clock, the latest reading of any sensor, has passed the
last reading by more than the allowed silence. A reading that arrives late can shorten, split or
cancel an outage, so the outages are published as changes and the newest one of each counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewater.sources import schemas
from tidewater.streaming.runner import batch_folder, parquet_feed, read_batches, rocksdb_state, run_available

HOUR_MS = 3_600_000
OPEN, OVER, CANCELLED, SEEN = "open", "over", "cancelled", "seen"
CHANGES = schemas.table(sensor_id="long", last_seen_ms="long", back_ms="long", state="string", change="long")


class OutageWatch(StatefulProcessor):
    """One sensor's outages, changed by its readings in whatever order they come."""

    def __init__(self, silence_ms: int):
        self.silence_ms = silence_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # settled: end of the latest outage; no later reading can lie within one.
        self.span = handle.getValueState("span", "first long, last long, settled long, alarmed boolean, change long")
        self.outages = handle.getMapState("outages", "last_seen long", "back long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for part in rows:
            yield self._changes(key[0], self._take(np.unique(part["epoch_ms"].to_numpy())))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        first, last, settled, alarmed, change = self.span.get()
        if alarmed or expiredTimerInfo.getExpiryTimeInMs() != last + self.silence_ms + 1:
            return
        self.span.update((first, last, settled, True, change))
        yield self._changes(key[0], [(last, None, OPEN)])

    def _take(self, times: np.ndarray) -> list[tuple]:
        """Brings the state up to date with some readings and returns what changed."""
        changes = []
        if self.span.exists():
            first, last, settled, alarmed, change = self.span.get()
            changes += self._between(times[times < first], None, first)
            if (times[(times > first) & (times < last)] < settled).any():
                for (seen,), (back,) in list(self.outages.iterator()):
                    inside = times[(times > seen) & (times < back)]
                    if len(inside):
                        self.outages.removeKey((seen,))
                        changes += [(seen, None, CANCELLED), *self._between(inside, seen, back)]
            later = times[times > last]
            if len(later):
                self.handle.deleteTimer(last + self.silence_ms + 1)
                changes += [(last, None, CANCELLED)] * bool(alarmed) + self._between(later, last, None)
                alarmed = False
        else:
            first, last, settled, alarmed, change = int(times[0]), int(times[0]) - 1, int(times[0]), False, 0
            changes += self._between(times, None, None)
        ends = [back for _, back, state in changes if state == OVER]
        if times[-1] > last:
            self.handle.registerTimer(int(times[-1]) + self.silence_ms + 1)
        last = max(last, int(times[-1]))
        self.span.update((min(first, int(times[0])), last, max([settled, *ends]), alarmed, change + len(changes) + 1))
        return [*changes, (last, None, SEEN)]

    def _between(self, times: np.ndarray, seen: int | None, back: int | None) -> list[tuple]:
        """The outages among neighbouring readings, kept in the state."""
        if not len(times):
            return []
        edges = [[t] for t in (seen, back) if t is not None]
        line = np.sort(np.concatenate([times, *edges]).astype(np.int64))
        found = [(int(line[i]), int(line[i + 1]), OVER) for i in np.flatnonzero(np.diff(line) > self.silence_ms)]
        for last_seen, next_seen, _ in found:
            self.outages.updateValue((last_seen,), (next_seen,))
        return found

    def _changes(self, sensor: int, changes: list[tuple]) -> pd.DataFrame:
        first, last, settled, alarmed, change = self.span.get()
        self.span.update((first, last, settled, alarmed, change + len(changes)))
        frame = pd.DataFrame(changes, columns=["last_seen_ms", "back_ms", "state"])
        return frame.assign(sensor_id=sensor, back_ms=frame["back_ms"].astype("Int64"), change=range(change, change + len(changes)))[CHANGES.fieldNames()]


def run_outage_watch(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint_dir: str,
                     silence_ms: int = HOUR_MS, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch a folder of readings and publish every outage and every change to one."""
    readings = parquet_feed(spark, feed_dir, schemas.SENSOR_READINGS, max_files_per_trigger)
    # Only the clock follows the watermark. Without its time column no reading is too late.
    clocked = (readings.withColumn("at", F.timestamp_millis("epoch_ms")).withWatermark("at", "0 seconds")
               .select("sensor_id", "epoch_ms"))
    changes = clocked.groupBy("sensor_id").transformWithStateInPandas(
        OutageWatch(silence_ms), outputStructType=CHANGES, outputMode="Update", timeMode="EventTime")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(batch_folder(output_dir, batch_id))

    with rocksdb_state(spark):
        return run_available(changes.writeStream.outputMode("update").foreachBatch(publish), checkpoint_dir)


def outages(spark: SparkSession, output_dir: str) -> DataFrame:
    """All outages known so far; ``back_ms`` is null while one lasts, and ``silent_ms`` then goes
    up to the latest reading of any sensor."""
    changes = read_batches(spark, output_dir, CHANGES)
    clock = changes.agg(F.max("last_seen_ms").alias("clock"))
    newest = (changes.where(F.col("state") != SEEN).groupBy("sensor_id", "last_seen_ms")
              .agg(F.max_by(F.struct("back_ms", "state"), "change").alias("o")).where(F.col("o.state") != CANCELLED))
    return newest.crossJoin(F.broadcast(clock)).select(
        "sensor_id", "last_seen_ms", "o.back_ms", (F.coalesce("o.back_ms", "clock") - F.col("last_seen_ms")).alias("silent_ms"))


# The same result in DuckDB, for the default silence.
OUTAGES_SQL = f"""
WITH r AS (
  SELECT sensor_id, epoch_ms, lead(epoch_ms) OVER (PARTITION BY sensor_id ORDER BY epoch_ms) AS back_ms,
         max(epoch_ms) OVER () AS clock
  FROM sensor_readings
)
SELECT sensor_id, epoch_ms AS last_seen_ms, back_ms, coalesce(back_ms, clock) - epoch_ms AS silent_ms
FROM r WHERE coalesce(back_ms, clock) - epoch_ms > {HOUR_MS}
"""

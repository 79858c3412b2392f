import os

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.streaming.keyed_state import KeyedState, buckets_of

TOTALS = StructType([StructField("key", LongType()), StructField("total", LongType())])


def test_a_micro_batch_touches_only_the_buckets_of_its_keys(spark, scratch_dir):
    state, key, sums = KeyedState(spark, scratch_dir + "/totals", TOTALS), F.col("key"), {}
    read = []
    for batch_id, keys in enumerate([range(200), [3], [3, 4], [], [900]]):
        state.seed()
        rows = spark.createDataFrame([(k, 1) for k in keys], TOTALS)
        for attempt in range(2):  # the second one replays the first
            buckets = buckets_of(rows, key)
            before = state.before(batch_id, buckets)
            merged = before.unionByName(rows).groupBy("key").agg(F.sum("total").alias("total"))
            state.replace(batch_id, buckets, merged, key)
        read.append(len(before.inputFiles()) if batch_id and keys else 0)
        for k in keys:
            sums[k] = sums.get(k, 0) + 1
        assert {r.key: r.total for r in state.latest().collect()} == sums
    assert read[1:] == [1, 2, 0, 1]
    assert {r.key for r in state.latest(buckets_of(rows, key)).collect()} >= {900}
    written = [d for d, _, _ in os.walk(scratch_dir + "/totals/rows/_batch_id=1") if "_bucket=" in d]
    assert len(written) == 2  # one bucket in each attempt

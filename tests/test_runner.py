"""Micro-batch folders: a replayed batch supersedes its earlier attempt."""

from tidewater.streaming.runner import BATCH_COL, batch_folder, latest_values, read_batches


def test_replayed_batch_supersedes_earlier_attempt(spark, scratch_dir):
    out = f"{scratch_dir}/log"
    spark.createDataFrame([("a", 1)], "k string, n long").write.parquet(batch_folder(out, 0))
    spark.createDataFrame([("a", 2), ("b", 1)], "k string, n long").write.parquet(batch_folder(out, 1))
    # batch 1 is replayed after a stop, with the same content
    spark.createDataFrame([("a", 2), ("b", 1)], "k string, n long").write.parquet(batch_folder(out, 1))
    rows = sorted((r[BATCH_COL], r.k, r.n) for r in read_batches(spark, out).collect())
    assert rows == [(0, "a", 1), (1, "a", 2), (1, "b", 1)]
    assert sorted(tuple(r) for r in latest_values(spark, out, ["k"]).collect()) == [("a", 2), ("b", 1)]


def test_empty_batches_read_as_empty_with_a_schema(spark, scratch_dir):
    from pyspark.sql.types import LongType, StructField, StructType
    out = f"{scratch_dir}/empty"
    schema = StructType([StructField("n", LongType())])
    spark.createDataFrame([], schema).write.parquet(batch_folder(out, 0))
    assert read_batches(spark, out, schema).count() == 0

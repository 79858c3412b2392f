"""How many documents hold each line, as levels of sorted runs that later jobs add to.

A run has one row per line hash, in buckets of the hash and sorted within them. So a new batch
meets all earlier runs in merge joins that neither shuffle nor sort them. Lines that are known to
be common leave the batch; the rest becomes a run of its own. Once a level has enough runs, they
are compacted into one run of the next level.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HASH = ["h1", "h2"]
RUN = "h1 bigint, h2 bigint, docs bigint, common boolean"
INDEX = "version long, buckets int, levels array<array<string>>"
RUNS_PER_LEVEL = 4


class LineRuns:
    """The runs kept under ``runs_dir``, a shared folder; a new one starts without any.

    ``add`` takes the lines of new documents: ``h1``, ``h2`` and ``docs``, one row per line hash.
    ``common`` is the table of line hashes that at least ``min_docs`` documents hold, over all
    batches of all jobs. ``min_docs`` has to stay the same for a folder. One job may add at a time.
    A job that fails while it adds leaves the runs as they were.
    """

    def __init__(self, spark: SparkSession, runs_dir: str, min_docs: int, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark, self.runs_dir, self.min_docs, self.runs_per_level = spark, runs_dir, min_docs, runs_per_level
        self._record(0, int(spark.conf.get("spark.sql.shuffle.partitions")), [[]])
        last = spark.read.schema(INDEX).parquet(f"{runs_dir}/index").agg(
            F.max(F.struct("version", "buckets", "levels")).alias("last")).first().last
        self.version, self.buckets, self.levels = last.version, last.buckets, last.levels

    def add(self, lines: DataFrame) -> None:
        fresh = lines.repartition(self.buckets, *HASH).select(*HASH, "docs", F.col("docs").alias("total"))
        for run in self._runs():
            known = run.select(*HASH, F.col("docs").alias("earlier"), "common").hint("merge")
            fresh = (fresh.join(known, HASH, "left").where("common IS NULL OR NOT common")
                     .select(*HASH, "docs", (F.col("total") + F.coalesce("earlier", F.lit(0))).alias("total")))
        levels = [list(level) for level in self.levels]
        levels[0].append(self._write(fresh.select(*HASH, "docs", (F.col("total") >= self.min_docs).alias("common"))))
        for number, level in enumerate(levels):
            if len(level) < self.runs_per_level:
                break
            if number + 1 == len(levels):
                levels.append([])
            levels[number + 1].append(self._write(self._compacted(level)))
            levels[number] = []
        self._record(self.version + 1, self.buckets, levels)
        self.version, self.levels = self.version + 1, levels

    def common(self) -> DataFrame:
        """A line becomes common in one run only, so no hash comes twice."""
        return self._rows([run for level in self.levels for run in level]).where("common").select(*HASH)

    def _compacted(self, level: list[str]) -> DataFrame:
        # A union of bucketed tables would claim their buckets and then not keep to them.
        return self._rows(level).repartition(self.buckets, *HASH).groupBy(*HASH).agg(
            F.sum("docs").alias("docs"), F.bool_or("common").alias("common"))

    def _rows(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], RUN)
        return self.spark.read.schema(RUN).parquet(*[f"{self.runs_dir}/{run}" for run in runs])

    def _runs(self) -> list[DataFrame]:
        return [self._open(run) for level in self.levels for run in level]

    def _write(self, rows: DataFrame) -> str:
        run, name = uuid.uuid4().hex, f"line_run_{uuid.uuid4().hex}"
        with _sorted_buckets(self.spark):
            (rows.write.bucketBy(self.buckets, *HASH).sortBy(*HASH).format("parquet")
             .option("path", f"{self.runs_dir}/{run}").saveAsTable(name))
        self.spark.sql(f"DROP TABLE {name}")
        return run

    def _open(self, run: str) -> DataFrame:
        """Only a table has buckets. It leaves the catalog at once; its files stay."""
        name, folder = f"line_run_{uuid.uuid4().hex}", f"{self.runs_dir}/{run}".replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {name} ({RUN}) USING parquet CLUSTERED BY (h1, h2) SORTED BY (h1, h2) "
                       f"INTO {self.buckets} BUCKETS LOCATION '{folder}'")
        table = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return table

    def _record(self, version: int, buckets: int, levels: list[list[str]]) -> None:
        entry = F.from_json(F.lit(json.dumps({"version": version, "buckets": buckets, "levels": levels})), INDEX)
        (self.spark.range(1, numPartitions=1).select(entry.alias("entry")).select("entry.*")
         .write.mode("append").parquet(f"{self.runs_dir}/index"))


@contextmanager
def _sorted_buckets(spark: SparkSession) -> Iterator[None]:
    """Within, Spark relies on the order of buckets that are one file each."""
    name = "spark.sql.legacy.bucketedTableScan.outputOrdering"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)

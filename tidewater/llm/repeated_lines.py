"""Lines that many documents share, found with levelled sorted runs of line hashes.

Documents arrive in batches. Each batch counts its own lines, merges them with the runs kept so
far, drops those known to be common and adds the rest as a new run. The runs can be kept, so that
a growing corpus never recounts its past.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.line_runs import HASH, LineRuns
from tidewater.llm.storage import fresh_name, small_side, stored, text_of, with_row_key
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

MIN_DOCUMENTS = 10
BATCHES = 8
# Line numbers sent to every task at most, where a row's key counts as several.
MAX_BROADCAST_LINES = 10_000_000
ROW_KEY_COST = 10

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """A line without blanks around it and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, UPPER.lower())


def _hashed(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("line"), key).alias("h2")]


def drop_common_lines(docs: DataFrame, text_col: str = "text", min_docs: int = MIN_DOCUMENTS,
                      batches: int = BATCHES, runs_dir: str | None = None) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` rows hold, in any row.

    All columns stay; ``text_col`` holds the lines that are left, joined by line feeds, and
    ``n_lines`` and ``n_dropped`` (with underscores appended where taken) count lines before
    and dropped. Lines are compared by ``line_key``; blank lines are never common. A null or
    empty text is one empty line. Every row counts as a document, also with a null or
    repeated id. A table without rows gives no rows.

    With ``runs_dir``, a shared folder, the documents of earlier calls with that folder count too,
    and those of this call are added to them. Pass each document once.
    """
    columns = docs.columns
    n_lines, n_dropped = fresh_name(docs, "n_lines"), fresh_name(docs, "n_dropped")
    keyed, row = with_row_key(docs)
    lines = F.split(text_of(text_col), "\n", -1)
    keys = F.transform(lines, line_key)

    batch = F.pmod(F.xxhash64(row), F.lit(batches)).alias("batch")
    counts = stored(
        keyed.select(batch, F.explode(F.array_distinct(keys)).alias("key")).where("key != ''")
        .select("batch", *_hashed(F.col("key")))
        .groupBy("batch", *HASH).agg(F.count("*").alias("docs")), "line_batches", partition_by=("batch",))
    runs = LineRuns(docs.sparkSession, runs_dir or run_folder(docs.sparkSession, "line_runs"), min_docs)
    for number in range(batches):
        runs.add(counts.where(F.col("batch") == number).select(*HASH, "docs"))
    common = stored(runs.common(), "common_lines")

    places = (keyed.select(F.col(row).alias("at"), F.posexplode(keys).alias("line", "key")).where("key != ''")
              .select("at", "line", *_hashed(F.col("key")))
              .join(small_side(common), HASH, "left_semi")
              .groupBy("at").agg(F.sort_array(F.collect_list("line")).alias("drops")))
    # While the places of all dropped lines fit in memory, no text has to move.
    places = stored(places, "dropped_lines")
    dropped = places.agg(F.sum(F.size("drops") + ROW_KEY_COST)).first()[0] or 0
    places = F.broadcast(places) if dropped <= MAX_BROADCAST_LINES else places
    joined = keyed.join(places, keyed[row] == places["at"], "left")
    drops = F.coalesce(places["drops"], F.array().cast("array<int>"))
    return joined.select(
        *[_kept_text(lines, drops).alias(c) if c == text_col else keyed[c] for c in columns],
        F.size(lines).cast("long").alias(n_lines), F.size(drops).cast("long").alias(n_dropped))


def _kept_text(lines: Column, drops: Column) -> Column:
    """The stretches of lines between dropped ones, joined again."""
    def start(i: Column) -> Column:
        return F.when(i == 0, F.lit(0)).otherwise(F.get(drops, i - 1) + 1)

    def stretches(line: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(drops)), lambda i: F.slice(
            line, start(i) + 1, F.coalesce(F.get(drops, i), F.size(line)) - start(i))))

    return F.array_join(F.transform(F.array(lines), stretches)[0], "\n")


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of lines, how many were dropped, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

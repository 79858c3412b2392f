"""Groups of equal texts, found by progressively finer keys.

Texts that share their length with no other cannot have a copy, nor can those that share
length and beginning with no other. Only the texts left after both steps are hashed in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import small_side, stored, text_of
from tidewater.sources.tables import read_table

PREFIX_CHARS = 256


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: id, ``carry`` columns, ``keep_id``, ``group_size``, ``kept``.

    Texts are compared byte by byte, as they are; a null text equals an empty one. The row
    with the largest id of a group stays. Where that id is repeated within the group, one of
    its rows stays; null ids stay only in groups without any other. A table without rows
    gives no rows.
    """
    rows = docs.select(F.struct(id_col, *carry).alias("doc"), text_of(text_col).alias("text"))
    rows = rows.withColumn("n_bytes", F.octet_length("text"))
    shared_length = stored(rows.groupBy("n_bytes").count().where("count > 1").select("n_bytes"), "exact_lengths")

    beginning = F.xxhash64(F.left("text", F.lit(PREFIX_CHARS)))
    begun = (rows.join(small_side(shared_length), "n_bytes", "left_semi")
             .groupBy("n_bytes", beginning.alias("beginning")).count()
             .where("count > 1").select("n_bytes", "beginning", F.lit(True).alias("open")))
    shared_beginning = stored(begun, "exact_beginnings")

    # Only rows still open are hashed in full; the others have no copy.
    hashed = stored(
        rows.withColumn("beginning", beginning)
        .join(small_side(shared_beginning), ["n_bytes", "beginning"], "left")
        .select("doc", F.when(F.col("open"), F.sha2("text", 256)).alias("digest"),
                F.monotonically_increasing_id().alias("row")), "exact_digests")
    ranked = F.struct(F.col(f"doc.{id_col}").isNotNull().alias("has_id"), F.col(f"doc.{id_col}").alias("id"), "row")
    groups = stored(hashed.where("digest IS NOT NULL").groupBy("digest")
                    .agg(F.max(ranked).alias("best"), F.count("*").alias("copies")).where("copies > 1"), "exact_groups")
    return (hashed.join(small_side(groups), "digest", "left")
            .select("doc.*",
                    F.when(F.col("best").isNull(), F.col(f"doc.{id_col}")).otherwise(F.col("best.id")).alias("keep_id"),
                    F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept")))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of each document stays, with the digest of its text."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(text_of("text"), 256))
    return exact_copies(docs, carry=("text_sha256",)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

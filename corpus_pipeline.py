"""Cleans a table of documents and packs it into training sequences.

Each stage reads what the one before it wrote, so every stage can be inspected, and a failed run
that was given a folder goes on from its last finished stage. Stages take ``(spark, docs, tables_dir)``; all but the last
return documents with the columns they got.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.exact_copies import exact_copies
from tidewater.llm.languages import UNDETERMINED, language_of, learn_languages
from tidewater.llm.near_copies import near_copies
from tidewater.llm.packing import pack_documents
from tidewater.llm.secrets import redacted, secret_spans
from tidewater.llm.storage import small_side, stored, with_row_key
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

# A text that scores less than this part of the median of its language is not prose.
MIN_PART_OF_USUAL_SCORE = 0.25


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go.

    Languages differ in how much of a text their common letter sequences cover, so a text is
    held against the labelled ones of its language. Without any, all texts with letters stay.
    """
    filters = learn_languages(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    keyed, row = with_row_key(docs)
    # Stored, so that each text is identified once.
    found = stored(keyed.select(F.col(row).alias("at"), F.col("lang").cast("string").alias("label"),
                                language_of(spark, F.col("text"), filters).alias("found")).select("at", "label", "found.*"), "languages")
    usual = (found.where((F.col("lang") != UNDETERMINED) & F.col("label").isNotNull())
             .groupBy("label").agg((F.percentile_approx("score", 0.5) * MIN_PART_OF_USUAL_SCORE).alias("least")))
    judged = found.withColumn("label", F.coalesce("label", "lang")).join(small_side(stored(usual, "usual_scores")), "label", "left")
    prose = (F.col("lang") != UNDETERMINED) & (F.col("score") >= F.col("least"))
    gone = stored(judged.where(~F.coalesce(prose, F.lit(False))).select(F.col("at").alias(row)), "other_texts")
    return keyed.join(small_side(gone), row, "left_anti").select(*docs.columns)


def _without_copies(docs: DataFrame, find_copies) -> DataFrame:
    keyed, row = with_row_key(docs)
    copies = stored(find_copies(keyed, carry=(row,)).where("NOT kept").select(row), "copies")
    return keyed.join(small_side(copies), row, "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return _without_copies(docs, exact_copies)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return _without_copies(docs, near_copies)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    keyed, row = with_row_key(docs)
    spans = F.concat("base", "linked").alias("spans")
    found = stored(secret_spans(keyed, carry=(row,)).select(F.col(row).alias("at"), spans).where(F.size("spans") > 0), "spans")
    marked = keyed.join(small_side(found), keyed[row] == found["at"])
    marked = marked.withColumn("text", redacted(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        marked = marked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    # Only texts with secrets pass through Python.
    clean = keyed.join(small_side(found.select(F.col("at").alias(row))), row, "left_anti")
    return clean.select(*docs.columns).unionByName(marked.select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the documents of ``tables_dir``, each stored under ``folder``.

    Without one, a new folder under the checkpoint folder is taken. With the folder of an
    earlier run, its finished stages are read and the others run.
    """
    folder = folder or run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        finished = _finished(spark, f"{folder}/{name}")
        if finished is None:
            finished = f"{folder}/{name}/{uuid.uuid4().hex}"
            stage(spark, docs, tables_dir).write.parquet(finished)
        docs = spark.read.parquet(finished)
    return docs


def _finished(spark: SparkSession, folder: str) -> str | None:
    """The attempt under ``folder`` that was written to its end, if any."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return found[0].getPath().getParent().toString() if found else None

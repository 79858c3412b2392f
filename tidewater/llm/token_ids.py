"""Byte-level BPE token ids of a corpus, each distinct word encoded once.

Texts are split into words, and blocks of texts are kept as numbers of the block's distinct
words. The distinct words of all blocks are shuffled so that equal ones meet, encoded, and
their ids go back to the blocks, where every text is put together again by position.
"""

from __future__ import annotations

import base64
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tidewater.llm.storage import text_of
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

# How this vocabulary splits texts into words.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_WORDS = 400_000
BLOCK_TOKENS = 6_000_000
BLOCKS = "block long, docs array<{id}>, counts binary, words array<array<string>>, numbers binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """A ``.tiktoken`` file: one token per line, its bytes in base 64 and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _blocks(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """Blocks of texts. A block's words are numbered group by group, where the group of a word
    is the same in all blocks."""
    import regex
    from pyspark import TaskContext

    word, part, blocks = regex.compile(WORD), TaskContext.get().partitionId(), 0
    known: dict[str, int] = {}
    docs: list[pa.Array] = []
    numbers: list[np.ndarray] = []

    def one(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    def block() -> pa.RecordBatch:
        group = np.fromiter((zlib.crc32(w.encode()) % groups for w in known), np.int64, len(known))
        order = np.argsort(group, kind="stable")
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order))
        words = pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(np.bincount(group, minlength=groups))), pa.int32()),
            pa.array(list(known), pa.string()).take(pa.array(order)))
        packed = pa.compress(place[np.concatenate(numbers)], codec="zstd", asbytes=True)
        counts = np.array([len(n) for n in numbers], dtype=np.int64).tobytes()
        return pa.RecordBatch.from_arrays(
            [pa.array([part << 32 | blocks]), one(pa.concat_arrays(docs)), pa.array([counts]), one(words), pa.array([packed])],
            ["block", "docs", "counts", "words", "numbers"])

    size = 0
    for batch in batches:
        ids, done = batch.column(0), 0
        for row, text in enumerate(batch.column(1)):
            found = word.findall(text.as_py())
            numbers.append(np.fromiter((known.setdefault(w, len(known)) for w in found), np.uint32, len(found)))
            size += len(found)
            if len(known) >= BLOCK_WORDS or size >= BLOCK_TOKENS:
                docs.append(ids[done:row + 1])
                yield block()
                known, docs, numbers, done, size, blocks = {}, [], [], row + 1, 0, blocks + 1
        if done < batch.num_rows:
            docs.append(ids[done:])
    if numbers:
        yield block()


def token_ids(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``token_ids``, as encoding the whole text gives.

    Special tokens are ordinary text. Null and empty texts have no tokens. Null and repeated
    ids keep their rows. A table without rows gives no rows.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    id_type = rows.schema["id"].dataType
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = _bucketed(rows.mapInArrow(lambda batches: _blocks(batches, buckets), BLOCKS.format(id=id_type.simpleString())),
                       "block", buckets)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of every group of words. Equal words are all in one task, which encodes them once."""
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=WORD, mergeable_ranks=vocabulary.value, special_tokens={})
        encoded: dict[str, bytes] = {}
        group = None
        for batch in batches:
            for row in range(batch.num_rows):
                # The groups of a task come one after another, and each has its own words.
                if group != (group := batch.column(1)[row].as_py()):
                    encoded = {}
                words = batch.column(2)[row].as_py()
                for w in words:
                    if w not in encoded:
                        encoded[w] = np.array(encoding.encode_ordinary(w), np.uint32).tobytes()
                ids = [encoded[w] for w in words]
                sizes = np.array([len(i) // 4 for i in ids], np.uint16 if max(map(len, ids)) < 1 << 18 else np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i)[row:row + 1] for i in range(2)],
                     *[pa.array([pa.compress(p, codec="zstd", asbytes=True)]) for p in (sizes, b"".join(ids))],
                     pa.array([len(ids)]), pa.array([sizes.nbytes]), pa.array([4 * int(sizes.sum())])],
                    ["block", "word_group", "sizes", "ids", "n", "size_bytes", "id_bytes"])

    answer = "word_group int, sizes binary, ids binary, n long, size_bytes long, id_bytes long"
    words = (blocks.select("block", F.posexplode("words").alias("word_group", "words")).where(F.size("words") > 0)
             .repartition("word_group").sortWithinPartitions("word_group").mapInArrow(encode, f"block long, {answer}"))
    # Dealt as the blocks are, so neither side moves again for the join.
    answers = (words.repartition(buckets, "block").groupBy("block")
               .agg(F.array_sort(F.collect_list(F.struct(*words.columns[1:]))).alias("answers")))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs_, counts, packed, found = (batch.column(i)[row] for i in range(4))
                ends = np.cumsum(np.frombuffer(counts.as_py(), np.int64))
                numbers = np.frombuffer(pa.decompress(packed.as_py(), 4 * int(ends[-1]), "zstd", asbytes=True), np.uint32)
                sizes, flat = _word_table(found.as_py())
                for first in range(0, len(ends), 500):
                    last = min(first + 500, len(ends))
                    part = numbers[ends[first - 1] if first else 0:ends[last - 1]]
                    stops = np.append(0, np.cumsum(sizes[part]))[ends[first:last] - (ends[first - 1] if first else 0)]
                    lists = pa.ListArray.from_arrays(pa.array(np.append(0, stops), pa.int32()), pa.array(_gather(flat, sizes, part)))
                    yield pa.RecordBatch.from_arrays([docs_.values[first:last], lists], ["id", "token_ids"])

    schema = StructType([rows.schema["id"], StructField("token_ids", ArrayType(IntegerType()))])
    return (blocks.select("block", "docs", "counts", "numbers").join(answers, "block", "left")
            .select("docs", "counts", "numbers", "answers").mapInArrow(assemble, schema).withColumnRenamed("id", id_col))


def _bucketed(df: DataFrame, column: str, buckets: int) -> DataFrame:
    """``df`` stored in buckets of ``column``: a later join by it leaves these rows in place.

    Only a table has buckets. It leaves the catalog once it is read; its files stay."""
    spark = df.sparkSession
    name = f"blocks_{uuid.uuid4().hex}"
    (df.write.bucketBy(buckets, column).option("compression", "zstd").option("path", run_folder(spark, "token_blocks"))
     .format("parquet").saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def _gather(flat: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The ids of the words in ``rows``, end to end."""
    starts, taken = np.cumsum(sizes) - sizes, sizes[rows]
    ends = np.cumsum(taken)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(starts[rows] - ends + taken, taken)]


def _word_table(answers: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """The number of ids of each word of a block, and the ids of all its words in order."""
    sizes, ids = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
    for a in answers or []:
        kind = np.uint16 if a["size_bytes"] == 2 * a["n"] else np.uint32
        sizes.append(np.frombuffer(pa.decompress(a["sizes"], a["size_bytes"], "zstd", asbytes=True), kind).astype(np.int64))
        ids.append(np.frombuffer(pa.decompress(a["ids"], a["id_bytes"], "zstd", asbytes=True), np.int32))
    return np.concatenate(sizes), np.concatenate(ids)


def decoded(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of a column of token-id arrays, looked up in the table of token bytes."""
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("binary")
    def look_up(lists):
        return lists.map(lambda found: b"".join(map(shared.value.__getitem__, found.tolist())))

    return look_up(ids)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests of its ids and bytes."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    encoded = token_ids(docs, ranks)
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2(decoded(spark, F.col("token_ids"), ranks), 256).alias("decoded_sha256"))

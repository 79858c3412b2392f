"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Both tokenizers cut the same bytes. Where tokens of both end together, they part the text into
groups, and the tokens within a group stand for each other. To label the groups, every token
points to the overlapping token that reaches farthest right; replacing each pointer by the
pointer of its target, again and again, leads all tokens of a group to its last one.

How many documents link a pair of ids is counted per block of texts first, so what is shuffled
are the distinct pairs of each block. The counts go back to the blocks the same way.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewater.llm.storage import stored, text_of
from tidewater.llm.text_arrays import text_slices
from tidewater.llm.token_ids import WORD, read_ranks
from tidewater.sources.tables import read_table

SLICE_CHARS = 2_000_000
BLOCK_LINKS = 3_000_000
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
BLOCKS = "block long, docs array<{id}>, counts binary, groups array<string>, links binary, pairs array<long>, holders array<long>"


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, numbered from 0, for two lists of tokens given by where they end.
    Both cover the same bytes and every token has some."""
    over_a = np.searchsorted(b_ends, a_ends)
    target = np.concatenate([
        np.where(b_ends[over_a] > a_ends, len(a_ends) + over_a, np.arange(len(a_ends))),
        np.searchsorted(a_ends, b_ends)]) if len(a_ends) else np.empty(0, np.int64)
    while not np.array_equal(further := target[target], target):
        target = further
    last = np.zeros(len(a_ends), dtype=bool)
    last[target] = True
    group = (np.cumsum(last) - 1)[target]
    return group[:len(a_ends)], group[len(a_ends):]


def linked_pairs(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray,
                 b_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair, times) for each distinct pair of ids in a group, ``pair`` being a * b_size + b.

    Ids that a group repeats are counted before they are paired."""
    groups = int(a_group[-1]) + 1 if len(a_group) else 0
    a_width = int(a.max(initial=0)) + 1
    a_keys, a_times = np.unique(a_group * a_width + a, return_counts=True)
    b_keys, b_times = np.unique(b_group * b_size + b, return_counts=True)
    b_count = np.bincount(b_keys // b_size, minlength=groups)
    of = a_keys // a_width
    partners = b_count[of]
    left = np.repeat(np.arange(len(a_keys)), partners)
    right = (np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
             + np.repeat((np.cumsum(b_count) - b_count)[of], partners))
    return of[left], (a_keys % a_width)[left] * b_size + (b_keys % b_size)[right], a_times[left] * b_times[right]


class TokenPairs:
    """Two tokenizers, and the texts' tokens aligned."""

    def __init__(self, ranks: dict[bytes, int], piece_model: bytes):
        import sentencepiece
        import tiktoken

        self.words = tiktoken.Encoding("ranks", pat_str=WORD, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.b_size = self.pieces.get_piece_size()
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_bytes[rank] = token
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b_size)]
        self.a_length, self.b_length = (np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes))
        # Each id as text, followed by the mark for "more to come" or "last of its side".
        self.marked = np.array([f"{i}{mark}" for size, end in ((len(self.a_bytes), "|"), (self.b_size, ";"))
                                for i in range(size) for mark in (",", end)], dtype=object)

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.pieces.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(number) else piece.replace("▁", " ").encode()

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both tokenizers' ids of each text after a space. A text that either of them does not
        give back byte for byte has none."""
        none = np.empty(0, np.int64)
        a_ids, b_ids = [none] * len(texts), [none] * len(texts)
        for i, (text, b) in enumerate(zip(texts, self.pieces.encode(texts, num_threads=1))):
            whole = (" " + text).encode()
            if text and b"".join(map(self.b_bytes.__getitem__, b)) == whole:
                a = self.words.encode_ordinary(" " + text)
                if b"".join(map(self.a_bytes.__getitem__, a)) == whole:
                    a_ids[i], b_ids[i] = np.array(a, np.int64), np.array(b, np.int64)
        return a_ids, b_ids

    def aligned(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text: its counts and its groups as text; then the distinct pairs of all texts with
        how often each is linked, and how many pairs there are up to the end of each text."""
        a_ids, b_ids = self.tokens(texts)
        a, b = np.concatenate(a_ids), np.concatenate(b_ids)
        a_group, b_group = align(np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b]))
        a_stops, b_stops = (np.cumsum(list(map(len, ids))) for ids in (a_ids, b_ids))
        group_stops = np.append(0, a_group + 1)[a_stops]

        group, pair, times = linked_pairs(a, b, a_group, b_group, self.b_size)
        text = np.searchsorted(group_stops, group, side="right")
        keys, at = np.unique(text << 40 | pair, return_inverse=True)
        n_links = np.bincount(text, times, len(texts)).astype(np.int64)
        counts = np.column_stack([np.diff(s, prepend=0) for s in (a_stops, b_stops, group_stops)] + [n_links])

        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (a_group, b_group))
        marked = np.empty(len(a) + len(b), dtype=object)
        marked[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = self.marked[2 * a + last_a]
        marked[np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")] = self.marked[2 * (len(self.a_bytes) + b) + last_b]
        parts, stops = marked.tolist(), np.append(0, a_stops + b_stops)
        groups = ["".join(parts[i:j])[:-1] for i, j in zip(stops, stops[1:])]
        return (counts, groups, keys & ((1 << 40) - 1), np.bincount(at, times).astype(np.int64),
                np.searchsorted(keys >> 40, np.arange(len(texts)), side="right"))


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(values.astype(np.int64).tobytes(), codec="zstd", asbytes=True)


def _blocks(batches: Iterator[pa.RecordBatch], tokenizers: TokenPairs, digest: bool) -> Iterator[pa.RecordBatch]:
    """Blocks of texts with their groups, and their links as places in the block's list of pairs."""
    from pyspark import TaskContext

    part, blocks = TaskContext.get().partitionId(), 0
    held: list[tuple] = []

    def one(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    def block() -> pa.RecordBatch:
        docs, counts, groups, found, times, sizes = zip(*held)
        pairs, place, holders = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        counts = np.column_stack([np.concatenate(counts), np.concatenate(sizes)])
        links = np.concatenate([place, np.concatenate(times)])
        return pa.RecordBatch.from_arrays(
            [pa.array([part << 32 | blocks]), one(pa.concat_arrays(docs)), pa.array([_pack(counts.ravel())]),
             one(pa.array(sum(groups, []), pa.string())), pa.array([_pack(links)]), one(pa.array(pairs)), one(pa.array(holders))],
            ["block", "docs", "counts", "groups", "links", "pairs", "holders"])

    for batch in batches:
        texts = batch.column(1).to_pylist()
        for first, last in text_slices(texts, SLICE_CHARS):
            counts, groups, pairs, times, stops = tokenizers.aligned(texts[first:last])
            if digest:
                groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            held.append((batch.column(0)[first:last], counts, groups, pairs, times, np.diff(stops, prepend=0)))
            if sum(len(h[3]) for h in held) >= BLOCK_LINKS:
                yield block()
                held, blocks = [], blocks + 1
    if held:
        yield block()


def _rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each block, their links summed up with the corpus-wide counts."""
    for batch in batches:
        for row in range(batch.num_rows):
            docs, packed, groups, links, n_pairs, answers = (batch.column(i)[row] for i in range(6))
            counts = np.frombuffer(pa.decompress(packed.as_py(), 40 * len(docs), "zstd", asbytes=True), np.int64).reshape(-1, 5)
            stops = np.append(0, np.cumsum(counts[:, 4]))
            place, times = np.frombuffer(pa.decompress(links.as_py(), 16 * int(stops[-1]), "zstd", asbytes=True), np.int64).reshape(2, -1)
            known, best = np.zeros(n_pairs.as_py(), np.int64), np.zeros(n_pairs.as_py(), bool)
            if answers.is_valid:
                at = answers.values.field("place").to_numpy()
                known[at], best[at] = answers.values.field("n").to_numpy(), answers.values.field("best").to_numpy(zero_copy_only=False)
            sums = [np.diff(np.append(0, np.cumsum(times * x[place]))[stops]) for x in (best, known)]
            yield pa.RecordBatch.from_arrays(
                [docs.values, *[pa.array(c) for c in (*counts.T[:4], *sums)], groups.values],
                ["id", *COUNTS, "n_best", "count_sum", "groups"])


def token_alignment(docs: DataFrame, ranks: dict[bytes, int], piece_model: bytes, id_col: str = "doc_id",
                    text_col: str = "text", digest: bool = False) -> DataFrame:
    """One row per input row: its id and how the tokens of tokenizers A and B match in its text.

    A is a byte-level vocabulary (``ranks``), B a sentencepiece model. Both read the text after a
    space. ``groups`` lists the ids of each group, as ``a1,a2|b1;a3|b2,b3``, or with ``digest`` its
    SHA-256. ``n_links`` counts the pairs of tokens within groups. Of these, ``n_best`` counts those
    whose pair of ids is linked in as many documents as any pair of their A id, and ``count_sum``
    adds up in how many documents each pair is linked. Every row counts as a document.

    Null and empty texts and those that a tokenizer changes have no tokens: zeros and an empty
    ``groups``. Null and repeated ids keep their rows. A table without rows gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, piece_model))
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    id_type = rows.schema["id"].dataType
    blocks = stored(rows.mapInArrow(lambda batches: _blocks(batches, TokenPairs(*shared.value), digest),
                                    BLOCKS.format(id=id_type.simpleString())), "aligned_tokens")

    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "p")).select("block", "place", "p.*")
    counts = stored(pairs.groupBy("pairs").agg(F.sum("holders").alias("n")), "token_pairs")
    a_id = F.expr(f"pairs div {_piece_count(piece_model)}")
    top = counts.groupBy(a_id.alias("a")).agg(F.max("n").alias("top"))
    # One row per id of the vocabulary at most.
    rated = counts.withColumn("a", a_id).join(F.broadcast(top), "a").select("pairs", "n", (F.col("n") == F.col("top")).alias("best"))
    answers = (pairs.select("block", "place", "pairs").join(rated, "pairs").groupBy("block")
               .agg(F.collect_list(F.struct("place", "n", "best")).alias("answers")))
    schema = StructType([rows.schema["id"], *[StructField(c, LongType()) for c in (*COUNTS, "n_best", "count_sum")],
                         StructField("groups", StringType())])
    return (blocks.select("block", "docs", "counts", "groups", "links", F.size("pairs").alias("n_pairs")).join(answers, "block", "left")
            .drop("block").mapInArrow(_rated, schema).withColumnRenamed("id", id_col))


def _piece_count(piece_model: bytes) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        piece_model = file.read()
    # The ranks hold the same vocabulary as byte_bpe_50k.json.
    ranks = read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    found = token_alignment(read_table(spark, tables_dir, "documents", "doc_id", "text"), ranks, piece_model, digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")

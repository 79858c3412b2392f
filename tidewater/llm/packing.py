"""Packing tokenized documents into fixed-length training sequences.

Documents longer than a sequence are first cut into full windows. The remaining pieces are
packed best-fit decreasing: longest first, each into the open window with the least room
that still holds it, found with a segment tree indexed by remaining room.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tidewater.llm.storage import stored, text_of
from tidewater.llm.text_arrays import split_pieces, text_slices
from tidewater.sources.tables import read_table

WINDOW = 2048
END_OF_TEXT = 1
PIECES_PER_GROUP = 200_000
MAX_CACHED_WORDS = 600_000
WORDS_PER_LINE = 64
CHARS_AT_ONCE = 700_000


class WordIds:
    """Token ids of word pieces, each piece encoded once while it stays in the cache."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._clear()

    def _clear(self) -> None:
        self.place: dict[bytes, int] = {}
        self.ids, self.starts = array("i"), array("q", [0])

    def places(self, words: list[bytes]) -> np.ndarray:
        """Row numbers of ``words``, which are in UTF-8, in the cache."""
        if len(self.place) > MAX_CACHED_WORDS:
            self._clear()
        new = [w for w in words if w not in self.place]
        for at in range(0, len(new), 4096):
            self._encode(new[at:at + 4096])
        return np.fromiter(map(self.place.__getitem__, words), dtype=np.int64, count=len(words))

    def _encode(self, words: list[bytes]) -> None:
        """Adds ``words`` to the cache. Those of letters are encoded a line at a time, which takes
        half the time, and told apart by the tokens that end a word."""
        texts = [w.decode("utf-8", "replace") for w in words]
        single = [i for i, text in enumerate(texts) if not text.isalpha()]
        letters = [i for i, text in enumerate(texts) if text.isalpha()]
        lines = [letters[at:at + WORDS_PER_LINE] for at in range(0, len(letters), WORDS_PER_LINE)]
        for line, ids in zip(lines, self._ids([" ".join([texts[i] for i in line]) for line in lines])):
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(line):
                self._add([words[i] for i in line], ids, ends)
            else:  # normalisation has split a word
                single += line
        for i, ids in zip(single, self._ids([texts[i] for i in single])):
            self._add([words[i]], ids, np.array([len(ids)]))

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(found.ids, np.int32)

    def _add(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.starts.frombytes((ends + len(self.ids)).astype(np.int64).tobytes())
        self.ids.frombytes(ids.tobytes())

    def spread(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all the rows in ``places``, end to end, and where each row's end."""
        starts = np.frombuffer(self.starts, np.int64)
        sizes = (starts[1:] - starts[:-1])[places]
        ends = np.cumsum(sizes)
        if not len(ends) or not ends[-1]:
            return np.empty(0, np.int32), ends
        return np.frombuffer(self.ids, np.int32)[np.arange(ends[-1]) + np.repeat(starts[places] - ends + sizes, sizes)], ends


def token_ids(texts: list[str], words: WordIds) -> Iterator[np.ndarray]:
    """The token ids of each text, in order."""
    for first, last in text_slices(texts):
        codes, unique, text_ends = split_pieces(texts[first:last])
        flat, ends = words.spread(words.places(unique)[codes])
        stops = np.where(text_ends > 0, ends[np.maximum(text_ends, 1) - 1] if len(ends) else 0, 0)
        yield from np.split(flat, stops[:-1])


def ids_checksum(ids: np.ndarray) -> int:
    """CRC-32 over the ids as little-endian 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4", copy=False).tobytes())


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                     window: int = WINDOW, end_id: int = END_OF_TEXT) -> DataFrame:
    """Each document's token ids and an end id, cut into full windows and a remainder.

    One row per piece: the document's id, ``start`` (its ids before the piece), ``length``,
    ``ids_crc32`` over the ids as little-endian 32-bit numbers, ``doc_tokens``, and the
    ``token_ids`` themselves. A null or empty text is its end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    names = ["start", "length", "ids_crc32", "doc_tokens"]
    fields = [rows.schema["id"], *[StructField(n, LongType()) for n in names],
              StructField("token_ids", ArrayType(IntegerType()))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(shared.value)  # goes with the task: later steps run in the same process
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, last in text_slices(texts, CHARS_AT_ONCE):
                rows_of, found, kept = [], [], []
                for row, ids in enumerate(token_ids(texts[first:last], words), first):
                    ids = np.append(ids, end_id).astype("<u4")
                    kept.append(ids)
                    for start in range(0, len(ids), window):
                        piece = ids[start:start + window]
                        rows_of.append(row)
                        found.append((start, len(piece), ids_checksum(piece), len(ids)))
                columns = np.array(found, dtype=np.int64)
                ends = np.append(0, np.cumsum(columns[:, 1])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows_of, pa.int64())), *[pa.array(columns[:, i]) for i in range(4)],
                     pa.ListArray.from_arrays(ends, np.concatenate(kept).astype(np.int32))], ["id", *names, "token_ids"])

    return rows.mapInArrow(cut, StructType(fields)).withColumnRenamed("id", id_col)


class OpenWindows:
    """Windows by remaining room. A tree node is set while any room below it is taken."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.full = [False] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(self.leaves)]

    def put(self, room: int, number: int) -> None:
        self.at[room].append(number)
        node = room + self.leaves
        while node and not self.full[node]:
            self.full[node] = True
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """The window with the least room of at least ``length``, as (room, number)."""
        node = length + self.leaves
        if not self.full[node]:
            # Up to the nearest ancestor with open windows to the right, then down leftmost.
            while node > 1 and (node & 1 or not self.full[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.full[2 * node] else 2 * node + 1
        room = node - self.leaves
        number = self.at[room].pop()
        if not self.at[room]:
            self.full[node] = False
            while node > 1 and not (self.full[node] or self.full[node ^ 1]):
                node >>= 1
                self.full[node] = False
        return room, number


def best_fit_decreasing(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """For each length (1 to ``window``), its window's number and its offset there."""
    numbers, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    windows, opened = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        found = windows.take(length)
        if found is None:
            found, opened = (window, opened), opened + 1
        room, number = found
        numbers[i], offsets[i] = number, window - room
        if room > length:
            windows.put(room - length, number)
    return numbers, offsets


def pack(pieces: DataFrame, length_col: str = "length", window: int = WINDOW,
         pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: packed windows without gaps or overlaps.

    Pieces are dealt at random into groups of about ``pieces_per_group``, each packed by one
    task, so padding stays that of a large group while no task grows with the corpus.
    Every length must be 1 to ``window``. A table without rows gives no rows. A group is held
    in memory, so ``pieces`` should have narrow rows: keys and lengths, not token ids.
    """
    groups = max(1, -(-pieces.count() // pieces_per_group))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    dealt = F.pmod(F.xxhash64(*pieces.columns), F.lit(groups))

    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        numbers, offsets = best_fit_decreasing(group[length_col].to_numpy(), window)
        return group.assign(sequence_id=(int(key[0]) << 32) + numbers, offset=offsets)

    return pieces.groupBy(dealt.alias("dealt")).applyInPandas(fill, schema)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document went, with a checksum of the token ids stored there."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    checksum = F.pandas_udf(lambda pieces: pieces.map(ids_checksum), "long")
    return pack_documents(docs, tokenizer_dir).withColumn("ids_crc32", checksum("token_ids")).drop("token_ids")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` tokenized with the word-level vocabulary of ``tokenizer_dir`` (default: the
    folder named by TOKENIZER_DIR) and packed into sequences of 2048 tokens.

    One row per piece, with its ``token_ids`` and their place: a sequence is the ids of its
    pieces in the order of ``offset``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        pieces = tokenized_pieces(docs, file.read())
    pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "token_pieces")
    # Stored, because packing a group again could place equal lengths in another order.
    places = stored(pack(pieces.select("piece", "length")).drop("length"), "token_places")
    # Hashing the narrow places spares a sort of the token ids.
    return pieces.join(places.hint("shuffle_hash"), "piece").drop("piece")

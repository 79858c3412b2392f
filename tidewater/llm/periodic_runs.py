"""Stretches of a text that say the same words over and over.

A word of such a stretch comes again in every period. So a text is split at the words that are
too rare between two splits to belong to one, and the pieces again, until every word left is
frequent in its piece. Few texts keep any. What is left is scanned for the lags at which it
repeats: each sequence of 8, 16, 32, ... words is compared with its next occurrence, and lags of
up to the sequence's length are runs when they hold for long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.llm.storage import text_of

MIN_WORDS = 24
MIN_PERIODS = 3
FIRST_SEQUENCE = MIN_WORDS // MIN_PERIODS
SLICE_BYTES = 8_000_000
RUNS = "runs array<struct<start:long,length:long,period:long>>"

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def split_words(data: np.ndarray, text_ends: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of UTF-8 texts that lie end to end in ``data``, and how many there are up to
    the end of each text."""
    letter = ~SPACES[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[0] = edge[text_ends] = True
    starts = np.flatnonzero(letter & (edge[:-1] | ~np.append(False, letter[:-1])))
    ends = np.flatnonzero(letter & (edge[1:] | ~np.append(letter[1:], False))) + 1
    offsets = np.append(np.column_stack([starts, ends]).ravel(), len(data)).astype(np.int64)
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), 2 * len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pieces.take(pa.array(np.arange(0, 2 * len(starts), 2))), np.searchsorted(starts, text_ends)


def frequent_words(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The ``places`` whose words can belong to a run.

    ``words`` are numbers. Places one apart are neighbours. Segments between words that were
    taken out are counted again only while they change.
    """
    settled = []
    while len(places):
        segment = np.cumsum(np.append(0, np.diff(places) != 1))
        _, word, counts = np.unique(segment * (int(words.max()) + 1) + words, return_inverse=True, return_counts=True)
        keep = (counts[word] >= MIN_PERIODS) & (np.bincount(segment)[segment] >= MIN_WORDS)
        changed = (np.bincount(segment, ~keep) > 0)[segment]
        settled.append(places[~changed])
        places, words = places[keep & changed], words[keep & changed]
    return np.sort(np.concatenate([np.empty(0, np.int64), *settled]))


def _sequences(names: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the sequences of twice ``width`` words, and where those start that come more than once."""
    at = at[at + width < len(names)]
    at = at[names[at + width] >= 0]
    _, name, counts = np.unique(names[at] * len(names) + names[at + width], return_inverse=True, return_counts=True)
    again = counts[name] > 1
    at, found = at[again], np.full(len(names), -1, dtype=np.int64)
    found[at] = name[again]
    return found, at


def find_runs(words: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """All maximal runs as rows of (text, start, length, period), ordered by text, start and period.

    Take a run of period q and a sequence of at least q of its words: the sequence comes again
    q words on and no sooner, or the run would have a smaller period. So the starts of such
    sequences that share a lag lie side by side, and their number gives the run's length.
    """
    text = np.repeat(np.arange(len(text_ends)), np.diff(text_ends, prepend=0))
    places = np.arange(len(words)) + text  # a gap after each text keeps neighbours apart
    names = np.full(len(words) + len(text_ends), -1, dtype=np.int64)
    at = frequent_words(words, places)
    names[at] = words[at - text[np.searchsorted(places, at)]]
    width, runs = 1, [np.empty((0, 3), np.int64)]
    while len(at):
        if width >= FIRST_SEQUENCE:
            order = np.argsort(names[at], kind="stable")
            here, following = at[order[:-1]], at[order[1:]]
            lag = np.where(names[here] == names[following], following - here, 0)
            wanted = (lag > (width // 2 if width > FIRST_SEQUENCE else 0)) & (lag <= width)
            by_place = np.argsort(here[wanted])
            start, lag = here[wanted][by_place], lag[wanted][by_place]
            first = np.flatnonzero(np.append(True, (np.diff(start) != 1) | (np.diff(lag) != 0))) if len(start) else start
            length = np.diff(np.append(first, len(start))) - 1 + width + lag[first]
            found = np.column_stack([start[first], length, lag[first]])
            runs.append(found[length >= np.maximum(MIN_WORDS, MIN_PERIODS * lag[first])])
        names, at = _sequences(names, at, width)
        width *= 2
    found = np.concatenate(runs)
    owner = text[np.searchsorted(places, found[:, 0])]
    found[:, 0] -= owner + np.append(0, text_ends)[owner]
    return np.column_stack([owner, found])[np.lexsort((found[:, 2], found[:, 0], owner))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
            part = data[offsets[row]:offsets[last]]
            words, text_ends = split_words(part, offsets[row + 1:last + 1] - offsets[row])
            runs = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), text_ends)
            begin = np.append(0, text_ends)[runs[:, 0]] + runs[:, 1]
            depth = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(depth, begin + runs[:, 3], 1)
            np.add.at(depth, begin + runs[:, 2], -1)
            kept = np.cumsum(depth)[:-1] == 0
            ends = np.append(0, np.append(0, np.cumsum(kept))[text_ends])
            lists = pa.LargeListArray.from_arrays(pa.array(ends), words.filter(pa.array(kept)))
            run_ends = np.searchsorted(runs[:, 0], np.arange(last - row + 1)).astype(np.int32)
            fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, last - row), pa.ListArray.from_arrays(pa.array(run_ends), fields),
                 pc.binary_join(lists, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())],
                ["id", "runs", "collapsed"])
            row = last


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``runs`` and ``collapsed``.

    A run is a stretch of consecutive words in which words ``period`` apart are equal, that no
    neighbouring word extends, of at least 24 words and three periods. ``runs`` holds (start,
    length, period) in words, by start and period. ``collapsed`` is the text with only the first
    period of each run left, its words joined by single spaces. Words are what ASCII white space
    separates, compared as they are.

    A null text is an empty one and has no words. Null and repeated ids keep their rows. A table
    without rows gives no rows. A text is held in memory whole, however long it is.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    runs = StructType.fromDDL(RUNS)["runs"]
    schema = StructType([rows.schema["id"], runs, StructField("collapsed", StringType())])
    return rows.mapInArrow(_collapse, schema).withColumnRenamed("id", id_col)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one that repeats most often, and digests of all runs
    and of the collapsed text."""
    found = periodic_runs(docs)
    # Dividing is exact enough to order runs: texts are far shorter than 10 ** 8 words.
    top = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *[F.col(f"top.{c}") for c in ("start", "length", "period")],
        F.floor(F.expr("1000 * top.length div top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

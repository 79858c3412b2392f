"""The language of a text, from filters that know which languages use a letter sequence.

Each learned language has a set of three-letter sequences common in it. All the sets share
one Bloom filter whose cells hold one bit per language, so a lookup returns every language
that uses a sequence. A text's language is the one that knows most of its sequences, after
taking away the hits that the filter's false positives explain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import text_of
from tidewater.llm.text_arrays import code_points, is_letter, text_slices
from tidewater.sources.tables import read_table

UNDETERMINED = "und"
# A sequence belongs to a language when it makes up at least this share of the language's
# text. So a language has at most 20,000 sequences, however large the corpus.
MIN_SHARE = 1 / 20_000
CELLS = 1 << 18
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SLICE = 1_000_000


def letter_sequences(text: str) -> Iterator[np.ndarray]:
    """Three-letter sequences of lower-cased words with a space at each end, as numbers.
    Long texts come in slices. A text without letters has none."""
    for at in range(0, len(text), SLICE):
        codes = code_points(text[at:at + SLICE].lower())
        letter = is_letter(codes) == 1
        if letter.any():
            codes = np.concatenate([[32], np.where(letter, codes, 32), [32]]).astype(np.int64)
            codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
            yield codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]


class LanguageFilters:
    """One Bloom filter for all languages, its cells split into one bit per language."""

    def __init__(self, languages: list[str], known: list[tuple[str, int]]):
        self.languages = languages
        groups = max(1, -(-len(languages) // 64))
        self.cells = np.zeros((groups, CELLS), dtype=np.uint64)
        bit = {name: divmod(i, 64) for i, name in enumerate(languages)}
        for name in languages:
            group, place = bit[name]
            sequences = np.array([s for owner, s in known if owner == name], dtype=np.int64)
            for cell in self._cells_of(sequences):
                np.bitwise_or.at(self.cells[group], cell, np.uint64(1 << place))
        filled = np.array([(self._bit(self.cells[g], p)).mean() for g, p in bit.values()])
        self.false_hits = filled ** len(HASHES)

    @staticmethod
    def _cells_of(sequences: np.ndarray) -> list[np.ndarray]:
        mixed = sequences.astype(np.uint64)
        return [((mixed ^ (mixed >> np.uint64(29))) * np.uint64(h)) >> np.uint64(64 - 18) for h in HASHES]

    @staticmethod
    def _bit(masks: np.ndarray, place: int) -> np.ndarray:
        return (masks >> np.uint64(place)) & np.uint64(1)

    def identify(self, text: str) -> tuple[str, float]:
        """The most likely language and the share of the text's sequences it explains."""
        total, hits = 0, np.zeros(len(self.languages))
        for sequences in letter_sequences(text):
            total += len(sequences)
            first, second = self._cells_of(sequences)
            for group, cells in enumerate(self.cells):
                owners = cells[first] & cells[second]
                for place in range(min(64, len(self.languages) - 64 * group)):
                    hits[64 * group + place] += self._bit(owners, place).sum()
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        shares = np.clip((hits / total - self.false_hits) / (1 - self.false_hits), 0, 1)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for first, last in text_slices(texts, SLICE):
            for name in sorted(set(names[first:last])):
                found = [s for i in range(first, last) if names[i] == name for s in letter_sequences(texts[i])]
                if found:
                    sequences, counts = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(sequences)), pa.array(sequences), pa.array(counts)],
                        ["lang", "sequence", "n"])


def learn_languages(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text",
                    min_share: float = MIN_SHARE) -> LanguageFilters:
    """Filters learned from all rows whose language is known.

    Languages are ordered by how much text they have, which breaks ties between them. Without
    labelled letters there are no languages, and every text is undetermined.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string"), text_of(text_col))
    counts = (rows.mapInArrow(_count_sequences, "lang string, sequence long, n long")
              .groupBy("lang", "sequence").agg(F.sum("n").alias("n")))
    # At most 1 / min_share sequences per language reach the driver.
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = (counts.join(F.broadcast(totals), "lang").where(F.col("n") >= min_share * F.col("total"))
              .groupBy("lang", "total").agg(F.collect_list("sequence").alias("sequences")).collect())
    common.sort(key=lambda r: (-r.total, r.lang))
    return LanguageFilters([r.lang for r in common], [(r.lang, s) for r in common for s in r.sequences])


def language_of(spark: SparkSession, text: Column, filters: LanguageFilters) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for a text column.

    ``lang`` is a learned language, or ``und`` with score 0 for null texts and texts without
    any letter.
    """
    shared = spark.sparkContext.broadcast(filters)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.identify(t or "") for t in texts], columns=["lang", "score"])

    return identify(text)


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of all ids, fixed by their checksum, that never takes part in learning."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    filters = learn_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(spark, F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

"""Groups of nearly equal texts, by an inverted index of MinHash signatures.

A text is the set of its five-word sequences. Its signature has 128 coordinates, each the
smallest hash of the set under another function, so two texts agree in about as many
coordinates as their sets overlap. Texts are posted under the coordinate-value pairs of the
first 32. Pairs that could agree in enough of these must meet in a posting list of their
rarest values, so frequent values are skipped. For every pair that meets, the equal
coordinates of the whole signatures are counted; pairs with enough of them are confirmed on
the full sets.

Large groups of copies never become all pairs. Equal sets are one class. Each posting list
first links its members to its most typical one, which is the original where a text was
copied with changes; only what is still unconnected after that is compared with the rest of
its list. Long lists are cut into slices, which different tasks compare.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.storage import small_side, stored, text_of, with_row_key
from tidewater.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
COORDINATES = 32
# A pair at 75 % similarity agrees in fewer coordinates once in about 700,000 cases.
MIN_AGREEING = 12
# A pair that meets is worth confirming if this many of all its coordinates are equal. Four bits
# of each are compared, so one in sixteen unequal ones counts as well. A pair at 75 % similarity
# has 98 equal ones; it has fewer than the bound once in about a million cases.
COMPARED = 128
MIN_EQUAL = 74
# Members of a posting list that one task compares with the list's open members.
SLICE_MEMBERS = 500
STAR_ROUNDS = 2
# Before whole lists are compared, one bit of each of many more functions. A pair at 75 %
# similarity differs in 256 bits; it exceeds this bound about as rarely. At 60 % nearly all do.
FINE_BITS = 2048
MAX_DIFFERENT_FINE_BITS = 330
SKETCH = "n_shingles long, digest binary, signature array<int>, bits array<long>"

_random = np.random.default_rng(20240229)
_BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORDS = _random.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FUNCTIONS = _random.integers(1, 1 << 63, COMPARED, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FINE = _random.integers(1, 1 << 63, FINE_BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word sequences.

    Words are separated by ASCII white space and compared with A-Z in lower case. A shorter
    text is one sequence; a text without words has none.
    """
    data = _LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    inside = np.concatenate([[False], ~_BLANK[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.int64)
    letters = data[inside[1:-1]]
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    power = np.cumprod(np.full(lengths.max(), _BASE))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    words = _mixed(np.add.reduceat(_BYTES[letters] * power[place], first) + lengths.astype(np.uint64))
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    total = np.full(count, _BASE) * np.uint64(size)
    for i in range(size):
        total += words[i:i + count] * _WORDS[i]
    return np.unique(_mixed(total).view(np.int64))


def signature(hashes: np.ndarray) -> np.ndarray:
    values = hashes.view(np.uint64)
    return np.array([(values * f).min() >> np.uint64(33) for f in _FUNCTIONS], dtype=np.int32)


def bit_planes(coordinates: np.ndarray) -> np.ndarray:
    """The low four bits of each coordinate. Each number holds one bit of 64 coordinates; the
    four numbers of the first 64 come first."""
    groups = coordinates.astype(np.uint64).reshape(-1, 1, 64)
    bits = (groups >> np.arange(4, dtype=np.uint64)[:, None]) & np.uint64(1)
    return np.bitwise_or.reduce(bits << np.arange(64, dtype=np.uint64), axis=2).reshape(-1).view(np.int64)


def _sketch(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = shingles(text)
        if len(found):
            coordinates = signature(found)
            rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                         coordinates[:COORDINATES], bit_planes(coordinates)))
        else:
            rows.append((0, None, None, None))
    return pd.DataFrame(rows, columns=["n_shingles", "digest", "signature", "bits"])


def fine_bits(hashes: np.ndarray) -> np.ndarray:
    """One bit of the smallest hash under each of many functions, packed into 64-bit numbers."""
    values, packed = hashes.view(np.uint64), []
    for at in range(0, FINE_BITS, 64):
        least = np.full(64, np.iinfo(np.uint64).max, np.uint64)
        for first in range(0, len(values), 4096):
            np.minimum(least, (_FINE[at:at + 64, None] * values[first:first + 4096]).min(axis=1), out=least)
        packed.append(np.bitwise_or.reduce(((least >> np.uint64(33)) & np.uint64(1)) << np.arange(64, dtype=np.uint64)))
    return np.array(packed, np.uint64).view(np.int64)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            sets = [shingles(text.as_py()) for text in part.column(1)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sets, pa.list_(pa.int64())), pa.array([fine_bits(s) for s in sets], pa.list_(pa.int64()))],
                ["class", "shingles", "fine"])


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: id, ``carry`` columns, ``n_shingles``, ``component_id``, ``kept``.

    Texts are linked when at least 75 % of their joint five-word sequences are common;
    ``component_id`` is the smallest id reachable over links. One row per group is kept: that
    with this id, or one of them where the id is repeated. Null ids count only where a group
    has no other. Null texts and texts without words are linked with nothing. A table without
    rows gives no rows.
    """
    keyed, row_key = with_row_key(docs)
    sketches = stored(
        keyed.select(F.struct(id_col, *carry).alias("doc"), F.col(row_key).alias("row_key"),
                     F.pandas_udf(_sketch, SKETCH)(text_of(text_col)).alias("s")).select("doc", "row_key", "s.*"), "sketches")
    member = F.struct(F.col(f"doc.{id_col}").isNull().alias("no_id"), F.col(f"doc.{id_col}").alias("id"), "row_key")
    classes = stored(
        sketches.where("digest IS NOT NULL").groupBy("digest")
        .agg(F.min(member).alias("first"), F.min_by(F.struct("signature", "bits"), "row_key").alias("s"),
             F.max("n_shingles").alias("n"))
        .select("digest", "first", "s.*", "n")
        .withColumn("class", F.monotonically_increasing_id()), "classes")

    component = connected_components(_links(keyed, row_key, text_col, classes))
    placed = (classes.join(component, F.col("class") == F.col("node"), "left")
              .select("digest", "first", F.coalesce("component", "class").alias("component")))
    firsts = placed.groupBy("component").agg(F.min("first").alias("first"))
    by_set = stored(placed.select("digest", "component").join(firsts, "component").select("digest", "first"), "groups")
    return (sketches.join(small_side(by_set), "digest", "left")
            .select("doc.*", "n_shingles",
                    F.when(F.col("first").isNull(), F.col(f"doc.{id_col}")).otherwise(F.col("first.id")).alias("component_id"),
                    F.coalesce(F.col("first.row_key") == F.col("row_key"), F.lit(True)).alias("kept")))


def _postings(classes: DataFrame) -> DataFrame:
    """Each class under the values of its signature that could decide a match.

    In one order of all values from rare to frequent, two signatures that agree in at least
    ``MIN_AGREEING`` coordinates share one of their first ``COORDINATES - MIN_AGREEING + 1``.
    Values that no other class has come first and need no list.
    """
    values = classes.select("class", F.posexplode("signature").alias("coordinate", "value"))
    shared = stored(values.groupBy("coordinate", "value").agg(F.count("*").alias("frequency")).where("frequency > 1"),
                    "shared_values")
    met = values.join(small_side(shared), ["coordinate", "value"])
    place = F.struct("frequency", "coordinate", "value")
    # At most 32 values a class, put in order without gathering anything larger.
    ranked = (met.groupBy("class").agg(F.array_sort(F.collect_list(place)).alias("values"), F.sum("frequency").alias("typical"))
              .where(F.size("values") >= MIN_AGREEING))
    return stored(
        ranked.join(classes.select("class", "bits", "n"), "class")
        .select("class", "bits", "n", "typical", F.explode(F.slice(
            "values", F.lit(1), F.size("values") - MIN_AGREEING + 1)).alias("v"))
        .select("class", "bits", "n", "typical", "v.coordinate", "v.value",
                F.ceil(F.col("v.frequency") / SLICE_MEMBERS).cast("int").alias("slices")), "postings")


def equal_coordinates(a: str, b: str) -> Column:
    """In how many coordinates two signatures, given as bit planes, are equal."""
    def differs(i: int) -> Column:
        return F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))

    unequal = [F.bit_count(differs(i).bitwiseOR(differs(i + 1)).bitwiseOR(differs(i + 2)).bitwiseOR(differs(i + 3)))
               for i in range(0, COMPARED // 16, 4)]
    return F.lit(COMPARED) - sum(unequal, F.lit(0))


def _may_match(a: str, b: str) -> Column:
    """Whether sizes and the number of equal coordinates allow 75 % similarity."""
    near_size = F.least(f"{a}.n", f"{b}.n") * 100 >= F.greatest(f"{a}.n", f"{b}.n") * MIN_PERCENT
    return near_size & (equal_coordinates(f"{a}.bits", f"{b}.bits") >= MIN_EQUAL)


def _links(keyed: DataFrame, row_key: str, text_col: str, classes: DataFrame) -> DataFrame:
    """Links that connect the same classes as all links would."""
    postings = _postings(classes)
    place = ["coordinate", "value"]
    involved = stored(
        postings.select("class").distinct().join(classes, "class").select("class", F.col("first.row_key").alias("at")),
        "involved")
    sets = stored(
        keyed.join(small_side(involved), keyed[row_key] == involved["at"])
        .select("class", text_of(text_col)).mapInArrow(_full_sets, "class long, shingles array<long>, fine array<long>"),
        "shingle_sets")

    def confirmed(x: DataFrame, y: DataFrame, near: Column) -> DataFrame:
        # Each slice of a list's members ``x`` meets all of ``y``.
        x = x.withColumn("slice", F.pmod(F.xxhash64("class"), "slices").cast("int"))
        y = y.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        pairs = stored(
            x.alias("x").join(y.alias("y"), [*place, "slice"]).where(near)
            .select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")).distinct(),
            "near_pairs")
        common = F.size(F.array_intersect("shingles_a", "shingles_b"))
        union = F.size("shingles_a") + F.size("shingles_b") - common
        return stored(
            pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("shingles_a")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("shingles_b")), "b")
            .where(common * 100 >= union * MIN_PERCENT).select("a", "b"), "confirmed_links")

    # Every list is open at first, each member a part of its own and none the main one.
    links = None
    lists = postings.withColumns({"part": F.col("class"), "main": F.lit(-1).cast("long")})
    for _ in range(STAR_ROUNDS):
        # The most typical member outside the main part meets the whole list.
        member = F.struct("typical", "class", "bits", "n", "part", "slices")
        leaders = (lists.where("part <> main").groupBy(*place).agg(F.max(member).alias("leader")).select(*place, "leader.*"))
        found = confirmed(lists, leaders, (F.col("x.part") != F.col("y.part")) & _may_match("x", "y"))
        links = found if links is None else links.unionByName(found)
        lists = _open_lists(postings, connected_components(links))

    # What is still outside the main part of its list meets all of the list.
    apart = ((F.col("x.part") != F.col("y.part"))
             & ((F.col("x.part") == F.col("x.main")) | (F.col("x.class") < F.col("y.class"))))
    # A pair that shares several lists is taken from the first of them.
    first_shared = F.array_min(F.array_intersect("x.listed", "y.listed")) == _list_key("x.coordinate", "x.value")
    fine = F.aggregate(F.zip_with("x.fine", "y.fine", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0),
                       lambda total, n: total + n) <= MAX_DIFFERENT_FINE_BITS
    listed = postings.groupBy("class").agg(F.collect_list(_list_key(*place)).alias("listed"))
    lists = stored(lists.join(listed, "class").join(sets.select("class", "fine"), "class"), "compared_lists")
    return links.unionByName(confirmed(
        lists, lists.where("part <> main"), apart & _may_match("x", "y") & first_shared & fine))


def _list_key(coordinate: str, value: str) -> Column:
    return F.shiftleft(F.col(coordinate).cast("long"), 32).bitwiseOR(F.col(value).cast("long"))


def _open_lists(postings: DataFrame, parts: DataFrame) -> DataFrame:
    """The posting lists whose members are not all connected, with each member's part of the
    graph and the list's largest one."""
    place = ["coordinate", "value"]
    labelled = stored(postings.join(parts, F.col("class") == F.col("node"), "left")
                      .select(*postings.columns, F.coalesce("component", "class").alias("part")), "labelled_postings")
    sizes = labelled.groupBy(*place, "part").agg(F.count("*").alias("members"))
    largest = (sizes.groupBy(*place)
               .agg(F.max_by("part", F.struct("members", "part")).alias("main"), F.count("*").alias("parts"))
               .where("parts > 1").drop("parts"))
    return stored(labelled.join(largest, place), "open_postings")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(read_table(spark, tables_dir, "documents", "doc_id", "text"))

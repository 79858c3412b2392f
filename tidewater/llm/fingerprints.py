"""Document fingerprints that follow the edit distance of texts (Order MinHash).

Plain MinHash sees a text as a set, so moving its parts about leaves it unchanged. Here the
k-mers of a text (runs of three word pieces) are numbered by occurrence, the smallest two
under a hash are selected, put back in text order and hashed together. Two texts share such
a pair only if both k-mers are in both texts, as often and in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.spans import bind
from tidewater.llm.storage import stored

# Words longer than this count as several pieces, so texts without spaces have k-mers too.
PIECE = r"[^\x20\x09-\x0D]{1,8}"
SIGNATURES = 64
SIGNATURE_CHARS = 4
# A k-mer is a long: its hash, and in the low bits its position.
POSITION_BITS = 26
POSITION_MASK = (1 << POSITION_BITS) - 1


def _packed(hashed: Column, position: Column) -> Column:
    return F.shiftleft(hashed, POSITION_BITS).bitwiseOR(position.cast("long").bitwiseAND(F.lit(POSITION_MASK)))


def _hash(kmer: Column) -> Column:
    return F.shiftright(kmer, POSITION_BITS)


def _arc(kmer: Column) -> Column:
    """Which of the equal arcs of the circle of hashes a k-mer lies on, 0 to 63."""
    return (F.shiftright(kmer, 58) + SIGNATURES // 2).cast("int")


def _occurrences(kmers: Column) -> Column:
    """Per sorted k-mer, how many equal ones come before it.

    Each k-mer points to the one before it while that is equal; following the pointers of
    pointers reaches the first of a run of n in log n steps.
    """
    repeats = F.transform(kmers, lambda k, i: F.when(_hash(k) == _hash(F.get(kmers, i - 1)), i - 1).otherwise(i))

    def follow(back: Column) -> Column:
        count = F.aggregate(F.transform(back, lambda b, i: (b != i).cast("int")), F.lit(0), lambda n, x: n + x)
        steps = F.ceil(F.log2(count + 1)).cast("int")
        return bind(count, lambda n: F.when(n == 0, back).otherwise(F.aggregate(
            F.sequence(F.lit(1), F.greatest(steps, F.lit(1))), back, lambda b, _: F.transform(b, lambda j: F.get(b, j)))))

    return bind(repeats, lambda back: F.transform(follow(back), lambda first, i: i - first))


def _signatures(circle: Column) -> Column:
    """One signature per arc, from k-mers sorted by hash.

    Arc i stands for the hash order that starts where the arc starts and goes once round the
    circle. Its two smallest k-mers are the next two on the circle.
    """
    heads = F.filter(circle, lambda k, i: (i < 2) | (_arc(F.get(circle, i - 2)) != _arc(k)))

    def pair(a: Column, b: Column) -> Column:
        in_order = a.bitwiseAND(F.lit(POSITION_MASK)) <= b.bitwiseAND(F.lit(POSITION_MASK))
        hashed = F.when(in_order, F.xxhash64(_hash(a), _hash(b))).otherwise(F.xxhash64(_hash(b), _hash(a)))
        return F.lpad(F.hex(hashed.bitwiseAND(F.lit((1 << 4 * SIGNATURE_CHARS) - 1))), SIGNATURE_CHARS, "0")

    def by_arc(head: Column) -> Column:
        def from_here(k: Column, i: Column) -> Column:
            after = F.coalesce(F.get(head, i + 1), F.get(head, F.lit(0)))
            arcs = _arc(k) - F.coalesce(_arc(F.get(head, i - 1)), F.lit(-1))
            return F.array_repeat(pair(k, after), arcs)

        last_arcs = SIGNATURES - 1 - _arc(F.element_at(head, -1))
        second = F.coalesce(F.get(head, F.lit(1)), F.get(head, F.lit(0)))
        return F.concat(F.flatten(F.transform(head, from_here)), F.array_repeat(pair(F.get(head, F.lit(0)), second), last_arcs))

    return bind(heads, by_arc)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text: 64 signatures of four hexadecimal digits.

    Null texts, and texts of white space alone, have an empty fingerprint.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    kmers = bind(pieces, lambda piece: F.sort_array(F.transform(piece, lambda p, i: _packed(
        F.xxhash64(p, F.get(piece, i + 1), F.get(piece, i + 2)), i))))
    circle = bind(kmers, lambda sorted_kmers: bind(_occurrences(sorted_kmers), lambda numbers: F.sort_array(
        F.transform(sorted_kmers, lambda k, i: _packed(
            F.xxhash64(_hash(k), F.get(numbers, i)), k.bitwiseAND(F.lit(POSITION_MASK)))))))
    return bind(circle, lambda c: F.when(F.size(c) == 0, "").otherwise(F.array_join(_signatures(c), "")))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal signatures of two fingerprints, 0 to 1. Empty ones equal each other only."""
    def at(fingerprint_: Column, i: Column) -> Column:
        return F.substring(fingerprint_, i * SIGNATURE_CHARS + 1, F.lit(SIGNATURE_CHARS))

    equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(SIGNATURES - 1)), lambda i: at(a, i) == at(b, i)))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(equal / SIGNATURES)


def compared_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", revised_col: str = "revised",
                          other_col: str = "other_id", carry: tuple[str, ...] = ()) -> DataFrame:
    """Each document's fingerprint beside those of its revised text and of another document.

    One row per input row: id, ``carry`` columns, ``fingerprint``, ``revised_fingerprint``, and the
    likenesses ``near_revised`` and ``near_other``. Every text is fingerprinted once; only the
    fingerprints meet in the join with the other documents.

    Null and empty texts have empty fingerprints. Where ``other_col`` is null or no row's id,
    ``near_other`` is null; where it is the id of several rows, the smallest fingerprint counts. A
    table without rows gives no rows.
    """
    found = stored(docs.select(id_col, *carry, F.col(other_col).alias("_other"), fingerprint(F.col(text_col)).alias("fingerprint"),
                               fingerprint(F.col(revised_col)).alias("revised_fingerprint")), "fingerprints")
    others = found.groupBy(F.col(id_col).alias("_other")).agg(F.min("fingerprint").alias("_fingerprint"))
    return found.join(others, "_other", "left").select(
        id_col, *carry, "fingerprint", "revised_fingerprint",
        likeness(F.col("fingerprint"), F.col("revised_fingerprint")).alias("near_revised"),
        likeness(F.col("fingerprint"), F.col("_fingerprint")).alias("near_other"))

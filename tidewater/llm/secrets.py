"""Credentials in texts, with the parts of one credential linked.

Some secrets show on their own: an assignment to a password or token, a cloud access key id,
a long hexadecimal string. Others are ordinary-looking by themselves: a 40-character key, a
client id, a service address. Those are weak candidates, reported only when the parts that
complete a credential stand within the same stretch of text.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.spans import describe_spans, of_kind, pattern_spans
from tidewater.llm.storage import stored, text_of
from tidewater.sources.tables import read_table

KINDS = ("assign", "access", "hex")

ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?"
          r"[A-Za-z0-9+/_.=-]+")
ASSIGNED_VALUE = r"^(?i:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?([A-Za-z0-9+/_.=-]+)$"
MIN_ASSIGNED_CHARS = 12
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"[0-9a-f]{16,}+"

# Parts that say little alone. A key is mixed-case with digits and few marks, as random base64 is.
WEAK_KEY = (r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])"
            r"(?=(?:[A-Za-z0-9]*+[+/_-]){0,4}+[A-Za-z0-9]*+(?![+/_-]))"
            r"[A-Za-z0-9+/_-]{32,64}+={0,2}(?![A-Za-z0-9+/=_-])")
ID_NAME = r"(?i:client|account|access|key|user)_?(?i:id|name)[\"']?\x20*+[:=]"
WEAK_ID = r"(?<![A-Za-z0-9_])" + ID_NAME + r"\x20*+[\"']?[A-Za-z0-9@._-]{4,64}+"
SCHEME = r"(?:https?|jdbc:[a-z]{2,16}|s3a?|amqps?|redis|mongodb|postgres(?:ql)?)://"
# An address up to its query, so that its host and path are one part.
ENDPOINT = r"(?<![A-Za-z0-9])" + SCHEME + r"[^\s\"'<>?#]{4,2048}+"
# One search for all parts: where one matches, no other can, so no part completes itself.
PARTS = "|".join([ENDPOINT, WEAK_ID, ASSIGN[:-1] + "{12,}+", ACCESS, HEX, WEAK_KEY])
SCOPE_CHARS = 400


def _of_kind(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def plain_secrets(text: Column) -> Column:
    """The spans that need no company: assignments, access key ids and hexadecimal strings."""
    assigned = F.filter(pattern_spans(text, ASSIGN), lambda s: F.length(
        F.regexp_extract(s["value"], ASSIGNED_VALUE, 1)) >= MIN_ASSIGNED_CHARS)
    return F.concat(_of_kind(assigned, "assign"), _of_kind(pattern_spans(text, ACCESS), "access"),
                    _of_kind(pattern_spans(text, HEX), "hex"))


def _part_kind(value: Column) -> Column:
    """What a match of PARTS is. Assigned and hexadecimal secrets are found without company and
    only complete others here."""
    return (F.when(value.rlike(f"^{SCHEME}"), "endpoint").when(value.rlike(f"^{ID_NAME}"), "id")
            .when(value.rlike(f"^(?:{ACCESS})$"), "access").when(value.rlike(f"^(?:{ASSIGN}|{HEX})$"), "secret").otherwise("key"))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 scope_chars: int = SCOPE_CHARS, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: its id, ``base`` and ``linked`` spans, and the ``carry`` columns.

    Both are arrays of (kind, start, end) in code points. ``linked`` holds weak candidates:
    a ``key`` with an identifier or endpoint that starts at most ``scope_chars`` away, and an
    ``id`` with a key that near. Endpoints only lend support. Parts never overlap: what looks
    like a key within an address or an identifier belongs to that.

    Null and empty texts have no spans. Null and repeated ids keep their rows. A table
    without rows gives no rows.
    """
    text = text_of(text_col)
    parts = F.transform(pattern_spans(text, PARTS), lambda s: F.struct(
        _part_kind(s["value"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    # One pass over the texts; the links are found among the parts alone.
    found = stored(docs.select(
        F.struct(id_col, *carry).alias("doc"), F.monotonically_increasing_id().alias("row"),
        plain_secrets(text).alias("base"), parts.alias("parts")), "secrets")
    linked = _linked(found, scope_chars).groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("linked"))
    return (found.select("doc", "row", "base").join(linked, "row", "left")
            .select("doc.*", "base", F.coalesce(
                "linked", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("linked")))


def _linked(found: DataFrame, scope_chars: int) -> DataFrame:
    """Weak spans with a complementary part in scope.

    An interval join by text stretch: a part meets only the outermost complementary starts
    of its own and the two neighbouring stretches, which decide whether one is in reach, so
    a text full of credentials makes no pairs.
    """
    role = F.when(F.col("p.kind").isin("key", "secret"), "key").when(
        F.col("p.kind").isin("id", "access"), "id").otherwise("endpoint")
    parts = (found.where(F.size("parts") > 1).select("row", F.explode("parts").alias("p"))
             .select("row", "p", role.alias("role"),
                     F.floor(F.col("p.start") / scope_chars).alias("stretch")))
    ends = (parts.groupBy("row", "role", "stretch")
            .agg(F.min("p.start").alias("first"), F.max("p.start").alias("last"))
            .select("row", F.col("role").alias("other"), "first", "last", F.explode(F.array(
                F.col("stretch") - 1, F.col("stretch"), F.col("stretch") + 1)).alias("stretch")))
    at, reach = F.col("p.start"), F.lit(scope_chars)
    in_scope = (F.abs(F.col("first") - at) <= reach) | (F.abs(F.col("last") - at) <= reach)
    completes = (((F.col("role") == "key") & F.col("other").isin("id", "endpoint"))
                 | ((F.col("role") == "id") & (F.col("other") == "key")))
    return (parts.where(F.col("p.kind").isin("key", "id")).join(ends, ["row", "stretch"])
            .where(completes & in_scope).select("row", F.col("p").alias("span")))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch covered by spans replaced by ``mark``."""
    @F.pandas_udf("string")
    def cover(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_covered(t, s, mark) for t, s in zip(texts, found)], dtype=object)

    return cover(text, F.transform(spans, lambda s: F.array(s["start"], s["end"])))


def _covered(text: str | None, spans: Iterable[Iterable[int]] | None, mark: str) -> str | None:
    if text is None or spans is None:
        return text
    parts, at = [], 0
    for start, end in sorted(map(tuple, spans)):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, and the places as text."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    found = secret_spans(docs)
    order = F.create_map(*[F.lit(x) for i, k in enumerate((*KINDS, "key", "id")) for x in (k, i)])

    def by_place(spans: Column) -> Column:
        ranked = F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), order[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
        return describe_spans(F.array_sort(ranked))

    return found.select(
        "doc_id",
        *[F.size(of_kind(F.col("base"), k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(by_place(F.col("base")), 256).alias("base_sha256"),
        by_place(F.concat("base", "linked")).alias("spans"), F.size("linked").cast("long").alias("n_linked"))

"""Personal data in texts: fixed patterns first, then identifiers learnt from their context.

E-mail addresses, IP addresses, payment cards and telephone numbers have recognisable forms.
They seed a bootstrapped search: the words before a known entity become a lexical pattern, a
graph of patterns and the instances that follow them is scored in rounds, and patterns that
reliably introduce entities mark unseen identifiers ("my number is 0199-22"). Unseen ones are
what the search is for, so they speak against a pattern only if they are at home elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.spans import describe_spans, of_kind, pattern_spans
from tidewater.llm.storage import fresh_name, stored, text_of
from tidewater.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# The lookbehinds and possessive quantifiers change no match: they keep long runs linear.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# A chain of digits with single spaces or hyphens between them, 16 to 19 digits in all.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})){3}$"

# Anything that could be an identifier: a word with a digit or an at sign, with the groups
# of digits that continue it.
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20\(?[0-9][0-9().-]*+)*+"
CONTEXT_CHARS = 48

MIN_SUPPORT = 5.0
MIN_CONFIDENCE = 0.9
# A few telephone numbers among thousands of order numbers do not make a context of telephone
# numbers: so large a share of a pattern's distinct followers must be entities.
MIN_KNOWN_SHARE = 0.2


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _of_kind(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def known_entities(text: Column) -> Column:
    """The spans of the four fixed forms, by kind in the order of ``KINDS``, then start."""
    ip = F.filter(pattern_spans(text, IP), lambda s: s["value"].rlike(IP_PARTS))
    card = F.filter(pattern_spans(text, CARD), lambda s: F.call_function("luhn_check", _digits(s["value"])))
    phone = F.filter(pattern_spans(text, PHONE), lambda s: F.length(_digits(s["value"])).between(8, 15))
    return F.concat(_of_kind(pattern_spans(text, EMAIL), "email"), _of_kind(ip, "ip"),
                    _of_kind(card, "card"), _of_kind(phone, "phone"))


def _contexts(before: Column) -> Column:
    """The last two words before a candidate, and the last one, as two lexical patterns."""
    near = F.lower(before)
    return F.array_distinct(F.array(
        F.trim(F.regexp_extract(near, r"(\S+\s+\S+)\s*$", 1)), F.trim(F.regexp_extract(near, r"(\S+)\s*$", 1))))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """One row per input row: its id, ``base`` and ``learnt`` spans.

    Both are arrays of (kind, start, end) in code points. ``learnt`` holds identifiers that
    match no fixed form but follow a pattern that introduces at least ``min_support`` distinct
    entities of one kind. These must be a share of ``min_confidence`` of all distinct followers
    that tell: entities, and other words common after patterns that do not introduce this kind.

    Null and empty texts have no spans. Null and repeated ids keep their rows. A table
    without rows gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    # One pass over the texts; everything after it works on what was found.
    found = stored(rows.select(
        "id", F.monotonically_increasing_id().alias("row"), known_entities(F.col("text")).alias("base"),
        pattern_spans(F.col("text"), CANDIDATE, CONTEXT_CHARS).alias("candidates")), "personal_data")
    learnt = (_learnt_spans(found, min_support, min_confidence)
              .groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("learnt")))
    out = found.select("id", "row", "base").join(learnt, "row", "left")
    return out.select(
        F.col("id").alias(id_col), "base",
        F.coalesce("learnt", F.array().cast("array<struct<kind:string,start:int,end:int>>"))
        .alias(fresh_name(docs.select(id_col), "learnt")))


def _learnt_spans(found: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    candidate = found.select("row", "base", F.explode("candidates").alias("c"))
    value = F.regexp_replace(F.col("c.value"), r"^[^\p{L}\p{N}+@]+|[^\p{L}\p{N}]+$", "")
    inside = F.filter("base", lambda s: (s["start"] < F.col("c.end")) & (s["end"] > F.col("c.start")))
    lead = F.length(F.regexp_extract(F.col("c.value"), r"^[^\p{L}\p{N}+@]*", 0))
    occurrences = stored(
        candidate.select(
            "row", F.lower(value).alias("instance"), F.get(inside, F.lit(0))["kind"].alias("known"),
            (F.col("c.start") + lead).alias("start"), F.length(value).alias("chars"),
            F.explode(_contexts(F.col("c.before"))).alias("pattern"))
        .where((F.col("pattern") != "") & (F.length("instance") >= 4)), "personal_data_candidates")

    # The graph: one edge per pattern and distinct instance. Patterns with too few
    # instances to ever qualify leave before the rounds.
    edges = occurrences.groupBy("pattern", "instance").agg(F.max("known").alias("known"))
    contexts = stored(edges.groupBy("instance").agg(F.count("*").alias("contexts")), "personal_data_contexts")
    degree = (edges.groupBy("pattern").agg(F.count("*").alias("followers"))
              .where(F.col("followers") >= min_support))
    edges = stored(edges.join(degree, "pattern"), "personal_data_graph")
    scores = (edges.where("known IS NOT NULL")
              .groupBy("instance", F.col("known").alias("kind")).agg(F.lit(1.0).alias("score")))
    qualified = 0
    while True:
        likely = stored(
            edges.select("pattern", "instance", "followers").join(scores, "instance")
            .groupBy("pattern", "kind").agg(F.sum("score").alias("support"), F.max("followers").alias("followers"))
            .where((F.col("support") >= min_support) & (F.col("support") >= MIN_KNOWN_SHARE * F.col("followers"))),
            "personal_data_likely")
        introduced = edges.join(likely.select("pattern", "kind"), "pattern")
        elsewhere = F.col("contexts") - F.col("here")
        strangers = stored(
            introduced.groupBy("instance", "kind").agg(F.count("*").alias("here"), F.max("known").alias("known"))
            .join(contexts, "instance")
            .where(F.when(F.col("known").isNull(), elsewhere >= F.greatest(F.lit(min_support), F.col("here")))
                   .otherwise(F.col("known") != F.col("kind")))
            .select("instance", "kind"), "personal_data_strangers")
        against = introduced.join(strangers, ["instance", "kind"]).groupBy("pattern", "kind").agg(F.count("*").alias("against"))
        patterns = stored(
            likely.join(against, ["pattern", "kind"], "left")
            .withColumn("confidence", F.col("support") / (F.col("support") + F.coalesce("against", F.lit(0))))
            .where(F.col("confidence") >= min_confidence), "personal_data_patterns")
        # Support only grows and evidence against a pattern only shrinks, so none leaves again.
        before, qualified = qualified, patterns.count()
        if qualified <= before:
            break
        # An instance is as sure as the surest pattern that introduces it; known ones are sure.
        scores = (edges.join(patterns.select("pattern", "kind", "confidence"), "pattern")
                  .join(strangers, ["instance", "kind"], "left_anti")
                  .select("instance", "kind", F.when(F.col("known").isNull(), F.col("confidence"))
                          .otherwise(F.lit(0.0)).alias("score"))
                  .unionByName(edges.where("known IS NOT NULL")
                               .select("instance", F.col("known").alias("kind"), F.lit(1.0).alias("score")))
                  .groupBy("instance", "kind").agg(F.max("score").alias("score")).where("score > 0"))
        scores = stored(scores, "personal_data_scores")
    best = patterns.groupBy("pattern").agg(F.max_by("kind", "confidence").alias("kind"))
    return (occurrences.where("known IS NULL").join(best, "pattern")
            .select("row", F.struct("kind", "start", (F.col("start") + F.col("chars")).alias("end")).alias("span")))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, and the places as text."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    found = personal_data(docs)

    every = F.concat(*[F.array_sort(of_kind(F.concat("base", "learnt"), kind)) for kind in KINDS])
    return found.select(
        "doc_id", *[F.size(of_kind(F.col("base"), kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(describe_spans(F.col("base")), 256).alias("base_sha256"), describe_spans(every).alias("spans"),
        F.size("learnt").cast("long").alias("n_learnt"))

"""Where a pattern matches in a text, with Spark's own functions.

Spark's regular-expression functions return matched texts but not their places. Splitting
the same text by the same pattern gives the gaps between the matches; the running total of
gap and match lengths is where each match ends, in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,end:int,value:string,before:string>>"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def running_total(steps: Column) -> Column:
    """Inclusive running totals of an int array.

    Totals are built from blocks of about the square root of the length, so an array of a
    hundred thousand elements stays cheap.
    """
    def add(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda total, x: total + x)

    def by_block(width: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / width).cast("int"))
        sums = F.transform(blocks, lambda b: add(F.slice(steps, b * width + 1, width)))
        return bind(sums, lambda s: bind(
            F.transform(s, lambda _, b: add(F.slice(s, F.lit(1), b))),
            lambda before: F.transform(steps, lambda _, i: (
                F.get(before, F.floor(i / width).cast("int"))
                + add(F.slice(steps, i - i % width + 1, i % width + 1))))))

    return bind(F.ceil(F.sqrt(F.size(steps))).cast("int"), by_block)


def pattern_spans(text: Column, pattern: str, context: int = 0) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` in ``text``.

    An array of (start, end, value, before): code-point offsets, end exclusive, the matched
    text and up to ``context`` characters of the gap before it. Empty for a null or empty
    text. ``pattern`` must not match the empty string.
    """
    def locate(values: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        return bind(gaps, lambda gap: bind(
            F.transform(values, lambda v, i: F.length(F.get(gap, i)) + F.length(v)),
            lambda steps: bind(running_total(steps), lambda ends: F.transform(values, lambda v, i: F.struct(
                (F.get(ends, i) - F.length(v)).alias("start"), F.get(ends, i).alias("end"), v.alias("value"),
                (F.right(F.get(gap, i), F.lit(context)) if context else F.lit("")).alias("before"))))))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.coalesce(
        bind(found, lambda values: F.when(F.size(values) > 0, locate(values))),
        F.array().cast(SPAN_TYPE))


def of_kind(spans: Column, kind: str) -> Column:
    """The spans whose ``kind`` is the given one."""
    return F.filter(spans, lambda s: s["kind"] == kind)


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

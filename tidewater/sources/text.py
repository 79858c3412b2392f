"""Delimited text lines: reading with a fixed schema, quarantining what does not fit.

No quoting is recognised; a field is whatever lies between two separators. A line
parses when it has exactly the declared number of fields and every typed field reads
as its type. Good lines become typed rows; the others are kept with their raw text
in a quarantine instead of failing the job.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.scalars import is_decimal_int, utc_time


@dataclass(frozen=True)
class Field:
    """One field of a delimited line.

    kind: ``string``, ``int``, ``bigint`` or ``timestamp`` (UTC text in ``fmt``).
    empty_as_null: an empty string field reads as null (typed fields never accept
    an empty text).
    """

    name: str
    kind: str = "string"
    empty_as_null: bool = False
    fmt: str = "yyyy-MM-dd HH:mm:ss"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as a ``value`` column (UTF-8)."""
    return spark.read.text(path)


def _typed(raw: Column, f: Field) -> tuple[Column, Column]:
    """(value, readable) for one raw field."""
    if f.kind == "string":
        value = F.when(raw == "", F.lit(None).cast("string")).otherwise(raw) if f.empty_as_null else raw
        return value, F.lit(True)
    if f.kind in ("int", "bigint"):
        value = F.when(is_decimal_int(raw), raw.try_cast(f.kind))
        return value, value.isNotNull()
    if f.kind == "timestamp":
        value = utc_time(raw, f.fmt)
        return value, value.isNotNull()
    raise ValueError(f"unsupported field kind {f.kind!r}")


def parse_delimited(lines: DataFrame, fields: Sequence[Field], sep: str = ",",
                    line_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split ``line_col`` at ``sep`` and type the fields.

    Returns ``(rows, quarantine)``: the typed rows of the lines that parse, and the
    lines that do not, as ``line`` with a ``reason``.
    """
    split = F.split(F.col(line_col), re.escape(sep), -1)
    typed = lines.select(F.col(line_col).alias("_line"), split.alias("_p"))
    typed = typed.select("_line", *[
        _typed(F.try_element_at(F.col("_p"), F.lit(i + 1)), f)[0].alias(f.name) for i, f in enumerate(fields)
    ], F.size("_p").alias("_width"), _ok_expr(fields).alias("_ok"))
    rows = typed.where(F.col("_ok")).drop("_line", "_ok")
    rows = rows.drop("_width")
    quarantine = typed.where(~F.col("_ok")).select(
        F.col("_line").alias("line"),
        F.when(F.col("_width") != len(fields), F.lit("field count"))
        .otherwise(F.lit("unreadable field")).alias("reason"))
    return rows, quarantine


def _ok_expr(fields: Sequence[Field]) -> Column:
    parts = F.col("_p")
    ok = F.size(parts) == len(fields)
    for i, f in enumerate(fields):
        ok = ok & F.coalesce(_typed(F.try_element_at(parts, F.lit(i + 1)), f)[1], F.lit(False))
    return F.coalesce(ok, F.lit(False))

"""Running (prefix) aggregates per key in a given order, one output row per input row.

The plain form, ``agg.over(Window.partitionBy(keys).orderBy(order))``, sorts each key
in a single task, so one hot key (a month, a department, a sensor holding a third of
the rows) would bound the whole job. Here the order column is cut into ranges
("buckets") and the prefix is computed in two levels:

1. every (key, bucket) is aggregated on its own, in parallel (map-side combined);
2. a window over those small per-bucket partials gives each bucket the total of all
   earlier buckets of its key;
3. that total enters its bucket as one carry row ordered first, and a window inside
   each (key, bucket) gives the running value with the carry folded in.

Every task then sorts at most one bucket of one key, whatever the skew. The bucket
table has one row per (key, bucket), far fewer than the input rows, and the rows
themselves are shuffled once, by (key, bucket).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of one range of the order column; ~1M consecutive positions per task.
DEFAULT_BUCKET_WIDTH = 1 << 20

_BUCKET = "_bucket"
_CARRY = "_carry"


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    kind:
        ``sum``, ``count`` (rows), ``min``, ``max``: of ``value``;
        ``first``: the ``carry`` fields of the key's first row in order;
        ``min_by`` / ``max_by``: ``value``, the order value and the ``carry`` fields of
        the row holding the smallest / largest ``value`` so far, the earlier row
        winning ties. The result is a struct with fields ``value``, ``order`` and the
        carried names.
    """

    kind: str
    value: str | None = None
    carry: tuple[str, ...] = field(default_factory=tuple)


def running_sum(value: str) -> Running:
    return Running("sum", value)


def running_count() -> Running:
    return Running("count")


def running_min(value: str) -> Running:
    return Running("min", value)


def running_max(value: str) -> Running:
    return Running("max", value)


def first_row(*carry: str) -> Running:
    return Running("first", None, tuple(carry))


def running_min_by(value: str, *carry: str) -> Running:
    return Running("min_by", value, tuple(carry))


def running_max_by(value: str, *carry: str) -> Running:
    return Running("max_by", value, tuple(carry))


def _row_struct(spec: Running, order_col: str) -> Column:
    fields = [F.col(c).alias(c) for c in spec.carry]
    if spec.kind == "first":
        return F.struct(F.col(order_col).alias("order"), *fields)
    if spec.kind == "min_by":
        return F.struct(F.col(spec.value).alias("value"), F.col(order_col).alias("order"), *fields)
    # max_by: the negated order makes the earlier row the larger one on ties
    return F.struct(F.col(spec.value).alias("value"), (-F.col(order_col)).alias("order"), *fields)


def _input(spec: Running, order_col: str) -> Column:
    """What one row contributes to the aggregate."""
    if spec.kind == "sum":
        return F.col(spec.value).cast("long")
    if spec.kind == "count":
        return F.lit(1).cast("long")
    if spec.kind in ("min", "max"):
        return F.col(spec.value)
    if spec.kind in ("first", "min_by", "max_by"):
        return _row_struct(spec, order_col)
    raise ValueError(f"unknown running aggregate {spec.kind!r}")


def _merge(spec: Running, col: Column) -> Column:
    """Aggregate of contributions; merging partial results uses the same function."""
    if spec.kind in ("sum", "count"):
        return F.sum(col)
    if spec.kind in ("min", "first", "min_by"):
        return F.min(col)
    return F.max(col)


def bucket_of(order_col: str, bucket_width: int) -> Column:
    """Range of the integer order column that a row falls in (integer division)."""
    return F.expr(f"`{order_col}` div {int(bucket_width)}")


def running_aggregates(df: DataFrame, keys: Sequence[str], order_col: str,
                       aggs: Mapping[str, Running], *, include_current: bool = True,
                       bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add one column per entry of ``aggs``: its value over the rows of the same
    ``keys`` whose ``order_col`` is at most (``include_current``) or below the row's.

    ``order_col`` must be an integer column, unique within a key. Null keys form a
    group of their own. With ``include_current=False`` the first row of a key gets
    null (count: null as well).

    The totals of earlier ranges reach each (key, range) as one extra "carry" row that
    sorts before the range's own rows, so a single window pass per (key, range) adds
    them in; no join is needed and the rows are shuffled once.
    """
    keys = list(keys)
    names = list(aggs)
    order_type = df.schema[order_col].dataType
    data = df.withColumn(_BUCKET, bucket_of(order_col, bucket_width)).withColumn(_CARRY, F.lit(False))
    for n in names:
        data = data.withColumn(f"_in_{n}", _input(aggs[n], order_col))

    partials = data.groupBy(*keys, _BUCKET).agg(
        *[_merge(aggs[n], F.col(f"_in_{n}")).alias(f"_in_{n}") for n in names])
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carries = partials.select(
        *keys, _BUCKET, F.lit(True).alias(_CARRY), F.lit(None).cast(order_type).alias(order_col),
        *[_merge(aggs[n], F.col(f"_in_{n}")).over(earlier).alias(f"_in_{n}") for n in names])

    both = data.unionByName(carries, allowMissingColumns=True)
    in_range = Window.partitionBy(*keys, _BUCKET).orderBy(F.col(_CARRY).desc(), F.col(order_col))
    upto = in_range.rowsBetween(Window.unboundedPreceding, 0)
    frame = upto if include_current else in_range.rowsBetween(Window.unboundedPreceding, -1)
    for n in names:
        spec = aggs[n]
        both = both.withColumn(n, _merge(spec, F.col(f"_in_{n}")).over(upto if spec.kind == "first" else frame))
    return (both.where(~F.col(_CARRY))
            .drop(_BUCKET, _CARRY, *[f"_in_{n}" for n in names]))

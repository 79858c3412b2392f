"""Routing rows to tagged outputs, and merging streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parity_tag(value: Column | str) -> Column:
    """'even' for values divisible by 2, 'odd' otherwise, null for null.

    Tested with ``% 2 == 0`` because a negative odd value leaves remainder -1.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.isNull(), F.lit(None).cast("string")) \
        .when(v % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames of one schema by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

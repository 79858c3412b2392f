"""Iteration: rows are fed back through a step until they leave as output.

A job takes every row through many steps in one projection; its result is checkpointed so
that lineage stays one job deep. The loop ends when no row is fed back, or after
``max_rounds`` steps.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_rdd_checkpoint_dir


STEPS_PER_JOB = 64


def iterate(seeds: DataFrame, value_col: str, step: Callable[[Column], Column],
            feed_back: Callable[[Column], Column], emit: Callable[[Column], Column],
            max_rounds: int | None = None, steps_per_job: int = STEPS_PER_JOB) -> DataFrame:
    """Run the loop and return the emitted rows with a ``rounds`` column.

    A row whose value satisfies ``emit`` leaves as output; one that satisfies
    ``feed_back`` has ``step`` applied and goes round again; any other row is dropped.
    """
    ensure_rdd_checkpoint_dir(seeds.sparkSession)
    value_type = seeds.schema[value_col].dataType

    def again(value: Column) -> Column:
        return feed_back(value) & ~emit(value)

    def next_state(state: Column, _: Column) -> Column:
        moved = F.struct(step(state["value"]).cast(value_type).alias("value"), (state["rounds"] + 1).alias("rounds"))
        return F.when(again(state["value"]), moved).otherwise(state)

    value = F.col(value_col)
    current = seeds.withColumn("rounds", F.lit(0))
    outputs = [current.where(emit(value))]
    done = 0
    while max_rounds is None or done < max_rounds:
        steps = steps_per_job if max_rounds is None else min(steps_per_job, max_rounds - done)
        start = F.struct(value.alias("value"), F.col("rounds").alias("rounds"))
        current = (current.where(again(value))
                   .withColumn("_state", F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, next_state))
                   .withColumn(value_col, F.col("_state.value")).withColumn("rounds", F.col("_state.rounds"))
                   .drop("_state").checkpoint())
        outputs.append(current.where(emit(value)))
        done += steps
        if current.where(again(value)).isEmpty():
            break
    return reduce(DataFrame.unionByName, outputs)

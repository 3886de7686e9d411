"""Joins that must not change the row count of their left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def guarded_left_join(left: DataFrame, right: DataFrame, on: Sequence[str],
                      what: str = "join") -> DataFrame:
    """Left join on ``on`` that fails when a left row would match two right rows.

    The right side carries its per-key row count through the join and a filter
    raises as soon as a matched key has more than one row.  The check is part
    of the plan, so it needs no extra job and fires under any action.  Right
    keys that match nothing may repeat.
    """
    on = list(on)
    counted = right.withColumn("__right_n", F.count(F.lit(1)).over(Window.partitionBy(*on)))
    message = F.lit(f"{what}: a key matches more than one row, so the join would add rows")
    return (left.join(counted, on, "left")
            .filter(F.when(F.col("__right_n") > 1, F.raise_error(message)).otherwise(F.lit(True)))
            .drop("__right_n"))

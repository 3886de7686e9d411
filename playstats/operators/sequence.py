"""Running values over tables sorted by entity and period, at any size.

A window over one entity, or over the whole table, would put all its rows into
one task.  Here the sorted table is cut into range partitions of about equal
size, and every window stays inside one of them.  What a group brings along
from earlier partitions comes from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.sources.storage import saved

PART = "__part"

# Six digits at a time keep every product within 64 bits; thirty digits tell
# apart any two fractions whose denominators stay below 9e12.
DIGITS, BLOCKS = 1_000_000, 5


def in_order(df: DataFrame, order: Sequence[str], parts: int | None = None) -> DataFrame:
    """``df`` cut into ranges of ``order`` and saved; ``__part`` numbers the ranges.

    The order columns should be unique together, so that no range has to be large.
    """
    columns = [F.col(c) for c in order]
    ranges = df.repartitionByRange(parts, *columns) if parts else df.repartitionByRange(*columns)
    return saved(ranges.withColumn(PART, F.spark_partition_id()), "sorted")


def running(df: DataFrame, group: Sequence[str], order: Sequence[str], sums: Mapping[str, Column],
            maxima: Mapping[str, Column] | None = None) -> DataFrame:
    """Add running sums and maxima over a table made by ``in_order``.

    ``order`` is the order it was sorted by and ``group`` the leading columns at
    whose changes the values restart; without any, they run over the whole table.
    """
    steps = {**{n: (F.sum, c) for n, c in sums.items()}, **{n: (F.max, c) for n, c in (maxima or {}).items()}}
    key = F.struct(*group) if group else F.lit(0)
    pieces = df.groupBy(PART, key.alias("__key")).agg(*[f(c).alias(n) for n, (f, c) in steps.items()])
    ends = pieces.groupBy(PART).agg(F.min("__key").alias("__open"), F.max("__key").alias("__last"),
                                    *[F.max_by(n, "__key").alias(n) for n in steps])
    # Only a partition's last group can go on in the next one.
    same, parts = Window.partitionBy("__last").orderBy(PART), Window.orderBy(PART)
    carried = (ends.select(PART, "__open", "__last", *[f(n).over(same).alias(n) for n, (f, _) in steps.items()])
               .select(PART, "__open", F.lag("__last").over(parts).alias("__before"),
                       *[F.lag(n).over(parts).alias(f"__carried_{n}") for n in steps])
               .where("__open <=> __before").drop("__before"))

    # One row per partition: bounded by the partition count.
    out = df.join(F.broadcast(carried), PART, "left")
    inside = (Window.partitionBy(PART, *group).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    goes_on = key.eqNullSafe(F.col("__open"))
    values = {}
    for n, (f, c) in steps.items():
        before = F.when(goes_on, F.col(f"__carried_{n}"))
        here = f(c).over(inside)
        values[n] = here + F.coalesce(before, F.lit(0)) if f is F.sum else F.greatest(here, before)
    return out.withColumns(values).drop("__open", *[f"__carried_{n}" for n in steps])


def exact_ratio(total: Column, count: Column) -> Column:
    """``total / count`` as whole number and decimal digits, which compare without rounding."""
    digits, rest = [F.call_function("div", total, count)], total % count
    for _ in range(BLOCKS):
        digits.append(F.call_function("div", rest * DIGITS, count))
        rest = (rest * DIGITS) % count
    return F.struct(*[d.alias(f"d{i}") for i, d in enumerate(digits)])


def run_ids(flag: Column, last_unflagged: Column) -> Column:
    """Position of the first row of each flagged row's run; null on unflagged rows.

    ``last_unflagged`` is the position of the last unflagged row so far in the
    same group, null if there is none.
    """
    return F.when(flag == 1, F.coalesce(last_unflagged, F.lit(0)) + 1).cast("bigint")


def literal_run_ids(flag: Column, last_unflagged: Column, position: Column) -> Column:
    """Run id as the table-wide shift arithmetic gives it.

    A flagged row right after an unflagged one starts a run and gets its own
    position; the next flagged row gets the same.  Every other row, including
    the third and later rows of a run, gets null.
    """
    return F.when((flag == 1) & (last_unflagged >= position - 2), last_unflagged + 1).cast("bigint")

"""A uniform shuffle into shards of exact size, from DataFrame operations only.

Rows are first put in random order within their partitions.  How many rows each
partition then sends to each shard is drawn from the multivariate hypergeometric
law, which is how often they would meet under a shuffle of all rows.  Each
partition deals its rows by these counts, and each shard is put in random order
again.  So every order of all rows is as likely as any other, no row is looked
at by more than one task at a time, and shard sizes are exact.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.llm.storage import saved

#: Rows that one task puts in order, and the most such lanes over all shards.
LANE_ROWS, MOST_LANES = 20_000, 100_000


def draw_hypergeometric(rng: random.Random, marked: int, others: int, draws: int) -> int:
    """How many marked items are among ``draws`` taken at random from all.

    Walks outwards from the likeliest number until the probabilities passed
    exceed a uniform draw; the steps grow with the standard deviation.
    """
    low, high = max(0, draws - others), min(marked, draws)
    up = down = mode = min(high, max(low, (draws + 1) * (marked + 1) // (marked + others + 2)))

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    p_up = p_down = math.exp(log_choose(marked, mode) + log_choose(others, draws - mode) - log_choose(marked + others, draws))
    left = rng.random() - p_up
    while left >= 0 and (up < high or down > low):
        if up < high:
            p_up *= (marked - up) * (draws - up) / ((up + 1) * (others - draws + up + 1))
            up += 1
            left -= p_up
            if left < 0:
                return up
        if down > low:
            p_down *= down * (others - draws + down) / ((marked - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left < 0:
                return down
    return mode


def communication_matrix(partition_sizes: list[int], shard_sizes: list[int], seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard under a uniform shuffle; both sums are exact."""
    rng, room = random.Random(seed), list(shard_sizes)
    matrix = []
    for size in partition_sizes:
        row, draws, others = [], size, sum(room)
        for k, free in enumerate(room):
            others -= free
            taken = draw_hypergeometric(rng, free, others, draws) if others else draws
            row.append(taken)
            room[k] -= taken
            draws -= taken
        matrix.append(row)
    return matrix


def _numbers(values: list[int]) -> Column:
    """A constant array column, kept short in the plan."""
    return F.split(F.lit(",".join(map(str, values or [0]))), ",").cast("array<long>")


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """All rows with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    Shard sizes differ by one at most.  Every row counts for itself, whatever
    it holds, so nulls, repeated rows and long texts change nothing; an empty
    table gives no rows.  Columns named ``shard`` or ``slot`` are replaced.
    Equal seeds and equal partitions of the input give equal results.
    """
    others = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    local = (docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), F.monotonically_increasing_id().alias("at"))
             .withColumn("at", F.xxhash64(F.lit(seed), "at")).sortWithinPartitions("at")
             .select("row", F.monotonically_increasing_id().alias("at")))
    # The identifier holds the partition above bit 33 and the place in it below.
    placed = saved(local.select("row", F.shiftright("at", 33).cast("int").alias("part"),
                                F.col("at").bitwiseAND(F.lit((1 << 33) - 1)).alias("place")), "sharding")
    sizes = {r["part"]: r["n"] for r in placed.groupBy("part").agg(F.count("*").alias("n")).collect()}
    total, parts = sum(sizes.values()), max(sizes, default=-1) + 1
    shard_sizes = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = communication_matrix([sizes.get(p, 0) for p in range(parts)], shard_sizes, seed)
    ends = [sum(row[:k + 1]) for row in matrix for k in range(shards)]

    lanes = max(1, min(total // LANE_ROWS, MOST_LANES) // shards)
    own_ends = F.slice(_numbers(ends), F.col("part") * shards + 1, F.lit(shards))
    order = F.xxhash64(F.lit(seed + 1), "part", "place")
    dealt = (placed.withColumn("shard", F.size(F.filter(own_ends, lambda end: end <= F.col("place"))))
             .withColumn("order", order).withColumn("lane", F.pmod("order", F.lit(lanes)).cast("int")))
    counts = {(r["shard"], r["lane"]): r["n"] for r in dealt.groupBy("shard", "lane").agg(F.count("*").alias("n")).collect()}
    starts = []
    for k in range(shards):
        start = 0
        for lane in range(lanes):
            starts.append(start)
            start += counts.get((k, lane), 0)
    within = Window.partitionBy("shard", "lane").orderBy("order", "part", "place")
    start = F.element_at(_numbers(starts), F.col("shard") * lanes + F.col("lane") + 1)
    return (dealt.withColumn("slot", start + F.row_number().over(within) - 1)
            .select("row.*", "shard", F.col("slot").cast("long")))


def text_size(text: Column) -> Column:
    """Bytes of the text in UTF-8, plus one; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")

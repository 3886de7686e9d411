"""Run ids agree with a brute-force walk over random flag sequences."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playstats.operators import sequence as S

KEYS, ORDER = ["mlb_season", "batter"], ["game_date", "game_id"]

groups = st.lists(st.lists(st.integers(0, 1), min_size=1, max_size=6), min_size=1, max_size=5)


def _frame(spark, flags):
    rows, k = [], 0
    for g, fs in enumerate(flags):
        for i, f in enumerate(fs):
            k += 1
            rows.append((2014, f"b{g}", dt.date(2014, 4, 1) + dt.timedelta(days=i), f"G{i}", f, i + 1, k))
    return spark.createDataFrame(
        rows, "mlb_season int, batter string, game_date date, game_id string, flag int, pos int, k long")


def _corrected(flags):
    out = []
    for fs in flags:
        start = None
        for i, f in enumerate(fs):
            if f == 1 and (i == 0 or fs[i - 1] == 0):
                start = i + 1
            out.append(start if f == 1 else None)
    return out


def _literal(flags):
    flat = [f for fs in flags for f in fs]
    out = []
    for i, f in enumerate(flat):
        starts = f == 1 and i >= 1 and flat[i - 1] == 0
        prev_starts = i >= 2 and flat[i - 1] == 1 and flat[i - 2] == 0
        out.append(i + 1 if starts else (i if f == 1 and prev_starts else None))
    return out


@settings(max_examples=6, deadline=None)
@given(groups, st.integers(1, 5))
def test_run_ids_match_brute_force(spark, flags, parts):
    df = S.in_order(_frame(spark, flags), [*KEYS, *ORDER], parts)
    flag, k, pos = F.col("flag"), F.col("k"), F.col("pos")
    own = S.running(df, KEYS, [*KEYS, *ORDER], {"n": F.lit(1)}, {"last": F.when(flag == 0, pos)})
    rows = own.withColumn("rid", S.run_ids(flag, F.col("last"))).orderBy("k").collect()
    assert [r.rid for r in rows] == _corrected(flags) and all(r.n == r.pos for r in rows)
    table = S.running(df, [], [*KEYS, *ORDER], {"n": F.lit(1)}, {"last": F.when(flag == 0, k)})
    rows = table.withColumn("rid", S.literal_run_ids(flag, F.col("last"), k)).orderBy("k").collect()
    assert [r.rid for r in rows] == _literal(flags) and all(r.n == r.k for r in rows)

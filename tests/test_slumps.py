"""Slump flags, run ids and summaries on hand-computed sequences, in both readings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from playstats.operators.guards import guarded_left_join
from playstats.plans import slumps
from tests.fixtures import games_df

SEQ_HITS = {"A": [2, 0, 0, 0, 3], "B": [0, 0, 0, 1, 2], "C": [1]}
SEQ_SO = {"A": [3, 0, 1, 0, 0], "B": [0, 0, 1, 2, 3], "C": [0]}


def _detail(spark, seq, metric, mode):
    spec = slumps.spec_for(metric)
    d = slumps.slump_detail(games_df(spark, seq, metric), [spec], mode)
    rows = d.orderBy("mlb_season", "batter", "game_date").collect()
    out = {}
    for r in rows:
        out.setdefault(r.batter, []).append(r)
    return spec, out


def _summary(spark, seq, metric, mode):
    spec = slumps.spec_for(metric)
    s = slumps.slump_features(games_df(spark, seq, metric), [spec], mode)
    return {r.batter: (r[f"{metric}_slump_count"], r[f"{metric}_slump_days"], r[f"{metric}_slump_avg_len"])
            for r in s.collect()}


@pytest.mark.parametrize("metric,seq,mode,thresholds,flags,summary", [
    ("hits", SEQ_HITS, "corrected", {"A": 0.6, "B": 0.0, "C": 1.0},
     {"A": [0, 0, 0, 1, 0], "B": [1, 1, 1, 0, 0], "C": [1]},
     {"A": (1, 1, 1.0), "B": (1, 3, 3.0), "C": (1, 1, 1.0)}),
    ("hits", SEQ_HITS, "literal", {"A": 0.6, "B": 0.65, "C": 0.8182},
     {"A": [0, 0, 0, 1, 0], "B": [0, 0, 1, 0, 0], "C": [1]},
     {"A": (1, 1, 1.0), "B": (1, 1, 1.0), "C": (1, 1, 1.0)}),
    ("strikeouts", SEQ_SO, "corrected", {"A": 2.1, "B": 0.93, "C": 0.0},
     {"A": [1, 0, 0, 0, 0], "B": [0, 0, 0, 0, 1], "C": [1]},
     {"A": (1, 1, 1.0), "B": (1, 1, 1.0), "C": (1, 1, 1.0)}),
    ("strikeouts", SEQ_SO, "literal", {"A": 2.1, "B": 0.8667, "C": 0.9091},
     {"A": [1, 0, 0, 0, 0], "B": [0, 0, 0, 0, 1], "C": [1]},
     {"A": (0, 0, None), "B": (1, 1, 1.0), "C": (1, 1, 1.0)}),
])
def test_flags_and_summaries(spark, metric, seq, mode, thresholds, flags, summary):
    spec, detail = _detail(spark, seq, metric, mode)
    for batter, rows in detail.items():
        assert round(rows[0][spec.threshold_col], 4) == pytest.approx(thresholds[batter], abs=1e-4)
        assert [r[spec.flag_col] for r in rows] == flags[batter]
    assert _summary(spark, seq, metric, mode) == summary


def test_different_means_that_are_the_same_double(spark):
    """The two fractions round to one double, yet only the smaller one is in the lowest place."""
    from pyspark.sql import functions as F
    from playstats.operators.sequence import exact_ratio
    df = spark.createDataFrame([(61803399, 200000033), (147726589, 478053362), (2, 4), (1, 2), (7, 3)], "a long, b long")
    rows = df.select((F.col("a") / F.col("b")).alias("mean"), exact_ratio(F.col("a"), F.col("b")).alias("exact")).collect()
    assert rows[0].mean == rows[1].mean
    first_is_smaller = 61803399 * 478053362 < 147726589 * 200000033
    assert rows[0].exact != rows[1].exact and (rows[0].exact < rows[1].exact) == first_is_smaller
    assert rows[2].exact == rows[3].exact == (0, 500000, 0, 0, 0, 0) and rows[4].exact[:2] == (2, 333333)


def test_corrected_days_equal_flagged_games(spark, medium_dir):
    from playstats import jobs
    games = jobs._games(spark, medium_dir)
    detail = slumps.slump_detail(games, mode="corrected")
    feats = slumps.slump_features(games, mode="corrected")
    flagged = detail.groupBy("mlb_season", "batter").sum("in_hits_slump", "in_strikeouts_slump")
    joined = feats.join(flagged, ["mlb_season", "batter"])
    assert joined.filter("hits_slump_days != `sum(in_hits_slump)`").count() == 0
    assert joined.filter("strikeouts_slump_days != `sum(in_strikeouts_slump)`").count() == 0
    literal = slumps.slump_features(games, mode="literal")
    assert literal.filter("hits_slump_avg_len < 1 or hits_slump_avg_len > 2").count() == 0


def test_guarded_join(spark):
    left = spark.createDataFrame([(1,), (2,)], "k int")
    one = spark.createDataFrame([(1, "x")], "k int, v string")
    out = guarded_left_join(left, one, ["k"]).orderBy("k").collect()
    assert [(r.k, r.v) for r in out] == [(1, "x"), (2, None)]
    unmatched_dup = spark.createDataFrame([(1, "x"), (3, "y"), (3, "z")], "k int, v string")
    assert guarded_left_join(left, unmatched_dup, ["k"]).count() == 2
    dup = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    with pytest.raises(PySparkException):
        guarded_left_join(left, dup, ["k"]).count()


def test_unknown_metric_and_mode(spark):
    with pytest.raises(ValueError):
        slumps.spec_for("walks")
    with pytest.raises(ValueError):
        slumps.slump_detail(games_df(spark, SEQ_HITS, "hits"), mode="other")


@pytest.mark.parametrize("mode", ["corrected", "literal"])
def test_detail_ignores_where_the_sorted_table_is_cut(spark, small_dir, mode):
    """Batter seasons that go on over several ranges give the rows that a single range gives."""
    from playstats import jobs
    from tests.compare import rows_of_spark
    games = jobs._games(spark, small_dir)
    results, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for parts in ("1", "23"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append({tuple(r) for r in rows_of_spark(slumps.slump_detail(games, mode=mode))})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert results[0] == results[1] and len(results[0]) == games.count()


@pytest.mark.parametrize("mode", ["corrected", "literal"])
def test_results_ignore_partitioning(spark, small_dir, mode):
    """Input order and partition count do not change the features."""
    from playstats import jobs
    from tests.compare import rows_of_spark
    games = jobs._games(spark, small_dir)
    one = rows_of_spark(slumps.slump_features(games.coalesce(1), mode=mode))
    many = rows_of_spark(slumps.slump_features(games.repartition(7, "game_id").sortWithinPartitions("hits"),
                                               mode=mode))

    def key(r):
        return tuple((x is None, x if x is not None else 0) for x in r)

    assert sorted(one, key=key) == sorted(many, key=key)

"""Labels, split, imputation and the null audit on hand-built batter seasons."""

from __future__ import annotations

import pytest

from playstats.plans import dataset
from playstats.plans.forecast import fit_forest, forecast, predict_next_season

FEATURE_SCHEMA = ("mlb_season int, batter string, hits bigint, strikeouts bigint, hits_slump_count bigint, "
                  "hits_slump_days bigint, hits_slump_avg_len double, strikeouts_slump_count bigint, "
                  "strikeouts_slump_days bigint, strikeouts_slump_avg_len double")


def _features(spark, rows):
    full = [(s, b, h, 0, 1, 1, 1.0, 1, 1, 1.0) for s, b, h in rows]
    return spark.createDataFrame(full, FEATURE_SCHEMA)


def test_next_season_label_and_split(spark):
    feats = _features(spark, [(2013, "a", 10), (2014, "a", 20), (2015, "a", 30), (2016, "a", 40),
                              (2013, "b", 5), (2015, "b", 7), (2016, "c", 9)])
    labelled = dataset.with_next_season_label(feats)
    split = dataset.split_by_season(labelled)
    got = {(r.batter, r.mlb_season): (r.nextYearHits, r.split) for r in split.collect()}
    assert got == {("a", 2013): (20, "train"), ("a", 2014): (30, "train"), ("a", 2015): (40, "test"),
                   ("b", 2013): (None, "train"), ("b", 2015): (None, "test")}


def test_imputation_uses_incomplete_rows_only(spark):
    df = spark.createDataFrame(
        [(1, 10, 1, 100), (2, 20, None, 40), (3, None, 3, None), (4, 30, 2, None), (5, 40, None, 20)],
        "row int, f1 bigint, f2 bigint, y bigint").selectExpr("*", "'train' as split")
    filled = dataset.impute_from_incomplete(df, ["f1", "f2", "y"], mask_columns=["f1", "f2"])
    got = {r.row: (r.f1, r.f2, r.y) for r in filled.collect()}
    assert got == {1: (10, 1, 100), 2: (20, 3, 40), 3: (30, 3, 30), 4: (30, 2, 30), 5: (40, 3, 20)}
    complete = df.filter("row in (1, 4)")
    kept = dataset.impute_from_incomplete(complete, ["f1", "f2", "y"], mask_columns=["f1", "f2"])
    assert {r.row: r.y for r in kept.collect()} == {1: 100.0, 4: None}


def test_null_audit(spark):
    df = spark.createDataFrame([("train", None, 1), ("train", 2, None), ("test", None, None)],
                               "split string, a int, b int")
    got = {(r.split, r.column_name): r.null_count for r in dataset.audit_by_split(df, ["a", "b"], "before").collect()}
    assert got == {("train", "a"): 1, ("train", "b"): 1, ("test", "a"): 1, ("test", "b"): 1}


def _planted(spark, n=400):
    """Made-up batter seasons whose next-season hits follow this season's hits."""
    rows = []
    for i in range(n):
        season = 2010 + i % 5
        hits = (i * 37) % 150
        so = (i * 11) % 40
        label = int(hits * 0.9 + 5 + (i % 7))
        rows.append((season, f"b{i:04d}", hits, so, i % 4, i % 6, 1.0 + (i % 3) / 2, i % 5, i % 4, 1.5, label))
    schema = FEATURE_SCHEMA + ", nextYearHits bigint"
    df = spark.createDataFrame(rows, schema)
    return dataset.split_by_season(df)


def test_forest_quality_on_planted_signal(spark):
    split = _planted(spark)
    train, test, predictions = forecast(split)
    model = fit_forest(train)
    assert len(model.stages[-1].trees) == 12
    stats = train.agg({"nextYearHits": "avg"}).first()[0]
    lo, hi = train.agg({"nextYearHits": "min"}).first()[0], train.agg({"nextYearHits": "max"}).first()[0]
    rows = predictions.collect()
    assert all(lo <= r.predictedValue <= hi for r in rows)
    rf = sum(r.residual for r in rows) / len(rows)
    mean_err = sum(abs(r.nextYearHits - stats) for r in rows) / len(rows)
    assert rf < mean_err
    assert predict_next_season(model, test).count() == test.count()


def test_forecast_job_quality(spark, medium_dir):
    from playstats import jobs
    predictions = jobs.forecast_next_season_hits(spark, medium_dir)
    split = jobs.train_test_split(spark, medium_dir)
    fit = split.filter("split = 'train' and nextYearHits is not null")
    mean = fit.agg({"nextYearHits": "avg"}).first()[0]
    lo, hi = fit.agg({"nextYearHits": "min"}).first()[0], fit.agg({"nextYearHits": "max"}).first()[0]
    rows = predictions.collect()
    assert len(rows) == split.filter("split = 'test'").count()
    assert all(lo <= r.predictedValue <= hi for r in rows)
    labelled = [r for r in rows if r.nextYearHits is not None]
    assert all(r.residual is None for r in rows if r.nextYearHits is None)
    assert sum(r.residual for r in labelled) / len(labelled) < \
        sum(abs(r.nextYearHits - mean) for r in labelled) / len(labelled)


def test_backtest_trains_on_earlier_seasons(spark, medium_dir):
    from playstats import jobs
    out = jobs.forecast_backtest_by_season(spark, medium_dir)
    labelled = jobs.next_season_labels(spark, medium_dir)
    seasons = sorted(r[0] for r in labelled.select("mlb_season").distinct().collect())
    got = sorted(r[0] for r in out.select("test_season").distinct().collect())
    assert got == seasons[1:]
    assert out.count() == labelled.filter(f"mlb_season > {seasons[0]}").count()


@pytest.mark.parametrize("mode", ["corrected", "literal"])
def test_training_seasons_precede_test(spark, medium_dir, mode):
    from playstats import jobs
    split = jobs._split(spark, medium_dir, mode)
    test_season = split.filter("split = 'test'").select("mlb_season").distinct().collect()
    assert len(test_season) == 1
    assert split.filter(f"split = 'train' and mlb_season >= {test_season[0][0]}").count() == 0

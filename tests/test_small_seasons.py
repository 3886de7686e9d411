"""Jobs over a few made-up plays whose results can be worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from playstats import jobs
from playstats.plans.upcoming import upcoming_season_forecast
from playstats.sources import tables
from tests.fixtures import glossary_df, play, plays_df


@pytest.fixture()
def data_dir(spark, scratch):
    """Batter a plays in 2014 and 2016, b in 2014, c in 2015; one play has no batter."""
    late = dt.datetime(2014, 4, 12)
    rows = [play("ABC201404010", "a", 20, 1, 1, loaded_at=dt.datetime(2014, 4, 2)),
            play("ABC201404010", "a", 3, 0, 2, loaded_at=dt.datetime(2014, 4, 2)),
            play("ABC201404010", "b", 20, 2, 3, loaded_at=late),
            play("ABC201404020", "a", 99, 0, 1, loaded_at=late),
            play("ABC201404020", "b", 99, 0, 2, loaded_at=dt.datetime(2014, 4, 3)),
            play("ABC201404020", None, 20, 1, 3, loaded_at=dt.datetime(2014, 4, 3)),
            play("ABC201504010", "c", 20, 1, 1, loaded_at=dt.datetime(2015, 4, 2)),
            play("ABC201604010", "a", 20, 4, 1, loaded_at=dt.datetime(2016, 4, 2))]
    plays_df(spark, rows).write.parquet(os.path.join(scratch, "play_events.parquet"))
    glossary_df(spark, [(1, 3, "so"), (2, 20, "hit")]).write.parquet(os.path.join(scratch, "event_glossary.parquet"))
    return scratch


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_spans_and_lookups(spark, data_dir):
    span = jobs.season_span(spark, data_dir).first()
    assert (span.seasons, span.first_season, span.last_season) == ([2014, 2015, 2016], 2014, 2016)
    assert _rows(jobs.unmapped_event_types(spark, data_dir), "event_type", "plays") == [(99, 2)]
    careers = _rows(jobs.batter_career_spans(spark, data_dir), "batter", "first_season", "last_season",
                    "seasons_played", "gap_years")
    assert careers == [("a", 2014, 2016, 2, 1), ("b", 2014, 2014, 1, 0), ("c", 2015, 2015, 1, 0)]
    late = _rows(jobs.late_arrival_profile(spark, data_dir), "mlb_season", "file_year", "plays", "late_plays",
                 "max_delay_days")
    assert late == [(2014, 2014, 6, 2, 11), (2015, 2015, 1, 0, 1), (2016, 2016, 1, 0, 1)]


def test_totals_and_game_distribution(spark, data_dir):
    totals = _rows(jobs.player_season_totals(spark, data_dir), "mlb_season", "batter", "hits", "strikeouts")
    assert totals == [(2014, "a", 1, 1), (2014, "b", 1, 0), (2015, "c", 1, 0), (2016, "a", 1, 0)]
    games = _rows(jobs.season_distribution_game(spark, data_dir), "game_id", "hits", "at_bats", "cumsum", "25pctl", "75pctl")
    assert games == [("ABC201404010", 2, 3, 2, 1.25, 1.75), ("ABC201404020", 1, 3, 3, 1.25, 1.75),
                     ("ABC201504010", 1, 1, 1, 1.0, 1.0), ("ABC201604010", 1, 1, 1, 1.0, 1.0)]


def test_slump_runs_and_preview(spark, data_dir):
    """Batter a's mean falls from 1 to 0.5 in 2014: the second game is a slump of one game."""
    runs = _rows(jobs.slump_runs(spark, data_dir).where("metric = 'hits'"), "mlb_season", "batter", "slump_id",
                 "first_game_id", "last_game_id", "games")
    assert runs == [(2014, "a", 2, "ABC201404020", "ABC201404020", 1), (2014, "b", 2, "ABC201404020", "ABC201404020", 1),
                    (2015, "c", 1, "ABC201504010", "ABC201504010", 1), (2016, "a", 1, "ABC201604010", "ABC201604010", 1)]
    preview = _rows(jobs.slump_preview(spark, data_dir), "mlb_season", "batter", "game_id", "in_hits_slump")
    assert [r[3] for r in preview] == [0, 1, 0, 1, 1, 1]


def test_forecast_from_year_files(spark, small_dir, scratch):
    """Year files written here lead to one forecast for each batter of the last season."""
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    texts: dict[str, list[str]] = {}
    for r in tables.read_event_lines(spark, small_dir).orderBy("line_id").collect():
        texts.setdefault(r.file_name, []).append(r.line)
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    listing, glossary = tables.read_listing(spark, small_dir), tables.read_glossary(spark, small_dir)
    out = os.path.join(scratch, "out")
    got = upcoming_season_forecast(spark, folder, listing, glossary, out).collect()
    features = jobs.ingest_event_files(spark, small_dir).where("batter IS NOT NULL")
    latest = features.agg({"mlb_season": "max"}).first()[0]
    batters = {r.batter for r in features.where(f"mlb_season = {latest}").select("batter").distinct().collect()}
    assert {(r.forecast_season, r.batter) for r in got} == {(latest + 1, b) for b in batters} and len(got) == len(batters)
    low, high = spark.read.parquet(os.path.join(out, "training")).selectExpr("min(nextYearHits)", "max(nextYearHits)").first()
    assert all(low <= r.predictedValue <= high for r in got)
    os.remove(os.path.join(folder, "all2012.csv"))
    with pytest.raises(Exception, match="all2012.csv"):
        upcoming_season_forecast(spark, folder, listing, glossary, os.path.join(scratch, "other"))


def test_forests_beat_the_mean_label(spark, medium_dir):
    for r in jobs.slump_features_forecast_value(spark, medium_dir).collect():
        if r.test_rows >= 30:
            assert max(r.totals_only_error, r.all_features_error) < r.mean_label_error
        assert r.train_rows > 0 and r.same_hits_error >= 0

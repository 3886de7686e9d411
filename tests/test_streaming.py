"""Streams that stop part-way and restart end with the batch results, with nothing lost or doubled."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playstats.functions.columns import game_date_from_id
from playstats.operators.lookup import resolve_glossary
from playstats.plans import  plays, slumps
from playstats.plans import sql as statements
from playstats.sources import tables
from playstats.sources.sinks import OPEN_PARTITIONS
from playstats.streaming.alerts import AlertPaths, slump_alerts, start_alerts
from playstats.streaming.appends import start_prepared_plays
from playstats.streaming import rollups
from playstats.streaming.sources import stream_folder, table_stream
from tests.compare import duckdb_result, rows_of_pandas, rows_of_spark


def _arrivals(df, order_col, parts):
    """Split a table into ``parts`` slices in ``order_col`` order (arrival batches)."""
    ranked = df.withColumn("__r", F.ntile(parts).over(Window.orderBy(order_col)))
    return [ranked.filter(F.col("__r") == i).drop("__r") for i in range(1, parts + 1)]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _same(a, b):
    assert sorted(rows_of_spark(a), key=_key) == sorted(rows_of_spark(b), key=_key)


@pytest.fixture()
def play_arrivals(spark, small_dir, scratch):
    events = tables.read_play_events(spark, small_dir)
    return events, _arrivals(events, "loaded_at", 4), os.path.join(scratch, "incoming")


def _deliver(batches, folder, upto):
    for i, b in enumerate(batches[:upto]):
        path = os.path.join(folder, f"part-{i:03d}")
        if not os.path.exists(path):
            b.coalesce(1).write.parquet(path)


def _stream(spark, folder, like):
    return stream_folder(spark, os.path.join(folder, "*"), like, max_files_per_trigger=1)


def test_prepared_plays_survive_restart(spark, small_dir, play_arrivals, scratch):
    events, batches, incoming = play_arrivals
    glossary = tables.read_glossary(spark, small_dir)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _deliver(batches, incoming, 2)
    start_prepared_plays(_stream(spark, incoming, events), glossary, out, ck).awaitTermination()
    _deliver(batches, incoming, 4)
    start_prepared_plays(_stream(spark, incoming, events), glossary, out, ck).awaitTermination()
    start_prepared_plays(_stream(spark, incoming, events), glossary, out, ck).awaitTermination()
    expected = plays.prepared_plays_from(events, glossary)
    _same(spark.read.parquet(out).select(*expected.columns), expected)


def test_streamed_plays_are_not_sorted_first(spark, small_dir, scratch):
    """The file sink looks the setting up in the session that the stream was started in."""
    session = spark.newSession()
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    start_prepared_plays(table_stream(session, small_dir, tables.PLAY_EVENTS), tables.read_glossary(session, small_dir),
                         out, ck).awaitTermination()
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == str(OPEN_PARTITIONS)
    assert session.read.parquet(out).count() == tables.read_play_events(session, small_dir).count()


def test_changed_batter_seasons_are_gathered_once(spark, scratch, monkeypatch):
    """The slump features read the games many times, so these come from a written table."""
    paths = rollups.RollupPaths(scratch)
    totals = spark.createDataFrame([(2014, "ABC201404010", dt.date(2014, 4, 1), "bmade001", 1, 4, 0)],
                                   paths.totals(rollups.GAME_KEYS).schema)
    plans, features = [], slumps.slump_features

    def seen(games):
        plans.append(games._jdf.queryExecution().executedPlan().toString())
        return features(games)

    monkeypatch.setattr(slumps, "slump_features", seen)
    rollups.refresh_slump_features(paths)(paths.totals(rollups.GAME_KEYS).write(totals, 0), 0)
    assert len(plans) == 1 and "Join" not in plans[0] and "Aggregate" not in plans[0]
    assert rollups.current_slump_features(spark, paths.feature_log).count() == 1


def test_a_batch_writes_only_the_keys_it_changed(spark, small_dir, scratch):
    """The second batch brings one play, so it adds one row, whatever came before."""
    events = tables.read_play_events(spark, small_dir)
    one = events.filter("batter IS NOT NULL").limit(1)
    incoming, paths = os.path.join(scratch, "incoming"), rollups.RollupPaths(os.path.join(scratch, "totals"))
    resolved = resolve_glossary(tables.read_glossary(spark, small_dir))
    for upto in (1, 2):
        _deliver([events, one], incoming, upto)
        rollups.start_totals(plays.prepare_plays(_stream(spark, incoming, events), resolved), rollups.SEASON_KEYS,
                             paths).awaitTermination()
    assert spark.read.parquet(paths.changes).filter("batch_id = 1").count() == 1


def test_late_batches_do_not_read_all_earlier_ones(spark, small_dir, scratch):
    """Totals that were written in full stand for the changes before them, also after a restart."""
    events = tables.read_play_events(spark, small_dir)
    batches = _arrivals(events, "loaded_at", 5)
    incoming, paths = os.path.join(scratch, "incoming"), rollups.RollupPaths(os.path.join(scratch, "totals"))
    resolved = resolve_glossary(tables.read_glossary(spark, small_dir))
    for upto in (3, 5):
        _deliver(batches, incoming, upto)
        rollups.start_totals(plays.prepare_plays(_stream(spark, incoming, events), resolved), rollups.SEASON_KEYS, paths,
                             merge_batches=2).awaitTermination()
    expected = slumps.player_season_totals(slumps.player_game_totals(plays.prepare_plays(events, resolved)))
    # What the full table covers may be lost: it isn't read again.
    for batch in range(4):
        for folder, _, files in os.walk(os.path.join(paths.changes, f"batch_id={batch}")):
            for file in files:
                os.remove(os.path.join(folder, file))
    _same(rollups.current_totals(spark, paths, rollups.SEASON_KEYS).select(*expected.columns), expected)


def test_first_batch_without_batters(spark, small_dir, scratch):
    """Totals start with the first batch that has a batter; before that they are empty."""
    events = tables.read_play_events(spark, small_dir)
    nobody = events.limit(20).withColumn("batter", F.lit(None).cast("string"))
    incoming = os.path.join(scratch, "incoming")
    paths = rollups.RollupPaths(os.path.join(scratch, "totals"))
    resolved = resolve_glossary(tables.read_glossary(spark, small_dir))
    assert rollups.current_games(spark, paths).count() == 0
    for upto in (1, 2):
        _deliver([nobody, events], incoming, upto)
        rollups.start_totals(plays.prepare_plays(_stream(spark, incoming, events), resolved), rollups.GAME_KEYS, paths,
                             rollups.refresh_slump_features(paths)).awaitTermination()
        if upto == 1:
            assert rollups.current_slump_features(spark, paths.feature_log).count() == 0
    expected = slumps.player_game_totals(plays.prepare_plays(events, resolved))
    _same(rollups.current_games(spark, paths).select(*expected.columns), expected)


def _plays_of(spark, rows):
    """Plays made up for the test: batter, game, loading date and whether it was a hit."""
    schema = "batter string, game_id string, loaded_at timestamp, hit_flag int, strikeout_flag int"
    return (spark.createDataFrame([(b, g, dt.datetime.fromisoformat(d), hit, 0) for b, g, d, hit in rows], schema)
            .withColumn("game_date", game_date_from_id()).withColumn("mlb_season", F.year("game_date")))


def test_late_plays_raise_and_clear_slump_alerts(spark, scratch):
    """Four games without a hit after ten with one; late plays end the slump, and later ones bring it back."""
    games = [("a", f"KIB201004{day:02d}0", f"2010-04-{day + 1:02d}T06:00:00", int(day <= 10)) for day in range(1, 15)]
    late = [("a", "KIB201004120", "2010-04-20T06:00:00", 1), ("a", "KIB201004130", "2010-04-20T07:00:00", 1),
            ("a", "KIB201004010", "2010-04-22T06:00:00", 1), ("a", "KIB201004020", "2010-04-22T06:00:00", 1)]
    nobody = [(None, "KIB201004010", "2010-04-25T06:00:00", 1)]
    plays_table = _plays_of(spark, games + late + nobody)
    incoming, paths = os.path.join(scratch, "incoming"), AlertPaths(os.path.join(scratch, "alerts"))
    _deliver([plays_table], incoming, 1)
    start_alerts(_stream(spark, incoming, plays_table), paths).awaitTermination()
    rows = slump_alerts(spark, paths, all_arrived=True).orderBy("alert_date").collect()
    # 13 games: 7 of the last ten against 10 * 10 / 13 * 0.85 = 6.5; 14 games: 6 against 6.07.
    # April 20 brings 8 against 7.3, April 22 two hits of long ago: 8 against 8.5.
    assert [(r.metric, str(r.alert_date), r.game_id, r.status) for r in rows] == [
        ("hits", "2010-04-15", "KIB201004140", "raised"), ("hits", "2010-04-20", "KIB201004140", "cleared"),
        ("hits", "2010-04-22", "KIB201004140", "raised")]


@pytest.mark.parametrize("parts", [1, 7])
def test_slump_alerts_do_not_depend_on_batches(spark, medium_dir, scratch, parts):
    """Any cut of the stream, restarts and full tables on the way give the same alerts; none is taken back."""
    events = tables.read_play_events(spark, medium_dir)
    resolved = resolve_glossary(tables.read_glossary(spark, medium_dir))
    incoming, paths = os.path.join(scratch, "incoming"), AlertPaths(os.path.join(scratch, "alerts"))
    batches, early = _arrivals(events, "loaded_at", parts), set()
    for upto in (parts // 2, parts):
        _deliver(batches, incoming, upto)
        if upto:
            start_alerts(plays.prepare_plays(_stream(spark, incoming, events), resolved), paths, merge_batches=2).awaitTermination()
            now = set(rows_of_spark(slump_alerts(spark, paths)))
            assert early <= now
            early = now
    expected = rows_of_pandas(duckdb_result(medium_dir, statements.load("streaming_slump_alerts")))
    got = rows_of_spark(slump_alerts(spark, paths, all_arrived=True))
    assert expected and sorted(got) == sorted(expected)

"""Physical plans: no Python in the hot path, pruned scans, broadcast only for small sides."""

from __future__ import annotations

import pytest

from playstats import jobs
from playstats.plans import plays, repeats, slumps
from playstats.sources import tables
from playstats.sources.storage import saved


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, d: jobs.prepare_plays(s, d),
    lambda s, d: slumps.slump_features(slumps.player_game_totals(jobs.prepare_plays(s, d))),
    lambda s, d: slumps.slump_features(slumps.player_game_totals(jobs.prepare_plays(s, d)), mode="literal"),
    lambda s, d: jobs.event_line_quarantine(s, d),
])
def test_no_python_evaluation(spark, small_dir, build):
    plan = _plan(build(spark, small_dir))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_game_sample_filter_is_pushed_to_the_scan(spark, small_dir):
    prepared = plays.prepared_plays_from(tables.read_play_events(spark, small_dir),
                                         tables.read_glossary(spark, small_dir))
    plan = _plan(plays.game_sample(prepared, "ABC201404010"))
    assert "PushedFilters: [IsNotNull(game_id), EqualTo(game_id,ABC201404010)]" in plan


def test_glossary_is_broadcast(spark, small_dir):
    plan = _plan(jobs.prepare_plays(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_repeated_plays_are_shuffled_once(spark, small_dir):
    plan = _plan(repeats.latest_versions(tables.read_play_events(spark, small_dir)))
    assert plan.count("Exchange ") == 1
    assert "Aggregate" not in plan.split("Exchange ")[1]


def test_few_contradicted_plays_are_looked_up_without_a_shuffle(spark, small_dir):
    events = tables.read_play_events(spark, small_dir)
    versions = saved(repeats.latest_versions(events), "versions")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    # The plays of this table count as many here, and those contradicted as few.
    spark.conf.set(setting, "4k")
    try:
        assert "Exchange hashpartitioning" not in _plan(repeats.conflicting(events, versions))
    finally:
        spark.conf.set(setting, before)

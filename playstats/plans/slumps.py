"""Roll plays up to batter games and seasons, and find slumps in each batter season.

A slump is a run of consecutive games in which the batter's season-to-date
mean of a metric is at or beyond the batter's own season percentile of that
mean (at or below the 15th percentile for hits, at or above the 85th for
strikeouts).  The measure is retrospective: the percentile uses the whole
season, so a flag depends on later games.

Two readings are offered through ``mode``:

* ``"corrected"``: the running mean, positions and runs restart for every
  batter season.
* ``"literal"``: the running mean and positions run over the whole table
  sorted by season, batter and game and never reset, and a run id is carried
  only one row forward, possibly into the next batter.

Both readings sort the player-game table across partitions and keep every
window inside one of them (see ``operators.sequence``), so neither a batter who
plays in most games nor a whole season has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.operators.guards import guarded_left_join
from playstats.operators.sequence import PART, exact_ratio, in_order, literal_run_ids, run_ids, running
from playstats.sources.storage import saved

KEYS = ("mlb_season", "batter")
ORDER = ("game_date", "game_id")
MODES = ("corrected", "literal")


@dataclass(frozen=True)
class SlumpSpec:
    """A metric, its percentile (0 to 100) and the side that counts as a slump."""

    metric: str
    percentile: int
    direction: str

    @property
    def mean_col(self) -> str:
        return f"{self.metric}_STDT"

    @property
    def threshold_col(self) -> str:
        return f"{self.metric}_STDT_{self.percentile}pctl"

    @property
    def flag_col(self) -> str:
        return f"in_{self.metric}_slump"

    @property
    def id_col(self) -> str:
        return f"{self.metric}_slump_id"


HITS = SlumpSpec("hits", 15, "low")
STRIKEOUTS = SlumpSpec("strikeouts", 85, "high")
DEFAULT_SPECS = (HITS, STRIKEOUTS)


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def spec_for(metric: str, percentile: int | None = None) -> SlumpSpec:
    """The slump rule of a metric: low for hits, high for strikeouts."""
    if metric == "hits":
        return SlumpSpec("hits", HITS.percentile if percentile is None else percentile, "low")
    if metric == "strikeouts":
        return SlumpSpec("strikeouts",
                         STRIKEOUTS.percentile if percentile is None else percentile, "high")
    raise ValueError(f"no slump rule for metric {metric!r}")


def player_game_totals(plays: DataFrame) -> DataFrame:
    """One row per (season, game, date, batter): hits, hits per play, strikeouts.

    Plays without a batter are left out.  Two games on one date stay apart.
    """
    return (plays.filter(F.col("batter").isNotNull())
            .groupBy("mlb_season", "game_id", "game_date", "batter")
            .agg(F.sum("hit_flag").cast("bigint").alias("hits"),
                 F.avg("hit_flag").alias("batting_avg"),
                 F.sum("strikeout_flag").cast("bigint").alias("strikeouts")))


def player_season_totals(games: DataFrame) -> DataFrame:
    """Per (season, batter): total hits and strikeouts over the batter's games."""
    return (games.groupBy(*KEYS)
            .agg(F.sum("hits").cast("bigint").alias("hits"),
                 F.sum("strikeouts").cast("bigint").alias("strikeouts")))


def _detail_columns(specs: Sequence[SlumpSpec]) -> list[str]:
    cols = [*KEYS, *ORDER]
    for s in specs:
        cols += [s.metric, s.mean_col, s.threshold_col, s.flag_col]
    cols.append("increment_index")
    cols += [s.id_col for s in specs]
    return cols


def _with_season_values(df: DataFrame, values: DataFrame) -> DataFrame:
    """Join a table of one row per batter season; games without a season form one too."""
    right = values.withColumnsRenamed({k: f"__{k}" for k in KEYS})
    season, batter = (F.col(k).eqNullSafe(F.col(f"__{k}")) for k in KEYS)
    return df.join(right, season & batter).drop(*[f"__{k}" for k in KEYS])


def _mean(s: SlumpSpec) -> Column:
    return F.col(f"__run_{s.metric}") / F.col("__pos")


def _exact_mean(s: SlumpSpec) -> Column:
    return exact_ratio(F.col(f"__run_{s.metric}"), F.col("__pos"))


def _thresholds(means: DataFrame, specs: Sequence[SlumpSpec]) -> DataFrame:
    """Per batter season and metric: the percentile of the running means and the last mean that is flagged.

    The percentile lies between the means at the two places around
    (n - 1) q / 100 of the sorted season.  The flagged means end at the place
    that whole-number arithmetic gives, and are compared as exact fractions, so
    no flag depends on the last bit of a double.
    """
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("spec"), _exact_mean(s).alias("exact"), _mean(s).alias("mean"))
                               for i, s in enumerate(specs)]))
    order = ["spec", *KEYS, "exact", *ORDER]
    values = in_order(means.select(*KEYS, *ORDER, "__n", each.alias("v")).select(*KEYS, *ORDER, "__n", "v.*"), order)
    ranked = running(values, ["spec", *KEYS], order, {"rank": F.lit(1)})

    steps = F.col("__n") - 1
    needed, found, results = F.lit(False), [], []
    for i, s in enumerate(specs):
        place = steps.cast("double") * F.lit(s.percentile / 100.0)
        lower, upper = F.floor(place), F.ceil(place)
        last = F.call_function("div", steps * s.percentile + (0 if s.direction == "low" else 99), F.lit(100))
        own = F.col("spec") == i
        needed = needed | own & (F.col("rank") - 1).isin(lower, upper, last)
        for name, at, value in (("lower", lower, "mean"), ("upper", upper, "mean"), ("last", last, "exact")):
            found.append(F.max(F.when(own & (F.col("rank") - 1 == at), F.col(value))).alias(f"__{name}_{i}"))
        low, high = F.col(f"__lower_{i}"), F.col(f"__upper_{i}")
        between = (upper - place) * low + (place - lower) * high
        results += [F.when(low == high, low).otherwise(between).alias(s.threshold_col), F.col(f"__last_{i}")]
    return (ranked.where(needed).groupBy(*KEYS).agg(F.max("__n").alias("__n"), *found).select(*KEYS, *results))


def slump_detail(games: DataFrame, specs: Sequence[SlumpSpec] = DEFAULT_SPECS,
                 mode: str = "corrected") -> DataFrame:
    """Per batter game: running mean, threshold, flag, position and run id per metric.

    ``increment_index`` is the game's position in its batter season
    (corrected) or in the whole sorted table (literal).
    """
    _check_mode(mode)
    specs = list(specs)
    restart = list(KEYS) if mode == "corrected" else []
    order = [*KEYS, *ORDER]
    base = games.select(*order, *[s.metric for s in specs])
    sizes = base.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("__n"))
    means = running(in_order(_with_season_values(base, sizes), order), restart, order,
                    {"__pos": F.lit(1), **{f"__run_{s.metric}": F.col(s.metric) for s in specs}})
    flagged = _with_season_values(means, _thresholds(means, specs))
    for i, s in enumerate(specs):
        last = F.col(f"__last_{i}")
        beyond = _exact_mean(s) <= last if s.direction == "low" else _exact_mean(s) >= last
        flagged = flagged.withColumns({s.mean_col: _mean(s), s.flag_col: F.when(beyond, 1).otherwise(0)})
    flagged = saved(flagged.select(
        PART, *order, F.col("__pos").cast("bigint").alias("increment_index"),
        *[c for s in specs for c in (s.metric, s.mean_col, s.threshold_col, s.flag_col)]), "slump_flags")

    position = F.col("increment_index")
    df = running(flagged, restart, order, {},
                 {f"__unflagged_{s.metric}": F.when(F.col(s.flag_col) == 0, position) for s in specs})
    for s in specs:
        flag, unflagged = F.col(s.flag_col), F.col(f"__unflagged_{s.metric}")
        df = df.withColumn(s.id_col, run_ids(flag, unflagged) if mode == "corrected"
                           else literal_run_ids(flag, unflagged, position))
    return df.select(*_detail_columns(specs))


def metric_detail(detail: DataFrame, spec: SlumpSpec) -> DataFrame:
    """The columns of one metric from a (possibly multi-metric) detail table."""
    return detail.select(*KEYS, *ORDER, spec.metric, spec.mean_col, spec.threshold_col,
                         spec.flag_col, "increment_index", spec.id_col)


def slump_summary(detail: DataFrame, specs: Sequence[SlumpSpec] = DEFAULT_SPECS) -> DataFrame:
    """Per (season, batter) and metric: distinct runs, games in runs and their ratio."""
    aggs = []
    for s in specs:
        aggs += [F.count_distinct(s.id_col).alias(f"{s.metric}_slump_count"),
                 F.count(s.id_col).alias(f"{s.metric}_slump_days")]
    out = detail.groupBy(*KEYS).agg(*aggs)
    for s in specs:
        out = out.withColumn(f"{s.metric}_slump_avg_len",
                             F.try_divide(F.col(f"{s.metric}_slump_days").cast("double"),
                                          F.col(f"{s.metric}_slump_count").cast("double")))
    return out


def feature_columns(specs: Sequence[SlumpSpec] = DEFAULT_SPECS) -> list[str]:
    return [f"{s.metric}_slump_{x}" for s in specs for x in ("count", "days", "avg_len")]


def slump_features(games: DataFrame, specs: Sequence[SlumpSpec] = DEFAULT_SPECS,
                   mode: str = "corrected") -> DataFrame:
    """Slump count, days and average length per (season, batter) for each metric.

    The summaries are joined onto the distinct batter seasons with a guard
    that fails the job if the join would add rows.
    """
    detail = slump_detail(games, specs, mode)
    keys = games.select(*KEYS).distinct()
    out = guarded_left_join(keys, slump_summary(detail, specs), KEYS, what="slump summary")
    return out.select(*KEYS, *feature_columns(specs))


def slump_runs(games: DataFrame, specs: Sequence[SlumpSpec] = DEFAULT_SPECS) -> DataFrame:
    """One row per slump run (corrected reading): first and last game and length.

    Every detail row is turned into one (metric, run id) row per metric, so
    all metrics are grouped in a single aggregate over one detail pass.
    """
    detail = slump_detail(games, specs, "corrected")
    per_metric = F.explode(F.array(*[
        F.struct(F.lit(s.metric).alias("metric"), F.col(s.id_col).alias("slump_id")) for s in specs]))
    runs = (detail.select(*KEYS, *ORDER, per_metric.alias("m"))
            .select("m.metric", *KEYS, "m.slump_id", *ORDER)
            .filter(F.col("slump_id").isNotNull()))
    first = F.min(F.struct("game_date", "game_id"))
    last = F.max(F.struct("game_date", "game_id"))
    return (runs.groupBy("metric", *KEYS, "slump_id")
            .agg(first.alias("__first"), last.alias("__last"), F.count(F.lit(1)).alias("games"))
            .select("metric", *KEYS, "slump_id",
                    F.col("__first.game_date").alias("first_game_date"),
                    F.col("__first.game_id").alias("first_game_id"),
                    F.col("__last.game_date").alias("last_game_date"),
                    F.col("__last.game_id").alias("last_game_id"),
                    "games"))


def sort_games(df: DataFrame) -> DataFrame:
    """Rows in season, batter, date and game order, for output."""
    return df.orderBy(*KEYS, *ORDER)


def slump_preview(detail: DataFrame, n: int = 2000) -> DataFrame:
    """The first ``n`` detail rows in season, batter and game order (a top-n sort)."""
    return sort_games(detail).limit(n)


def player_season_features(games: DataFrame, specs: Sequence[SlumpSpec] = DEFAULT_SPECS,
                           mode: str = "corrected") -> DataFrame:
    """Season totals plus the slump features of each metric, per (season, batter)."""
    totals = player_season_totals(games)
    feats = slump_features(games, specs, mode)
    out = guarded_left_join(totals, feats, KEYS, what="slump features")
    return out.select(*KEYS, "hits", "strikeouts", *feature_columns(specs))

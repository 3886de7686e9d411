"""DuckDB SQL stating what each query returns, one ``<query>.sql`` file per result.

The statements run over the input tables registered as views under their own
names (``play_events``, ``event_glossary``, ``event_lines``,
``column_listing``).  They serve as an independent statement of each result
for the test suite; the jobs themselves never run them.
"""

from __future__ import annotations

from importlib import resources


#: Queries that return the rows of another one by another route.
SAME_ROWS = {
    "export_plays_csv": "prepare_plays",
    "streaming_event_line_ingest": "ingest_event_files",
    "streaming_player_game_totals": "player_game_totals",
    "streaming_player_season_totals": "player_season_totals",
    "streaming_prepared_plays": "prepare_plays",
    "streaming_season_distribution": "season_distribution_player",
    "streaming_slump_features": "slump_features",
    "write_plays_by_season": "prepare_plays",
}


def load(name: str) -> str:
    """The SQL text of query ``name``."""
    name = SAME_ROWS.get(name, name)
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    """Every query's SQL, by query name."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    out.update((name, out[same]) for name, same in SAME_ROWS.items())
    return dict(sorted(out.items()))

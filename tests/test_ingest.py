"""Raw-line parsing, quarantine reasons, strict ingest, partitioned rewrites and CSV round trips."""

from __future__ import annotations

import os

import pytest
from playstats.sources.sinks import OPEN_PARTITIONS, read_csv, write_csv, write_partitioned
from tests.fixtures import glossary_df

FIELDS = ["Game ID", "Event Number", "Batter", "Pitcher", "Pitch Sequence", "Pitcher-Hand",
          "Batted Ball Type", "Fielded By", "Hit Location", "Event Type", "Hit Value", "Event Text"]

# Made-up raw event-file lines, some deliberately broken.
LINES = [
    (1, "all2014.csv", "ABC201404010,1,bmade001,pmade001,CX,R,G,6,,1,0,G6"),
    (2, "all2014.csv", 'ABC201404010,2,bmade002,pmade001,CX,R,,,,4,1,"S8, ""deep"" drive"'),
    (3, "all2014.csv", ""),
    (4, "all2014.csv", "ABC201404010,3,bmade001,pmade001,CX,R,,,,4,1"),
    (5, "all2014.csv", "ABC201404010,3,bmade001,pmade001,CX,R,,,,4,1,S,extra"),
    (6, "all2014.csv", 'ABC201404010,4,bmade001,pmade001,CX,R,,,,4,1,"open quote'),
    (7, "all2014.csv", "ABC201402300,5,bmade001,pmade001,CX,R,,,,4,1,S"),
    (8, "all2014.csv", "ABC201404010,?,bmade001,pmade001,CX,R,,,,4,1,S"),
    (9, "all2014.csv", "ABC201404010,6,bmade001,pmade001,CX,R,,,,99999999999,1,S"),
    (10, "all2015.csv", "ABC201404010,7,bmade003,pmade001,CX,R,,,,1,0,late file"),
    (11, "all2016.csv", "ABC000004010,1,bmade003,pmade001,CX,R,,,,1,0,X"),
    (12, "all2016.csv", "ABC201613010,1,bmade003,pmade001,CX,R,,,,1,0,X"),
    (13, "all2016.csv", "ABC201604010,1,bmade003,pmade001,CX,R,,,,1,0,X"),
    (14, "all2016.csv", "ABC201604010,1,bmade003,pmade001,CX,R,,,,1,0,X"),
    (15, "all2017.csv", "ABC201704010,1,bmade003,pmade001,CX,R,,,,1,0,X"),
]


@pytest.fixture()
def raw(spark):
    lines = spark.createDataFrame(LINES, "line_id bigint, file_name string, line string")
    listing = spark.createDataFrame(list(enumerate(FIELDS, 1)), "position int, description string")
    glossary = glossary_df(spark, [(1, 1, "out"), (2, 4, "hit")])
    return lines, listing, glossary


def test_rewriting_one_season_leaves_the_others(spark, scratch):
    df = spark.createDataFrame([(2014, "a"), (2014, "b"), (2015, "c")], "mlb_season int, v string")
    write_partitioned(df, scratch)
    write_partitioned(spark.createDataFrame([(2014, "z")], "mlb_season int, v string"), scratch)
    got = sorted((r.mlb_season, r.v) for r in spark.read.parquet(scratch).collect())
    assert got == [(2014, "z"), (2015, "c")]


def test_csv_round_trip_keeps_odd_texts(spark, scratch):
    # Made-up texts with commas, quotes, line breaks and edge spaces.
    rows = [(1, 'a "quoted", text'), (2, "line\nbreak"), (3, "  spaced  "), (4, None), (5, "x" * 5000)]
    df = spark.createDataFrame(rows, "id int, text string")
    write_csv(df, scratch)
    back = {r.id: r.text for r in read_csv(spark, scratch, df.schema).collect()}
    assert back == dict(rows)
    with open([os.path.join(scratch, f) for f in os.listdir(scratch) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "id,text"


def test_partitioned_writes_do_not_sort_first(spark, scratch):
    """Few partitions are written side by side; with more than are kept open, all rows arrive too."""
    session = spark.newSession()
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    assert session.conf.get(setting) == "0"
    df = session.range(500).selectExpr("id", f"CAST(id % {OPEN_PARTITIONS + 9} AS int) AS part")
    write_partitioned(df, scratch, ("part",))
    assert session.conf.get(setting) == str(OPEN_PARTITIONS)
    assert sorted(map(tuple, session.read.parquet(scratch).collect())) == sorted(map(tuple, df.collect()))


def test_csv_files_are_limited(spark, scratch):
    df = spark.range(10).coalesce(1)
    write_csv(df, scratch, file_rows=4)
    assert len([f for f in os.listdir(scratch) if f.endswith(".csv")]) == 3
    assert sorted(r.id for r in read_csv(spark, scratch, df.schema).collect()) == list(range(10))


def _line(line_id, file_year, game, number, bad=False):
    """A made-up raw line; a bad one lacks its last field."""
    text = f"{game},{number},bmade001,pmade001,CX,R,,,,1,0" + ("" if bad else ",X")
    return (line_id, f"all{file_year}.csv", text)


YEARS = [_line(1, 2014, "ABC201404010", 1), _line(2, 2014, "ABC201404010", 2, bad=True),
         _line(3, 2015, "ABC201404020", 1), _line(4, 2015, "ABC201504010", 1), _line(5, 2016, "ABC201504020", 1),
         _line(6, 2016, "ABC201604010", 1, bad=True), _line(7, 2014, "ABC201304010", 1)]


def _contents(spark, paths):
    plays = spark.read.parquet(paths.prepared).select("game_id", "event_number", "mlb_season", "file_year").collect()
    bad = spark.read.parquet(paths.quarantine).select("line_id", "reason").collect()
    return sorted(map(tuple, plays)), sorted(map(tuple, bad))

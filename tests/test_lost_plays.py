"""Gaps in numbered plays, found again among bad lines and in other files."""

from __future__ import annotations

import random
from collections import Counter

from playstats.plans.lost_plays import games_with_lost_plays

NAMES = ["game_id", "event_number", "event_type", "hit_value", "event_text"]
SCHEMA = "line_id bigint, file_name string, line string"


def test_hand_made_gaps(spark):
    """Made-up lines; the second game's id holds a comma, so it is quoted where it can be read."""
    lines = [("all2014.csv", "ABC201404010,1,1,0,x"), ("all2014.csv", "ABC201404010,1,1,0,x"), ("all2014.csv", "ABC201404010,9,1,0,x"),
             ("all2014.csv", "ABC201404010,2,bad,0,x"), ("all2014.csv", "ABC201404010,2,1,0"), ("all2014.csv", "ABC201404010,03,bad,0,x"),
             ("all2014.csv", "ABC201404010,12,bad,0,x"), ("all2014.csv", "ABC201404010,9,bad,0,x"), ("all2017.csv", "ABC201404010,2,1,0,x"),
             ("all2017.csv", "ABC201404010,4,1,0,x"), ("all2017.csv", "ABC201404010,5,bad,0,x"), ("all2017.csv", "ABC201404010,10,1,0,x"),
             ("all2014.csv", '"ABC201404020,1",3,1,0,x'), ("all2014.csv", "ABC201404020,1,2,bad,0"), ("all2014.csv", "ABC201404020,0,1,0,x"),
             ("all2014.csv", "ABC201404020,,1,0,x"), ("all2014.csv", "ABC201404030,1,1,0,x"), ("all2014.csv", "ABC201404040,2147483647,1,0,x"),
             ("all2014.csv", "")]
    df = spark.createDataFrame([(i, *x) for i, x in enumerate(lines)], SCHEMA)
    got = {r.game_id: tuple(r)[2:] for r in games_with_lost_plays(df, NAMES, 2010, 2016).collect()}
    # Plays, lost ones, and those among bad lines, in other files and in neither.
    assert got == {"ABC201404010": (2, 7, 1, 2, 5), "ABC201404020,1": (1, 2, 1, 0, 1), "ABC201404040": (1, 2147483646, 0, 0, 2147483646)}


def test_same_as_counting(spark):
    rng, lines = random.Random(3), []
    for _ in range(900):
        game, number = f"ABC201{rng.randint(0, 6)}0401{rng.randint(0, 3)}", rng.randint(1, 40)
        lines.append((rng.choice(["all2012.csv"] * 4 + ["all2017.csv"]), f"{game},{number},{rng.choice(['1', '1', '1', 'bad'])},0,x"))
    here, bad, other = (Counter(tuple(x.split(",")[:2]) for f, x in lines if (f == "all2012.csv") == a and ("bad" in x) == b)
                        for a, b in ((True, False), (True, True), (False, False)))
    expected = {}
    for game in {g for g, _ in here}:
        largest = max(int(n) for g, n in here if g == game)
        lost = {(game, str(n)) for n in range(1, largest + 1)} - set(here)
        if lost:
            expected[game] = (int(game[3:7]), game, largest - len(lost), len(lost), len(lost & set(bad)), len(lost & set(other)),
                              len(lost - set(bad) - set(other)))
    df = spark.createDataFrame([(i, *x) for i, x in enumerate(lines)], SCHEMA)
    assert {r.game_id: tuple(r) for r in games_with_lost_plays(df, NAMES, 2010, 2016).collect()} == expected
    assert games_with_lost_plays(df.limit(0), NAMES, 2010, 2016).count() == 0

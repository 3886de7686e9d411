"""Every document's way through the corpus pipeline, on a small made-up corpus."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, copies string"


def _prose(rng, n):
    return " ".join(rng.choice("bala kemo tiru sona pelu miro gani".split()) + str(rng.randint(0, 60)) for _ in range(n)) + "."


def _corpus():
    """Rows, and what is to happen to each: kept, or the stage that takes it."""
    rng, rows = random.Random(11), []
    good = [_prose(rng, 120) for _ in range(90)]
    passage = _prose(rng, 30)
    rows += [(i, t, "kept") for i, t in enumerate(good)]
    rows += [(200 + i, "### %% $$ " * rng.randint(20, 40) + f"#{i}", "quality") for i in range(40)]
    rows += [(300 + i, good[i % 3], "near duplicates") for i in range(20)]
    rows += [(5, _prose(rng, 120), "kept"), (305, _prose(rng, 120), "kept")]  # ids that other texts have too
    rows += [(400 + i, f"{_prose(rng, 60)} {passage} {_prose(rng, 60)}", "decontamination") for i in range(5)]
    return rows, passage


def test_every_document(spark, tmp_path):
    rows, passage = _corpus()
    docs = [(i, t, "xx", ("a", "b", None)[i % 3], len(t), f"own {i}") for i, t, _ in rows]
    spark.createDataFrame(docs, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(fate != "quality"), 0) for i, _, fate in rows if i % 2], "doc_id long, quality int, toxic int") \
        .dropDuplicates(["doc_id"]).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left, table = Counter(docs), spark.read.parquet(f"{tmp_path}/documents.parquet")
    fates = {(i, t): fate for i, t, fate in rows}
    for name, stage in corpus_pipeline.STAGES[:3]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        left = Counter({r: n for r, n in left.items() if fates[r[:2]] != name})
        assert Counter(map(tuple, table.collect())) == left, name

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    taken = Counter(tuple(r)[:6] for r in result)
    assert set(taken) <= set(left) and max(taken.values()) <= 2
    words = sum(len(r[1].split()) for r in left)
    assert abs(sum(len(r.text.split()) for r in result) - 1.5 * words) < 0.03 * words
    shards = Counter(r.shard for r in result)
    assert len(shards) == 8 and max(shards.values()) - min(shards.values()) <= 1
    assert all(sorted(r.slot for r in result if r.shard == k) == list(range(n)) for k, n in shards.items())

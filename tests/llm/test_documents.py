"""Corpus operators against brute force on small made-up documents, odd rows included."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playstats.llm import components, decontamination, language, lines, mixing, neighbours, quality, sharding, simhash

WORDS = {"xx": "bala kemo tiru sona pelu miro gani".split(), "yy": "schön wurst zwerg knecht pfropf stumpf".split()}
SCHEMA = "doc_id long, text string, lang string, source string, shard string, copies int"


def _sentence(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + str(rng.randint(0, 40)) * (rng.random() < 0.5) for _ in range(n))


def _rows():
    """Made-up documents: two languages, copies, near copies, nulls, an empty and a very long text."""
    rng, rows = random.Random(3), []
    for i in range(60):
        lang = ("xx", "yy")[i % 2]
        rows.append((i, _sentence(rng, lang, 60), lang, ("a", "b", None)[i % 3], "s", 1))
    rows += [(100 + i, rows[0][1] + " end" * (i % 2), "xx", "a", None, None) for i in range(20)]
    rows += [(200, None, None, None, None, None), (201, "", "xx", "a", "s", 1), (202, "123 456 !!", "xx", "b", "s", 1),
             (203, _sentence(rng, "yy", 5000), "yy", "b", "s", 1), (203, "kemo", "xx", "b", "s", 1)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(4)


def test_languages(docs):
    profiles = language.learn_profiles(docs.where("doc_id < 30"))
    rows = {(r.doc_id, r.score > 0): r.lang_pred for r in language.predict_language(docs, profiles).collect()}
    assert all(rows[i, True] == ("xx", "yy")[i % 2] for i in range(30, 60))
    assert rows[200, False] == rows[201, False] == rows[202, False] == "und"
    assert language.predict_language(docs.limit(0), profiles).count() == 0
    nothing = language.learn_profiles(docs.limit(0))
    assert {r.lang_pred for r in language.predict_language(docs, nothing).collect()} == {"und"}


def test_language_by_brute_force(spark):
    """Profiles and distances counted with plain dictionaries."""
    rng = random.Random(21)
    learnt = [(_sentence(rng, lang, rng.randint(1, 30)), lang) for lang in ("xx", "yy") for _ in range(15)]
    asked = [_sentence(rng, rng.choice(["xx", "yy"]), rng.randint(1, 6)) + rng.choice(["", " bala schön", " 7,ß"]) for _ in range(60)]

    def ranked(texts):
        counts = Counter()
        for text in texts:
            chars = "".join(c if c.isalpha() else " " for c in text.lower())
            line = f" {' '.join(chars.split())} "
            for n in (1, 2, 3):
                for i in range(len(line) - n + 1):
                    gram = line[i:i + n]
                    if gram.strip() and " " not in gram[1:-1]:
                        counts[gram] += 1
        return sorted(counts, key=lambda g: (-counts[g], len(g), [ord(c) for c in g]))[:language.PROFILE_SIZE]

    profiles = {lang: {g: i for i, g in enumerate(ranked([t for t, x in learnt if x == lang]))} for lang in ("xx", "yy")}
    expected = {}
    for i, text in enumerate(asked):
        far = {lang: sum(min(abs(p[g] - n), 400) if g in p else 400 for n, g in enumerate(ranked([text]))) for lang, p in profiles.items()}
        expected[i] = min(far, key=lambda x: (far[x], x)), round(1 - min(far.values()) / (400 * len(ranked([text]))), 9)
    found = language.learn_profiles(spark.createDataFrame(learnt, "text string, lang string"))
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    assert {r.doc_id: (r.lang_pred, round(r.score, 9)) for r in language.predict_language(docs, found).collect()} == expected


def test_language_with_one_text_many_times(spark):
    text = _sentence(random.Random(1), "yy", 50)
    other = [(_sentence(random.Random(i), "xx", 20), "xx") for i in range(300)]
    for copies in range(5):  # whatever the text's hash is
        profiles = language.learn_profiles(spark.createDataFrame([(f"{text} {copies}", "yy")] * 200 + other, "text string, lang string"), 10)
        assert profiles.languages == ["xx", "yy"]


def test_quality(spark, docs):
    rng = random.Random(1)
    junk = spark.createDataFrame([(1000 + i, " ".join(["###%%"] * rng.randint(20, 60)), "xx", "a", "s", 1) for i in range(40)], SCHEMA)
    both = docs.union(junk)
    labels = both.where("text IS NOT NULL").select("doc_id", F.when(F.col("doc_id") < 1000, 1).otherwise(0).alias("quality"))
    scored = quality.score_quality(both, labels, F.col("doc_id") % 2 == 0).collect()
    assert len(scored) == both.count() and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == (r.doc_id < 1000) for r in scored if r.doc_id % 2 and r.doc_id not in (201, 203))
    kept = quality.keep_good_documents(both, labels)
    assert kept.columns == both.columns and {r.doc_id for r in kept.collect()} >= set(range(60))
    assert {r.score for r in quality.score_quality(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}


def test_near_duplicates(spark, docs):
    groups = simhash.near_duplicate_groups(docs).collect()
    values = [(r.doc_id, r.fingerprint & (2 ** 64 - 1)) for r in groups]
    parent = {v: v for _, v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in combinations(sorted(parent), 2):
        if (a ^ b).bit_count() <= 4:
            parent[root(a)] = root(b)
    least = {}
    for doc, v in values:
        least[root(v)] = min(doc, least.get(root(v), doc))
    assert all(r.component_id == least[root(r.fingerprint & (2 ** 64 - 1))] for r in groups)
    kept = simhash.keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(least.values())
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_kept_apart(spark):
    a, b, c = (_sentence(random.Random(i), "xx", 40) for i in range(3))
    rows = [(5, a), (203, a), (203, b), (300, b), (9, c), (9, c), (11, None), (11, ""), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter(tuple(r) for r in simhash.keep_first_of_groups(docs).collect())
    assert kept == Counter([(5, a), (203, b), (9, c), (11, None), (None, a)])
    both = spark.createDataFrame([(7, a), (7, b)], "doc_id long, text string")
    assert {r.text for r in simhash.keep_first_of_groups(both).collect()} == {a, b}


def test_near_fingerprints_come_once(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(30)]
    near = {b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 6))) for b in base for _ in range(8)}
    signed = [(v - 2 ** 64 if v >> 63 else v,) for v in near]
    got = simhash.near_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()
    expected = {tuple(sorted(p)) for p in combinations([s[0] for s in signed], 2)
                if ((p[0] ^ p[1]) & (2 ** 64 - 1)).bit_count() <= 4}
    assert Counter((r.a, r.b) for r in got) == Counter(expected)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, 7), (3, 1), (1, 3)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {k: v for k, v in got.items() if k != v} == {**{i: 100 for i in range(101, 141)}, 3: 1}


def test_shards(docs):
    rows = sharding.shuffle_into_shards(docs, shards=4, seed=9).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == k) == list(range(n)) for k, n in sizes.items())
    assert sharding.shuffle_into_shards(docs.limit(0)).count() == 0


def test_hypergeometric_draws():
    rng = random.Random(4)
    draws = Counter(sharding.draw_hypergeometric(rng, 3, 4, 3) for _ in range(20_000))
    for k, ways in {0: 4, 1: 18, 2: 12, 3: 1}.items():
        assert abs(draws[k] / 20_000 - ways / 35) < 0.015
    matrix = sharding.communication_matrix([5, 0, 9, 4], [6, 6, 6], 1)
    assert [sum(r) for r in matrix] == [5, 0, 9, 4] and [sum(c) for c in zip(*matrix)] == [6, 6, 6]


def test_targets_and_flow():
    targets = mixing.source_targets({"a": 100, "b": 1000, None: 1000})
    assert targets["a"] == 200 and round(targets["b"] + targets[None]) == 2950
    # Documents in both sources go where their own can't fill the quota, before any is repeated.
    flow = mixing.route({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 150, "b": 60})
    assert sum(v for (p, s), v in flow.items() if s == "a") == 150
    assert sum(v for (p, s), v in flow.items() if s == "b") == 60
    assert sum(v for (p, s), v in flow.items() if p == ("a", "b")) == 100


def test_mixture(docs):
    sizes = mixing.source_sizes(docs)
    targets = mixing.source_targets(sizes)
    rows = mixing.with_copies(docs, F.array("source"), targets).withColumn("n", mixing.word_count(F.col("text"))).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 2 for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source] += r.n * r.copies
    assert all(abs(taken[s] - t) <= max(60, 0.02 * t) for s, t in targets.items())
    assert mixing.mixed(docs).columns == docs.columns
    clashing = docs.withColumns({c: F.lit(f"own {c}") for c in (
        "copies", "_key", "pattern", "order", "size", "passes", "last", "spans", "extra", "row", "target", "of", "col")})
    mixed = mixing.mixed(clashing).collect()
    assert Counter(r.doc_id for r in mixed) == Counter(r.doc_id for r in mixing.mixed(docs).collect())
    assert all(r[c] == f"own {c}" for r in mixed for c in clashing.columns[6:]) and {r.copies for r in mixed} == {"own copies"}
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_mixture_goes_on_past_a_long_document(spark):
    docs = spark.createDataFrame([(i, "w " * (20_000 if i == 0 else 20)) for i in range(2000)], "doc_id long, text string")
    for seed in range(3):
        order = F.xxhash64(F.lit(seed), F.col("doc_id"))
        before = docs.where(order < docs.where("doc_id = 0").select(order).first()[0]).count() * 20
        target = min(before + 10_000, 39_980)  # the long document lies at the cut
        counted = mixing.with_copies(docs, F.array(F.lit("a")), {"a": target}, seed)
        assert abs(counted.agg(F.sum(mixing.word_count(F.col("text")) * F.col("copies"))).first()[0] - target) <= 20


def test_benchmark_passages(spark, docs):
    rng = random.Random(8)
    passage = _sentence(rng, "yy", 30).split()
    changed = [w if i % 7 else "other" for i, w in enumerate(passage)]
    found = [(1, " ".join(["before"] * 5 + passage[:20])), (2, "x\n" + " ".join(changed) + " y"), (3, "A b c d e f, g h!")]
    clean = [(4, " ".join(passage[:12])), (5, "a b c d e f g"), (6, None), (7, ""), (8, "ef gh wx yz")]
    texts = spark.createDataFrame(found + clean, "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, " ".join(passage)), (11, "a b c d e f g h"), (12, None), (13, "too short"), (14, "Gh wx.")],
                                      "item_id long, text string")
    rows = decontamination.find_benchmark_overlaps(texts, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(1, 10), (2, 10), (3, 11), (8, 14)}
    blocks = decontamination.find_benchmark_overlaps(texts, benchmark, block_bytes=60)
    assert sorted(map(tuple, blocks.collect())) == sorted(map(tuple, rows))
    assert {r.doc_id for r in decontamination.without_benchmark_passages(texts, benchmark).collect()} == {4, 5, 6, 7, 8}
    assert decontamination.find_benchmark_overlaps(texts, benchmark.limit(0)).count() == 0


def test_passages_by_brute_force(spark):
    """Texts of few different words, so that there are many chance meetings, against comparing at every shift."""
    rng = random.Random(12)
    items = [[rng.choice("abcde") for _ in range(n)] for n in (2, 4, 6, 9, 12, 13, 14, 20, 40)] + [["a"] * 30, ["a", "b"] * 10]
    texts = [[rng.choice("abcde") for _ in range(60)] for _ in range(40)] + [["a"] * 200, ["x", *["a", "b"] * 50, "x"]]
    for text in texts[:30]:
        item = list(rng.choice(items))
        item[rng.randrange(len(item))] = "other"
        text[10:10 + len(item)] = item
    expected = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            n = min(len(item), 13)
            allowed, covered = (2 if n == 13 else 1 if n >= 6 else 0), set()
            for shift in range(-len(item), len(text)):
                good = [at for at in range(max(0, shift), min(len(text), shift + len(item)) - n + 1)
                        if sum(text[at + k] != item[at + k - shift] for k in range(n)) <= allowed]
                covered |= set(range(good[0], good[-1] + n)) if good else set()
            expected |= {(d, i, a, next(b for b in range(a, 999) if b not in covered) - a) for a in covered if a - 1 not in covered}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert {tuple(r) for r in decontamination.find_benchmark_overlaps(docs, benchmark).collect()} == expected


def test_long_text_of_one_word_is_one_passage():
    words, ends = decontamination.hashed_words(pa.array(["same " * 30_000]))
    item = decontamination.hashed_words(pa.array(["same " * 500]))[0]
    tracemalloc.start()
    assert decontamination.PassageIndex([(1, item)]).overlaps(words, ends) == [(0, 0, 0, 30_000)]
    assert tracemalloc.get_traced_memory()[1] < 150 << 20
    tracemalloc.stop()


def test_short_benchmark_items_with_a_changed_word(spark):
    item = "a b c d e f".split()
    texts = [" ".join(["x", *item[:i], "other", *item[i + 1:], "y"]) for i in range(6)] + ["a b other d other f", "b c d e f"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    rows = decontamination.find_benchmark_overlaps(docs, benchmark).collect()
    assert sorted((r.doc_id, r.first_word, r.words) for r in rows) == [(i, 1, 6) for i in range(6)]


def test_masks_miss_no_overlap():
    for changed in combinations(range(decontamination.OVERLAP_WORDS), decontamination.SUBSTITUTIONS):
        assert any(not {at + m for m in mask} & set(changed) for mask in decontamination.MASKS
                   for at in range(decontamination.OVERLAP_WORDS - mask[-1]))


def test_repeated_lines(spark):
    rng = random.Random(6)
    line = _sentence(rng, "xx", 12).split()
    texts = [" ".join(line) + "\nshort line\n\n", "short  line\n" + " ".join(["new", *line]),
             " ".join(line[:4] + ["other"] + line[5:]) + "\nshort lines", " ".join(line[1:] + line[:1]), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.repeated for r in lines.repeated_lines(docs).collect()}
    assert got == {0: [], 1: [0, 1], 2: [0], 3: [], 4: [], 5: []}
    left = {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()}
    assert left == {0: texts[0], 1: "", 2: "short lines", 3: texts[3], 4: None, 5: ""}
    assert lines.repeated_lines(docs.limit(0)).count() == 0


def test_lines_of_texts_that_share_an_id(spark):
    rows = [(1, "a shared line"), (2, "a shared line"), (2, "a unique line"), (2, None), (3, "a shared line"), (3, "a shared line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = Counter(tuple(r) for r in lines.without_repeated_lines(docs).collect())
    assert left == Counter([(1, "a shared line"), (2, ""), (2, "a unique line"), (2, None), (3, ""), (3, "")])
    assert lines.repeated_lines(docs).count() == 6


def test_repeated_lines_by_brute_force(spark):
    """Many lines that differ in a few words, against comparing each with those before it that stay or go."""
    rng, texts = random.Random(9), []
    base = [_sentence(rng, "xx", 11).split() for _ in range(4)]
    for _ in range(60):
        own = []
        for _ in range(rng.randint(0, 3)):
            words = list(rng.choice(base))
            for _ in range(rng.choice([0, 1, 1, 3])):
                at = rng.randrange(len(words))
                words[at:at + rng.randint(0, 1)] = rng.choice([[], [f"n{rng.randint(0, 99)}"]])
            own.append(" ".join(words))
        texts.append("\n".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.repeated for r in lines.repeated_lines(docs).collect()}

    def apart(x, y):
        if len(x) == len(y):
            return sum(v != w for v, w in zip(x, y)) <= 1
        x, y = sorted((x, y), key=len)
        return any(y[:i] + y[i + 1:] == x for i in range(len(y)))

    seen, expected = [], {}
    for i, text in enumerate(texts):
        expected[i] = []
        for n, line in enumerate(text.split("\n")):
            words = line.split()
            if words and any(words == w or min(len(words), len(w)) >= lines.NEAR_WORDS and apart(words, w) for w in seen):
                expected[i].append(n)
            if words:
                seen.append(words)
    assert got == expected


def test_near_lines_meet_past_an_earlier_variant(spark):
    line = _sentence(random.Random(7), "xx", 12)
    first, *words = line.split()
    texts = ["new " + line, line, line + " end", " ".join([first, "more", *words]), " ".join(["other", *words]),
             " ".join(["another", *words, "end"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # The last one differs from the third in one word.
    assert {r.doc_id: r.repeated for r in lines.repeated_lines(docs).collect()} == {0: [], **{i: [0] for i in range(1, 6)}}


def test_neighbours(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    x = centres[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 8))
    x[100:700] = x[100]
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    odd = [(5000, None), (5020, [0.0] * 8), (5040, [float("nan")] * 8), (5060, [None] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, "vec_id % 50 = 0", k=10).collect()
    answers = {}
    for r in sorted(got, key=lambda r: r.rank):
        answers.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(answers) == set(range(0, 3000, 50))
    found = 0
    for q, near in answers.items():
        score = (x * x[q]).sum(axis=1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(3000), -score))[:10]
        assert len(near) == 10 and all(abs(s - score[v]) < 1e-12 for v, s in near)
        found += len({v for v, _ in near} & set(best.tolist()))
    assert found >= 0.9 * 10 * len(answers)
    assert neighbours.nearest_neighbours(table.where("vec_id >= 5000"), "true").count() == 0


def test_neighbours_in_small_parts(spark, monkeypatch):
    """Regions split into parts of vectors and of queries give the same rows; of two vectors with one id one counts."""
    x = np.random.default_rng(3).normal(size=(2000, 8))
    rows = [*enumerate(x.tolist()), (20, [9.0] + [0.0] * 7)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = neighbours.nearest_neighbours(table, "vec_id % 20 = 0", k=5).collect()
    monkeypatch.setattr(neighbours, "PART_VECTORS", 50)
    monkeypatch.setattr(neighbours, "PART_QUERIES", 7)
    assert Counter(neighbours.nearest_neighbours(table.repartition(5), "vec_id % 20 = 0", k=5).collect()) == Counter(whole)
    assert len(whole) == 500


def test_neighbours_among_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_VECTORS", 8)  # as many lists as a much larger table has
    x = np.random.default_rng(2).normal(size=(6000, 24))
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(table, "vec_id % 20 = 0", k=10).collect()}
    score = x[::20] @ x.T
    score[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    best = {(20 * q, int(v)) for q, near in enumerate(np.argsort(-score, axis=1)[:, :10]) for v in near}
    assert len(got) == 3000 and len(got & best) >= 0.93 * 3000

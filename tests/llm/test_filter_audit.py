"""The filter audit against running the filters one after another in every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

from playstats.llm import filter_audit


def _fails(rows):
    """For each row, the filters that it fails."""
    out = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        failed = {"A"} if len(words) < 200 else set()
        failed |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        failed |= {"C"} if 100 * len(re.findall("[A-Z]", text or "")) > 2 * len(text or "") else set()
        failed |= {"D"} if re.search(r"[#$%&*|]", text or "") else set()
        failed |= {"E"} if any((t or "") == (text or "") and d < doc_id for d, t, *_ in rows) else set()
        out.append(failed)
    return out


def _expected(rows, labels):
    fails, out = _fails(rows), {}
    for part in {r[2] or "" for r in rows}:
        members = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                total[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in fails[i] for i in members) - len(gone),
                    sum(fails[i] == {name} for i in members), *(sum(labels.get(rows[i][0], (0, 0))[k] == 1 for i in gone) for k in (0, 1))]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_same_as_filtering_in_every_order(spark):
    """Made-up documents with every kind of failure, copies across parts, a repeated row, nulls and empty texts."""
    rng, rows = random.Random(2), []
    texts = [" ".join(rng.choices([f"w{i}" for i in range(k)], k=n)) + end
             for k, n in ((900, 250), (40, 250), (900, 30), (5, 20)) for end in ("", " #", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 9, "\x0b$ ZZ" * 60)]
    for i in range(150):
        rows.append((i, rng.choice([*texts, None, ""]), rng.choice(["a", "b", "", None]), "clash"))
    rows += [rows[0], (0, texts[0], "b", "clash"), (1000, "É" * 300, "only", "clash")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mask string").repartition(4)
    known = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.failure_counts(docs, known)).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in got} == _expected(rows, labels)
    assert len(got) == 4 * 600
    assert filter_audit.audit(filter_audit.failure_counts(docs.limit(0), known)).count() == 0
    assert filter_audit.audit(filter_audit.failure_counts(docs, known.limit(0))).agg({"good_lost": "max"}).first()[0] == 0


def test_exchanges_reach_every_order():
    for n in range(1, 7):
        order, seen = list(range(n)), set()
        for level in [None, *filter_audit.exchanges(n)]:
            if level is not None:
                order[level], order[level + 1] = order[level + 1], order[level]
            seen.add(tuple(order))
        assert len(seen) == len(filter_audit.exchanges(n)) + 1 == len(list(permutations(range(n))))

"""Fill-in-the-middle rearrangement against a version that splits texts with a regular expression."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from playstats.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _expected(doc_id, text, seed=42, share=50, suffix_first=80):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or three % 100 >= share:
        return text, len(units), "plain", None, None
    if four % 100 < suffix_first:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", len(units), "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", len(units), "psm", len(prefix), len(middle)


def _texts():
    """Made-up texts of every mix of white space, letters of one to four bytes, marks and lengths."""
    rng = random.Random(5)
    parts = [" ", "\t", "\n", "\x0b", "\r", "\x08", "\x0e", "a", "bc", "é", "中", "🙂", "\xa0", " ", "<", "P>", "$1", "\\"]
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 2, 3, 7, 8, 9, 40]))) for _ in range(600)]
    return [*texts, None, "", " ", "word", "end  ", "  start", "a <P> b", "x" * 70_000, "é " * 40_000, *texts[:3]]


@pytest.mark.parametrize("share", [50, 100])
def test_same_as_splitting(spark, share):
    rows = list(enumerate(_texts()))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, form string").repartition(3)
    out = fill_in_middle.rearranged(docs, share=share)
    got = out.withColumn("back", fill_in_middle.restored(out.text, out.form)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i: _expected(i, t, share=share) for i, t in rows}
    assert {r.doc_id: r.back for r in got} == {i: t or "" for i, t in rows}
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (None, "e f")], "doc_id long, text string")
    got = fill_in_middle.rearranged(docs, share=100).collect()
    assert len(got) == 3 and len(set(got)) == 2
    assert fill_in_middle.rearranged(docs.limit(0)).count() == 0

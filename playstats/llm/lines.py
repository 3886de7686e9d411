"""Repeated and nearly repeated lines, found through their deletion neighbourhoods.

Lines are compared by their words.  Two lines that are one edit apart (a word
put in, left out or replaced) become equal once the right word is deleted from
one or both, so every deletion of a word is emitted as a hashed key, and equal
keys bring such lines together: a whole line and the lines with one word more, or
lines that differ in one place.  The edit distance of what meets is verified, and
the earliest line stays.

One edit also leaves one half of a line untouched.  Only lines that share a half
with another line have neighbours, so only they emit deletions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.llm.storage import saved
from playstats.llm.words import WordTable, distinct, gathered, steps

#: Lines of fewer words are only removed when another has the very same words.
NEAR_WORDS = 10

#: What a key stands for: all words of a line, all but one, or all but the one at a certain place.
WHOLE, SHORTENED, GAPPED = 0, 1, 2

#: What names a document.
DOCUMENT = ["doc_id", "content"]

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_hashes = WordTable(lambda words: [xxhash.xxh64_digest(w.encode("utf-8", "replace")) for w in words], most=100_000)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _mixed(values: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Spread all bits of ``values`` and a small number as signed 64-bit keys."""
    x = values + np.asarray(salt).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))).view(np.int64)


class HashedLines:
    """Hashes of any stretch of words in a batch of lines, from running sums."""

    def __init__(self, lines: pa.Array):
        words, numbers, self.ends = distinct(pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lines)))
        hashes, _ = gathered(_hashes.of(words), numbers, "<u8")
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        self.sizes = self.ends - self.starts
        n = len(hashes)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(hashes * _powers(_BASE, n)[:n], out=self.sums[1:])
        self.back = _powers(_BACK, n + 1)

    def stretch(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Sum for the words from ``first`` up to ``last``, the same wherever they stand."""
        return (self.sums[last] - self.sums[first]) * self.back[first]

    def whole(self) -> np.ndarray:
        return _mixed(self.stretch(self.starts, self.ends), self.sizes)

    def halves(self) -> np.ndarray:
        """Four keys for each line: its first and second half, also as they would be with one word less."""
        keys = []
        for less in (0, 1):
            half = (self.sizes - less) // 2
            keys.append(_mixed(self.stretch(self.starts, self.starts + half), 2 * half))
            rest = self.sizes - less - half
            keys.append(_mixed(self.stretch(self.ends - rest, self.ends), 2 * rest + 1))
        return np.stack(keys, axis=1)

    def neighbourhood(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(line, key, what it stands for) for each line itself and each deletion of a word.

        A deletion gives two keys: one that meets lines without that word, and
        one with its place, which meets lines with another word there.
        """
        line = np.repeat(np.arange(len(self.sizes)), self.sizes)
        at = np.arange(len(line))
        start, end = self.starts[line], self.ends[line]
        left = (self.sums[at] - self.sums[start]) * self.back[start] \
            + (self.sums[end] - self.sums[at + 1]) * self.back[start + 1]
        size = self.sizes[line]
        return (np.concatenate([np.arange(len(self.sizes)), line, line]),
                np.concatenate([self.whole(), _mixed(left, size - 1), _mixed(left, (size << 24) + at - start + (1 << 60))]),
                np.repeat(np.array([WHOLE, SHORTENED, GAPPED], dtype=np.int8), [len(self.sizes), len(line), len(line)]))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two lines' words differ by at most one put in, left out or replaced."""
    x, y = (F.filter(F.split(c, r"[\x20\x09-\x0D]+"), lambda w: w != "") for c in (a, b))
    longer, shorter = F.when(F.size(x) >= F.size(y), x).otherwise(y), F.when(F.size(x) >= F.size(y), y).otherwise(x)
    differs = F.zip_with(longer, shorter, lambda v, w: ~v.eqNullSafe(w))
    first = F.array_position(differs, True).cast("int")
    without = F.concat(F.slice(longer, 1, F.greatest(first - 1, F.lit(0))), F.slice(longer, first + 1, F.size(longer)))
    return (F.when(F.size(x) == F.size(y), F.size(F.filter(differs, lambda d: d)) <= 1)
            .otherwise((F.size(longer) == F.size(shorter) + 1) & (without == shorter)))


def _named(docs: DataFrame) -> DataFrame:
    """Texts with what names them: rows that share an id but not their text are different documents."""
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), "text")


def _hashed_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``content``, ``line`` (number from 0), ``hash`` and ``halves`` of all lines with words."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            lists = pc.split_pattern(pc.fill_null(batch.column("text").cast(pa.string()), ""), "\n")
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            number = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            lines, doc = lists.flatten(), np.repeat(np.arange(len(sizes)), sizes)
            full = np.flatnonzero(pc.not_equal(pc.ascii_trim_whitespace(lines), "").to_numpy(zero_copy_only=False))
            if not len(full):
                continue
            hashed = HashedLines(lines.take(pa.array(full)))
            halves, long = hashed.halves(), hashed.sizes >= NEAR_WORDS
            ends = np.concatenate([[0], np.cumsum(4 * long)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(doc[full])) for c in DOCUMENT), pa.array(number[full].astype(np.int32)),
                 pa.array(hashed.whole()), pa.ListArray.from_arrays(ends, halves[long].ravel())],
                names=[*DOCUMENT, "line", "hash", "halves"])

    return _named(docs).mapInArrow(split, "doc_id long, content long, line int, hash long, halves array<long>")


def _with_near_earlier_line(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """``hash`` of distinct lines for which an earlier line is one edit away."""
    halves = firsts.select("hash", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a != b").select("half")
    possible = halves.join(shared, "half", "left_semi").select("hash").distinct()
    wanted = (firsts.join(possible, "hash", "left_semi").select("first.*", "hash")
              .groupBy(*DOCUMENT).agg(F.collect_list(F.struct("line", "hash")).alias("wanted")))
    found = (_named(docs).dropDuplicates(DOCUMENT).join(wanted, DOCUMENT).withColumn("lines", F.split("text", "\n"))
             .select(*DOCUMENT, F.explode(F.transform("wanted", lambda w: F.struct(
                 w["line"].alias("line"), w["hash"].alias("hash"), F.get("lines", w["line"]).alias("text")))).alias("l"))
             .select(*DOCUMENT, "l.*"))
    # Numbers given in this order are smaller for earlier lines.
    order = [*DOCUMENT, "line"]
    lines = saved(found.repartitionByRange(*order).sortWithinPartitions(*order)
                  .select(F.monotonically_increasing_id().alias("at"), "hash", "text"), "lines")

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, limit=1 << 20):
            line, keys, kinds = HashedLines(batch.column("text")).neighbourhood()
            yield pa.RecordBatch.from_arrays([batch.column("at").take(pa.array(line)), pa.array(keys), pa.array(kinds)],
                                             names=["at", "key", "kind"])

    variants = saved(lines.select("at", "text").mapInArrow(delete, "at long, key long, kind byte"), "line-variants")
    # A line with one word more is near the whole line of its key, and that one is near the earliest of those.  Lines
    # that differ in one place are all near each other, so the earliest stands for them.  What meets thus grows with
    # the lines and not their pairs.
    shortened = F.col("kind") == SHORTENED
    earliest = (variants.groupBy("key").agg(F.min(F.when(~shortened, F.col("at"))).alias("base"),
                                            F.min(F.when(shortened, F.col("at"))).alias("longer"), F.max("at").alias("last"))
                .where("base IS NOT NULL AND (longer IS NOT NULL OR base != last)").drop("last"))
    met = (variants.join(earliest, "key")
           .withColumn("earlier", F.when(F.col("kind") == WHOLE, F.col("longer")).otherwise(F.col("base")))
           .where("earlier < at").select("at", "earlier").distinct())
    a, b = lines.withColumnRenamed("text", "own"), lines.select(F.col("at").alias("earlier"), F.col("text").alias("other"))
    return met.join(a, "at").join(b, "earlier").where(one_edit_apart(F.col("own"), F.col("other"))).select("hash").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lines`` and ``repeated``: the numbers (from 0) of lines to remove, in order.

    A line goes if an earlier one, by ``doc_id`` and place, has the same words
    or, from ten words on, is one word edit away.  Lines without words always
    stay.  A null text has no lines.  Rows that share a ``doc_id`` but not their
    text are different documents, in an order of their own; rows alike in both count
    as one document and are returned each.  An empty table gives no rows.
    """
    return _with_repeated(docs).drop("content")


def _with_repeated(docs: DataFrame) -> DataFrame:
    """``repeated_lines`` with ``content``."""
    lines, place = saved(_hashed_lines(docs), "lines"), F.struct(*DOCUMENT, "line")
    firsts = saved(lines.groupBy("hash").agg(F.min(place).alias("first"), F.first("halves").alias("halves"),
                                             F.count("*").alias("times")), "lines")
    near = saved(_with_near_earlier_line(docs, firsts).withColumn("near", F.lit(True)), "lines")
    # Only lines that occur again or lie near another one matter from here on.
    judged = firsts.join(near, "hash", "left").where("times > 1 OR near").select("hash", "first", "near")
    removed = (lines.drop("halves").join(judged, "hash")
               .where(F.coalesce("near", F.lit(False)) | (place != F.col("first")))
               .groupBy(*DOCUMENT).agg(F.array_sort(F.collect_set("line")).alias("repeated")))
    count = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    return (_named(docs).select(*DOCUMENT, F.when(F.col("text").isNull(), 0).otherwise(count).alias("lines"))
            .join(removed, DOCUMENT, "left")
            .select(*DOCUMENT, "lines", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the texts left after removal; all other columns stay as they are."""
    marked = (_with_repeated(docs).where(F.size("repeated") > 0).dropDuplicates(DOCUMENT)
              .select(F.col("doc_id").alias("_doc"), F.col("content").alias("_content"), F.col("repeated").alias("_repeated")))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_repeated", i)), "\n")
    return (docs.join(marked, (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_content")), "left")
            .withColumn("text", F.when(F.col("_repeated").isNotNull(), kept).otherwise(F.col("text"))).select(*docs.columns))

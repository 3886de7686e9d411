"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints link when they differ in at most a few bits.  The 64 bits are
cut into so few segments that one of them then differs by one bit at most.
Every segment is indexed once for each of its bits, with that bit left out, so
such a pair shares one of these keys: an equality join finds it and the whole
fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.llm.components import connected_components
from playstats.llm.storage import saved
from playstats.llm.words import steps

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
_BLOCK = 100_000  # shingles whose bits are counted at once


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words.

    A bit is 1 if over half of the shingles' XXH64 hashes have it.  Words are
    what lies between ASCII white space, with A to Z in lower case.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    ends = stops[-n:]
    bits = np.zeros(64, dtype=np.int64)
    for i in range(0, n, _BLOCK):
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED)
                           for a, b in zip(starts[i:min(n, i + _BLOCK)].tolist(), ends[i:i + _BLOCK].tolist())])
        bits += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > n).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each of the fewest segments of which one differs by at most one bit."""
    cuts = np.linspace(0, 64, max_bits // 2 + 2).astype(int).tolist()
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _is_first_shared_key(bit: Column, apart: Column, segments: list[tuple[int, int]]) -> Column:
    """Whether a pair that differs in ``apart`` is to be found by the key that leaves out ``bit``.

    A near pair shares many keys; it counts only for one, so no pair comes twice.
    """
    found = F.lit(False)
    for first, width in reversed(segments):
        inside = apart.bitwiseAND(F.lit(_signed(((1 << width) - 1) << first)))
        found = (F.when(inside == 0, bit == F.lit(_signed(1 << first)))
                 .when(F.bit_count(inside) == 1, bit == inside).otherwise(found))
    return found


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct values of ``fingerprint`` that differ in 1 to ``max_bits`` bits, each once."""
    segments = _segments(max_bits)
    keys = []
    for first, width in segments:
        for bit in range(first, first + width):
            mask = (((1 << width) - 1) << first) & ~(1 << bit)
            keys.append(F.struct(F.lit(_signed(1 << bit)).alias("bit"),
                                 F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("rest")))
    index = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    # Spark does not count the variants when it guesses a table's size, so it would send an index of any size to every task.
    a, b = index.alias("a"), index.hint("merge").alias("b")
    apart = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    return (a.join(b, (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.bit_count(apart) <= max_bits)
                   & _is_first_shared_key(F.col("a.bit"), apart, segments))
            .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``near_duplicate_groups`` with ``root``, a fingerprint that names the group."""
    marked = saved(with_fingerprints(docs, shingle_words), "fingerprints")
    values = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "fingerprints")
    roots = connected_components(near_fingerprints(values, max_bits))
    joined = (values.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")))
    smallest = joined.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return marked.join(joined.join(smallest, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that links reach.

    Copies share a fingerprint, so only distinct fingerprints are compared and
    linked.  Documents without words share fingerprint 0 and link like others.
    Repeated rows are returned each; an empty table gives no rows.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def fingerprint_text(value: Column) -> Column:
    """The fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def keep_first_of_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row for each group of near duplicates, that of the smallest ``doc_id``, with all its columns.

    Rows that share a ``doc_id`` but not their text are told apart by their
    fingerprints, so each group keeps its own; of rows alike in both, the one with
    the smallest text stays.  Rows without a ``doc_id`` all stay.
    """
    groups = saved(_grouped(docs, shingle_words, max_bits), "near-duplicates")
    # Saved, so that Spark plans by the size of these lists, not of all ids, whether the texts have to move.
    left_out = saved(groups.where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    repeated = saved(groups.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "near-duplicates")
    kept = docs.join(left_out, "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return kept
    firsts = (groups.where("doc_id = component_id").join(repeated, "doc_id")
              .groupBy("root").agg(F.first("doc_id").alias("_doc"), F.min("fingerprint").alias("_fingerprint")))

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle_words)).astype("int64")

    told_apart = (docs.join(repeated, "doc_id", "left_semi")
                  .select(F.struct(*docs.columns).alias("_row"), "text", F.col("doc_id").cast("long").alias("_doc"),
                          fingerprints("text").alias("_fingerprint"))
                  .join(firsts, ["_doc", "_fingerprint"]).groupBy("_doc", "_fingerprint").agg(F.min_by("_row", F.struct("text")).alias("_row")))
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(told_apart.select("_row.*"))

"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over neighbouring words: the words it marks are hashed,
the others are ignored.  Test and training texts meet where such hashes are
equal, even if an ignored word differs.  Around each meeting point the two texts
are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.llm.words import WordTable, distinct, gathered, steps

#: An overlap is so many neighbouring words long and may have so many substitutions.
OVERLAP_WORDS, SUBSTITUTIONS = 13, 2
#: Marked places of each mask.  In any 13 words with two substitutions, one of
#: these masks lies somewhere without touching either.
MASKS = ((0, 2, 3, 5, 6, 7), (0, 1, 2, 5, 7, 8))
#: Shorter benchmark texts than an overlap count as found when all their words but one are there, in their
#: places.  Those of fewer words than this must be there word for word, and say too little to leave a document out.
SHORTEST_ITEM = 6
#: Benchmark text that tasks hold at once; a larger benchmark takes more passes.
BLOCK_BYTES = 32 << 20

#: Pairs of places with equal hashes that are looked at together.
_PAIRS = 1 << 18
_FILTER_BITS = 22
_FACTORS = np.array([int(xxhash.xxh64_intdigest(bytes([i]))) | 1 for i in range(OVERLAP_WORDS)], dtype=np.uint64)
_EDGES = ".,;:!?\"'()[]{}*#%&$|"


def _hash_words(words: list[str]) -> list[bytes]:
    """A hash for each word without regard to case and marks around it."""
    return [xxhash.xxh64_digest((w.lower().strip(_EDGES) or w).encode("utf-8", "replace")) for w in words]


_known = WordTable(_hash_words, most=100_000)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in a row, and where each text ends."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.string()), "")))
    words, numbers, ends = distinct(lists)
    hashes, _ = gathered(_known.of(words), numbers, "<u8")
    return hashes, ends


def _masked(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The mask's hash at every place where it fits."""
    fits = max(0, len(words) - mask[-1])
    total = np.zeros(fits, dtype=np.uint64)
    for i, at in enumerate(mask):
        total += words[at:at + fits] * _FACTORS[i]
    return total ^ (total >> np.uint64(29))


@dataclass
class PassageIndex:
    """Masked hashes of a block of benchmark texts, in order, with the item and place that each comes from."""

    items: list[tuple[int, np.ndarray]]
    shortest: int = 1
    tables: dict = field(default_factory=dict)

    def __post_init__(self):
        found: dict[tuple, list] = {}
        for number, (_, words) in enumerate(self.items):
            if len(words) >= OVERLAP_WORDS:
                for mask in MASKS:
                    found.setdefault(mask, []).append((number, _masked(words, mask)))
            elif len(words) >= SHORTEST_ITEM:
                for changed in range(len(words)):
                    mask = tuple(i for i in range(len(words)) if i != changed)
                    found.setdefault(mask, []).append((number, _masked(words, mask)))
            elif len(words) >= self.shortest:
                found.setdefault(tuple(range(len(words))), []).append((number, _masked(words, tuple(range(len(words))))))
        for mask, each in found.items():
            keys = np.concatenate([k for _, k in each])
            order = np.argsort(keys, kind="stable")
            possible = np.zeros(1 << _FILTER_BITS, dtype=bool)
            possible[keys >> np.uint64(64 - _FILTER_BITS)] = True
            self.tables[mask] = (keys[order], np.concatenate([np.full(len(k), n) for n, k in each])[order],
                                 np.concatenate([np.arange(len(k)) for _, k in each])[order], possible)

    def _diagonals(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Distinct (text, item, shift) at which a text and an item have a hash in common, in order.

        Texts that repeat themselves have very many pairs of places but few shifts.
        """
        found, longest = [np.empty(0, dtype=np.int64)], max(len(w) for _, w in self.items)
        span = len(words) + longest
        for mask, (keys, numbers, places, possible) in self.tables.items():
            own = _masked(words, mask)
            at = np.flatnonzero(possible[own >> np.uint64(64 - _FILTER_BITS)])
            first = np.searchsorted(keys, own[at])
            count = np.searchsorted(keys, own[at], side="right") - first
            at, first, count = (x[count > 0] for x in (at, first, count))
            blocks = np.cumsum(count) // _PAIRS
            for i, j in zip(*(np.flatnonzero(np.diff(blocks, **edge)) for edge in ({"prepend": -1}, {"append": -1}))):
                some, start, n = at[i:j + 1], first[i:j + 1], count[i:j + 1]
                hit = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                place = np.repeat(some, n)
                text = np.searchsorted(ends, place, side="right")
                found.append(np.unique((text * len(self.items) + numbers[hit]) * span + place - places[hit] + longest))
                if sum(map(len, found)) > 4 * _PAIRS:
                    found = [np.unique(np.concatenate(found))]
        which, shift = np.divmod(np.unique(np.concatenate(found)), span)
        return np.stack([*np.divmod(which, len(self.items)), shift - longest], axis=1)

    def overlaps(self, words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(text, item, first word, words) of each overlap; those of one item that touch count as one."""
        lines, found = self._diagonals(words, ends), []
        cuts = np.flatnonzero(np.any(lines[1:, :2] != lines[:-1, :2], axis=1)) + 1
        for same in np.split(lines, cuts) if len(lines) else []:
            text, number = same[0, :2].tolist()
            start, stop = int(ends[text - 1]) if text else 0, int(ends[text])
            found += [(text, number, a, b - a) for a, b in _stretches(words[start:stop], self.items[number][1], same[:, 2] - start)]
        return found


def _stretches(text: np.ndarray, item: np.ndarray, shifts: np.ndarray) -> list[tuple[int, int]]:
    """First word and end of each stretch of a text that an item overlaps at one of these shifts.

    Shifts that lie an item's length apart are tried first.  Where the text is
    covered already, the shifts between them are left out.
    """
    length = min(OVERLAP_WORDS, len(item))
    allowed = SUBSTITUTIONS if length == OVERLAP_WORDS else int(length >= SHORTEST_ITEM)
    covered = np.zeros(len(text), dtype=bool)
    while len(shifts):
        chosen = np.unique(shifts // len(item), return_index=True)[1]
        for shift in shifts[chosen].tolist():
            low, high = max(0, shift), min(len(text), shift + len(item))
            same = np.concatenate([[0], np.cumsum(text[low:high] == item[low - shift:high - shift])])
            good = np.flatnonzero(same[length:] - same[:-length] >= length - allowed)
            if len(good):
                covered[low + good[0]:low + good[-1] + length] = True
        shifts = np.delete(shifts, chosen)
        total = np.concatenate([[0], np.cumsum(covered)])
        low, high = np.maximum(0, shifts), np.minimum(len(text), shifts + len(item))
        shifts = shifts[(high - low >= length) & (total[high] - total[low] < high - low)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def passage_indexes(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES, shortest: int = 1) -> Iterator[PassageIndex]:
    """Indexes over blocks of about ``block_bytes`` of benchmark text; every item is in one of them.

    Items without an id or a text can't be reported or found and are left out, as
    are those of fewer words than ``shortest``.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            words, ends = hashed_words(pa.array([r["text"] for r in rows], pa.string()))
            yield PassageIndex([(r["item_id"], w) for r, w in zip(rows, np.split(words, ends[:-1]))], shortest)


def find_benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word`` and ``words`` of each benchmark passage in a document.

    A passage is at least 13 neighbouring words with up to two substitutions, or a
    whole shorter item with up to one, or with none if it has fewer than 6 words.
    Passages of one item that touch or overlap are one.  Documents without one give
    no row, nor do null or empty texts; repeated documents and items are reported each.
    """
    result = None
    for index in passage_indexes(benchmark, block_bytes):
        def search(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in steps(batches):
                found = index.overlaps(*hashed_words(batch.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([f[0] for f in found], pa.int64())),
                     pa.array([index.items[f[1]][0] for f in found], pa.int64()),
                     pa.array([f[2] for f in found], pa.int64()), pa.array([f[3] for f in found], pa.int64())],
                    names=["doc_id", "item_id", "first_word", "words"])

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            search, "doc_id long, item_id long, first_word long, words long")
        result = part if result is None else result.union(part)
    if result is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, first_word long, words long")
    return result


def _is_clean(index: PassageIndex) -> Column:
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        kept, start = np.ones(len(texts), dtype=bool), 0
        for part in steps(iter([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])])):
            kept[[start + f[0] for f in index.overlaps(*hashed_words(part.column("text")))]] = False
            start += part.num_rows
        return pd.Series(kept)

    return clean("text")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns.

    Items of fewer than 6 words don't count here: ordinary texts hold them by chance.
    """
    for index in passage_indexes(benchmark, block_bytes, SHORTEST_ITEM):
        docs = docs.where(_is_clean(index))
    return docs

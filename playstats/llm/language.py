"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language in order.  A document's
own most frequent n-grams are compared with each profile by the out-of-place
distance: how many ranks each n-gram lies from its place in the profile, or the
profile's length where the profile lacks it.  The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.llm.words import steps

#: n-grams in a profile, and how many of its own a document is judged by.
PROFILE_SIZE = 400
#: About so many different texts of each language are read to learn its profile.
LEARNING_DOCS = 5_000
UNDETERMINED = "und"

_BITS = 21  # of a code point; three of them make a 63-bit key
_letters: dict[str, np.ndarray] = {}


def _is_letter() -> np.ndarray:
    """For each code point, whether it is a letter."""
    if not _letters:
        _letters["all"] = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)
    return _letters["all"]


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters of lower-cased words, and their counts.

    All that is no letter counts as a single gap between words, and n-grams
    hold a gap only at an end, so they also tell how words begin and end.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    letter = _is_letter()[points]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points[~letter] = 32
    keep = letter | np.concatenate([[True], letter[:-1]])
    c = np.concatenate([[32], points[keep], [32]])
    two = (c[:-1] << _BITS) | c[1:]
    three = (two[:-1] << _BITS) | c[2:]
    grams = np.concatenate([c[c != 32], two[(c[:-1] != 32) | (c[1:] != 32)], three[c[1:-1] != 32]])
    return np.unique(grams, return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, most: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, in order; of equals the smaller key comes first."""
    return grams[np.lexsort((grams, -counts))[:most]]


@dataclass
class Profiles:
    """Ranked n-grams of each language, with languages in order of their codes."""

    languages: list[str]
    ranks: list[np.ndarray]

    def __post_init__(self):
        order = [np.argsort(r) for r in self.ranks]
        self._sorted = [(r[o], o) for r, o in zip(self.ranks, order)]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its closeness, 1 for the same order and 0 for nothing shared."""
        own = ranked(*ngrams(text or ""))
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        place = np.arange(len(own))
        distances = []
        for grams, rank in self._sorted:
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            apart = np.where(grams[at] == own, np.minimum(np.abs(rank[at] - place), PROFILE_SIZE), PROFILE_SIZE)
            distances.append(int(apart.sum()))
        best = int(np.argmin(distances))
        return self.languages[best], 1.0 - distances[best] / (PROFILE_SIZE * len(own))


def learn_profiles(labelled: DataFrame, learning_docs: int = LEARNING_DOCS) -> Profiles:
    """Profiles from rows with ``text`` and ``lang``; rows without a language are left out.

    About ``learning_docs`` different texts of each language are read whole, chosen
    by a hash of the text; with fewer than that all are.  Copies count once.
    """
    content = F.xxhash64("text")
    labelled = labelled.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    texts = labelled.groupBy("lang").agg(F.approx_count_distinct(content, 0.02).alias("n")).collect()
    # Some room for the error of the estimate, so that all are read where there are few.
    shares = {r["lang"]: 1.2 * learning_docs / max(1, r["n"]) for r in texts}
    if not shares:
        return Profiles([], [])
    share = F.element_at(F.create_map(*(F.lit(x) for pair in sorted(shares.items()) for x in pair)), F.col("lang"))
    chosen = (labelled.where((F.pmod(content, F.lit(1_000_000)) < share * 1_000_000))
              .groupBy("lang", content.alias("content")).agg(F.min("text").alias("text")).select("text", "lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found: dict[str, list] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                found.setdefault(lang, []).append(ngrams(text))
            for lang, each in found.items():
                grams, place = np.unique(np.concatenate([g for g, _ in each]), return_inverse=True)
                counts = np.bincount(place, weights=np.concatenate([n for _, n in each])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int64()),
                                                  pa.array(counts, pa.int64())], names=["lang", "gram", "n"])

    first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= PROFILE_SIZE).collect())
    languages = sorted({r["lang"] for r in rows})
    return Profiles(languages, [np.array([r["gram"] for r in sorted(rows, key=lambda r: r["rank"]) if r["lang"] == lang])
                                for lang in languages])


def predict_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, from its whole text.

    A text that is null or has no letter is ``und`` with score 0.  Of equally
    near languages the first by code is taken.  Other columns are not read.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found = [profiles.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()),
                                              pa.array([s for _, s in found], pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")

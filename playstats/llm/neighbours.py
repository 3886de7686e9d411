"""Approximate nearest neighbours by inner product, with balanced posting lists.

Lists belong to centroids that split a sample of the vectors evenly.  A vector
near the border between lists is filed in several of them, which a graph over the
centroids, held in memory, finds.  A query walks the same graph and reads the lists
whose centroids are not much farther away than its nearest one.  How much that may
be depends on the table: some queries are compared with all vectors, and the lists
that hold their true neighbours tell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.llm.storage import saved

#: Vectors that the centroids are fitted on, and about how many one list holds.
SAMPLE_VECTORS, LIST_VECTORS = 40_000, 256
#: A vector is filed in lists up to this many times as far as its nearest one.
FILE_RATIO, FILE_LISTS = 1.08, 4
#: The ratio, and the most lists that a query looks at, are such that each alone gives ``TRIAL_QUERIES`` queries
#: this share of their true neighbours.  A query may always look at so many lists.
RECALL, TRIAL_QUERIES, SEARCH_LISTS = 0.985, 256, 48
#: Some lists are searched however far they are, so that a query next to a small one finds enough.
FEWEST_LISTS = 8
REFINEMENTS = 6
#: Neighbouring lists form a region, to which a query is sent once: at least so many regions, of at most so many lists.
REGIONS, REGION_LISTS = 64, 32
#: Vectors and queries of a region that one task compares with each other.
PART_VECTORS, PART_QUERIES = 40_000, 20_000


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest ones; vectors are raised by a dimension that makes all equally long.

    Among vectors of equal length the nearest by distance has the largest inner
    product, whatever the lengths were before.
    """

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray
    length: float

    def raised(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        if query:  # only its direction matters
            scaled = vectors * (self.length / np.linalg.norm(vectors, axis=1, keepdims=True))
            return np.hstack([scaled, np.zeros((len(vectors), 1))])
        rest = np.sqrt(np.maximum(0, self.length ** 2 - (vectors ** 2).sum(axis=1)))
        return np.hstack([vectors, rest[:, None]])

    def nearest(self, points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of about the ``most`` nearest centroids of each point, nearest first.

        All points walk the graph at once, from centroids spread over all of it: each
        keeps its best ones so far and looks at the neighbours of the nearest quarter
        until nothing gets better.
        """
        norms = (self.centroids ** 2).sum(axis=1)
        width = min(max(most, 16), len(self.centroids))

        def best(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            numbers = np.sort(numbers, axis=1)
            far = norms[numbers] - 2 * np.einsum("nkd,nd->nk", self.centroids[numbers], points)
            far[:, 1:][numbers[:, 1:] == numbers[:, :-1]] = np.inf
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            return np.take_along_axis(numbers, order, 1), np.take_along_axis(far, order, 1)

        far = norms[self.entries] - 2 * points @ self.centroids[self.entries].T
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        numbers, far = self.entries[order], np.take_along_axis(far, order, 1)
        at, rounding = 0, 1e-12 * self.length ** 2
        while at < min(numbers.shape[1], max(1, most // 4)):
            around = self.links[numbers[:, at:at + 8]].reshape(len(points), -1)
            further, now = best(np.hstack([numbers, around]))
            same = min(numbers.shape[1], further.shape[1])
            changed = np.flatnonzero(np.any(now[:, :same] < far[:, :same] - rounding, axis=0))
            at = min(at + 8, changed[0] // 8 * 8 if len(changed) else same)
            numbers, far = further, now
        far = np.sqrt(np.maximum(0, far + (points ** 2).sum(axis=1, keepdims=True)))
        return numbers[:, :most], far[:, :most]

    def filed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) pairs: where vectors are filed."""
        rows, found = [], []
        for i in range(0, len(vectors), 512):
            numbers, far = self.nearest(self.raised(vectors[i:i + 512], query=False), FILE_LISTS)
            near = np.isfinite(far) & (far <= FILE_RATIO * far[:, :1])
            row, at = np.nonzero(near)
            rows.append(row + i)
            found.append(numbers[row, at])
        return np.concatenate(rows), np.concatenate(found)

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """The distance of each query from every centroid."""
        points = self.raised(queries, query=True)
        far = (self.centroids ** 2).sum(axis=1) - 2 * points @ self.centroids.T + (points ** 2).sum(axis=1, keepdims=True)
        return np.sqrt(np.maximum(0, far))


def fit_centroids(sample: np.ndarray, lists: int, length: float) -> CentroidGraph:
    """Halve the sample along its widest direction until there are enough parts, then let their means settle."""
    graph = CentroidGraph(np.empty((0, 0)), np.empty((0, 0), int), np.empty(0, int), length)
    points = graph.raised(sample, query=False)
    parts = [points]
    while len(parts) < lists:
        halves = []
        for part in parts:
            _, directions = np.linalg.eigh(np.cov(part.T) if len(part) > 1 else np.eye(part.shape[1]))
            order = np.argsort(part @ directions[:, -1], kind="stable")
            halves += [h for h in np.array_split(part[order], 2) if len(h)]
        if len(halves) == len(parts):
            break
        parts = halves
    centroids = np.array([p.mean(axis=0) for p in parts])
    for _ in range(REFINEMENTS):
        nearest = np.concatenate([np.argmax(block @ centroids.T - (centroids ** 2).sum(axis=1) / 2, axis=1)
                                  for block in np.array_split(points, 1 + len(points) // 4096)])
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    lengths = (centroids ** 2).sum(axis=1)
    apart = lengths[:, None] + lengths - 2 * centroids @ centroids.T
    near = np.argsort(apart, axis=1, kind="stable")[:, :24]
    rng = np.random.default_rng(0)
    far = rng.integers(0, len(centroids), (len(centroids), 4))
    entries = np.unique(np.linspace(0, len(centroids) - 1, max(32, int(8 * len(centroids) ** 0.5))).astype(int))
    return CentroidGraph(centroids, np.hstack([near, far]), entries, length)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows that have a direction: no null, infinite or missing part, not all zero."""
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), x.cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & x.isNotNull() & ~bad & F.exists(x, lambda v: v != 0)))


def search_limits(graph: CentroidGraph, entries: DataFrame, asked: DataFrame, k: int) -> tuple[int, float]:
    """How many lists a query has to look at in this table, and how much farther than the nearest they may be.

    Some queries are compared with every filed vector.  The distances of the lists
    that hold their true neighbours tell how far a search must go to find them.
    """
    trial = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIAL_QUERIES).collect()
    least = min(SEARCH_LISTS, len(graph.centroids))
    if not trial:
        return least, 1.0
    queries = np.array([r["embedding"] for r in trial])
    far = graph.distances(queries)
    places, far = np.argsort(np.argsort(far, axis=1), axis=1).astype(np.int32), np.sort(far, axis=1)
    enough = FILE_LISTS * (k + 1)

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for frame in frames:
            if not len(frame):
                continue
            score = queries @ np.vstack(frame["embedding"].to_numpy()).T
            now = [score, np.tile(frame["vec_id"].to_numpy(), (len(queries), 1)), places[:, frame["list"].to_numpy()]]
            kept = [np.hstack(both) for both in zip(kept, now)] if kept else now
            top = np.argsort(-kept[0], axis=1, kind="stable")[:, :enough]
            kept = [np.take_along_axis(values, top, 1) for values in kept]
        if kept:
            score, ids, place = (values.ravel() for values in kept)
            yield pd.DataFrame({"query": np.repeat(np.arange(len(queries)), len(score) // len(queries)),
                                "vec_id": ids, "score": score, "place": place})

    near = (entries.mapInPandas(best, "query int, vec_id long, score double, place int")
            .groupBy("query", "vec_id").agg(F.max("score").alias("score"), F.min("place").alias("place"))
            .groupBy("query").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "place"))),
                                          1, k + 1).alias("near")).collect())
    needed = [(r["query"], n["place"]) for r in near
              for n in [n for n in r["near"] if n["vec_id"] != trial[r["query"]]["vec_id"]][:k]]
    if not needed:
        return least, 1.0
    query, place = np.array(needed).T
    ratios = far[query, place] / np.maximum(far[query, 0], 1e-300)
    return max(least, int(np.quantile(place, RECALL, method="higher")) + 1), float(np.quantile(ratios, RECALL, method="higher")) + 1e-9


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest found.

    ``is_query`` is a condition on ``vec_id``; candidates are all usable rows
    but the query's own.  Nearness is the inner product in double precision,
    ties go to the smaller ``vec_id``.  All vectors need the same dimensions.
    Rows whose vector is null, zero or not finite take no part; of several vectors
    with one ``vec_id`` the first in order of its numbers counts; an empty table
    gives no rows.
    """
    spark = vectors.sparkSession
    usable = saved(usable_vectors(vectors).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    count, length = usable.agg(F.count("*"), F.max(F.aggregate("embedding", F.lit(0.0), lambda a, v: a + v * v))).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], result)
    share = int(1_000_000 * min(1.0, SAMPLE_VECTORS / count))
    sample = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share).select("embedding").collect()
    sample = np.array([r[0] for r in sample] or [usable.first()["embedding"]])
    graph = fit_centroids(sample, min(count // LIST_VECTORS, len(sample) // 8), float(np.sqrt(length)))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                rows, lists = graph.filed(np.vstack(frame["embedding"].to_numpy()))
                yield frame.iloc[rows].assign(list=lists.astype(np.int32))

    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of
    # anything, so a vector that very many rows share takes no more room than that.
    first = Window.partitionBy("embedding").orderBy("vec_id")
    entries = saved(usable.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).drop("n")
                    .mapInPandas(place, "vec_id long, embedding array<double>, list int"), "vector-lists")
    queries = usable.where(is_query)
    # Equal queries are answered once.
    asked = queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "embedding")
    searched, ratio = search_limits(graph, entries, asked, k)
    width = max(1, min(REGION_LISTS, len(graph.centroids) // REGIONS))
    entries = entries.withColumn("region", F.floor(F.col("list") / width).cast("int"))

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), 256):
                some = frame.iloc[i:i + 256]
                numbers, far = graph.nearest(graph.raised(np.vstack(some["embedding"].to_numpy()), query=True), searched)
                near = (far <= ratio * far[:, :1]) | (np.arange(far.shape[1]) < FEWEST_LISTS)
                row, at = np.nonzero(np.isfinite(far) & near)
                order = np.lexsort((numbers[row, at], row))
                row, lists = row[order], numbers[row, at][order].astype(np.int32)
                region = lists // width
                new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (region[1:] != region[:-1])]))
                yield some.iloc[row[new]].assign(lists=np.split(lists, new[1:]), region=region[new])

    asked_lists = saved(asked.mapInPandas(send, "vec_id long, embedding array<double>, lists array<int>, region int"), "vector-queries")
    # A region with many vectors or queries is compared in several tasks, each with a part of both.
    parts, shares = (max(1, -(-(df.groupBy("region").count().agg(F.max("count")).first()[0] or 0) // most))
                     for df, most in ((entries, PART_VECTORS), (asked_lists, PART_QUERIES)))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))))

    entries, asked_lists = dealt(entries, "part", parts, "share", shares), dealt(asked_lists, "share", shares, "part", parts)

    def compare(some: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(held):
            held = held.sort_values("list", kind="stable")
            x, ids, filed = np.vstack(held["embedding"].to_numpy()), held["vec_id"].to_numpy(), held["list"].to_numpy()
            enough = FILE_LISTS * (k + 1)  # a vector can be in several of the lists
            for query, q, lists in zip(some["vec_id"].to_numpy(), some["embedding"].to_numpy(), some["lists"].to_numpy()):
                spans = list(zip(np.searchsorted(filed, lists), np.searchsorted(filed, lists, side="right")))
                score = np.concatenate([x[a:b] @ q for a, b in spans])
                near = np.arange(len(score))
                if len(score) > enough:
                    least = np.partition(score, -enough)[-enough]
                    near = np.flatnonzero(score >= least - 1e-9 * max(1.0, abs(least)))
                near = np.concatenate([np.arange(a, b) for a, b in spans])[near]
                near = near[np.unique(ids[near], return_index=True)[1]]
                exact = (x[near] * q).sum(axis=1)  # does not depend on where a row lies, so equals stay equal
                order = np.lexsort((ids[near], -exact))[:k + 1]
                found.append((np.full(len(order), query), ids[near][order], exact[order]))
        columns = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pd.DataFrame(dict(zip(("asked", "vec_id", "score"), columns)))

    nearest = (asked_lists.groupBy("region", "part", "share").cogroup(entries.groupBy("region", "part", "share"))
               .applyInPandas(compare, "asked long, vec_id long, score double")
               .groupBy("asked").agg(F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id"))),
                                             1, k + 1).alias("near")))
    answered = asked.select(F.col("vec_id").alias("asked"), "embedding").join(nearest, "asked").select("embedding", "near")
    own = queries.select(F.col("vec_id").alias("query_id"), "embedding").join(answered, "embedding")
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return (own.select("query_id", F.posexplode(others).alias("place", "n"))
            .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "n.vec_id", (-F.col("n.far")).alias("score")))

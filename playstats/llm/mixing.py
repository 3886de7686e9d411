"""Mixing sources to target weights by a minimum-cost flow.

Documents that belong to the same sources form one pattern.  Words flow from
patterns to the quotas of their sources; taking a pattern a second time costs
more than taking another one a first time, so repetition is used last.  The flow
is tiny, as it knows patterns and not documents.  Documents of a pattern are then
taken in a seeded random order until its flow is met.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.llm.storage import saved

#: Times that a document may be taken.
MOST_PASSES = 2
#: Documents of each order of magnitude that may fill what whole documents leave of a quota.
FILLERS = 4
#: What is not white space between words.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = MOST_PASSES) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in order of code points, null last, weigh ``weights`` in turn and
    share ``share`` times all words.  No target passes ``most`` times its
    source's size; what is over goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in order if s in open_ and unit * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
            open_.discard(s)
    return targets


def route(capacity: dict[tuple, int], quotas: dict[str | None, int], passes: int = MOST_PASSES) -> dict[tuple, int]:
    """Words that flow from (pattern, source), a pattern being the tuple of its sources.

    Each pattern offers its words ``passes`` times, at a price that rises with
    every pass.  All that can flow at a lower price does before the next pass
    opens, along paths that may also move earlier flow to another source, which
    makes the whole flow as large and then as cheap as can be.
    """
    patterns_of: dict[str | None, list[tuple]] = {}
    for pattern in capacity:
        for source in pattern:
            patterns_of.setdefault(source, []).append(pattern)
    flow: dict[tuple, int] = {}
    used = dict.fromkeys(capacity, 0)
    wanted = dict(quotas)
    for level in range(1, passes + 1):
        for source in quotas:
            while wanted[source] > 0:
                came: dict = {("source", source): None}
                queue, end = deque(came), None
                while queue and end is None:
                    kind, at = node = queue.popleft()
                    if kind == "source":
                        following = [("pattern", p) for p in patterns_of.get(at, [])]
                    elif used[at] < level * capacity[at]:
                        end = node
                        break
                    else:
                        following = [("source", s) for s in at if flow.get((at, s), 0) > 0]
                    for nxt in following:
                        if nxt not in came:
                            came[nxt] = node
                            queue.append(nxt)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                amount = min([wanted[source], level * capacity[end[1]] - used[end[1]],
                              *(flow[path[i][1], path[i + 1][1]] for i in range(1, len(path) - 1, 2))])
                for i in range(len(path) - 1):
                    if path[i][0] == "source":
                        key, change = (path[i + 1][1], path[i][1]), amount
                    else:
                        key, change = (path[i][1], path[i + 1][1]), -amount
                    flow[key] = flow.get(key, 0) + change
                used[end[1]] += amount
                wanted[source] -= amount
    return flow


@dataclass
class Choice:
    """How often documents of a pattern are taken.

    All are ``passes`` times, and once more those up to ``last`` in the seeded
    order, those of each later span (after, upto, most words) and those at
    ``extra``; the least long as ``last`` stands for none.
    """

    pattern: str
    passes: int
    last: int
    spans: list[tuple[int, int, int]]
    extra: list[int]


_LEAST, _MOST = -(1 << 63), (1 << 63) - 1
_SPANS = "array<struct<after:long,upto:long,most:long>>"


def _in_order(order: Column, size: Column, last: str, spans: str) -> Column:
    """Whether a document is taken by its place in the seeded order."""
    return (F.col(last) != _LEAST) & (order <= F.col(last)) | F.exists(
        spans, lambda s: (order > s["after"]) & (order <= s["upto"]) & (size <= s["most"]))


def _key(sources: Column) -> Column:
    """A text for each set of sources."""
    return F.to_json(F.struct(F.array_sort(F.array_distinct(sources)).alias("s")), {"ignoreNullFields": "false"})


def _cut(sized: DataFrame, gaps: dict[str, tuple[int, int, int]], bits: int) -> dict[str, tuple[int, int, int | None]]:
    """Cut each pattern's seeded order where its gap is filled: the last place taken, words missing, the place refused.

    ``gaps`` has the words wanted, the place to start after and the most words
    a document may have.  Sums over equal stretches of the order tell in which
    stretch the cut lies; only documents in it are then looked at one by one.
    No place is refused if all documents together don't fill the gap.
    """
    wanted = sized.sparkSession.createDataFrame([(p, *g) for p, g in gaps.items()], "pattern string, rest long, after long, most long")
    sized = (sized.join(F.broadcast(wanted), "pattern").where("order > after AND size <= most")
             .withColumn("stretch", F.shiftright("order", 64 - bits)))
    totals = {r["pattern"]: r["words"] for r in sized.groupBy("pattern").agg(F.sum("size").alias("words")).collect()}
    running = Window.partitionBy("pattern").orderBy("stretch")
    cut = (sized.groupBy("pattern", "rest", "stretch").agg(F.sum("size").alias("words"))
           .withColumn("before", F.sum("words").over(running) - F.col("words"))
           .where("before <= rest AND before + words > rest").select("pattern", "stretch", "before"))
    near = sized.join(F.broadcast(cut), ["pattern", "stretch"])
    each = Window.partitionBy("pattern").orderBy("order")
    ends = (near.groupBy("pattern", "rest", "stretch", "before", "order").agg(F.sum("size").alias("words"))
            .withColumn("upto", F.col("before") + F.sum("words").over(each))
            .groupBy("pattern", "rest", "stretch", "before")
            .agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.struct("order", "upto"))).alias("end"),
                 F.min(F.when(F.col("upto") > F.col("rest"), F.col("order"))).alias("refused")))
    found = {p: (_MOST, gap - totals.get(p, 0), None) for p, (gap, _, _) in gaps.items()}
    for r in ends.collect():
        last, upto = r["end"] or (max(gaps[r["pattern"]][1], (r["stretch"] << (64 - bits)) - 1), r["before"])
        found[r["pattern"]] = last, r["rest"] - upto, r["refused"]
    return found


def _choose(sized: DataFrame, rest: dict[str, int], passes: dict[str, int], docs: int) -> list[Choice]:
    """Take documents of each pattern in the seeded order until they have given the ``rest`` of its flow.

    A document that doesn't fit is left out, and the order goes on with those no
    longer than the gap, until less than a thousandth is missing or none is
    left.  A few later documents make up for that.
    """
    spark = sized.sparkSession
    bits = max(1, min(20, (docs // 500).bit_length()))
    last, missing = dict.fromkeys(rest, _LEAST), dict.fromkeys(rest, 0)
    spans: dict[str, list[tuple[int, int, int]]] = {p: [] for p in rest}
    gaps = {p: (w, _LEAST, _MOST) for p, w in rest.items() if w > 0}
    while gaps:
        following = {}
        for p, (upto, gap, refused) in _cut(sized, gaps, bits).items():
            _, after, most = gaps[p]
            if most == _MOST:
                last[p] = upto
            else:
                spans[p].append((after, upto, most))
            missing[p] = gap
            if refused is not None and gap > rest[p] // 1000:
                following[p] = gap, refused, gap
        gaps = following
    taken = spark.createDataFrame([(p, last[p], spans[p]) for p in rest if missing[p] > 0], f"pattern string, last long, spans {_SPANS}")
    # A few later documents of every order of magnitude are enough to fill what is still missing.
    alike = Window.partitionBy("pattern", "magnitude").orderBy("order")
    later: dict[str, list[tuple[int, int]]] = {}
    for r in (sized.join(F.broadcast(taken), "pattern").where(~_in_order(F.col("order"), F.col("size"), "last", "spans") & (F.col("size") > 0))
              .groupBy("pattern", "order").agg(F.sum("size").alias("size"))  # repeated rows share their place
              .withColumn("magnitude", F.floor(F.log2("size"))).withColumn("n", F.row_number().over(alike))
              .where(F.col("n") <= FILLERS).select("pattern", "size", "order").collect()):
        later.setdefault(r["pattern"], []).append((r["size"], r["order"]))
    return [Choice(p, passes[p], last[p], spans[p], _fill(missing[p], later.get(p, []))) for p in rest]


def _fill(gap: int, later: list[tuple[int, int]]) -> list[int]:
    """Orders of documents that together have about ``gap`` words: the largest that fits, again and again."""
    taken = []
    for size, order in sorted(later, reverse=True):
        if size <= gap:
            taken.append(order)
            gap -= size
    size, order = min((x for x in later if x[1] not in taken), default=(0, 0))
    return [*taken, order] if 0 < size < 2 * gap else taken


def with_copies(docs: DataFrame, sources: Column, quotas: dict[str | None, float], seed: int = 0,
                passes: int = MOST_PASSES) -> DataFrame:
    """All rows with ``copies``: how often the mix takes them, 0 to ``passes``.  A column of that name is replaced.

    ``sources`` is an array column with all sources of a row; ``quotas`` gives
    the words wanted from each.  Sources and the sets of them that occur must
    fit on the driver, documents needn't.  The order comes from ``doc_id`` and
    the seed, so reruns agree and repeated rows share their fate.  Rows whose
    text is null or has no words never change a sum; an empty table gives no rows.
    """
    counted = _counted(docs, sources, quotas, seed, passes)
    return counted.select(*(F.col(f"row.`{c}`") for c in docs.columns if c != "copies"), "copies")


def _counted(docs: DataFrame, sources: Column, quotas: dict[str | None, float], seed: int, passes: int) -> DataFrame:
    """Every row of ``docs``, held together as ``row``, with its ``copies``."""
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = saved(docs.select(_key(sources).alias("pattern"), F.array_sort(F.array_distinct(sources)).alias("sources"),
                              word_count(F.col("text")).alias("size"), order.alias("order")), "mixing")
    rows = (sized.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size"),
                                         F.count("*").alias("docs")).orderBy("pattern").collect())
    capacity = {tuple(r["sources"]): r["size"] for r in rows}
    flow = route(capacity, {s: round(q) for s, q in quotas.items()}, passes)
    given = {r["pattern"]: sum(flow.get((tuple(r["sources"]), s), 0) for s in r["sources"]) for r in rows}
    full = {r["pattern"]: given[r["pattern"]] // r["size"] if r["size"] else 0 for r in rows}
    rest = {r["pattern"]: given[r["pattern"]] - full[r["pattern"]] * r["size"] for r in rows}
    chosen = _choose(sized, rest, full, sum(r["docs"] for r in rows)) if rows else []
    plan = docs.sparkSession.createDataFrame([(c.pattern, c.passes, c.last, c.spans, c.extra) for c in chosen],
                                             f"pattern string, passes int, last long, spans {_SPANS}, extra array<long>")
    # One row for each pattern, all of which the driver has just held.
    again = _in_order(F.col("order"), F.col("size"), "last", "spans") | F.array_contains("extra", F.col("order"))
    return (docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), _key(sources).alias("pattern"),
                        order.alias("order"), word_count(F.col("text")).alias("size"))
            .join(F.broadcast(plan), "pattern").select("row", (F.col("passes") + again.cast("int")).alias("copies")))


def source_sizes(docs: DataFrame) -> dict[str | None, int]:
    """Words of each source."""
    return {r["source"]: r["size"] for r in docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("size")).collect()}


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they are taken."""
    counted = _counted(docs, F.array("source"), source_targets(source_sizes(docs)), seed, MOST_PASSES)
    return (counted.where("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("row.*"))

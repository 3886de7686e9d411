"""What each quality filter removes, for every order in which the filters may run.

Every document gets a mask that says which filters it fails.  Documents of a part
of the corpus that share a mask are counted together, so a part is at most as many
counts as there are masks.  These counts form a decision diagram: each level asks
for one filter, and every node holds the documents below it.  Along the path on
which all filters pass, a node's failing side is what its filter removes.  Exchanging
two neighbouring levels turns the diagram of one order into that of another, so
all orders are reached without looking at a document again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.llm.mixing import word_count

#: Fewest words, fewest distinct words and most capital letters (both in percent), and characters of markup or code.
FEWEST_WORDS, DISTINCT_SHARE, CAPITAL_SHARE, MARKUP = 200, 50, 2, "[#$%&*|]"
#: The filters of ``failure_counts``, in the order of their bits; the last one needs the whole table.
FILTERS = "ABCDE"


@dataclass(frozen=True)
class Node:
    """Documents (all, good, toxic) that reach this place, and where they go from here."""

    weight: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


class Diagram:
    """A decision diagram over failure masks whose equal parts are held once."""

    def __init__(self, order: str, counts: Mapping[int, tuple[int, ...]], width: int):
        self.order, self._nodes, self._none = order, {}, (0,) * width
        self.root = self._build(counts, 0, 0)

    def _build(self, counts: Mapping[int, tuple[int, ...]], level: int, mask: int) -> Node:
        if level == len(self.order):
            return self._held(counts.get(mask, self._none))
        return self._join(self._build(counts, level + 1, mask), self._build(counts, level + 1, mask | 1 << level))

    def _held(self, weight: tuple[int, ...], passed: Node | None = None, failed: Node | None = None) -> Node:
        # Nodes live as long as the diagram, so their ids name them.
        return self._nodes.setdefault((weight, id(passed), id(failed)), Node(weight, passed, failed))

    def _join(self, passed: Node, failed: Node) -> Node:
        return self._held(tuple(a + b for a, b in zip(passed.weight, failed.weight)), passed, failed)

    def exchange(self, level: int) -> None:
        """Let the filters at ``level`` and the next one change places."""
        done: dict[int, Node] = {}

        def below(node: Node, depth: int) -> Node:
            if id(node) not in done:
                a, b = node.passed, node.failed
                done[id(node)] = (self._join(below(a, depth - 1), below(b, depth - 1)) if depth else
                                  self._join(self._join(a.passed, b.passed), self._join(a.failed, b.failed)))
            return done[id(node)]

        self.root = below(self.root, level)
        self.order = self.order[:level] + self.order[level + 1] + self.order[level] + self.order[level + 2:]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Each filter with what it removes and what is left, in order."""
        node = self.root
        for name in self.order:
            yield name, node.failed.weight, node.passed.weight
            node = node.passed


def exchanges(n: int) -> list[int]:
    """Levels to exchange, one after another, so that ``n`` filters run through all their orders."""
    if n < 2:
        return []
    inner, found = exchanges(n - 1), []
    down = True
    for i in range(len(inner) + 1):
        # The last filter moves through all places, then the others change once.
        found += range(n - 2, -1, -1) if down else range(n - 1)
        if i < len(inner):
            found.append(inner[i] + down)
        down = not down
    return found


def audit_rows(counts: Mapping[int, tuple[int, int, int]], filters: str) -> Iterator[tuple]:
    """(filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) for all orders."""
    fails = {f: sum(c[0] for mask, c in counts.items() if mask >> i & 1) for i, f in enumerate(filters)}
    alone = {f: counts.get(1 << i, (0,))[0] for i, f in enumerate(filters)}
    diagram, shapley, rows = Diagram(filters, counts, 3), dict.fromkeys(filters, 0), []
    for level in [None, *exchanges(len(filters))]:
        if level is not None:
            diagram.exchange(level)
        for step, (name, removed, kept) in enumerate(diagram.steps(), 1):
            shapley[name] += removed[0]
            rows.append((diagram.order, step, kept[0], removed[0], fails[name] - removed[0], alone[name], *removed[1:]))
    for row in rows:
        yield *row, shapley[row[0][row[1] - 1]]


def _fails_alone(text: Column) -> Column:
    """The bits of the filters that judge a text by itself."""
    words = word_count(text)
    split = F.split(text, r"[\x20\x09-\x0D]+")
    distinct = F.size(F.array_distinct(F.filter(split, lambda w: w != "")))
    tests = (words < FEWEST_WORDS, 100 * distinct < DISTINCT_SHARE * words,
             100 * F.regexp_count(text, F.lit("[A-Z]")) > CAPITAL_SHARE * F.length(text), text.rlike(MARKUP))
    return sum((F.when(t, 1 << i).otherwise(0) for i, t in enumerate(tests)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones by ``part`` (the source; null counts as empty) and failure ``mask``.

    The filters are: too few words, too few distinct words, too many capital
    letters, markup or code, and a text that a smaller ``doc_id`` has too.  A null
    text is an empty one.  Rows that repeat an id and a text aren't copies of each
    other.  A document without a label is neither good nor toxic; of several
    labels of one id any that says so counts.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source"), F.lit("")).alias("part"),
                         F.unhex(F.sha2(text, 256)).alias("content"), _fails_alone(text).alias("mask"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = [F.sum("n").alias("n"), *(F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic"))]
    # Copies shrink to one row for each part before the step that looks for the first of all parts.
    each = (marked.join(known, "doc_id", "left").groupBy("doc_id", "content", "part", "mask", "good", "toxic")
            .agg(F.count("*").alias("n")))
    copies = each.groupBy("content", "part", "mask").agg(
        *counts, F.min(F.struct("doc_id", "n", "good", "toxic")).alias("first"))
    least = F.min("first.doc_id").over(Window.partitionBy("content"))
    parts = copies.withColumn("first", F.when(F.col("first.doc_id").eqNullSafe(least), F.col("first")))
    copy = 1 << FILTERS.index("E")
    first = [F.coalesce(F.col(f"first.{c}"), F.lit(0)).cast("long") for c in ("n", "good", "toxic")]
    first = [first[0], first[0] * first[1], first[0] * first[2]]
    both = F.array(F.struct("mask", *(f.alias(c) for f, c in zip(first, ("n", "good", "toxic")))),
                   F.struct((F.col("mask") + copy).alias("mask"),
                            *((F.col(c) - f).alias(c) for f, c in zip(first, ("n", "good", "toxic")))))
    return (parts.select("part", F.explode(both).alias("m")).select("part", "m.*").where("n > 0")
            .groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic"))))


def audit(counts: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """One row for each part, order of the filters and step, from a table like that of ``failure_counts``.

    ``kept`` and ``removed`` count documents after and at the step, ``redundant``
    those failing its filter that an earlier one took, ``unique_fails`` those that
    fail no other, ``good_lost`` and ``toxic_lost`` labelled ones that it removes, and
    ``shapley`` what the filter removes over all orders together.  The work for a
    part grows with the orders, so this is for about seven filters at most.
    """
    filters = "".join(filters)

    def rows(part: pd.DataFrame) -> pd.DataFrame:
        held = {m: tuple(c) for m, *c in part[["mask", "n", "good", "toxic"]].itertuples(index=False)}
        out = pd.DataFrame(audit_rows(held, filters), columns=[
            "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])
        out.insert(0, "part", part["part"].iloc[0])
        return out

    return counts.groupBy("part").applyInPandas(
        rows, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
              "good_lost long, toxic_lost long, shapley long")

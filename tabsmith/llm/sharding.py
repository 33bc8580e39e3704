"""Shards of equal size whose rows are alike in their metadata: the leaves of a k-d tree.

Each node of the tree is split where its bytes reach the middle, along the dimension in
which its rows differ most.  All nodes of a level are searched at once: one aggregate counts
the bytes of each node in a thousand intervals, the next ones look into the interval that
holds the middle.  So the driver sees a few thousand sums, and the tables are read a number
of times that grows with the logarithm of the number of shards, not with the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.sql.window import Window

from ..session import cut_lineage

#: Intervals in which one aggregate counts the bytes of a node.
INTERVALS = 1024
#: Share of a shard's bytes up to which a cut may miss the middle.
TOLERANCE = 0.001
_LIMIT = 1e300
_TIES = float(1 << 52)


@dataclass
class Node:
    """A part of the rows that becomes ``shards`` shards, and later the cut between its halves."""

    shards: int
    dimension: int = 0
    value: float | None = None
    tie: float = 0.0
    halves: tuple[Node, Node] | None = None

    def leaves(self) -> list[Node]:
        return [leaf for half in self.halves for leaf in half.leaves()] if self.halves else [self]

    def number(self, of: dict[int, int]) -> Column:
        """The number that ``of`` gives to the leaf in which a row lies."""
        if self.halves is None:
            return F.lit(of[id(self)])
        x = F.col(_coordinate(self.dimension))
        left = (x < self.value) | ((x == self.value) & (F.col("__tie") < self.tie))
        return F.when(left, self.halves[0].number(of)).otherwise(self.halves[1].number(of))


@dataclass
class Search:
    """Where the cut of a node lies: among its coordinates first, then among equal ones."""

    node: Node
    goal: float
    slack: float
    low: float
    high: float
    below: float = 0.0
    done: bool = False

    @property
    def among_ties(self) -> bool:
        return self.node.value is not None

    def narrow(self, intervals: list) -> None:
        """Go on in the interval where the bytes reach the goal, or cut beside it."""
        intervals.sort(key=lambda r: r["low"])
        for r in intervals:
            if self.below + r["bytes"] >= self.goal or r is intervals[-1]:
                break
            self.below += r["bytes"]
        single = r["low"] == r["high"]
        if single and not self.among_ties:
            self.node.value, self.low, self.high = r["low"], 0.0, _TIES
        elif single or r["bytes"] <= self.slack:
            after = self.below + r["bytes"] - self.goal < self.goal - self.below
            edge = r["high"] if after else r["low"]
            if self.among_ties:
                self.node.tie = edge + after
            else:
                self.node.value, self.node.tie = edge, _TIES * after
            self.done = True
        else:
            self.low, self.high = r["low"], r["high"]


def _coordinate(i: int) -> str:
    return f"__x{i}"


def _number(df: DataFrame, name: str) -> Column:
    """A column as a finite number; values without an order of numbers are spread by a hash."""
    column = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, NumericType):
        column = F.nanvl(column.cast("double"), F.lit(0.0))
        return F.coalesce(F.greatest(F.least(column, F.lit(_LIMIT)), F.lit(-_LIMIT)), F.lit(0.0))
    return F.when(column.isNull(), 0.0).otherwise(_bits(48, column))


def _bits(n: int, *columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - n).cast("double")


def _split_level(points: DataFrame, root: Node, widths: list[float], slack: float) -> None:
    """Cut every leaf of the tree that is to hold more than one shard."""
    leaves = root.leaves()
    points = points.withColumn("node", root.number({id(leaf): i for i, leaf in enumerate(leaves)}))
    ranges = [f(_coordinate(i)).alias(f"{n}{i}") for i in range(len(widths)) for f, n in ((F.min, "low"), (F.max, "high"))]
    known = {r["node"]: r for r in points.groupBy("node").agg(F.sum("__bytes").alias("bytes"), *ranges).collect()}
    searches = {}
    for i, leaf in enumerate(leaves):
        if leaf.shards == 1:
            continue
        left = leaf.shards // 2
        if i not in known:
            leaf.value = 0.0
        else:
            r = known[i]
            spread = [(r[f"high{d}"] - r[f"low{d}"]) / width if width else 0.0 for d, width in enumerate(widths)]
            leaf.dimension = d = spread.index(max(spread))
            searches[i] = Search(leaf, r["bytes"] * left / leaf.shards, slack, r[f"low{d}"], r[f"high{d}"])
    while open_ := {i: s for i, s in searches.items() if not s.done}:
        place, inside = F.lit(None).cast("double"), F.lit(False)
        for i, s in open_.items():
            here, x = F.col("node") == i, F.col(_coordinate(s.node.dimension))
            at = F.col("__tie") if s.among_ties else x
            within = at.between(s.low, s.high) & ((x == s.node.value) if s.among_ties else F.lit(True))
            scaled = (at - s.low) / ((s.high - s.low) or 1.0) * (INTERVALS - 1)
            place, inside = F.when(here, scaled).otherwise(place), F.when(here, within).otherwise(inside)
        at = F.lit(None).cast("double")
        for i, s in open_.items():
            own = F.col("__tie") if s.among_ties else F.col(_coordinate(s.node.dimension))
            at = F.when(F.col("node") == i, own).otherwise(at)
        counted = points.where(inside).groupBy("node", F.floor(place).alias("interval"))
        rows = counted.agg(F.sum("__bytes").alias("bytes"), F.min(at).alias("low"), F.max(at).alias("high")).collect()
        for i, s in open_.items():
            s.narrow([r for r in rows if r["node"] == i])
    for leaf in leaves:
        if leaf.shards > 1:
            leaf.halves = Node(leaf.shards // 2), Node(leaf.shards - leaf.shards // 2)


def _slots(df: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, in parts that are counted first."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    df = df.withColumn("__part", F.floor(F.col("__mix") * parts).cast("int"))
    sizes = df.groupBy("shard", "__part").agg(F.count("*").alias("__n"))
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("shard", "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("shard", "__part").orderBy("__mix", "__tie", "__row"))
    return df.withColumn("__within", within).join(sizes, ["shard", "__part"]).withColumn("slot", F.col("__before") + F.col("__within") - 1)


def kd_tree_shards(
    rows: DataFrame, dimensions: Sequence[str], size: str, ties: Sequence[str], shards: int | None = None, target_bytes: int | None = None
) -> DataFrame:
    """Add ``shard`` and ``slot`` so that shards have nearly equal sums of the column ``size``.

    Give either the number of ``shards`` or the ``target_bytes`` of one.  ``dimensions`` are
    columns of metadata; numbers keep their order, and other values only stay together.
    Rows equal in a dimension are parted by ``ties``; those that agree in its first column
    stay side by side, so copies share a shard unless equal sizes forbid it.  ``slot`` counts
    the rows of each shard from 0, in an order that mixes them.

    NULL and NaN count as 0 among numbers, and a NULL size as 0 bytes.  Repeated rows count
    each time.  Without rows the result is empty; with fewer rows than shards some shards are.
    Select only the columns that are needed: the rows are written once.
    """
    mixed = F.xxhash64(*ties, F.lit("slot"))
    points = rows.select(
        *rows.columns,
        *[_number(rows, name).alias(_coordinate(i)) for i, name in enumerate(dimensions)],
        F.coalesce(F.col(size), F.lit(0)).cast("double").alias("__bytes"),
        F.monotonically_increasing_id().alias("__row"),
        (F.shiftrightunsigned(mixed, 12).cast("double") / _TIES).alias("__mix"),
    )
    order = _bits(20, F.col(ties[0])) * float(1 << 32) + _bits(16, *map(F.col, ties)) * float(1 << 16) + _bits(16, F.col("__row"))
    points = cut_lineage(points.withColumn("__tie", order))
    ranges = [F.max(_coordinate(i)) - F.min(_coordinate(i)) for i in range(len(dimensions))]
    total, *widths = points.agg(F.coalesce(F.sum("__bytes"), F.lit(0.0)), *[F.coalesce(r, F.lit(0.0)) for r in ranges]).first()
    root = Node(shards or max(1, math.ceil(total / target_bytes)))
    while any(leaf.shards > 1 for leaf in root.leaves()):
        _split_level(points, root, widths, TOLERANCE * total / root.shards)
    shard = root.number({id(leaf): i for i, leaf in enumerate(root.leaves())}).alias("shard")
    return _slots(points.select("*", shard)).select(*rows.columns, "shard", F.col("slot").cast("long"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write each shard to a folder of its own, as files of consecutive slots."""
    part = F.floor(F.col("slot") / rows_per_file)
    sharded.repartition("shard", part).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal documents to shards of nearly equal bytes, alike in source, language and length.

    A document counts with the UTF-8 bytes of its text and 16 more; a NULL text has none.
    Returns ``doc_id``, ``size``, ``text_crc32``, ``law`` (what is equal: ``bytes``),
    ``shard``, ``slot`` and ``grown_shard``, which is NULL: one more shard moves most rows.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 16).cast("long").alias("size")
    slim = docs.select("doc_id", "source", "lang", "n_chars", size, F.crc32(text).alias("text_crc32"))
    dealt = kd_tree_shards(slim, ["source", "lang", "n_chars"], "size", ["text_crc32", "doc_id"], shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

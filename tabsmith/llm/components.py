"""Connected components, within a task and over a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest number reachable from each of ``n`` nodes over the links ``a - b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        # Old roots follow too, so that whole groups merge at once.
        for ends in (label[a], label[b], a, b):
            np.minimum.at(new, ends, low)
        while True:
            jumped = new[new]
            if (jumped == new).all():
                break
            new = jumped
        if (new == label).all():
            return label
        label = new


def components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns ``node`` and ``component``, its lowest node.

    ``links`` has two columns of integer nodes.  Links with a NULL end or equal ends are
    ignored, and nodes without links are absent from the result.  Each round moves links
    towards the lowest node in reach, first from the larger neighbours and then from the
    smaller ones, until every node is linked with the lowest one alone; the number of
    rounds grows with the logarithm of the longest chain.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links, before = cut_lineage(links), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut_lineage(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct())

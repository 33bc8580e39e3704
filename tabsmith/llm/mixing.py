"""Mixture of sources to target weights by entropy balancing.

Each document gets a rate, how often it should be taken.  Of all rates that give every
source its target number of words, those closest to one in relative entropy are an
exponential function of the document's words, with one factor per source.  The factors
solve a convex dual problem by Newton steps, each a pass over the distinct document
sizes of all sources.  The rates are then rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ..session import cut_lineage

#: Documents rounded together.
ROUND = 1000
MOST_STEPS = 60


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Share the words of all sources by weight, none above ``most`` times its own size.

    ``sizes`` has a row per ``source`` with its ``source_size``.  Weights repeat over the
    sources by code point, NULL last.  What a source cannot take is shared again by
    weight, which ends where all open sources get the same multiple of their weight.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int") + 1)
    everything = Window.partitionBy()  # a row per source
    by_limit = Window.orderBy("limit", "place")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sizes.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("limit", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
        .withColumn("multiple", F.col("left") / F.col("open"))
    )
    first_open = F.when(F.col("multiple") <= F.col("limit"), F.struct("limit", "place", "multiple"))
    level = F.min(first_open).over(everything)["multiple"]
    return placed.withColumn("target", F.least("most", F.col("weight") * F.coalesce(level, F.col("limit")))).select(
        "source", "source_size", "target"
    )


def _rate(words: Column, most: float) -> Column:
    """Taken share of a document: an exponential of its size, up to the limit."""
    tilted = F.exp(F.greatest(F.lit(-500.0), F.least(F.lit(50.0), F.col("factor") * words / F.col("scale"))))
    return F.when(F.col("full"), F.lit(float(most))).otherwise(F.least(tilted, F.lit(float(most))))


def _newton_step(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Better factors, from the words that each source takes with its present one.

    ``low`` and ``high`` enclose the solution; a step that leaves them gives way to their
    middle, or to a wider search while one side is still open.
    """
    for state in parts:
        factor, taken, target = state["factor"], state["taken"], state["target"]
        state["off"] = np.where(state["full"], 0.0, np.abs(taken / target - 1))
        state["low"] = low = state["low"].where(taken >= target, factor)
        state["high"] = high = state["high"].where(taken <= target, factor)
        # In the logarithm of the sum the step stays sound far from the solution.
        step = factor + np.log(target / taken) * taken / state["slope"].where(state["slope"] > 0)
        wider = np.where(high == 1e6, np.maximum(2 * low, 1), np.where(low == -1e6, np.minimum(2 * high, -1), (low + high) / 2))
        step = np.where((step > low) & (step < high), step, wider)
        state["factor"] = np.where(state["off"] < 1e-9, factor, step)
        yield state.drop(columns=["taken", "slope"])


def balance(sized: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Newton steps on the dual: add each source's ``factor`` and ``scale`` to its target."""
    counts = cut_lineage(sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")))
    scale = counts.groupBy("source").agg((F.sum(F.expr("n * double(size)")) / F.sum("n")).alias("scale"))
    state = cut_lineage(
        targets.join(scale, targets["source"].eqNullSafe(scale["source"])).select(
            targets["*"],
            "scale",
            (F.col("target") >= F.col("source_size") * F.lit(most * (1 - 1e-12))).alias("full"),
            F.lit(0.0).alias("factor"),
            F.lit(-1e6).alias("low"),
            F.lit(1e6).alias("high"),
            F.lit(0.0).alias("off"),
        )
    )
    for _ in range(MOST_STEPS):
        rate, words = _rate(F.col("size"), most), F.col("n") * F.col("size")
        slope = F.when(rate < most, words * rate * F.col("size") / F.col("scale")).otherwise(F.lit(0.0))
        sums = (
            counts.withColumnRenamed("source", "of")
            .join(state, F.col("of").eqNullSafe(F.col("source")))
            .groupBy("of")
            .agg(F.sum(words * rate).alias("taken"), F.sum(slope).alias("slope"))
        )
        joined = state.join(sums, F.col("of").eqNullSafe(F.col("source"))).select(*state.columns, "taken", "slope")
        state = cut_lineage(joined.mapInPandas(_newton_step, state.schema))
        if (state.agg(F.max("off")).first()[0] or 0.0) < 1e-6:
            break
    return state.select("source", "source_size", "target", "scale", "full", "factor")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, carry: Sequence[str] = ()
) -> DataFrame:
    """Copies of every document in a mixture as large as the input.

    A document's size is its number of words between ASCII white space.  Returns
    ``doc_id``, ``size``, ``source_size``, ``target`` (words of its source in the input
    and wanted), ``taken`` (its words in the mixture) and ``copies`` (0 to ``most``).
    Rounding starts with a source's largest documents and carries what they miss on to
    the smaller ones, so a source ends within a few words of its target.  Documents
    without words get no copy; NULL is a source of its own.  Reruns give the same copies.
    Columns named in ``carry`` come first in the result, to tell rows with equal ids apart.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    sized = cut_lineage(docs.select(*carry, "doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sources = cut_lineage(sources)
    targets = cut_lineage(source_targets(sources.drop("documents"), weights, most))
    solved = balance(sized, targets, most).drop("source_size", "target").withColumnRenamed("source", "solved")
    known = sources.join(targets.select(F.col("source").alias("of"), "target"), F.col("of").eqNullSafe(F.col("source"))).join(
        solved, F.col("solved").eqNullSafe(F.col("source")), "left"
    )
    known = cut_lineage(known.drop("of", "solved").withColumnRenamed("source", "of"))
    rate = F.when(F.col("size") > 0, _rate(F.col("size"), most)).otherwise(F.lit(0.0))
    part = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("documents") / ROUND))
    rated = sized.join(known, F.col("of").eqNullSafe(F.col("source"))).select(
        *carry, "doc_id", "size", "source_size", "target", rate.alias("rate"), F.xxhash64("source", part).alias("part")
    )
    fields = StructType([*(sized.schema[c] for c in (*carry, "doc_id")), *(rated.schema[c] for c in ("size", "source_size", "target"))])
    fields = fields.add("taken", LongType()).add("copies", "integer")

    def round_rates(group: pa.Table) -> pa.Table:
        sizes, rates, ids = (group[c].to_pylist() for c in ("size", "rate", "doc_id"))
        copies, missed = [0] * len(sizes), 0.0
        for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], ids[i] is None, ids[i] or 0)):
            if sizes[i]:
                wanted = rates[i] + missed / sizes[i]
                copies[i] = min(most, max(0, round(wanted)))
                missed += (rates[i] - copies[i]) * sizes[i]
        out = group.drop_columns(["rate", "part"])
        out = out.append_column("taken", pa.array([c * s for c, s in zip(copies, sizes)], pa.int64()))
        return out.append_column("copies", pa.array(copies, pa.int32()))

    return rated.groupBy("part").applyInArrow(round_rates, fields)

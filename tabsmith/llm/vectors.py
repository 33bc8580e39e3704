"""Near-duplicate vectors by a range join on parts of rotated vectors.

Unit vectors with cosine ``c`` lie ``2 - 2c`` apart, squared.  A rotation spreads that
distance evenly over the dimensions.  Cut into blocks, the vectors of a close pair lie
within their share of the distance in at least one block.  There, both fall into a
common cell of a grid over the block's first dimensions.  Pairs in a cell are verified
in double precision on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .blocks import bucket_count
from .components import components, local_components

BLOCKS = 8
GRID = 3
#: Longest cell list that one task compares as a whole; longer ones are split.
LIST = 1024
#: Room for rounding in distances that only choose candidates.
SLACK = 1e-9


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _blocks(unit: np.ndarray) -> np.ndarray:
    """Rotated vectors as (vector, block, dimension), filled up with zeros."""
    n, size = unit.shape
    turn = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
    width = -(-size // BLOCKS)
    return np.pad(unit @ turn, ((0, 0), (0, width * BLOCKS - size))).reshape(n, BLOCKS, width)


def _cells(distance: float):
    """Rows that place each vector into the cells within half its reach, block by block."""
    reach = np.sqrt(distance / BLOCKS) * (1 + SLACK) + SLACK

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("embedding").to_pylist()])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                part = batch.take(pa.array(rows))
                vectors = np.array(part.column("embedding").to_pylist(), float)
                at = _blocks(_unit(vectors))[:, :, :GRID]
                low = np.floor((at - reach / 2) / (4 * reach)).astype(np.int64)
                high = np.floor((at + reach / 2) / (4 * reach)).astype(np.int64)
                found = []
                for corner in product((0, 1), repeat=at.shape[2]):
                    chosen = np.array(corner, bool)
                    cell = np.where(chosen, high, low)
                    row, block = np.nonzero(((low != high) | ~chosen).all(2))
                    cells = cell[row, block]
                    code = np.full(len(row), int(size))
                    for values in (block, *cells.T):
                        code = code * 4096 + values + 2048
                    found.append((row, code))
                row, code = (np.concatenate(c) for c in zip(*found))
                placed = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*placed.columns, pa.array(code)], [*part.schema.names, "cell"])

    return place


def _close_pairs(vectors: np.ndarray, cell: int, sides: np.ndarray | None, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs in a cell with at least this cosine, each only in one cell of one block.

    ``sides`` tells the two halves of a split list apart, whose members pair across only.
    """
    unit = _unit(vectors)
    likely = np.triu(unit @ unit.T >= cosine - SLACK, 1)
    if sides is not None:
        likely &= sides[:, None] != sides[None, :]
    a, b = np.nonzero(likely)
    if not len(a):
        return a, b
    turned = _blocks(unit)
    grid = min(GRID, turned.shape[2])
    block = (cell >> 12 * grid & 4095) - 2048
    distance = 2 - 2 * cosine
    reach = np.sqrt(distance / BLOCKS) * (1 + SLACK) + SLACK
    within = ((turned[a] - turned[b]) ** 2).sum(2) <= reach**2
    middle = np.floor((turned[a, block, :grid] + turned[b, block, :grid]) / 2 / (4 * reach)).astype(np.int64)
    code = np.zeros(len(a), np.int64)
    for values in middle.T:
        code = code * 4096 + values + 2048
    mine = (within.argmax(1) == block) & within.any(1) & (code == cell & (1 << 12 * grid) - 1)
    a, b = a[mine], b[mine]
    norm = np.sqrt((vectors * vectors).sum(1))
    exact = (vectors[a] * vectors[b]).sum(1) / (norm[a] * norm[b]) >= cosine
    return a[exact], b[exact]


def _link_cells(cosine: float):
    def compare(group: pa.Table) -> pa.Table:
        cells = np.stack([group[c].to_numpy().astype(np.int64) for c in ("label", "cell", "low", "high")], 1)
        _, lists = np.unique(cells, axis=0, return_inverse=True)
        order = np.argsort(lists.ravel(), kind="stable")
        starts = np.flatnonzero(np.diff(lists.ravel()[order], prepend=-1))
        first, copies, own = (group[c].to_numpy() for c in ("first", "copies", "own"))
        embeddings = group["embedding"].combine_chunks()
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for rows in np.split(order, starts[1:]):
            _, cell, low, high = cells[rows[0]]
            flat = embeddings.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
            vectors = flat.reshape(len(rows), -1).astype(float)
            a, b = _close_pairs(vectors, int(cell), own[rows] if low != high else None, cosine)
            if len(a):
                n = len(rows)
                links = np.bincount(a, copies[rows[b]], n) + np.bincount(b, copies[rows[a]], n)
                linked = links > 0
                root = first[rows[local_components(n, a, b)]]
                out.append((first[rows[linked]], links[linked].astype(np.int64), root[linked]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["first", "links", "root"])

    return compare


def link_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of the same label and length whose cosine is at least ``cosine``.

    Takes ``vec_id`` (an integer), ``label`` (an integer) and ``embedding``.  Returns a row
    per vector: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (lowest id reachable over links, its own included) and ``kept`` (whether that is its
    own).  Vectors without label, NULL, empty or zero vectors, and those with NULL or
    non-finite components link with nothing.  Equal vectors are compared once and counted
    as often as they occur.
    """
    vectors = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = F.expr(f"coalesce(label is not null and {finite} and exists(embedding, x -> x <> 0), false)")
    distinct = cut_lineage(
        vectors.where(usable)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .where("first is not null")
    )
    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = distinct.mapInArrow(
        _cells(2 - 2 * cosine), f"label long, embedding {kind}, first long, copies long, cell long"
    )
    sizes = cut_lineage(placed.groupBy("label", "cell").agg(F.count("*").alias("n")).where("n > 1"))
    tasks = (
        placed.join(sizes, ["label", "cell"])
        .withColumn("parts", F.ceil(F.col("n") / LIST).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("first"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .drop("n", "parts", "other")
    )
    bucket = F.pmod(F.xxhash64("label", "cell", "low", "high"), F.lit(4 * bucket_count(vectors))).alias("bucket")
    found = cut_lineage(tasks.groupBy(bucket).applyInArrow(_link_cells(cosine), "first long, links long, root long"))
    groups = components(found.select("first", "root"))
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    named = (
        distinct.join(links, "first", "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    result = vectors.where(usable).join(cut_lineage(named), ["label", "embedding"], "left")
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id").unionByName(alone)
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))

"""Text-to-rule joins and vector similarity matching.

The rule catalogue is a dimension table.  Scoring texts against it is a dense
matrix product done inside pandas UDFs on Arrow batches; only the reduced
result (the best rule, or the scores when every pair is wanted) leaves a task.

Two physical strategies, chosen by the catalogue's checked size:

* Broadcast: when the rule matrix (rules x dims x 8 bytes) is at most
  ``max_broadcast_bytes`` it is shipped once to every executor and each Arrow
  batch of texts is multiplied by it in ``mapInPandas``.  No shuffle at all.
* Blocks: beyond that bound nothing whole goes through the driver.  Distinct text
  vectors (pre-aggregated map-side, so exact copies of one vector shrink to one
  row per task before the shuffle) meet blocks of rules in a co-grouped pandas
  UDF that reads at most one block of each side, and the answer is joined back
  to every text row.  When every pair is wanted, every block of texts meets
  every block of rules.  When only the best rule is wanted, rules lie in blocks
  by their angle to the nearest of a few pivots, and a text skips each block
  that the triangle inequality shows to be further away than a rule it has met.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

log = logging.getLogger("tabsmith")

DEFAULT_THRESHOLD = 0.80

# Largest rule matrix (rules x dims x 8 bytes) that is broadcast whole.
MAX_BROADCAST_BYTES = 256 << 20

# Target rows per block on each side of the block join; a cell holds at most
# one text block and one rule block (8,192 x 1,024 float64 dims is 64 MB each).
TEXT_BLOCK = 8_192
RULE_BLOCK = 8_192

# Matrix products of equal rules differ in their last bits with the matrix shape.
# Rules this close to the best are compared again by a sum in fixed order.
NEARLY_BEST = 1e-9

# Texts multiplied by a rule matrix at a time, bounding the cosine matrix.
CHUNK = 1_024

# Most rules that serve as pivots, and rings of equal width around each pivot.
PIVOTS = 1_024
RINGS = 8

# Bounds between texts and blocks of rules that a task holds at a time.
BOUNDS = 1 << 20

# Angles and cosines that bounds are widened by, far above their rounding errors.
SLACK = 1e-6

# Seed of the second vector hash; with xxhash64's own seed it gives a 128-bit
# identity for distinct vectors.
SECOND_HASH_SEED = 1


def join_rules(texts: DataFrame, rules: DataFrame, how: str = "inner", key: str = "rule_id") -> DataFrame:
    """Attach ``rule_text`` and ``rule_order`` by exact rule id text (NULL matches nothing)."""
    r = rules.select(F.col(key).alias("__rid"), "rule_text", "rule_order")
    return texts.join(r, F.col(key) == F.col("__rid"), how).drop("__rid")


def _catalogue_size(rules: DataFrame, vector: str) -> tuple[int, int]:
    """(rules, largest vector length) in one aggregate."""
    size = rules.select(F.count(F.lit(1)).alias("n"), F.max(F.size(F.col(vector))).alias("dim")).first()
    return int(size["n"]), max(int(size["dim"] or 0), 0)


def _matrix(values: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Stack vectors as float64 rows; NULL vectors become zero rows.  Returns (matrix, norms)."""
    ok = values.notna().to_numpy()
    dim = next((len(v) for v in values[ok]), 0)
    mat = np.zeros((len(values), dim), dtype=np.float64)
    if ok.any() and dim:
        mat[ok] = np.stack([np.asarray(v, dtype=np.float64) for v in values[ok]])
    return mat, np.sqrt((mat * mat).sum(axis=1))


def _cosines(t: np.ndarray, t_norm: np.ndarray, r: np.ndarray, r_norm: np.ndarray) -> np.ndarray:
    """Cosine matrix (texts x rules) in double: dot / (|t| |r|), NaN where a norm is 0."""
    dots = t @ r.T
    denom = np.outer(t_norm, r_norm)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(denom > 0, dots / denom, np.nan)


def _best_of(tmat, tnorm, orders, rmat, rnorm, tie=0.0) -> tuple[np.ndarray, np.ndarray]:
    """Best rule order and cosine per text row (NaN when no rule has a defined cosine).

    Rules must be sorted by order; cosines at most ``tie`` below the best tie with it,
    and ties go to the lowest order.  The winner and the best
    cosine do not depend on how texts and rules are batched.
    """
    n = len(tmat)
    best_order = np.full(n, np.nan)
    best_sim = np.full(n, np.nan)
    if not len(orders) or not tmat.shape[1] or not rmat.shape[1]:
        return best_order, best_sim
    for start in range(0, n, CHUNK):
        part = slice(start, start + CHUNK)
        sims = _cosines(tmat[part], tnorm[part], rmat, rnorm)
        valid = ~np.isnan(sims)
        has = valid.any(axis=1)
        filled = np.where(valid, sims, -np.inf)
        text, rule = np.nonzero(valid & (filled >= filled.max(axis=1, keepdims=True) - NEARLY_BEST - tie))
        exact = np.concatenate(
            [
                (tmat[part][text[i : i + CHUNK]] * rmat[rule[i : i + CHUNK]]).sum(axis=1)
                / (tnorm[part][text[i : i + CHUNK]] * rnorm[rule[i : i + CHUNK]])
                for i in range(0, len(text), CHUNK)
            ]
            or [np.zeros(0)]
        )
        top = np.full(len(filled), -np.inf)
        np.maximum.at(top, text, exact)
        text, rule = (a[exact >= top[text] - tie] for a in (text, rule))
        best_sim[part][has] = top[has]
        best_order[part][has] = orders[rule[np.unique(text, return_index=True)[1]]]
    return best_order, best_sim


def _nullable_long(values: np.ndarray) -> pd.Series:
    return pd.array([None if np.isnan(v) else int(v) for v in values], dtype="Int64")


def _broadcast_rules(rules: DataFrame, vector: str):
    """Ship the (size-checked) rule matrix to every executor as (orders, matrix, norms)."""
    pdf = rules.select("rule_order", vector).orderBy("rule_order").toPandas()
    orders = pdf["rule_order"].to_numpy(dtype=np.int64)
    mat, norms = _matrix(pdf[vector])
    return rules.sparkSession.sparkContext.broadcast((orders, mat, norms))


def _broadcast_best_kernel(key: str, vector: str, bc, tie: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orders, rmat, rnorm = bc.value
        for pdf in batches:
            tmat, tnorm = _matrix(pdf[vector])
            best_order, best_sim = _best_of(tmat, tnorm, orders, rmat, rnorm, tie)
            yield pd.DataFrame({key: pdf[key].to_numpy(), "best_order": _nullable_long(best_order), "similarity": best_sim})

    return run


def _broadcast_pairs_kernel(key: str, vector: str, bc):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orders, rmat, rnorm = bc.value
        for pdf in batches:
            pdf = pdf[pdf[vector].notna()]
            if pdf.empty or not len(orders):
                continue
            tmat, tnorm = _matrix(pdf[vector])
            for start in range(0, len(pdf), CHUNK):
                part = slice(start, start + CHUNK)
                sims = _cosines(tmat[part], tnorm[part], rmat, rnorm)
                keys = pdf[key].to_numpy()[part]
                yield pd.DataFrame(
                    {
                        key: np.repeat(keys, len(orders)),
                        "rule_order": np.tile(orders, len(keys)),
                        "similarity": sims.reshape(-1),
                    }
                )

    return run


# --- block join ------------------------------------------------------------------------------


def _with_vector_id(df: DataFrame, vector: str) -> DataFrame:
    """Add ``__h1``/``__h2``: two independently seeded 64-bit hashes of the vector (NULL for NULL)."""
    present = F.col(vector).isNotNull()
    return df.withColumn("__h1", F.when(present, F.xxhash64(F.col(vector)))).withColumn(
        "__h2", F.when(present, F.xxhash64(F.lit(SECOND_HASH_SEED), F.col(vector)))
    )


def _distinct_vectors(texts: DataFrame, vector: str) -> DataFrame:
    """Each distinct text vector once, as ``__tv``, with its hashes."""
    ids = _with_vector_id(texts.select(vector), vector).where(F.col("__h1").isNotNull())
    return ids.groupBy("__h1", "__h2").agg(F.first(vector).alias("__tv"))


def _blocks(texts: DataFrame, rules: DataFrame, vector: str, rule_vector: str, n_rules: int, text_block: int, rule_block: int):
    """Replicate distinct text vectors over rule blocks and rules over text blocks.

    Returns (text side, rule side), both keyed by ``__tb``/``__rb``.  The text
    count is an upper bound on distinct vectors, so blocks are at most
    ``text_block`` rows on average.
    """
    n_texts = texts.count()
    t_blocks = max(1, -(-n_texts // text_block))
    r_blocks = max(1, -(-n_rules // rule_block))
    t_side = _distinct_vectors(texts, vector).withColumn("__tb", F.pmod(F.col("__h1"), F.lit(t_blocks))).withColumn(
        "__rb", F.explode(F.sequence(F.lit(0), F.lit(r_blocks - 1)))
    )
    r_side = (
        rules.select(F.col("rule_order").alias("__order"), F.col(rule_vector).alias("__rv"))
        .withColumn("__rb", F.pmod(F.xxhash64(F.col("__order")), F.lit(r_blocks)))
        .withColumn("__tb", F.explode(F.sequence(F.lit(0), F.lit(t_blocks - 1))))
    )
    return t_side, r_side


def _cell_rules(r: pd.DataFrame):
    r = r.sort_values("__order", kind="stable")
    mat, norms = _matrix(r["__rv"])
    return r["__order"].to_numpy(dtype=np.int64), mat, norms


def _cell_best(t: pd.DataFrame, r: pd.DataFrame, tie: float) -> pd.DataFrame:
    """Best rule of one rule block for each distinct text vector of one text block."""
    if t.empty or r.empty:
        return pd.DataFrame({"__h1": [], "__h2": [], "best_order": [], "similarity": []})
    orders, rmat, rnorm = _cell_rules(r)
    tmat, tnorm = _matrix(t["__tv"])
    best_order, best_sim = _best_of(tmat, tnorm, orders, rmat, rnorm, tie)
    keep = ~np.isnan(best_sim)
    return pd.DataFrame(
        {
            "__h1": t["__h1"].to_numpy()[keep],
            "__h2": t["__h2"].to_numpy()[keep],
            "best_order": best_order[keep].astype(np.int64),
            "similarity": best_sim[keep],
        }
    )


def _cell_pairs(t: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
    """Cosine of each distinct text vector of one text block against each rule of one rule block."""
    if t.empty or r.empty:
        return pd.DataFrame({"__h1": [], "__h2": [], "rule_order": [], "similarity": []})
    orders, rmat, rnorm = _cell_rules(r)
    tmat, tnorm = _matrix(t["__tv"])
    sims = _cosines(tmat, tnorm, rmat, rnorm)
    return pd.DataFrame(
        {
            "__h1": np.repeat(t["__h1"].to_numpy(), len(orders)),
            "__h2": np.repeat(t["__h2"].to_numpy(), len(orders)),
            "rule_order": np.tile(orders, len(t)),
            "similarity": sims.reshape(-1),
        }
    )


def _cells(t_side: DataFrame, r_side: DataFrame, fn, schema: str) -> DataFrame:
    keys = ["__tb", "__rb"]
    return t_side.groupBy(*keys).cogroup(r_side.groupBy(*keys)).applyInPandas(fn, schema)


# --- best rule by pivots ---------------------------------------------------------------------


def _angles(mat: np.ndarray, norms: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Angles between vectors that are not zero and unit pivots."""
    return np.arccos(np.clip((mat / norms[:, None]) @ pivots.T, -1.0, 1.0))


@dataclass
class RuleBlocks:
    """Rules in blocks around pivots.

    ``rules`` has ``__order``, ``__rv`` and ``__rb``, the number of the block.  Rules of block ``i``
    lie nearest to pivot ``pivot[i]``, at angles from ``low[i]`` to ``high[i]``, and number ``size[i]``.
    """

    rules: DataFrame
    pivots: np.ndarray
    pivot: np.ndarray
    low: np.ndarray
    high: np.ndarray
    size: np.ndarray

    def least_angles(self, angles: np.ndarray) -> np.ndarray:
        """For texts at these angles to all pivots, the least angle that a rule of each block can have.

        A rule is at least as far from the text as their angles to the pivot differ.  As it is
        no nearer to the text's own pivot than to its own, it is also at least half as
        far as the text's angles to the two pivots differ.
        """
        own = angles[:, self.pivot]
        ring = np.maximum(self.low - own, own - self.high)
        return np.maximum(np.maximum(ring, (own - angles.min(axis=1, keepdims=True)) / 2) - SLACK, 0.0)


def _rule_blocks(rules: DataFrame, vector: str, n_rules: int, rule_block: int) -> RuleBlocks | None:
    """Put rules into blocks of about ``rule_block`` at most; None if no rule has a vector other than zero.

    The driver holds the pivots and some numbers for each block.
    """
    usable = rules.select(F.col("rule_order").alias("__order"), F.col(vector).alias("__rv"))
    usable = usable.where(F.exists("__rv", lambda v: v != 0))
    chosen = usable.orderBy(F.xxhash64("__order"), "__order").limit(min(PIVOTS, int(np.ceil(np.sqrt(n_rules))))).toPandas()
    if chosen.empty:
        return None
    pivots, norms = _matrix(chosen["__rv"])
    pivots /= norms[:, None]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            angles = _angles(*_matrix(pdf["__rv"]), pivots)
            yield pdf.assign(pivot=angles.argmin(axis=1), angle=angles.min(axis=1))

    placed = usable.mapInPandas(place, "__order bigint, __rv array<double>, pivot int, angle double")
    placed = cut_lineage(placed.withColumn("ring", F.floor(F.col("angle") * (RINGS / np.pi)).cast("int")))
    # A full ring is dealt over several blocks; at most PIVOTS * RINGS rings exist.
    rings = placed.groupBy("pivot", "ring").agg(F.ceil(F.count("*") / rule_block).alias("parts"))
    dealt = placed.join(F.broadcast(rings), ["pivot", "ring"]).withColumn("part", F.pmod(F.xxhash64("__order"), "parts"))
    blocks = dealt.groupBy("pivot", "ring", "part").agg(F.count("*").alias("size"), F.min("angle").alias("low"), F.max("angle").alias("high"))
    blocks = blocks.toPandas()
    numbers = blocks[["pivot", "ring", "part"]].assign(__rb=np.arange(len(blocks)))
    dealt = dealt.join(F.broadcast(rules.sparkSession.createDataFrame(numbers)), ["pivot", "ring", "part"])
    return RuleBlocks(dealt.select("__order", "__rv", "__rb"), pivots, *(blocks[c].to_numpy() for c in ("pivot", "low", "high", "size")))


def _with_bounds(blocks: RuleBlocks, fn):
    """Run ``fn(texts, angles to all pivots, least angles to all blocks)`` on a few texts at a time."""
    near = (blocks.pivots, blocks.pivot, blocks.low, blocks.high, blocks.size)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = RuleBlocks(None, *near)
        rows = max(1, BOUNDS // len(index.pivot))
        for pdf in batches:
            for start in range(0, len(pdf), rows):
                part = pdf.iloc[start : start + rows]
                angles = _angles(*_matrix(part["__tv"]), index.pivots)
                yield from fn(part, angles[:, index.pivot], index.least_angles(angles))

    return run


def _likeliest(texts: DataFrame, blocks: RuleBlocks) -> DataFrame:
    """Add ``__rb``, the block that each text meets first."""

    def choose(part: pd.DataFrame, own: np.ndarray, least: np.ndarray) -> Iterator[pd.DataFrame]:
        # Among blocks that may hold an equal vector, the one with the nearest pivot.
        yield part.assign(__rb=(least + SLACK * own).argmin(axis=1))

    return texts.mapInPandas(_with_bounds(blocks, choose), "__h1 bigint, __h2 bigint, __tv array<double>, __rb bigint")


def _possible(texts: DataFrame, blocks: RuleBlocks, tie: float) -> DataFrame:
    """All blocks but ``__rb`` that may hold a rule whose cosine is not below ``met``."""

    def choose(part: pd.DataFrame, own: np.ndarray, least: np.ndarray) -> Iterator[pd.DataFrame]:
        wanted = np.cos(least) >= part["met"].to_numpy()[:, None] - tie - SLACK
        wanted[np.arange(len(part)), part["__rb"].to_numpy()] = False
        text, block = np.nonzero(wanted)
        for i in range(0, len(text), CHUNK):
            yield part.iloc[text[i : i + CHUNK]][["__h1", "__h2", "__tv"]].assign(__rb=block[i : i + CHUNK])

    return texts.mapInPandas(_with_bounds(blocks, choose), "__h1 bigint, __h2 bigint, __tv array<double>, __rb bigint")


def _meet(visits: DataFrame, blocks: RuleBlocks, text_block: int, tie: float) -> tuple[DataFrame, float]:
    """Best rule of each visited block for each text, and the number of pairs compared."""
    counts = visits.groupBy("__rb").agg(F.count("*").alias("n"))
    # One row for each block of rules.
    seen = counts.toPandas()
    compared = float((seen["n"] * blocks.size[seen["__rb"].to_numpy(dtype=int)]).sum())
    parts = counts.select("__rb", F.ceil(F.col("n") / text_block).alias("parts"))
    t_side = visits.join(parts, "__rb").withColumn("__tb", F.pmod("__h1", "parts")).drop("parts")
    r_side = blocks.rules.join(parts, "__rb").withColumn("__tb", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).drop("parts")
    schema = "__h1 bigint, __h2 bigint, best_order bigint, similarity double"
    return cut_lineage(_cells(t_side, r_side, lambda t, r: _cell_best(t, r, tie), schema)), compared


def _pivot_best(src, idx: RuleIndex, key, vector, text_block, rule_block, tie) -> DataFrame:
    """Best rule of every text: meet the likeliest block first, then those that it cannot rule out."""
    if rule_block not in idx.blocks:
        idx.blocks[rule_block] = _rule_blocks(idx.rules, idx.vector, idx.n_rules, rule_block)
    blocks = idx.blocks[rule_block]
    if blocks is None:
        return src.select(key, F.lit(None).cast("bigint").alias("best_order"), F.lit(None).cast("double").alias("similarity"))
    texts = cut_lineage(_likeliest(_distinct_vectors(src, vector).where(F.exists("__tv", lambda v: v != 0)), blocks))
    first, compared = _meet(texts, blocks, text_block, tie)
    met = texts.join(first.select("__h1", "__h2", F.col("similarity").alias("met")), ["__h1", "__h2"])
    others, more = _meet(cut_lineage(_possible(met, blocks, tie)), blocks, text_block, tie)
    log.info("best rule: compared %.4f of all pairs of a text and a rule", (compared + more) / max(texts.count() * blocks.size.sum(), 1))
    # One entry for each block that was met.
    best = first.union(others).groupBy("__h1", "__h2").agg(
        F.max("similarity").alias("similarity"), F.collect_list(F.struct("best_order", "similarity")).alias("__of")
    )
    tied = F.filter("__of", lambda b: b["similarity"] >= F.col("similarity") - F.lit(tie))
    best = best.withColumn("best_order", F.array_min(F.transform(tied, lambda b: b["best_order"]))).drop("__of")
    joined = _with_vector_id(src, vector).join(best, ["__h1", "__h2"], "left")
    return joined.select(key, "best_order", "similarity")


def _block_pairs(src, rules, key, vector, rule_vector, n_rules, text_block, rule_block) -> DataFrame:
    t_side, r_side = _blocks(src, rules, vector, rule_vector, n_rules, text_block, rule_block)
    cells = _cells(t_side, r_side, _cell_pairs, "__h1 bigint, __h2 bigint, rule_order bigint, similarity double")
    rows = _with_vector_id(src.where(F.col(vector).isNotNull()), vector)
    return rows.join(cells, ["__h1", "__h2"]).select(key, "rule_order", "similarity")


# --- public operators --------------------------------------------------------------------------


@dataclass
class RuleIndex:
    """A rule catalogue prepared for matching: its checked size and, when the
    matrix fits the broadcast budget, the broadcast (orders, matrix, norms).
    Larger catalogues get their ``blocks``, by size, at the first search.

    Preparing once lets a long-running caller (the streaming matcher) reuse one
    broadcast for every micro-batch instead of shipping the catalogue again.
    """

    rules: DataFrame
    vector: str
    n_rules: int
    shipped: Broadcast | None
    blocks: dict[int, RuleBlocks | None] = field(default_factory=dict)

    def release(self) -> None:
        """Drop the broadcast copies on the executors (a no-op for larger catalogues)."""
        if self.shipped is not None:
            self.shipped.unpersist()


def index_rules(rules: DataFrame, vector: str = "embedding", max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> RuleIndex:
    """Measure the catalogue and broadcast it when its matrix fits ``max_broadcast_bytes``."""
    n_rules, dim = _catalogue_size(rules, vector)
    fits = n_rules * max(dim, 1) * 8 <= max_broadcast_bytes
    return RuleIndex(rules, vector, n_rules, _broadcast_rules(rules, vector) if fits else None)


def best_rule(
    texts: DataFrame,
    rules: DataFrame,
    key: str = "text_id",
    vector: str = "embedding",
    rule_vector: str = "embedding",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    text_block: int = TEXT_BLOCK,
    rule_block: int = RULE_BLOCK,
    index: RuleIndex | None = None,
    tie: float = 0.0,
) -> DataFrame:
    """Per text row: ``best_order`` (rule_order of the highest cosine, lowest order on
    ties, which cosines at most ``tie`` apart count as) and ``similarity``.  NULL or zero vectors give NULLs.  Every row is kept.

    ``rules`` needs ``rule_order`` and ``rule_vector``.  The rule matrix is
    broadcast when it fits ``max_broadcast_bytes``; otherwise texts meet only the blocks of
    rules that may hold their best one, and the share of pairs compared is logged.
    A prepared ``index`` (from :func:`index_rules`) replaces ``rules``.
    """
    src = texts.select(key, vector)
    schema = f"{key} bigint, best_order bigint, similarity double"
    idx = index or index_rules(rules, rule_vector, max_broadcast_bytes)
    if idx.shipped is not None:
        return src.mapInPandas(_broadcast_best_kernel(key, vector, idx.shipped, tie), schema)
    return _pivot_best(src, idx, key, vector, text_block, rule_block, tie)


def similarity_pairs(
    texts: DataFrame,
    rules: DataFrame,
    key: str = "text_id",
    vector: str = "embedding",
    rule_vector: str = "embedding",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    text_block: int = TEXT_BLOCK,
    rule_block: int = RULE_BLOCK,
    index: RuleIndex | None = None,
) -> DataFrame:
    """Cosine of every text row (with a non-NULL vector) against every rule.

    ``similarity`` is NULL when either vector is all zero.  A prepared
    ``index`` (from :func:`index_rules`) replaces ``rules``.
    """
    src = texts.select(key, vector)
    schema = f"{key} bigint, rule_order bigint, similarity double"
    idx = index or index_rules(rules, rule_vector, max_broadcast_bytes)
    if idx.shipped is not None:
        pairs = src.mapInPandas(_broadcast_pairs_kernel(key, vector, idx.shipped), schema)
    else:
        pairs = _block_pairs(src, idx.rules, key, vector, idx.vector, idx.n_rules, text_block, rule_block)
    return pairs.withColumn("similarity", F.when(~F.isnan("similarity"), F.col("similarity")))


def accept_match(
    best: DataFrame,
    rules: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    out: str = "rule_id",
) -> DataFrame:
    """Turn the best rule into an answer: its ``rule_id`` when ``similarity >= threshold``.

    Below the threshold, or without a best rule, the answer is NULL.
    """
    ids = rules.select(F.col("rule_order").alias("__order"), F.col("rule_id").alias("__rid"))
    joined = best.join(ids, F.col("best_order") == F.col("__order"), "left")
    answer = F.when(F.col("similarity") >= F.lit(threshold), F.col("__rid"))
    return joined.withColumn(out, answer).drop("__order", "__rid")


def match_texts(
    texts: DataFrame,
    text_vectors: DataFrame,
    rule_vectors: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    key: str = "text_id",
    index: RuleIndex | None = None,
) -> DataFrame:
    """Every text with ``similarity`` and its accepted ``rule_id`` (NULL when rejected).

    Texts without a vector row keep NULLs; texts are never dropped.
    """
    vec = texts.select(key).join(text_vectors.select(key, "embedding"), key, "left")
    best = best_rule(vec, rule_vectors, key=key, index=index)
    accepted = accept_match(best, rule_vectors, threshold).select(key, "similarity", "rule_id")
    base = texts.drop("rule_id", "similarity") if "rule_id" in texts.columns else texts
    return base.join(accepted, key, "left")

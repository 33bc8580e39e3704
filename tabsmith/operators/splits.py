"""Row positions, shuffles, holdouts, folds and stratified splits.

Randomness comes from ``functions.hashing.seeded_hash`` of the row key, so a
split depends only on the seed and the keys - never on partitioning.

Everything that needs exact ranks goes through :func:`sequence_ids`, which
never funnels rows through one task: rows are range-partitioned on the order
key, each partition is sorted and numbered locally, and a per-partition count
table (one row per partition, so its size is bounded by the partition count)
supplies the offsets.  Range limits come from samples and differ from run to run, so
the ranged rows are written once, and both counts and rows are read from that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import hash_bucket, seeded_hash
from ..session import cut_lineage


def _num_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def sequence_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    out: str = "seq",
    offset: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows consecutively from ``offset`` in the order of ``order_by``.

    Rows equal in every order column are interchangeable copies and receive
    distinct but arbitrary numbers among themselves.  The input row position
    is the last range key, so copies of one hot value are spread over several
    ranges (tasks) instead of landing in one.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by] + [F.col("__tie")]
    n = _num_partitions(df, partitions)
    spread = df.withColumn("__tie", F.monotonically_increasing_id())
    ranged = spread.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a window over it is bounded by the partition count.
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return (
        tagged.join(F.broadcast(offsets), "__pid")
        .withColumn(out, F.lit(offset).cast("bigint") + F.col("__off") + F.col("__local"))
        .drop("__pid", "__local", "__off", "__tie")
    )


def shuffle_rows(
    df: DataFrame, key: str, seed: int, batch_size: int | None = None, out: str = "position"
) -> DataFrame:
    """A seeded permutation: ``position`` 0..n-1 ordered by the key's hash.

    With ``batch_size``, also ``batch_id = floor(position / batch_size)``.
    """
    h = "__h"
    res = sequence_ids(df.withColumn(h, seeded_hash(seed, key)), [h, key], out=out).drop(h)
    if batch_size:
        res = res.withColumn("batch_id", F.floor(F.col(out) / F.lit(batch_size)).cast("bigint"))
    return res


CUT_BUCKET_BITS = 16


def _bucket_counts(ids: DataFrame, bits: int = CUT_BUCKET_BITS) -> list[tuple[int, int]]:
    """Distinct keys per hash bucket, in bucket order (at most ``2**bits`` rows)."""
    counts = ids.groupBy(hash_bucket(F.col("__h"), bits).alias("__b")).agg(F.count(F.lit(1)).alias("__n"))
    return sorted((r["__b"], r["__n"]) for r in counts.collect())


def _cut_keys(
    ids: DataFrame, key: str, positions: Sequence[int], counts: list[tuple[int, int]], bits: int = CUT_BUCKET_BITS
) -> list[tuple[int, object]]:
    """(hash, key) of the distinct keys at the given positions of the (hash, key) order.

    Hash buckets are order-preserving, so the per-bucket counts locate the
    bucket of each position; only the keys of that one bucket are ordered.
    """
    out = []
    for p in positions:
        before = 0
        for bucket, n in counts:
            if p < before + n:
                row = (
                    ids.where(hash_bucket(F.col("__h"), bits) == F.lit(bucket))
                    .orderBy("__h", key)
                    .offset(p - before)
                    .limit(1)
                    .select("__h", key)
                    .first()
                )
                out.append((row["__h"], row[key]))
                break
            before += n
        else:
            raise IndexError(f"position {p} is beyond the {before} keys")
    return out


def _before(h: Column, key: Column, cut: tuple[int, object]) -> Column:
    """(h, key) sorts strictly before the cut pair."""
    ch, ck = cut
    return (h < F.lit(ch)) | ((h == F.lit(ch)) & (key < F.lit(ck)))


def _distinct_hashed_keys(df: DataFrame, key: str, seed: int) -> tuple[DataFrame, list[tuple[int, int]], int]:
    ids = df.select(key).where(F.col(key).isNotNull()).distinct().withColumn("__h", seeded_hash(seed, key))
    counts = _bucket_counts(ids)
    return ids, counts, sum(n for _, n in counts)


def holdout_split(
    df: DataFrame,
    key: str,
    fraction: float,
    seed: int,
    out: str = "split",
    labels: tuple[str, str] = ("train", "valid"),
) -> DataFrame:
    """Exactly ``round(fraction * n)`` of the ``n`` distinct keys go to ``labels[0]``.

    Halves round to even.  Repeated rows follow their key.  Only the distinct
    keys are shuffled; the rows themselves are classified in place against one
    cut key, so the table is never shuffled or joined back.
    """
    ids, counts, n = _distinct_hashed_keys(df, key, seed)
    k = int(round(fraction * n))  # Python's round() rounds halves to even
    h, kc = seeded_hash(seed, key), F.col(key)
    if k >= n:
        cond = F.lit(True)
    elif k <= 0:
        cond = F.lit(False)
    else:
        cond = _before(h, kc, _cut_keys(ids, key, [k], counts)[0])
    return df.withColumn(out, F.when(cond, F.lit(labels[0])).otherwise(F.lit(labels[1])))


def fold_sizes(n: int, k: int) -> list[int]:
    """Sizes of ``k`` consecutive folds of ``n`` rows; the first ``n % k`` are one larger."""
    return [n // k + (1 if i < n % k else 0) for i in range(k)]


def _fold_starts(n: int, k: int) -> list[int]:
    starts, acc = [], 0
    for s in fold_sizes(n, k)[:-1]:
        acc += s
        starts.append(acc)
    return starts


def kfold_shuffled(df: DataFrame, key: str, k: int, seed: int, out: str = "fold") -> DataFrame:
    """Deal distinct keys at random into ``k`` folds whose sizes differ by at most one.

    Keys are cut into ``k`` runs of the hash order, so rows are classified
    against ``k - 1`` cut keys without a join back.
    """
    ids, counts, n = _distinct_hashed_keys(df, key, seed)
    starts = [s for s in _fold_starts(n, k) if s < n]
    cuts = _cut_keys(ids, key, starts, counts)
    h, kc = F.col("__h"), F.col(key)
    fold = F.lit(0)
    for c in cuts:
        fold = fold + F.when(_before(h, kc, c), F.lit(0)).otherwise(F.lit(1))
    # The hash is a column of its own, so that it is computed once for all cuts.
    hashed = df.withColumn("__h", seeded_hash(seed, key))
    return hashed.withColumn(out, F.when(kc.isNotNull(), fold.cast("int"))).drop("__h")


def kfold_contiguous(df: DataFrame, order_by: Sequence[str], k: int, out: str = "fold") -> DataFrame:
    """Cut rows in ``order_by`` order into ``k`` consecutive folds; the first ``n % k`` get one more row."""
    n = df.count()
    starts = _fold_starts(n, k)
    seq = sequence_ids(df, order_by, out="__pos")
    fold = F.lit(0)
    for s in starts:
        fold = fold + F.when(F.col("__pos") >= F.lit(s), F.lit(1)).otherwise(F.lit(0))
    return seq.withColumn(out, fold.cast("int")).drop("__pos")


def _full_rounds(room: DataFrame, rows: int) -> tuple[int, int]:
    """Rounds in which every class with room takes one of ``rows``, and how many are left for the next one."""
    done = 0
    while True:
        still = room.where(F.col("__room") > done).agg(F.count(F.lit(1)).alias("n"), F.min("__room").alias("least")).first()
        if not still["n"] or rows < still["n"]:
            return done, rows
        step = min(rows // still["n"], still["least"] - done)
        done, rows = done + step, rows - step * still["n"]


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    test_fraction: float,
    seed: int,
    out: str = "split",
    labels: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """Split rows so that each ``label`` class keeps its share in both parts.

    Among rows with a non-NULL label (``n`` of them) the test part holds
    ``ceil(test_fraction * n)`` rows, shared out among classes by largest
    remainder (ties to the smaller label); a class with a single row gets
    none, and the others take its share in further rounds.  Within a class the rows with the smallest seeded hash are chosen.
    Rows with a NULL label keep a NULL split.
    """
    labelled = df.where(F.col(label).isNotNull())
    classes = cut_lineage(labelled.groupBy(label).agg(F.count(F.lit(1)).alias("__n")))
    n = classes.agg(F.sum("__n")).first()[0] or 0
    test_total = int(-(-test_fraction * n // 1)) if n else 0
    # Quota per class: floor of the proportional share; what is left goes round by the largest remainders.
    share = F.lit(float(test_total)) * F.col("__n") / F.lit(float(max(n, 1)))
    shared = classes.where(F.col("__n") >= 2).withColumn("__base", F.floor(share))
    ranked = sequence_ids(shared.withColumn("__last", F.col("__base") - share), ["__last", label], out="__rank")
    room = F.col("__n") - F.col("__base")
    rounds, left_over = _full_rounds(ranked.select(room.alias("__room")), test_total - (shared.agg(F.sum("__base")).first()[0] or 0))
    open_ = ranked.where(room > rounds)
    if rounds:
        open_ = sequence_ids(open_.drop("__rank"), ["__last", label], out="__rank")
    extra = open_.where(F.col("__rank") < left_over).select(F.col(label).alias("__extra"))
    quota = classes.join(shared.select(F.col(label).alias("__of"), "__base"), F.col(label) == F.col("__of"), "left").join(
        extra, F.col(label) == F.col("__extra"), "left"
    )
    more = F.least(room, F.lit(rounds)) + F.col("__extra").isNotNull().cast("int")
    quota = quota.select(label, F.coalesce(F.col("__base") + more, F.lit(0)).alias("__quota"))
    hashed = labelled.withColumn("__h", seeded_hash(seed, key))
    seq = sequence_ids(hashed, [label, "__h", key], out="__pos")
    starts = seq.groupBy(label).agg(F.min("__pos").alias("__start"))
    chosen = (
        seq.join(starts, label)
        .join(quota, label)
        .withColumn(
            out,
            F.when(F.col("__pos") - F.col("__start") < F.col("__quota"), F.lit(labels[1])).otherwise(
                F.lit(labels[0])
            ),
        )
        .drop("__pos", "__start", "__quota", "__h")
    )
    unlabelled = df.where(F.col(label).isNull()).withColumn(out, F.lit(None).cast("string"))
    return chosen.unionByName(unlabelled)


def holdout_complement(df: DataFrame, sample: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``sample``."""
    return df.join(sample.select(key), key, "left_anti")

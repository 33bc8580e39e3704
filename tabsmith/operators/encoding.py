"""Category statistics, ordinal codes and their inverses.

Fitted state is always a DataFrame (never collected), so it can be saved as
a table and its size is free to grow with the data.  Applying state is a left
equi-join per key column; Spark (with adaptive execution) broadcasts a state
slice when it is small and sort-merges it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir
from .splits import sequence_ids

#: Values up to which a vocabulary is sent whole to every task.
SMALL_VOCABULARY = 100_000

STAT_COLUMNS = "column_name string, value bigint, measure_sum double, measure_mean double, count bigint"


def _long_keys(df: DataFrame, keys: Sequence[str], measure: str | None, extra: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, key column): ``column_name``, ``value`` and the measure."""
    m = F.col(measure).cast("double") if measure else F.lit(None).cast("double")
    stacked = F.explode(
        F.array(*[F.struct(F.lit(k).alias("column_name"), F.col(k).cast("bigint").alias("value")) for k in keys])
    )
    return df.select(*extra, stacked.alias("__kv"), m.alias("__m")).select(*extra, "__kv.*", "__m")


def fit_category_statistics(df: DataFrame, keys: Sequence[str], measure: str | None = None) -> DataFrame:
    """Per key column and value: row count, and sum and mean of ``measure``.

    One pass over the data: keys are stacked into (column, value) pairs and a
    single grouped aggregate runs with map-side partial aggregation, so a hot
    value is pre-combined before the shuffle.  NULL keys are not fitted.
    Every row counts, repeated rows included; the measure mean ignores NULLs.
    """
    long = _long_keys(df, keys, measure).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(
        F.sum("__m").alias("measure_sum"),
        F.avg("__m").alias("measure_mean"),
        F.count(F.lit(1)).alias("count"),
    )


def apply_category_statistics(
    df: DataFrame,
    state: DataFrame,
    outputs: dict[str, dict[str, str]],
    key_of: dict[str, str] | None = None,
) -> DataFrame:
    """Attach fitted statistics; an unseen or NULL key gives NULL.

    ``outputs`` maps a fitted column name to ``{state_field: output_column}``,
    for example ``{"room_type": {"measure_mean": "room_type_target_mean"}}``.
    ``key_of`` maps a fitted column name to the column of ``df`` that holds
    its key (by default the same name).
    """
    out = df
    for column, fields in outputs.items():
        key = (key_of or {}).get(column, column)
        slice_ = state.where(F.col("column_name") == F.lit(column)).select(
            F.col("value").alias("__key"), *[F.col(f).alias(o) for f, o in fields.items()]
        )
        out = out.join(slice_, F.col(key).cast("bigint") == F.col("__key"), "left").drop("__key")
    return out


def target_encode(
    train: DataFrame, rows: DataFrame, keys: Sequence[str], label: str, suffix: str = "_target_mean"
) -> DataFrame:
    """``<key>_target_mean``: the training mean of ``label`` per key value (no smoothing)."""
    state = fit_category_statistics(train, keys, label)
    return apply_category_statistics(rows, state, {k: {"measure_mean": k + suffix} for k in keys})


def count_encode(train: DataFrame, rows: DataFrame, keys: Sequence[str], suffix: str = "_count") -> DataFrame:
    """``<key>_count``: the training row count per key value."""
    state = fit_category_statistics(train, keys)
    return apply_category_statistics(rows, state, {k: {"count": k + suffix} for k in keys})


def group_stat_features(train: DataFrame, rows: DataFrame, key: str, measure: str) -> DataFrame:
    """Training sum and mean of ``measure`` per ``key`` value.

    Adds ``<key>_<measure>`` (the sum, in the measure's type) and
    ``<key>_<measure-without-count>_mean``, following the listing feature names.
    """
    state = train.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum(measure).alias("__sum"), F.avg(measure).alias("__mean")
    )
    base = measure[: -len("_count")] if measure.endswith("_count") else measure
    state = state.select(
        F.col(key).alias("__key"),
        F.col("__sum").alias(f"{key}_{measure}"),
        F.col("__mean").alias(f"{key}_{base}_mean"),
    )
    # Spark knows the size of a written table.  It sends a small one to every task, where it would
    # otherwise gather all rows of a frequent key value in one.
    path = fresh_dir(rows.sparkSession, "group-statistics")
    state.write.parquet(path)
    state = rows.sparkSession.read.parquet(path)
    return rows.join(state, F.col(key) == F.col("__key"), "left").drop("__key")


def fit_fold_statistics(
    df: DataFrame, keys: Sequence[str], measure: str | None, fold: str, k: int
) -> DataFrame:
    """Category statistics of every fold's training part, in one aggregate.

    The result has a ``fold`` column: the statistics for fold ``f`` are taken
    over the rows of all *other* folds, so a row's own label never reaches its
    own fold's statistics.  Rows are aggregated by fold first; only these sums
    are copied to the ``k - 1`` folds that they train.
    """
    long = _long_keys(df, keys, measure, [fold]).where(F.col("value").isNotNull())
    own = long.groupBy(fold, "column_name", "value").agg(
        F.sum("__m").alias("__sum"), F.count("__m").alias("__measured"), F.count(F.lit(1)).alias("__n")
    )
    others = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col(fold))
    spread = own.withColumn(fold, F.explode(others))
    return spread.groupBy(fold, "column_name", "value").agg(
        F.sum("__sum").alias("measure_sum"),
        F.try_divide(F.sum("__sum"), F.sum("__measured")).alias("measure_mean"),
        F.sum("__n").alias("count"),
    )


def apply_fold_statistics(
    df: DataFrame,
    state: DataFrame,
    outputs: dict[str, dict[str, str]],
    fold: str,
    key_of: dict[str, str] | None = None,
    state_fold: str = "fold",
) -> DataFrame:
    """Attach fold statistics by (fold, key value); unseen or NULL keys give NULL.

    ``fold`` names the column of ``df`` holding the fold whose statistics a
    row gets; ``key_of`` maps a fitted column name to the column of ``df``
    holding its key (by default the same name).
    """
    out = df
    for column, fields in outputs.items():
        key = (key_of or {}).get(column, column)
        slice_ = state.where(F.col("column_name") == F.lit(column)).select(
            F.col(state_fold).alias("__fold"),
            F.col("value").alias("__key"),
            *[F.col(f).alias(o) for f, o in fields.items()],
        )
        cond = (F.col(fold) == F.col("__fold")) & (F.col(key).cast("bigint") == F.col("__key"))
        out = out.join(slice_, cond, "left").drop("__fold", "__key")
    return out


# --- ordinal codes ------------------------------------------------------------


def fit_ordinal_vocabulary(df: DataFrame, column: str) -> DataFrame:
    """Vocabulary of ``column`` as text: ``value`` and ``code`` 0..k-1 in byte order.

    Byte order of the texts, so '10' sorts before '9'.  NULL is not coded.
    """
    distinct = df.select(F.col(column).cast("string").alias("value")).where(F.col("value").isNotNull()).distinct()
    return sequence_ids(distinct, ["value"], out="code")


def apply_ordinal_vocabulary(
    df: DataFrame,
    vocabulary: DataFrame,
    column: str,
    out: str,
    unseen_code: int | None = None,
    null_code: int | None = None,
) -> DataFrame:
    """Replace ``column`` (as text) by its code.

    A value absent from the vocabulary gets ``unseen_code`` (or raises when it
    is None); a NULL gets ``null_code`` (NULL by default).
    """
    v = vocabulary.select(F.col("value").alias("__value"), F.col("code").alias("__code"))
    text = F.col(column).cast("string")
    joined = df.join(v, text == F.col("__value"), "left")
    if unseen_code is None:
        unseen = F.raise_error(F.concat(F.lit(f"unseen value in {column}: "), text))
    else:
        unseen = F.lit(unseen_code).cast("bigint")
    null_val = F.lit(null_code).cast("bigint") if null_code is not None else F.lit(None).cast("bigint")
    code = F.when(text.isNull(), null_val).when(F.col("__code").isNull(), unseen).otherwise(F.col("__code"))
    return joined.withColumn(out, code.cast("bigint")).drop("__value", "__code")


def invert_ordinal_vocabulary(df: DataFrame, vocabulary: DataFrame, code: str, out: str) -> DataFrame:
    """Replace a code by the text it stands for; codes outside the vocabulary give NULL."""
    v = vocabulary.select(F.col("value").alias(out), F.col("code").alias("__code"))
    return df.join(v, F.col(code) == F.col("__code"), "left").drop("__code")


def fit_vocabularies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Vocabularies of several columns in one pass: ``column_name, value, code``.

    Values are the columns cast to text; codes run 0..k-1 per column in byte
    order.  One distinct and one range-partitioned numbering serve every column.
    """
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    distinct = df.select(stacked.alias("__e")).select("__e.*").where(F.col("value").isNotNull()).distinct()
    numbered = sequence_ids(distinct, ["column_name", "value"], out="__pos")
    starts = numbered.groupBy("column_name").agg(F.min("__pos").alias("__start"))
    return numbered.join(F.broadcast(starts), "column_name").select(
        "column_name", "value", (F.col("__pos") - F.col("__start")).alias("code")
    )


def apply_vocabularies(
    df: DataFrame, vocabularies: DataFrame, columns: Sequence[str], sizes: dict[str, int], suffix: str = "_code"
) -> DataFrame:
    """Code each column by its vocabulary; unseen values and NULL get the column's size k."""
    out = df
    for c in columns:
        v = vocabularies.where(F.col("column_name") == F.lit(c)).select(
            F.col("value").alias("__value"), F.col("code").alias("__code")
        )
        # Columns with few values have many rows for each, too many for one task.
        v = F.broadcast(v) if sizes[c] <= SMALL_VOCABULARY else v
        out = out.join(v, F.col(c).cast("string") == F.col("__value"), "left")
        out = out.withColumn(c + suffix, F.coalesce(F.col("__code"), F.lit(sizes[c]).cast("bigint"))).drop(
            "__value", "__code"
        )
    return out

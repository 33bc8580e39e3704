"""Table profiling: missing values, value counts and cardinalities.

Each profile is one scan with map-side partial aggregation; columns are
stacked into (column, value) pairs instead of running one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``nulls`` and the table's ``rows``.

    Empty text is not NULL.  A single aggregate computes every count.
    """
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    entries = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                for i, c in enumerate(df.columns)
            ]
        )
    )
    return wide.select(entries.alias("e"), "rows").select("e.column_name", "e.nulls", "rows")


def _stack_as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    entries = F.explode(
        F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns]
        )
    )
    return df.select(entries.alias("e")).select("e.column_name", "e.value")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Row count per (column, value) for the asked columns that exist; NULL is a value.

    Values are written as text so that columns of different types share one table.
    """
    present = [c for c in columns if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], "column_name string, value string, count bigint")
    return _stack_as_text(df, present).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct values per column, a NULL counting as one more value."""
    distinct = _stack_as_text(df, columns).distinct()
    return distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))


def cardinality_approx(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of :func:`cardinality`, in fixed memory per column.

    ``rsd`` is the relative standard deviation of the estimate; the whole
    table is read, nothing is sampled.  The estimate is at least 1.
    """
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(f"d{i}"),
            F.max(F.col(f"`{c}`").isNull().cast("int")).alias(f"z{i}"),
        ]
    wide = df.agg(*aggs)
    entries = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.greatest(F.col(f"d{i}") + F.coalesce(F.col(f"z{i}"), F.lit(0)), F.lit(1))
                    .cast("bigint")
                    .alias("distinct_values"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select(entries.alias("e")).select("e.*")


def share_drift(reference: DataFrame, current: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: how the values of ``current`` depart from those of ``reference``.

    ``score_rows`` and ``missing_rows`` count rows of ``current``, ``unseen_rows`` those whose
    value ``reference`` lacks.  ``distance`` is half the summed difference of the values' shares
    in both tables, NULL being a value of its own: 0 for equal shares, 1 for no common value.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    both = reference.select(values.alias("v"), F.lit(0).alias("now")).unionByName(current.select(values.alias("v"), F.lit(1).alias("now")))
    counts = both.groupBy("v.column_name", "v.value").agg(F.sum("now").alias("now"), F.sum(1 - F.col("now")).alias("before"))
    share = lambda c, n: F.col(c) / F.lit(float(max(n, 1)))
    apart = F.abs(share("now", current.count()) - share("before", reference.count()))
    unseen = (F.col("before") == 0) & F.col("value").isNotNull()
    return counts.groupBy("column_name").agg(
        F.sum("now").alias("score_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("now")).otherwise(0)).alias("missing_rows"),
        F.sum(F.when(unseen, F.col("now")).otherwise(0)).alias("unseen_rows"),
        (F.sum(apart) / 2).alias("distance"),
    )

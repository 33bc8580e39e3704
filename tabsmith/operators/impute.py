"""Imputation within groups: mean, median, mode, zero, forward and backward fill.

Group statistics are computed with a grouped aggregate (partial aggregation
before the shuffle, so a hot group is pre-combined) and attached with a left
join; no window sends a whole large group to one task, and exact medians
come from ``quantiles.exact_quantiles`` rather than a one-buffer aggregate.
Directional fills cut each series into ranges of its order, fill these side by
side and carry the last value of a range on to the next ones, so a series with
most of all rows spreads over tasks too.

Rows whose group key is NULL pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampType

from .quantiles import exact_quantiles

METHODS = ("mean", "median", "median_approx", "mode", "zero", "pad", "bfill")


def _fill_from_stat(df: DataFrame, group: str, column: str, stat: Column, out: str) -> DataFrame:
    stats = df.where(F.col(group).isNotNull()).groupBy(group).agg(stat.alias("__fill"))
    return _fill_from_table(df, group, column, stats, out)


def _fill_from_table(df: DataFrame, group: str, column: str, stats: DataFrame, out: str) -> DataFrame:
    """Coalesce ``column`` with ``__fill`` of a table keyed by ``group`` (left join)."""
    stats = stats.withColumnRenamed(group, "__g")
    joined = df.join(stats, F.col(group) == F.col("__g"), "left")
    return joined.withColumn(out, F.coalesce(F.col(column), F.col("__fill").cast(df.schema[column].dataType))).drop(
        "__g", "__fill"
    )


def fill_group_mean(df: DataFrame, group: str, column: str, out: str | None = None) -> DataFrame:
    """Fill NULLs with the group mean of the non-NULL values; an all-NULL group stays NULL."""
    return _fill_from_stat(df, group, column, F.avg(column), out or column)


def fill_group_median(df: DataFrame, group: str, column: str, out: str | None = None) -> DataFrame:
    """Fill NULLs with the exact group median (mean of the two middle values for even counts).

    The median comes from a distributed count-and-rank pass, so a group
    holding most rows is never merged whole in one task.
    """
    med = exact_quantiles(df.where(F.col(group).isNotNull()), [column], [0.5], group=[group])
    return _fill_from_table(df, group, column, med.select(group, F.col("q0").alias("__fill")), out or column)


def fill_group_median_approx(
    df: DataFrame, group: str, column: str, out: str | None = None, accuracy: int = 10_000
) -> DataFrame:
    """Fill NULLs with an approximate group median (a value of the group, rank error ~1/accuracy).

    Memory per group is bounded by ``accuracy`` instead of the group's distinct values.
    """
    return _fill_from_stat(df, group, column, F.percentile_approx(F.col(column), 0.5, accuracy), out or column)


def fill_group_mode(df: DataFrame, group: str, column: str, out: str | None = None) -> DataFrame:
    """Fill NULLs with the group's most frequent value, the smallest on ties.

    Two aggregation levels: counts per (group, value), then the best value per
    group, so even a group holding most rows is combined map-side first.
    """
    counts = (
        df.where(F.col(group).isNotNull() & F.col(column).isNotNull())
        .groupBy(group, column)
        .agg(F.count(F.lit(1)).alias("__cnt"))
    )
    best = counts.groupBy(group).agg(F.min_by(F.col(column), F.struct(-F.col("__cnt"), F.col(column))).alias("__fill"))
    best = best.withColumnRenamed(group, "__g")
    joined = df.join(best, F.col(group) == F.col("__g"), "left")
    return joined.withColumn(out or column, F.coalesce(F.col(column), F.col("__fill"))).drop("__g", "__fill")


def zero_of(df: DataFrame, column: str) -> Column:
    """Zero of the column's kind: 0 for numbers, the text '0' for strings."""
    t = df.schema[column].dataType
    if isinstance(t, StringType):
        return F.lit("0")
    if isinstance(t, NumericType):
        return F.lit(0).cast(t)
    raise TypeError(f"no zero value for column {column} of type {t.simpleString()}")


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill NULLs with zero of each column's kind; groups play no part."""
    return df.withColumns({c: F.coalesce(F.col(c), zero_of(df, c)) for c in columns})


def _place(df: DataFrame, order: str) -> Column | None:
    """``order`` as a number that keeps its order, or None for other types."""
    kind, column = df.schema[order].dataType, F.col(order)
    if isinstance(kind, DateType):
        return F.unix_date(column).cast("double")
    if isinstance(kind, TimestampType):
        return F.unix_micros(column).cast("double")
    return column.cast("double") if isinstance(kind, NumericType) else None


def _range_of(df: DataFrame, order: str, forward: bool) -> Column:
    """Number of the range in which a row's ``order`` lies; ranges follow the direction of the fill."""
    place = _place(df, order)
    if place is None:
        return F.lit(0)
    known = place.isNotNull() & ~F.isnan(place)
    low, high = df.select(F.when(known, place).alias("x")).agg(F.min("x"), F.max("x")).first()
    if low is None or not 0 < high - low < float("inf"):
        ranges = F.lit(0)
    else:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        ranges = F.floor((place - low) / (high - low) * (parts - 1)).cast("int")
    # Sorting puts NULL before and NaN behind all numbers.
    number = F.when(place.isNull(), -1).when(F.isnan(place), 1 << 30).otherwise(ranges)
    return number if forward else -number


def _directional(df: DataFrame, group: str, order: str, column: str, out: str, forward: bool) -> DataFrame:
    """Fill each range of a series by itself, then with the last value of the ranges before it."""
    o = F.col(order).asc() if forward else F.col(order).desc()
    rows = df.withColumn("__range", _range_of(df, order, forward))
    w = Window.partitionBy(group, "__range").orderBy(o).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = rows.withColumn("__filled", F.last(F.col(column), ignorenulls=True).over(w))
    latest = F.max_by if forward else F.min_by
    # A struct also orders rows without a value of ``order``.
    ends = rows.where(F.col(column).isNotNull() & F.col(group).isNotNull()).groupBy(group, "__range")
    ends = ends.agg(latest(F.col(column), F.struct(order)).alias("__end"))
    every = rows.where(F.col(group).isNotNull()).select(group, "__range").distinct().join(ends, [group, "__range"], "left")
    before = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = every.select(
        F.col(group).alias("__of"), F.col("__range").alias("__in"), F.last("__end", ignorenulls=True).over(before).alias("__carried")
    )
    joined = filled.join(carried, (F.col(group) == F.col("__of")) & (F.col("__range") == F.col("__in")), "left")
    value = F.when(F.col(group).isNull(), F.col(column)).otherwise(F.coalesce("__filled", "__carried"))
    return joined.withColumn(out, value).drop("__range", "__filled", "__of", "__in", "__carried")


def fill_forward(df: DataFrame, group: str, order: str, column: str, out: str | None = None) -> DataFrame:
    """Carry the latest earlier non-NULL value forward within each group; leading NULLs stay."""
    return _directional(df, group, order, column, out or column, forward=True)


def fill_backward(df: DataFrame, group: str, order: str, column: str, out: str | None = None) -> DataFrame:
    """Carry the next later non-NULL value backward within each group; trailing NULLs stay.

    Runs as a forward fill over descending order; an unbounded-following
    frame would be re-scanned for every row.
    """
    return _directional(df, group, order, column, out or column, forward=False)


def fill_group(df: DataFrame, group: str, column: str, method: str, order: str | None = None) -> DataFrame:
    """Dispatch by method name; any other name is an error."""
    if method == "mean":
        return fill_group_mean(df, group, column)
    if method == "median":
        return fill_group_median(df, group, column)
    if method == "median_approx":
        return fill_group_median_approx(df, group, column)
    if method == "mode":
        return fill_group_mode(df, group, column)
    if method == "zero":
        return fill_zero(df, [column])
    if method in ("pad", "bfill"):
        if order is None:
            raise ValueError("directional fills need an order column")
        return (fill_forward if method == "pad" else fill_backward)(df, group, order, column)
    raise ValueError(f"unknown fill method {method!r}; expected one of {METHODS}")

"""Daily panel helpers: series filters and the label dictionary lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_LABEL = "无"  # "none": the code given to an entity missing from the label dictionary


def filter_short_series(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keep every row of entities with at least ``min_rows`` rows (copies counted)."""
    long_enough = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= min_rows)
    return df.join(long_enough.select(key), key, "left_semi")


def filter_active_series(df: DataFrame, key: str, day: str) -> DataFrame:
    """Keep every row of entities present on the latest day of the whole table.

    The latest day is a scalar subquery (one small aggregate), not the day of
    the last physical row.
    """
    latest = df.select(F.max(day)).scalar()
    active = df.where(F.col(day) == latest).select(key).distinct()
    return df.join(active, key, "left_semi")


def lookup_labels(
    df: DataFrame,
    labels: DataFrame,
    key: str,
    label_key: str,
    columns: tuple[str, ...] = ("first_label_code", "second_label_code"),
    default: str = NO_LABEL,
) -> DataFrame:
    """Attach label columns by key; stored values are kept as they are (NULLs too).

    Only an entity absent from the dictionary gets ``default`` in every column.
    The dictionary is keyed uniquely, so the row count never changes.
    """
    lab = labels.select(
        F.col(label_key).alias("__k"), F.lit(True).alias("__hit"), *[F.col(c).alias(f"__{c}") for c in columns]
    )
    joined = df.join(lab, F.col(key) == F.col("__k"), "left")
    return joined.withColumns(
        {c: F.when(F.col("__hit").isNull(), F.lit(default)).otherwise(F.col(f"__{c}")) for c in columns}
    ).drop("__k", "__hit", *[f"__{c}" for c in columns])


def series_coverage(df: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """Per series: ``rows`` (copies counted), ``days`` present, ``first_day``,
    ``last_day``, ``span_days`` (calendar days from first to last),
    ``missing_days`` (days present without any non-NULL ``value``) and
    ``gap_days`` (calendar days in the span absent from the panel).

    Two grouped aggregates - per (series, day), then per series - each with
    map-side partial aggregation, so a series holding most rows is combined
    before the shuffle.  Rows with a NULL day count only towards ``rows``.
    """
    per_day = df.groupBy(key, day).agg(F.count(F.lit(1)).alias("__n"), F.max(value).alias("__v"))
    per_series = per_day.groupBy(key).agg(
        F.sum("__n").alias("rows"),
        F.count(day).alias("days"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.count_if(F.col(day).isNotNull() & F.col("__v").isNull()).alias("missing_days"),
    )
    span = (F.datediff("last_day", "first_day") + F.lit(1)).cast("bigint")
    return per_series.withColumn("span_days", span).withColumn("gap_days", F.col("span_days") - F.col("days")).select(
        key, "rows", "days", "first_day", "last_day", "span_days", "missing_days", "gap_days"
    )

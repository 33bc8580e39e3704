"""Forward and backward fill of series that are cut into ranges."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tabsmith.operators import impute


def plain(rows, forward):
    out, last = {}, {}
    key = lambda r: (r[1] is not None, r[1] is not None and math.isnan(r[1]), 0 if r[1] is None or math.isnan(r[1]) else r[1])
    for series, at, value, number in sorted(rows, key=key, reverse=not forward):
        if value is not None:
            last[series] = value
        out[number] = value if series is None else last.get(series)
    return out


@pytest.mark.parametrize("forward", [True, False])
def test_hot_series_equals_plain_fill(spark, forward):
    rng = random.Random(6)
    places = rng.sample(range(-10_000, 10_000), 3000)
    rows = [(1 if rng.random() < 0.9 else rng.choice([2, 3, None]), float(p), rng.choice([None] * 9 + [rng.random()]), i) for i, p in enumerate(places)]
    rows += [(1, None, 5.0, 9001), (2, math.nan, 6.0, 9002), (4, 1.0, None, 9003)]
    df = spark.createDataFrame(rows, "series long, at double, value double, number long")
    fill = impute.fill_forward if forward else impute.fill_backward
    got = {r["number"]: r["value"] for r in fill(df, "series", "at", "value").collect()}
    assert got == plain(rows, forward)


def test_hot_series_spreads_over_tasks(spark):
    df = spark.range(10_000).select(F.lit(1).alias("series"), F.col("id").alias("at"), F.lit(None).cast("double").alias("value"))
    ranges = df.groupBy(impute._range_of(df, "at", True)).count().collect()
    assert len(ranges) == 8 and max(r["count"] for r in ranges) < 2000


def test_text_order_and_empty_table(spark):
    df = spark.createDataFrame([(1, "b", None), (1, "a", 2), (1, "c", None)], "series long, at string, value long")
    assert {tuple(r) for r in impute.fill_forward(df, "series", "at", "value").collect()} == {(1, "a", 2), (1, "b", 2), (1, "c", 2)}
    assert impute.fill_forward(df.limit(0), "series", "at", "value").count() == 0

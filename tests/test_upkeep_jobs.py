"""Forecasts, held-out price errors, splits with tiny classes, and matching by a caller's encoder."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsmith.operators import embedding, matching, splits
from tabsmith.plans import forecast, price, requests
from tabsmith.plans.common import run_dir
from tabsmith.sources.tables import read_table


def test_forecast_beats_the_hotel_mean(spark, sf001):
    out = run_dir(spark, "forecast-test")
    found = forecast.forecast_bookings(read_table(spark, sf001, "hotel_days"), out).toPandas()
    errors = spark.read.parquet(f"{out}/errors").first()
    assert errors["mae"] < errors["mean_mae"]
    assert (found.groupby("hotel_id").size() == 7).all()
    assert found["forecast"].notna().all() and (found["forecast"] >= 0).all()
    assert found["bizday"].min() == datetime.date(2019, 7, 1) and found["bizday"].max() == datetime.date(2019, 7, 7)


def test_held_out_price_errors(spark, sf001):
    listings = read_table(spark, sf001, "listings")
    found = price.price_error_segments(listings, run_dir(spark, "segments-test"), k=3).toPandas()
    assert found["rows"].sum() == listings.count()
    assert (found["mae"] >= found["bias"].abs() - 1e-9).all()
    assert np.average(found["mae"], weights=found["rows"]) < np.average(found["baseline_mae"], weights=found["rows"])


@pytest.mark.parametrize("sizes, test_rows", [([1] * 18 + [2], 2), ([1] * 50 + [4, 2, 3], 6), ([1, 1], 0), ([40, 30, 30], 10)])
def test_split_total_with_single_row_classes(spark, sizes, test_rows):
    rows = [(100 * c + i, f"c{c:02}") for c, n in enumerate(sizes) for i in range(n)]
    split = splits.stratified_split(spark.createDataFrame(rows, "id long, label string"), "id", "label", 0.1, 29).toPandas()
    test = split[split["split"] == "test"]
    assert len(split) == len(rows) and len(test) == test_rows
    assert not set(test["label"]) & {f"c{c:02}" for c, n in enumerate(sizes) if n == 1}


def _letters():
    return lambda texts: np.array([[t.count("a"), t.count("b"), t.count("c")] for t in texts], float)


def test_encoder_of_the_caller(spark):
    df = spark.createDataFrame([(1, "aab"), (2, "c"), (3, "")], "id int, text string")
    found = {r.id: r.embedding for r in embedding.encode_with(df, "text", _letters).collect()}
    assert found == {1: [2.0, 1.0, 0.0], 2: [0.0, 0.0, 1.0], 3: [0.0, 0.0, 0.0]}


def test_match_by_wording(spark):
    texts = spark.createDataFrame([(1, "aabb"), (2, "abc"), (3, ""), (4, "c")], "text_id long, text string")
    rules = spark.createDataFrame([("r3", "aaabbb", 3), ("r1", "ab", 1), ("r2", "a", 2)], "rule_id string, rule_text string, rule_order long")
    found = {r.text_id: (r.rule_id, r.similarity) for r in requests.encode_and_match(texts, rules, _letters, run_dir(spark, "wording-test")).collect()}
    assert found[1] == ("r1", pytest.approx(1.0))
    assert found[2] == ("r1", pytest.approx((2 / 3) ** 0.5))
    assert found[3] == (None, None)
    assert found[4] == (None, pytest.approx(0.0))


@pytest.mark.parametrize("budget", [0, 1 << 20])
def test_cosines_within_the_tolerance_tie(spark, budget):
    texts = spark.createDataFrame([(1, [1.0, 0.0])], "text_id long, embedding array<double>")
    rules = spark.createDataFrame([(5, [1.0, 0.0]), (2, [1.0, 1e-5]), (1, [1.0, 1e-3])], "rule_order long, embedding array<double>")
    best = lambda tie: matching.best_rule(texts, rules, max_broadcast_bytes=budget, rule_block=1, tie=tie).first()["best_order"]
    assert best(0.0) == 5 and best(1e-9) == 2


def test_usable_and_other_labels(spark):
    texts = [(1, "x", "7.0"), (2, "x", "7"), (3, "x", "8"), (4, "y", "8"), (5, "y", "7"), (6, "z", None), (7, "z", "9")]
    rules = spark.createDataFrame([("7",), ("8",), ("8",)], "rule_id string")
    found = requests.label_states(spark.createDataFrame(texts, "text_id long, text string, rule_id string"), rules)
    states = {r.text_id: r.state for r in found.select("text_id", F.col("state")).collect()}
    assert states == {1: "usable", 2: "usable", 3: "outvoted", 4: "usable", 5: "usable", 6: "missing", 7: "unknown"}

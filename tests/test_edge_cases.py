"""Small hand-built inputs with known answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tabsmith.functions import dates, numeric, vectors
from tabsmith.functions.text import text_tokens
from tabsmith.operators import encoding, impute, matching, panel, profile


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def approx(a, b, tol=1e-4):
    return all((x is None and y is None) or (x is not None and y is not None and abs(x - y) <= tol) for x, y in zip(a, b))


def test_cardinality_counts_null_once(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    assert rows(profile.cardinality(df, ["k"]), "distinct_values") == [(2,)]


def test_target_and_count_encoding_unseen_and_null(spark):
    train = spark.createDataFrame([(1, "a", 1.0), (2, "a", 3.0), (3, "b", 8.0), (4, None, 20.0)], "id int, k string, y double")
    train = train.withColumn("k", F.when(F.col("k") == "a", 1).when(F.col("k") == "b", 2))
    apply_to = spark.createDataFrame([(1, 1), (2, 26), (3, None)], "id int, k int")
    state = encoding.fit_category_statistics(train, ["k"], "y")
    out = encoding.apply_category_statistics(apply_to, state, {"k": {"measure_mean": "m", "count": "c"}})
    assert sorted(rows(out, "id", "m", "c")) == [(1, 2.0, 2), (2, None, None), (3, None, None)]


@pytest.mark.parametrize(
    "fill, expected",
    [(impute.fill_group_mean, 4.0), (impute.fill_group_median, 2.5)],
)
def test_group_mean_and_median_fill(spark, fill, expected):
    df = spark.createDataFrame([(1, 1, 1.0), (1, 2, 2.0), (1, 3, 3.0), (1, 4, 10.0), (1, 5, None)], "g int, t int, x double")
    out = fill(df, "g", "x", "f").where(F.col("t") == 5)
    assert rows(out, "f") == [(expected,)]


def test_group_mode_smallest_tie(spark):
    df = spark.createDataFrame([(1, 3), (1, 3), (1, 1), (1, 1), (1, None)], "g int, x int")
    out = impute.fill_group_mode(df, "g", "x", "f")
    assert sorted(rows(out, "f")) == [(1,), (1,), (1,), (3,), (3,)]


def test_null_group_key_passes_through(spark):
    df = spark.createDataFrame([(None, 1.0), (None, None)], "g int, x double")
    assert sorted(rows(impute.fill_group_mean(df, "g", "x", "f"), "f"), key=str) == [(1.0,), (None,)]


def test_directional_fills(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([None, 1.0, None, 3.0, None])], "g int, t int, x double")
    fwd = [r["f"] for r in impute.fill_forward(df, "g", "t", "x", "f").orderBy("t").collect()]
    bwd = [r["f"] for r in impute.fill_backward(df, "g", "t", "x", "f").orderBy("t").collect()]
    assert fwd == [None, 1.0, 1.0, 3.0, 3.0]
    assert bwd == [1.0, 1.0, 3.0, 3.0, None]


def test_unknown_fill_method(spark):
    df = spark.createDataFrame([(1, 1.0)], "g int, x double")
    with pytest.raises(ValueError):
        impute.fill_group(df, "g", "x", "nearest")


def test_zero_fill_uses_text_zero_for_strings(spark):
    df = spark.createDataFrame([(None, None, None)], "a string, b bigint, c double")
    assert rows(impute.fill_zero(df, ["a", "b", "c"]), "a", "b", "c") == [("0", 0, 0.0)]


def test_ordinal_codes_in_byte_order(spark):
    df = spark.createDataFrame([("2",), ("10",), ("9",)], "v string")
    vocab = encoding.fit_ordinal_vocabulary(df, "v")
    out = encoding.apply_ordinal_vocabulary(df, vocab, "v", "code")
    assert dict(rows(out, "v", "code")) == {"2": 1, "10": 0, "9": 2}
    back = encoding.invert_ordinal_vocabulary(out, vocab, "code", "text")
    assert all(r["v"] == r["text"] for r in back.collect())


def test_short_series_filter(spark):
    data = [(1, i) for i in range(2)] + [(2, i) for i in range(3)] + [(3, i) for i in range(4)]
    df = spark.createDataFrame(data, "h int, d int")
    assert sorted({r["h"] for r in panel.filter_short_series(df, "h", 3).collect()}) == [2, 3]


def test_missing_label_entry_gets_none_code(spark):
    days = spark.createDataFrame([(1,), (2,)], "hotel_id long")
    labels = spark.createDataFrame([(1, "a", None)], "hotel_id long, first_label_code string, second_label_code string")
    out = dict((r["hotel_id"], (r["first_label_code"], r["second_label_code"])) for r in panel.lookup_labels(days, labels, "hotel_id", "hotel_id").collect())
    assert out == {1: ("a", None), 2: ("无", "无")}


def test_days_and_months_for_missing_review(spark):
    df = spark.createDataFrame([(None,), (" 2019-07-10 ",), ("2019/07/01",)], "r string")
    d = dates.parse_day("r")
    out = rows(df.select(dates.days_since(d).alias("days"), dates.months_since(dates.days_since(d)).alias("m")), "days", "m")
    assert out[0] == (3024, 100.8)
    assert out[1][0] == -2
    assert out[2][0] == 3024


def test_floor_bucket_rounds_down(spark):
    df = spark.createDataFrame([(-1,), (29,), (30,), (365,)], "a int")
    assert [r[0] for r in df.select(numeric.floor_bucket("a", 30)).collect()] == [-1, 0, 1, 12]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2020, 2, 29),)], "d date")
    cal = dates.calendar_columns("d")
    out = df.select(*[cal[c].alias(c) for c in cal]).collect()
    assert (out[0]["dayofweek"], out[0]["weekofyear"], out[0]["year"]) == (6, 53, 2021)
    assert (out[1]["days_in_month"], out[1]["is_month_end"], out[1]["is_quarter_end"]) == (29, 1, 0)


def test_smooth_labels(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (0.5,)], "y double")
    assert [r[0] for r in df.select(numeric.smooth_labels("y")).collect()] == [0.02, 0.95, 0.5]


def test_unit_vectors(spark):
    df = spark.createDataFrame([(1, [3.0, 4.0]), (2, [0.0, 0.0]), (3, None)], "id int, v array<double>")
    out = {r["id"]: r["u"] for r in vectors.with_unit_vector(df, "v", "u").collect()}
    assert approx(out[1], [0.6, 0.8], 1e-12) and out[2] == [0.0, 0.0] and out[3] is None


def test_pooling_modes(spark):
    df = spark.createDataFrame([(1, [[1.0, 2.0], [3.0, 0.0]])], "id int, vs array<array<double>>")
    s = df.select(vectors.elementwise_sum(F.col("vs")).alias("s"), vectors.elementwise_max(F.col("vs")).alias("m")).first()
    assert s["s"] == [4.0, 2.0] and s["m"] == [3.0, 2.0]
    assert approx([x / math.sqrt(2) for x in s["s"]], [2.8284, 1.4142])


def test_best_rule_ties_threshold_and_zero_vectors(spark):
    rules = spark.createDataFrame([(2, "r2", [1.0, 0.0]), (1, "r1", [1.0, 0.0]), (3, "r3", [0.0, 1.0])], "rule_order long, rule_id string, embedding array<float>")
    texts = spark.createDataFrame([(10, [4.0, 3.0]), (11, [0.0, 0.0]), (12, None)], "text_id long, embedding array<float>")
    best = matching.accept_match(matching.best_rule(texts, rules), rules, threshold=0.8)
    out = {r["text_id"]: (r["best_order"], r["rule_id"]) for r in best.collect()}
    assert out[10] == (1, "r1")  # ties go to the lower rule_order; 0.8 >= 0.8 is accepted
    assert out[11] == (None, None) and out[12] == (None, None)
    empty = spark.createDataFrame([], "rule_order long, rule_id string, embedding array<float>")
    kept = matching.best_rule(texts, empty).collect()
    assert len(kept) == 3 and all(r["best_order"] is None for r in kept)


def test_blend_in_log_space(spark):
    df = spark.createDataFrame([(math.log(2), math.log(8))], "a double, b double")
    assert abs(df.select(numeric.blend_log_space(["a", "b"])).first()[0] - 3.0) < 1e-12


def test_tokens_keep_placeholders_and_limit(spark):
    df = spark.createDataFrame([("{set}左后风量{NUM}档",), ("a" * 600,)], "t string")
    toks = [r[0] for r in df.select(text_tokens("t")).collect()]
    assert toks[0] == ["{set}", "左", "后", "风", "量", "{num}", "档"]
    assert len(toks[1]) == 512


def test_pool_vectors_with_null_vectors(spark):
    from tabsmith.operators import embedding

    df = spark.createDataFrame(
        [(1, [1.0, -2.0]), (1, [3.0, 4.0]), (1, None), (1, [0.0, 1.0]), (2, None)], "text_id long, vector array<float>"
    )
    out = {r["text_id"]: r for r in embedding.pool_vectors(df, "text_id", "vector").collect()}
    assert out[1]["n"] == 4 and out[1]["mean_pooled"] == [1.0, 0.75] and out[1]["max_pooled"] == [3.0, 4.0]
    assert approx(out[1]["sqrt_pooled"], [2.0, 1.5])
    assert out[2]["n"] == 1 and out[2]["sqrt_pooled"] is None


def test_lexical_vectors_read_whole_texts(spark):
    from tabsmith.operators import embedding

    head = "a" * 600
    df = spark.createDataFrame([(1, head), (2, head + "xyz")], "k long, t string")
    v = {r["k"]: r["embedding"] for r in embedding.hashed_ngram_vectors(df, "k", "t").collect()}
    assert v[1] != v[2]  # the texts differ only after the first 512 tokens


def test_series_coverage_counts_copies_gaps_and_missing_days(spark):
    d = dt.date
    df = spark.createDataFrame(
        [
            (1, d(2024, 1, 1), 10.0),
            (1, d(2024, 1, 1), 10.0),
            (1, d(2024, 1, 2), None),
            (1, d(2024, 1, 5), 12.0),
            (1, None, 3.0),
            (2, d(2024, 2, 1), None),
        ],
        "hotel_id long, bizday date, price double",
    )
    out = {r["hotel_id"]: r for r in panel.series_coverage(df, "hotel_id", "bizday", "price").collect()}
    one = out[1]
    assert (one["rows"], one["days"], one["span_days"], one["missing_days"], one["gap_days"]) == (5, 3, 5, 1, 2)
    assert (one["first_day"], one["last_day"]) == (d(2024, 1, 1), d(2024, 1, 5))
    assert (out[2]["days"], out[2]["span_days"], out[2]["missing_days"], out[2]["gap_days"]) == (1, 1, 1, 0)

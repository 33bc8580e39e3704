"""Laws: exact split sizes, partition independence, no label leakage, round trips."""

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from tabsmith.operators import encoding, splits
from tabsmith.plans import price
from tabsmith.sources import files, workbook
from tabsmith.sources.tables import read_table
from tabsmith.streaming import rule_stream
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def listings(spark):
    return read_table(spark, data_dir("odd"), "listings")


def test_holdout_split_is_exact_and_partition_free(spark, listings):
    a = splits.holdout_split(listings, "id", 0.8, 2023)
    b = splits.holdout_split(listings.repartition(3), "id", 0.8, 2023)
    n = listings.select("id").distinct().count()
    train_ids = a.where("split = 'train'").select("id").distinct()
    assert train_ids.count() == round(0.8 * n)
    per_id = a.groupBy("id").agg(F.countDistinct("split").alias("k"))
    assert per_id.where("k > 1").count() == 0
    assert a.count() == listings.count()
    diff = a.select("id", "split").exceptAll(b.select("id", "split")).count()
    assert diff == 0


def test_kfold_sizes_differ_by_at_most_one(listings):
    folds = splits.kfold_shuffled(listings, "id", 5, 2023).select("id", "fold").distinct()
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_sequence_ids_are_consecutive(spark, listings):
    seq = splits.sequence_ids(listings.repartition(7), ["id"], out="seq", offset=100)
    n = listings.count()
    agg = seq.agg(F.min("seq"), F.max("seq"), F.countDistinct("seq")).first()
    assert tuple(agg) == (100, 100 + n - 1, n)
    ordered = seq.orderBy("seq").select("id").collect()
    assert [r["id"] for r in ordered] == sorted(r["id"] for r in ordered)


def test_sequence_ids_spread_copies_of_a_hot_value(spark):
    # Half the rows are exact copies of one id; the rest are distinct ids.
    hot = spark.range(4000).select(F.lit(7).cast("long").alias("id"))
    rest = spark.range(4000).select((F.col("id") + 100).alias("id"))
    df = hot.unionByName(rest).repartition(4)
    seq = splits.sequence_ids(df, ["id"], out="seq", partitions=8)
    agg = seq.agg(F.min("seq"), F.max("seq"), F.countDistinct("seq")).first()
    assert tuple(agg) == (0, 7999, 8000)
    ordered = [r["id"] for r in seq.orderBy("seq").select("id").collect()]
    assert ordered == sorted(ordered)
    per_task = [r["count"] for r in seq.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert max(per_task) < 4000


def test_shuffle_depends_only_on_seed_and_key(spark):
    df = spark.range(500).withColumnRenamed("id", "k")
    a = splits.shuffle_rows(df, "k", 7, batch_size=16)
    b = splits.shuffle_rows(df.repartition(5), "k", 7, batch_size=16)
    c = splits.shuffle_rows(df, "k", 8)
    assert a.select("k", "position").exceptAll(b.select("k", "position")).count() == 0
    assert a.select("k", "position").exceptAll(c.select("k", "position")).count() > 0
    assert sorted(r["position"] for r in a.collect()) == list(range(500))
    assert a.agg(F.max("batch_id")).first()[0] == 499 // 16


def test_stratified_split_keeps_shares(spark):
    data = [(i, "a" if i < 60 else ("b" if i < 90 else ("c" if i < 99 else "d"))) for i in range(100)]
    df = spark.createDataFrame(data, "text_id long, rule_id string")
    out = splits.stratified_split(df, "text_id", "rule_id", 0.1, 29)
    test = dict(out.where("split = 'test'").groupBy("rule_id").count().collect())
    assert sum(test.values()) == 10 and test.get("d", 0) == 0 and test["a"] == 6 and test["b"] == 3


def test_fold_statistics_do_not_leak(spark, listings):
    rows = listings.withColumn("label", F.log1p("target")).withColumn("fold", (F.col("id") % 5).cast("int"))
    changed = rows.withColumn("label", F.when(F.col("fold") == 0, F.col("label") + 100).otherwise(F.col("label")))
    a = encoding.fit_fold_statistics(rows, ["room_type"], "label", "fold", 5).where("fold = 0")
    b = encoding.fit_fold_statistics(changed, ["room_type"], "label", "fold", 5).where("fold = 0")
    assert a.exceptAll(b).count() == 0


def test_csv_round_trip_keeps_text(spark):
    # Made-up texts exercising quoting: commas, quotes, line breaks, emoji, spaces, empty.
    data = [(1, 'a,b "c"', "1001"), (2, "line\nbreak 😊", None), (3, "  padded  ", ""), (4, "打开车窗", "-1")]
    df = spark.createDataFrame(data, "text_id long, text string, rule_id string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, "text_id long, text string, rule_id string")
    assert sorted(back.collect()) == sorted(df.collect())


def _tiny_workbook(path):
    # A made-up two-rule catalogue in the minimal .xlsx layout (shared and inline strings).
    sheet = (
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
        '<row r="2"><c r="A2"><v>1001</v></c><c r="B2" t="s"><v>2</v></c></row>'
        '<row r="3"><c r="A3"><v>1002.0</v></c><c r="B3" t="inlineStr"><is><t>{close}车窗</t></is></c></row>'
        "</sheetData></worksheet>"
    )
    strings = (
        '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        "<si><t>rule_id</t></si><si><t>rule_text</t></si><si><t>{open}车窗</t></si></sst>"
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", strings)


def test_workbook_reader_keeps_row_order(spark):
    folder = tempfile.mkdtemp(prefix="xlsx-")
    _tiny_workbook(os.path.join(folder, "rules.xlsx"))
    out = workbook.read_workbooks(spark, folder, ["rule_id", "rule_text"]).orderBy("row_number").collect()
    assert [(r["row_number"], r["rule_id"], r["rule_text"]) for r in out] == [(1, "1001", "{open}车窗"), (2, "1002", "{close}车窗")]


def test_stream_restart_neither_loses_nor_repeats(spark):
    folder = data_dir("sf0.01")
    texts = read_table(spark, folder, "new_texts")
    source = os.path.join(tempfile.mkdtemp(prefix="stream-"), "in")
    texts.repartition(4, "text_id").write.parquet(source)
    out = tempfile.mkdtemp(prefix="stream-out-")
    tv, rv = read_table(spark, folder, "text_vectors"), read_table(spark, folder, "rule_vectors")
    sink, ckpt = os.path.join(out, "sink"), os.path.join(out, "ckpt")
    q = rule_stream.start_rule_stream(spark, source, tv, rv, sink, ckpt, files_per_batch=1, available_now=False)
    q.processAllAvailable()
    q.stop()
    # As if the last batch had been written but the job had died before noting it.
    last = max(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(os.path.join(ckpt, "commits", name)):
            os.remove(os.path.join(ckpt, "commits", name))
    for _ in range(2):  # restart twice: the second run finds nothing new
        rule_stream.start_rule_stream(spark, source, tv, rv, sink, ckpt, files_per_batch=1).awaitTermination()
    got = rule_stream.read_matches(spark, sink)
    assert got.count() == texts.count() == got.select("text_id").distinct().count()


def test_reloaded_model_predicts_the_same(spark):
    out = price.model_roundtrip_job(spark, data_dir("sf0.001"))
    assert out.where("before <> after").count() == 0


def test_holdout_model_beats_the_mean(spark):
    folder = data_dir("sf0.01")
    res = price.price_holdout_job(spark, folder)
    mean_price = read_table(spark, folder, "listings").agg(F.avg("target")).first()[0]
    valid = res.where("set = 'valid'")
    m = valid.agg(F.avg(F.abs(F.col("prediction") - F.col("target"))), F.avg(F.abs(F.lit(mean_price) - F.col("target")))).first()
    assert m[0] < m[1]
    assert res.where("prediction IS NULL").count() == 0


def test_stream_job_goes_on_in_its_folder(spark):
    texts = read_table(spark, data_dir("sf0.001"), "new_texts").count()
    out = tempfile.mkdtemp(prefix="stream-job-")
    for _ in range(2):
        assert rule_stream.rule_prediction_stream_job(spark, data_dir("sf0.001"), out).count() == texts
    assert len(os.listdir(os.path.join(out, "checkpoint", "commits"))) <= 2  # one batch and its checksum

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsmith.operators.matching import _best_of
from tabsmith.operators.splits import kfold_contiguous, sequence_ids
from tabsmith.plans.rules import rule_workbook_load_job, scorer_training_pairs
from tabsmith.sources.tables import read_table


@pytest.mark.parametrize("partitions", [3, 16])
def test_positions_are_complete_on_wide_tables(spark, sf001, tmp_path, partitions):
    rows = read_table(spark, sf001, "listings")
    sequence_ids(rows, ["id"], partitions=partitions).write.parquet(str(tmp_path / "numbered"))
    written = spark.read.parquet(str(tmp_path / "numbered"))
    n = rows.count()
    assert written.agg(F.count_distinct("seq"), F.min("seq"), F.max("seq"), F.count("*")).first()[:] == (n, 0, n - 1, n)


def test_contiguous_folds_differ_by_one_row(spark, sf001, tmp_path):
    kfold_contiguous(read_table(spark, sf001, "listings"), ["id"], 6).write.parquet(str(tmp_path / "folds"))
    sizes = [r["count"] for r in spark.read.parquet(str(tmp_path / "folds")).groupBy("fold").count().orderBy("fold").collect()]
    assert len(sizes) == 6 and sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1


@pytest.mark.parametrize("batch", [1, 7, 200])
def test_equal_rules_go_to_the_lowest_order_in_any_batch(batch):
    rng = np.random.default_rng(5)
    rules = rng.standard_normal((40, 32))[rng.integers(0, 40, 400)]
    texts = rules[rng.integers(0, 400, 200)] + 0.1 * rng.standard_normal((200, 32))
    norm = lambda m: np.sqrt((m * m).sum(axis=1))
    for start in range(0, 200, batch):
        part = texts[start : start + batch]
        found, _ = _best_of(part, norm(part), np.arange(400), rules, norm(rules))
        assert all((rules[int(o)] != rules[: int(o)]).any(axis=1).all() for o in found)


def test_three_other_rules_for_every_text(spark, sf001):
    pairs = scorer_training_pairs(spark, sf001)
    counts = pairs.where("label < 0.5").groupBy("text_id").count()
    texts = pairs.select("text_id").distinct().count()
    assert counts.where("count = 3").count() == texts == counts.count()


def test_workbooks_hold_the_catalogue(spark, sf001):
    loaded = rule_workbook_load_job(spark, sf001)
    rules = read_table(spark, sf001, "rules").select("rule_id", "rule_text")
    assert loaded.count() > 0
    assert loaded.join(rules, ["rule_id", "rule_text"], "left_anti").count() == 0

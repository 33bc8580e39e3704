"""Statistics and codes reach the rows of frequent values without gathering them in one task."""

import pytest
from pyspark.sql import functions as F

from tabsmith.operators import encoding


@pytest.fixture
def no_guesses(spark):
    """Only tables known to be small are sent to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    yield lambda limit: spark.conf.set(name, limit)
    spark.conf.set(name, before)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_group_statistics_leave_rows_in_place(spark, no_guesses, capsys):
    no_guesses("16k")
    rows = spark.range(20_000).select((F.col("id") % 2).alias("kind"), F.col("id").alias("host_count"))
    out = encoding.group_stat_features(rows, rows, "kind", "host_count")
    assert "SortMergeJoin" not in _plan(out, capsys)
    found = {tuple(r) for r in out.select("kind", "kind_host_count", "kind_host_mean").distinct().collect()}
    assert found == {(0, 99_990_000, 9999.0), (1, 100_000_000, 10000.0)}


def test_small_vocabularies_leave_rows_in_place(spark, no_guesses, capsys):
    no_guesses("-1")
    rows = spark.range(1000).select((F.col("id") % 3).alias("kind"), F.col("id").alias("host"))
    vocabularies = encoding.fit_vocabularies(rows, ["kind", "host"])
    assert "SortMergeJoin" not in _plan(vocabularies, capsys)
    coded = encoding.apply_vocabularies(rows, vocabularies, ["kind"], {"kind": 3})
    assert "SortMergeJoin" not in _plan(coded, capsys)
    assert {tuple(r) for r in coded.select("kind", "kind_code").distinct().collect()} == {(0, 0), (1, 1), (2, 2)}

"""Category statistics kept up to date from arriving files."""

import os
import shutil
import tempfile

import pytest

from tabsmith.streaming.statistics import EXPORT, listing_sums, merge_sums, refresh_statistics

ROWS = [(0, 1, 10, None, 5, "2019-02-01", 80.0), (0, 2, 10, 7, None, " 2018-13-01", 100.0), (1, 1, 11, 7, 5, None, 0.0), (1, 1, 11, 7, 5, None, 0.0)]


def _deliver(source, day, file_id, rows):
    folder = os.path.join(source, day, f"file_id={file_id}")
    os.makedirs(folder)
    heading = "neighbourhood_group,room_type,region_1_id,region_2_id,region_3_id,last_review,target"
    lines = [",".join("" if v is None else str(v) for v in r) for r in rows]
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join([heading, *lines]) + "\n")


def _state(df):
    return {(r.column_name, r.value): (r.rows, pytest.approx(r.target_mean, rel=1e-12)) for r in df.collect()}


def test_files_count_once_over_restarts(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    source, out = f"{root}/source", f"{root}/out"
    _deliver(source, "monday", 1, ROWS[:2])
    _deliver(source, "monday-again", 1, ROWS[:2])
    start = spark.createDataFrame(ROWS[:1], EXPORT)
    refresh_statistics(spark, start, source, out)
    _deliver(source, "tuesday", 1, ROWS[:2])
    _deliver(source, "tuesday", 2, ROWS[2:])
    # A later call goes on from the stored state, whatever listings it is given.
    got = refresh_statistics(spark, start.limit(0), source, out)
    rest = spark.createDataFrame([ROWS[0], *ROWS[2:]], EXPORT)
    assert _state(got) == _state(refresh_statistics(spark, rest, f"{source}/monday", f"{root}/whole"))
    assert {k: n for k, (n, _) in _state(got).items()}["last_review_year", 2011] == 3


def test_a_batch_that_runs_again_counts_once(spark):
    root = tempfile.mkdtemp(prefix="replay-")
    _deliver(f"{root}/source", "monday", 1, ROWS)
    start = spark.createDataFrame(ROWS, EXPORT)
    first = _state(refresh_statistics(spark, start, f"{root}/source", f"{root}/out"))
    # As after a failure between the written state and the record that the batch is done.
    shutil.rmtree(f"{root}/out/checkpoint/commits")
    assert _state(refresh_statistics(spark, start, f"{root}/source", f"{root}/out")) == first


def test_withdrawn_listings_leave_the_state_of_a_refit(spark):
    sums = lambda rows: listing_sums(spark.createDataFrame(rows, EXPORT))
    got = merge_sums(sums(ROWS), added=sums(ROWS[1:2]), withdrawn=sums(ROWS[2:]))
    want = {tuple(r)[:4]: r.target_sum for r in sums([ROWS[0], ROWS[1], ROWS[1]]).collect()}
    assert {tuple(r)[:4]: pytest.approx(r.target_sum) for r in got.collect()} == want

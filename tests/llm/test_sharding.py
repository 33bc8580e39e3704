import random
import zlib
from collections import Counter, defaultdict

import pytest

from tabsmith.llm import sharding
from tabsmith.llm.sharding import document_shards, kd_tree_shards, write_shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(n, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = "x" * int(rng.paretovariate(1.2) * 20)
        rows.append((i, text, rng.choice(["en", "de", None]), "hot" if i % 3 == 0 else f"s{rng.randint(0, 9)}", len(text)))
    return rows


def shards_of(got):
    shards = defaultdict(list)
    for r in got:
        shards[r["shard"]].append(r)
    return shards


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_sizes_are_near_equal(spark, shards):
    rows = corpus(6000)
    got = document_shards(spark.createDataFrame(rows, SCHEMA).repartition(5), shards).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(r[0] for r in rows)
    parts = shards_of(got)
    assert sorted(parts) == list(range(shards))
    sizes = [sum(r["size"] for r in part) for part in parts.values()]
    largest = max(r["size"] for r in got)
    assert max(sizes) - min(sizes) <= 2 * largest + 0.02 * sum(sizes) / shards
    for part in parts.values():
        assert sorted(r["slot"] for r in part) == list(range(len(part)))
    text = {r[0]: r[1] for r in rows}
    assert all(r["text_crc32"] == zlib.crc32(text[r["doc_id"]].encode()) and r["size"] == len(text[r["doc_id"]]) + 16 for r in got)


def test_cut_is_the_weighted_median(spark):
    rng = random.Random(3)
    rows = [(i, int(rng.lognormvariate(3, 2)), rng.randint(1, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, x long, size long")
    left = {r["id"] for r in kd_tree_shards(df, ["x"], "size", ["id"], 2).where("shard = 0").collect()}
    total, below = sum(r[2] for r in rows), 0
    for x in sorted({r[1] for r in rows}):
        here = sum(r[2] for r in rows if r[1] == x)
        if below + here >= total / 2:
            break
        below += here
    assert all((r[0] in left) == (r[1] < x) for r in rows if r[1] != x)
    assert abs(sum(r[2] for r in rows if r[0] in left) - total / 2) <= max(9, sharding.TOLERANCE * total)


def test_splits_along_the_widest_dimension(spark):
    # Once the first dimension is split, each half has one value of it, and the second is the wider one.
    df = spark.createDataFrame([(i, i % 2, i, 1) for i in range(1000)], "id long, narrow long, wide long, size long")
    got = kd_tree_shards(df, ["narrow", "wide"], "size", ["id"], 4).collect()
    assert {(r["narrow"], r["wide"] >= 500): r["shard"] for r in got} == {(0, False): 0, (0, True): 1, (1, False): 2, (1, True): 3}
    assert Counter(r["shard"] for r in got) == {0: 250, 1: 250, 2: 250, 3: 250}


def test_copies_stay_together_unless_they_are_too_many(spark):
    rows = [(i, f"text {i % 50:04}", "en", "one", 9) for i in range(1000)]
    spread = Counter(len({r["shard"] for r in part}) for part in _by_text(document_shards(spark.createDataFrame(rows, SCHEMA), 5).collect()))
    assert spread[1] >= 44 and set(spread) <= {1, 2}
    hot = [(i, "same text", "en", "one", 9) for i in range(1000)]
    sizes = Counter(r["shard"] for r in document_shards(spark.createDataFrame(hot, SCHEMA), 8).collect())
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 8


def _by_text(got):
    texts = defaultdict(list)
    for r in got:
        texts[r["text_crc32"]].append(r)
    return texts.values()


def test_odd_rows(spark):
    rows = [(None, None, None, None, None)] * 100 + [(1, "", "en", "a", 0), (1, "", "en", "a", 0), (2, "é" * 50_000, "fr", "b", None)]
    got = document_shards(spark.createDataFrame(rows, SCHEMA), 4).collect()
    assert len(got) == 103 and {r["law"] for r in got} == {"bytes"} and {r["grown_shard"] for r in got} == {None}
    assert Counter(r["size"] for r in got) == {16: 102, 100_016: 1}
    assert {r["text_crc32"] for r in got if r["doc_id"] is None} == {0}
    assert document_shards(spark.createDataFrame([], SCHEMA)).count() == 0


def test_target_bytes_and_files(spark, tmp_path):
    df = spark.createDataFrame([(i, float("nan") if i % 7 else float("inf"), 10) for i in range(100)], "id long, x double, size long")
    out = str(tmp_path / "shards")
    write_shards(kd_tree_shards(df, ["x"], "size", ["id"], target_bytes=250), out, rows_per_file=10)
    back = spark.read.parquet(out).collect()
    assert {r["id"] for r in back} == set(range(100))
    assert Counter(r["shard"] for r in back) == {0: 25, 1: 25, 2: 25, 3: 25}


def test_plan_stays_on_built_in_functions(spark):
    plan = document_shards(spark.createDataFrame(corpus(50), SCHEMA))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan

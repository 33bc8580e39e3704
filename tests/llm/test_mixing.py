import os
import re
from collections import defaultdict

from tabsmith.llm.mixing import mix_sources


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {}, sum(sizes.values()), set(sizes)
    while open_:
        whole = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / whole > most * sizes[s]}
        for s in above or open_:
            target[s] = most * sizes[s] if above else left * weight[s] / whole
        if not above:
            break
        left -= sum(target[s] for s in above)
        open_ -= above
    return target


def check(spark, docs, near):
    rows = docs.select("doc_id", "text", "source").collect()
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows}
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += size[r.doc_id]
    target = plain_targets(sizes)
    got = {r.doc_id: r for r in mix_sources(docs).collect()}
    taken = defaultdict(int)
    for r in rows:
        g = got[r.doc_id]
        assert (g.size, g.source_size) == (size[r.doc_id], sizes[r.source])
        assert abs(g.target - target[r.source]) < 1e-6 * (1 + target[r.source])
        assert g.taken == g.copies * g.size <= 3 * g.size
        taken[r.source] += g.taken
    assert len(got) == len(rows)
    assert all(abs(taken[s] - target[s]) <= near * target[s] + 2 for s in sizes), (dict(taken), target)
    return got


def test_sources_reach_their_targets(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    first = check(spark, docs, 0.01)
    again = {r.doc_id: r for r in mix_sources(docs.repartition(5)).collect()}
    assert {i: r.copies for i, r in first.items()} == {i: r.copies for i, r in again.items()}


def test_small_hot_and_missing_sources(spark):
    rows = [(i, "w " * (i % 40 + 1), "big") for i in range(400)] + [(1000 + i, "a b c", "Small") for i in range(9)]
    rows += [(2000, None, None), (2001, "x\x0by  z", None), (2002, "one two", "é"), (2003, "", "nothing"), (2004, "w", None)]
    check(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), 0.3)
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0

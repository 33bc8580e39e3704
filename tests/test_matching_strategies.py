"""Both physical strategies of vector matching give the same answer as a brute force.

The block join is forced with a zero broadcast budget and tiny blocks, so
many (text block, rule block) cells are exercised on small inputs.
"""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabsmith.operators import matching
from tests.helpers import data_dir

TEXT_SCHEMA = "text_id long, embedding array<float>"
RULE_SCHEMA = "rule_order long, rule_id string, embedding array<float>"

# Small hand-built vectors: repeated keys, exact copies of one vector under
# many keys, NULL and zero vectors, and rules that tie (equal vectors).
TEXTS = [
    (1, [1.0, 0.0, 0.0]),
    (1, [1.0, 0.0, 0.0]),
    (2, [0.0, 2.0, 0.0]),
    (3, None),
    (4, [0.0, 0.0, 0.0]),
    (5, [1.0, 1.0, 0.0]),
    (6, [1.0, 1.0, 0.0]),
    (7, [-1.0, 0.5, 3.0]),
    (8, [0.2, 0.1, 0.0]),
] + [(100 + i, [1.0, 1.0, 0.0]) for i in range(20)]
RULES = [
    (5, "r5", [1.0, 0.0, 0.0]),
    (2, "r2", [1.0, 0.0, 0.0]),
    (9, "r9", [0.0, 1.0, 0.0]),
    (3, "r3", [0.0, 0.0, 0.0]),
    (4, "r4", None),
    (7, "r7", [1.0, 1.0, 0.0]),
    (1, "r1", [0.0, 0.0, 1.0]),
    (8, "r8", [2.0, 2.0, 0.0]),
]

FORCED = dict(max_broadcast_bytes=0, text_block=3, rule_block=2)


def brute_best(texts, rules):
    """Expected (text_id, best_order, similarity) for every text row."""
    out = []
    for tid, tv in texts:
        best = None
        for order, _, rv in sorted(rules):
            if tv is None or rv is None:
                continue
            tn, rn = np.linalg.norm(tv), np.linalg.norm(rv)
            if tn == 0 or rn == 0:
                continue
            sim = float(np.dot(tv, rv) / (tn * rn))
            if best is None or sim > best[1] + 1e-12:
                best = (order, sim)
        out.append((tid, best[0] if best else None, best[1] if best else None))
    return sorted(out, key=lambda r: (r[0], -1 if r[1] is None else r[1]))


def brute_pairs(texts, rules):
    out = []
    for tid, tv in texts:
        if tv is None:
            continue
        for order, _, rv in rules:
            tn = np.linalg.norm(tv)
            rn = 0.0 if rv is None else np.linalg.norm(rv)
            sim = None if tn == 0 or rn == 0 else float(np.dot(tv, rv) / (tn * rn))
            out.append((tid, order, sim))
    return sorted(out, key=lambda r: (r[0], r[1], -2 if r[2] is None else r[2]))


def collected_best(df):
    return sorted(
        ((r["text_id"], r["best_order"], r["similarity"]) for r in df.collect()),
        key=lambda r: (r[0], -1 if r[1] is None else r[1]),
    )


def same(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:-1] == w[:-1]
        assert (g[-1] is None and w[-1] is None) or math.isclose(g[-1], w[-1], rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("options", [{}, FORCED], ids=["broadcast", "block_join"])
def test_best_rule_matches_brute_force(spark, options):
    texts = spark.createDataFrame(TEXTS, TEXT_SCHEMA)
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    got = collected_best(matching.best_rule(texts, rules, **options))
    same(got, brute_best(TEXTS, RULES))
    # Both copies of text 1 are kept, and the tie between r5 and r2 goes to order 2.
    assert [r for r in got if r[0] == 1] == [(1, 2, 1.0), (1, 2, 1.0)]


@pytest.mark.parametrize("options", [{}, FORCED], ids=["broadcast", "block_join"])
def test_similarity_pairs_match_brute_force(spark, options):
    texts = spark.createDataFrame(TEXTS, TEXT_SCHEMA)
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    got = sorted(
        ((r["text_id"], r["rule_order"], r["similarity"]) for r in matching.similarity_pairs(texts, rules, **options).collect()),
        key=lambda r: (r[0], r[1], -2 if r[2] is None else r[2]),
    )
    same(got, brute_pairs(TEXTS, RULES))


def test_block_join_with_empty_catalogue_keeps_every_text(spark):
    texts = spark.createDataFrame(TEXTS, TEXT_SCHEMA)
    empty = spark.createDataFrame([], RULE_SCHEMA)
    kept = matching.best_rule(texts, empty, **FORCED).collect()
    assert len(kept) == len(TEXTS) and all(r["best_order"] is None for r in kept)


def test_strategies_agree_on_table_vectors(spark):
    folder = data_dir("sf0.01")
    texts = spark.read.parquet(f"{folder}/text_vectors.parquet")
    rules = spark.read.parquet(f"{folder}/rule_vectors.parquet")
    n_rules = pq.ParquetFile(f"{folder}/rule_vectors.parquet").metadata.num_rows
    forced = dict(max_broadcast_bytes=0, text_block=700, rule_block=max(1, n_rules // 3))
    a = collected_best(matching.best_rule(texts, rules))
    b = collected_best(matching.best_rule(texts, rules, **forced))
    same(b, a)


def test_prepared_index_is_reused(spark):
    texts = spark.createDataFrame(TEXTS, TEXT_SCHEMA)
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    index = matching.index_rules(rules)
    assert index.shipped is not None and index.n_rules == len(RULES)
    want = brute_best(TEXTS, RULES)
    for _ in range(2):
        same(collected_best(matching.best_rule(texts, rules, index=index)), want)
    pairs = matching.similarity_pairs(texts, rules, index=index).count()
    assert pairs == sum(1 for _, v in TEXTS if v is not None) * len(RULES)
    index.release()
    blocked = matching.index_rules(rules, max_broadcast_bytes=0)
    assert blocked.shipped is None
    same(collected_best(matching.best_rule(texts, rules, index=blocked, text_block=3, rule_block=2)), want)


@pytest.mark.parametrize("spread, most", [(0.2, 0.1), (None, 0.35)], ids=["related_rules", "unrelated_rules"])
def test_pivots_rule_out_most_pairs(spark, caplog, spread, most):
    """Texts near their rule meet few others, and the answer is that of all pairs."""
    rng = np.random.default_rng(5)
    rules = rng.normal(size=(1500, 16))
    if spread:
        rules = rules[rng.integers(0, 40, 1500)] + rng.normal(size=(1500, 16)) * spread
    rules[700:] = rules[rng.integers(0, 700, 800)]  # most rules have an equal one
    texts = rules[rng.integers(0, 1500, 400)] * 3 + rng.normal(size=(400, 16)) * 0.3
    r = spark.createDataFrame([(i, f"r{i}", v) for i, v in enumerate(rules.tolist())], RULE_SCHEMA.replace("float", "double"))
    t = spark.createDataFrame(list(enumerate(texts.tolist())), TEXT_SCHEMA.replace("float", "double"))
    with caplog.at_level("INFO", logger="tabsmith"):
        got = collected_best(matching.best_rule(t, r, max_broadcast_bytes=0, text_block=50, rule_block=20))
    same(got, collected_best(matching.best_rule(t, r)))
    share = next(x.args[0] for x in caplog.records if x.getMessage().startswith("best rule"))
    assert 0 < share < most

import math
from collections import defaultdict

import numpy as np
import pytest

from tabsmith.llm import vectors as module
from tabsmith.llm.vectors import link_vectors
from tests.llm.test_simhash import reachable


@pytest.mark.parametrize("longest", [5, 1024])
def test_links_match_comparing_all_pairs(spark, monkeypatch, longest):
    monkeypatch.setattr(module, "LIST", longest)  # short lists are split
    rng = np.random.default_rng(7)
    rows = []
    for label in range(3):
        for _ in range(25):
            centre = rng.standard_normal(24)
            for _ in range(rng.integers(1, 9)):
                noise = rng.choice([0, 0.02, 0.13, 0.16])
                v = (centre + noise * rng.standard_normal(24)) * rng.choice([1, 3])
                rows.append((len(rows) * 3 % 1009, label, [float(np.float32(x)) for x in v]))
    nan, inf = math.nan, math.inf
    odd = [None, [], [0.0] * 24, [nan] * 24, [None] * 24, [inf] + [1.0] * 23, [1.0] * 24, [1.0] * 12, [2.0] * 12]
    rows += [(2000 + i, 1, v) for i, v in enumerate(odd)] + [(3000, None, [1.0] * 24), (3001, None, [1.0] * 24)]
    good = {i: (k, np.array(v, float)) for i, k, v in rows if k is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links, count = [], defaultdict(int)
    for a in good:
        for b in good:
            (k, x), (m, y) = good[a], good[b]
            if a < b and k == m and len(x) == len(y) and x @ y / math.sqrt((x @ x) * (y @ y)) >= 0.98:
                links.append((a, b))
                count[a] += 1
                count[b] += 1
    groups = reachable([r[0] for r in rows], links)
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(table).collect()}
    assert len(links) > 100
    assert got == {i: (count[i], groups[i], groups[i] == i) for i, _, _ in rows}


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0

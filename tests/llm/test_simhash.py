import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import xxhash

from tabsmith.llm import simhash as module
from tabsmith.llm.components import components, local_components
from tabsmith.llm.simhash import near_duplicate_groups, simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(nodes, links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for n in sorted(nodes):
        todo = [n] if n not in out else []
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = n
                todo += near[x]
    return out


def test_any_four_positions_contain_an_indexed_triple():
    triples = [set(t) for t in module._triples()]
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_groups_match_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "LIST", 7)  # so that lists are split here too
    rng = random.Random(4)
    words = ["w%d" % i for i in range(500)]
    rows = [(0, None), (1, ""), (2, " \t"), (3, "One"), (4, "one"), (5, "\xa0É")]
    for i in range(10, 60):
        base = rng.choices(words, k=rng.choice([2, 5, 120, 400]))
        for copy in range(rng.choice([1, 2, 5])):
            text = list(base)
            for _ in range(copy % 3):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((i * 10 + copy, "  ".join(text)))
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert all(simhash(t, 4) == prints[i] for i, t in rows)
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    groups = reachable(prints, links)
    docs = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id long, text string, bits int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (201, 203), (203, 202)]
    expected = reachable({x for p in links for x in p if None not in p}, [p for p in links if None not in p])
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == expected
    a, b = np.array([p for p in links if None not in p]).T
    label = local_components(204, a, b)
    assert all(label[n] == c for n, c in expected.items())

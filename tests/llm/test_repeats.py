import hashlib
import random
import tracemalloc
from collections import defaultdict

import pyarrow as pa
import pytest

from tabsmith.llm.repeats import COVERS, kept_digest, pieces, remove_repeats


def brute_force(texts, length):
    """Removed positions of each text, from a table of all strings."""
    seen = defaultdict(list)
    for i, t in enumerate(texts):
        for s in range(len(t) - length + 1):
            seen[t[s : s + length]].append((i, s))
    gone = [set() for _ in texts]
    for places in seen.values():
        if len(places) > 1:
            for i, s in places:
                gone[i].update(range(s, s + length))
    return gone


def expected_rows(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    out = {}
    for (doc_id, _), text, gone in zip(rows, texts, brute_force(texts, length)):
        runs = sum(1 for p in gone if p - 1 not in gone)
        kept = bytes(b for p, b in enumerate(text) if p not in gone)
        out[doc_id] = (len(text), len(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_cover_differences_give_every_remainder():
    for modulus, cover in COVERS.items():
        assert {(a - b) % modulus for a in cover for b in cover} == set(range(modulus))


@pytest.mark.parametrize("length", [14, 30, 200])
def test_same_bytes_go_as_by_comparing_all_strings(spark, length):
    rng = random.Random(length)
    word = lambda k: "".join(rng.choice("abcdé \n") for _ in range(k))
    passages = [word(rng.randint(length - 3, 3 * length)) for _ in range(6)]
    rows = []
    for i in range(120):
        parts = []
        for _ in range(rng.randint(0, 4)):
            p = rng.choice(passages)
            a, b = sorted((rng.randint(0, len(p)), rng.randint(0, len(p))))
            parts += [word(rng.randint(0, length)), p if rng.random() < 0.5 else p[a:b]]
        rows.append((i, "".join(parts)))
    rows += [(200, None), (201, ""), (202, "a" * (length + length // 3)), (203, "ab" * length), (204, "x" * length)]
    rows += [(300 + i, rows[5][1]) for i in range(4)] + [(400, passages[0][:length]), (401, rows[6][1][1:])]
    got = {r[0]: tuple(r[1:]) for r in kept_digest(spark.createDataFrame(rows, "doc_id long, text string"), length).collect()}
    assert got == expected_rows(rows, length)


def test_other_columns_stay_and_own_names_are_replaced(spark):
    rows = [(1, "q" * 50, None, 7), (None, "q" * 50, "b", 8), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_removed long")
    got = remove_repeats(docs, 20)
    assert got.columns == ["doc_id", "text", "lang", "n_bytes", "n_removed", "n_spans", "kept"]
    assert sorted(r.n_removed for r in got.collect()) == [0, 50, 50]
    assert remove_repeats(docs.limit(0), 20).count() == 0


def test_going_through_a_block_takes_less_room_than_its_texts():
    texts = [chr(97 + i % 26) * 100_000 for i in range(320)]
    docs = pa.table({"doc_id": range(320), "text": texts})
    tracemalloc.start()
    read = sum(len(piece.bytes) for piece in pieces(docs, "doc_id", "text"))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert read == 32_000_000
    assert most < read

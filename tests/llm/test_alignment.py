import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tabsmith.llm import alignment
from tabsmith.llm.alignment import align, align_tokenizers, alignment_digest, crossings
from tabsmith.llm.tokens import BYTE_LETTERS, tokenizer_file

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = [
    None, "", " ", "a", "The quick  brown fox\n\n jumps over", "naïve café – 東京 🎉🎉", "x" * 3000, "<|endoftext|> <s> </s>",
    "a▁b has the blank's own sign", "tabs\tand\r\nlines   \n", "\x00 zero \x1c unit", "The quick  brown fox\n\n jumps over",
    "word " * 4000, " leading and trailing ", "é combining ́ marks", "it's they'll 12345 3.14 !?...",
    " " * 30_000 + "x", "long" * 5000, "a\u00a0 b", "a \u2581 b",
]


def tokens(text):
    """Ids and bytes of both sides, each text encoded as a whole."""
    first = Tokenizer.from_file(tokenizer_file(A))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(B))
    if not text:
        return [], []
    of = {c: i for i, c in enumerate(BYTE_LETTERS)}
    a = [(i, bytes(of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    return (a, b) if b"".join(x[1] for x in a) == whole == b"".join(x[1] for x in b) else ([], [])


def spans(side):
    at, out = 0, []
    for number, part in side:
        out.append((number, at, at + len(part)))
        at += len(part)
    return out


def plain(texts):
    """Every pair of tokens compared, and groups cut at common ends."""
    rows, counts = [], Counter()
    for text in texts:
        a, b = map(spans, tokens(text))
        links = []
        low = 0
        for i, s, e in a:
            while low < len(b) and b[low][2] <= s:
                low += 1
            links += [(i, y[0]) for y in b[low : low + e - s + 1] if max(s, y[1]) < min(e, y[2])]
        common = sorted({x[2] for x in a} & {y[2] for y in b})
        groups, start = [], 0
        for end in common:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start < e <= end) for side in (a, b)) if len(common) < 2000 else "")
            start = end
        counts.update(links)
        rows.append((len(a), len(b), len(common), links, ";".join(groups)))
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return [(a, b, g, len(x), sum(counts[p] == most[p[1]] for p in x), sum(counts[p] for p in x), t) for a, b, g, x, t in rows]


@pytest.mark.parametrize("common", [1 << 19, 7, 0])
def test_matches_plain_comparison(spark, monkeypatch, common):
    monkeypatch.setattr(alignment, "PART_BYTES", 5000)
    monkeypatch.setattr(alignment, "CACHED_PAIRS", common)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in align_tokenizers(docs, tokenizer_file(A), tokenizer_file(B), common).collect()}
    for i, expected in enumerate(plain(TEXTS)):
        if expected[2] < 2000:
            assert got[i] == expected, TEXTS[i]
        else:
            assert got[i][:6] == expected[:6]
    assert got[0] == got[1] == (0, 0, 0, 0, 0, 0, "")
    assert got[8][0] == 0


def test_digest_of_odd_rows(spark):
    rows = [(None, "same text", "x"), (None, "same text", "x"), (3, None, None), (3, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string")
    got = sorted(alignment_digest(docs, tokenizer_file(A), tokenizer_file(B)).collect(), key=str)
    text = plain(["same text"])[0][-1]
    assert [r["groups_sha256"] for r in got if r["doc_id"] is None] == [hashlib.sha256(text.encode()).hexdigest()] * 2
    assert [r["groups_sha256"] for r in got if r["doc_id"] == 3] == ["", ""]
    assert alignment_digest(docs.limit(0), tokenizer_file(A), tokenizer_file(B)).count() == 0


def test_pieces_of_any_size_give_the_same_links():
    rng = random.Random(4)
    for _ in range(300):
        end = rng.randint(1, 60)
        a, b = (np.array(sorted({*rng.sample(range(1, end + 1), rng.randint(0, end)), end})) for _ in "ab")
        whole = [sorted(zip(x, y)) for x, y in (lambda l: ((l.a, l.b), (l.group_a, l.group_b)))(align(a, b))]
        overlaps = [(i, j) for i in range(len(a)) for j in range(len(b)) if max([0, *a][i], [0, *b][j]) < min(a[i], b[j])]
        assert whole == [overlaps, [(i, j) for i in range(len(a)) for j in range(len(b)) if a[i] == b[j]]]
        for piece in (1, 2, 3, 7):
            got = align(a, b, piece)
            assert [sorted(zip(got.a, got.b)), sorted(zip(got.group_a, got.group_b))] == whole


def test_pieces_hold_equal_work():
    a, b = np.arange(1, 1001) * 7, np.arange(1, 7001)
    i, j = crossings(a, b, np.arange(0, 8001, 500))
    assert (np.diff(i + j) == 500).all() and i[-1] == 1000 and j[-1] == 7000


def test_linked_pairs_are_read_in_small_parts(monkeypatch):
    monkeypatch.setattr(alignment, "PART_BYTES", 10)
    batch = pa.RecordBatch.from_pydict({"pairs": pa.array([b"x" * n for n in (4, 6, 1, 20, 0, 9)], pa.binary())})
    parts = [[len(p) for p in part.column("pairs").to_pylist()] for part in alignment._in_parts(batch, "pairs")]
    assert parts == [[4, 6], [1], [20], [0, 9]]

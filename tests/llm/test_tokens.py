import os
import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from tabsmith.llm import packing, tokens
from tabsmith.llm.packing import fullest, pack_documents, pack_lengths
from tabsmith.llm.tokens import count_tokens, tokenizer_file

PATH = tokenizer_file("word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)
TEXTS = [
    None, "", " ", "\n", "The cat's hat... isn't!", "a<|endoftext|>b <|startoftext|>", "É́té  ́x é\n̈o",
    "tab\tnew\r\nline sep nbsp\x1cfs", "ΣΑΣ ΟΔΟΣ.", "x1y2 33 ½ 中文字", "word" * 3000, "!?.,;: ..,, end.", "İstanbul ǅ ß",
    "SHOUTED, words; and: more?! 'tis it's 'S", "\U0001f600 emoji️!", "don't. can't, we'll", "hello.world a.b. .net",
    " ".join(chr(c) + "a" + chr(c) for c in range(0xA0, 0x180)), "ÀÉÎÕÜ, ñandú; œuvre Straße.",
]


def encode(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def test_counts_match_the_library(spark, monkeypatch, sf0001):
    rows = list(enumerate(TEXTS)) + [(None, "no id")]
    real = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").limit(40).collect()
    rows += [(1000 + r.doc_id, r.text) for r in real]
    got = {r.doc_id: r for r in count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), PATH, 20).collect()}
    for i, text in rows:
        n = len(encode(text))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 20), text


def test_a_full_cache_forgets_and_stays_right(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 8)
    with open(PATH, encoding="utf-8") as f:
        table = tokens.WordTable(f.read(), {"the": (518,)}, tuple)
    words = ["w%d" % (i * i % 23) for i in range(200)] + ["Hello,", "the"]
    assert [table[w] for w in words] == [(518,) if w == "the" else tuple(encode(w)) for w in words]
    assert len(table) <= 4


def test_fullest_matches_trying_all_subsets():
    rng = random.Random(3)
    for _ in range(200):
        lengths, room = [rng.randint(1, 30) for _ in range(8)], rng.randint(0, 70)
        counts = {n: lengths.count(n) for n in lengths}
        used = fullest(counts, sorted((n for n in counts if n <= room), reverse=True), room)
        sums = {sum(c) for k in range(9) for c in combinations(lengths, k)}
        assert sum(n * k for n, k in used) == max(s for s in sums if s <= room)
        taken = defaultdict(int)
        for n, k in used:
            taken[n] += k
        assert all(taken[n] <= counts[n] for n in taken)


def test_packing_fills_sequences():
    rng = np.random.default_rng(1)
    lengths = [int(x) for x in np.minimum(rng.lognormal(6, 1, 3000).astype(int) + 1, 4096)]
    sequence, _ = pack_lengths(lengths, 4096)
    assert np.bincount(sequence, lengths).max() <= 4096
    assert sequence.max() + 1 <= -(-sum(lengths) // 4096) + 2


def test_every_token_has_one_place(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARE", 8)
    rows = list(enumerate(TEXTS)) + [(100 + i, "same text") for i in range(9)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), PATH, 64).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        ids = [*encode(text), 1]
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in own] == [(k, s, min(64, len(ids) - s)) for k, s in enumerate(range(0, len(ids), 64))]
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in own)
    for found in places.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 64
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tabsmith.llm import spelling
from tabsmith.llm.spelling import affected, count_words, entries_of, grams_of, near_words, one_letter_apart, spelling_variants


def plain_counts(docs):
    words = Counter()
    for key, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            words[run] += 1
    return {w: n for w, n in words.items() if len(w) >= 7}


def edits(word, letters):
    cut = {word[:i] + word[i + 1 :] for i in range(len(word))}
    put = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    return (cut | put | {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}) - {word}


def plain_variants(counts):
    counts = {w: n for w, n in counts.items() if n >= 2}
    letters = {c for w in counts for c in w}
    forms, rows = {}, {}
    for word, n in counts.items():
        near = edits(word, letters) & counts.keys()
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if near and counts[best] >= 10 * n else None
        rows[word] = (n, len(near))
    out = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, form, root, *rows[word], counts.get(form)))
    return out


def language(rng, words):
    parts = ["tion", "er", "an", "st", "the", "in", "é", "ou", "ab", "ly", "x"]
    return ["".join(rng.choices(parts, k=rng.randint(2, 6))) for _ in range(words)]


@pytest.fixture
def corpus():
    rng = random.Random(8)
    words = language(rng, 300)
    weights = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(w.title() if rng.random() < 0.1 else w for w in rng.choices(words, weights, k=200))) for i in range(400)]
    return docs + [(None, None), (7, ""), (None, "statione " * 3), (9, "a" * 5000 + " " + "a" * 4999 + "b " + "a" * 5000)] * 2


@pytest.mark.parametrize("part,frequent", [(1024, 100_000), (3, 20)])
def test_matches_brute_force(spark, monkeypatch, corpus, part, frequent):
    monkeypatch.setattr(spelling, "LIST", part)
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    words = count_words(spark.createDataFrame(corpus, "doc_id long, text string").repartition(4))
    expected = plain_counts(corpus)
    assert {r["word"]: r["n"] for r in words.collect()} == expected
    got = spelling_variants(words).collect()
    assert len(got) == len({r["word"] for r in got})
    assert {tuple(r) for r in got} == plain_variants(expected)
    assert sum(r["form"] is not None for r in got) > 50


def test_forms_lead_to_the_last_one(spark):
    rows = [("wordsaaa", 2), ("wordsaa", 20), ("wordsab", 200), ("wordsxb", 2000), ("wordsxy", 20_000), ("lonely words", 5)]
    got = {r["word"]: (r["form"], r["root"]) for r in spelling_variants(spark.createDataFrame(rows[:-1], "word string, n long")).collect()}
    assert got["wordsaaa"] == ("wordsaa", "wordsxy") and got["wordsxy"] == (None, "wordsxy")


def test_near_words_keep_an_entry_in_common():
    rng = random.Random(2)
    for _ in range(3000):
        word = "".join(rng.choices("abc", k=rng.randint(7, 12)))
        other = rng.choice(sorted(edits(word, "abc")))
        if len(other) < 7:
            continue
        frequent = {"".join(rng.choices("abc", k=k)): rng.randint(1, 9) for k in (2, 3, 4, 5) for _ in range(20)}
        short, long = sorted([word, other], key=len)
        assert one_letter_apart(short, long)
        longer = len(long) - len(short)
        assert {(g, p + d) for g, p in entries_of(short, frequent) for d in range(longer + 1)} & set(entries_of(long, frequent))
        assert affected(grams_of(word, frequent)) <= 5


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "short words only")], "doc_id long, text string")
    assert spelling_variants(count_words(docs)).count() == 0
    assert spelling_variants(count_words(docs.limit(0))).count() == 0
    plain = count_words(spark.createDataFrame([(i, "Straße STATION") for i in range(50)], "doc_id long, text string"), every=0)
    assert {tuple(r) for r in plain.collect()} == {("station", 50)}
    assert near_words(plain).count() == 0

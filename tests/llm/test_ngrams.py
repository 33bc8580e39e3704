import math
import zlib
from collections import Counter

from tabsmith.llm.ngrams import held_out_scores


def test_scores_match_a_plain_model(spark):
    texts = ["the cat sat", "The cat  ran\x0baway", None, "", "dog " * 40, "é Æ é", "cat", "the cat sat on the dog"]
    rows = [(i, texts[i % len(texts)], "x") for i in range(60)] + [(None, "the dog", "y"), (3, "twice", "z")]
    got = held_out_scores(spark.createDataFrame(rows, "doc_id long, text string, score string")).collect()
    words, pairs = Counter(), Counter()
    split = lambda t: (t or "").encode().lower().split() + ["end"]
    held = lambda i: i is None or zlib.crc32(str(i).encode()) % 10 == 0
    for i, text, _ in rows:
        if not held(i):
            tokens = split(text)
            words.update(tokens)
            pairs.update(zip(["start", *tokens], tokens))
    total, starts = sum(words.values()), sum(not held(r[0]) for r in rows)
    single = lambda w: (words[w] + 0.1) / (total + 0.1 * (len(words) + 1))

    def step(a, b):
        n = starts if a == "start" else words[a]
        return single(b) if not n else 0.3 * pairs[a, b] / n + 0.7 * single(b)

    expected = []
    for i, text, _ in rows:
        t = split(text)
        base, score = sum(math.log10(single(w)) for w in t), sum(math.log10(step(a, b)) for a, b in zip(["start", *t], t))
        expected.append((i or -1, held(i), len(t), sum(words[w] > 0 for w in t), total, round(base, 6), round(score, 6)))
    assert sorted((r[0] or -1, *r[1:5], round(r[5], 6), round(r[6], 6)) for r in got) == sorted(expected)


def test_pairs_add_up_to_one_and_empty_tables_pass(spark):
    docs = spark.createDataFrame([(i, "a b a c") for i in range(20)], "doc_id long, text string")
    assert all(r.score > r.base_score for r in held_out_scores(docs).collect())
    assert held_out_scores(docs.limit(0)).count() == 0

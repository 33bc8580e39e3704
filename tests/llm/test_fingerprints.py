import hashlib
import os
import random

from tabsmith.llm.fingerprints import PrefixHashes, common_extension, fingerprint, fingerprint_documents, likeness


def test_spans_and_extensions():
    rng = random.Random(1)
    a = "".join(rng.choice("ab\U0001f600") for _ in range(300))
    b = a[40:200] + "x" + a[201:]
    x, y = PrefixHashes(a), PrefixHashes(b)
    for _ in range(300):
        i, j, n = rng.randrange(290), rng.randrange(250), rng.randrange(8)
        assert (x.span(i, i + n) == y.span(j, j + n)) == (a[i : i + n] == b[j : j + n])
        assert common_extension(x, i, y, j) == len(os.path.commonprefix([a[i:], b[j:]]))


def test_likeness_follows_common_ends():
    rng = random.Random(2)
    text = "".join(rng.choice("abcdefgh") for _ in range(5000))
    print_ = fingerprint(text)
    assert likeness(print_, fingerprint(text)) == 1
    assert 0.9 < likeness(print_, fingerprint(text[:2500] + "x" + text[2500:])) < 1
    assert 0.4 < likeness(print_, fingerprint(text[:2500])) <= 0.5
    assert likeness(print_, fingerprint(text[::-1])) < 0.05
    assert likeness(fingerprint(""), fingerprint("")) == 1 and likeness(fingerprint(""), print_) == 0
    assert likeness(fingerprint("aaaa"), fingerprint("aaaaa")) < 1


def test_edited_texts_and_neighbours(spark):
    rng = random.Random(3)
    rows = [(i * 7 - 50, "".join(rng.choice("é b\n") for _ in range(rng.choice([0, 1, 2, 5, 900])))) for i in range(60)]
    rows += [(1000, None), (1001, "same text"), (1002, "same text")]
    rng.shuffle(rows)
    got = {r.doc_id: r for r in fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(got) == len(rows)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        k = len(text) // 3
        edited = text[: len(text) - k] + following[:k]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i].fingerprint, got[i].edited_fingerprint) == (fingerprint(text), fingerprint(edited))
        assert got[i].near_next == likeness(fingerprint(text), fingerprint(following))
        assert got[i].near_edited == likeness(fingerprint(text), fingerprint(edited))


def test_few_and_odd_rows(spark):
    kind = "doc_id long, text string"
    assert fingerprint_documents(spark.createDataFrame([], kind)).count() == 0
    one = fingerprint_documents(spark.createDataFrame([(5, "abcdef")], kind)).first()
    assert one.edited_sha256 == hashlib.sha256(b"abcdab").hexdigest() and one.near_next == 1
    odd = fingerprint_documents(spark.createDataFrame([(5, "a"), (5, "a"), (None, "b"), (None, None), (7, "c")], kind))
    assert odd.count() == 5


def test_likeness_of_copies_that_differ_at_both_ends_or_in_places():
    rng = random.Random(4)
    for size in (150, 1000, 1030, 5000, 100_000):
        text = "".join(rng.choice("abcdefgh ") for _ in range(size))
        near = lambda other: likeness(fingerprint(text), fingerprint(other))
        assert near("X" + text[1:-1] + "Y") > (0.5 if size < 1000 else 0.8)
        assert near("Another title\n" + text + "\nanother footer") > (0.5 if size < 1000 else 0.8)
        if size >= 1000:
            places = [0, *(size * i // 6 for i in range(1, 6)), size]
            assert near("!".join(text[a:b] for a, b in zip(places, places[1:]))) > 0.6
            assert near("".join(rng.choice("abcdefgh ") for _ in range(size))) < 0.1

"""Spelling variants: words one letter apart, found through an index of grams of any length.

The gram at a letter of a word is as short as it can be and still rare: it grows from two
letters while it is frequent in the vocabulary.  Only the frequent grams go to all workers,
and a threshold that follows the vocabulary bounds their number.  One wrong letter changes
only the grams that reach it.  So two near words share the others in their places, and if
each word is listed under its rarest grams, one more than an error can change, they meet.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .blocks import bucket_count

#: Letters of the shortest and of the longest gram; a word of LETTERS keeps one gram at any error.
SHORTEST, LONGEST = 2, 5
LETTERS = SHORTEST + LONGEST
#: Frequent grams of one length that go to all workers, at most.
FREQUENT = 100_000
#: Words in a list from which on a gram may grow.
LEAST = 16
#: Longest list that is compared as a whole; longer ones are split.
LIST = 1024
#: Words whose counts a task holds before it passes them on.
HELD_WORDS = 500_000
#: Letters up to which words are compared many at a time.
WIDTH = 40
#: Marks the end of a word in its grams.
END = "\n"
EMPTY = pa.RecordBatch.from_pydict({"word": pa.array([], pa.string()), "gram": pa.array([], pa.string()), "place": pa.array([], pa.int64())})


def count_words(docs: DataFrame, letters: int = LETTERS, every: int = 31) -> DataFrame:
    """``word`` and ``n``, its occurrences, for the words of all texts with at least ``letters``.

    A word is a run of Latin letters, lower-cased from A to Z.  A letter is left out of one
    in ``every`` of them, chosen by its text's ``doc_id``, so that the corpus has known
    misspellings; 0 leaves all as they are.
    """
    runs = re.compile(rf"[a-zÀ-ÿ]{{{letters},}}")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                start = zlib.crc32(f"{'' if key is None else key}:".encode())
                for word, n in Counter(runs.findall((text or "").encode().lower().decode())).items():
                    h = zlib.crc32(word.encode(), start) if every else 1
                    if every and h % every == 0:
                        word = word[: h % len(word)] + word[h % len(word) + 1 :]
                    held[word] += n
            if len(held) > HELD_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
                held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    found = docs.select("doc_id", "text").mapInArrow(read, "word string, n long")
    return found.where(F.length("word") >= letters).groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams of up to ``LONGEST`` letters that are in many words, with the number of their places.

    There are at most ``FREQUENT`` of each length, for the threshold grows with all places.
    """
    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    least = max(LEAST, places // FREQUENT)
    text = F.concat("word", F.lit(END))
    size = F.explode(F.array(*map(F.lit, range(SHORTEST, LONGEST + 1))))
    grams = words.select(text.alias("text"), size.alias("size")).where(F.length("text") >= F.col("size"))
    starts = F.explode(F.sequence(F.lit(1), F.length("text") - F.col("size") + 1))
    grams = grams.select("text", "size", starts.alias("start")).select(F.substring("text", F.col("start"), F.col("size")).alias("gram"))
    rows = grams.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > least).toArrow()
    return dict(zip(rows["gram"].to_pylist(), rows["n"].to_pylist()))


def grams_of(word: str, frequent: dict[str, int]) -> list[str]:
    """The gram at each letter but the last: the shortest one that is not frequent, if any."""
    text = word + END
    found = []
    for start in range(len(word) - SHORTEST + 1):
        end = start + SHORTEST
        while end - start < LONGEST and end < len(text) and text[start:end] in frequent:
            end += 1
        found.append(text[start:end])
    return found


def affected(grams: list[str]) -> int:
    """Most grams of a word that one wrong letter can change: those that reach it."""
    reached = [0] * (len(grams) + LONGEST + 1)
    for start, gram in enumerate(grams):
        reached[start] += 1
        reached[start + len(gram)] -= 1
    return max(accumulate(reached))


def entries_of(word: str, frequent: dict[str, int]) -> list[tuple[str, int]]:
    """The rarest grams of a word with their places, one more than a wrong letter can change."""
    grams = grams_of(word, frequent)
    rarest = sorted((frequent.get(gram, 0), gram, place) for place, gram in enumerate(grams))
    return [(gram, place) for _, gram, place in rarest[: affected(grams) + 1]]


def one_letter_apart(short: str, long: str) -> bool:
    """Whether one letter inserted into ``short``, or replaced in it, makes ``long``."""
    same = len(os.path.commonprefix([short, long]))
    return short != long and short[same + (len(short) == len(long)) :] == long[same + 1 :]


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The first letters of each word as a row of codes, and all its letters as a set of 64 bits."""
    sizes = np.array([min(len(w), WIDTH + 1) for w in words])
    rows = np.zeros((len(words), WIDTH + 1), np.uint8)
    rows[np.arange(WIDTH + 1) < sizes[:, None]] = np.frombuffer("".join([w[: WIDTH + 1] for w in words]).encode("latin-1"), np.uint8)
    bits = np.bitwise_or.reduce(np.where(rows > 0, np.uint64(1) << (rows & 63).astype(np.uint64), np.uint64(0)), axis=1)
    return rows, np.where(sizes > WIDTH, np.uint64(0), bits)


def _near(words: list[str], letters: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which words ``j`` are one letter apart from words ``i`` that are as long or one shorter."""
    sizes = np.array(list(map(len, words)))
    near = np.zeros(len(i), bool)
    for at in np.array_split(np.arange(len(i)), len(i) // 100_000 + 1):
        a, b = letters[i[at]], letters[j[at]]
        differ = a != b
        longer = sizes[j[at]] - sizes[i[at]]
        before = np.logical_and.accumulate(~differ[:, :-1], axis=1)
        near[at] = np.where(longer == 0, differ.sum(1) == 1, (longer == 1) & (before | (a[:, :-1] == b[:, 1:])).all(1))
    for at in np.flatnonzero(sizes[j] > WIDTH).tolist():
        near[at] = one_letter_apart(words[i[at]], words[j[at]])
    return near


def _compare_lists(group: pa.Table) -> pa.Table:
    """Near words within each list, which holds words with a gram in the same place."""
    group = group.sort_by([("list", "ascending"), ("low", "ascending"), ("high", "ascending"), ("own", "ascending")])
    columns = [group[c].to_numpy() for c in ("list", "low", "high")]
    change = np.any([c[1:] != c[:-1] for c in columns], axis=0) if len(group) > 1 else np.zeros(0, bool)
    lists, own, part = np.append(0, np.cumsum(change)), group["own"].to_numpy(), group["part"].to_numpy()
    whole = columns[1] == columns[2]
    words = group["word"].combine_chunks().dictionary_encode()
    number, words = words.indices.to_numpy(), words.dictionary.to_pylist()
    letters, sets = _letters(words)
    sets = sets[number]
    found, held, at, step = [], 0, np.arange(len(lists)), 0
    while len(at):
        step += 1
        at = at[at + step < len(lists)]
        at = at[lists[at] == lists[at + step]]
        # Shorter words come first; they are compared with the longer ones only.
        meet = at[own[at + step] & (whole[at] | (part[at] != part[at + step]))]
        # A wrong letter adds and takes away one letter at most; long words have no set.
        meet = meet[(np.bitwise_count(sets[meet] ^ sets[meet + step]) <= 2) | (sets[meet] == 0) | (sets[meet + step] == 0)]
        found.append(number[meet].astype(np.int64) * len(words) + number[meet + step])
        held += len(meet)
        if held > 1 << 20:
            found = [_links(words, letters, found)]
            held = len(found[0])
    i, j = np.divmod(_links(words, letters, found) if found else np.zeros(0, np.int64), max(len(words), 1))
    names = pa.array(words, pa.string())
    return pa.table([names.take(pa.array(np.append(i, j))), names.take(pa.array(np.append(j, i)))], ["word", "near"])


def _links(words: list[str], letters: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
    """The near ones among pairs of words, each written as one number."""
    pairs = np.unique(np.concatenate(pairs))
    return pairs[_near(words, letters, *np.divmod(pairs, len(words)))]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one letter inserted, left out or replaced.

    ``words`` has distinct Latin ``word`` of at least ``LETTERS`` letters, and ``n``.  Every
    pair comes in both directions, as ``word`` and ``near``.
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            found = [(word, gram, place) for word in words for gram, place in entries_of(word, frequent.value)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["word", "gram", "place"]) if found else EMPTY

    entries = words.select("word").mapInArrow(listed, "word string, gram string, place long")
    # A list is for words of one length.  Words one letter shorter join it, and have the gram
    # in the same place if it comes before the missing letter, else one place earlier.
    size = F.length("word")
    join = lambda own, longer, later: F.struct(
        F.lit(own).alias("own"), F.xxhash64("gram", size + longer, F.col("place") + later).alias("list")
    )
    entries = entries.select("word", F.explode(F.array(join(True, 0, 0), join(False, 1, 0), join(False, 1, 1))).alias("entry"))
    entries = cut_lineage(entries.select("word", "entry.*"))
    sizes = entries.groupBy("list").agg(F.count("*").alias("size"), F.max("own").alias("met")).where("size > 1 and met")
    # A long list is split in parts, and each two parts meet in one place.
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    tasks = (
        entries.join(sizes.select("list", F.ceil(F.col("size") / LIST).cast("int").alias("parts")), "list")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("list", "own", "word", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    bucket = F.pmod(F.xxhash64("list", "low", "high"), F.lit(8 * bucket_count(words))).alias("bucket")
    return tasks.groupBy(bucket).applyInArrow(_compare_lists, "word string, near string").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``word`` to the last one; each round doubles the steps taken."""
    reached = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = cut_lineage(reached.join(further, "root", "left"))
        if followed.where("next is not null").isEmpty():
            return reached
        reached = followed.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, least: int = 2, ratio: int = 10) -> DataFrame:
    """Group misspelt words under the form that is written far more often.

    ``words`` has ``word`` and ``n``, as from ``count_words``; words with fewer than ``least``
    occurrences are left out.  The form of a word is its near word with the largest ``n``, the
    first one in the order of code points on ties, if that is at least ``ratio`` times its
    own ``n``.  Returns ``word``, ``form`` (or NULL), ``root`` (the last of the forms, or the
    word itself), ``n``, ``n_near`` (its near words) and ``form_n``.

    Texts that are NULL or empty have no words, and without words the result is empty.
    """
    words = cut_lineage(words.where(F.col("n") >= least))
    pairs = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left").withColumn("likely", -F.col("best.rank") >= ratio * F.col("n"))
    found = cut_lineage(
        found.select(
            "word",
            F.when(F.col("likely"), F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(F.col("likely"), -F.col("best.rank")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Language of documents by rank-order profiles of character n-grams.

Each language has a profile: its most frequent 1- to 3-grams in order of frequency.  A
document's own profile is compared with each of them by out-of-place distance: how far
each of its n-grams lies from its rank in the language, or the full profile length when
the language lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UNKNOWN = "und"
PROFILE = 400
#: Different labelled texts of each language, about, that its profile is learned from.
LEARN_FROM = 5000
#: Texts whose n-grams are counted together.
COUNT_ROWS = 500


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the letter n-grams of a text and their counts; blanks and marks bound words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0), [0]])
    letter = codes > 0
    pairs = (codes[:-1] << 21 | codes[1:] | 1 << 62)[letter[:-1] | letter[1:]]
    triples = (codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[letter[1:-1]]
    return np.unique(np.concatenate([codes[letter], pairs, triples]), return_counts=True)


def most_frequent(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The profile: codes by falling count, ties by code."""
    return found[np.lexsort((found, -counts))[:PROFILE]]


def learn_profiles(labelled: DataFrame) -> dict[str, list[int]]:
    """Profiles of all languages in ``lang`` from whole ``text`` values.

    Learns from about ``LEARN_FROM`` different texts a language, chosen by a hash of the
    text, or from all where there are fewer; copies count once.  The result has at most ``PROFILE`` codes a language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("key"))
    sizes = labelled.select("lang", "key").distinct().groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod("key", F.lit(1 << 20)) / F.lit(1 << 20)
    chosen = labelled.join(F.broadcast(sizes), "lang").where(draw < F.lit(LEARN_FROM) / F.col("n"))
    chosen = chosen.select("lang", "text").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counting takes many times the room of the texts.
        for batch in (b.slice(i, COUNT_ROWS) for b in batches for i in range(0, b.num_rows, COUNT_ROWS)):
            texts: dict[str, list[str]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                found, n = grams("\n".join(own))
                names = pa.array([lang] * len(found), pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array(found), pa.array(n)], ["lang", "gram", "n"])

    counted = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")).alias("rank")
    profiles: dict[str, list[int]] = {}
    for row in counted.select("*", rank).where(F.col("rank") <= PROFILE).orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class Profiles:
    """Ranks of all languages' n-grams, for comparing with many documents."""

    def __init__(self, profiles: dict[str, list[int]]) -> None:
        self.names = sorted(profiles)
        self.known = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.names), len(self.known) + 1), 2 * PROFILE)
        for i, name in enumerate(self.names):
            self.ranks[i, np.searchsorted(self.known, profiles[name])] = np.arange(len(profiles[name]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        own = most_frequent(*grams(text or ""))
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.known, own), len(self.known) - 1)
        at = np.where(self.known[at] == own, at, len(self.known))
        apart = np.minimum(np.abs(self.ranks[:, at] - np.arange(len(own))), PROFILE).sum(1)
        best = int(apart.argmin())
        return self.names[best], 1 - float(apart[best]) / (PROFILE * len(own))


def predict_language(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to whole documents; input columns of these names are replaced.

    ``score`` falls from 1 (the profile of the language itself) to 0 (nothing in common).
    A text that is NULL or has no letters gets ``und`` and 0.  Equal distances go to the
    language that comes first in the alphabet.
    """
    docs = docs.drop("lang_pred", "score")
    fields = StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(profiles)
        for batch in batches:
            found = [known.nearest(t.as_py()) for t in batch.column("text")]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], fields.names)

    return docs.mapInArrow(read, fields)


def held_out() -> Column:
    """Whether a hash of the id keeps a document out of learning; one without an id is kept out too."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))


def document_languages(docs: DataFrame) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    profiles = learn_profiles(docs.where(~held_out()))
    return predict_language(docs.select("doc_id", held_out().alias("held_out"), "text"), profiles).drop("text")

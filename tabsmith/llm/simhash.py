"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are found through an inverted index of their bytes by position.  Two
fingerprints that differ in at most ``d`` bits share at least ``8 - d`` of their 8
positional bytes.  Postings hold three positional bytes each, from a set of triples of
which any four shared bytes contain one, so that lists stay short.  For each pair in a
list the shared bytes are counted, and pairs with enough of them are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .blocks import bucket_count
from .components import components, local_components

SEED = 42
#: Longest posting list that one task compares as a whole; longer ones are split.
LIST = 2048


def simhash(text: str | None, words: int) -> int:
    """64-bit SimHash of a text's overlapping word groups, repeats included; 0 without words."""
    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = ends - [len(w) + 1 for w in found]
    ends, starts = ends[min(words, len(found)) - 1 :] - 1, starts[: max(1, len(found) - words + 1)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())], "<u8")
    ones = sum(
        np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        for part in np.array_split(hashes, len(hashes) // 65536 + 1)
    )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed integer, of every whole text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t.as_py(), words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, bits long")


def _triples() -> list[tuple[int, int, int]]:
    """Triples of the 8 byte positions such that any 4 positions contain one.

    Positions fall in three classes in a ring; a triple lies in one class, or has two
    positions in a class and one in the next.
    """
    kind = (0, 0, 0, 1, 1, 1, 2, 2)
    ring = ({0: 3}, {1: 3}, {2: 3}, {0: 2, 1: 1}, {1: 2, 2: 1}, {2: 2, 0: 1})
    return [t for t in combinations(range(8), 3) if {k: [kind[p] for p in t].count(k) for k in {kind[p] for p in t}} in ring]


def _postings(found: DataFrame) -> DataFrame:
    """A row for each fingerprint and triple of positions."""
    byte = lambda p: F.shiftrightunsigned("bits", 8 * p).bitwiseAND(F.lit(255))
    keys = [
        F.lit(i) * F.lit(1 << 24) + byte(a) * F.lit(1 << 16) + byte(b) * F.lit(1 << 8) + byte(c)
        for i, (a, b, c) in enumerate(_triples())
    ]
    return found.select("first", "bits", F.explode(F.array(*keys)).alias("posting"))


def _link_lists(max_bits: int):
    def compare(group: pa.Table) -> pa.Table:
        first, inverse = np.unique(group["first"].to_numpy(), return_inverse=True)
        bits = group["bits"].to_numpy().view(np.uint64)
        lists = np.unique(
            np.stack([group[c].to_numpy().astype(np.int64) for c in ("posting", "low", "high")], 1), axis=0, return_inverse=True
        )[1].ravel()
        order = np.argsort(lists, kind="stable")
        bits, inverse, lists = bits[order], inverse[order], lists[order]
        left, right, held = [], [], 0
        at, step = np.arange(len(lists)), 0
        while len(at):
            step += 1
            at = at[at + step < len(lists)]
            at = at[lists[at] == lists[at + step]]
            differing = bits[at] ^ bits[at + step]
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            likely = shared >= 8 - max_bits
            close = at[likely][np.bitwise_count(differing[likely]) <= max_bits]
            left.append(inverse[close])
            right.append(inverse[close + step])
            held += len(close)
            if held > 1 << 21:  # keep one link for each node
                label = local_components(len(first), np.concatenate(left), np.concatenate(right))
                left, right, held = [np.arange(len(first))], [label], len(first)
        if not held:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        label = local_components(len(first), np.concatenate(left), np.concatenate(right))
        linked = label != np.arange(len(first))
        return pa.table({"a": first[linked], "b": first[label[linked]]})

    return compare


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``doc_id`` (an integer), ``bits`` and ``component_id``, the lowest id of the
    group.  Texts without words have fingerprint 0 and are compared like any other.  A
    row without an id gets the group of its fingerprint.  ``max_bits`` is at most 4.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4")
    found = cut_lineage(fingerprints(docs, words))
    distinct = found.groupBy("bits").agg(F.min("doc_id").alias("first"))
    postings = _postings(distinct.where("first is not null"))
    sizes = postings.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / LIST).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    tasks = (
        postings.join(sizes, "posting")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("posting", "first", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    bucket = F.pmod(F.xxhash64("posting", "low", "high"), F.lit(4 * bucket_count(docs))).alias("bucket")
    links = tasks.groupBy(bucket).applyInArrow(_link_lists(max_bits), "a long, b long")
    groups = components(links)
    named = distinct.join(groups, distinct["first"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "first").alias("component_id")
    )
    return found.join(named, "bits").select("doc_id", "bits", "component_id")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the group that it belongs to."""
    fingerprint = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return near_duplicates(docs).select("doc_id", fingerprint, "component_id")

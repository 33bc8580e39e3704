"""Document fingerprints from prefix polynomial hashes.

A polynomial hash of every prefix of a text, modulo two primes, gives the hash of any
span at once.  Two texts can so be compared span by span, and the longest stretch that
they share from given places is found by binary search.  A fingerprint keeps the hash of
the whole text and those of the spans from its beginning, and to its end, at multiples
of a power of two; two fingerprints locate their common ends in the same way.  It also
keeps the hashes of pieces throughout the text.  Pieces are cut where the hash of a few
characters is lowest around, so the same passage is cut alike wherever it lies.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .blocks import bucket_count

PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 69069069)
#: A fingerprint has up to twice as many spans from each end, and at least as many in texts of this length.
SPANS = 16
#: Cuts lie further apart than this power of four; texts have finer pieces up to about ``PIECES`` of them.
FINEST, PIECES = 1, 128
PIECE = np.dtype([("hash", ">u4"), ("size", ">u4")])
_powers: dict[tuple[int, int], np.ndarray] = {}


def _power(base: int, prime: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1), built by doubling."""
    found = _powers.get((base, prime), np.ones(1, np.uint64))
    while len(found) < n:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), prime)) % np.uint64(prime)])
    _powers[base, prime] = found
    return found


class PrefixHashes:
    """Hashes of any span of a text, counted in code points."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self._sums = []
        for base, prime in zip(BASES, PRIMES):
            sums = np.zeros(self.size + 1, np.uint64)
            terms = codes * _power(base, prime, self.size + 1)[: self.size] % np.uint64(prime)
            np.cumsum(terms, out=sums[1:])
            self._sums.append(sums % np.uint64(prime))

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes below 2**62, equal for equal spans wherever they lie."""
        out = np.zeros(len(start), np.uint64)
        for base, prime, sums in zip(BASES, PRIMES, self._sums):
            p = np.uint64(prime)
            back = _power(pow(base, -1, prime), prime, self.size + 1)[start]
            out = out << np.uint64(31) | (sums[end] + p - sums[start]) % p * back % p
        return out

    def span(self, start: int, end: int) -> int:
        return int(self.spans(np.array([start]), np.array([end]))[0])


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many code points the two texts share from ``i`` and ``j`` on."""
    low, high = 0, min(a.size - i, b.size - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, i + middle) == b.span(j, j + middle):
            low = middle
        else:
            high = middle - 1
    return low


def _step(size: int) -> int:
    return 1 << max(0, (size // SPANS).bit_length() - 1)


def _level(size: int) -> int:
    """Power of four that cuts a text of this size into fitting pieces."""
    level = FINEST
    while size > 2 * PIECES * 4**level:
        level += 1
    return level


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Lowest of each ``width`` neighbours, a power of two."""
    step = 1
    while step < width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return values


def cuts(text: str, level: int) -> list[np.ndarray]:
    """Places whose next 8 characters have the lowest hash within ``4**level`` places, the first of equal ones.

    Those that are lowest among each other within four times the distance follow, and so on up to a single one.
    """
    near = 4**level
    h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    for step, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0xD6E8FEB86659FD93)):
        if len(h) <= step:
            return [np.zeros(0, np.int64)]
        h = h[:-step] * np.uint64(factor) + h[step:]
        h ^= h >> np.uint64(29)
    h = h * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(1)
    edge = np.full(near, np.iinfo(np.uint64).max)
    lowest = _lowest(np.concatenate([edge, h, edge]), near)
    found = [np.flatnonzero((h < lowest[: len(h)]) & (h <= lowest[near + 1 :][: len(h)]))]
    while len(found[-1]) > 1:
        near, at = 4 * near, found[-1]
        rank = np.argsort(np.argsort(h[at], kind="stable"))
        lower = (rank < rank[:, None]) & (np.abs(at - at[:, None]) <= near)
        found.append(at[~lower.any(1)])
    return found


def _pieces(text: str, hashes: PrefixHashes) -> list[str]:
    ends = [np.concatenate([[0], c[c > 0], [hashes.size]]) for c in cuts(text, _level(hashes.size))]
    start, end = np.concatenate([e[:-1] for e in ends]), np.concatenate([e[1:] for e in ends])
    found = np.zeros(len(start), PIECE)
    found["hash"], found["size"] = hashes.spans(start, end) & np.uint64(0xFFFFFFFF), end - start
    return [part.tobytes().hex() for part in np.split(found, np.cumsum([len(e) - 1 for e in ends])[:-1])]


def fingerprint(text: str) -> str:
    """Length, and hashes of the whole text, its beginnings, its ends and its pieces, in hexadecimal.

    Pieces come in several sizes, each about four times the one before, so that texts of
    different lengths can be compared.
    """
    hashes = PrefixHashes(text)
    ends = np.arange(_step(hashes.size), hashes.size + 1, _step(hashes.size))
    none = np.zeros(len(ends), np.int64)
    heads, tails = hashes.spans(none, ends), hashes.spans(hashes.size - ends, none + hashes.size)
    short = lambda h: (h & np.uint64(0xFFFFFFFF)).astype(">u4").tobytes().hex()
    return "-".join([f"{hashes.size:x}", f"{hashes.span(0, hashes.size):016x}", short(heads), short(tails), *_pieces(text, hashes)])


def _in_common_pieces(n: int, pieces_a: list[str], m: int, pieces_b: list[str]) -> int:
    """Code points in pieces that both texts have, each as often as both have it."""
    level = max(_level(n), _level(m))
    counted = []
    for size, pieces in ((n, pieces_a), (m, pieces_b)):
        at = level - _level(size)
        # From a single cut on, larger sizes would give the same.
        own = np.frombuffer(bytes.fromhex(pieces[min(at, len(pieces) - 1)]), ">u8")
        counted.append(np.unique(own, return_counts=True))
    (a, times_a), (b, times_b) = counted
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    return int((np.minimum(times_a[i], times_b[j]) * (a[i] & np.uint64(0xFFFFFFFF)).astype(np.int64)).sum())


def likeness(a: str, b: str) -> float:
    """Share of the longer text, from 0 to 1, in common spans: pieces anywhere or, if they hold more, both ends."""
    if a == b:
        return 1.0
    (size_a, _, *ends_a), (size_b, _, *ends_b) = a.split("-"), b.split("-")
    ends_a, pieces_a, ends_b, pieces_b = ends_a[:2], ends_a[2:], ends_b[:2], ends_b[2:]
    n, m = int(size_a, 16), int(size_b, 16)
    step = max(_step(n), _step(m))
    shared = 0
    for x, y in zip(ends_a, ends_b):
        take = lambda s, size, k: s[8 * (k * step // _step(size) - 1) :][:8]
        low, high = 0, min(n, m) // step
        while low < high:
            middle = (low + high + 1) // 2
            if take(x, n, middle) == take(y, m, middle):
                low = middle
            else:
                high = middle - 1
        shared += low * step
    shared = max(shared, _in_common_pieces(n, pieces_a, m, pieces_b))
    # Different texts are never wholly alike, even when their common ends overlap.
    return min(shared, max(n, m) - 1, min(n, m)) / max(n, m, 1)


def with_next(docs: DataFrame, compare, fields: StructType) -> DataFrame:
    """Apply ``compare(ids, texts, next_texts)`` to documents beside the next one by falling id.

    The last document's next is the first.  Ranges of ids are handled separately; each
    also gets the first document of the range that follows.  Rows without an id come
    last, and rows with equal ids in the order of their texts.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = bucket_count(docs)
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)))
    cuts = [-float("inf"), *cuts, float("inf")]
    split = Bucketizer(splits=cuts if len(cuts) > 2 else [-float("inf"), 0.0, float("inf")], inputCol="key", outputCol="part")
    docs = split.transform(docs.withColumn("key", F.coalesce(F.col("doc_id").cast("double"), F.lit(-float("inf")))))
    docs = docs.withColumn("part", F.when(F.col("doc_id").isNull(), F.lit(-1)).otherwise(F.col("part").cast("int"))).drop("key")
    heads = sorted(docs.groupBy("part").agg(F.max("doc_id").alias("head")).collect(), reverse=True, key=lambda r: r.part)
    before = {h.part: heads[i - 1].part for i, h in enumerate(heads)}
    also = F.lit(None).cast("int")
    if heads:
        of = lambda values: F.create_map(*(F.lit(x) for pair in values.items() for x in pair))
        is_head = F.col("doc_id").eqNullSafe(F.element_at(of({h.part: h.head for h in heads}), F.col("part")))
        also = F.when(is_head, F.element_at(of(before), F.col("part")))
    places = F.array(
        F.struct(F.col("part").alias("to"), F.lit(False).alias("guest")), F.struct(also.alias("to"), F.lit(True).alias("guest"))
    )
    sent = docs.select("doc_id", "text", F.explode(places).alias("place")).where("place.to is not null")

    def handle(group: pa.Table) -> pa.Table:
        rows = list(zip(*(group[c].to_pylist() for c in ("guest", "doc_id", "text"))))
        rows.sort(key=lambda r: (r[0], r[1] is None, -(r[1] or 0), r[2]))
        own = [r for r in rows if not r[0]]
        following = [r[2] for r in rows[1 : len(own) + 1]]
        return compare([r[1] for r in own], [r[2] for r in own], following)

    return sent.select("doc_id", "text", "place.*").groupBy("to").applyInArrow(handle, fields)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint whole texts, and tell them from an edited version and from the next document.

    The edited text has its last third replaced by the beginning of the next document by
    falling id.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and ``near_edited`` and ``near_next``, the likeness of the
    fingerprint to that of the edited text and of the next document.  A NULL text counts
    as empty.  Equal texts have equal fingerprints.
    """

    def compare(ids: list, texts: list[str], following: list[str]) -> pa.Table:
        own = [fingerprint(t) for t in texts]
        after = own[1:] + [fingerprint(following[-1])] if own else []
        edited = [t[: len(t) - len(t) // 3] + f[: len(t) // 3] for t, f in zip(texts, following)]
        changed = [fingerprint(t) for t in edited]
        columns = [
            pa.array(ids, kind),
            pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited], pa.string()),
            pa.array(own, pa.string()),
            pa.array(changed, pa.string()),
            pa.array([likeness(a, b) for a, b in zip(own, changed)], pa.float64()),
            pa.array([likeness(a, b) for a, b in zip(own, after)], pa.float64()),
        ]
        return pa.table(columns, names=fields.names)

    fields = StructType([docs.schema["doc_id"]]).add("n_chars", "long")
    for name in ("edited_sha256", "fingerprint", "edited_fingerprint"):
        fields = fields.add(name, "string")
    fields = fields.add("near_edited", "double").add("near_next", "double")
    kind = pa.int32() if docs.schema["doc_id"].dataType.simpleString() == "int" else pa.int64()
    return with_next(docs, compare, fields)

"""Removal of long byte strings that occur more than once in a corpus.

Suffixes are sorted bucket by bucket instead of in one suffix array.  A difference
cover chooses about a tenth of all positions so that any two suffixes meet a chosen
position at the same distance.  The steps:

1. The strings that follow chosen positions are ranked, one bucket at a time.  Only
   surroundings of chosen positions whose string recurs can hold repeats.
2. Long ties are settled by these positions alone: where the whole surroundings of a
   chosen position recur, so does every suffix start in them.
3. The few suffixes left, at the ends of repeated passages, are sorted in buckets and
   compared over the full length.

Strings are compared by 64-bit fingerprints from prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from .blocks import (
    BLOCK,
    MAIL,
    MAIL_ARROW,
    REPLY,
    REPLY_ARROW,
    bucket_count,
    in_blocks,
    is_in,
    mail,
    mix,
    own_keys,
    recurring,
    repeated_keys,
    replies_of,
    reply,
    table,
    unpack,
)

#: Perfect difference sets: modulus, then positions whose differences give every remainder.
COVERS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}
#: Bytes that are worked on together; fingerprints and marks take some fifty times their room.
PIECE = 1 << 18
SHORT = np.dtype("<u4")
SAMPLES, SETTLED, SUFFIXES = 1, 2, 3
DUPLICATE, OPEN = 1, 2
AREA = np.dtype([("sample", "<u8"), ("area", "<u8"), ("start", "<u4"), ("size", "<u2"), ("state", "u1")])
_ONE = np.uint64(1)
_STEP = 0x9E3779B97F4A7C15


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + _ONE


_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, n: int) -> np.ndarray:
    if len(_powers.get(name, ())) < n:
        values = np.full(max(n, 2 * PIECE), base, np.uint64)
        values[0] = 1
        _powers[name] = np.multiply.accumulate(values)
    return _powers[name]


class Piece:
    """Neighbouring documents of a block as one array, with fingerprints of any span."""

    def __init__(self, rows: np.ndarray, texts: pa.LargeBinaryArray, at: int) -> None:
        self.rows, self.at = rows, at
        _, places, data = texts.buffers()
        places = np.frombuffer(places, np.int64)[texts.offset :][: len(texts) + 1]
        self.bytes = np.frombuffer(data or b"", np.uint8)[places[0] : places[-1]]
        self.starts, self.ends = places[:-1] - places[0], places[1:] - places[0]
        n = len(self.bytes)
        self._sums = np.zeros(n + 1, np.uint64)
        values = _byte_values()[self.bytes]
        values *= _power("up", _STEP, n + 1)[:n]
        np.cumsum(values, out=self._sums[1:])
        self._down = _power("down", pow(_STEP, -1, 1 << 64), n + 1)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start]) & ~_ONE

    def samples(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chosen positions with room for their string, its fingerprint, and their documents."""
        modulus, room = cover_of(length)
        places = np.arange(0, len(self.bytes), modulus)[:, None] + np.array(COVERS[modulus])
        places = places.ravel()
        places = places[places + room <= len(self.bytes)]
        doc = np.searchsorted(self.ends, places, side="right")
        fits = places + room <= self.ends[doc]
        places, doc = places[fits], doc[fits]
        return places, self.spans(places, places + room), doc


def cover_of(length: int) -> tuple[int, int]:
    """The modulus for a string length, and how many bytes after a chosen position both strings share."""
    fitting = [m for m in COVERS if 2 * m <= length]
    if not fitting:
        raise ValueError(f"length must be at least {2 * min(COVERS)}")
    return max(fitting), length - max(fitting) + 1


def pieces(docs: pa.Table, id_column: str, text_column: str) -> Iterator[Piece]:
    """The documents of a block, always in the same order, about ``PIECE`` bytes at a time.

    Texts stay in Arrow's buffers: as Python objects they would fill a worker several times over.
    """
    texts = docs[text_column].cast(pa.large_binary()).fill_null(b"").combine_chunks()
    keys = pa.table({"id": docs[id_column], "text": texts})
    order = pc.sort_indices(keys, [("id", "ascending"), ("text", "ascending")]).to_numpy()
    ends = np.cumsum(pc.binary_length(texts).to_numpy()[order])
    first, at = 0, 0
    while first < len(order):
        last = min(int(np.searchsorted(ends, at + PIECE)) + 1, len(order))
        yield Piece(order[first:last], texts.take(pa.array(order[first:last])), at)
        first, at = last, int(ends[last - 1])


def _areas(piece: Piece, known: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Surroundings of chosen positions whose string recurs: those to compare, and those settled here.

    Of equal surroundings in this piece one goes on for comparison; all of them are repeats.
    """
    modulus, _ = cover_of(length)
    places, prints, doc = piece.samples(length)
    hot = is_in(prints, known)
    places, prints, doc = places[hot], prints[hot], doc[hot]
    start = np.maximum(piece.starts[doc], places - modulus + 1)
    end = np.minimum(piece.ends[doc], places + length)
    wide = end - start >= length
    start, end, prints = start[wide], end[wide], prints[wide]
    found = np.zeros(len(start), AREA)
    if not len(found):
        return found, found
    found["sample"], found["area"] = prints, piece.spans(start, end)
    found["start"], found["size"] = start + piece.at, end - start
    found = found[np.lexsort((found["start"], found["area"], found["sample"]))]
    same = (found["sample"][1:] == found["sample"][:-1]) & (found["area"][1:] == found["area"][:-1])
    # A short document gives the same surroundings for several positions: it may repeat within itself.
    again = np.concatenate([[False], same & (found["start"][1:] == found["start"][:-1])])
    inner = found[again]
    inner["state"] = OPEN
    compare, settled = _one_of_each(found[~again])
    return compare, np.concatenate([settled, inner])


def _one_of_each(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One of equal surroundings each, and the others; those that have equals are marked as repeats."""
    if not len(found):
        return found, found
    found = found[np.lexsort((found["start"], found["area"], found["sample"]))]
    same = (found["sample"][1:] == found["sample"][:-1]) & (found["area"][1:] == found["area"][:-1])
    before, after = np.concatenate([[False], same]), np.concatenate([same, [False]])
    found["state"][before | after] = DUPLICATE
    return found[~before], found[before]


def _settle_areas(sent: DataFrame, buckets: int) -> DataFrame:
    """Mark surroundings that recur as repeats, and leave open what differs beside the same string."""

    def sort_bucket(group: pa.Table) -> pa.Table:
        blocks = group[BLOCK].to_numpy()
        found, row = unpack(group["data"], AREA)
        if group["dest"][0].as_py() < buckets:
            # In a fixed order, as the areas left open are asked for twice.
            order = np.lexsort((found["start"], blocks[row], found["area"], found["sample"]))
            found, row = found[order], row[order]
            new_sample = np.concatenate([[True], found["sample"][1:] != found["sample"][:-1]])
            new_area = new_sample | np.concatenate([[True], found["area"][1:] != found["area"][:-1]])
            area, sample = np.cumsum(new_area) - 1, np.cumsum(new_sample) - 1
            twice = (np.bincount(area) > 1) | (np.bincount(area, found["state"]) > 0)
            alone = np.bincount(sample, ~twice[area]) > 0
            several = np.bincount(sample, new_area) > 1
            found["state"] = twice[area] * DUPLICATE + ((alone & several)[sample] & new_area) * OPEN
            keep = found["state"] > 0
            found, row = found[keep], row[keep]
        owner = blocks[row]
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
        cuts = np.flatnonzero(owner[1:] != owner[:-1]) + 1
        slim = found[["start", "size", "state"]].astype(PLACE)
        rows = [
            reply(int(owner[a]), SETTLED, slim[a:b])
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(slim)])
            if b > a
        ]
        return table(rows, REPLY_ARROW)

    return sent.groupBy("dest").applyInArrow(sort_bucket, REPLY)


PLACE = np.dtype([("start", "<u4"), ("size", "<u2"), ("state", "u1")])


def _marked(piece: Piece, places: np.ndarray, state: int, less: int) -> np.ndarray:
    """Positions of the piece inside places with this state, each place cut short by ``less``."""
    n = len(piece.bytes)
    mine = places[(places["state"] & state > 0) & (places["start"] >= piece.at) & (places["start"] < piece.at + n)]
    start = mine["start"].astype(np.int64) - piece.at
    return _cover(start, start + mine["size"] - less, n)


def _cover(start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    change = np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def _within(marks: np.ndarray, piece: Piece) -> np.ndarray:
    """How many positions of each document are marked."""
    before = np.concatenate([[0], np.cumsum(marks)])
    return before[piece.ends] - before[piece.starts]


def _open_suffixes(piece: Piece, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(_marked(piece, places, OPEN, length - 1))
    return starts, piece.spans(starts, starts + length)


def remove_repeats(
    docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text", as_text: bool = False
) -> DataFrame:
    """Drop each byte covered by a ``length``-byte string that also starts anywhere else.

    Works on the UTF-8 bytes of whole texts; strings never cross documents and are
    judged on the input, not on what is left.  All copies go, the first one too.
    Returns the input columns with ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept``, the remaining bytes, or with ``as_text`` the whole
    characters among them; input columns of these names are replaced.  A NULL text counts as empty; an empty table gives an empty result.
    Rows that are equal in every column are documents of their own.
    """
    added = {"n_bytes": LongType(), "n_removed": LongType(), "n_spans": LongType(), "kept": StringType() if as_text else BinaryType()}
    docs = docs.drop(*added)
    buckets = bucket_count(docs)
    blocks = in_blocks(docs, id_column, buckets).groupBy(BLOCK)

    def sample_keys(group: pa.Table) -> np.ndarray:
        return own_keys([piece.samples(length)[1] for piece in pieces(group, id_column, text_column)])

    def suffix_keys(group: pa.Table, places: np.ndarray) -> np.ndarray:
        return own_keys([_open_suffixes(p, places, length)[1] for p in pieces(group, id_column, text_column)])

    def send_samples(group: pa.Table) -> pa.Table:
        keys = sample_keys(group)
        # Half of each key will do beside its bucket: a chance match only means one more area to compare.
        return table([*mail(group[BLOCK][0].as_py(), keys, keys.astype(SHORT), buckets)], MAIL_ARROW)

    def send_areas(group: pa.Table, replies: pa.Table) -> pa.Table:
        if group.num_rows == 0 or replies.num_rows == 0:
            return table([], MAIL_ARROW)
        block, known = group[BLOCK][0].as_py(), recurring(sample_keys(group), replies, SAMPLES)
        found = [_areas(piece, known, length) for piece in pieces(group, id_column, text_column)]
        compare, others = _one_of_each(np.concatenate([compare for compare, _ in found]))
        settled = np.concatenate([others, *[settled for _, settled in found]])
        rows = [*mail(block, compare["sample"], compare, buckets)]
        if len(settled):
            rows.append({"dest": buckets + block, BLOCK: block, "data": settled.tobytes()})
        return table(rows, MAIL_ARROW)

    def send_suffixes(group: pa.Table, replies: pa.Table) -> pa.Table:
        if group.num_rows == 0 or replies.num_rows == 0:
            return table([], MAIL_ARROW)
        keys = suffix_keys(group, replies_of(replies, SETTLED, PLACE))
        return table([*mail(group[BLOCK][0].as_py(), keys, keys, buckets)], MAIL_ARROW)

    fields = StructType([*docs.schema.fields])
    for name, kind in added.items():
        fields = fields.add(name, kind)

    def cut(group: pa.Table, replies: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        places, done = replies_of(replies, SETTLED, PLACE), []
        known = recurring(suffix_keys(group, places), replies, SUFFIXES) if group.num_rows else None
        for piece in pieces(group, id_column, text_column) if group.num_rows else ():
            gone = _marked(piece, places, DUPLICATE, 0)
            starts, keys = _open_suffixes(piece, places, length)
            starts = starts[is_in(keys, known)]
            gone |= _cover(starts, starts + length, len(gone))
            done.append(without(group.take(pa.array(piece.rows)), piece, gone))
        return pa.concat_tables(done) if done else pa.Table.from_pylist([], schema=to_arrow_schema(fields))

    def without(rows: pa.Table, piece: Piece, gone: np.ndarray) -> pa.Table:
        """The documents of a piece with what is left of their bytes."""
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        filled = piece.starts[piece.starts < piece.ends]
        begins[filled] = gone[filled]
        removed, spans = (_within(marks, piece) for marks in (gone, begins))
        sizes = piece.ends - piece.starts
        ends = np.concatenate([[0], np.cumsum(sizes - removed)])
        kept = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(piece.bytes[~gone])])
        if as_text:
            kept = pa.array([k.as_py().decode("utf-8", "ignore") for k in kept], pa.string())
        columns = [pa.array(sizes), pa.array(removed), pa.array(spans), kept if as_text else kept.cast(pa.binary())]
        rows = rows.drop_columns([BLOCK])
        return pa.table([*rows.columns, *columns], [*rows.column_names, *added])

    def with_replies(replies: DataFrame):
        return blocks.cogroup(replies.groupBy(BLOCK))

    samples = repeated_keys(blocks.applyInArrow(send_samples, MAIL), SAMPLES, SHORT)
    settled = _settle_areas(with_replies(samples).applyInArrow(send_areas, MAIL), buckets)
    suffixes = repeated_keys(with_replies(settled).applyInArrow(send_suffixes, MAIL), SUFFIXES)
    return with_replies(settled.unionByName(suffixes)).applyInArrow(cut, fields)


def kept_digest(docs: DataFrame, length: int = 200) -> DataFrame:
    """Per document: sizes before and after the removal, and the SHA-256 of the remaining bytes."""
    return remove_repeats(docs.select("doc_id", "text"), length).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )

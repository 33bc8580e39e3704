"""Packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut.  The pieces are dealt at random into shares,
and each share fills one sequence after another with minimum slack: the longest piece
left goes first, and a subset-sum search over the lengths still available, with one bit
per reachable sum, finds the combination that fills the rest best.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .tokens import share_tokenizer, split_words, word_table

#: Pieces packed together.  Each share leaves a few sequences unfilled at its end.
SHARE = 1 << 14


def _packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def cut_pieces(docs: DataFrame, path: str, size: int, end_token: int, carry: Sequence[str] = ()) -> DataFrame:
    """Token ranges of at most ``size`` tokens, with a checksum of their ids and the document's columns in ``carry``."""
    shared = share_tokenizer(docs.sparkSession, path)
    end = _packed_ids([end_token])
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *carry]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_table(shared, _packed_ids).__getitem__
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(batch.column("text")):
                data = b"".join(map(ids, split_words(text.as_py() or ""))) + end
                for piece, at in enumerate(range(0, len(data), 4 * size)):
                    part = data[at : at + 4 * size]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, *rest = (pa.array(c) for c in zip(*rows)) if rows else [pa.array([], pa.int64())] * 5
            rest += [batch.column(c).take(row) for c in carry]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(row), piece.cast(pa.int32()), *rest], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    carried = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    return docs.select("doc_id", "text", *carry).mapInArrow(
        read, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long{carried}"
    )


def fullest(counts: dict[int, int], lengths: list[int], room: int) -> list[tuple[int, int]]:
    """Lengths, and how many of each, with the largest sum that fits into ``room``.

    ``lengths`` are those available, longest first.
    """
    reach, inside, steps = 1, (1 << (room + 1)) - 1, []
    for length in lengths:
        left, many = min(counts[length], room // length), 1
        while left > 0 and not reach >> room:
            take = min(many, left)
            steps.append((reach, length, take))
            reach |= (reach << length * take) & inside
            left, many = left - take, 2 * many
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, []
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            used.append((length, take))
            total -= length * take
    return used


def pack_lengths(lengths: list[int], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, sequences counted from 0."""
    order = sorted(range(len(lengths)), key=lengths.__getitem__)
    waiting: dict[int, list[int]] = {}
    for i in order:
        waiting.setdefault(lengths[i], []).append(i)
    counts = {n: len(w) for n, w in waiting.items()}
    available = sorted(counts, reverse=True)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while available:
        longest = available[0]
        counts[longest] -= 1
        room = size - longest
        chosen = [(longest, 1)]
        if room >= available[-1]:
            chosen += fullest(counts, [n for n in available if n <= room and counts[n]], room)
        at = 0
        for k, (length, take) in enumerate(chosen):
            counts[length] -= take if k else 0
            for _ in range(take):
                i = waiting[length].pop()
                sequence[i], offset[i] = number, at
                at += length
        if any(not counts[length] for length, _ in chosen):
            available = [n for n in available if counts[n]]
        number += 1
    return sequence, offset


def pack_documents(
    docs: DataFrame, path: str, size: int = 4096, end_token: int = 1, apart: str | None = None
) -> DataFrame:
    """Place every document, as the tokenizer in ``path`` reads it, into sequences of ``size`` tokens.

    ``end_token`` follows each document, so an empty or NULL text takes one token.
    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (checksum of its little-endian 32-bit
    ids), ``sequence_id`` and ``offset`` (its place there, without gaps from 0).
    Documents that differ in the column ``apart`` share no sequence; it should have few values, such as languages.
    """
    by = [apart] if apart else []
    pieces = cut_lineage(cut_pieces(docs, path, size, end_token, by))
    key, share, first = F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(None).cast("long"), 0
    for row in sorted(pieces.groupBy(*by).count().collect(), key=str):
        shares = max(1, round(row["count"] / SHARE))
        own = F.pmod(key, F.lit(shares)) + F.lit(first)
        share = F.when(F.col(apart).eqNullSafe(F.lit(row[apart])), own).otherwise(share) if apart else own
        first += shares

    def pack(group: pa.Table) -> pa.Table:
        sequence, offset = pack_lengths(group["length"].to_pylist(), size)
        sequence += group["share"][0].as_py() << 32
        return group.drop_columns(["share"]).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset)
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        pieces.withColumn("share", share)
        .drop(*by)
        .groupBy("share")
        .applyInArrow(
            pack,
            f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
        )
    )

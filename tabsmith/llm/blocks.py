"""Exchange of packed keys between blocks of documents and buckets of keys.

Several operators ask a question about very many small items, such as "does this
200-byte string occur anywhere else?".  One Spark row per item would be costly, so
each block of documents sends its distinct keys, sorted and packed, to key buckets.
A bucket sees all copies of its keys, each at most once per block however
often a document repeats it, and answers every block that asked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "__block"
MAIL = f"dest int, {BLOCK} int, data binary"
REPLY = f"{BLOCK} int, kind int, source int, data binary"
KEYS = np.dtype("<u8")
_ONE = np.uint64(1)
_HALF = np.uint64(32)


def bucket_count(df: DataFrame) -> int:
    """Blocks and buckets: one for each shuffle partition, as every block writes to every bucket."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def in_blocks(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Add the block of each row, from a hash of its key."""
    return df.withColumn(BLOCK, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their high bits can choose a bucket."""
    h = (h ^ (h >> _HALF)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> _HALF)


def mail(block: int, keys: np.ndarray, data: np.ndarray, buckets: int) -> Iterator[dict]:
    """Rows that carry ``data``, ordered by ``keys``, to the buckets of the keys."""
    if len(keys) == 0:
        return
    dest = ((keys >> _HALF) * np.uint64(buckets)) >> _HALF
    cuts = np.flatnonzero(dest[1:] != dest[:-1]) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
        yield {"dest": int(dest[a]), BLOCK: block, "data": data[a:b].tobytes()}


def table(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=schema)


MAIL_ARROW = pa.schema([("dest", pa.int32()), (BLOCK, pa.int32()), ("data", pa.binary())])
REPLY_ARROW = pa.schema([(BLOCK, pa.int32()), ("kind", pa.int32()), ("source", pa.int32()), ("data", pa.binary())])


def unpack(column: pa.ChunkedArray, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All packed items of a column, and the row that each came from."""
    parts = [np.frombuffer(b, dtype) for b in column.to_pylist()]
    if not parts:
        return np.zeros(0, dtype), np.zeros(0, np.int64)
    return np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def own_keys(keys: list[np.ndarray]) -> np.ndarray:
    """Distinct keys of a block in order; the lowest bit tells that a key came more than once."""
    if not keys:
        return np.zeros(0, KEYS)
    # Sorted in place, as a block has millions of keys.
    found = np.concatenate(keys)
    found &= ~_ONE
    found.sort()
    same = found[1:] == found[:-1]
    first = np.concatenate([np.ones(len(found[:1]), bool), ~same])
    return found[first] | np.concatenate([same, np.zeros(len(found[:1]), bool)])[first]


def repeated_keys(sent: DataFrame, kind: int, dtype: np.dtype = KEYS) -> DataFrame:
    """Tell each block which of its keys occur more than once over all blocks.

    The answer has a flag for each key, in the order in which they were sent.
    """

    def sort_bucket(group: pa.Table) -> pa.Table:
        keys, row = unpack(group["data"], dtype)
        base, run = np.unique(keys >> 1, return_inverse=True)
        hot = (np.bincount(run) > 1) | (np.bincount(run, keys & 1) > 0)
        answers = np.split(hot[run], np.cumsum(np.bincount(row, minlength=group.num_rows))[:-1])
        dest = group["dest"][0].as_py()
        blocks = group[BLOCK].to_pylist()
        return table([reply(b, kind, a, dest) for b, a in zip(blocks, answers)], REPLY_ARROW)

    return sent.groupBy("dest").applyInArrow(sort_bucket, REPLY)


def reply(block: int, kind: int, data: np.ndarray, source: int = 0) -> dict:
    return {BLOCK: block, "kind": kind, "source": source, "data": data.tobytes()}


def replies_of(group: pa.Table, kind: int, dtype: np.dtype) -> np.ndarray:
    """Everything of a kind that buckets answered to a block, in the order of the buckets."""
    rows = sorted((r for r in group.select(["kind", "source", "data"]).to_pylist() if r["kind"] == kind), key=lambda r: r["source"])
    return np.concatenate([np.frombuffer(r["data"], dtype) for r in rows]) if rows else np.zeros(0, dtype)


def recurring(keys: np.ndarray, replies: pa.Table, kind: int) -> np.ndarray:
    """Those of a block's own keys that occur more than once over all blocks."""
    return keys[replies_of(replies, kind, np.dtype(bool))] & ~_ONE


def is_in(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys occur in the sorted array ``known``."""
    if len(known) == 0:
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return known[at] == keys

"""Seeded hashing: the source of every random choice in the library.

A split, shuffle or sample decided by ``seeded_hash(seed, key)`` depends only on
the seed and the row key, never on partitioning, task order or retries, so a
recomputed partition after an executor loss makes the same choices.

The hash is the first 15 hex digits of ``md5('<seed>:<key>')`` read as a
non-negative 60-bit integer; the same value is easy to state in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(seed: int | str, key: str | Column, *more: str | Column) -> Column:
    """60-bit hash of ``'<seed>:<key>[:<more>...]'`` as a bigint."""
    parts = [F.lit(f"{seed}:")]
    for i, k in enumerate((key, *more)):
        if i:
            parts.append(F.lit(":"))
        parts.append((F.col(k) if isinstance(k, str) else k).cast("string"))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def hash_bucket(h: Column, bits: int) -> Column:
    """The top ``bits`` bits of a seeded hash: order-preserving buckets."""
    return F.shiftright(h, HASH_BITS - bits)

"""Numeric feature and label transforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_bucket(c: str | Column, width: int) -> Column:
    """Whole buckets of ``width``, rounding towards minus infinity (-1 // 30 = -1)."""
    return F.floor(_col(c) / F.lit(width)).cast("bigint")


def product_feature(a: str | Column, b: str | Column) -> Column:
    """``a * b`` in double; NULL when either side is NULL."""
    return _col(a).cast("double") * _col(b).cast("double")


def category_cross(a: str | Column, b: str | Column, base: int = 10) -> Column:
    """Combine two integer codes as ``a * base + b``; collides once ``b`` reaches base."""
    return _col(a) * F.lit(base) + _col(b)


def log_target(c: str | Column) -> Column:
    """Move a price to log space, ``ln(1 + x)``."""
    return F.log1p(_col(c))


def restore_target(c: str | Column) -> Column:
    """Move a log-space value back to the price scale, ``exp(x) - 1``."""
    return F.expm1(_col(c))


def smooth_labels(c: str | Column, low: float = 0.02, high: float = 0.95) -> Column:
    """Soften hard pair labels: 0 becomes ``low``, 1 becomes ``high``."""
    x = _col(c)
    return F.when(x == 0, F.lit(low)).when(x == 1, F.lit(high)).otherwise(x.cast("double"))


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into NULL so that comparisons and aggregates skip it."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def blend_log_space(columns: list[str | Column]) -> Column:
    """Average log-space predictions equally, then move the mean to the price scale once.

    ``ln 2`` and ``ln 8`` blend to 3, not to the mean price 4.
    """
    cols = [_col(c) for c in columns]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return F.expm1(total / F.lit(float(len(cols))))

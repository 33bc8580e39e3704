"""Dense vector expressions over ``array<float|double>`` columns, in double.

These are Spark higher-order functions (``aggregate``, ``zip_with``,
``transform``), so they run in the JVM without a Python worker.  The bulk
text-by-rule scoring in ``operators.matching`` uses an Arrow-batched matrix
product instead, because there the work is a dense matrix multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: str | Column, b: str | Column) -> Column:
    """Sum of element-wise products, accumulated in double."""
    prods = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + x)


def sum_squares(a: str | Column) -> Column:
    return F.aggregate(_col(a), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def norm(a: str | Column) -> Column:
    """Euclidean length in double."""
    return F.sqrt(sum_squares(a))


def cosine(a: str | Column, b: str | Column) -> Column:
    """``dot(a, b) / (|a| |b|)``; NULL when either vector is NULL or all zero."""
    na, nb = norm(a), norm(b)
    return F.when((na > 0) & (nb > 0), dot(a, b) / (na * nb))


def scale_array(a: str | Column, factor: Column) -> Column:
    return F.transform(_col(a), lambda x: x.cast("double") * factor)


def with_unit_vector(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: ``col`` divided by its length; zero vectors stay zero, NULL stays NULL.

    The length is computed once into its own column before the ``transform`` so
    it is not re-evaluated for every element.
    """
    n = "__norm"
    return (
        df.withColumn(n, norm(col))
        .withColumn(
            out,
            F.when(
                F.col(col).isNotNull(),
                F.when(
                    F.col(n) > 0, F.transform(F.col(col), lambda x: x.cast("double") / F.col(n))
                ).otherwise(F.transform(F.col(col), lambda x: F.lit(0.0))),
            ),
        )
        .drop(n)
    )


def elementwise_sum(arrays: Column) -> Column:
    """Element-wise sum of an array of equal-length arrays, in double."""
    first = F.element_at(arrays, 1)
    zero = F.transform(first, lambda x: x.cast("double") * F.lit(0.0))
    return F.aggregate(
        arrays, zero, lambda acc, v: F.zip_with(acc, v, lambda p, q: p + q.cast("double"))
    )


def elementwise_max(arrays: Column) -> Column:
    """Element-wise maximum of an array of equal-length arrays, in double."""
    first = F.transform(F.element_at(arrays, 1), lambda x: x.cast("double"))
    return F.aggregate(
        arrays, first, lambda acc, v: F.zip_with(acc, v, lambda p, q: F.greatest(p, q.cast("double")))
    )

"""Text embeddings: a caller-supplied encoder, or a lexical default in Spark SQL.

A real encoder (a sentence-embedding model, an ONNX graph, ...) runs through
``predict_batch_udf``: Arrow batches of texts go to Python workers, the model
is built once per worker and reused across batches.

Without one, ``hashed_ngram_vectors`` gives a lexical vector per text with
built-in functions only: tokens and adjacent-token bigrams are hashed into
``dim`` buckets and counted, then scaled to unit length.  It captures shared
wording, not meaning, so its similarities are not comparable with those of a
trained encoder.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..functions.text import text_tokens


def encode_with(
    df: DataFrame,
    text: str,
    make_encoder: Callable[[], Callable[[np.ndarray], np.ndarray]],
    out: str = "embedding",
    batch_size: int = 64,
) -> DataFrame:
    """Embed ``text`` with a caller's encoder, in Arrow batches of ``batch_size``.

    ``make_encoder()`` is called once per Python worker and must return a
    function mapping an array of texts to a 2-d array of vectors.
    """
    encode = predict_batch_udf(make_encoder, return_type=ArrayType(DoubleType()), batch_size=batch_size)
    return df.withColumn(out, encode(F.col(text)))


def hashed_ngram_vectors(df: DataFrame, key: str, text: str, dim: int = 64, out: str = "embedding") -> DataFrame:
    """Unit-length hashed counts of tokens and token bigrams, one vector per key.

    Texts without tokens get a zero vector.  The whole text is read: every
    token and adjacent pair counts, with no model-input length cut.  Counts are
    combined per (key, bucket) map-side before one grouped aggregate per key.
    """
    toks = df.select(key, text_tokens(text, max_tokens=None).alias("__t"))
    grams = toks.select(
        key,
        F.explode(
            F.concat(
                F.col("__t"),
                F.transform(
                    F.arrays_zip(F.slice("__t", 1, F.greatest(F.size("__t") - 1, F.lit(0))), F.slice("__t", 2, 1 << 30)),
                    lambda z: F.concat(z.getField("0"), F.lit("\u0001"), z.getField("1")),
                ),
            )
        ).alias("__g"),
    )
    buckets = grams.select(key, F.pmod(F.xxhash64("__g"), F.lit(dim)).cast("int").alias("__b"))
    counts = buckets.groupBy(key, "__b").agg(F.count(F.lit(1)).cast("double").alias("__c"))
    per_key = counts.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("__b", "__c"))).alias("__m"))
    vec = per_key.select(
        key, F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), lambda i: F.coalesce(F.col("__m")[i], F.lit(0.0))).alias("__v")
    )
    norm = F.sqrt(F.aggregate("__v", F.lit(0.0), lambda a, x: a + x * x))
    unit = vec.select(key, F.transform("__v", lambda x: x / norm).alias(out))
    zero = F.array_repeat(F.lit(0.0), dim)
    return df.select(key).join(unit, key, "left").withColumn(out, F.coalesce(F.col(out), zero))


def pool_vectors(tokens: DataFrame, key: str, vector: str) -> DataFrame:
    """Pool token vectors per ``key``: ``n`` token rows, element-wise ``sqrt_pooled``
    (sum / sqrt(n)), ``mean_pooled`` (sum / n) and ``max_pooled``, in double.

    Each vector is exploded to (key, position, value) and summed and maximised
    per (key, position) with map-side partial aggregation, so a key holding
    most token rows is combined before the shuffle.  Only the per-position
    results (bounded by the vector width) are regrouped into one array per key.
    NULL vectors count as tokens but add nothing.
    """
    counts = tokens.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    cells = tokens.where(F.col(vector).isNotNull()).select(key, F.posexplode(vector).alias("__i", "__x"))
    per_pos = cells.groupBy(key, "__i").agg(
        F.sum(F.col("__x").cast("double")).alias("__s"), F.max(F.col("__x").cast("double")).alias("__m")
    )
    per_key = per_pos.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("__i", "__s", "__m"))).alias("__p"))
    n = F.col("n").cast("double")
    return counts.join(per_key, key, "left").select(
        key,
        "n",
        F.transform("__p", lambda p: p["__s"] / F.sqrt(n)).alias("sqrt_pooled"),
        F.transform("__p", lambda p: p["__s"] / n).alias("mean_pooled"),
        F.transform("__p", lambda p: p["__m"]).alias("max_pooled"),
    )

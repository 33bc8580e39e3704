"""Column-level operators: drops, casts, flags, constant fills, packing, assembly."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL_KEY = "tabsmith_categorical"


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove columns; names the table lacks are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def cast_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast keys and codes to text: integers become plain decimal text, NULL stays NULL."""
    return df.withColumns({c: F.col(c).cast("string") for c in columns})


def mark_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mark columns as nominal in their metadata without changing any value.

    :func:`assemble_features` carries the marks over to the vector, where tree training
    reads them: marked features hold whole codes from 0 and are split by sets of codes.
    """
    out = df
    for c in columns:
        meta = dict(out.schema[c].metadata)
        meta[CATEGORICAL_KEY] = True
        out = out.withMetadata(c, meta)
    return out


def categorical_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.metadata.get(CATEGORICAL_KEY)]


def missing_flag(df: DataFrame, columns: Sequence[str], suffix: str = "_isnull") -> DataFrame:
    """Add ``<column>_isnull``; take it before any filling."""
    return df.withColumns({c + suffix: F.col(c).isNull() for c in columns})


def fill_constant(df: DataFrame, values: dict[str, Any]) -> DataFrame:
    """Replace NULLs with a constant per column (a number, a text or a date)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items()})


def pack_training_rows(
    df: DataFrame,
    category_columns: Sequence[str],
    numeric_columns: Sequence[str],
    label_columns: Sequence[str],
) -> DataFrame:
    """Pack a row into ``category_data`` (bigint), ``num_data`` and ``labels`` (float) arrays.

    A table without the label columns gives NULL ``labels``.
    """
    has_labels = all(c in df.columns for c in label_columns)
    labels = (
        F.array(*[F.col(c).cast("float") for c in label_columns])
        if has_labels
        else F.lit(None).cast("array<float>")
    )
    return df.withColumns(
        {
            "category_data": F.array(*[F.col(c).cast("bigint") for c in category_columns]),
            "num_data": F.array(*[F.col(c).cast("float") for c in numeric_columns]),
            "labels": labels,
        }
    )


def assemble_features(
    df: DataFrame,
    features: Sequence[str],
    label: str | None = None,
    out: str = "features",
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Pack feature columns (as double) into one vector column.

    Categorical positions are those in ``categorical`` plus any column marked
    by :func:`mark_categorical`; they are recorded in the vector's metadata
    under ``tabsmith_categorical`` as a list of positions.  NULLs must be
    filled first (the assembler rejects them).
    """
    marked = set(categorical) | set(categorical_columns(df))
    cast = df.withColumns({f"__f_{c}": F.col(c).cast("double") for c in features})
    assembled = VectorAssembler(
        inputCols=[f"__f_{c}" for c in features], outputCol=out, handleInvalid="error"
    ).transform(cast)
    positions = [i for i, c in enumerate(features) if c in marked]
    meta = dict(assembled.schema[out].metadata)
    meta[CATEGORICAL_KEY] = positions
    meta["tabsmith_features"] = list(features)
    res = assembled.drop(*[f"__f_{c}" for c in features]).withMetadata(out, meta)
    if label is not None and label != "label":
        res = res.withColumn("label", F.col(label))
    return res


def explode_features(df: DataFrame, features_col: str = "features", keep: Sequence[str] = ()) -> DataFrame:
    """One row per vector position: ``position``, ``value`` and ``categorical``."""
    positions = df.schema[features_col].metadata.get(CATEGORICAL_KEY, [])
    arr = vector_to_array(F.col(features_col))
    return df.select(*keep, F.posexplode(arr).alias("position", "value")).withColumn(
        "categorical", F.col("position").isin(positions) if positions else F.lit(False)
    )

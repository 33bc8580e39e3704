"""Headed CSV files, fitted state tables and saved models.

CSV output keeps text exactly: fields are quoted when needed with doubled
quotes, embedded line breaks survive (reads use ``multiLine``), leading and
trailing spaces are not trimmed, NULL is written as an empty field and an
empty text as ``""``.  Files are written by every task in parallel; nothing is
coalesced into one partition.
"""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as comma-separated files with a header line."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)
    return path


# Read-side stand-in for a quoted empty field; Spark would otherwise read it as NULL.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headed CSV with an explicit schema (no inference).

    An unquoted empty field is NULL and a quoted empty field (``""``) is the
    empty text, so both survive a write and read.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType

    df = (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY_MARK)
        .schema(schema)
        .csv(path)
    )
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)) for c in text_cols}
    )


def save_state(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Save fitted state (statistics, vocabularies, scalers) as a Parquet table."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def load_state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def save_model(model, path: str) -> str:
    model.write().save(path)
    return path


def load_gbt_model(path: str) -> GBTRegressionModel:
    return GBTRegressionModel.load(path)


def write_rule_predictions(df: DataFrame, path: str, rule: str = "rule_id") -> str:
    """Prediction file: a rejected text (NULL rule) is written with an empty rule field."""
    return write_csv(df, path)


def write_rule_validation(df: DataFrame, path: str, predicted: str = "predict_rule_id", rejected: str = "-1") -> str:
    """Validation file: a rejected text is written with the rule id ``-1``."""
    from pyspark.sql import functions as F

    return write_csv(df.withColumn(predicted, F.coalesce(F.col(predicted), F.lit(rejected))), path)

"""Small helpers shared by the jobs: output folders, materialisation, reports."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_dir

log = logging.getLogger("tabsmith")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job``."""
    return fresh_dir(spark, job)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table.

    Jobs that train models or write several files return their result this
    way, so collecting the result does not run the pipeline a second time.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def report(df: DataFrame, path: str, name: str) -> list[dict]:
    """Save a small metrics table next to the job output and log it.

    Metric tables have a handful of rows (one per fold or model), so they
    are read back to the driver for the log line.
    """
    df.write.mode("errorifexists").parquet(path)
    rows = [r.asDict() for r in df.sparkSession.read.parquet(path).collect()]
    log.info("%s: %s", name, json.dumps(rows, default=str))
    return rows

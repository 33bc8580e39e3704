"""Category statistics that follow a folder of export files as they arrive.

Row counts and sums can be merged, so a new file costs one pass over that file and the
earlier listings are never read again.  A micro-batch adds its sums to the state that the
batch before it left, and writes the new state to a folder named after its own number.  A
batch that runs again after a failure starts from the same earlier state and overwrites its own
folder, so it counts nothing twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates, numeric
from ..sources.export import read_export

KEYS = ["neighbourhood_group", "room_type", "region_1_id", "region_2_id", "region_3_id", "last_review_year"]
#: Columns of an export file that the statistics need, with their types.
EXPORT = """neighbourhood_group bigint, room_type bigint, region_1_id bigint, region_2_id bigint, region_3_id bigint,
last_review string, target double"""
#: What identifies a delivered file within its path: the ``file_id=...`` folder it lies in.
FILE_ID = r"file_id=([^/]+)"
#: State before the first file.
BASE = -1

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def listing_sums(listings: DataFrame) -> DataFrame:
    """``column_name``, ``value``, ``rows``, ``priced`` and ``target_sum``, the sum of the log prices.

    Rows without a price count in ``rows`` but not in ``priced``.  NULL keys are not counted,
    but a missing or unreadable review day counts as the stand-in day for missing reviews.
    """
    year = F.coalesce(dates.date_year("last_review"), F.lit(int(dates.MISSING_REVIEW_DATE[:4])))
    rows = listings.withColumn("last_review_year", year).withColumn("label", numeric.log_target("target"))
    long = rows.select("label", *(F.col(k).cast("bigint").alias(k) for k in KEYS)).unpivot("label", KEYS, "column_name", "value")
    sums = long.where("value is not null").groupBy("column_name", "value")
    return sums.agg(F.count("*").alias("rows"), F.count("label").alias("priced"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("target_sum"))


def merge_sums(state: DataFrame, added: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """The state with sums added, and those of deleted or outdated listings taken out.

    A changed listing is withdrawn as it was and added as it is.  A value without rows disappears.
    """
    sums = ["rows", "priced", "target_sum"]
    if added is not None:
        state = state.unionByName(added)
    if withdrawn is not None:
        state = state.unionByName(withdrawn.withColumns({c: -F.col(c) for c in sums}))
    merged = state.groupBy("column_name", "value").agg(*(F.sum(c).alias(c) for c in sums))
    # What rounding leaves of withdrawn prices is no sum.
    return merged.where("rows != 0").withColumn("target_sum", F.when(F.col("priced") != 0, F.col("target_sum")).otherwise(0.0))


def _written(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def start_statistics_refresh(
    spark: SparkSession,
    listings: DataFrame,
    source: str,
    out: str,
    files_per_batch: int = 1000,
    available_now: bool = True,
):
    """Start from ``listings`` and follow the CSV files below ``source``; returns the ``StreamingQuery``.

    State and progress are kept in ``out``.  A later call with the same folder goes on from
    the stored state and does not read ``listings``.  A file is known by the folder ``file_id=...`` that
    it lies in, or else by its path; an id that was loaded before, or comes twice at once, adds
    nothing again.  Files are read by their headings, in as many tasks as their sizes need.
    """
    state, loaded = f"{out}/statistics", f"{out}/loaded"
    if not _written(spark, f"{state}/batch={BASE}"):
        none = spark.createDataFrame([], "file_id string, path string")
        none.write.mode("overwrite").parquet(f"{loaded}/batch={BASE}")
        listing_sums(listings).write.mode("overwrite").parquet(f"{state}/batch={BASE}")

    # Only names are streamed: the content column is not asked for, so it is not read.
    arrived = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    arrived = arrived.options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup="true").load(source)
    named = F.nullif(F.regexp_extract("path", FILE_ID, 1), F.lit(""))
    arrived = arrived.select("path", F.coalesce(named, "path").alias("file_id"))

    def add_files(batch: DataFrame, number: int) -> None:
        own = batch.sparkSession
        known = own.read.parquet(loaded).where(F.col("batch") < number).select("file_id")
        new = batch.groupBy("file_id").agg(F.min("path").alias("path")).join(known, "file_id", "left_anti")
        new.write.mode("overwrite").parquet(f"{loaded}/batch={number}")
        # At most ``files_per_batch`` names.
        paths = [r.path for r in own.read.parquet(f"{loaded}/batch={number}").select("path").collect()]
        before = own.read.parquet(f"{state}/batch={number - 1}")
        after = merge_sums(before, listing_sums(read_export(own, paths, EXPORT))) if paths else before
        after.write.mode("overwrite").parquet(f"{state}/batch={number}")

    writer = arrived.writeStream.foreachBatch(add_files).option("checkpointLocation", f"{out}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_statistics(spark: SparkSession, out: str) -> DataFrame:
    """The latest state: ``column_name``, ``value``, ``rows`` and ``target_mean``, the mean log price."""
    states = spark.read.parquet(f"{out}/statistics")
    latest = states.select(F.max("batch")).first()[0]
    if latest is None:
        latest = BASE
    mean = F.when(F.col("priced") != 0, F.col("target_sum") / F.col("priced"))
    return states.where(F.col("batch") == latest).select("column_name", "value", "rows", mean.alias("target_mean"))


def refresh_statistics(spark: SparkSession, listings: DataFrame, source: str, out: str) -> DataFrame:
    """Add all files that have arrived below ``source`` since the last call, and return the statistics."""
    start_statistics_refresh(spark, listings, source, out).awaitTermination()
    return read_statistics(spark, out)

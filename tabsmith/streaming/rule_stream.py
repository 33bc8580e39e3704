"""Incremental rule matching over a stream of incoming texts.

New texts are read with the file stream source; each micro-batch is matched
against the (fixed) rule vectors exactly as the batch matcher does, and
written with ``foreachBatch`` to a folder named after the batch id.  A batch
that is replayed after a failure or a restart has the same id and the same
input files (both recorded in the checkpoint), so it overwrites its own folder:
rows are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import matching
from ..plans.common import run_dir
from ..sources.tables import SCHEMAS, read_table

OUTPUT_COLUMNS = ["text_id", "text", "channel", "received_at", "similarity", "rule_id"]


def start_rule_stream(
    spark: SparkSession,
    source: str,
    text_vectors: DataFrame,
    rule_vectors: DataFrame,
    sink: str,
    checkpoint: str,
    threshold: float = matching.DEFAULT_THRESHOLD,
    files_per_batch: int = 1000,
    available_now: bool = True,
):
    """Start the matcher; returns the ``StreamingQuery``.

    ``source`` is a folder or glob of Parquet files of new texts.  With
    ``available_now`` the query processes what is there and stops.  The rule
    catalogue is measured and (when small enough) broadcast once, and every
    micro-batch reuses it.
    """
    stream = (
        spark.readStream.schema(SCHEMAS["new_texts"]).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    )
    index = matching.index_rules(rule_vectors)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Only the batch's own vectors take part in the match.
        own = text_vectors.join(batch.select("text_id"), "text_id", "left_semi")
        matched = matching.match_texts(batch, own, rule_vectors, threshold, index=index)
        matched.select(*OUTPUT_COLUMNS).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_matches(spark: SparkSession, sink: str) -> DataFrame:
    """Everything the stream has written so far."""
    return spark.read.parquet(sink).select(*OUTPUT_COLUMNS)


def rule_prediction_stream_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the streaming matcher over the folder's new texts until caught up; return its output.

    Matches and progress are kept in ``out``, by default a new folder; a later call with
    the same one goes on where the last one stopped.
    """
    out = out or run_dir(spark, "rule_prediction_stream")
    query = start_rule_stream(
        spark,
        f"{folder.rstrip('/')}/new_texts*.parquet",
        read_table(spark, folder, "text_vectors"),
        read_table(spark, folder, "rule_vectors"),
        f"{out}/matches",
        f"{out}/checkpoint",
    )
    query.awaitTermination()
    return read_matches(spark, f"{out}/matches")

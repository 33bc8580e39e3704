"""Session helpers: where jobs put files they write, and lineage cuts.

Jobs never pick a machine-local folder on a cluster.  Everything they write
goes below the shared folder named by ``spark.checkpoint.dir``.  Only when
that setting is absent *and* the session runs in local mode (tests, a laptop)
do we fall back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


_LOCAL_FALLBACK: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a shared folder is needed for job output"
            )
        sc = spark.sparkContext
        root = _LOCAL_FALLBACK.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="tabsmith-")
            _LOCAL_FALLBACK[sc.applicationId] = root
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the SparkContext a reliable checkpoint folder if it has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/tabsmith/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder.

    Used before long model fits and before steps whose later stages must see
    one fixed copy of the data, so that a lost executor recomputes from the
    checkpoint instead of from the source.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

"""Where jobs keep intermediate and output data.

Jobs cut lineage by writing tables, and write their own outputs, under the
shared folder that the cluster names in ``spark.checkpoint.dir``. The
library never invents a machine-local folder: if the setting is missing it
raises, and callers (such as tests) set it themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """``spark.checkpoint.dir`` is not set on the session."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise NoSharedFolder(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/sortwright/{name}-{uuid.uuid4().hex[:12]}"


def written_table(df, name: str = "table"):
    """Write ``df`` as Parquet to a new folder under the shared folder and read it back.

    This cuts lineage like a checkpoint, but the columnar write and read are
    far cheaper than serialising rows, and the result survives executor loss.
    Row order and partitioning are not kept, so carry any order in columns.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def parallelism(spark: SparkSession) -> int:
    """How many partitions a shuffle has on this cluster."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


#: Bytes of rows that reach a Python worker at once.
BATCH_BYTES = 8 << 20


def in_small_batches(df):
    """``df``, whose session hands rows to Python at most some ``BATCH_BYTES`` at a time from now on.

    Spark's own limit is 64 MB. Long texts reach it, and then each task holds a
    batch several times over outside the heap. A limit that the session has
    already been given (``spark.sql.execution.arrow.maxBytesPerBatch``) stays.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not df.sparkSession.conf.get(setting, None):
        df.sparkSession.conf.set(setting, str(BATCH_BYTES))
    return df


#: Rows that one task of a large shuffle sorts or writes, at some hundred bytes of memory each.
ROWS_PER_TASK = 2_000_000


def tasks_for(df) -> int:
    """How many partitions a shuffle of ``df`` needs for a task's share to stay bounded, however many rows there are."""
    return max(parallelism(df.sparkSession), -(-df.count() // ROWS_PER_TASK))


def steady_splits(spark: SparkSession) -> None:
    """Have this session split the same files alike from now on, however many cores come and go.

    Spark cuts small inputs by the cores it sees when a scan starts, unless
    ``spark.sql.files.minPartitionNum`` is set. If it isn't, it is set here to
    the present number of cores. Files are still cut at ``maxPartitionBytes``.
    """
    setting = "spark.sql.files.minPartitionNum"
    if not spark.conf.get(setting, None):
        cores = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
        spark.conf.set(setting, str(cores or spark.sparkContext.defaultParallelism))

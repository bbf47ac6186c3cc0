"""Where jobs write: a shared folder named by the session's checkpoint setting.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can
reach (HDFS, object storage, a shared mount); job outputs, stream
checkpoints and lineage checkpoints all go below it. Only when the session
has no such setting and runs in one process (a local session, as in tests)
is a fresh local folder created and set as the checkpoint folder; a cluster
session without the setting is refused, since its executors would each
write to a disk of their own.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: By thread, the folders that :func:`stored` has made since the innermost :func:`temporary_tables` began.
_temporary: dict[int, list[str]] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new local folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="reelrank-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, job: str, folder: str) -> str:
    """Where a job over the tables in ``folder`` writes if not told otherwise: the same place each time, so a rerun replaces or continues its output."""
    return f"{shared_root(spark)}/jobs/{job}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return a reader of what was written."""
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    Cuts the lineage, so a lost executor costs a reread instead of a
    recomputation, and gives the planner the true size of the rows.
    """
    path = new_folder(df.sparkSession, name)
    _temporary.get(threading.get_ident(), []).append(path)
    return write_table(df, path, compression=compression)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what :func:`stored` writes inside the block when the block ends, also if it fails.

    Results that are read later must be written by :func:`write_table` before that.
    """
    thread = threading.get_ident()
    outer, _temporary[thread] = _temporary.get(thread), []
    try:
        yield
    finally:
        made = _temporary.pop(thread)
        if outer is not None:
            _temporary[thread] = outer
        for path in made:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def leaves_only_output(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For jobs whose result is a written table: the tables they store on the way are deleted when they end."""

    @wraps(job)
    def run(spark: SparkSession, *args, **options) -> DataFrame:
        with temporary_tables(spark):
            return job(spark, *args, **options)

    return run


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``; earlier files are never rewritten."""
    df.write.mode("append").parquet(path)

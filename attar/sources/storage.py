"""Work folders and file-system checks through Spark's Hadoop configuration."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

A, B = TypeVar("A"), TypeVar("B")
# Each waiting job holds its plan in the driver's memory.
JOBS_AT_ONCE = 4


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory. Only a
    local-mode session without one gets a fresh temporary folder (as in tests).
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="attar-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder under the checkpoint root that no earlier run used."""
    return f"{checkpoint_root(spark)}/attar-{name}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself under ``new_run_folder`` and no longer reads."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def at_once(spark: SparkSession, work: Callable[[A], B], items: Iterable[A]) -> list[B]:
    """Run independent Spark jobs side by side, so that planning one doesn't leave the cluster idle; results in the order of ``items``."""
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        jobs = [pool.submit(inheritable_thread_target(spark)(work), item) for item in items]
        return [job.result() for job in jobs]


def stored(df: DataFrame) -> DataFrame:
    """The table, computed once and kept in a new folder. Unlike after a checkpoint, later steps read only the columns and rows they use."""
    folder = new_run_folder(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def one_per_key(table: DataFrame, key: str) -> DataFrame:
    """One row of each key (null is one too), for tables where few keys repeat: only the keys and the repeated rows are shuffled."""
    repeated = stored(table.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1").select("_key"))
    same_key = F.col(key).eqNullSafe(F.col("_key"))
    return (table.join(repeated, same_key, "left_anti")
            .unionByName(table.join(repeated, same_key, "left_semi").dropDuplicates([key])))


def store_all(spark: SparkSession, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The same tables, each computed once and stored, so that later steps don't repeat the work behind them."""
    return dict(zip(frames, at_once(spark, stored, frames.values())))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a directory (see checkpoint_root)."""
    return checkpoint_root(spark)

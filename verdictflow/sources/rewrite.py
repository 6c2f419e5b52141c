"""Replace Parquet tables so that an interrupted rewrite loses nothing.

The new contents are written in full beside the table and marked ready before
the table is touched. A job stopped while it overwrites the table leaves them
there; ``finish_rewrite``, called by the next job before it reads the table,
writes them again. Such leftovers are marked done and stay until an operator
removes them; a rewrite that ends normally removes its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

READY, DONE = "_READY", "_DONE"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its object."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def _mark(spark: SparkSession, path: str) -> None:
    fs, p = file_system(spark, path)
    fs.create(p, True).close()


def _overwrite(spark: SparkSession, path: str, staged: str, partition: str | None, whole: bool) -> None:
    w = spark.read.parquet(staged).write.mode("overwrite")
    w = w.option("partitionOverwriteMode", "static" if whole else "dynamic")
    (w.partitionBy(partition) if partition else w).parquet(path)


def rewrite_table(spark: SparkSession, path: str, rows: DataFrame, partition: str | None = None,
                  whole: bool = True) -> None:
    """Replace the table at ``path`` by ``rows``, which may read it; with
    ``whole`` false, only those values of ``partition`` that ``rows`` holds."""
    staged = f"{path}_rewrite-{'whole' if whole else 'parts'}-{uuid.uuid4().hex}"
    rows.write.parquet(staged)
    _mark(spark, f"{staged}/{READY}")
    _overwrite(spark, path, staged, partition, whole)
    fs, p = file_system(spark, staged)
    fs.delete(p, True)


def finish_rewrite(spark: SparkSession, path: str, partition: str | None = None) -> None:
    """Complete a rewrite of ``path`` that an earlier job began and left ready."""
    fs, p = file_system(spark, path)
    if not fs.exists(p.getParent()):
        return
    prefix = f"{p.getName()}_rewrite-"
    for status in fs.listStatus(p.getParent()):
        name = status.getPath().getName()
        staged = f"{path}{name[len(p.getName()):]}"
        if name.startswith(prefix) and path_exists(spark, f"{staged}/{READY}") \
                and not path_exists(spark, f"{staged}/{DONE}"):
            _overwrite(spark, path, staged, partition, name.startswith(f"{prefix}whole"))
            _mark(spark, f"{staged}/{DONE}")

"""Intermediate tables on storage that every executor can read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fxlake.session import run_folder


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and read it back.

    The result has no lineage before the write: a lost executor costs a re-read of
    its files, and nothing that came before runs twice.
    """
    return written(df, run_folder(df.sparkSession, name))


def written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``stage`` for a table that is read only while this lasts; its files, made here, go at the end."""
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    try:
        yield written(df, path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int | bool) -> Iterator[None]:
    """Holds a session option at ``value`` while it lasts."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def small_batches(spark: SparkSession, rows: int = 1000):
    """Hands texts to Python in batches of so many rows while it lasts; a batch takes several times its size in memory."""
    return setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def brief_shuffles(spark: SparkSession):
    """Removes the shuffle files of each job as it ends while this lasts; for chains of stages that are each written once."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True)

"""Names and sizes of the entries of a folder in any store that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _store(spark: SparkSession, path: str) -> tuple:
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(context._jsc.hadoopConfiguration()), folder


def entries(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path``; empty if it does not exist."""
    store, folder = _store(spark, path)
    return [status.getPath().getName() for status in store.listStatus(folder)] if store.exists(folder) else []


def sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Bytes in each entry directly under ``path``."""
    store, folder = _store(spark, path)
    return {status.getPath().getName(): store.getContentSummary(status.getPath()).getLength() for status in store.listStatus(folder)}

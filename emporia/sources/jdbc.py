"""Whole-table reads from a relational database, for dimension snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def jdbc_dimension_scan(spark: SparkSession, url: str, table: str, columns: Sequence[str],
                        properties: dict[str, str] | None = None, partition_column: str | None = None,
                        lower_bound: int | None = None, upper_bound: int | None = None,
                        num_partitions: int | None = None) -> DataFrame:
    """Chosen columns of a whole table, with no predicate.

    With a numeric ``partition_column`` and its bounds, the read is split into
    ``num_partitions`` range queries that run in parallel; the projection is
    pushed into each query.
    """
    props = dict(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions or 1, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df.select(*columns)

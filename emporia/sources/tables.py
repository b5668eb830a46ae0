"""Batch reads of the raw input tables.

A table lives at ``<source_dir>/<name>.parquet`` or, as files keep landing, in
parts ``<source_dir>/<name>-<part>.parquet``.  It is read with an explicit
schema, so nothing is inferred and column pruning and filter pushdown reach
the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.schemas import TABLE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Glob matching the table's single file or its numbered parts."""
    return f"{source_dir.rstrip('/')}/{name}{{.parquet,-*.parquet}}"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table as a DataFrame, with its declared schema when it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


class Tables:
    """The raw tables of one source folder, read lazily by name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def row_changes(self) -> DataFrame:
        return self("row_changes")

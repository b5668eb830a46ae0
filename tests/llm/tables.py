"""Small made-up tables written where a job finds them."""

import tempfile


def folder_with(spark, **tables):
    """A new folder with a Parquet table per argument: (rows, schema)."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder

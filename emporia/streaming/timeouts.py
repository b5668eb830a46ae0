"""Unpaid-order detection over a stream of changes.

What decides an order's timeout is kept in a keyed table: its first applied
insert, and each change that settles it (a change with isPay 1, or a delete).
A batch rewrites only the parts of the table that its orders fall in, and the
batch rule then runs over the table.  As nothing is ever forgotten, changes may
come in any order and however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.operators.replay import DELETED
from emporia.plans import orders
from emporia.streaming.feeds import run_to_end
from emporia.streaming.keyed_table import KeyedTable
from emporia.streaming.sinks import write_batch

FIRST_INSERT = "insert"
VALUES = ("executeTime", "isPay", "userId")


def deciding_events(changes: DataFrame) -> DataFrame:
    """Order changes that decide timeouts, as rows of the keyed table.

    Of an order's inserts the lowest ``seq`` must win, so they are ordered by
    its negative; every settling change has a key of its own.
    """
    inserts, settling = orders.timeout_events(changes)
    first = inserts.select("orderId", F.lit(FIRST_INSERT).alias("event"), (-F.col("seq")).alias("seq"), *VALUES)
    others = settling.select("orderId", F.col("seq").cast("string").alias("event"), "seq", *VALUES)
    return first.unionByName(others).withColumn(DELETED, F.lit(False))


def event_table(spark: SparkSession, folder: str, schema: T.StructType) -> KeyedTable:
    fields = [schema[name] for name in ("orderId", "event", "seq", *VALUES)]
    return KeyedTable(spark, f"{folder}/order_events", ["orderId", "event"], T.StructType(fields))


def order_timeout_stream(changes: DataFrame, folder: str) -> None:
    """Take in a stream of change rows until it has caught up."""
    table = event_table(changes.sparkSession, folder, deciding_events(changes).schema)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.agg(F.max("executeTime").alias("newest")), f"{folder}/horizon", batch_id)
        table.merge(deciding_events(batch), batch_id)
        batch.unpersist()

    run_to_end(changes.writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/checkpoint"))


def flagged_orders(changes: DataFrame, folder: str, timeout_minutes: int) -> DataFrame:
    """Unpaid orders whose deadline is not after the newest change taken in; ``changes`` gives the schema."""
    spark = changes.sparkSession
    horizon = spark.read.parquet(f"{folder}/horizon").select(F.max("newest")).scalar()
    events = event_table(spark, folder, deciding_events(changes).schema).read()
    inserts, settling = events.where(F.col("event") == FIRST_INSERT), events.where(F.col("event") != FIRST_INSERT)
    return orders.unpaid_orders(inserts, settling, horizon, timeout_minutes)

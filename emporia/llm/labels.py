"""Labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.texts import stored

#: At most this many labelled rows are used to fit a classifier.
SAMPLE_ROWS = 20_000


def labelled_sample(labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Up to ``rows`` labelled documents, ``doc_id, label``, picked by a hash of their id.

    Rows whose label is not 0 or 1 are left out; a document labelled twice
    counts as 1 if either label is.  The size bound makes the result fit to
    broadcast.
    """
    known = labels.where("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    return stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows), "sample")

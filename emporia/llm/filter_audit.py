"""How filters for training text overlap: what each removes in any order of application.

Every document becomes a 32-bit word with one bit for each set of the five
filters: whether the document survives that set.  Adding up the bits of all
words, position by position, gives the survivors of every set, and differences
between sets give what a filter removes after any others.  Words are added with
carry-save adders: three words of one weight become one of that weight and one
of twice the weight, all 32 positions at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.texts import coded, map_texts, stored, words

#: A: too few words.  B: too many repeated words.  C: too many capitals.  D: marks of markup or code.  E: a copy of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
MARKS = r"[#$%&*|]"
SETS = 1 << len(FILTERS)
#: For each combination of failed filters, a bit for every set of filters that has none of them.
SURVIVAL = np.array([sum(1 << s for s in range(SETS) if not s & failed) for failed in range(SETS)], np.uint32)


def failed_by_text(texts: pa.Array) -> np.ndarray:
    """For each text the filters A to D that it fails, as bits 0 to 3."""
    texts = texts.fill_null("")
    firsts, flat = words(texts)
    codes, distinct = coded(flat)
    count = np.diff(firsts)
    own = np.unique(np.repeat(np.arange(len(texts)), count) * max(len(distinct), 1) + codes)
    different = np.bincount(own // max(len(distinct), 1), minlength=len(texts))
    capitals = pc.count_substring_regex(texts, "[A-Z]").to_numpy(zero_copy_only=False)
    length = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    marked = pc.match_substring_regex(texts, MARKS).to_numpy(zero_copy_only=False)
    fails = [count < LEAST_WORDS, 100 * different < LEAST_DISTINCT_PERCENT * count, 100 * capitals > MOST_CAPITALS_PERCENT * length, marked]
    return sum(f.astype(np.int32) << k for k, f in enumerate(fails))


def position_counts(survival: np.ndarray) -> np.ndarray:
    """How many of the words have each of the 32 bits set."""
    counts, weight = np.zeros(SETS, np.int64), 1
    while len(survival):
        carried = []
        while len(survival) >= 3:
            whole = len(survival) // 3 * 3
            a, b, c = survival[:whole].reshape(3, -1)
            carried.append(a & b | c & (a ^ b))
            survival = np.concatenate((a ^ b ^ c, survival[whole:]))
        counts += weight * (survival[:, None] >> np.arange(SETS, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        survival, weight = np.concatenate([survival[:0], *carried]), 2 * weight
    return counts


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failed`` for every document; ``failed`` has a bit for each failed filter."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        failed = pa.array(failed_by_text(batch.column("text")), pa.int32())
        return pa.record_batch([*(batch.column(c) for c in ("doc_id", "part", "digest")), failed], ["doc_id", "part", "digest", "failed"])

    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    judged = stored(map_texts(read, work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part string, digest binary, failed int"), "failed-filters")
    # Matching the first copies by id as well keeps the copies of one text spread over all tasks.
    firsts = judged.groupBy("digest").agg(F.min(F.struct("doc_id")).alias("first")).select(F.col("digest").alias("same"), F.col("first.doc_id").alias("first"))
    joined = judged.join(firsts, F.col("doc_id").eqNullSafe(F.col("first")) & (F.col("digest") == F.col("same")), "left")
    return joined.select("doc_id", "part", (F.col("failed") + F.when(F.col("same").isNull(), 16).otherwise(0)).alias("failed"))


def survivors(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Survivors of each set of filters by part: ``part, counts``: of all, of good and of toxic documents, end to end."""
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, names = coded(batch.column("part"))
            word = SURVIVAL[batch.column("failed").to_numpy(zero_copy_only=False)]
            good, toxic = (batch.column(c).to_numpy(zero_copy_only=False) == 1 for c in ("good", "toxic"))
            order = np.argsort(part, kind="stable")
            counts = [
                np.concatenate([position_counts(word[rows]), position_counts(word[rows[good[rows]]]), position_counts(word[rows[toxic[rows]]])]).tolist()
                for rows in np.split(order, np.cumsum(np.bincount(part, minlength=len(names)))[:-1]) if len(names)
            ]
            yield pa.record_batch([names, pa.array(counts, pa.list_(pa.int64()))], ["part", "counts"])

    labelled = failed.join(marks, "doc_id", "left").select("part", "failed", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")))
    parts = labelled.mapInArrow(add_up, "part string, counts array<long>")
    return parts.groupBy("part").agg(F.array(*(F.sum(F.col("counts")[k]) for k in range(3 * SETS))).alias("counts"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at each place of every order of the five filters, by language.

    Needs ``doc_id, lang, text`` and labels ``doc_id, quality, toxic``.  Returns
    ``part, filter_order, step``, and counts of documents: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (they fail its filter but were gone),
    ``unique_fails`` (they fail no other filter), ``good_lost`` and ``toxic_lost``
    among the removed, and ``shapley``, the filter's removals over all orders.

    A null text counts as empty and a null language as the empty string.  Of
    equal texts only rows with the smallest id are no copies; a null id is the
    smallest.  A document labelled twice has a label if either row gives it.
    Repeated rows count each.  An empty table gives no rows.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    filters = np.array([[FILTERS.index(f) for f in order] for order in orders])
    after = np.cumsum(1 << filters, axis=1).ravel()
    own = (1 << filters).ravel()
    before = after - own
    names = pa.array(np.repeat(orders, len(FILTERS)).tolist())
    steps = pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders)))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                everything, good, toxic = np.array(counts).reshape(3, SETS)
                removed = everything[before] - everything[after]
                shapley = np.bincount(filters.ravel(), removed).astype(np.int64)[filters.ravel()]
                columns = [
                    everything[after], removed, everything[0] - everything[own] - removed, everything[SETS - 1 - own] - everything[SETS - 1],
                    good[before] - good[after], toxic[before] - toxic[after], shapley,
                ]
                yield pa.record_batch([pa.array([part] * len(own)), names, steps, *map(pa.array, columns)], schema=shape)

    counted = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    shape = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *((c, pa.int64()) for c in counted)])
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counted)
    return survivors(failed_filters(docs), labels).mapInArrow(report, schema)

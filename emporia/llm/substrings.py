"""Remove passages that occur more than once, found with partitioned suffix trees.

A window is a run of consecutive words.  Every window has an anchor: the run of
``SEED`` words in it whose hash is least, which is the same wherever the window
occurs.  Only windows whose anchor occurs again can be repeated.  Their suffixes
are dealt out by that anchor, so that all occurrences of a window meet in one
group; the suffixes of one anchor travel as a single stretch of words.

Groups are sorted into suffix arrays of bounded size with the lengths of common
prefixes, which are suffix trees in array form: neighbours that share a whole
window lie under an internal node deep enough to be a repeat.  The group of a
very frequent anchor is split into parts with a tree each.  The parts' distinct
windows then meet by a longer prefix, the whole window, so that one that is
alone in its part is still found to be repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.llm.texts import coded, slices, stored, strings, words

SEED = 12
#: The group of an anchor with more occurrences than this is split.
MOST_ANCHORS = 4000
#: Suffixes that are sorted at once.
TREE_SUFFIXES = 200_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
PLACE = np.uint64((1 << 28) - 1)
KEY = ["row_key", "text_key"]


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's first word (and the end), and a 64-bit code for every word."""
    firsts, flat = words(texts)
    codes, distinct = coded(flat)
    digest = xxhash.xxh64_intdigest
    values = np.fromiter((digest(w) for w in strings(distinct)), np.uint64, len(distinct))
    return firsts, values[codes] if len(values) else np.zeros(0, np.uint64)


def hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` codes."""
    total = np.zeros(max(0, len(codes) - length + 1), np.uint64)
    for k in range(length):
        total = total * FACTOR + codes[k : k + len(total)]
    return (total ^ total >> np.uint64(31)) * FACTOR


def anchors(firsts: np.ndarray, codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all windows: text, place of the anchor, first window and end of the windows that have it."""
    if len(codes) < window:
        return tuple(np.zeros((4, 0), np.int64))
    seeds = hashes(codes, SEED)
    least = (seeds & ~PLACE) | np.arange(len(seeds), dtype=np.uint64)  # ties go to the first
    span, reach = window - SEED + 1, 1
    while 2 * reach <= span:
        least, reach = np.minimum(least[: len(least) - reach], least[reach:]), 2 * reach
    if reach < span and len(least):
        least = np.minimum(least[: len(least) - span + reach], least[span - reach :])
    count = np.maximum(0, np.diff(firsts) - window + 1)
    text = np.repeat(np.arange(len(count)), count)
    starts = np.arange(len(text)) + np.repeat(firsts[:-1] - np.cumsum(count) + count, count)
    place = (least[starts] & PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])))) if len(text) else np.zeros(0, int)
    ends = starts[np.append(first[1:], len(text)) - 1] + 1 if len(text) else first
    return text[first], place[first], starts[first], ends


def keyed(docs: DataFrame) -> DataFrame:
    """Each text with a key, equal only for rows of equal id and text, and the other columns in ``rest``."""
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("rest")
    return docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.xxhash64("text").alias("text_key"), "text", rest)


def repeated_anchors(docs: DataFrame, window: int) -> DataFrame:
    """Anchors that occur more than once, by document: places, and how many parts their groups have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            firsts, codes = word_codes(batch.column("text"))
            text, place, _, _ = anchors(firsts, codes, window)
            seed = hashes(codes, SEED)[place].view(np.int64)
            own = [batch.column(k).take(pa.array(text)) for k in KEY]
            yield pa.record_batch([*own, pa.array((place - firsts[text]).astype(np.int32)), pa.array(seed)], [*KEY, "place", "seed"])

    found = keyed(docs.select("doc_id", "text")).select(*KEY, "text").mapInArrow(run, "row_key long, text_key long, place int, seed long")
    found = stored(found, "anchors")
    # Written first, so that the join has nothing but shuffles below it and Spark can split a frequent anchor.
    counts = stored(found.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1"), "anchor-counts")
    often = found.join(counts, "seed").select(*KEY, F.struct("place", F.ceil(F.col("n") / MOST_ANCHORS).cast("int").alias("parts")).alias("anchor"))
    return stored(often.groupBy(*KEY).agg(F.sort_array(F.collect_set("anchor")).alias("anchors")), "repeated-anchors")


def equal_suffixes(flat: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """For each suffix at ``starts``, the first of those that share a whole window with it."""
    rows = flat[starts[:, None] + np.arange(window)]
    order = np.argsort(rows.astype(">u4").view(f"S{4 * window}").ravel(), kind="stable")
    common = (rows[order[1:]] == rows[order[:-1]]).cumprod(axis=1, dtype=np.uint8).sum(axis=1)  # common prefixes of neighbours
    node = np.cumsum(np.concatenate(([True], common < window))) - 1  # suffixes under one deep node follow each other
    alike = np.empty(len(starts), np.int64)
    alike[order] = order[np.searchsorted(node, node)]
    return alike


def repeated_windows(suffixes: DataFrame, window: int) -> DataFrame:
    """Stretches of words covered by repeated windows: ``row_key, text_key, first, end``."""

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for batch in batches:
            kept = pa.concat_tables([kept, pa.Table.from_batches([batch])]) if kept else pa.Table.from_batches([batch])
            ends = edges(kept)
            if len(ends) and kept["count"].to_numpy().sum() > TREE_SUFFIXES:
                yield from grown(kept.slice(0, ends[-1]))  # the last group may go on in the next batch
                kept = kept.slice(ends[-1])
        if kept:
            yield from grown(kept)

    def edges(table: pa.Table) -> np.ndarray:
        prefix, part = table["prefix"].to_numpy(), table["part"].to_numpy()
        return np.flatnonzero((prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])) + 1

    def grown(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        count = table["count"].to_numpy().astype(np.int64)
        flat = np.frombuffer(b"".join(table["words"].to_pylist()), "<u4")
        begins = np.concatenate(([0], np.cumsum(count + window - 1)))
        split = table["part"].to_numpy() >= 0
        a = 0
        for b in [*edges(table), len(count)]:
            if count[a:b].sum() < TREE_SUFFIXES and b < len(count):
                continue
            row = np.repeat(np.arange(a, b), count[a:b])
            step = np.arange(len(row)) - np.repeat(np.cumsum(count[a:b]) - count[a:b], count[a:b])
            starts = begins[row] + step
            alike = equal_suffixes(flat, starts, window)
            copies = np.bincount(alike, minlength=len(row))
            found = np.flatnonzero(copies[alike] > 1)
            if len(found):
                r, s = row[found], step[found]
                new = np.concatenate(([True], (r[1:] != r[:-1]) | (s[1:] != s[:-1] + 1)))
                last = np.append(np.flatnonzero(new)[1:], len(r)) - 1
                yield stretches(table, r[new], s[new], s[last] + window)
            apart = np.flatnonzero(split[row] & (copies > 0))  # each distinct window of a split group, once
            if len(apart):
                whole = hashes(flat[starts[apart][:, None] + np.arange(window)].astype(np.uint64).T, window)[0]
                yield stretches(table, row[apart], step[apart], step[apart] + window, whole.view(np.int64), copies[apart] == 1)
            a = b

    def stretches(table: pa.Table, row: np.ndarray, first: np.ndarray, end: np.ndarray, whole: np.ndarray | None = None,
                  alone: np.ndarray | None = None) -> pa.RecordBatch:
        at = table["first"].to_numpy()[row]
        own = [table[c].combine_chunks().take(pa.array(row)) for c in KEY]
        rest = [pa.nulls(len(row), pa.int64()), pa.nulls(len(row), pa.bool_())] if whole is None else [pa.array(whole), pa.array(alone)]
        return pa.record_batch([*own, pa.array((at + first).astype(np.int32)), pa.array((at + end).astype(np.int32)), *rest], [*KEY, "first", "end", "whole", "alone"])

    group = ["prefix", "part"]
    schema = "row_key long, text_key long, first int, end int, whole long, alone boolean"
    found = stored(suffixes.repartition(*group).sortWithinPartitions(*group).mapInArrow(trees, schema), "windows")
    apart = found.where("whole is not null")
    often = apart.groupBy("whole").agg(F.count("*").alias("n")).where("n > 1").select("whole")
    columns = [*KEY, "first", "end"]
    return found.where("whole is null").select(columns).unionByName(apart.where("alone").join(often, "whole").select(columns))


def drop_repeated_passages(docs: DataFrame, window: int = 35, respace: bool = False) -> DataFrame:
    """``docs`` without the words of any window that also starts elsewhere.

    Words are what stands between ASCII white space.  Windows are judged on the
    input, so every occurrence goes, in the same document or another.  Needs
    ``doc_id`` and ``text``; keeps all rows and columns, and adds ``n_words`` and
    ``n_removed``.  A text that loses words has the others joined by one space;
    the rest stay as they are unless ``respace``.  A null text has no words and
    stays null (empty if ``respace``).  Rows that are repeated count as
    occurrences of their own.
    """
    docs = docs.drop("n_words", "n_removed")
    listed = repeated_anchors(docs, window)
    rows = keyed(docs)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            firsts, codes = word_codes(batch.column("text"))
            text, place, starts, ends = anchors(firsts, codes, window)
            listed = batch.column("anchors")
            inner = listed.flatten()
            counts = np.diff(listed.offsets.to_numpy()[: len(listed) + 1])
            asked = np.repeat(firsts[:-1], counts) + inner.field("place").to_numpy(zero_copy_only=False)
            parts = inner.field("parts").to_numpy(zero_copy_only=False)
            at = np.searchsorted(place, asked)
            text, place, starts, ends = text[at], place[at], starts[at], ends[at]
            small = codes.astype("<u4")
            packed = [small[a : b + window - 1].tobytes() for a, b in zip(starts, ends)]
            first = starts - firsts[text]
            row_key = batch.column("row_key").to_numpy()[text]
            part = np.where(parts > 1, ((row_key ^ first) & 0x7FFFFFFF) % np.maximum(parts, 1), -1)
            own = [batch.column(k).take(pa.array(text)) for k in KEY]
            rest = [first.astype(np.int32), (ends - starts).astype(np.int32)]
            columns = [pa.array(hashes(codes, SEED)[place].view(np.int64)), pa.array(part.astype(np.int32)), *own, *map(pa.array, rest), pa.array(packed, pa.binary())]
            yield pa.record_batch(columns, ["prefix", "part", *KEY, "first", "count", "words"])

    # Both joins merge, whatever the size of the right side, so that the job's needs grow evenly with the texts.
    dealt = rows.join(listed.hint("merge"), KEY).mapInArrow(suffixes, "prefix long, part int, row_key long, text_key long, first int, count int, words binary")
    spans = repeated_windows(dealt, window)
    spans = stored(spans.groupBy(*KEY).agg(F.sort_array(F.collect_set(F.struct("first", "end"))).alias("spans")), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            firsts, flat = words(batch.column("text"))
            texts, n_removed = [], []
            for k, (a, b, found) in enumerate(zip(firsts, firsts[1:], batch.column("spans").to_pylist())):
                gone = np.zeros(b - a + 1, np.int32)
                for span in found or ():
                    gone[span["first"]] += 1
                    gone[span["end"]] -= 1
                stays = np.cumsum(gone[:-1]) == 0
                n_removed.append(int(b - a - stays.sum()))
                if n_removed[-1] or respace:
                    texts.append(" ".join(strings(flat.slice(a, b - a))[stays]))
                else:
                    texts.append(batch.column("text")[k].as_py())
            columns = [pa.array(texts, pa.string()), batch.column("rest"), pa.array(np.diff(firsts)), pa.array(n_removed, pa.int64())]
            yield pa.record_batch(columns, ["text", "rest", "n_words", "n_removed"])

    kept = T.StructType([T.StructField("text", T.StringType()), rows.schema["rest"]]).add("n_words", "long").add("n_removed", "long")
    left = rows.join(spans.hint("merge"), KEY, "left").mapInArrow(cut, kept)
    return left.select(*("text" if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns), "n_words", "n_removed")

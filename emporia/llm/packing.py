"""Pack documents of varying length into sequences of a fixed number of tokens.

The plan depends only on how many pieces there are of each length.  Patterns of
two or three lengths that fill a sequence exactly are enumerated, and
non-negative least squares finds how often to use each so that together they
use up the histogram.  The counts are rounded; what is left over is packed best
fit, longest first, on counts as well.  Each piece then finds its place from
its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.texts import map_texts, stored
from emporia.llm.vocabulary import Encoder, library_encoder, token_ids

#: Pieces of one length are ranked in this many independent shares.
SHARES = 64
#: For each length, triples are formed with this many of the most frequent lengths.
PARTNERS = 24
#: Steps of the least-squares fit.
FIT_STEPS = 300
#: Parts of the fitted counts that are tried; the plan with the fewest sequences is kept.
PARTS = (1.0, 0.9, 0.7, 0.4, 0.0)


def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Patterns of up to three lengths that fill a sequence, as rows padded with length 0."""
    full = len(histogram) - 1
    present = np.flatnonzero(histogram)
    frequent = present[np.argsort(-histogram[present], kind="stable")[:PARTNERS]]
    first, second = (x.ravel() for x in np.meshgrid(present, np.concatenate(([0], frequent)), indexing="ij"))
    third = full - first - second
    rows = np.sort(np.stack([first, second, third], axis=1)[third >= 0], axis=1)
    return np.unique(rows[((rows == 0) | (histogram[rows] > 0)).all(axis=1)], axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each pattern: non-negative least squares by multiplicative steps.

    Each step scales a count by how far its lengths are still wanted, which
    never increases the weighted squared error and keeps counts non-negative.
    """
    wanted = histogram.astype(float)
    weight = 1 / np.maximum(wanted, 1)  # so that rare lengths count too
    wanted[0] = weight[0] = 0
    used = np.maximum(np.bincount(patterns.ravel(), minlength=len(wanted)), 1)
    repeats = np.where(patterns > 0, (wanted / used)[patterns], np.inf).min(axis=1, initial=np.inf)
    pull = (weight * wanted)[patterns].sum(axis=1)
    for _ in range(FIT_STEPS):
        made = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(wanted))
        repeats = repeats * pull / np.maximum((weight * made)[patterns].sum(axis=1), 1e-12)
    return repeats


def best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack counts of lengths best fit, longest first: patterns and their repeats."""
    full = len(left) - 1
    room: dict[int, list] = {}
    open_rooms = np.zeros(full + 1, bool)
    for length in range(full, 0, -1):
        count = int(left[length])
        while count:
            fits = np.flatnonzero(open_rooms[length:])
            if len(fits):
                space = length + int(fits[0])
                pattern, repeats = room[space].pop()
                some, each = min(count, repeats), 1
                if repeats > some:
                    room[space].append((pattern, repeats - some))
                open_rooms[space] = bool(room[space])
            else:
                space, pattern = full, ()
                each = min(count, full // length)
                some = count // each
            rest = space - each * length
            room.setdefault(rest, []).append((pattern + (length,) * each, some))
            open_rooms[rest] = rest > 0
            count -= some * each
    return [x for found in room.values() for x in found]


def plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and repeats that use up ``histogram``, whose last index is the capacity."""
    patterns = exact_patterns(histogram)
    fitted = fit_repeats(patterns, histogram)
    best: list | None = None
    for part in PARTS:
        left, chosen = histogram.copy(), []
        left[0] = 0
        wanted = np.rint(part * fitted).astype(np.int64)
        for k in np.argsort(-wanted, kind="stable")[: np.count_nonzero(wanted)]:
            lengths, times = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
            if repeats := int(min(wanted[k], (left[lengths] // times).min())):
                left[lengths] -= repeats * times
                chosen.append((tuple(int(x) for x in patterns[k] if x), repeats))
        chosen += best_fit(left)
        if best is None or sum(r for _, r in chosen) < sum(r for _, r in best):
            best = chosen
    return best or []


def places(chosen: list[tuple[tuple[int, ...], int]], capacity: int) -> np.ndarray:
    """Rows (length, first rank, sequence of that rank, offset), sorted by length and rank."""
    taken, rows, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for pattern, repeats in chosen:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += repeats
            offset += length
        sequence += repeats
    table = np.array(rows, np.int64).reshape(-1, 4)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def place(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``order`` names columns that tell the pieces apart; pieces that are equal
    in all of them get places of their own too.
    """
    pieces = pieces.withColumn("_share", F.pmod(F.xxhash64(*order), F.lit(SHARES)).cast("int"))
    counts = np.zeros((capacity + 1, SHARES), np.int64)  # at most capacity * SHARES rows come to the driver
    for row in pieces.groupBy("length", "_share").count().toLocalIterator():
        counts[row["length"], row["_share"]] = row["count"]
    table = places(plan(counts.sum(axis=1)), capacity)
    before = np.cumsum(counts, axis=1) - counts
    shared = pieces.sparkSession.sparkContext.broadcast((table, before))

    @F.pandas_udf("sequence_id long, offset long")
    def find(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        table, before = shared.value
        key = table[:, 0] << 44 | table[:, 1]
        for length, share, rank in parts:
            length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
            rank = rank + before[length, share.to_numpy(np.int64)]
            row = table[np.searchsorted(key, length << 44 | rank, side="right") - 1]
            yield pd.DataFrame({"sequence_id": row[:, 2] + rank - row[:, 1], "offset": row[:, 3]})

    within = Window.partitionBy("length", "_share").orderBy(*order)
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1)
    placed = ranked.withColumn("_place", find("length", "_share", "_rank"))
    return placed.select("*", "_place.*").drop("_share", "_rank", "_place")


def document_pieces(docs: DataFrame, vocabulary: bytes, capacity: int, end_id: int = 0) -> DataFrame:
    """Each document's token ids cut into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32``; only the first piece
    of a longer document may be shorter than ``capacity``.
    """

    def work(batch: pa.RecordBatch, encode: Encoder) -> pa.RecordBatch:
        ids, begins = token_ids(batch.column("text"), encode)
        ids = np.insert(ids, begins[1:], end_id).astype("<u4")
        begins = begins + np.arange(len(begins))
        lengths = np.diff(begins)
        parts = -(-lengths // capacity)
        row = np.repeat(np.arange(len(parts)), parts)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        stop = lengths[row] - (parts[row] - 1 - piece) * capacity
        start = np.maximum(0, stop - capacity)
        at = begins[row]
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(at + start, at + stop)]
        columns = [batch.column("doc_id").take(pa.array(row)), *map(pa.array, (piece.astype(np.int32), start, stop - start)), pa.array(sums, pa.int64())]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, piece int, start long, length long, ids_crc32 long"
    return map_texts(docs.select("doc_id", "text"), work, schema, lambda: library_encoder(vocabulary))


def pack_documents(docs: DataFrame, vocabulary: bytes, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start`` (the document's ids
    before it), ``length, ids_crc32, sequence_id, offset`` (its place, without
    gaps from 0).  ``end_id`` follows each document's ids, so a null or empty
    text is a piece of length 1.  Rows that share a ``doc_id`` are packed each
    on its own.  Other columns are ignored.
    """
    pieces = stored(document_pieces(docs, vocabulary, capacity, end_id), "pieces")
    return place(pieces, capacity, ["doc_id", "piece", "ids_crc32"])

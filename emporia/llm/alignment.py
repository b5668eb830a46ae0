"""Align the tokens of two tokenizers on the same texts.

A is a byte-level BPE vocabulary, B a sentencepiece model with byte fallback.
Tokens of both are byte intervals that tile the text.  Sorted by start, a group
ends where the next start reaches the running maximum of all ends: there tokens
of both end.  Within a group every A token is linked to the B tokens it overlaps.

No token of either crosses a space after a visible character, so each distinct
piece between such points is aligned once and its result is copied to wherever
the piece occurs.
"""

from __future__ import annotations

import json
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.texts import coded, map_texts, spread, stored, strings
from emporia.llm.vocabulary import byte_letters, library_encoder, pieces

#: How B writes a space.
BLANK = "▁"
#: A pair of linked ids is one number: the A id times this, plus the B id.
PAIR = 1 << 32
#: Tokens take many times the memory of their text, so texts are handled in smaller slices.
SLICE_BYTES = 2 << 20
#: Pieces that are encoded at once.
STEP = 10_000
#: Documents whose links are looked up together.
SHARE_ROWS = 2048


class Tokens(NamedTuple):
    """Tokens of many pieces end to end: their ids and byte lengths, and each piece's first token (and the end)."""

    ids: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray

    def only(self, pieces: np.ndarray) -> Tokens:
        """The same pieces, with tokens for the marked ones only."""
        count = np.diff(self.starts)
        kept = np.repeat(pieces, count)
        return Tokens(self.ids[kept], self.lengths[kept], np.concatenate(([0], np.cumsum(count * pieces))))


class Aligner:
    """Encodes pieces of text with both vocabularies, given their files' content."""

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.encode_a = library_encoder(byte_vocabulary, special=False)
        values = {letter: b for b, letter in byte_letters().items()}
        names = {i: token for token, i in json.loads(byte_vocabulary)["model"]["vocab"].items()}
        bytes_a = [bytes(values.get(c, 0) for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.model = SentencePieceProcessor(model_proto=piece_model)
        names = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        if any(re.search(f"[^{BLANK}]{BLANK}", name) for name in names):
            raise ValueError("a piece of the sentencepiece model spans two words")
        bytes_b = [bytes([int(name[3:5], 16)]) if self.model.is_byte(k) else name.replace(BLANK, " ").encode() for k, name in enumerate(names)]
        self.numbers = [np.array(list(map(str, range(len(x)))), object) for x in (bytes_a, bytes_b)]
        self.flat = [(np.frombuffer(b"".join(x), np.uint8), np.cumsum([0, *map(len, x)])) for x in (bytes_a, bytes_b)]

    def encode_b(self, parts: list[str]) -> list[list[int]]:
        """Ids of each piece; B puts a space before whatever it encodes, and every piece begins with one."""
        alone = [self.model.piece_to_id(BLANK)]  # before nothing it puts none
        return [ids or alone for ids in self.model.encode([part[1:] for part in parts], num_threads=1)]

    def tokens(self, parts: pa.Array) -> tuple[Tokens, Tokens, np.ndarray]:
        """A and B tokens of the pieces, and which pieces have tokens: those that both sides give back byte by byte."""
        lengths = pc.binary_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        data = np.frombuffer(b"".join(parts.cast(pa.large_binary()).to_pylist()), np.uint8)
        good, both = np.ones(len(parts), bool), []
        some = [strings(parts[k : k + STEP]).tolist() for k in range(0, len(parts), STEP)]
        packed = [ids for part in some for ids in self.encode_a(part)]
        encoded = [(np.frombuffer(b"".join(packed), np.uint32), [len(ids) // 4 for ids in packed])]
        lists = [[np.fromiter(chain.from_iterable(found := self.encode_b(part)), np.uint32), list(map(len, found))] for part in some]
        encoded.append((np.concatenate([ids for ids, _ in lists] or [np.zeros(0, np.uint32)]), [n for _, count in lists for n in count]))
        for (ids, count), (flat, begins) in zip(encoded, self.flat):
            starts = np.concatenate(([0], np.cumsum(count, dtype=np.int64)))
            given, places = spread(flat, begins, ids)
            own = np.diff(places[starts])
            like = own == lengths
            differs = np.flatnonzero(given[np.repeat(like, own)] != data[np.repeat(like, lengths)])
            like[np.repeat(np.arange(len(parts)), lengths * like)[differs]] = False
            good &= like
            both.append(Tokens(ids.astype(np.int64), np.diff(places), starts))
        return both[0].only(good), both[1].only(good), good


def coalesced(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two tilings of the same bytes.

    Returns the group of each A token, the group of each B token, and the
    linked tokens as two arrays of places.
    """
    ends = [np.cumsum(lengths_a), np.cumsum(lengths_b)]
    starts = [ends[0] - lengths_a, ends[1] - lengths_b]
    start, end = np.concatenate(starts), np.concatenate(ends)
    order = np.lexsort((np.repeat([0, 1], [len(lengths_a), len(lengths_b)]), start))
    reached = np.maximum.accumulate(end[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.concatenate(([0], start[order][1:] >= reached[:-1])))[: len(order)]
    first = np.searchsorted(ends[1], starts[0], "right")
    count = np.searchsorted(starts[1], ends[0], "left") - first
    left = np.repeat(np.arange(len(lengths_a)), count)
    right = np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
    return group[: len(lengths_a)], group[len(lengths_a) :], left, right


def joined(names: np.ndarray, edges: np.ndarray, mark: str) -> np.ndarray:
    """The names from each edge to the next as one string."""
    out = np.full(len(edges) - 1, "", object)
    count = np.diff(edges)
    out[count == 1] = names[edges[:-1][count == 1]]
    more = np.flatnonzero(count > 1)
    listed = names.tolist()
    out[more] = [mark.join(listed[a:b]) for a, b in zip(edges[more].tolist(), edges[more + 1].tolist())]
    return out


def align_tokens(docs: DataFrame, byte_vocabulary: bytes, piece_model: bytes) -> DataFrame:
    """The tokens of both vocabularies in each document, cut into groups where both end.

    Takes ``doc_id`` and ``text``; returns ``doc_id, n_a, n_b, n_groups,
    n_links``, ``groups`` (as ``a1,a2|b1;a3|b2,b3``, ids in order) and the
    distinct linked pairs of ids with how often each occurs (``pairs, times``),
    one row for each input row.  The text is encoded with a space before it;
    strings of special tokens are plain text.  Null and empty texts, and those
    that the tokens of either side do not give back byte by byte, have no
    tokens.  Other columns are ignored.
    """

    def work(batch: pa.RecordBatch, aligner: Aligner) -> pa.RecordBatch:
        texts = batch.column("text").fill_null("")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        firsts, parts = pieces(spaced)
        codes, distinct = coded(parts)
        a, b, whole = aligner.tokens(distinct)
        group_a, group_b, left, right = coalesced(a.lengths, b.lengths)
        # What each distinct piece adds to a document.
        sides = [
            joined(numbers[x.ids], np.flatnonzero(np.diff(group, prepend=-1, append=-1)), ",")
            for numbers, x, group in zip(aligner.numbers, (a, b), (group_a, group_b))
        ]
        names = sides[0] + "|" + sides[1]
        group_starts = np.append(group_a, len(names))[a.starts]
        link_starts = np.searchsorted(left, a.starts)
        piece_text = joined(names, group_starts, ";")
        good = np.concatenate(([0], np.cumsum(~whole[codes])))
        good = good[firsts[1:]] == good[firsts[:-1]]
        totals = []
        for edges in (a.starts, b.starts, group_starts, link_starts):
            before = np.concatenate(([0], np.cumsum(np.diff(edges)[codes])))
            totals.append(pa.array(np.where(good, before[firsts[1:]] - before[firsts[:-1]], 0)))
        groups = [";".join(piece_text[codes[k:m]]) if ok else "" for k, m, ok in zip(firsts, firsts[1:], good)]
        linked, own = np.unique(a.ids[left] * PAIR + b.ids[right], return_inverse=True)
        every, begins = spread(own, link_starts, codes)
        document = np.repeat(np.arange(len(texts)), np.diff(begins[firsts]))
        kept = good[document]
        both, times = np.unique(document[kept] * max(len(linked), 1) + every[kept], return_counts=True)
        edges = np.searchsorted(both, np.arange(len(texts) + 1) * max(len(linked), 1)).astype(np.int32)
        pairs = pa.ListArray.from_arrays(edges, linked[both % max(len(linked), 1)] if len(both) else np.zeros(0, np.int64))
        times = pa.ListArray.from_arrays(edges, times.astype(np.int32))
        return pa.record_batch([batch.column("doc_id"), *totals, pa.array(groups, pa.string()), pairs, times], ["doc_id", *counted, "groups", "pairs", "times"])

    counted = ["n_a", "n_b", "n_groups", "n_links"]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in counted)}, groups string, pairs array<long>, times array<int>"
    return map_texts(docs.select("doc_id", "text"), work, schema, lambda: Aligner(byte_vocabulary, piece_model), SLICE_BYTES)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """How usual each document's links are, in place of ``pairs`` and ``times``.

    A pair of ids counts as often as it is linked in all rows.  ``count_sum``
    adds up these counts over a document's links; ``n_best`` is the number of
    links whose pair is the most frequent of its B id, ties included.  All other
    columns are kept.
    """
    own = [c for c in aligned.columns if c not in ("pairs", "times", "n_best", "count_sum")]
    rows = aligned.select(F.struct(*own).alias("row"), "pairs", "times", F.floor(F.monotonically_increasing_id() / SHARE_ROWS).alias("share"))
    rows = stored(rows, "alignments")
    # One row for each pair of a share of documents, so that frequent pairs travel once for many links.
    linked = rows.select("share", F.explode(F.arrays_zip("pairs", "times")).alias("link")).groupBy("share", F.col("link.pairs").alias("pair"))
    linked = stored(linked.agg(F.sum("link.times").alias("n")), "links")
    counts = linked.groupBy("pair").agg(F.sum("n").alias("n"))
    best = F.col("n") == F.max("n").over(Window.partitionBy(F.col("pair") % PAIR))
    asked = linked.select("share", "pair").join(counts.select("pair", "n", best.alias("best")), "pair")

    def look_up(some: pa.Table, known: pa.Table) -> pa.Table:
        some, known = some.combine_chunks(), known.sort_by("pair")
        pairs = some["pairs"].combine_chunks()
        at = np.searchsorted(known["pair"].to_numpy(), pairs.flatten().to_numpy())
        times = some["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        edges = np.concatenate(([0], np.cumsum(pc.list_value_length(pairs).to_numpy(zero_copy_only=False))))
        sums = []
        for value in (known["best"].to_numpy(), known["n"].to_numpy()):
            before = np.concatenate(([0], np.cumsum(times * value[at])))
            sums.append(pa.array(before[edges[1:]] - before[edges[:-1]], pa.int64()))
        return pa.table([some["row"], *sums], ["row", "n_best", "count_sum"])

    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_best long, count_sum long"
    found = rows.groupBy("share").cogroup(asked.groupBy("share")).applyInArrow(look_up, schema)
    return found.select("row.*", "n_best", "count_sum")

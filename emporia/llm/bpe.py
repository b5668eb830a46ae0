"""Byte-pair encoding and decoding with a public byte-level vocabulary.

Encoding keeps the symbols of a word in a doubly linked list and the ranks of
its possible merges in a priority queue.  The lowest rank is merged first;
entries whose symbols have changed since they were queued are skipped.
Decoding concatenates the vocabulary's strings.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from emporia.llm.texts import map_texts
from emporia.llm.vocabulary import MOST_KNOWN, byte_letters, token_ids

#: How the vocabulary's own pre-tokenizer splits a text.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairCoder:
    """Encodes pieces of text to ids and decodes ids, from a vocabulary file's content."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        letters = byte_letters()
        self.first = [ids[letters[b]] for b in range(256)]
        self.merges = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])
        values = {letter: b for b, letter in letters.items()}
        self.strings = {i: bytes(values[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings |= {i: content.encode() for content, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.split_words = regex.compile(WORDS)
        self.known: dict[str, bytes] = {}

    def word(self, word: str) -> list[int]:
        """Ids of one pre-tokenized word."""
        symbols = [self.first[b] for b in word.encode()]
        n, merges = len(symbols), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(*found, k, pair) for k, pair in enumerate(zip(symbols, symbols[1:])) if (found := merges.get(pair))]
        heapify(queue)
        while queue:
            _, merged, k, (left, right) = heappop(queue)
            follower = after[k]
            if symbols[k] != left or follower >= n or symbols[follower] != right:
                continue  # one of the two symbols has been merged away
            symbols[k], symbols[follower] = merged, -1
            after[k] = beyond = after[follower]
            if beyond < n:
                before[beyond] = k
                if found := merges.get((merged, symbols[beyond])):
                    heappush(queue, (*found, k, (merged, symbols[beyond])))
            if (ahead := before[k]) >= 0 and (found := merges.get((symbols[ahead], merged))):
                heappush(queue, (*found, ahead, (symbols[ahead], merged)))
        return [s for s in symbols if s >= 0]

    def encode(self, parts: Iterable[str]) -> list[bytes]:
        """Ids of each part as packed unsigned 32-bit integers, special tokens' strings included."""
        known, out = self.known, []
        if len(known) > MOST_KNOWN:
            known.clear()
        for part in parts:
            packed = b""
            for text in self.split_special.split(part) if self.split_special and "<" in part else (part,):
                if text in self.special:
                    packed += array("I", [self.special[text]]).tobytes()
                    continue
                for word in self.split_words.findall(text):
                    if (found := known.get(word)) is None:
                        found = known[word] = array("I", self.word(word)).tobytes()
                    packed += found
            out.append(packed)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for; broken characters become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


def encode_and_decode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Each document's token ids and the text they decode to.

    Takes ``doc_id`` and ``text``; returns ``doc_id, ids binary, decoded
    string``, one row for each input row; ``ids`` holds little-endian unsigned
    32-bit integers.  A null or empty text has no ids and decodes to the empty
    string.  Other columns are ignored.
    """

    def work(batch: pa.RecordBatch, coder: BytePairCoder) -> pa.RecordBatch:
        ids, begins = token_ids(batch.column("text"), coder.encode)
        decoded = [coder.decode(ids[a:b].tolist()) for a, b in zip(begins, begins[1:])]
        packed = [ids[a:b].astype("<u4").tobytes() for a, b in zip(begins, begins[1:])]
        columns = [batch.column("doc_id"), pa.array(packed, pa.binary()), pa.array(decoded, pa.string())]
        return pa.record_batch(columns, ["doc_id", "ids", "decoded"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string"
    return map_texts(docs.select("doc_id", "text"), work, schema, lambda: BytePairCoder(vocabulary))

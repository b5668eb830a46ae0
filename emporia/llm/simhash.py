"""Near-duplicate documents by SimHash, searched with BK-trees.

A fingerprint is the majority of the bits of a document's shingle hashes.
Equal fingerprints are one node.  Two fingerprints that differ in at most d
bits agree on at least one of d + 1 blocks of bits, so nodes are dealt out by
the value of each block, and every such shard is searched with a BK-tree: a
node's children are keyed by their Hamming distance to it, and a search follows
only the edges within the radius.  Trees travel with their shard rather than by
broadcast, since together they grow with the data.

Within a shard only links that join two groups are kept, so a group of n
near-copies makes n - 1 links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.components import components
from emporia.llm.texts import map_texts, stored, words

SEED = 42
BITS = 64
#: A shard with more nodes is searched as pairs of parts of about this size.
SHARD_NODES = 2000


def fingerprint(tokens: list[bytes], shingle: int) -> int:
    """Majority of the bits of the hashes of all shingles, repeats included; 0 without words."""
    if not tokens:
        return 0
    runs = zip(*(tokens[k:] for k in range(shingle))) if len(tokens) > shingle else [tokens]
    digest, seed = xxhash.xxh64_digest, SEED
    raw = np.frombuffer(b"".join([digest(b" ".join(run), seed) for run in runs]), np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(raw, -(-len(raw) // 65536)):
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(raw)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed 64-bit number) of every document."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        firsts, flat = words(batch.column("text"))
        tokens = [w.lower() for w in flat.cast(pa.binary()).to_pylist()]  # on bytes, only A-Z change
        found = np.array([fingerprint(tokens[a:b], shingle) for a, b in zip(firsts, firsts[1:])], np.uint64)
        return pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), work, f"doc_id {key}, fingerprint long")


class BKTree:
    """Fingerprints by Hamming distance; each node is [fingerprint, {distance: child}]."""

    def __init__(self) -> None:
        self.root: list | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = [value, {}]
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            if (child := node[1].get(distance)) is None:
                node[1][distance] = [value, {}]
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        """All values at most ``radius`` bits from ``value``."""
        found, todo = [], [self.root] if self.root else []
        while todo:
            other, children = todo.pop()
            distance = (other ^ value).bit_count()
            if distance <= radius:
                found.append(other)
            if children:
                todo += [child for edge, child in children.items() if distance - radius <= edge <= distance + radius]
        return found


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links within one shard that join different groups: enough to connect all that is linked."""
    tree, leader, links = BKTree(), {}, []

    def lead(x: int) -> int:
        while leader[x] != x:
            leader[x] = x = leader[leader[x]]
        return x

    for value in values:
        leader[value] = value
        for other in tree.within(value, radius):
            if (low := lead(other)) != (own := lead(value)):
                leader[own] = low
                links.append((value, other))
        tree.add(value)
    return links


def fingerprint_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at most ``distance`` bits apart."""
    blocks = distance + 1
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    keys = [
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("fingerprint", edges[k]).bitwiseAND(F.lit((1 << (edges[k + 1] - edges[k])) - 1)).alias("value"))
        for k in range(blocks)
    ]
    dealt = nodes.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    sizes = dealt.groupBy("block", "value").count().where("count > 1")
    dealt = dealt.join(sizes, ["block", "value"]).withColumn("parts", F.ceil(F.col("count") / SHARD_NODES).cast("int"))
    # Of a large shard, part i meets part j in the search (i, j): any two nodes meet, in bounded memory.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = dealt.withColumn("own", own).withColumn("other", other)
    dealt = dealt.select("block", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint")
    shard = ["block", "value", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        links: list[tuple[int, int]] = []
        for _, members in groupby(rows, key=lambda row: row[:4]):
            links += shard_links([m[4] & (1 << BITS) - 1 for m in members], distance)
            if len(links) > 100_000:
                yield batch_of(links)
                links = []
        yield batch_of(links)

    def batch_of(links: list[tuple[int, int]]) -> pa.RecordBatch:
        table = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.record_batch([pa.array(table[:, 0].copy()), pa.array(table[:, 1].copy())], ["a", "b"])

    return dealt.repartition(*shard).sortWithinPartitions(*shard).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits.  Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``
    (smallest ``doc_id`` reachable over links), one row per input row.  A text
    with fewer words than ``shingle`` is one shingle; a null, empty or blank
    text has fingerprint zero.  Other columns are ignored.
    """
    found = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "nodes")
    groups = components(fingerprint_links(nodes, distance)).withColumnRenamed("node", "fingerprint")
    joined = groups.join(nodes, "fingerprint")
    firsts = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(firsts, "component").select("fingerprint", "component_id")
    named = nodes.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")

"""Find secrets in texts: credentials, access keys and tokens that should not be published.

Each rule is a regular expression.  From its syntax follows a Boolean query over
trigrams that any match must contain.  A slice of texts gets an inverted index:
for each trigram that some rule asks for, the texts that hold it.  Intersecting
and uniting these postings leaves few texts to verify with the expression itself.
A rule without mandatory trigrams is tried on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emporia.llm.texts import map_texts


class Rule(NamedTuple):
    """A kind of secret; its ``group`` must have at least ``least`` characters, or the match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False


#: Kinds in the order in which spans with the same start are listed.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_login", r"://[^\s/:@]+:[^\s/:@]+@"),
)
#: At most so many strings are told apart while a query is derived; beyond that it asks for less.
MOST_STRINGS = 200
#: Bytes of text whose trigrams are looked up at once.
STEP = 1 << 20

#: A trigram, or ("all" or "any", queries).
Query = int | tuple[str, list]


def compiled(rule: Rule) -> re.Pattern:
    return re.compile(rule.pattern, re.ASCII | re.IGNORECASE if rule.any_case else re.ASCII)


def _asked(strings: Iterable[str]) -> Query:
    """A text that holds one of ``strings`` holds all trigrams of that one."""
    options: list = []
    for text in sorted(strings):
        data = text.encode().lower()
        options.append(("all", sorted({int.from_bytes(data[k : k + 3], "big") for k in range(len(data) - 2)})))
    return ("all", []) if any(not grams for _, grams in options) else ("any", options)


def _few(strings: set[str] | None) -> set[str] | None:
    return strings if strings is not None and len(strings) <= MOST_STRINGS else None


def _joined(left: set[str], right: set[str] | None) -> set[str] | None:
    if right is None or len(left) * len(right) > MOST_STRINGS:
        return None
    return {a + b for a in left for b in right}


def _strings(nodes: Sequence) -> set[str] | None:
    """All strings that the parsed expression matches, or None if there are too many."""
    found: set[str] | None = {""}
    for kind, value in nodes:
        if kind is op.LITERAL:
            part = {chr(value)}
        elif kind is op.IN and all(k in (op.LITERAL, op.RANGE) for k, _ in value):
            ranges = [(v, v) if k is op.LITERAL else v for k, v in value]
            part = {chr(c) for a, b in ranges for c in range(a, b + 1)} if sum(b - a + 1 for a, b in ranges) <= MOST_STRINGS else None
        elif kind is op.SUBPATTERN:
            part = _strings(value[3])
        elif kind is op.BRANCH:
            options = [_strings(option) for option in value[1]]
            part = None if None in options else _few(set().union(*options))
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            once = _strings(value[2])
            part = None if once is None else once | {""}
        else:
            part = None
        if (found := _joined(found, part)) is None:
            return None
    return found


def trigram_query(pattern: str) -> Query:
    """What any match of ``pattern`` must contain, in lower case; ``("all", [])`` asks for nothing."""
    return _needed(_parser.parse(pattern))


def _needed(expression: Sequence) -> Query:
    asked: list[Query] = []
    run: set[str] = {""}  # what may stand right before the current place

    def close() -> None:
        nonlocal run
        if (query := _asked(run)) != ("all", []):
            asked.append(query)
        run = {""}

    def walk(nodes: Sequence) -> None:
        nonlocal run
        for kind, value in nodes:
            part = _strings([(kind, value)])
            if (longer := _joined(run, part)) is not None:
                run = longer
            elif kind is op.SUBPATTERN:
                walk(value[3])
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
                for _ in range(min(value[0], 3)):
                    walk(value[2])
                close()
            else:
                close()
                run = part or {""}
                if kind is op.BRANCH and part is None and ("all", []) not in (options := [_needed(option) for option in value[1]]):
                    asked.append(("any", options))

    walk(expression)
    close()
    return ("all", asked)


def grams(query: Query) -> set[int]:
    """All trigrams in a query."""
    return {query} if isinstance(query, int) else set().union(*map(grams, query[1]))


def answer(query: Query, postings: dict[int, np.ndarray], everything: np.ndarray) -> np.ndarray:
    """The texts that satisfy the query, in order."""
    if isinstance(query, int):
        return postings.get(query, everything[:0])
    found = everything if query[0] == "all" else everything[:0]
    for part in query[1]:
        texts = answer(part, postings, everything)
        found = np.intersect1d(found, texts, assume_unique=True) if query[0] == "all" else np.union1d(found, texts)
    return found


LOWER = np.arange(256, dtype=np.uint32)
LOWER[ord("A") : ord("Z") + 1] += 32


def trigram_index(texts: pa.Array, asked: np.ndarray) -> dict[int, np.ndarray]:
    """For each trigram that is marked in ``asked``, the texts that hold it, in order."""
    texts = texts.fill_null("").cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    found = []
    for a in range(int(edges[0]), int(edges[-1]) - 2, STEP):
        low = LOWER[raw[a : min(a + STEP + 2, edges[-1])]]
        codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
        at = np.flatnonzero(asked[codes])
        text = np.searchsorted(edges, at + a, "right") - 1
        whole = at + a + 3 <= edges[text + 1]  # not the end of one text and the start of the next
        found.append(np.unique(codes[at[whole]].astype(np.int64) << 32 | text[whole]))
    both = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    names, starts = np.unique(both >> 32, return_index=True)
    return dict(zip(names.tolist(), np.split(both & 0xFFFFFFFF, starts[1:])))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The secrets in each document: ``doc_id, spans``, one row for each input row.

    ``spans`` lists ``kind, start, end`` in code points (``end`` exclusive), by
    start and then in the order of ``rules``.  Matches of one kind never overlap;
    those of different kinds may.  A null or empty text has none.  Rows that
    repeat are reported each; other columns are ignored.
    """
    rules = tuple(rules)

    def tools() -> tuple:
        queries = [trigram_query(rule.pattern) for rule in rules]
        asked = np.zeros(1 << 24, bool)
        asked[list(set().union(*map(grams, queries)))] = True
        return asked, [(rule, compiled(rule), query) for rule, query in zip(rules, queries)]

    def work(batch: pa.RecordBatch, made: tuple) -> pa.RecordBatch:
        asked, queries = made
        texts = batch.column("text")
        postings, everything = trigram_index(texts, asked), np.arange(len(texts))
        found: dict[int, list] = {}
        for order, (rule, pattern, query) in enumerate(queries):
            for k in answer(query, postings, everything).tolist():
                for match in pattern.finditer(texts[k].as_py() or ""):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        found.setdefault(k, []).append((match.start(), order, match.end()))
        spans = [[{"kind": rules[order].kind, "start": a, "end": b} for a, order, b in sorted(found.get(k, ()))] for k in range(len(texts))]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.record_batch([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind: string, start: long, end: long>>"
    return map_texts(docs.select("doc_id", "text"), work, schema, tools)

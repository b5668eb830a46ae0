"""Token ids of whole texts under a byte-level BPE vocabulary file.

A text falls apart before every single space that follows a visible character:
no token crosses such a point.  Each distinct piece is encoded once per batch
and its ids are copied to wherever the piece occurs, which gives the ids of the
whole text for a fraction of the work.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from emporia.llm.texts import coded, spread, strings

#: Gives the ids of each piece as packed unsigned 32-bit integers.
Encoder = Callable[[Iterable[str]], list[bytes]]

#: Last bytes of white-space characters outside ASCII, and the bytes that may come before them.
WIDE_SPACE_END = [*range(0x80, 0x8B), 0x85, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
WIDE_SPACE_LEAD = [0x80, 0x81, 0x9A, 0xC2]


def pieces(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Independent pieces of the texts: each text's first piece (and the end), and all pieces in order."""
    texts = texts.fill_null("").cast(pa.large_string())
    data = texts.buffers()[2] or pa.py_buffer(b"")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[: edges[-1]]
    blank = np.zeros(256, bool)
    blank[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True
    end, lead = np.zeros(256, bool), np.zeros(256, bool)
    end[WIDE_SPACE_END] = True
    lead[WIDE_SPACE_LEAD] = True
    low = edges[0] + 2
    at = np.flatnonzero(raw[low:] == 0x20) + low
    before = raw[at - 1]
    begins = np.zeros(edges[-1] + 1, bool)
    begins[at[~blank[before] & ~(end[before] & lead[raw[at - 2]])]] = True
    begins[edges] = True
    starts = np.flatnonzero(begins)  # the last one is the end
    firsts = np.searchsorted(starts, edges)
    return firsts, pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), data)


def token_ids(texts: pa.Array, encode: Encoder) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and where each text's ids begin (and the end)."""
    firsts, parts = pieces(texts)
    codes, distinct = coded(parts)
    packed = encode(strings(distinct))
    starts = np.concatenate(([0], np.cumsum([len(x) // 4 for x in packed], dtype=np.int64)))
    flat = np.frombuffer(b"".join(packed), np.uint32)
    ids, begins = spread(flat, starts, codes)
    return ids, begins[firsts]


def byte_letters() -> dict[int, str]:
    """The letter by which a byte-level vocabulary writes each byte: itself if visible, else one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


#: Words whose ids an encoder remembers at once.
MOST_KNOWN = 300_000


def library_encoder(vocabulary: bytes, special: bool = True, most_known: int = 200_000) -> Encoder:
    """Encode pieces with the tokenizers library and the vocabulary file's content.

    Strings of special tokens get those tokens' ids, or are plain text if not ``special``.
    The ids of about ``most_known`` words are remembered.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core; threads of the library's own only take memory
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not special
    merge, letters = tokenizer.model.tokenize, byte_letters()
    # A word with marks behind it is two words to the library's pre-tokenizer.
    marked = re.compile(r"( ?[^\W\d_]+)([.,;:!?]+)").fullmatch
    known: dict[str, bytes] = {}

    def word(text: str) -> bytes:
        if (found := known.get(text)) is None:
            # Of ASCII letters and a space before them, only the space has another letter.
            shown = text.replace(" ", letters[0x20]) if text.isascii() else text.encode().decode("latin-1").translate(letters)
            found = known[text] = array("I", [t.id for t in merge(shown)]).tobytes()
        return found

    def encode(parts: Iterable[str]) -> list[bytes]:
        if len(known) > most_known:
            known.clear()
        out: list = []
        rest = []

        for part in parts:
            if (ids := known.get(part)) is not None:
                out.append(ids)
            elif part[part[:1] == " " :].isalpha():
                out.append(word(part))
            elif (found := marked(part)) and found[1][found[1][:1] == " " :].isalpha():
                out.append(word(found[1]) + word(found[2]))
            else:
                rest.append((len(out), part))
                out.append(None)
        for k in range(0, len(rest), 10_000):  # the library's results are large
            some = rest[k : k + 10_000]
            for (at, _), ids in zip(some, tokenizer.encode_batch_fast([part for _, part in some], add_special_tokens=False)):
                out[at] = array("I", ids.ids).tobytes()
        return out

    return encode


def read_vocabulary(path: str) -> bytes:
    """The content of a vocabulary file, read where the job is started and sent along with it."""
    with open(path, "rb") as file:
        return file.read()

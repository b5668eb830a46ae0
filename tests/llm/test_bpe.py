"""Byte-pair coding against the tokenizers library."""

import os

import numpy as np
import pyarrow as pa
import pytest

from emporia.llm.bpe import BytePairCoder, encode_and_decode
from emporia.llm.vocabulary import library_encoder, read_vocabulary, token_ids

# Made-up texts with awkward white space, special tokens and scripts.
TEXTS = [
    "a  b", "a \n b", " a", "a   ", "\t\n  x y <|endoftext|> z<|endoftext|>  k", "", None, "é è  x　 y  z",
    "don't I'll  we've", "12 34a b5 ... !! a", "x" * 3000, "aaaa aaaaaaa a", "日本 語 　。 テスト", "\x85 a b",
    "🙂 🙂  🙂\x00 a\x1f b", "the same words the same words", "the same words the same words",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def expected(vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.mark.parametrize("kind", ["own", "library"])
def test_ids_match_whole_text_encoding(vocabulary, expected, kind):
    encode = BytePairCoder(vocabulary).encode if kind == "own" else library_encoder(vocabulary)
    for texts, ids_wanted in ((pa.array(TEXTS), expected), (pa.array(TEXTS).slice(4, 9), expected[4:13])):
        ids, begins = token_ids(texts, encode)
        assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == ids_wanted


def test_job_keeps_every_row_and_round_trips(spark, vocabulary, expected):
    rows = [(k, t, "clash") for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in encode_and_decode(docs, vocabulary).collect()}
    assert len(got) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        assert np.frombuffer(got[k].ids, "<u4").tolist() == expected[k]
        assert got[k].decoded == (text or "")


def test_empty_table(spark, vocabulary):
    assert encode_and_decode(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0


def test_broken_characters_decode_to_replacement(vocabulary):
    coder = BytePairCoder(vocabulary)
    assert coder.decode([coder.first[0xC3]]) == "\ufffd"

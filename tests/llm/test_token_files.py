"""Packed token files: exact round trips of ids and whole tables."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emporia.llm.texts import work_folder
from emporia.llm.token_files import pack, read_token_files, unpack, write_token_files
from emporia.llm.vocabulary import read_vocabulary


@settings(deadline=None, max_examples=60)
@given(st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2**32 - 1)), max_size=700))
def test_pack_round_trip(values):
    ids = np.array(values, np.uint32)
    assert (unpack(pack(ids)) == ids).all()


def test_outliers_do_not_widen_a_block():
    ids = np.arange(128, dtype=np.uint32) % 8
    plain = len(pack(ids))
    ids[5] = 4_000_000_000
    assert len(pack(ids)) == plain + 5  # one exception: a slot and its high bits


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_files_hold_all_documents_in_order(spark, vocabulary):
    from tokenizers import Tokenizer

    # Made-up rows: null, empty, repeated and long texts, and a column that clashes with the files' own.
    texts = {k: f"word{k % 7} and more " * (k % 13) for k in range(300)} | {5: None, 6: "", 7: "long text " * 20000}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, part int").repartition(7)
    path = work_folder(spark, "test-token-files")
    write_token_files(docs, vocabulary, path)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.doc_id)
    tokenizer, start = Tokenizer.from_buffer(vocabulary), 0
    assert [r.doc_id for r in rows] == list(range(300))
    for row in rows:
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == ids
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_repeated_ids_and_an_empty_table(spark, vocabulary):
    path = work_folder(spark, "test-token-files")
    write_token_files(spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (None, "z")], "doc_id long, text string"), vocabulary, path)
    got = sorted((r.start, r.doc_id) for r in read_token_files(spark, path).collect())
    assert got == [(0, None), (2, 1), (4, 1), (6, 1)]
    path = work_folder(spark, "test-token-files")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), vocabulary, path)
    assert read_token_files(spark, path).count() == 0

"""Ids and decoded texts equal those of the tokenizers library on whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm import bpe, token_store
from shoplake.llm.queries import BYTE_TOKENIZER, END_ID, WORD_TOKENIZER, tokenizer_file


def whole_ids(name, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, [tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows]


def test_encoding_and_decoding_equal_the_library(odd_docs, odd_rows):
    path = tokenizer_file(BYTE_TOKENIZER)
    got = bpe.decode(bpe.encode(odd_docs, path), path).collect()
    tokenizer, want = whole_ids(BYTE_TOKENIZER, odd_rows)
    decoded = [tokenizer.decode(ids, skip_special_tokens=False) for ids in want]
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(((r.doc_id, r.ids, r.decoded) for r in got), key=key) == sorted(zip([r[0] for r in odd_rows], want, decoded, strict=True), key=key)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_any_mix_of_blanks_and_signs_is_encoded_like_the_library(name):
    pick = random.Random(9)
    signs = [" ", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "\x1f", "\x01", "a", "Word", "word", "'s", "'", "12", "é", "e\u0301", "Σ", "İ", "<|endoftext|>", "<|ENDOFTEXT|>", ",", "\U0001f375"]
    texts = ["".join(pick.choices(signs, k=pick.randrange(12))) for _ in range(3000)]
    _, want = whole_ids(name, list(enumerate(texts)))
    definition = bpe.read_definition(tokenizer_file(name))
    words = bpe.plain_words(definition, bpe.split_words(definition, pa.array(texts))[0].dictionary).unique()[::2]
    table = bpe.WordTable(pa.table({"hash": bpe.word_hashes(words).view("int64"), "ids": bpe.encode_words(definition, words.to_pylist())}))
    assert table.encode(definition, pa.array(texts)).to_pylist() == want


def test_table_leaves_out_words_that_few_slices_hold():
    slices = [pa.array(["every", f"only{i}", *["twice"] * (i < 2)]) for i in range(10)]
    assert sorted(bpe.frequent_words(slices).to_pylist(), key=str) == [{"word": "every", "slices": 10}, {"word": "twice", "slices": 2}]
    assert bpe.frequent_words(slices[:1]).column("word").to_pylist() == ["every", "only0", "twice"]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_words_encoded_together_have_the_ids_they_have_alone(name):
    definition = bpe.read_definition(tokenizer_file(name))
    for words in (["", " a", "b's", "  ", "", "<|endof", "text|>"], ["a", "b<|endoftext|>c", "<|startoftext|>", ""], []):
        _, want = whole_ids(name, list(enumerate(words)))
        assert bpe.encode_words(definition, words).to_pylist() == want


def test_ids_outside_the_vocabulary_decode_to_nothing(spark):
    encoded = spark.createDataFrame([(1, [64, -5, 10**8, 65]), (2, []), (3, [447])], "doc_id bigint, ids array<int>")
    got = {r.doc_id: r.decoded for r in bpe.decode(encoded, tokenizer_file(BYTE_TOKENIZER)).collect()}
    assert got == {1: "ab", 2: "", 3: "�"}


def test_stored_tokens_come_back_in_order(spark, tmp_path, odd_docs, odd_rows):
    path = os.path.join(tmp_path, "store")
    token_store.write(odd_docs, tokenizer_file(WORD_TOKENIZER), END_ID, path)
    got = sorted(token_store.read(spark, path).collect(), key=lambda r: r.start)
    _, ids = whole_ids(WORD_TOKENIZER, odd_rows)
    want = sorted(((r[0], [*i, END_ID]) for r, i in zip(odd_rows, ids, strict=True)), key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    assert [r.doc_id for r in got] == [w[0] for w in want]
    assert sorted((r.doc_id is None, r.doc_id or 0, r.ids) for r in got) == sorted((w[0] is None, w[0] or 0, w[1]) for w in want)
    place = 0
    for r in got:
        assert r.start == place
        place += len(r.ids)
    sums = token_store.checksums(token_store.read(spark, path)).collect()
    crc = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    assert sorted(tuple(r)[1:] for r in sums) == [(r.start, len(r.ids), crc(r.ids)) for r in got]


def test_any_token_can_be_read_alone():
    ids = np.array([0, 255, 256, 49407, 70_000, 2] * 400, np.int64)
    block = token_store.Block(token_store.pack(ids, np.array([7]), np.array([False]), np.array([0])))
    assert [block.token(i) for i in range(len(ids))] == ids.tolist() == block.tokens().tolist()


def test_empty_table(spark, tmp_path, no_docs):
    path = tokenizer_file(BYTE_TOKENIZER)
    assert bpe.decode(bpe.encode(no_docs, path), path).count() == 0
    token_store.write(no_docs, path, END_ID, os.path.join(tmp_path, "none"))
    assert token_store.read(spark, os.path.join(tmp_path, "none")).count() == 0

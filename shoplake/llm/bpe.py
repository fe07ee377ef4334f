"""Byte-pair encoding and decoding of whole texts through one table of distinct words.

Texts are split before white space, where no token of the supported tokenizers crosses. Spark gathers the
distinct words that come up again and again in slices of text, and they are encoded once into a table of words and
ids. It goes to every executor, where the ids are joined back to the words by position. Most distinct words of a large
corpus are rare; they would fill the shuffle and the table but save little work, so they are encoded in each of their
slices. The table holds ``TABLE_WORDS`` at most, those of the most slices. Decoding joins every id with its piece of
text and concatenates the pieces.

Results equal the tokenizers library's, special tokens in a text included, up to the chance that two words have
the same 64-bit hash. A missing text counts as empty and has no ids. Ids outside the vocabulary decode to nothing.
An empty table gives an empty result.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.llm.common import stored

#: Code points with the Unicode property White_Space.
SPACES = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
WORD = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
#: A text in which blanks stand singly between words can be cut at its blanks; MARK does the cutting.
MARK = "\x01"
UNEVEN = f"{MARK}| [{SPACES}]|[{SPACES}] "
#: Characters of text that are split (or ids that are decoded) at once, and words that the tokenizer takes at once (its
#: results are large objects).
SLICE = 2_000_000
IDS_AT_ONCE = 500_000
WORDS_AT_ONCE = 5_000
#: Slices whose words are compared before any is sent, and the part of them (one in so many) that must hold a frequent word.
COMPARED = 16
HELD_BY = 8
#: Words of the table that is sent to every executor, at about 30 bytes each.
TABLE_WORDS = 3_000_000


@functools.lru_cache(maxsize=2)
def _encoder(definition: str):
    """The tokenizer, whether it drops white space and lower-cases, and a special token that can stand between words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    bare, spaced = (tokenizer.encode(text, add_special_tokens=False).ids for text in ("ab", " \t\n\x0b\x0c\rAB\n "))
    special = tokenizer.get_added_tokens_decoder().items()
    marks = [(t.content, i) for i, t in special if t.special and not (t.normalized or t.lstrip or t.rstrip or t.single_word)]
    return tokenizer, bare == spaced, min(marks, default=None)


def slices(lengths: np.ndarray, most: int = SLICE) -> Iterator[tuple[int, int]]:
    """Ranges of rows with ``most`` characters or ids at most; a longer row stands alone."""
    start, size = 0, 0
    for i, length in enumerate(lengths.tolist()):
        if i > start and size + length > most:
            yield start, i
            start, size = i, 0
        size += length
    if len(lengths):
        yield start, len(lengths)


def text_slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """A batch a slice at a time, with its texts; a missing one is empty."""
    lengths = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    for start, end in slices(lengths):
        part = batch.slice(start, end - start)
        yield part, pc.fill_null(part.column("text"), "")


def split_words(definition: str, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts as one column, and where each text's words start and end in it."""
    if _encoder(definition)[1]:
        words = pc.ascii_split_whitespace(texts)
        return words.flatten().dictionary_encode(), words.offsets.to_numpy() - words.offsets[0].as_py()
    uneven = pc.match_substring_regex(texts, UNEVEN).to_numpy(zero_copy_only=False)
    even = pc.split_pattern(pc.replace_substring(texts.filter(pa.array(~uneven)), " ", f"{MARK} "), MARK)
    rest = [WORD.findall(text) for text in texts.filter(pa.array(uneven)).to_pylist()]
    lists = pa.concat_arrays([even, pa.array(rest, pa.list_(pa.string()))])
    place = np.empty(len(texts), np.int64)
    place[np.concatenate([np.flatnonzero(~uneven), np.flatnonzero(uneven)])] = np.arange(len(texts))
    words = lists.take(pa.array(place))
    return words.flatten().dictionary_encode(), words.offsets.to_numpy() - words.offsets[0].as_py()


def plain_words(definition: str, words: pa.Array) -> pa.Array:
    """Words in the form in which the table holds them: A to Z in lower case where that gives the same ids.

    A special token in capitals is none, so words that could hold one stay as they are.
    """
    if not _encoder(definition)[1]:
        return words
    return pc.if_else(pc.match_substring(words, "<|"), words, pc.ascii_lower(words))


def encode_words(definition: str, words: list[str]) -> pa.ListArray:
    """The ids of each word, from the tokenizer.

    It encodes what stands between special tokens by itself, so words are joined by one of these: a single text takes it
    less time than many short ones. Where a word holds that token, the words are encoded one by one.
    """
    tokenizer, _, mark = _encoder(definition)
    found = [pa.array([], pa.list_(pa.int32()))]
    for start in range(0, len(words), WORDS_AT_ONCE):
        some = words[start:start + WORDS_AT_ONCE]
        if mark:
            ids = np.array(tokenizer.encode_batch_fast([mark[0].join([*some, ""])], add_special_tokens=False)[0].ids, np.int32)
            ends = np.flatnonzero(ids == mark[1])
            if len(ends) == len(some):
                offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
                found.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[ids != mark[1]])))
                continue
        encoded = tokenizer.encode_batch_fast(some, add_special_tokens=False)
        found.append(pa.array([e.ids for e in encoded], pa.list_(pa.int32())))
    return pa.concat_arrays(found)


def word_hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False) if len(words) else np.empty(0, np.uint64)


class WordTable:
    """Ids by the hash of their word, in the order of the hashes."""

    def __init__(self, encoded: pa.Table) -> None:
        order = np.argsort(encoded.column("hash").to_numpy().view(np.uint64))
        ids = encoded.column("ids").combine_chunks().take(pa.array(order))
        self.hashes = encoded.column("hash").to_numpy().view(np.uint64)[order]
        self.ends, self.ids = ids.offsets.to_numpy().copy(), ids.flatten().to_numpy().copy()

    def look_up(self, definition: str, words: pa.Array) -> pa.ListArray:
        """The ids of each word; those that the table lacks come from the tokenizer."""
        hashes, lists = word_hashes(words), pa.ListArray.from_arrays(pa.array(self.ends), pa.array(self.ids))
        place = np.searchsorted(self.hashes, hashes)
        known = place < len(self.hashes)
        known[known] = self.hashes[place[known]] == hashes[known]
        found = lists.take(pa.array(place[known]))
        fresh = encode_words(definition, words.filter(pa.array(~known)).to_pylist())
        place[known], place[~known] = np.arange(len(found)), len(found) + np.arange(len(fresh))
        return pa.concat_arrays([found, fresh]).take(pa.array(place))

    def encode(self, definition: str, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, joined from those of its words by position."""
        words, ends = split_words(definition, texts)
        joined = self.look_up(definition, plain_words(definition, words.dictionary)).take(words.indices)
        starts = joined.offsets.to_numpy()[ends] if len(joined) else np.zeros(len(ends), np.int32)
        return pa.ListArray.from_arrays(pa.array(starts - starts[0], pa.int32()), joined.flatten())


def frequent_words(slices: list[pa.Array]) -> pa.RecordBatch:
    """The words that more than one in HELD_BY of the slices hold, and how many do; all words of a few slices."""
    words, counts = pa.chunked_array(slices, pa.string()).value_counts().flatten()
    return pa.RecordBatch.from_arrays([words, counts], ["word", "slices"]).filter(pc.greater(pc.multiply(counts, HELD_BY), len(slices)))


def word_table(docs: DataFrame, definition: str, most: int = TABLE_WORDS):
    """A broadcast ``WordTable`` of the frequent words that several slices of text hold, at most ``most``."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for compared in itertools.batched(text_slices(batch), COMPARED):
                words = [plain_words(definition, split_words(definition, texts)[0].dictionary).unique() for _, texts in compared]
                yield frequent_words(words)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word")
            ids = encode_words(definition, words.to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(word_hashes(words).view(np.int64)), ids, batch.column("slices")], ["hash", "ids", "slices"])

    found = docs.select("text").mapInArrow(distinct, "word string, slices bigint")
    words = found.groupBy("word").agg(F.sum("slices").alias("slices")).where("slices > 1")
    table = stored(words.mapInArrow(encoded, "hash bigint, ids array<int>, slices bigint"), "word-table")
    if table.count() > most:
        table = table.orderBy(F.desc("slices"), "hash").limit(most)
    return docs.sparkSession.sparkContext.broadcast(WordTable(table.select("hash", "ids").toArrow()))


def read_definition(path: str) -> str:
    """A tokenizer file's content, read where the job is planned and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per input row: doc_id and ids (array of int)."""
    definition = read_definition(tokenizer_path)
    table = word_table(docs, definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), table.value.encode(definition, texts)], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


@functools.lru_cache(maxsize=1)
def _byte_letters() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def id_pieces(definition: str) -> pa.Array:
    """The bytes of each id of a byte-level vocabulary, special tokens included."""
    tokenizer, letters = json.loads(definition), _byte_letters()
    pieces = {i: bytes(letters[c] for c in piece) for piece, i in tokenizer["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in tokenizer["added_tokens"]}
    return pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.binary())


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids and any other columns) with the text that the ids stand for as ``decoded``."""
    definition = read_definition(tokenizer_path)
    schema = StructType([*encoded.schema.fields, StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = id_pieces(definition)
        for batch in batches:
            for start, end in slices(np.diff(batch.column("ids").offsets.to_numpy()), IDS_AT_ONCE):
                part = batch.slice(start, end - start)
                ids = part.column("ids")
                values = ids.flatten()
                values = pc.if_else(pc.and_(pc.greater_equal(values, 0), pc.less(values, len(pieces))), values, None)
                offsets = pc.subtract(ids.offsets, ids.offsets[0])
                lists = pa.ListArray.from_arrays(offsets, pc.fill_null(pieces.take(values), b""))
                text = [b.decode("utf-8", "replace") for b in pc.binary_join(lists, b"").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(text, pa.string())], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)

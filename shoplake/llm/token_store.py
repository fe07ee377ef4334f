"""Token ids in blocks of directly addressable codes: any token can be read without decoding a block.

A block cuts every id into chunks of eight bits, lowest first. Level 0 holds the first chunk of every
token; level k + 1 holds the next chunk of those tokens that need one. Each level but the last has a
bitmap of the tokens that go on, and a rank directory with the number of set bits before each group of
512. The place of a token's chunk in the next level is the rank of its bit.

``write`` stores the blocks in ascending doc_id order (a missing id first) as rows of a Parquet folder:
part, block, first_token (ids in all earlier blocks), n_tokens and payload. ``read`` returns every
document with its ids and position. A missing text counts as empty and still gets its end token. An
empty table gives an empty store.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.bpe import read_definition, text_slices, word_table
from shoplake.llm.common import sized_broadcast

RANK_BITS = 512
MAGIC = b"DAC1"
BLOCKS = "part int, block int, n_tokens bigint, payload binary"


def pack(ids: np.ndarray, doc_ids: np.ndarray, missing: np.ndarray, starts: np.ndarray) -> bytes:
    """One block: a header, the documents' ids and first tokens, and the levels."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        levels.append((rest.astype(np.uint8), more))
        if not more.any():
            break
        rest = rest[more] >> 8
    out = [MAGIC, struct.pack("<III", len(doc_ids), len(ids), len(levels)), doc_ids.astype("<i8").tobytes(), missing.astype(np.uint8).tobytes(), starts.astype("<i8").tobytes()]
    for chunks, more in levels:
        out += [struct.pack("<I", len(chunks)), chunks.tobytes()]
        bits = np.packbits(more, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint32))]) if len(more) else np.zeros(1)
        out += [bits.tobytes(), ranks.astype("<u4").tobytes()]
    return b"".join(out)


class Block:
    """A packed block; arrays are views of its bytes."""

    def __init__(self, payload: bytes) -> None:
        if payload[:4] != MAGIC:
            raise ValueError("Not a token block")
        docs, self.n_tokens, depth = struct.unpack_from("<III", payload, 4)
        self._at, self._payload = 16, payload
        self.doc_ids, self.missing, self.starts = self._take("<i8", docs), self._take("u1", docs) > 0, self._take("<i8", docs)
        self.levels = []
        for _ in range(depth):
            size = int(self._take("<u4", 1)[0])
            self.levels.append((self._take("u1", size), self._take("u1", -(-size // 8)), self._take("<u4", -(-size // RANK_BITS) + 1)))

    def _take(self, kind: str, count: int) -> np.ndarray:
        values = np.frombuffer(self._payload, kind, count, self._at)
        self._at += values.nbytes
        return values

    def token(self, place: int) -> int:
        """The id at one place, from a chunk, a bit and a rank per level."""
        value = 0
        for depth, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[place]) << (8 * depth)
            if not bits[place // 8] >> (place % 8) & 1:
                return value
            group = place // RANK_BITS
            between = np.unpackbits(bits[group * RANK_BITS // 8:place // 8 + 1], bitorder="little")
            place = int(ranks[group]) + int(between[:place - group * RANK_BITS].sum())
        return value

    def tokens(self) -> np.ndarray:
        """All ids, level by level from the last."""
        values = np.empty(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            more = np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)
            level = chunks.astype(np.uint32)
            level[more] |= values << 8
            values = level
        return values


def write(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Encode every text, append ``end_id`` and store the ids under ``path``, which must be new."""
    definition = read_definition(tokenizer_path)
    table = word_table(docs, definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, texts in text_slices(batch):
                keys, ids = rows.column("doc_id"), table.value.encode(definition, texts)
                ends = ids.offsets.to_numpy()[1:]
                tokens = np.insert(ids.flatten().to_numpy(), ends, end_id)
                starts = np.concatenate([[0], ends[:-1] + np.arange(1, len(ends))])
                payload = pack(tokens, keys.fill_null(0).to_numpy(zero_copy_only=False), keys.is_null().to_numpy(zero_copy_only=False), starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([len(tokens)], pa.int64()), pa.array([payload], pa.binary())],
                    ["part", "block", "n_tokens", "payload"],
                )
                block += 1

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCKS).write.parquet(path)


def open_store(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with first_token. One row per part (a written file) reaches the Spark driver."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    before, first = 0, []
    for row in blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():
        first.append((row.part, before))
        before += row.n
    parts = spark.createDataFrame(first, "of_part int, before bigint")
    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    places = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("inside"))
    places = places.join(parts, F.col("part") == F.col("of_part")).select("part", "block", (F.col("before") + F.col("inside")).alias("first_token"))
    return blocks.join(sized_broadcast(places), ["part", "block"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, payload in zip(batch.column("first_token").to_pylist(), batch.column("payload"), strict=True):
            block = Block(payload.as_buffer().to_pybytes())
            offsets = pa.array(np.append(block.starts, block.n_tokens).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(block.doc_ids, pa.int64(), mask=block.missing),
                    pa.array(first + block.starts, pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(block.tokens().astype(np.int32))),
                ],
                ["doc_id", "start", "ids"],
            )


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it) and ids."""
    return open_store(spark, path).select("first_token", "payload").mapInArrow(_documents, "doc_id bigint, start bigint, ids array<int>")


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values, ends = ids.flatten().to_numpy(), ids.offsets.to_numpy()
        ends = ends - ends[0]
        sums = [zlib.crc32(values[a:b].astype("<u4").tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def checksums(stored: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 (of the ids as little-endian 32-bit integers) of read documents."""
    return stored.mapInArrow(_checked, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")

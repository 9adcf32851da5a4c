"""Store a tokenized corpus compactly and read it back in document order.

Ids are written in pages of whole documents. A page cuts its ids into
blocks; each block subtracts its least id, packs the differences at the
width that costs least over the block's percentiles, and lists the few that
need more bits as exceptions. The page indexes where its blocks start.
Pages are rows of a Parquet table, so Spark's commit protocol covers lost
executors, and page counts can be read without the ids.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulselake.llm.word_tokens import default_vocabulary, word_tokenizer
from pulselake.session import workspace
from pulselake.sources.tables import read_table

BLOCK_IDS = 4096
PAGE_IDS = 1 << 17
END_OF_DOCUMENT = 2

#: Number of ids, least id, number of exceptions, bits per difference.
BLOCK_HEADER = struct.Struct("<IIIB")
EXCEPTION_BYTES = 6


def pack_block(ids: np.ndarray) -> bytes:
    """Encode up to BLOCK_IDS unsigned 32-bit ids."""
    least = ids.min()
    rest = ids - least
    needed = np.bincount(np.frexp(rest)[1], minlength=33)
    beyond = len(ids) - np.cumsum(needed)
    width = int(np.argmin(np.arange(33) * len(ids) / 8 + beyond * EXCEPTION_BYTES))
    large = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width,
                         bitorder="little")
    return b"".join([BLOCK_HEADER.pack(len(ids), least, len(large), width),
                     np.packbits(bits, bitorder="little").tobytes(),
                     large.astype("<u2").tobytes(), rest[large].astype("<u4").tobytes()])


def unpack_block(data: bytes, at: int) -> np.ndarray:
    """Decode the block that starts at a byte of a page."""
    count, least, n_large, width = BLOCK_HEADER.unpack_from(data, at)
    at += BLOCK_HEADER.size
    size = -(-count * width // 8)
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=count * width,
                                    bitorder="little").reshape(count, width)
    rest = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    at += size
    where = np.frombuffer(data, "<u2", n_large, at)
    rest[where] = np.frombuffer(data, "<u4", n_large, at + 2 * n_large)
    return rest + np.uint32(least)


def write_tokens(docs: DataFrame, path: str, vocabulary: str, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = END_OF_DOCUMENT) -> None:
    """Tokenize documents and write their ids in ascending order of the id column.

    A null or empty text is its end id alone. Null ids come first; rows with
    equal ids follow one another, by a hash of their text: Spark samples what it
    sorts by, and whole texts would all pass through the driver.
    """
    key = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("n_ids", T.LongType()), T.StructField("keys", T.ArrayType(key)),
        T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("block_starts", T.ArrayType(T.LongType())),
        T.StructField("blocks", T.BinaryType())])
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, start = word_tokenizer(vocabulary), TaskContext.get().partitionId(), 0
        keys, texts, waiting = [], [], 0

        def page() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            blocks = [pack_block(ids[k:k + BLOCK_IDS]) for k in range(0, len(ids), BLOCK_IDS)]
            starts = np.cumsum([0, *map(len, blocks)])[:-1]
            row = [part, start, len(ids), keys, [len(t) // 4 for t in texts], starts.tolist(),
                   b"".join(blocks)]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(key_type),
                     pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                              schema.names)

        for batch in batches:
            key_type = batch.column(0).type
            for value, text in zip(batch.column(0), batch.column(1)):
                keys.append(value.as_py())
                texts.append(tokenizer.encode(text.as_py()) + end)
                waiting += len(texts[-1]) // 4
                if waiting >= PAGE_IDS:
                    yield page()
                    start += waiting
                    keys, texts, waiting = [], [], 0
        if keys:
            yield page()

    (docs.select(id_col, text_col).orderBy(id_col, F.xxhash64(text_col))
     .mapInArrow(encode, schema).write.parquet(path))


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id column, start, n_tokens, ids) of every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned
    32-bit little-endian integers. Only one count per written part passes
    through the driver.
    """
    pages = spark.read.parquet(path)
    sizes = dict(pages.groupBy("part").agg(F.sum("n_ids")).collect())
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]
    schema = T.StructType([
        T.StructField(id_col, pages.schema["keys"].dataType.elementType),
        T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                page = {name: batch.column(name)[row] for name in batch.schema.names}
                data = page["blocks"].as_py()
                ids = np.concatenate([unpack_block(data, at)
                                      for at in page["block_starts"].as_py()]).astype("<u4")
                lengths = page["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                first = before[page["part"].as_py()] + page["start"].as_py()
                edges = pa.array(np.concatenate([[0], ends * 4]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [page["keys"].values, pa.array(first + ends - lengths), pa.array(lengths),
                     pa.Array.from_buffers(pa.binary(), len(lengths), [
                         None, edges.buffers()[1], pa.py_buffer(ids.tobytes())])], schema.names)

    return (pages.select("part", "start", "keys", "lengths", "block_starts", "blocks")
            .mapInArrow(decode, schema))


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ids of all documents, read them back and give a checksum for each."""
    path = workspace(spark, "tokens")
    write_tokens(read_table(spark, base_dir, "documents"), path, default_vocabulary())
    return (read_tokens(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))

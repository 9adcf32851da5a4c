"""Pack documents into training sequences of bounded length and even cost.

Each task tokenizes its documents and packs them a group at a time, so no
shuffle is needed and a group of a few million ids bounds memory. Within a
group, pieces go in descending length to the sequence with room whose
estimated cost (linear plus quadratic attention) is lowest. What fits
nowhere whole is cut over the room that is left, so a group fills all its
sequences but the last; the documents of that one open the next group.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulselake.llm.word_tokens import default_vocabulary, word_tokenizer
from pulselake.sources.tables import read_table

CAPACITY = 2048
GROUP_SEQUENCES = 256
END_OF_DOCUMENT = 1
ID_BYTES = 4

#: Width of attention's feed-forward part in tokens: a piece of this length
#: spends as much on attending to itself as on everything linear in its length.
LINEAR_TOKENS = 4096


class Piece(NamedTuple):
    """A run of one document's ids; ``row`` tells documents of a task apart."""

    row: int
    start: int
    length: int


def cost(length: int) -> float:
    """Estimated work for a piece: linear layers plus attention within it."""
    return length * (1 + length / LINEAR_TOKENS)


def balance(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Sequences that hold all pieces; every one but the last is full."""
    whole = [[Piece(p.row, p.start + k, capacity)] for p in pieces
             for k in range(0, p.length - capacity + 1, capacity)]
    rest = [Piece(p.row, p.start + p.length - p.length % capacity, p.length % capacity)
            for p in pieces if p.length % capacity]
    rest.sort(key=lambda p: -p.length)
    total = sum(p.length for p in rest)
    count = -(-total // capacity)
    room = [capacity] * count
    if count:
        room[-1] = total - capacity * (count - 1)
    sequences: list[list[Piece]] = [[] for _ in room]
    cheapest = [(0.0, k) for k in range(count)]
    spill = []
    for piece in rest:
        passed = []
        while cheapest and room[cheapest[0][1]] < piece.length:
            passed.append(heapq.heappop(cheapest))
        if cheapest:
            spent, k = cheapest[0]
            sequences[k].append(piece)
            room[k] -= piece.length
            heapq.heapreplace(cheapest, (spent + cost(piece.length), k))
        else:
            spill.append(piece)
        for entry in passed:
            if room[entry[1]]:
                heapq.heappush(cheapest, entry)
    k = 0
    for row, start, length in spill:
        while length:
            while not room[k]:
                k += 1
            part = min(length, room[k])
            sequences[k].append(Piece(row, start, part))
            room[k] -= part
            start, length = start + part, length - part
    return whole + sequences


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = CAPACITY,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Columns: the id column, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence) and ``ids`` (unsigned 32-bit little-endian). A null or empty text is its end id
    alone; rows with equal ids are packed as documents of their own.
    """
    key = docs.schema[id_col]
    schema = T.StructType([T.StructField(id_col, key.dataType)] + [
        T.StructField(name, T.LongType()) for name in
        ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("ids", T.BinaryType())])
    end = end_id.to_bytes(ID_BYTES, "little")
    limit = GROUP_SEQUENCES * capacity

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary)
        sequence = TaskContext.get().partitionId() << 40
        docs, pieces, waiting = {}, [], 0

        def rows(sequences: list[list[Piece]], names: list[str]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for placed in sequences:
                offset = 0
                for row, start, length in placed:
                    value, ids = docs[row]
                    out.append((value, start, length, len(ids) // ID_BYTES, sequence, offset,
                                ids[start * ID_BYTES:(start + length) * ID_BYTES]))
                    offset += length
                sequence += 1
            columns = list(zip(*out))
            kinds = [key_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names)

        number = 0
        for batch in batches:
            key_type = batch.column(0).type
            for value, text in zip(batch.column(0), batch.column(1)):
                ids = tokenizer.encode(text.as_py()) + end
                docs[number] = value.as_py(), ids
                pieces.append(Piece(number, 0, len(ids) // ID_BYTES))
                waiting += len(ids) // ID_BYTES
                number += 1
                if waiting >= limit:
                    *full, last = balance(pieces, capacity)
                    if full:
                        yield rows(full, schema.names)
                    docs = {p.row: docs[p.row] for p in last}
                    pieces, waiting = last, sum(p.length for p in last)
        if pieces:
            yield rows(balance(pieces, capacity), schema.names)
        tokenizer.clear()  # workers stay for later stages, which need the memory

    return docs.select(id_col, text_col).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 ids, with a checksum per piece."""
    docs = read_table(spark, base_dir, "documents")
    return (pack_documents(docs, default_vocabulary())
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                    "doc_tokens", "sequence_id", "offset"))

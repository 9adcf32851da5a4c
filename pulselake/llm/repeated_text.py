"""Remove passages that occur more than once in a corpus, byte by byte.

Works by prefix-free parsing, with Spark tables for its parts. Every string
of LENGTH bytes is cut at its trigger: the 50 bytes within it whose rolling
hash is least. Neighbouring strings with one trigger form a phrase. Phrases
overlap by all but one byte of a string, so each string lies in exactly one
phrase per place, and equal strings have equal triggers. The parse is the
list of phrases of all documents, the dictionary holds each phrase once.

A phrase that occurs twice in the parse repeats as a whole. What else repeats
does so within two different phrases of one trigger: only their strings are
ordered, in blocks and then one by one, by a hash of their bytes. That puts
equal ones side by side without sorting any text. Copies thus cost one
dictionary entry however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulselake.llm.text_bytes import BASE, BASE_INVERSE, byte_slices, mix, powers
from pulselake.session import workspace
from pulselake.sources.tables import read_table

LENGTH = 200
TRIGGER = 50

#: Strings per block when phrases of one trigger are compared in part.
BLOCKS = (16, 1)

#: Starts looked at together; a longer text is parsed in several pieces.
PIECE_BYTES = 1 << 20
PLACE = np.uint64((1 << 21) - 1)


def window_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of bytes, from running sums of bytes times powers of BASE."""
    spans = (sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(sums))[starts]
    return mix(spans ^ ((ends - starts).astype(np.uint64) * BASE_INVERSE))


def running_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return sums


def least_of_runs(values: np.ndarray, size: int) -> np.ndarray:
    """Least of each run of so many values, doubling the run's length."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - (size - width)], values[size - width:])


def parse(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Phrases of a slice of texts, with starts counted from the beginning of each text.

    Strings start from ``first`` to ``last``. Adjacent equal phrases, as in a
    text that repeats one character, are joined: ``times`` counts them and
    ``size`` is the number of strings of one.
    """
    count = max(len(data) - LENGTH + 1, 0)
    row = np.searchsorted(offsets, np.arange(count), "right") - 1
    whole = np.arange(count) + LENGTH <= offsets[row + 1]
    if not whole.any():
        return {}
    sums = running_sums(data)
    at = np.arange(len(data) - TRIGGER + 1)
    hashes = window_hashes(sums, at, at + TRIGGER)
    chosen = (least_of_runs((hashes & ~PLACE) | at.astype(np.uint64), LENGTH - TRIGGER + 1)
              & PLACE).astype(np.int64)
    new = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])])
    first = np.flatnonzero(new & whole)
    last = np.flatnonzero(whole & np.concatenate([new[1:] | ~whole[1:], [True]]))
    phrase = window_hashes(sums, first, last + LENGTH)
    same = np.concatenate([[False], (phrase[1:] == phrase[:-1]) & (first[1:] == last[:-1] + 1)
                           & (row[first[1:]] == row[first[:-1]])])
    head = np.flatnonzero(~same)
    times = np.diff(np.concatenate([head, [len(first)]]))
    start, row = first[head], row[first[head]]
    return {"row": row, "first": start - offsets[row], "last": last[head + times - 1] - offsets[row],
            "size": last[head] - start + 1, "trigger": chosen[start] - start, "times": times,
            "core": hashes[chosen[start]], "whole": phrase[head]}


def split_phrases(data: np.ndarray, offsets: np.ndarray, trigger: np.ndarray, width: int
                  ) -> dict[str, np.ndarray]:
    """Cut the strings of phrases into blocks by their distance from the trigger.

    ``core`` hashes the bytes that all strings of an uncut block share, so
    equal strings of two phrases lie in blocks of one core.
    """
    at = np.arange(max(len(data) - LENGTH + 1, 0))
    row = np.searchsorted(offsets, at, "right") - 1
    whole = at + LENGTH <= offsets[row + 1]
    at, row = at[whole], row[whole]
    block = (offsets[row] + trigger[row] - at) // width
    new = np.concatenate([[True], (block[1:] != block[:-1]) | (row[1:] != row[:-1])])
    head = np.flatnonzero(new)
    first, last = at[head], at[np.concatenate([head[1:], [len(at)]]) - 1]
    row, block = row[head], block[head]
    place, sums = offsets[row] + trigger[row], running_sums(data)
    return {"row": row, "first": first - offsets[row], "last": last - offsets[row],
            "core": window_hashes(sums, place - block * width,
                                  place - (block + 1) * width + 1 + LENGTH),
            "whole": window_hashes(sums, first, last + LENGTH)}


def parse_documents(docs: DataFrame) -> DataFrame:
    """The parse: one row per phrase of every document (columns id, twin, text)."""
    schema = T.StructType([docs.schema["id"], docs.schema["twin"], *[
        T.StructField(n, T.LongType())
        for n in ("core", "whole", "first", "last", "size", "trigger", "times")]])

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for data, offsets in byte_slices(batch.column("text")):
                for piece in range(0, len(data), PIECE_BYTES):
                    end = min(piece + PIECE_BYTES + LENGTH - 1, len(data))
                    edges = np.clip(offsets, piece, end) - piece
                    found = parse(data[piece:end], edges)
                    if found:
                        row = found["row"]
                        ahead = np.maximum(piece - offsets[row], 0)
                        found["first"], found["last"] = found["first"] + ahead, found["last"] + ahead
                        keys = [batch.column(n).take(pa.array(row + start)) for n in ("id", "twin")]
                        yield pa.RecordBatch.from_arrays(
                            keys + [pa.array(found[n].view(np.int64)) for n in schema.names[2:]],
                            schema.names)
                start += len(offsets) - 1

    return docs.select("id", "twin", "text").mapInArrow(phrases, schema)


def cut_phrases(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Add the bytes of dictionary phrases, read from one document that holds each."""
    places = chosen.groupBy("id", "twin").agg(
        F.collect_list(F.struct("first", "size", "trigger", "times")).alias("places"))

    @F.arrow_udf(T.ArrayType(T.BinaryType()))
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, wanted in zip(texts, places):
            data = memoryview(text.as_buffer())
            out.append([bytes(data[p["first"]:p["first"] + p["size"] + LENGTH - 1])
                        for p in wanted.as_py()])
        return pa.array(out, pa.list_(pa.binary()))

    return (docs.join(places, same_document(docs, places))
            .select(docs["id"], docs["twin"], "places", cut("text", "places").alias("cuts"))
            .select("id", "twin", F.explode(F.arrays_zip("places", "cuts")).alias("p"))
            .select("id", "twin", "p.places.*", F.col("p.cuts").alias("bytes")))


def split_dictionary(phrases: DataFrame, width: int) -> DataFrame:
    """Blocks of so many strings of every phrase."""
    names = ("core", "whole", "first", "last")
    schema = T.StructType([phrases.schema["id"], phrases.schema["twin"], *[
        T.StructField(n, T.LongType()) for n in (*names, "size", "trigger", "times")],
        T.StructField("bytes", T.BinaryType())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for data, offsets in byte_slices(batch.column("bytes")):
                rows = batch.slice(start, len(offsets) - 1)
                start += len(offsets) - 1
                place = rows.column("trigger").to_numpy()
                found = split_phrases(data, offsets, place, width)
                row, first, last = found["row"], found["first"], found["last"]
                begin = offsets[row] + first
                column = lambda n: rows.column(n).take(pa.array(row))
                texts = [data[a:b].tobytes() for a, b in zip(
                    begin.tolist(), (offsets[row] + last + LENGTH).tolist())] if width > 1 else None
                ahead = rows.column("first").to_numpy()[row]
                yield pa.RecordBatch.from_arrays([
                    column("id"), column("twin"), pa.array(found["core"].view(np.int64)),
                    pa.array(found["whole"].view(np.int64)), pa.array(first + ahead),
                    pa.array(last + ahead), pa.array(last - first + 1), pa.array(place[row] - first),
                    column("times"), pa.array(texts or [None] * len(row), pa.binary())],
                    schema.names)

    return phrases.select("id", "twin", "first", "trigger", "times", "bytes").mapInArrow(
        blocks, schema)


def same_document(a: DataFrame, b: DataFrame) -> Column:
    return a["id"].eqNullSafe(b["id"]) & (a["twin"] == b["twin"])


def saved(frame: DataFrame, path: str) -> DataFrame:
    """Write a table once, so that later steps neither repeat it nor lose it."""
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.parquet(path)


def match(rows: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """(places that repeat as a whole, one place of each entry that may repeat in part)."""
    cores = saved(rows.groupBy("core").agg(F.sum("times").alias("n"), F.min("whole").alias("low"),
                                           F.max("whole").alias("high"))
                  .where("n > 1").select("core", (F.col("low") < F.col("high")).alias("mixed")),
                  f"{path}/cores")
    shared = saved(rows.join(cores, "core"), f"{path}/shared")
    others = [c for c in rows.columns if c not in ("core", "whole", "times")]
    entries = saved(shared.groupBy("core", "whole").agg(
        F.least(F.sum("times"), F.lit(2)).cast("long").alias("times"),
        F.first("mixed").alias("mixed"), *[F.first(c).alias(c) for c in others])
        .where("mixed or times > 1"), f"{path}/entries")
    repeated = shared.join(entries.where("times > 1").select("core", "whole"), ["core", "whole"])
    return repeated.select("id", "twin", "first", "last"), entries.where("mixed")


def find_repeats(docs: DataFrame, path: str) -> DataFrame:
    """(id, twin, first, last): starts of strings that also start elsewhere."""
    found, entries = match(parse_documents(docs), f"{path}/phrases")
    phrases = cut_phrases(docs, entries)
    for width in BLOCKS:
        more, phrases = match(saved(split_dictionary(phrases, width), f"{path}/{width}"),
                              f"{path}/blocks-{width}")
        found = found.unionByName(more)
    return found


@F.arrow_udf(T.StructType([T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_removed", T.LongType()),
                           T.StructField("n_spans", T.LongType()),
                           T.StructField("kept", T.BinaryType())]))
def cut_repeats(texts: pa.Array, starts: pa.Array) -> pa.Array:
    """Remove the strings that start in some ranges from each text."""
    rows = []
    for text, ranges in zip(texts, starts):
        data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
        depth = np.zeros(len(data) + 1, np.int64)
        if ranges.is_valid:
            first, last = (ranges.values.field(n).to_numpy() for n in ("first", "last"))
            np.add.at(depth, first, 1)
            np.add.at(depth, last + LENGTH, -1)
        gone = np.cumsum(depth[:-1]) > 0
        begins = gone & ~np.concatenate([[False], gone[:-1]])
        rows.append((len(data), int(gone.sum()), int(begins.sum()), data[~gone].tobytes()))
    columns = list(zip(*rows)) or [()] * 4
    kinds = [pa.int64()] * 3 + [pa.binary()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id column, n_bytes, n_removed, n_spans, kept) for every document.

    ``kept`` holds the bytes outside all repeated strings; it may begin or end
    within a character. All copies of a string go, also within one document.
    A null text counts as empty. Rows may share an id, which may be null.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("twin"),
                       F.col(text_col).alias("text"))
    found = find_repeats(rows.where(F.octet_length("text") >= LENGTH),
                         workspace(docs.sparkSession, "repeats"))
    ranges = found.groupBy("id", "twin").agg(
        F.collect_list(F.struct("first", "last")).alias("ranges"))
    return (rows.join(ranges, same_document(rows, ranges), "left")
            .select(rows["id"].alias(id_col), cut_repeats("text", "ranges").alias("cut"))
            .select(id_col, "cut.*"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are gone."""
    return (remove_repeats(read_table(spark, base_dir, "documents"))
            .withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"))

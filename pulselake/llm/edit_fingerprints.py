"""Fingerprint texts so that a small edit changes a small part.

A walk over the text's UTF-8 bytes writes each one once or more: at every
step a shared random bit, which depends on the byte and the step, says whether
to move on. After an edit, the walks over both texts soon meet again, so their
outputs differ in few steps (edit distance becomes Hamming distance). The
fingerprint keeps the bytes at the steps of least hash, the same ones for all
texts of one length and nearly the same for others. Search joins texts on
bands of those steps and verifies each pair by its whole fingerprint.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulselake.llm.text_bytes import BASE, mix

SAMPLES = 128
BANDS = 16
LIKENESS = 0.8
PERIOD = 256
SEED = 20

#: Fingerprints kept per worker by digest of the text, so that copies are walked once.
KEPT = 1 << 15
_known: dict[bytes, str] = {}


@functools.cache
def next_states() -> list[bytes]:
    """By byte: the step, modulo PERIOD, at which the walk has moved on, for each step before."""
    moves = np.random.default_rng(SEED).integers(0, 2, (256, PERIOD)).astype(bool)
    tables = []
    for move in moves:
        stops = np.flatnonzero(np.tile(move, 2))
        tables.append(bytes(((stops[np.searchsorted(stops, np.arange(PERIOD))] + 1) % PERIOD)
                            .tolist()))
    return tables


@functools.cache
def state_table() -> np.ndarray:
    return np.frombuffer(b"".join(next_states()), np.uint8).reshape(256, PERIOD)


@functools.cache
def next_states_of_two() -> list[bytes]:
    """The same for two bytes at once, by their little-endian number."""
    return [first.translate(second) for second in next_states() for first in next_states()]


def walk(data: bytes) -> np.ndarray:
    """Step at which the walk leaves each byte."""
    state, values = 0, np.frombuffer(data, np.uint8)
    pairs = np.frombuffer(data, "<u2", len(data) // 2).tolist()
    after = [state := table[state] for table in map(next_states_of_two().__getitem__, pairs)]
    states = np.zeros(len(data) + 1, np.uint8)
    states[2::2] = np.frombuffer(bytes(after), np.uint8)
    states[1::2] = state_table()[values[::2], states[:-1:2]]
    # One byte holds a step modulo PERIOD, so differences wrap as they should.
    return np.cumsum((states[1:] - states[:-1] - np.uint8(1)).astype(np.int64) + 1)


def step_hashes(steps: np.ndarray) -> np.ndarray:
    return mix((steps.astype(np.uint64) + np.uint64(1)) * BASE)


@functools.cache
def candidate_steps(level: int) -> np.ndarray:
    """Steps below 2**level that any shorter walk might sample."""
    if 1 << level <= SAMPLES:
        return np.arange(1 << level)
    before = candidate_steps(level - 1)
    bound = np.sort(step_hashes(before))[SAMPLES - 1]
    parts = [before]
    for start in range(1 << (level - 1), 1 << level, 1 << 20):
        steps = np.arange(start, min(start + (1 << 20), 1 << level))
        parts.append(steps[step_hashes(steps) < bound])
    return np.concatenate(parts)


def sampled_steps(length: int) -> np.ndarray:
    """The steps of least hash below a length, in order of their hash."""
    steps = candidate_steps(max(length - 1, 0).bit_length())
    steps = steps[steps < length]
    return steps[np.argsort(step_hashes(steps))[:SAMPLES]]


def fingerprint_text(text: str | None) -> str:
    """Length of the walk, then the sampled bytes in hexadecimal."""
    data = (text or "").encode()
    ends = walk(data)
    length = int(ends[-1]) if data else 0
    places = np.searchsorted(ends, sampled_steps(length), "right")
    return f"{length}:{np.frombuffer(data, np.uint8)[places].tobytes().hex()}"


def steps_and_bytes(fingerprint: str) -> tuple[int, np.ndarray, np.ndarray]:
    length, _, found = fingerprint.partition(":")
    return int(length), sampled_steps(int(length)), np.frombuffer(bytes.fromhex(found), np.uint8)


def compare(one: str, other: str) -> float:
    """Share of sampled steps at which two walks wrote the same byte."""
    if one == other:
        return 1.0
    (short, steps, own), (long, wanted, theirs) = sorted(map(steps_and_bytes, (one, other)),
                                                         key=lambda f: f[0])
    shared = wanted < short
    order = np.argsort(steps)
    places = order[np.searchsorted(steps[order], wanted[shared])]
    return float((own[places] == theirs[shared]).sum() / len(wanted))


def known_fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprint of each whole text; a null text counts as empty."""
    out = []
    for value in texts:
        text = value.as_py() or ""
        key = hashlib.sha256(text.encode()).digest()
        if key not in _known:
            if len(_known) >= KEPT:
                _known.clear()
            _known[key] = fingerprint_text(text)
        out.append(_known[key])
    return out


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of each whole text; a null text counts as empty."""
    return pa.array(known_fingerprints(texts), pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Likeness of pairs of fingerprints, from 0 to 1; equal ones have 1."""
    return pa.array([compare(a, b) for a, b in zip(ones.to_pylist(), others.to_pylist())],
                    pa.float64())


@F.arrow_udf(T.ArrayType(T.LongType()))
def bands(fingerprints: pa.Array) -> pa.Array:
    """Hashes of a fingerprint's bands; a step's band depends on the step alone."""
    rows = []
    for value in fingerprints.to_pylist():
        _, steps, found = steps_and_bytes(value)
        keys = mix(step_hashes(steps) ^ (found.astype(np.uint64) * BASE))
        sums = np.arange(BANDS, dtype=np.uint64)
        np.add.at(sums, steps % BANDS, keys)
        rows.append(mix(sums).view(np.int64).tolist())
    return pa.array(rows, pa.list_(pa.int64()))


def find_similar(queries: DataFrame, docs: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", least: float = LIKENESS) -> DataFrame:
    """(query_id, id column, likeness): documents like each text of a query set.

    Pairs that share a band are verified by their fingerprints. A query finds
    itself among the documents. Rows with a null id are left out.
    """
    def banded(rows: DataFrame, name: str, value: str) -> DataFrame:
        return (rows.where(F.col(id_col).isNotNull())
                .select(F.col(id_col).alias(name), fingerprint(text_col).alias(value))
                .select(name, value, F.explode(bands(value)).alias("band")))

    pairs = (banded(queries, "query_id", "wanted").join(banded(docs, id_col, "found"), "band")
             .select("query_id", id_col, "wanted", "found").distinct())
    return (pairs.select("query_id", id_col, likeness("wanted", "found").alias("likeness"))
            .where(F.col("likeness") >= least))


def compare_edits(texts: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their edited texts, and how alike they are.

    Expects doc_id, text, edited_text and next_text; a null text counts as empty.
    All is done in one pass over the texts, so that a task needs one worker.
    """
    schema = T.StructType([texts.schema["doc_id"]] + [
        T.StructField(name, T.StringType()) for name in ("fingerprint", "edited_fingerprint")] + [
        T.StructField(name, T.DoubleType()) for name in ("near_edited", "near_next")] + [
        T.StructField("n_chars", T.LongType()), T.StructField("edited_sha256", T.StringType())])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, edited, following = (known_fingerprints(batch.column(k)) for k in (1, 2, 3))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(own, pa.string()), pa.array(edited, pa.string()),
                 pa.array(map(compare, own, edited), pa.float64()),
                 pa.array(map(compare, own, following), pa.float64()), *batch.columns[4:]], schema.names)

    text, edited = (F.coalesce(name, F.lit("")) for name in ("text", "edited_text"))
    rows = texts.select("doc_id", "text", "edited_text", "next_text", F.length(text).cast("long"),
                        F.sha2(edited, 256))
    return rows.mapInArrow(compared, schema).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")

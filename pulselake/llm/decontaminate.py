"""Find benchmark passages in training documents by winnowed fingerprints.

Of every nine neighbouring five-word shingles the one with the least hash is
kept, so any thirteen words that a document shares with a benchmark item
contain a fingerprint that both keep. The items are the query set: blocks of
bounded size go to the executors, each with its fingerprints sorted for
lookup. A hit is extended word by word to both sides; it counts when it
covers thirteen words. Documents are read once and never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulselake.llm.text_bytes import byte_slices, hash_words, shingle_hashes
from pulselake.session import checkpoint_root
from pulselake.sources.tables import read_table

WINDOW = 13
SHINGLE = 5
SPREAD = WINDOW - SHINGLE + 1

#: Characters of benchmark text in one broadcast block.
BLOCK_CHARS = 8 << 20
PAIRS_AT_ONCE = 1 << 16

MATCHES = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                                    T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType()))])


def sliding(choose: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """Least or greatest of each run of so many values."""
    out = values[:len(values) - size + 1]
    for k in range(1, size):
        out = choose(out, values[k:len(values) - size + 1 + k])
    return out


def winnow(shingles: np.ndarray) -> np.ndarray:
    """Positions whose hash is the least of some window of SPREAD shingles."""
    if len(shingles) < SPREAD:
        return np.arange(len(shingles))
    least = sliding(np.minimum, shingles, SPREAD)
    edge = np.zeros(SPREAD - 1, np.uint64)
    return np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), SPREAD)
                          == shingles)


class FingerprintIndex:
    """Fingerprints of some benchmark items, with the items' words."""

    def __init__(self, items: list[tuple[str | None, str]]):
        self.names = [name for name, _ in items]
        self.words, first = [], [0]
        for data, offsets in byte_slices(pa.array([text for _, text in items], pa.string())):
            found = hash_words(data, offsets)
            self.words.append(found.hashes)
            first.extend(found.first[1:] + first[-1])
        self.words = np.concatenate([*self.words, np.zeros(0, np.uint64)])
        self.first = np.array(first)
        sizes = np.diff(self.first)
        keys, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for start, size in zip(self.first[:-1], sizes):
            if size >= WINDOW:
                shingles = shingle_hashes(self.words[start:start + size], SHINGLE)
                kept = winnow(shingles)
                keys.append(shingles[kept])
                places.append(start + kept)
        self.long = self.lookup(np.concatenate(keys), np.concatenate(places))
        #: Items shorter than a window, by length: they must occur whole.
        self.short = {}
        for size in np.unique(sizes[(sizes > 0) & (sizes < WINDOW)]).tolist():
            starts = self.first[:-1][sizes == size]
            whole = np.array([shingle_hashes(self.words[s:s + size], size)[0] for s in starts])
            self.short[size] = self.lookup(whole, starts)

    @staticmethod
    def lookup(keys: np.ndarray, places: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys, their places, and marks for the leading bits in use."""
        order = np.argsort(keys, kind="stable")
        marks = np.zeros(1 << 20, bool)
        marks[keys >> np.uint64(44)] = True
        return keys[order], places[order], marks

    def item_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, places, "right") - 1


def shared(hashes: np.ndarray, at: np.ndarray, index: tuple):
    """Pairs (position, place) with equal hashes, a bounded number at a time."""
    keys, places, marks = index
    likely = marks[hashes >> np.uint64(44)]
    hashes, at = hashes[likely], at[likely]
    low, high = np.searchsorted(keys, hashes), np.searchsorted(keys, hashes, "right")
    at, low, count = at[high > low], low[high > low], (high - low)[high > low]
    ends = np.cumsum(count)
    for start in range(0, int(ends[-1]) if len(ends) else 0, PAIRS_AT_ONCE):
        pair = np.arange(start, min(start + PAIRS_AT_ONCE, ends[-1]))
        own = np.searchsorted(ends, pair, "right")
        yield at[own], places[low[own] + pair - (ends - count)[own]]


def match_slice(index: FingerprintIndex, words: np.ndarray, first: np.ndarray
                ) -> tuple[np.ndarray, set[tuple[int, int]]]:
    """Which words of a slice are hit, and the (row, item) pairs that hit them."""
    depth = np.zeros(len(words) + 1, np.int64)
    found: set[tuple[int, int]] = set()
    row_of = lambda at: np.searchsorted(first, at, "right") - 1

    def note(starts: np.ndarray, ends: np.ndarray, places: np.ndarray) -> None:
        np.add.at(depth, starts, 1)
        np.add.at(depth, ends, -1)
        pairs = row_of(starts) * len(index.first) + index.item_of(places)
        found.update((int(p) // len(index.first), int(p) % len(index.first))
                     for p in np.unique(pairs))

    shingles = shingle_hashes(words, SHINGLE)
    kept = winnow(shingles)
    for at, places in shared(shingles[kept], kept, index.long):
        row, item = row_of(at), index.item_of(places)
        sides = []
        for step, origin, doc_edge, item_edge in (
                (-1, 0, first[row], index.first[item]),
                (1, SHINGLE - 1, first[row + 1] - 1, index.first[item + 1] - 1)):
            more = (np.arange(1, SPREAD) * step)[None, :]
            doc, other = (at + origin)[:, None] + more, (places + origin)[:, None] + more
            inside = ((doc >= doc_edge[:, None]) & (other >= item_edge[:, None]) if step < 0 else
                      (doc <= doc_edge[:, None]) & (other <= item_edge[:, None]))
            equal = inside & (words[np.clip(doc, 0, len(words) - 1)]
                              == index.words[np.clip(other, 0, len(index.words) - 1)])
            sides.append(np.logical_and.accumulate(equal, axis=1).sum(axis=1))
        left, right = sides
        full = (left + SHINGLE + right >= WINDOW) & (at + SHINGLE <= first[row + 1])
        note((at - left)[full], (at + SHINGLE + right)[full], places[full])
    for size, lookup in index.short.items():
        hashes = shingle_hashes(words, size)
        for at, places in shared(hashes, np.arange(len(hashes)), lookup):
            inside = at + size <= first[row_of(at) + 1]
            note(at[inside], at[inside] + size, places[inside])
    return np.cumsum(depth[:-1]) > 0, found


def find_passages(spark: SparkSession, items: list[tuple[str | None, str]], text: str | Column
                  ) -> Column:
    """Column with ``n_words``, ``hits`` (runs of word positions that lie in a
    shared passage, ends exclusive) and ``items`` (ids, unsorted) for a text column."""
    index = spark.sparkContext.broadcast(FingerprintIndex(items))

    @F.arrow_udf(MATCHES)
    def find(texts: pa.Array) -> pa.Array:
        rows, known = [], index.value
        for data, offsets in byte_slices(texts):
            words, first = hash_words(data, offsets)
            hit, pairs = match_slice(known, words, first)
            items_of: dict[int, list[str]] = {}
            for row, item in pairs:
                items_of.setdefault(row, []).append(known.names[item])
            for row, (start, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                spans = []
                if row in items_of:
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[start:end], [0]])))
                    spans = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
                rows.append({"n_words": end - start, "hits": spans,
                             "items": [i for i in items_of.get(row, []) if i is not None]})
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()),
            ("hits", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ("items", pa.list_(pa.string()))]))

    return find(text)


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str):
    """The benchmark's items in lists of bounded size; null texts match nothing."""
    rows = benchmark.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("string"), text_col)
    block, size = [], 0
    for name, text in rows.toLocalIterator():
        block.append((name, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def covered(hits: Column) -> Column:
    """Number of words in the union of runs that are sorted by start."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(hits, start, lambda seen, run: F.struct(
        (seen["n"] + F.greatest(F.lit(0), run["end"] - F.greatest(run["start"], seen["end"])))
        .alias("n"), F.greatest(seen["end"], run["end"]).alias("end")), lambda seen: seen["n"])


def mark_contamination(docs: DataFrame, benchmark: DataFrame, result: str = "passages",
                       text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """Documents with a column ``result`` of fields n_words, hits and items.

    Items are lists of distinct ids as text, sorted. Passages of an item with a
    null id count as hit, but are not listed. A null or empty text has no words. A benchmark over BLOCK_CHARS characters takes one pass over the
    documents per block, each written to the checkpoint folder.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    marked = None
    for block in item_blocks(benchmark, item_id_col, item_text_col):
        found = find_passages(spark, block, text_col)
        if marked is None:
            marked = docs.withColumn(result, found)
            continue
        more = f"{result}_more"
        marked = marked.checkpoint().withColumn(more, found).withColumn(result, F.struct(
            F.col(f"{result}.n_words"),
            F.array_sort(F.concat(f"{result}.hits", f"{more}.hits")).alias("hits"),
            F.concat(f"{result}.items", f"{more}.items").alias("items"))).drop(more)
    return marked.withColumn(result, F.col(result).withField(
        "items", F.array_sort(F.array_distinct(f"{result}.items"))))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of a document's words lie in benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document appears in the benchmark, and from which items."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = mark_contamination(docs, read_table(spark, base_dir, "benchmark"))
    return (found.select("doc_id", "passages.*")
            .select("doc_id", "n_words", covered(F.col("hits")).alias("n_hit"),
                    F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
            .withColumn("contaminated", is_contaminated(F.col("n_hit"), F.col("n_words"))))

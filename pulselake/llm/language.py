"""Language identification with a multinomial naive Bayes model.

Features are hashed byte trigrams of the lower-cased letters of a text. The
counts of every labelled text are summed with Spark; what reaches the
executors is one matrix of log probabilities, whose size depends on the
number of languages alone. Scoring works on whole texts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm.text_bytes import byte_slices
from pulselake.sources.tables import read_table

BUCKETS = 1 << 16
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")

#: How far a text's mean log probability per trigram may lie below that of its language's
#: labelled texts, in standard deviations of single trigrams: for any text, and further for
#: short ones, divided by the root of their number of trigrams.
MISFIT, SHORT_MISFIT = 1.5, 8.0

#: Letters as lower case; every other ASCII character counts as a space.
LETTERS = np.full(256, 32, np.uint32)
LETTERS[128:] = np.arange(128, 256)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)


def trigram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram that starts at each byte but the last two."""
    codes = LETTERS[data]
    grams = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
    return (grams * np.uint32(2654435761)) >> np.uint32(16)


def count_trigrams(labelled: DataFrame, label_col: str, text_col: str) -> DataFrame:
    """(label, bucket, n): how often each trigram bucket occurs per label."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels, row = batch.column(0).to_pylist(), 0
            for data, offsets in byte_slices(batch.column(1)):
                buckets = trigram_buckets(data)
                for k in range(len(offsets) - 1):
                    found = buckets[offsets[k]:max(offsets[k + 1] - 2, offsets[k])]
                    total = totals.setdefault(labels[row], np.zeros(BUCKETS, np.int64))
                    if len(found) < BUCKETS // 8:
                        np.add.at(total, found, 1)
                    else:
                        total += np.bincount(found, minlength=BUCKETS)
                    row += 1
        for label, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                 pa.array(total[used])], ["label", "bucket", "n"])

    rows = labelled.select(F.col(label_col).cast("string"), text_col)
    return (rows.mapInArrow(counts, "label string, bucket int, n long")
            .groupBy("label", "bucket").agg(F.sum("n").alias("n")))


class LanguageModel:
    """Log probabilities per language and trigram bucket, and log priors.

    ``usual`` and ``spread`` are the mean and standard deviation of the log
    probabilities of the trigrams of each language's labelled texts.
    """

    def __init__(self, languages: list[str], weights: np.ndarray, priors: np.ndarray,
                 usual: np.ndarray, spread: np.ndarray):
        self.languages, self.weights, self.priors = languages, weights, priors
        self.usual, self.spread = usual, spread

    @classmethod
    def fit(cls, docs: DataFrame, label_col: str = "lang", text_col: str = "text"
            ) -> LanguageModel:
        """Learn from every row whose label and text are not null."""
        labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
        found = count_trigrams(labelled, label_col, text_col).toPandas()
        languages = sorted(found["label"].unique())
        counts = np.ones((len(languages), BUCKETS))
        counts[np.searchsorted(languages, found["label"]), found["bucket"]] += found["n"]
        totals = counts.sum(axis=1)
        weights = np.log(counts / totals[:, None])
        seen = (counts - 1) / np.maximum(totals - BUCKETS, 1)[:, None]
        usual = (seen * weights).sum(axis=1)
        spread = np.sqrt((seen * (weights - usual[:, None]) ** 2).sum(axis=1))
        return cls(languages, weights.astype(np.float32),
                   np.log(totals / totals.sum()) if languages else totals, usual, spread)

    def score(self, texts: pa.Array) -> tuple[list[str], list[float], list[bool]]:
        """Most probable language of each text, its probability among the languages
        of the model, and whether the text fits that language at all."""
        sums, lengths = [], []
        for data, offsets in byte_slices(texts):
            buckets = trigram_buckets(data)
            ends = np.maximum(offsets[1:] - 2, offsets[:-1])
            own = np.empty((len(self.languages), len(ends)))
            for k, weights in enumerate(self.weights):
                running = np.zeros(len(buckets) + 1)
                np.cumsum(weights[buckets], out=running[1:], dtype=np.float64)
                own[k] = running[np.minimum(ends, len(buckets))] - running[
                    np.minimum(offsets[:-1], len(buckets))]
            sums.append(own)
            lengths.append(np.minimum(ends, len(buckets)) - np.minimum(offsets[:-1], len(buckets)))
        likelihood, n = np.concatenate(sums, axis=1), np.concatenate(lengths)
        total = likelihood + self.priors[:, None]
        best = total.argmax(axis=0)
        slack = self.spread[best] * (MISFIT * n + SHORT_MISFIT * np.sqrt(n))
        fits = likelihood[best, np.arange(len(n))] >= self.usual[best] * n - slack
        share = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
        known = [text is not None and LETTER.search(text) is not None
                 for text in texts.to_pylist()]
        return ([self.languages[b] if ok else UNKNOWN for b, ok in zip(best, known)],
                [float(s) if ok else 0.0 for s, ok in zip(share, known)],
                [bool(fit) and ok for fit, ok in zip(fits, known)])


def identify_language(spark: SparkSession, model: LanguageModel, text: str | Column) -> Column:
    """Column with fields ``language``, ``probability`` and ``fits`` for a text column.

    The probability compares the languages of the model with each other; a text
    in none of them does not fit the most probable one. A null text, one without
    a letter, and any text under a model that saw no labelled row get the
    language ``und`` with probability 0 and do not fit.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language: string, probability: double, fits: boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        if not len(texts) or not shared.value.languages:
            found = [UNKNOWN] * len(texts), [0.0] * len(texts), [False] * len(texts)
        else:
            found = shared.value.score(texts)
        return pa.StructArray.from_arrays(
            [pa.array(found[0], pa.string()), pa.array(found[1], pa.float64()),
             pa.array(found[2], pa.bool_())], ["language", "probability", "fits"])

    return identify(text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document, with a third of them held out
    of training so that accuracy can be measured on texts the model never saw."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = LanguageModel.fit(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        identify_language(spark, model, "text").alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                    F.col("found.probability").alias("score")))

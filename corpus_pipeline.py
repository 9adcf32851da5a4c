"""Prepare a text corpus for training: from raw documents to packed sequences.

The stages run in order, each on all that the one before it kept: drop texts
in no known language, keep one document of each group of near-duplicates,
drop those that hold benchmark passages, redact secrets, and pack the rest.
Every stage is written as Parquet below the shared checkpoint folder, so a
lost executor or a failed stage never repeats the finished ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm.decontaminate import covered, is_contaminated, mark_contamination
from pulselake.llm.language import LanguageModel, identify_language
from pulselake.llm.near_duplicates import group_near_duplicates
from pulselake.llm.packing import pack_documents
from pulselake.llm.secret_scan import redact_secrets
from pulselake.llm.word_tokens import default_vocabulary
from pulselake.session import workspace
from pulselake.sources.tables import read_table


#: Documents without an id are told apart by numbers from here on.
AFTER_IDS = 1 << 62


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts without a letter and those that fit no language of the labelled texts."""
    found = identify_language(spark, LanguageModel.fit(docs), "text")
    return docs.withColumn("_found", found).where("_found.fits").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near-duplicates.

    Texts without an id come after all others, and rows equal in id and text
    count as one. Different texts of one id are kept or dropped together.
    """
    made = F.xxhash64("text").bitwiseAND(F.lit(AFTER_IDS - 1)).bitwiseOR(F.lit(AFTER_IDS))
    rows = docs.withColumn("_key", F.coalesce("doc_id", made))
    kept = (group_near_duplicates(rows, "_key").where("_key = class_id")
            .groupBy("_key").agg((F.count(F.lit(1)) > 1).alias("_repeated")).checkpoint())
    found = rows.join(kept, "_key")
    repeated = found.where("_repeated").dropDuplicates(["_key", "text"])
    return found.where("NOT _repeated").unionByName(repeated).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark passages."""
    marked = mark_contamination(docs, read_table(spark, base_dir, "benchmark"), "_passages")
    return (marked.where(~is_contaminated(covered(F.col("_passages.hits")),
                                          F.col("_passages.n_words")))
            .select(*docs.columns))


def redact(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets within texts; every document stays."""
    return (docs.withColumn("text", redact_secrets("text"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of even cost."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a base folder."""
    docs, folder = read_table(spark, base_dir, "documents"), workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

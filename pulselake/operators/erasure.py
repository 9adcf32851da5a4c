"""Erase what is still stored about users who removed their profile.

Nothing is changed in place: each store is written anew without the rows of
removed users. Ids compare without case and surrounding white space, so padded
and re-cased rows go too.
"""

from __future__ import annotations

import csv
import io
import sys

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulselake.functions.text import strip_unicode
from pulselake.operators.state import keyed
from pulselake.sources.staging import read_staging


def plain_id(user_id: str | Column) -> Column:
    return F.lower(strip_unicode(user_id))


def removed_users(rows: DataFrame) -> DataFrame:
    """(user_id) of users whose profile was changed at some time and is not live now.

    ``rows`` are change rows with an ``order``, as the warehouse load replays them.
    """
    profiles = (keyed(rows, {"users": ("user_id",)}).groupBy("key")
                .agg((F.max_by("event_type", "order") == "INSERT").alias("live")))
    return (profiles.groupBy(plain_id(F.get("key", 0)).alias("user_id"))
            .agg(F.max("live").alias("live")).where("NOT live AND user_id != ''").select("user_id"))


@F.arrow_udf(T.StringType())
def cut_records(bodies: pa.Array, numbers: pa.Array) -> pa.Array:
    """CSV text without some of its data records, counted from 1; the rest stays as
    written. Null if no data record is left."""
    csv.field_size_limit(sys.maxsize)
    out = []
    for body, gone in zip(bodies.to_pylist(), numbers.to_pylist()):
        at, start, kept, left, gone = 0, 0, [], 0, set(gone)

        def lines():
            nonlocal at
            for line in io.StringIO(body, newline=""):
                at += len(line)
                yield line

        for number, _ in enumerate(csv.reader(lines(), strict=False)):
            if number not in gone:
                kept.append(body[start:at])
                left += number > 0
            start = at
        out.append("".join(kept) if left else None)
    return pa.array(out, pa.string())


def erase_from_table(rows: DataFrame, removed: DataFrame, path: str) -> DataFrame:
    """Write a table without the rows of removed users; count those per user."""
    marked = rows.withColumn("_id", plain_id("user_id"))
    gone = removed.withColumnRenamed("user_id", "_id")
    marked.join(gone, "_id", "left_anti").select(*rows.columns).write.parquet(path)
    return marked.join(gone, "_id").groupBy(F.col("_id").alias("user_id")).agg(F.count(F.lit(1)).alias("erased"))


def erase_from_staging(staged: DataFrame, removed: DataFrame, path: str) -> DataFrame:
    """The same for staged CSV files, whose rows lie within their text. A file that
    loses its last data row is left out."""
    rows = read_staging(staged, table=None).select(
        "path", "row_number", plain_id(F.col("attrs")["user_id"]).alias("user_id"))
    gone = rows.join(removed, "user_id").checkpoint()
    files = gone.groupBy("path").agg(F.collect_list("row_number").alias("_gone"))
    marked = staged.join(files, "path", "left")
    body = F.when(F.col("_gone").isNull(), F.col("body")).otherwise(
        cut_records(F.coalesce("body", F.lit("")), F.coalesce("_gone", F.array().cast("array<int>"))))
    (marked.withColumn("_kept", body).where("_gone IS NULL OR _kept IS NOT NULL").withColumn("body", F.col("_kept"))
     .select(*staged.columns).write.parquet(path))
    return gone.groupBy("user_id").agg(F.count(F.lit(1)).alias("erased"))


def erase_removed_users(removed: DataFrame, posts: DataFrame, staged: DataFrame, snapshot: DataFrame,
                        root: str) -> DataFrame:
    """(user_id, store, erased): rows erased per removed user and store.

    The new copies are ``posts``, ``staging`` and ``snapshot`` below ``root``. Rows
    without a user id stay.
    """
    removed = removed.checkpoint()
    counts = {"posts": erase_from_table(posts, removed, f"{root}/posts"),
              "staging": erase_from_staging(staged, removed, f"{root}/staging"),
              "snapshot": erase_from_table(snapshot, removed, f"{root}/snapshot")}
    named = [count.select("user_id", F.lit(store).alias("store"), "erased") for store, count in counts.items()]
    return named[0].unionByName(named[1]).unionByName(named[2])

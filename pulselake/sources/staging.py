"""The staging area: headed CSV files of change rows, one folder per table
and original event.

Two layouts are read:

- the legacy area, where each file holds a header and one or two rows, every
  value is text and the header order differs from file to file; its files are
  given as rows of (path, body);
- the area this package writes, where each file has one fixed header and the
  attributes travel as a JSON object, so values read back exactly.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from pulselake.functions.text import epoch_text_to_time, null_tokens

STAGED_FILES_TABLE = "staged_files"

# One row per legacy staged file: where it lay, its full text, when written.
STAGED_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

_RECORDS = T.ArrayType(T.ArrayType(T.StringType()))


@pandas_udf(_RECORDS)
def _csv_records(bodies: pd.Series) -> pd.Series:
    """All CSV records of each body: comma separated, double-quote quoting
    with doubled quotes inside, line breaks allowed inside quotes."""
    csv.field_size_limit(sys.maxsize)

    def parse(body: str | None):
        if body is None:
            return None
        return [row for row in csv.reader(io.StringIO(body, newline=""), strict=False)]
    return bodies.map(parse)


def path_segment(path_col: str, index: int):
    return F.get(F.split(F.col(path_col), "/"), index)


def file_name_time(path_col: str = "path"):
    """The local time at the end of a legacy staged file's name."""
    text = F.regexp_extract(
        F.col(path_col), "_([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?)\\.csv$", 1)
    return F.when(text != "", text.try_cast("timestamp_ntz"))


def read_staging(staged: DataFrame, table: str | None = "workout_log",
                 null_values: Iterable[str] = ()) -> DataFrame:
    """One row per data record of every staged file of ``table`` (all tables
    when None), with ``attrs`` bound to the file's own header by position.

    ``row_number`` counts data records from 1 within a file and
    ``event_folder`` is the path's third segment. Values are kept exactly as
    written unless listed in ``null_values``.
    """
    files = staged.select("path", "body",
                          path_segment("path", 1).alias("table_name"),
                          path_segment("path", 2).alias("event_folder"))
    if table is not None:
        files = files.filter(F.col("table_name") == table)
    parsed = files.select("path", "table_name", "event_folder",
                          _csv_records("body").alias("records"))
    # No filter may reference the parsed records: Spark would push it below
    # the projection and run the parser twice. An empty or missing body gives
    # no data rows; the outer explode's empty marker row is dropped by
    # position, which is a filter on the explode's own output.
    parsed = parsed.select(
        "path", "table_name", "event_folder",
        F.get("records", 0).alias("header"),
        F.slice("records", 2, F.greatest(F.size("records") - 1, F.lit(0))).alias("rows"))
    rows = parsed.select("path", "table_name", "event_folder", "header",
                         F.posexplode_outer("rows").alias("pos", "values"))
    rows = rows.filter(F.col("pos").isNotNull())
    tokens = list(null_values)
    # Of columns with one name the first counts; a map takes a key only once.
    pairs = F.filter(F.arrays_zip(F.col("header").alias("k"), F.col("values").alias("v")),
                     lambda e, at: F.array_position("header", e["k"]) == at + 1)
    entries = F.transform(pairs, lambda e: F.struct(e["k"].alias("key"),
                                                     null_tokens(e["v"], tokens).alias("value")))
    return rows.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("row_number"),
        "table_name", "event_folder",
        F.map_from_entries(entries).alias("attrs"))


# Layout of the files this package stages. The row is a JSON object, in which nulls, empty
# text and line breaks are told apart; the columns before it are for people who look into a file.
_ROW = T.StructType([
    T.StructField("change_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
])
STAGED_SCHEMA = T.StructType([
    T.StructField("event_type", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("row", T.StringType()),
    T.StructField("table_folder", T.StringType()),
    T.StructField("event_folder", T.StringType()),
    T.StructField("load_id", T.StringType()),
])

_CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}


def write_staging(rows: DataFrame, path: str, load_id: str) -> None:
    """Stage change rows (with ``created_epoch`` and ``attrs``) as headed CSV
    under ``table_folder=<t>/event_folder=<e>/load_id=<id>``.

    ``event_folder`` is the lower-cased original event, so both halves of a
    modify land in ``modify``. Writing the same load again replaces only that
    load's folders, so a retried batch is staged once and earlier loads are
    never rewritten. A row is one line, so large files can be read in parts.
    """
    created = F.col("created_epoch").cast("string")
    row = F.struct("change_id", "table_name", "event_name", "event_type", created.alias("created"), "attrs")
    out = rows.select("event_type", created.alias("created"), F.to_json(row).alias("row"),
                      F.col("table_name").alias("table_folder"),
                      F.lower("event_name").alias("event_folder"), F.lit(load_id).alias("load_id"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("table_folder", "event_folder", "load_id").options(**_CSV_OPTIONS).csv(path))


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read back what ``write_staging`` wrote."""
    staged = spark.read.schema(STAGED_SCHEMA).options(**_CSV_OPTIONS).csv(path)
    row = F.from_json("row", _ROW)
    return staged.select(row.alias("r"), "load_id").select(
        "r.table_name", F.lower("r.event_name").alias("event_folder"), "load_id", "r.change_id",
        "r.event_type", F.col("r.created").try_cast("decimal(20,6)").alias("created_epoch"),
        epoch_text_to_time("r.created").alias("created_at"), "r.attrs")

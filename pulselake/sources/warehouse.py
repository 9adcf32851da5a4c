"""The Parquet warehouse: snapshots, the swap to a new one, the catalog name.

A warehouse lives under a root folder. Each refresh writes a complete new
snapshot to ``<root>/snapshots/<sortable id>/``; only after Spark has
committed it (``_SUCCESS`` present) does the catalog name move to it. A
failed write leaves an uncommitted folder that readers ignore, so the
previous snapshot stays readable, and no step reads and overwrites the same
files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulselake import config

SNAPSHOTS = "snapshots"

# Size that compacted files should have.
FILE_BYTES = 512 << 20

# Columns of the snapshot the legacy job left: all text.
LEGACY_COLUMNS = ("user_id", "timestamp", "username", "activity", "duration", "calories",
                  "heart_rate", "ai_summary", "EventType", "created_at", "EventId")
LEGACY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LEGACY_COLUMNS])

# Columns of the warehouse of live workouts joined to live profiles.
CURRENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("username", T.StringType()),
    T.StructField("activity", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("calories", T.IntegerType()),
    T.StructField("heart_rate", T.IntegerType()),
    T.StructField("ai_summary", T.StringType()),
    T.StructField("user_username", T.StringType()),
    T.StructField("joined_at", T.TimestampNTZType()),
    T.StructField("home_gym", T.StringType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one Parquet file."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    if fs.getFileStatus(p).isFile():
        return True
    files = fs.listFiles(p, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet"):
            return True
    return False


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files of a snapshot."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def read_warehouse(spark: SparkSession, path: str,
                   schema: T.StructType = LEGACY_SCHEMA) -> DataFrame:
    """Read a snapshot, columns merged by name across files. An absent or
    empty snapshot reads as zero rows with ``schema``'s columns."""
    if not has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.option("mergeSchema", "true").parquet(path)
    missing = [f for f in schema.fields if f.name not in df.columns]
    for f in missing:
        df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df


def write_warehouse(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    mode: str = "errorifexists") -> None:
    """Write rows as Snappy-compressed Parquet, optionally partitioned."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written snapshot back with its original schema and column order,
    partition columns included."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def new_snapshot_path(root: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root.rstrip('/')}/{SNAPSHOTS}/{stamp}-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a snapshot was written to its end."""
    fs, marker = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def committed_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Paths of committed snapshots under ``root``, oldest first."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{SNAPSHOTS}")
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        path = status.getPath().toString()
        if status.isDirectory() and is_committed(spark, path):
            out.append(path)
    return sorted(out)


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    snaps = committed_snapshots(spark, root)
    return snaps[-1] if snaps else None


def register_table(spark: SparkSession, path: str, name: str = config.WAREHOUSE_TABLE) -> DataFrame:
    """Point the catalog name at a snapshot; the schema comes from its files.
    The switch is one catalog operation, so readers see the old snapshot or
    the new one, never a mix and never an empty table."""
    escaped = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS "
              f"SELECT * FROM parquet.`{escaped}`")
    return spark.table(name)


def replace_warehouse(df: DataFrame, root: str, name: str = config.WAREHOUSE_TABLE,
                      partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot, then repoint ``name`` to it.

    If the write fails the exception propagates before any switch, so the
    name still reads the previous snapshot. Returns the new snapshot's path.
    """
    path = new_snapshot_path(root)
    write_warehouse(df, path, partition_by)
    register_table(df.sparkSession, path, name)
    return path


def compact_warehouse(df: DataFrame, path: str, target_files: int = 8,
                      single_file: bool = False) -> None:
    """Rewrite rows into at most ``target_files`` larger files (one when
    ``single_file``). A round-robin repartition balances the files."""
    if single_file:
        target_files = 1
    if target_files < 1:
        raise ValueError("target_files must be at least 1")
    out = df.coalesce(1) if target_files == 1 else df.repartition(target_files)
    write_warehouse(out, path)

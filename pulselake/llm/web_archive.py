"""Write and read web archives (WARC) as a Spark data source.

Pages are written as response records; a page whose payload another page of
a lesser id already has becomes a revisit record without the payload. On
reading, files are dealt to tasks by size. Each record's header is parsed
first: conditions on header columns are checked there, and the payload of a
record that fails them, or that nobody asked for, is skipped unread.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo,
                                    Filter, In, InputPartition, WriterCommitMessage)

from pulselake.session import workspace
from pulselake.sources.tables import read_table

SCHEMA = ("record_id string, record_type string, url string, payload_digest string, "
          "refers_to string, payload_bytes long, payload binary")

#: A task starts a new file beyond this size, and reads small files up to it.
FILE_BYTES = 1 << 28
PENDING = "_pending"
RECORD_URN = "urn:record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: dict, date: str) -> bytes:
    """One record: header, HTTP head and, unless it revisits another, payload."""
    payload, refers_to = page["payload"], page["refers_to"]
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    name = lambda value: f"<{RECORD_URN}{quote(value, safe='')}>"
    header = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": name(page["record_id"] or ""), "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest(payload)}",
              "Content-Type": "application/http;msgtype=response",
              "Content-Length": str(len(block))}
    if page["url"] is not None:
        header["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), page["url"])
    if refers_to is not None:
        header |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_header(file: io.BufferedReader) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name."""
    fields = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def record_name(value: str | None) -> str | None:
    """The id within a record URI; other archives' URIs stay as they are."""
    if value is None:
        return None
    value = value.strip("<>")
    return (unquote(value.removeprefix(RECORD_URN)) or None) if value.startswith(
        RECORD_URN) else value


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


@dataclass
class Files(InputPartition):
    names: list[str]


class ArchiveWriter(DataSourceArrowWriter):
    """Tasks write to a pending folder; only files of finished tasks are moved out of it."""

    def __init__(self, path: str):
        self.path, self.date = path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = archive_folder(self.path)
        store.create_dir(f"{root}/{PENDING}")
        names, out = [], None
        for batch in iterator:
            for page in range(batch.num_rows):
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc")
                    out = store.open_output_stream(f"{root}/{PENDING}/{names[-1]}")
                row = {n: batch.column(n)[page].as_py() for n in batch.schema.names}
                out.write(record(row, self.date))
                if out.tell() >= FILE_BYTES:
                    out = out.close()
        if out is not None:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written]) -> None:
        store, root = archive_folder(self.path)
        for name in (n for m in messages if m for n in m.files):
            store.move(f"{root}/{PENDING}/{name}", f"{root}/{name}")


class ArchiveReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.wanted = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        headers = ("record_id", "record_type", "url", "payload_digest", "refers_to")
        for item in filters:
            if isinstance(item, (EqualTo, In)) and item.attribute[0] in headers:
                values = item.value if isinstance(item, In) else (item.value,)
                self.wanted.append((item.attribute[0], frozenset(values)))
            else:
                yield item

    def partitions(self) -> list[Files]:
        store, root = archive_folder(self.path)
        groups, size = [Files([])], 0
        for file in sorted(store.get_file_info(fs.FileSelector(root)), key=lambda f: f.path):
            if file.is_file and file.base_name.endswith((".warc", ".warc.gz")):
                if groups[-1].names and size + file.size > FILE_BYTES:
                    groups.append(Files([]))
                    size = 0
                groups[-1].names.append(file.path)
                size += file.size
        return groups

    def read(self, partition: Files) -> Iterator[tuple]:
        store, _ = archive_folder(self.path)
        for name in partition.names:
            with store.open_input_file(name) as raw:
                file = io.BufferedReader(gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else raw)
                while line := file.readline():
                    if line.strip():
                        yield from self.read_record(file)

    def read_record(self, file: io.BufferedReader) -> Iterator[tuple]:
        """The record behind a version line, if its header meets all conditions."""
        header = read_header(file)
        length, start = int(header.get("content-length", 0)), file.tell()
        row = {"record_id": record_name(header.get("warc-record-id")),
               "record_type": header.get("warc-type"), "url": header.get("warc-target-uri"),
               "payload_digest": header.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "refers_to": record_name(header.get("warc-refers-to"))}
        if all(row[column] in values for column, values in self.wanted):
            size, payload = length, None
            if header.get("content-type", "").startswith("application/http"):
                http = read_header(file)
                size = int(http.get("content-length", length - (file.tell() - start)))
            if self.payload and row["record_type"] != "revisit":
                payload = file.read(length - (file.tell() - start))
                if row["payload_digest"] not in (None, digest(payload)):
                    raise ValueError(f"Damaged payload in record {row['record_id']}")
            yield (*row.values(), size, payload)
        file.seek(start + length)


class WebArchive(DataSource):
    """Options: ``path``, and ``payload`` (``false`` leaves that column null)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options.get("payload", "true") == "true")

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options["path"])


def register_archives(spark: SparkSession) -> None:
    """Make ``spark.read.format("warc")`` known, and let Spark hand it conditions."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WebArchive)


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  text_col: str = "html", least_bytes: int = 0) -> None:
    """Write a record per page. Of equal payloads of at least so many bytes only
    that of the least id is stored; the others refer to it.

    A null text is an empty payload. Rows that share the least id are all
    stored. A null id never stands for others, and is read back as null.
    """
    spark = pages.sparkSession
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                         F.coalesce(text_col, F.lit("")).cast("binary").alias("payload"))
            .withColumn("sum", F.sha1("payload")))
    copied = f"{workspace(spark, 'payloads')}/copied"
    (rows.where(F.octet_length("payload") >= least_bytes).groupBy("sum")
     .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
     .where("n > 1 and first is not null").select("sum", "first").write.parquet(copied))
    register_archives(spark)
    (rows.join(spark.read.parquet(copied), "sum", "left")
     .select(F.col("id").cast("string").alias("record_id"), "url", "payload",
             F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string"))
             .alias("refers_to"))
     .write.format("warc").mode("append").save(path))


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """One row per record of the archives in a folder; a payload is checked
    against its digest as it is read."""
    register_archives(spark)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, then list the records read back from the archives."""
    path = workspace(spark, "archive")
    write_archive(read_table(spark, base_dir, "pages"), path)
    return read_archive(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))

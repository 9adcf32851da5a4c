"""Flattening of the change feed into change rows.

A change record becomes rows of plain attribute values: an INSERT gives one
row from its new image, a MODIFY gives the old image as a REMOVE row and the
new image as an INSERT row, and a REMOVE gives one row from its old image.
Records whose event name is not exactly INSERT, MODIFY or REMOVE are skipped;
records that cannot be flattened are quarantined with their reasons.

All steps are column expressions over the exploded feed, so the feed is read
once and the work stays in whole-stage code generation. The only shuffle is
the de-duplication of records delivered more than once, keyed by event id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake import config
from pulselake.functions.text import epoch_seconds_to_time, strict_int
from pulselake.sources.change_feed import explode_records

SKIP = "SKIP"


def source_table(records: DataFrame) -> DataFrame:
    """Adds ``table_name``: the text between the first and second '/' of the
    source identifier (to the end without a second '/'); null without '/'."""
    src = F.col("event_source")
    name = F.when(F.instr(src, "/") > 0, F.get(F.split(src, "/"), 1))
    return records.withColumn("table_name", name)


def route_changes(records: DataFrame) -> DataFrame:
    """Adds ``branch``: the event name when it is exactly INSERT, MODIFY or
    REMOVE, else SKIP (lower case, other names and null included)."""
    name = F.col("event_name")
    branch = F.when(name.isin(*config.EVENT_NAMES), name).otherwise(F.lit(SKIP))
    return records.withColumn("branch", branch)


def _entries(image: str) -> Column:
    """An image as a list that doesn't depend on the order of its entries."""
    return F.array_sort(F.transform(F.map_entries(image), lambda e: F.struct(
        e["key"], F.array_sort(F.map_entries(e["value"])))))


def record_key() -> Column:
    """Identity of a record across deliveries: its event id, or for records
    without one a hash of all their fields. So a copy sent again under a new
    batch counts once, while records that differ in anything are kept apart.
    An image that was not read (an INSERT has no old one) is left out."""
    fields = F.struct("event_name", "event_source", "created_epoch", "sequence_number",
                      _entries("new_image").alias("new"), _entries("old_image").alias("old"))
    return F.when(F.col("event_id").isNotNull(), F.col("event_id")).otherwise(
        F.concat(F.lit("~"), F.sha2(F.to_json(fields, {"ignoreNullFields": "false"}), 256)))


def kept_record_key() -> Column:
    """Identity of a record among change rows, of which each record is kept once."""
    return F.coalesce(F.col("change_id"),
                      F.concat_ws("#", F.lit("~"), F.col("batch_id"), F.col("position")))


def first_delivered(records: DataFrame) -> DataFrame:
    """One record per :func:`record_key`, which is added: the one delivered
    first (delivered_at, then batch_id, then position). Columns that no later
    step reads aren't shuffled."""
    copies = Window.partitionBy("record_key").orderBy("delivered_at", "batch_id", "position")
    return (records.withColumn("record_key", record_key())
            .withColumn("_nth", F.row_number().over(copies)).where("_nth = 1").drop("_nth"))


def last_tag(tag_map: Column) -> Column:
    return F.try_element_at(F.map_keys(tag_map), F.lit(-1))


def tag_value(tag_map: Column) -> Column:
    """Value of the last entry of a ``{tag: value}`` map; null for tag NULL."""
    return F.when(last_tag(tag_map) != F.lit("NULL"),
                  F.try_element_at(F.map_values(tag_map), F.lit(-1)))


def unwrap(image: Column | str) -> Column:
    """``MAP<attr, MAP<tag, value>>`` to ``MAP<attr, value>``, one level deep."""
    image = F.col(image) if isinstance(image, str) else image
    return F.transform_values(image, lambda _k, v: tag_value(v))


def attributes(records: DataFrame, image: str) -> Column:
    """The unwrapped image, from its own column where the records have one."""
    name = f"{image}_attrs"
    return F.col(name) if name in records.columns else unwrap(image)


def _heart_rate_ok(image: Column) -> Column:
    hr = image.getItem("heart_rate")
    return (last_tag(hr) == F.lit("N")) & strict_int(tag_value(hr)).isNotNull()


def reject_reasons() -> Column:
    """Reasons a handled record cannot be flattened, in a fixed order."""
    branch, src = F.col("branch"), F.col("event_source")
    new, old = F.col("new_image"), F.col("old_image")
    has_hr = F.coalesce(F.map_contains_key(new, F.lit("heart_rate")), F.lit(False))
    return F.array_compact(F.array(
        F.when(src.isNull() | (F.instr(src, "/") == 0), F.lit("no_table")),
        F.when(branch.isin("INSERT", "MODIFY") & new.isNull(), F.lit("no_new_image")),
        F.when(branch.isin("MODIFY", "REMOVE") & old.isNull(), F.lit("no_old_image")),
        F.when((branch == "INSERT") & has_hr & ~F.coalesce(_heart_rate_ok(new), F.lit(False)),
               F.lit("bad_heart_rate")),
    ))


def classify_records(records: DataFrame) -> DataFrame:
    """Adds table, branch and the reasons a handled record is refused."""
    records = route_changes(source_table(records))
    return records.withColumn(
        "reasons", F.when(F.col("branch") != SKIP, reject_reasons()).otherwise(F.array()))


def prepared_records(batches: DataFrame) -> DataFrame:
    """Records of the feed, each event id once, with table, branch and reasons.

    Images are also there unwrapped, which is smaller: readers of plain values
    leave the images themselves out of the de-duplication.
    """
    records = classify_records(explode_records(batches, drop_repeated_batches=False))
    return first_delivered(records.withColumns(
        {f"{image}_attrs": unwrap(image) for image in ("new_image", "old_image")}))


def change_rejects(prepared: DataFrame) -> DataFrame:
    """Handled records that cannot be flattened, with every reason."""
    return (prepared.filter((F.col("branch") != SKIP) & (F.size("reasons") > 0))
            .select("event_id", "batch_id", "position", "event_name", "reasons"))


def valid_records(prepared: DataFrame) -> DataFrame:
    return prepared.filter((F.col("branch") != SKIP) & (F.size("reasons") == 0))


def change_rows(valid: DataFrame) -> DataFrame:
    """Flat change rows of valid records, with the columns replay needs.

    ``seq_num`` is the sequence number as a number and ``event_rank`` puts a
    record's REMOVE row before its INSERT row.
    """
    new_row = F.struct(F.lit("INSERT").alias("event_type"), attributes(valid, "new_image").alias("attrs"))
    old_row = F.struct(F.lit("REMOVE").alias("event_type"), attributes(valid, "old_image").alias("attrs"))
    branch = F.col("branch")
    rows = (F.when(branch == "INSERT", F.array(new_row))
            .when(branch == "MODIFY", F.array(old_row, new_row))
            .otherwise(F.array(old_row)))
    out = valid.select(
        F.col("event_id").alias("change_id"), "table_name", "event_name", "created_epoch",
        "sequence_number", "batch_id", "position", "delivered_at", "record_key", F.inline(rows))
    return out.select(
        "change_id", "table_name", "event_name", "event_type",
        "created_epoch", epoch_seconds_to_time("created_epoch").alias("created_at"),
        "sequence_number",
        F.col("sequence_number").try_cast("decimal(38,0)").alias("seq_num"),
        F.when(F.col("event_type") == "REMOVE", 0).otherwise(1).alias("event_rank"),
        "attrs", "batch_id", "position", "delivered_at", "record_key")


FLAT_COLUMNS = ["change_id", "table_name", "event_name", "event_type", "created_at",
                "sequence_number", "attrs"]


def flatten_changes(rows: DataFrame) -> DataFrame:
    """Public view of the change rows."""
    return rows.select(*FLAT_COLUMNS)


def insert_rows(rows: DataFrame) -> DataFrame:
    return (rows.filter(F.col("event_name") == "INSERT")
            .select("change_id", "table_name", "event_type", "created_at", "attrs"))


def modify_rows(rows: DataFrame) -> DataFrame:
    return (rows.filter(F.col("event_name") == "MODIFY")
            .select("change_id", "table_name", "event_type", "created_at", "attrs"))


def remove_rows(rows: DataFrame) -> DataFrame:
    return (rows.filter(F.col("event_name") == "REMOVE")
            .select("change_id", F.col("change_id").alias("event_id"), "table_name",
                    "event_type", "created_at", "attrs"))


def stamp_change_time(rows: DataFrame) -> DataFrame:
    return rows.select("change_id", "event_type", "created_at")


def stringify_rows(rows: DataFrame) -> DataFrame:
    """All-text change rows for staging; nulls stay null."""
    return rows.select(
        "change_id", "table_name", "event_type",
        F.col("created_epoch").cast("string").alias("created_text"),
        F.to_json("attrs").alias("attrs_json"))


def unwrap_image(prepared: DataFrame) -> DataFrame:
    """One row per record, image side and attribute, with its last tag and value."""
    sides = F.array(
        F.struct(F.lit("new").alias("image"), F.col("new_image").alias("m")),
        F.struct(F.lit("old").alias("image"), F.col("old_image").alias("m")))
    per_side = prepared.select("event_id", F.inline(sides)).filter(F.col("m").isNotNull())
    attrs = per_side.select("event_id", "image", F.explode("m").alias("attribute", "tags"))
    return attrs.select("event_id", "image", "attribute",
                        last_tag(F.col("tags")).alias("tag"),
                        tag_value(F.col("tags")).alias("value"))


def batch_record_counts(batches: DataFrame) -> DataFrame:
    """Records per distinct delivery, split into handled and skipped."""
    handled = F.size(F.filter("records", lambda r: r["eventName"].isin(*config.EVENT_NAMES)))
    counts = batches.select(
        "batch_id",
        F.size("records").cast("long").alias("records"),
        handled.cast("long").alias("handled"))
    return (counts.dropDuplicates(["batch_id"])
            .withColumn("skipped", F.col("records") - F.col("handled")))


def redelivered_changes(batches: DataFrame) -> DataFrame:
    """Event ids found in two or more distinct deliveries."""
    ids = batches.select("batch_id", "delivered_at",
                         F.explode("records.eventID").alias("event_id"))
    return (ids.filter(F.col("event_id").isNotNull())
            .groupBy("event_id")
            .agg(F.count_distinct("batch_id").alias("deliveries"),
                 F.min("delivered_at").alias("first_delivered_at"),
                 F.max("delivered_at").alias("last_delivered_at"))
            .filter(F.col("deliveries") >= 2))

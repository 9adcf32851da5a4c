"""Repair of refused form posts whose values are clear despite their formatting.

Repaired posts keep the form's field names, so they pass through the same rules
as any post. What the repairs don't cover stays as posted, and stays refused.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake import config
from pulselake.functions.text import UNICODE_SPACE, strip_unicode
from pulselake.operators.ingest import RAW_COLUMNS, accepted_records, activity_of, reasons

# Decimal digits of every script but ASCII, and their values in the same order.
_DIGITS = "".join(c for c in map(chr, range(128, sys.maxunicode + 1))
                  if unicodedata.decimal(c, None) is not None)
_VALUES = "".join(str(unicodedata.decimal(c)) for c in _DIGITS)

# Units that people type behind a number, as patterns.
UNITS = {"duration": "mins?", "calories": "", "heart_rate": "bpm"}


def repaired_number(field: str) -> Column:
    """Plain digits where the text is a whole number in digits of any script, with white
    space around it, single '_' between digits or the field's unit behind it. White
    space alone becomes empty, and any other text stays as it is."""
    text = strip_unicode(F.translate(F.col(field), _DIGITS, _VALUES))
    number = F.regexp_extract(
        text, rf"^([+-]?[0-9]+(?:_[0-9]+)*){UNICODE_SPACE}*(?i:{UNITS[field]})?\z", 1)
    return (F.when(text == "", "").when(number != "", F.regexp_replace(number, "_", ""))
            .otherwise(F.col(field)))


def repaired_activity(activities=config.ACTIVITIES) -> Column:
    """The offered activity that is meant, whatever its ASCII case and the white space
    around it. White space alone means none, and any other text stays as it is."""
    posted = activity_of()
    text = strip_unicode(posted)
    meant = F.coalesce(*[F.when(text.rlike(rf"^(?i:{name})\z"), name) for name in activities])
    return F.when(text != "", F.coalesce(meant, posted))


def repair_posts(refused: DataFrame, users: DataFrame) -> DataFrame:
    """Refused posts with repaired fields and the ``reasons`` that remain.

    A missing user name is that of the live profile of exactly the posted user id.
    ``posted`` keeps the raw fields, and ``refused_for`` the reasons before repair.
    """
    names = users.select(F.col("user_id").alias("_owner"), F.col("username").alias("_known_name"))
    named = refused.join(names, refused["user_id"] == names["_owner"], "left")
    missing = F.col("username").isNull() | (F.col("username") == "")
    repaired = named.select(
        F.struct(*RAW_COLUMNS).alias("posted"), F.col("reasons").alias("refused_for"),
        "submission_id", "user_id", F.when(missing, F.col("_known_name")).otherwise(F.col("username")).alias("username"),
        repaired_activity().alias("activity_type"), F.lit(None).cast("string").alias("acticity_type"),
        *[repaired_number(field).alias(field) for field in UNITS], "received_at")
    return repaired.withColumn("reasons", reasons())


def recovered_records(repaired: DataFrame) -> DataFrame:
    """Typed workout records of posts that pass every rule once repaired."""
    return accepted_records(repaired, extra=[F.col("refused_for").alias("reasons")])


def still_refused(repaired: DataFrame) -> DataFrame:
    """Posts that stay in quarantine, as posted, with the reasons that remain."""
    return repaired.where(F.size("reasons") > 0).select("posted.*", "reasons")

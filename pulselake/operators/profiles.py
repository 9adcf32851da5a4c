"""Workouts seen with the user profile that was valid when they took place.

Versions of a profile may overlap: one whose end is unknown stays valid beside
later ones, and then the highest counts. So versions are first turned into
periods that don't overlap, each with the one version that counts. What is left
is an as-of join: each workout takes the latest period that began before it.
It is made as a running value over workouts and periods together, in parts of
time, so an account with very many workouts is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.text import utc_micros
from pulselake.operators.running import Total, running_totals

DAY_MICROS = 86_400_000_000

_FIRST, _PAST = "shiftright(since + shiftleft(1L, level) - 1, level)", "shiftright(till, level)"

#: The whole blocks of 2**level places that make up the places from ``since`` up to ``till``:
#: at most two per level, one at each end.
BLOCKS = f"""
flatten(transform(sequence(0, length(bin(till))), level -> array_compact(array(
  IF({_FIRST} < {_PAST} AND {_FIRST} % 2 = 1, struct(level, {_FIRST} AS block), NULL),
  IF({_FIRST} < {_PAST} AND {_PAST} % 2 = 1, struct(level, {_PAST} - 1 AS block), NULL)))))
"""


def profile_periods(versions: DataFrame) -> DataFrame:
    """(user_id, since, version, home_gym): which version counts from each change on.

    ``since`` is in microseconds; version is null from where none is valid. The
    ends of versions cut a user's time into places. Each version is entered in
    the few blocks of places that it covers, and each place looks up its blocks,
    so no two versions are compared. Versions and places are each used several
    times, so they are written as checkpoints rather than worked out again.
    """
    spans = versions.where("valid_from IS NOT NULL").select(
        "user_id", F.struct("version", "home_gym").alias("own"),
        F.unix_micros("valid_from").alias("start"), F.unix_micros("valid_to").alias("end")).checkpoint()
    cuts = (spans.select("user_id", F.explode(F.array("start", "end")).alias("at"))
            .where("at IS NOT NULL").distinct())
    mine = Window.partitionBy("user_id")
    cuts = cuts.select("user_id", "at", F.count(F.lit(1)).over(mine).alias("places"),
                       (F.row_number().over(mine.orderBy("at")) - 1).cast("long").alias("place")).checkpoint()
    begins = cuts.select("user_id", F.col("at").alias("start"), F.col("place").alias("since"), "places")
    ends = cuts.select("user_id", F.col("at").alias("end"), F.col("place").alias("end_place"))
    covered = (spans.join(begins, ["user_id", "start"]).join(ends, ["user_id", "end"], "left")
               .withColumn("till", F.coalesce("end_place", "places"))
               .select("user_id", "own", F.inline(F.expr(BLOCKS)).alias("level", "block"))
               .groupBy("user_id", "level", "block").agg(F.max("own").alias("own")))
    levels = F.explode(F.expr("sequence(0, length(bin(places)))"))
    asked = cuts.select("user_id", "at", "place", levels.alias("level")).withColumn(
        "block", F.expr("shiftright(place, level)"))
    return (asked.join(covered, ["user_id", "level", "block"], "left")
            .groupBy("user_id", F.col("at").alias("since")).agg(F.max("own").alias("own"))
            .select("user_id", "since", "own.version", "own.home_gym"))


def with_valid_profile(workouts: DataFrame, versions: DataFrame) -> DataFrame:
    """(user_id, timestamp, duration, home_gym) of workouts with a time.

    ``home_gym`` is that of the version valid then, null without one.
    """
    nothing = F.lit(None)
    periods = profile_periods(versions).select(
        "user_id", F.struct(F.col("since").alias("at"), F.lit(0).alias("asks")).alias("place"),
        F.struct("since", "version", "home_gym").alias("period"),
        nothing.cast("timestamp_ntz").alias("timestamp"), nothing.cast("int").alias("duration"))
    asking = workouts.where("timestamp IS NOT NULL").select(
        "user_id", F.struct(utc_micros("timestamp").alias("at"), F.lit(1).alias("asks")).alias("place"),
        nothing.cast(periods.schema["period"].dataType).alias("period"), "timestamp", "duration")
    rows = asking.unionByName(periods).checkpoint()
    found = running_totals(rows, ["user_id"], "place", F.floor(F.col("place.at") / DAY_MICROS),
                           {"latest": Total(F.col("period"), greatest=True)})
    return found.where("place.asks = 1").select(
        "user_id", "timestamp", "duration", F.col("latest.home_gym").alias("home_gym"))


def gym_usage_monthly(workouts: DataFrame) -> DataFrame:
    """Workouts, active members and minutes per month and home gym.

    Rows are summed per member first, so counting members needs no list of them.
    """
    month = F.trunc(F.col("timestamp").cast("date"), "month")
    members = workouts.groupBy(month.alias("month"), "home_gym", "user_id").agg(
        F.count(F.lit(1)).alias("workouts"), F.sum("duration").alias("minutes"))
    return members.groupBy("month", "home_gym").agg(
        F.sum("workouts").alias("workouts"), F.count("user_id").alias("members"),
        F.sum("minutes").alias("total_minutes"))


def gym_peak_load(workouts: DataFrame) -> DataFrame:
    """The busiest moment of each home gym and day: most workouts under way at once.

    A workout is logged when it ends and is under way from ``duration`` minutes
    before that, its end excluded. ``workouts`` come from :func:`with_valid_profile`;
    durations that aren't from 1 to 1440 minutes are taken for typing errors. A
    gym's starts and ends are added up within each hour, so a busy day spans many
    tasks; of an hour only its balance and its busiest moment are carried on.
    """
    end = utc_micros("timestamp")
    spans = workouts.where("duration BETWEEN 1 AND 1440").select(
        "home_gym", (end - F.col("duration").cast("long") * 60_000_000).alias("start"), end.alias("end"))
    days = spans.select("home_gym", "start", "end", F.explode(F.sequence(
        F.floor(F.col("start") / DAY_MICROS), F.floor((F.col("end") - 1) / DAY_MICROS))).alias("day"))
    midnight = F.col("day") * DAY_MICROS
    moments = F.array(
        F.struct((F.greatest("start", midnight) - midnight).alias("at"), F.lit(1).alias("change")),
        F.struct((F.least("end", midnight + DAY_MICROS) - midnight).alias("at"), F.lit(-1).alias("change")))
    hour = ["home_gym", "day", "hour"]
    changes = (days.select("home_gym", "day", F.inline(moments))
               .groupBy("home_gym", "day", "at").agg(F.sum("change").alias("change"))
               .withColumn("hour", F.floor(F.col("at") / 3_600_000_000)))
    so_far = F.sum("change").over(Window.partitionBy(*hour).orderBy("at"))
    hours = changes.withColumn("under_way", so_far).groupBy(*hour).agg(
        F.sum("change").alias("change"),
        F.max(F.struct("under_way", (-F.col("at")).alias("before"))).alias("peak")).checkpoint()
    found = running_totals(hours, ["home_gym", "day"], "hour", F.lit(0),
                           {"earlier": Total(F.col("change"))}, before=True)
    peak = F.max(F.struct((F.col("peak.under_way") + F.col("earlier")).alias("under_way"), "peak.before"))
    return found.groupBy("home_gym", "day").agg(peak.alias("peak")).select(
        "home_gym", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.col("peak.under_way").alias("peak"),
        F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(CAST(day AS INT), 0, 0, "
               "CAST(-peak.before AS DECIMAL(18, 0)) / 1000000)").alias("peak_at"))

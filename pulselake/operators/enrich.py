"""Heart-rate readings, advice requests and replies, and alerts.

A reading is an original INSERT record (of any table) whose new image carries
a heart rate. Readings are classified against a threshold, turned into advice
prompts and model requests, matched with the model's replies (or a fallback
per risk class), and the dangerous ones raise an alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulselake import config
from pulselake.functions.text import epoch_seconds_to_time, fill_template, strip_unicode, utc_date
from pulselake.operators.changes import attributes, valid_records


def heart_rate_readings(prepared: DataFrame) -> DataFrame:
    """Valid original INSERT records whose new image has ``heart_rate``, with
    their ``record_key``, which tells readings without a change id apart."""
    a = attributes(prepared, "new_image")
    ins = valid_records(prepared).filter(
        (F.col("branch") == "INSERT") & F.map_contains_key(a, F.lit("heart_rate")))
    return ins.select(
        F.col("event_id").alias("change_id"), "table_name",
        a["user_id"].alias("user_id"), a["activity"].alias("activity"),
        a["duration"].alias("duration"), a["calories"].alias("calories"),
        a["heart_rate"].cast("int").alias("heart_rate"),
        epoch_seconds_to_time("created_epoch").alias("created_at"), "record_key")


def classify_heart_rate(readings: DataFrame, threshold: int = config.HIGH_HEART_RATE) -> DataFrame:
    """Adds ``is_high``: the reading is at least ``threshold``."""
    return readings.withColumn("is_high", F.col("heart_rate") >= F.lit(threshold))


def _context() -> list[F.Column]:
    return [F.coalesce("activity", F.lit("a workout")).alias("activity"),
            F.coalesce("duration", F.lit("0")).alias("duration"),
            F.coalesce("calories", F.lit("0")).alias("calories"),
            F.coalesce("user_id", F.lit("Unknown")).alias("user")]


def fill_context(readings: DataFrame) -> DataFrame:
    """Message-text defaults for missing details of each reading's own record."""
    return readings.select("change_id", *_context())


def build_prompts(classified: DataFrame, high_template: str = config.HIGH_PROMPT,
                  normal_template: str = config.NORMAL_PROMPT) -> DataFrame:
    """The advice prompt of each reading: urgent when high, else encouraging.
    One projection of the readings; the defaults are filled in place."""
    df = classified.select("change_id", "is_high", "heart_rate", *_context())
    slots = [F.col("activity"), F.col("duration"), F.col("calories"),
             F.col("heart_rate").cast("string")]
    prompt = F.when(F.col("is_high"), fill_template(high_template, *slots)) \
        .otherwise(fill_template(normal_template, *slots))
    return df.select("change_id", "is_high", prompt.alias("prompt"))


def advice_requests(prompts: DataFrame, high_only: bool = False,
                    protocol_version: str = config.MODEL_PROTOCOL_VERSION,
                    max_tokens: int = config.MODEL_MAX_TOKENS,
                    temperature: float = config.MODEL_TEMPERATURE,
                    keep_risk: bool = False) -> DataFrame:
    """JSON request body per reading: one user message holding the prompt.
    ``keep_risk`` adds the reading's ``is_high`` for the caller of the model."""
    if high_only:
        prompts = prompts.filter("is_high")
    body = F.to_json(F.struct(
        F.lit(protocol_version).alias("anthropic_version"),
        F.lit(max_tokens).alias("max_tokens"),
        F.lit(temperature).alias("temperature"),
        F.array(F.struct(F.lit("user").alias("role"), F.col("prompt").alias("content")))
        .alias("messages")))
    return prompts.select("change_id", body.alias("body"), *["is_high"] * keep_risk)


# A reply must be one JSON document, so it is read as the only item of a list:
# anything behind the document makes that list invalid or longer.
_REPLY = T.StructType([T.StructField("content", T.ArrayType(
    T.StructType([T.StructField("text", T.StringType())])))])


# What a reply cost and why the model stopped.
_USAGE = T.StructType([
    T.StructField("usage", T.StructType([
        T.StructField("input_tokens", T.LongType()), T.StructField("output_tokens", T.LongType())])),
    T.StructField("stop_reason", T.StringType())])


def _reply(body: str, schema: T.StructType = _REPLY) -> Column:
    items = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), T.ArrayType(schema))
    return F.when(F.size(items) == 1, F.get(items, F.lit(0)))


def parse_advice(replies: DataFrame, *extra: Column) -> DataFrame:
    """Advice text of each distinct reply: the first content item's text with
    surrounding white space removed; null for broken or empty replies.
    ``extra`` adds columns worked out from the reply."""
    replies = replies.dropDuplicates(["reply_id"])
    parsed = _reply("body")
    first = F.try_element_at(parsed["content"], F.lit(1))
    advice = strip_unicode(first["text"])
    return (replies.select("reply_id", "event_id", "attempt", "status_code",
                           advice.alias("advice"), "replied_at", *extra)
            .withColumn("ok", F.coalesce(F.col("advice").isNotNull() & (F.col("status_code") == 200),
                                         F.lit(False))))


def best_replies(parsed: DataFrame) -> DataFrame:
    """Per event id, the advice of the latest usable reply (replied_at, then
    attempt, then reply_id). Combined map-side, one row per event."""
    return (parsed.filter("ok")
            .groupBy("event_id")
            .agg(F.max_by("advice", F.struct("replied_at", "attempt", "reply_id")).alias("advice")))


def attach_advice(classified: DataFrame, parsed_replies: DataFrame,
                  normal_fallback: str = config.NORMAL_FALLBACK,
                  high_fallback: str = config.HIGH_FALLBACK,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Advice per reading: the chosen model reply, or the fallback of its
    risk class when the model gave none. ``carry`` names reading columns
    to keep beside the advice."""
    best = best_replies(parsed_replies).withColumnRenamed("event_id", "change_id")
    df = classified.select("change_id", "is_high", *carry).join(best, "change_id", "left")
    fallback = F.when(F.col("is_high"), F.lit(high_fallback)).otherwise(F.lit(normal_fallback))
    return df.select(
        "change_id", "is_high",
        F.coalesce("advice", fallback).alias("ai_summary"),
        F.when(F.col("advice").isNotNull(), F.lit("model")).otherwise(F.lit("fallback"))
        .alias("source"), *carry)


def attach_generated_advice(classified: DataFrame, generated: DataFrame,
                            normal_fallback: str = config.NORMAL_FALLBACK,
                            high_fallback: str = config.HIGH_FALLBACK) -> DataFrame:
    """Advice per reading from replies of the batch-inference job (change_id,
    response, error): the reply's first content text, or the fallback of the
    reading's risk class when the call failed or the reply is unusable."""
    parsed = _reply("response")
    text = strip_unicode(F.try_element_at(parsed["content"], F.lit(1))["text"])
    replies = generated.select("change_id", F.nullif(text, F.lit("")).alias("advice"))
    df = classified.select("change_id", "is_high").join(replies, "change_id", "left")
    fallback = F.when(F.col("is_high"), F.lit(high_fallback)).otherwise(F.lit(normal_fallback))
    return df.select("change_id", "is_high", F.coalesce("advice", fallback).alias("ai_summary"))


def heart_rate_alerts(classified: DataFrame, subject: str = config.ALERT_SUBJECT,
                      template: str = config.ALERT_MESSAGE) -> DataFrame:
    """One alert per high reading, naming the user id (or 'Unknown')."""
    user = F.coalesce("user_id", F.lit("Unknown"))
    return (classified.filter("is_high")
            .select("change_id", user.alias("user_id"), "heart_rate",
                    F.lit(subject).alias("subject"),
                    fill_template(template, user, F.col("heart_rate").cast("string"))
                    .alias("message"), "record_key"))


def advice_coverage(advice: DataFrame) -> DataFrame:
    """Per UTC day and risk class: readings, model answers and their share.
    ``advice`` is :func:`attach_advice` output carrying ``created_at``."""
    return (advice.groupBy(utc_date("created_at").alias("day"), "is_high")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("source") == "model", 1)).alias("from_model"))
            .withColumn("model_share", F.col("from_model") / F.col("readings")))


def alerts_per_user_day(classified: DataFrame) -> DataFrame:
    """Alerts per user (as the alert names them) and UTC day of the reading,
    with the greatest reading; counted straight from the classified readings."""
    df = classified.filter("is_high").withColumn("user_id", F.coalesce("user_id", F.lit("Unknown")))
    return (df.groupBy("user_id", utc_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.max("heart_rate").alias("max_heart_rate")))


def model_call_health_daily(parsed_replies: DataFrame) -> DataFrame:
    """Per UTC day of reply: calls, usable replies, failures by kind and
    retries, to watch the advice service.

    A call is one distinct reply; it is usable when it succeeded and held
    advice text. Failures split into rate limits (429), server errors (5xx),
    timeouts (no status) and the rest, which includes successful calls whose
    body held no advice.
    """
    status = F.col("status_code")

    def count_if(cond):
        return F.count(F.when(cond, 1))

    return (parsed_replies.groupBy(utc_date("replied_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 count_if(F.col("ok")).alias("usable"),
                 count_if(status == 429).alias("rate_limited"),
                 count_if(status.between(500, 599)).alias("server_errors"),
                 count_if(status.isNull()).alias("timeouts"),
                 count_if(~F.col("ok") & status.isNotNull() & (status != 429)
                          & ~status.between(500, 599)).alias("other_failures"),
                 count_if(F.col("attempt") > 1).alias("retries"))
            .withColumn("usable_share", F.col("usable") / F.col("calls")))


def advice_cost_daily(replies: DataFrame, classified: DataFrame) -> DataFrame:
    """Tokens spent, advice cut short by the token limit and waits, per UTC day and risk class.

    Every distinct reply counts, whatever its status; its risk class is null if
    it answers no reading. A body that doesn't state its tokens adds none. The
    wait is from the reading to a usable reply.
    """
    parsed = parse_advice(replies, _reply("body", _USAGE).alias("spent")).select(
        F.col("event_id").alias("change_id"), "replied_at", "ok", "spent")
    readings = classified.where("change_id IS NOT NULL").select("change_id", "is_high", "created_at")
    wait = (F.unix_micros("replied_at") - F.unix_micros("created_at")) / 1_000_000

    def tokens(kind):
        return F.coalesce(F.sum(f"spent.usage.{kind}"), F.lit(0)).alias(kind)

    return (parsed.join(readings, "change_id", "left")
            .groupBy(utc_date("replied_at").alias("day"), "is_high")
            .agg(F.count(F.lit(1)).alias("replies"), F.count_if("ok").alias("usable"),
                 tokens("input_tokens"), tokens("output_tokens"),
                 F.count_if(F.col("spent.stop_reason") == "max_tokens").alias("cut_short"),
                 F.avg(F.when(F.col("ok"), wait)).alias("mean_wait")))

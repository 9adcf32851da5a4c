"""Heart-rate readings, prompts, replies, advice, alerts and the outbox.

Model replies below are made up for the tests, broken ones on purpose.
"""

from __future__ import annotations

import datetime as dt
import json

from conftest import batches, record, tagged

from pulselake import config
from pulselake.operators import changes, enrich
from pulselake.operators.inference import generate_advice

T0 = dt.datetime(2024, 3, 1, 12)


def _classified(spark):
    recs = [
        record("h1", "INSERT", "workout_log", 1, new=tagged(
            user_id="u1", activity="Running", duration="30", calories="300", heart_rate=185)),
        record("h2", "INSERT", "workout_log", 2, new=tagged(user_id="u2", heart_rate=120)),
        record("h3", "INSERT", "users", 3, new=tagged(heart_rate=180)),
        record("h4", "MODIFY", "workout_log", 4, new=tagged(user_id="u1", heart_rate=200),
               old=tagged(user_id="u1", heart_rate=100)),
        record("h5", "INSERT", "workout_log", 5, new=tagged(user_id="u5", duration="5")),
    ]
    prepared = changes.prepared_records(batches(spark, [(1, T0, recs), (1, T0, recs)]))
    return enrich.classify_heart_rate(enrich.heart_rate_readings(prepared))


def test_readings_are_original_inserts_with_a_heart_rate(spark):
    got = {r.change_id: (r.heart_rate, r.is_high) for r in _classified(spark).collect()}
    assert got == {"h1": (185, True), "h2": (120, False), "h3": (180, True)}


def test_prompts_fill_defaults(spark):
    prompts = {r.change_id: r.prompt for r in enrich.build_prompts(_classified(spark)).collect()}
    assert prompts["h1"] == config.HIGH_PROMPT.format("Running", "30", "300", "185")
    assert prompts["h2"] == config.NORMAL_PROMPT.format("a workout", "0", "0", "120")
    body = json.loads(enrich.advice_requests(enrich.build_prompts(_classified(spark)))
                      .filter("change_id = 'h2'").first().body)
    assert body["messages"] == [{"role": "user", "content": prompts["h2"]}]
    assert body["max_tokens"] == config.MODEL_MAX_TOKENS


def test_advice_prefers_latest_usable_reply_and_falls_back(spark):
    def reply(text):
        return json.dumps({"content": [{"type": "text", "text": text}]})
    replies = spark.createDataFrame([
        ("r1", "h1", 1, 200, reply("  Slow down now.\n"), T0),
        ("r2", "h1", 2, 500, reply("Server said no."), T0 + dt.timedelta(minutes=1)),
        ("r3", "h2", 1, 200, "{not json", T0),
        ("r4", "h2", 2, 200, json.dumps({"content": []}), T0 + dt.timedelta(minutes=1)),
        ("r1", "h1", 1, 200, reply("  Slow down now.\n"), T0),
    ], "reply_id string, event_id string, attempt int, status_code int, body string, "
       "replied_at timestamp")
    got = {r.change_id: (r.ai_summary, r.source)
           for r in enrich.attach_advice(_classified(spark), enrich.parse_advice(replies)).collect()}
    assert got == {"h1": ("Slow down now.", "model"),
                   "h2": (config.NORMAL_FALLBACK, "fallback"),
                   "h3": (config.HIGH_FALLBACK, "fallback")}


def test_model_call_health_counts_each_kind(spark):
    def reply(text):
        return json.dumps({"content": [{"type": "text", "text": text}]})
    replies = spark.createDataFrame([
        ("r1", "h1", 1, 200, reply("Rest now."), T0),
        ("r1", "h1", 1, 200, reply("Rest now."), T0),
        ("r2", "h2", 1, 429, None, T0),
        ("r3", "h2", 2, 503, "{}", T0),
        ("r4", "h3", 2, None, None, T0),
        ("r5", "h3", 1, 200, json.dumps({"content": []}), T0),
        ("r6", "h4", 1, 200, reply("Fine."), T0 + dt.timedelta(days=1)),
    ], "reply_id string, event_id string, attempt int, status_code int, body string, "
       "replied_at timestamp")
    rows = {str(r.day): r for r in enrich.model_call_health_daily(enrich.parse_advice(replies)).collect()}
    first = rows["2024-03-01"]
    assert (first.calls, first.usable, first.rate_limited, first.server_errors, first.timeouts,
            first.other_failures, first.retries) == (5, 1, 1, 1, 1, 1, 2)
    assert first.usable_share == 0.2
    assert (rows["2024-03-02"].calls, rows["2024-03-02"].usable) == (1, 1)


def test_alerts_per_user_day_and_coverage(spark):
    classified = _classified(spark)
    got = {(r.user_id, str(r.day)): (r.alerts, r.max_heart_rate)
           for r in enrich.alerts_per_user_day(classified).collect()}
    assert got == {("u1", "2024-03-09"): (1, 185), ("Unknown", "2024-03-09"): (1, 180)}
    replies = spark.createDataFrame(
        [("r1", "h2", 1, 200, json.dumps({"content": [{"text": "Nice."}]}), T0)],
        "reply_id string, event_id string, attempt int, status_code int, body string, "
        "replied_at timestamp")
    advice = enrich.attach_advice(classified, enrich.parse_advice(replies), carry=("created_at",))
    cov = {(str(r.day), r.is_high): (r.readings, r.from_model, r.model_share)
           for r in enrich.advice_coverage(advice).collect()}
    assert cov == {("2024-03-09", True): (2, 0, 0.0), ("2024-03-09", False): (1, 1, 1.0)}


def test_reply_with_text_behind_the_document_is_broken(spark):
    good = json.dumps({"content": [{"text": "Hi"}]})
    replies = spark.createDataFrame(
        [(str(k), "h", 1, 200, body, T0) for k, body in enumerate([good, good + " oops", good + "," + good])],
        "reply_id string, event_id string, attempt int, status_code int, body string, "
        "replied_at timestamp")
    assert {r.reply_id: r.advice for r in enrich.parse_advice(replies).collect()} == {
        "0": "Hi", "1": None, "2": None}


def test_advice_follows_the_risk_class_and_keeps_errors(spark):
    prompts = enrich.build_prompts(_classified(spark), high_template="{} {} {} {}")
    requests = enrich.advice_requests(prompts, keep_risk=True)
    texts = {r.change_id: json.loads(r.response)["content"][0]["text"]
             for r in generate_advice(requests).collect()}
    high = {r.change_id for r in prompts.collect() if r.is_high}
    assert texts == {i: config.HIGH_FALLBACK if i in high else config.NORMAL_FALLBACK for i in texts}

    class Broken:
        def invoke(self, body, is_high):
            raise TimeoutError("late")

    assert {(r.response, r.error, r.attempts)
            for r in generate_advice(requests, Broken, retries=2).collect()} == {
                (None, "TimeoutError: late", 3)}


def test_advice_costs(spark):
    def body(given=10, got=5, stop="end_turn", text="Well done."):
        return json.dumps({"content": [{"text": text}], "stop_reason": stop, "usage": {"input_tokens": given, "output_tokens": got}})

    at = [T0 + dt.timedelta(seconds=n) for n in range(9)]
    replies = [(1, "h1", 1, 200, body(), at[2]), (1, "h1", 1, 200, body(), at[2]), (2, "h1", 2, 429, body(3, 4, "max_tokens"), at[4]),
               (3, "h1", 3, 200, body("7", 1.5), at[5]), (4, "h1", 3, 200, body(got=None), at[8]),
               (5, "h2", 1, 200, '{"usage": {"input_tokens": 5', at[3]), (6, "h2", 1, None, None, at[3]),
               (7, None, 1, 200, body(2, 2, "max_tokens"), at[3]), (8, "other", 1, 200, body(1, 1), T0 - dt.timedelta(days=1))]
    replies = spark.createDataFrame(replies, "reply_id long, event_id string, attempt int, status_code int, body string, replied_at timestamp")
    readings = spark.createDataFrame([("h1", True, T0), ("h2", False, None), (None, True, T0)], "change_id string, is_high boolean, created_at timestamp")
    today, before = T0.date(), T0.date() - dt.timedelta(days=1)
    found = {(r.day, r.is_high): tuple(r)[2:] for r in enrich.advice_cost_daily(replies, readings).collect()}
    assert found == {(today, True): (4, 3, 23, 9, 1, 5.0), (today, False): (2, 0, 0, 0, 0, None),
                     (today, None): (1, 1, 2, 2, 1, None), (before, None): (1, 1, 1, 1, 0, None)}

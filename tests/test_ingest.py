"""Form posts: validation, id filling, typing and repeated posts.

The posts below are made up for the tests, odd values included on purpose.
"""

from __future__ import annotations

import datetime as dt

from pulselake.operators import ingest, recovery
from pulselake.sources.submissions import SUBMISSION_SCHEMA

T0 = dt.datetime(2024, 3, 1, 9, 30)

POSTS = [
    # submission_id, user_id, username, activity_type, acticity_type, duration, calories, heart_rate, received_at
    (1, "u1", "Ann", None, "Running", "30", "300", "150", T0),
    (2, None, "Bob", "Cycling", "Yoga", "+45", "-10", "", T0),
    (3, " ", "\t", None, "Dancing", "abc", "1e3", "x", T0),
    (4, "", None, None, None, "99999999999", "5", None, T0 + dt.timedelta(days=1)),
    (1, "u1", "Ann", None, "Running", "30", "300", "150", T0),
    (5, "u5", "Cy", "", "Swimming", " 20 min", "7", "90", T0),
    (7, "u7", "Ed", None, "Yoga", " \t12 ", "0", " 88", T0),
    (6, "u6", "Di", None, "Yoga", "10", "8", "70", T0),
    (6, "u6", "Di", None, "Yoga", "10", "8", "71", T0),
]


def _posts(spark):
    return spark.createDataFrame(POSTS, SUBMISSION_SCHEMA)


def test_reasons_list_every_broken_rule(spark):
    got = {r.submission_id: list(r.reasons)
           for r in ingest.validate_submissions(ingest.distinct_posts(_posts(spark))).collect()}
    assert got[1] == []
    assert got[2] == []
    assert got[3] == ["bad_duration", "bad_calories", "bad_heart_rate", "bad_activity"]
    assert got[4] == ["missing_username", "bad_duration"]
    assert got[5] == ["bad_duration"]


def test_blank_ids_are_generated_from_the_submission_id(spark):
    filled = {r.submission_id: (r.user_id, r.generated)
              for r in ingest.fill_user_id(_posts(spark)).collect()}
    assert filled[1] == ("u1", False)
    assert filled[3] == (" ", False)
    uid, generated = filled[2]
    assert generated and uid.startswith("USER-") and len(uid) == 13
    again = {r.submission_id: r.user_id for r in ingest.fill_user_id(_posts(spark)).collect()}
    assert again[2] == uid and again[4] != uid


def test_accepted_records_are_typed(spark):
    checked = ingest.with_reasons(ingest.distinct_posts(_posts(spark)))
    got = {r.submission_id: r for r in ingest.accepted_records(checked).collect()}
    assert sorted(got) == [1, 2, 6, 7]
    assert (got[7].duration, got[7].calories, got[7].heart_rate) == (12, 0, 88)
    assert (got[2].activity, got[2].duration, got[2].calories, got[2].heart_rate) == ("Cycling", 45, -10, None)
    rejected = {r.submission_id for r in ingest.rejected_submissions(checked).collect()}
    assert rejected == {3, 4, 5}


def test_duplicate_submissions(spark):
    got = {r.submission_id: (r.copies, r.identical)
           for r in ingest.duplicate_submissions(_posts(spark)).collect()}
    assert got == {1: (2, True), 6: (2, False)}


def test_quality_counts_add_up(spark):
    checked = ingest.with_reasons(ingest.distinct_posts(_posts(spark)))
    rows = ingest.submission_quality_daily(checked).collect()
    per = {(str(r.day), r.reason): (r.posts, r.failures) for r in rows}
    assert per[("2024-03-01", "all")] == (6, 2)
    assert per[("2024-03-01", "bad_duration")] == (6, 2)
    assert per[("2024-03-02", "missing_username")] == (1, 1)


def test_recovery_of_refused_posts(spark):
    when = dt.datetime(2024, 3, 1)
    posts = [  # username, activity, misspelt activity, duration, calories, heart rate
        ("Ann", None, " running\t", "30 min", "1_200", "150 BPM"),
        ("Ann", "YOGA", None, " ٣٠ ", "５０", " "),
        (None, None, "Yoga", "+45mins", "7", None),
        ("", " ", "Yoga", "45", "7", "\U0001d7d9\U0001d7d8\U0001d7d8"),
        ("Ann", "Chess", None, "12.5", "1__2", "bpm"),
        ("Ann", None, None, "min", "5 kcal", "99999999999"),
        ("Ann", None, None, "3 bpm", "_5", "10 min")]
    rows = [(n, "u" if n != 3 else "U", name, right, wrong, *rest, when) for n, (name, right, wrong, *rest) in enumerate(posts)]
    table = spark.createDataFrame(rows, SUBMISSION_SCHEMA)
    users = spark.createDataFrame([("u", "Uma")], "user_id string, username string")
    repaired = recovery.repair_posts(ingest.with_reasons(table).where("size(reasons) > 0"), users)
    found = {r.submission_id: (r.username, r.activity, r.duration, r.calories, r.heart_rate) for r in recovery.recovered_records(repaired).collect()}
    assert found == {0: ("Ann", "Running", 30, 1200, 150), 1: ("Ann", "Yoga", 30, 50, None), 2: ("Uma", "Yoga", 45, 7, None)}
    left = {r.submission_id: r for r in recovery.still_refused(repaired).collect()}
    assert {n: r.reasons for n, r in left.items()} == {
        3: ["missing_username"], 4: ["bad_duration", "bad_calories", "bad_heart_rate", "bad_activity"],
        5: ["bad_duration", "bad_calories", "bad_heart_rate"], 6: ["bad_duration", "bad_calories", "bad_heart_rate"]}
    assert tuple(left[4])[:-1] == rows[4]

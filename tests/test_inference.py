"""Calls to a model: never more at once than allowed, with growing waits. Clients are made up for the tests."""

from __future__ import annotations

import os
import time
from collections import defaultdict

import pytest

from pulselake.operators.inference import Reply, advise_with_retries


def test_limit_and_waits(spark, scratch):
    class Slow:
        """Succeeds at the request's wanted call; notes when each call began and ended."""

        def call(self, request, n):
            start = time.time()
            time.sleep(0.02)
            with open(f"{scratch}/{os.getpid()}", "a") as log:
                log.write(f"{request['change_id']} {start} {time.time()}\n")
            ok = n == request["wanted"]
            return Reply(200 if ok else None, f"advice {n}", ok)

    requests = spark.createDataFrame([(str(k), k % 5 + 1) for k in range(40)], "change_id string, wanted int").repartition(16)
    found = {r.change_id: tuple(r)[1:] for r in advise_with_retries(requests, Slow, at_once=3, max_calls=4, first_wait=0.05).collect()}
    assert found == {str(k): (k % 5 + 1, True, 200, f"advice {k % 5 + 1}") if k % 5 < 4 else (4, False, None, None) for k in range(40)}

    calls = [line.split() for name in os.listdir(scratch) for line in open(f"{scratch}/{name}")]
    edges = sorted([(float(a), 1) for _, a, _ in calls] + [(float(b), -1) for _, _, b in calls])
    running, most = 0, 0
    for _, change in edges:
        running += change
        most = max(most, running)
    assert most <= 3
    own = defaultdict(list)
    for name, start, end in calls:
        own[name].append((float(start), float(end)))
    for spans in own.values():
        spans.sort()
        for k in range(1, len(spans)):
            assert spans[k][0] - spans[k - 1][1] >= 0.05 * 2 ** (k - 1) - 0.001


def test_bad_limits_are_refused(spark):
    requests = spark.createDataFrame([("a",)], "change_id string")
    for options in ({"at_once": 0}, {"max_calls": 0}, {"growth": 1.0}):
        with pytest.raises(ValueError):
            advise_with_retries(requests, object, **options)

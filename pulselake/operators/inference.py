"""Batch inference: send each advice request to a text-model client.

Requests travel to Python workers in Arrow batches through ``mapInPandas``;
each task builds one client and sends its batch's requests, so concurrency
is bounded by the number of partitions. Every request yields one row with the
reply body or the error, and the number of attempts made.

A client is any object with ``invoke(body: str, is_high: bool) -> str``
returning the JSON reply. ``client_factory`` must be importable on the executors. Without one,
the offline :class:`RuleBasedAdvisor` answers, so the job runs where no model
service is reachable.
"""

from __future__ import annotations

import heapq
import itertools
import json
import sys
import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pulselake import config

RESULT_SCHEMA = T.StructType([
    T.StructField("change_id", T.StringType()),
    T.StructField("request", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
])


class RuleBasedAdvisor:
    """Offline stand-in for a model: answers in the reply format with the
    fallback sentence of the reading's risk class."""

    def __init__(self, high_text: str = config.HIGH_FALLBACK,
                 normal_text: str = config.NORMAL_FALLBACK):
        self.high_text = high_text
        self.normal_text = normal_text

    def invoke(self, body: str, is_high: bool) -> str:
        text = self.high_text if is_high else self.normal_text
        return json.dumps({"type": "message", "role": "assistant",
                           "content": [{"type": "text", "text": text}]})


def _call(client, body: str, is_high: bool, retries: int) -> tuple[str | None, str | None, int]:
    error = None
    for attempt in range(1, retries + 2):
        try:
            return client.invoke(body, is_high), None, attempt
        except Exception as exc:  # the reply of a failed call is its error text
            error = f"{type(exc).__name__}: {exc}"
    return None, error, retries + 1


def generate_advice(requests: DataFrame,
                    client_factory: Callable[[], object] = RuleBasedAdvisor,
                    retries: int = 1) -> DataFrame:
    """One reply (or error) per request row of (change_id, body, is_high)."""
    # Ship this module's own code with the tasks, so the default advisor runs
    # on executors where the package is not installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            out = [_call(client, body, bool(high), retries)
                   for body, high in zip(pdf["body"], pdf["is_high"])]
            yield pd.DataFrame({
                "change_id": pdf["change_id"],
                "request": pdf["body"],
                "response": [o[0] for o in out],
                "error": [o[1] for o in out],
                "attempts": [o[2] for o in out],
            })

    return requests.select("change_id", "body", "is_high").mapInPandas(run, RESULT_SCHEMA)


class Reply(NamedTuple):
    """Outcome of one call: HTTP status (none on a timeout), advice, and whether it is usable."""

    status_code: int | None
    advice: str | None
    ok: bool


OUTCOME_SCHEMA = T.StructType([
    T.StructField("change_id", T.StringType()),
    T.StructField("calls", T.IntegerType()),
    T.StructField("succeeded", T.BooleanType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("advice", T.StringType()),
])

#: Requests that a task lets wait for another try before it stops to take new ones.
MOST_WAITING = 10_000


def advise_with_retries(requests: DataFrame, client_factory: Callable[[], object], at_once: int = 8,
                        max_calls: int = 3, first_wait: float = 1.0, growth: float = 2.0) -> DataFrame:
    """One row per request of (change_id, ...): its last reply after up to ``max_calls`` calls.

    A client has ``call(request: dict, n: int) -> Reply`` for the n-th call of a
    request. At most ``at_once`` calls run at any time over the whole job: there
    are so many tasks, and each makes one call after another. A request that
    failed waits ``first_wait`` seconds, and ``growth`` times as long before each
    further call; meanwhile its task goes on with others. Speculative execution
    would run a task twice at once, so it must be off.
    """
    if requests.sparkSession.sparkContext.getConf().get("spark.speculation", "false") == "true":
        raise ValueError("spark.speculation must be off to keep to the number of calls at once")
    if min(at_once, max_calls) < 1 or growth <= 1:
        raise ValueError("at_once and max_calls must be at least 1, and growth above 1")
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client, order = client_factory(), itertools.count()
        waiting: list[tuple[float, int, int, dict]] = []
        done: list[dict] = []

        def call(request: dict, n: int) -> None:
            reply = client.call(request, n)
            if reply.ok or n == max_calls:
                done.append({"change_id": request["change_id"], "calls": n, "succeeded": reply.ok,
                             "status_code": reply.status_code, "advice": reply.advice if reply.ok else None})
            else:
                due = time.monotonic() + first_wait * growth ** (n - 1)
                heapq.heappush(waiting, (due, next(order), n + 1, request))

        def call_again() -> None:
            due, _, n, request = heapq.heappop(waiting)
            time.sleep(max(0.0, due - time.monotonic()))
            call(request, n)

        def finished() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_pylist(done, schema=to_arrow_schema(OUTCOME_SCHEMA))
            done.clear()
            return rows

        for batch in batches:
            for request in batch.to_pylist():
                while waiting and (waiting[0][0] <= time.monotonic() or len(waiting) >= MOST_WAITING):
                    call_again()
                call(request, 1)
            yield finished()
        while waiting:
            call_again()
        yield finished()

    return requests.repartition(at_once).mapInArrow(run, OUTCOME_SCHEMA)

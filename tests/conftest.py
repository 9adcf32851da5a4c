"""Shared fixtures: one local Spark session and builders of small inputs."""

from __future__ import annotations

import os
import sys
import tempfile
from decimal import Decimal

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from pulselake.sources.change_feed import CHANGE_BATCH_SCHEMA


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pulselake-tests-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder of the smallest copy of the raw tables."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="pulselake-case-")


def tagged(**attrs):
    """An image: each attribute maps to {type tag: value}; a value of None
    gives the NULL tag, an int the N tag, anything else the S tag."""
    out = {}
    for name, value in attrs.items():
        if value is None:
            out[name] = {"NULL": "true"}
        elif isinstance(value, int) and not isinstance(value, bool):
            out[name] = {"N": str(value)}
        elif isinstance(value, bool):
            out[name] = {"BOOL": str(value).lower()}
        else:
            out[name] = {"S": value}
    return out


def record(event_id, name, table, seq, new=None, old=None, epoch=1_710_000_000):
    source = None if table is None else f"arn:table/{table}/stream/1"
    if table == "":
        source = "no-slash-here"
    return {"eventID": event_id, "eventName": name, "eventSourceARN": source,
            "dynamodb": {"ApproximateCreationDateTime": Decimal(epoch),
                         "SequenceNumber": str(seq), "NewImage": new, "OldImage": old}}


def batches(spark, deliveries):
    """A change_batches frame from (batch_id, delivered_at, [records])."""
    rows = [(bid, "shard-0", at, recs) for bid, at, recs in deliveries]
    return spark.createDataFrame(rows, CHANGE_BATCH_SCHEMA)


def ranked_columns(frame):
    """Names of the columns that each ranking in a frame's plan takes in."""
    found, todo = [], [frame._jdf.queryExecution().optimizedPlan()]
    while todo:
        node = todo.pop()
        children = [node.children().apply(k) for k in range(node.children().size())]
        if node.nodeName() == "Window":
            output = children[0].output()
            found.append({output.apply(k).name() for k in range(output.size())})
        todo += children
    return found

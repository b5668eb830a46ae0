"""Change messages against a plain-Python reading of each message."""

import json
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from emporia import jobs
from emporia.plans.changelog import USED_TABLES


def read_message(value):
    """The message's change, or None if it is unreadable."""
    try:
        m = json.loads(value or "")
    except ValueError:
        return None
    whole = lambda x: x if type(x) is int else int(x) if isinstance(x, str) and re.fullmatch("[0-9]+", x, re.A) else None
    if not isinstance(m, dict) or not isinstance(m.get("columns"), dict):
        return None
    seq, time = whole(m.get("seq")), whole(m.get("executeTime"))
    if seq is None or time is None or not all(isinstance(m.get(k), str) for k in ("tableName", "eventType")):
        return None
    return (seq, m["tableName"], m["eventType"], time) if -(2**63) <= seq < 2**63 and -62135596800000 <= time <= 253402300799999 else None


def test_messages_are_routed_once_across_restarts(spark, odd_dir):
    folder, landing = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="feed-in-")
    table = pq.read_table(f"{odd_dir}/change_msgs.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{landing}/change_msgs-0.parquet")
    jobs.changelog_json_source(spark, landing, folder=folder)
    pq.write_table(table.slice(half), f"{landing}/change_msgs-1.parquet")
    got = {r.msg_id: r for r in jobs.changelog_json_source(spark, landing, folder=folder).collect()}
    wanted = {m["msg_id"]: read_message(m["value"]) for m in table.to_pylist()}
    assert got.keys() == {k for k, m in wanted.items() if m is None or m[1] in USED_TABLES}
    for k, row in got.items():
        if wanted[k] is None:
            assert row.route == "rejects" and row.reason and row.seq is None and row.columns is None
        else:
            assert (row.seq, row.tableName, row.eventType) == wanted[k][:3]
            assert (row.route == "rejects") == (row.reason is not None) and row.route in ("rejects", row.tableName)
    assert {"goods", "orders", "rejects"} <= {r.route for r in got.values()}
    assert "value" in spark.read.parquet(f"{folder}/rejects").columns

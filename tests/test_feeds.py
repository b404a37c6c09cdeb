"""Collector intake and change-feed relay, checked against plain-Python decoding.

Laws: every request lands once, as a message or a reject; parsing a message
gives the request's log object with ``ts`` replaced by the receive time; a
relayed order message parses to the renamed after image of its row.
"""

from __future__ import annotations

import json
import os
import re
from urllib.parse import parse_qs

import pyarrow.parquet as pq

from shoplens.plans import feeds


def _log_object(body: str):
    fields = parse_qs(body, keep_blank_values=True)
    if "log" not in fields:
        return None
    try:
        obj = json.loads(fields["log"][0])
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def test_collector_messages_round_trip(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "log_posts.parquet")).to_pylist()
    requests = {r["req_id"]: r for r in table}
    messages = {r.req_id: r for r in feeds.collector_messages(spark, sf001).collect()}
    rejects = {r.req_id: r.reason for r in feeds.collector_rejects(spark, sf001).collect()}
    assert not set(messages) & set(rejects)
    assert set(messages) | set(rejects) == set(requests)
    for req_id, row in messages.items():
        request = requests[req_id]
        expected = _log_object(request["body"])
        assert expected is not None, req_id
        received = request["received_at"]
        expected["ts"] = int(received.timestamp() * 1000)
        assert json.loads(row.value) == expected
        is_startup = expected.get("type") == "startup"
        assert row.topic == ("startup_log" if is_startup else "event_log")
    for req_id in rejects:
        assert _log_object(requests[req_id]["body"]) is None


def _camel(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:].lower() for p in rest)

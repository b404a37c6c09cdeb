"""Stored tables that runs keep current: growing input, repeated runs, late rows, restarts."""

from __future__ import annotations

import json
import random
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import behaviour
from shoplens.operators.launches import launches
from shoplens.plans.activity import startup_launches
from shoplens.plans.behaviour import behaviour_events


def rows_of(df):
    return sorted(map(repr, df.collect()))


def grow(spark, source, folder, name, order, steps):
    """Yields after each step, when another part of the table has landed in ``folder``."""
    rows = spark.read.parquet(f"{source}/{name}.parquet").withColumn("part", F.ntile(steps).over(order))
    rows = rows.cache()
    for step in range(1, steps + 1):
        rows.where(F.col("part") == step).drop("part").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        yield step


def test_sessions_of_a_busy_device_do_not_depend_on_slices(spark, sf0001):
    launch_rows, events = startup_launches(spark, sf0001), behaviour_events(spark, sf0001)
    expected = rows_of(behaviour.launch_sessions(launch_rows, events))
    for slice_ms in (60_000, 10 ** 13):
        assert rows_of(behaviour.launch_sessions(launch_rows, events, slice_ms)) == expected


def test_sessions_of_made_up_records(spark):
    """Against plain Python, with equal times, repeated messages and events before the first launch."""
    source = random.Random(1)
    records = [(source.choice("ab"), source.randrange(40), source.random() < 0.3, source.choice([None, "1", "2"])) for _ in range(150)]
    def table(is_launch):
        own = [json.dumps({"mid": m, "ts": t, "itemid": i}) for m, t, launch, i in records if launch == is_launch]
        raw = spark.createDataFrame([(i, value) for i, value in enumerate(own)], "msg_id bigint, value string")
        return launches(raw.withColumn("ktime", F.current_timestamp()), "UTC", ["itemid"])
    starts = sorted({(m, t) for m, t, launch, _ in records if launch})
    expected = []
    for mid, start in starts:
        end = min((t for m, t in starts if m == mid and t > start), default=10 ** 9)
        own = {(t, i) for m, t, launch, i in records if m == mid and not launch and start <= t < end}
        expected.append((mid, start, len(own), len({i for _, i in own} - {None}), max((t for t, _ in own), default=start)))
    found = behaviour.launch_sessions(table(True), table(False), slice_ms=7)
    assert sorted(tuple(row) for row in found.collect()) == expected


def test_sessions_of_odd_records(spark):
    """Made-up messages: without a device or time, sent twice, without a product, and from devices that never launch."""
    def table(*own):
        raw = spark.createDataFrame([(i, value) for i, value in enumerate(own)], "msg_id bigint, value string")
        return launches(raw.withColumn("ktime", F.current_timestamp()), "UTC", ["itemid"])

    starts = table('{"mid":"a","ts":5}', '{"mid":"a","ts":5}', '{"mid":"a","ts":30}', '{"mid":null,"ts":5}', '{"mid":"","ts":5}', '{"mid":"a"}', None)
    events = table('{"mid":"a","ts":4,"itemid":"1"}', '{"mid":"a","ts":5,"itemid":"1"}', '{"mid":"a","ts":5,"itemid":"1"}',
                   '{"mid":"a","ts":29,"itemid":null}', '{"mid":"b","ts":9,"itemid":"1"}', '{"mid":null,"ts":9,"itemid":"1"}', "", None)
    for slice_ms in (7, behaviour.SLICE_MS):
        def found(launch_rows, event_rows):
            return sorted(tuple(row) for row in behaviour.launch_sessions(launch_rows, event_rows, slice_ms).collect())

        assert found(starts, events) == [("a", 5, 2, 1, 29), ("a", 30, 0, 0, 30)]
        assert found(starts, events.limit(0)) == [("a", 5, 0, 0, 5), ("a", 30, 0, 0, 30)]
        assert found(starts.limit(0), events) == []

"""Streaming jobs over several micro-batches, across a stop and restart.

The topic is split by arrival time into ordered files; each file is one
micro-batch. Expected results come from a brute-force replay in pandas of
the rule the job promises (first micro-batch in which a pair appears, its
earliest launch there), over launches decoded by the reference SQL.
"""

from __future__ import annotations

import datetime
import json
import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplens.plans import activity
from shoplens.plans import reference_sql as ref
from shoplens.sinks.tables import write_batch
from shoplens.streaming import dau as dau_streams
from shoplens.streaming import orders as order_streams
from tests.compare import duck

PARTS = 4


def split_topic(src_dir: str, dst_dir: str, parts: int = PARTS) -> list[str]:
    """Prepare the topic as ``parts`` files ordered by arrival, in a staging folder
    beside ``dst_dir/topic_msgs.parquet``; return their final paths."""
    table = pq.read_table(os.path.join(src_dir, "topic_msgs.parquet")).sort_by("ktime")
    folder = os.path.join(dst_dir, "topic_msgs.parquet")
    os.makedirs(folder)
    os.makedirs(os.path.join(dst_dir, "staging"))
    size = -(-table.num_rows // parts)
    paths = []
    start = time.time() - 3600
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * size, size), staged(path))
        # The file source takes files in modification-time order: make it the part order.
        os.utime(staged(path), (start + 10 * i, start + 10 * i))
    return paths


def staged(path: str) -> str:
    folder, name = os.path.split(path)
    return os.path.join(os.path.dirname(folder), "staging", name)


def publish(path: str) -> None:
    """Make one prepared file visible to the stream (a rename, as landing jobs do)."""
    os.replace(staged(path), path)
    time.sleep(0.05)


def expected_dau(src_dir: str, paths: list[str]) -> pd.DataFrame:
    con = duck(src_dir)
    launches = con.sql(f"SELECT msg_id, log_date, mid, ts FROM ({ref.LAUNCHES}) l").df()
    batch_of = {}
    for i, path in enumerate(paths):
        for m in pq.read_table(path, columns=["msg_id"]).column(0).to_pylist():
            batch_of[m] = i
    launches["batch"] = launches["msg_id"].map(batch_of)
    launches = launches.sort_values(["batch", "ts", "msg_id"])
    first = launches.drop_duplicates(["log_date", "mid"], keep="first")
    return first[["log_date", "mid", "ts", "msg_id"]]


def as_set(df: pd.DataFrame) -> set:
    return {(str(r.log_date)[:10], r.mid, int(r.ts), int(r.msg_id)) for r in df.itertuples()}


def test_batch_write_replay_keeps_one_copy(spark, scratch):
    table = os.path.join(scratch, "t")
    df = spark.createDataFrame([("2025-03-10", "m1"), ("2025-03-11", "m2")], "d string, mid string")
    write_batch(df, table, 3, ["d"])
    write_batch(df, table, 3, ["d"])
    back = spark.read.parquet(table)
    assert back.count() == 2


def test_daily_dedup_one_row_per_pair(spark, sf0001):
    rows = dau_streams.stream_daily_dedup(spark, sf0001).toPandas()
    assert len(rows) == len(rows.drop_duplicates(["log_date", "mid"]))
    con = duck(sf0001)
    pairs = con.sql(f"SELECT DISTINCT CAST(log_date AS VARCHAR) AS d, mid FROM ({ref.LAUNCHES}) l").df()
    assert {(str(r.log_date), r.mid) for r in rows.itertuples()} == set(zip(pairs.d, pairs.mid))


def write_startups(folder: str, index: int, rows: list[tuple[int, str, int]]) -> None:
    """One landed file of startup messages ``(msg_id, mid, epoch ms)``; devices made up for the test."""
    schema = pa.schema([("msg_id", pa.int64()), ("topic", pa.string()), ("kpart", pa.int32()),
                        ("koffset", pa.int64()), ("ktime", pa.timestamp("us", tz="UTC")),
                        ("value", pa.string())])
    data = [{"msg_id": m, "topic": "startup_log", "kpart": 0, "koffset": m,
             "ktime": datetime.datetime.fromtimestamp(ts / 1000, datetime.timezone.utc),
             "value": json.dumps({"type": "startup", "mid": mid, "ts": ts})} for m, mid, ts in rows]
    path = os.path.join(folder, "topic_msgs.parquet", f"part-{index:03d}.parquet")
    pq.write_table(pa.Table.from_pylist(data, schema=schema), staged(path))
    publish(path)


def at(day: int, hour: int, minute: int = 0) -> int:
    moment = datetime.datetime(2025, 3, day, hour, minute, tzinfo=datetime.timezone.utc)
    return int(moment.timestamp() * 1000)


def test_seen_set_resumes_without_changing_the_report(spark, sf0001, scratch):
    store = os.path.join(scratch, "seen")
    first = activity.seen_set_rollforward(spark, sf0001, store=store).collect()
    again = activity.seen_set_rollforward(spark, sf0001, store=store).collect()
    assert first == again
    totals = [r.seen_total for r in first]
    assert totals == sorted(totals)
    assert all(b.seen_total - a.seen_total == b.new_mid for a, b in zip(first, first[1:]))


def test_seen_set_takes_late_launches_of_stored_days(spark, sf0001, scratch):
    launches = activity.startup_launches(spark, sf0001)
    store = os.path.join(scratch, "seen")
    # First run without any launch of 2025-03-08; those arrive "late" in the second.
    activity.roll_seen_set(launches.where(F.col("log_date") != datetime.date(2025, 3, 8)), store)
    activity.roll_seen_set(launches, store)
    stored = activity.seen_devices(spark, store)
    want = launches.groupBy("mid").agg(F.min("log_date").alias("first_day"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, want.collect()))


def test_copies_of_an_order_that_name_two_days_are_one_order(spark):
    # Made-up orders: "A" was sent twice, with different creation days.
    rows = spark.createDataFrame([("2025-03-11", "A", 7), ("2025-03-10", "A", 9), ("2025-03-10", "B", 8)], "create_date string, id string, msg_id bigint")
    whole = order_streams.current_orders(rows, ("id",)).select("create_date", "id", "msg_id")
    assert sorted(map(tuple, whole.collect())) == [("2025-03-10", "B", 8), ("2025-03-11", "A", 7)]

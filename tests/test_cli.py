"""The command-line runner finds every report and runs one."""

from __future__ import annotations

from shoplens.__main__ import STREAMS, main, reports
from shoplens.streaming import dau as dau_streams


def test_every_report_is_listed():
    names = set(reports())
    assert {"realtime_total", "dau_by_hour", "sale_page", "cdc_row_changes", "order_count"} <= names
    assert {"dau", "orders", "intake", "relay", "enrich", "dedup"} == set(STREAMS)


def test_report_writes_parquet(spark, sf0001, scratch):
    out = f"{scratch}/hourly"
    main(["report", "dau_hour_series_filled", "--tables", sf0001, "--day", "2025-03-10", "--out", out])
    assert spark.read.parquet(out).count() == 24


def test_compact_command(spark, sf0001, scratch):
    root = f"{scratch}/dau"
    rows = dau_streams.dau_stream(spark, sf0001, root=root)
    main(["compact", "dau", "--root", root, "--target", f"{scratch}/days", "--days", "2025-03-10,2025-03-11"])
    copied = spark.read.parquet(f"{scratch}/days").count()
    assert copied == rows.where("log_date IN ('2025-03-10', '2025-03-11')").count() > 0

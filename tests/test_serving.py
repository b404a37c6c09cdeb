"""Reports served from the maintained tables equal the reports over the messages."""

from __future__ import annotations

import os

from shoplens.plans import activity, kpis, revenue, search, serving
from shoplens.streaming import dau as dau_streams
from shoplens.streaming import orders as order_streams

DAY = "2025-03-10"


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_served_device_reports(spark, sf001, scratch):
    table = os.path.join(scratch, "dau")
    activity.build_dau_table(spark, sf001, table, os.path.join(scratch, "rejects"))
    assert rows(serving.served_dau_total(spark, table, DAY)) == rows(activity.dau_total(spark, sf001, DAY))
    assert rows(serving.served_dau_by_hour(spark, table, DAY)) == rows(activity.dau_by_hour(spark, sf001, DAY))
    assert rows(serving.served_realtime_hour_dau(spark, table, DAY)) == rows(
        kpis.realtime_hour_dau(spark, sf001, DAY))


def test_served_reports_from_stream_tables(spark, sf001, scratch):
    dau_root, order_root = os.path.join(scratch, "dau"), os.path.join(scratch, "orders")
    dau_streams.dau_stream(spark, sf001, root=dau_root)
    order_streams.order_stream(spark, sf001, root=order_root)
    assert rows(serving.served_dau_by_hour(spark, f"{dau_root}/dau", DAY)) == rows(
        activity.dau_by_hour(spark, sf001, DAY))
    assert rows(serving.served_order_amount_by_hour(spark, f"{order_root}/orders", DAY)) == rows(
        revenue.order_amount_by_hour(spark, sf001, DAY))
    assert rows(serving.served_order_amount_total(spark, f"{order_root}/orders", DAY)) == rows(
        revenue.order_amount_total(spark, sf001, DAY))


def test_served_report_reads_one_partition(spark, sf001, scratch):
    table = os.path.join(scratch, "dau")
    activity.build_dau_table(spark, sf001, table, os.path.join(scratch, "rejects"))
    plan = serving.served_dau_total(spark, table, DAY)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_date" in plan and "2025-03-10" in plan


def test_served_search_report_equals_the_warehouse_one(spark, sf001, scratch):
    table = os.path.join(scratch, "sales")
    search.sale_export_backfill(spark, sf001, table=table)
    served = search.served_detail_report(spark, table, DAY, page=2, size=7).first()
    direct = search.sale_detail_report(spark, sf001, DAY, page=2, size=7).first()
    assert served.total == direct.total and served.stat == direct.stat
    assert [(r.rank, r.user_id, r.sku_id, r.score) for r in served.detail] == [
        (r.rank, r.user_id, r.sku_id, r.score) for r in direct.detail]

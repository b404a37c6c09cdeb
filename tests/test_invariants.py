"""Laws that tie reports together, on the mid-size table set."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.plans import activity, kpis, revenue, search

DAY = "2025-03-10"


def test_hours_sum_to_the_day(spark, sf001):
    total = activity.dau_total(spark, sf001, DAY).first().dau
    by_hour = sum(r.dau for r in activity.dau_by_hour(spark, sf001, DAY).collect())
    cumulative = activity.dau_cumulative(spark, sf001, DAY).collect()
    assert by_hour == total
    assert cumulative[-1].hour == "23" and cumulative[-1].dau_so_far == total
    assert all(a.dau_so_far <= b.dau_so_far for a, b in zip(cumulative, cumulative[1:]))


def test_order_hours_sum_to_the_day(spark, sf001):
    total = revenue.order_amount_total(spark, sf001, DAY).first().amount
    by_hour = sum(r.amount for r in revenue.order_amount_by_hour(spark, sf001, DAY).collect())
    assert by_hour == pytest.approx(total, abs=0.01 * 24)
    counts = revenue.order_count(spark, sf001, DAY).collect()
    day_row = [r.orders for r in counts if r.hour is None]
    assert day_row == [sum(r.orders for r in counts if r.hour is not None)]


def test_new_devices_sum_to_all_devices(spark, sf001):
    daily = activity.new_devices_daily(spark, sf001).collect()
    devices = activity.device_first_seen(spark, sf001).count()
    assert sum(r.new_mid for r in daily) == devices
    assert all(r.new_mid <= r.dau for r in daily)


def test_pages_are_disjoint_and_cover_all_matches(spark, sf001):
    total = search.sale_match_count(spark, sf001, DAY).first().total
    size = 7
    seen = []
    for page in range(1, total // size + 3):
        rows = search.sale_page(spark, sf001, DAY, page=page, size=size).collect()
        assert len(rows) == max(0, min(size, total - (page - 1) * size))
        seen += [(r.user_id, r.sku_id, r.rank) for r in rows]
    assert len(seen) == len(set(seen)) == total
    assert sorted(r for _, _, r in seen) == list(range(1, total + 1))
    ranked = search.sale_relevance_rank(spark, sf001, DAY).collect()
    assert sorted((r.user_id, r.sku_id, r.rank) for r in ranked) == sorted(seen)


def test_keyword_laws(spark, sf001):
    base = {(r.user_id, r.sku_id) for r in search.sale_search(spark, sf001, DAY, keyword="防水").collect()}
    same = {(r.user_id, r.sku_id) for r in search.sale_search(spark, sf001, DAY, keyword=" 水 防  防").collect()}
    narrower = {(r.user_id, r.sku_id) for r in search.sale_search(spark, sf001, DAY, keyword="防水 pro").collect()}
    assert base == same
    assert narrower <= base
    day_rows = {(r.user_id, r.sku_id) for r in search.keyword_filter(spark, sf001, keyword="防水").collect()
                if r.dt == DAY}
    assert day_rows == base


def test_levels_add_up_to_all_matches(spark, sf001):
    total = search.sale_match_count(spark, sf001, DAY).first().total
    levels = [str(i) for i in range(0, 12)]
    assert sum(search.sale_filter_level(spark, sf001, DAY, level=v).count() for v in levels) == total


def test_approximate_counts_within_five_percent(spark, sf001):
    launches = activity.startup_launches(spark, sf001)
    exact = {(r.day, r.dau) for r in launches.groupBy(F.col("log_date").alias("day"))
             .agg(F.count_distinct("mid").alias("dau")).collect()}
    approx = {r.day: r.dau_estimate for r in activity.dau_approx_by_day(spark, sf001).collect()}
    assert len(approx) == len(exact)
    for day, dau in exact:
        assert abs(approx[day] - dau) <= 0.05 * dau
    hourly = activity.hourly_active_approx(spark, sf001).collect()
    exact_hourly = {(r.day, r.hour): r.n for r in launches.groupBy(
        F.col("log_date").alias("day"), F.col("log_hour").alias("hour")).agg(
        F.count_distinct("mid").alias("n")).collect()}
    for r in hourly:
        assert abs(r.devices_estimate - exact_hourly[(r.day, r.hour)]) <= 0.05 * exact_hourly[(r.day, r.hour)]


def test_export_twice_keeps_one_copy(spark, sf001, scratch):
    table = os.path.join(scratch, "sales")
    first = search.sale_export_day(spark, sf001, DAY, table=table).count()
    other = search.sale_export_day(spark, sf001, "2025-03-11", table=table).count()
    again = search.sale_export_day(spark, sf001, DAY, table=table).count()
    assert first == again
    assert spark.read.parquet(table).count() == first + other


def test_kpi_tables_agree_with_reports(spark, sf001):
    daily = {r.day.isoformat(): r for r in kpis.daily_kpi_table(spark, sf001).collect()}
    row = daily[DAY]
    assert row.dau == activity.dau_total(spark, sf001, DAY).first().dau
    assert row.new_mid == activity.new_devices(spark, sf001, DAY).first().new_mid
    assert row.order_amount == revenue.order_amount_total(spark, sf001, DAY).first().amount
    hourly = [r for r in kpis.hourly_kpi_table(spark, sf001).collect() if r.day.isoformat() == DAY]
    assert len(hourly) == 24
    assert sum(r.first_launch_devices for r in hourly) == row.dau
    assert sum(r.orders for r in hourly) == row.orders


def test_dau_table_rebuild_keeps_one_row_per_device_day(spark, sf0001, scratch):
    table, quarantine = os.path.join(scratch, "dau"), os.path.join(scratch, "rejects")
    activity.build_dau_table(spark, sf0001, table, quarantine)
    first = spark.read.schema(schemas.DAU_TABLE).parquet(table).count()
    activity.build_dau_table(spark, sf0001, table, quarantine)
    again = spark.read.schema(schemas.DAU_TABLE).parquet(table)
    assert again.count() == first == again.select("log_date", "mid").distinct().count()
    rejects = spark.read.schema(schemas.REJECT).parquet(quarantine)
    assert rejects.where("reason IS NULL").count() == 0


def test_area_estimates_within_five_percent(spark, sf001):
    launches = activity.startup_launches(spark, sf001)
    exact = {(r.day, r.area): r.n for r in launches.groupBy(F.col("log_date").alias("day"), "area")
             .agg(F.count_distinct("mid").alias("n")).collect()}
    approx = {(r.day, r.area): r.devices_estimate for r in activity.dau_by_area_approx(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())


def test_emptied_day_leaves_no_old_rows(spark, sf0001, scratch):
    day = "2025-03-10"
    sales = search.read_sale_day(spark, sf0001, day)
    search.export_sales(search.read_sales(spark, sf0001), scratch)
    others = search.read_exported(spark, scratch).where(F.col("dt") != day).count()
    search.export_sales(sales.limit(0), scratch, day=day)
    left = search.read_exported(spark, scratch)
    assert left.where(F.col("dt") == day).count() == 0 and left.count() == others > 0

"""Physical plans: filters reach the scan, aggregates combine before shuffles,
no Python runs per row, and the JSON parse is not repeated inside filters."""

from __future__ import annotations

from shoplens.plans import activity, behaviour, kpis, revenue, search


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(activity.dau_total(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,startup_log)]" in plan


def test_sale_day_filter_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(search.sale_search(spark, sf001))
    assert "EqualTo(dt," in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(activity.dau_total(spark, sf001))
    assert "ReadSchema: struct<msg_id:bigint,topic:string,value:string>" in plan \
        or "ReadSchema: struct<topic:string,value:string>" in plan


def test_no_python_evaluation_in_any_report(spark, sf001):
    for job in (kpis.realtime_total, kpis.hourly_kpi_table, search.sale_relevance_rank,
                activity.device_first_seen, search.sale_detail_report):
        plan = plan_of(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_first_launch_combines_before_the_shuffle(spark, sf001):
    plan = plan_of(activity.first_launches(spark, sf001))
    exchange = plan.index("Exchange hashpartitioning")
    assert "partial_min" in plan[exchange:]


def test_day_filter_does_not_reparse_json(spark, sf001):
    plan = plan_of(activity.dau_by_hour(spark, sf001))
    assert plan.count("parseJson") <= 2, plan


def test_multi_figure_reports_scan_each_topic_once(spark, sf001):
    for job, topics in [(kpis.daily_kpi_table, 2), (kpis.hourly_kpi_table, 2), (kpis.realtime_total, 2),
                        (activity.device_first_seen, 1), (activity.new_devices_daily, 1),
                        (activity.dau_daily_series, 1), (revenue.order_daily_series, 1)]:
        assert plan_of(job(spark, sf001)).count("FileScan parquet") == topics, job.__name__


def test_launch_sessions_decode_each_topic_once(spark, sf001):
    sessions = behaviour.launch_sessions(spark, sf001)
    sessions.collect()
    executed = plan_of(sessions).split("== Initial Plan ==")[0]  # only the executed plan shows shared shuffles
    assert executed.count("FileScan parquet") == 2

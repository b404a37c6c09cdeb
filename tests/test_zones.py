"""Reports do not depend on the session time zone: days and hours come from
explicit zones, and timestamps are compared as instants."""

from __future__ import annotations

import pytest

from shoplens.plans import activity, feeds, kpis, revenue

JOBS = [activity.dau_by_hour, activity.dau_new_in_batch, activity.startup_decode,
        feeds.collector_messages, kpis.realtime_total, revenue.order_amount_by_hour]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_under_another_session_zone(spark, sf0001, job):
    def rows():
        df = job(spark, sf0001)
        # Instants compared as epoch microseconds, which no session zone changes.
        cols = [f"unix_micros({c})" if t == "timestamp" else c for c, t in df.dtypes]
        return sorted(map(tuple, df.selectExpr(*cols).collect()), key=repr)

    before = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after

"""Operator edge cases on small hand-built rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from shoplens.operators import activity, search
from shoplens.operators.launches import first_launch_per_day, launches
from shoplens.operators.series import hour_fill

UTC = datetime.timezone.utc


def topic(spark, rows):
    """Startup messages ``(msg_id, mid, epoch ms)``; the devices are made up for the test."""
    data = [(i, datetime.datetime(2025, 3, 10, tzinfo=UTC),
             f'{{"type":"startup","mid":"{mid}","ts":{ms}}}') for i, mid, ms in rows]
    return spark.createDataFrame(data, "msg_id bigint, ktime timestamp, value string")


def ms(day: int, hour: int, minute: int = 0, second: int = 0) -> int:
    return int(datetime.datetime(2025, 3, day, hour, minute, second, tzinfo=UTC).timestamp() * 1000)


def test_one_device_across_midnight_gives_two_days(spark):
    rows = launches(topic(spark, [(1, "d1", ms(9, 23, 59, 59)), (2, "d1", ms(10, 0, 0, 1))]))
    firsts = first_launch_per_day(rows).collect()
    assert sorted((str(r.log_date), r.log_hour) for r in firsts) == [("2025-03-09", "23"), ("2025-03-10", "00")]


def test_first_launch_hour_versus_every_hour(spark):
    rows = launches(topic(spark, [(1, "d1", ms(10, 9)), (2, "d1", ms(10, 15)), (3, "d2", ms(10, 15))]))
    by_first = {r.hour: r.dau for r in activity.dau_by_hour(first_launch_per_day(rows), "2025-03-10").collect()}
    every = {r.hour: r.devices for r in activity.hourly_active(rows, "2025-03-10").collect()}
    assert by_first == {"09": 1, "15": 1}
    assert every == {"09": 1, "15": 2}


def test_ties_on_ts_go_to_the_smaller_message(spark):
    rows = launches(topic(spark, [(7, "d1", ms(10, 9)), (3, "d1", ms(10, 9)), (5, "d1", ms(10, 8))]))
    assert first_launch_per_day(rows).first().msg_id == 5
    rows = launches(topic(spark, [(7, "d1", ms(10, 9)), (3, "d1", ms(10, 9))]))
    assert first_launch_per_day(rows).first().msg_id == 3


def test_top_hours_ties_keep_the_earliest(spark):
    data = [(h, f"d{h}", ms(10, h)) for h in range(12)]
    rows = launches(topic(spark, data))
    top = activity.dau_top_hours(first_launch_per_day(rows), "2025-03-10", 10).collect()
    assert [r.hour for r in top] == [f"{h:02d}" for h in range(10)]
    assert [r.rank for r in top] == list(range(1, 11))


def test_hour_fill_gives_24_rows(spark):
    series = spark.createDataFrame([("09", 4)], "hour string, dau bigint")
    filled = hour_fill(spark, series, {"dau": F.lit(0).cast("bigint")}).collect()
    assert len(filled) == 24 and sum(r.dau for r in filled) == 4
    assert [r.hour for r in filled if r.dau] == ["09"]


def sales(spark, rows):
    """Sale rows ``(user_id, gender, age)`` for one day and one name; made up for the test."""
    data = [(u, "1", g, a, "1", 1.0, "red widget", "t", "1", "1", "1", "c1", "c2", "c3", "s", 1, 1, 1.0,
             "2025-03-10") for u, g, a in rows]
    schema = ("user_id string, sku_id string, user_gender string, user_age int, user_level string, "
              "sku_price double, sku_name string, sku_tm_id string, sku_category1_id string, "
              "sku_category2_id string, sku_category3_id string, sku_category1_name string, "
              "sku_category2_name string, sku_category3_name string, spu_id string, sku_num bigint, "
              "order_count bigint, order_amount double, dt string")
    return spark.createDataFrame(data, schema)


def test_gender_shares_count_every_match(spark):
    df = search.matches_keyword(sales(spark, [("1", "M", 30), ("2", "M", 30), ("3", "F", 30), ("4", None, 30)]),
                                "widget")
    assert {r.name: r.value for r in search.gender_share(df).collect()} == {"M": 50.0, "F": 25.0}


def test_age_bands(spark):
    df = search.matches_keyword(sales(spark, [(str(i), "M", a) for i, a in
                                              enumerate([19, 20, 29, 30, None])]), "red")
    assert [(r.band, r.matches) for r in search.age_band_count(df).collect()] == [
        ("under_20", 1), ("20_29", 2), ("30_plus", 1)]
    assert [r.value for r in search.age_share(df).collect()] == [20.0, 40.0, 20.0]


def test_empty_search_gives_zero_shares(spark):
    df = search.matches_keyword(sales(spark, [("1", "M", 30)]), "blue")
    assert [r.value for r in search.gender_share(df).collect()] == [0.0, 0.0]
    assert search.search_summary(df).first().total == 0


def test_pages_beyond_the_last_are_empty(spark):
    df = search.matches_keyword(sales(spark, [(f"u{i:02d}", "M", 30) for i in range(25)]), "red")
    stats = search.corpus_stats(df.select("dt", "user_id", "sku_id", "sku_name"), "red")
    scored = search.bm25_scores(df, stats, "red")
    assert search.page(scored, 3, 10).count() == 5
    assert search.page(scored, 4, 10).count() == 0
    ranks = [r.rank for r in search.relevance_rank(scored).orderBy("rank").collect()]
    assert ranks == list(range(1, 26))


def test_pages_together_are_the_whole_ranking(spark):
    df = search.matches_keyword(sales(spark, [(f"u{i:02d}", "M", 30) for i in range(25)]), "red")
    scored = search.bm25_scores(df, search.corpus_stats(df.select("dt", "user_id", "sku_id", "sku_name"), "red"),
                                "red")
    pages = [(r.rank, r.user_id) for n in (1, 2, 3) for r in search.page(scored, n, 10).collect()]
    assert sorted(pages) == sorted((r.rank, r.user_id) for r in search.relevance_rank(scored).collect())


def test_decoders_survive_broken_messages(spark):
    # Made-up messages: each is a reject, and none stops the job.
    from shoplens.operators.launches import decode_startups
    from shoplens.operators.orders import decode_orders

    good = '{"type":"startup","mid":"m","ts":%s}'
    values = {1: good % "1741824697485", 2: good % "1741824697485000000", 3: good % '"1741824697485\\n"',
              4: good % "1741824697485" + " xyz", 5: good % "1741824697485" + '{"b"'}
    messages = spark.createDataFrame([(i, None, v) for i, v in values.items()], "msg_id bigint, ktime timestamp, value string")
    assert {r.msg_id: r.reason for r in decode_startups(messages).collect()} == {
        1: None, 2: "bad_ts", 3: "bad_ts", 4: "unparsable", 5: "unparsable"}
    orders = {1: "2025-02-28 10:00:00", 2: "2025-02-30 10:00:00", 3: "2025-02-28 10:00:00\\n"}
    messages = spark.createDataFrame([(i, None, f'{{"id":"{i}","createTime":"{t}","totalAmount":"1.23456"}}')
                                      for i, t in orders.items()], "msg_id bigint, ktime timestamp, value string")
    rows = {r.msg_id: r for r in decode_orders(messages).collect()}
    assert [rows[i].reason for i in (1, 2, 3)] == [None, "bad_time", "bad_time"]
    assert float(rows[1].amount) == 1.23456


def test_estimates_hold_for_small_and_large_groups(spark):
    from pyspark.sql import functions as F

    from shoplens.operators.activity import approx_devices

    rows = spark.range(60_000).select(F.when(F.col("id") < 50, 1).when(F.col("id") < 2000, 2).otherwise(3).alias("k"),
                                      F.concat(F.lit("mid_"), "id").alias("mid"))
    found = {r.k: r.n for r in approx_devices(rows, ["k"], "n").collect()}
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in {1: 50, 2: 1950, 3: 58_000}.items())


def test_hours_do_not_depend_on_the_session_zone(spark):
    from pyspark.sql import functions as F

    from shoplens.functions.time import epoch_time_parts

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 06:30 UTC on a day when New York's clocks repeat an hour.
        row = spark.range(1).select(epoch_time_parts(F.lit(1762065000000).cast("bigint"))["hour_minute"].alias("t")).first()
        assert row.t == "06:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

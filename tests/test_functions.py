"""Edge cases of the column expressions and decoders, on rows built here."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shoplens.functions.json import parse_json_object
from shoplens.functions.numbers import percent_change, percent_one_decimal
from shoplens.functions.text import form_field, mask_phone, snake_to_camel_name, tokens
from shoplens.functions.time import days_before, epoch_time_parts, text_time_parts
from shoplens.operators.launches import decode_startups
from shoplens.operators.orders import decode_orders
from shoplens.operators.search import matches_keyword


def one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("zone,expected", [
    ("UTC", ("2019-04-30", "16", "16:00")),
    ("Asia/Shanghai", ("2019-05-01", "00", "00:00")),
])
def test_epoch_time_parts(spark, zone, expected):
    df = spark.createDataFrame([(1556640000000,)], "ms bigint")
    parts = epoch_time_parts(F.col("ms"), zone)
    row = df.select(parts["date"].cast("string").alias("d"), parts["hour"].alias("h"),
                    parts["hour_minute"].alias("m")).first()
    assert (row.d, row.h, row.m) == expected


def test_text_time_parts(spark):
    df = spark.createDataFrame([("2019-04-30 09:05:59",)], "t string")
    parts = text_time_parts(F.col("t"))
    row = df.select(parts["date"].cast("string").alias("d"), parts["hour"].alias("h"),
                    parts["hour_minute"].alias("m")).first()
    assert (row.d, row.h, row.m) == ("2019-04-30", "09", "09:05")


@pytest.mark.parametrize("phone,masked", [
    ("13800001234", "*******1234"), ("123", "*******"), ("", "*******"), (None, None),
    ("+86 16183293677", "*******83293677"),
])
def test_mask_phone(spark, phone, masked):
    assert one(spark, mask_phone(F.col("p")), "p string", phone) == masked


@pytest.mark.parametrize("name,camel", [
    ("consignee_tel", "consigneeTel"), ("sku_category1_id", "skuCategory1Id"), ("id", "id"),
])
def test_snake_to_camel(spark, name, camel):
    assert one(spark, snake_to_camel_name(F.col("n")), "n string", name) == camel


@pytest.mark.parametrize("day,n,expected", [
    ("2019-03-01", 1, "2019-02-28"), ("2019-03-01", 25, "2019-02-04"), ("not a day", 1, None),
])
def test_days_before(spark, day, n, expected):
    out = one(spark, days_before(F.col("d"), n).cast("string"), "d string", day)
    assert out == expected


@pytest.mark.parametrize("count,total,share", [(1, 3, 33.3), (23, 80, 28.8), (0, 0, 0.0), (2, 4, 50.0)])
def test_percent_one_decimal(spark, count, total, share):
    df = spark.createDataFrame([(count, total)], "c bigint, t bigint")
    assert df.select(percent_one_decimal(F.col("c"), F.col("t")).alias("x")).first().x == share


@pytest.mark.parametrize("cur,prev,change", [(110, 100, 10.0), (1, 3, -66.67), (5, 0, None), (5, None, None)])
def test_percent_change(spark, cur, prev, change):
    df = spark.createDataFrame([(cur, prev)], "c bigint, p bigint")
    assert df.select(percent_change(F.col("c"), F.col("p")).alias("x")).first().x == change


def test_tokens_split_han_and_words(spark):
    out = one(spark, tokens(F.col("s")), "s string", "Aurora 超薄Tablet  PRO-2 防水")
    assert out == ["aurora", "超", "薄", "tablet", "pro", "2", "防", "水"]


def test_keyword_match_all_tokens_any_order(spark):
    rows = [("Widget RED",), ("red ring",), ("bored widget",), ("",), (None,)]
    df = spark.createDataFrame(rows, "sku_name string")
    got = [r.sku_name for r in matches_keyword(df, "red widget").collect()]
    assert got == ["Widget RED"]
    assert matches_keyword(df, "  ").count() == 0


def test_form_field(spark):
    rows = [("v=2&log=%7B%22a%22%3A1%7D&sdk=x",), ('log={"a":"b c+d"}',), ("",), ("log=%ZZ",), ("xlog=1",)]
    df = spark.createDataFrame(rows, "body string")
    got = [r.x for r in df.select(form_field(F.col("body"), "log").alias("x")).collect()]
    assert got == ['{"a":1}', '{"a":"b c d"}', None, None, None]


def test_startup_reject_reasons(spark):
    # Made-up messages covering each reject reason and the accepted forms of ts.
    values = [
        (1, '{"type":"startup","mid":"m1","ts":1741824697485}'),
        (2, '{"type":"startup","mid":"m2","ts":"1741824697485","ext":{"net":"5g"}}'),
        (3, '{bad'),
        (4, '[1,2]'),
        (5, '{"type":"startup","ts":1741824697485}'),
        (6, '{"type":"startup","mid":"","ts":1741824697485}'),
        (7, '{"type":"startup","mid":7,"ts":1741824697485}'),
        (8, '{"type":"startup","mid":"m8"}'),
        (9, '{"type":"startup","mid":"m9","ts":"17x"}'),
        (10, '{"type":"startup","mid":"m10","ts":1.5}'),
        (11, None),
    ]
    df = spark.createDataFrame([(i, None, v) for i, v in values], "msg_id bigint, ktime timestamp, value string")
    got = {r.msg_id: r.reason for r in decode_startups(df).collect()}
    assert got == {1: None, 2: None, 3: "unparsable", 4: "unparsable", 5: "no_mid", 6: "no_mid",
                   7: "no_mid", 8: "bad_ts", 9: "bad_ts", 10: "bad_ts", 11: "unparsable"}


def test_order_decode_amount_and_reasons(spark):
    # Made-up order messages: a quoted amount, a non-numeric amount and the reject reasons.
    good = {"id": "1", "totalAmount": "12.50", "createTime": "2019-04-30 09:05:59"}
    rows = [
        (1, json.dumps(good)),
        (2, json.dumps({**good, "id": "2", "totalAmount": "abc"})),
        (3, json.dumps({**good, "id": ""})),
        (4, json.dumps({**good, "id": "4", "createTime": ""})),
        (5, '{"id":"5",'),
    ]
    df = spark.createDataFrame([(i, None, v) for i, v in rows], "msg_id bigint, ktime timestamp, value string")
    got = {r.msg_id: (r.reason, r.amount) for r in decode_orders(df).collect()}
    assert got[1] == (None, pytest.approx(12.5))
    assert got[2][0] is None and float(got[2][1]) == 0.0
    assert got[3][0] == "no_id" and got[4][0] == "bad_time" and got[5][0] == "unparsable"


def test_repeated_json_key_keeps_the_last_value(spark):
    # A made-up message naming "mid" twice.
    df = spark.createDataFrame([(1, None, '{"mid":"a","ts":1741824697485,"mid":"b"}')],
                               "msg_id bigint, ktime timestamp, value string")
    row = decode_startups(df).first()
    assert (row.reason, row.mid) == (None, "b")


def test_only_a_lone_json_object_parses(spark):
    texts = {'{"a":1}': True, ' {"a":{"b":[1,2]}} \n': True, "{}": True, "{} xyz": False, '{}{"b': False,
             "{},0] text": False, '{"a":1},{"b":2}': False, "[1]": False, "": False, None: False}
    rows = spark.createDataFrame([(text,) for text in texts], "value string")
    parsed = rows.select("value", parse_json_object("value").isNotNull().alias("is_object")).collect()
    assert {row.value: row.is_object for row in parsed} == texts

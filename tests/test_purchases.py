"""The launch before an order and the steps towards it, against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shoplens.functions.time import text_epoch_ms
from shoplens.operators import purchases


def test_last_state_before_equals_a_plain_search(spark):
    dice = random.Random(5)
    keys = ["a", "a", "a", "b", "c", None]
    states = [(dice.choice(keys), dice.randrange(60), n, dice.choice(["x", "y", None])) for n in range(80)]
    asked = [(dice.choice([*keys, "d"]), dice.randrange(70), n) for n in range(60)]
    expected = []
    for key, ts, item in asked:
        earlier = [s for s in states if key is not None and s[0] == key and s[1] <= ts]
        best = min(earlier, key=lambda s: (-s[1], s[2]), default=None)
        expected.append((item, best and best[3]))
    for slice_ms in (7, 1000):
        found = purchases.last_before(spark.createDataFrame(asked, "key string, ts bigint, item int"),
                                      spark.createDataFrame(states, "key string, ts bigint, msg_id int, state string"), slice_ms)
        assert sorted((row.item, row.state) for row in found.collect()) == expected


def test_steps_count_in_order_only(spark):
    def at(*rows):
        return spark.createDataFrame([(1, user, ts) for user, ts in rows], "day int, user string, ts bigint")

    funnel = purchases.purchase_funnel(at(("a", 5), ("a", 1), ("b", 5), ("c", 9)), at(("a", 2), ("b", 5), ("c", 8), ("d", 1)),
                                       at(("a", 1), ("a", 4), ("b", 6)), at(("a", 3), ("b", 6), ("b", 6)))
    assert [tuple(row) for row in funnel.collect()] == [(1, 3, 2, 2, 1)]


def test_wall_clock_text_becomes_epoch_time(spark):
    rows = spark.createDataFrame([("2025-03-10 08:00:01",), ("2025-02-30 08:00:00",), ("2025-03-10 24:00:00",), ("2025-03-10",), (None,)], "t string")
    assert [row[0] for row in rows.select(text_epoch_ms(F.col("t"), 8)).collect()] == [1741564801000, None, None, None, None]

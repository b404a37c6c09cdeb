"""Reference SQL (DuckDB dialect) stating what each report returns.

Each constant is an independent statement of a report's result over the raw
tables (registered as views under their names), written without any of the
Spark code. Tests compare the Spark jobs with these statements. Parameters
are the job defaults in ``plans.defaults``; the zone is UTC.
"""

from __future__ import annotations

from shoplens.plans import defaults as d

_DAY = f"DATE '{d.REPORT_DAY}'"
_CUTOFF = f"TIMESTAMPTZ '{d.BATCH_CUTOFF}+00'"
_KEYWORD = "'" + d.KEYWORD.replace("'", "''") + "'"

# Text of a creation time: yyyy-MM-dd HH:mm:ss.
_DATETIME = "'[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9] [0-9][0-9]:[0-9][0-9]:[0-9][0-9]'"


def _tokens(text: str) -> str:
    """Search tokens: each Han character alone, or a run of other letters and digits."""
    return (f"regexp_extract_all(regexp_replace(lower({text}), '(\\p{{Han}})', ' \\1 ', 'g'), "
            f"'[\\p{{L}}\\p{{N}}]+')")


# Every startup message, decoded; a valid launch has reason NULL.
STARTUP_MESSAGES = """
SELECT msg_id, ktime, value, j, log_type, mid, uid, os, appid, area, ch, vs, ts,
       CASE WHEN j IS NULL THEN 'unparsable'
            WHEN mid_type IS DISTINCT FROM 'VARCHAR' OR mid = '' THEN 'no_mid'
            WHEN ts IS NULL THEN 'bad_ts' END AS reason
FROM (
  SELECT msg_id, ktime, value, j,
         json_extract_string(j, '$.type') AS log_type,
         json_extract_string(j, '$.mid') AS mid, json_type(j, '$.mid') AS mid_type,
         json_extract_string(j, '$.uid') AS uid, json_extract_string(j, '$.os') AS os,
         json_extract_string(j, '$.appid') AS appid, json_extract_string(j, '$.area') AS area,
         json_extract_string(j, '$.ch') AS ch, json_extract_string(j, '$.vs') AS vs,
         CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT)
              WHEN json_type(j, '$.ts') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(j, '$.ts'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) END AS ts
  FROM (SELECT msg_id, ktime, value,
               CASE WHEN json_valid(value) THEN
                 CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
        FROM topic_msgs WHERE topic = 'startup_log') raw
) decoded
"""

# Valid launches with event time, day, hour and minute (UTC).
LAUNCHES = f"""
SELECT msg_id, ktime, value, log_type, mid, uid, os, appid, area, ch, vs, ts,
       make_timestamp(ts * 1000) AS event_time,
       CAST(make_timestamp(ts * 1000) AS DATE) AS log_date,
       strftime(make_timestamp(ts * 1000), '%H') AS log_hour,
       strftime(make_timestamp(ts * 1000), '%H:%M') AS log_hour_minute
FROM ({STARTUP_MESSAGES}) s WHERE reason IS NULL
"""

# Each device's first launch of each day (smallest ts, then smallest msg_id).
FIRST_LAUNCHES = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, msg_id) AS rn
  FROM ({LAUNCHES}) l) WHERE rn = 1
"""

# Every order message, decoded; a valid order has reason NULL.
ORDER_MESSAGES = f"""
SELECT msg_id, value, j,
       json_extract_string(j, '$.id') AS id,
       json_extract_string(j, '$.userId') AS user_id,
       json_extract_string(j, '$.area') AS area,
       json_extract_string(j, '$.consignee') AS consignee,
       json_extract_string(j, '$.consigneeTel') AS consignee_tel,
       json_extract_string(j, '$.deliveryAddress') AS delivery_address,
       json_extract_string(j, '$.totalAmount') AS total_amount,
       json_extract_string(j, '$.orderStatus') AS order_status,
       json_extract_string(j, '$.paymentWay') AS payment_way,
       json_extract_string(j, '$.orderComment') AS order_comment,
       json_extract_string(j, '$.outTradeNo') AS out_trade_no,
       json_extract_string(j, '$.tradeBody') AS trade_body,
       json_extract_string(j, '$.trackingNo') AS tracking_no,
       json_extract_string(j, '$.parentOrderId') AS parent_order_id,
       json_extract_string(j, '$.imgUrl') AS img_url,
       json_extract_string(j, '$.createTime') AS create_time,
       json_extract_string(j, '$.operateTime') AS operate_time,
       json_extract_string(j, '$.expireTime') AS expire_time,
       CASE WHEN j IS NULL THEN 'unparsable'
            WHEN coalesce(json_extract_string(j, '$.id'), '') = '' THEN 'no_id'
            WHEN NOT coalesce(regexp_full_match(json_extract_string(j, '$.createTime'), {_DATETIME}), false)
              THEN 'bad_time' END AS reason
FROM (SELECT msg_id, value,
             CASE WHEN json_valid(value) THEN
               CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
      FROM topic_msgs WHERE topic = 'order_new') raw
"""

# Valid orders, each id once (smallest msg_id), with exact amount and time parts.
ORDERS = f"""
SELECT *, coalesce(TRY_CAST(total_amount AS DECIMAL(30,4)), 0) AS amount,
       CAST(substr(create_time, 1, 10) AS DATE) AS create_date,
       substr(create_time, 12, 2) AS create_hour,
       substr(create_time, 12, 5) AS create_hour_minute
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_id) AS rn
  FROM ({ORDER_MESSAGES}) o WHERE reason IS NULL) WHERE rn = 1
"""

# Distinct sale rows with their search tokens.
SALES = f"""
SELECT *, {_tokens('sku_name')} AS tok FROM (SELECT DISTINCT * FROM sale_detail_daycount) s
"""

# The keyword's distinct tokens.
KEYWORD_TOKENS = f"SELECT list_distinct({_tokens(_KEYWORD)}) AS q"

# Sale rows of the report day matching every keyword token.
DAY_MATCHES = f"""
SELECT s.* FROM ({SALES}) s, ({KEYWORD_TOKENS}) k
WHERE s.dt = CAST({_DAY} AS VARCHAR) AND len(k.q) > 0 AND list_has_all(s.tok, k.q)
"""

# Sale rows of every day matching every keyword token.
ALL_MATCHES = f"""
SELECT s.* FROM ({SALES}) s, ({KEYWORD_TOKENS}) k
WHERE len(k.q) > 0 AND list_has_all(s.tok, k.q)
"""


def _share(count: str) -> str:
    return f"coalesce(floor({count} * 1000.0 / nullif(count(*), 0) + 0.5) / 10.0, 0.0)"


STARTUP_DECODE = f"""
SELECT msg_id, log_type, mid, uid, os, appid, area, ch, vs, ts, event_time, log_date, log_hour,
       log_hour_minute FROM ({LAUNCHES}) l
"""

STARTUP_REJECTS = f"SELECT msg_id, value, reason FROM ({STARTUP_MESSAGES}) s WHERE reason IS NOT NULL"

LAUNCH_COUNT = f"SELECT count(DISTINCT value) AS launches FROM ({LAUNCHES}) l WHERE log_date = {_DAY}"

DAU_TOTAL = f"SELECT count(DISTINCT mid) AS dau FROM ({LAUNCHES}) l WHERE log_date = {_DAY}"

DAU_BY_HOUR = f"""
SELECT log_hour AS hour, count(*) AS dau FROM ({FIRST_LAUNCHES}) f
WHERE log_date = {_DAY} GROUP BY log_hour
"""

DAU_TOP_HOURS = f"""
SELECT hour, dau, CAST(rank AS INTEGER) AS rank FROM (
  SELECT hour, dau, row_number() OVER (ORDER BY dau DESC, hour) AS rank FROM ({DAU_BY_HOUR}) h)
WHERE rank <= {d.TOP_HOURS}
"""

_HOURS = "(SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))"

DAU_HOUR_SERIES_FILLED = f"""
SELECT g.hour, coalesce(b.dau, 0) AS dau FROM {_HOURS} g LEFT JOIN ({DAU_BY_HOUR}) b USING (hour)
"""

DAU_CUMULATIVE = f"""
SELECT hour, CAST(sum(dau) OVER (ORDER BY hour) AS BIGINT) AS dau_so_far
FROM ({DAU_HOUR_SERIES_FILLED}) s
"""

HOURLY_ACTIVE = f"""
SELECT log_hour AS hour, count(DISTINCT mid) AS devices FROM ({LAUNCHES}) l
WHERE log_date = {_DAY} GROUP BY log_hour
"""

_FIRST_DAYS = f"(SELECT mid, min(log_date) AS first_day FROM ({LAUNCHES}) l GROUP BY mid)"

NEW_DEVICES = f"SELECT count(*) FILTER (WHERE first_day = {_DAY}) AS new_mid FROM {_FIRST_DAYS} f"

DAU_DAILY_TABLE = f"""
SELECT log_date, mid, log_hour, log_hour_minute, ts, msg_id, uid, os, appid, area, ch, vs, log_type
FROM ({FIRST_LAUNCHES}) f
"""

_DAILY_ACTIVE = f"(SELECT log_date AS day, count(DISTINCT mid) AS dau FROM ({LAUNCHES}) l GROUP BY 1)"
_DAILY_NEW = f"(SELECT first_day AS day, count(*) AS new_mid FROM {_FIRST_DAYS} f GROUP BY 1)"

NEW_DEVICES_DAILY = f"""
SELECT a.day, a.dau, coalesce(n.new_mid, 0) AS new_mid
FROM {_DAILY_ACTIVE} a LEFT JOIN {_DAILY_NEW} n USING (day)
"""


def _day_grid(days: str) -> str:
    return (f"(SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day "
            f"FROM ({days}) b HAVING min(day) IS NOT NULL)")


def _change(value: str) -> str:
    prev = f"lag({value}) OVER (ORDER BY day)"
    return (f"CAST(CASE WHEN {prev} <> 0 THEN round(CAST(({value} - {prev}) * 100 AS DECIMAL(38,10)) "
            f"/ {prev}, 2) END AS DOUBLE)")


DAU_DAILY_SERIES = f"""
SELECT day, dau, {_change('dau')} AS change_pct FROM (
  SELECT g.day, coalesce(a.dau, 0) AS dau
  FROM {_day_grid('SELECT day FROM ' + _DAILY_ACTIVE + ' x')} g LEFT JOIN {_DAILY_ACTIVE} a USING (day))
"""

DEVICE_FIRST_SEEN = f"""
SELECT mid, min(log_date) AS first_day, min(ts) AS first_ts, count(DISTINCT log_date) AS active_days,
       count(DISTINCT value) AS launches, max(log_date) AS last_day
FROM ({LAUNCHES}) l GROUP BY mid
"""

SEEN_SET_MEMBERS = f"SELECT DISTINCT mid FROM ({LAUNCHES}) l WHERE log_date = {_DAY}"

DAU_NEW_IN_BATCH = f"""
SELECT log_date AS day, mid, ts, msg_id FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, msg_id) AS rn
  FROM ({LAUNCHES}) l WHERE ktime >= {_CUTOFF}) later
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM ({LAUNCHES}) e
  WHERE e.ktime < {_CUTOFF} AND e.log_date = later.log_date AND e.mid = later.mid)
"""

DAU_BY_AREA = f"""
SELECT log_date AS day, area, count(*) AS devices FROM ({FIRST_LAUNCHES}) f GROUP BY log_date, area
"""

DAU_BY_CHANNEL_VERSION = f"""
SELECT log_date AS day, os, ch, vs, count(*) AS devices FROM ({FIRST_LAUNCHES}) f
GROUP BY log_date, os, ch, vs
"""

SEEN_SET_ROLLFORWARD = f"""
SELECT day, active, new_mid, CAST(sum(new_mid) OVER (ORDER BY day) AS BIGINT) AS seen_total FROM (
  SELECT g.day, coalesce(a.dau, 0) AS active, coalesce(n.new_mid, 0) AS new_mid
  FROM {_day_grid('SELECT day FROM ' + _DAILY_ACTIVE + ' x')} g
  LEFT JOIN {_DAILY_ACTIVE} a USING (day) LEFT JOIN {_DAILY_NEW} n USING (day))
"""

ORDER_REJECTS = f"SELECT msg_id, value, reason FROM ({ORDER_MESSAGES}) o WHERE reason IS NOT NULL"

_AMOUNT = "CAST(round(coalesce(sum(amount), 0), 2) AS DOUBLE)"

ORDER_AMOUNT_TOTAL = f"SELECT {_AMOUNT} AS amount FROM ({ORDERS}) o WHERE create_date = {_DAY}"

ORDER_AMOUNT_BY_HOUR = f"""
SELECT create_hour AS hour, {_AMOUNT} AS amount FROM ({ORDERS}) o
WHERE create_date = {_DAY} GROUP BY create_hour
"""

ORDER_COUNT = f"""
SELECT create_hour AS hour, count(*) AS orders FROM ({ORDERS}) o
WHERE create_date = {_DAY} GROUP BY create_hour
UNION ALL
SELECT NULL AS hour, count(*) AS orders FROM ({ORDERS}) o WHERE create_date = {_DAY}
"""

SALES_BY_AREA = f"""
SELECT area, count(*) AS orders, {_AMOUNT} AS amount,
       CAST(floor(count(*) / {d.AREA_BAND_WIDTH}) AS BIGINT) AS band
FROM ({ORDERS}) o WHERE create_date = {_DAY} GROUP BY area
"""

_DAILY_ORDERS = f"""(SELECT create_date AS day, count(*) AS orders, {_AMOUNT} AS amount
FROM ({ORDERS}) o GROUP BY create_date)"""

ORDER_DAILY_SERIES = f"""
SELECT day, orders, amount, {_change('amount')} AS change_pct FROM (
  SELECT g.day, coalesce(o.orders, 0) AS orders, coalesce(o.amount, 0.0) AS amount
  FROM {_day_grid('SELECT day FROM ' + _DAILY_ORDERS + ' x')} g LEFT JOIN {_DAILY_ORDERS} o USING (day))
"""

ORDER_HOUR_SERIES_FILLED = f"""
SELECT g.hour, coalesce(o.orders, 0) AS orders, coalesce(o.amount, 0.0) AS amount
FROM {_HOURS} g LEFT JOIN (
  SELECT create_hour AS hour, count(*) AS orders, {_AMOUNT} AS amount
  FROM ({ORDERS}) x WHERE create_date = {_DAY} GROUP BY create_hour) o USING (hour)
"""

REALTIME_TOTAL = f"""
SELECT 1 AS ord, 'dau' AS id, 'Daily active devices' AS name, CAST(dau AS DOUBLE) AS value FROM ({DAU_TOTAL}) a
UNION ALL
SELECT 2, 'new_mid', 'New devices', CAST(new_mid AS DOUBLE) FROM ({NEW_DEVICES}) b
UNION ALL
SELECT 3, 'order_amount', 'Order amount', amount FROM ({ORDER_AMOUNT_TOTAL}) c
"""

REALTIME_HOUR_DAU = f"""
SELECT log_hour AS hour,
       count(*) FILTER (WHERE log_date = {_DAY} - INTERVAL 1 DAY) AS yesterday,
       count(*) FILTER (WHERE log_date = {_DAY}) AS today
FROM ({FIRST_LAUNCHES}) f
WHERE log_date IN ({_DAY}, CAST({_DAY} - INTERVAL 1 DAY AS DATE)) GROUP BY log_hour
"""

REALTIME_HOUR_ORDER_AMOUNT = f"""
SELECT create_hour AS hour,
       CAST(round(coalesce(sum(amount) FILTER (WHERE create_date = {_DAY} - INTERVAL 1 DAY), 0), 2) AS DOUBLE)
         AS yesterday,
       CAST(round(coalesce(sum(amount) FILTER (WHERE create_date = {_DAY}), 0), 2) AS DOUBLE) AS today
FROM ({ORDERS}) o
WHERE create_date IN ({_DAY}, CAST({_DAY} - INTERVAL 1 DAY AS DATE)) GROUP BY create_hour
"""

_DAILY_LAUNCHES = f"(SELECT log_date AS day, count(DISTINCT value) AS launches FROM ({LAUNCHES}) l GROUP BY 1)"

DAILY_KPI_TABLE = f"""
SELECT g.day, coalesce(a.dau, 0) AS dau, coalesce(n.new_mid, 0) AS new_mid,
       coalesce(l.launches, 0) AS launches, coalesce(o.orders, 0) AS orders,
       coalesce(o.amount, 0.0) AS order_amount
FROM {_day_grid('SELECT day FROM ' + _DAILY_ACTIVE + ' x UNION ALL SELECT day FROM ' + _DAILY_ORDERS + ' y')} g
LEFT JOIN {_DAILY_ACTIVE} a USING (day) LEFT JOIN {_DAILY_NEW} n USING (day)
LEFT JOIN {_DAILY_LAUNCHES} l USING (day) LEFT JOIN {_DAILY_ORDERS} o USING (day)
"""

HOURLY_KPI_TABLE = f"""
SELECT g.day, h.hour, coalesce(f.n, 0) AS first_launch_devices, coalesce(a.n, 0) AS active_devices,
       coalesce(o.orders, 0) AS orders, coalesce(o.amount, 0.0) AS amount
FROM {_day_grid('SELECT day FROM ' + _DAILY_ACTIVE + ' x UNION ALL SELECT day FROM ' + _DAILY_ORDERS + ' y')} g
CROSS JOIN {_HOURS} h
LEFT JOIN (SELECT log_date AS day, log_hour AS hour, count(*) AS n FROM ({FIRST_LAUNCHES}) x GROUP BY 1, 2) f
  ON f.day = g.day AND f.hour = h.hour
LEFT JOIN (SELECT log_date AS day, log_hour AS hour, count(DISTINCT mid) AS n FROM ({LAUNCHES}) x GROUP BY 1, 2) a
  ON a.day = g.day AND a.hour = h.hour
LEFT JOIN (SELECT create_date AS day, create_hour AS hour, count(*) AS orders, {_AMOUNT} AS amount
           FROM ({ORDERS}) x GROUP BY 1, 2) o
  ON o.day = g.day AND o.hour = h.hour
"""

SALE_SEARCH = f"SELECT dt, user_id, sku_id, sku_name, user_gender, user_age FROM ({DAY_MATCHES}) m"

KEYWORD_FILTER = f"SELECT dt, user_id, sku_id, sku_name FROM ({ALL_MATCHES}) m"

SALE_MATCH_COUNT = f"SELECT count(*) AS total FROM ({DAY_MATCHES}) m"

_GENDER_M = "count(*) FILTER (WHERE user_gender = 'M')"
_GENDER_F = "count(*) FILTER (WHERE user_gender = 'F')"
_AGE_LOW = "count(*) FILTER (WHERE user_age < 20)"
_AGE_MID = "count(*) FILTER (WHERE user_age >= 20 AND user_age < 30)"
_AGE_HIGH = "count(*) FILTER (WHERE user_age >= 30)"

SALE_SEARCH_SUMMARY = f"""
SELECT count(*) AS total, {_share(_GENDER_M)} AS male_pct, {_share(_GENDER_F)} AS female_pct,
       {_share(_AGE_LOW)} AS age_under_20_pct, {_share(_AGE_MID)} AS age_20_29_pct,
       {_share(_AGE_HIGH)} AS age_30_plus_pct
FROM ({DAY_MATCHES}) m
"""

SALE_GENDER_SHARE = f"""
SELECT 1 AS ord, 'M' AS name, male_pct AS value FROM ({SALE_SEARCH_SUMMARY}) s
UNION ALL SELECT 2, 'F', female_pct FROM ({SALE_SEARCH_SUMMARY}) s
"""

SALE_AGE_BAND_COUNT = f"""
SELECT 1 AS ord, 'under_20' AS band, {_AGE_LOW} AS matches FROM ({DAY_MATCHES}) m
UNION ALL SELECT 2, '20_29', {_AGE_MID} FROM ({DAY_MATCHES}) m
UNION ALL SELECT 3, '30_plus', {_AGE_HIGH} FROM ({DAY_MATCHES}) m
"""

SALE_AGE_SHARE = f"""
SELECT 1 AS ord, 'under_20' AS band, age_under_20_pct AS value FROM ({SALE_SEARCH_SUMMARY}) s
UNION ALL SELECT 2, '20_29', age_20_29_pct FROM ({SALE_SEARCH_SUMMARY}) s
UNION ALL SELECT 3, '30_plus', age_30_plus_pct FROM ({SALE_SEARCH_SUMMARY}) s
"""

SALE_TERMS_FACET = f"""
SELECT CAST(key AS VARCHAR) AS value, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT key, count, row_number() OVER (ORDER BY count DESC, key) AS rank FROM (
    SELECT {d.FACET_COLUMN} AS key, count(*) AS count FROM ({DAY_MATCHES}) m
    WHERE {d.FACET_COLUMN} IS NOT NULL GROUP BY 1))
WHERE rank <= {d.FACET_SIZE}
"""

SALE_FILTER_LEVEL = f"""
SELECT dt, user_id, sku_id, user_level, sku_name, order_amount FROM ({DAY_MATCHES}) m
WHERE user_level = '{d.LEVEL}'
"""

SALE_KEYWORD_DAILY = f"""
SELECT dt, count(*) AS matches, count(DISTINCT user_id) AS buyers, CAST(sum(sku_num) AS BIGINT) AS units,
       CAST(round(sum(CAST(order_amount AS DECIMAL(38,10))), 2) AS DOUBLE) AS amount
FROM ({ALL_MATCHES}) m GROUP BY dt
"""

# BM25 (k1 = 1.2, b = 0.75) of the day's matches, with statistics over every row.
_SCORED = f"""
SELECT m.*, round(sum(ln(1 + (st.n_rows - df.n + 0.5) / (df.n + 0.5))
                      * tf.f * 2.2 / (tf.f + 1.2 * (0.25 + 0.75 * len(m.tok) / st.avg_len))), 6) AS score
FROM ({DAY_MATCHES}) m
CROSS JOIN (SELECT count(*) AS n_rows, avg(len(tok)) AS avg_len FROM ({SALES}) a) st
CROSS JOIN (SELECT qt, count(*) FILTER (WHERE list_contains(s.tok, qt)) AS n
            FROM ({SALES}) s CROSS JOIN (SELECT unnest(q) AS qt FROM ({KEYWORD_TOKENS}) k) t GROUP BY qt) df
CROSS JOIN LATERAL (SELECT len(list_filter(m.tok, lambda x: x = df.qt)) AS f) tf
GROUP BY ALL
"""

_RANKED = f"""
SELECT * EXCLUDE (tok), CAST(row_number() OVER (ORDER BY score DESC, user_id, sku_id) AS INTEGER) AS rank
FROM ({_SCORED}) s
"""

SALE_RELEVANCE_RANK = f"SELECT dt, user_id, sku_id, sku_name, score, rank FROM ({_RANKED}) r"

SALE_PAGE = f"""
SELECT user_id, sku_id, user_gender, user_age, user_level, sku_price, sku_name, sku_tm_id,
       sku_category1_id, sku_category2_id, sku_category3_id, sku_category1_name, sku_category2_name,
       sku_category3_name, spu_id, sku_num, order_count, order_amount, dt, score, rank
FROM ({_RANKED}) r
WHERE rank > {(d.PAGE - 1) * d.PAGE_SIZE} AND rank <= {d.PAGE * d.PAGE_SIZE}
"""

_EXPORT_COLUMNS = """user_id, sku_id, user_gender, user_age, user_level, sku_price, sku_name, sku_tm_id,
       sku_category1_id, sku_category2_id, sku_category3_id, sku_category1_name, sku_category2_name,
       sku_category3_name, spu_id, sku_num, order_count, order_amount, dt, tok AS tokens"""

SALE_EXPORT_DAY = f"SELECT {_EXPORT_COLUMNS} FROM ({SALES}) s WHERE dt = CAST({_DAY} AS VARCHAR)"

SALE_EXPORT_BACKFILL = f"SELECT {_EXPORT_COLUMNS} FROM ({SALES}) s"

# Distinct change entries exploded into rows with 0-based positions.
_CHANGE_ROWS = """
SELECT e.entry_id, e.exec_time, e.entry_type, e.db_name, e.table_name, e.event_type,
       CAST(r.i - 1 AS INTEGER) AS row_index, e.rows[r.i] AS img
FROM (SELECT DISTINCT ON (entry_id) * FROM binlog_entries) e
CROSS JOIN LATERAL (SELECT unnest(range(1, len(e.rows) + 1)) AS i) r
"""

CDC_ROW_CHANGES = f"""
SELECT entry_id, row_index, exec_time, db_name, table_name, event_type,
       map_from_entries(list_transform(coalesce(img.before, []),
         lambda c: {{'k': c.name, 'v': CASE WHEN c.is_null THEN NULL ELSE c.value END}})) AS before,
       map_from_entries(list_transform(coalesce(img.after, []),
         lambda c: {{'k': c.name, 'v': CASE WHEN c.is_null THEN NULL ELSE c.value END}})) AS after
FROM ({_CHANGE_ROWS}) x
WHERE entry_type = 'ROWDATA' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
"""

_ORDER_COLUMN = "coalesce(list_filter(img.after, lambda c: c.name = '{0}')[1].value, '')"

_ORDER_ROWS = f"""
SELECT entry_id, row_index, {', '.join(_ORDER_COLUMN.format(c) + ' AS ' + c for c in [
    'id', 'user_id', 'area', 'consignee', 'consignee_tel', 'delivery_address', 'total_amount',
    'order_status', 'payment_way', 'order_comment', 'out_trade_no', 'trade_body', 'tracking_no',
    'parent_order_id', 'img_url', 'create_time', 'operate_time', 'expire_time'])}
FROM ({_CHANGE_ROWS}) x
WHERE entry_type = 'ROWDATA' AND db_name = 'shop' AND table_name = 'order_info' AND event_type = 'INSERT'
"""

CDC_ORDER_TABLE = f"""
SELECT id, user_id, area, consignee, '*******' || substr(consignee_tel, 8) AS consignee_tel,
       delivery_address, TRY_CAST(total_amount AS DOUBLE) AS total_amount, order_status, payment_way,
       order_comment, out_trade_no, trade_body, tracking_no, parent_order_id, img_url, create_time,
       operate_time, expire_time, CAST(substr(create_time, 1, 10) AS DATE) AS create_date,
       substr(create_time, 12, 2) AS create_hour, substr(create_time, 12, 5) AS create_hour_minute
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id, row_index) AS rn
      FROM ({_ORDER_ROWS}) o WHERE regexp_full_match(create_time, {_DATETIME}))
WHERE rn = 1
"""

ORDER_STREAM = f"""
SELECT id, msg_id, user_id, area, consignee,
       CASE WHEN consignee_tel IS NOT NULL THEN '*******' || substr(consignee_tel, 8) END AS consignee_tel,
       delivery_address, TRY_CAST(total_amount AS DOUBLE) AS total_amount, order_status, payment_way,
       order_comment, out_trade_no, trade_body, tracking_no, parent_order_id, img_url, create_time,
       operate_time, expire_time, create_date, create_hour, create_hour_minute
FROM ({ORDERS}) o
"""

STREAM_HOURLY_REVENUE = f"""
SELECT create_date, create_hour AS hour, count(*) AS orders, {_AMOUNT} AS amount
FROM ({ORDERS}) o GROUP BY 1, 2
"""

DAU_STREAM = f"""
SELECT log_date, mid, log_hour, log_hour_minute, ts, msg_id FROM ({FIRST_LAUNCHES}) f
"""

STREAM_HOURLY_DAU = f"""
SELECT log_date, log_hour AS hour, count(*) AS devices FROM ({FIRST_LAUNCHES}) f GROUP BY 1, 2
"""

STREAM_STARTUP_ENRICH = f"""
SELECT msg_id, mid, uid, ts, event_time, log_date, log_hour, log_hour_minute FROM ({LAUNCHES}) l
"""


# --- Behaviour log, retention ------------------------------------------------

# Valid behaviour records: the rules of launches, on the event topic.
EVENTS = f"""
SELECT *, json_extract_string(value, '$.itemid') AS itemid, json_extract_string(value, '$.evid') AS evid
FROM ({LAUNCHES.replace("'startup_log'", "'event_log'")}) e
"""

LAUNCH_SESSIONS = f"""
WITH starts AS (SELECT mid, ts AS start_ts, lead(ts) OVER (PARTITION BY mid ORDER BY ts) AS end_ts
                FROM (SELECT DISTINCT mid, ts FROM ({LAUNCHES}) l) x),
     events AS (SELECT DISTINCT mid, ts, itemid, value FROM ({EVENTS}) e)
SELECT s.mid, s.start_ts, count(e.mid) AS events, count(DISTINCT e.itemid) AS items, coalesce(max(e.ts), s.start_ts) AS last_ts
FROM starts s LEFT JOIN events e ON e.mid = s.mid AND e.ts >= s.start_ts AND (s.end_ts IS NULL OR e.ts < s.end_ts)
GROUP BY s.mid, s.start_ts
"""

ITEM_ENGAGEMENT_DAILY = f"""
SELECT log_date AS day, itemid, evid, count(DISTINCT value) AS events, count(DISTINCT mid) AS devices
FROM ({EVENTS}) e GROUP BY ALL
"""

DEVICE_RETENTION = f"""
WITH days AS (SELECT DISTINCT mid, log_date, min(log_date) OVER (PARTITION BY mid) AS first_day FROM ({LAUNCHES}) l),
     counted AS (SELECT first_day, CAST(log_date - first_day AS INT) AS days_after, count(*) AS devices FROM days GROUP BY ALL)
SELECT first_day, days_after, devices,
       floor(devices * 1000.0 / max(devices) OVER (PARTITION BY first_day) + 0.5) / 10 AS retained_pct
FROM counted
"""


# --- State behind the change feed --------------------------------------------

def _image(image: str, name: str) -> str:
    """A column's text in a row image; NULL if it is null or absent."""
    return (f"(list_filter(list_transform({image}, lambda c: CASE WHEN c.name = '{name}' AND NOT coalesce(c.is_null, false) "
            f"THEN c.value END), lambda v: v IS NOT NULL))[1]")


def _changed(table: str, events: str) -> str:
    return f"""(SELECT entry_id, exec_time, event_type, i, rows[i].before AS old, rows[i].after AS new
FROM (SELECT *, unnest(range(1, len(rows) + 1)) AS i FROM (SELECT DISTINCT * FROM binlog_entries) d
      WHERE entry_type = 'ROWDATA' AND db_name = 'shop' AND table_name = '{table}' AND event_type IN ({events})) x)"""


_ORDER_TEXTS = ["user_id", "area", "consignee", "consignee_tel", "delivery_address", "total_amount", "order_status",
                "payment_way", "order_comment", "out_trade_no", "trade_body", "tracking_no", "parent_order_id", "img_url",
                "create_time", "operate_time", "expire_time"]

ORDER_MIRROR = f"""
WITH changes AS (SELECT * FROM {_changed("order_info", "'INSERT', 'UPDATE', 'DELETE'")} c),
     actions AS (SELECT {_image("old", "id")} AS id, entry_id, i, 0 AS step, NULL AS new FROM changes
                 UNION ALL SELECT {_image("new", "id")}, entry_id, i, 1, new FROM changes),
     last AS (SELECT * FROM actions WHERE id != '' QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, i DESC, step DESC) = 1),
     texts AS (SELECT id, entry_id, {", ".join(f"coalesce({_image('new', x)}, '') AS {x}" for x in _ORDER_TEXTS)} FROM last WHERE step = 1)
SELECT * REPLACE (TRY_CAST(total_amount AS DOUBLE) AS total_amount, '*******' || substr(consignee_tel, 8) AS consignee_tel) FROM texts
"""

ORDER_STATUS_CHANGES = f"""
WITH moves AS (SELECT CAST(exec_time AT TIME ZONE 'UTC' AS DATE) AS day, entry_id, i, {_image("new", "id")} AS id,
                      {_image("old", "order_status")} AS was, {_image("new", "order_status")} AS order_status,
                      TRY_CAST({_image("new", "total_amount")} AS DECIMAL(28, 4)) AS amount
               FROM {_changed("order_info", "'UPDATE'")} c)
SELECT day, order_status, count(*) AS orders, CAST(round(sum(coalesce(amount, 0)), 2) AS DOUBLE) AS amount
FROM (SELECT * FROM moves WHERE id != '' AND order_status != '' AND was IS DISTINCT FROM order_status
      QUALIFY row_number() OVER (PARTITION BY day, order_status, id ORDER BY entry_id DESC, i DESC) = 1) m
GROUP BY day, order_status
"""

SALE_DAYCOUNT_BUILD = f"""
WITH lines AS (SELECT nullif({_image("new", "order_id")}, '') AS order_id, nullif({_image("new", "sku_id")}, '') AS sku_id,
                      {_image("new", "sku_num")} AS num FROM {_changed("order_detail", "'INSERT'")} c),
     orders AS (SELECT {_image("new", "id")} AS order_id, nullif({_image("new", "user_id")}, '') AS user_id, {_image("new", "create_time")} AS t
                FROM {_changed("order_info", "'INSERT'")} c QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY entry_id, i) = 1),
     users AS (SELECT {_image("new", "id")} AS user_id, {_image("new", "gender")} AS user_gender, {_image("new", "user_level")} AS user_level
               FROM {_changed("user_info", "'INSERT', 'UPDATE'")} c QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY entry_id DESC, i DESC) = 1)
SELECT substr(o.t, 1, 10) AS dt, o.user_id, l.sku_id, any_value(u.user_gender) AS user_gender, any_value(u.user_level) AS user_level,
       CAST(sum(coalesce(CASE WHEN regexp_full_match(l.num, '[+-]?[0-9]+') THEN TRY_CAST(l.num AS BIGINT) END, 0)) AS BIGINT) AS sku_num,
       count(DISTINCT l.order_id) AS order_count
FROM lines l JOIN orders o ON l.order_id = o.order_id LEFT JOIN users u ON u.user_id = o.user_id
WHERE l.sku_id IS NOT NULL AND o.user_id IS NOT NULL AND o.order_id != ''
  AND o.t SIMILAR TO {_DATETIME} AND TRY_CAST(substr(o.t, 1, 10) AS DATE) IS NOT NULL
GROUP BY 1, 2, 3
"""


# --- Dashboard ---------------------------------------------------------------

_FIRST_HOURS = f"SELECT log_date AS day, mid, strftime(make_timestamp(min(ts) * 1000), '%H') AS hour FROM ({LAUNCHES}) l GROUP BY ALL"

DASHBOARD_FROM_TABLES = f"""
WITH first AS ({_FIRST_HOURS}),
     orders AS (SELECT create_date AS day, create_hour AS hour, amount FROM ({ORDERS}) o),
     days AS (SELECT {_DAY} AS today, {_DAY} - 1 AS yesterday)
SELECT 'total' AS report, 'dau' AS item, CAST(NULL AS DOUBLE) AS yesterday, CAST(count(*) AS DOUBLE) AS today FROM first, days WHERE day = today
UNION ALL SELECT 'total', 'new_mid', NULL, count(*) FROM (SELECT mid, min(day) AS day FROM first GROUP BY mid) f, days WHERE day = today
UNION ALL SELECT 'total', 'order_amount', NULL, CAST(round(coalesce(sum(amount), 0), 2) AS DOUBLE) FROM orders, days WHERE day = today
UNION ALL SELECT 'dau', hour, count(*) FILTER (day = yesterday), count(*) FILTER (day = today) FROM first, days WHERE day IN (today, yesterday) GROUP BY hour
UNION ALL SELECT 'order_amount', hour, CAST(round(coalesce(sum(amount) FILTER (day = yesterday), 0), 2) AS DOUBLE),
                 CAST(round(coalesce(sum(amount) FILTER (day = today), 0), 2) AS DOUBLE)
FROM orders, days WHERE day IN (today, yesterday) GROUP BY hour
"""


# --- Search index --------------------------------------------------------------

SALE_SEARCH_INDEX = f"""
SELECT token, dt, user_id, sku_id, count(*) AS freq, length
FROM (SELECT dt, user_id, sku_id, CAST(len(tok) AS BIGINT) AS length, unnest(tok) AS token FROM ({SALES}) s) t GROUP BY ALL
"""


# --- What leads to an order ----------------------------------------------------

_TIMED_ORDERS = f"""
SELECT id, user_id, create_date, amount, epoch_ms(TRY_CAST(create_time AS TIMESTAMP)) - 8 * 3600000 AS ts FROM ({ORDERS}) o
"""

CHANNEL_REVENUE = f"""
WITH launches AS (SELECT uid, ch, ts, msg_id FROM ({LAUNCHES}) l WHERE uid != ''),
     sources AS (SELECT o.id, o.create_date, o.amount, l.ch
                 FROM ({_TIMED_ORDERS}) o LEFT JOIN launches l ON l.uid = o.user_id AND l.ts <= o.ts
                 QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY l.ts DESC NULLS LAST, l.msg_id) = 1)
SELECT create_date AS day, ch, count(*) AS orders, CAST(round(sum(amount), 2) AS DOUBLE) AS amount FROM sources GROUP BY ALL
"""

_SHOP_DAY = "CAST(make_timestamp((ts + 8 * 3600000) * 1000) AS DATE)"

PURCHASE_FUNNEL = f"""
WITH launched AS (SELECT {_SHOP_DAY} AS day, uid, min(ts) AS t FROM ({LAUNCHES}) l WHERE uid != '' GROUP BY ALL),
     events AS (SELECT {_SHOP_DAY} AS day, uid, evid, ts FROM ({EVENTS}) e WHERE uid != ''),
     clicked AS (SELECT s.day, s.uid, min(ts) AS t FROM launched s JOIN events e ON e.day = s.day AND e.uid = s.uid AND ts >= t AND evid = 'item_click' GROUP BY ALL),
     carted AS (SELECT s.day, s.uid, min(ts) AS t FROM clicked s JOIN events e ON e.day = s.day AND e.uid = s.uid AND ts >= t AND evid = 'cart_add' GROUP BY ALL),
     ordered AS (SELECT DISTINCT s.day, s.uid FROM carted s JOIN ({_TIMED_ORDERS}) o ON o.create_date = s.day AND o.user_id = s.uid AND ts >= t)
SELECT day, count(*) AS launched, (SELECT count(*) FROM clicked c WHERE c.day = l.day) AS clicked,
       (SELECT count(*) FROM carted c WHERE c.day = l.day) AS carted, (SELECT count(*) FROM ordered c WHERE c.day = l.day) AS ordered
FROM launched l GROUP BY day
"""

"""The traffic queries in DuckDB SQL, over views named after the sources. The tests compare both."""

LAST_DAY = "(SELECT max(event_time)::DATE FROM web_events)"

_LATE = "received_at::DATE > event_time::DATE"

USER_DAYS = f"""
SELECT user_id, event_time::DATE AS day, count(*) AS amount, count(*) FILTER ({_LATE}) AS late
FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

BROWSER_DAYS = """
SELECT DISTINCT user_id, browser_type, event_time::DATE AS day FROM web_events JOIN devices USING (device_id)
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND browser_type IS NOT NULL"""

HOST_DAYS = """
SELECT host, event_time::DATE AS day, count(user_id) AS amount, count(DISTINCT user_id) AS visitors
FROM (SELECT user_id, device_id, event_time, min(host) AS host FROM web_events GROUP BY ALL)
WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

HOST_HITS = f"SELECT * FROM ({HOST_DAYS}) WHERE amount > 0"

_USER_DAYS_BY_TEXT = (
    f"SELECT * REPLACE (user_id::VARCHAR AS user_id) FROM ({USER_DAYS})"
)


def _days(first: str, last: str) -> str:
    return f"unnest(generate_series({first}, {last}, INTERVAL 1 DAY))::DATE"


def _snapshot_sql(activity: str, keys: str, dates: str, day: str) -> str:
    return f"""
    SELECT {keys}, list(day ORDER BY day DESC) AS {dates}, DATE '{day}' AS date
    FROM ({activity}) WHERE day <= '{day}' GROUP BY {keys}"""


def monthly_arrays_sql(
    daily: str, key: str, metric: str, through: str = LAST_DAY, amount: str = "amount"
) -> str:
    """The arrays of a metric, by joining each entity's months, spelt out day by day, to its daily amounts."""
    return f"""
    WITH daily AS (SELECT * FROM ({daily}) WHERE day <= {through}),
    months AS (SELECT DISTINCT {key}, date_trunc('month', day)::DATE AS month_start FROM daily),
    calendar AS (SELECT *, {_days("month_start", f"least(last_day(month_start), {through})")} AS day FROM months)
    SELECT {key}, month_start, '{metric}' AS metric_name,
           list(coalesce({amount}, 0)::FLOAT ORDER BY day) AS metric_array
    FROM calendar LEFT JOIN daily USING ({key}, day) GROUP BY {key}, month_start"""


def _january_bitmask_sql(activity: str, keys: str, highest_day: int) -> str:
    """Binary digits for the days of January 2023 from `highest_day` down, and the number they spell."""
    digits = f"[if(make_date(2023, 1, n) IN days, '1', '0') FOR n IN range({highest_day}, 0, -1)]"
    return f"""
    SELECT {keys}, rpad(array_to_string({digits}, ''), 32, '0') AS bits, ('0b' || bits)::BIGINT AS number
    FROM ({_snapshot_sql(activity, keys, "days", "2023-01-31")})"""


DEDUPE_EVENTS = """
SELECT DISTINCT ON (user_id, device_id, event_time) * FROM web_events
ORDER BY host NULLS LAST, url NULLS LAST, received_at"""

DEDUPE_DEVICES = "SELECT DISTINCT * FROM devices"

USER_DAILY_ACTIVITY = f"SELECT user_id, day AS date FROM ({USER_DAYS})"

USER_BROWSER_ACTIVITY = (
    f"SELECT user_id, browser_type, day AS date FROM ({BROWSER_DAYS})"
)

DAILY_HITS = f"SELECT user_id, day AS date, amount AS num_site_hits FROM ({USER_DAYS})"

USERS_CUMULATED_STEP = _snapshot_sql(
    _USER_DAYS_BY_TEXT, "user_id", "dates_active", "2023-01-31"
)

USER_DEVICES_CUMULATED_STEP = _snapshot_sql(
    BROWSER_DAYS, "user_id, browser_type", "device_activity_datelist", "2023-01-07"
)

HOST_DATELIST_STEP = _snapshot_sql(
    HOST_DAYS, "host", "host_activity_datelist", "2023-01-05"
)

SNAPSHOT_LOOKUP = _snapshot_sql(
    BROWSER_DAYS, "user_id, browser_type", "device_activity_datelist", "2023-01-05"
)

_USER_CALENDAR = f"""activity AS ({USER_DAYS}),
calendar AS (
    SELECT user_id, min(day) AS first_day, {_days("min(day)", LAST_DAY)} AS date FROM activity GROUP BY user_id
)"""

DATELIST_BACKFILL = f"""
WITH {_USER_CALENDAR}
SELECT user_id::VARCHAR AS user_id, list(day ORDER BY day DESC) AS dates_active, date
FROM calendar JOIN activity USING (user_id) WHERE day <= date GROUP BY ALL"""

DATELIST_LATE_REPAIR = f"""
SELECT user_id, list(day ORDER BY day DESC) FILTER (late = amount) AS added_dates,
       list(day ORDER BY day DESC) AS dates_active, bool_and(late = amount) AS is_new
FROM ({_USER_DAYS_BY_TEXT}) GROUP BY user_id HAVING bool_or(late = amount)"""

USER_DATELIST_INT = f"""
SELECT user_id, number AS datelist_int, bits AS datelist_bits, number > 0 AS dim_monthly_active
FROM ({_january_bitmask_sql(_USER_DAYS_BY_TEXT, "user_id", 30)})"""

USER_DEVICE_DATELIST_INT = f"""
SELECT user_id, browser_type, number AS datelist_int, bits AS datelist_bits
FROM ({_january_bitmask_sql(BROWSER_DAYS, "user_id, browser_type", 30)})"""

USER_MONTHLY_ACTIVE = f"""
SELECT user_id, number AS activity_mask, length(replace(bits, '0', ''))::INT AS active_days,
       '1' IN bits AS dim_monthly_active, '1' IN left(bits, 7) AS dim_weekly_active, bits[1] = '1' AS dim_daily_active
FROM ({_january_bitmask_sql(_USER_DAYS_BY_TEXT, "user_id", 31)})"""

USER_ARRAY_METRICS_STEP = f"""
SELECT * FROM ({monthly_arrays_sql(USER_DAYS, "user_id", "site_hits", "DATE '2023-01-03'")})
WHERE month_start = '2023-01-01'"""

HOST_ACTIVITY_REDUCED_STEP = f"""
SELECT * FROM ({monthly_arrays_sql(HOST_HITS, "host", "num_host_hits", "DATE '2023-01-05'")})
WHERE month_start = '2023-01-01'"""

METRIC_ARRAY_BACKFILL = monthly_arrays_sql(USER_DAYS, "user_id", "site_hits")

HOST_HIT_ARRAYS = monthly_arrays_sql(HOST_HITS, "host", "num_host_hits")

HOST_UNIQUE_VISITORS = monthly_arrays_sql(
    HOST_HITS, "host", "num_visitors", amount="visitors"
)

METRIC_ARRAY_CARDINALITY = f"""
SELECT month_start, len(metric_array)::INT AS array_length, count(*) AS row_count
FROM ({METRIC_ARRAY_BACKFILL}) GROUP BY ALL"""

_METRIC_TOTALS = f"""
SELECT 'site_hits' AS metric, day, sum(amount) AS amount FROM ({USER_DAYS}) GROUP BY day
UNION ALL SELECT 'num_host_hits', day, sum(amount) FROM ({HOST_HITS}) GROUP BY day"""

METRIC_ARRAY_SUM = f"""
SELECT metric AS metric_name, month_start, list_resize(metric_array::DOUBLE[], 31) AS summed_array
FROM ({monthly_arrays_sql(_METRIC_TOTALS, "metric", "total")})"""

METRIC_ARRAY_TO_DAILY = f"""
SELECT * FROM (
    SELECT metric_name, month_start + unnest(range(31))::INT AS adjusted_date, unnest(summed_array) AS value
    FROM ({METRIC_ARRAY_SUM}) WHERE metric_name = 'site_hits'
) WHERE value IS NOT NULL"""

ACTIVE_USERS_ROLLING = f"""
WITH activity AS ({USER_DAYS}), calendar AS (SELECT {_days("min(day)", LAST_DAY)} AS date FROM activity)
SELECT date, count(DISTINCT user_id) FILTER (day = date) AS daily_users,
       count(DISTINCT user_id) FILTER (day > date - 7) AS weekly_users,
       count(DISTINCT user_id) FILTER (day > date - 30) AS monthly_users, count(DISTINCT user_id) AS known_users
FROM calendar JOIN activity ON day <= date GROUP BY date"""

USER_GROWTH_ACCOUNTING = f"""
WITH {_USER_CALENDAR}
SELECT date,
       CASE WHEN date = first_day THEN 'new'
            WHEN now.day IS NOT NULL THEN if(before.day IS NULL, 'resurrected', 'retained')
            ELSE if(before.day IS NULL, 'stale', 'churned') END AS state,
       count(*) AS user_count
FROM calendar
LEFT JOIN activity AS now ON now.user_id = calendar.user_id AND now.day = date
LEFT JOIN activity AS before ON before.user_id = calendar.user_id AND before.day = date - 1
GROUP BY ALL"""

COHORT_RETENTION = f"""
WITH {_USER_CALENDAR}
SELECT first_day AS cohort_date, (date - first_day)::INT AS days_since, count(*) AS cohort_size,
       count(day) AS active_users, count(day) / count(*) AS retention
FROM calendar LEFT JOIN activity ON activity.user_id = calendar.user_id AND day = date GROUP BY ALL"""

USER_ACTIVITY_STREAKS = f"""
WITH activity AS ({USER_DAYS}),
starts AS (SELECT user_id, day FROM activity EXCEPT SELECT user_id, day + 1 FROM activity),
ends AS (SELECT user_id, day FROM activity EXCEPT SELECT user_id, day - 1 FROM activity)
SELECT starts.user_id, starts.day AS start_date, ends.day AS end_date, (ends.day - starts.day + 1)::INT AS active_days,
       (starts.day - lag(ends.day) OVER (PARTITION BY starts.user_id ORDER BY starts.day) - 1)::INT AS idle_days_before
FROM starts ASOF JOIN ends ON starts.user_id = ends.user_id AND starts.day <= ends.day"""

BROWSER_DAILY_HITS = f"""
WITH usage AS (SELECT user_id, browser_type, count(*) AS days FROM ({BROWSER_DAYS}) GROUP BY ALL),
main AS (SELECT user_id, first(browser_type ORDER BY days DESC, browser_type) AS browser_type FROM usage GROUP BY ALL)
SELECT browser_type, day AS date, sum(amount)::BIGINT AS site_hits, count(*) AS active_users
FROM ({USER_DAYS}) LEFT JOIN main USING (user_id) GROUP BY ALL"""

HOST_MONTH_MOVERS = f"""
WITH totals AS (
    SELECT host, date_trunc('month', day)::DATE AS month, sum(amount) AS total FROM ({HOST_HITS}) GROUP BY ALL
),
earlier AS (SELECT host, (month + INTERVAL 1 MONTH)::DATE AS month, total AS earlier_total FROM totals)
SELECT month AS month_start, host,
       coalesce(total, 0)::BIGINT AS hits, coalesce(earlier_total, 0)::BIGINT AS previous_hits,
       hits - previous_hits AS change, rank() OVER (PARTITION BY month ORDER BY abs(change) DESC, host)::INT AS rank
FROM totals FULL JOIN earlier USING (host, month)
WHERE month > (SELECT min(month) FROM totals) AND month <= (SELECT max(month) FROM totals)"""

LATE_EVENT_AUDIT = f"""
SELECT event_time::DATE AS date, count(*) AS row_count, count(*) FILTER ({_LATE}) AS late_rows,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (NOT {_LATE}) AS missed_users,
       max(if({_LATE}, received_at::DATE - event_time::DATE, 0))::INT AS max_delay_days
FROM web_events WHERE event_time IS NOT NULL GROUP BY ALL"""

TABLE_APPEND = """
SELECT user_id::VARCHAR AS user_id, event_time::DATE AS date_active,
       if(min(received_at) < '2023-02-01', 1, 2) AS batch_no
FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

TABLE_UPSERT = f"""
SELECT * FROM ({METRIC_ARRAY_BACKFILL}) JOIN (
    SELECT user_id, date_trunc('month', day)::DATE AS month_start,
           CASE sum(late) WHEN 0 THEN 'kept' WHEN sum(amount) THEN 'inserted' ELSE 'updated' END AS outcome
    FROM ({USER_DAYS}) GROUP BY ALL
) USING (user_id, month_start)"""

TABLE_OVERWRITE = f"""
WITH reload AS (
    SELECT host, day AS date, amount AS hits FROM ({HOST_HITS}) WHERE day BETWEEN '2023-01-01' AND '2023-01-31'
)
SELECT * FROM reload
UNION ALL
SELECT host, event_time::DATE, count(*) FROM web_events
WHERE host IS NOT NULL AND event_time IS NOT NULL AND event_time::DATE NOT IN (SELECT date FROM reload) GROUP BY ALL"""

EVENT_EXPORT_LOAD = r"""
WITH texts AS (
    SELECT line_id, host, trim(user_id, ' ') AS who, trim(device_id, ' ') AS what, trim(event_time, ' ') AS moment
    FROM event_export
)
SELECT line_id,
       if(who SIMILAR TO '\d{1,20}', TRY_CAST(who AS DECIMAL(20, 0)), NULL) AS user_id,
       if(what SIMILAR TO '\d{1,20}', TRY_CAST(what AS DECIMAL(20, 0)), NULL) AS device_id,
       host,
       if(moment SIMILAR TO '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?'
          AND moment[12:13] < '24' AND moment >= '0001',
          TRY_CAST(moment AS TIMESTAMP), NULL) AS event_time,
       CASE WHEN length(who) > 0 AND user_id IS NULL THEN 'bad_user_id'
            WHEN length(what) > 0 AND device_id IS NULL THEN 'bad_device_id'
            WHEN event_time IS NULL THEN 'bad_event_time' ELSE 'ok' END AS status
FROM texts"""

EVENT_LOG_LANDING = """
SELECT *, event_time::DATE AS date, (2 + sign(received_at::DATE - DATE '2023-01-31'))::INT AS batch_no
FROM web_events"""

USER_ERASURE = f"""
WITH staying AS (SELECT DISTINCT user_id, true AS stays FROM ({USER_DAYS}) WHERE day > {LAST_DAY} - 30),
stored AS (
    SELECT 'event_log' AS table_name, event_time::DATE AS period, user_id FROM web_events
    UNION ALL SELECT 'users_cumulated', {_days("min(day)", LAST_DAY)}, user_id FROM ({USER_DAYS}) GROUP BY user_id
    UNION ALL SELECT 'user_devices_cumulated', {_days("min(day)", LAST_DAY)}, user_id
              FROM ({BROWSER_DAYS}) GROUP BY user_id, browser_type
    UNION ALL SELECT DISTINCT 'array_metrics', date_trunc('month', day)::DATE, user_id FROM ({USER_DAYS})
)
SELECT table_name, period, count(user_id) - count(stays) AS erased_rows, count(*) - erased_rows AS kept_rows
FROM stored LEFT JOIN staying USING (user_id) GROUP BY table_name, period"""

ANONYMOUS_HIT_ATTRIBUTION = """
WITH placed AS (SELECT * FROM web_events WHERE device_id IS NOT NULL AND event_time IS NOT NULL),
anonymous AS (SELECT device_id, event_time, count(*) AS hits FROM placed WHERE user_id IS NULL GROUP BY ALL),
sign_ins AS (
    SELECT device_id AS device, event_time AS last_seen_at, min(user_id) AS user_id
    FROM placed WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT anonymous.*, user_id, last_seen_at
FROM anonymous ASOF LEFT JOIN sign_ins ON device = device_id AND event_time >= last_seen_at"""

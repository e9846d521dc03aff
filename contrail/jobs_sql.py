"""Reference SQL (DuckDB dialect) for the jobs in ``contrail.jobs``.

Each constant states, over views named ``departure_rows``, ``feed_files`` and
``check_history``, what the job of the same name returns. Tests run them with
DuckDB and compare. Rounding is written with integer division, so both engines
round half away from zero on the exact ratio.
"""

# Shared chain: run time, Bronze, cleaned versions, winners, Silver, facts,
# daily and hourly Gold tables.
_INT_TEXT = r"'^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*$'"
_TS_TEXT = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"


def _ts(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, {_TS_TEXT}) "
        f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
    )


def _int(c: str) -> str:
    return f"TRY_CAST(regexp_extract({c}, {_INT_TEXT}, 1) AS INTEGER)"


def _units(n: str, d: str, scale: int) -> str:
    return (
        f"CASE WHEN {d} > 0 THEN sign({n}) * ((2 * abs({n}) * {scale} + {d}) // (2 * {d})) END"
    )


_OPERATED = "(status IS NOT NULL AND status <> 'CANCELLED')"

LAYERS_CTE = f"""
run AS (SELECT CAST(max(delivered_at) AS TIMESTAMP) AS now FROM feed_files),
bronze AS (
  SELECT flight_id, origin, dest, scheduled_dep, actual_dep, delay_min, status, pax_count,
         source_file, (SELECT now FROM run) AS bronze_loaded_at
  FROM departure_rows WHERE source_file IN (SELECT file_name FROM feed_files)
),
cleaned AS (
  SELECT trim(flight_id, ' ') AS flight_id,
         upper(trim(origin, ' ')) AS origin,
         upper(trim(dest, ' ')) AS dest,
         {_ts('scheduled_dep')} AS scheduled_dep_ts,
         {_ts('actual_dep')} AS actual_dep_ts,
         coalesce({_int('delay_min')}, 0) AS delay_min,
         upper(trim(status, ' ')) AS status,
         {_int('pax_count')} AS pax_count,
         source_file, bronze_loaded_at,
         origin AS raw_origin, dest AS raw_dest, status AS raw_status,
         scheduled_dep AS raw_scheduled_dep
  FROM bronze
),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY flight_id
      ORDER BY actual_dep_ts DESC NULLS LAST, delay_min DESC NULLS LAST,
               pax_count DESC NULLS LAST, source_file ASC NULLS LAST,
               raw_origin ASC NULLS LAST, raw_dest ASC NULLS LAST,
               raw_status ASC NULLS LAST, raw_scheduled_dep ASC NULLS LAST) AS rn
    FROM cleaned) WHERE rn = 1
),
silver AS (
  SELECT flight_id, origin, dest, scheduled_dep_ts, actual_dep_ts, delay_min, status,
         pax_count, source_file, bronze_loaded_at,
         CAST(scheduled_dep_ts AS DATE) AS flight_date,
         delay_min > 15 AS delay_flag,
         CASE WHEN status = 'CANCELLED' THEN 'Cancelled'
              WHEN delay_min < 0 THEN 'Early'
              WHEN delay_min <= 15 THEN 'On time (<=15m)'
              WHEN delay_min <= 60 THEN 'Delayed (16-60m)'
              ELSE 'Delayed (60m+)' END AS delay_bucket,
         (SELECT now FROM run) AS silver_loaded_at
  FROM winners
  WHERE coalesce(flight_id, '') <> '' AND coalesce(origin, '') <> '' AND coalesce(dest, '') <> ''
),
facts AS (
  SELECT flight_date, origin, dest,
         CAST(count(*) AS BIGINT) AS scheduled_flights,
         CAST(count(*) FILTER (WHERE {_OPERATED}) AS BIGINT) AS operated_flights,
         CAST(count(*) FILTER (WHERE status = 'CANCELLED') AS BIGINT) AS cancelled_flights,
         CAST(sum(pax_count) AS BIGINT) AS passenger_count,
         CAST(sum(CASE WHEN {_OPERATED} THEN delay_min END) AS BIGINT) AS delay_total,
         CAST(count(*) FILTER (WHERE {_OPERATED} AND delay_min <= 15) AS BIGINT)
           AS on_time_flights,
         origin || ' → ' || dest AS route
  FROM silver GROUP BY flight_date, origin, dest
),
daily_units AS (
  SELECT *,
         {_units('delay_total', 'operated_flights', 100)} AS cents,
         CAST({_units('on_time_flights', 'operated_flights', 10000)} AS DOUBLE) / 10000
           AS on_time_pct,
         CAST({_units('cancelled_flights', 'scheduled_flights', 10000)} AS DOUBLE) / 10000
           AS cancellation_rate
  FROM facts
),
daily_sums AS (
  SELECT *, count(cents) OVER w AS zn, sum(cents) OVER w AS zs,
         sum(cents * cents) OVER w AS zq
  FROM daily_units WINDOW w AS (PARTITION BY origin, dest)
),
daily_z AS (
  SELECT *,
         CASE WHEN cents IS NULL OR zn < 2 OR zn * zq - zs * zs <= 0 THEN 0.0
              ELSE round(CAST(zn * cents - zs AS DOUBLE)
                         / sqrt(CAST(zn AS DOUBLE) * CAST(zn * zq - zs * zs AS DOUBLE)
                                / CAST(zn - 1 AS DOUBLE)), 3) END AS delay_z_score
  FROM daily_sums
),
daily AS (
  SELECT flight_date, origin, dest, scheduled_flights, operated_flights, cancelled_flights,
         passenger_count, CAST(cents AS DOUBLE) / 100 AS avg_delay_min, on_time_flights,
         route, on_time_pct, cancellation_rate, delay_z_score,
         abs(delay_z_score) >= 3.0 AS delay_anomaly_flag,
         (SELECT now FROM run) AS gold_loaded_at
  FROM daily_z
),
hourly AS (
  SELECT flight_date, CAST(hour(scheduled_dep_ts) AS INTEGER) AS scheduled_dep_hour,
         origin, dest,
         CAST(count(*) AS BIGINT) AS scheduled_flights,
         CAST(sum(pax_count) AS BIGINT) AS passenger_throughput,
         CAST(count(*) FILTER (WHERE delay_flag) AS BIGINT) AS delayed_flights,
         origin || ' → ' || dest AS route,
         (SELECT now FROM run) AS gold_loaded_at
  FROM silver GROUP BY flight_date, hour(scheduled_dep_ts), origin, dest
)"""


def _with(body: str) -> str:
    return f"WITH {LAYERS_CTE}\n{body}"


BRONZE_INGESTION_SQL = _with("SELECT * FROM bronze")
SILVER_TRANSFORMATION_SQL = _with("SELECT * FROM silver")
GOLD_DAILY_ROUTE_PERFORMANCE_SQL = _with("SELECT * FROM daily")
GOLD_HOURLY_VOLUME_SQL = _with("SELECT * FROM hourly")

REJECTED_FLIGHTS_SQL = _with(
    """SELECT flight_id, origin, dest, scheduled_dep_ts, source_file FROM winners
WHERE coalesce(flight_id, '') = '' OR coalesce(origin, '') = '' OR coalesce(dest, '') = ''"""
)

LAYER_ROW_COUNTS_SQL = _with(
    """SELECT (SELECT CAST(count(*) AS BIGINT) FROM bronze) AS bronze_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM silver) AS silver_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM daily) AS daily_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM hourly) AS hourly_rows,
       (SELECT CAST(count(*) FILTER (WHERE delay_anomaly_flag) AS BIGINT) FROM daily)
         AS anomaly_days"""
)

# Checks ----------------------------------------------------------------------

_REQUIRED = (
    "['flight_id', 'origin', 'dest', 'scheduled_dep', 'actual_dep', 'delay_min', "
    "'status', 'pax_count']"
)


def _rate(part: str, total: str) -> str:
    return f"CASE WHEN {total} > 0 THEN CAST({part} AS DOUBLE) / {total} ELSE 1.0 END"


CHECKS_CTE = f"""
missing AS (
  SELECT list_sort(list(DISTINCT name)) AS names FROM (
    SELECT unnest(list_filter({_REQUIRED}, lambda x: NOT list_contains(header, x))) AS name
    FROM feed_files)
),
bm AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE coalesce(trim(flight_id, ' '), '') = '') AS f,
         count(*) FILTER (WHERE coalesce(trim(origin, ' '), '') = '') AS o,
         count(*) FILTER (WHERE coalesce(trim(dest, ' '), '') = '') AS d
  FROM bronze
),
bronze_checks AS (
  SELECT 1 AS pos, 'required_columns_present' AS check_name,
         CAST(coalesce(len(names), 0) AS DOUBLE) AS check_value, 0.0::DOUBLE AS threshold,
         coalesce(len(names), 0) = 0 AS passed, 'ERROR' AS severity,
         CASE WHEN coalesce(len(names), 0) = 0 THEN 'All required columns found.'
              ELSE 'Missing columns: ' || array_to_string(names, ', ') END AS details
  FROM missing
  UNION ALL SELECT 2, 'bronze_row_count_positive', CAST(n AS DOUBLE), 1.0::DOUBLE, n > 0, 'ERROR', ''
  FROM bm
  UNION ALL SELECT 3, 'flight_id_null_rate', {_rate('f', 'n')}, 0.01::DOUBLE, {_rate('f', 'n')} < 0.01,
         'ERROR', '' FROM bm
  UNION ALL SELECT 4, 'origin_null_rate', {_rate('o', 'n')}, 0.01::DOUBLE, {_rate('o', 'n')} < 0.01,
         'ERROR', '' FROM bm
  UNION ALL SELECT 5, 'destination_null_rate', {_rate('d', 'n')}, 0.01,
         {_rate('d', 'n')} < 0.01, 'ERROR', '' FROM bm
),
sm AS (
  SELECT (SELECT count(*) FROM bronze) AS b, (SELECT count(*) FROM winners) AS w,
         count(*) AS s,
         count(*) FILTER (WHERE flight_id IS NULL) AS n1,
         count(*) FILTER (WHERE origin IS NULL) AS n2,
         count(*) FILTER (WHERE dest IS NULL) AS n3,
         count(*) FILTER (WHERE scheduled_dep_ts IS NULL) AS n4,
         count(*) FILTER (WHERE delay_min IS NULL) AS n5,
         count(*) FILTER (WHERE status IS NULL) AS n6,
         count(*) FILTER (WHERE pax_count IS NULL) AS n7
  FROM silver
),
silver_checks AS (
  SELECT 1 AS pos, 'silver_to_bronze_row_difference_rate' AS check_name,
         CASE WHEN b > 0 THEN CAST(abs(s - b) AS DOUBLE) / b ELSE 1.0 END AS check_value,
         1 - 0.95::DOUBLE AS threshold,
         CASE WHEN b > 0 THEN CAST(abs(s - b) AS DOUBLE) / b ELSE 1.0 END
           <= 1 - 0.95::DOUBLE AS passed,
         'ERROR' AS severity, '' AS details FROM sm
  UNION ALL SELECT 2, 'duplicates_removed', CAST(b - w AS DOUBLE), 0.0::DOUBLE, true, 'INFO', '' FROM sm
  UNION ALL SELECT 3, 'flight_id_null_rate', {_rate('n1', 's')}, 0.01::DOUBLE, {_rate('n1', 's')} < 0.01,
         'ERROR', '' FROM sm
  UNION ALL SELECT 4, 'origin_null_rate', {_rate('n2', 's')}, 0.01::DOUBLE, {_rate('n2', 's')} < 0.01,
         'ERROR', '' FROM sm
  UNION ALL SELECT 5, 'dest_null_rate', {_rate('n3', 's')}, 0.01::DOUBLE, {_rate('n3', 's')} < 0.01,
         'ERROR', '' FROM sm
  UNION ALL SELECT 6, 'scheduled_dep_ts_null_rate', {_rate('n4', 's')}, 0.01,
         {_rate('n4', 's')} < 0.01, 'ERROR', '' FROM sm
  UNION ALL SELECT 7, 'delay_min_null_rate', {_rate('n5', 's')}, 0.01::DOUBLE, {_rate('n5', 's')} < 0.01,
         'ERROR', '' FROM sm
  UNION ALL SELECT 8, 'status_null_rate', {_rate('n6', 's')}, 0.01::DOUBLE, {_rate('n6', 's')} < 0.01,
         'ERROR', '' FROM sm
  UNION ALL SELECT 9, 'pax_count_null_rate', {_rate('n7', 's')}, 0.01::DOUBLE, {_rate('n7', 's')} < 0.01,
         'ERROR', '' FROM sm
),
gm AS (
  SELECT (SELECT count(*) FROM daily) AS d,
         (SELECT count(*) FILTER (WHERE avg_delay_min IS NULL) FROM daily) AS dn,
         (SELECT count(*) FILTER (WHERE delay_anomaly_flag) FROM daily) AS a,
         (SELECT count(*) FROM hourly) AS h,
         (SELECT max(silver_loaded_at) FROM silver) AS latest,
         (SELECT now FROM run) AS now
),
gold_checks AS (
  SELECT 1 AS pos, 'daily_route_row_count_positive' AS check_name,
         CAST(d AS DOUBLE) AS check_value, 1.0::DOUBLE AS threshold, d > 0 AS passed,
         'ERROR' AS severity, '' AS details FROM gm
  UNION ALL SELECT 2, 'hourly_volume_row_count_positive', CAST(h AS DOUBLE), 1.0::DOUBLE, h > 0,
         'ERROR', '' FROM gm
  UNION ALL SELECT 3, 'daily_avg_delay_null_rate', {_rate('dn', 'd')}, 0.01,
         {_rate('dn', 'd')} < 0.01, 'ERROR', '' FROM gm
  UNION ALL SELECT 4, 'silver_to_gold_freshness_minutes',
         CASE WHEN latest IS NULL THEN 'Infinity'::DOUBLE
              ELSE CAST(epoch_us(now) - epoch_us(latest) AS DOUBLE) / 6e7 END, 60.0::DOUBLE,
         CASE WHEN latest IS NULL THEN false
              ELSE CAST(epoch_us(now) - epoch_us(latest) AS DOUBLE) / 6e7 < 60 END,
         'ERROR', '' FROM gm
  UNION ALL SELECT 5, 'delay_anomaly_count', CAST(a AS DOUBLE), 3.0::DOUBLE, true, 'INFO', '' FROM gm
),
gate AS (
  SELECT (SELECT coalesce(bool_and(passed OR severity <> 'ERROR'), true) FROM bronze_checks)
           AS bronze_ok,
         (SELECT coalesce(bool_and(passed OR severity <> 'ERROR'), true) FROM silver_checks)
           AS silver_ok,
         (SELECT coalesce(bool_and(passed OR severity <> 'ERROR'), true) FROM gold_checks)
           AS gold_ok,
         (SELECT passed FROM bronze_checks WHERE pos = 1) AS header_ok
),
union_checks AS (
  SELECT 'bronze' AS pipeline_stage, 1 AS stage_pos, * FROM bronze_checks
  WHERE pos = 1 OR (SELECT header_ok FROM gate)
  UNION ALL SELECT 'silver', 2, * FROM silver_checks WHERE (SELECT bronze_ok FROM gate)
  UNION ALL SELECT 'gold', 3, * FROM gold_checks
  WHERE (SELECT bronze_ok AND silver_ok FROM gate)
)"""

_CHECK_COLS = "check_name, check_value, threshold, passed, severity, details"


def _with_checks(body: str) -> str:
    return f"WITH {LAYERS_CTE},{CHECKS_CTE}\n{body}"


BRONZE_QUALITY_CHECKS_SQL = _with_checks(f"SELECT {_CHECK_COLS} FROM bronze_checks")
SILVER_QUALITY_CHECKS_SQL = _with_checks(f"SELECT {_CHECK_COLS} FROM silver_checks")
GOLD_AGGREGATION_SQL = _with_checks(f"SELECT {_CHECK_COLS} FROM gold_checks")
QUALITY_CHECKS_UNION_SQL = _with_checks(f"SELECT pipeline_stage, {_CHECK_COLS} FROM union_checks")
QUALITY_GATE_SQL = _with_checks(
    """SELECT pipeline_stage, check_name, check_value, threshold FROM union_checks
WHERE NOT passed AND severity = 'ERROR'"""
)
GATED_LAYER_RUN_SQL = _with_checks(
    """SELECT
  CASE WHEN header_ok THEN (SELECT CAST(count(*) AS BIGINT) FROM bronze) END AS bronze_rows,
  CASE WHEN bronze_ok THEN (SELECT CAST(count(*) AS BIGINT) FROM silver) END AS silver_rows,
  CASE WHEN bronze_ok AND silver_ok THEN (SELECT CAST(count(*) AS BIGINT) FROM daily) END
    AS daily_rows,
  CASE WHEN bronze_ok AND silver_ok THEN (SELECT CAST(count(*) AS BIGINT) FROM hourly) END
    AS hourly_rows,
  CASE WHEN bronze_ok AND silver_ok
       THEN (SELECT CAST(count(*) FILTER (WHERE delay_anomaly_flag) AS BIGINT) FROM daily) END
    AS anomaly_days,
  CASE WHEN NOT bronze_ok THEN 'bronze' WHEN NOT silver_ok THEN 'silver'
       WHEN NOT gold_ok THEN 'gold' END AS stopped_after,
  coalesce((SELECT list_sort(list(check_name)) FROM union_checks u
            WHERE NOT passed AND severity = 'ERROR'), []) AS failed_checks
FROM gate"""
)

FEED_HEADER_CHECK_SQL = f"""SELECT file_name,
  list_sort(list_filter({_REQUIRED}, lambda x: NOT coalesce(list_contains(header, x), false)))
    AS missing_columns,
  list_filter(header, lambda x: NOT coalesce(list_contains({_REQUIRED}, x), false)) AS extra_columns,
  len(list_filter({_REQUIRED}, lambda x: NOT coalesce(list_contains(header, x), false))) = 0
    AS passed
FROM feed_files"""

# Quality log ---------------------------------------------------------------------

LOG_CTE = """
log_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT run_id, check_name, pipeline_stage, check_value, threshold, passed, severity,
           details, CAST(checked_at AS TIMESTAMP) AS checked_at,
           min(CAST(checked_at AS TIMESTAMP)) OVER g AS first_checked_at,
           max(CAST(checked_at AS TIMESTAMP)) OVER g AS last_checked_at,
           bool_or(NOT passed AND severity = 'ERROR') OVER g AS ever_failed,
           row_number() OVER (PARTITION BY run_id, check_name
             ORDER BY checked_at DESC NULLS LAST, passed DESC NULLS LAST,
                      severity DESC NULLS LAST, check_value DESC NULLS LAST,
                      threshold DESC NULLS LAST, details DESC NULLS LAST,
                      pipeline_stage DESC NULLS LAST) AS rn
    FROM check_history WINDOW g AS (PARTITION BY run_id, check_name)) WHERE rn = 1
),
latest_run AS (
  SELECT pipeline_stage, run_id FROM (
    SELECT pipeline_stage, run_id, row_number() OVER (PARTITION BY pipeline_stage
             ORDER BY last_checked_at DESC, run_id DESC) AS rn FROM log_latest) WHERE rn = 1
),
run_checks AS (
  SELECT l.* FROM log_latest l JOIN latest_run r USING (pipeline_stage, run_id)
)"""


def _with_log(body: str) -> str:
    return f"WITH {LOG_CTE}\n{body}"


QUALITY_SCORECARD_SQL = _with_log(
    """SELECT pipeline_stage, CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS passed_checks,
       CAST(count(*) AS BIGINT) AS total_checks
FROM run_checks GROUP BY ROLLUP (pipeline_stage)"""
)
QUALITY_REPORT_SQL = _with_log(
    """SELECT pipeline_stage, run_id, check_name, check_value, threshold, passed,
       CASE WHEN lower(check_name) LIKE '%rate%' OR lower(check_name) LIKE '%difference%'
            THEN 'percent'
            WHEN lower(check_name) LIKE '%freshness%' THEN 'minutes' ELSE 'count' END AS unit
FROM run_checks"""
)
QUALITY_ALERTS_SQL = _with_log(
    """SELECT pipeline_stage, run_id, check_name, check_value, threshold, details, checked_at
FROM run_checks WHERE NOT passed AND severity = 'ERROR'"""
)
QUALITY_FAILURES_HISTORY_SQL = _with_log(
    """SELECT run_id, pipeline_stage, check_name, check_value, threshold, details, checked_at
FROM log_latest WHERE ever_failed"""
)
STAGE_RUN_OUTCOMES_SQL = _with_log(
    """SELECT run_id, max(pipeline_stage) AS pipeline_stage, CAST(count(*) AS BIGINT) AS checks,
       CAST(count(*) FILTER (WHERE NOT passed AND severity = 'ERROR') AS BIGINT) AS failed_errors,
       count(*) FILTER (WHERE NOT passed AND severity = 'ERROR') = 0 AS gate_passed,
       min(first_checked_at) AS first_checked_at, max(last_checked_at) AS last_checked_at
FROM log_latest GROUP BY run_id"""
)

# Reports --------------------------------------------------------------------------


def _weighted(zero: str | None) -> str:
    def ratio(n: str, d: str) -> str:
        r = f"CASE WHEN {d} <> 0 THEN CAST({n} AS DOUBLE) / {d} END"
        return r if zero is None else f"coalesce({r}, {zero})"

    return f"""CAST(sum(scheduled_flights) AS BIGINT) AS scheduled_flights,
       CAST(sum(operated_flights) AS BIGINT) AS operated_flights,
       CAST(sum(cancelled_flights) AS BIGINT) AS cancelled_flights,
       CAST(sum(on_time_flights) AS BIGINT) AS on_time_flights,
       CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passenger_count,
       {ratio('coalesce(sum(delay_total), 0)', 'sum(operated_flights)')} AS avg_delay_min,
       {ratio('sum(on_time_flights)', 'sum(operated_flights)')} AS on_time_pct,
       {ratio('sum(cancelled_flights)', 'sum(scheduled_flights)')} AS cancellation_rate"""


def _mean(c: str, places: int) -> str:
    s = 10**places
    return (
        f"CAST(sum(CAST(round({c} * {s}) AS BIGINT)) AS DOUBLE) / (count({c}) * {s}.0)"
    )


_MEASURES = f"""{_mean('avg_delay_min', 2)} AS avg_delay_min,
       {_mean('on_time_pct', 4)} AS on_time_pct,
       {_mean('cancellation_rate', 4)} AS cancellation_rate,
       CAST(count(*) FILTER (WHERE delay_anomaly_flag) AS BIGINT) AS anomalous_days"""

_ALERT = "flight_date, route, avg_delay_min, delay_z_score, cancellation_rate, scheduled_flights"

NETWORK_KPIS_SQL = _with(f"SELECT {_weighted(None)} FROM facts")
ROUTE_SUMMARY_SQL = _with(f"SELECT route, {_weighted('0.0')} FROM facts GROUP BY route")
NETWORK_TREND_SQL = _with(
    """SELECT flight_date, coalesce(CASE WHEN sum(operated_flights) <> 0
         THEN CAST(sum(on_time_flights) AS DOUBLE) / sum(operated_flights) END, 0.0) AS on_time_pct
FROM daily WHERE flight_date IS NOT NULL GROUP BY flight_date ORDER BY flight_date"""
)
ROUTE_TRENDS_SQL = _with(
    """SELECT route, list({'flight_date': flight_date, 'on_time_pct': on_time_pct}
                     ORDER BY flight_date) AS trend
FROM daily WHERE flight_date IS NOT NULL AND on_time_pct IS NOT NULL GROUP BY route"""
)
DATA_COVERAGE_SQL = _with(
    """SELECT min(flight_date) AS first_date, max(flight_date) AS last_date,
       CAST(count(DISTINCT flight_date) AS BIGINT) AS days,
       CAST(count(DISTINCT route) AS BIGINT) AS routes FROM daily"""
)
ANOMALY_COUNT_BY_ROUTE_SQL = _with(
    """SELECT route, CAST(count(*) FILTER (WHERE delay_anomaly_flag) AS BIGINT) AS anomaly_days
FROM daily GROUP BY route"""
)
ANOMALY_ALERTS_SQL = _with(f"SELECT {_ALERT} FROM daily WHERE delay_anomaly_flag")
ANOMALY_SEARCH_SQL = ANOMALY_ALERTS_SQL
REPORT_SLICE_SQL = _with("SELECT * FROM daily")
HOURLY_SLICE_SQL = _with("SELECT * FROM hourly")
MEASURE_AVG_DELAY_SQL = _with(f"SELECT {_mean('avg_delay_min', 2)} AS avg_delay_min FROM daily")
MEASURE_ON_TIME_PCT_SQL = _with(f"SELECT {_mean('on_time_pct', 4)} AS on_time_pct FROM daily")
MEASURE_CANCELLATION_RATE_SQL = _with(
    f"SELECT {_mean('cancellation_rate', 4)} AS cancellation_rate FROM daily"
)
MEASURE_ANOMALOUS_DAYS_SQL = _with(
    "SELECT CAST(count(*) FILTER (WHERE delay_anomaly_flag) AS BIGINT) AS anomalous_days FROM daily"
)
MEASURE_PASSENGER_THROUGHPUT_SQL = _with(
    "SELECT CAST(sum(passenger_throughput) AS BIGINT) AS passenger_throughput FROM hourly"
)
KPI_CARDS_SQL = _with(f"SELECT {_MEASURES} FROM daily")
ROUTE_MEASURES_UNWEIGHTED_SQL = _with(f"SELECT route, {_MEASURES} FROM daily GROUP BY route")
ON_TIME_TREND_UNWEIGHTED_SQL = _with(
    f"""SELECT flight_date, {_mean('on_time_pct', 4)} AS on_time_pct FROM daily
WHERE flight_date IS NOT NULL GROUP BY flight_date ORDER BY flight_date"""
)
THROUGHPUT_BY_HOUR_SQL = _with(
    """SELECT scheduled_dep_hour, CAST(sum(passenger_throughput) AS BIGINT) AS passenger_throughput
FROM hourly WHERE scheduled_dep_hour IS NOT NULL GROUP BY scheduled_dep_hour
ORDER BY scheduled_dep_hour"""
)
TOP_ROUTES_WEIGHTED_SQL = _with(
    f"""SELECT CAST(row_number() OVER (ORDER BY avg_delay_min DESC NULLS LAST, route) AS INTEGER)
         AS rank, *
FROM (SELECT route, {_weighted('0.0')} FROM facts GROUP BY route)
ORDER BY avg_delay_min DESC NULLS LAST, route LIMIT 10"""
)
TOP_ROUTES_UNWEIGHTED_SQL = _with(
    f"""SELECT CAST(row_number() OVER (ORDER BY avg_delay_min DESC NULLS LAST, route) AS INTEGER)
         AS rank, route, avg_delay_min
FROM (SELECT route, {_mean('avg_delay_min', 2)} AS avg_delay_min FROM daily GROUP BY route)
ORDER BY avg_delay_min DESC NULLS LAST, route LIMIT 15"""
)
TOP_ANOMALIES_SQL = _with(
    f"""SELECT CAST(row_number() OVER (ORDER BY abs(delay_z_score) DESC, route,
         flight_date NULLS LAST) AS INTEGER) AS rank, {_ALERT}
FROM daily WHERE delay_anomaly_flag
ORDER BY abs(delay_z_score) DESC, route, flight_date NULLS LAST LIMIT 12"""
)
CALENDAR_JOIN_SQL = _with(
    """, d AS (
  SELECT flight_date, sum(scheduled_flights) AS ds,
         count(*) FILTER (WHERE delay_anomaly_flag) AS an
  FROM daily WHERE flight_date IS NOT NULL GROUP BY flight_date
), h AS (
  SELECT flight_date, sum(scheduled_flights) AS hs, sum(passenger_throughput) AS pt
  FROM hourly WHERE flight_date IS NOT NULL GROUP BY flight_date
), span AS (
  SELECT min(flight_date) AS lo, max(flight_date) AS hi
  FROM (SELECT flight_date FROM d UNION ALL SELECT flight_date FROM h)
), cal AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS flight_date
  FROM span WHERE lo IS NOT NULL
)
SELECT c.flight_date, CAST(coalesce(ds, 0) AS BIGINT) AS daily_scheduled_flights,
       CAST(coalesce(an, 0) AS BIGINT) AS anomaly_days,
       CAST(coalesce(hs, 0) AS BIGINT) AS hourly_scheduled_flights,
       CAST(coalesce(pt, 0) AS BIGINT) AS passenger_throughput
FROM cal c LEFT JOIN d USING (flight_date) LEFT JOIN h USING (flight_date)
ORDER BY c.flight_date"""
).replace("\n)\n, d AS", "\n), d AS")

DELAY_BUCKET_MIX_SQL = _with(
    """SELECT flight_date, origin || ' → ' || dest AS route, delay_bucket,
       CAST(count(*) AS BIGINT) AS flights, CAST(sum(pax_count) AS BIGINT) AS passengers
FROM silver GROUP BY flight_date, origin, dest, delay_bucket"""
)

FEED_DELIVERY_LAG_SQL = _with(
    f""", lag AS (
  SELECT b.source_file,
         epoch_us(CAST(f.delivered_at AS TIMESTAMP)) - epoch_us({_ts('b.scheduled_dep')}) AS lag_us
  FROM bronze b JOIN feed_files f ON f.file_name = b.source_file
), per_file AS (
  SELECT source_file, count(*) AS lines, count(lag_us) AS dated, min(lag_us) AS min_us,
         max(lag_us) AS max_us, sum(lag_us) AS sum_us,
         count(*) FILTER (WHERE lag_us > 24 * 3600000000) AS late_lines
  FROM lag GROUP BY source_file
)
SELECT f.file_name, f.feed, CAST(f.delivered_at AS TIMESTAMP) AS delivered_at,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(p.dated, 0) AS BIGINT) AS dated_lines,
       min_us / 3600000000.0 AS min_lag_hours, max_us / 3600000000.0 AS max_lag_hours,
       CAST(sum_us AS DOUBLE) / (p.dated * 3600000000.0) AS mean_lag_hours,
       CAST(coalesce(p.late_lines, 0) AS BIGINT) AS late_lines
FROM feed_files f LEFT JOIN per_file p ON p.source_file = f.file_name"""
).replace("\n)\n, lag AS", "\n), lag AS")

_EARLY = LAYERS_CTE.replace("feed_files", "early_files")
_FIGURES = (
    "scheduled_flights", "cancelled_flights", "passenger_count", "avg_delay_min", "on_time_pct", "delay_anomaly_flag",
)

GOLD_RESTATEMENTS_SQL = f"""WITH after_build AS (SELECT * FROM (WITH {LAYERS_CTE} SELECT * FROM daily)),
before_build AS (SELECT * FROM (WITH early_files AS (
  SELECT * FROM feed_files WHERE delivered_at <= (SELECT max(delivered_at) - INTERVAL 24 HOUR FROM feed_files)),
{_EARLY} SELECT * FROM daily))
SELECT coalesce(a.flight_date, b.flight_date) AS flight_date, coalesce(a.origin, b.origin) AS origin,
       coalesce(a.dest, b.dest) AS dest,
       CASE WHEN b.origin IS NULL THEN 'added' WHEN a.origin IS NULL THEN 'removed' ELSE 'changed' END AS change,
       {", ".join(f"b.{c} AS {c}_before, a.{c} AS {c}_after" for c in _FIGURES)}
FROM after_build a FULL JOIN before_build b
  ON a.flight_date IS NOT DISTINCT FROM b.flight_date AND a.origin = b.origin AND a.dest = b.dest
WHERE a.origin IS NULL OR b.origin IS NULL OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _FIGURES)}"""

_SAID = ("origin", "dest", "scheduled_dep_ts", "actual_dep_ts", "delay_min", "status", "pax_count")

FEED_LINE_OUTCOMES_SQL = _with(
    f"""SELECT f.file_name, CAST(f.delivered_at AS TIMESTAMP) AS delivered_at, count(l.kind) AS lines,
       {", ".join(f"count(*) FILTER (WHERE l.kind = '{k}') AS {k}_lines" for k in ("silver", "repeated", "outdated", "rejected", "unidentified"))}
FROM feed_files f LEFT JOIN (
  SELECT c.source_file, CASE
      WHEN coalesce(c.flight_id, '') = '' THEN 'unidentified'
      WHEN c.rn = 1 AND coalesce(c.origin, '') <> '' AND coalesce(c.dest, '') <> '' THEN 'silver'
      WHEN c.rn = 1 THEN 'rejected'
      WHEN {" AND ".join(f"c.{c} IS NOT DISTINCT FROM w.{c}" for c in _SAID)} THEN 'repeated'
      ELSE 'outdated' END AS kind
  FROM (SELECT *, row_number() OVER (PARTITION BY flight_id
      ORDER BY actual_dep_ts DESC NULLS LAST, delay_min DESC NULLS LAST, pax_count DESC NULLS LAST,
               source_file, raw_origin NULLS LAST, raw_dest NULLS LAST, raw_status NULLS LAST,
               raw_scheduled_dep NULLS LAST) AS rn FROM cleaned) c
  LEFT JOIN winners w ON c.flight_id = w.flight_id) l ON l.source_file = f.file_name
GROUP BY f.file_name, f.delivered_at"""
)

_SLICES = {
    "all": (), "date": ("flight_date",), "origin": ("origin",), "route": ("route",),
    "origin+date": ("origin", "flight_date"), "route+date": ("route", "flight_date"),
}


def _slice(slicing: str, columns: tuple[str, ...]) -> str:
    kinds = {"flight_date": "DATE", "origin": "VARCHAR", "route": "VARCHAR"}
    keys = ", ".join(f"{c}" if c in columns else f"CAST(NULL AS {kind}) AS {c}" for c, kind in kinds.items())
    group = f"GROUP BY {', '.join(columns)}" if columns else ""
    return f"""SELECT '{slicing}' AS slicing, {keys}, avg(avg_delay_min) AS avg_delay_min,
       avg(on_time_pct) AS on_time_pct, avg(cancellation_rate) AS cancellation_rate,
       count(*) FILTER (WHERE delay_anomaly_flag) AS anomalous_days,
       CAST(sum(passenger_throughput) AS BIGINT) AS passenger_throughput FROM stacked {group}"""


MEASURE_CUBE_SQL = f"""WITH {LAYERS_CTE},
stacked AS (
  SELECT flight_date, origin, route, avg_delay_min, on_time_pct, cancellation_rate, delay_anomaly_flag,
         NULL AS passenger_throughput FROM daily
  UNION ALL SELECT flight_date, origin, route, NULL, NULL, NULL, NULL, passenger_throughput FROM hourly)
{" UNION ALL ".join(_slice(*item) for item in _SLICES.items())}"""

AIRPORT_INCIDENTS_SQL = _with(
    """SELECT origin, first_date, last_date, count(*) FILTER (WHERE delay_anomaly_flag) AS anomaly_days,
       count(*) AS route_days, count(DISTINCT CASE WHEN delay_anomaly_flag THEN dest END) AS routes,
       CAST(sum(CASE WHEN delay_anomaly_flag THEN scheduled_flights END) AS BIGINT) AS scheduled_flights,
       CAST(sum(CASE WHEN delay_anomaly_flag THEN cancelled_flights END) AS BIGINT) AS cancelled_flights,
       CAST(sum(CASE WHEN delay_anomaly_flag THEN coalesce(passenger_count, 0) END) AS BIGINT) AS passenger_count,
       first(delay_z_score ORDER BY delay_anomaly_flag DESC, abs(delay_z_score) DESC, delay_z_score DESC) AS peak_z_score
FROM daily JOIN (
  SELECT origin, min(flight_date) AS first_date, max(flight_date) AS last_date FROM (
    SELECT origin, flight_date, flight_date - CAST(row_number() OVER (PARTITION BY origin ORDER BY flight_date) AS INTEGER) AS run
    FROM (SELECT DISTINCT origin, flight_date FROM daily WHERE delay_anomaly_flag AND flight_date IS NOT NULL))
  GROUP BY origin, run) incident USING (origin)
WHERE flight_date BETWEEN first_date AND last_date GROUP BY origin, first_date, last_date"""
)

_READ = {
    "scheduled_dep": _ts("scheduled_dep"), "actual_dep": _ts("actual_dep"), "delay_min": _int("delay_min"), "pax_count": _int("pax_count"),
}

UNREAD_FORMATS_SQL = _with(
    f"""SELECT column_name, regexp_replace(value, '[0-9]', '9', 'g') AS format, count(*) AS lines,
       count(DISTINCT nullif(trim(flight_id, ' '), '')) AS flights, min(value) AS example,
       CAST(min(delivered_at) AS TIMESTAMP) AS first_delivered_at, CAST(max(delivered_at) AS TIMESTAMP) AS last_delivered_at
FROM ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value, flight_id, source_file FROM bronze WHERE {c} IS NOT NULL AND {read} IS NULL" for c, read in _READ.items())})
JOIN feed_files ON source_file = file_name GROUP BY ALL"""
)

_BEST = """row_number() OVER (PARTITION BY {} ORDER BY actual_dep_ts DESC NULLS LAST, delay_min DESC NULLS LAST,
    pax_count DESC NULLS LAST, source_file, raw_origin NULLS LAST, raw_dest NULLS LAST, raw_status NULLS LAST,
    raw_scheduled_dep NULLS LAST) AS place"""
_IN_SILVER = "coalesce(flight_id, '') <> '' AND coalesce(origin, '') <> '' AND coalesce(dest, '') <> ''"
_SAYS = f"struct_pack({', '.join(_SAID)})"

WATERMARK_LOSSES_SQL = _with(
    f""", days AS (SELECT unnest(range(31)) AS d),
lines AS (SELECT c.*, epoch_us(delivered_at) - epoch_us(scheduled_dep_ts) AS late_by FROM cleaned c JOIN feed_files ON source_file = file_name),
reduced AS (SELECT d, flight_id, {_SAYS} AS said FROM (
  SELECT *, {_BEST.format('d, flight_id')} FROM lines, days WHERE late_by IS NULL OR late_by <= d * 86400000000)
  WHERE place = 1 AND {_IN_SILVER}),
whole AS (SELECT d, flight_id, {_SAYS} AS said FROM silver, days),
lost AS (SELECT d, r.said AS now, w.said AS kept FROM reduced r FULL JOIN whole w USING (d, flight_id) WHERE r.said IS DISTINCT FROM w.said),
route_days AS (SELECT d, count(*) AS n FROM (
  SELECT DISTINCT d, CAST(v.scheduled_dep_ts AS DATE), v.origin, v.dest
  FROM (SELECT d, now AS v FROM lost UNION ALL SELECT d, kept FROM lost) WHERE v IS NOT NULL) GROUP BY d)
SELECT CAST(d AS INTEGER) AS watermark_days, (SELECT count(*) FROM lines WHERE late_by > d * 86400000000) AS ignored_lines,
       count(*) FILTER (WHERE now IS NULL AND kept IS NOT NULL) AS missing_flights,
       count(*) FILTER (WHERE now IS NOT NULL AND kept IS NULL) AS extra_flights,
       count(*) FILTER (WHERE now IS NOT NULL AND kept IS NOT NULL) AS outdated_flights,
       coalesce(any_value(n), 0) AS affected_route_days
FROM days LEFT JOIN lost USING (d) LEFT JOIN route_days USING (d) GROUP BY d"""
)

FILE_RETRACTION_SQL = _with(
    f""", remaining AS (SELECT *, {_BEST.format('flight_id')} FROM cleaned
  WHERE source_file NOT IN (SELECT file_name FROM feed_files WHERE feed = 'ops-backup')),
after AS (SELECT * FROM remaining WHERE place = 1 AND {_IN_SILVER})
SELECT flight_id, CASE WHEN a.flight_id IS NULL THEN 'removed' WHEN b.flight_id IS NULL THEN 'restored' ELSE 'replaced' END AS change,
       CASE WHEN a.flight_id IS NULL OR b.flight_id IS NULL THEN [] ELSE [c FOR c IN
         [{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in (*_SAID, "source_file"))}] IF c IS NOT NULL] END AS changed_columns,
       b.source_file AS source_file_before, a.source_file AS source_file_after
FROM silver b FULL JOIN after a USING (flight_id)
WHERE a.flight_id IS NULL OR b.flight_id IS NULL OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in (*_SAID, "source_file"))}"""
)

r"""Reference SQL (DuckDB dialect) for the traffic jobs.

Changelog and recent-average queries are written by their definitions
(correlated subqueries and joins over earlier readings), not by the slot and
block techniques of the Spark jobs, so they check those independently.
DuckDB's JSON reader rejects the ``NaN`` literal, so it is quoted first.
"""

_MSG = r"""
m AS (SELECT DISTINCT ON (topic, msg_partition, msg_offset) * FROM sensor_messages),
p AS (
  SELECT m.*, regexp_replace(msg_value, ':\s*NaN(\s*[,}])', ': "NaN"\1', 'g') AS v FROM m),
q AS (
  SELECT p.*, coalesce(try(json_valid(v)) AND try(json_type(v)) = 'OBJECT', false) AS value_ok FROM p),
f AS (
  SELECT topic AS kafka_topic, msg_partition AS kafka_partition, msg_offset AS kafka_offset,
         coalesce(msg_key, 'no-key') AS key, value_ok, msg_time, msg_value,
         CASE WHEN value_ok THEN json_extract_string(v, '$.record_id') END AS record_id,
         CASE WHEN value_ok THEN json_extract_string(v, '$.atd_device_id') END AS atd_device_id,
         CASE WHEN value_ok THEN json_extract_string(v, '$.read_date') END AS read_date,
         CASE WHEN value_ok THEN json_extract_string(v, '$.intersection_name') END AS intersection_name,
         CASE WHEN value_ok THEN json_extract_string(v, '$.direction') END AS direction,
         CASE WHEN value_ok THEN json_extract_string(v, '$.movement') END AS movement,
         CASE WHEN value_ok THEN json_extract_string(v, '$.volume') END AS s_volume,
         CASE WHEN value_ok THEN json_extract_string(v, '$.speed_average') END AS s_speed,
         CASE WHEN value_ok THEN json_extract_string(v, '$.heavy_vehicle') END AS s_heavy,
         CASE WHEN value_ok THEN json_extract_string(v, '$.year') END AS s_year,
         CASE WHEN value_ok THEN json_extract_string(v, '$.month') END AS s_month,
         CASE WHEN value_ok THEN json_extract_string(v, '$.day') END AS s_day,
         CASE WHEN value_ok THEN json_extract_string(v, '$.hour') END AS s_hour,
         CASE WHEN value_ok THEN json_extract_string(v, '$.minute') END AS s_minute,
         CASE WHEN value_ok THEN json_extract_string(v, '$.day_of_week') END AS s_dow,
         CASE WHEN value_ok THEN json_extract_string(v, '$.sequence_id') END AS s_seq
  FROM q),
d AS (
  SELECT kafka_topic, kafka_partition, kafka_offset, key, value_ok, msg_time, msg_value, record_id, atd_device_id,
         read_date, intersection_name, direction, movement,
         CAST(CASE WHEN isfinite(TRY_CAST(s_volume AS DOUBLE)) THEN trunc(TRY_CAST(s_volume AS DOUBLE)) END AS BIGINT) AS volume,
         TRY_CAST(s_speed AS DOUBLE) AS speed_average,
         CASE WHEN value_ok THEN coalesce(lower(s_heavy) = 'true', false) END AS heavy_vehicle,
         CAST(CASE WHEN isfinite(TRY_CAST(s_year AS DOUBLE)) THEN trunc(TRY_CAST(s_year AS DOUBLE)) END AS INTEGER) AS year,
         CAST(CASE WHEN isfinite(TRY_CAST(s_month AS DOUBLE)) THEN trunc(TRY_CAST(s_month AS DOUBLE)) END AS INTEGER) AS month,
         CAST(CASE WHEN isfinite(TRY_CAST(s_day AS DOUBLE)) THEN trunc(TRY_CAST(s_day AS DOUBLE)) END AS INTEGER) AS day,
         CAST(CASE WHEN isfinite(TRY_CAST(s_hour AS DOUBLE)) THEN trunc(TRY_CAST(s_hour AS DOUBLE)) END AS INTEGER) AS hour,
         CAST(CASE WHEN isfinite(TRY_CAST(s_minute AS DOUBLE)) THEN trunc(TRY_CAST(s_minute AS DOUBLE)) END AS INTEGER) AS minute,
         CAST(CASE WHEN isfinite(TRY_CAST(s_dow AS DOUBLE)) THEN trunc(TRY_CAST(s_dow AS DOUBLE)) END AS INTEGER) AS day_of_week,
         CAST(CASE WHEN isfinite(TRY_CAST(s_seq AS DOUBLE)) THEN trunc(TRY_CAST(s_seq AS DOUBLE)) END AS BIGINT) AS sequence_id
  FROM f)"""

_READINGS = _MSG + r""",
r AS (
  SELECT sequence_id AS seq, atd_device_id AS sensor_id, intersection_name, coalesce(volume, 0) AS volume,
         coalesce(hour, 0) AS hour,
         printf('%d-%02d-%02d', coalesce(year, 0), coalesce(month, 0), coalesce(day, 0)) AS date_key,
         printf('%d-%02d-%02d-%02d', coalesce(year, 0), coalesce(month, 0), coalesce(day, 0), coalesce(hour, 0)) AS hour_key,
         TRY_CAST(replace(replace(read_date, 'T', ' '), 'Z', '') AS TIMESTAMP) AS read_time,
         coalesce(minute, 0) AS minute
  FROM d
  WHERE value_ok AND length(atd_device_id) > 0
    AND regexp_full_match(read_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?')
    AND TRY_CAST(replace(replace(read_date, 'T', ' '), 'Z', '') AS TIMESTAMP) IS NOT NULL)"""


def _round2(num: str, den: str) -> str:
    """num / den to 2 places, ties to even, on the exact integer ratio."""
    n = f"(({num}) * 100)"
    return (f"((({n}) // ({den}) + CASE WHEN 2 * (({n}) % ({den})) > ({den}) OR (2 * (({n}) % ({den})) = ({den}) "
            f"AND (({n}) // ({den})) % 2 = 1) THEN 1 ELSE 0 END) / 100.0)")


_HOURLY = _READINGS + f""",
h AS (
  SELECT sensor_id, hour_key, arg_max(struct_pack(n := intersection_name), seq).n AS intersection_name,
         {_round2('sum(volume)', 'count(*)')} AS hourly_avg_volume,
         sum(volume)::BIGINT AS total_volume, count(*) AS record_count, arg_max(struct_pack(t := read_time), seq).t AS last_read_time
  FROM r GROUP BY sensor_id, hour_key)"""

_AVAIL = _READINGS + f""",
a AS (
  SELECT sensor_id, date_key AS date, {_round2('count(DISTINCT hour) * 100', '96')} AS availability_percentage,
         count(DISTINCT hour) AS received_windows, 96::BIGINT AS total_windows
  FROM r GROUP BY sensor_id, date_key)"""

_PEAK = _READINGS + """,
pk AS (
  SELECT date_key AS date, max(volume) AS peak_volume,
         arg_min(struct_pack(n := intersection_name), (-volume, seq)).n AS peak_intersection,
         arg_min(seq, (-volume, seq)) AS peak_seq
  FROM r WHERE volume > 0 GROUP BY date_key)"""

_RECENT = _READINGS + """,
b AS (SELECT sensor_id, hour_key, min(seq) AS first_seq FROM r GROUP BY sensor_id, hour_key),
br AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY first_seq) AS rk FROM b),
xb AS (
  SELECT x.seq, x.sensor_id, br.hour_key AS bk, br.rk
  FROM r x JOIN br ON br.sensor_id = x.sensor_id AND br.first_seq <= x.seq),
xm AS (SELECT *, max(rk) OVER (PARTITION BY seq) AS m FROM xb),
means AS (
  SELECT l.seq, l.bk, avg(r2.volume) AS mean
  FROM xm l JOIN r r2 ON r2.sensor_id = l.sensor_id AND r2.hour_key = l.bk AND r2.seq <= l.seq
  WHERE l.rk > l.m - 3 GROUP BY l.seq, l.bk),
ra AS (
  SELECT x.*, (SELECT avg(mean) FROM means WHERE means.seq = x.seq) AS recent_average FROM r x),
hv AS (
  SELECT seq, 'HIGH_VOLUME' AS alert_type, sensor_id, intersection_name AS intersection, volume,
         100.0::DOUBLE AS threshold, NULL::DOUBLE AS recent_average, read_time AS alert_time
  FROM r WHERE volume > 100),
vd AS (
  SELECT seq, 'VOLUME_DROP' AS alert_type, sensor_id, intersection_name AS intersection, volume,
         NULL::DOUBLE AS threshold, recent_average, read_time AS alert_time
  FROM ra WHERE recent_average <> 0 AND volume < 0.3 * recent_average),
al AS (SELECT * FROM hv UNION ALL SELECT * FROM vd)"""

DECODE_SENSOR_MESSAGES = "WITH " + _MSG + """
SELECT kafka_topic, kafka_partition, kafka_offset, key, value_ok, record_id, atd_device_id, read_date,
       intersection_name, direction, volume, speed_average, heavy_vehicle, year, month, day, hour, sequence_id
FROM d"""

TRAFFIC_READINGS = "WITH " + _READINGS + """
SELECT seq, sensor_id, intersection_name, volume, hour, date_key, hour_key, read_time FROM r"""

HOURLY_AVERAGE_CHANGELOG = "WITH " + _READINGS + f""",
c AS (
  SELECT seq, sensor_id, hour_key, intersection_name,
         sum(volume) OVER w AS tv, count(*) OVER w AS rc
  FROM r WINDOW w AS (PARTITION BY sensor_id, hour_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, sensor_id, hour_key, intersection_name, {_round2('tv', 'rc')} AS hourly_avg_volume,
       tv::BIGINT AS total_volume, rc AS record_count FROM c"""

DAILY_PEAK = "WITH " + _PEAK + " SELECT date, peak_volume, peak_intersection, peak_seq FROM pk"

DAILY_PEAK_CHANGELOG = "WITH " + _READINGS + """
SELECT seq, date_key AS date, volume AS peak_volume, intersection_name AS peak_intersection FROM r
WHERE volume > 0 AND volume > coalesce((SELECT max(r2.volume) FROM r r2 WHERE r2.date_key = r.date_key AND r2.seq < r.seq), 0)"""

SENSOR_AVAILABILITY = "WITH " + _AVAIL + " SELECT * FROM a"

SENSOR_AVAILABILITY_QUARTER_HOUR = "WITH " + _READINGS + f""",
w AS (SELECT sensor_id, date_key, hour * 4 + minute // 15 AS win FROM r)
SELECT sensor_id, date_key AS date, {_round2('count(DISTINCT win) * 100', '96')} AS availability_percentage,
       count(DISTINCT win) AS received_windows, 96::BIGINT AS total_windows
FROM w GROUP BY sensor_id, date_key"""

AVAILABILITY_CHANGELOG = "WITH " + _READINGS + f""",
c AS (
  SELECT seq, sensor_id, date_key,
         (SELECT count(DISTINCT r2.hour) FROM r r2
          WHERE r2.sensor_id = r.sensor_id AND r2.date_key = r.date_key AND r2.seq <= r.seq) AS n
  FROM r)
SELECT seq, sensor_id, date_key AS date, {_round2('n * 100', '96')} AS availability_percentage,
       n AS received_windows, 96::BIGINT AS total_windows
FROM c WHERE n > 0 AND n % 10 = 0"""

HIGH_VOLUME_ALERTS = "WITH " + _READINGS + """
SELECT seq, 'HIGH_VOLUME' AS alert_type, sensor_id, intersection_name AS intersection, volume,
       100.0::DOUBLE AS threshold, read_time AS alert_time
FROM r WHERE volume > 100"""

RECENT_AVERAGE = "WITH " + _RECENT + " SELECT seq, sensor_id, hour_key, volume, recent_average FROM ra"

VOLUME_DROP_ALERTS = "WITH " + _RECENT + """
SELECT seq, alert_type, sensor_id, intersection, volume, recent_average, alert_time FROM vd"""

TRAFFIC_ALERTS = "WITH " + _RECENT + " SELECT * FROM al"

RETAIN_RECENT_HOURS = "WITH " + _HOURLY + """
SELECT sensor_id, hour_key, intersection_name, hourly_avg_volume, total_volume, record_count, last_read_time
FROM h WHERE last_read_time >= TIMESTAMP '2025-03-29 00:00:00'"""

RUNNING_TOTALS = "WITH " + _MSG + """
SELECT sequence_id, count(*) OVER w AS message_count, sum(coalesce(volume, 0)) OVER w AS total_volume,
       sum(CASE WHEN speed_average IS NULL OR isnan(speed_average) THEN 0 ELSE speed_average END) OVER w
         / count(*) OVER w AS avg_speed,
       sum(coalesce(volume, 0)) OVER w / count(*) OVER w AS volume_per_message
FROM d WHERE value_ok
WINDOW w AS (ORDER BY sequence_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

TRAFFIC_STREAM_METRICS_JOB = "WITH " + _HOURLY + """
SELECT sensor_id, hour_key, intersection_name, hourly_avg_volume, total_volume, record_count FROM h"""

TRAFFIC_METRICS_STORE_JOB = "WITH " + _RECENT + """,
pc AS (
  SELECT date_key AS date FROM r
  WHERE volume > 0 AND volume > coalesce((SELECT max(r2.volume) FROM r r2 WHERE r2.date_key = r.date_key AND r2.seq < r.seq), 0)),
ac AS (
  SELECT date_key AS date,
         (SELECT count(DISTINCT r2.hour) FROM r r2
          WHERE r2.sensor_id = r.sensor_id AND r2.date_key = r.date_key AND r2.seq <= r.seq) AS n
  FROM r)
SELECT 'hourly_averages' AS table_name, date_key AS date, count(*) AS stored_rows FROM r GROUP BY date_key
UNION ALL SELECT 'daily_peaks', date, count(*) FROM pc GROUP BY date
UNION ALL SELECT 'sensor_availability', date, count(*) FROM ac WHERE n > 0 AND n % 10 = 0 GROUP BY date
UNION ALL SELECT 'traffic_alerts', strftime(alert_time, '%Y-%m-%d'), count(*) FROM al GROUP BY 2"""

TRAFFIC_DAILY_REPORT_JOB = "WITH " + _RECENT + f""",
av AS (
  SELECT sensor_id, date_key AS date, {_round2('count(DISTINCT hour) * 100', '96')} AS pct FROM r GROUP BY sensor_id, date_key),
pk AS (
  SELECT date_key AS date, max(volume) AS peak_volume, arg_min(struct_pack(n := intersection_name), (-volume, seq)).n AS peak_intersection
  FROM r WHERE volume > 0 GROUP BY date_key),
ad AS (SELECT strftime(alert_time, '%Y-%m-%d') AS date, count(*) AS n FROM al GROUP BY 1)
SELECT s.date, pk.peak_volume, pk.peak_intersection, s.avg_availability, s.max_availability, s.min_availability,
       coalesce(ad.n, 0) AS alert_count
FROM (SELECT date, avg(pct) AS avg_availability, max(pct) AS max_availability, min(pct) AS min_availability
      FROM av GROUP BY date) s
LEFT JOIN pk USING (date) LEFT JOIN ad USING (date)"""

BUSIEST_HOURS = "WITH " + _HOURLY + """
SELECT date, rank::INTEGER AS rank, sensor_id, hour_key, intersection_name, hourly_avg_volume FROM (
  SELECT *, regexp_replace(hour_key, '-[0-9]{2}$', '') AS date,
         row_number() OVER (PARTITION BY regexp_replace(hour_key, '-[0-9]{2}$', '')
                            ORDER BY hourly_avg_volume DESC, sensor_id, hour_key) AS rank FROM h)
WHERE rank <= 5"""

AVAILABILITY_RANKING = "WITH " + _AVAIL + """
SELECT date, (row_number() OVER (PARTITION BY date ORDER BY availability_percentage DESC, sensor_id))::INTEGER AS rank,
       sensor_id, availability_percentage, received_windows FROM a"""

AVAILABILITY_SUMMARY = "WITH " + _AVAIL + """
SELECT date, avg(availability_percentage) AS avg_availability, max(availability_percentage) AS max_availability,
       min(availability_percentage) AS min_availability, count(*) AS sensors FROM a GROUP BY date"""

RECENT_ALERTS = "WITH " + _RECENT + """
SELECT date, rank::INTEGER AS rank, alert_count, seq, alert_type, sensor_id, volume FROM (
  SELECT CAST(alert_time AS DATE) AS date, count(*) OVER (PARTITION BY CAST(alert_time AS DATE)) AS alert_count,
         row_number() OVER (PARTITION BY CAST(alert_time AS DATE) ORDER BY seq DESC, alert_type DESC) AS rank, *
  FROM al) WHERE rank <= 5"""

HOUR_OF_DAY_PROFILE = "WITH " + _HOURLY + """
SELECT regexp_replace(hour_key, '-[0-9]{2}$', '') AS date, CAST(right(hour_key, 2) AS INTEGER) AS hour_of_day,
       avg(hourly_avg_volume) AS avg_volume, count(*) AS sensors
FROM h GROUP BY 1, 2"""

TOP_INTERSECTIONS_BY_VOLUME = "WITH " + _HOURLY + """
SELECT date, rank::INTEGER AS rank, intersection_name, max_hourly_avg FROM (
  SELECT date, intersection_name, max_hourly_avg,
         row_number() OVER (PARTITION BY date ORDER BY max_hourly_avg DESC, intersection_name) AS rank
  FROM (SELECT regexp_replace(hour_key, '-[0-9]{2}$', '') AS date, intersection_name,
               max(hourly_avg_volume) AS max_hourly_avg
        FROM h WHERE intersection_name IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5"""

VOLUME_HISTOGRAM = "WITH " + _HOURLY + """,
hd AS (SELECT regexp_replace(hour_key, '-[0-9]{2}$', '') AS date, hourly_avg_volume AS v FROM h),
bands AS (SELECT * FROM (VALUES ('0-10', 0, 10), ('11-25', 10, 25), ('26-50', 25, 50), ('51-100', 50, 100),
                                ('100+', 100, NULL)) t(volume_range, lo, hi)),
dates AS (SELECT DISTINCT date FROM hd)
SELECT dates.date, bands.volume_range,
       (SELECT count(*) FROM hd WHERE hd.date = dates.date AND hd.v > bands.lo
          AND (bands.hi IS NULL OR hd.v <= bands.hi)) AS sensor_hours
FROM dates, bands"""

_ARCHIVE = "WITH " + _MSG + ", ar AS (SELECT * FROM d WHERE value_ok)"

TRAFFIC_LIVE_MONITOR_JOB = "WITH " + _MSG + r"""
SELECT sequence_id, atd_device_id, intersection_name,
       CASE WHEN contains(read_date, 'T')
             AND regexp_full_match(read_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?')
             AND TRY_CAST(CASE WHEN regexp_matches(read_date, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN read_date ELSE read_date || 'Z' END AS TIMESTAMPTZ) IS NOT NULL
            THEN strftime(TRY_CAST(CASE WHEN regexp_matches(read_date, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN read_date ELSE read_date || 'Z' END AS TIMESTAMPTZ), '%Y-%m-%d %H:%M:%S')
            ELSE coalesce(read_date, 'N/A') END AS measurement_time,
       printf('%02d:%02d', coalesce(hour, 0), coalesce(minute, 0)) AS time_bin,
       printf('%d/%d/%d', coalesce(month, 0), coalesce(day, 0), coalesce(year, 0)) AS date_text,
       CASE WHEN heavy_vehicle THEN 'Yes' ELSE 'No' END AS heavy,
       CASE WHEN coalesce(day_of_week, 0) BETWEEN 0 AND 6
            THEN ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][coalesce(day_of_week, 0) + 1]
            ELSE 'Day ' || day_of_week END AS day_name
FROM d WHERE value_ok"""

TRAFFIC_ARCHIVE_JOB = _ARCHIVE + """
SELECT record_id, atd_device_id, intersection_name, direction, movement, volume, speed_average, heavy_vehicle,
       read_date, kafka_topic, kafka_partition, kafka_offset FROM ar"""

ARCHIVE_SUMMARY = _ARCHIVE + r"""
SELECT sum(volume)::BIGINT AS total_volume, avg(speed_average) FILTER (WHERE NOT isnan(speed_average)) AS avg_speed,
       count(DISTINCT intersection_name) AS intersections,
       min(t) AS first_time, max(t) AS last_time, count(*) AS data_points
FROM (SELECT *, CASE WHEN regexp_full_match(read_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?')
                     THEN TRY_CAST(replace(replace(read_date, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS t FROM ar)"""

MEASURE_STATS = _ARCHIVE + """
SELECT sum(volume)::BIGINT AS volume_sum, avg(volume) AS volume_mean, max(volume) AS volume_max,
       min(volume) AS volume_min,
       avg(speed_average) FILTER (WHERE NOT isnan(speed_average)) AS speed_mean,
       max(speed_average) FILTER (WHERE NOT isnan(speed_average)) AS speed_max,
       min(speed_average) FILTER (WHERE NOT isnan(speed_average)) AS speed_min
FROM ar"""

TOP_INTERSECTIONS_BY_RECORDS = _ARCHIVE + """
SELECT (row_number() OVER (ORDER BY records DESC, intersection_name))::INTEGER AS rank, intersection_name, records
FROM (SELECT intersection_name, count(*) AS records FROM ar WHERE intersection_name IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5"""

DIRECTION_DISTRIBUTION = _ARCHIVE + """
SELECT direction, count(*) AS records FROM ar WHERE direction IS NOT NULL GROUP BY direction"""

NULL_PROFILE = """
UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM sensor_downloads) ON COLUMNS(*)
INTO NAME column_name VALUE missing_count"""

_CLEAN = r"""
WITH k AS (
  SELECT * FROM sensor_downloads
  WHERE record_id IS NOT NULL AND record_id <> '' AND atd_device_id IS NOT NULL AND atd_device_id <> ''
    AND intersection_name IS NOT NULL AND intersection_name <> ''),
n AS (
  SELECT *,
    CASE WHEN isfinite(TRY_CAST(trim(volume) AS DOUBLE)) THEN TRY_CAST(trim(volume) AS DOUBLE) END AS n_volume,
    CASE WHEN isfinite(TRY_CAST(trim(speed_average) AS DOUBLE)) THEN TRY_CAST(trim(speed_average) AS DOUBLE) END AS n_speed_average,
    CASE WHEN isfinite(TRY_CAST(trim(speed_stddev) AS DOUBLE)) THEN TRY_CAST(trim(speed_stddev) AS DOUBLE) END AS n_speed_stddev,
    CASE WHEN isfinite(TRY_CAST(trim(seconds_in_zone_average) AS DOUBLE)) THEN TRY_CAST(trim(seconds_in_zone_average) AS DOUBLE) END AS n_siza,
    CASE WHEN isfinite(TRY_CAST(trim(seconds_in_zone_stddev) AS DOUBLE)) THEN TRY_CAST(trim(seconds_in_zone_stddev) AS DOUBLE) END AS n_sizs,
    CASE WHEN isfinite(TRY_CAST(trim(month) AS DOUBLE)) THEN TRY_CAST(trim(month) AS DOUBLE) END AS n_month,
    CASE WHEN isfinite(TRY_CAST(trim(day) AS DOUBLE)) THEN TRY_CAST(trim(day) AS DOUBLE) END AS n_day,
    CASE WHEN isfinite(TRY_CAST(trim(year) AS DOUBLE)) THEN TRY_CAST(trim(year) AS DOUBLE) END AS n_year,
    CASE WHEN isfinite(TRY_CAST(trim(hour) AS DOUBLE)) THEN TRY_CAST(trim(hour) AS DOUBLE) END AS n_hour,
    CASE WHEN isfinite(TRY_CAST(trim(minute) AS DOUBLE)) THEN TRY_CAST(trim(minute) AS DOUBLE) END AS n_minute,
    CASE WHEN isfinite(TRY_CAST(trim(day_of_week) AS DOUBLE)) THEN TRY_CAST(trim(day_of_week) AS DOUBLE) END AS n_dow,
    CASE WHEN isfinite(TRY_CAST(trim(bin_duration) AS DOUBLE)) THEN TRY_CAST(trim(bin_duration) AS DOUBLE) END AS n_bin
  FROM k),
c AS (
  SELECT record_id, atd_device_id, read_date, intersection_name, direction, movement,
         coalesce(lower(heavy_vehicle) = 'true', false) AS heavy_vehicle,
         coalesce(CAST(trunc(n_volume) AS BIGINT), 0) AS volume,
         n_speed_average AS speed_average, n_speed_stddev AS speed_stddev,
         n_siza AS seconds_in_zone_average, n_sizs AS seconds_in_zone_stddev,
         coalesce(CAST(trunc(n_month) AS INTEGER), 0) AS month, coalesce(CAST(trunc(n_day) AS INTEGER), 0) AS day,
         coalesce(CAST(trunc(n_year) AS INTEGER), 0) AS year, coalesce(CAST(trunc(n_hour) AS INTEGER), 0) AS hour,
         coalesce(CAST(trunc(n_minute) AS INTEGER), 0) AS minute,
         coalesce(CAST(trunc(n_dow) AS INTEGER), 0) AS day_of_week,
         coalesce(CAST(trunc(n_bin) AS INTEGER), 900) AS bin_duration
  FROM n)"""

TRAFFIC_DOWNLOAD_CLEAN_JOB = _CLEAN + " SELECT * FROM c"

INGEST_SUMMARY = _CLEAN + """
SELECT count(*) AS records, sum(volume)::BIGINT AS total_volume, avg(coalesce(speed_average, 0)) AS avg_speed,
       count(DISTINCT intersection_name) AS intersections FROM c"""

WITH_COORDINATES = r"""
SELECT record_id, location,
  CASE WHEN regexp_full_match(location, 'POINT\s*\(\s*([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s+([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\)')
       THEN TRY_CAST(regexp_extract(location, 'POINT\s*\(\s*([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s+', 1) AS DOUBLE) END AS longitude,
  CASE WHEN regexp_full_match(location, 'POINT\s*\(\s*([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s+([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\)')
       THEN TRY_CAST(regexp_extract(location, '\s([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\)$', 1) AS DOUBLE) END AS latitude
FROM sensor_downloads"""

SEQUENCE_READINGS = _CLEAN + """
SELECT row_number() OVER (ORDER BY read_date NULLS FIRST, record_id NULLS FIRST) AS sequence_id, record_id, read_date,
       coalesce(intersection_name, 'unknown') || '_' || coalesce(direction, 'unknown') AS message_key, volume
FROM c"""


TRAFFIC_INCIDENT_JOB = "WITH " + _RECENT + """,
g AS (
  SELECT *, alert_time > lag(alert_time) OVER (PARTITION BY sensor_id ORDER BY alert_time) + INTERVAL 1 HOUR AS opens FROM al),
i AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY sensor_id ORDER BY alert_time) AS incident FROM g)
SELECT sensor_id, min(alert_time) AS incident_start, max(alert_time) AS incident_end,
       count(*) FILTER (WHERE alert_type = 'HIGH_VOLUME') AS high_volume_alerts,
       count(*) FILTER (WHERE alert_type = 'VOLUME_DROP') AS volume_drop_alerts, max(volume) AS max_volume
FROM i GROUP BY sensor_id, incident"""

UNUSUAL_TRAFFIC_JOB = "WITH " + _HOURLY + """,
c AS (SELECT *, hour_key[-2:] AS hod, CAST(hourly_avg_volume AS DECIMAL(18, 2))::DECIMAL(24, 4) AS v FROM h),
u AS (SELECT sensor_id, hod, median(v) AS usual FROM c GROUP BY ALL),
s AS (SELECT sensor_id, hod, usual, median(abs(v - usual)) AS spread FROM c JOIN u USING (sensor_id, hod) GROUP BY ALL)
SELECT sensor_id, hour_key, hourly_avg_volume, usual::DOUBLE AS usual_volume, spread::DOUBLE AS spread
FROM c JOIN s USING (sensor_id, hod) WHERE spread > 0 AND abs(v - usual) > 5 * spread"""

PEAK_HOUR_REPORT_JOB = "WITH " + _READINGS + """,
qh AS (
  SELECT upper(trim(intersection_name, ' ')) AS intersection, CAST(read_time AS DATE) AS date,
         date_part('hour', read_time) * 4 + date_part('minute', read_time) // 15 AS quarter, sum(volume) AS volume
  FROM r GROUP BY ALL),
w AS (
  SELECT intersection, date, k, sum(volume)::BIGINT AS total, max(volume)::BIGINT AS top
  FROM qh JOIN range(93) t(k) ON quarter BETWEEN k AND k + 3 WHERE intersection <> '' GROUP BY ALL)
SELECT intersection, date, date + to_minutes(15 * k) AS peak_start, total AS peak_volume, total / (4 * top) AS peak_hour_factor
FROM w WHERE total > 0 QUALIFY row_number() OVER (PARTITION BY intersection, date ORDER BY total DESC, k) = 1"""

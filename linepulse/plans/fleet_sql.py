"""DuckDB SQL equivalents of the queries in ``plans.fleet``."""

from linepulse.plans import common_sql as sql
from linepulse.plans.common_sql import ROUTING, TIME_ORDER

_DATE = sql.utc_date("edge_ingest_time")
_HOUR = sql.utc_floor("hour", "edge_ingest_time")

SERIES_CATALOG = f"""
SELECT {ROUTING}, count(*) AS events, count(DISTINCT dev_eui) AS devices,
    min(edge_ingest_time) AS first_seen, max(edge_ingest_time) AS last_seen,
    count(*) FILTER (value_num IS NULL AND value_bool IS NULL) AS without_value,
    count(*) - count(event_time) AS without_event_time, count(*) - count(f_cnt) AS without_counter,
    min(value_num) FILTER (isfinite(value_num)) AS min_value,
    max(value_num) FILTER (isfinite(value_num)) AS max_value
FROM canonical_events GROUP BY ALL"""

QUARTER_HOUR_GRID = """
SELECT dev_eui, metric, grid_time, value_num, edge_ingest_time AS observed_at
FROM (SELECT *, to_timestamp((epoch_us(edge_ingest_time) // 900000000 + unnest(range(6))) * 900)
    AS grid_time
      FROM canonical_events WHERE isfinite(value_num) AND metric <> 'WEIGHT')
WHERE edge_ingest_time <= grid_time AND edge_ingest_time > grid_time - INTERVAL 60 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY dev_eui, metric, grid_time ORDER BY edge_ingest_time DESC, arrival_seq DESC) = 1"""

SUDDEN_JUMPS = f"""
SELECT arrival_seq, dev_eui, metric, edge_ingest_time, value_num,
    avg(value_num) OVER recent AS baseline_mean, stddev_samp(value_num) OVER recent AS baseline_sd,
    (value_num - baseline_mean) / baseline_sd AS z_score
FROM canonical_events WHERE isfinite(value_num)
WINDOW recent AS (PARTITION BY dev_eui, metric ORDER BY {TIME_ORDER}
                  ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 30 AND min(value_num) OVER recent < max(value_num) OVER recent
    AND abs(z_score) > 4"""

SIGNAL_CORRELATIONS = f"""
WITH hourly AS (
    SELECT tenant_id, line_id, device_type || '.' || metric AS signal, {_HOUR} AS hour_start,
        if(min(value_num) = max(value_num), min(value_num), avg(value_num)) AS mean
    FROM canonical_events WHERE isfinite(value_num) GROUP BY ALL)
SELECT tenant_id, line_id, a.signal AS signal_a, b.signal AS signal_b, count(*) AS shared_hours,
    CASE WHEN min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean)
         THEN corr(a.mean, b.mean) END AS correlation
FROM hourly a JOIN hourly b USING (tenant_id, line_id, hour_start)
WHERE a.signal < b.signal GROUP BY ALL HAVING shared_hours >= 12"""

CLIPPED_BASELINES = """
WITH RECURSIVE passes AS (
    SELECT dev_eui, metric, list(value_num) AS remaining, count(*) AS total, 0 AS rounds
    FROM canonical_events WHERE isfinite(value_num) GROUP BY dev_eui, metric
    UNION ALL
    SELECT dev_eui, metric, inliers, total, rounds + 1
    FROM (SELECT *, [x FOR x IN remaining IF abs(x - mean) <= 3 * sd] AS inliers
          FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS sd
                FROM passes WHERE list_min(remaining) < list_max(remaining)))
    WHERE len(inliers) < len(remaining))
SELECT dev_eui, metric, len(remaining) AS kept, total - len(remaining) AS removed, rounds,
    list_avg(remaining) AS mean_value, list_stddev_samp(remaining) AS sd_value
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY dev_eui, metric)"""

_AIR_AGGREGATES = ", ".join(
    f"{agg_func}({column}) FILTER (isfinite({column})) AS {agg_func}_{column}"
    for column in ("temperature", "humidity")
    for agg_func in ("min", "mean", "max")
)

HOURLY_AIR = f"""
SELECT tenant_id, line_id, {_HOUR} AS hour_start, count(*) AS readings,
    count(DISTINCT dev_eui) AS devices, {_AIR_AGGREGATES}, min(battery_mv) AS min_battery_mv
FROM canonical_events WHERE process = 'ENV' GROUP BY ALL"""

EXCURSIONS = f"""
WITH air AS (
    SELECT *, CASE WHEN reading < low THEN 'LOW' WHEN reading > high THEN 'HIGH'
        ELSE 'IN' END AS side
    FROM (SELECT *, 'temperature' AS quantity, temperature AS reading, 18 AS low, 32 AS high
          FROM canonical_events
          UNION ALL SELECT *, 'humidity', humidity, 30, 70 FROM canonical_events)
    WHERE process = 'ENV' AND isfinite(reading))
SELECT quantity, max(arrival_seq) FILTER (opens) AS first_seq, dev_eui, side,
    min(edge_ingest_time) AS started_at,
    lead(started_at) OVER (PARTITION BY dev_eui, quantity ORDER BY run_no) AS ended_at,
    count(*) AS readings, if(side = 'LOW', min(reading), max(reading)) AS peak_value
FROM {sql.runs("air", "dev_eui, quantity", "side")}
GROUP BY dev_eui, quantity, run_no, side QUALIFY side <> 'IN'"""

CLOCK_DRIFT = """
SELECT dev_eui, count(*) FILTER (is_set) AS timed_events,
    count(*) FILTER (NOT is_set) AS unset_events,
    median(offset_s) FILTER (is_set) AS median_offset_s,
    CASE WHEN count(DISTINCT edge_ingest_time) FILTER (is_set) > 1
         THEN regr_slope(offset_s, epoch_us(edge_ingest_time)) FILTER (is_set) * 86400e6
         END AS drift_s_per_day
FROM (SELECT *, (epoch_us(event_time) - epoch_us(edge_ingest_time)) / 1e6 AS offset_s,
          abs(offset_s) <= 86400 AS is_set
      FROM canonical_events WHERE event_time IS NOT NULL)
GROUP BY dev_eui"""

FRAME_LOSS = f"""
SELECT dev_eui, {_DATE} AS event_date, count(*) AS frames, count(*) FILTER (step = 0) AS repeats,
    count(*) FILTER (step < 0) AS restarts,
    coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS lost_frames,
    coalesce(lost_frames / nullif(lost_frames + frames - repeats, 0), 0) AS loss_ratio
FROM (SELECT *, f_cnt::BIGINT - lag(f_cnt)
          OVER (PARTITION BY dev_eui ORDER BY edge_ingest_time, f_cnt, arrival_seq) AS step
      FROM canonical_events WHERE f_cnt IS NOT NULL)
GROUP BY dev_eui, event_date"""

ASSIGNMENT_HISTORY = f"""
WITH placed AS (
    SELECT * FROM canonical_events
    WHERE tenant_id IS NOT NULL AND line_id IS NOT NULL AND device_name IS NOT NULL)
SELECT dev_eui, run_no AS version_no, tenant_id, line_id, device_name,
    min(edge_ingest_time) AS valid_from,
    lead(valid_from) OVER (PARTITION BY dev_eui ORDER BY run_no) AS valid_to, count(*) AS events
FROM {sql.runs("placed", "dev_eui", "[tenant_id, line_id, device_name]")}
GROUP BY dev_eui, run_no, tenant_id, line_id, device_name"""

SWAP_GROUPS = """
WITH RECURSIVE postings AS (
    SELECT DISTINCT dev_eui, [tenant_id, line_id, device_name] AS place FROM canonical_events
    WHERE tenant_id <> '' AND line_id <> '' AND device_name <> ''),
reach AS (
    SELECT DISTINCT dev_eui, dev_eui AS other FROM canonical_events
    UNION
    SELECT reach.dev_eui, b.dev_eui
    FROM reach JOIN postings a ON a.dev_eui = reach.other JOIN postings b ON a.place = b.place)
SELECT reach.dev_eui, min(other) AS group_id, count(DISTINCT other) AS group_devices,
    count(DISTINCT place) AS group_places
FROM reach LEFT JOIN postings ON postings.dev_eui = other GROUP BY reach.dev_eui"""

BATTERY_DRAIN = """
SELECT dev_eui, count(*) AS readings, max(edge_ingest_time) AS last_seen,
    regr_slope(battery_mv, age) AS slope_mv_per_day, regr_intercept(battery_mv, age) AS fitted_mv,
    CASE WHEN fitted_mv <= 2500 THEN 0
         WHEN slope_mv_per_day < 0 THEN (2500 - fitted_mv) / slope_mv_per_day END AS days_left
FROM (SELECT *, (epoch_us(edge_ingest_time) - max(epoch_us(edge_ingest_time))
          OVER (PARTITION BY dev_eui)) / 86400e6 AS age
      FROM canonical_events WHERE battery_mv IS NOT NULL)
GROUP BY dev_eui HAVING min(age) < 0"""

EXACT_DISTINCT_UPLINKS = f"""
SELECT ['TENANT_DAY', 'TENANT', NULL, 'ALL'][grouping(tenant_id, event_date) + 1] AS grain,
    tenant_id, event_date, count(*) AS events, count(DISTINCT dev_eui) AS devices,
    count(DISTINCT (dev_eui, f_cnt)) FILTER (f_cnt IS NOT NULL) AS uplinks
FROM (SELECT *, {_DATE} AS event_date FROM canonical_events)
GROUP BY ROLLUP (tenant_id, event_date)"""

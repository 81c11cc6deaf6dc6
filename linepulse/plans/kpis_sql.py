"""DuckDB SQL equivalents of the queries in ``plans.kpis``."""

from linepulse.plans import common_sql as sql
from linepulse.plans.common_sql import (
    ARRIVAL,
    IN_BAND,
    IS_UNIT,
    IS_WEIGHING,
    KPI_GROUP,
    OUTPUT_AGGREGATES,
)

_WEIGHINGS = sql.weighings("canonical_events")
_LIVE_WEIGHINGS = sql.weighings(sql.TIMED_RECORDS, ARRIVAL)
_DATE = sql.utc_date("edge_ingest_time")
_SERIES = "tenant_id, line_id, kpi_type, kpi_key"
_LATEST_VALUE = (
    "first(value_num ORDER BY snapshot_time DESC, value_num DESC NULLS LAST)"
)

DAILY_KPIS = f"""
SELECT {KPI_GROUP}, {sql.kpi_value()} AS value_num,
    if(kpi_type = 'yield', count(*) FILTER ({IN_BAND}), NULL) AS ok_count,
    if(kpi_type = 'yield', count(*) FILTER (NOT {IN_BAND}), NULL) AS reject_count
FROM {_WEIGHINGS} GROUP BY {KPI_GROUP}"""

LIVE_KPIS = f"""
SELECT {KPI_GROUP}, {sql.kpi_value()} AS value_num
FROM {_LIVE_WEIGHINGS} WHERE NOT {sql.is_late()} GROUP BY {KPI_GROUP}"""

CURRENT_KPIS = f"""
SELECT {_SERIES}, max(snapshot_time) AS snapshot_time, {_LATEST_VALUE} AS value_num
FROM (SELECT {_SERIES}, snapshot_time, value_num FROM kpi_snapshots
      UNION ALL
      SELECT {_SERIES}, snapshot_time, value_num FROM {sql.KPI_RECORDS}
      WHERE decodable AND snapshot_time IS NOT NULL
          AND kpi_type IS NOT NULL AND kpi_key IS NOT NULL)
GROUP BY {_SERIES}"""

REFRESHED_KPIS = f"""
SELECT tenant_id, line_id, window_start, kpi_type,
    if(bool_and(is_new), NULL, {sql.kpi_value("FILTER (NOT is_new)")}) AS old_value,
    {sql.kpi_value()} AS value_num, count(*) FILTER (is_new) AS new_weighings
FROM (SELECT {KPI_GROUP}, value_num, false AS is_new FROM {_WEIGHINGS}
      UNION ALL
      SELECT {KPI_GROUP}, value_num, true FROM {_LIVE_WEIGHINGS})
GROUP BY {KPI_GROUP}"""

CLOSING_VALUES = f"""
SELECT {_SERIES}, {sql.utc_date("snapshot_time")} AS kpi_date, max(snapshot_time) AS snapshot_time,
    {_LATEST_VALUE} AS value_num, count(*) AS snapshots
FROM kpi_snapshots GROUP BY ALL"""

RESTATED_KPIS = f"""
WITH r AS (
    SELECT tenant_id, line_id, {sql.utc_date("snapshot_time")} AS kpi_date, kpi_type,
        {_LATEST_VALUE} AS reported_value
    FROM kpi_snapshots GROUP BY ALL),
a AS (SELECT *, {sql.utc_date("window_start")} AS kpi_date FROM ({DAILY_KPIS}))
SELECT coalesce(r.tenant_id, a.tenant_id) AS tenant_id, coalesce(r.line_id, a.line_id) AS line_id,
    coalesce(r.kpi_date, a.kpi_date) AS kpi_date, coalesce(r.kpi_type, a.kpi_type) AS kpi_type,
    reported_value, coalesce(a.value_num, reported_value) AS value_num,
    CASE WHEN a.value_num IS NULL THEN 'KEPT' WHEN reported_value IS NULL THEN 'INSERTED'
         WHEN a.value_num = reported_value OR abs(a.value_num - reported_value) <= 1e-6
             THEN 'CONFIRMED'
         ELSE 'CORRECTED' END AS merge_action
FROM r FULL JOIN a
    ON {sql.same_line("r", "a")} AND r.kpi_date = a.kpi_date AND r.kpi_type = a.kpi_type"""

RUNNING_KPIS = f"""
SELECT arrival_seq, tenant_id, line_id, window_start, kpi_type, kpi_key,
    {sql.kpi_value("OVER so_far")} AS value_num
FROM {_WEIGHINGS} WINDOW so_far AS (PARTITION BY {KPI_GROUP} ORDER BY arrival_seq)"""

LATE_WEIGHINGS = f"""
SELECT arrival_seq, tenant_id, line_id, device_type, edge_ingest_time, value_num,
    window_end, stream_time
FROM {_WEIGHINGS} WHERE {sql.is_late()}"""

GRACE_PERIOD_IMPACT = f"""
SELECT tenant_id, line_id, window_start, kpi_type, grace_minutes,
    count(*) AS weighings, count(*) FILTER (late) AS late_weighings,
    if(bool_and(late), NULL, {sql.kpi_value("FILTER (NOT late)")}) AS live_value,
    {sql.kpi_value()} AS full_value
FROM (SELECT *, {sql.is_late("grace_minutes")} AS late
      FROM (SELECT *, unnest([2, 60, 1440]) AS grace_minutes FROM {_WEIGHINGS}))
GROUP BY {KPI_GROUP}, grace_minutes"""

OUTPUT_ROLLUP = f"""
SELECT CASE grouping(tenant_id, line_id, kpi_date) WHEN 1 THEN 'LINE' WHEN 2 THEN 'TENANT_DAY'
            WHEN 3 THEN 'TENANT' WHEN 6 THEN 'DAY' ELSE 'ALL' END AS grain,
    tenant_id, line_id, kpi_date, {OUTPUT_AGGREGATES}
FROM (SELECT *, {_DATE} AS kpi_date FROM canonical_events WHERE {IS_WEIGHING})
GROUP BY GROUPING SETS ((tenant_id, line_id), (tenant_id, kpi_date), (tenant_id), (kpi_date), ())
HAVING count(*) > 0"""

OUTPUT_BY_SHIFT = f"""
SELECT tenant_id, line_id, (local_time - INTERVAL 6 HOUR)::DATE AS shift_date,
    CASE WHEN hour(local_time) BETWEEN 6 AND 13 THEN 1
         WHEN hour(local_time) BETWEEN 14 AND 21 THEN 2 ELSE 3 END AS shift_no, {OUTPUT_AGGREGATES}
FROM (SELECT *, timezone('UTC', edge_ingest_time) + INTERVAL 9 HOUR AS local_time
      FROM canonical_events WHERE {IS_WEIGHING})
GROUP BY ALL"""

WORST_LINES = f"""
WITH days AS (
    SELECT {_DATE} AS kpi_date, tenant_id, line_id, count(*) AS units,
        count(*) FILTER (value_num < 13) AS underweight,
        count(*) FILTER (value_num > 15) AS overweight,
        count(*) FILTER ({IN_BAND}) / count(*) AS yield_ratio
    FROM canonical_events
    WHERE {IS_UNIT} AND value_num IS NOT NULL AND tenant_id IS NOT NULL AND line_id IS NOT NULL
    GROUP BY ALL HAVING units >= 20)
SELECT kpi_date,
    (row_number() OVER (PARTITION BY kpi_date ORDER BY yield_ratio, tenant_id, line_id))::INT
        AS yield_rank,
    * EXCLUDE (kpi_date)
FROM days QUALIFY yield_rank <= 5"""

TRAILING_WEEK = f"""
WITH closing AS ({CLOSING_VALUES})
SELECT d.tenant_id, d.line_id, d.kpi_type, d.kpi_key, d.kpi_date, d.value_num,
    max(e.value_num) FILTER (e.kpi_date = d.kpi_date - 1) AS previous_value,
    count(e.kpi_date)::INT AS week_days, avg(e.value_num) AS week_mean
FROM closing d LEFT JOIN closing e
    ON {sql.same_line("d", "e")} AND d.kpi_type = e.kpi_type AND d.kpi_key = e.kpi_key
    AND e.kpi_date BETWEEN d.kpi_date - 7 AND d.kpi_date - 1
GROUP BY ALL"""

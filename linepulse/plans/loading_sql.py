"""DuckDB SQL equivalents of the queries in ``plans.loading``."""

from linepulse.plans import common_sql as sql
from linepulse.plans.common_sql import (
    ARRIVAL,
    CANONICAL,
    CANONICAL_RECORDS,
    KPI_RECORDS,
    POSITION,
    ROUTING,
)

_TARGET = "CASE process WHEN 'ENV' THEN 'sensor_env' WHEN 'QC' THEN 'sensor_scale' ELSE 'machine' END"
_SHARED_COLUMNS = (
    f"target, event_time, edge_ingest_time, {ROUTING}, dev_eui, device_name, source_id"
)

LOADED_ROWS = f"""
WITH parsed AS (SELECT *, {_TARGET} AS target FROM {CANONICAL_RECORDS} WHERE decodable)
SELECT target, event_time, edge_ingest_time, snapshot_time, {ROUTING}, dev_eui, device_name,
    battery_mv, battery_status, temperature, humidity, weight, value_num, value_bool, source_id,
    kpi_type, kpi_key
FROM (
    SELECT {_SHARED_COLUMNS}, temperature, humidity, battery_mv, battery_status
    FROM parsed WHERE target = 'sensor_env'
    UNION ALL BY NAME
    SELECT {_SHARED_COLUMNS}, value_num AS weight FROM parsed WHERE target = 'sensor_scale'
    UNION ALL BY NAME
    SELECT {_SHARED_COLUMNS}, value_num, value_bool FROM parsed WHERE target = 'machine'
    UNION ALL BY NAME
    SELECT 'kpi' AS target, snapshot_time, tenant_id, line_id, kpi_type, kpi_key, value_num
    FROM {KPI_RECORDS} WHERE decodable)"""

DECODED_EVENTS = (
    f"SELECT {POSITION}, {CANONICAL} FROM {CANONICAL_RECORDS} WHERE decodable"
)

UNDECODABLE_MESSAGES = f"""
SELECT {POSITION}, msg_key, msg_value FROM {CANONICAL_RECORDS} WHERE NOT decodable
UNION ALL
SELECT {POSITION}, msg_key, msg_value FROM {KPI_RECORDS} WHERE NOT decodable"""

TABLE_CONTENTS = f"""
SELECT target, {sql.utc_date("edge_ingest_time")} AS event_date, count(*) AS loaded_rows,
    count(*) FILTER (CASE target WHEN 'sensor_env' THEN temperature IS NOT NULL
                                 WHEN 'sensor_scale' THEN value_num IS NOT NULL
                                 ELSE value_num IS NOT NULL OR value_bool IS NOT NULL END)
                                     AS valued_rows,
    count(DISTINCT dev_eui) AS devices,
    min(edge_ingest_time) AS first_time, max(edge_ingest_time) AS last_time
FROM (SELECT *, {_TARGET} AS target FROM canonical_events) GROUP BY ALL"""

MERGED_ARCHIVE = f"""
WITH versions AS (
    SELECT {CANONICAL}, false AS incoming, arrival_seq AS turn FROM canonical_events
    UNION ALL
    SELECT {CANONICAL}, true, row_number() OVER (ORDER BY {ARRIVAL}) FROM {CANONICAL_RECORDS}
    WHERE decodable AND dev_eui IS NOT NULL AND metric IS NOT NULL AND edge_ingest_time IS NOT NULL)
SELECT {CANONICAL},
    CASE WHEN NOT incoming THEN 'KEPT' WHEN bool_and(incoming) OVER same THEN 'INSERTED'
         ELSE 'REPLACED' END AS merge_action
FROM versions
WINDOW same AS (PARTITION BY dev_eui, metric, edge_ingest_time, f_cnt)
QUALIFY row_number() OVER (same ORDER BY incoming DESC, turn DESC) = 1"""

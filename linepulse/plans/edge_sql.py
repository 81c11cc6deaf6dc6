"""DuckDB reference SQL for the queries in ``plans.edge``."""

from linepulse.plans import common_sql as sql
from linepulse.plans.common_sql import KPI_GROUP, ON_RAW_TOPIC, ROUTING

_LOGS = f"(SELECT * REPLACE ({sql.parse_timestamp('received_at')} AS received_at) FROM raw_logs)"
_UPLINKS = sql.uplinks("raw_logs")
_AFTER_EPOCH = "received_at > TIMESTAMPTZ '1970-01-01 00:00:00Z'"
_BY_CUTOFF = "received_at <= TIMESTAMPTZ '2025-03-19 00:00:00Z'"
_ENVELOPES = rf"""
SELECT topic, nullif(regexp_extract(payload, '"devEui"\s*:\s*"([^"]+)"', 1), '') AS msg_key,
    received_at, {ROUTING}, payload
FROM {_LOGS} WHERE topic <> ''"""

BACKFILLED_ENVELOPES = f"{_ENVELOPES} AND {_AFTER_EPOCH} AND {_BY_CUTOFF}"

LIVE_ENVELOPES = f"{_ENVELOPES} AND received_at > TIMESTAMPTZ '2025-03-17 00:00:00Z'"

_SENT = f"""(
    SELECT *, received_at AS edge_ingest_time, false AS bad_envelope FROM {_LOGS}
    WHERE {ON_RAW_TOPIC} AND {_AFTER_EPOCH}
        AND received_at <= TIMESTAMPTZ '2025-03-20 00:00:00Z')"""
_EVENTS = f"""(
    SELECT * REPLACE (stated_number AS value_num)
    FROM {sql.outcomes(sql.uplinks(_SENT), "received_at, source_file, id")}
    WHERE outcome = 'published')"""

KPIS_FROM_LOGS = f"""
SELECT {KPI_GROUP}, {sql.kpi_value()} AS value_num
FROM {sql.weighings(_EVENTS, "id")} GROUP BY {KPI_GROUP}"""

FIRST_PAGES = f"""
SELECT source_file, id,
    (row_number() OVER (PARTITION BY source_file ORDER BY received_at, id))::INT AS page_rank,
    received_at, topic, payload
FROM {_LOGS} WHERE {_AFTER_EPOCH} AND {_BY_CUTOFF} QUALIFY page_rank <= 1000"""

PROGRESS_PER_FILE = f"""
SELECT source_file,
    count(*) FILTER (usable AND {_BY_CUTOFF}) AS sent_rows,
    count(*) FILTER (usable AND NOT {_BY_CUTOFF}) AS pending_rows,
    count(*) FILTER (usable IS NOT TRUE) AS unusable_rows,
    max(received_at) FILTER (usable AND {_BY_CUTOFF}) AS last_sent_at
FROM (SELECT *, {_AFTER_EPOCH} AND topic <> '' AS usable FROM {_LOGS}) GROUP BY source_file"""

ROWS_BEHIND_CURSOR = f"""
SELECT source_file, id, received_at,
    max(received_at) OVER (PARTITION BY source_file ORDER BY id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_time,
    if(received_at = cursor_time, 'TIED', 'BEHIND') AS risk
FROM {_LOGS} QUALIFY received_at <= cursor_time"""

UPLINK_FIELDS = f"""
SELECT source_file, id, if(bad_uplink, 'PARSE_FAILED', NULL) AS error,
    if(bad_uplink, NULL, event_time) AS event_time, if(bad_uplink, NULL, dev_eui) AS dev_eui,
    if(bad_uplink, NULL, device_name) AS device_name, if(bad_uplink, NULL, f_cnt) AS f_cnt,
    if(bad_uplink, NULL, frame_text) AS frame_text
FROM {_UPLINKS}"""

FRAME_READINGS = f"""
SELECT source_file, id, battery_mv, battery_status, temperature, humidity
FROM {_UPLINKS} WHERE frame_text IS NOT NULL"""

METRIC_VALUES = f"""
SELECT source_file, id, metric, coalesce(value_num, stated_number) AS value_num,
    CASE WHEN metric = 'RUNNING' AND stated IN ('true', 'false')
        THEN stated = 'true' END AS value_bool
FROM {_UPLINKS}"""

LINK_QUALITY = f"""
WITH receptions AS (
    SELECT dev_eui, heard ->> 'gatewayId' AS gateway_id, {sql.number("(heard ->> 'rssi')")} AS rssi
    FROM (SELECT dev_eui, unnest(json_extract({sql.as_json("payload")}, '$.rxInfo[*]')) AS heard
          FROM {_UPLINKS} WHERE dev_eui IS NOT NULL))
SELECT dev_eui, gateway_id, count(*) AS receptions,
    count(*) FILTER (rssi < -100) AS weak_receptions,
    min(rssi) AS min_rssi, avg(rssi) AS mean_rssi,
    max(mean_rssi) OVER (PARTITION BY dev_eui) - mean_rssi AS gain_db
FROM receptions WHERE gateway_id IS NOT NULL AND isfinite(rssi) GROUP BY dev_eui, gateway_id"""

PAYLOAD_PATHS = f"""
WITH RECURSIVE nodes AS (
    SELECT source_file, id, device_type, '$' AS json_path, doc::JSON AS node
    FROM (SELECT *, {sql.as_json("payload")} AS doc FROM raw_logs) WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT source_file, nodes.id, device_type,
        json_path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM nodes, json_each(node) child WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
SELECT device_type, json_path,
    CASE WHEN json_type(node) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(node))
         WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
    count(DISTINCT (source_file, id)) AS payloads, count(DISTINCT source_file) AS source_files
FROM nodes WHERE json_path <> '$' GROUP BY ALL"""

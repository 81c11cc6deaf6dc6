"""DuckDB SQL equivalents of the queries in ``plans.monitoring``."""

from linepulse.plans import common_sql as sql
from linepulse.plans.common_sql import IN_BAND, IS_PACK, IS_UNIT, KPI_GROUP, TIME_ORDER

CLOSED_DAYS = f"""
WITH weighings AS {sql.weighings("canonical_events")}
SELECT {KPI_GROUP}, {sql.kpi_value()} AS value_num FROM weighings
WHERE window_end + INTERVAL 2 MINUTE <= (SELECT max(edge_ingest_time) FROM weighings)
GROUP BY {KPI_GROUP}"""

SLIDING_YIELD = f"""
SELECT tenant_id, line_id, to_timestamp(quarter_no * 900) AS window_start,
    to_timestamp(quarter_no * 900 + 3600) AS window_end,
    count(*) AS units, count(*) FILTER ({IN_BAND}) AS ok_count,
    ok_count / units AS yield_ratio, 10 * ok_count < 9 * units AS low_yield
FROM (SELECT *, epoch_us(edge_ingest_time) // 900000000 - unnest(range(4)) AS quarter_no
      FROM canonical_events WHERE {IS_UNIT} AND value_num IS NOT NULL)
GROUP BY tenant_id, line_id, quarter_no"""

PRODUCTION_RUNS = f"""
WITH packs AS (
    SELECT *, coalesce(edge_ingest_time - INTERVAL 30 MINUTE > lag(edge_ingest_time)
        OVER (PARTITION BY tenant_id, line_id ORDER BY {TIME_ORDER}), true) AS opens
    FROM canonical_events WHERE {IS_PACK})
SELECT tenant_id, line_id, min(edge_ingest_time) AS started_at, max(edge_ingest_time) AS ended_at,
    count(*) AS packs, coalesce(sum(value_num), 0) AS total_weight
FROM (SELECT *, sum(opens::INT)
    OVER (PARTITION BY tenant_id, line_id ORDER BY {TIME_ORDER}) AS run_no
      FROM packs)
GROUP BY tenant_id, line_id, run_no"""

REJECTS_WITH_OIL = f"""
SELECT r.arrival_seq AS reject_seq, o.arrival_seq AS oil_seq, r.tenant_id, r.line_id,
    r.edge_ingest_time AS reject_time, r.value_num AS reject_value,
    o.edge_ingest_time AS oil_time, o.value_num AS oil_value
FROM (SELECT * FROM canonical_events WHERE {IS_UNIT} AND (isnan(value_num) OR NOT {IN_BAND})) r
LEFT JOIN (SELECT * FROM canonical_events WHERE metric = 'OIL_TEMP' AND isfinite(value_num)) o
    ON r.tenant_id = o.tenant_id AND r.line_id = o.line_id
    AND o.edge_ingest_time BETWEEN r.edge_ingest_time - INTERVAL 30 MINUTE AND r.edge_ingest_time"""

_IS_LATEST = "row_number() OVER (PARTITION BY dev_eui ORDER BY edge_ingest_time DESC, arrival_seq DESC) = 1"

DEVICE_STATES = f"""
WITH spans AS (
    SELECT dev_eui, min(edge_ingest_time) AS first_seen, max(edge_ingest_time) AS last_seen,
        count(*) AS events
    FROM canonical_events GROUP BY dev_eui),
places AS (
    SELECT dev_eui, tenant_id, line_id, device_name, f_cnt
    FROM canonical_events QUALIFY {_IS_LATEST}),
batteries AS (
    SELECT dev_eui, battery_mv, battery_status, edge_ingest_time AS battery_at
    FROM canonical_events WHERE battery_mv IS NOT NULL QUALIFY {_IS_LATEST})
SELECT * FROM spans JOIN places USING (dev_eui) LEFT JOIN batteries USING (dev_eui)"""

SILENCES = """
WITH sightings AS (
    SELECT DISTINCT dev_eui, edge_ingest_time AS last_seen
    FROM canonical_events WHERE metric <> 'WEIGHT')
SELECT dev_eui, last_seen, last_seen + INTERVAL 2 HOUR AS alert_at,
    lead(last_seen) OVER (PARTITION BY dev_eui ORDER BY last_seen) AS resumed_at
FROM sightings QUALIFY coalesce(resumed_at, max(last_seen) OVER ()) > alert_at"""

_LOW_BATTERIES = sql.throttled(
    "(SELECT * FROM canonical_events WHERE battery_status IN ('LOW', 'ULTRA_LOW'))",
    keys="dev_eui, battery_status",
    order="arrival_seq",
    clock="epoch_us(edge_ingest_time)",
    hold=86_400_000_000,
)

BATTERY_ALERTS = f"""
SELECT arrival_seq, dev_eui, battery_status, battery_mv, edge_ingest_time, tenant_id, line_id
FROM {_LOW_BATTERIES} WHERE accepted"""

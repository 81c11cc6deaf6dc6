"""DuckDB SQL equivalents of the queries in ``plans.parser``."""

from linepulse.plans import common_sql as sql
from linepulse.plans.common_sql import (
    ARRIVAL,
    CANONICAL,
    KPI_GROUP,
    ON_RAW_TOPIC,
    POSITION,
    ROUTING,
)

_ENVELOPES = sql.envelopes(f"(SELECT * FROM raw_messages WHERE {ON_RAW_TOPIC})")
_OUTCOMES = sql.outcomes(sql.uplinks(_ENVELOPES), ARRIVAL)
_PARSED_DEAD_LETTERS = sql.uplinks(
    sql.envelopes("(SELECT *, raw AS msg_value FROM dead_letters)")
)

PUBLISHED_EVENTS = f"SELECT {POSITION}, msg_key, {CANONICAL} FROM {_OUTCOMES} WHERE outcome = 'published'"

_EVENTS_WITH_WEIGHTS = f"(SELECT * REPLACE (stated_number AS value_num) FROM {_OUTCOMES} WHERE outcome = 'published')"

LIVE_KPIS_FROM_MESSAGES = f"""
SELECT {KPI_GROUP}, {sql.kpi_value()} AS value_num
FROM {sql.weighings(_EVENTS_WITH_WEIGHTS, ARRIVAL)} WHERE NOT {sql.is_late()} GROUP BY {KPI_GROUP}"""

_ENVELOPE_COLUMNS = ", ".join(
    f"if(bad_envelope, NULL, {name}) AS {name}"
    for name in f"{ROUTING}, payload".split(", ")
)

ENVELOPE_FIELDS = f"""
SELECT {POSITION}, if(bad_envelope, 'PARSE_FAILED', NULL) AS error, edge_ingest_time,
    {sql.utc_floor("millisecond", "coalesce(edge_ingest_time, msg_time)")} AS stream_time,
    {_ENVELOPE_COLUMNS}
FROM {_ENVELOPES}"""

RETRANSMISSION_DECISIONS = f"""
SELECT {POSITION}, dev_eui, f_cnt, edge_ingest_time, anchor_time, accepted
FROM {_OUTCOMES} WHERE counted"""

LOST_READINGS = f"""
SELECT {POSITION}, dev_eui, f_cnt, metric, edge_ingest_time,
    anchor_metric AS accepted_metric, anchor_time AS accepted_time
FROM {_OUTCOMES}
WHERE outcome = 'duplicates' AND metric IS NOT NULL AND metric IS DISTINCT FROM anchor_metric"""

STUCK_COUNTERS = f"""
SELECT dev_eui, f_cnt, count(*) AS dropped_messages,
    count(DISTINCT event_time) + count(DISTINCT [frame_text, stated]) FILTER (event_time IS NULL)
        AS dropped_readings,
    min(edge_ingest_time) AS first_drop_at, max(edge_ingest_time) AS last_drop_at
FROM {_OUTCOMES}
WHERE outcome = 'duplicates' AND coalesce(event_time <> anchor_row.event_time,
    [frame_text, stated] IS DISTINCT FROM [anchor_row.frame_text, anchor_row.stated])
GROUP BY ALL"""

OUTCOMES_PER_SENDER = f"""
SELECT topic, m.msg_key, {sql.utc_date("m.msg_time")} AS event_date, count(*) AS messages,
    count(*) FILTER (outcome IS NULL) AS ignored,
    count(*) FILTER (outcome = 'parse_failed') AS parse_failed,
    count(*) FILTER (outcome = 'duplicates') AS duplicates,
    count(*) FILTER (outcome = 'null_events') AS null_events,
    count(*) FILTER (outcome = 'published') AS published
FROM raw_messages m LEFT JOIN {_OUTCOMES} USING ({POSITION}) GROUP BY ALL"""

DELIVERY_DELAYS = f"""
WITH delays AS (
    SELECT tenant_id, topic, {sql.utc_date("edge_ingest_time")} AS event_date,
        list_sort(list(epoch_us(msg_time) // 1000 - epoch_us(edge_ingest_time) // 1000)) AS sorted,
        count(*) AS messages
    FROM {_ENVELOPES} WHERE edge_ingest_time IS NOT NULL GROUP BY ALL)
SELECT tenant_id, topic, event_date, messages,
    sorted[(50 * messages + 99) // 100] AS p50_ms, sorted[(95 * messages + 99) // 100] AS p95_ms,
    sorted[(99 * messages + 99) // 100] AS p99_ms, sorted[-1] AS max_ms,
    len([delay FOR delay IN sorted IF delay > 120000]) AS over_grace
FROM delays"""

DEAD_LETTERS = f"""
SELECT {POSITION}, msg_key, if(failed, 'PARSE_FAILED', 'NULL_EVENT') AS reason,
    if(failed, coalesce(msg_value, 'null'), NULL) AS raw
FROM {_OUTCOMES} WHERE outcome IN ('parse_failed', 'null_events')"""

RECOVERED_EVENTS = f"""
WITH repaired AS (
    SELECT * REPLACE (
        coalesce(edge_ingest_time, {sql.parse_timestamp("received_text || 'Z'")}) AS edge_ingest_time,
        coalesce(event_time, {sql.parse_timestamp("time_text || 'Z'")}) AS event_time)
    FROM {_PARSED_DEAD_LETTERS} WHERE reason = 'PARSE_FAILED')
SELECT raw, count(*) AS letters, {CANONICAL} FROM repaired
WHERE edge_ingest_time IS NOT NULL AND dev_eui IS NOT NULL AND metric IS NOT NULL GROUP BY ALL"""

DEAD_LETTER_CAUSES = f"""
SELECT {sql.utc_date("occurred_at")} AS event_date, reason,
    CASE WHEN raw IS NULL THEN 'NO_TEXT'
         WHEN raw = 'null' THEN 'NULL_MESSAGE'
         WHEN {sql.is_invalid_json("raw")} THEN 'BAD_ENVELOPE'
         WHEN {sql.is_invalid_timestamp("received_text")} THEN 'BAD_RECEIVED_AT'
         WHEN {sql.is_invalid_json("payload")} THEN 'BAD_PAYLOAD'
         WHEN {sql.is_invalid_timestamp("time_text")} THEN 'BAD_EVENT_TIME'
         ELSE 'OTHER' END AS cause,
    count(*) AS letters, count(DISTINCT msg_key) AS devices,
    min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM {_PARSED_DEAD_LETTERS} GROUP BY ALL"""

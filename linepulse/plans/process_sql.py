"""DuckDB SQL equivalents of the ``plans.process`` results."""

from linepulse.plans import common_sql as sql
from linepulse.plans.common_sql import (
    IN_BAND,
    IS_PACK,
    IS_UNIT,
    IS_WEIGHING,
    OUTPUT_AGGREGATES,
    TIME_ORDER,
)

_DATE = sql.utc_date("edge_ingest_time")
_UNITS = f"(SELECT *, value_num AS weight FROM canonical_events WHERE {IS_UNIT} AND isfinite(value_num))"
_STATES = "(SELECT * FROM canonical_events WHERE metric = 'RUNNING' AND value_bool IS NOT NULL)"

PROCESS_CAPABILITY = f"""
SELECT tenant_id, line_id, {_DATE} AS kpi_date, count(*) AS units,
    avg(weight) AS mean_weight, stddev_samp(weight) AS sd_weight,
    CASE WHEN min(weight) < max(weight) THEN 2 / (6 * sd_weight) END AS cp,
    CASE WHEN min(weight) < max(weight)
         THEN least(15 - mean_weight, mean_weight - 13) / (3 * sd_weight) END AS cpk
FROM {_UNITS} GROUP BY tenant_id, line_id, kpi_date"""

SMOOTHED_WEIGHTS = f"""
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT arrival_seq, dev_eui, edge_ingest_time, weight,
        row_number() OVER (PARTITION BY dev_eui ORDER BY {TIME_ORDER}) AS turn
    FROM {_UNITS}),
chart AS (
    SELECT DISTINCT dev_eui, 0::BIGINT AS turn, 14::DOUBLE AS smoothed FROM turns
    UNION ALL
    SELECT t.dev_eui, t.turn, 0.2 * weight + 0.8 * smoothed
    FROM chart JOIN turns t ON t.dev_eui = chart.dev_eui AND t.turn = chart.turn + 1)
SELECT arrival_seq, dev_eui, edge_ingest_time, weight, smoothed
FROM turns JOIN chart USING (dev_eui, turn)"""


def _split_segments(weights_sql: str) -> str:
    """Build a subquery that applies one round of binary segmentation to each ``segment``."""
    return f"""(
    WITH cuts AS (
        SELECT *, count(*) OVER head AS turn,
            least(count(*) OVER head, count(*) OVER tail) >= 30 AS allowed,
            round(var_pop(weight) OVER head * count(*) OVER head
                + var_pop(weight) OVER tail * count(*) OVER tail, 9) AS cost,
            abs(avg(weight) OVER head - avg(weight) OVER tail) AS gap
        FROM {weights_sql}
        WINDOW ordered AS (PARTITION BY dev_eui, segment ORDER BY {TIME_ORDER}),
            head AS (ordered ROWS UNBOUNDED PRECEDING),
            tail AS (ordered ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
    SELECT dev_eui, {TIME_ORDER}, weight,
        2 * segment + coalesce(best.gap > 0.25 AND turn > best.turn, false)::INT AS segment
    FROM (SELECT *, min({{'cost': cost, 'turn': turn, 'gap': gap}}) FILTER (allowed)
              OVER (PARTITION BY dev_eui, segment) AS best
          FROM cuts))"""


WEIGHT_SEGMENTS = f"""
SELECT dev_eui, (row_number() OVER (PARTITION BY dev_eui ORDER BY segment))::INT AS segment_no,
    min(edge_ingest_time) AS started_at, max(edge_ingest_time) AS ended_at,
    count(*) AS weighings, avg(weight) AS mean_weight
FROM {_split_segments(_split_segments(_split_segments(f"(SELECT *, 0 AS segment FROM {_UNITS})")))}
GROUP BY dev_eui, segment"""

STATE_INTERVALS = f"""
SELECT dev_eui, run_no AS interval_no, max(tenant_id) FILTER (opens) AS tenant_id,
    max(line_id) FILTER (opens) AS line_id, max(device_type) FILTER (opens) AS device_type,
    value_bool AS running, min(edge_ingest_time) AS started_at,
    lead(started_at) OVER (PARTITION BY dev_eui ORDER BY run_no) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s, count(*) AS readings
FROM {sql.runs(_STATES, "dev_eui", "value_bool")} GROUP BY dev_eui, run_no, value_bool"""

_HELD_STATES = f"""(
    SELECT *,
        lead(edge_ingest_time) OVER (PARTITION BY dev_eui ORDER BY {TIME_ORDER}) AS next_report,
        least(next_report, edge_ingest_time + INTERVAL 60 MINUTE) AS held_until
    FROM {_STATES})"""

RELIABILITY = f"""
WITH run AS (
    SELECT dev_eui, sum((epoch_us(held_until) - epoch_us(edge_ingest_time)) * value_bool::INT)
        / 3600e6 AS running_hours
    FROM {_HELD_STATES} WHERE next_report IS NOT NULL GROUP BY dev_eui)
SELECT dev_eui, running_hours, count(*) FILTER (duration_s >= 14400) AS planned_stops,
    count(*) FILTER (duration_s < 14400) AS failures,
    avg(duration_s / 3600) FILTER (duration_s < 14400) AS mttr_hours,
    running_hours / nullif(failures, 0) AS mtbf_hours
FROM run LEFT JOIN (SELECT * FROM ({STATE_INTERVALS}) WHERE NOT running) USING (dev_eui)
GROUP BY dev_eui, running_hours"""

SHIFT_EFFECTIVENESS = f"""
WITH entries AS MATERIALIZED (
    SELECT * FROM shift_calendar
    WHERE kind IN ('SHIFT', 'PLANNED_STOP') AND tenant_id IS NOT NULL AND line_id IS NOT NULL
        AND ends_at > starts_at),
spans AS MATERIALIZED (
    SELECT tenant_id, line_id, kind, starts_at, ends_at FROM entries
    UNION ALL
    SELECT tenant_id, line_id, if(value_bool, 'ON', 'OFF'), edge_ingest_time, held_until
    FROM {_HELD_STATES}),
moments AS (
    SELECT *, lead(since) OVER (PARTITION BY tenant_id, line_id ORDER BY since) AS until
    FROM (SELECT DISTINCT tenant_id, line_id, unnest([starts_at, ends_at]) AS since FROM spans)),
planned AS MATERIALIZED (
    SELECT m.*, (epoch_us(until) - epoch_us(since)) / 1e6 AS seconds,
        bool_or(kind IN ('ON', 'OFF')) AS observed, bool_or(kind = 'OFF') AS stopped
    FROM moments m JOIN spans s ON m.tenant_id = s.tenant_id AND m.line_id = s.line_id
        AND since >= starts_at AND since < ends_at
    GROUP BY ALL HAVING bool_or(kind = 'SHIFT') AND NOT bool_or(kind = 'PLANNED_STOP')),
worked AS (
    SELECT p.*, count(*) FILTER ({IS_PACK}) AS n_packs,
        count(value_num) FILTER ({IS_UNIT}) AS n_units,
        count(*) FILTER ({IS_UNIT} AND {IN_BAND}) AS n_ok
    FROM planned p LEFT JOIN (SELECT * FROM canonical_events WHERE {IS_WEIGHING}) w
        ON p.tenant_id = w.tenant_id AND p.line_id = w.line_id
        AND edge_ingest_time >= since AND edge_ingest_time < until
    GROUP BY ALL),
totals AS (
    SELECT entry_id, e.tenant_id, e.line_id, starts_at, ends_at, ideal_cycle_s,
        coalesce(sum(seconds), 0) AS planned_s,
        coalesce(sum(seconds) FILTER (observed), 0) AS observed_s,
        coalesce(sum(seconds) FILTER (observed AND NOT stopped), 0) AS running_s,
        coalesce(sum(n_packs), 0)::BIGINT AS packs, coalesce(sum(n_units), 0)::BIGINT AS units,
        coalesce(sum(n_ok), 0)::BIGINT AS ok_count
    FROM entries e LEFT JOIN worked w ON e.tenant_id = w.tenant_id AND e.line_id = w.line_id
        AND since >= starts_at AND since < ends_at
    WHERE kind = 'SHIFT' GROUP BY ALL)
SELECT * EXCLUDE (ideal_cycle_s), running_s / nullif(planned_s, 0) AS availability,
    CASE WHEN ideal_cycle_s > 0 THEN packs * ideal_cycle_s / nullif(running_s, 0) END
        AS performance,
    ok_count / nullif(units, 0) AS quality, availability * performance * quality AS oee
FROM totals"""

OUTPUT_PER_INTERVAL = f"""
WITH i AS (
    SELECT dev_eui, interval_no, tenant_id, line_id, running, started_at, ended_at
    FROM ({STATE_INTERVALS}) WHERE device_type = 'FRYER')
SELECT i.*, {OUTPUT_AGGREGATES}
FROM i LEFT JOIN (SELECT * FROM canonical_events WHERE {IS_WEIGHING}) w
    ON i.tenant_id = w.tenant_id AND i.line_id = w.line_id
    AND edge_ingest_time >= started_at AND edge_ingest_time < coalesce(ended_at, 'infinity')
GROUP BY ALL"""


def _latest_reading(predicate: str, value_col: str) -> str:
    """Build an as-of join of each unit weighing to the latest reading matching ``predicate``."""
    return f"""(
    SELECT w.arrival_seq, r.{value_col} AS reading, r.edge_ingest_time AS read_at
    FROM units w JOIN (SELECT * FROM canonical_events WHERE {predicate} AND isfinite({value_col})) r
        ON w.tenant_id = r.tenant_id AND w.line_id = r.line_id
        AND r.edge_ingest_time
            BETWEEN w.edge_ingest_time - INTERVAL 60 MINUTE AND w.edge_ingest_time
    QUALIFY row_number() OVER (
        PARTITION BY w.arrival_seq ORDER BY r.edge_ingest_time DESC, r.arrival_seq DESC) = 1)"""


TRACED_CONDITIONS = f"""
WITH units AS (SELECT * FROM canonical_events WHERE {IS_UNIT})
SELECT arrival_seq, tenant_id, line_id, edge_ingest_time, value_num AS weight,
    oil.reading AS oil_temp, oil.read_at AS oil_time,
    air.reading AS humidity, air.read_at AS humidity_time
FROM units
LEFT JOIN {_latest_reading("metric = 'OIL_TEMP'", "value_num")} oil USING (arrival_seq)
LEFT JOIN {_latest_reading("process = 'ENV'", "humidity")} air USING (arrival_seq)"""

DAILY_SCORECARD = f"""
WITH held AS (
    SELECT arrival_seq, (epoch_us(least(
        lead(edge_ingest_time) OVER (PARTITION BY dev_eui ORDER BY {TIME_ORDER}),
        edge_ingest_time + INTERVAL 60 MINUTE,
        {sql.utc_floor("day", "edge_ingest_time")} + INTERVAL 24 HOUR
    )) - epoch_us(edge_ingest_time)) / 1e6 AS held_s
    FROM {_STATES})
SELECT tenant_id, line_id, {_DATE} AS kpi_date,
    sum(coalesce(value_num, 0)) FILTER ({IS_PACK}) AS total_weight,
    CASE WHEN bool_or({IS_UNIT})
         THEN coalesce(avg(({IN_BAND})::INT) FILTER ({IS_UNIT}), 0) END AS yield_ratio,
    coalesce(sum(held_s), 0) AS observed_s,
    coalesce(sum(held_s) FILTER (value_bool), 0) AS running_s,
    running_s / nullif(observed_s, 0) AS availability,
    avg(temperature) FILTER (process = 'ENV' AND isfinite(temperature)) AS mean_temperature
FROM canonical_events LEFT JOIN held USING (arrival_seq) GROUP BY tenant_id, line_id, kpi_date"""

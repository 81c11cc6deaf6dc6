"""DuckDB SQL for the formats and rules that several queries share.

The SQL favors readability over scalability: it uses unsplit windows, recursion and direct joins.
"""

ROUTING = "tenant_id, line_id, process, device_type, metric"
POSITION = "topic, msg_partition, msg_offset"
ARRIVAL = f"msg_time, {POSITION}"
CANONICAL = (
    "event_time, edge_ingest_time, tenant_id, line_id, process, dev_eui, device_type, metric, "
    "device_name, value_num, value_bool, f_cnt, battery_mv, battery_status, temperature, "
    "humidity, source_id"
)
TIME_ORDER = "edge_ingest_time, arrival_seq"

ON_RAW_TOPIC = "topic IN ('sensor.env.raw', 'sensor.scale.raw', 'machine.raw')"
IS_PACK = "metric = 'WEIGHT' AND device_type = 'PACK_SCALE'"
IS_UNIT = "metric = 'WEIGHT' AND device_type = 'UNIT_SCALE'"
IS_WEIGHING = "metric = 'WEIGHT' AND device_type IN ('PACK_SCALE', 'UNIT_SCALE')"
IN_BAND = "value_num BETWEEN 13 AND 15"

KPI_GROUP = "tenant_id, line_id, window_start, window_end, kpi_type, kpi_key"
OUTPUT_AGGREGATES = f"""
    coalesce(sum(value_num) FILTER ({IS_PACK}), 0) AS total_weight,
    count(*) FILTER ({IS_UNIT} AND {IN_BAND}) AS ok_count,
    count(*) FILTER ({IS_UNIT} AND NOT {IN_BAND}) AS reject_count,
    coalesce(avg(({IN_BAND})::INT) FILTER ({IS_UNIT}), 0) AS yield_ratio"""

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)"
)
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_BASE64_PATTERN = "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}(==)?|[A-Za-z0-9+/]{3}=?)?"


def parse_timestamp(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(upper({text}), '{_TIMESTAMP_PATTERN}') THEN "
        rf"try_cast(regexp_replace(upper({text}), '(\.\d{{6}})\d+', '\1') AS TIMESTAMPTZ) END"
    )


def is_invalid_timestamp(text: str) -> str:
    return f"(coalesce({text}, '') <> '' AND {parse_timestamp(text)} IS NULL)"


def is_invalid_json(text: str) -> str:
    return rf"coalesce(NOT json_valid({text}) AND NOT regexp_full_match({text}, '[ \t\r\n]*'), false)"


def as_json(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN {text} END"


def number(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}') THEN try_cast({text} AS DOUBLE) END"


def utc_date(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})::DATE"


def utc_floor(unit: str, timestamp: str) -> str:
    return f"timezone('UTC', date_trunc('{unit}', timezone('UTC', {timestamp})))"


def same_line(left: str, right: str) -> str:
    """Build a null-safe join condition on ``tenant_id`` and ``line_id``."""
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}"
        for key in ("tenant_id", "line_id")
    )


def envelopes(messages: str) -> str:
    field_exprs = ", ".join(
        f"doc ->> '$.{name}' AS {name}" for name in f"{ROUTING}, payload".split(", ")
    )
    return f"""(
    SELECT *, {parse_timestamp("received_text")} AS edge_ingest_time,
        msg_value IS NULL OR {is_invalid_json("msg_value")} OR {is_invalid_timestamp("received_text")}
            AS bad_envelope
    FROM (SELECT * EXCLUDE (doc), doc ->> '$.received_at' AS received_text, {field_exprs}
          FROM (SELECT *, {as_json("msg_value")} AS doc FROM {messages})))"""


def uplinks(relation: str) -> str:
    """Add parsed uplink and decoded frame fields to a relation with ``payload`` and ``metric``."""
    return f"""(
    WITH members AS (
        SELECT * EXCLUDE (doc),
            doc ->> if(json_exists(doc, '$.eventTime'), '$.eventTime', '$.time') AS time_text,
            doc ->> '$.deviceInfo.devEui' AS dev_eui,
            doc ->> '$.deviceInfo.deviceName' AS device_name,
            CASE WHEN json_exists(doc, '$.fCnt') THEN coalesce(
                trunc({number("(doc ->> '$.fCnt')")})::INT,
                ((doc -> '$.fCnt')::VARCHAR = 'true')::INT, 0) END AS f_cnt,
            doc ->> '$.data' AS frame_text,
            doc ->> '$.object.value' AS stated
        FROM (SELECT *, {as_json("payload")} AS doc FROM {relation})),
    bytes AS (
        SELECT *, CASE WHEN regexp_full_match(frame_text, '{_BASE64_PATTERN}')
                        AND length(rtrim(frame_text, '=')) >= 8
                       THEN hex(from_base64(frame_text[:8])) END AS digits
        FROM members),
    frames AS (
        SELECT *, ('0x' || digits[1:4])::INT % 16384 AS battery_mv,
            ['ULTRA_LOW', 'LOW', 'OK', 'GOOD'][('0x' || digits[1:4])::INT // 16384 + 1]
                AS battery_status,
            ((('0x' || digits[5:8])::INT + 32768) % 65536 - 32768) / 100 AS temperature,
            ('0x' || digits[9:12])::INT / 10 AS humidity
        FROM bytes)
    SELECT *, {parse_timestamp("time_text")} AS event_time,
        {is_invalid_json("payload")} OR {is_invalid_timestamp("time_text")} AS bad_uplink,
        CASE metric WHEN 'TEMP' THEN temperature WHEN 'HUMIDITY' THEN humidity
                    WHEN 'BATTERY_MV' THEN battery_mv END AS value_num,
        NULL::BOOLEAN AS value_bool,
        CASE WHEN metric IN ('WEIGHT', 'OIL_TEMP') AND isfinite({number("stated")})
             THEN {number("stated")} END AS stated_number,
        array_to_string([coalesce(part, 'UNKNOWN') FOR part IN [{ROUTING}]], '.') AS source_id
    FROM frames)"""


def throttled(relation: str, keys: str, order: str, clock: str, hold: int) -> str:
    """Throttle rows sequentially, adding ``accepted`` and the anchor's time, metric and row."""
    return f"""(
    WITH RECURSIVE turns AS MATERIALIZED (
        SELECT *, {clock} AS clock, dense_rank() OVER (ORDER BY {keys}) AS series,
            row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS turn
        FROM {relation}),
    walk AS (
        SELECT series, turn, true AS accepted, NULL::BIGINT AS anchor, clock AS held
        FROM turns WHERE turn = 1
        UNION ALL
        SELECT t.series, t.turn, t.clock - held > {hold}, if(accepted, walk.turn, anchor),
            if(t.clock - held > {hold}, t.clock, held)
        FROM walk JOIN turns t ON t.series = walk.series AND t.turn = walk.turn + 1)
    SELECT t.*, accepted, a.edge_ingest_time AS anchor_time, a.metric AS anchor_metric,
        a AS anchor_row
    FROM turns t JOIN walk USING (series, turn)
    LEFT JOIN turns a ON a.series = t.series AND a.turn = walk.anchor)"""


def outcomes(parsed: str, order: str) -> str:
    """Label each parsed message with its ``outcome`` under the parser's rules."""
    dedup_candidates = "(SELECT * FROM checked WHERE counted)"
    ingest_time_ms = "floor(epoch_us(edge_ingest_time) / 1000)"
    return f"""(
    WITH checked AS MATERIALIZED (
        SELECT *, bad_envelope OR bad_uplink AS failed,
            NOT failed AND dev_eui IS NOT NULL AND f_cnt IS NOT NULL
                AND edge_ingest_time IS NOT NULL AS counted
        FROM {parsed})
    SELECT *, CASE WHEN failed THEN 'parse_failed' WHEN NOT accepted THEN 'duplicates'
                   WHEN edge_ingest_time IS NULL OR dev_eui IS NULL OR metric IS NULL
                       THEN 'null_events'
                   ELSE 'published' END AS outcome
    FROM (SELECT * FROM {throttled(dedup_candidates, "dev_eui, f_cnt", order, ingest_time_ms, 1_800_000)}
          UNION ALL BY NAME SELECT * FROM checked WHERE NOT counted))"""


def runs(events: str, keys: str, state: str) -> str:
    """Add ``run_no``, numbering each key's runs of consecutive equal ``state`` in time order."""
    return f"""(
    SELECT *, (sum(opens::INT) OVER (PARTITION BY {keys} ORDER BY {TIME_ORDER}))::BIGINT AS run_no
    FROM (SELECT *, {state} IS DISTINCT FROM lag({state})
              OVER (PARTITION BY {keys} ORDER BY {TIME_ORDER}) AS opens
          FROM {events}))"""


def weighings(events: str, order: str = "arrival_seq") -> str:
    return f"""(
    SELECT *, {utc_floor("day", "edge_ingest_time")} AS window_start,
        window_start + INTERVAL 24 HOUR AS window_end,
        if(device_type = 'PACK_SCALE', 'production', 'yield') AS kpi_type,
        if(device_type = 'PACK_SCALE', 'total_weight', 'yield_ratio') AS kpi_key,
        max(edge_ingest_time) OVER (PARTITION BY tenant_id, line_id, device_type ORDER BY {order}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM {events} WHERE {IS_WEIGHING})"""


def is_late(grace_minutes: str = "2") -> str:
    return f"coalesce(stream_time >= window_end + to_minutes({grace_minutes}), false)"


def kpi_value(clause: str = "") -> str:
    """Build the KPI aggregate expression; ``clause`` is an optional FILTER or OVER clause."""
    total_weight = f"sum(value_num) {clause}"
    yield_ratio = f"avg(({IN_BAND})::INT) {clause}"
    return f"coalesce(if(kpi_type = 'production', {total_weight}, {yield_ratio}), 0)"


def records(topic: str, fields: dict[str, str]) -> str:
    """Decode a topic's messages into typed ``fields`` and add a ``decodable`` flag."""
    field_exprs = []
    checks = ["coalesce(json_type(doc) = 'OBJECT', false)"]
    for name, sql_type in fields.items():
        json_key = name[0] + name.title().replace("_", "")[1:]
        text = f"(doc ->> '$.{json_key}')"
        value = (
            parse_timestamp(text)
            if sql_type == "TIMESTAMPTZ"
            else f"try_cast({text} AS {sql_type})"
        )
        field_exprs.append(f"{value} AS {name}")
        is_missing = (
            f"coalesce({text}, '') = ''"
            if sql_type == "TIMESTAMPTZ"
            else f"{text} IS NULL"
        )
        checks.append(f"({is_missing} OR {name} IS NOT NULL)")
    return f"""(
    SELECT *, {" AND ".join(checks)} AS decodable
    FROM (SELECT *, {", ".join(field_exprs)}
          FROM (SELECT *, {as_json("msg_value")} AS doc
          FROM ingest_messages WHERE topic = '{topic}')))"""


CANONICAL_RECORDS = records(
    "sensor.parsed",
    dict.fromkeys(CANONICAL.split(", "), "VARCHAR")
    | dict.fromkeys(["event_time", "edge_ingest_time"], "TIMESTAMPTZ")
    | dict.fromkeys(["value_num", "temperature", "humidity"], "DOUBLE")
    | {"value_bool": "BOOLEAN", "f_cnt": "INT", "battery_mv": "INT"},
)
KPI_RECORDS = records(
    "kpi.event",
    dict.fromkeys(
        ["tenant_id", "line_id", "kpi_type", "kpi_key", "value_text"], "VARCHAR"
    )
    | {"snapshot_time": "TIMESTAMPTZ", "value_num": "DOUBLE", "value_bool": "BOOLEAN"},
)
TIMED_RECORDS = f"""(
    SELECT * REPLACE (coalesce(edge_ingest_time, msg_time) AS edge_ingest_time)
    FROM {CANONICAL_RECORDS} WHERE decodable)"""

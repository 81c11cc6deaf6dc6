"""Link quality and schema profiling of uplink payloads, including fields the parser ignores."""

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    pandas_udf,
    regexp_replace,
    try_parse_json,
)

from linepulse.functions.columns import all_not_null, with_column_evaluated_once
from linepulse.functions.json_text import is_malformed, parse_json_fields
from linepulse.functions.numbers import is_finite, parse_number

# Both patterns advance token by token (\G), so string contents are never mistaken for JSON syntax.
# The capture group holds everything up to the next string value or number, respectively.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|{_STRING}\s*+:)*+){_STRING}'
_UP_TO_NUMBER = rf'\G((?:[^"\d-]++|{_STRING})*+)[\d-][\d.eE+-]*+'

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
}
_TYPED_PATHS = "array<struct<json_path: string, json_type: string>>"


def link_quality(logs: DataFrame, weak_threshold_dbm: float = -100) -> DataFrame:
    """Compute signal strength (RSSI) statistics per device and gateway from uplink ``rxInfo``.

    ``gain_db`` is the mean RSSI at the device's best gateway minus the mean RSSI at this gateway.
    """
    schema = "deviceInfo struct<devEui: string>, rxInfo array<struct<gatewayId: string, rssi: string>>"
    uplinks = with_column_evaluated_once(
        logs, "uplink", parse_json_fields(col("payload"), schema)
    )
    rssi = col("rssi")
    mean_rssi = col("mean_rssi")
    return (
        uplinks.where(~is_malformed(col("uplink")))
        .select(
            col("uplink.deviceInfo.devEui").alias("dev_eui"), inline("uplink.rxInfo")
        )
        .select(
            "dev_eui",
            col("gatewayId").alias("gateway_id"),
            parse_number(rssi).alias("rssi"),
        )
        .where(all_not_null("dev_eui", "gateway_id") & is_finite(rssi))
        .groupBy("dev_eui", "gateway_id")
        .agg(
            count("*").alias("receptions"),
            count_if(rssi < weak_threshold_dbm).alias("weak_receptions"),
            F.min(rssi).alias("min_rssi"),
            avg(rssi).alias("mean_rssi"),
        )
        .withColumn(
            "gain_db", F.max(mean_rssi).over(Window.partitionBy("dev_eui")) - mean_rssi
        )
    )


def profile_payloads(logs: DataFrame) -> DataFrame:
    """Count ``payloads`` and ``source_files`` per device type, JSON path and JSON type.

    Payloads are pre-aggregated by shape. A fleet sends few distinct shapes, so the Python UDF
    needed to traverse arbitrarily nested JSON runs once per shape and file instead of once per row.
    """
    payload = col("payload")
    is_object = payload.rlike(r"^\s*+\{") & try_parse_json(payload).isNotNull()
    return (
        logs.where(is_object)
        .groupBy("device_type", "source_file", _shape(payload).alias("shape"))
        .count()
        .select(
            "*", inline(pandas_udf(_extract_typed_paths_batch, _TYPED_PATHS)("shape"))
        )
        .groupBy("device_type", "json_path", "json_type")
        .agg(
            F.sum("count").alias("payloads"),
            count_distinct("source_file").alias("source_files"),
        )
    )


def _shape(valid_json: Column) -> Column:
    """Normalize JSON by replacing string values with empty strings and numbers with 0."""
    strings_masked = regexp_replace(valid_json, _UP_TO_STRING_VALUE, '$1""')
    return regexp_replace(strings_masked, _UP_TO_NUMBER, r"$1\0")


def _extract_typed_paths_batch(shapes: pd.Series) -> pd.Series:
    return shapes.map(_extract_typed_paths)


def _extract_typed_paths(shape: str) -> list[tuple[str, str]]:
    """Return the distinct JSON paths below the root (e.g. ``$.rxInfo[].rssi``) with their types."""
    root, _ = json.JSONDecoder().raw_decode(shape.lstrip())
    paths = set()
    stack = [(f"$.{name}", value) for name, value in root.items()]
    while stack:
        path, value = stack.pop()
        paths.add(
            (
                path.encode(errors="replace").decode(),
                _JSON_TYPES.get(type(value), "null"),
            )
        )
        if isinstance(value, dict):
            stack.extend((f"{path}.{name}", child) for name, child in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
    return list(paths)

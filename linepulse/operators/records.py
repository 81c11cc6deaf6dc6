"""Convert between typed rows and messages. The wire format is a JSON object with camelCase keys."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when
from pyspark.sql.types import DataType, StructType

from linepulse import schemas
from linepulse.functions.columns import with_column_evaluated_once
from linepulse.functions.instants import parse_instant
from linepulse.functions.json_text import CORRUPT_RECORD, from_wire, parse_json_fields
from linepulse.functions.numbers import parse_number

# Non-finite values, which JSON can only represent as strings.
_NON_FINITE = ("NaN", "Infinity", "-Infinity")


def to_outgoing_messages(
    rows: DataFrame, topic: Column, key: Column, record: Column, origin: Sequence[str]
) -> DataFrame:
    """Project rows to the schema that the message bus publishes.

    ``record`` stays a struct until the bus has shuffled it. ``origin`` lists the columns that
    identify the source row; they also set the publish order of messages with the same key.
    """
    return rows.select(
        topic.alias("topic"),
        key.alias("msg_key"),
        record.alias("record"),
        struct(*origin).alias("origin"),
    )


def to_canonical_messages(
    events: DataFrame, key: str, origin: Sequence[str]
) -> DataFrame:
    """Convert events to messages for the parsed topic, keyed by the column ``key``."""
    record = _wire_record(schemas.CANONICAL_EVENT)
    return to_outgoing_messages(
        events, lit(schemas.PARSED_TOPIC), col(key), record, origin
    )


def to_dead_letter_messages(
    dead_letters: DataFrame, origin: Sequence[str] = schemas.ARRIVAL_ORDER
) -> DataFrame:
    """Convert dead letters to messages, preserving each rejected message's key and origin."""
    topic = lit(schemas.DEAD_LETTER_TOPIC)
    record = _wire_record(schemas.DEAD_LETTER)
    return to_outgoing_messages(dead_letters, topic, col("msg_key"), record, origin)


def to_kpi_messages(kpi_events: DataFrame) -> DataFrame:
    """Convert KPI events to messages keyed by ``tenant|line``, using ``"null"`` for a missing ID."""
    key = concat_ws("|", *(coalesce(name, lit("null")) for name in schemas.LINE_KEY))
    topic = lit(schemas.KPI_TOPIC)
    record = _wire_record(schemas.KPI_EVENT)
    origin = ["window_start", "kpi_type", *schemas.LINE_KEY, "revision", "value_num"]
    return to_outgoing_messages(kpi_events, topic, key, record, origin)


def decode_canonical(messages: DataFrame) -> DataFrame:
    """Decode messages from the parsed topic, adding the canonical fields and a ``fault``."""
    canonical_messages = messages.where(col("topic") == schemas.PARSED_TOPIC)
    return decode_records(canonical_messages, schemas.CANONICAL_EVENT)


def decode_kpi_events(messages: DataFrame) -> DataFrame:
    """Decode messages from the KPI topic, adding the KPI event fields and a ``fault``.

    Not every producer sets the window and revision fields, so they never cause a decoding failure.
    """
    kpi_messages = messages.where(col("topic") == schemas.KPI_TOPIC)
    return decode_records(
        kpi_messages, schemas.KPI_EVENT, optional=schemas.KPI_WINDOW.names
    )


def decode_records(
    messages: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Decode ``msg_value`` into the fields of ``schema``, setting ``fault`` if decoding fails.

    Missing, null or unknown fields and empty timestamp strings are not treated as faults.
    """
    schema_ddl = ", ".join(f"{_wire_name(name)} string" for name in schema.names)
    record = col("_record")
    values = col("_values")
    raw_cols = {name: record[_wire_name(name)] for name in schema.names}
    fields_to_cast = [field for field in schema if field.dataType != schemas.STRING]
    cast_values = struct(
        *(
            _cast_field(raw_cols[f.name], f.dataType).alias(f.name)
            for f in fields_to_cast
        )
    )

    fault = when(col("msg_value").isNull(), "no value")
    fault = fault.when(
        record.isNull() | record[CORRUPT_RECORD].isNotNull(), "not a JSON object"
    )
    for field in fields_to_cast:
        if field.name not in optional:
            text = raw_cols[field.name]
            is_present = (
                text != "" if field.dataType == schemas.TIMESTAMP else text.isNotNull()
            )
            fault = fault.when(
                is_present & values[field.name].isNull(),
                f"bad {_wire_name(field.name)}",
            )

    parsed_df = with_column_evaluated_once(
        messages, "_record", parse_json_fields(col("msg_value"), schema_ddl)
    )
    columns = raw_cols | {field.name: values[field.name] for field in fields_to_cast}
    decoded_df = with_column_evaluated_once(
        parsed_df, "_values", cast_values
    ).withColumns({**columns, "fault": fault})
    return decoded_df.drop("_record", "_values")


def require_fields(decoded_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Set ``fault`` on records where a required field is null, preserving any existing fault."""
    null_checks = [when(col(name).isNull(), f"no {_wire_name(name)}") for name in names]
    return decoded_df.withColumn("fault", coalesce("fault", *null_checks))


def clear_valid_msg_values(decoded_df: DataFrame) -> DataFrame:
    """Null out ``msg_value`` on valid records to reduce storage size."""
    return decoded_df.withColumn(
        "msg_value", when(col("fault").isNotNull(), col("msg_value"))
    )


def valid_records(decoded_df: DataFrame) -> DataFrame:
    """Return the records that have no fault."""
    return decoded_df.where(col("fault").isNull())


def timed_events(decoded_df: DataFrame) -> DataFrame:
    """Return valid canonical records, filling a null ``edge_ingest_time`` with the broker time."""
    ingest_time = coalesce("edge_ingest_time", "msg_time")
    return valid_records(decoded_df).withColumn("edge_ingest_time", ingest_time)


def failed_records(decoded_df: DataFrame) -> DataFrame:
    """Return the failed messages unchanged, with their position and a ``reason``."""
    failed_df = decoded_df.where(col("fault").isNotNull()).withColumn(
        "reason", col("fault")
    )
    return failed_df.select(*schemas.QUARANTINED_MESSAGE.names)


def with_origin(messages: DataFrame, schema: StructType) -> DataFrame:
    """Restore the columns that identify each message's source row, overwriting existing ones."""
    origin_cols = {name: col("_origin")[name] for name in schema.names}
    parsed_df = with_column_evaluated_once(
        messages, "_origin", from_wire("origin", schema)
    )
    return parsed_df.withColumns(origin_cols).drop("_origin")


def _wire_name(column: str) -> str:
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


def _wire_record(schema: StructType) -> Column:
    return struct(*(col(name).alias(_wire_name(name)) for name in schema.names))


def _cast_field(text: Column, kind: DataType) -> Column:
    """Cast a JSON field's text to the data type ``kind``, returning null for invalid values."""
    if kind == schemas.TIMESTAMP:
        return parse_instant(text)
    if kind == schemas.DOUBLE:
        return when(text.isin(*_NON_FINITE), text.cast(kind)).otherwise(
            parse_number(text)
        )
    if kind in (schemas.INT, schemas.LONG):
        number = parse_number(text)
        return coalesce(
            text.try_cast(kind), when(number % 1 == 0, number.try_cast(kind))
        )
    if kind == schemas.BOOLEAN:
        return when(text.isin("true", "false"), text == "true")
    return text

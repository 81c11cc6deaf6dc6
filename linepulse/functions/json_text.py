"""JSON serialization and strict parsing that distinguishes malformed input from empty input."""

from pyspark.sql import Column
from pyspark.sql.functions import from_json, to_json, try_parse_json, when
from pyspark.sql.types import StructType

CORRUPT_RECORD = "_unread"

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD,
}
_WIRE_FORMAT = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def parse_json_fields(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object using a DDL schema, keeping nonconforming input in ``CORRUPT_RECORD``."""
    return from_json(text, f"{fields_ddl}, {CORRUPT_RECORD} string", _STRICT_OPTIONS)


def is_malformed(parsed: Column) -> Column:
    """Check whether a ``parse_json_fields`` result came from malformed JSON.

    Null input, blank input and valid JSON with a different schema do not count as malformed.
    Distinguishing them takes a second parse, which runs only on the rare corrupt records.
    """
    corrupt_record = parsed[CORRUPT_RECORD]
    return when(corrupt_record.isNull(), False).otherwise(
        try_parse_json(corrupt_record).isNull()
    )


def to_wire(record: Column | str) -> Column:
    """Serialize a struct to JSON, keeping nulls and writing UTC timestamps with microseconds."""
    return to_json(record, _WIRE_FORMAT)


def from_wire(text: Column | str, schema: StructType) -> Column:
    """Deserialize JSON written by ``to_wire`` into a struct."""
    return from_json(text, schema, {"timeZone": "UTC"})

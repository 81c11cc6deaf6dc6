"""Decoders for device uplink fields that need more than a JSON lookup."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    conv,
    get,
    lit,
    nullif,
    regexp_extract,
    shiftleft,
    shiftright,
    substring,
    to_json,
    unbase64,
    when,
)

from linepulse.functions.numbers import parse_number

# Battery states, indexed by the top two bits of a frame.
BATTERY_STATES = ("ULTRA_LOW", "LOW", "OK", "GOOD")

# Matches standard base64 of at least six bytes, with valid padding or none.
_FRAME_PATTERN = (
    r"^(?:[A-Za-z0-9+/]{4}){2,}+(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?\z"
)
# Matches the device ID in a raw payload.
_DEVICE_ID_PATTERN = r'"devEui"\s*:\s*"([^"]+)"'


def device_key(payload: Column) -> Column:
    """Extract the payload's first device ID at any nesting depth, even from malformed JSON."""
    return nullif(regexp_extract(payload, _DEVICE_ID_PATTERN, 1), lit(""))


def frame_counter(field: Column) -> Column:
    """Convert a variant ``fCnt`` field to a 32-bit integer; return null only if it is missing.

    Numbers and numeric strings are truncated and wrap on overflow, ``true`` becomes 1, and
    anything else becomes 0.
    """
    truncated = parse_number(field.try_cast("string")).try_cast("long")
    wrapped = shiftright(shiftleft(truncated, 32), 32).cast("int")
    return coalesce(wrapped, (to_json(field) == "true").cast("int"))


def frame_words(frame: Column) -> Column:
    """Decode a base64 frame's first three big-endian 16-bit words as a long, or null if invalid."""
    leading_bytes = unbase64(substring(frame, 1, 8))
    return when(
        frame.rlike(_FRAME_PATTERN), conv(F.hex(leading_bytes), 16, 10).cast("long")
    )


def frame_readings(words: Column) -> dict[str, Column]:
    """Decode battery, temperature (Celsius) and humidity (%) from a ``frame_words`` result.

    Values are not range-checked.
    """
    states = array(*map(lit, BATTERY_STATES))
    signed_middle_word = shiftright(shiftleft(words, 32), 48)
    return {
        "battery_mv": shiftright(words, 32).bitwiseAND(0x3FFF).cast("int"),
        "battery_status": get(states, shiftright(words, 46).cast("int")),
        "temperature": signed_middle_word / 100,
        "humidity": words.bitwiseAND(0xFFFF) / 10,
    }

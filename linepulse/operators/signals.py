"""Non-weight signals of a production line: oil temperature, air readings and machine state."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from linepulse.functions.numbers import is_finite

# The process step of the air sensors, a line's main machine, and the machine metric names.
ENVIRONMENT = "ENV"
FRYER = "FRYER"
OIL_TEMP = "OIL_TEMP"
RUNNING = "RUNNING"


@dataclass(frozen=True)
class Signal:
    """A reading's value expression and a pushdown-friendly predicate for the events reporting it."""

    is_reported: Column
    value: Column

    @property
    def or_null(self) -> Column:
        """The value, or null for an event that does not report it."""
        return when(self.is_reported, self.value)

    def only_if(self, condition: Column) -> "Signal":
        """Return this signal restricted to events that match ``condition``."""
        return Signal(self.is_reported & condition, self.value)


def is_environment() -> Column:
    """Check whether an event is an air reading. These carry a full frame regardless of metric."""
    return col("process") == ENVIRONMENT


def is_machine_state() -> Column:
    """Check whether an event reports a machine as running or stopped in ``value_bool``."""
    return (col("metric") == RUNNING) & col("value_bool").isNotNull()


def oil_temperature() -> Signal:
    """Return the signal for finite oil temperature readings."""
    return Signal(
        (col("metric") == OIL_TEMP) & is_finite("value_num"), col("value_num")
    )


def air(value_col: str) -> Signal:
    """Return the signal for finite air ``temperature`` or ``humidity`` readings."""
    return Signal(is_environment() & is_finite(value_col), col(value_col))

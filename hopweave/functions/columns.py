"""Small general-purpose column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    date_from_unix_date,
    inline,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

ColumnOrName = Column | str

MICROS_PER_HOUR = 3_600_000_000


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def is_finite(col: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and +/-infinity, and null for null."""
    # Spark orders NaN above positive infinity, so one comparison excludes NaN and both infinities.
    return F.abs(col) < float("inf")


def total(col: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``col`` over the rows matching ``where``, returning 0 instead of null if none match."""
    addend = col if where is None else when(where, to_column(col))
    return coalesce(F.sum(addend), lit(0))


def explode_rows(*rows: dict[str, ColumnOrName]) -> Column:
    """Return a generator expression that expands each input row into ``rows`` in a single scan."""
    structs = [
        struct(*(to_column(col).alias(name) for name, col in row.items()))
        for row in rows
    ]
    return inline(array(*structs))


def hash_to_fraction(*cols: ColumnOrName) -> Column:
    """Hash ``cols`` to a pseudorandom number strictly between 0 and 1, stable across retries."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / float(1 << 52)


def get_period_number(timestamp: ColumnOrName, hours: int) -> Column:
    """Return a timestamp's period index, in periods of ``hours`` hours since the Unix epoch."""
    micros = unix_micros(timestamp)
    period_micros = lit(hours * MICROS_PER_HOUR)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def get_period_start(period_number: ColumnOrName, hours: int) -> Column:
    """Return the start timestamp of a period numbered by :func:`get_period_number`."""
    return timestamp_micros(to_column(period_number) * (hours * MICROS_PER_HOUR))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return date_from_unix_date(get_period_number(timestamp, 24).cast("int"))

"""UTC timestamp helpers that are independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtledger.functions.text import matches

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

UTC_OFFSET = "+00:00"
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_TIMESTAMP_WIDTH = len("YYYY-MM-DDTHH:MM:SS")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01'")


def parse_utc_prefix(text: Column) -> Column:
    """Parse a prefix known to match ``TIMESTAMP_PATTERN`` as UTC; null if the time is invalid.

    Parsing as TIMESTAMP_NTZ is several times faster than having Spark look up a zone per row.
    """
    timestamp_ntz = F.substring(text, 1, _TIMESTAMP_WIDTH).try_cast("timestamp_ntz")
    return F.timestamp_seconds((timestamp_ntz - _epoch()).cast("bigint"))


def parse_utc(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS+00:00``; null for other formats or invalid timestamps."""
    return F.when(
        matches(text, TIMESTAMP_PATTERN + re.escape(UTC_OFFSET)), parse_utc_prefix(text)
    )


def _to_utc_ntz(timestamp: Column) -> Column:
    return _epoch() + F.unix_micros(timestamp) * F.expr("INTERVAL '0.000001' SECOND")


def format_utc(timestamp: Column) -> Column:
    """Format a timestamp, dropping fractional seconds. The inverse of :func:`parse_utc`."""
    text = _to_utc_ntz(floor_time(timestamp, 1)).cast("string")
    return F.concat(F.translate(text, " ", "T"), F.lit(UTC_OFFSET))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * MICROS)))


def ceil_time(timestamp: Column, seconds: int) -> Column:
    """Round a timestamp up to a multiple of ``seconds``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros + F.pmod(-micros, F.lit(seconds * MICROS)))


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add elapsed seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + seconds.cast("bigint") * MICROS
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)

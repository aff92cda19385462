"""Time conversions between epoch milliseconds, ISO text and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.config import MAX_TRADE_TS_MS

# A full RFC 3339 date-time: date, time, optional fraction, optional zone.
_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:?\d{2})$"


def iso_to_timestamp(col: Column | str) -> Column:
    """ISO-8601 / RFC 3339 date-time text to a timestamp.

    Null unless the text is a full date and time.  Extra fraction digits are
    truncated to microseconds; text without a zone is read as UTC whatever the
    session zone is.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = F.upper(F.trim(c))
    zoned = F.when(s.rlike(_HAS_ZONE), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(_DATE_TIME), F.try_to_timestamp(zoned))


def iso_to_millis(col: Column | str) -> Column:
    """ISO-8601 date-time text to epoch milliseconds, truncating."""
    return F.unix_millis(iso_to_timestamp(col))


def in_trade_time_range(ms: Column) -> Column:
    """Epoch milliseconds that map to a valid timestamp (year 1970 through 9999)."""
    return ms.between(F.lit(0), F.lit(MAX_TRADE_TS_MS))


def millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp; null when null or out of range."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.when(in_trade_time_range(c), F.timestamp_millis(c))

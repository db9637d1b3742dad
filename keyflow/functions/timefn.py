"""Time conversions that do not depend on the session time zone.

Event times are kept as ``timestamp_ntz`` holding UTC wall-clock time, and
arithmetic on them goes through epoch milliseconds.  Casting between
``timestamp_ntz`` and ``timestamp`` would use the session zone, which the
caller owns, so none of these helpers do that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_to_millis(c) -> Column:
    """Epoch milliseconds of a ``timestamp_ntz`` read as UTC, floored."""
    secs = (_col(c) - F.expr(_EPOCH_NTZ)).cast("decimal(20,6)")
    return F.floor(secs * 1000).cast("bigint")


def millis_to_ntz(c) -> Column:
    """``timestamp_ntz`` holding the UTC wall-clock time of epoch milliseconds."""
    secs = (_col(c).cast("decimal(20,0)") / 1000).cast("decimal(18,6)")
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def instant_to_millis(c) -> Column:
    """Epoch milliseconds of a ``timestamp`` (an instant)."""
    return F.unix_millis(_col(c))


def instant_to_ntz(c) -> Column:
    """UTC wall-clock time of an instant, as ``timestamp_ntz`` in milliseconds."""
    return millis_to_ntz(instant_to_millis(c))


def local_to_utc_millis(c, utc_offset: str = "-06:00") -> Column:
    """Epoch milliseconds of a local wall-clock time read in ``utc_offset``.

    ``utc_offset`` is a fixed offset such as ``-06:00`` or a region id.  The
    result is truncated to milliseconds, as a millisecond clock would give.
    """
    utc_wall = F.convert_timezone(F.lit(utc_offset), F.lit("UTC"), _col(c))
    return ntz_to_millis(utc_wall)


def utc_to_local(c, zone: str = "America/Chicago") -> Column:
    """Show a UTC wall-clock ``timestamp_ntz`` as wall-clock time in ``zone``.

    Region ids follow daylight saving, so a July noon UTC shows as 07:00 in
    Chicago and a January noon as 06:00.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(c))


def window_start_millis(ms, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding ``ms``."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(size_ms))

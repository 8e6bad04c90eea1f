"""Epoch and calendar conversions that never depend on the machine's or session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertide.functions.numbers import round_half_away

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROS_PER_HOUR = 3_600_000_000


def from_epoch_seconds(c: Column) -> Column:
    """UTC instant of float epoch seconds, rounded half away from zero to whole seconds."""
    return F.timestamp_seconds(round_half_away(c).cast("long"))


def from_epoch_millis(c: Column) -> Column:
    """Zone-less UTC wall time ``c`` milliseconds after the epoch (``timestamp_ntz``)."""
    return F.timestamp_add("MICROSECOND", c.cast("long") * F.lit(1000), F.expr(_EPOCH_NTZ))


def utc_wall_time(instant: Column) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))


def as_instant(wall: Column) -> Column:
    """Read a zone-less wall time as a UTC instant, whatever the session time zone."""
    return F.make_timestamp(
        F.year(wall),
        F.month(wall),
        F.dayofmonth(wall),
        F.hour(wall),
        F.minute(wall),
        F.date_part(F.lit("SECOND"), wall),
        F.lit("UTC"),
    )


def to_epoch_millis(instant: Column) -> Column:
    """Whole milliseconds since the epoch, fractions dropped toward negative infinity."""
    return F.unix_millis(instant)


def to_epoch_seconds(instant: Column) -> Column:
    """Seconds since the epoch as a double, keeping the fraction."""
    return F.unix_micros(instant).cast("double") / F.lit(1_000_000.0)


def hour_bucket(instant: Column) -> Column:
    """Start of the UTC hour holding ``instant``; NULL stays NULL.

    Computed on epoch microseconds rather than with date_trunc, whose result follows the
    session time zone (which differs for zones with half-hour offsets).
    """
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def look_back(now: Column, hours: int = 24) -> Column:
    """``now`` less exactly ``hours`` hours."""
    return now - F.make_dt_interval(hours=F.lit(hours))

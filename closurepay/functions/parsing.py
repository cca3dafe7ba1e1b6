"""Strict text-to-value conversions.

Every conversion here gives NULL for text that does not have the exact expected
shape, whatever ``spark.sql.ansi.enabled`` says, so a malformed field never
stops a run and never becomes a wrong value. All are built-in expressions and
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted for closure bounds (dd/MM/yyyy H:mm) and register import
# times (dd/MM/yyyy HH:mm:ss).
CLOSURE_TIMESTAMP_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"
IMPORT_TIMESTAMP_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trim U+0020 and turn the empty string into NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def strict_int(c: Column | str) -> Column:
    """Optional sign and ASCII digits within the 32-bit range, after trimming
    U+0020; anything else is NULL ('1.0', '12א', '2147483648')."""
    t = trim_spaces(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def is_bad_int(c: Column | str) -> Column:
    """True when a value is present, not blank, and does not convert."""
    t = trim_spaces(c)
    return _col(c).isNotNull() & (t != "") & strict_int(c).isNull()


def null_if_zero(c: Column) -> Column:
    """Unknown street codes are written as 0 ('0', '00', ' 0 ')."""
    return F.nullif(c, F.lit(0))


def null_if_text(c: Column, sentinel: str = "0") -> Column:
    """Unknown street names are written as '0'."""
    return F.when(c == F.lit(sentinel), F.lit(None).cast("string")).otherwise(c)


def _timestamp_from_parts(c: Column, pattern: str, with_seconds: bool) -> Column:
    """Once ``c`` has the checked shape, its fields sit at fixed offsets (only
    the hour may have one or two digits), so plain substrings extract them;
    ``try_make_timestamp_ntz`` then rejects impossible dates and times."""
    def num(x: Column) -> Column:
        return x.try_cast("int")

    clock = F.substring(c, 12, 8)
    hour = F.substring_index(clock, ":", 1)
    minute = F.substring(F.substring_index(clock, ":", 2), -2, 2)
    seconds = num(F.substring(clock, -2, 2)) if with_seconds else F.lit(0)
    built = F.try_make_timestamp_ntz(num(F.substring(c, 7, 4)), num(F.substring(c, 4, 2)),
                                     num(F.substring(c, 1, 2)), num(hour), num(minute), seconds)
    return F.when(c.rlike(pattern), built)


def closure_timestamp(c: Column | str) -> Column:
    """Parse 'dd/MM/yyyy H:mm' into timestamp_ntz; other shapes and impossible
    dates or times ('31/02/2023 7:05', '1/2/2023 7:05') give NULL."""
    return _timestamp_from_parts(_col(c), CLOSURE_TIMESTAMP_PATTERN, with_seconds=False)


def import_timestamp(c: Column | str) -> Column:
    """Parse 'dd/MM/yyyy HH:mm:ss' into timestamp_ntz, else NULL."""
    return _timestamp_from_parts(_col(c), IMPORT_TIMESTAMP_PATTERN, with_seconds=True)


def is_bad_closure_timestamp(c: Column | str) -> Column:
    """True when a bound is present, not blank, and does not parse."""
    c = _col(c)
    return c.isNotNull() & (trim_spaces(c) != "") & closure_timestamp(c).isNull()


def _whole_days(ms: Column, day_ms: Column) -> Column:
    """Days since 1970, or NULL where no date is that far away."""
    return (F.try_subtract(ms, day_ms) / F.lit(MILLIS_PER_DAY)).try_cast("int")


def epoch_millis_to_utc_date(c: Column | str) -> Column:
    """UTC calendar date of an epoch millisecond; 0 means unknown and gives NULL.

    Uses exact integer floor division, so negative values (before 1970) land on
    the right day and the session time zone plays no part.
    """
    ms = _col(c).cast("long")
    days = _whole_days(ms, F.pmod(ms, F.lit(MILLIS_PER_DAY)))
    return F.when(ms != 0, F.date_from_unix_date(days))


def epoch_millis_to_date(c: Column | str, zone: str = "UTC") -> Column:
    """Calendar date of an epoch millisecond in the given time zone (0 means
    unknown and gives NULL). Independent of the session time zone: the UTC
    wall-clock time is built exactly and then shifted to ``zone``."""
    if zone == "UTC":
        return epoch_millis_to_utc_date(c)
    ms = _col(c).cast("long")
    day_ms = F.pmod(ms, F.lit(MILLIS_PER_DAY))
    days = _whole_days(ms, day_ms)
    utc_wall = F.date_from_unix_date(days).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (day_ms / F.lit(1000.0)).cast("decimal(18,6)"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return F.when(ms != 0, F.to_date(local))


def fail_if(condition: Column, message: Column) -> Column:
    """A predicate that is true everywhere but stops the job, with ``message``,
    on the first row where ``condition`` holds."""
    return F.when(condition, F.raise_error(message)).isNull()

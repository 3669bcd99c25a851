"""Time expressions that do not depend on the session time zone.

Days, months and hours are taken in UTC from the epoch value of a
timestamp, so a job gives the same periods whatever
``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000

# The two text forms of a UTC instant found in conversation records, each
# with the suffix that marks it as UTC.
TIMESTAMP_FORMATS = (
    ("yyyy-MM-dd HH:mm:ss.SSSSSSXXX", "+00:00"),   # 2025-01-02 03:04:05.678000+00:00
    ("yyyy-MM-dd'T'HH:mm:ss.SSSX", "Z"),           # 2025-01-02T03:04:05.678Z
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(_DAY_US))) / F.lit(_DAY_US)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding a timestamp."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(_HOUR_US)))


def utc_period(ts: Column | str, fmt: str = "yyyyMM") -> Column:
    """The UTC month (or any date pattern) of a timestamp as text, e.g. ``202503``."""
    return F.date_format(utc_date(ts), fmt)


def period_of(as_of, fmt: str = "yyyyMM") -> Column:
    """A run-period literal such as ``202506`` from a date or ``yyyy-MM-dd`` text."""
    return F.date_format(F.to_date(F.lit(str(as_of))), fmt)


def parse_utc_timestamp(text: Column | str, formats=TIMESTAMP_FORMATS) -> Column:
    """Read text in one of ``formats`` as a UTC instant; NULL for anything
    else, impossible dates and times and other offsets included."""
    t = _col(text)
    # the parser accepts fewer digits of a second than its pattern asks for
    return F.coalesce(*[F.when(t.endswith(suffix) & t.rlike(rf"\.[0-9]{{{f.count('S')}}}[^0-9.]"), F.try_to_timestamp(t, F.lit(f)))
                        for f, suffix in formats])


def months_between_periods(later: Column, earlier: Column) -> Column:
    """Whole months from ``yyyyMM`` text ``earlier`` to ``later``."""
    def idx(p: Column) -> Column:
        return p.substr(1, 4).cast("int") * 12 + p.substr(5, 2).cast("int")
    return idx(later) - idx(earlier)

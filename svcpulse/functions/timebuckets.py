"""UTC time buckets computed from epoch microseconds.

``date_trunc`` and ``to_date`` follow the session time zone; these helpers do
not, so an hour or a day is the same whatever zone a cluster is set to.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts: str | Column = "timestamp") -> Column:
    """Start of the UTC hour containing ``ts`` (a TIMESTAMP); null stays null."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_day(ts: str | Column = "timestamp") -> Column:
    """UTC calendar date of ``ts`` as a DATE; null stays null."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def ntz_as_utc(ts: str | Column) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock value as a UTC instant (TIMESTAMP).

    ``unix_timestamp`` of an NTZ value counts seconds as if it were UTC; the
    sub-second part is added back from the seconds field.
    """
    c = _col(ts)
    whole = F.unix_timestamp(c).cast("long")
    sec = F.extract(F.lit("SECOND"), c)
    frac_micros = ((sec - F.floor(sec)) * F.lit(1_000_000)).cast("long")
    return F.timestamp_micros(whole * F.lit(1_000_000) + frac_micros)

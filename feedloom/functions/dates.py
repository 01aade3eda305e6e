"""Date expressions: UTC days, lenient parsing and dates carried in file names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def on_utc_day(ts: Column | str, day: dt.date) -> Column:
    """Whether a timestamp lies on a UTC day, as a range of constants that a scan can use to skip rows."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return (_col(ts) >= F.lit(start)) & (_col(ts) < F.lit(start + dt.timedelta(days=1)))


def parse_date_lenient(text: Column | str) -> Column:
    """An ISO date, else ``M/d/yyyy``, else null; impossible days are null."""
    c = _col(text)
    return F.coalesce(c.try_cast("date"), F.try_to_date(c, "M/d/yyyy"))


def date_from_filename(path: Column | str) -> Column:
    """The valid ``yyyyMMdd`` date between the last ``_`` and a final ``.csv``, else null."""
    digits = F.regexp_extract(_col(path), r"_([0-9]{8})\.csv$", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def yyyymmdd_int(day: Column | str) -> Column:
    """A date as the integer ``yyyyMMdd``."""
    return F.date_format(_col(day), "yyyyMMdd").cast("int")


def valid_yyyymmdd_int(value: Column | str) -> Column:
    """True when an integer cursor is an eight-digit ``yyyyMMdd`` valid calendar date."""
    text = _col(value).cast("string")
    return F.coalesce(
        text.rlike("^[0-9]{8}$") & F.try_to_date(text, "yyyyMMdd").isNotNull(),
        F.lit(False),
    )

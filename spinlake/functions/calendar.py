"""UTC calendar fields of a clock reading in epoch milliseconds.

The fields come from arithmetic on the reading and from dates, never from a timestamp, so they do
not depend on the time zone of the session or the machine.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def epoch_ms(day: date) -> int:
    """The clock reading at which a UTC date begins."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def add_months(month_start: date, months: int) -> date:
    """The first day of the month that lies ``months`` after the given one."""
    year, month = divmod(month_start.year * 12 + month_start.month - 1 + months, 12)
    return date(year, month + 1, 1)


def is_in_date_range(start: date, end: date, ts: str = "ts") -> Column:
    """Whether a reading lies in ``[start, end)``, as a range that Parquet scans can skip on."""
    return (F.col(ts) >= epoch_ms(start)) & (F.col(ts) < epoch_ms(end))


def is_in_year(year: int, ts: str = "ts") -> Column:
    """Whether a reading lies in a calendar year."""
    return is_in_date_range(date(year, 1, 1), date(year + 1, 1, 1), ts)


def period_number(length_ms: int, ts: Column | str = "ts") -> Column:
    """The number of whole periods of the given length between the epoch and a reading."""
    return F.floor((F.col(ts) if isinstance(ts, str) else ts) / length_ms)


def utc_date(ts: Column | str = "ts") -> Column:
    """The date of a reading."""
    return F.date_from_unix_date(period_number(DAY_MS, ts).cast("int"))


def utc_week(ts: Column | str = "ts") -> Column:
    """The Monday on which a reading's week begins."""
    return F.trunc(utc_date(ts), "week")


def utc_hour(ts: str = "ts") -> Column:
    """The hour of a reading, from 0 to 23."""
    return F.pmod(period_number(HOUR_MS, ts), F.lit(24)).cast("int")


def year_and_month(ts: str = "ts") -> list[Column]:
    """The ``year`` and ``month`` columns that tables are partitioned and reports grouped by."""
    day = utc_date(ts)
    return [F.year(day).alias("year"), F.month(day).alias("month")]

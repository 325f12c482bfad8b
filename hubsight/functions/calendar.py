"""Calendar fields of an activity: date parsing, weekday, week, term, hours.

All helpers are column expressions (no Python UDFs), so they run inside
Spark's generated code and never raise on bad input: an unparsable or
impossible date simply becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# day, month, four-digit year separated by '/' or '-'; day and month may have
# one or two digits ("3/7/2018", "03-07-2018").
DAY_MONTH_YEAR_PATTERN = r"^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$"

# Weekday abbreviations in calendar order, Monday first.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# Last week of school terms 1, 2 and 3 when terms are read from the week of
# the year; later weeks are term 4.
TERM_WEEK_BOUNDS = (16, 28, 40)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_day_month_year(c) -> Column:
    """Parse day/month/year text into a DATE; null when it is not a calendar day."""
    text = strip_spaces(c)
    day = F.regexp_extract(text, DAY_MONTH_YEAR_PATTERN, 1)
    month = F.regexp_extract(text, DAY_MONTH_YEAR_PATTERN, 2)
    year = F.regexp_extract(text, DAY_MONTH_YEAR_PATTERN, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(DAY_MONTH_YEAR_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def weekday_abbrev(d) -> Column:
    """English three-letter weekday (Mon..Sun)."""
    return F.date_format(_col(d), "E")


def week_of_year(d) -> Column:
    """Seven-day blocks counted from 1 January: 1 Jan is week 1, 31 Dec may be week 53.

    This is not the ISO week (Spark's ``weekofyear``), which puts early
    January days into week 52 or 53 of the previous year.
    """
    return (F.floor((F.dayofyear(_col(d)) - 1) / 7) + 1).cast("int")


def term_from_week(w) -> Column:
    """School term 1..4 from the week of the year; null week gives null."""
    w = _col(w)
    t1, t2, t3 = TERM_WEEK_BOUNDS
    return (F.when(w <= t1, 1).when(w <= t2, 2).when(w <= t3, 3)
            .when(w.isNotNull(), 4)).cast("int")


def hour_of_seconds(s) -> Column:
    """Hour of a time of day given as seconds since midnight."""
    return F.floor(_col(s) / 3600).cast("int")


def duration_seconds(start, end) -> Column:
    """end - start in seconds (zero or negative when the times say so)."""
    return (_col(end) - _col(start)).cast("int")


def session_flag(start, end) -> Column:
    """'Not a session' when the start is missing or either time is midnight."""
    start, end = _col(start), _col(end)
    not_session = start.isNull() | (start == 0) | (end == 0)
    return F.when(not_session, F.lit("Not a session")).otherwise(F.lit("Session"))


def whole_years_between(first, last) -> Column:
    """Number of full anniversaries of ``first`` reached by ``last``."""
    first, last = _col(first), _col(last)
    k0 = F.floor(F.months_between(last, first, roundOff=False) / 12).cast("int")
    return (F.when(F.add_months(first, (k0 + 1) * 12) <= last, k0 + 1)
            .when(F.add_months(first, k0 * 12) > last, k0 - 1)
            .otherwise(k0))


def fractional_years(first, last, digits: int = 1) -> Column:
    """Whole years from first to last plus the elapsed share of the next year in days.

    Rounded half to even; 2016-01-01 to 2017-07-02 gives 1.5.
    """
    first, last = _col(first), _col(last)
    k = whole_years_between(first, last)
    start = F.add_months(first, k * 12)
    end = F.add_months(first, (k + 1) * 12)
    frac = F.try_divide(F.datediff(last, start).cast("double"), F.datediff(end, start).cast("double"))
    return F.bround(k + frac, digits)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))

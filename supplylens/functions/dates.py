"""Calendar helpers built on Spark's date functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of order timestamps in the raw order-line export.
ORDER_DATE_FORMAT = "M/d/yyyy H:mm"
# Characters trimmed from dates: ASCII white space and the no-break space.
WHITE_SPACE = " \t\n\x0b\f\r\u00a0"


def parse_timestamp(text: Column, fmt: str = ORDER_DATE_FORMAT) -> Column:
    """Parse trimmed text to a zone-free timestamp; NULL when it does not parse.

    ``try_to_timestamp`` decides whether the text parses at all, and
    ``to_timestamp_ntz`` then reads the wall-clock time without any session
    time zone, so no local daylight-saving gap can shift it.
    """
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    valid = F.try_to_timestamp(trimmed, F.lit(fmt)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(trimmed, F.lit(fmt)))


def year_month(d: Column) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(d, "yyyy-MM")


def date_key(d: Column) -> Column:
    """``yyyymmdd`` number of a date."""
    return F.date_format(d, "yyyyMMdd").cast("long")


def date_from_key(k: Column) -> Column:
    """Date of a ``yyyymmdd`` number; NULL when it is not a real date."""
    return F.try_to_date(k.cast("string"), "yyyyMMdd")


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(d, F.weekday(d))


def floor_at(x: Column, low) -> Column:
    """Lower bound on a number or date that keeps NULL as NULL."""
    low_col = low if isinstance(low, Column) else F.lit(low)
    return F.when(x < low_col, low_col).otherwise(x)


def iso_week(d: Column) -> Column:
    """ISO-8601 week number (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(d)


def weekday(d: Column) -> Column:
    """Day of the week with Monday as 0 and Sunday as 6."""
    return F.weekday(d)


def month_name(d: Column) -> Column:
    """Full English month name, such as ``January``."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English day name, such as ``Monday``."""
    return F.date_format(d, "EEEE")

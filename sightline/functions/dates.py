"""Date arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``date_format`` and ``timestamp_diff`` first convert these timestamps to the session
time zone, which shifts times that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import dayofweek, element_at, lit, substring_index, trunc

# Weekday names, starting with Sunday.
WEEKDAY_NAMES = ["Sun", "Mon", "Tues", "Wed", "Thurs", "Fri", "Sat"]


class Span(NamedTuple):
    """Date range from ``first`` to ``last`` (yyyyMMdd). Bounds compare as strings, so need not be valid dates."""

    first: str
    last: str

    @classmethod
    def parse(cls, text: str) -> "Span":
        if not (match := re.fullmatch(r"(\d{8})\.\.(\d{8})", text)):
            raise ValueError(f"{text!r} is not written like 20160801..20170630")
        return cls(*match.groups())

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"


def get_previous_months(month: str, count: int) -> list[str]:
    """The ``count`` months before one, all written yyyyMM."""
    if not re.fullmatch(r"\d{4}(0[1-9]|1[0-2])", month):
        raise ValueError(f"{month!r} is not a month written yyyyMM")
    month_index = 12 * int(month[:4]) + int(month[4:]) - 1
    return [
        f"{index // 12:04d}{index % 12 + 1:02d}"
        for index in range(month_index - count, month_index)
    ]


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def weekday_name(timestamp: Column) -> Column:
    return element_at(lit(WEEKDAY_NAMES), dayofweek(timestamp.cast("date")))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time, truncated to whole seconds."""
    return (end - start).cast("interval second").cast("decimal(19,6)").cast("bigint")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(timestamp.cast("string"), ".", 1)

"""Date and timestamp parsers, and date key helpers.

Each parser accepts a single format, because inferring it per row could silently swap day and month
when both are 12 or less. Timestamps are timezone-naive, so daylight-saving gaps do not shift them.
Years outside 1900 to 2099 are treated as typos and parse to null, which also bounds any date
dimension built from these dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.rules import UNKNOWN_CODE, UNKNOWN_KEY

_YEAR = r"(?:19|20)\d\d"
_SLASHED_DATE = rf"(\d\d?)/(\d\d?)/({_YEAR})"
_TWELVE_HOUR_TIME = rf"{_SLASHED_DATE} ((?:0?[1-9]|1[0-2]):[0-5]\d) [AaPp][Mm]"
_ISO_DATE = rf"\A{_YEAR}-\d\d-\d\d(?:\z|[ T])"


def _reformat(value: ColumnOrName, pattern: str, template: str) -> Column:
    """Fill ``template`` with the capture groups of ``pattern``, left empty without a full match."""
    return F.regexp_replace(value, rf"(?s)\A(?: *{pattern} *\z|.*)", template)


def _twelve_hour_to_iso(value: ColumnOrName, day_first: bool) -> Column:
    """Reformat a 12-hour timestamp as an ISO string without adjusting the hour for AM/PM."""
    template = "$3-$2-$1 $4" if day_first else "$3-$1-$2 $4"
    return _reformat(value, _TWELVE_HOUR_TIME, template)


def parse_time(value: ColumnOrName, day_first: bool = False) -> Column:
    """Parse a timestamp such as ``11/16/2023 02:30 PM``. Month, day and hour may be unpadded."""
    unadjusted_ts = _twelve_hour_to_iso(value, day_first).try_cast("timestamp_ntz")
    is_pm = F.contains(value, F.lit("P")) | F.contains(value, F.lit("p"))
    half_day_offset = is_pm.cast("int") - (F.hour(unadjusted_ts) == 12).cast("int")
    return F.timestamp_add("HOUR", half_day_offset * 12, unadjusted_ts)


def parse_time_day(value: ColumnOrName, day_first: bool = False) -> Column:
    """Extract the date from a timestamp string in the format accepted by :func:`parse_time`."""
    return _twelve_hour_to_iso(value, day_first).try_cast("date")


def parse_date(value: ColumnOrName) -> Column:
    """Parse a ``yyyy-mm-dd`` date, ignoring any suffix that starts with a space or ``T``."""
    text = F.ltrim(value)
    # A third of all milestone dates are blank, so check for that first to skip the regex.
    return F.when((text != "") & text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_day_first_date(value: ColumnOrName) -> Column:
    """Parse a ``day/month/yyyy`` date."""
    return _reformat(value, _SLASHED_DATE, "$3-$2-$1").try_cast("date")


def date_key(day: ColumnOrName) -> Column:
    """Compute the ``yyyymmdd`` date key without a join. Null maps to ``UNKNOWN_KEY``."""
    key = F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)
    return F.coalesce(key, F.lit(UNKNOWN_KEY))


def date_to_key(day: date) -> int:
    """Convert a Python date to a ``yyyymmdd`` date key."""
    return day.year * 10000 + day.month * 100 + day.day


def key_to_date(key: int) -> date:
    """Convert a ``yyyymmdd`` date key to a Python date."""
    return date(key // 10000, key // 100 % 100, key % 100)


def month_label(day: Column) -> Column:
    """Format a date as ``yyyy-mm``. Null maps to ``UNKNOWN_CODE``."""
    return F.coalesce(F.substring(day.cast("string"), 1, 7), F.lit(UNKNOWN_CODE))

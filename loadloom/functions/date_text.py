"""Parse manually entered dates: ``03-14-2016`` (month first), ``14-Mar-2016`` or ``2016-03-14``."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
_ARGUMENT_FORMATS = ("%m-%d-%Y", "%d-%b-%Y", "%Y-%m-%d", "%Y-%m-%d %H:%M:%S")


def try_parse_timestamp(iso_text: Column) -> Column:
    """Parse an ISO string as ``timestamp_ntz``, returning null for an invalid day, time or year."""
    return F.when(~iso_text.startswith("0000"), iso_text.try_cast("timestamp_ntz"))


def try_parse_date(text: Column | str) -> Column:
    """Parse a date in a supported format as a midnight timestamp, returning null for any other text.

    Surrounding spaces are ignored, field widths are exact, and there is no day-first fallback. The text
    is rearranged into ISO format because the leniency of pattern-based parsing depends on the session config.
    """
    text = F.trim(text)
    month_number = F.array_position(
        F.lit(list(_MONTH_NAMES)), F.upper(F.substring(text, 4, 3))
    )
    month_first_iso = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 5))
    month_name_iso = F.concat_ws(
        "-",
        F.substring(text, 8, 4),
        month_number.cast("string"),
        F.substring(text, 1, 2),
    )
    return try_parse_timestamp(
        F.when(text.rlike(r"\A\d{2}-\d{2}-\d{4}\z"), month_first_iso)
        .when(text.rlike(r"\A\d{2}-[A-Za-z]{3}-\d{4}\z"), month_name_iso)
        .when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), text)
    )


def parse_moment(moment: datetime | str) -> datetime:
    """Parse a job argument, such as a cutoff, in any of the three date formats or as an ISO date and time."""
    if isinstance(moment, datetime):
        return moment
    for pattern in _ARGUMENT_FORMATS:
        try:
            return datetime.strptime(moment.strip(), pattern)
        except ValueError:
            continue
    raise ValueError(
        f"cannot read {moment!r} as a date; write it like 01-31-2015, 31-Jan-2015 or 2015-01-31"
    )

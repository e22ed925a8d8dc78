"""Extract calendar parts from a timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# dayofweek counts from Monday = 0. weekofyear is the ISO week, while year is the calendar year.
_PARTS = {
    "hour": F.hour,
    "dayofweek": F.weekday,
    "quarter": F.quarter,
    "month": F.month,
    "year": F.year,
    "dayofyear": F.dayofyear,
    "dayofmonth": F.dayofmonth,
    "weekofyear": F.weekofyear,
}
CALENDAR_PARTS = tuple(_PARTS)


def calendar_parts(
    timestamp: Column | str, parts: Sequence[str] = CALENDAR_PARTS
) -> dict[str, Column]:
    """Return the requested calendar parts of ``timestamp`` as a mapping for ``withColumns``."""
    return {part: _PARTS[part](timestamp) for part in parts}

"""Wall-clock timestamp parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforge.presets import MONTH_OFFSETS

# Accepted text: "YYYY-MM-DD HH:MM:SS", optionally a point and 1 to 9 digits.
WALLCLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"


def parse_wallclock(text: Column | str) -> Column:
    """Text to ``timestamp_ntz``; null unless the text has the exact layout and names a real instant.

    The layout check keeps Spark's lenient cast from accepting forms such as
    ``2020-01-01T01:00:00`` or surrounding spaces; ``try_cast`` then rejects
    impossible dates (30 February, hour 24).  Fractions beyond microseconds
    are truncated.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(WALLCLOCK_PATTERN), c.try_cast("timestamp_ntz"))


def day_of_year_noleap(ts: Column | str) -> Column:
    """Day number in a fixed 365-day calendar: 29 February and 1 March are both 60."""
    c = F.col(ts) if isinstance(ts, str) else ts
    offsets = F.array(*[F.lit(v) for v in MONTH_OFFSETS])
    return (F.element_at(offsets, F.month(c)) + F.dayofmonth(c)).cast("int")


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """Year, Month, Weekday (Monday 0), Day (fixed calendar) and Hour of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return {
        "Year": F.year(c).cast("int"),
        "Month": F.month(c).cast("int"),
        "Weekday": F.weekday(c).cast("int"),
        "Day": day_of_year_noleap(c),
        "Hour": F.hour(c).cast("int"),
    }

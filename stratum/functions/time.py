"""Wall-clock time parsing for flight records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a flight time: date, space, time, optional fraction of up
# to nine digits (cut to microseconds by the cast).
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"


def parse_wall_clock(text: Column | str) -> Column:
    """Text -> timestamp_ntz; the text 'null' and any other shape -> NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(WALL_CLOCK_PATTERN), c.try_cast("timestamp_ntz"))


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes elapsed from ``start`` to ``end``, truncated toward zero;
    NULL beyond the range of an int, some four thousand years."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MINUTE", s, e).try_cast("int")


# Weekday names without accents, Sunday first (Spark's dayofweek: Sunday = 1).
WEEKDAY_NAMES = ["domingo", "segunda", "terca", "quarta", "quinta", "sexta", "sabado"]


def weekday_name(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(c.isNotNull(), F.element_at(names, F.dayofweek(c)))

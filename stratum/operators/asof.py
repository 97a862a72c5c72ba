"""Join rows with the latest event before them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def clock_hour(time: Column | str) -> Column:
    """Hours from 1970 to a wall-clock time, fractions cut."""
    return F.unix_date(F.to_date(time)).cast("bigint") * 24 + F.hour(time)


def latest_before(rows: DataFrame, at: str, events: DataFrame, happened: str, keys: Sequence[str]) -> DataFrame:
    """Every row, with the columns of the latest event of the same ``keys``
    strictly before ``at``; they are NULL where there is none.

    ``events`` holds one row per keys and moment. A NULL key matches nothing.

    Rows and events meet hour by hour, so a busy key is spread over many tasks.
    What an hour has from the time before it is one event, carried over a table
    of one row per key and hour.
    """
    values = [happened, *[c for c in events.columns if c not in (*keys, happened)]]
    known = events.dropna(subset=[*keys, happened]).select(*keys, F.col(happened).alias("_at"), F.struct(*values).alias("_event"))
    both = rows.select(*keys, F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row")).unionByName(known, allowMissingColumns=True)
    both = both.withColumn("_hour", clock_hour("_at"))

    # At the same moment rows come first, so they see earlier events only.
    within = Window.partitionBy(*keys, "_hour").orderBy("_at", F.col("_row").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    met = both.withColumn("_met", F.last("_event", ignorenulls=True).over(within)).filter("_row is not null")

    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*keys, "_hour").agg(F.max("_event").alias("_own")).select(
        *keys, "_hour", F.last("_own", ignorenulls=True).over(earlier).alias("_carried")
    )
    latest = F.coalesce("_met", "_carried")
    return met.join(carried, [*keys, "_hour"], "left").select("_row.*", *[latest[v].alias(v) for v in values])

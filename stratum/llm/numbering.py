"""Gapless numbers within groups of any size, from DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts that each group is dealt into, so that no task holds a whole group.
CELLS = 1 << 13


def numbered(df: DataFrame, group: str, by: str, name: str) -> DataFrame:
    """``df`` with column ``name``: 0, 1, 2, ... within each value of ``group``.

    Rows are dealt into cells by a hash of ``by``. The number is the size of
    the group's earlier cells plus the row's place in its own, so a group that
    holds a third of all rows is still sorted by thousands of tasks. The order
    is thereby a fixed shuffle of the rows. Rows equal in ``by`` follow each
    other in no particular order.
    """
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(by), F.lit(CELLS)))
    ahead = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        dealt.groupBy(F.col(group).alias("_group"), F.col("_cell").alias("_part"))
        .agg(F.count("*").alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)))
        .drop("_rows")
    )
    place = Window.partitionBy(group, "_cell").orderBy(by)
    return (
        dealt.withColumn("_place", F.row_number().over(place))
        .join(counts, (F.col(group) == F.col("_group")) & (F.col("_cell") == F.col("_part")))
        .withColumn(name, F.col("_before") + F.col("_place") - 1)
        .drop("_cell", "_group", "_part", "_before", "_place")
    )

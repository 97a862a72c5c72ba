"""Keep-one-row-per-key and newest-snapshot selection.

"Keep the row that sorts first (or last) within its key" is written as a
grouped ``min``/``max`` over a struct whose leading fields are the sort keys.
Unlike ``row_number() = 1`` over a window, this aggregates partially on the map
side, so a key repeated millions of times (a hot key or a group of copies) is
collapsed before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "_kept_row"


def keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    largest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is smallest
    (or largest). NULL keys are equal to each other.

    NULL inside an ordering value sorts before any value, so ``largest=True``
    prefers present values (descending, NULLs last) and ``largest=False``
    prefers NULL; wrap a column as ``(c.isNull(), c)`` to put NULLs last when
    taking the smallest. Rows tied on every ordering value are broken by the
    remaining columns, so the choice is deterministic.
    """
    payload = [c for c in df.columns if c not in keys]
    ordered = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*payload).alias(_ROW),
    )
    pick = F.max(ordered) if largest else F.min(ordered)
    kept = df.groupBy(*keys).agg(pick.alias("_pick"))
    return kept.select(*[F.col(k) for k in keys], *[F.col(f"_pick.{_ROW}.{c}").alias(c) for c in payload]).select(
        *df.columns
    )


def newest_snapshot(df: DataFrame, by: str = "year", version: str = "_ingested_date") -> DataFrame:
    """Rows whose ``version`` is the greatest (as text) among rows of the same
    ``by`` value; a NULL ``by`` forms one group of its own.

    The maxima are one row per group value (one per file year), a bounded set,
    so they are broadcast into a semi-join: the big side is scanned and
    filtered in place, never shuffled.
    """
    newest = df.groupBy(by).agg(F.max(version).alias("_newest")).withColumnRenamed(by, "_by")
    cond = df[by].eqNullSafe(F.col("_by")) & (df[version] == F.col("_newest"))
    return df.join(F.broadcast(newest), cond, "left_semi")

"""Writers for lake layers: snapshots, partition replacement, full refresh.

Every writer targets a path; partition replacement uses Spark's dynamic
partition overwrite, so only the partitions present in the written rows are
replaced and every other partition stays. A failed task is retried by Spark;
a crash during the final commit can leave a partition half replaced (no
transaction log is kept).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_GROUP_ROWS = 122_880


def _parquet(writer):
    return writer.option("compression", "zstd").option("parquet.block.row.count.limit", str(ROW_GROUP_ROWS))


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace the partitions present in ``df``; keep all others."""
    (
        _parquet(df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic"))
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def refresh_table(df: DataFrame, path: str) -> None:
    """Idempotent full refresh of a table (the schema may change)."""
    _parquet(df.write.mode("overwrite")).parquet(path)


def with_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Attach column comments as column metadata; Parquet keeps them in the
    file's Spark schema, so readers see them."""
    return df.select(
        *[F.col(c).alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(c) for c in df.columns]
    )


def column_comments(df: DataFrame) -> dict[str, str]:
    return {f.name: f.metadata["comment"] for f in df.schema.fields if "comment" in f.metadata}

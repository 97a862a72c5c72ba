"""Helpers shared by the corpus operators: tables written once for several
readers, and text columns handed to numpy in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from stratum.session import has_shared_dir, materialize, new_work_dir

# Characters of text that one slice holds; a longer text is a slice of its own.
SLICE_CHARS = 1_000_000


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the cluster's shared folder and read back.

    The plans that follow start from the files, read only the columns they
    need and know the table's size; a lost executor costs no recomputation.
    Without a shared folder (local sessions) the rows are persisted instead.
    """
    spark = df.sparkSession
    if not has_shared_dir(spark):
        return materialize(df)
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts of an Arrow column in order, a bounded number of characters
    at a time."""
    part: list[str | None] = []
    held = 0
    for value in texts:
        text = value.as_py()
        part.append(text)
        held += len(text) if text else 0
        if held >= SLICE_CHARS:
            yield part
            part, held = [], 0
    if part:
        yield part


def as_lists(parts: list, kind: pa.DataType) -> pa.Array:
    """One Arrow list per numpy array of 8-byte values."""
    import numpy as np

    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate([*parts, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))

"""Exact top-k search by inner product, with segment statistics as bounds.

A vector is cut into segments, and a segment is summed up by its mean and
deviation. For two vectors these give a lower bound on their distance, hence an
upper bound on their inner product: per segment of n components, n times the
product of the means plus the product of the deviations. Few long segments are
compared first, then many short ones; only the candidates that could still
enter a query's best are compared component by component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.batches import written

# Queries that are compared in one pass over the candidates.
QUERY_BLOCK = 1 << 14
# Candidates compared at once.
_CANDIDATES = 1 << 11
# Segments of the two resolutions.
_COARSE, _FINE = 4, 16


def whole_components(vector: Column, scale: int = 256) -> Column:
    """The components times ``scale``, rounded down to whole numbers. NULL if
    the vector is NULL or holds a component that is NULL or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per segment the mean and the deviation, scaled so that the inner product
    of two rows is an upper bound on that of the vectors."""
    cuts = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    found = []
    for start, end in zip(cuts[:-1], cuts[1:]):
        part = vectors[:, start:end]
        found += [part.mean(axis=1), part.std(axis=1)]
        found[-2:] = [statistic * np.sqrt(end - start) for statistic in found[-2:]]
    return np.stack(found, axis=1) if found else np.zeros((len(vectors), 1))


class _Vectors:
    """Vectors of one length with their ids and statistics."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        real = vectors.astype(np.float64)
        self.coarse, self.fine = segment_statistics(real, _COARSE), segment_statistics(real, _FINE)
        self.norms = np.sqrt((real * real).sum(axis=1))


def _by_length(ids: pa.Array, vectors: pa.Array, size: int) -> Iterator[_Vectors]:
    """Slices of at most ``size`` vectors of equal length."""
    lengths = np.asarray(vectors.value_lengths())
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for start in range(0, len(rows), size):
            own = pa.array(rows[start : start + size])
            yield _Vectors(ids.take(own).to_numpy(), vectors.take(own).flatten().to_numpy().reshape(len(own), length))


class _Best:
    """The best candidates seen so far for each of some queries."""

    def __init__(self, queries: _Vectors, k: int):
        self.queries, self.k = queries, k
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.ids)
        self.least = np.full(len(queries.ids), -np.inf)

    def meet(self, new: _Vectors) -> None:
        bounds = self.queries.coarse @ new.coarse.T
        for i, query in enumerate(self.queries.vectors):
            # A bound may fall short by its rounding error.
            least = self.least[i] - 1e-9 * self.queries.norms[i] * new.norms
            rows = np.flatnonzero((bounds[i] >= least) & (new.ids != self.queries.ids[i]))
            if len(rows):
                rows = rows[new.fine[rows] @ self.queries.fine[i] >= least[rows]]
            if len(rows):
                self._keep(i, new.vectors[rows] @ query, new.ids[rows])

    def _keep(self, i: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.r_[self.found[i][0], scores], np.r_[self.found[i][1], ids]
        order = np.lexsort((ids, -scores))[: self.k]
        self.found[i] = scores[order], ids[order]
        if len(order) == self.k:
            self.least[i] = scores[order[-1]]

    def table(self) -> pa.RecordBatch:
        counts = [len(ids) for _, ids in self.found]
        return pa.RecordBatch.from_pydict({
            "query_id": pa.array(np.repeat(self.queries.ids, counts)),
            "vec_id": pa.array(np.concatenate([ids for _, ids in self.found])),
            "score": pa.array(np.concatenate([scores for scores, _ in self.found])),
        })


def _search(block, k: int):
    """Per partition of candidates, the best ones for every query of a block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(queries, k) for queries in _by_length(*block.value, _CANDIDATES)]
        for batch in batches:
            for new in _by_length(batch["id"], batch["vector"], _CANDIDATES):
                for queries in best:
                    if queries.queries.vectors.shape[1] == new.vectors.shape[1]:
                        queries.meet(new)
        for queries in best:
            yield queries.table()

    return search


def top_k(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for every row that ``is_query`` the
    ``k`` other rows with the highest inner product, ties to the smaller id.

    ``vector_col`` holds arrays of whole numbers; scores are exact while they
    fit 64 bits. Vectors meet others of their own length only. Rows whose id or
    vector is NULL take no part, and a row never meets rows of its own id. Rows
    that repeat an id are candidates of their own; as queries they count once,
    with the smallest vector. Fewer candidates than ``k`` give fewer rows.

    Queries are taken in blocks of ``QUERY_BLOCK``: each is sent to all tasks,
    which read their share of the candidates once and return ``k`` rows per
    query. The candidates are never shuffled.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"), is_query.alias("q"))
    rows = written(rows.filter("id is not null and forall(vector, x -> x is not null)"), "nearest")
    queries = rows.filter("q").groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = -(-queries.count() // QUERY_BLOCK)
    if blocks > 1:
        # Dealt in turn, so that blocks are of one size.
        queries = written(queries.repartition(blocks).withColumn("block", F.spark_partition_id() % blocks), "nearest")
    found = []
    for n in range(blocks):
        block = queries.filter(F.col("block") == n) if blocks > 1 else queries
        table = block.select("id", "vector").toArrow().combine_chunks()
        sent = spark.sparkContext.broadcast((table["id"].chunk(0), table["vector"].chunk(0)))
        best = rows.select("id", "vector").mapInArrow(_search(sent, k), "query_id bigint, vec_id bigint, score bigint")
        found.append(written(_ranked(best, k), "nearest"))
        sent.unpersist()
    if not found:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _ranked(best: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

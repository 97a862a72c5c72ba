"""How document filters interact: what each removes, in every order.

A document becomes a word of 32 bits, its truth table: the bit of a subset of
the five filters is set if the document survives all of them. The survivors of
every subset are then positional popcounts of these words. They are counted
with carry-save adders, which fold three words into a sum and a carry at a
time, so a partition of any size becomes 32 numbers. Whatever an order of the
filters keeps and removes follows from the survivors of subsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.batches import written

FILTERS = "ABCDE"
_SUBSETS = 1 << len(FILTERS)
# By the filters that a document fails (as bits), the subsets that it survives.
SURVIVAL_WORDS = np.array(
    [sum(1 << subset for subset in range(_SUBSETS) if not subset & failed) for failed in range(_SUBSETS)], np.uint32
)
# Label groups whose survivors are counted, besides all documents.
_GROUPS = ("all", "good", "toxic")


def text_failures(text: str, words: str) -> list[Column]:
    """Whether a text fails A: under 200 words, B: under half of the words
    distinct, C: over 2 % capitals, D: a symbol of ``#$%&*|``."""
    count, distinct = F.size(words).cast("bigint"), F.size(F.array_distinct(words)).cast("bigint")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("bigint")
    return [
        count < 200,
        100 * distinct < 50 * count,
        100 * capitals > 2 * F.length(text).cast("bigint"),
        F.col(text).rlike(r"[#$%&*|]"),
    ]


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of some 32-bit words have each bit set."""
    counts = np.zeros(32, np.int64)
    weight = 1
    while len(words):
        carries = []
        while len(words) > 2:
            whole = len(words) // 3 * 3
            a, b, c = words[:whole].reshape(3, -1)
            odd = a ^ b
            carries.append(a & b | odd & c)
            words = np.concatenate([odd ^ c, words[whole:]])
        for word in words:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & np.uint32(1)).astype(np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part of a batch: the survivors of every subset, by label group."""
    for batch in batches:
        parts = batch["part"].dictionary_encode()
        part = parts.indices.to_numpy()
        words = SURVIVAL_WORDS[batch["failed"].to_numpy(zero_copy_only=False)]
        labelled = [np.ones(len(part), bool), *(batch[g].to_numpy(zero_copy_only=False) for g in _GROUPS[1:])]
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order])) + 1
        runs = np.split(order, cuts) if len(order) else []
        counts = [np.array([positional_popcount(words[run[mask[run]]]) for run in runs], np.int64) for mask in labelled]
        yield pa.RecordBatch.from_pydict({
            "part": parts.dictionary.take(pa.array([part[run[0]] for run in runs], pa.int32())),
            **{g: pa.array(list(c), pa.list_(pa.int64())) for g, c in zip(_GROUPS, counts)},
        })


def _reports(batches: Iterator[pa.RecordBatch], orders: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Per part and order of the filters, the effect of each step."""
    order = np.array([[FILTERS.index(f) for f in o] for o in orders])
    bit = 1 << order
    after = np.cumsum(bit, axis=1)
    before = after - bit
    everything = _SUBSETS - 1
    for batch in batches:
        for part, *counts in zip(*(batch[c].to_pylist() for c in ("part", *_GROUPS))):
            survivors, good, toxic = (np.array(c, np.int64) for c in counts)
            removed = survivors[before] - survivors[after]
            failing = survivors[0] - survivors[bit]
            shares = np.zeros(len(FILTERS), np.int64)
            np.add.at(shares, order, removed)
            columns = {
                "kept": survivors[after],
                "removed": removed,
                "redundant": failing - removed,
                "unique_fails": survivors[everything - bit] - survivors[everything],
                "good_lost": good[before] - good[after],
                "toxic_lost": toxic[before] - toxic[after],
                "shapley": shares[order],
            }
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part] * order.size, pa.string()),
                "filter_order": pa.array(np.repeat(orders, len(FILTERS)).tolist(), pa.string()),
                "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders))),
                **{name: pa.array(values.ravel()) for name, values in columns.items()},
            })


def audit_filters(docs: DataFrame, id_col: str, part_col: str, text_col: str, labels: DataFrame) -> DataFrame:
    """What the filters A to D of ``text_failures`` and E (the text of a smaller
    id repeated) keep and remove, per part and order of application.

    ``labels`` has the columns doc_id, quality and toxic; a document counts as
    good or toxic if any of its rows says so. One row per part, filter_order
    (each of the 120 orders) and step: documents kept after the step, removed
    by it, redundant (failing its filter, but removed before), unique_fails
    (failing no other filter), good_lost and toxic_lost among the removed, and
    shapley, what its filter removes in total over all orders. A NULL part is
    the empty text, and so is a NULL text; words are runs without ASCII white
    space. A document without an id neither repeats another nor is repeated.
    An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), F.coalesce(text_col, F.lit("")).alias("text"))
    split = texts.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    failed = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(text_failures("text", "words"))), F.lit(0))
    measured = written(
        split.select("id", "part", failed.alias("failed"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")), "interactions"
    )
    # The copies of a text meet only in partial minima; rows are joined by id.
    first = measured.filter("id is not null").groupBy("digest").agg(F.min("id").alias("id")).withColumn("_first", F.lit(True))
    flags = labels.filter("quality = 1 or toxic = 1").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    repeats = F.col("_first").isNull() & F.col("id").isNotNull()
    words = measured.join(first, ["id", "digest"], "left").join(flags, "id", "left").select(
        "part",
        (F.col("failed") + F.when(repeats, 1 << FILTERS.index("E")).otherwise(0)).alias("failed"),
        *[F.coalesce(g, F.lit(False)).alias(g) for g in _GROUPS[1:]],
    )
    lists = ", ".join(f"`{g}` array<bigint>" for g in _GROUPS)
    partial = words.mapInArrow(_survivors, f"part string, {lists}")
    sums = partial.groupBy("part").agg(
        *[F.array(*[F.sum(F.col(g)[i]) for i in range(_SUBSETS)]).alias(g) for g in _GROUPS]
    )
    orders = ["".join(p) for p in permutations(FILTERS)]
    measures = ", ".join(f"{m} bigint" for m in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return sums.mapInArrow(lambda batches: _reports(batches, orders), f"part string, filter_order string, step int, {measures}")

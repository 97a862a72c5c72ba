"""Mixing sources to target weights by Pfair scheduling.

Each source is cut into blocks. Time is counted in slots of one block, and the
target weights are whole numbers of blocks per period. Within a period of L
slots, block j of a source with a blocks may start at slot floor(j * L / a) and
must be placed before slot ceil((j + 1) * L / a); the earliest deadline goes
first. Every block then meets its deadline, so at any point of the mixture each
source is less than one block from its exact share.

A source that runs out leaves the later periods, and the others keep their
weights relative to each other: each document appears exactly once.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.numbering import numbered

# Sources that a mixture may have; their counts and weights pass the driver.
MAX_SOURCES = 1000


def _source_counts(docs: DataFrame, source: str) -> dict[str | None, int]:
    rows = docs.groupBy(source).count().limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} values in {source}: name groups of sources instead")
    return {row[0]: row[1] for row in rows}


def tempered_weights(counts: dict[str | None, int], exponent: float) -> dict[str | None, float]:
    """Weights that follow the sizes to a power: 1 keeps the sizes' shares, 0
    gives every source the same."""
    return {source: n**exponent for source, n in counts.items()}


def _spans(blocks: list[int], quotas: list[int]) -> list[dict]:
    """Runs of equal periods: first period, first slot, blocks of each source."""
    edges = sorted({0} | {n // q + k for n, q in zip(blocks, quotas) for k in (0, 1)})
    spans, slot = [], 0
    for first, end in zip(edges, edges[1:]):
        own = [max(0, min(q, n - first * q)) for n, q in zip(blocks, quotas)]
        spans.append({"span": len(spans), "first": first, "slot": slot, "length": sum(own), "own": own})
        slot += (end - first) * sum(own)
    return spans


def _scheduled(span: Column) -> Column:
    """The (source, block) of each slot of a period, earliest deadline first."""
    length, own = span["length"], span["own"]

    def next_block(state: Column, slot: Column) -> Column:
        waiting = F.transform(state["next"], lambda j, s: F.struct(
            F.ceil((j + 1) * length / F.greatest(own[s], F.lit(1))).alias("deadline"), s.alias("source"), j.alias("block"),
            ((j < own[s]) & (j * length <= slot * own[s] + own[s] - 1)).alias("released"),
        ))
        return F.array_min(F.filter(waiting, lambda w: w["released"]))

    def place(state: Column, slot: Column) -> Column:
        chosen = F.transform(F.array(next_block(state, slot)), lambda c: F.struct(
            F.transform(state["next"], lambda j, s: F.when(s == c["source"], j + 1).otherwise(j)).alias("next"),
            F.concat(state["placed"], F.array(F.struct(c["source"].alias("source"), c["block"].alias("block")))).alias("placed"),
        ))
        return chosen[0]

    start = F.struct(
        F.transform(own, lambda _: F.lit(0).cast("bigint")).alias("next"),
        F.expr("cast(array() as array<struct<source: int, block: bigint>>)").alias("placed"),
    )
    return F.aggregate(F.sequence(F.lit(0).cast("bigint"), length - 1), start, place, lambda s: s["placed"])


def _span_of(period: Column, firsts: list[int]) -> Column:
    """The last span that starts at or before ``period``, by bisection."""

    def within(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high + 1) // 2
        return F.when(period < firsts[middle], within(low, middle - 1)).otherwise(within(middle, high))

    return within(0, len(firsts) - 1)


def mix_sources(
    docs: DataFrame,
    source: str,
    by: str,
    weights: dict[str | None, float] | None = None,
    block_rows: int = 1,
    period: int = 200,
) -> DataFrame:
    """``docs`` with ``mix_slot``, the place of the row's block in the mixture,
    and ``mix_row``, its place in the block.

    ``weights`` holds a positive number per source; a source without one
    counts as 0 and gets the least share, one block per period. By default the
    weights are the square roots of the sources' sizes. A period should hold
    several blocks per source; a longer one renders the weights more finely. A missing source name
    is a source of its own. Rows are taken from each source in a fixed shuffle
    of ``by``. An empty table stays empty.
    """
    spark = docs.sparkSession
    counts = _source_counts(docs, source)
    if not counts:
        return docs.withColumn("mix_slot", F.lit(None).cast("bigint")).withColumn("mix_row", F.lit(None).cast("int"))
    weights = tempered_weights(counts, 0.5) if weights is None else weights
    names = sorted(counts, key=lambda name: (name is not None, name))
    total = sum(weights.get(name, 0) for name in names) or 1
    quotas = [max(1, round(period * weights.get(name, 0) / total)) for name in names]
    spans = _spans([-(-counts[name] // block_rows) for name in names], quotas)

    def rows_of(values: list[dict], schema: str) -> DataFrame:
        return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(values)), f"array<struct<{schema}>>")))

    sources = rows_of([{"_name": n, "_source": i, "_quota": q} for i, (n, q) in enumerate(zip(names, quotas))],
                      "_name: string, _source: int, _quota: bigint")
    schedule = (
        rows_of(spans, "span: int, first: bigint, slot: bigint, length: bigint, own: array<bigint>")
        .filter("length > 0")
        .repartition(len(spans), "span")
        .select("span", "first", "slot", "length", F.posexplode(_scheduled(F.struct("length", "own"))).alias("at", "placed"))
        .select(
            F.col("span").alias("_at_span"), F.col("placed.source").alias("_at_source"), F.col("placed.block").alias("_at_block"),
            "first", "length", (F.col("slot") + F.col("at")).alias("slot"),
        )
    )
    cut = (
        # At most MAX_SOURCES rows.
        docs.join(F.broadcast(sources), docs[source].eqNullSafe(F.col("_name")))
        .transform(numbered, "_source", by, "_number")
        .withColumn("_block", F.floor(F.col("_number") / block_rows))
        .withColumn("_period", F.floor(F.col("_block") / F.col("_quota")))
        .withColumn("_span", _span_of(F.col("_period"), [s["first"] for s in spans]))
    )
    placed = cut.join(
        schedule,
        (F.col("_span") == F.col("_at_span"))
        & (F.col("_source") == F.col("_at_source"))
        & (F.col("_block") % F.col("_quota") == F.col("_at_block")),
    )
    return placed.select(
        *[docs[c] for c in docs.columns],
        (F.col("slot") + (F.col("_period") - F.col("first")) * F.col("length")).alias("mix_slot"),
        (F.col("_number") % block_rows).cast("int").alias("mix_row"),
    )

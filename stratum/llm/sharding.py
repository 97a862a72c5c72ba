"""Shards of nearly equal size: a minimax partition of an ordered corpus.

The corpus is an ordered list of atomic units. A capacity is feasible if
filling one shard after the other, never beyond the capacity, needs no more
shards than there are. Binary search finds the smallest feasible capacity. Below
it, the corpus is cut so that the shards still to come share the rest evenly: a
unit larger than a fair share then leaves no other shard short or empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stratum.llm.batches import written
from stratum.llm.numbering import numbered

# Units that a corpus is divided into. A unit is far below a shard in size,
# unless one group of equal texts is larger.
UNITS = 1 << 14


def _fill(sizes: Column, capacity: Column) -> Column:
    """The number of shards that filling up to ``capacity`` needs."""
    start = F.struct(F.lit(1).alias("shards"), F.lit(0).cast("bigint").alias("held"))

    def put(state: Column, size: Column) -> Column:
        fits = state["held"] + size <= capacity
        return F.struct(
            F.when(fits, state["shards"]).otherwise(state["shards"] + 1).alias("shards"),
            F.when(fits, state["held"] + size).otherwise(size).alias("held"),
        )

    return F.aggregate(sizes, start, put, lambda s: s["shards"])


def _capacity(sizes: Column, total: Column, largest: Column, shards: int) -> Column:
    """The smallest capacity for which ``shards`` shards are enough."""
    least = F.greatest(largest, F.ceil(total / shards))
    # Filling leaves less than the largest unit free in a shard.
    most = F.ceil(total / shards) + largest
    start = F.struct(least.cast("bigint").alias("low"), most.cast("bigint").alias("high"))

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2).cast("bigint")
        enough = _fill(sizes, middle) <= shards
        return F.when(state["low"] >= state["high"], state).otherwise(F.struct(
            F.when(enough, state["low"]).otherwise(middle + 1).alias("low"),
            F.when(enough, middle).otherwise(state["high"]).alias("high"),
        ))

    return F.aggregate(F.sequence(F.lit(1), F.lit(62)), start, halve, lambda s: s["high"])


def _latest_starts(units: Column, capacity: Column) -> Column:
    """Where the last shard, the last two, ... start at the earliest: the
    positions that filling from the end leads to."""
    start = F.struct(F.lit(0).cast("bigint").alias("held"), F.expr("cast(array() as array<int>)").alias("starts"))

    def put(state: Column, unit: Column) -> Column:
        fits = state["held"] + unit["size"] <= capacity
        return F.struct(
            F.when(fits, state["held"] + unit["size"]).otherwise(unit["size"]).alias("held"),
            F.when(fits, state["starts"]).otherwise(F.concat(state["starts"], F.array(unit["at"] + 1))).alias("starts"),
        )

    return F.aggregate(F.reverse(units), start, put, lambda s: s["starts"])


def _even_cuts(units: Column, latest: Column, capacity: Column, shares: Column, shards: int) -> Column:
    """The position of each shard's first unit, without the first shard's.

    A shard ends where it is nearest to an even part of what is left, if the
    units that follow fit into the other shards, and at the capacity at last.
    """
    zero = F.lit(0).cast("bigint")
    start = F.struct(
        zero.alias("held"), zero.alias("share"), shares.alias("rest"), F.expr("cast(array() as array<int>)").alias("cuts")
    )

    def put(state: Column, unit: Column) -> Column:
        left = shards - F.size(state["cuts"])
        room = (left > 1) & (unit["at"] >= F.coalesce(F.get(latest, left - 2), F.lit(0)))
        enough = (2 * state["share"] + unit["share"]) * left > 2 * state["rest"]
        last_units = F.size(units) - unit["at"] < left
        ends = (state["held"] > 0) & ((state["held"] + unit["size"] > capacity) | (room & (enough | last_units)))
        return F.struct(
            F.when(ends, unit["size"]).otherwise(state["held"] + unit["size"]).alias("held"),
            F.when(ends, unit["share"]).otherwise(state["share"] + unit["share"]).alias("share"),
            F.when(ends, state["rest"] - state["share"]).otherwise(state["rest"]).alias("rest"),
            F.when(ends, F.concat(state["cuts"], F.array(unit["at"]))).otherwise(state["cuts"]).alias("cuts"),
        )

    return F.aggregate(units, start, put, lambda s: s["cuts"])


def cut_units(units: DataFrame, shards: int, in_order: bool = True) -> DataFrame:
    """(unit, shard) for a table of at most UNITS rows (unit, size).

    Unless ``in_order``, units of more than half a fair share come first, the
    largest at the head, so that small ones can level out the rest.
    """
    total = F.col("total")
    packed = units.agg(
        F.collect_list(F.struct("unit", "size")).alias("units"), F.sum("size").alias("total"), F.max("size").alias("largest")
    ).filter(F.size("units") > 0)
    ahead = lambda u: F.lit(0).cast("bigint") if in_order else F.when(u["size"] * 2 * shards > total, -u["size"]).otherwise(0)
    ordered = F.array_sort(F.transform("units", lambda u: F.struct(ahead(u).alias("ahead"), u["unit"].alias("unit"), u["size"].alias("size"))))
    # What each shard gets if units above a fair share have one to themselves.
    large = F.filter("units.size", lambda s: s * shards > total)
    above = F.aggregate(large, F.lit(0).cast("bigint"), lambda held, s: held + s)
    fair = F.ceil((total - above) / F.greatest(shards - F.size(large), F.lit(1))).cast("bigint")
    placed = (
        packed.withColumns({"fair": F.greatest(fair, F.lit(1)), "units": ordered})
        .withColumn("numbered", F.transform("units", lambda u, at: F.struct(u["unit"].alias("unit"), at.alias("at"), u["size"].alias("size"))))
        # As an array, the fair share is worked out once and not per unit.
        .withColumn("units", F.zip_with("numbered", F.array_repeat("fair", F.size("units")), lambda u, fair: F.struct(
            u["unit"].alias("unit"), u["at"].alias("at"), u["size"].alias("size"), F.least(u["size"], fair).alias("share"))))
        .withColumn("capacity", _capacity(F.col("units.size"), total, F.col("largest"), shards))
        .withColumns({
            "latest": _latest_starts(F.col("units"), F.col("capacity")),
            "shares": F.aggregate("units.share", F.lit(0).cast("bigint"), lambda held, s: held + s),
        })
        .withColumn("cuts", _even_cuts(F.col("units"), F.col("latest"), F.col("capacity"), F.col("shares"), shards))
    )
    return placed.select("cuts", F.explode("units").alias("placed")).select(
        "placed.unit", F.size(F.filter("cuts", lambda c: c <= F.col("placed.at"))).alias("shard")
    )


def shard_texts(docs: DataFrame, by: str, text: str, shards: int) -> DataFrame:
    """(``by``, size, text_crc32, shard, slot) per row, equal texts together.

    The order is that of the texts' hashes, after texts with very many copies,
    so a shard is a sample of the corpus and copies of a text share a unit. Size counts the text's UTF-8
    bytes plus 1; an absent text counts as an empty one. ``slot`` numbers a
    shard's rows from 0 without gaps. With fewer groups than shards, some
    shards stay empty. Other columns of ``docs`` are ignored.
    """
    whole = F.coalesce(text, F.lit(""))
    sized = written(
        docs.select(
            F.col(by),
            (F.octet_length(whole) + 1).cast("bigint").alias("size"),
            F.crc32(whole.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(whole), 64 - (UNITS.bit_length() - 1)).alias("unit"),
        ),
        "shards",
    )
    cuts = cut_units(sized.groupBy("unit").agg(F.sum("size").alias("size")), shards, in_order=False)
    # At most UNITS rows.
    return numbered(sized.join(F.broadcast(cuts), "unit"), "shard", by, "slot").select(by, "size", "text_crc32", "shard", "slot")


def _stored_order(docs: DataFrame) -> tuple[Column, Column]:
    """The file and the row within it, or the partition and the row for rows
    that don't come from files."""
    try:
        docs.select("_metadata.row_index")
        return F.col("_metadata.file_path"), F.col("_metadata.row_index")
    except AnalysisException:
        row = F.monotonically_increasing_id()
        return F.spark_partition_id().cast("string"), row.bitwiseAND((1 << 33) - 1)


def shard_in_order(docs: DataFrame, text: str, shards: int) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``: contiguous pieces of the order in
    which the rows are stored, nearly equal in bytes of text.

    A row's position is the rows of earlier files plus its row in its own.
    Units are equal ranges of positions. Columns of ``docs`` that have the two
    new names are replaced.
    """
    file, row = _stored_order(docs)
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    placed = docs.select("*", file.alias("_file"), row.alias("_row"))
    files = placed.groupBy("_file").agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    # One short row per file passes this window.
    files = files.select(
        F.col("_file").alias("_name"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    files = written(files, "shards")
    position = F.col("_before") + F.col("_row")
    placed = placed.join(files, F.col("_file") == F.col("_name")).withColumn("_position", position).withColumn(
        "_unit", F.floor(F.col("_position") * UNITS / F.col("_total"))
    )
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 1
    units = placed.groupBy(F.col("_unit").alias("unit")).agg(F.sum(size).alias("size"), F.min("_position").alias("first"))
    units = written(units, "shards")
    cuts = cut_units(units.select("unit", "size"), shards).join(units.select("unit", "first"), "unit")
    cuts = cuts.select(
        F.col("unit").alias("_cut"), F.col("shard").alias("_shard"), F.min("first").over(Window.partitionBy("shard")).alias("_first")
    )
    # At most UNITS rows.
    return placed.join(F.broadcast(cuts), F.col("_unit") == F.col("_cut")).select(
        *names, F.col("_shard").alias("shard"), (F.col("_position") - F.col("_first")).alias("slot")
    )

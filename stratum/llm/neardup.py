"""Groups of near-duplicate texts: an exact Jaccard self-join on word shingles.

Candidates come from PartEnum signatures and every link is verified on the
whole shingle sets. Texts with equal sets count as one node, so copies never
meet each other. A bucket (the nodes that share a signature) is first joined
only with its smallest node. Buckets that still hold several components are
joined with one further node each: a large group is connected by few of its
pairs. Only then are the pairs between different components of one bucket
joined. All joins are behind two exact bounds on the similarity: the set sizes
and a parity sketch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.batches import as_lists, text_slices, written
from stratum.llm.components import connected_components
from stratum.llm.partenum import signatures
from stratum.llm.shingles import mix, shingle_sets

# 64-bit words of the parity sketch.
_PARITY_WORDS = 16
_PARITY = [f"p{i}" for i in range(_PARITY_WORDS)]


def _parities(sets: list[np.ndarray]) -> np.ndarray:
    """Per set and bit, whether an odd number of its elements fall on the bit.
    Sets that differ in d elements differ in at most d bits."""
    bits = 64 * _PARITY_WORDS
    packed = np.empty((len(sets), _PARITY_WORDS), np.int64)
    for i, elements in enumerate(sets):
        counts = np.bincount((elements >> np.uint64(20)).astype(np.int64) % bits, minlength=bits)
        packed[i] = np.packbits(counts & 1).view(np.int64)
    return packed


def _nodes(sets: list[np.ndarray]) -> np.ndarray:
    """One number for each distinct set."""
    sizes = np.array([len(s) for s in sets], np.uint64)
    return mix(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64) ^ sizes).view(np.int64)


def _sketch(size: int):
    @F.arrow_udf(f"n bigint, node bigint, {', '.join(f'{p} bigint' for p in _PARITY)}")
    def sketch(texts: pa.Array) -> pa.Array:
        parts = []
        for part in text_slices(texts):
            sets = shingle_sets(part, size)
            parity = _parities(sets)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.array([len(s) for s in sets], np.int64)), pa.array(_nodes(sets))]
                + [pa.array(parity[:, i].copy()) for i in range(_PARITY_WORDS)],
                ["n", "node", *_PARITY],
            ))
        return pa.concat_arrays(parts)

    return sketch


def _signed(size: int, percent: int):
    @F.arrow_udf("node bigint, signatures array<bigint>")
    def signed(texts: pa.Array) -> pa.Array:
        parts = []
        for part in text_slices(texts):
            sets = shingle_sets(part, size)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(_nodes(sets)), as_lists(signatures(sets, percent), pa.int64())], ["node", "signatures"]
            ))
        return pa.concat_arrays(parts)

    # Spark would otherwise work out the signatures once for each field.
    return signed.asNondeterministic()


def _node_of(size: int):
    @F.arrow_udf("bigint")
    def node_of(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array(_nodes(shingle_sets(part, size))) for part in text_slices(texts)])

    # Spark would otherwise work out the node of every text before the join.
    return node_of.asNondeterministic()


def _similar(size: int, percent: int):
    @F.arrow_udf("boolean")
    def similar(texts: pa.Array, others: pa.Array) -> pa.Array:
        found: list[bool] = []
        for part in text_slices(texts):
            beside = others.slice(len(found), len(part))
            sets = zip(shingle_sets(part, size), (s for own in text_slices(beside) for s in shingle_sets(own, size)))
            for x, y in sets:
                common = len(np.intersect1d(x, y, assume_unique=True))
                found.append(common * 100 >= (len(x) + len(y) - common) * percent)
        return pa.array(found, pa.bool_())

    return similar


def _may_link(percent: int) -> Column:
    """Whether the sizes and parities of ``x`` and ``y`` allow the similarity."""
    apart = F.lit(0)
    for p in _PARITY:
        apart = apart + F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}")))
    return (
        (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
        & (apart * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent))
    )


def similar_groups(docs: DataFrame, id_col: str, text_col: str, words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) per row of ``docs``.

    Two texts link when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; the component is the smallest id
    reachable over links. A text of fewer words is one shingle. A text that is
    absent or has no words has size 0, links with nothing and is its own
    component. Other columns of ``docs`` are ignored; an empty table gives an
    empty result. Rows that repeat an id stay, with that id's component.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = written(texts.select("id", _sketch(words)("text").alias("s")).select("id", "s.*"), "signatures")
    # One text stands for each node: sizes and parities follow from the set.
    nodes = written(
        sketched.filter("n > 0").groupBy("node").agg(F.min("id").alias("id"), *[F.min(c).alias(c) for c in ["n", *_PARITY]]),
        "nodes",
    )
    # Most signatures have one node. They are by far the largest part: all of
    # them pass one shuffle, once, and only shared ones are written.
    bucket = Window.partitionBy("signature")
    members = written(
        texts.select(_signed(words, percent)("text").alias("of"))
        .select("of.node", F.explode("of.signatures").alias("signature"))
        .withColumns({"center": F.min("node").over(bucket), "last": F.max("node").over(bucket)})
        .filter("center < last")
        .select("signature", "node", "center")
        .distinct(),
        "buckets",
    )

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that reach the similarity."""
        pairs = written(pairs, "pairs")
        ids = written(
            pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("node", "id"), "pairs"
        )
        # Rows that repeat an id may hold texts of other nodes. Texts take half
        # the room of their sets; both joins read them from one shuffle.
        held = texts.join(ids, "id").select("node", "text", _node_of(words)("text").alias("of"))
        held = held.filter("of = node").select("node", "text").dropDuplicates(["node"])
        return written(
            pairs.join(held.alias("x"), F.col("a") == F.col("x.node"))
            .join(held.alias("y"), F.col("b") == F.col("y.node"))
            .filter(_similar(words, percent)("x.text", "y.text"))
            .select("a", "b"),
            "links",
        )

    starred = members.filter("node != center").select(F.col("center").alias("a"), F.col("node").alias("b")).distinct()
    links = linked(
        starred.join(nodes.alias("x"), F.col("a") == F.col("x.node"))
        .join(nodes.alias("y"), F.col("b") == F.col("y.node"))
        .filter(_may_link(percent))
        .select("a", "b")
    )
    roots = connected_components(links)

    def mixed(held: DataFrame) -> DataFrame:
        """The members of buckets that hold several components."""
        several = held.groupBy("signature").agg(F.min("root").alias("_r"), F.max("root").alias("_q")).filter("_r < _q").select("signature")
        return written(held.join(several, "signature"), "rest")

    def rooted(held: DataFrame, roots: DataFrame) -> DataFrame:
        return held.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))

    rest = mixed(rooted(members.filter("node != center").select("signature", "node"), roots))
    sketches = nodes.drop("id")
    # Every bucket has a centre of its own, so that one group has many.
    centers = rest.groupBy("signature").agg(F.min_by("node", F.xxhash64("node", "signature")).alias("node"))
    centers = rest.join(centers, ["signature", "node"]).join(sketches, "node")
    starred = (
        rest.join(sketches, "node").alias("x").join(centers.alias("y"), (F.col("x.signature") == F.col("y.signature")) & (F.col("x.root") != F.col("y.root")) & _may_link(percent))
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .distinct()
    )
    links = links.unionByName(linked(starred))
    rest = mixed(rooted(rest.drop("root"), connected_components(links)))
    rest = written(rest.join(sketches, "node"), "rest")
    across = (
        rest.alias("x").join(rest.alias("y"), (F.col("x.signature") == F.col("y.signature")) & (F.col("x.root") < F.col("y.root")) & _may_link(percent))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )
    roots = connected_components(links.unionByName(linked(across)))

    grouped = sketched.select("id", "n", "node").join(roots, "node", "left").withColumn(
        # Texts without words share a node but not a group.
        "root", F.when(F.col("n") > 0, F.coalesce("root", "node"))
    )
    smallest = grouped.filter("n > 0").groupBy("root").agg(F.min("id").alias("component_id"))
    return grouped.join(smallest, "root", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )

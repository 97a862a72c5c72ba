"""A Merkle manifest of a dataset: one digest vouches for every row.

Each group of rows has a tree of its own. Its leaves are row digests in id
order; every 16 consecutive nodes are hashed into their parent until one is
left. The groups' roots are the leaves of a last tree in the same way.

Trees are cut into aligned blocks of 256 leaves, so a block is a whole subtree
and one small group of rows. Blocks are hashed level by level into smaller
tables, then every node learns the siblings on its way up, from the root
downwards. A changed row makes a new version of its block, which shares all
nodes but the row's ancestors with the old one; the version goes on upwards
through the siblings that the upper levels hand down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.batches import written

WIDTH = 16
BLOCK = WIDTH**2
_PATH = "array<struct<before: string, after: string>>"

# A node of a block's tree: its digest and its children.
Node = tuple[str, tuple]


def row_digest(columns: Iterable[Column]) -> Column:
    """The digest of a row: each value as its UTF-8 length, ``:`` and text,
    ``-`` where it is NULL, so that no two rows give the same bytes."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _digest(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _parent(children: tuple[Node, ...]) -> Node:
    return _digest(child[0] for child in children), children


def build_block(digests: list[str], whole_tree: bool) -> tuple[Node, int]:
    """The top node of a block and its height. A block of a larger tree has
    the full height even if it is short of nodes."""
    row: list[Node] = [(d, ()) for d in digests]
    height = 0
    while len(row) > 1 or not whole_tree and WIDTH**height < BLOCK:
        row = [_parent(tuple(row[i : i + WIDTH])) for i in range(0, len(row), WIDTH)]
        height += 1
    return row[0], height


def with_leaf(node: Node, height: int, place: int, digest: str) -> Node:
    """A version of the tree in which one leaf has another digest. Only the
    leaf's ancestors are copied."""
    if height == 0:
        return digest, ()
    i, below = divmod(place, WIDTH ** (height - 1))
    children = node[1]
    return _parent((*children[:i], with_leaf(children[i], height - 1, below, digest), *children[i + 1 :]))


def siblings(node: Node, height: int, place: int) -> list[tuple[str, str]]:
    """The digests before and after a leaf's branch, from the leaf upwards."""
    path = []
    while height:
        height -= 1
        i, place = divmod(place, WIDTH**height)
        digests = [child[0] for child in node[1]]
        path.append(("".join(digests[:i]), "".join(digests[i + 1 :])))
        node = node[1][i]
    return path[::-1]


def _climb(digest: str, path: Iterable[tuple[str, str]]) -> str:
    for before, after in path:
        digest = _digest((before, digest, after))
    return digest


def _block_of(nodes: pa.Table) -> tuple[pa.Table, Node, int]:
    nodes = nodes.sort_by("place")
    return nodes, *build_block(nodes["digest"].to_pylist(), nodes["size"][0].as_py() <= BLOCK)


def _top_of_block(nodes: pa.Table) -> pa.Table:
    nodes, top, _ = _block_of(nodes)
    return pa.table({
        "tree": nodes["tree"][:1],
        "place": pa.array([nodes["place"][0].as_py() // BLOCK]),
        "digest": [top[0]],
        "size": pa.array([-(-nodes["size"][0].as_py() // BLOCK)]),
    })


def _above(upper: pa.Table) -> tuple[list[tuple[str, str]], list[str]]:
    return [(p["before"], p["after"]) for p in upper["path"][0].as_py()], upper["roots"][0].as_py()


def _paths_in_block(nodes: pa.Table, upper: pa.Table) -> pa.Table:
    nodes, top, height = _block_of(nodes)
    above, roots = _above(upper)
    paths = [siblings(top, height, i) + above for i in range(len(nodes))]
    return pa.table({
        "tree": nodes["tree"],
        "place": nodes["place"],
        "path": pa.array(
            [[{"before": b, "after": a} for b, a in p] for p in paths],
            pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])),
        ),
        "roots": pa.array([roots] * len(nodes), pa.list_(pa.string())),
    })


def _proofs_in_block(nodes: pa.Table, upper: pa.Table) -> pa.Table:
    nodes, top, height = _block_of(nodes)
    above, roots = _above(upper)
    shared = "".join(b + a for b, a in above)
    unchanged = _climb(top[0], above)
    proofs, folded = [], []
    for i, received in enumerate(nodes["received"].to_pylist()):
        proofs.append(_digest([*(b + a for b, a in siblings(top, height, i)), shared]))
        folded.append(unchanged if received is None else _climb(with_leaf(top, height, i, received)[0], above))
    return pa.table({
        "id": nodes["id"],
        "leaf": nodes["digest"],
        "subroot": pa.array([roots[0]] * len(nodes), pa.string()),
        "root": pa.array([roots[-1]] * len(nodes), pa.string()),
        "proof_sha256": proofs,
        "folded_root": folded,
    })


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within each ``tree``, and
    ``size``, the tree's number of rows.

    Rows are dealt by ranges of tree and order, so a large tree is spread over
    many tasks; only the row counts of the ranges are added up. Equal rows may
    be dealt apart.
    """
    dealt = rows.withColumn("_copy", F.monotonically_increasing_id())
    by = ["tree", *order, "_copy"]
    dealt = dealt.repartitionByRange(*by).sortWithinPartitions(*by).drop("_copy")
    dealt = written(dealt.withColumn("_at", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_at", 33)), "manifest")
    tree = Window.partitionBy("tree")
    ranges = dealt.groupBy("tree", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows")).select(
        "tree", "_range", "_first", F.sum("_rows").over(tree).alias("size"),
        (F.sum("_rows").over(tree.orderBy("_range")) - F.col("_rows")).alias("_before"),
    )
    return (
        dealt.join(ranges, ["tree", "_range"])
        .withColumn("place", F.col("_at") - F.col("_first") + F.col("_before"))
        .drop("_at", "_range", "_first", "_before")
    )


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK)


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tables of block tops above them, up to one per tree."""
    levels = [nodes.select("tree", "place", "digest", "size")]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        tops = levels[-1].groupBy("tree", _block()).applyInArrow(_top_of_block, "tree string, place bigint, digest string, size bigint")
        levels.append(written(tops, "manifest"))
        largest = -(-largest // BLOCK)
    return levels


def _handed_down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The way up of every block of the lowest level: its siblings and the
    roots on the way. ``tops`` holds the ways up of the trees' top nodes."""
    for level in levels[-2:0:-1]:
        tops = written(_joined(level, tops, _paths_in_block, f"tree string, place bigint, path {_PATH}, roots array<string>"), "manifest")
    return tops


def _joined(nodes: DataFrame, upper: DataFrame, work, schema: str) -> DataFrame:
    return nodes.groupBy("tree", _block()).cogroup(upper.groupBy("tree", "place")).applyInArrow(work, schema)


def verify_rows(rows: DataFrame, group: Column, order: Column, digest: Column, received: Column) -> DataFrame:
    """Every row's place in the manifest, and whether its received form still
    leads to the manifest's root.

    ``digest`` is the digest of a row as the manifest has it, ``received`` the
    digest of its form under test (NULL: the row as it is). ``order`` identifies
    a row and sorts a group's leaves; rows equal in it are sorted by digest.
    Groups, NULL first, are ordered bytewise.

    Returns id, leaf, subroot (of the group), root (of the dataset),
    proof_sha256 (the digest of the siblings from leaf to root), folded_root
    (recomputed from the received form and the siblings) and verified. A group
    of one row has its leaf as subroot; the siblings of a lone leaf of a lone
    group are the empty text. An empty table gives no rows.
    """
    # The sign in front keeps NULL, now the empty text, apart from an empty name.
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))
    leaves = rows.select(tree.alias("tree"), order.alias("id"), digest.alias("digest"), received.alias("received"))
    leaves = written(_placed(written(leaves, "manifest"), ["id", "digest"]), "manifest")
    levels = _levels(leaves)

    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    groups = written(_placed(subroots, ["name"]), "manifest")
    group_levels = _levels(groups)
    start = group_levels[-1].select("tree", "place", F.array().cast(_PATH).alias("path"), F.array("digest").alias("roots"))
    ways = _handed_down([groups, *group_levels], start)
    tops = groups.join(ways.drop("tree"), "place").select(
        F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"), "path", F.concat(F.array("digest"), "roots").alias("roots")
    )
    proofs = _joined(
        leaves, _handed_down(levels, tops), _proofs_in_block,
        f"id {leaves.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string",
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))

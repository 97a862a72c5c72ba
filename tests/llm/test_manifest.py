"""The manifest against a plain recomputation of every tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from stratum.llm import manifest
from stratum.llm.manifest import row_digest, verify_rows


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(leaves):
    """The root over ``leaves`` and each leaf's list of sibling texts."""
    row, owners, paths = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(row) > 1:
        above, groups = [], []
        for i in range(0, len(row), 16):
            run = row[i : i + 16]
            for k in range(len(run)):
                for leaf in owners[i + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(digest(*run))
            groups.append(sum(owners[i : i + 16], []))
        row, owners = above, groups
    return row[0], paths


def expected(rows):
    """Per id the results of verify_rows for rows (id, group, text, changed text)."""
    groups = {}
    for row in rows:
        groups.setdefault("" if row[1] is None else "=" + row[1], []).append(row)
    names = sorted(groups, key=str.encode)
    trees = {n: climb([leaf_of(r[0], r[2]) for r in sorted(groups[n])]) for n in names}
    root, group_paths = climb([trees[n][0] for n in names])
    found = {}
    for name, above in zip(names, group_paths):
        for row, path in zip(sorted(groups[name]), trees[name][1]):
            path = path + above
            folded = leaf_of(row[0], row[3] if row[3] is not None else row[2])
            for before, after in path:
                folded = digest(before, folded, after)
            found[row[0]] = (leaf_of(row[0], row[2]), trees[name][0], root, digest(*(b + a for b, a in path)), folded, folded == root)
    return found


def verified(spark, rows):
    df = spark.createDataFrame(rows, "tree long, place string, digest string, size string")
    received = F.when(F.col("size").isNotNull(), row_digest([F.col("tree"), F.col("size")]))
    result = verify_rows(df, F.col("place"), F.col("tree"), row_digest([F.col("tree"), F.col("digest")]), received)
    return {r[0]: tuple(r)[1:] for r in result.collect()}


def test_every_row_is_proved_and_changed_rows_are_found(spark):
    # One group of several blocks, small ones around the width, a lone row, and
    # names with odd order: absent, empty, upper case, non-ASCII.
    sizes = {"Web": 4600, "b": 16, "a": 17, "é": 1, "": 2, None: 257}
    rows, next_id = [], 0
    for name, size in sizes.items():
        for _ in range(size):
            next_id += 7
            text = None if next_id % 11 == 0 else f"text {next_id} ção"
            rows.append((next_id, name, text, "changed" if next_id % 5 == 0 else text if next_id % 3 == 0 else None))
    assert verified(spark, rows) == expected(rows)


@pytest.mark.parametrize("groups", [1, 300])
def test_one_group_and_many_groups(spark, groups):
    rows = [(i, f"g{i % groups}", f"t{i}", "x" if i % 50 == 0 else None) for i in range(600)]
    assert verified(spark, rows) == expected(rows)


def test_lone_row_and_empty_table(spark):
    assert verified(spark, [(1, None, None, None)]) == expected([(1, None, None, None)])
    assert verified(spark, []) == {}


def test_repeated_rows_have_places_of_their_own(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "id long, text string")
    none = F.lit(None).cast("string")
    rows = verify_rows(df, none, F.col("id"), row_digest([F.col("id"), F.col("text")]), none).collect()
    assert len(rows) == 3 and len({r.root for r in rows}) == 1 and all(r.verified for r in rows)


def test_a_version_shares_all_nodes_but_the_ancestors():
    old, height = manifest.build_block([str(i) for i in range(100)], True)
    new = manifest.with_leaf(old, height, 37, "x")
    assert new[0] != old[0]
    shared = [a is b for a, b in zip(old[1], new[1])]
    assert shared.count(False) == 1 and not shared[2]
    assert sum(a is not b for a, b in zip(old[1][2][1], new[1][2][1])) == 1

"""The filter audit against the filters applied one after another."""

import re
from collections import defaultdict
from itertools import permutations

import numpy as np

from stratum.llm.interactions import audit_filters, positional_popcount

MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failures(row, rows):
    text = row[2] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(o[0] is not None and row[0] is not None and o[0] < row[0] and (o[2] or "") == text for o in rows),
    }


def expected(rows, labels):
    parts = defaultdict(list)
    for row in rows:
        fails = failures(row, rows)
        own = [x for x in labels if x[0] == row[0] and row[0] is not None]
        parts[row[1] or ""].append((fails, any(x[1] == 1 for x in own), any(x[2] == 1 for x in own)))
    result, shares = {}, defaultdict(int)
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[0][f]]
                left = [d for d in left if not d[0][f]]
                failing = [d for d in docs if d[0][f]]
                result[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(sum(d[0].values()) == 1 for d in failing),
                    sum(d[1] for d in gone), sum(d[2] for d in gone),
                ]
                shares[part, f] += len(gone)
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def audited(spark, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, failed string, digest int, words int")
    found = audit_filters(docs, "doc_id", "source", "text", spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    return {(r.part, r.filter_order, r.step): tuple(r[m] for m in MEASURES) for r in found.collect()}


def test_against_filters_applied_in_turn(spark):
    prose = " ".join(f"w{i}" for i in range(200))
    texts = [
        None, "", " \t\n", prose, prose + " # tag", "A B C", "a " * 400, "a " * 400 + "%", prose.upper(), prose + " x", "ÀÉ " * 300,
        "W" * 30 + " " + prose, prose[:-4], " ".join(f"w{i // 2}" for i in range(400)), " ".join(f"w{i // 2}" for i in range(399)) + " w0 w0",
    ]
    rows = [(i * 3 % 97, (None, "", "web", "Web")[i % 4], texts[i * i % len(texts)], "x", 1, 2) for i in range(90)]
    rows += [(None, "web", prose, None, None, None), (None, "web", prose, None, None, None), rows[5]]
    labels = [(i, (1, 0, None)[i % 3], (0, 1)[i % 2]) for i in range(0, 97, 2)] + [(4, 1, 1), (None, 1, 1)]
    assert audited(spark, rows, labels) == expected(rows, labels)


def test_empty_tables(spark):
    assert audited(spark, [], []) == {}
    one = [(1, "s", "a text", None, None, None)]
    assert audited(spark, one, []) == expected(one, [])


def test_carry_save_counts_equal_plain_ones():
    random = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 4, 26, 1000, 4097):
        words = random.integers(0, 1 << 32, n, dtype=np.uint32)
        plain = [(words >> np.uint32(b) & np.uint32(1)).sum(dtype=np.int64) for b in range(32)]
        assert positional_popcount(words).tolist() == plain

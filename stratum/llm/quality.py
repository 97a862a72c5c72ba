"""Quality rules on whole texts, and an isolation forest over their statistics.

A few base rules reject by themselves. The forest isolates points by random
splits: a text whose statistics are unlike those of most others is isolated
after few splits. The threshold comes from labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.batches import text_slices, written
from stratum.llm.shingles import mix

_SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"
_WINDOW = 5
TREES, TREE_ROWS = 200, 256
SCORE_STEPS = 1 << 16
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct")
FEATURES = ("length", "word_length", "symbols", "repeated_lines", "repeated_words", "line_length", "upper", "digits", "marks", "distinct")


def _repeated_words(words: list[str], numbers: np.ndarray) -> int:
    """Words inside windows of five words that occur twice or more."""
    count = len(words) - _WINDOW + 1
    if count < 2:
        return 0
    rolled = np.zeros(count, np.uint64)
    for k in range(_WINDOW):
        rolled = mix(rolled * np.uint64(0x9E3779B97F4A7C15) + numbers[k : k + count])
    order = np.argsort(rolled)
    same = rolled[order][1:] == rolled[order][:-1]
    if not same.any():
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    twice = np.union1d(order[1:][same], order[:-1][same])
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + _WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``_COUNTS``; all 0 for an absent or empty text."""
    if not text:
        return (0,) * len(_COUNTS)
    # Only these six characters separate words, unlike in str.split().
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    known: dict[bytes, int] = {}
    numbers = np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint64, len(words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    points = np.frombuffer(data, np.uint8)
    kinds = np.bincount(points, minlength=256)
    return (
        len(words),
        len(text) - int(kinds[[ord(c) for c in _SPACES]].sum()),
        int(kinds[[ord(c) for c in _SYMBOLS]].sum()),
        len(lines) - len(set(lines)),
        _repeated_words(words, numbers),
        len(lines),
        int(kinds[65:91].sum()),
        int(kinds[48:58].sum()),
        int(kinds[[ord(c) for c in "!?.,;:"]].sum()),
        len(known),
    )


def measure_texts(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the struct ``counts`` of the rules' statistics."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in _COUNTS))
    def counts(texts: pa.Array) -> pa.Array:
        rows = np.array([text_counts(t) for part in text_slices(texts) for t in part], np.int64).reshape(-1, len(_COUNTS))
        return pa.StructArray.from_arrays([pa.array(column.copy()) for column in rows.T], list(_COUNTS))

    return docs.withColumn("counts", counts(text))


def rule_features(counts: str = "counts") -> list[Column]:
    """The statistics that the forest sees, from the struct of counts."""
    c = {name: F.col(f"{counts}.{name}").cast("double") for name in _COUNTS}
    words, chars = F.greatest(c["n_words"], F.lit(1.0)), F.greatest(c["word_chars"], F.lit(1.0))
    lines = F.greatest(c["n_lines"], F.lit(1.0))
    columns = (
        F.log1p(c["n_words"]), chars / words, c["n_symbols"] / chars, c["n_dup_lines"] / lines, c["n_repeat_words"] / words,
        F.log1p(words / lines), c["n_upper"] / chars, c["n_digits"] / chars, c["n_marks"] / words, F.log1p(c["n_distinct"]) / F.log1p(words),
    )
    return [column.alias(name) for column, name in zip(columns, FEATURES)]


@dataclass
class IsolationForest:
    """Complete binary trees as arrays: node i has the children 2i+1, 2i+2."""

    features: np.ndarray  # trees x nodes, -1 at a leaf
    splits: np.ndarray
    depths: np.ndarray  # expected path length at a leaf
    scale: float

    @staticmethod
    def _expected(n: int) -> float:
        """Mean path length of an unsuccessful search among n points."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n

    @classmethod
    def fit(cls, points: np.ndarray, weights: np.ndarray, trees: int = TREES, sample: int = TREE_ROWS, seed: int = 7) -> IsolationForest:
        """``weights``: how often a feature is drawn, relative to the others."""
        draw = np.random.default_rng(seed)
        sample = min(sample, len(points))
        limit = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        nodes = (2 << limit) - 1
        features, splits, depths = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
        for tree in range(trees):
            waiting = [(0, 0, points[draw.choice(len(points), sample, replace=False)])]
            while waiting:
                node, depth, own = waiting.pop()
                spread = np.flatnonzero((np.ptp(own, axis=0) > 0) & (weights > 0)) if len(own) > 1 else []
                if depth == limit or not len(spread):
                    depths[tree, node] = depth + cls._expected(len(own))
                    continue
                feature = draw.choice(spread, p=weights[spread] / weights[spread].sum())
                split = draw.uniform(own[:, feature].min(), own[:, feature].max())
                features[tree, node], splits[tree, node] = feature, split
                left = own[:, feature] < split
                waiting += [(2 * node + 1, depth + 1, own[left]), (2 * node + 2, depth + 1, own[~left])]
        return cls(features, splits, depths, cls._expected(sample) or 1.0)

    def score(self, points: np.ndarray) -> np.ndarray:
        """From 0 to 1; anomalies are near 1."""
        total, rows = np.zeros(len(points)), np.arange(len(points))
        for features, splits, depths in zip(self.features, self.splits, self.depths):
            node = np.zeros(len(points), np.int64)
            while (inner := features[node] >= 0).any():
                right = points[rows, np.maximum(features[node], 0)] >= splits[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += depths[node]
        return 2 ** (-total / len(self.features) / self.scale)


def separation(labelled: DataFrame) -> np.ndarray:
    """Per feature, how well it tells labelled rows apart: from 0, by chance,
    to 1, without error (the rank correlation of values and labels).

    Ranks follow from the rows of each value. Values are rounded on a log
    scale, so there are not many of them, however many rows there are."""
    values = F.array(*[F.struct(F.lit(i).alias("feature"), F.round(F.log1p(name), 4).alias("value")) for i, name in enumerate(FEATURES)])
    counted = labelled.select("good", F.inline(values)).groupBy("feature", "value").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    until = F.sum("bad").over(Window.partitionBy("feature").orderBy("value"))
    ranked = counted.withColumn("ranks", F.col("good").cast("double") * (2 * until - F.col("bad")))
    found = ranked.groupBy("feature").agg(F.abs(F.sum("ranks") / F.sum("good") / F.sum("bad") - 1).alias("separation")).collect()
    return np.array([r["separation"] for r in sorted(found)])


def calibrated_threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, keep: float) -> float:
    """The threshold that best separates labelled rows (true minus false
    rejections), among those that keep the share ``keep`` of the good ones.
    ``scores`` ascend; ``good`` and ``bad`` are the rows that have each.
    Without bad rows it is the share alone."""
    kept = np.cumsum(good) / good.sum()
    least = int(np.argmax(kept >= keep))
    if not bad.any():
        return float(scores[least])
    gain = kept - np.cumsum(bad) / bad.sum()
    return float(scores[least + int(np.argmax(gain[least:]))])


def judge_quality(
    measured: DataFrame,
    by: str,
    labels: DataFrame,
    label_by: str,
    label: str,
    keep: float = 0.995,
) -> DataFrame:
    """``measured`` (with ``counts``) with base_failed, anomaly and kept.

    The base rules ask for ten words, and for at most a fifth of the words in
    repeated windows. All labelled rows that pass them decide how often each
    feature is split and where the threshold lies. The trees of an isolation
    forest are each grown on a few rows, which are drawn from all of them.
    Without rows labelled 1 only the base rules decide.
    """
    failed = (F.col("counts.n_words") < 10) | (100 * F.col("counts.n_repeat_words") > 20 * F.col("counts.n_words"))
    judged = measured.withColumn("base_failed", failed)
    known = labels.select(F.col(label_by).alias("_by"), F.col(label).alias("_label")).filter("_by is not null and _label is not null")
    labelled = written(
        judged.filter("not base_failed")
        .join(known, F.col(by) == F.col("_by"))
        .select((F.col("_label") == 1).alias("good"), F.xxhash64("_by").alias("draw"), *rule_features()),
        "labelled",
    )
    n_good, n_bad = labelled.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    if not n_good:
        return judged.withColumn("anomaly", F.lit(None).cast("double")).withColumn("kept", ~F.col("base_failed"))
    # Statistics that tell the labels apart clearly are split most often.
    weights = separation(labelled) ** 8 if n_bad else np.ones(len(FEATURES))
    # Rows for every tree. Anomalies hide each other when there are many: few go
    # into the forest.
    steps, rows = 1 << 20, min(n_good, TREES * TREE_ROWS)
    good_share, bad_share = -(-rows * steps // n_good), -(-(rows // 50 + 1) * steps // max(n_bad, 1))
    drawn = labelled.filter(F.pmod("draw", F.lit(steps)) < F.when(F.col("good"), good_share).otherwise(bad_share)).toPandas().sort_values("draw")
    drawn = drawn if drawn["good"].any() else labelled.filter("good").limit(TREE_ROWS).toPandas()
    forest = IsolationForest.fit(drawn[list(FEATURES)].to_numpy(np.float64), weights)
    shared = measured.sparkSession.sparkContext.broadcast(forest)

    @F.arrow_udf("double")
    def anomaly(*columns: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(np.stack([c.to_numpy(zero_copy_only=False) for c in columns], axis=1)))

    # Rows per score, rounded up to one of 65,536 steps: a threshold on a step
    # rejects the same rows with rounded scores as with exact ones.
    scored = labelled.select("good", (F.ceil(anomaly(*FEATURES) * SCORE_STEPS) / SCORE_STEPS).alias("score"))
    by_score = scored.groupBy("score").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas().sort_values("score")
    threshold = calibrated_threshold(*[by_score[c].to_numpy() for c in ("score", "good", "bad")], keep)
    return judged.withColumn("anomaly", anomaly(*rule_features())).withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") <= threshold)
    )

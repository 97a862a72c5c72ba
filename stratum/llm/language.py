"""Language identification: multinomial naive Bayes over hashed n-grams.

Letters are lower-cased and everything between words counts as one space. The
n-grams of one to three characters are hashed into a fixed number of features,
and the log-probabilities of all features under all languages are broadcast. A
text's score is the sum over its own n-grams only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.batches import text_slices

FEATURE_BITS = 15
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
# Languages that a model may have.
MAX_LANGUAGES = 1000

_LETTERS: np.ndarray | None = None


def _letters() -> np.ndarray:
    """Code point to its lower-case letter, or to a space. Beyond the table
    Unicode has no letters."""
    global _LETTERS
    if _LETTERS is None:
        table = np.full(0x40000, 32, np.uint32)
        for point in range(len(table)):
            if (c := chr(point)).isalpha():
                table[point] = ord(c.lower()[0])
        _LETTERS = table
    return _LETTERS


def _features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each order: the features of all texts, the first and the end of
    those of each text that has a letter, and which texts these are."""
    ends = np.cumsum([len(t or "") + 2 for t in texts])
    points = np.frombuffer("".join(f" {t or ''} " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    table = _letters()
    folded = table[np.minimum(points, len(table) - 1)]
    letter = folded != 32
    own = np.flatnonzero(np.add.reduceat(letter, np.r_[0, ends[:-1]], dtype=np.int64))
    # Letters, one space before each word, and one at the end of each text.
    kept = letter.copy()
    kept[:-1] |= letter[1:]
    kept[ends[own] - 1] = True
    until = np.r_[0, np.cumsum(kept)]
    starts, stops = until[np.r_[0, ends[:-1]][own]], until[ends[own]]
    line = folded[kept]
    hashed = np.zeros(len(line), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        hashed = hashed[: max(0, len(line) - order + 1)] * np.uint32(0x01000193) + line[order - 1 :]
        if order in ORDERS and len(own):
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * order)
            yield mixed >> np.uint32(32 - FEATURE_BITS), np.c_[starts, stops - order + 1], own


@dataclass
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray  # languages x features

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        predicted, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not self.languages or not texts:
            return predicted, scores
        totals, own = None, None
        for features, bounds, own in _features(texts):
            # With a space at both ends a text has three characters at least.
            # What lies between two texts' n-grams is summed and left out.
            cuts = bounds.ravel()
            part = np.stack([
                np.add.reduceat(np.r_[row[features], np.float32(0)], cuts, dtype=np.float64)[::2] for row in self.log_probabilities
            ])
            totals = part if totals is None else totals + part
        if totals is None:
            return predicted, scores
        best = totals.argmax(0)
        scores[own] = 1 / np.exp(totals - totals.max(0)).sum(0)
        for text, language in zip(own.tolist(), best.tolist()):
            predicted[text] = self.languages[language]
        return predicted, scores


def train_language_model(
    labelled: DataFrame, text: str, language: str, by: str, per_language: int = 5000, smoothing: float = 0.5
) -> LanguageModel:
    """Counts n-grams in about ``per_language`` texts of each language, chosen
    by a hash of ``by``; all texts of a rarer language count. Rows without a
    text or a language are left out; without any rows the model is empty."""
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language"), F.xxhash64(by).alias("_draw"))
    rows = rows.filter("text is not null and language is not null")
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()}
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in {language}")
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << FEATURE_BITS), np.float32))
    steps = 1 << 20
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(steps, -(-per_language * steps // sizes[name])))])
    sample = rows.filter(F.pmod("_draw", F.lit(steps)) < share[F.col("language")]).select("language", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), 1 << FEATURE_BITS), np.int64)
        for batch in batches:
            names = np.array([languages.index(name) for name in batch.column(0).to_pylist()])
            seen = 0
            for part in text_slices(batch.column(1)):
                for features, bounds, own in _features(part):
                    for (start, end), which in zip(bounds.tolist(), names[seen + own].tolist()):
                        totals[which] += np.bincount(features[start:end], minlength=totals.shape[1])
                seen += len(part)
        which, feature = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(which, pa.int64()), pa.array(feature, pa.int64()), pa.array(totals[which, feature])], ["which", "feature", "n"]
        )

    # One row per language and feature comes back.
    counted = sample.mapInArrow(count, "which bigint, feature bigint, n bigint").groupBy("which", "feature").agg(F.sum("n").alias("n"))
    counts = np.full((len(languages), 1 << FEATURE_BITS), smoothing)
    table = counted.toPandas()
    counts[table["which"], table["feature"]] += table["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))


def identify_language(docs: DataFrame, text: str, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior probability.
    A text that is absent or has no letter is ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in text_slices(texts):
            predicted, score = shared.value.predict(part)
            names += predicted
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)]))], ["lang", "score"])

    return docs.withColumn("_language", predict(text)).withColumn("lang_pred", F.col("_language.lang")).withColumn(
        "score", F.col("_language.score")
    ).drop("_language")

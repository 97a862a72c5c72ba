"""Benchmark passages in texts, found by one Aho-Corasick scan.

Texts are normalised to words. Every word of the benchmark gets a character of
its own and all other words share one, so a text becomes a string with one
character per word, a window of benchmark words becomes a short key, and an
automaton over all keys finds every occurrence in one pass. Positions in that
string are word positions, which lead back to characters of the original.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of benchmark text in one automaton; a larger benchmark is matched
# by several, each over every text.
BLOCK_CHARS = 4_000_000

# ASCII letters and digits belong to words, as does everything beyond ASCII;
# A-Z is lower-cased.
_AS_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_UPPER = {c: c + 32 for c in range(65, 91)}


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_AS_WORDS).split()


def _character(n: int) -> str:
    """The n-th usable character, past the surrogates' range."""
    return chr(n if n < 0xD800 else n + 0x800)


class PassageMatcher:
    """Finds windows of benchmark words. The automaton is built when a worker
    first uses it; only the items travel."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.items, self.window = items, window
        self._automaton = None

    def __getstate__(self) -> dict:
        return {"items": self.items, "window": self.window, "_automaton": None}

    def _build(self) -> None:
        self._characters: dict[bytes, str] = {}
        keys: dict[str, set[str | None]] = {}
        for item_id, text in self.items:
            words = split_words(text)
            coded = "".join(self._characters.setdefault(w, _character(len(self._characters) + 1)) for w in words)
            for start in range(max(1, len(coded) - self.window + 1) if coded else 0):
                keys.setdefault(coded[start : start + self.window], set()).add(item_id)
        self._automaton = ahocorasick.Automaton()
        for key, ids in keys.items():
            self._automaton.add_word(key, (len(key), ids))
        if keys:
            self._automaton.make_automaton()

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """The number of words, the spans of hit words (first, last), merged
        and in order, and the ids of the items found."""
        if self._automaton is None:
            self._build()
        words = split_words(text)
        if not words or not len(self._automaton):
            return len(words), [], []
        characters = self._characters
        coded = "".join([characters.get(w, "\0") for w in words])
        spans, found = [], set()
        for last, (length, ids) in self._automaton.iter(coded):
            first = last - length + 1
            found |= ids
            while spans and spans[-1][1] >= first - 1:
                first = min(first, spans.pop()[0])
            spans.append((first, last))
        return len(words), spans, sorted(i for i in found if i is not None)


_RESULT = "n_words bigint, spans array<struct<first: bigint, last: bigint, start: bigint, end: bigint>>, items array<string>"


def _search(matcher):
    """``matcher`` is a broadcast PassageMatcher."""

    @F.arrow_udf(_RESULT)
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py()
            n, spans, items = matcher.value.find(text)
            places = [m.span() for m in _WORD.finditer(text.translate(_UPPER))] if spans else []
            rows.append({"n_words": n, "items": items, "spans": [
                {"first": a, "last": b, "start": places[a][0], "end": places[b][1]} for a, b in spans
            ]})
        span = pa.struct([(k, pa.int64()) for k in ("first", "last", "start", "end")])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return search


def find_passages(
    docs: DataFrame, text: str, benchmark: DataFrame, item_id: str, item_text: str, window: int = 10
) -> DataFrame:
    """``docs`` with the struct ``passages``: n_words, n_hit, items, spans.

    A span is a run of words that lie in occurrences of ``window`` consecutive
    words of an item, as word positions and as characters of the original. An
    item of fewer words is one window; one without words is never found. An
    absent text has no words. Items that share an id count as one; words of an
    item without an id are hit, but it is not listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).filter("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // BLOCK_CHARS))
    found = []
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        matcher = spark.sparkContext.broadcast(PassageMatcher([(r["id"], r["text"]) for r in own], window))
        found.append(f"_block_{block}")
        docs = docs.withColumn(found[-1], _search(matcher)(text))
    spans = F.array_sort(F.flatten(F.array(*[F.col(f)["spans"] for f in found])))
    # Spans of different blocks may overlap: count each word once.
    n_hit = F.aggregate(
        spans,
        F.struct(F.lit(-1).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("n")),
        lambda s, x: F.struct(
            F.greatest(s["last"], x["last"]).alias("last"),
            (s["n"] + F.greatest(x["last"] - F.greatest(s["last"], x["first"] - 1), F.lit(0))).alias("n"),
        ),
        lambda s: s["n"],
    )
    listed = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f)["items"] for f in found]))))
    return docs.withColumn("passages", F.struct(
        F.col(found[0])["n_words"].alias("n_words"), n_hit.alias("n_hit"), listed.alias("items"), spans.alias("spans")
    )).drop(*found)

"""Repeated passages across texts, by content-defined chunking.

A gear hash rolls over the bytes of a text, and a text is cut after white
space where the hash falls below a bound. Cuts depend on the last 32 bytes
only, so a passage is cut alike wherever it stands, and insertions shift
nothing. Single chunks are too short to tell a copied passage from common
words, so runs of chunks that hold enough words are compared, by their digests.
The text with the smallest id keeps a run, and it is taken out of the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from stratum.llm.batches import as_lists, text_slices
from stratum.llm.shingles import mix

# Mean number of words of a chunk.
_MEAN_WORDS = 5
# Where the hash finds no cut for so many bytes, as in one word said over and
# over, the text is cut at the next white space.
_MOST_BYTES = 400
_GEAR = mix(np.arange(7, 263, dtype=np.uint64)).astype(np.uint32)
_VALUES = mix(np.arange(1001, 1257, dtype=np.uint64))
_BOUND = np.uint32((1 << 32) // _MEAN_WORDS)
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STEP = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
_POWERS = np.cumprod(np.full(1 << 12, _STEP, np.uint64), dtype=np.uint64)


def chunks(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The end of each chunk in bytes, and its digest."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    rolled = _GEAR[data]
    for width in (1, 2, 4, 8):
        # The hash of 2w bytes from two hashes of w bytes.
        rolled[width:] += rolled[:-width] << np.uint32(width)
    white = _WHITE[data]
    cuts = np.flatnonzero(white & (rolled < _BOUND)) + 1
    ends = cuts if len(cuts) and cuts[-1] == len(data) else np.append(cuts, len(data))
    more = []
    for gap in np.flatnonzero(np.diff(ends, prepend=0) > _MOST_BYTES).tolist():
        start, end = int(ends[gap - 1]) if gap else 0, int(ends[gap])
        spaces = np.flatnonzero(white[start:end]) + start + 1
        while (at := int(np.searchsorted(spaces, start + _MOST_BYTES))) < len(spaces) and spaces[at] < end:
            start = int(spaces[at])
            more.append(start)
    ends = np.union1d(ends, np.array(more, np.int64))
    starts = np.r_[0, ends[:-1]]
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    terms = _VALUES[data] * _POWERS[place & 4095]
    if (ends - starts).max() > 4096:
        terms *= mix((place >> 12).astype(np.uint64)) | np.uint64(1)
    return ends, mix(np.add.reduceat(terms, starts))


def runs(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The end of each chunk in bytes, and the first chunk, the chunk after the
    last, and the digest of each shortest run of ``min_words`` words or more.

    There is a run from every chunk on and one up to every chunk. Any longer
    passage of whole chunks is therefore covered by runs within it.
    """
    ends, digests = chunks(text)
    white = _WHITE[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    words = np.r_[0, np.cumsum(~white & np.r_[True, white[:-1]])][np.r_[0, ends]] if len(ends) else np.zeros(1, np.int64)
    chunk = np.arange(len(words))
    after = np.searchsorted(words, words + min_words)
    before = np.searchsorted(words, words - min_words, side="right") - 1
    onward, upto = after < len(words), before >= 0
    pairs = np.unique(np.r_[chunk[onward] * len(words) + after[onward], before[upto] * len(words) + chunk[upto]])
    first, last = pairs // len(words), pairs % len(words)
    # A polynomial over the run's chunks, from the sums up to its two ends.
    sums = np.r_[np.uint64(0), np.cumsum(digests * _powers(_STEP, len(digests)), dtype=np.uint64)]
    return ends, first, last, mix((sums[last] - sums[first]) * _powers(_INVERSE, len(words))[first])


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64), dtype=np.uint64)


def _digests(min_words: int):
    @F.arrow_udf(ArrayType(LongType()))
    def digests(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([
            as_lists([np.unique(runs(t, min_words)[3]) if t else np.empty(0, np.uint64) for t in part], pa.int64())
            for part in text_slices(texts)
        ])

    return digests


def cut_repeats(text: str, repeated: np.ndarray, min_words: int) -> tuple[str, list[tuple[int, int]]]:
    """The text without the runs of ``min_words`` words or more whose digests
    are in ``repeated``, and the byte spans cut."""
    ends, first, last, digests = runs(text, min_words)
    found = np.isin(digests, repeated)
    open_runs = np.cumsum(np.bincount(first[found], minlength=len(ends) + 1) - np.bincount(last[found], minlength=len(ends) + 1))
    edges = np.flatnonzero(np.diff(np.r_[False, open_runs > 0]))
    starts = np.r_[0, ends]
    data = text.encode("utf-8", "surrogatepass")
    parts, spans, kept_from = [], [], 0
    for a, b in zip(starts[edges[::2]].tolist(), starts[edges[1::2]].tolist()):
        parts.append(data[kept_from:a])
        spans.append((a, b))
        kept_from = b
    return b"".join([*parts, data[kept_from:]]).decode("utf-8", "surrogatepass"), spans


def _cut(min_words: int):
    @F.arrow_udf("text string, spans array<struct<start: bigint, end: bigint>>")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = []
        for text, digests in zip(texts, repeated):
            whole, known = text.as_py(), np.array(digests.as_py() or [], np.int64).view(np.uint64)
            rows.append(cut_repeats(whole, known, min_words) if whole and len(known) else (whole, []))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        spans = [[{"start": a, "end": b} for a, b in r[1]] for r in rows]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array(spans, span)], ["text", "spans"])

    return cut


def drop_repeats(docs: DataFrame, by: str, text: str, min_words: int = 20) -> DataFrame:
    """``docs`` with passages that repeat an earlier row's cut from ``text``,
    and ``cut_spans``, the byte spans of the original that went.

    The row with the smallest ``by`` keeps a passage; what repeats within one
    text only stays, and so do common words and phrases: every cut consists of
    passages of ``min_words`` words or more that an earlier row holds as they
    stand. Cuts fall between words. A passage loses up to a few words at either
    end less than it repeats, since chunks must be equal as a whole. Later copies of a text
    become empty. An absent text stays absent. Rows without ``by`` are neither
    changed nor compared; rows that share it count as one text.
    """
    listed = docs.filter(F.col(by).isNotNull()).select(F.col(by).alias("_by"), F.explode(_digests(min_words)(text)).alias("_digest"))
    shared = listed.groupBy("_digest").agg(F.min("_by").alias("_first"), F.max("_by").alias("_last")).filter("_first < _last").drop("_last")
    met = listed.join(shared, "_digest").filter("_by > _first").groupBy("_by").agg(F.collect_set("_digest").alias("_repeated"))
    return (
        docs.join(met, docs[by] == met["_by"], "left")
        .withColumn("_result", _cut(min_words)(text, "_repeated"))
        .withColumns({text: F.col("_result.text"), "cut_spans": F.col("_result.spans")})
        .drop("_by", "_repeated", "_result")
    )

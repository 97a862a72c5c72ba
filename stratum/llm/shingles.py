"""Word shingles of whole texts as sets of 64-bit hashes, in numpy.

All texts of a batch are hashed together: a word's hash is a polynomial over
its bytes, summed for all words of a buffer at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_STEP = 0x9E3779B97F4A7C15
# Bytes hashed at once; a longer buffer is cut between words.
_PIECE = 1 << 21
# Positions within a word that have a power of their own.
_POWERS_KEPT = 1 << 12


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    white = np.zeros(256, bool)
    white[[9, 10, 11, 12, 13, 32]] = True
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    values[65:91] = values[97:123]  # A-Z hash as a-z
    powers = np.cumprod(np.full(_POWERS_KEPT, _STEP, np.uint64), dtype=np.uint64)
    return white, values, powers


_WHITE, _VALUES, _POWERS = _tables()


def _pieces(buffer: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The buffer, which ends in white space, cut after white space."""
    start = 0
    while start < len(buffer):
        end = min(start + _PIECE, len(buffer))
        while not _WHITE[buffer[end - 1]]:
            ahead = np.flatnonzero(_WHITE[buffer[end : end + _PIECE]])
            end = end + int(ahead[0]) + 1 if len(ahead) else end + _PIECE
        yield start, buffer[start:end]
        start = end


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and each text's number of words.

    Words are runs without ASCII white space. A-Z is lower-cased, other
    letters stay as they are. An absent text has no words.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([len(t) + 1 for t in encoded], dtype=np.int64)
    buffer = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    hashes, starts = [], []
    for offset, piece in _pieces(buffer):
        white = _WHITE[piece]
        edges = np.flatnonzero(white[1:] != white[:-1]) + 1
        if not white[0]:
            edges = np.r_[0, edges]
        first, last = edges[::2], edges[1::2]  # the piece ends in white space
        if not len(first):
            continue
        runs = np.r_[0, first]
        place = np.arange(len(piece)) - np.repeat(runs, np.diff(np.r_[runs, len(piece)]))
        terms = _VALUES[piece] * _POWERS[place & (_POWERS_KEPT - 1)]
        if (last - first).max() > _POWERS_KEPT:
            terms *= mix((place >> 12).astype(np.uint64)) | np.uint64(1)
        terms[white] = 0
        hashes.append(mix(np.add.reduceat(terms, first)))
        starts.append(first + offset)
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(encoded), np.int64)
    owner = np.searchsorted(ends, np.concatenate(starts), side="right")
    return np.concatenate(hashes), np.bincount(owner, minlength=len(encoded))


def shingle_sets(texts: Sequence[str | None], size: int) -> list[np.ndarray]:
    """Per text its distinct shingles of ``size`` consecutive words, sorted by
    hash. A text with fewer words is one shingle; one without words has none."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    rolled = _rolled(words, size)
    sets = []
    for end, count in zip(ends.tolist(), counts.tolist()):
        own = rolled[end - count : end - size + 1] if count >= size else _rolled(words[end - count : end], count)
        sets.append(np.unique(own))
    return sets


def _rolled(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words."""
    count = max(0, len(words) - size + 1) if size else 0
    rolled = np.full(count, size, np.uint64)
    for k in range(size if count else 0):
        rolled = mix(rolled * np.uint64(_STEP) + words[k : k + count])
    return rolled

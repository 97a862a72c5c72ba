"""PartEnum signatures: sets that are similar enough share at least one.

Two sets of Jaccard similarity ``s`` or more, the smaller of at most ``t``
elements, differ in at most ``k = t * (1 - s) / s`` elements. The hash domain
is partitioned into groups of two cells; with ``(k + 1) / 2`` groups, one group
holds at most one difference, so one of its two cells is equal in both sets. A
signature is the digest of one cell (a subset of the group that leaves one
cell out), so the two sets share that signature.

``k`` follows the size, so sets are compared within size bands. A set signs in
its own band, and also in the band below when a smaller partner may lie there.

A cell may be equal because it is empty in both sets. Empty cells would put
unrelated sets together and are not signed; small sets, where the only equal
cell may be an empty one, are partitioned several times over by independent
hashes instead.
"""

from __future__ import annotations

import numpy as np

from stratum.llm.shingles import mix

# Ratio between the largest and the smallest size of a band.
_BAND_RATIO = 1.5
_MAX_SIZE = 1 << 40


def _band_starts() -> np.ndarray:
    starts = [1]
    while starts[-1] < _MAX_SIZE:
        starts.append(int(starts[-1] * _BAND_RATIO) + 1)
    return np.array(starts, np.int64)


BAND_STARTS = _band_starts()


def _signed_in_band(sets: list[np.ndarray], band: int, percent: int) -> list[np.ndarray]:
    """The signatures of each of some sets in one band."""
    top = int(BAND_STARTS[band + 1]) - 1
    differences = top * (100 - percent) // percent
    cells = 2 * ((differences + 2) // 2) if differences else 1
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets), dtype=np.uint64), [len(s) for s in sets])
    found, owners = [], []
    for r in range(4 if cells <= 8 else 2 if cells <= 32 else 1):
        seed = np.uint64((band * 8 + r + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        scrambled = mix(elements ^ seed)
        cell = (scrambled >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)
        place = owner * np.uint64(cells) + cell
        order = np.argsort(place)
        place = place[order]
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        # A sum does not depend on the order of the elements.
        digests = np.add.reduceat(mix(scrambled + seed)[order], first)
        found.append(mix(digests ^ mix(place[first] % np.uint64(cells) + seed)))
        owners.append(place[first] // np.uint64(cells))
    found, owners = np.concatenate(found), np.concatenate(owners)
    found = found[np.argsort(owners, kind="stable")]
    return np.split(found, np.cumsum(np.bincount(owners.astype(np.int64), minlength=len(sets)))[:-1])


def signatures(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """The signatures of sets of distinct 64-bit elements, for a similarity of
    at least ``percent`` / 100. An empty set has none."""
    sizes = np.array([len(s) for s in sets], np.int64)
    bands = np.searchsorted(BAND_STARTS, sizes, side="right") - 1
    below = (bands > 0) & (-(-sizes * percent // 100) < BAND_STARTS[bands])
    found = [[np.empty(0, np.uint64)] for _ in sets]
    for band in range(int(bands.max(initial=-1)) + 1):
        own = np.flatnonzero((bands == band) | below & (bands == band + 1))
        if len(own):
            for i, signed in zip(own.tolist(), _signed_in_band([sets[i] for i in own], band, percent)):
                found[i].append(signed)
    # 48 bits: a chance match is one more candidate to verify, no wrong link.
    return [np.concatenate(parts) & np.uint64((1 << 48) - 1) for parts in found]

"""Encode texts by their segments, each different one only once.

Tokenizers cut a text at certain places whatever stands around them.  Cutting there
first gives segments, mostly words, that recur all the time: their ids are kept in
flat arrays and looked up by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from ticklake.llm.texts import span_hashes

Encode = Callable[[list[str]], list[list[int]]]


class SegmentEncoder:
    """Ids of segments from ``encode``, remembering up to ``limit`` of them."""

    def __init__(self, encode: Encode, limit: int = 3_000_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        self.bounds = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def ids_of(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the segments between consecutive cuts, and the number of each segment's ids."""
        if len(cuts) < 2:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if len(self.hashes) > self.limit:
            self.clear()
        own, first, back = np.unique(span_hashes(data, cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, own)
        known = np.zeros(len(own), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == own[inside]
        if not known.all():
            new = first[~known]
            raw = data.tobytes()
            found = self.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts[new].tolist(), cuts[new + 1].tolist(), strict=True)])
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
            slots = np.arange(len(new)) + len(self.bounds) - 1
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, flat])
            where = at[~known]
            self.hashes = np.insert(self.hashes, where, own[~known])
            self.slots = np.insert(self.slots, where, slots)
            at = np.searchsorted(self.hashes, own)
        slot = self.slots[at][back]
        begin, size = self.bounds[slot], self.bounds[slot + 1] - self.bounds[slot]
        before = np.cumsum(size) - size
        return self.ids[np.repeat(begin - before, size) + np.arange(int(size.sum()))], size


def text_totals(sizes: np.ndarray, cuts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ids before each text's start, from the ids of each segment (every offset is a cut)."""
    return np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(cuts, offsets)]

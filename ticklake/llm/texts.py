"""Words, lines and their hashes for many texts at once, on flat byte arrays.

Words are runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D.  A
batch is cut into parts of a few megabytes (a longer text is a part of its own),
so the arrays stay small whatever the number and length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PART_BYTES = 2 << 20
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


PRIME = (1 << 31) - 1
BASES = (0x5DEECE66, 0x2545F491)


@lru_cache(maxsize=1)
def _powers(n: int) -> list[np.ndarray]:
    """Powers modulo PRIME of each base and of its inverse."""
    out = []
    for base in [b for own in BASES for b in (own, pow(own, -1, PRIME))]:
        steps = np.ones(n + 1, np.uint64)
        known = 1
        while known <= n:
            more = min(known, n + 1 - known)
            steps[known:known + more] = steps[:more] * np.uint64(pow(base, known, PRIME)) % np.uint64(PRIME)
            known += more
        out.append(steps.astype(np.uint32))
    return out


def parts(column: pa.Array, limit: int = PART_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive parts of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield row, data[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``inside`` within each text, and each text's first run."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    end[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span lies."""
    return run_hashes(BYTE_CODES[data], starts, ends)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of 64-bit values: two polynomials of its halves modulo a prime.

    Modulo a power of two, long runs of two values in a certain order would have equal hashes.
    """
    prime, half = np.uint64(PRIME), np.uint64(32)
    powers = _powers(max(PART_BYTES, len(values)))
    out = np.zeros(len(starts), np.uint64)
    for i, own in enumerate((values & prime, values >> half & prime)):
        terms = own * powers[2 * i][:len(values)]
        sums = np.zeros(len(values) + 1, np.uint64)
        # below 2 ** 32 each, so no sum overflows
        np.cumsum((terms & prime) + (terms >> np.uint64(31)), out=sums[1:])
        out = out << half | (sums[ends] - sums[starts]) % prime * powers[2 * i + 1][starts] % prime
    return mix(out)


def window_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words, and the position of each window's first word.

    A text with fewer words has one window of all its words.
    """
    count = np.diff(first)
    room = np.concatenate([words, np.zeros(width - 1, np.uint64)])
    short = np.flatnonzero((count > 0) & (count < width))
    own, out = np.zeros(len(short), np.uint64), np.zeros(len(words), np.uint64)
    for j in range(width):
        out *= np.uint64(BASE)
        out += room[j:j + len(words)]
        own = own * np.uint64(BASE) + np.where(j < count[short], room[first[short] + j], np.uint64(0))
    out[first[short]] = own
    whole = np.repeat(first[1:], count) - np.arange(len(words)) >= width
    whole[first[short]] = True
    at = np.flatnonzero(whole)
    return mix(out[at]), at


def owners(first: np.ndarray) -> np.ndarray:
    """The text of each run, from each text's first run."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))

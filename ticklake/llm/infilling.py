"""Fill-in-the-middle training texts: move the middle of a text behind its end, and back.

A text is cut at two line ends.  All texts of a batch lie in one byte array, and every
byte of a piece moves by the same distance: the distances are written as differences at
the pieces' first bytes, a cumulative sum gives each byte its own, and one scatter fills
the output.  Restoring finds the markers in the output and gathers the bytes again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.texts import parts

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
FORMS = ["plain", "psm", "spm"]
PLAIN, PSM, SPM = range(3)


def texts_of(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts between the offsets of a byte array."""
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def marks(data: np.ndarray, mark: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``mark`` begins within a text, and the text of each place."""
    at = np.flatnonzero((data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])) if len(data) >= MARK else np.zeros(0, np.int64)
    owner = np.searchsorted(offsets, at, "right") - 1
    inside = at + MARK <= offsets[owner + 1]
    return at[inside], owner[inside]


def moved(n_bytes: int, begins: np.ndarray, to: np.ndarray) -> np.ndarray:
    """The new place of every byte; piece i starts at ``begins`` and moves to ``to``, and pieces cover all bytes in order."""
    change = np.zeros(n_bytes + 1, np.int64)
    shift = to - begins
    # empty pieces share their first byte with the next one, so their differences add up
    np.add.at(change, begins, np.diff(shift, prepend=0))
    return np.arange(n_bytes) + np.cumsum(change[:-1])


def rearrange(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with markers in the order of their form, from each text's two cuts (byte places): bytes, offsets."""
    size = np.diff(offsets)
    infill = form != PLAIN
    out = np.concatenate([[0], np.cumsum(size + 3 * MARK * infill)])
    start, end = out[:-1], out[1:]
    prefix, middle, suffix = cuts[:, 0] - offsets[:-1], cuts[:, 1] - cuts[:, 0], offsets[1:] - cuts[:, 1]
    # psm: <P>prefix<S>suffix<M>middle; spm: <S>suffix<P>prefix<M>middle; a plain text is one prefix
    to_prefix = start + np.select([form == PSM, form == SPM], [MARK, 2 * MARK + suffix], 0)
    to_suffix = start + np.select([form == PSM, form == SPM], [2 * MARK + prefix, MARK], prefix + middle)
    to_middle = np.where(infill, end - middle, start + prefix)
    begins = np.stack([offsets[:-1], cuts[:, 0], cuts[:, 1]], axis=1).ravel()
    result = np.zeros(out[-1], np.uint8)
    result[moved(len(data), begins, np.stack([to_prefix, to_middle, to_suffix], axis=1).ravel())] = data
    for mark, place in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        at = place[infill][:, None] - MARK + np.arange(MARK)
        result[at] = np.frombuffer(mark, np.uint8)
    return result, out


def restore(data: np.ndarray, offsets: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that ``rearrange`` was given, from its output and the forms alone: bytes, offsets."""
    infill = form != PLAIN
    place = np.tile(offsets[:-1], (3, 1))
    for row, mark in enumerate((PREFIX, SUFFIX, MIDDLE)):
        at, owner = marks(data, mark, offsets)
        own = infill[owner]
        place[row, owner[own]] = at[own]
    p, s, m = place
    start, end = offsets[:-1], offsets[1:]
    prefix = np.select([form == PSM, form == SPM], [s, m], end) - p - MARK * infill
    suffix = np.select([form == PSM, form == SPM], [m, p], start) - s - MARK * infill
    suffix, middle = np.where(infill, suffix, 0), np.where(infill, end - m - MARK, 0)
    out = np.concatenate([[0], np.cumsum(prefix + middle + suffix)])
    begins = np.stack([out[:-1], out[:-1] + prefix, out[:-1] + prefix + middle], axis=1).ravel()
    source = np.stack([p + MARK * infill, m + MARK, s + MARK], axis=1).ravel()
    return data[moved(out[-1], begins, source)], out


def line_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first byte of every line of every text, and each text's first line."""
    after = np.flatnonzero(data == 10) + 1
    full = offsets[:-1][np.diff(offsets) > 0]
    starts = np.union1d(after[after < len(data)], full)
    return starts, np.searchsorted(starts, offsets)


def infill_batch(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, rate: int, suffix_first: int) -> tuple[np.ndarray, ...]:
    """Lines, form, characters of prefix and middle, and the output (bytes, offsets) of each text.

    ``draws`` [text, 4] are random numbers: two cuts, whether to rearrange, which form.
    """
    starts, first = line_starts(data, offsets)
    n = np.diff(first)
    taken = n == 0
    for mark in (PREFIX, SUFFIX, MIDDLE):
        taken[marks(data, mark, offsets)[1]] = True
    form = np.where(taken | (draws[:, 2] % 100 >= rate), PLAIN, np.where(draws[:, 3] % 100 < suffix_first, SPM, PSM))
    units = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    # a cut after the last line lies at the end of the text
    cuts = np.where(units == n[:, None], offsets[1:, None], np.append(starts, len(data))[np.minimum(first[:-1, None] + units, len(starts))])
    cuts[form == PLAIN] = offsets[1:][form == PLAIN, None]
    characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    prefix, middle = characters[cuts[:, 0]] - characters[offsets[:-1]], characters[cuts[:, 1]] - characters[cuts[:, 0]]
    return n, form, prefix, middle, *rearrange(data, offsets, cuts, form)


def draws_by_id(doc_id: Column, seed: int) -> Column:
    """Four random numbers of 32 bits, fixed by seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Rearranged texts: doc_id, n (lines), form, prefix_chars, middle_chars, output.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of those in the
    form ``spm``, the others in ``psm``; the id alone decides, so rows that share an id, or
    have none, get the same draws.  Texts that are null (taken as empty), empty or hold a
    marker stay ``plain``; their character counts are null.  Other columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in parts(batch.column("text")):
                own = batch.slice(row, len(offsets) - 1)
                draws = own.column("draws").flatten().to_numpy(zero_copy_only=False).reshape(-1, 4)
                n, form, prefix, middle, out, bounds = infill_batch(data, offsets, draws, rate, suffix_first)
                plain = form == PLAIN
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), pa.array(n, pa.int64()), pa.array(FORMS).take(pa.array(form)), pa.array(prefix, pa.int64(), mask=plain),
                     pa.array(middle, pa.int64(), mask=plain), texts_of(out, bounds).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", "text", draws_by_id(F.col("doc_id"), seed).alias("draws")).mapInArrow(
        write, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(infilled: DataFrame) -> DataFrame:
    """Add ``restored``, the original text, to the columns of ``fill_in_middle``, from ``output`` and ``form`` alone."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            form = np.array([FORMS.index(f) for f in batch.column("form").to_pylist()], np.int64)
            for row, data, offsets in parts(batch.column("output")):
                own = batch.slice(row, len(offsets) - 1)
                text = texts_of(*restore(data, offsets, form[row:row + len(offsets) - 1])).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*own.columns, text], names=[*own.schema.names, "restored"])

    return infilled.mapInArrow(read, infilled.select("*", F.lit("").alias("restored")).schema)

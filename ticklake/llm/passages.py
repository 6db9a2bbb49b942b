"""Remove passages that a document with a smaller id has as well.

Most of a corpus is in no shared passage, so the search first finds where one is possible.
Each 50-byte string is anchored at its 24 bytes with the smallest hash: equal strings have
equal anchors, and an anchor that only one document has rules out all its strings.  The
strings of the others are then looked for one by one.  Where a row of strings
that have an anchor in common is that of an earlier document, all of them are shared.

What is left, mostly edges of shared passages, is searched by names of a difference cover
modulo 3.  Suffixes at positions 1 and 2 modulo 3 are sampled: the triple of 8-byte words
that begins one gets a name, which stands for 24 bytes.  Two names and two bytes thus stand
for 50 bytes, also for those that begin one or two bytes before a sampled suffix.  Strings
with equal names and bytes are grouped; the suffixes are not merged into one order, as only
equality counts.

All keys are spread over all tasks, and what many documents share is reduced to the
smallest doc_id before it is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Generator, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.storage import stored
from ticklake.llm.texts import mix, parts

PASSAGE = 50
ANCHOR = 24
REACH = PASSAGE - ANCHOR
FACTORS = mix(np.arange(1, 8, dtype=np.uint64)) | np.uint64(1)
QUESTIONS = 2
# bytes that arrays fit the processor's cache with, that are searched at once, and whose hashes one task compares
FAST_BYTES, BLOCK_BYTES, GROUP_BYTES = 1 << 17, 2 << 20, 16 << 20
NO_BYTE = -999
TRIPLE = ["w0", "w1", "w2"]
SUFFIX = "doc_id long, at long, head int, tail int, w0 long, w1 long, w2 long"
# places are positions, with bits of the text's hash above them to tell texts of one id apart
PLACE_BITS = 40


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes that begin at each position and at the 24 after the end, as one number."""
    room = np.concatenate([data, np.zeros(ANCHOR + 8, np.uint8)])
    return np.ndarray(len(data) + ANCHOR, ">u8", room, strides=(1,)).astype(np.uint64)


def _over_next(choose: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over each value and those after it, ``width`` in all."""
    out, done = values.copy(), 1
    while done < width:
        step = min(done, width - done)
        out[:-step] = choose(out[:-step], out[step:])
        done += step
    return out


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the 24 bytes that anchor a 50-byte string of one of the texts.

    Third comes the rank of the anchor of the string that begins at each byte, 0 where none does.
    """
    if len(data) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(len(data), np.uint32)
    word = _words(data)
    own = word[:-ANCHOR] * FACTORS[0] + word[8:8 - ANCHOR] * FACTORS[1] + word[16:16 - ANCHOR] * FACTORS[2]
    own = (own ^ own >> np.uint64(32)) * FACTORS[3]
    rank = (own >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = _over_next(np.minimum, rank, REACH + 1)
    for start, end in pairwise(offsets.tolist()):
        least[max(start, end - PASSAGE + 1):end] = 0
    # some string around a position has its rank as the smallest one
    chosen = np.flatnonzero(_over_next(np.maximum, np.concatenate([np.zeros(REACH, np.uint32), least]), REACH + 1)[:len(data)] == rank)
    return chosen, own[chosen], least


def _hashed(data: np.ndarray, starts: np.ndarray, width: int, sizes: np.ndarray) -> np.ndarray:
    """Hashes of the ``sizes`` bytes from each start on, at most ``width`` (a multiple of 8)."""
    bytes_there = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(width, np.uint8)]), width)[starts]
    bytes_there = np.where(np.arange(width) < np.reshape(sizes, (-1, 1)), bytes_there, np.uint8(0))
    out = np.zeros(len(starts), np.uint64)
    for word in np.ascontiguousarray(bytes_there).view(np.uint64).T:
        out = mix(out + word)
    return out


def _search(texts: pa.Table) -> Generator[tuple[np.ndarray, np.ndarray] | pa.Table, np.ndarray, None]:
    """Strings that another text has too, by anchor, found by questions.

    Yields hashes and the text of each, and is sent which of them another text has too.
    The last item is the table: ``n`` strings in a row from ``at`` on, all with the same
    anchor, and ``around``, the hash of all their bytes.
    """
    _, data, offsets = next(parts(texts.column("text"), 1 << 62))
    found, base = [], 0
    for _, part, ends in parts(texts.column("text"), FAST_BYTES):
        chosen, own, least = anchors(part, ends)
        found.append((chosen + base, own, least))
        base += len(part)
    chosen, own, least = (np.concatenate(column) for column in zip(*found, strict=True))
    owner = np.searchsorted(offsets, chosen, "right") - 1
    held = yield own, owner
    chosen, own, owner = chosen[held], own[held], owner[held]

    # an anchor has the strings in a row of which it is the least
    rank = (own >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    strings = np.lib.stride_tricks.sliding_window_view(np.concatenate([np.zeros(REACH, np.uint32), least]), REACH + 1)[chosen] == rank[:, None]
    start, n = chosen - REACH + strings.argmax(axis=1), strings.sum(axis=1)
    row = np.repeat(np.arange(len(n)), n)
    at = start[row] + np.arange(len(row)) - np.searchsorted(row, row)
    word = _words(data)
    held = yield mix(sum(word[at + k] * factor for k, factor in zip((0, 8, 16, 24, 32, 40, PASSAGE - 8), FACTORS, strict=True))), owner[row]
    row, at = row[held], at[held]
    first = np.flatnonzero((np.diff(row, prepend=-1) > 0) | (np.diff(at, prepend=-1) > 1))
    row, start, n = row[first], at[first], np.diff(np.append(first, len(at)))
    chosen, own, owner = chosen[row], own[row], owner[row]
    around = mix(_hashed(data, start, 80, n + PASSAGE - 1) + own + ((chosen - start) << 8 | n).astype(np.uint64))
    yield pa.table({"doc_id": texts.column("doc_id").to_numpy()[owner], "at": (texts.column("tag").to_numpy()[owner] << PLACE_BITS) + start - offsets[owner],
                    "n": n.astype(np.int32), "anchor": own.view(np.int64), "around": around.view(np.int64)})


def _question(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes in order, cut to 32 bits more than the number of a group has, and where each hash is among them."""
    return np.unique(hashes >> np.uint64(32 - bits), return_inverse=True)


def _anchored(docs: DataFrame) -> DataFrame:
    """Anchors of strings that another text may have: doc_id, at, n, anchor, around.

    Texts are searched in blocks.  A block asks for its hashes, 4 bytes each, and the task that
    has all equal ones answers with a flag each, so the many anchors of one text alone are
    never rows.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, bits = size // BLOCK_BYTES + 1, max(4, (size // GROUP_BYTES).bit_length())
    # few bytes take long here, so the number of tasks is given
    tasks = max(4 * spark.sparkContext.defaultParallelism, blocks // 8)
    docs = docs.withColumn("block", F.col("tag") % blocks).select("block", "doc_id", "tag", "text").repartition(tasks, "block").groupBy("block")

    def run(texts: pa.Table, answers: pa.Table) -> tuple[pa.Table, Any]:
        texts, answers = texts.sort_by([("doc_id", "ascending"), ("tag", "ascending")]), answers.sort_by([("turn", "ascending"), ("part", "ascending")])
        search = _search(texts)
        item = next(search)
        turns = answers.column("turn").to_numpy()
        for turn in np.unique(turns):
            hashes, owner = item
            different, which = _question(hashes, bits)
            held = np.frombuffer(b"".join(answers.filter(pa.array(turns == turn)).column("held").to_pylist()), bool)
            # also those that two texts of this block have
            low, high = np.zeros(len(different), np.int64), np.zeros(len(different), np.int64)
            high[which], low[which[::-1]] = owner, owner[::-1]
            item = search.send((held | (low < high))[which])
        return texts, item

    def ask(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts, (hashes, _) = run(texts, answers)
        different, _ = _question(hashes, bits)
        part, at = np.unique(different >> np.uint64(32), return_index=True)
        return pa.table({"part": part.astype(np.int64), "block": np.full(len(part), texts.column("block")[0].as_py()),
                         "hashes": pa.ListArray.from_arrays(pa.array([*at, len(different)], pa.int32()), pa.array(different.astype(np.uint32).view(np.int32)))})

    def answer(table: pa.Table) -> pa.Table:
        hashes = table.column("hashes").combine_chunks()
        _, which, count = np.unique(hashes.flatten().to_numpy(), return_inverse=True, return_counts=True)
        held, ends = count[which] > 1, np.cumsum(hashes.value_lengths().to_numpy())
        return table.select(["part", "block"]).append_column("held", pa.array([h.tobytes() for h in np.split(held, ends[:-1])], pa.binary()))

    answers = spark.createDataFrame([], "part long, block long, held binary, turn int")
    for turn in range(QUESTIONS):
        asked = docs.cogroup(answers.repartition(tasks, "block").groupBy("block")).applyInArrow(ask, "part long, block long, hashes array<int>")
        held = asked.repartition(1 << bits, "part").groupBy("part").applyInArrow(answer, "part long, block long, held binary")
        answers = answers.union(stored(held.withColumn("turn", F.lit(turn)), "known-hashes"))
    return docs.cogroup(answers.repartition(tasks, "block").groupBy("block")).applyInArrow(
        lambda texts, answers: run(texts, answers)[1], "doc_id long, at long, n int, anchor long, around long")


def _suffixes(docs: DataFrame) -> DataFrame:
    """Sampled suffixes of the strings in ``runs``: their first 24 bytes as words, the two bytes before (head) and the two after (tail).

    Where the text has only one byte b more, tail is -1 - b; where it has none, NO_BYTE.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tags = batch.column("tag").to_numpy() << PLACE_BITS
            runs = _runs(batch.column("runs"))
            for row, data, offsets in parts(batch.column("text")):
                size = np.diff(offsets)
                owner = np.repeat(np.arange(len(size)), size)
                at = np.arange(len(data)) - offsets[owner]
                change = np.zeros(len(data) + PASSAGE, np.int64)
                for i in range(len(size)):
                    first, n = next(runs)
                    np.add.at(change, first + offsets[i], 1)
                    np.add.at(change, first + n + offsets[i], -1)
                begins = np.concatenate([np.zeros(ANCHOR + 2, bool), np.cumsum(change[:len(data)]) > 0])
                wanted = np.logical_or.reduce([begins[ANCHOR + 2 - k:len(begins) - k] for k in (0, 1, 2, ANCHOR, ANCHOR + 1, ANCHOR + 2)])
                i = np.flatnonzero(wanted & (at % 3 > 0) & (at + 24 <= size[owner]))
                # as signed numbers in the order of the bytes
                word = (_words(data) ^ np.uint64(1 << 63)).view(np.int64)
                room = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(32, np.uint8)]).astype(np.int32)
                two = room[:-1] << 8 | room[1:]
                left = size[owner[i]] - at[i] - 24
                tail = np.where(left > 1, two[i + 26], np.where(left == 1, -1 - (two[i + 26] >> 8), NO_BYTE)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner[i] + row)), *map(pa.array, (
                    tags[owner[i] + row] + at[i], two[i], tail, word[i], word[i + 8], word[i + 16]))], names=["doc_id", "at", "head", "tail", *TRIPLE])

    return docs.select("doc_id", "text", "tag", "runs").mapInArrow(cut, SUFFIX)


def _runs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First positions and lengths of each row's runs of strings."""
    at, n = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in column.flatten().flatten())
    ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))
    at &= (1 << PLACE_BITS) - 1
    for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True) if len(ends) else ():
        yield at[start:end], n[start:end]


def _with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``runs`` to each text: those of (doc_id, at, n) that lie in it, or null."""
    runs = runs.groupBy(F.col("doc_id").alias("_id"), F.shiftright("at", PLACE_BITS).alias("_tag")).agg(F.collect_list(F.struct("at", "n")).alias("runs"))
    return docs.join(runs, (F.col("doc_id") == F.col("_id")) & (F.col("tag") == F.col("_tag")), "left").drop("_id", "_tag")


def _earlier(rows: DataFrame, key: list[Column]) -> DataFrame:
    """The (doc_id, at) among ``rows`` whose key a smaller doc_id has too."""
    rows = rows.select("doc_id", "at", F.struct(*key).alias("key"))
    first = rows.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return rows.join(first, "key").where("doc_id > first").select("doc_id", "at")


def _named_starts(docs: DataFrame) -> DataFrame:
    """Where, in the ``runs`` of the texts, a string begins that also begins in those of a smaller id: doc_id, at."""
    suffixes = stored(_suffixes(docs), "suffixes")
    triples = suffixes.groupBy(*TRIPLE).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    # ids that grow from partition to partition and within each: ranks, though with gaps
    names = stored(triples.select(*TRIPLE).repartitionByRange(*TRIPLE).sortWithinPartitions(*TRIPLE)
                   .withColumn("name", F.monotonically_increasing_id()), "names")
    named = stored(suffixes.join(names, TRIPLE).select("doc_id", "at", "head", "tail", "name"), "named-suffixes")
    second = named.select("doc_id", (F.col("at") - 24).alias("at"), F.col("name").alias("next"), F.col("tail").alias("end"))
    both = stored(named.join(second, ["doc_id", "at"]).select("doc_id", "at", "head", "name", "next", "end"), "long-suffixes")
    byte = F.col("head").bitwiseAND(F.lit(255))
    # 50 bytes from the suffix itself, from one byte before it and from two bytes before it
    own = both.where("end >= 0")
    one = both.where(F.col("end") != NO_BYTE).withColumn("at", F.col("at") - 1)
    two = both.where(F.col("at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) >= 2).withColumn("at", F.col("at") - 2)
    last = F.when(F.col("end") >= 0, F.shiftright("end", 8)).otherwise(-1 - F.col("end"))
    # one after the other, so that only the rows of one are shuffled at a time
    return (stored(_earlier(own, [F.col("name"), F.col("next"), F.col("end")]), "shared-edges")
            .union(stored(_earlier(one, [byte, F.col("name"), F.col("next"), last]), "shared-edges"))
            .union(stored(_earlier(two, [F.col("head"), F.col("name"), F.col("next")]), "shared-edges")))


def shared_strings(docs: DataFrame) -> DataFrame:
    """Where 50-byte strings begin that also begin in a document of smaller id: doc_id, at, n (so many in a row)."""
    found = stored(_anchored(docs), "shared-anchors")
    first = stored(found.groupBy("anchor", "around").agg(F.min("doc_id").alias("first")), "surroundings")
    differs = first.groupBy("anchor").agg((F.count("*") > 1).alias("differs"))
    found = stored(found.join(first, ["anchor", "around"]).join(differs, "anchor").where("differs or doc_id > first")
                   .select("doc_id", "at", "n", (F.col("doc_id") > F.col("first")).alias("whole")), "shared-surroundings")
    edges = _with_runs(docs, found.where("not whole")).where("runs is not null")
    return found.where("whole").select("doc_id", "at", "n").union(_named_starts(edges).withColumn("n", F.lit(1)))


def drop_shared_passages(docs: DataFrame) -> DataFrame:
    """Texts without shared passages: doc_id, n_bytes, n_removed, n_spans, kept (bytes), kept_sha256.

    Every byte goes that is part of a 50-byte string which also begins in a document of
    smaller id; strings are those of the given texts, as UTF-8.  A null text counts as
    empty, rows that share an id as one document; without an id nothing is removed.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("tag", F.shiftrightunsigned(F.xxhash64("text"), PLACE_BITS + 2))
    # of equal texts only the first needs a search: the others go as a whole
    long = texts.where((F.octet_length("text") >= PASSAGE) & F.col("doc_id").isNotNull()).withColumn("same", F.unhex(F.md5(F.col("text").cast("binary"))))
    different = stored(long.groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.first("tag").alias("tag"), F.first("text").alias("text")), "different-texts")
    copies = (long.select("same", "doc_id", "tag", (F.octet_length("text") - PASSAGE + 1).alias("n"))
              .join(different.select("same", F.col("doc_id").alias("first")), "same").where("doc_id > first")
              .select("doc_id", F.shiftleft("tag", PLACE_BITS).alias("at"), "n"))
    marked = _with_runs(texts, shared_strings(different.drop("same")).union(copies)).select("text", "doc_id", "runs")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, doc_id, (at, n) in zip(*(c.to_pylist() for c in batch.columns[:2]), _runs(batch.column("runs")), strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + n + PASSAGE - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = data[~gone].tobytes()
                out.append((doc_id, len(data), int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum()), kept,
                            hashlib.sha256(kept).hexdigest()))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
            kinds = [pa.int64()] * 4 + [pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names=names)

    return marked.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")

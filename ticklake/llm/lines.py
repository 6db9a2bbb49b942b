"""Remove lines that occur before, exactly or nearly, anywhere in the corpus.

Lines are equal if their words are, in lower case and without punctuation.  Different
ones are near if their texts reach the edit similarity.  Every line has a SimHash
fingerprint of its runs of five bytes, so scripts without spaces count as well.  Lines
whose words differ up to the edit similarity have at most ``MAX_BITS`` different bits in
99 of 100 cases, and ``EDGE`` of all bits at the median.  Each of many tables puts lines
together that agree in a random choice of bits; a larger corpus takes more bits and more
tables, so that buckets stay small and near lines still meet.

Tables come in sets that have a few bits in common.  Lines are sent to a task once for each
set, by those bits, and the task makes all tables of the set.  Unlike lines of like
wording can have close fingerprints too, so a small sample of the runs, the least hash in
each of ``REGISTERS`` classes, decides whether the texts are fetched and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.groups import connected
from ticklake.llm.storage import stored
from ticklake.llm.texts import BYTE_CODES, mix, parts, run_hashes, span_hashes, spans, window_hashes

SIMILARITY = 0.8
BITS = 128
MAX_BITS = 41
EDGE = 0.22
RUN = 5
# share of near lines, EDGE apart, that no table puts together
MISSED = 0.02
# classes of runs, and the share of them that agree at least in 99 of 100 near lines of so many characters
REGISTERS = 32
LIKELY = 0.3
SAMPLED = 64
# lines that share a bucket by chance, and tables that join close groups beforehand
BUCKET = 128
FIRST_TABLES = 8
# rows compared at once, and lines that one task puts into the tables of a set
BLOCK = 64
TASK_LINES = 2_000_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORDED = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
# the bits of a byte, each in 8 bits of its own, to add up many at once
LANES = np.array([sum((v >> (7 - i) & 1) << 8 * i for i in range(8)) for v in range(256)], np.uint64)
MARKS = ["low", "high", *[f"sample{i}" for i in range(REGISTERS // 8)]]


def fingerprints(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SimHash (two numbers) of the runs of bytes of each line, every bit by majority, and their sample (the others)."""
    hashes, at = window_hashes(BYTE_CODES[LOWER[data]], first, RUN)
    out = np.zeros((len(first) - 1, len(MARKS)), np.int64)
    starts = np.searchsorted(at, first)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        # sums of 8 bits hold so many runs; longer lines are added up in pieces
        cuts = np.union1d(starts[full], np.arange(0, len(hashes), 255))
        pieces, half = np.searchsorted(cuts, starts[full]), np.diff(starts)[full][:, None] / 2
        for word in range(BITS // 64):
            own = mix(hashes + np.uint64(word + 1)).view(np.uint8).reshape(-1, 8)
            sums = np.hstack([np.add.reduceat(LANES[own[:, i]], cuts).view(np.uint8).reshape(-1, 8) for i in range(8)])
            ones = np.add.reduceat(sums, pieces, axis=0, dtype=np.int64)
            out[full, word] = np.packbits(ones > half, axis=1).view(np.int64).ravel()
        none = np.iinfo(np.uint64).max
        least = np.full((len(first) - 1) * REGISTERS, none, np.uint64)
        np.minimum.at(least, np.repeat(np.arange(len(first) - 1) * REGISTERS, np.diff(starts)) + (hashes % np.uint64(REGISTERS)).astype(np.int64), hashes)
        # 0 stands for a class without a run
        sample = np.where(least == none, 0, mix(least) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
        out[:, BITS // 64:] = sample.reshape(-1, REGISTERS).view(np.int64)
    return out


def line_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, position, hash, characters and marks (fingerprint and sample) of every line that has a word."""
    ends = np.flatnonzero(data == 10)
    bounds = np.sort(np.concatenate([ends + 1, offsets[:-1]]))
    bounds = bounds[bounds < len(data)] if len(data) else bounds[:0]
    lines = np.unique(bounds)
    owner = np.searchsorted(offsets, lines, "right") - 1
    newlines = np.searchsorted(ends, lines)
    position = newlines - np.searchsorted(ends, offsets[:-1])[owner]
    starts, stops, _ = spans(WORDED[data], offsets)
    limits = np.concatenate([lines, [len(data)]])
    first = np.searchsorted(starts, limits)
    full = np.diff(first) > 0
    words = span_hashes(LOWER[data], starts, stops)
    keys = run_hashes(words, first[:-1][full], first[1:][full]).view(np.int64)
    inside = data != 10
    begins = np.concatenate([[0], np.cumsum(inside & (data & 0xC0 != 0x80))])[limits]
    marks = fingerprints(data[inside], np.concatenate([[0], np.cumsum(inside)])[limits])
    return owner[full], position[full], keys, np.diff(begins)[full], marks[full]


def _occurrences(docs: DataFrame) -> DataFrame:
    """doc_id, at, key, size and marks of all lines with words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in parts(batch.column("text")):
                owner, position, key, size, mark = line_keys(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner + row)), pa.array(position, pa.int64()),
                                                  pa.array(key), pa.array(size, pa.int64()), *[pa.array(mark[:, i]) for i in range(len(MARKS))]],
                                                 names=["doc_id", "at", "key", "size", *MARKS])

    return docs.mapInArrow(read, f"doc_id long, at long, key long, size long, {', '.join(f'{m} long' for m in MARKS)}")


def _line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of the lines (key, doc_id, at): key, line in lower case."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
                lines, places = text.as_py().lower().split("\n"), places.as_py()
                yield pa.RecordBatch.from_pydict({"key": [p["key"] for p in places], "line": [lines[p["at"]] for p in places]})

    places = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("key", "at")).alias("places"))
    return docs.join(places, "doc_id").select("text", "places").mapInArrow(pick, "key long, line string")


def tables(n_lines: int) -> list[tuple[np.ndarray, list[np.ndarray]]]:
    """Sets of tables: the bits that a set has in common, and the further bits of each of its tables.

    Of the pairs that differ in EDGE of all bits, all but MISSED meet in a table.
    """
    size = max(0, round(log2(max(n_lines, 1) / BUCKET)))
    common = min(size, max(2, ceil(log2(max(n_lines, 1) / TASK_LINES))))
    if not size:
        return [(np.arange(0), [np.arange(0)])]
    agree = (1 - EDGE) ** common
    sets = ceil(4 / agree)
    # what the tables of one set have to find of the pairs that agree in its common bits
    found = (1 - MISSED ** (1 / sets)) / agree
    each = ceil(log(1 - found) / log(1 - (1 - EDGE) ** (size - common))) if size > common else 1
    out = []
    for turn in range(sets):
        rng = np.random.default_rng(turn)
        bits = rng.permutation(BITS)
        out.append((bits[:common], [rng.permutation(bits[common:])[:size - common] for _ in range(each)]))
    return out


def close_pairs(bucket: np.ndarray, root: np.ndarray, size: np.ndarray, marks: np.ndarray, one_each: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows in one bucket, not yet in one group, that can be near; rows are in order of buckets and sizes.

    With ``one_each`` a line is only paired with the next one that can be near.
    """
    # of signed numbers, the bits of the absolute value would be counted
    low, high = (np.ascontiguousarray(marks[:, i]).view(np.uint64) for i in (0, 1))
    sample = np.ascontiguousarray(marks[:, 2:]).view(np.uint8)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]])
    found = [(edges[:0], edges[:0])]
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        for i in range(start, end - 1, BLOCK):
            own = slice(i, min(i + BLOCK, end))
            # later lines are too long for all of these
            stop = i + int(np.searchsorted(size[i:end], (size[own.stop - 1] + 2) / SIMILARITY, "right"))
            bits = np.bitwise_count(low[own, None] ^ low[None, i:stop]) + np.bitwise_count(high[own, None] ^ high[None, i:stop])
            left, right = np.divmod(np.flatnonzero(bits <= MAX_BITS), stop - i)
            left, right = left[right > left] + i, right[right > left] + i
            short, long = np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
            near = (root[left] != root[right]) & (short >= SIMILARITY * long - 1)
            left, right, short = left[near], right[near], short[near]
            a, b = sample[left], sample[right]
            alike = (short < SAMPLED) | (((a == b) & (a > 0)).sum(axis=1) >= LIKELY * ((a > 0) | (b > 0)).sum(axis=1))
            left, right = left[alike], right[alike]
            if one_each:
                left, at = np.unique(left, return_index=True)
                right = right[at]
            found.append((left, right))
    return np.concatenate([pair[0] for pair in found]), np.concatenate([pair[1] for pair in found])


def _codes(bits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen bits of each row as one number."""
    code = np.zeros(len(bits), np.int64)
    for at in chosen.tolist():
        code = code << 1 | bits[:, at]
    return code


def _candidates(lines: DataFrame, chosen: list[tuple[np.ndarray, list[np.ndarray]]], one_each: bool) -> DataFrame:
    """Pairs (a, b) of lines (key, root, size and marks) that share a bucket of a table and can be near."""

    def bits_of(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        marks = np.stack([table.column(m).to_numpy() for m in MARKS], axis=1)
        return marks, np.unpackbits(np.ascontiguousarray(marks[:, :BITS // 64]).view(np.uint8), axis=1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, bits = bits_of(batch)
                for turn, (common, _) in enumerate(chosen):
                    code = _codes(bits, common) + (turn << 40)
                    yield pa.RecordBatch.from_arrays([pa.array(code), *batch.columns], names=["part", *batch.schema.names])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        key, root, size = (table.column(c).to_numpy() for c in ("key", "root", "size"))
        marks, bits = bits_of(table)
        pairs = np.zeros((0, 2), np.int64)
        for own in chosen[table.column("part")[0].as_py() >> 40][1]:
            code = _codes(bits, own)
            order = np.argsort(code, kind="stable")
            left, right = close_pairs(code[order], root[order], size[order], marks[order], one_each)
            a, b = key[order[left]], key[order[right]]
            pairs = np.unique(np.concatenate([pairs, np.stack([np.maximum(a, b), np.minimum(a, b)], axis=1)]), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    columns = ", ".join(f"{c} long" for c in ("key", "root", "size", *MARKS))
    # few bytes take long here, so the number of tasks is given
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, 4 * sum(1 << len(common) for common, _ in chosen))
    return (lines.select("key", "root", "size", *MARKS).mapInArrow(deal, f"part long, {columns}").repartition(tasks, "part")
            .groupBy("part").applyInArrow(compare, "a long, b long").distinct())


def within(a: str, b: str, limit: int) -> bool:
    """Whether ``limit`` edits turn one text into the other.

    A column of the table of distances is two numbers, whose bits tell where it grows and
    where it falls (the bit-parallel method of Myers), so long lines take few steps.
    """
    same = len(commonprefix([a, b]))
    a, b = a[same:][::-1], b[same:][::-1]
    same = len(commonprefix([a, b]))
    a, b = a[same:], b[same:]
    if not a or not b or abs(len(a) - len(b)) > limit:
        return max(len(a), len(b)) <= limit
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << len(a) - 1
    grows, falls, distance = every, 0, len(a)
    for left, c in zip(range(len(b) - 1, -1, -1), b, strict=True):
        equal = places.get(c, 0)
        across = ((equal & grows) + grows ^ grows) | equal
        more, less = falls | every & ~(across | grows), grows & across
        distance += bool(more & last) - bool(less & last)
        if distance - left > limit:
            return False
        more, less, down = more << 1 | 1, less << 1, equal | falls
        grows, falls = every & (less | ~(down | more)), every & more & down
    return distance <= limit


def _similar_lines(pairs: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs of keys whose texts are near."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [within(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("line_a", "line_b", "edits")), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    near = stored(pairs, "near-lines")
    keys = near.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = stored(_line_texts(docs, lines.join(keys, "key").select("key", "first.doc_id", "first.at")), "line-texts")
    left = texts.select(F.col("key").alias("a"), F.col("line").alias("line_a"))
    right = texts.select(F.col("key").alias("b"), F.col("line").alias("line_b"))
    edits = F.expr(f"int({1 - SIMILARITY:.6f} * greatest(length(line_a), length(line_b)))")
    # few bytes can take long here, so the number of tasks is given
    tasks = 4 * near.sparkSession.sparkContext.defaultParallelism
    near = near.join(left, "a").repartition(tasks, "b").join(right, "b").withColumn("edits", edits)
    return near.select("a", "b", "line_a", "line_b", "edits").mapInArrow(compare, "a long, b long")


def near_lines(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Groups of near lines: node (the key of a line), root.

    Lines of large groups are first linked to one other line each; after that only lines
    of different groups are compared.
    """
    chosen = tables(lines.count())
    marks = lines.select("key", "first.size", *[f"first.{m}" for m in MARKS])
    first = [(common, own[:FIRST_TABLES]) for common, own in chosen[:1]]
    links = stored(_similar_lines(_candidates(marks.withColumn("root", F.col("key")), first, True), lines, docs), "links")
    roots = connected(links)
    marks = marks.join(roots, marks["key"] == roots["node"], "left").withColumn("root", F.coalesce("root", "key"))
    more = _similar_lines(_candidates(marks, chosen, False), lines, docs)
    return connected(links.union(more))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, texts without repeated lines, and ``lines_removed``.

    Of each group of equal or near lines the one in the smallest doc_id, then nearest the
    top, stays.  Lines without a letter or digit stay.  A text may end up empty, a null one
    stays null; documents without an id are left alone, and rows that share an id lose the
    lines at the same places.  An own column ``lines_removed`` is replaced.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(_occurrences(texts), "lines")
    lines = stored(found.groupBy("key").agg(F.min(F.struct("doc_id", "at", "size", *MARKS)).alias("first"), F.count("*").alias("n")),
                   "different-lines")
    groups = near_lines(lines, texts)
    grouped = lines.join(groups, lines["key"] == groups["node"], "left").withColumn("root", F.coalesce("root", "key"))
    best = grouped.where("node is not null").groupBy(F.col("root").alias("_root")).agg(F.min("first").alias("best"))
    again = (grouped.join(best, F.col("root") == F.col("_root"), "left").where("n > 1 or node is not null")
             .select("key", F.coalesce("best", "first").alias("best")))
    removed = (found.join(again, "key").where("doc_id != best.doc_id or at != best.at")
               .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("at").alias("_removed")))
    own = docs.columns
    # by position, as the documents may have columns with these names
    joined = docs.toDF(*[f"c{i}" for i in range(len(own))]).join(removed, F.col(f"c{own.index('doc_id')}") == F.col("_id"), "left")
    schema = docs.drop("lines_removed").withColumn("lines_removed", F.lit(0).cast("long")).schema
    rewritten = joined.select(*[f"c{i}" for i, c in enumerate(own) if c != "lines_removed"], "_removed")
    return rewritten.mapInArrow(_without_lines([c for c in own if c != "lines_removed"].index("text"), schema.names), schema)


def _without_lines(text_at: int, names: list[str]):
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, removed = batch.columns
            texts, counts = columns[text_at].to_pylist(), []
            for i, places in enumerate(removed.to_pylist()):
                gone = set(places or ())
                counts.append(len(gone))
                if gone and texts[i] is not None:
                    texts[i] = "\n".join(line for at, line in enumerate(texts[i].split("\n")) if at not in gone)
            columns[text_at] = pa.array(texts, columns[text_at].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], names=names)

    return rewrite

"""Near-duplicate documents by ProbMinHash.

The similarity is the probability Jaccard index of the texts' five-word shingles,
weighted by how often a text has them; where no shingle repeats it is the plain
Jaccard index.  For each shingle a Poisson process, seeded by the shingle and with
its weight as rate, sends arrivals to the registers of a signature; a register keeps
the shingle that arrived first.  Drawing ends once no arrival can still come first.
Two registers agree with the probability of the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.groups import bucket_groups
from ticklake.llm.storage import stored
from ticklake.llm.texts import BASE, mix, owners, parts, span_hashes, spans, WHITE, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_ROWS = 6
# share of equal registers from which two texts are compared: four and a half standard
# deviations below the similarity, so about one similar pair in 300,000 falls short
LIKELY = 0.65


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each different shingle of each text, by text."""
    starts, ends, first = spans(~WHITE[data], offsets)
    hashes, at = window_hashes(span_hashes(data, starts, ends), first, SHINGLE_WORDS)
    owner = owners(first)[at]
    order = np.argsort(mix(hashes ^ mix(owner.astype(np.uint64))), kind="stable")
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    edges = np.flatnonzero(np.concatenate([new, [True]]))
    by_text = np.argsort(owner[edges[:-1]], kind="stable")
    return owner[edges[:-1]][by_text], hashes[edges[:-1]][by_text], np.diff(edges)[by_text]


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, size: int) -> np.ndarray:
    """The first arrival's element in each of ``size`` registers per text (0 where there is none)."""
    first = np.full(texts * size, np.inf)
    winner = np.zeros(texts * size, np.uint64)
    time, draw = np.zeros(len(owner)), mix(element + np.uint64(BASE))
    while len(owner):
        draw = mix(draw + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log((draw >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / weight
        slot = owner * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        winner[slot[won]] = element[won]
        own, at = np.unique(owner, return_inverse=True)
        last = first.reshape(texts, size)[own].max(axis=1)
        open_ = time < last[at]
        owner, element, weight, time, draw = owner[open_], element[open_], weight[open_], time[open_], draw[open_]
    return winner.reshape(texts, size)


def band_keys(found: np.ndarray) -> np.ndarray:
    """One hash for each band of registers."""
    keys = np.zeros((len(found), BANDS), np.uint64)
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(BASE) + found[:, row::BAND_ROWS])
    return mix(keys + np.arange(BANDS, dtype=np.uint64))


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """The sum over i of 1 / sum over j of max(a_j / a_i, b_j / b_i), by sorting the ratios a / b."""
    both = (a > 0) & (b > 0)
    if not both.any():
        return 0.0
    with np.errstate(divide="ignore"):
        ratio = np.where(b > 0, a / np.where(b > 0, b, 1), np.inf)
    order = np.argsort(ratio, kind="stable")
    a, b, both, ratio = a[order], b[order], both[order], ratio[order]
    high = np.concatenate([np.cumsum(a[::-1])[::-1], [0]])
    low = np.concatenate([[0], np.cumsum(b)])
    at = np.searchsorted(ratio, ratio[both], "left")
    return float((1 / (high[at] / a[both] + low[at] / b[both])).sum())


def alike(first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray]) -> bool:
    """Whether two texts, given as hashes and counts of their shingles, reach the similarity."""
    (ka, wa), (kb, wb) = first, second
    keys = np.unique(np.concatenate([ka, kb]))
    a, b = np.zeros(len(keys)), np.zeros(len(keys))
    a[np.searchsorted(keys, ka)] = wa
    b[np.searchsorted(keys, kb)] = wb
    return weighted_jaccard(a, b) >= SIMILARITY


def likely_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sketches (doc_id, sketch) agree in enough registers."""

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("sketch_a", "sketch_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= LIKELY * BANDS * BAND_ROWS))

    left = sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a"))
    right = sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "sketch_a", "sketch_b").mapInArrow(estimate, "a long, b long")


def similar_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of ids whose texts reach the similarity."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found, ids = [], np.concatenate([batch.column("a").to_numpy(), batch.column("b").to_numpy()])
            # a text is in many pairs: take its shingles once
            _, first, at = np.unique(ids, return_index=True, return_inverse=True)
            weighted = list(_weighted(pa.concat_arrays([batch.column("text_a"), batch.column("text_b")]).take(pa.array(first))))
            for i, j in zip(at[:batch.num_rows].tolist(), at[batch.num_rows:].tolist(), strict=True):
                found.append(alike(weighted[i], weighted[j]))
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(verify, "a long, b long")


def links_between_groups(blocks: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Similar texts (a, b) of different groups within a block, one for each asking text and other group.

    The texts of a block share a band.  Two that share several bands are compared for the first one only.
    """

    def compare(table: pa.Table) -> pa.Table:
        node, root, asks = (table.column(c).to_numpy() for c in ("node", "root", "asks"))
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(node), -1)
        weighted = list(_weighted(table.column("text")))
        bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        band = int((bands[0] == table.column("bucket")[0].as_py()).argmax())
        others, links = np.flatnonzero(~asks), []
        for i in np.flatnonzero(asks).tolist():
            count = (sketch[others] == sketch[i]).sum(axis=1)
            here = (bands[others] == bands[i]).argmax(axis=1) == band
            asked = np.flatnonzero(here & (count >= LIKELY * BANDS * BAND_ROWS) & (root[others] != root[i]))
            linked = set()
            for j in others[asked[np.argsort(-count[asked])]].tolist():
                if root[j] not in linked and alike(weighted[i], weighted[j]):
                    linked.add(root[j])
                    links.append((max(node[i], node[j]), min(node[i], node[j])))
        return pa.table({name: pa.array([link[side] for link in links], pa.int64()) for side, name in enumerate("ab")})

    found = blocks.join(sketches.select(F.col("doc_id").alias("node"), "sketch", "bands"), "node").join(texts.withColumnRenamed("doc_id", "node"), "node")
    return found.groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def _weighted(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingle hashes and counts of each text."""
    for _, data, offsets in parts(column):
        owner, element, weight = shingles(data, offsets)
        bounds = np.searchsorted(owner, np.arange(len(offsets)))
        for i, j in zip(bounds[:-1], bounds[1:], strict=True):
            yield element[i:j], weight[i:j]


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, group_id (its smallest doc_id), kept.

    Equal texts are one text from the start.  ``kept`` marks the document that gives the
    group its id.  Texts without a word, or null, are only like equal ones, and null ones
    like none; a document without an id is kept and has no group.  Rows that share an id
    share its result.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in parts(batch.column("text")):
                found = signatures(*shingles(data, offsets), len(offsets) - 1, BANDS * BAND_ROWS)
                keys = band_keys(found).view(np.int64)
                keys = pa.ListArray.from_arrays(pa.array(np.arange(len(offsets)) * BANDS, pa.int32()), pa.array(keys.ravel()))
                own = batch.slice(row, len(offsets) - 1)
                sketch = pa.array([registers.tobytes() for registers in found.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("same"), pa.array(found.any(axis=1)), sketch, keys],
                                                 names=["doc_id", "same", "worded", "sketch", "bands"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    same = F.unhex(F.md5(F.col("text").cast("binary")))
    signed = stored(texts.where("doc_id is not null and text is not null").withColumn("same", same)
                    .mapInArrow(sign, "doc_id long, same binary, worded boolean, sketch binary, bands array<long>"), "signatures")
    first = signed.groupBy("same").agg(F.min("doc_id").alias("first"))
    copies = stored(signed.join(first, "same").select("doc_id", "first", "worded"), "copies")
    different = signed.join(copies.where("doc_id = first and worded").select("doc_id").distinct(), "doc_id")
    buckets = different.select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket"))
    groups = bucket_groups(buckets, lambda pairs: similar_texts(likely_pairs(pairs, different), texts),
                           lambda blocks: links_between_groups(blocks, different, texts))
    found = (copies.join(groups, copies["first"] == groups["node"], "left")
             .groupBy("doc_id").agg(F.min(F.coalesce("root", "first")).alias("group_id")))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("group_id", F.col("doc_id").cast("long")).alias("group_id"),
        F.coalesce(F.col("group_id") == F.col("doc_id"), F.lit(True)).alias("kept"))

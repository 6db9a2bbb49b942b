"""Token ids of a corpus in files of compressed byte planes.

A chunk holds the ids of some consecutive documents.  They are cut into blocks of a
fixed number of ids; a block is transposed, so that the lowest bytes of its ids come
first, then the next ones, and every such plane is compressed with zstandard by
itself.  Planes of equal zeros, as the highest bytes are, take almost no room.
Chunks are rows of a Parquet table that also index their documents, so any store
that Spark writes to will do, and lost tasks are written anew.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.segments import SegmentEncoder, text_totals
from ticklake.llm.texts import parts

BLOCK_IDS = 1 << 16
CHUNK_FIELDS = "part int, chunk int, n_ids long, doc_ids array<long>, doc_sizes array<long>, planes array<binary>"


def pack_ids(ids: np.ndarray) -> list[bytes]:
    """The compressed planes of ids (unsigned, 32 bits), four for each block."""
    squeeze = zstandard.ZstdCompressor(level=1)
    blocks = (ids[i:i + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4) for i in range(0, len(ids), BLOCK_IDS))
    return [squeeze.compress(np.ascontiguousarray(block[:, k])) for block in blocks for k in range(4)]


def unpack_ids(planes: list[bytes]) -> np.ndarray:
    """The ids that ``pack_ids`` was given."""
    expand = zstandard.ZstdDecompressor()
    bytes_ = [np.frombuffer(expand.decompress(p), np.uint8) for p in planes]
    blocks = [np.stack(bytes_[i:i + 4], axis=1).ravel().view("<u4") for i in range(0, len(bytes_), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def word_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a byte-level tokenizer always cuts: text borders, and a space before a word.

    A space followed by any other white space stays within its segment; so does one
    before a byte that may begin white space beyond ASCII.
    """
    plain = ~np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = (data[:-1] == 32) & plain[data[1:]] if len(data) else False
    cut[offsets] = True
    return np.flatnonzero(cut) if len(data) else np.zeros(1, np.int64)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> SegmentEncoder:
    """One per Python worker, so that its later tasks know the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    return SegmentEncoder(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, path: str) -> None:
    """Encode every text in ascending doc_id order, ``end_id`` after each, and write the files.

    A null text counts as empty.  As in the tokenizers library, the string of a special
    token in a text gives that token; none is added.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        part, chunk = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, data, offsets in parts(batch.column("text")):
                cuts = word_cuts(data, offsets)
                ids, sizes = encoder.ids_of(data, cuts)
                at = text_totals(sizes, cuts, offsets)
                own = np.insert(ids, at[1:], end_id)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([chunk], pa.int32()), pa.array([len(own)], pa.int64()),
                    pa.array([batch.column("doc_id").slice(row, len(offsets) - 1).to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.diff(at) + 1], pa.list_(pa.int64())), pa.array([pack_ids(own)], pa.list_(pa.binary()))],
                    names=["part", "chunk", "n_ids", "doc_ids", "doc_sizes", "planes"])
                chunk += 1

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, CHUNK_FIELDS).write.option("compression", "none").option("parquet.block.size", 16 << 20).parquet(path))


def read_token_files(spark, path: str) -> DataFrame:
    """Each document of the files: doc_id, start (ids of all documents before it), n_tokens, ids (little-endian bytes)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, sizes = unpack_ids(row["planes"]).tobytes(), np.array(row["doc_sizes"], np.int64)
                at = np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(sizes), pa.int32()), pa.array([row["chunk"]] * len(sizes), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(at), pa.array(sizes),
                    pa.array([ids[4 * a:4 * (a + n)] for a, n in zip(at.tolist(), sizes.tolist(), strict=True)], pa.binary())],
                    names=["part", "chunk", "doc_id", "within", "n_tokens", "ids"])

    files = spark.read.schema(CHUNK_FIELDS).parquet(path)
    index = files.select("part", "chunk", "n_ids")
    parts_ = index.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        F.col("part").alias("_part"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("_before"))
    within = Window.partitionBy("part").orderBy("chunk")
    chunks = index.join(parts_, F.col("part") == F.col("_part")).select(
        F.col("part").alias("_part"), F.col("chunk").alias("_chunk"),
        (F.col("_before") + F.sum("n_ids").over(within) - F.col("n_ids")).alias("_start"))
    docs = files.mapInArrow(decode, "part int, chunk int, doc_id long, within long, n_tokens long, ids binary")
    return docs.join(chunks, (F.col("part") == F.col("_part")) & (F.col("chunk") == F.col("_chunk"))).select(
        "doc_id", (F.col("_start") + F.col("within")).alias("start"), "n_tokens", "ids")

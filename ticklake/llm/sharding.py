"""Rendezvous hashing of documents over weighted shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.positions import running_total


def _bid(key: str, shard: int, weight: float) -> Column:
    """The shard's bid for a record: -weight / ln(u), u a hash of key and shard in (0, 1)."""
    u = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(shard)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return F.struct((F.lit(-float(weight)) / F.log(u)).alias("bid"), F.lit(shard).alias("shard"))


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], added: float = 1.0) -> DataFrame:
    """Add ``shard`` and ``grown_shard`` to every row of ``df``.

    Each shard bids for each key and the highest bid wins, so a shard holds a share
    of the keys in proportion to its weight.  ``grown_shard`` is the place after one
    more shard of weight ``added``: a record stays or moves to the new shard.  Equal
    keys share a shard; a null key counts as a value of its own.
    """
    best = F.array_max(F.array(*[_bid(key, s, w) for s, w in enumerate(weights)]))
    new = _bid(key, len(weights), added)
    return (df.withColumn("_best", best)
            .withColumn("shard", F.col("_best.shard"))
            .withColumn("grown_shard", F.greatest(F.col("_best"), new)["shard"])
            .drop("_best"))


def shard_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Place documents into shards: doc_id, size, text_crc32, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes (none for null) plus 8 for the id.  ``slot``
    numbers the documents of a shard from 0 without gaps, in an order that only the
    ids decide (documents with one id: any order).  An empty table gives no rows.
    """
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = assign_shards(rows, "doc_id", weights)
    placed = running_total(placed, "shard", F.xxhash64("doc_id"), F.lit(1).cast("long"), "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")

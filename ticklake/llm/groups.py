"""Connected groups from similarity links, for groups of any size.

Candidates share a bucket (a hash band, a block of bits).  Comparing all pairs of a
bucket would take the square of its size, so its members are first compared with one
leader, and those that stay apart with a second one.  Members that are still outside the
bucket's largest group then meet all others, block by block, and only links leave a block.
Every pair of a bucket is thus in one group or has been compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.storage import stored

Similar = Callable[[DataFrame], DataFrame]
# members of a bucket that are compared at once
BLOCK = 1024


def connected(edges: DataFrame) -> DataFrame:
    """Each node of the edges (a, b) with the smallest node that it can reach: node, root.

    Alternates two steps until nothing changes: link a node's larger neighbours to the
    smallest one around it, then all smaller neighbours to the smallest of them.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").where("a > b").distinct(), "edges")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def bucket_groups(buckets: DataFrame, similar: Similar, between: Similar) -> DataFrame:
    """Groups of the nodes in (node, bucket) that share buckets and are ``similar``: node, root.

    ``similar`` takes pairs (a, b) with a > b and returns those that hold.  ``between``
    takes blocks (bucket, i, j, node, root, asks) and returns links (a, b) of asking members
    with others of the same block, at least one for each two groups that have one there.
    Nodes without a link are left out.
    """
    sizes = buckets.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    members = stored(buckets.join(sizes.where("leader < last"), "bucket").select("bucket", "node", "leader"), "buckets")
    first = members.where("node > leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    links = stored(similar(first), "links")
    roots = connected(links)
    # a member unlike that leader may be like others: ask one more of each bucket, another in every bucket
    second = members.groupBy("bucket").agg(F.min_by("node", F.xxhash64("node", "bucket")).alias("leader"))
    asked = (_with_root(members.select("bucket", "node"), roots).join(_with_root(second.withColumnRenamed("leader", "node"), roots).select(
        "bucket", F.col("node").alias("leader"), F.col("root").alias("leader_root")), "bucket").where("root != leader_root"))
    asked = asked.select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")).distinct()
    links = stored(links.union(similar(asked.join(links, ["a", "b"], "left_anti"))), "links")
    roots = connected(links)
    blocks = _blocks(_with_root(members.select("bucket", "node"), roots))
    more = stored(between(_with_root(blocks, roots)), "links")
    return roots if more.isEmpty() else connected(links.union(more))


def _blocks(members: DataFrame) -> DataFrame:
    """Members of buckets with several groups, dealt so that each one outside the largest group meets all: bucket, i, j, node, asks."""
    groups = members.groupBy("bucket", "root").count().groupBy("bucket").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("groups"), F.sum("count").alias("n"), F.max("count").alias("largest"))
    own = members.join(groups.where("groups > 1"), "bucket").withColumn("hash", F.xxhash64("node"))
    own = own.withColumn("rows", F.ceil((F.col("n") - F.col("largest")) / BLOCK)).withColumn("columns", F.ceil(F.col("n") / BLOCK))
    asking = own.where("root != main").select("bucket", F.expr("pmod(hash, rows)").alias("i"), F.explode(F.expr("sequence(0, columns - 1)")).alias("j"), "node", F.lit(True).alias("asks"))
    asked = own.select("bucket", F.explode(F.expr("sequence(0, rows - 1)")).alias("i"), F.expr("pmod(hash, columns)").alias("j"), "node", F.lit(False).alias("asks"))
    return stored(asking.union(asked), "blocks")


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``root`` to the nodes: that of their group, or the node itself."""
    return nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))

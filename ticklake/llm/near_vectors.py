"""Near-duplicate embeddings by neighbour descent.

Each vector keeps a short list of neighbours.  The lists begin with vectors that lie
next to each other when sorted by the signs of random projections, and improve by
comparing the neighbours of each vector with one another.  Neighbours at or above the
threshold are links, and links form groups.  A tight group fills the lists of its
members, so each vector also keeps its best neighbours outside its group, and rounds go
on while these join groups.  Links within a group are counted block by block.  A sample
held against all vectors measures the recall, and more rounds follow while links are
missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.groups import connected
from ticklake.llm.storage import stored

THRESHOLD = 0.95
NEIGHBOURS = 6
PROJECTIONS = 12
REACH = 8
BLOCK = 512
# vectors of a rare length that one task compares with each other
RARE = 2048


def matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors as the rows of a matrix, from their bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def different_vectors(vectors: DataFrame) -> DataFrame:
    """Different usable vectors: node (smallest vec_id), embedding, copies, size.

    Usable are vectors of finite numbers that are not all 0.
    """
    usable = vectors.where("vec_id is not null and exists(embedding, x -> x != 0) and "
                           "forall(embedding, x -> x is not null and abs(double(x)) < double('infinity') and not isnan(x))")
    return usable.groupBy("embedding").agg(F.min("vec_id").cast("long").alias("node"), F.count_distinct("vec_id").alias("copies")).withColumn(
        "size", F.size("embedding"))


def normal(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, scaled to length 1."""
    x = np.array(column.to_pylist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def unit_vectors(different: DataFrame) -> DataFrame:
    """Vectors of one length: node, unit (bytes of the unit vector), copies."""

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = normal(batch.column("embedding"))
                yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([r.tobytes() for r in x], pa.binary()), batch.column("copies")],
                                                 names=["node", "unit", "copies"])

    return stored(different.select("node", "embedding", "copies").mapInArrow(normalise, "node long, unit binary, copies long"), "vectors")


def _pairs(nodes: np.ndarray, roots: np.ndarray, cosine: np.ndarray, keep: int) -> pa.RecordBatch:
    """The best ``keep`` partners of each row of a square cosine matrix, and as many of other groups, both ways."""
    cosine = np.where(nodes[:, None] == nodes[None, :], -2, cosine)
    keep = min(keep, len(nodes) - 1)
    found = []
    for own in (cosine, np.where(roots[:, None] == roots[None, :], -2, cosine)):
        at = np.argpartition(-own, keep - 1, axis=1)[:, :keep]
        found.append((np.repeat(nodes, keep), nodes[at].ravel(), np.take_along_axis(own, at, 1).ravel()))
    a, b, c = (np.concatenate(both) for both in zip(*found, strict=True))
    real = c > -2
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([a[real], b[real]])), pa.array(np.concatenate([b[real], a[real]])),
                                       pa.array(np.concatenate([c[real], c[real]]))], names=["a", "b", "cosine"])


def first_neighbours(units: DataFrame, seed: int) -> DataFrame:
    """Neighbours (a, b, cosine) among vectors adjacent in the order of their projections' signs."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("unit"))
                for turn in range(PROJECTIONS):
                    planes = np.random.default_rng([seed, turn]).standard_normal((x.shape[1], 64))
                    code = np.packbits(x @ planes > 0, axis=1).view(">i8").ravel().astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), turn), pa.int64()), pa.array(code), batch.column("node"),
                                                      batch.column("root"), batch.column("unit")], names=["turn", "code", "node", "root", "unit"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, roots, units_ = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            nodes = np.concatenate([nodes, batch.column("node").to_numpy()])
            roots = np.concatenate([roots, batch.column("root").to_numpy()])
            units_ = matrix(batch.column("unit")) if units_ is None else np.vstack([units_, matrix(batch.column("unit"))])
            for i in range(0, len(nodes), 4 * REACH):
                own = slice(i, i + 5 * REACH)
                if len(nodes[own]) > 1:
                    yield _pairs(nodes[own], roots[own], units_[own] @ units_[own].T, NEIGHBOURS)
            nodes, roots, units_ = nodes[-REACH:], roots[-REACH:], units_[-REACH:]

    return (units.mapInArrow(project, "turn long, code long, node long, root long, unit binary").repartitionByRange("turn", "code", "node")
            .sortWithinPartitions("turn", "code", "node").mapInArrow(compare, "a long, b long, cosine double"))


def nearest(pairs: DataFrame, units: DataFrame) -> DataFrame:
    """The best neighbours of each node in its group, and the best outside: a, b, cosine, outside."""
    best = pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    roots = units.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
    best = best.join(roots, "a").join(roots.toDF("b", "root_b"), "b").withColumn("outside", F.col("root_a") != F.col("root_b"))
    rank = Window.partitionBy("a", "outside").orderBy(F.desc("cosine"), "b")
    return best.withColumn("n", F.row_number().over(rank)).where(F.col("n") <= NEIGHBOURS).select("a", "b", "cosine", "outside")


def meet_neighbours(lists: DataFrame, units: DataFrame) -> DataFrame:
    """Compare the neighbours of each node, and those that list it, with one another."""
    around = lists.select(F.col("a").alias("centre"), F.col("b").alias("node")).union(
        lists.select(F.col("b").alias("centre"), F.col("a").alias("node"))).distinct()
    # a node that very many list meets them in several parts
    busy = around.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    around = around.join(busy, "centre").withColumn("part", F.pmod(F.xxhash64("node"), "parts")).join(units, "node")

    def meet(table: pa.Table) -> pa.Table:
        if table.num_rows < 2:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "cosine": pa.array([], pa.float64())})
        x = matrix(table.column("unit"))
        return pa.Table.from_batches([_pairs(table.column("node").to_numpy(), table.column("root").to_numpy(), x @ x.T, 2)])

    return around.select("centre", "part", "node", "root", "unit").groupBy("centre", "part").applyInArrow(meet, "a long, b long, cosine double")


def count_links(groups: DataFrame, units: DataFrame) -> DataFrame:
    """Exact number of links of every node within its group: node, links.

    Groups are cut into blocks and each pair of blocks is compared by itself.
    """
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = groups.join(sizes, "root").join(units, "node").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    left = rows.select("root", F.col("own").alias("i"), other, "node", "unit", "copies").withColumnRenamed("other", "j").withColumn("left", F.lit(True))
    right = rows.select("root", other, F.col("own").alias("j"), "node", "unit", "copies").withColumnRenamed("other", "i").withColumn("left", F.lit(False))

    def count(table: pa.Table) -> pa.Table:
        side = table.column("left").to_numpy()
        x, nodes, copies = matrix(table.column("unit")), table.column("node").to_numpy(), table.column("copies").to_numpy()
        near = (x[side] @ x[~side].T >= THRESHOLD) & (nodes[side][:, None] != nodes[~side][None, :])
        return pa.table({"node": nodes[side], "links": near @ copies[~side]})

    return (left.unionByName(right).groupBy("root", "i", "j").applyInArrow(count, "node long, links long")
            .groupBy("node").agg(F.sum("links").alias("links")))


def missing_share(units: DataFrame, links: DataFrame, sample: int = 2000) -> float:
    """Mean share of its links that a vector lacks in ``links``, over sampled vectors that have any.

    Half of the ``sample`` vectors are of different groups, so that a large group does not
    hide the small ones; each is compared with all others.
    """
    each = units.groupBy("root").agg(F.min_by("node", F.xxhash64("node")).alias("node")).select("node")
    chosen = [nodes.orderBy(F.xxhash64("node", F.lit(1))).limit(sample // 2) for nodes in (each, units.select("node"))]
    asked = units.join(chosen[0].union(chosen[1]).distinct(), "node").select("node", "unit").collect()
    if not asked:
        return 0.0
    nodes = np.array([r["node"] for r in asked])
    shared = units.sparkSession.sparkContext.broadcast((nodes, np.frombuffer(b"".join(bytes(r["unit"]) for r in asked)).reshape(len(asked), -1)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, x = shared.value
        total = np.zeros(len(nodes), np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, 4096):
                own = batch.slice(i, 4096)
                near = (x @ matrix(own.column("unit")).T >= THRESHOLD) & (nodes[:, None] != own.column("node").to_numpy()[None, :])
                total += near @ own.column("copies").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(total)], names=["node", "real"])

    real = units.mapInArrow(compare, "node long, real long").groupBy("node").agg(F.sum("real").alias("real"))
    share = real.where("real > 0").join(links, "node", "left").agg(F.avg(F.coalesce("links", F.lit(0)) / F.col("real"))).first()[0]
    return 0.0 if share is None else 1 - share


def linked(units: DataFrame, recall: float) -> DataFrame:
    """Links and group of each vector of one length: node, copies, links, root."""
    rooted, lists, turn = units.withColumn("root", F.col("node")), None, 0
    while True:
        fresh = first_neighbours(rooted, turn)
        lists = stored(nearest(fresh if lists is None else fresh.union(lists.drop("outside")), rooted), "neighbours")
        lists = stored(nearest(lists.drop("outside").union(meet_neighbours(lists, rooted)), rooted), "neighbours")
        near = lists.where(F.col("cosine") >= THRESHOLD)
        joins = not near.where("outside").isEmpty()
        # links that a list has no more room for still hold
        groups = stored(connected(near.select("a", "b").union(rooted.select("node", "root"))), "vector-groups")
        rooted = stored(units.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "vectors")
        turn += 1
        if joins:
            continue
        links = stored(count_links(groups, units), "vector-links")
        if missing_share(rooted, links) <= 1 - recall:
            return rooted.join(links, "node", "left").select("node", "copies", F.coalesce("links", F.lit(0)).alias("links"), "root")


def linked_rare(different: DataFrame) -> DataFrame:
    """The same for vectors of rare lengths, each length compared as a whole in one task."""

    def compare(table: pa.Table) -> pa.Table:
        x, node, copies = normal(table.column("embedding")), table.column("node").to_numpy(), table.column("copies").to_numpy()
        near = (x @ x.T >= THRESHOLD) & ~np.eye(len(x), dtype=bool)
        root, before = node, None
        while before is None or (root != before).any():
            before, root = root, np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        return pa.table({"node": node, "copies": copies, "links": near @ copies, "root": root})

    return different.groupBy("size").applyInArrow(compare, "node long, copies long, links long, root long")


def near_vectors(vectors: DataFrame, recall: float = 0.995) -> DataFrame:
    """Links and group of every vector: vec_id, n_links, component_id, kept.

    Vectors of one length link at a cosine of 0.95 or more; equal vectors always do.
    ``component_id`` is the smallest vec_id of the group and ``kept`` marks that vector.  A
    vector that is null or zero, or holds a null or non-finite number, has no link.
    Neighbour rounds go on while they join groups, and until a sample shows the wanted recall.
    """
    different = stored(different_vectors(vectors), "different-vectors")
    lengths = different.groupBy("size").count().orderBy(F.desc("count"), "size").collect()
    # the most frequent length, and any other with many vectors, takes the search
    many = [r["size"] for i, r in enumerate(lengths) if not i or r["count"] > RARE]
    found = linked_rare(different.where(~F.col("size").isin(many))) if len(many) < len(lengths) else None
    for size in many:
        own = linked(unit_vectors(different.where(F.col("size") == size)), recall)
        found = own if found is None else found.union(own)
    ids = vectors.select("vec_id")
    if found is None:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    # equal vectors share a node
    copies = vectors.select("vec_id", "embedding").join(different.select("embedding", F.col("node").alias("_node")), "embedding").select("vec_id", "_node")
    found = copies.distinct().join(found, F.col("_node") == F.col("node")).select(
        F.col("vec_id").alias("_id"), (F.col("links") + F.col("copies") - 1).alias("_links"), F.col("root").alias("_root"))
    root = F.coalesce("_root", F.col("vec_id").cast("long"))
    return ids.join(found, F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), root.alias("component_id"),
        F.coalesce(root == F.col("vec_id"), F.lit(True)).alias("kept"))

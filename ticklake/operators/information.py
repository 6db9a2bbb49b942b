"""Nearest-neighbour mutual information of features with a target, per series.

For each row the third nearest other row is found, by the larger of the distances in the
feature and in the target, both in standard deviations.  How many rows lie strictly nearer
in the feature alone, and in the target alone, tells how much one says about the other.

A series of up to ``TASK_ROWS`` rows is one task's work.  A longer one is cut, feature by
feature, into blocks of that many rows: strips by the feature's rank, and within each strip
blocks by the target's.  A row then asks its own block, and only those others that lie
nearer than the third best found so far.  Rows nearer in one value alone are counted by
sorting the ends of each row's interval in among all values.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.series import materialize

NEIGHBOURS = 3
TASK_ROWS = 50_000
# a row exactly as far as the third nearest is not nearer, whatever rounding does
INSIDE = 1 - 1e-9
QUERIES = 256


def digamma(n: np.ndarray | int) -> np.ndarray:
    """Digamma of whole numbers from 1."""
    n = np.asarray(n, np.float64)
    shifted = n + 6
    inverse = 1 / shifted**2
    return (np.log(shifted) - 0.5 / shifted - inverse * (1 / 12 - inverse * (1 / 120 - inverse / 252))
            - sum(1 / (n + k) for k in range(6)))


def third_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distance of each row's third nearest other row, for each feature: x [feature, row], y [row]."""
    order = np.argsort(y, kind="stable")
    x, y = x[:, order], y[order]
    n = len(y)
    best = np.full((NEIGHBOURS, *x.shape), np.inf)
    # rows next to each other by target first; most find their neighbours there
    steps = min(n - 1, 2 * int(np.sqrt(NEIGHBOURS * n)) + NEIGHBOURS)
    for step in range(1, steps + 1):
        apart = np.maximum(np.abs(x[:, step:] - x[:, :-step]), y[step:] - y[:-step])
        for side in (np.s_[:, step:], np.s_[:, :-step]):
            first, second, third = (b[side] for b in best)
            np.minimum(third, np.maximum(second, apart), out=third)
            np.minimum(second, np.maximum(first, apart), out=second)
            np.minimum(first, apart, out=first)
    unseen = np.full(n, np.inf)
    if steps < n - 1:
        ahead = y[steps + 1:] - y[:-steps - 1]
        unseen[:-steps - 1] = ahead
        unseen[steps + 1:] = np.minimum(unseen[steps + 1:], ahead)
    out = best[-1]
    for f, i in _blocks(out > unseen):
        apart = np.maximum(np.abs(x[f, i][:, None] - x[f]), np.abs(y[i][:, None] - y))
        # the row itself is at distance 0
        out[f, i] = np.partition(apart, NEIGHBOURS, axis=1)[:, NEIGHBOURS]
    back = np.empty_like(out)
    back[:, order] = out
    return back


def _blocks(left: np.ndarray):
    for f in range(len(left)):
        rows = np.flatnonzero(left[f])
        yield from ((f, rows[i:i + QUERIES]) for i in range(0, len(rows), QUERIES))


def nearer(values: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """How many other values lie strictly nearer to each one than its distance."""
    ordered = np.sort(values)
    reach = distance * INSIDE
    found = np.searchsorted(ordered, values + reach, "right") - np.searchsorted(ordered, values - reach, "left") - 1
    return np.where(distance > 0, np.maximum(found, 0), 0)


def information(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Mutual information (nats) of each feature [feature, row] with ``y``, not below 0."""
    distance = third_distances(x, y)
    sums = [np.mean(digamma(nearer(a, d) + 1) + digamma(nearer(y, d) + 1)) for a, d in zip(x, distance, strict=True)]
    return np.maximum(0, digamma(len(y)) + digamma(NEIGHBOURS) - np.array(sums))


def neighbour_information(df: DataFrame, keys, features, target: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Per series and feature: keys, feature, n_rows and mi.

    Rows that lack a feature or the target do not count.  Features that are constant over a
    series give no row, nor do series with a constant target or fewer than 5 rows.
    """
    keys, features = list(keys), list(features)
    columns = [*features, "_target"]
    data = df.select(*keys, *[F.col(f).cast("double") for f in features], F.col(target).cast("double").alias("_target"))
    data = data.where(reduce(and_, [F.col(c).isNotNull() & (F.abs(c) < float("inf")) for c in columns]))
    facts = materialize(data.groupBy(*keys).agg(F.count("*").alias("_n"), *[F.struct(
        F.avg(c).alias("mean"), F.stddev_samp(c).alias("sd"), (F.min(c) < F.max(c)).alias("varies")).alias(f"_f_{c}") for c in columns])
        .where("_n >= 5 and _f__target.varies"))
    scaled = data.join(facts, keys).select(*keys, "_n", *[
        F.when(F.col(f"_f_{c}.varies"), (F.col(c) - F.col(f"_f_{c}.mean")) / F.col(f"_f_{c}.sd")).alias(c) for c in columns])
    kinds = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)

    def whole(key: tuple, table: pa.Table) -> pa.Table:
        varied = [f for f in features if table.column(f).null_count == 0]
        x = np.stack([table.column(f).to_numpy() for f in varied]) if varied else np.zeros((0, table.num_rows))
        found = information(x, table.column("_target").to_numpy())
        return pa.table({**{k: pa.array([v.as_py()] * len(varied), v.type) for k, v in zip(keys, key, strict=True)},
                         "feature": pa.array(varied, pa.string()), "n_rows": pa.array([table.num_rows] * len(varied), pa.int64()), "mi": found})

    # few bytes take long here, so their number does not decide on the number of tasks
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = scaled.where(F.col("_n") <= task_rows).drop("_n").repartition(tasks, *keys).groupBy(*keys).applyInArrow(whole, f"{kinds}, feature string, n_rows long, mi double")
    if facts.where(F.col("_n") > task_rows).isEmpty():
        return found
    long = scaled.where(F.col("_n") > task_rows).unpivot([*keys, "_n", "_target"], features, "feature", "x").where("x is not null")
    return found.unionByName(long_series_information(long.withColumnRenamed("_target", "y"), [*keys, "feature"], task_rows))


def count_before(df: DataFrame, keys: list[str], order: list[str], counted: Column, name: str) -> DataFrame:
    """Add how many ``counted`` rows of the same keys stand before each row in the given order.

    Ranges of the order are counted apart, so no key's rows meet in one task.
    """
    ranged = materialize(df.repartitionByRange(*keys, *order).withColumns({"_part": F.spark_partition_id(), "_one": counted.cast("long")}))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*keys, "_part").agg(F.sum("_one").alias("_sum")).select(
        *keys, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(starts, [*keys, "_part"]).withColumn(name, F.col("_start") + F.coalesce(F.sum("_one").over(within), F.lit(0)))
            .drop("_part", "_one", "_start"))


def long_series_information(points: DataFrame, keys: list[str], task_rows: int) -> DataFrame:
    """The information of series too long for one task, from their points (keys, _n, x, y)."""
    points = points.withColumn("id", F.monotonically_increasing_id())
    ranked = count_before(points, keys, ["x", "id"], F.lit(1), "_rank")
    strip_rows = task_rows * F.ceil(F.sqrt(F.col("_n") / task_rows))
    ranked = ranked.withColumn("strip", F.floor(F.col("_rank") / strip_rows))
    ranked = count_before(ranked, [*keys, "strip"], ["y", "id"], F.lit(1), "_rank")
    blocks = materialize(ranked.withColumn("block", F.floor(F.col("_rank") / task_rows)).drop("_rank"))
    own = [*keys, "strip", "block"]
    schema = "id long, best array<double>"

    def ask(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The three smallest distances from each query to other rows."""
        x, y, ids = (rows.column(c).to_numpy() for c in ("x", "y", "id"))
        best = []
        for i in range(0, queries.num_rows, QUERIES):
            qx, qy, qid = (queries.column(c).to_numpy()[i:i + QUERIES, None] for c in ("x", "y", "id"))
            apart = np.where(qid == ids, np.inf, np.maximum(np.abs(qx - x), np.abs(qy - y)))
            apart = np.hstack([apart, np.full((len(qx), NEIGHBOURS), np.inf)])
            best += np.sort(np.partition(apart, NEIGHBOURS - 1, axis=1)[:, :NEIGHBOURS], axis=1).tolist()
        return pa.table({"id": queries.column("id"), "best": pa.array(best, pa.list_(pa.float64()))})

    first = materialize(blocks.groupBy(*own).applyInArrow(lambda rows: ask(rows, rows), schema))
    # other blocks that reach into the square around a row up to its third best
    boxes = blocks.groupBy(*own).agg(*[f(c).alias(f"{c}_{name}") for c in "xy" for f, name in ((F.min, "low"), (F.max, "high"))])
    boxes = boxes.withColumnsRenamed({"strip": "_strip", "block": "_block"})
    gap = lambda c: F.greatest(F.col(f"{c}_low") - F.col(c), F.col(c) - F.col(f"{c}_high"))
    visits = (blocks.join(first, "id").join(boxes, keys).where((F.col("strip") != F.col("_strip")) | (F.col("block") != F.col("_block")))
              .where(F.greatest(gap("x"), gap("y")) < F.col("best")[NEIGHBOURS - 1])
              .select(*keys, F.col("_strip").alias("strip"), F.col("_block").alias("block"), "id", "x", "y"))
    # new names for the same columns, as both sides come from one table
    visits = visits.toDF(*visits.columns)
    more = visits.groupBy(*own).cogroup(blocks.groupBy(*own)).applyInArrow(ask, schema)
    reach = first.union(more).groupBy("id").agg(F.sort_array(F.flatten(F.collect_list("best")))[NEIGHBOURS - 1].alias("reach"))
    known = materialize(blocks.select(*keys, "_n", "id", "x", "y").join(reach, "id"))

    counts = known.select(*keys, "_n", "id", "reach")
    for c in "xy":
        ends = known.select(*keys, "id", F.explode(F.array(F.lit(-1), F.lit(1))).alias("side"), c, "reach").withColumn(
            c, F.col(c) + F.col("side") * F.col("reach") * INSIDE)
        merged = known.select(*keys, "id", F.lit(0).alias("side"), c).unionByName(ends.drop("reach"))
        inside = count_before(merged, keys, [c, "id", "side"], F.col("side") == 0, "_before").where("side != 0").groupBy("id").agg(
            F.sum(F.col("side") * F.col("_before")).alias("_inside"))
        # without the row itself
        counts = counts.join(inside, "id").withColumn(f"near_{c}", F.when(F.col("reach") > 0, F.greatest(F.col("_inside") - 1, F.lit(0))).otherwise(0)).drop("_inside")

    def psi(n: Column) -> Column:
        m = n + 6
        return F.log(m) - 0.5 / m - (1 / 12 - 1 / (120 * m * m)) / (m * m) - reduce(lambda a, b: a + b, [1 / (n + k) for k in range(6)])

    mean = counts.groupBy(*keys).agg(F.first("_n").alias("n_rows"), F.avg(psi(F.col("near_x") + 1) + psi(F.col("near_y") + 1)).alias("_mean"))
    return mean.select(*keys, "n_rows", F.greatest(F.lit(0.0), psi(F.col("n_rows")) + float(digamma(NEIGHBOURS)) - F.col("_mean")).alias("mi"))

"""Per-series profiles of feature tables: summaries, quantiles, histograms,
correlations and feature rankings.

Features are unpivoted to a long table ``(keys, feature, value)`` so every
statistic is one grouped aggregation keyed by (series, feature); pairwise
statistics are aggregated in one pass per series.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.numeric import div, finite
from ticklake.operators.series import materialize


def long_features(df: DataFrame, keys, features) -> DataFrame:
    """Unpivot ``features`` (cast to double) into (keys, feature, value)."""
    wide = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in features])
    return wide.unpivot(list(keys), list(features), "feature", "value")


QUARTILES = (0.25, 0.5, 0.75)
# rows of a series that one task sorts
TASK_ROWS = 50_000


def exact_quantiles(long: DataFrame, keys, probs=QUARTILES, accuracy: int = 10000) -> DataFrame:
    """Exact quantiles of ``value`` per (keys, feature), linearly interpolated
    between the order statistics at position ``p * (n - 1)``.

    No group is sorted or held in one task.  A quantile sketch
    (``percentile_approx``, rank error at most ``n / accuracy``) gives a narrow
    value band around each target rank; one counting pass checks that both
    order statistics lie in the band (else the band widens to the group's
    range); values in the band are reduced to (value, count) pairs, so ties
    collapse, and a running count over them locates the order statistics.  A
    window holds at most about ``4 n / accuracy`` distinct values.

    Returns (keys, feature, n, and one column ``q<i>`` per probability).
    """
    keys = list(keys)
    g = [*keys, "feature"]
    eps = 2.0 / accuracy
    data = long.select(*g, finite(F.col("value")).alias("v")).where(F.col("v").isNotNull())
    pcts = [x for q in probs for x in (max(0.0, q - eps), min(1.0, q + eps))]
    n = F.col("_n")
    bands = data.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"), F.min("v").alias("_min"),
                                 F.max("v").alias("_max"),
                                 F.percentile_approx("v", pcts, accuracy).alias("_b"))
    r_lo, r_hi = {}, {}
    for i, q in enumerate(probs):
        r_lo[i] = F.floor(F.lit(float(q)) * (n - 1)).cast("long")
        r_hi[i] = F.least(r_lo[i] + 1, n - 1)
    j = data.join(bands, g)
    checks = j.groupBy(*g).agg(*[
        agg for i in range(len(probs)) for agg in (
            F.count_if(F.col("v") < F.col("_b")[2 * i]).alias(f"_below{i}"),
            F.count_if(F.col("v") <= F.col("_b")[2 * i + 1]).alias(f"_upto{i}"))])
    bands = bands.join(checks, g)
    cols = {}
    for i in range(len(probs)):
        ok = (F.col(f"_below{i}") <= r_lo[i]) & (F.col(f"_upto{i}") > r_hi[i])
        cols[f"_lo{i}"] = F.when(ok, F.col("_b")[2 * i]).otherwise(F.col("_min"))
        cols[f"_hi{i}"] = F.when(ok, F.col("_b")[2 * i + 1]).otherwise(F.col("_max"))
        cols[f"_below{i}"] = F.when(ok, F.col(f"_below{i}")).otherwise(F.lit(0))
    bands = bands.withColumns(cols).select(
        *g, "_n", *[c for i in range(len(probs)) for c in (f"_lo{i}", f"_hi{i}", f"_below{i}")])
    hits = F.array(*[F.when((F.col("v") >= F.col(f"_lo{i}")) & (F.col("v") <= F.col(f"_hi{i}")), F.lit(i))
                     for i in range(len(probs))])
    inband = (data.join(bands.select(*g, *[f"_{b}{i}" for i in range(len(probs)) for b in ("lo", "hi")]), g)
                  .select(*g, "v", F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("_qi")))
    counted = inband.groupBy(*g, "_qi", "v").agg(F.count(F.lit(1)).alias("_c"))
    below = F.element_at(F.array(*[F.col(f"_below{i}") for i in range(len(probs))]), F.col("_qi") + 1)
    counted = counted.join(bands.select(*g, "_n", *[f"_below{i}" for i in range(len(probs))]), g)
    w = Window.partitionBy(*g, "_qi").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    counted = counted.withColumn("_cum", F.sum("_c").over(w) + below)
    lo_rank = F.element_at(F.array(*[r_lo[i] for i in range(len(probs))]), F.col("_qi") + 1)
    hi_rank = F.element_at(F.array(*[r_hi[i] for i in range(len(probs))]), F.col("_qi") + 1)
    picked = counted.groupBy(*g, "_qi", "_n").agg(
        F.min(F.when(F.col("_cum") > lo_rank, F.col("v"))).alias("_vlo"),
        F.min(F.when(F.col("_cum") > hi_rank, F.col("v"))).alias("_vhi"))
    prob = F.element_at(F.array(*[F.lit(float(q)) for q in probs]), F.col("_qi") + 1)
    pos = prob * (F.col("_n") - 1).cast("double")
    frac = pos - F.floor(pos)
    picked = picked.withColumn("_val", F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo")))
    return picked.groupBy(*g).agg(
        F.first("_n").alias("n"),
        *[F.max(F.when(F.col("_qi") == i, F.col("_val"))).alias(f"q{i}") for i in range(len(probs))])


def series_quantiles(df: DataFrame, keys, features, probs=QUARTILES, task_rows: int = TASK_ROWS) -> DataFrame:
    """``exact_quantiles`` of the columns ``features``, from rows as they are.

    A series of up to ``task_rows`` rows is sorted in one task, all features at once, so
    each row is shuffled once.  Only longer series take the way over sketches and bands.
    """
    keys, features = list(keys), list(features)
    data = df.select(*keys, *[F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)])
    kinds = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)

    def sort(key: tuple, table: pa.Table) -> pa.Table:
        values = np.stack([table.column(f"_x{i}").to_numpy() for i in range(len(features))])
        values = np.sort(np.where(np.isfinite(values), values, np.nan), axis=1)
        n = np.isfinite(values).sum(axis=1)
        found = np.flatnonzero(n)
        out = {k: pa.array([v.as_py()] * len(found), v.type) for k, v in zip(keys, key, strict=True)}
        out |= {"feature": pa.array([features[i] for i in found], pa.string()), "n": n[found]}
        for i, p in enumerate(probs):
            at = p * (n[found] - 1)
            low = np.floor(at).astype(np.int64)
            below, above = values[found, low], values[found, np.minimum(low + 1, n[found] - 1)]
            out[f"q{i}"] = below + (at - low) * (above - below)
        return pa.table(out)

    schema = f"{kinds}, feature string, n long, {', '.join(f'q{i} double' for i in range(len(probs)))}"
    many = materialize(df.groupBy(*keys).count().where(F.col("count") > task_rows).select(*keys))
    if many.isEmpty():
        return data.groupBy(*keys).applyInArrow(sort, schema)
    short = data.join(many, keys, "left_anti").groupBy(*keys).applyInArrow(sort, schema)
    return short.unionByName(exact_quantiles(long_features(df.join(many, keys, "left_semi"), keys, features), keys, probs))


def describe(long: DataFrame, keys, accuracy: int = 10000, quartiles: DataFrame | None = None) -> DataFrame:
    """count, mean, sample sd, min, exact interpolated quartiles, max, nulls per feature.

    ``quartiles`` are those of the same values, if they are known.
    """
    keys = list(keys)
    v = finite(F.col("value"))
    g = long.groupBy(*keys, "feature").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(v).alias("count"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"), F.min(v).alias("min"), F.max(v).alias("max"))
    q = exact_quantiles(long, keys, QUARTILES, accuracy) if quartiles is None else quartiles
    g = g.join(q, [*keys, "feature"], "left")
    return g.select(*keys, "feature", F.col("count").cast("long"), "mean", "sd", "min",
                    F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"),
                    "max", (F.col("_rows") - F.col("count")).cast("long").alias("null_count"),
                    (F.lit(100.0) * (F.col("_rows") - F.col("count")) / F.col("_rows")).alias("null_pct"))


def approx_quartiles(long: DataFrame, keys, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a bounded-memory sketch (rank error about 1/accuracy)."""
    v = finite(F.col("value"))
    g = long.groupBy(*keys, "feature").agg(
        F.count(v).alias("count"), F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return g.select(*keys, "feature", F.col("count").cast("long"), F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def histogram(df: DataFrame, keys, features, bins: int = 20) -> DataFrame:
    """Equal-width bin counts per feature; empty bins are listed with 0.

    A constant feature gives a single bin holding all its values.  The rows of a series are
    counted in one array for all features, so a task holds few series at once and no
    table of all their bins.
    """
    keys, features = list(keys), list(features)
    k, slots = len(features), bins + 1
    data = df.select(*keys, *[finite(F.col(f).cast("double")).alias(f"_x{i}") for i, f in enumerate(features)])
    ranges = materialize(data.groupBy(*keys).agg(F.array(*[F.min(f"_x{i}") for i in range(k)]).alias("_lows"),
                                                 F.array(*[F.max(f"_x{i}") for i in range(k)]).alias("_highs")))

    def slot(i: int) -> F.Column:
        """The value's bin, or 0 without a value."""
        x, lo, hi = F.col(f"_x{i}"), F.col("_lows")[i], F.col("_highs")[i]
        at = F.floor((x - lo) / ((hi - lo) / F.lit(float(bins)))).cast("int") + 1
        return F.when(x.isNull(), F.lit(0)).when(hi == lo, F.lit(1)).otherwise(F.least(at, F.lit(bins)))

    def count(values: np.ndarray) -> np.ndarray:
        return np.bincount((values + np.arange(k) * slots).ravel(), minlength=k * slots).astype(np.float64)

    def total(key: tuple, table: pa.Table) -> pa.Table:
        sums = table.column("_sums").combine_chunks().flatten().to_numpy().reshape(-1, k * slots).sum(axis=0)
        return pa.table({**{c: pa.array([v.as_py()], v.type) for c, v in zip(keys, key, strict=True)},
                         "_counts": pa.array([sums.astype(np.int64)], pa.list_(pa.int64()))})

    schema = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in keys)
    placed = data.join(ranges, keys).select(*keys, F.array(*[slot(i) for i in range(k)]).alias("_z"))
    counts = placed.mapInArrow(lambda batches: _series_sums(batches, keys, k, count), f"{schema}, _sums array<double>")
    counts = counts.groupBy(*keys).applyInArrow(total, f"{schema}, _counts array<long>")
    cells = counts.join(ranges, keys).select(*keys, "_lows", "_highs", F.posexplode("_counts").alias("_at", "count"))
    at = F.floor(F.col("_at") / slots).cast("int") + 1
    cells = cells.select(*keys, F.element_at(F.array(*[F.lit(f) for f in features]), at).alias("feature"), (F.col("_at") % slots).alias("bin"),
                         F.element_at("_lows", at).alias("_lo"), F.element_at("_highs", at).alias("_hi"), "count")
    lo, hi, const = F.col("_lo"), F.col("_hi"), F.col("_hi") == F.col("_lo")
    width = (hi - lo) / F.lit(float(bins))
    low = F.when(const, lo).otherwise(lo + (F.col("bin") - 1) * width)
    high = F.when(const | (F.col("bin") == bins), hi).otherwise(lo + F.col("bin") * width)
    return cells.where((F.col("bin") == 1) | (F.col("bin") > 1) & ~const).where("_lo is not null").select(
        *keys, "feature", "bin", low.alias("bin_low"), high.alias("bin_high"), "count")


def pearson(a, b) -> F.Column:
    """Guarded Pearson r over rows where both exist; NULL if either is constant."""
    both = a.isNotNull() & b.isNotNull()
    aa, bb = F.when(both, a), F.when(both, b)
    sa, sb = F.stddev_samp(aa), F.stddev_samp(bb)
    return F.when((sa > 0) & (sb > 0), div(F.covar_samp(aa, bb), sa * sb))


def correlation_matrix(df: DataFrame, keys, features) -> DataFrame:
    """Every ordered pair of features with Pearson r per series.

    Values are standardised with per-series means and sample deviations (a
    small table joined back).  Each task adds up one matrix of products per
    series that it sees, and the matrices are summed cell by cell, so a row
    of the table costs no shuffle.  r = sum / (n - 1); the diagonal is 1, and
    any pair with a constant feature or a series under 2 rows gives NULL.
    """
    keys = list(keys)
    feats = list(features)
    k = len(feats)
    data = df.select(*keys, *[finite(F.col(f).cast("double")).alias(f"_x{i}") for i, f in enumerate(feats)])
    stats = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                    *[F.avg(f"_x{i}").alias(f"_m{i}") for i in range(k)],
                                    *[F.stddev_samp(f"_x{i}").alias(f"_s{i}") for i in range(k)])
    z = data.join(stats, keys).select(
        *keys, F.array(*[F.coalesce(div(F.col(f"_x{i}") - F.col(f"_m{i}"), F.col(f"_s{i}")), F.lit(0.0))
                         for i in range(k)]).alias("_z"))
    schema = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in keys)
    products = z.mapInArrow(lambda batches: _series_sums(batches, keys, k, lambda z: (z.T @ z).ravel()), f"{schema}, _sums array<double>")
    sums = products.select(*keys, F.posexplode("_sums").alias("_at", "_p")).groupBy(*keys, "_at").agg(F.sum("_p").alias("_p"))
    sd = stats.select(*keys, "_n", F.array(*[F.col(f"_s{i}") for i in range(k)]).alias("_sd"))
    j = sums.join(sd, keys).withColumns({"_a": F.floor(F.col("_at") / k).cast("int"), "_b": F.col("_at") % k})
    names = F.array(*[F.lit(f) for f in feats])
    sa, sb = F.element_at("_sd", F.col("_a") + 1), F.element_at("_sd", F.col("_b") + 1)
    ok = (sa > 0) & (sb > 0) & (F.col("_n") >= 2)
    r = F.when(ok & (F.col("_a") == F.col("_b")), F.lit(1.0)).when(
        ok, F.least(F.greatest(div(F.col("_p"), F.col("_n") - 1), F.lit(-1.0)), F.lit(1.0)))
    return j.select(*keys, F.element_at(names, F.col("_a") + 1).alias("feature_a"),
                    F.element_at(names, F.col("_b") + 1).alias("feature_b"), r.alias("r"))


# series whose sums a task holds before it passes them on
MATRICES = 500


def _series_sums(batches: Iterator[pa.RecordBatch], keys: list[str], k: int,
                 add_up: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Per series, the sum of what ``add_up`` makes of its rows of ``k`` values, as one flat array."""
    held: dict[tuple, np.ndarray] = {}

    def passed_on() -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)]
        out = pa.RecordBatch.from_arrays([*columns, pa.array(list(held.values()), pa.list_(pa.float64()))], names=[*keys, "_sums"])
        held.clear()
        return out

    for batch in batches:
        types = [batch.column(c).type for c in keys]
        series = batch.select(keys).to_pandas().groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
        values = batch.column("_z").flatten().to_numpy().reshape(-1, k)
        order = np.argsort(series, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(series[order])) + 1):
            if len(rows):
                key = tuple(batch.column(c)[int(rows[0])].as_py() for c in keys)
                held[key] = held.get(key, 0) + add_up(values[rows])
        if len(held) > MATRICES:
            yield passed_on()
    if held:
        yield passed_on()


def target_stats(df: DataFrame, keys, features, target: str = "close") -> DataFrame:
    """Per series and feature: r with the target, sample variance, constancy."""
    keys = list(keys)
    y = finite(F.col(target).cast("double"))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(features):
        x = finite(F.col(f).cast("double"))
        aggs += [pearson(x, y).alias(f"_r{i}"), F.var_samp(x).alias(f"_v{i}"),
                 (F.min(x) == F.max(x)).alias(f"_c{i}")]
    g = df.groupBy(*keys).agg(*aggs)
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f"_r{i}").alias("r"), F.col(f"_v{i}").alias("variance"),
                        F.col(f"_c{i}").alias("constant")) for i, f in enumerate(features)]
    out = g.select(*keys, "_rows", F.explode(F.array(*entries)).alias("_e"))
    return out.select(*keys, "_rows", "_e.feature", "_e.r", "_e.variance", "_e.constant")


def ranked(df: DataFrame, keys, value: str, name: str, descending: bool = True, base: int = 0) -> DataFrame:
    """Rank within each series (a few dozen features) by value, ties by name."""
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*keys).orderBy(order, F.col("feature").asc())
    return df.withColumn(name, (F.row_number().over(w) - 1 + base).cast("int"))

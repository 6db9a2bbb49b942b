"""Chunked per-series frames: exact sequential semantics without one-task series.

Most bar analytics are defined along a series in time order: lags, rolling
windows over the last ``n`` rows, running sums, forward fills and exponential
recurrences (EMA, Wilder smoothing).  ``Window.partitionBy(series)`` would put a
whole series into one task, and one hot series may hold a large share of all
rows.  This module instead cuts every series into chunks of ``chunk`` rows:

* ``number_rows`` gives each row its exact 0-based position ``_i`` in its series
  using bounded time buckets, a small count table and a prefix sum over it.
* ``SeriesFrame.build`` assigns chunk ``_i div chunk`` and copies the last
  ``lookback`` rows of each chunk into the next one as *ghost* rows, so bounded
  windows and lags of up to ``trust`` rows are exact on every home row.
* ``SeriesFrame.carry`` computes unbounded running quantities (sums, maxima,
  last valid value, first valid value, linear recurrences) in two passes: a
  window inside each chunk, plus a carry from earlier chunks taken from a
  per-chunk summary table with one row per chunk.  Summaries are combined
  with two-level prefixes (groups of chunks, then group totals) and a shifted
  ``groupBy``, so no task holds all chunk summaries of a long series.

Every window is ``partitionBy(*keys, _chunk)``, so tasks are bounded by the
chunk size whatever the series length, and all windows of a pipeline share one
exchange.  Carry tables are small (rows / chunk) and are joined back on the same
keys, so adaptive execution broadcasts them after measuring their size, or
plans a join that keeps the frame's partitioning.

A frame with a column ``_state`` continues from stored values.  ``_state`` is a struct with
one field per carried quantity, present on the last row that is already known; ``_past``
marks the rows before it, which are there for bounded windows only.  Such a frame also
gets, for every carry, ``_next_<name>``: the value to store for continuing after that row.

Validity rules: bounded windows and lags applied to raw columns may reach back
``trust`` rows; carried results are exact on rows at frame position
``>= lookback - trust`` (all home rows) and lags or windows applied to them may
reach back ``lookback - trust`` rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW = "_i"
CHUNK = "_chunk"
GHOST = "_ghost"
STATE = "_state"
PAST = "_past"

DEFAULT_CHUNK = 1024
DEFAULT_LOOKBACK = 96
DEFAULT_TRUST = 48
# Chunks per group in the two-level prefix over chunk summaries.
SUPER = 1024

# Interval labels such as 1m, 15m, 1h, 4h, 1d, 1w as milliseconds.
_UNIT_MS = {"s": 1000, "m": 60_000, "h": 3_600_000, "d": 86_400_000, "w": 604_800_000}


def interval_ms(interval) -> Column:
    """Milliseconds of an interval label column (``'4h'`` -> 14400000); a day for any other label."""
    c = F.col(interval) if isinstance(interval, str) else interval
    n = F.regexp_extract(c, r"^(\d+)", 1).try_cast("int")
    unit = F.regexp_extract(c, r"^\d+([smhdw])$", 1)
    ms = F.lit(None).cast("long")
    for u, v in _UNIT_MS.items():
        ms = F.when(unit == u, F.lit(v)).otherwise(ms)
    return F.coalesce(F.nullif(n * ms, F.lit(0).cast("long")), F.lit(_UNIT_MS["d"]))


def time_bucket(order_col, width) -> Column:
    """Coarse bucket id ``floor(order / width)`` used only to bound task sizes."""
    o = F.col(order_col) if isinstance(order_col, str) else order_col
    w = F.lit(width) if isinstance(width, (int, float)) else width
    return F.floor(o / w).cast("long")


def number_rows(df: DataFrame, keys, order: str, bucket: Column) -> DataFrame:
    """Add ``_i``, the 0-based position of each row in its series by ``order``.

    ``bucket`` maps each row to a coarse time bucket; each bucket is numbered
    in its own task and a prefix sum over the per-bucket counts turns local
    numbers into series positions.  Rows should be unique per (keys, order):
    remove copies first with a partial aggregation, so a repeated key never
    gathers its copies in one numbering task.
    """
    keys = list(keys)
    b = "_bucket"
    df = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(F.col(order).asc())
    counts = df.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
    df = df.withColumn("_local", F.row_number().over(w) - 1)
    wc = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, b, F.coalesce(F.sum("_n").over(wc), F.lit(0)).alias("_offset"))
    out = df.join(offsets, [*keys, b], "inner")
    return (out.withColumn(ROW, (F.col("_offset") + F.col("_local")).cast("long"))
               .drop(b, "_local", "_offset"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back.

    Carry steps join a summary derived from a frame back into that same frame;
    without a cut the logical plan doubles with every step.  A reliable
    checkpoint keeps plans linear, keeps the frame's partitioning, and gives
    lost executors a restart point that does not recompute earlier steps.
    """
    from ticklake.session import checkpoint_dir
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass(frozen=True)
class Carry:
    """One running quantity computed by ``SeriesFrame.carry``.

    kind: ``sum`` (running sum, NULL terms add nothing), ``max``, ``min``,
    ``last`` (last non-NULL value at or before the row), ``last_before`` (last
    non-NULL value strictly before the row), ``first`` (first non-NULL value of
    the whole series), ``ewm`` (``y = (1 - alpha) * y_prev + alpha * x`` with
    ``y = 0`` before the first row; NULL terms count as 0).
    """

    kind: str
    name: str
    x: Column
    alpha: float | None = None


class SeriesFrame:
    """A chunked, ghost-padded view of many series; see the module docstring."""

    def __init__(self, df: DataFrame, keys, chunk: int, lookback: int, trust: int,
                 group: int = SUPER):
        self.df = df
        self.keys = list(keys)
        self.chunk = chunk
        self.lookback = lookback
        self.trust = trust
        self.group = group

    @classmethod
    def build(cls, numbered: DataFrame, keys, chunk: int = DEFAULT_CHUNK,
              lookback: int = DEFAULT_LOOKBACK, trust: int = DEFAULT_TRUST,
              group: int = SUPER) -> "SeriesFrame":
        if not (0 < trust < lookback and chunk >= 2 * lookback):
            raise ValueError("need 0 < trust < lookback and chunk >= 2 * lookback")
        c, lb = chunk, lookback
        pos = F.col(ROW) % F.lit(c)
        shift = F.explode(F.when(pos >= c - lb, F.array(F.lit(0), F.lit(1)))
                          .otherwise(F.array(F.lit(0))))
        df = numbered.select("*", shift.alias("_shift"))
        df = (df.withColumn(CHUNK, (F.floor(F.col(ROW) / F.lit(c)) + F.col("_shift")).cast("long"))
                .withColumn(GHOST, F.col("_shift") == 1)
                .drop("_shift"))
        return cls(df, keys, chunk, lookback, trust, group)

    # -- windows -----------------------------------------------------------
    def window(self):
        return Window.partitionBy(*self.keys, CHUNK).orderBy(ROW)

    def rows(self, lo, hi):
        return self.window().rowsBetween(lo, hi)

    def lag(self, c, k: int = 1, default=None) -> Column:
        return F.lag(c, k, default).over(self.window())

    def lead1(self, c) -> Column:
        """The next row's value.  Exact on the rows ``home()`` returns: the last
        row of each chunk is taken from its ghost copy, which sees its successor."""
        return F.lead(c, 1).over(self.window())

    def rolling(self, fn, c, n: int, require_full: bool = True) -> Column:
        """``fn`` over the last ``n`` rows including this one; with
        ``require_full`` NULL unless all ``n`` values exist."""
        x = F.col(c) if isinstance(c, str) else c
        value = fn(x).over(self.rows(1 - n, 0))
        if not require_full:
            return value
        return F.when(F.count(x).over(self.rows(1 - n, 0)) == n, value)

    def previous(self, fn, c, n: int) -> Column:
        """``fn`` over the ``n`` rows before this one, NULL unless all exist."""
        x = F.col(c) if isinstance(c, str) else c
        return F.when(F.count(x).over(self.rows(-n, -1)) == n, fn(x).over(self.rows(-n, -1)))

    def with_columns(self, cols: dict) -> "SeriesFrame":
        return SeriesFrame(self.df.withColumns(cols), self.keys, self.chunk, self.lookback, self.trust,
                           self.group)

    def where(self, cond) -> "SeriesFrame":
        """Filter rows; only valid for conditions that hold for a whole
        (keys, chunk) group or that do not remove rows used by later windows."""
        return SeriesFrame(self.df.where(cond), self.keys, self.chunk, self.lookback, self.trust,
                           self.group)

    def home(self) -> DataFrame:
        """One row per series position: the home copy of each row, except the
        last row of a chunk, whose ghost copy in the next chunk is used (it has
        complete windows and also sees the following row)."""
        last_pos = (F.col(ROW) % F.lit(self.chunk)) == F.lit(self.chunk - 1)
        keep = (~F.col(GHOST) & ~last_pos) | (F.col(GHOST) & last_pos)
        return self.df.where(keep).drop(CHUNK, GHOST)

    # -- carries -----------------------------------------------------------
    def _carry_start(self, chunk_col: Column) -> Column:
        """First series position whose running values are computed locally."""
        return F.when(chunk_col <= 0, F.lit(0)).otherwise(
            chunk_col * self.chunk - self.lookback + self.trust)

    def _ewm_depth(self, alpha: float) -> int:
        """Earlier chunks whose carried EMA weight is above about 1e-40."""
        d = 1.0 - float(alpha)
        return max(1, math.ceil((92.0 / -math.log(d) + self.lookback) / self.chunk) + 1)

    def _combine(self, table: DataFrame, specs: list[Carry]) -> DataFrame:
        """Per-chunk carry values from the per-chunk summary ``table``.

        Chunk ``t`` needs the summaries of all chunks up to ``t - 2`` (a
        prefix), the head of chunk ``t - 1`` and, for EMA carries, the heads of
        the last few chunks.  Prefixes are taken in two levels: a window over
        groups of ``group`` consecutive chunks and a window over the group
        totals, so no window holds more than ``group`` chunks or
        ``rows / (chunk * group)`` group totals of a series.  Every chunk then
        sends its head and prefix values to the chunks after it (an explode),
        and one ``groupBy`` on (series, target chunk) collects them.
        """
        keys = self.keys
        sup = "_sup"
        tb = table.withColumn(sup, F.floor(F.col(CHUNK) / F.lit(self.group)).cast("long"))
        w_in = Window.partitionBy(*keys, sup).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, 0)
        w_sup = Window.partitionBy(*keys).orderBy(sup).rowsBetween(Window.unboundedPreceding, -1)
        prefixed = [s for s in specs if s.kind in ("sum", "max", "min", "last", "last_before")]
        within, totals, before = {}, [], []
        for s in prefixed:
            full, tot = f"_full_{s.name}", f"_tot_{s.name}"
            if s.kind == "sum":
                within[f"_in_{s.name}"] = F.sum(full).over(w_in)
                totals.append(F.sum(full).alias(tot))
                before.append(F.sum(tot).over(w_sup).alias(f"_sp_{s.name}"))
            elif s.kind in ("max", "min"):
                fn = F.max if s.kind == "max" else F.min
                within[f"_in_{s.name}"] = fn(full).over(w_in)
                totals.append(fn(full).alias(tot))
                before.append(fn(tot).over(w_sup).alias(f"_sp_{s.name}"))
            else:
                within[f"_in_{s.name}"] = F.last(full, ignorenulls=True).over(w_in)
                totals.append(F.max_by(full, F.when(F.col(full).isNotNull(), F.col(CHUNK))).alias(tot))
                before.append(F.last(tot, ignorenulls=True).over(w_sup).alias(f"_sp_{s.name}"))
        prefix = {}
        if prefixed:
            tb = tb.withColumns(within)
            sp = tb.groupBy(*keys, sup).agg(*totals).select(*keys, sup, *before)
            tb = tb.join(sp, [*keys, sup], "left")
            for s in prefixed:
                a, b = F.col(f"_sp_{s.name}"), F.col(f"_in_{s.name}")
                if s.kind == "sum":
                    prefix[s.name] = F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0))
                elif s.kind == "max":
                    prefix[s.name] = F.greatest(a, b)
                elif s.kind == "min":
                    prefix[s.name] = F.least(a, b)
                else:
                    prefix[s.name] = F.coalesce(b, a)
        ewms = [s for s in specs if s.kind == "ewm"]
        reach = max([2] + [self._ewm_depth(s.alpha) for s in ewms])
        k, t = F.col("_k"), F.col(CHUNK) + F.col("_k")
        sent = tb.select(*keys, CHUNK, *[F.col(f"_head_{s.name}") for s in prefixed + ewms],
                         *[v.alias(f"_pre_{n}") for n, v in prefix.items()],
                         F.explode(F.sequence(F.lit(1), F.lit(reach))).alias("_k"))
        b_t = self._carry_start(t)
        b_src = self._carry_start(F.col(CHUNK) + F.lit(1))
        aggs = []
        for s in prefixed:
            aggs.append(F.first(F.when(k == 1, F.col(f"_head_{s.name}")), ignorenulls=True).alias(f"_h1_{s.name}"))
            aggs.append(F.first(F.when(k == 2, F.col(f"_pre_{s.name}")), ignorenulls=True).alias(f"_p2_{s.name}"))
        for s in ewms:
            d = 1.0 - float(s.alpha)
            w = F.pow(F.lit(d), (b_t - b_src).cast("double"))
            aggs.append(F.sum(F.when(k <= self._ewm_depth(s.alpha),
                                     w * F.coalesce(F.col(f"_head_{s.name}"), F.lit(0.0))))
                        .alias(f"_e_{s.name}"))
        got = sent.groupBy(*keys, t.alias("_t")).agg(*aggs) if aggs else None
        carries = []
        for s in prefixed + ewms:
            h1, p2 = F.col(f"_h1_{s.name}"), F.col(f"_p2_{s.name}")
            if s.kind == "sum":
                cexpr = F.coalesce(p2, F.lit(0.0)) + F.coalesce(h1, F.lit(0.0))
            elif s.kind == "max":
                cexpr = F.greatest(p2, h1)
            elif s.kind == "min":
                cexpr = F.least(p2, h1)
            elif s.kind in ("last", "last_before"):
                cexpr = F.coalesce(h1, p2)
            else:
                cexpr = F.coalesce(F.col(f"_e_{s.name}"), F.lit(0.0))
            carries.append(cexpr.alias(f"_carry_{s.name}"))
        # Every chunk of the frame gets a row, also those no earlier chunk sends to.
        out = table.select(*keys, CHUNK)
        if got is not None:
            out = out.join(got.withColumnRenamed("_t", CHUNK), [*keys, CHUNK], "left")
        firsts = [s for s in specs if s.kind == "first"]
        if firsts:
            fs = table.groupBy(*keys).agg(*[
                F.min_by(f"_full_{s.name}", F.when(F.col(f"_full_{s.name}").isNotNull(), F.col(CHUNK)))
                .alias(f"_carry_{s.name}") for s in firsts])
            out = out.join(fs, keys, "left")
            carries += [F.col(f"_carry_{s.name}") for s in firsts]
        return out.select(*keys, CHUNK, *carries)

    def _continued(self, s: Carry) -> Carry:
        """The carry with its stored value as the first term, where ``_state`` has it."""
        if s.name not in self.df.schema[STATE].dataType.fieldNames():
            return s
        known = F.col(STATE)[s.name]
        x = (F.when(F.col(PAST), F.lit(0.0) if s.kind in ("sum", "ewm") else F.lit(None))
              .when(F.col(STATE).isNotNull(), known / F.lit(float(s.alpha)) if s.kind == "ewm" else known)
              .otherwise(s.x))
        return replace(s, x=x)

    def carry(self, specs: list[Carry]) -> "SeriesFrame":
        """Add one column per spec with its exact running value on home rows."""
        keys = self.keys
        df = self.df
        continues = STATE in df.columns
        if continues:
            specs = [self._continued(s) for s in specs]
        chunk = F.col(CHUNK)
        start = self._carry_start(chunk)
        next_start = self._carry_start(chunk + 1)
        local_rows = F.col(ROW) >= start
        home = ~F.col(GHOST)
        head = home & (F.col(ROW) < next_start)
        run = self.window().rowsBetween(Window.unboundedPreceding, 0)
        run_before = self.window().rowsBetween(Window.unboundedPreceding, -1)
        locals_, aggs = {}, []
        for s in specs:
            loc = f"_loc_{s.name}"
            full, hd = f"_full_{s.name}", f"_head_{s.name}"
            if s.kind == "sum":
                locals_[loc] = F.sum(F.when(local_rows, s.x)).over(run)
                aggs += [F.sum(F.when(home, s.x)).alias(full), F.sum(F.when(head, s.x)).alias(hd)]
            elif s.kind in ("max", "min"):
                fn = F.max if s.kind == "max" else F.min
                locals_[loc] = fn(F.when(local_rows, s.x)).over(run)
                aggs += [fn(F.when(home, s.x)).alias(full), fn(F.when(head, s.x)).alias(hd)]
            elif s.kind in ("last", "last_before"):
                frame = run if s.kind == "last" else run_before
                locals_[loc] = F.last(F.when(local_rows, s.x), ignorenulls=True).over(frame)
                aggs += [F.max_by(s.x, F.when(home & s.x.isNotNull(), F.col(ROW))).alias(full),
                         F.max_by(s.x, F.when(head & s.x.isNotNull(), F.col(ROW))).alias(hd)]
            elif s.kind == "first":
                aggs += [F.min_by(s.x, F.when(home & s.x.isNotNull(), F.col(ROW))).alias(full)]
            elif s.kind == "ewm":
                d = 1.0 - float(s.alpha)
                if not 0.0 < d < 1.0:
                    raise ValueError("ewm needs 0 < alpha < 1")
                span = self.chunk + self.lookback
                if span * -math.log(d) > 600:
                    raise ValueError("alpha too large for this chunk size; use a smaller chunk")
                e = (F.col(ROW) - start).cast("double")
                term = F.when(local_rows, F.lit(float(s.alpha)) * F.pow(F.lit(d), -e) * s.x)
                locals_[loc] = F.pow(F.lit(d), e) * F.sum(term).over(run)
                aggs += [F.max(F.when(home & (F.col(ROW) == next_start - 1), F.col(loc))).alias(hd)]
            else:
                raise ValueError(f"unknown carry kind {s.kind}")
        df = materialize(df.withColumns(locals_) if locals_ else df)
        table = df.groupBy(*keys, CHUNK).agg(*aggs)
        df = df.join(self._combine(table, specs), [*keys, CHUNK], "left")
        results = {}
        for s in specs:
            loc, cname = f"_loc_{s.name}", f"_carry_{s.name}"
            if s.kind == "sum":
                results[s.name] = F.col(cname) + F.coalesce(F.col(loc), F.lit(0.0))
            elif s.kind == "max":
                results[s.name] = F.greatest(F.col(loc), F.col(cname))
            elif s.kind == "min":
                results[s.name] = F.least(F.col(loc), F.col(cname))
            elif s.kind in ("last", "last_before"):
                results[s.name] = F.coalesce(F.col(loc), F.col(cname))
            elif s.kind == "first":
                results[s.name] = F.col(cname)
            else:
                d = 1.0 - float(s.alpha)
                e = (F.col(ROW) - start + 1).cast("double")
                results[s.name] = F.col(loc) + F.pow(F.lit(d), e) * F.col(cname)
        if continues:
            results |= {f"_next_{s.name}": F.coalesce(s.x, results[s.name]) if s.kind == "last_before" else results[s.name]
                        for s in specs}
        df = df.withColumns(results)
        drop = [c for c in df.columns if c.startswith("_loc_") or c.startswith("_carry_")]
        return SeriesFrame(df.drop(*drop), keys, self.chunk, self.lookback, self.trust, self.group)

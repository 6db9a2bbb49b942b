"""Mix sources to target weights.

The words of a source, its documents in hashed order, form a stream of blocks.  A
source's quota of blocks is dealt to output shards by a splitting tree: each node
draws how many blocks of every source go to its left half from the multivariate
hypergeometric distribution, so every shard gets the composition that a shuffle of
all blocks would give it, and quotas are met exactly.  The shards then take disjoint
runs of the permuted stream.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.positions import running_total
from ticklake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
PIECE = "repeat int, shard int, from_word long, n_words long, place long"


def cycle_weights(sources: Sequence[str | None], cycle: Sequence[float] = (3, 1, 2)) -> list[float]:
    """Weights for sources in code-point order, null last, from a repeating cycle."""
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    rank = {s: cycle[i % len(cycle)] for i, s in enumerate(order)}
    return [rank[s] for s in sources]


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, ceiling: float) -> list[float]:
    """Share ``total`` by weight; no target exceeds ``ceiling`` times its size, the excess is shared anew."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > ceiling * sizes[i]}
        for i in full or open_:
            targets[i] = float(ceiling * sizes[i]) if full else unit * weights[i]
        total -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def split_quotas(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (column) for each shard (row), shards near equal in blocks."""
    out = np.zeros((shards, len(quotas)), np.int64)
    rng = np.random.Generator(np.random.PCG64(seed))

    def split(left: int, right: int, own: np.ndarray) -> None:
        if right - left == 1:
            out[left] = own
            return
        middle, blocks = (left + right) // 2, int(own.sum())
        share = blocks * (middle - left) // (right - left)
        drawn = np.zeros_like(own)
        for i, n in enumerate(own):
            blocks -= int(n)
            drawn[i] = _hypergeometric(rng, int(n), blocks, share)
            share -= int(drawn[i])
        split(left, middle, drawn)
        split(middle, right, own - drawn)

    split(0, shards, np.asarray(quotas, np.int64))
    return out


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` blocks are good; beyond the generator's range by its normal limit."""
    if not good or not draws:
        return 0
    if max(good, bad) < 1_000_000_000:
        return int(rng.hypergeometric(good, bad, draws))
    n, p = good + bad, good / (good + bad)
    spread = (draws * p * (1 - p) * (n - draws) / max(1, n - 1)) ** 0.5
    return int(min(max(round(rng.normal(draws * p, spread)), draws - bad, 0), good, draws))


def mix_sources(docs: DataFrame, weigh: Callable[[Sequence[str | None]], list[float]] = cycle_weights,
                share: float = 1.5, ceiling: float = 2.0, shards: int = 16, block_words: int = 64,
                seed: int = 1) -> DataFrame:
    """What a mix takes of each document: doc_id, source, size, source_size, target, pieces.

    ``size`` counts words (null text: 0), ``target`` is the words wanted of the
    source: ``share`` times all words, shared by the weights that ``weigh`` gives the
    list of sources, at most ``ceiling`` times what the source has.  ``pieces`` lists the runs of
    words taken: how often the document came before (``repeat``), the output shard,
    the first word and number of words, and ``place``, the order within the shard.
    All but the first and last document of a shard's run are whole.  Null is a source like others.  A source without words, like an
    empty table, gives nothing to take.  Only one row per source comes to the driver.
    """
    rows = stored(docs.select("doc_id", "source", F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                  "mix-sizes")
    totals = sorted(((r[0], r[1]) for r in rows.groupBy("source").agg(F.sum("size")).collect()),
                    key=lambda r: (r[0] is None, r[0] or ""))
    sources, sizes = [r[0] for r in totals], [r[1] for r in totals]
    targets = capped_targets(sizes, weigh(sources), share * sum(sizes), ceiling) if totals else []
    words = [round(t) for t in targets]
    dealt = split_quotas([-(-w // block_words) for w in words], shards, seed)
    cuts = np.vstack([np.zeros((1, len(sources)), np.int64), np.cumsum(dealt, axis=0)]) * block_words
    plan = json.dumps([{"name": s, "source_size": n, "target": t, "cuts": np.minimum(cuts[:, i], w).tolist()}
                       for i, (s, n, t, w) in enumerate(zip(sources, sizes, targets, words, strict=True))])
    plan = docs.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(plan), "array<struct<name string, source_size long, target double, cuts array<long>>>")))

    rows = running_total(rows, "source", F.col("key"), F.col("size"), "start")
    rows = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))
    pieces = F.expr(f"""filter(flatten(transform(sequence(0, {int(np.ceil(ceiling)) - 1}), r -> transform(sequence(0, {shards - 1}), s ->
        named_struct('repeat', r, 'shard', s,
                     'from_word', greatest(cuts[s] - start - r * source_size, 0L),
                     'n_words', least(cuts[s + 1], start + r * source_size + size) - greatest(cuts[s], start + r * source_size),
                     'place', xxhash64({seed}, key, r, s))))), p -> p.n_words > 0)""")
    return rows.select("doc_id", "source", "size", "source_size", "target",
                       pieces.cast(f"array<struct<{PIECE.replace(' ', ':').replace(',:', ',')}>>").alias("pieces"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as rows of ``docs``: a document as often as the mix takes it, rounded to whole texts."""
    taken = mix_sources(docs, **settings).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"),
        F.round(F.try_divide(F.aggregate("pieces", F.lit(0).cast("long"), lambda a, p: a + p["n_words"]), F.col("size")))
        .cast("int").alias("_times"))
    taken = taken.where("_times > 0").groupBy("_id", "_source").agg(F.max("_times").alias("_times"))
    return (docs.join(taken, docs["doc_id"].eqNullSafe(taken["_id"]) & docs["source"].eqNullSafe(taken["_source"]))
            .select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.explode(F.sequence(F.lit(1), "_times"))).select("doc.*"))

"""Quality rules as a short-circuit cascade.

Counts that every rule may use come from one pass over the words and lines of a
text.  The remaining rules look at the bytes again and run only on the texts that
all rules before them let pass; a sample tells in which order they reject most per
second.  The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.texts import BASE, WHITE, mix, owners, parts, span_hashes, spans, window_hashes

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class Batch:
    """Texts as flat bytes, with their words and counts."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    counts: dict[str, np.ndarray]

    def take(self, keep: np.ndarray) -> Batch:
        """The texts at the positions ``keep``."""
        sizes, words = np.diff(self.offsets)[keep], np.diff(self.first)[keep]
        at = np.concatenate([[0], np.cumsum(sizes)])
        first = np.concatenate([[0], np.cumsum(words)])
        of_byte = np.arange(at[-1]) + np.repeat(self.offsets[keep] - at[:-1], sizes)
        of_word = np.arange(first[-1]) + np.repeat(self.first[keep] - first[:-1], words)
        move = np.repeat(self.offsets[keep] - at[:-1], words)
        return Batch(self.data[of_byte], at, self.starts[of_word] - move, self.ends[of_word] - move, first,
                     {k: v[keep] for k, v in self.counts.items()})


def _totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the keys within one owner: which occur again anywhere, and which occurred before."""
    keys = mix(keys + owner.astype(np.uint64) * np.uint64(BASE))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    before[order[1:]] = same
    again[order[:-1]] |= same
    return again, before


def count_texts(data: np.ndarray, offsets: np.ndarray) -> Batch:
    """Words and counts of a part of a text column.

    ``n_repeat_words`` are the words within windows of three words that the text has
    more than once; ``n_dup_lines`` the lines with a word that equal an earlier one.
    """
    starts, ends, first = spans(~WHITE[data], offsets)
    n = np.diff(first)
    hashes, at = window_hashes(span_hashes(data, starts, ends), first, 3)
    owner = owners(first)
    full = n[owner[at]] >= 3
    at = at[full]
    again, _ = _repeats(hashes[full], owner[at])
    covered = np.zeros(len(starts) + 2, bool)
    for j in range(3):
        covered[at[again] + j] = True
    ls, le, lfirst = spans(data != 10, offsets)
    worded = np.searchsorted(starts, le) > np.searchsorted(starts, ls)
    lowner = owners(lfirst)[worded]
    _, before = _repeats(span_hashes(data, ls[worded], le[worded]), lowner)
    counts = {
        "n_words": n,
        "word_chars": _totals(~WHITE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _totals(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(lowner[before], minlength=len(n)),
        "n_repeat_words": _totals(covered[:len(starts)], first),
    }
    return Batch(data, offsets, starts, ends, first, counts)


def base_failed(b: Batch) -> np.ndarray:
    """Too few words, or more than half of them in repeated phrases."""
    return (b.counts["n_words"] < MIN_WORDS) | (100 * b.counts["n_repeat_words"] > MAX_REPEAT_PERCENT * b.counts["n_words"])


def symbol_heavy(b: Batch) -> np.ndarray:
    """More than one symbol to ten words."""
    return 10 * b.counts["n_symbols"] > b.counts["n_words"]


def odd_word_length(b: Batch) -> np.ndarray:
    """Words of under 2 or over 15 characters on average."""
    return (b.counts["word_chars"] < 2 * b.counts["n_words"]) | (b.counts["word_chars"] > 15 * b.counts["n_words"])


def repeated_lines(b: Batch) -> np.ndarray:
    """Lines that equal an earlier one hold over 30 % of the text."""
    lines, ends, first = spans(b.data != 10, b.offsets)
    _, before = _repeats(span_hashes(b.data, lines, ends), owners(first))
    return 10 * _totals(np.where(before, ends - lines, 0), first) > 3 * np.diff(b.offsets)


def few_letters(b: Batch) -> np.ndarray:
    """Under 70 % of the words have a letter (any byte beyond ASCII counts as one)."""
    total = np.concatenate([[0], np.cumsum(LETTERS[b.data], dtype=np.int64)])
    return 10 * _totals(total[b.ends] > total[b.starts], b.first) < 7 * b.counts["n_words"]


def one_word_dominates(b: Batch) -> np.ndarray:
    """A single word makes up over 30 % of the text."""
    owner = owners(b.first)
    keys = np.sort(mix(span_hashes(b.data, b.starts, b.ends)) >> np.uint64(24) | owner.astype(np.uint64) << np.uint64(40))
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, np.int64)
    most = np.zeros(len(b.first) - 1, np.int64)
    np.maximum.at(most, (keys[edges[:-1]] >> np.uint64(40)).astype(np.int64), np.diff(edges))
    return 10 * most > 3 * b.counts["n_words"]


Rule = Callable[[Batch], np.ndarray]
RULES: tuple[Rule, ...] = (symbol_heavy, odd_word_length, repeated_lines, few_letters, one_word_dominates)


def cascade(batch: Batch, rules: Sequence[Rule]) -> np.ndarray:
    """Which texts pass every rule; a rule only sees what those before it let pass."""
    alive = np.flatnonzero(~base_failed(batch))
    for rule in rules:
        if not len(alive):
            break
        alive = alive[~rule(batch if len(alive) == len(batch.offsets) - 1 else batch.take(alive))]
    kept = np.zeros(len(batch.offsets) - 1, bool)
    kept[alive] = True
    return kept


def rule_order(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500) -> list[int]:
    """Positions of the rules, most rejections per second first, measured on ``sample_rows`` texts.

    The sample has the texts of the smallest id hashes; it decides the order alone.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in parts(batch.column("text")):
                counted = count_texts(data, offsets)
                for i, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected = int(rule(counted).sum())
                    yield pa.RecordBatch.from_pydict({"rule": [i], "rejected": [rejected], "seconds": [time.perf_counter() - began]})

    sample = docs.select("text").orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    found = sample.mapInArrow(measure, "rule long, rejected long, seconds double").groupBy("rule").agg(
        (F.sum("rejected") + 1) / F.sum("seconds")).collect()
    value = {r[0]: r[1] for r in found}
    return sorted(range(len(rules)), key=lambda i: -value.get(i, 0))


def judge_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Counts and verdict per document: doc_id, the five counts, base_failed, kept.

    A null or empty text has no words and fails; repeated rows get equal rows.
    """
    ordered = [rules[i] for i in rule_order(docs, rules)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in parts(batch.column("text")):
                b = count_texts(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(offsets) - 1), *(pa.array(b.counts[c], pa.int64()) for c in COUNTS),
                     pa.array(base_failed(b)), pa.array(cascade(b, ordered))],
                    names=["doc_id", *COUNTS, "base_failed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean")

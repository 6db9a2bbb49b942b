"""Language identification by cross-parsing entropy.

A suffix automaton holds all substrings of a sample of each language's labelled
text.  A new text is cut into pieces of about a hundred characters, and each piece is
parsed against each automaton into longest matches: the fewer phrases it takes, the
closer it is to that language.  A phrase counts for the bits that name its place in the
sample, so samples may differ in length.  All automata share one transition table, and the
pieces of many texts are parsed side by side, one character step at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.texts import parts

UNKNOWN = "und"
PIECE = 100
SYMBOLS = 64


def suffix_automaton(codes: np.ndarray) -> np.ndarray:
    """Transitions [state, symbol] of the automaton of all substrings; state 0 starts, -1 is none."""
    links, lengths, moves = [-1], [0], [{}]
    last = 0
    for c in codes.tolist():
        state = len(links)
        links.append(0)
        lengths.append(lengths[last] + 1)
        moves.append({})
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = state
            p = links[p]
        if p >= 0:
            q = moves[p][c]
            if lengths[q] != lengths[p] + 1:
                clone = len(links)
                links.append(links[q])
                lengths.append(lengths[p] + 1)
                moves.append(dict(moves[q]))
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = links[p]
                links[q] = clone
                q = clone
            links[state] = q
        last = state
    table = np.full((len(moves), SYMBOLS), -1, np.int32)
    for state, own in enumerate(moves):
        for c, to in own.items():
            table[state, c] = to
    return table


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of all texts in a row, and each text's offset.

    Runs of anything but letters become one space, so digits and marks don't count.
    """
    plain = [(t or "").lower() for t in texts]
    flat = np.frombuffer("".join(plain).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in plain])]).astype(np.int64)
    letter = is_letter(flat)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    begin = offsets[:-1][np.diff(offsets) > 0]
    keep[begin] = letter[begin]
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return np.where(letter, flat, 32)[keep], kept


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which of the code points of the basic plane are letters."""
    return np.array([chr(v).isalpha() for v in range(1 << 16)])


def is_letter(points: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter."""
    out = _letters()[np.minimum(points, 0xFFFF)]
    beyond = np.flatnonzero(points > 0xFFFF)
    out[beyond] = [chr(v).isalpha() for v in points[beyond].tolist()]
    return out


@dataclass
class Model:
    """Languages, their joint transition table with one start state each, the alphabet, and the bits of a phrase."""

    languages: list[str]
    table: np.ndarray
    starts: np.ndarray
    alphabet: np.ndarray
    bits: np.ndarray

    def symbols(self, points: np.ndarray) -> np.ndarray:
        """Alphabet positions; characters that no sample has share the last one."""
        at = np.searchsorted(self.alphabet, points)
        at[at == len(self.alphabet)] = 0
        return np.where(self.alphabet[at] == points, at, SYMBOLS - 1).astype(np.int32)

    def phrases(self, codes: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Phrases that each piece takes, per language (row); pieces come longest first."""
        count = np.ones((len(self.starts), len(begin)), np.int32)
        state = np.repeat(self.starts[:, None], len(begin), axis=1)
        flat, fresh = self.table.ravel(), self.table[self.starts]
        for step in range(int(length[0]) if len(length) else 0):
            live = int(np.searchsorted(-length, -step, "left"))
            c = codes[begin[:live] + step]
            to = flat[state[:, :live] * SYMBOLS + c]
            stuck = to < 0
            count[:, :live] += stuck
            again = fresh[:, c]
            state[:, :live] = np.where(stuck, np.where(again < 0, self.starts[:, None], again), to)
        return count

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of most of each text, and the share of the text that is closest to it.

        Every piece counts for the language that needs the fewest bits for it, so a
        quoted passage in another language does not decide.
        """
        points, offsets = characters(texts)
        sizes = np.diff(offsets)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        pieces = np.maximum(1, sizes // PIECE) * (sizes > 0)
        owner = np.repeat(np.arange(len(texts)), pieces)
        order = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = offsets[owner] + order * sizes[owner] // np.maximum(pieces[owner], 1)
        length = offsets[owner] + (order + 1) * sizes[owner] // np.maximum(pieces[owner], 1) - begin
        longest = np.argsort(-length, kind="stable")
        owner, length = owner[longest], length[longest]
        best = (self.phrases(self.symbols(points), begin[longest], length) * self.bits[:, None]).argmin(axis=0)
        won = np.zeros((len(texts), len(self.languages)))
        np.add.at(won, (owner, best), length)
        names = [self.languages[i] if n else UNKNOWN for i, n in zip(won.argmax(axis=1), sizes, strict=True)]
        return names, won.max(axis=1) / np.maximum(sizes, 1)


def fit(samples: dict[str, list[str]], sample_chars: int) -> Model:
    """One automaton per language over up to ``sample_chars`` characters."""
    joined = {}
    for name in sorted(samples):
        points, _ = characters([" ".join(samples[name])])
        if len(points):
            joined[name] = points[:sample_chars]
    values, counts = np.unique(np.concatenate([*joined.values(), np.zeros(0, np.uint32)]), return_counts=True)
    alphabet = np.sort(values[np.argsort(-counts, kind="stable")[:SYMBOLS - 1]])
    # a phrase begins at a place of the sample or is a character that the sample lacks
    bits = np.log2([len(p) + len(alphabet) for p in joined.values()])
    model = Model(list(joined), np.zeros((0, SYMBOLS), np.int32), np.zeros(0, np.int32), alphabet, bits)
    tables, starts, at = [], [], 0
    for points in joined.values():
        table = suffix_automaton(model.symbols(points))
        tables.append(np.where(table >= 0, table + at, -1))
        starts.append(at)
        at += len(table)
    if tables:
        model.table, model.starts = np.concatenate(tables).astype(np.int32), np.array(starts, np.int32)
    return model


def learn_languages(docs: DataFrame, train: Column, sample_docs: int = 200, sample_chars: int = 30_000) -> Model:
    """Fit on labelled rows where ``train`` holds.

    Per language the sample is the ``sample_docs`` rows of the smallest id hashes, up to
    ``sample_chars`` characters; this bounds what comes to the driver.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where(train & F.col("lang").isNotNull()).select("doc_id", "lang")
              .withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= sample_docs)
              .select(F.col("doc_id").alias("_id"), F.col("lang").alias("_lang")))
    # a few whole documents would fill the sample: take a stretch of each, so that all topics count
    stretch = 4 * sample_chars // sample_docs
    rows = (docs.join(F.broadcast(chosen), (F.col("doc_id") == F.col("_id")) & (F.col("lang") == F.col("_lang")))
            .select("lang", "doc_id", F.substring("text", 1, stretch).alias("text")).where("text is not null").collect())
    samples: dict[str, list[str]] = {}
    for lang, _, text in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        samples.setdefault(lang, []).append(text)
    return fit(samples, sample_chars)


def identify_languages(docs: DataFrame, model: Model, keep: str = "doc_id") -> DataFrame:
    """The column ``keep``, lang_pred and score for every whole text of ``docs``.

    A text that is null or has no letter is ``und`` with score 0; so is every text if
    the model learned no language.  Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, offsets in parts(batch.column("text")):
                own = batch.slice(row, len(offsets) - 1)
                names, score = shared.value.predict(own.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([own.column(keep), pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                                 names=[keep, "lang_pred", "score"])

    schema = docs.select(keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.select(keep, "text").mapInArrow(predict, schema)

"""Find personal data: e-mail addresses, IP addresses, card and phone numbers.

Full forms are found by their patterns.  A skip-chain conditional random field then looks
for what the patterns miss, above all shorter mentions of data that the text has in full
elsewhere.  Its nodes are the words with a digit or an @; each is one of the four kinds or
none.  Neighbouring nodes share a potential, and so do distant ones with the same name or
last digits.  Loopy belief propagation carries what is known of one mention to the others;
words inside a full form are known from the start.

The patterns (``email``, ``ip``, ``card``, ``phone``) are evaluated on flat byte arrays of
many texts at once, with the leftmost, longest matches that a regular expression finds:

- email: ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``
- ip: four runs of digits joined by dots, each at most 255
- card: digits with single spaces or hyphens between them, 13 to 19, with a right check digit
- phone: ``\\+[0-9][ ().0-9-]+[0-9]``, 9 to 15 digits
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.texts import WHITE, mix, owners, parts, span_hashes, spans

KINDS = ["email", "ip", "card", "phone"]
EMAIL, IP, CARD, PHONE, NONE = range(5)
LABELS = 5
SPAN_TYPE = "array<struct<kind:string,start:long,end:long,pattern:boolean>>"
# sizes of the categories that describe a word
CATEGORIES = [21, 3, 5, 5, 3, 2, 3, 64]
FIRST_CODE = np.cumsum([0, *CATEGORIES[:-1]])
ROUNDS = 8
LAST_DIGITS = 7
LIKELY = 0.9


def _class(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[np.frombuffer(characters.encode(), np.uint8)] = True
    return out


DIGIT = _class("0123456789")
LABEL = _class("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ-")
LOCAL = LABEL | _class("._%+")
DIALLED = DIGIT | _class(" ().-")
LETTER = LABEL & ~DIGIT & ~_class("-") | (np.arange(256) >= 128)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def before(places: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many of the ordered ``places`` lie before each of ``at``."""
    return np.searchsorted(places, at, "left")


def edges(places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The marked places, and the bounds of the texts."""
    places[offsets] = True
    return places


def chains(data: np.ndarray, runs: tuple[np.ndarray, ...], joints: np.ndarray) -> np.ndarray:
    """First runs of the chains of runs (starts, ends, first of each text) with one byte of ``joints`` between them."""
    starts, ends, first = runs
    new = np.ones(len(starts) + 1, bool)
    new[1:-1] = (starts[1:] != ends[:-1] + 1) | ~joints[data[np.minimum(ends[:-1], len(data) - 1)]]
    new[first] = True
    return np.flatnonzero(new)


def right_check_digit(digits: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether the digits between ``begin`` and ``end`` pass the Luhn test."""
    both = []
    for odd in (0, 1):
        value = digits.astype(np.int64)
        value[odd::2] = value[odd::2] * 2 % 10 + value[odd::2] // 5
        both.append(np.concatenate([[0], np.cumsum(value)]))
    # every second digit counts double, the last one does not
    total = np.where(end % 2 == 0, both[0][end] - both[0][begin], both[1][end] - both[1][begin])
    return total % 10 == 0


def pattern_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kind, start and end (bytes) of every full form, by start."""
    is_digit = DIGIT[data]
    digit_at = np.flatnonzero(is_digit)
    runs = spans(is_digit, offsets)
    found = [_emails(data, offsets), _addresses(data, runs), _cards(data, runs, digit_at), _phones(data, offsets, digit_at)]
    kind = np.repeat(np.arange(4), [len(start) for start, _ in found])
    start, end = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    order = np.lexsort((kind, start))
    return kind[order], start[order], end[order]


def _emails(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(data == ord("@"))
    if not len(at):
        return at, at
    labels = spans(LABEL[data], offsets)
    if not len(labels[0]):
        return at[:0], at[:0]
    chain = chains(data, labels, _class("."))
    own = np.minimum(before(labels[0], at + 1), len(labels[0]) - 1)
    # the domain starts right after the @ in the same text, and goes on to the end of its chain of labels
    last = chain[np.searchsorted(chain, own, "right")] - 1
    ok = (labels[0][own] == at + 1) & (last > own) & (np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + 1, "right"))
    outside = np.flatnonzero(edges(np.concatenate([[False], ~LOCAL[data]]), offsets))
    begin = outside[np.searchsorted(outside, at[ok], "right") - 1]
    starts, ends, taken = [], [], 0
    for a, b, e in zip(at[ok].tolist(), begin.tolist(), labels[1][last[ok]].tolist(), strict=True):
        b = max(b, taken)
        if b < a:
            starts.append(b)
            ends.append(e)
            taken = e
    return np.array(starts, np.int64), np.array(ends, np.int64)


def _addresses(data: np.ndarray, runs: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    chain = chains(data, runs, _class("."))
    size = np.diff(chain)
    place = np.arange(len(runs[0])) - np.repeat(chain[:-1], size)
    i = np.flatnonzero((place % 4 == 0) & (place + 3 < np.repeat(size, size)))
    start, end = runs[0][i], runs[1][np.minimum(i + 3, len(runs[1]) - 1)] if len(i) else i
    raw = data.tobytes()
    ok = np.array([all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip(b"0") for part in raw[a:b].split(b".")))
                   for a, b in zip(start.tolist(), end.tolist(), strict=True)], bool)
    return start[ok], end[ok]


def _cards(data: np.ndarray, runs: tuple[np.ndarray, ...], digit_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    chain = chains(data, runs, _class(" -"))
    start, end = runs[0][chain[:-1]], runs[1][chain[1:] - 1]
    begin, stop = before(digit_at, start), before(digit_at, end)
    ok = (stop - begin >= 13) & (stop - begin <= 19)
    ok &= right_check_digit(data[digit_at] - 48, begin, stop)
    return start[ok], end[ok]


def _phones(data: np.ndarray, offsets: np.ndarray, digit_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    plus = np.flatnonzero(data == ord("+"))
    if not len(plus) or not len(digit_at):
        return plus[:0], plus[:0]
    stops = np.flatnonzero(edges(np.concatenate([~DIALLED[data], [False]]), offsets))
    end = stops[before(stops, plus + 1)]
    begin, stop = before(digit_at, plus), before(digit_at, end)
    last = digit_at[np.maximum(stop - 1, 0)]
    ok = (digit_at[np.minimum(begin, len(digit_at) - 1)] == plus + 1) & (last >= plus + 3) & (stop - begin >= 9) & (stop - begin <= 15) & (end > plus + 1)
    return plus[ok], last[ok] + 1


@dataclass
class Words:
    """The words with a digit or an @: place in bytes, description, links and the kind that is known."""

    start: np.ndarray
    end: np.ndarray
    codes: np.ndarray
    links: np.ndarray
    known: np.ndarray


def describe_words(data: np.ndarray, offsets: np.ndarray, found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Words:
    """The words of the texts that may be personal data, with the full forms ``found`` as known ones."""
    starts, ends, first = spans(~WHITE[data], offsets)
    digit_at, at_at = np.flatnonzero(DIGIT[data]), np.flatnonzero(data == ord("@"))
    digits, signs = (before(places, ends) - before(places, starts) for places in (digit_at, at_at))
    own = np.flatnonzero((digits > 0) | (signs > 0))
    start, end, digits, signs, text = starts[own], ends[own], digits[own], signs[own], owners(first)[own]

    def count(inside: np.ndarray) -> np.ndarray:
        places = np.flatnonzero(inside)
        return before(places, end) - before(places, start)

    letters = count(LETTER[data])
    # inside a full form, the digits from its start on count
    kind, begin, stop = found
    form = np.searchsorted(begin, end, "left") - 1
    longest = np.maximum.accumulate(stop) if len(stop) else stop
    covered = (form >= 0) & (longest[np.maximum(form, 0)] > start) if len(stop) else np.zeros(len(start), bool)
    inner = np.where(covered, np.minimum(begin[form], start), start) if len(stop) else start
    known = np.where(covered, kind[form], -1) if len(stop) else np.full(len(start), -1)

    low, high = before(digit_at, start), before(digit_at, end)
    checked = (digits >= 13) & (digits <= 19) & right_check_digit(data[digit_at] - 48, low, high)
    ahead = np.maximum(own - 1, 0)
    cue = np.zeros(len(own), np.uint64)
    for i in range(4):
        place = np.minimum(starts[ahead] + i, np.maximum(len(data) - 1, 0))
        cue = cue << np.uint64(8) | np.where(place < ends[ahead], LOWER[data[place]], 0).astype(np.uint64)
    cue = np.where(own > first[text], mix(cue) % np.uint64(CATEGORIES[-1] - 1) + np.uint64(1), np.uint64(0)).astype(np.int64)
    codes = np.stack([np.minimum(digits, 20), np.where(signs == 0, 0, np.where(data[start] == ord("@"), 1, 2)), np.minimum(count(data == ord(".")), 4),
                      np.minimum(count(data == ord("-")), 4), np.minimum((letters + 2) // 3, 2), checked.astype(np.int64),
                      np.select([data[start] == ord("+"), data[start] == ord("(")], [1, 2], 0), cue], axis=1) + FIRST_CODE

    # words with the same name, or without letters the same last digits, are linked to the next such one
    named = letters > 0
    key = np.zeros(len(own), np.uint64)
    for i in range(LAST_DIGITS):
        key = key * np.uint64(10) + (data[digit_at[np.maximum(high - 1 - i, 0)]] - 48).astype(np.uint64) if len(digit_at) else key
    enough = high - before(digit_at, inner) >= LAST_DIGITS
    solid = np.flatnonzero(DIGIT[data] | LETTER[data])
    a = solid[np.minimum(before(solid, start), len(solid) - 1)] if len(solid) else start
    sign = at_at[np.minimum(before(at_at, a), len(at_at) - 1)] if len(at_at) else end
    b = np.where((sign >= a) & (sign < end), sign, solid[np.maximum(before(solid, end) - 1, 0)] + 1 if len(solid) else end)
    names = span_hashes(LOWER[data], a, np.maximum(a, b))
    key = mix(np.where(named, names, key) ^ mix(text.astype(np.uint64)))
    linked = np.flatnonzero(named & (b > a) | ~named & enough)
    linked = linked[np.lexsort((linked, key[linked]))]
    links = np.full((4, len(own)), -1)
    near = np.flatnonzero((np.diff(own) == 1) & (np.diff(text) == 0))
    links[0, near + 1], links[1, near] = near, near + 1
    same = np.flatnonzero(key[linked][1:] == key[linked][:-1]) if len(linked) else linked
    links[2, linked[same + 1 if len(same) else same]], links[3, linked[same]] = linked[same], linked[same + 1 if len(same) else same]
    return Words(start, end, codes, links, known)


@dataclass
class Field:
    """Log potentials: of a word's description, of neighbouring words and of linked ones."""

    local: np.ndarray
    near: np.ndarray
    far: np.ndarray

    @classmethod
    def empty(cls) -> Field:
        return cls(np.zeros((sum(CATEGORIES), LABELS)), np.zeros((LABELS, LABELS)), np.zeros((LABELS, LABELS)))

    def messages(self, words: Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each word's description and links say about it (logarithms), after a fixed number of rounds."""
        own = self.local[words.codes].sum(axis=1)
        own = np.where(known[:, None] < 0, own, np.where(known[:, None] == np.arange(LABELS), 0, -30.0))
        got = np.zeros((4, len(own), LABELS))
        pair = [np.exp(self.near), np.exp(self.near.T), np.exp(self.far), np.exp(self.far.T)]
        for _ in range(ROUNDS if len(own) else 0):
            total, new = own + got.sum(axis=0), np.zeros_like(got)
            for side in range(4):
                to = np.flatnonzero(words.links[side] >= 0)
                source = words.links[side, to]
                # what the source was told by this word does not come back
                new[side, to] = np.log(normal(total[source] - got[side ^ 1, source]) @ pair[side] + 1e-30)
            got = new - new.max(axis=2, keepdims=True)
        return own, got

    def kinds(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The most likely kind of each word, and its probability."""
        own, got = self.messages(words, words.known)
        chance = normal(own + got.sum(axis=0))
        return chance.argmax(axis=1), chance.max(axis=1, initial=0)


def normal(scores: np.ndarray) -> np.ndarray:
    """Probabilities from logarithms, row by row."""
    out = np.exp(scores - scores.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def short_form(kind: int, mention: str) -> str:
    """How a text may repeat a mention that it has in full."""
    digits = "".join(c for c in mention if c.isdigit())
    return {EMAIL: "@" + mention.partition("@")[0], IP: mention.replace(".", "-"), CARD: f"****-****-{digits[-8:-4]}-{digits[-4:]}",
            PHONE: f"{digits[-10:-7]}-{digits[-7:-4]}-{digits[-4:]}"}[kind]


def lesson(texts: list[str]) -> tuple[Words, np.ndarray]:
    """Words to learn from, and their kinds.

    After each text with personal data stand short forms of its own, which are of the same
    kind, or of another text's, which mean nothing there.
    """
    _, data, offsets = next(parts(pa.array(texts, pa.large_string()), 1 << 62))
    kind, start, end = pattern_spans(data, offsets)
    text = np.searchsorted(offsets, start, "right") - 1
    raw, written = data.tobytes(), [[t.encode()] for t in texts]
    shorts = [short_form(k, raw[a:b].decode()) for k, a, b in zip(kind.tolist(), start.tolist(), end.tolist(), strict=True)]
    added: list[tuple[int, int, int]] = []
    for i, t in enumerate(text.tolist()):
        j, label = (i, int(kind[i])) if i % 2 else ((i + len(shorts) // 2) % len(shorts), NONE)
        if label != NONE or text[j] != t:
            written[t] += [b" , ", shorts[j].encode()]
            added.append((t, sum(map(len, written[t])) - len(shorts[j]), label))
    _, data, offsets = next(parts(pa.array([b"".join(w).decode() for w in written], pa.large_string()), 1 << 62))
    words = describe_words(data, offsets, pattern_spans(data, offsets))
    truth = np.where(words.known < 0, NONE, words.known)
    if added:
        t, at, label = np.array(added).T
        i = np.searchsorted(words.start, offsets[t] + at)
        free = words.known[i] < 0
        truth[i[free]] = label[free]
    return words, truth


def learn_field(texts: list[str], steps: int = 150, rate: float = 0.1, decay: float = 1e-4) -> Field:
    """Fit the potentials to the full forms of the texts and to made short forms, by gradient ascent.

    Without any full form in the texts the field stays empty and finds nothing more.
    """
    field = Field.empty()
    words, truth = lesson(texts) if texts else (None, np.zeros(0))
    if not (truth != NONE).any():
        return field
    # half of the full forms are known, as later on; the others must follow from their description and links
    hidden = mix(np.arange(len(truth), dtype=np.uint64)) % np.uint64(2) == 0
    known = np.where(hidden, -1, words.known)
    real = np.eye(LABELS)[truth]
    weight = (known < 0)[:, None] / max(1, (known < 0).sum())
    sides = [(side, np.flatnonzero(words.links[side] >= 0)) for side in (0, 2)]
    values = [field.local, field.near, field.far]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, steps + 1):
        own, got = field.messages(words, known)
        total = own + got.sum(axis=0)
        surprise = (real - normal(total)) * weight
        slope = [np.stack([np.bincount(words.codes.ravel(), np.repeat(surprise[:, y], words.codes.shape[1]), len(field.local)) for y in range(LABELS)], axis=1)]
        for side, to in sides:
            source = words.links[side, to]
            pair = field.near if side == 0 else field.far
            joint = (total[source] - got[side ^ 1, source])[:, :, None] + pair + (total[to] - got[side, to])[:, None, :]
            joint = normal(joint.reshape(len(to), -1)).reshape(joint.shape)
            slope.append((real[source].T @ real[to] - joint.sum(axis=0)) / len(truth))
        # links have no direction
        slope[2] = (slope[2] + slope[2].T) / 2
        for v, s, m1, m2 in zip(values, slope, first, second, strict=True):
            s = s - decay * v
            m1 += 0.1 * (s - m1)
            m2 += 0.01 * (s * s - m2)
            v += rate * (m1 / (1 - 0.9**step)) / (np.sqrt(m2 / (1 - 0.99**step)) + 1e-9)
    return field


def sampled_field(docs: DataFrame, sample_docs: int = 20_000, stretch: int = 2_000) -> Field:
    """Fit on about ``sample_docs`` documents chosen by the hash of their id.

    Of each, ``stretch`` characters from a place that the hash chooses go to the driver,
    and only if they hold a digit or an @.
    """
    share = min(1.0, sample_docs / max(1, docs.count()))
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.length("text") - stretch + 1)) + 1
    rows = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
            .select("doc_id", F.col("text").substr(place.cast("int"), F.lit(stretch)).alias("text")).where("text rlike '[0-9@]'")
            .groupBy("doc_id").agg(F.min("text").alias("text")).collect())
    return learn_field(sorted(r["text"] for r in rows))


def mentions(data: np.ndarray, offsets: np.ndarray, field: Field) -> tuple[np.ndarray, ...]:
    """Kind, start, end (bytes) and whether a pattern found it, for all personal data of the texts."""
    found = pattern_spans(data, offsets)
    words = describe_words(data, offsets, found)
    kind, chance = field.kinds(words)
    more = np.flatnonzero((words.known < 0) & (kind != NONE) & (chance >= LIKELY))
    # from the first to the last letter or digit of the word
    solid = np.flatnonzero(DIGIT[data] | LETTER[data])
    start, end = before(solid, words.start[more]), before(solid, words.end[more])
    more, start, end = more[end > start], start[end > start], end[end > start]
    start, end = solid[start], solid[end - 1] + 1
    pattern = np.repeat([True, False], [len(found[0]), len(more)])
    return (*(np.concatenate([a, b]) for a, b in zip(found, (kind[more], start, end), strict=True)), pattern)


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """doc_id and ``spans`` of every whole text: kind, start, end, and whether a pattern found it.

    Places are in characters, ``end`` not included; spans are in the order of kinds
    (email, ip, card, phone), then of places.  A null or empty text has none.  Rows that
    share an id are each judged by their own text; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in parts(batch.column("text")):
                kind, start, end, pattern = mentions(data, offsets, shared.value)
                text = np.searchsorted(offsets, start, "right") - 1
                order = np.lexsort((start, kind, text))
                kind, start, end, pattern, text = (x[order] for x in (kind, start, end, pattern, text))
                characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
                start, end = (characters[x] - characters[offsets[text]] for x in (start, end))
                rows = pa.StructArray.from_arrays([pa.array(KINDS).take(pa.array(kind)), pa.array(start), pa.array(end), pa.array(pattern)],
                                                  names=["kind", "start", "end", "pattern"])
                bounds = pa.array(np.searchsorted(text, np.arange(len(offsets))), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(offsets) - 1), pa.ListArray.from_arrays(bounds, rows)],
                                                 names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, spans {SPAN_TYPE}")

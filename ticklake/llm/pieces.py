"""SentencePiece models on the tokenizers library.

The model file is read with a small protobuf reader and rebuilt as a tokenizers
pipeline: normaliser, space marker, scores (or merges, which follow from the scores
of a byte-pair model) and byte fallback.  Every different segment is also encoded by
the SentencePiece library; should the two disagree, its ids are the ones kept.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticklake.llm.segments import SegmentEncoder, text_totals
from ticklake.llm.texts import parts

MARK = "▁"
NORMAL, UNKNOWN, BYTE = 1, 2, 6
UNIGRAM = 1


def protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Number and value of each field of an encoded message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(varint(), 8)
        if kind == 0:
            yield field, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        value, at = message[at:at + size], at + size
        yield field, value if kind == 2 else struct.unpack({1: "<d", 5: "<f"}[kind], value)[0]


@dataclass
class PieceModel:
    """What a model file says: pieces with score and type, and how text is normalised."""

    content: bytes
    pieces: list[tuple[str, float, int]]
    unigram: bool
    charsmap: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        pieces, trainer, normaliser = [], {}, {}
        for field, value in protobuf_fields(content):
            if field == 1:
                own = dict(protobuf_fields(value))
                pieces.append((own[1].decode(), own.get(2, 0.0), own.get(3, NORMAL)))
            elif field == 2:
                trainer = dict(protobuf_fields(value))
            elif field == 3:
                normaliser = dict(protobuf_fields(value))
        return cls(content, pieces, trainer.get(3, UNIGRAM) == UNIGRAM, normaliser.get(2, b""),
                   bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1)))

    @property
    def cuts_at_spaces(self) -> bool:
        """Whether no piece spans the start of a word, so that words may be encoded one by one."""
        return not self.charsmap and not self.squeeze_spaces and self.dummy_prefix and not any(
            MARK in p.lstrip(MARK) for p, _, kind in self.pieces if kind not in (UNKNOWN, BYTE))

    def merges(self) -> list[tuple[str, str]]:
        """Pairs to join, best piece first."""
        scores = {p: s for p, s, kind in self.pieces if kind == NORMAL}
        ranked = sorted(scores, key=lambda p: -scores[p])
        return [(p[:i], p[i:]) for p in ranked for i in range(1, len(p)) if p[:i] in scores and p[i:] in scores]

    def tokenizer(self):
        """The pipeline; the caller puts the space before the first word."""
        from tokenizers import Regex, Tokenizer, models, normalizers

        fallback = any(kind == BYTE for *_, kind in self.pieces)
        unknown = next((i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN), 0)
        if self.unigram:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, fallback)
        else:
            model = models.BPE({p: i for i, (p, *_) in enumerate(self.pieces)}, self.merges(), unk_token=self.pieces[unknown][0],
                               fuse_unk=True, byte_fallback=fallback)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze_spaces:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip(left=False, right=True)]
        out = Tokenizer(model)
        out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        return out

    def encoder(self) -> SegmentEncoder:
        """Encode segments with the pipeline and hold the ids against SentencePiece's own."""
        import sentencepiece

        pipeline, own = self.tokenizer(), sentencepiece.SentencePieceProcessor(model_proto=self.content)
        head = own.encode("a") if self.cuts_at_spaces else []

        def encode(segments: list[str]) -> list[list[int]]:
            ids = [e.ids for e in pipeline.encode_batch_fast(segments, add_special_tokens=False)]
            # a word before the segment stands for the text before it
            asked = ["a" + s for s in segments] if head else [s[self.dummy_prefix:] for s in segments]
            return [a if a == b[len(head):] else b[len(head):] for a, b in zip(ids, own.encode(asked, num_threads=1), strict=True)]

        return SegmentEncoder(encode)

    def piece_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """The text of every piece in one array, and each piece's bounds."""
        own = [bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind not in (NORMAL, UNKNOWN, 4) else
               p.replace(MARK, " ").encode() for p, _, kind in self.pieces]
        return np.frombuffer(b"".join(own), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in own])])


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> SegmentEncoder:
    """One per Python worker, so that its later tasks know the words of earlier ones."""
    return PieceModel.parse(model).encoder()


def decode_ids(ids: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[bytes, np.ndarray]:
    """The text of a run of ids, and where each id's text begins."""
    flat, bounds = table
    begin, size = bounds[ids], bounds[ids.astype(np.int64) + 1] - bounds[ids]
    at = np.concatenate([[0], np.cumsum(size)])
    return flat[np.repeat(begin - at[:-1], size) + np.arange(at[-1])].tobytes(), at


def encode_pieces(docs: DataFrame, model: bytes, threads: int = 2) -> DataFrame:
    """Encode every whole text and decode it again: doc_id, n_tokens, ids, restored.

    ``restored`` tells whether the decoded ids give the text back; a model that
    normalises does not always do so.  A null or empty text has no ids.
    """
    parsed = PieceModel.parse(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ |= {"TOKENIZERS_PARALLELISM": "true" if threads > 1 else "false", "RAYON_NUM_THREADS": str(threads)}
        encoder, table = _encoder(model), parsed.piece_bytes()
        space = np.frombuffer(b" ", np.uint8)
        for batch in batches:
            for row, data, offsets in parts(batch.column("text")):
                filled = offsets[:-1][np.diff(offsets) > 0]
                if parsed.dummy_prefix:
                    data = np.insert(data, filled, space[0])
                    offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
                cut = np.zeros(len(data) + 1, bool)
                if parsed.cuts_at_spaces and len(data):
                    cut[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
                cut[offsets] = True
                cuts = np.flatnonzero(cut)
                ids, sizes = encoder.ids_of(data, cuts)
                at = text_totals(sizes, cuts, offsets)
                back, starts = decode_ids(ids, table)
                raw = data.tobytes()
                restored = [raw[a:b] == back[c:d] for a, b, c, d in zip(
                    offsets[:-1].tolist(), offsets[1:].tolist(), starts[at[:-1]].tolist(), starts[at[1:]].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, len(restored)), pa.array(np.diff(at), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32))), pa.array(restored)],
                    names=["doc_id", "n_tokens", "ids", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens long, ids array<int>, restored boolean")

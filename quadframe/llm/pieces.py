"""Encoding and decoding texts with a SentencePiece model on the tokenizers library.

The model file is read field by field and rebuilt: the normaliser, the marker
for spaces, the vocabulary with its scores or merges, and the bytes that stand
for unknown characters. The tokenizers library then encodes whole batches on
several threads. Each text is also encoded with the original library, which then
decodes the tokens again to compare them with the text.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from quadframe.llm.common import blocks

SPACE = "▁"
#: Piece types of the model format.
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNIGRAM, BPE = 1, 2
#: Characters encoded at once; the result does not depend on it.
BLOCK_CHARS = 1 << 17
THREADS = 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = varint(at)
        kind = key & 7
        if kind == 0:
            value, at = varint(at)
        elif kind in (1, 5):
            size = 8 if kind == 1 else 4
            value, at = data[at : at + size], at + size
        elif kind == 2:
            size, at = varint(at)
            value, at = data[at : at + size], at + size
        else:
            raise ValueError(f"not a SentencePiece model: field type {kind}")
        yield key >> 3, value


@dataclass
class PieceModel:
    pieces: list[tuple[str, float, int]]
    kind: int = UNIGRAM
    charsmap: bytes = b""
    add_prefix: bool = True
    trim_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls([])
        for number, value in _fields(data):
            if number == 1:
                f = dict(_fields(value))
                model.pieces.append((f[1].decode(), struct.unpack("<f", f.get(2, b"\0" * 4))[0], f.get(3, NORMAL)))
            elif number == 2:
                model.kind = dict(_fields(value)).get(3, UNIGRAM)
            elif number == 3:
                f = dict(_fields(value))
                model.charsmap = f.get(2, b"")
                model.add_prefix, model.trim_spaces = bool(f.get(3, 1)), bool(f.get(4, 1))
        return model

    def tokenizer(self):
        """The same model as a tokenizer of the tokenizers library."""
        from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

        unknown = next((i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN), None)
        by_bytes = any(kind == BYTE for _, _, kind in self.pieces)
        usable = {p: i for i, (p, _, kind) in enumerate(self.pieces) if kind in (NORMAL, USER_DEFINED)}
        if self.kind == UNIGRAM:
            model = models.Unigram([(p, score) for p, score, _ in self.pieces], unk_id=unknown, byte_fallback=by_bytes)
        elif self.kind == BPE:
            # A pair merges in the order of the piece that it forms.
            merges = [
                (piece[:cut], piece[cut:])
                for piece in sorted(usable, key=lambda p: (-self.pieces[usable[p]][1], usable[p]))
                for cut in range(1, len(piece))
                if piece[:cut] in usable and piece[cut:] in usable
            ]
            model = models.BPE({p: i for i, (p, _, _) in enumerate(self.pieces)}, merges, fuse_unk=True, byte_fallback=by_bytes,
                               unk_token=self.pieces[unknown][0] if unknown is not None else None)
        else:
            raise ValueError("only unigram and BPE models can be rebuilt")
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.trim_spaces:
            steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(SPACE)] if self.add_prefix else []
        result = Tokenizer(model)
        result.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
        if self.kind == UNIGRAM and not any(SPACE in p.lstrip(SPACE) for p in usable):
            # No piece reaches over the start of a word, so words are encoded one by one.
            result.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"), "isolated")
        strip = [decoders.Strip(" ", 1, 0)] if self.add_prefix else []
        result.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
        return result

    def encoder(self) -> Callable[[list[str]], list[list[int]]]:
        """A function that gives the ids of whole texts."""
        from tokenizers import normalizers

        tokenizer = self.tokenizer()
        prefix = SPACE if self.add_prefix else ""
        by_hand = not self.charsmap and not self.trim_spaces
        if by_hand:
            # Only spaces change, which Python's replace does faster than a normaliser.
            tokenizer.normalizer = normalizers.Sequence([])

        def encode(texts: list[str]) -> list[list[int]]:
            if by_hand:
                texts = [t and prefix + t.replace(" ", SPACE) for t in texts]
            return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        return encode


def encode_pieces(docs: DataFrame, model_file: str, threads: int = THREADS) -> DataFrame:
    """The tokens of each whole text of ``docs`` (``doc_id``, ``text``).

    ``model_file`` is a SentencePiece model that the driver can read; Spark
    sends it to the executors. Returns one row per row: ``doc_id``; ``ids``;
    ``n_tokens``; and ``round_trip``, whether decoding gives the text back,
    which only a model that rewrites characters or spaces may miss. A NULL or
    empty text has no tokens. Other columns are ignored. A task fails if the
    original library encodes a text differently.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        import sentencepiece

        with open(SparkFiles.get(name), "rb") as f:
            data = f.read()
        ids_of, original = PieceModel.parse(data).encoder(), sentencepiece.SentencePieceProcessor(model_proto=data)
        for part in parts:
            texts = [t or "" for t in part.column("text").to_pylist()]
            for block in blocks([len(t) for t in texts], BLOCK_CHARS):
                # Arrays of numbers take less time to make, decode and return than lists.
                ids = original.encode(texts[block], return_type="numpy", num_threads=1)
                check_parity(texts[block], ids_of(texts[block]), ids)
                back = original.decode(ids, num_threads=1)
                n_tokens = np.array([len(i) for i in ids], dtype=np.int64)
                ends = np.append(0, np.cumsum(n_tokens)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id")[block],
                    "ids": pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32, copy=False)),
                    "n_tokens": n_tokens,
                    "round_trip": [a == b for a, b in zip(texts[block], back)],
                })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>, n_tokens long, round_trip boolean")


def check_parity(texts: list[str], ids: list[list[int]], wanted: list[np.ndarray]) -> None:
    """Raise an error unless each text's ``ids`` are those of the original library."""
    for text, got, want in zip(texts, ids, wanted, strict=True):
        if got != want.tolist():
            raise ValueError(f"the rebuilt tokenizer disagrees with the model on {text[:80]!r}")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``; NULL ids give an empty text."""
    encoded.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def decode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with open(SparkFiles.get(name), "rb") as f:
            tokenizer = PieceModel.parse(f.read()).tokenizer()
        for part in parts:
            ids = [list(i) if i is not None else [] for i in part["ids"]]
            for block in blocks([len(i) for i in ids], BLOCK_CHARS):
                yield pd.DataFrame({"doc_id": part["doc_id"].iloc[block], "text": tokenizer.decode_batch(ids[block], skip_special_tokens=False)})

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInPandas(decode, f"doc_id {id_type}, text string")


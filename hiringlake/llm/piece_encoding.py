"""SentencePiece encoding that tells which bytes of the text each piece stands for, and decoding.

A text is first normalised: at each character the longest key of the model's compiled character
map that starts there is replaced, then spaces are trimmed, joined and marked as the model asks.
Every normalised byte keeps the offset of the source text that it came from, so each piece of the
encoded text leads back to a span of original bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE_MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)  # piece types of a model file

#: Bytes of text that a worker encodes at a time, which bounds its memory.
SLICE_BYTES = 1 << 20


def _message(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) pairs of a serialized protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, data[at:at + size]
        at += size


class CharacterMap:
    """A compiled character map: a double-array trie of UTF-8 keys and the texts they turn into."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).astype(np.int64)
        self.texts = blob[4 + size:]

    def _below(self, at: int) -> int:
        unit = int(self.units[at])
        return at ^ ((unit >> 10) << ((unit & 512) >> 6))

    def longest(self, text: bytes, start: int = 0) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key that begins at ``start``."""
        at, found = self._below(0), None
        for end in range(start, len(text)):
            at ^= text[end]
            if at >= len(self.units) or int(self.units[at]) & 0x800000FF != text[end]:
                break
            leaf = int(self.units[at]) & 256
            at = self._below(at)
            if leaf:
                found = end + 1 - start, int(self.units[at]) & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.texts[found[1]:self.texts.index(0, found[1])]

    @cached_property
    def starts(self) -> re.Pattern | None:
        """Matches every character with which a key begins."""
        labels, found = np.arange(1, 256), []
        open_nodes = [(b"", self._below(0))]
        while open_nodes:
            prefix, at = open_nodes.pop()
            below = at ^ labels
            units = self.units[np.minimum(below, len(self.units) - 1)]
            for label in labels[(units & 0x800000FF == labels) & (below < len(self.units))].tolist():
                key = prefix + bytes([label])
                lead = key[0]
                if len(key) == 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0):
                    found.append(re.escape(key.decode()))
                else:
                    open_nodes.append((key, self._below(at ^ label)))
        return re.compile(f"[{''.join(sorted(found))}]") if found else None


class Normalizer:
    """Text normalisation by a model's normaliser settings, with the source offset of every byte."""

    def __init__(self, spec: bytes):
        fields = dict(_message(spec))
        self.map = CharacterMap(fields[2]) if fields.get(2) else None
        self.prefix, self.trim = bool(fields.get(3, 1)), bool(fields.get(4, 1))
        self.mark = SPACE_MARK if fields.get(5, 1) else " "

    def _mapped(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of the text after the character map, and where each one's source begins."""
        source = text.encode()
        data = np.frombuffer(source, np.uint8)
        origin = np.maximum.accumulate(np.where(data & 0xC0 != 0x80, np.arange(len(data)), 0))
        if self.map is None or self.map.starts is None:
            return data, origin
        parts, origins, done, at, chars = [], [], 0, 0, 0
        for match in self.map.starts.finditer(text):
            at += len(text[chars:match.start()].encode())
            chars = match.start()
            if at < done or (hit := self.map.longest(source, at)) is None:
                continue
            length, replacement = hit
            parts += [data[done:at], np.frombuffer(replacement, np.uint8)]
            origins += [origin[done:at], np.full(len(replacement), at)]
            done = at + length
        return np.concatenate([*parts, data[done:]]), np.concatenate([*origins, origin[done:]])

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the source offset."""
        if not text:
            return "", np.zeros(1, np.int64)
        data, origin = self._mapped(text)
        first, end = 0, len(text.encode())
        space = data == 32
        if self.trim:
            # Spaces at the front and behind other spaces go; a run is traced to its first space.
            keep = ~space
            keep[1:] |= ~space[:-1]
            data, origin, space = data[keep], origin[keep], space[keep]
            first = int(origin[0]) if len(origin) else end
        width = len(self.mark.encode())
        normal = self.mark * self.prefix + data.tobytes().decode().replace(" ", self.mark)
        origin = np.concatenate([np.full(width * self.prefix, first), np.repeat(origin, np.where(space, width, 1)), [end]])
        if self.trim:
            normal = normal.rstrip(self.mark)
            origin = origin[:len(normal.encode()) + 1]
        return normal, origin


class PieceModel:
    """A SentencePiece model whose normalisation is done here, with its source offsets."""

    def __init__(self, serialized: bytes):
        import sentencepiece

        pieces, normalizer, trainer = [], b"", {}
        for field, value in _message(serialized):
            if field == 1:
                pieces.append(dict(_message(value)))
            elif field == 2:
                trainer = dict(_message(value))
            elif field == 3:
                normalizer = value
        kinds = np.array([p.get(3, NORMAL) for p in pieces])
        if trainer.get(24) or (kinds == USER_DEFINED).any():
            raise ValueError("models with space marks at word ends or user-defined symbols are not supported")
        self.normalize = Normalizer(normalizer)
        # Normalised bytes that a piece stands for; an unknown piece's length depends on the text.
        self.lengths = np.array([1 if kind == BYTE else len(p[1]) for p, kind in zip(pieces, kinds)])
        self.unknown = int(np.flatnonzero(kinds == UNKNOWN)[0])
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        # Later fields of a serialized message win: the same pieces, with a normaliser that changes nothing.
        plain = b"\x0a\x08identity\x12\x00\x18\x00\x20\x00\x28\x00"
        self.encoder = sentencepiece.SentencePieceProcessor(
            model_proto=serialized + b"\x1a" + bytes([len(plain)]) + plain)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text, and the source offsets at which its pieces begin, with the last one's end."""
        normal, origins = zip(*map(self.normalize, texts)) if texts else ((), ())
        for text, ids, origin in zip(normal, self.encoder.encode(list(normal), num_threads=1), origins):
            ids = np.array(ids, np.uint32)
            lengths = self.lengths[ids]
            if (ids == self.unknown).any():
                lengths = np.array([len(p.encode()) for p in self.encoder.encode(text, out_type=str)])
            yield ids, origin[np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.processor.decode(ids, num_threads=1)


@lru_cache(maxsize=1)
def _model(serialized: bytes) -> PieceModel:
    """The model, kept by a worker process from task to task."""
    return PieceModel(serialized)


def _slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, list]]:
    """Runs of rows that hold about ``size`` bytes, at least one row each."""
    # 64-bit offsets of a binary column tell row sizes without touching the rows.
    lengths = np.array(pc.binary_length(column).fill_null(0))
    start, total = 0, 0
    for row, length in enumerate(lengths.tolist()):
        if total and total + length > size:
            yield start, column.slice(start, row - start).to_pylist()
            start, total = row, 0
        total += length
    if len(lengths) > start:
        yield start, column.slice(start).to_pylist()


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays).astype(np.int32)))


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                  ends: bool = True) -> DataFrame:
    """``id``, ``token_ids`` and the source spans of every text's pieces.

    ``token_ids`` holds little-endian unsigned 32-bit ids. Piece i stands for the bytes from
    ``starts[i]`` to before ``stops[i]`` of the UTF-8 text; spans have no gaps between them. Of a
    character that is spelled in bytes, the last byte carries the span. With ``ends``, the model's
    begin and end ids enclose the others, with empty spans. A null text is an empty one; every row
    gives a row, repeated ids included. ``model_file`` is read here and travels with the job.
    """
    with open(model_file, "rb") as f:
        serialized = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(serialized)
        begin, end = (np.array([i] if ends else [], np.uint32) for i in (model.processor.bos_id(), model.processor.eos_id()))
        for batch in batches:
            names = batch.column("id")
            for start, texts in _slices(batch.column("text")):
                ids, starts, stops = [], [], []
                for found, cuts in model.encode([(t or b"").decode(errors="replace") for t in texts]):
                    ids.append(np.concatenate([begin, found, end]).tobytes())
                    edge = len(begin)
                    starts.append(np.concatenate([cuts[:1].repeat(edge), cuts[:-1], cuts[-1:].repeat(edge)]))
                    stops.append(np.concatenate([cuts[:1].repeat(edge), cuts[1:], cuts[-1:].repeat(edge)]))
                yield pa.RecordBatch.from_arrays(
                    [names.slice(start, len(texts)), pa.array(ids, pa.binary()), _lists(starts), _lists(stops)],
                    ["id", "token_ids", "starts", "stops"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        encode, f"id {docs.schema[id_col].dataType.simpleString()}, token_ids binary, starts array<int>, stops array<int>")


def decode_pieces(tokens: DataFrame, model_file: str) -> DataFrame:
    """``id``, ``token_ids`` and the ``text`` that the ids spell; null ids spell an empty text."""
    with open(model_file, "rb") as f:
        serialized = f.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(serialized)
        for batch in batches:
            for start, rows in _slices(batch.column("token_ids")):
                texts = model.decode([np.frombuffer(ids or b"", "<u4").tolist() for ids in rows])
                part = batch.slice(start, len(rows))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("token_ids"), pa.array(texts, pa.string())],
                                                 ["id", "token_ids", "text"])

    return tokens.select("id", "token_ids").mapInArrow(
        decode, f"id {tokens.schema['id'].dataType.simpleString()}, token_ids binary, text string")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many pieces each document has, with digests of their ids and of the text decoded from them."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = encode_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"), model_file)
    return decode_pieces(pieces, model_file).select(
        F.col("id").alias("doc_id"), (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))

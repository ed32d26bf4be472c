"""Packing tokenized examples into training sequences of a fixed length.

Every task packs its own rows, so nothing is shuffled and the work grows with the number of
tasks. A sequence is limited in three ways at once: tokens, pieces, and tokens that bear loss.
The next example placed is the one whose demand has the largest dot product with the room left;
when none fits whole, one is cut to fill the sequence.

Examples can carry their place in the order of training. A sequence then has the place of its first
piece, and only examples that were stored close together share one.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hiringlake.llm.words import Memo

#: Words whose token ids a worker process remembers, about 200 bytes each.
KNOWN_WORDS = 500_000
#: Token ids of words by tokenizer, kept from task to task.
_KNOWN: dict[str, Memo] = {}

Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
SCHEMA = ("id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "token_ids binary, place long, sequence_place long")
#: Bits of a place that number the rows of one file; those above number the files.
ROW_BITS = 33


class Packer:
    """Packs examples one after another, with at most ``pool`` of them waiting.

    An example is its token ids (little-endian unsigned 32-bit, as bytes) and the position of
    its first loss-bearing token; all later tokens bear loss too.
    """

    def __init__(self, tokens: int, pieces: int, loss_tokens: int, pool: int = 512):
        self.room = np.array([tokens, pieces, loss_tokens], float)
        self.limits = (tokens, pieces, loss_tokens)
        self.waiting: list[tuple[int, bytes, int, int]] = []  # id, token ids, next token, first loss token
        self.demand = np.empty((pool + 1, 3))
        self.pool, self.sequence = pool, 0
        self.used = [0, 0, 0]
        self.placed: list[tuple] = []

    def _demand(self, item: tuple[int, bytes, int, int]) -> tuple[int, int, int]:
        _, ids, at, loss_from = item
        total = len(ids) // 4
        return total - at, 1, total - max(at, loss_from) if total > loss_from else 0

    def _place(self, item: tuple[int, bytes, int, int], length: int) -> int:
        """Put the next ``length`` tokens into the open sequence; returns how many are left."""
        name, ids, at, loss_from = item
        total = len(ids) // 4
        self.placed.append((name, at, length, total, self.sequence, self.used[0], ids[4 * at:4 * (at + length)]))
        self.used[0] += length
        self.used[1] += 1
        self.used[2] += max(0, at + length - max(at, loss_from))
        if self.used[0] == self.limits[0] or self.used[1] == self.limits[1]:
            self._close()
        return total - at - length

    def _close(self) -> None:
        self.sequence += bool(self.used[1])
        self.used = [0, 0, 0]

    def _cut(self, item: tuple[int, bytes, int, int]) -> int:
        """Tokens of an example that fit into the open sequence."""
        _, _, at, loss_from = item
        free = self.limits[0] - self.used[0]
        return min(free, max(0, loss_from - at) + self.limits[2] - self.used[2])

    def add(self, name: int, ids: bytes, loss_from: int = 0) -> None:
        at, total = 0, len(ids) // 4
        while total - at >= self.limits[0] and self.used[1] == 0 and self._cut((name, ids, at, loss_from)):
            at += (length := self._cut((name, ids, at, loss_from)))
            self._place((name, ids, at - length, loss_from), length)
            self._close()
        if at < total:
            item = (name, ids, at, loss_from)
            self.demand[len(self.waiting)] = self._demand(item)
            self.waiting.append(item)
        while len(self.waiting) > self.pool:
            self._step()

    def _step(self) -> None:
        """Place one waiting example, whole if any fits, else a part of the longest."""
        demand = self.demand[:len(self.waiting)]
        room = self.room - self.used
        fits = (demand <= room).all(axis=1)
        if fits.any():
            best = int(np.where(fits, (demand / self.room) @ (room / self.room), -1).argmax())
            item = self.waiting[best]
            length = int(demand[best, 0])
        else:
            best = int(demand[:, 0].argmax())
            item = self.waiting[best]
            length = self._cut(item)
        if length == 0:
            self._close()
            return
        if self._place(item, length):
            item = (item[0], item[1], item[2] + length, item[3])
            self.waiting[best] = item
            self.demand[best] = self._demand(item)
        else:
            last = self.waiting.pop()
            if best < len(self.waiting):
                self.waiting[best] = last
                self.demand[best] = self.demand[len(self.waiting)]

    def finish(self) -> None:
        while self.waiting:
            self._step()
        self._close()

    def take(self) -> list[tuple]:
        done, self.placed = self.placed, []
        return done


OUTPUT = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64())
                    for name, kind in (column.split() for column in SCHEMA.split(", "))])


def _packing(tokens: int, pieces: int = 1024, loss_tokens: int | None = None) -> Batches:
    """What a task does to pack batches of examples."""
    limits = (tokens, pieces, tokens if loss_tokens is None else loss_tokens)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, base = Packer(*limits), TaskContext.get().partitionId() << 33
        opened, file = (-1, None), None  # the last sequence seen with its place, and the file being read

        def placed() -> pa.RecordBatch:
            nonlocal opened
            rows = []
            for (name, place), start, length, total, sequence, offset, ids in packer.take():
                if sequence != opened[0]:
                    opened = sequence, place
                rows.append((name, start, length, total, base + sequence, offset, ids, place, opened[1]))
            columns = zip(*rows) if rows else [[]] * len(OUTPUT)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, OUTPUT)], schema=OUTPUT)

        for batch in batches:
            for name, ids, first, place in zip(*(batch.column(c).to_pylist() for c in ("id", "token_ids", "loss_from", "place"))):
                if place is not None and place >> ROW_BITS != file:
                    # A task can read files from far apart in the order.
                    packer.finish()
                    file = place >> ROW_BITS
                if ids:
                    packer.add((name, place), ids, first or 0)
            yield placed()
        packer.finish()
        yield placed()

    return pack


def pack_tokens(examples: DataFrame, tokens: int = 2048, pieces: int = 1024, loss_tokens: int | None = None) -> DataFrame:
    """Pieces of examples and their places in sequences, with their token ids.

    ``examples`` has ``id`` (long), ``token_ids`` (little-endian unsigned 32-bit ids, as binary)
    and ``loss_from`` (long, position of the first loss-bearing token). Every token lies in
    exactly one piece. An example without tokens, or null ones, gives no row. A column ``place``
    (long), if there, orders the examples as :func:`stored_place` does. Offsets run
    gapless from 0 in each sequence. A retried task repeats its result when its rows come in
    the same order again, as they do from stored tables.
    """
    place = F.col("place") if "place" in examples.columns else F.lit(None).cast("long").alias("place")
    return examples.select("id", "token_ids", "loss_from", place).mapInArrow(_packing(tokens, pieces, loss_tokens), SCHEMA)


def stored_place(docs: DataFrame) -> Column:
    """Where each row stands in a table that was written in order: the number of its file, then its row.

    Spark reads large files first, so the order in which rows arrive is another. Rows that don't come
    from files have the place at which they arrive.
    """
    try:
        source = docs.metadataColumn("_metadata")
        docs.select(source["row_index"])
    except AnalysisException:
        return F.monotonically_increasing_id()
    file = F.regexp_extract(source["file_name"], r"^part-(\d+)", 1).try_cast("long")
    return F.shiftleft(F.coalesce(file, F.lit(0).cast("long")), ROW_BITS) + source["row_index"]


def word_encoder(spec: str) -> Callable[[bytes], bytes]:
    """Token ids of one word, as little-endian unsigned 32-bit integers.

    Most of the time of encoding a short text goes into steps that leave plain words as they are. For
    tokenizers that lower letters, split by a pattern and map bytes to characters, words of Latin
    letters, digits and signs take these steps here and go straight to the model.
    """
    from tokenizers import Tokenizer

    tokenizer, settings = Tokenizer.from_str(spec), json.loads(spec)
    steps = [(settings.get(part) or {}).get(name, []) for part, name in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
    kinds = [[step["type"] for step in part] for part in steps]

    def in_full(word: bytes) -> bytes:
        return np.array(tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    if kinds != [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]] or not steps[1][0]["invert"]:
        return in_full
    runs = regex.compile(steps[1][0]["pattern"]["Regex"])
    # Printable bytes stand for themselves; the others follow from character 256 on.
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    letters = [chr(b if b in shown else next(hidden)) for b in range(256)]
    # Characters without decomposed forms or special lower case; '<' may begin a special token.
    plain = re.compile("[!-;=-~\u00a1-\u012f\u0131-\u017e]+")
    model = tokenizer.model

    def directly(word: bytes) -> bytes:
        text = word.decode()
        if not plain.fullmatch(text):
            return in_full(word)
        ids = [token.id for run in runs.findall(text.lower())
               for token in model.tokenize(run if run.isascii() else "".join(letters[b] for b in run.encode()))]
        return np.array(ids, "<u4").tobytes()

    return directly


def _tokenizing(tokenizer_file: str, end_id: int = 1) -> Batches:
    """What a task does to tokenize batches of ``id``, ``text`` and ``place``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if spec not in _KNOWN:
            _KNOWN.clear()
            _KNOWN[spec] = Memo(word_encoder(spec), KNOWN_WORDS)
        known = _KNOWN[spec]
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids = [b"".join(map(known.__getitem__, (text or b"").split())) + end for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(ids, pa.binary()), pa.array(np.zeros(len(ids), np.int64)), batch.column("place")],
                ["id", "token_ids", "loss_from", "place"])

    return encode


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = 1,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``token_ids``, ``loss_from`` = 0 and an empty ``place`` of every document, for :func:`pack_tokens`.

    ``tokenizer_file`` is a tokenizer that never joins text across white space, which lets each
    distinct word be encoded once; it is read here and travels with the job. ``end_id`` closes
    every document. A null text is an empty one.
    """
    return _texts(docs, id_col, text_col).mapInArrow(
        _tokenizing(tokenizer_file, end_id), "id long, token_ids binary, loss_from long, place long")


def _texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", place: Column | None = None) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"),
                       (F.lit(None) if place is None else place).cast("long").alias("place"))


def pack_documents(docs: DataFrame, tokenizer_file: str, tokens: int = 2048, place: Column | None = None) -> DataFrame:
    """Documents tokenized and packed into sequences: see :func:`tokenize` and :func:`pack_tokens`.

    Documents with the same id, such as repeats, stay apart by ``place``.

    One worker does both, so that an executor needs half as many workers, each with its known words.
    """
    encode, pack = _tokenizing(tokenizer_file), _packing(tokens)
    return _texts(docs, place=place).mapInArrow(lambda batches: pack(encode(batches)), SCHEMA).withColumnRenamed("id", "doc_id")


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), _tokenizer_file())
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def pack_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packed sequences of the documents, with token ids, ready for training in the order of ``sequence_place``."""
    return pack_documents(docs, _tokenizer_file(), place=stored_place(docs))

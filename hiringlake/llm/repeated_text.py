"""Removal of byte strings that an earlier document has too, by suffix arrays.

Only places that can repeat are compared. In every string of ``LENGTH`` bytes, the ``GRAM``-byte
string with the smallest hash is its anchor; equal strings have equal anchors. The piece of text around
an anchor holds all strings with it. Pieces are compared by digest first: one that an earlier document
has too is covered whole, and one whose anchor no other document has is left alone. Only the text of
the others, which can be alike in part, is sorted into shards by anchor. Each shard gets a suffix array by
Larsson-Sadakane refinement, and strings of an anchor that fills more than one shard are looked up in
the earlier shards by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiringlake.llm.words import mix, runs

LENGTH, GRAM = 50, 16
#: Bytes of text in a shard; an anchor that has more fills several.
SHARD = 4_000_000
_SPAN = LENGTH - GRAM + 1  # anchors that a string can have
#: Groups that anchors are dealt into, and anchors that a task deals out at a time.
BUCKETS, CHUNK = 1 << 12, 1_000_000


def _words8(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position as a number in the order of the bytes."""
    return np.ndarray(len(text) - 7, ">u8", text, strides=(1,)).astype(np.uint64)


def _extreme(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each window of ``width`` values."""
    have = 1
    while 2 * have <= width:
        values = pick(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return pick(values[:-rest], values[rest:]) if rest else values


def _anchored(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and positions of a text's anchors, and a digest of the piece around each."""
    if len(text) < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64)
    eight = _words8(np.frombuffer(text, np.uint8))
    hashes = mix(mix(eight[:-8]) + eight[8:])
    lowest = _extreme(np.minimum, hashes, _SPAN)
    # A gram is an anchor when it is the smallest of a string that holds it.
    edge = np.zeros(_SPAN - 1, np.uint64)
    highest = _extreme(np.maximum, np.concatenate([edge, lowest, edge]), _SPAN)
    at = np.flatnonzero(highest == hashes)
    # Grams that cover the piece without a gap, after how far the text reaches on both sides.
    digest = (np.minimum(at, LENGTH - GRAM) * LENGTH + np.minimum(len(text) - at, LENGTH)).astype(np.uint64)
    for step in (*range(GRAM - LENGTH, LENGTH - GRAM, GRAM), LENGTH - GRAM):
        digest = mix(digest) + hashes[np.clip(at + step, 0, len(hashes) - 1)]
    return hashes[at], at, mix(digest)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the anchors of all ``LENGTH``-byte strings of a text."""
    return _anchored(text)[:2]


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of the values between each two cuts."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


#: Anchors of a bucket, as arrays of numbers. Ids and places are split, as their upper parts hardly take room when compressed.
_PACKED = {"anchor": "<u4", "digest": "<u8", "id_low": "<u2", "id_high": "<i8", "at_low": "<u2", "at_high": "<u2"}


def _dealt(found: list[tuple], ids: list[int]) -> Iterator[pa.RecordBatch]:
    """Anchors of some documents by bucket.

    Of equal pieces, only those of the first document are compared with other tasks' pieces. The others are
    known to repeat; they have no digest and go to any bucket, so that a common passage fills none.
    """
    order = np.argsort(np.array(ids, np.int64), kind="stable")
    owner = np.repeat(np.array(ids, np.int64)[order], [len(found[i][1]) for i in order])
    anchor, at, digest = (np.concatenate([found[i][part] for i in order]) for part in range(3))
    _, first, same = np.unique(digest, return_index=True, return_inverse=True)
    known = owner[first][same] < owner
    for settled in (False, True):
        rows = np.flatnonzero(known == settled)
        bucket = ((owner.view(np.uint64) if settled else anchor)[rows] % np.uint64(BUCKETS)).astype(np.uint16)
        by = np.argsort(bucket, kind="stable")
        rows, bucket = rows[by], bucket[by]
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(rows)])
        cuts = np.append(starts, len(rows))
        values = {"anchor": anchor[rows] // np.uint64(BUCKETS), "digest": digest[rows], "id_low": owner[rows] & 0xFFFF,
                  "id_high": owner[rows] >> 16, "at_low": at[rows] & 0xFFFF, "at_high": at[rows] >> 16}
        none = np.zeros(len(cuts), np.int64)
        yield pa.RecordBatch.from_pydict({
            "bucket": pa.array(bucket[starts].astype(np.int32)),
            **{name: _binary(values[name].astype(kind), none if settled and name in ("anchor", "digest") else cuts)
               for name, kind in _PACKED.items()}})


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, ids, size = [], [], 0
    for batch in batches:
        for name, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            found.append(_anchored(text.as_py() or b""))
            ids.append(name)
            size += len(found[-1][0])
            if size >= CHUNK:
                yield from _dealt(found, ids)
                found, ids, size = [], [], 0
    if size:
        yield from _dealt(found, ids)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places whose piece an earlier document has whole, and, as ``~at``, those that can repeat in part."""
    def numbers(rows: pa.Table, name: str) -> np.ndarray:
        return np.frombuffer(b"".join(rows.column(name).to_pylist()), _PACKED[name]).astype(_PACKED[name].replace("u2", "i8"))

    def places(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return numbers(rows, "id_high") << 16 | numbers(rows, "id_low"), numbers(rows, "at_high") << 16 | numbers(rows, "at_low")

    for bucket in runs(batches, "bucket"):
        fresh = pc.greater(pc.binary_length(bucket.column("digest")), 0)
        ids, at = places(bucket.filter(pc.invert(fresh)))
        rows = bucket.filter(fresh)
        owner, place = places(rows)
        anchor, digest = numbers(rows, "anchor"), numbers(rows, "digest")
        by = np.lexsort((owner, digest))
        owner, place, anchor, digest = owner[by], place[by], anchor[by], digest[by]
        starts = np.flatnonzero(np.append(True, digest[1:] != digest[:-1])[:len(digest)])
        whole = np.repeat(owner[starts], np.diff(np.append(starts, len(owner)))) < owner
        ids, at = np.append(ids, owner[whole]), np.append(at, place[whole])
        # Different pieces of one anchor, in several documents.
        owner, place, anchor = owner[~whole], place[~whole], anchor[~whole]
        by = np.lexsort((owner, anchor))
        owner, place, anchor = owner[by], place[by], anchor[by]
        starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)])
        ends = np.append(starts[1:], len(anchor))[:len(starts)]
        several = np.repeat(owner[starts] != owner[ends - 1], ends - starts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(ids, owner[several])),
                                          pa.array(np.append(at, ~place[several]).astype(np.int32))], ["id", "at"])


def suffix_ranks(text: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first ``length`` bytes, and the rank of each.

    Suffixes that agree on these bytes have one rank. Starts from 8 bytes and refines only groups
    that are still open, doubling the compared length, as Larsson and Sadakane do. ``text`` must
    have ``length`` more bytes than there are suffixes.
    """
    keys = _words8(text)
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order[1:]] != keys[order[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    have = 8
    while have < length:
        step = min(have, length - have)
        alone = new & np.append(new[1:], True)
        slots = np.flatnonzero(~alone)
        at = order[slots]
        nearby = rank[np.minimum(at + step, n - 1)]
        by = np.lexsort((nearby, rank[at]))
        at, nearby, old = at[by], nearby[by], rank[at][by]
        order[slots] = at
        changed = np.append(True, (old[1:] != old[:-1]) | (nearby[1:] != nearby[:-1]))[:len(at)]
        new[slots] = changed
        ranks = np.maximum.accumulate(np.where(changed, slots, 0))
        rank = rank.copy()
        rank[at] = ranks
        have += step
    return order, rank


def _shard_repeats(anchor: np.ndarray, ids: np.ndarray, starts: np.ndarray, pieces: pa.Array, earlier):
    """Runs of repeated strings in a shard's pieces, and the strings of its last anchor.

    ``earlier`` has the sorted strings of the anchor that the shard goes on with, and the smallest
    id of each.
    """
    size = pc.binary_length(pieces).to_numpy().astype(np.int64)
    text = np.frombuffer(b"".join([*pieces.to_pylist(), bytes(LENGTH + 8)]), np.uint8)
    _, rank = suffix_ranks(text)
    strings = size - LENGTH + 1
    owner = np.repeat(np.arange(len(pieces)), strings)
    inside = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    at = (np.cumsum(size) - size)[owner] + inside
    rank, own = rank[at], ids[owner]
    first = np.full(len(text), np.iinfo(np.int64).max)
    np.minimum.at(first, rank, own)
    lowest = first[rank]

    def literal(where: np.ndarray) -> np.ndarray:
        rows = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[where]
        return np.ascontiguousarray(np.column_stack([rows, np.ones(len(rows), np.uint8)])).view(f"S{LENGTH + 1}").ravel()

    if earlier is not None:
        goes_on = np.flatnonzero(anchor[owner] == earlier[0])
        texts = literal(at[goes_on])
        slot = np.minimum(np.searchsorted(earlier[1], texts), len(earlier[1]) - 1)
        lowest[goes_on] = np.where(earlier[1][slot] == texts, np.minimum(lowest[goes_on], earlier[2][slot]), lowest[goes_on])
    last = np.flatnonzero(anchor[owner] == anchor[-1])
    known, index = np.unique(literal(at[last]), return_index=True)
    rest = (anchor[-1], known, lowest[last][index])
    if earlier is not None and earlier[0] == anchor[-1]:
        both, index = np.unique(np.concatenate([earlier[1], known]), return_index=True)
        rest = (anchor[-1], both, np.concatenate([earlier[2], rest[2]])[index])

    again = lowest < own
    begins = again & ~(np.append(False, again[:-1]) & (inside > 0))
    stops = again & ~(np.append(again[1:], False) & np.append(inside[1:] > 0, False))
    place = starts[owner] + inside
    return own[begins], place[begins], place[stops] + LENGTH, rest


def _runs(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, starts, ends)], ["id", "start", "end"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs in pieces sorted by anchor and id.

    A piece that an earlier document has whole is covered whole. Only anchors with several different
    pieces go through a suffix array, and the first and last of a shard, which other shards may share.
    """
    held, size, earlier = [], 0, None

    def found() -> Iterator[pa.RecordBatch]:
        nonlocal earlier
        rows = pa.Table.from_batches(held).combine_chunks()
        anchor, ids, starts = (rows.column(c).to_numpy() for c in ("anchor", "id", "start"))
        piece = rows.column("piece").combine_chunks()
        group = np.cumsum(np.diff(anchor, prepend=anchor[:1]) != 0)
        code = piece.dictionary_encode().indices.to_numpy()
        _, first, same = np.unique(group * len(rows) + code, return_index=True, return_inverse=True)
        whole = ids[first][same] < ids
        if whole.any():
            yield _runs(ids[whole], starts[whole], starts[whole] + pc.binary_length(piece).to_numpy()[whole])
        several = np.bincount(group[~whole]) > 1
        several[[0, -1]] = True
        rest = ~whole & several[group]
        *runs, earlier = _shard_repeats(anchor[rest], ids[rest], starts[rest], piece.filter(pa.array(rest)), earlier)
        yield _runs(*runs)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.column("piece").nbytes
        if size > SHARD:
            yield from found()
            held, size = [], 0
    if held:
        yield from found()


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each anchor that can repeat in part: all strings that hold it."""
    for batch in batches:
        for i in range(0, batch.num_rows, 200):
            rows = batch.slice(i, 200)
            found = [(xxhash.xxh3_64_intdigest(text[at:at + GRAM]), name, max(at - (LENGTH - GRAM), 0), text[max(at - (LENGTH - GRAM), 0):at + LENGTH])
                     for name, text, places in zip(*(rows.column(c).to_pylist() for c in ("id", "text", "places")))
                     for at in (~place for place in places if place < 0)]
            anchor, ids, start, piece = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(anchor, np.uint64).view(np.int64)), pa.array(ids, pa.int64()), pa.array(start, pa.int32()),
                 pa.array(piece, pa.binary())], ["anchor", "id", "start", "piece"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, spans, kept = [], [], []
        for text, places, found in zip(*(batch.column(c).to_pylist() for c in ("text", "places", "runs"))):
            text, merged, rest, done = text or b"", [], [], 0
            whole = [(max(at - (LENGTH - GRAM), 0), min(at + LENGTH, len(text))) for at in places or [] if at >= 0]
            for start, end in sorted([*whole, *((run["start"], run["end"]) for run in found or [])]):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], end)
                else:
                    merged.append({"start": start, "end": end})
            for run in merged:
                rest.append(text[done:run["start"]])
                done = run["end"]
            sizes.append(len(text))
            spans.append(merged)
            kept.append(b"".join([*rest, text[done:]]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "spans", "kept"])


def repeated_places(texts: DataFrame) -> DataFrame:
    """(id, places) of the documents with anchors that can repeat, from ``id`` and ``text``.

    A place is the position of an anchor whose piece an earlier document has whole, or ``~position`` when
    the text has to be compared.
    """
    packed = "bucket int, " + ", ".join(f"{name} binary" for name in _PACKED)
    return (texts.mapInArrow(_anchor_rows, packed).repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_compared, "id long, at int").groupBy("id").agg(F.collect_list("at").alias("places")))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, spans, kept) of every document.

    Texts are UTF-8 bytes; null counts as empty. ``spans`` are the runs covered by strings of
    ``LENGTH`` bytes that also start in a document with a smaller id, judged on the input; ``kept``
    is the rest. Ids must be unique integers; other columns are ignored.
    """
    # All joins below see the same condition on ids, so they share one shuffle of the texts and one of the places.
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).where("id IS NOT NULL")
    places = repeated_places(texts)
    pieces = texts.join(places, "id").mapInArrow(_pieces, "anchor long, id long, start int, piece binary")
    partly = (pieces.repartition("anchor").sortWithinPartitions("anchor", "id").mapInArrow(_repeats, "id long, start long, end long")
              .groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("runs")))
    return texts.join(places, "id", "left").join(partly, "id", "left").mapInArrow(
        _cut, "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats earlier documents, and a digest of the rest."""
    rest = without_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return rest.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))

"""Vector codes against plain rounds that compare every part with every entry."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from hiringlake.llm.vector_codes import assign, compress_vectors, embedding_codes


def plain_codes(rows, positions=8, entries=16, rounds=6):
    """rows: (id, vector, label). Every rule of the rounds, one part at a time, in Python integers."""
    kept = {}
    for i, vector, label in rows:
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            ints = [math.floor(4096 * x) for x in vector]
            width = len(ints) // positions
            kept[i] = [tuple(ints[p * width:(p + 1) * width]) for p in range(positions)], label
    books = [[kept[i][0][p] for i in sorted(kept)[:entries]] for p in range(positions)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            chosen = defaultdict(list)
            for parts, _label in kept.values():
                chosen[nearest(parts[p], book)[1]].append(parts[p])
            books[p] = [tuple(sum(c) // len(c) for c in zip(*chosen[e])) if e in chosen else entry
                        for e, entry in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    out, by_label = {}, defaultdict(int)
    for i, (parts, label) in kept.items():
        found = [nearest(part, book) for part, book in zip(parts, books)]
        out[i] = "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), label
        by_label[label] += out[i][1]
    return {(i, code, error, by_label[label], digest) for i, (code, error, label) in out.items()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_query_matches_plain_rounds(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got = embedding_codes(spark, folder).collect()
    assert len(got) == len({r.vec_id for r in got})
    assert set(map(tuple, got)) == plain_codes(rows)


def test_moved_entries_only_give_the_full_result():
    rng = np.random.default_rng(3)
    # Few distinct values, so that equal distances are common.
    vectors = rng.integers(-2, 3, (500, 2, 2))
    books = rng.integers(-2, 3, (2, 6, 2))
    codes, distances = assign(vectors, books)
    for _ in range(20):
        before, books = books, books.copy()
        books[rng.integers(2), rng.integers(6)] = rng.integers(-2, 3, 2)
        codes, distances = assign(vectors, books, before, codes, distances)
        full = assign(vectors, books)
        assert (codes == full[0]).all() and (distances == full[1]).all()


def test_odd_tables(spark):
    schema = "i long, v array<double>, codes string, sums long"
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.5], "x", 1), (1, [0.5, -0.5], "x", 1), (2, None, None, None), (3, [nan, 1.0], "", 0),
            (4, [inf, 1.0], "", 0), (5, [None, 1.0], "", 0), (6, [], "", 0)]
    coded, books = compress_vectors(spark.createDataFrame(rows, schema), "i", "v", positions=2)
    assert [(r.i, r.codes, r.error) for r in coded.collect()] == [(1, bytearray(2), 0)] * 2
    assert books.tolist() == [[[2048], [2048]], [[-2048], [-2048]]]
    coded, books = compress_vectors(spark.createDataFrame(rows[2:], schema), "i", "v", positions=2)
    assert coded.collect() == [] and coded.columns == ["i", "codes", "error"]

"""Language model, exact copies over a stream, and near copies of vectors. All data is made up."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from hiringlake.llm import exact_copies, language_model, vector_copies


def test_language_model_beats_counts_on_held_out_texts(spark, data_dir):
    rows = language_model.document_scores(spark, f"{data_dir}/sf0.01").collect()
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [None]
             for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    learned = lambda i: zlib.crc32(str(i).encode()) % 7 != 2
    counts = collections.Counter(w for i, t in texts.items() if learned(i) for w in t)
    total = sum(counts.values())
    for r in rows:
        own = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (not learned(r.doc_id), len(own), total)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)


def test_class_and_token_shares_are_probabilities():
    rng = np.random.default_rng(0)
    chances = language_model._class_chances(rng.normal(size=(64, 5)).astype(np.float32), np.zeros(5, np.float32), rng.integers(0, 64, (4, 9)))
    assert np.allclose(np.exp(chances).sum(axis=1), 1, atol=1e-5)


def test_exact_copies_over_several_batches_and_a_later_file(spark, tmp_path):
    texts = ["a  b", "a\tb", None, "", "a b ", "c", "c", "a b", " c"]
    path = str(tmp_path / "documents.parquet")
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, digest string, n int").repartition(3)
    rows = [(10 - i, t, "clash", 1) for i, t in enumerate(texts)]

    def expected():
        groups = collections.defaultdict(list)
        for i, t, *_ in rows:
            groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
        return {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}

    def found():
        result = exact_copies.exact_copies(spark, path, str(tmp_path / "state"), files_per_batch=1)
        return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in result.collect()}

    frame(rows).write.parquet(path)
    assert found() == expected()
    late = [(0, "c", None, None), (50, "new", None, None)]
    frame(late).write.mode("append").parquet(path)
    rows += late
    assert found() == expected()


def test_near_copies_of_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    vectors = [*base, *(base[:20] + rng.normal(size=(20, 16)) * 0.15), *base[:3], *base[:1], np.zeros(16)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    n = len(rows)
    rows += [(n, None), (n + 1, []), (n + 2, [None] * 16), (n + 3, [float("nan")] * 16), (n + 4, [float("inf")] * 16), (n + 5, [1.0, 2.0])]
    found = {r.vec_id: r for r in vector_copies.near_copies(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    x = np.array(vectors, np.float32).astype(float)
    x[:-1] /= np.linalg.norm(x[:-1], axis=1)[:, None]
    links = x @ x.T >= 0.9
    np.fill_diagonal(links, False)
    counts = np.array([found[i].n_links for i in range(n)])
    assert (counts <= links.sum(axis=1)).all() and counts.sum() >= 0.9 * links.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(n - 1, n + 6))
    assert found[80].component_id == 0 and not found[80].kept

"""Text operators against brute-force versions on small rows, odd ones included.

All texts are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hiringlake.llm import boilerplate, jaccard_join, licences, mixture, packing, repeated_text, toxicity
from hiringlake.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    rows = [(i, t, None, s, None if t is None else len(t)) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Invented word sequences with copies, near copies, short, empty, null and very long ones."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeéü", k=rng.randint(2, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base = [prose(rng.randint(20, 120)) for _ in range(40)]
    near = []
    for t in base[:15]:
        w = t.split()
        w[rng.randrange(len(w))] = "changed"
        near.append(" ".join(w))
    shared = prose(30)
    return [*base, *near, *base[:5], *[f"{prose(20)} {shared} {prose(20)}" for _ in range(6)],
            None, "", "  \n", "one", "ONE", "two words", "Two\twords", prose(30_000), "x" * 60, "x" * 60, "x" * 200]


def test_connected_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200), (None, 5)]
    found = dict(connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_similar_components_match_all_pairs(spark, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_components(documents(spark, texts)).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_joining_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(2)
    universe = rng.integers(0, 2**63, 400).astype(np.uint64)
    core = universe[:120]
    sets = [np.unique(np.concatenate([rng.choice(core, rng.integers(95, 120), replace=False), rng.choice(universe, 5)])) for _ in range(90)]
    links = jaccard_join.joining_links(sets, 80)
    similar = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    assert all(similar(sets[i], sets[j]) for i, j in links)

    def groups(pairs):
        g = list(range(len(sets)))
        for i, j in pairs:
            low, high = sorted((g[i], g[j]))
            g = [low if x == high else x for x in g]
        return g
    assert groups(links) == groups([(i, j) for i, j in itertools.combinations(range(len(sets)), 2) if similar(sets[i], sets[j])])


def without_repeats(texts):
    seen, result = set(), {}
    for i, t in enumerate(texts):
        b = (t or "").encode()
        strings = [b[k:k + 50] for k in range(len(b) - 49)]
        covered = {p for k, s in enumerate(strings) if s in seen for p in range(k, k + 50)}
        seen.update(strings)
        result[i] = bytes(x for p, x in enumerate(b) if p not in covered)
    return result


def test_repeated_text_is_removed_byte_by_byte(spark, texts):
    found = repeated_text.without_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == without_repeats(texts)
    for r in found:
        assert r.n_bytes == len((texts[r.doc_id] or "").encode())
        assert sum(s.end - s.start for s in r.spans) == r.n_bytes - len(r.kept)


def test_only_text_that_can_repeat_in_part_is_compared(spark, texts, monkeypatch):
    monkeypatch.setattr(repeated_text, "CHUNK", 40)
    copies = [texts[0], texts[1], *[texts[0]] * 20]
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(copies)], "id long, text binary")
    found = {r.id: r.places for r in repeated_text.repeated_places(rows).collect()}
    assert found.keys() == set(range(2, 22)) and all(place >= 0 for places in found.values() for place in places)
    one_changed = rows.unionByName(spark.createDataFrame([(22, texts[0].encode() + b" more")], "id long, text binary"))
    found = {r.id: r.places for r in repeated_text.repeated_places(one_changed).collect()}
    assert any(place < 0 for place in found[22]) and all(place >= 0 for i in range(2, 22) for place in found[i])


def test_an_anchor_that_fills_several_shards_is_looked_up_in_earlier_ones(texts, monkeypatch):
    monkeypatch.setattr(repeated_text, "SHARD", 1)
    rows = []
    for i, t in enumerate(texts[:60]):
        b = t.encode()
        rows += [(int(h), i, max(0, int(p) - 34), b[max(0, p - 34):p + 50]) for h, p in zip(*repeated_text.anchors(b))]
    rows.sort(key=lambda r: r[:2])
    batches = [pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i:i + 3]), (pa.uint64(), pa.int64(), pa.int32(), pa.binary()))],
                                          ["anchor", "id", "start", "piece"]) for i in range(0, len(rows), 3)]
    covered = {i: set() for i in range(60)}
    for found in repeated_text._repeats(iter(batches)):
        for r in found.to_pylist():
            covered[r["id"]].update(range(r["start"], r["end"]))
    expected = without_repeats(texts[:60])
    assert {i: bytes(x for p, x in enumerate(texts[i].encode()) if p not in c) for i, c in covered.items()} == expected


def test_packed_pieces_give_back_every_token(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    own = [*texts, "É<|endoftext|>x it's so wide 12345", "́ á é"]
    pieces = packing.pack_documents(documents(spark, own), path, 256).collect()
    got, room = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.token_ids, "<u4").tolist()
        assert len(ids) == p.length and p.start == len(got.get(p.doc_id, []))
        got.setdefault(p.doc_id, []).extend(ids)
        room.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert got == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(own)}
    for parts in room.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256


def test_packer_keeps_all_three_limits():
    rng, packer = random.Random(1), packing.Packer(tokens=100, pieces=4, loss_tokens=60, pool=8)
    sizes = {i: rng.randint(1, 300) for i in range(200)}
    first_loss = {i: rng.randint(0, n) for i, n in sizes.items()}
    for i, n in sizes.items():
        packer.add(i, np.arange(n, dtype="<u4").tobytes(), first_loss[i])
    packer.finish()
    used, seen = {}, {i: 0 for i in sizes}
    for name, start, length, total, sequence, offset, _ in packer.take():
        u = used.setdefault(sequence, [0, 0, 0])
        assert offset == u[0] and total == sizes[name]
        u[0], u[1], u[2] = u[0] + length, u[1] + 1, u[2] + max(0, start + length - max(start, first_loss[name]))
        seen[name] += length
    assert seen == sizes
    assert all(a <= 100 and b <= 4 and c <= 60 for a, b, c in used.values())


def test_mixture_reaches_its_targets(spark, texts):
    sources = ["big" if i % 2 else ("tiny" if i % 7 else None) for i in range(len(texts))]
    rows = mixture.mixed_documents(documents(spark, texts, sources)).collect()
    total = sum(r.size for r in rows)
    by = {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode().split())
        assert 0 <= r.taken <= 3 * r.size and r.taken == sum(p.words for p in r.passes)
        assert all(0 <= p.position <= 1 for p in r.passes)
        t = by.setdefault(r.source, [r.target, 0, r.source_size])
        t[1] += r.taken
    assert abs(sum(t[0] for t in by.values()) - total) < 1e-6 * total
    assert all(abs(target - taken) <= 1 and target <= 3 * size + 1e-6 for target, taken, size in by.values())
    mixed = mixture.mix_stage(spark, documents(spark, texts, sources), "")
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in rows)


def test_boilerplate_leaves_one_copy_and_all_else(spark):
    footer = "All posts by this made-up site"
    texts = [f"own text {i}\n{footer}\nmore {i}" for i in range(12)] + [footer, None, "", "own text 3", "a\n\na"]
    sources = [f"site{i % 9}" for i in range(12)] + ["site1", "site2", None, "site3", None]
    rows = {r.doc_id: r for r in boilerplate.without_shared_lines(documents(spark, texts, sources)).collect()}
    assert rows[0].text == texts[0]
    assert all(rows[i].text == f"own text {i}\nmore {i}" and rows[i].removed_lines == 1 for i in range(1, 12))
    assert all(rows[i].text == texts[i] and rows[i].removed_lines == 0 for i in range(12, 17))


def test_licence_phrases_and_word_counts(spark):
    texts = ["Released under the MIT License.", "mit  license, Apache-License; permit license", None, "", "GNU General Public\nLicense v3",
             "All rights reserved. No part may be reproduced without permission.", "é1 b_c", "license mit license mit license"]
    rows = licences.licence_scan(documents(spark, texts)).orderBy("doc_id").collect()
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower().decode()) for t in texts]
    assert [r.n_words for r in rows] == [len(w) for w in words]
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == [
        (1, 3, 3, "mit"), (2, 0, 2, "apache,mit"), (0, None, None, ""), (0, None, None, ""), (1, 1, 1, "gpl"),
        (0, None, None, ""), (0, None, None, ""), (2, 1, 3, "mit")]
    assert rows[5].labels == "proprietary" and rows[6].labels == "" and 0 < rows[5].score <= 1


def test_lexicon_sees_through_lookalikes_and_honours_exceptions():
    lexicon = toxicity.Lexicon({"madeupslur": 5.0, "scorn": 4.0}, ("scornful", "scorn not"))
    strength = lexicon.matcher()
    assert strength("a M4d3up$lur here") > 0 and strength("мadeupslur") > 0
    assert strength("xmadeupslur") == strength("scornful words") == strength("") == strength(None) == 0
    assert strength("scorn") > strength("scorn " + "word " * 5000) > 0
    for innocent in ("scornful", "scornful, yes", "so scornful!", "a\nscornful\nline", "scorn not"):
        assert strength(innocent) == 0
    assert min(map(strength, ("scornfully", "scornful scorn", "scorn nothing"))) > 3.9


def test_toxicity_on_held_out_labels(spark, data_dir):
    scored = toxicity.document_toxicity(spark, f"{data_dir}/sf0.1")
    rows = scored.join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert sum(toxic) / len(toxic) > 0.85 and sum(clean) / len(clean) < 0.02
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)


@pytest.mark.parametrize("operator", [
    jaccard_join.similar_components, repeated_text.without_repeats, mixture.mixed_documents, boilerplate.without_shared_lines,
    licences.licence_scan, lambda d: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))])
def test_an_empty_table_gives_an_empty_result(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digest_helper_is_sha256(spark, data_dir):
    row = repeated_text.documents_without_repeats(spark, f"{data_dir}/sf0.001").where("n_removed = 0").first()
    text = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where(f"doc_id = {row.doc_id}").first().text
    assert row.kept_sha256 == hashlib.sha256(text.encode()).hexdigest()

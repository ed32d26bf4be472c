"""The corpus pipeline from documents to packed sequences. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hiringlake.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size int, drop string, pass string, removed_lines int"


@pytest.fixture()
def source_dir(spark, tmp_path):
    """Documents with nulls, copies, shared lines and columns that the stages use names of, and labels."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abdeilnorstu", k=rng.randint(3, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = [f"{prose(rng.randint(30, 90))}\nfollow this made-up site for more" for _ in range(240)]
    texts[200:220] = [f"madeupslur {t} madeupslur" for t in texts[200:220]]
    texts[220:] = texts[:20]
    texts += [None, "", " \n ", prose(9_000)]
    rows = [(i, t, None, None if i % 31 == 30 else f"s{i % 12:02}", len(t or ""), "x", 7, "y", "z", 3) for i, t in enumerate(texts)]
    folder = str(tmp_path / "tables")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(200 <= i < 220)) for i in range(244)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def stages(spark, folder, out):
    """The stored result of each stage."""
    docs, results = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = results[name] = spark.read.parquet(f"{out}/{name}")
    return results


def test_each_stage_takes_effect_and_training_order_lasts(spark, source_dir, tmp_path):
    found = stages(spark, source_dir, str(tmp_path / "out"))
    columns = spark.read.parquet(f"{source_dir}/documents.parquet").columns
    assert all(found[name].columns == columns for name in list(found)[:-1])
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in found.items()}
    assert ids["toxicity"] == set(range(244)) - set(range(200, 220))
    footers = found["line_dedup"].where(F.contains("text", F.lit("made-up site"))).select("doc_id").collect()
    assert ids["line_dedup"] == ids["toxicity"] and {r.doc_id for r in footers} <= {0, 220}
    assert ids["similar_documents"] == ids["toxicity"] - set(range(220, 240))

    place = packing.stored_place(found["mixture"])
    mixed = {r.place: r for r in found["mixture"].select("*", place.alias("place")).collect()}
    pieces = found["packing"].collect()
    assert {p.place for p in pieces} == set(mixed) and all(mixed[p.place].doc_id == p.doc_id for p in pieces)
    lengths = {}
    for p in pieces:
        lengths[p.place] = lengths.get(p.place, 0) + p.length
    assert all(lengths[p.place] == p.doc_tokens for p in pieces)
    # Sources in turn weigh more early, evenly, and more late.
    sources = sorted({r.source for r in mixed.values() if r.source})
    mean = lambda k: (lambda at: sum(at) / len(at))([i for i, p in enumerate(sorted(mixed)) if mixed[p].source in sources[k::3]])
    assert mean(0) < mean(1) < mean(2)


def test_sequences_follow_the_stored_order_though_files_are_read_in_another(spark, tmp_path):
    """Later files are larger here, so Spark reads them first."""
    rows = spark.range(0, 3000, 1, 3).select(
        F.col("id").alias("doc_id"), F.expr("repeat(concat('word', id, ' '), 5 + 20 * cast(id / 1000 as int))").alias("text"))
    rows.write.parquet(str(tmp_path / "ordered"))
    docs = spark.read.parquet(str(tmp_path / "ordered"))
    pieces = packing.pack_stage(spark, docs, "").collect()
    first = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        first.setdefault(p.sequence_id, p)
        assert p.sequence_place == first[p.sequence_id].place
        assert p.doc_id // 1000 == first[p.sequence_id].doc_id // 1000
    in_order = [first[s].doc_id // 1000 for s in sorted(first, key=lambda s: first[s].sequence_place)]
    assert in_order == sorted(in_order) and len(set(in_order)) == 3


def test_no_documents_give_no_sequences(spark, source_dir, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{source_dir}/{table}.parquet").limit(0).write.parquet(str(tmp_path / "none" / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0

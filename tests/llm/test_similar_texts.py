"""Groups in which similar texts are searched. All texts are made up for the tests."""

from itertools import combinations

from pyspark.sql import functions as F

from hiringlake.llm import jaccard_join


def test_large_blocks_are_searched_in_tiles(spark):
    block = spark.range(300).select("id", F.lit(7).cast("long").alias("key"), F.lit(300).alias("members"), F.lit(3000).alias("shingles"))
    for limits in ({"tile": 50}, {"shingles": 500}):
        groups = [r.ids for r in jaccard_join.tiled(block, **limits).groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids")).collect()]
        assert len(groups) == 15 and max(map(len, groups)) < 160
        assert {pair for ids in groups for pair in combinations(ids, 2)} == set(combinations(range(300), 2))
    assert jaccard_join.tiled(block).distinct().count() == 300


def test_tiles_give_the_same_groups(spark, monkeypatch):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words, f"end{i}"]) for i in range(60)] + ["another text that is like no other"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(jaccard_join.tiled, "__defaults__", (10, 10**6))
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_components(docs).collect()}
    assert found == {**dict.fromkeys(range(60), 0), 60: 60}

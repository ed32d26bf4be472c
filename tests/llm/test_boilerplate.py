"""Boilerplate lines go, near copies of a document stay whole. All texts are made up for the tests."""

import random

from hiringlake.llm.boilerplate import without_shared_lines


def _line(rng: random.Random, words: int = 20) -> str:
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(words))


def _cleaned(spark, texts: list[str]) -> list[tuple[str, int]]:
    docs = spark.createDataFrame([(i, t, f"site{i % 20}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    return [(r.text, r.removed_lines) for r in without_shared_lines(docs).orderBy("doc_id").collect()]


def test_near_copies_on_many_sites_stay_whole(spark):
    rng = random.Random(1)
    first = [_line(rng) for _ in range(12)]
    texts = []
    for i in range(400):
        lines = list(first)
        at = rng.randrange(12)
        lines[at] = " ".join([f"changed{i}", *lines[at].split()[1:]])
        texts.append("\n".join(lines))
    assert _cleaned(spark, texts) == [(t, 0) for t in texts]


def test_boilerplate_goes_from_short_pages_and_near_copies(spark):
    rng = random.Random(2)
    menu = [_line(rng) for _ in range(3)]
    pages = [[_line(rng), _line(rng)] for _ in range(40)]
    story = [_line(rng) for _ in range(12)]
    copies = [[*story[:-1], f"{story[-1]} changed{i}"] for i in range(40)]
    got = _cleaned(spark, ["\n".join([*menu, *body]) for body in pages + copies])
    assert got[0] == ("\n".join([*menu, *pages[0]]), 0)
    assert got[1:] == [("\n".join(body), 3) for body in (pages + copies)[1:]]

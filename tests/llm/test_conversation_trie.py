"""The conversation trie against every beginning written out in plain Python. All turns are made up."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from hiringlake.llm.conversation_trie import KEY, ZFastTrie, beginnings, conversation_trie, fattest

SCHEMA = "conv_id long, turn long, role string, text string, id long, key string"


def plain_trie(conversations):
    """conversations: id -> list of (role, text)."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(i)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * words
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, m in members.items())


def rows_of(frame):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in frame.collect())


def invented(seed, count, depth=12, choices=2):
    rng = random.Random(seed)
    return {i: [(rng.choice(["user", "bot"]), "say " * rng.randint(1, choices)) for _ in range(rng.randint(0, depth))]
            for i in range(count)}


def test_fattest():
    for low in range(40):
        for high in range(low + 1, 41):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda x: x & -x)


@pytest.mark.parametrize("batch", [1, 7, 500])
def test_local_trie_counts_every_beginning(batch):
    sequences = list(invented(5, 500, depth=20).values())
    items, expected = [], defaultdict(int)
    for i, turns in enumerate(sequences):
        keys = [hashlib.md5(repr(turns[:d]).encode()).digest() for d in range(1, len(turns) + 1)]
        items.append((b"".join([bytes(KEY), *keys]), np.zeros(len(turns) + 1, np.int64), len(turns), i, 1, i))
        for key in [bytes(KEY), *keys]:
            expected[key] += 1
    trie = ZFastTrie()
    for start in range(0, len(items), batch):
        trie.insert(items[start:start + batch])
    rows = list(trie.expand())
    assert {r[0]: r[5] for r in rows} == expected and len(rows) == len(expected)


def test_matches_plain_trie(spark):
    conversations = invented(1, 400)
    # A beginning that a third of the conversations share, and one whole conversation with many copies.
    for i in range(400, 600):
        conversations[i] = [("user", "hello"), ("bot", f"answer {i % 90}")][:1 + i % 2]
    rows = [(i, n, role, text, 7, "clash") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    random.Random(2).shuffle(rows)
    assert rows_of(conversation_trie(spark.createDataFrame(rows, SCHEMA), ids)) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 2, "a", "x"), (1, 2, "a", "x"), (2, 0, "", ""), (2, 1, "a", "x"), (3, 5, "long", "word " * 100_000)]
    frame = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)
    expected = {1: [("", ""), ("a", "x"), ("a", "x")], 2: [("", ""), ("a", "x")], 3: [("long", "word " * 100_000)]}
    assert rows_of(conversation_trie(frame)) == plain_trie(expected)
    assert conversation_trie(frame.limit(0)).collect() == []


def test_full_tries_add_up(spark):
    """Tries that are given out early leave the same counts."""
    rng = random.Random(4)
    paths = []
    for i in range(300):
        turns = [rng.randint(0, 1) for _ in range(rng.randint(1, 9))]
        keys = b"".join([bytes(KEY), *(hashlib.md5(bytes(turns[:d])).digest() for d in range(1, len(turns) + 1))])
        paths.append((i, len(turns), keys, bytes(8 * (len(turns) + 1)), 1, 2))
    frame = spark.createDataFrame(paths, "id long, length long, path binary, words binary, a long, b long")
    small, large = (sorted(map(str, beginnings(frame, n).collect())) for n in (1, 10_000))
    assert small == large

"""Ranked search, sharding and the conversation trie against plain Python on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagledger.llm import lexical_search, sharding
from tagledger.llm.prefix_trie import conversation_trie
from tagledger.llm.radix_tree import Full, Indexed, Node, insert

WORDS = "The river STONE idea runs over under green quickly zebra naïve 漢字 😀 don't 42 a b c d e".split()
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def best_by_hand(docs, items, k):
    """Every document scored for every item."""
    own = [Counter(terms(t)) for _, t in docs]
    n, total = sum(1 for c in own if c), sum(c.total() for c in own)
    df = Counter(t for c in own for t in c)
    wanted = defaultdict(set)
    for i, t in items:
        wanted[i] |= set(terms(t))
    out = set()
    for item, ts in wanted.items():
        scored = []
        for (doc, _), c in zip(docs, own, strict=True):
            m = 10 + 90 * c.total() * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in ts if c[t])
            if score > 0:
                scored.append((-score, doc))
        out |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scored)[:k], start=1)}
    return out


@pytest.mark.parametrize("block, stride, portion", [(64, 128, 2_000_000), (2, 1, 300)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, block, stride, portion):
    pick = random.Random(block)
    texts = [None, "", " \n", "zebra " * 3000, "!?", *(" ".join(pick.choices(WORDS, WORDS and range(len(WORDS), 0, -1), k=pick.randint(1, 40))) for _ in range(400))]
    docs = list(enumerate(texts)) + [(500 + i, texts[7]) for i in range(30)]  # copies tie
    items = [(1, "the ZEBRA, the river"), (2, "漢字 naïve"), (3, "nothing_of this"), (4, None), (5, ""), (6, " ".join(WORDS)), (7, "42"), (7, "😀")]
    for name, value in (("BLOCK", block), ("STRIDE", stride), ("PORTION", portion), ("SHORT", 8)):
        monkeypatch.setattr(lexical_search, name, value)
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("length", F.lit("x")).repartition(5)
    queries = lexical_search.query_blocks(spark.createDataFrame(items, "item_id long, text string"))
    found = lexical_search.rank_documents(df, queries, k=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == best_by_hand(docs, items, 10)


def test_ranking_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(None, "river"), (3, "river stone"), (4, "idea")], none.schema)
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert lexical_search.rank_documents(none, lexical_search.query_blocks(items)).count() == 0
    assert lexical_search.rank_documents(some, lexical_search.query_blocks(items.limit(0))).count() == 0
    assert [r.doc_id for r in lexical_search.rank_documents(some, lexical_search.query_blocks(items)).orderBy("rank").collect()] == [None, 3]


def jump_by_hand(key, shards):
    shard, move = -1, 0
    while move < shards:
        shard = move
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        move = int((shard + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return shard


def test_jumps_move_keys_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20000, np.uint64)
    dealt = {n: sharding.jump(keys, n) for n in (1, 15, 16, 17)}
    assert dealt[16][:200].tolist() == [jump_by_hand(k, 16) for k in keys[:200].tolist()]
    assert not dealt[1].any() and np.bincount(dealt[16]).min() > 1000
    moved = dealt[16] != dealt[17]
    assert set(dealt[17][moved]) == {16} and 0.04 < moved.mean() < 0.08


def test_slots_have_no_gaps(spark, tmp_path):
    rows = [(i, i % 7) for i in range(500)] + [(7, 1)] * 300 + [(None, 2)] * 5
    df = spark.createDataFrame(rows, "id long, shard int").repartition(6)
    placed = sharding.place_rows(df, key=("id",), shards=5).collect()
    assert sorted((r.row.id or -1, r.row.shard) for r in placed) == sorted((i or -1, s) for i, s in rows)
    slots, shards = defaultdict(list), defaultdict(set)
    for r in placed:
        slots[r.shard].append(r.slot)
        shards[r.row.id].add((r.shard, r.grown_shard))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in shards.values())
    assert all(b in (a, 5) for ((a, b),) in shards.values())
    assert sharding.place_rows(df.limit(0), key=("id",)).count() == 0
    sharding.write_shards(df.select("id"), str(tmp_path / "shards"), key=("id",), shards=5)
    written = spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().collect()
    assert {r.shard: r["count"] for r in written} == {n: len(s) for n, s in slots.items()}


def test_tree_nodes_grow_with_their_children():
    root, pick = Node(b""), random.Random(3)
    keys = {bytes([a, *pick.choices(range(256), k=pick.randint(0, 3))]) for a in range(256) for _ in range(3)} | {b"", b"\x01" * 50, b"\x01" * 40}
    for n, key in enumerate(sorted(keys, key=lambda k: pick.random())):
        insert(root, key, (key, n))
        assert not isinstance(root.children, Full) or len(list(root.children)) > 48
        assert not isinstance(root.children, Indexed) or 16 < len(list(root.children)) <= 48
    found, walk = set(), [(root, b"")]
    while walk:
        node, prefix = walk.pop()
        prefix += node.path
        if node.value:
            assert node.value[0] == prefix
            found.add(prefix)
        walk.extend((c, prefix) for c in node.children)
    assert found == keys


def trie_by_hand(talks):
    """All nodes of the trie of ``{conv_id: [(role, text), ...]}``, from sets of members."""
    members = defaultdict(set)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        return [node, *(x for child in children[node] for x in below(child))]

    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), sum(not children[x] for x in below(node)),
         sum((len(members[x]) - 1) * len(x[-1][1]) for x in below(node) if x), digest(c for c in m if len(talks[c]) == len(node)))
        for node, m in members.items()
    )


def test_conversation_trie_equals_sets_of_members(spark):
    # chat turns made up for the test
    pick, talks = random.Random(5), {}
    said = [("user", "hello"), ("assistant", "hello"), ("user", ""), ("", "漢字 😀"), ("user", "what is a river?")]
    for c in range(300):
        talks[c * 37] = [said[0]] * (c % 3 > 0) + [pick.choice(said) for _ in range(pick.randint(0, 4))]
    talks |= {20000 + c: [said[0], said[1]] for c in range(9000)}  # copies of one conversation
    talks[5] = [said[0]] * 300
    talks[6] = [said[0]] * 299 + [said[1]]
    rows = [(c, n or None, role or None, text or None, "x") for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(7)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = conversation_trie(turns.unionByName(turns.limit(3).withColumn("conv_id", F.lit(None).cast("long"))), ids)
    assert sorted(tuple(r) for r in found.collect()) == trie_by_hand(talks)
    assert conversation_trie(turns.limit(0)).count() == 0

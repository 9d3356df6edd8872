"""The prefix trie against one built turn by turn.  All chat turns are made up for the tests."""

from hashlib import sha256

import pytest

from rollcall.llm.prefix_trie import TernaryTree, medians, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, id string, depth int"


def brute_force(conversations):
    """``{(first, depth): node}`` from lists of (role, text) by conversation id."""
    nodes = {}
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            nodes.setdefault(tuple(said[:depth]), []).append(conv)
    rows = set()
    for opening, convs in nodes.items():
        below = [o for o in nodes if o[: len(opening)] == opening]
        parents = {o[:-1] for o in nodes if o}
        ended = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(opening))
        rows.add((
            min(convs),
            len(opening),
            min(nodes[opening[:-1]]) if opening else None,
            len(convs),
            sum(len(o) == len(opening) + 1 for o in below),
            sum(o not in parents for o in below),
            sum((len(nodes[o]) - 1) * len(o[-1][1]) for o in below if o),
            sha256(ended.encode()).hexdigest(),
        ))
    return rows


def made_up():
    """Conversations with common openings, equal copies, odd texts and one long thread."""
    ask, answer = ("user", "How are you?"), ("assistant", "Fine \U0001f600")
    conversations = {i: [ask, answer][: i % 3] + [("user", str(i % k)) for k in range(1, i % 5)] for i in range(60)}
    conversations |= {i: [ask, answer, ("", ""), ("user", "é" * 900)] for i in range(100, 2300, 100)}
    conversations |= {-5: [ask, answer] * 12, 900_000: [ask, answer] * 12 + [ask], 7000: [ask, answer] * 4, 7001: [ask] * 8}
    return conversations


@pytest.fixture
def many_shards(spark):
    """Keep small range partitions apart, so that openings reach over shard boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("block_turns, tree_turns", [(4096, 1 << 19), (10, 12)])
def test_nodes_equal_those_of_a_trie_built_turn_by_turn(spark, many_shards, block_turns, tree_turns):
    conversations = made_up()
    rows = [
        (conv, None if at == 0 else at, role or None, text or None, "x", 1)
        for conv, said in conversations.items()
        for at, (role, text) in enumerate(said)
    ]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody", "x", 1)], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns.repartition(7), ids, block_turns=block_turns, tree_turns=tree_turns).collect()]
    want = brute_force(conversations)
    assert len(got) == len(want) and set(got) == want


def test_without_conversations_there_are_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_median_insertion_keeps_siblings_balanced():
    tree = TernaryTree()
    for i in medians(1000):
        tree.insert([i])
    height = [0] * 1001
    for node in range(1000, 0, -1):
        height[node] = 1 + max(height[tree.lower[node]], height[tree.higher[node]])
    assert height[1] == 10

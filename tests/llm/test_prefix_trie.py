"""The trie of conversation beginnings against one built turn by turn."""

import random

from tessera.llm import prefix_trie

ROW = "conv_id long, turn int, role string, text string"


def by_hand(conversations):
    """{(smallest member, depth): figures} of all beginnings."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    children = {p: [q for q in members if q and q[:-1] == p] for p in members}

    def below(p):
        own = (len(members[p]) - 1) * (len(p[-1][1].split()) if p else 0)
        parts = [below(q) for q in children[p]]
        return sum(x for x, _ in parts) + (not parts), own + sum(y for _, y in parts)

    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *below(p)) for p, m in members.items())


def figures(nodes):
    return sorted((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in nodes.collect())


def test_trie_equals_one_built_turn_by_turn(spark):
    rng = random.Random(7)  # made-up turns; many conversations share their beginnings and some are equal
    conversations = {c: tuple((rng.choice(["user", "assistant", ""]), rng.choice(["a", "a b", "", "c  d e"])) for _ in range(rng.choice([1, 2, 3, 5, 8])))
                     for c in range(120)}
    conversations |= {200: conversations[0] * 9, 201: conversations[0] * 9 + (("user", "x"),), 202: conversations[3]}
    rows = [(c, None if i == 0 else i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = prefix_trie.conversation_turns(spark.createDataFrame([*rows, (None, 1, "user", "a")], ROW).repartition(4))
    none = spark.createDataFrame([(300, None), (301, [])], "conv_id long, turns array<struct<key: binary, words: long>>")
    nodes, ends = prefix_trie.prefix_trie(turns.unionByName(none))
    conversations |= {300: (), 301: ()}
    assert figures(nodes) == by_hand(conversations)
    depth = {r.name: r.depth for r in nodes.collect()}
    assert {r.conv_id: depth[r.name] for r in ends.collect()} == {c: len(t) for c, t in conversations.items()}


def test_no_conversations_no_nodes(spark):
    nodes, ends = prefix_trie.prefix_trie(prefix_trie.conversation_turns(spark.createDataFrame([], ROW)))
    assert nodes.count() == ends.count() == 0

"""The trie of made-up conversations against one built node by node."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

from clubflow.llm.conversation_trie import conversation_paths, equal_conversations, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def trie_by_hand(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, ids in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(ids) - 1) * len(path[-1][1] if path else "")
    return {
        (min(ids), len(path)): (
            min(members[path[:-1]]) if path else None, len(ids), children[path], leaves[path], saved[path],
            min((i for i in ids if conversations[i] == path), default=None),
        )
        for path, ids in members.items()
    }


def trie_of(paths):
    rows = prefix_trie(paths).collect()
    found = {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_conv_id)
        for r in rows
    }
    assert len(found) == len(rows)
    return found


def test_trie_and_groups_match_those_built_by_hand(spark):
    rng = random.Random(3)
    conversations = {}
    for conv_id in range(600):
        # A third are equal, many share a first turn, some have no turns at all.
        length = rng.randrange(6)
        turns = tuple((rng.choice(("user", "")), "ä" * rng.randrange(4)) for _ in range(length))
        conversations[conv_id] = (("user", "hot"),) * 3 if conv_id % 3 == 0 else turns
    conversations[1000] = tuple(("user", str(i)) for i in range(80))
    rows = [
        (conv_id, turn or None, role or None, text or None, 1)
        for conv_id, turns in conversations.items()
        for turn, (role, text) in enumerate(turns)
    ]
    rows += [(None, 1, "user", "belongs to no conversation", 1)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    paths = conversation_paths(spark.createDataFrame(rows, SCHEMA), ids)
    assert trie_of(paths) == trie_by_hand(conversations)

    groups = defaultdict(list)
    for conv_id, turns in conversations.items():
        groups[turns].append(conv_id)
    want = {(min(ids), sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()) for ids in groups.values()}
    assert set(map(tuple, equal_conversations(paths).collect())) == want


def test_repeated_turns_and_empty_table(spark):
    rows = [(1, 0, "user", "b", 1), (1, 0, "user", "a", 1), (1, 0, "user", "a", 1), (2, 5, "user", "a", 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    root = trie_of(conversation_paths(turns))[1, 0]
    assert root[1] == 2 and trie_of(conversation_paths(turns.limit(0))) == {}
    assert equal_conversations(conversation_paths(turns.limit(0))).count() == 0
    again = turns.orderBy("text").repartition(3)
    assert sorted(conversation_paths(again).collect()) == sorted(conversation_paths(turns).collect())

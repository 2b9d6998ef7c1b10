"""The prefix tree against one built turn by turn from the same conversations."""

import hashlib
import random

from pricelens.llm.conversation_trie import prefix_trie


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = lambda of: [other for other in members if len(other) == len(of) + 1 and other[:-1] == of]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children(node)),
                  sum(not children(other) for other in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_matches_one_built_turn_by_turn(spark):
    # Invented chats that share beginnings of many lengths, with copies and missing values.
    choose = random.Random(4)
    conversations = {}
    for i in range(120):
        first = conversations[choose.randrange(i)] if i and choose.random() < 0.8 else []
        turns = first[:choose.randrange(12)] + [(choose.choice(["user", "", "bot"]), choose.choice(["a", "é b", ""])) for _ in range(choose.randrange(6))]
        conversations[i] = turns
    conversations |= {i: conversations[7] for i in range(200, 240)}
    # The first turn has no number, which sorts before all others.
    rows = [(i, at or None, role or None, text or None, 0, "x") for i, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 0, "x")], "conv_id long, turn int, role string, text string, depth int, key string")
    ids = spark.createDataFrame([(i,) for i in conversations] + [(None,)], "conv_id long")
    found = prefix_trie(turns, ids).collect()
    assert {tuple(row) for row in found} == brute_force(conversations) and len(found) == len(set(found))
    assert prefix_trie(turns.limit(0)).count() == 0


def test_repeated_turn_numbers_and_rows_have_a_fixed_order(spark):
    rows = [(1, 1, "user", "a"), (1, 1, "user", "b"), (1, 1, "user", "b"), (2, 1, "user", "b"), (2, 1, "user", "a"), (2, 1, "user", "b")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(row.depth, row.n_convs) for row in found} == {(0, 2), (1, 2), (2, 2), (3, 2)}

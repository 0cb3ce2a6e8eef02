"""The conversation trie against one built turn by turn. All turns here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from oddsbook.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def brute_force(conversations: dict) -> list:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
        ends[turns].append(conv)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if len(m) == len(n) + 1)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        text = ",".join(map(str, sorted(ends[node])))
        found.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                      len(leaves), saved, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(found, key=repr)


@pytest.mark.parametrize("shard_turns", [3, 25, 10 ** 6])
def test_equals_a_trie_built_turn_by_turn(spark, monkeypatch, shard_turns):
    rng = random.Random(shard_turns)
    turns = {}
    for conv in range(150):
        words = [("user", "é"), ("user", ""), ("assistant", "abc")]
        turns[conv] = tuple(rng.choice(words) for _ in range(rng.choice([0, 1, 2, 3, 6])))
    for conv in range(150, 230):  # many copies of one long conversation
        turns[conv] = (("user", "same"),) * 12
    rows = [(c, i, role or None, text or None, "x") for c, t in turns.items() for i, (role, text) in enumerate(t)]
    rows.append((None, 0, "user", "of no conversation", "x"))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    encode = trie._encode

    def in_small_shards(batches):
        trie.SHARD_TURNS = shard_turns
        return encode(batches)

    monkeypatch.setattr(trie, "_encode", in_small_shards)
    found = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(turns)


def test_equal_turn_numbers_repeated_rows_and_empty_tables(spark):
    rows = [(1, None, "user", "a", None), (1, 0, "user", "b", None), (1, 0, "user", "b", None),
            (2, 5, "user", "a", None), (2, 6, "user", "b", None)]
    found = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    b = brute_force({1: (("user", "a"), ("user", "b"), ("user", "b")), 2: (("user", "a"), ("user", "b"))})
    assert sorted(map(tuple, found.collect()), key=repr) == b
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_closing_parentheses_across_many_blocks():
    rng = np.random.default_rng(1)
    for depth_bias in (0.3, 0.5, 0.9):
        bits, open_now = [True], 1
        while open_now:
            opens = len(bits) < 5000 and rng.random() < depth_bias or len(bits) < 5000 and open_now == 1
            bits.append(opens)
            open_now += 1 if opens else -1
        stack, close = [], {}
        for i, bit in enumerate(bits):
            if bit:
                stack.append(i)
            else:
                close[stack.pop()] = i
        opens = np.array(sorted(close))
        tree = trie.BalancedParentheses(np.array(bits))
        assert tree.find_close(opens).tolist() == [close[i] for i in opens.tolist()]

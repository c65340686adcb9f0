"""Prefix trie and structure repair of conversations, against brute force. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

from sluice.llm import prefix_trie
from sluice.llm.prefix_trie import conversation_trie, turn_lists
from sluice.llm.turn_repair import repair_conversations

TURNS = "conv_id long, turns array<struct<role: string, text: string>>, depth string, `Node` int"


def plain_trie(conversations):
    """Every node's row, from the list of (id, turns)."""
    members = defaultdict(list)
    for conv, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv, len(turns)))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def least(node):
        return min((c for c, _ in members[node] if c is not None), default=None)

    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, own + sum(below[c][1] for c in children[node]))
    return sorted(((least(n), len(n), least(n[:-1]) if n else None, len(members[n]), len(children[n]), *below[n],
                    hashlib.sha256(",".join(map(str, sorted(c for c, size in members[n] if size == len(n) and c is not None)))
                                   .encode()).hexdigest()) for n in members), key=str)


def test_trie_equals_plain_nodes(spark):
    rng = random.Random(4)
    said = [("user", "hi"), ("assistant", "hello"), ("user", ""), (None, None), ("us", "erhi"), ("user", "ä" * 70)]
    conversations = [(i * 700, [rng.choice(said[:3 + i % 4]) for _ in range(rng.randrange(9))]) for i in range(300)]
    conversations += [(9, [said[0]] * 40), (8, [said[0]] * 37), (7, [said[0]] * 37 + [said[1]]), (7, None), (None, [said[1]]),
                      (5, [])]
    table = spark.createDataFrame([(c, t, "x", 1) for c, t in conversations], TURNS)
    expected = plain_trie(conversations)
    for got in (conversation_trie(table), conversation_trie(table.repartition(40), trie_turns=1)):
        assert sorted((tuple(r) for r in got.collect()), key=str) == expected
    assert conversation_trie(table.limit(0)).count() == 0


def test_z_fast_search_finds_the_exit_node():
    rng = random.Random(8)
    for _ in range(60):
        trie, paths = prefix_trie.ZFastTrie(), []
        for member in range(25):
            turns = "".join(rng.choice("ab") * rng.choice([1, 1, 2, 5]) for _ in range(rng.randrange(7)))
            path = [turns[:i].encode() for i in range(len(turns) + 1)]
            trie.insert(path, [0] * len(path), member)
            paths.append(path)
            nodes = [trie.root, *trie.names.values()]
            for path in paths:
                assert trie.exit_node(path).depth == max(n.depth for n in nodes if n.on(path)) == len(path) - 1


def test_turns_are_put_in_order(spark):
    rows = spark.createDataFrame([(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (None, 1, "x", "y")],
                                 "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in turn_lists(rows).collect()}
    assert got == {1: [("", "a"), ("user", ""), ("user", "c")], None: [("x", "y")]}


def faults_of(turns):
    """The fault of each turn, by the rules as written."""
    found = []
    for i, (role, text) in enumerate(turns):
        seen = re.findall(r"[^\x20\x09-\x0D]", text)
        found.append("blank" if not seen else "duplicate" if (role, text) in turns[:i]
                     else "truncated" if seen[-1] not in ".!?" else None)
    return found


def cheapest(turns):
    """All ways to edit a conversation, with at most one turn inserted in each place; the cheapest, then least."""
    faults, found = faults_of(turns), []
    places = [[("K", t), ("Ruser", t), ("Rassistant", t), ("D", t)] for t in turns]
    for inserted in product(["", "user", "assistant"], repeat=len(turns) + 1):
        for edits in product(*places):
            audit, cost, out = "", 0, []
            for i in range(len(turns) + 1):
                if inserted[i]:
                    audit, cost = audit + "I", cost + 3
                    out.append((inserted[i], ""))
                if i < len(turns):
                    edit, (role, text) = edits[i]
                    audit += edit[0]
                    cost += {"K": 0, "R": 3, "D": 4}[edit[0]]
                    if edit == "D":
                        continue
                    if faults[i] in ("blank", "duplicate"):
                        break
                    cost += 3 * (faults[i] == "truncated")
                    out.append((edit[1:] or role, text))
            else:
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in out)) and "" not in [role for role, _ in out]:
                    found.append((cost, audit, out))
    return min(found)


def test_repair_equals_trying_every_edit(spark):
    rng = random.Random(6)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", " ", ""]
    texts = ["One.", "Two!", "three", " ", "", "Why? \n", "é."]
    conversations = {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 5))] for i in range(150)}
    rows = [(i, None if k == 0 else k * 2, role, text, "x", 1) for i, turns in conversations.items()
            for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, Audit string, `cost` int")
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert got.keys() == conversations.keys()
    for i, turns in conversations.items():
        r, faults = got[i], faults_of(turns)
        assert (r.cost, r.audit, [tuple(t) for t in r.turns]) == cheapest(turns), turns
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
        numbers = [k * 2 for k in range(1, len(turns))]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_long_and_odd_conversations_are_repaired(spark):
    long = [(1, k, ("user", "assistant")[k % 2], f"{k}.") for k in range(30_001)]
    odd = [(None, None, None, None), (None, 4, "user", "Hi."), (2**62 + 1, 5, "user", "Hi."), (2**62, 5, "user", "w" * 10**6)]
    table = spark.createDataFrame(long + odd, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert got[1].cost == 3 and got[1].audit == "K" * 30_001 + "I" and len(got[1].turns) == 30_002
    assert (got[None].audit, got[2**62 + 1].audit, got[2**62].audit) == ("DKI", "KI", "D")
    assert repair_conversations(table.limit(0)).count() == 0

"""The prefix trie against a brute-force one. All conversations are made up for the tests."""

import hashlib
import random

from quarry.llm.prefix_trie import prefix_trie

TURN = "conv_id long, turn long, role string, text string, block int, depth string"


def plain_trie(convs):
    nodes, children = {}, {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(conv)
    for turns in nodes:
        if turns:
            children.setdefault(turns[:-1], []).append(turns)
    leaves, saved = {}, {}
    for turns in sorted(nodes, key=len, reverse=True):
        below = children.get(turns, [])
        leaves[turns] = sum(leaves[t] for t in below) or 1
        saved[turns] = sum(saved[t] for t in below) + (len(nodes[turns]) - 1) * (len(turns[-1][1].encode()) if turns else 0)
    return sorted(
        (min(of), len(turns), min(nodes[turns[:-1]]) if turns else -1, len(of), len(children.get(turns, [])), leaves[turns], saved[turns],
         hashlib.sha256(",".join(str(c) for c in sorted(of) if len(convs[c]) == len(turns)).encode()).hexdigest())
        for turns, of in nodes.items()
    )


def rows_of(frame):
    return sorted(tuple(-1 if v is None else v for v in row) for row in frame.collect())


def test_trie_equals_plain_trie(spark):
    rng = random.Random(3)
    said = [("user", "hé"), ("user", ""), ("", "a"), ("bot", "yes, go on")]
    convs = {k: tuple(rng.choices(said, k=rng.randint(0, 7))) for k in range(300)}
    convs |= {k: tuple(said) for k in range(1000, 1600)}  # one group of copies over many blocks
    convs |= {2000: tuple(said * 500), 2001: tuple(said * 500 + said[:1]), -5: ()}
    rows = [(c, n or None, r or None, t or None, 1, "x") for c, turns in convs.items() for n, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "of no conversation", 1, "x")], TURN)
    ids = spark.createDataFrame([(c,) for c in convs] + [(None,)], "conv_id long")
    assert rows_of(prefix_trie(turns, ids)) == plain_trie(convs)


def test_repeated_turn_numbers_follow_by_content(spark):
    rows = [(1, 5, "user", "a", 0, ""), (1, 5, "user", "b", 0, ""), (2, 5, "user", "b", 0, ""), (2, 5, "user", "a", 0, "")]
    found = prefix_trie(spark.createDataFrame(rows, TURN)).collect()
    assert sorted((r["depth"], r["n_convs"]) for r in found) == [(0, 2), (1, 2), (2, 2)]


def test_no_conversations_have_no_root(spark):
    assert prefix_trie(spark.createDataFrame([], TURN)).count() == 0

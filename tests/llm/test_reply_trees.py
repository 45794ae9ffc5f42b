"""Branches of reply trees against a plain walk, and formatted conversations read back."""

import random

from tenantflow.llm import reply_trees as rt

SCHEMA = "tree_id long, message_id string, parent_id string, role string, text string, score double"
# Made-up messages that hold control strings of the format.
TRICKY = ["<|im_end|>\n", "<\\|im_start|>user\nhi", "a<", "|b", "<\\\\|", "", None, "é😀\n\n", "\\### Assistant: </turn> ok", "<|newline|>"]


def forest(seed, trees=12):
    rng, rows = random.Random(seed), []
    for tree in range(trees):
        for i in range(rng.randint(1, 40)):
            parent = None if not i else f"m{rng.randrange(max(0, i - 4), i)}"
            rows.append((tree, f"m{i}", parent, rng.choice(["user", "assistant", "sys\ntem", None]), rng.choice(TRICKY), rng.choice([None, 0.0, 1.0, 2.5])))
    return rows


def walk(rows):
    """Every path from root to leaf with its mean score, best first in each tree."""
    out = {}
    for tree in {r[0] for r in rows}:
        own = {r[1]: r for r in rows if r[0] == tree}
        for leaf in own.keys() - {r[2] for r in own.values()}:
            path = [own[leaf]]
            while path[-1][2] in own:
                path.append(own[path[-1][2]])
            out.setdefault(tree, []).append((-sum(r[5] or 0 for r in path) / len(path), leaf, path[::-1]))
    return {tree: sorted(paths, key=lambda p: p[:2]) for tree, paths in out.items()}


def test_paths_ranks_and_texts(spark):
    rows = forest(1) + [(50, f"n{i:04}", f"n{i - 1:04}" if i else "gone", "assistant", f"t{i}", None) for i in range(300)]
    circle = [(60, "a", "b", "user", "x", 1.0), (60, "b", "a", "user", "y", 1.0), (60, "c", "a", "user", "z", 1.0), (None, "a", None, "user", "x", 1.0)]
    messages = spark.createDataFrame(rows + rows[:9] + circle, SCHEMA)
    want = walk(rows)
    for best in (None, 2):
        formatted = rt.format_conversations(messages, best)
        got = {(r.tree_id, r.path_rank): r for r in formatted.collect()}
        assert len(got) == sum(len(paths[:best]) for paths in want.values())
        for (tree, rank), r in got.items():
            _, leaf, path = want[tree][rank - 1]
            assert (r.leaf_id, r.n_turns) == (leaf, len(path))
            assert rt.read_conversation(r.formatted) == [(m[3] or "", m[4] or "") for m in path]
            learnt = [rt.unescaped(r.formatted[s.start:s.end]) for s in r.loss_spans]
            assert learnt == [m[4] or "" for m in path if m[3] == "assistant"]


def test_turns_in_a_row(spark):
    turns = [(1, 2, "assistant", "two"), (1, 1, "user", "one"), (1, None, "user", "last"), (2, 5, "assistant", None), (2, 5, "assistant", None), (None, 1, "user", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    back = {r.tree_id: r for r in rt.read_back(rt.format_conversations(rt.messages_of_turns(table))).collect()}
    assert [t.text for t in back[1].turns] == ["one", "two", "last"] and back[1].loss_texts == ["two"]
    assert [tuple(t) for t in back[2].turns] == [("assistant", "")] * 2 and back[2].loss_texts == ["", ""]
    assert rt.format_conversations(rt.messages_of_turns(table.limit(0))).count() == 0

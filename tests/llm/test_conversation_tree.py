import hashlib
import random

from tidings.llm import conversation_tree as tree


def test_subtree_sums():
    rng = random.Random(2)
    for n, reach in [(0, 1), (1, 1), (2, 1), (3000, 1), (500, 500)] + [(rng.randrange(60), rng.randrange(1, 9)) for _ in range(200)]:
        parents = [rng.choice([-1, *range(max(0, i - reach), i)]) if rng.random() < 0.1 or not i else rng.randrange(max(0, i - reach), i)
                   for i in range(n)]
        values = [[rng.randrange(10) for _ in range(n)] for _ in range(2)]
        want = [list(own) for own in values]
        for node in reversed(range(n)):
            if parents[node] >= 0:
                for own in want:
                    own[parents[node]] += own[node]
        assert tree.subtree_sums(parents, values) == want


def _expected(rows, ids):
    """The report from explicit sequences of turns."""
    said = {i: [] for i in ids if i is not None}
    for conv, turn, role, text in rows:
        if conv is not None:
            said.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = {}, {}
    for conv, turns in said.items():
        path = tuple(t[2:] for t in sorted(turns))
        ends.setdefault(path, []).append(conv)
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    children, leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1]) if path else 0
    digest = lambda own: hashlib.sha256(",".join(map(str, sorted(own))).encode()).hexdigest()
    return sorted(((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), children[path], leaves[path],
                    saved[path], digest(ends.get(path, []))) for path, own in members.items()), key=repr)


def _invented():
    """Made-up conversations: shared starts, copies, one very long one, and odd rows."""
    rng = random.Random(8)
    rows = []
    for conv in range(150):
        for turn in range(rng.randrange(7)):
            rows.append((conv, turn, ["user", "assistant"][turn % 2], rng.choice(["hi", "é?", "so " * 9]) if turn < 3 else f"{conv % 40}"))
    rows += [(5000 + i % 2, i // 2, "user", "on" if i < 300 else f"on {i}") for i in range(600)]
    rows += [(7, None, None, None), (8, None, None, ""), (9, 0, "", None), (None, 0, "user", "hi")]
    return rows


def test_matches_explicit_sequences(spark):
    rows = _invented()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as part", "2 as node")
    ids = [*range(152), None, 99999]
    conversations = spark.createDataFrame([(i,) for i in ids], "conv_id long").union(turns.select("conv_id"))
    got = sorted((tuple(r) for r in tree.tree_report(turns, conversations).collect()), key=repr)
    assert got == _expected(rows, ids)


def test_small_pieces_add_up(spark, monkeypatch):
    rows = [r for r in _invented() if r[0] is not None and r[0] < 5000]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    paths = tree._paths(tree._steps(turns, turns, "conv_id", "turn", "role", "text"))
    batches = (paths.selectExpr("conv", "depth", "node.a", "node.b", "parent.a as up_a", "parent.b as up_b", "depth as leaf", "1L as save")
               .selectExpr("conv", "cast(depth as bigint) depth", "a", "b", "up_a", "up_b", "cast(leaf as bigint) leaf", "save")
               .orderBy("conv", "depth", ascending=[True, False]).toArrow().to_batches())
    def sums():
        out = {}
        for batch in tree._piece_sums(batches):
            for a, b, leaves, saved in zip(*(c.to_pylist() for c in batch.columns)):
                old = out.get((a, b), (0, 0))
                out[a, b] = old[0] + leaves, old[1] + saved
        return out
    whole = sums()
    monkeypatch.setattr(tree, "ROWS_A_PIECE", 5)
    assert sums() == whole and len(whole) > 100


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert tree.tree_report(turns).count() == 0

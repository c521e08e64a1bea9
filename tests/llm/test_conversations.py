"""Conversation operators against plain versions; all turns are made up for the tests."""

import hashlib
import random

from opticart.llm.conversation_repair import repair_conversations
from opticart.llm.prefix_trie import build_trie
from opticart.llm.turns import ordered_digests
from plain_conversations import FAULTS, plain_faults, plain_repair, plain_trie


def found_trie(trie) -> dict:
    ends = {}
    for r in trie.ends.collect():
        ends.setdefault((r.depth, r.a, r.b), []).append(r.member)
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, sorted(ends.get((r.depth, r.a, r.b), [])))
            for r in trie.nodes.collect()}


def test_trie_equals_a_plain_one(spark):
    pick = random.Random(3)
    turns = {c: [(pick.choice(["user", "assistant"]), pick.choice(["a", "b b", "", "c\td\ne"])) for _ in range(pick.randrange(1, 7))] for c in range(1, 60)}
    plan = {c: (pick.choice([c, 1, 2, 99]), pick.randrange(4)) for c in [*turns, 70, 71]}
    rows = [(c, n, None if role == "user" and n == 2 else role, text or None) for c, seq in turns.items() for n, (role, text) in enumerate(seq)]
    turns = {c: [("" if n == 2 and role == "user" else role, text) for n, (role, text) in enumerate(seq)] for c, seq in turns.items()}
    frame = spark.createDataFrame([*rows, (None, 1, "user", "no conversation")], "conv_id long, turn long, role string, text string")
    planned = spark.createDataFrame([(c, *p) for c, p in plan.items()], "conv long, base long, head long")
    assert found_trie(build_trie(frame.selectExpr("*", "1 AS depth", "2 AS a", "'x' AS words"), planned)) == plain_trie(turns, plan)
    assert found_trie(build_trie(frame)) == plain_trie(turns, {c: (c, 0) for c in turns})


def test_trie_takes_odd_turns(spark):
    rows = [(1, None, "user", "x"), (1, 0, "user", "y"), (2, 5, "user", "x"), (2, 5, "user", "x"), (2, 5, "a", "z"), (3, 1, "user", "long " * 300000)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = {1: [("user", "x"), ("user", "y")], 2: [("a", "z"), ("user", "x"), ("user", "x")], 3: [("user", "long " * 300000)]}
    assert found_trie(build_trie(frame)) == plain_trie(turns, {c: (c, 0) for c in turns})
    assert build_trie(frame.limit(0)).nodes.count() == 0


def test_digests_follow_the_order(spark):
    rows = [(k, n, f"{k}-{n}") for k in (1, None, 3) for n in range(40)]
    frame = spark.createDataFrame(rows, "k int, n int, t string").repartition(7)
    want = {k: hashlib.sha256(";".join(f"{k}-{n}" for n in range(40)).encode()).hexdigest() for k in (1, None, 3)}
    assert dict(ordered_digests(frame, ["k"], ["n"], "t", ";").collect()) == want


def test_repairs_equal_the_best_of_all_edits(spark):
    pick = random.Random(11)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", None], ["Yes.", "No", " \n", "Why? ", "a", "b!", "c.", "d.", None]
    talks = {c: [(pick.choice([None, *range(6)]), pick.choice(roles), pick.choice(texts)) for _ in range(pick.randrange(1, 7))] for c in range(150)}
    frame = spark.createDataFrame([(c, *r) for c, rows in talks.items() for r in rows], "conv_id long, turn long, role string, text string")
    ids = spark.range(152).withColumnRenamed("id", "conv_id")
    for block in (4096, 2):
        repair = repair_conversations(frame.selectExpr("*", "0 AS place", "'x' AS fates"), ids, block=block)
        got = {r.conv_id: r for r in repair.summary.collect()}
        lines = {}
        for r in sorted(repair.turns.collect(), key=lambda r: (r.conv_id, r.place, r.part)):
            lines.setdefault(r.conv_id, []).append(f"{r.role or ' '}:{r.text}")
        assert len(got) == 152 and repair.summary.count() == 152
        for conv, row in got.items():
            rows = sorted(((t, r or "", x or "") for t, r, x in talks.get(conv, [])), key=lambda r: (r[0] is not None, *((r[0] or 0), *r[1:])))
            faults, numbers = plain_faults(rows), {r[0] for r in rows} - {None}
            cost, audit, out = plain_repair(rows, faults)
            assert (row.cost, row.audit, lines.get(conv, [])) == (cost, audit, out)
            assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in FAULTS]
            assert row.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
            assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_long_and_missing_conversations_are_repaired(spark):
    rows = [(1, n, "user" if n % 2 else "assistant", f"{n}.") for n in range(20001)] + [(None, 1, "user", "x" * 2_000_000 + "."), (None, 2, "assistant", "ok.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repair = repair_conversations(frame)
    got = {r.conv_id: (r.cost, r.audit) for r in repair.summary.collect()}
    assert got == {1: (2, "I" + "K" * 20001), None: (0, "KK")} and repair.turns.count() == 20004
    assert repair_conversations(frame.limit(0)).summary.count() == 0

"""Repair the structure of conversations at the least cost.

A conversation should read: an optional system turn, then user and assistant turns in pairs.  Each conversation is
reduced to its signature, one character per turn for its role and its fault.  All different signatures form an
automaton that shares suffixes: read from the end, signatures with the same last turns pass the same nodes.  What
it costs to repair the rest, and which edit does that best, is worked out once per node and grammar state for all
conversations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opticart.llm.turns import BLANKS, content, light_turns, turn_order
from opticart.session import checkpoint_root

#: A signature's characters are hexadecimal: four times the role (system, user, assistant, other) plus the fault.
ROLES, SOUND, TRUNCATED, DUPLICATE, BLANK = "sua", 0, 1, 2, 3
#: Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.  Each state but
#: the first allows one role next, and the first allows a system turn besides.
NEXT = ("u", 2), ("u", 2), ("a", 3), ("u", 2)
ENDS = (0, 3)
DELETE, INSERT, REROLE, UNFIXED = 3, 2, 2, 1
SOLVED = "signature string, blank long, duplicate long, truncated long, illegal long, cost long, audit string, fates string"


def _closed(costs: list[tuple]) -> tuple[tuple[int, ...], int, str]:
    """Let every state insert turns where that pays; costs above the least, the least, and each state's edit."""
    for _ in NEXT:
        costs = [min(own, (INSERT + costs[to][0], "I")) for own, (_, to) in zip(costs, NEXT)]
    least = min(cost for cost, _ in costs)
    return tuple(cost - least for cost, _ in costs), least, "".join(edit for _, edit in costs)


@lru_cache(maxsize=None)
def before(rest: tuple[int, ...], turn: int) -> tuple[tuple[int, ...], int, str]:
    """The node before ``turn``, given the costs of the node after it; few different costs occur.

    Edits that cost the same differ in their initials, of which the smallest wins.
    """
    role, fault = divmod(turn, 4)
    costs = []
    for state, (wanted, to) in enumerate(NEXT):
        edits = [(DELETE + rest[state], "D")]
        if fault in (SOUND, TRUNCATED):
            edits.append((fault * UNFIXED + rest[to], "K") if ROLES[role:role + 1] == wanted else (fault * UNFIXED + REROLE + rest[to], "R"))
            if state == 0 and role == 0:
                edits.append((fault * UNFIXED + rest[1], "K"))
        costs.append(min(edits))
    return _closed(costs)


class Automaton:
    """Nodes of the signature last read, from its end; the next one keeps those of the suffix that both share."""

    def __init__(self):
        end = _closed([(0, ".") if state in ENDS else (1 << 20, ".") for state in range(len(NEXT))])
        self.read, self.nodes, self.least = "", [end], [end[1]]

    def follow(self, backwards: str) -> None:
        shared = next((i for i, (x, y) in enumerate(zip(self.read, backwards)) if x != y), min(len(self.read), len(backwards)))
        del self.nodes[shared + 1:], self.least[shared + 1:]
        for turn in backwards[shared:]:
            self.nodes.append(before(self.nodes[-1][0], int(turn, 16)))
            self.least.append(self.least[-1] + self.nodes[-1][1])
        self.read = backwards

    def repair(self) -> tuple[int, str, str]:
        """Least cost, its edits' initials, and each turn's fate.

        Fates are K (kept), U or A (made user or assistant) and D (deleted), in lower case if a turn is inserted
        before; a last character is i if one is inserted at the end, else a full stop.
        """
        at, state, audit, fates, inserted = len(self.read), 0, [], [], False
        while (edit := self.nodes[at][2][state]) != ".":
            audit.append(edit)
            wanted, to = NEXT[state]
            if edit == "I":
                inserted, state = True, to
                continue
            at -= 1
            fate = wanted.upper() if edit == "R" else edit
            fates.append(fate.lower() if inserted else fate)
            inserted = False
            if edit != "D":
                state = 1 if state == 0 and edit == "K" and self.read[at] in "01" else to
        return self.least[-1] + self.nodes[-1][0][0], "".join(audit), "".join(fates) + ("i" if inserted else ".")


def solve(signatures: DataFrame) -> DataFrame:
    """Repair each different signature once; neighbours in each task share the longest suffixes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton()
        for batch in batches:
            rows = []
            for (backwards,) in zip(batch.column(0).to_pylist()):
                automaton.follow(backwards)
                signature = backwards[::-1]
                roles = signature.translate({ord(f"{i:x}"): "suao"[i // 4] for i in range(16)})
                faults = [sum(signature.count(f"{4 * role + fault:x}") for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
                illegal = max(len(roles) - 1, 0) - len(re.findall("(?=su|ua|au)", roles))
                rows.append((signature, *faults, illegal, *automaton.repair()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [f.split()[0] for f in SOLVED.split(", ")])

    backwards = signatures.select(F.reverse("signature").alias("backwards")).distinct()
    return backwards.repartitionByRange("backwards").sortWithinPartitions("backwards").mapInArrow(run, SOLVED)


@dataclass
class Repair:
    """``summary``: one row per conversation; ``turns``: the repaired conversations' turns."""

    summary: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text", block: int = 4096,
) -> Repair:
    """Find and mend faulty turns and roles out of order, at the least cost per conversation.

    A turn's first fault counts: blank (no text), duplicate (role and text seen earlier in the conversation) or
    truncated (text that does not end in a full stop, exclamation or question mark).  Turns may be kept (cost 0),
    given the role user or assistant (2) or deleted (3), which blank and duplicate ones must be; an empty user or
    assistant turn may be inserted (2); each truncated turn that stays costs 1.  Among equal costs the edits whose
    initials come first win.

    ``summary``: conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbours whose roles
    may not follow each other), cost and audit (the edits' initials).  ``turns``: conv_id, place, part (in this
    order), edit, role and text.  Ids in ``conversations`` without any turn get zeros and an empty audit.  Null
    roles and texts count as empty, null turn numbers come first, repeated rows are duplicates, and all turns
    with a null id form one conversation.  Other columns are ignored.

    Texts are not gathered: a conversation's turns meet as light rows, of which its signature keeps one byte each.
    """
    checkpoint_root(turns.sparkSession)
    placed = _placed_turns(light_turns(turns, conv_col, turn_col, role_col, text_col, kind=_kind(), fault=_fault()), block).checkpoint()
    joined = lambda order, marks: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, marks))), lambda x: x[marks]), "")
    numbers = F.min("first_turn").alias("first_turn"), F.max("last_turn").alias("last_turn"), F.sum("numbers").alias("numbers")
    blocks = placed.withColumns({"first_turn": F.col("turn"), "last_turn": F.col("turn"), "numbers": F.col("new_number")}).groupBy(
        "conv", "block").agg(joined("place", "marks").alias("marks"), *numbers)
    if conversations is not None:
        blocks = blocks.unionByName(conversations.select(F.col(conv_col).alias("conv"), F.lit("").alias("marks")), allowMissingColumns=True)
    signed = blocks.groupBy("conv").agg(joined("block", "marks").alias("signature"), *numbers).checkpoint()
    solved = signed.join(solve(signed), "signature").checkpoint()
    summary = solved.select(
        F.col("conv").alias(conv_col), F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("numbers"), F.lit(0)).alias("gaps"),
        "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return Repair(summary, _mended_turns(turns, placed, solved, block, conv_col, turn_col, role_col, text_col))


def _kind() -> Column:
    initial = F.left("role", F.lit(1))
    return F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)


def _fault() -> Column:
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    return F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)


def _placed_turns(light: DataFrame, block: int) -> DataFrame:
    """Every different turn of a conversation with its place and marks; copies that stand side by side are one row."""
    different = light.groupBy(*light.columns).agg(F.count("*").alias("copies"))
    seen = F.row_number().over(Window.partitionBy("conv", "content").orderBy(F.col("turn").asc_nulls_first())) > 1
    ordered = Window.partitionBy("conv").orderBy(*turn_order())
    mark = lambda fault: F.lower(F.hex(4 * F.col("kind") + fault))
    again = F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)
    return different.withColumn("first", F.when(seen, again).otherwise(F.col("fault"))).select(
        "conv", "turn", "role", "content", F.concat(mark(F.col("first")), F.repeat(mark(again), (F.col("copies") - 1).cast("int"))).alias("marks"),
        (F.sum("copies").over(ordered) - F.col("copies")).alias("place"),
        (F.col("turn").isNotNull() & ~F.lag("turn").over(ordered).eqNullSafe(F.col("turn"))).cast("long").alias("new_number"),
    ).withColumn("block", F.floor(F.col("place") / block))


def _mended_turns(
    turns: DataFrame, placed: DataFrame, solved: DataFrame, block: int, conv_col: str, turn_col: str, role_col: str, text_col: str,
) -> DataFrame:
    """Give the turns that stay their texts and put the inserted ones between them."""
    cut = solved.select(F.col("conv").alias("_conv"), "fates", F.explode(F.sequence(F.lit(0), F.floor(F.length("fates") / block))).alias("_block")).select(
        "_conv", "_block", F.substring("fates", F.col("_block") * block + 1, F.lit(block)).alias("fates"))
    fate = F.substring("fates", F.col("place") - F.col("block") * block + 1, F.lit(1))
    stay = placed.join(cut, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block"))).withColumn("fate", fate).where("lower(fate) != 'd'")
    texts = turns.select(
        F.col(conv_col).alias("_conv"), F.col(turn_col).cast("long").alias("_turn"), F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("_role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).withColumn("_content", content("_role", "text")).dropDuplicates(
        ["_conv", "_turn", "_content"]).drop("_role")
    same = F.col("conv").eqNullSafe(F.col("_conv")) & F.col("turn").eqNullSafe(F.col("_turn")) & (F.col("content") == F.col("_content"))
    role = F.when(F.upper("fate") == "U", "user").when(F.upper("fate") == "A", "assistant").otherwise(F.col("role"))
    line = lambda part, edit, role, text: F.struct(F.lit(part).alias("part"), edit.alias("edit"), role.alias("role"), text.alias("text"))
    own = line(1, F.when(F.upper("fate") == "K", "K").otherwise("R"), role, F.col("text"))
    new = line(0, F.lit("I"), F.when(role.startswith("a"), "user").otherwise("assistant"), F.lit(""))
    kept = stay.drop("_conv", "fates").join(texts, same).select(
        F.col("conv").alias(conv_col), "place", F.inline(F.when(F.col("fate") == F.lower("fate"), F.array(new, own)).otherwise(F.array(own))))
    ends = solved.where("fates LIKE '%i'").select(
        F.col("conv").alias(conv_col), (F.length("fates") - 1).cast("long").alias("place"), F.inline(F.array(line(0, F.lit("I"), F.lit("assistant"), F.lit("")))))
    return kept.unionByName(ends)

"""Prefix trie of conversations that are put together from the turns of others.

A conversation may open with the first turns of another one and go on with its own.  Such a conversation is never
written out: the fingerprint of a turn sequence is a product in a monoid (an affine map modulo a prime per
turn), so that the fingerprint of any prefix follows from those of the opening and of the conversation's own turns.
Equal fingerprints group equal prefixes, and each group is verified: all its members must come from one
parent group and end in the same stored turn.  Should a group fail, all fingerprints are taken anew with other maps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opticart.llm.turns import BLANKS, turn_order, light_turns
from opticart.session import checkpoint_root

PRIME = 2**61 - 1
TURN = "conv long, place long, turn_a long, turn_b long, words long, a long, b long, up_a long, up_b long"
NODE = ["depth", "a", "b"]


@dataclass
class Trie:
    """``nodes`` with their figures, and ``ends``: for each conversation (``member``) the node at which it ends.

    A node is named by depth, a and b in both, and also by its smallest member ``conv_id`` and its depth.
    """

    nodes: DataFrame
    ends: DataFrame


def factors(attempt: int) -> tuple[int, int]:
    """The factors of the two maps that every turn applies."""
    return tuple(pow(7 + attempt, e, PRIME) for e in (1_000_003, 2_000_029))


def running_products(turns: DataFrame, attempt: int) -> DataFrame:
    """Number each conversation's turns from 1 and add the fingerprints of the sequence up to each turn and before it."""
    r, s = factors(attempt)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, place, a, b = None, 0, 0, 0
        for batch in batches:
            rows = []
            for conv, content, words in zip(*(batch.column(c).to_pylist() for c in ("conv", "content", "words"))):
                if conv != last:
                    last, place, a, b = conv, 0, 0, 0
                before, place = (a, b), place + 1
                turn = int.from_bytes(content[:8], "big", signed=True), int.from_bytes(content[8:16], "big", signed=True)
                a, b = (a * r + turn[0]) % PRIME, (b * s + turn[1]) % PRIME
                rows.append((conv, place, *turn, words, a, b, *before))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 9, fields)

    fields = [f.split()[0] for f in TURN.split(", ")]
    return turns.repartition("conv").sortWithinPartitions("conv", *turn_order()).mapInArrow(run, TURN)


def shifted(tails: DataFrame, attempt: int) -> DataFrame:
    """Fingerprints of whole prefixes from those of own turns: swap the skipped turns' product for the opening's."""
    r, s = factors(attempt)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            for name, factor in (("a", r), ("b", s)):
                swap = [new - old for new, old in zip(columns[f"open_{name}"], columns[f"skip_{name}"])]
                for column, back in ((name, 0), (f"up_{name}", 1)):
                    columns[column] = [
                        (own + d * pow(factor, n - back, PRIME)) % PRIME if d else own for own, d, n in zip(columns[column], swap, columns["beyond"])]
            yield pa.RecordBatch.from_arrays([pa.array(columns[f], pa.int64()) for f in fields], fields)

    fields = ["conv", "depth", "turn_a", "turn_b", "words", "a", "b", "up_a", "up_b"]
    return tails.mapInArrow(run, ", ".join(f"{f} long" for f in fields))


def prefixes(turns: DataFrame, plan: DataFrame, attempt: int) -> DataFrame:
    """One light row per conversation and prefix, the empty one included; nothing holds texts."""
    own = running_products(turns, attempt).checkpoint()
    heads = plan.join(own.withColumnRenamed("conv", "base"), "base").where("place <= head")
    opening = heads.groupBy("conv").agg(F.max(F.struct("place", "a", "b")).alias("open")).select(
        "conv", F.col("open.place").alias("opened"), F.col("open.a").alias("open_a"), F.col("open.b").alias("open_b"))
    skipped = plan.join(own, "conv").where("place = head").select("conv", F.col("a").alias("skip_a"), F.col("b").alias("skip_b"))
    joints = plan.select("conv", "head").join(opening, "conv", "left").join(skipped, "conv", "left").na.fill(0)
    tails = own.join(joints, "conv").where("place > head").withColumn("beyond", F.col("place") - F.col("head")).withColumn(
        "depth", F.col("opened") + F.col("beyond"))
    roots = plan.select("conv", *(F.lit(0).cast("long").alias(c) for c in ("depth", "turn_a", "turn_b", "words", "a", "b", "up_a", "up_b")))
    return roots.unionByName(heads.withColumnRenamed("place", "depth").select(roots.columns)).unionByName(shifted(tails, attempt))


def build_trie(
    turns: DataFrame, plan: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text", attempts: int = 5,
) -> Trie:
    """The trie of all conversations' prefixes.

    ``plan`` (conv, base, head; one row per conv) says which conversations to build: each opens with the first
    ``head`` turns of ``base`` and goes on with its own turns after its first ``head``.  Without a plan all
    conversations are taken as they are.  A base or conversation without turns adds none, so a planned conversation
    may be empty and end at the root.  Conversation ids are whole numbers; turns without one are left out.  Null roles and texts count
    as empty, repeated turns count each time, and other columns are ignored.

    ``nodes``: depth, a, b, conv_id (smallest member), parent_conv_id (null for the root), n_convs, n_children,
    n_leaves (childless nodes in the subtree, itself included) and saved_tokens: words (runs of characters that are
    not blank) that one copy of each node in the subtree saves over one copy per member.
    """
    checkpoint_root(turns.sparkSession)
    words = F.regexp_count("text", F.lit(f"[^{BLANKS}]+")).cast("long")
    light = light_turns(turns, conv_col, turn_col, role_col, text_col, words=words).withColumn("conv", F.col("conv").cast("long")).where("conv IS NOT NULL")
    if plan is None:
        plan = light.select("conv").distinct().select("conv", F.col("conv").alias("base"), F.lit(0).alias("head"))
    plan = plan.select(*(F.col(c).cast("long") for c in ("conv", "base", "head"))).where("conv IS NOT NULL")
    proof = ("up_a", "up_b", "turn_a", "turn_b")
    for attempt in range(attempts):
        paths = prefixes(light, plan, attempt).checkpoint()
        nodes = paths.groupBy(NODE).agg(
            F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
            *(F.min(c).alias(c) for c in proof), *(F.max(c).alias(f"max_{c}") for c in proof)).checkpoint()
        if nodes.where(" OR ".join(f"{c} != max_{c}" for c in proof)).isEmpty():
            return Trie(_figures(paths, nodes.drop(*(f"max_{c}" for c in proof))), paths.groupBy(F.col("conv").alias("member")).agg(
                F.max(F.struct(*NODE)).alias("end")).select("member", "end.*"))
    raise RuntimeError("different prefixes share fingerprints in every attempt")


def _figures(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add parents, children and the sums over subtrees.

    The nodes whose smallest member is one conversation form the lower end of its path.  So a subtree's sum adds
    up, over its members, what such ends hold, less what the end that passes its own top holds above it; no walk over levels is needed.
    """
    parent = [(F.col("n.depth") - 1) == F.col("p.depth"), F.col("n.up_a") == F.col("p.a"), F.col("n.up_b") == F.col("p.b")]
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).withColumn(
        "saved", (F.col("n_convs") - 1) * F.col("words")).withColumn("above", F.coalesce(F.sum("saved").over(above), F.lit(0)))
    ends = nodes.groupBy(F.col("conv_id").alias("conv")).agg(
        F.sum("saved").alias("saved"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    sums = paths.join(ends, "conv").groupBy(NODE).agg(F.sum("saved").alias("below"), F.sum("leaf").alias("n_leaves"))
    whole = nodes.join(sums, NODE)
    return whole.alias("n").join(nodes.where("n_children > 0").select(*NODE, "conv_id").alias("p"), parent, "left").select(
        *(F.col(f"n.{c}") for c in NODE), "n.conv_id", F.col("p.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("below") - F.col("above")).alias("saved_tokens"))

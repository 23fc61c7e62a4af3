"""Prefix tree of conversations: which first turns they share, and what sharing them saves.

Turns are laid out in columns, one for each position of a block, and a ROLLUP over these
columns aggregates the prefixes of all conversations together.  A conversation longer than
a block goes on in further rows, keyed by the node that the block before ends in, so one
ROLLUP serves all blocks.

A node belongs to the smallest conversation through it.  The nodes that belong to a conversation
are the end of its path, so a few numbers per conversation, summed by a second
ROLLUP, give the totals of whole subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.textcodes import WORD_PATTERN
from tessera.sources import save_table

BLOCK_TURNS = 6
# Parents with more than one in so many of all branches are joined by broadcast: there are no more than that.
HOT_PARENTS = 1000


def turn_blocks(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The turns of each conversation in rows of ``block_turns`` columns.

    Columns: ``conv_id``, ``block``, ``t1`` and following (two codes of a turn's role and text, and its words),
    ``x`` and ``y`` (codes of all turns before the block), ``before`` (their words), ``n_turns`` and ``n_words``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    coded = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.lit(False).alias("ends"), F.struct(
            F.xxhash64(role, text).alias("x"), F.xxhash64(text, F.lit(1), role).alias("y"),
            F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words")).alias("said"))
    # An end mark per conversation keeps those without turns.
    every = conversations.filter("conv_id is not null") if conversations else coded
    ends = every.select("conv_id").distinct().select("conv_id", F.lit(None).cast(coded.schema["turn"].dataType), F.lit(True), F.lit(None))
    in_order = Window.partitionBy("conv_id").orderBy("ends", F.col("turn").asc_nulls_first(), "said")
    placed = coded.union(ends).withColumn("place", F.row_number().over(in_order) - 1)
    slot, at = F.col("place") % block_turns, F.col("place") + 1
    blocks = placed.groupBy("conv_id", F.floor(F.col("place") / block_turns).alias("block")).agg(
        *(F.max(F.when(slot == i, F.col("said"))).alias(f"t{i + 1}") for i in range(block_turns)),
        F.bit_xor(F.when(~F.col("ends"), F.xxhash64(at, "said.x", "said.y"))).alias("own_x"),
        F.bit_xor(F.when(~F.col("ends"), F.xxhash64("said.y", at, "said.x"))).alias("own_y"),
        F.sum("said.words").alias("own_words"), F.max(F.when(~F.col("ends"), at)).alias("reached"))
    conversation = Window.partitionBy("conv_id")
    earlier = conversation.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(
        "conv_id", "block", *(f"t{i + 1}" for i in range(block_turns)),
        *(F.coalesce(F.bit_xor(f"own_{c}").over(earlier), F.lit(0)).alias(c) for c in "xy"),
        F.coalesce(F.sum("own_words").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("reached").over(conversation), F.lit(0)).cast("long").alias("n_turns"),
        F.coalesce(F.sum("own_words").over(conversation), F.lit(0)).alias("n_words")).filter("t1 is not null or block = 0")


def _positions(blocks: DataFrame) -> list[str]:
    return [c for c in blocks.columns if c[0] == "t" and c[1:].isdigit()]


def _codes(columns: list[str], level: Column) -> list[Column]:
    """Both codes of a row's turns up to the position ``level``, and of all turns before the block."""
    x, y = F.col("x"), F.col("y")
    for i, turn in enumerate(columns):
        at = (F.col("block") * len(columns) + (i + 1)).cast("int")
        x = x.bitwiseXOR(F.when(level > i, F.xxhash64(at, f"{turn}.x", f"{turn}.y")).otherwise(0))
        y = y.bitwiseXOR(F.when(level > i, F.xxhash64(f"{turn}.y", at, f"{turn}.x")).otherwise(0))
    return [x, y]


def _rollup(blocks: DataFrame, figures: str) -> DataFrame:
    """``figures`` of each node, next to its ``depth``, ``words_before`` its last turn, and the codes
    of it (``x``, ``y``) and of its parent (``parent_x``, ``parent_y``)."""
    columns = _positions(blocks)
    nodes = blocks.sparkSession.sql(f"""
        select block, x, y, before, {", ".join(columns)}, {len(columns)} - bit_count(grouping_id()) as level, {figures}
        from {{blocks}} group by block, x, y, before, rollup({", ".join(columns)})""", blocks=blocks)
    turns, level = F.array(*columns), F.col("level")
    last = F.when(level > 0, F.get(turns, level - 1))
    # A level without a turn repeats the node above it.
    nodes = nodes.filter(last.isNotNull() | ((level == 0) & (F.col("block") == 0)))
    words = F.aggregate(turns, F.lit(0).cast("long"), lambda total, t: total + F.coalesce(t["words"], F.lit(0)))
    own, above = _codes(columns, level), _codes(columns, level - 1)
    return nodes.select(
        (F.col("block") * len(columns) + level).cast("long").alias("depth"),
        (F.col("before") + words - F.coalesce(last["words"], F.lit(0))).alias("words_before"),
        own[0].alias("x"), own[1].alias("y"), above[0].alias("parent_x"), above[1].alias("parent_y"),
        *(c for c in nodes.columns if c not in ("block", "x", "y", "before", "level", *columns)))


def prefix_tree(turns: DataFrame, work_path: str, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at the root.

    Columns, all long but the last: ``conv_id`` (the smallest conversation that starts so), ``depth`` (turns),
    ``parent_conv_id`` (null at the root), ``n_convs`` (conversations that start so), ``n_children``,
    ``n_leaves`` (nodes without children in the subtree, itself included), ``saved_tokens`` (words that need no
    second reading if each node of the subtree is read once) and ``ends_sha256`` (see :func:`end_digests`).

    Turns are compared by role and text, and ordered by ``turn``: null first, equal ones by their codes.  Null role
    and text are empty.  Repeated rows are repeated turns.  Rows without conv_id are left out.
    ``conversations`` may name more conversations, by ``conv_id``: they have no turns and end at the root.
    Intermediate tables are saved below ``work_path``.
    """
    blocks = save_table(turn_blocks(turns, conversations, block_turns), f"{work_path}/blocks")
    owned = _rollup(blocks, "min(conv_id) as conv_id, max(n_turns) as reached").groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.max("depth").alias("end"), F.min("words_before").alias("shared"),
        F.max((F.col("reached") == F.col("depth")).cast("long")).alias("leaf"))
    owned = save_table(owned, f"{work_path}/owned")
    # A conversation that owns no node shares all of its words.
    weighed = blocks.join(owned, "conv_id", "left").withColumns(
        {"shared": F.coalesce("shared", "n_words"), "leaf": F.coalesce("leaf", F.lit(0))})
    figures = "min(conv_id) as conv_id, count(*) as n_convs, sum(shared) as all_shared, sum(leaf) as n_leaves"
    nodes = _rollup(weighed, figures).join(owned.drop("leaf"), "conv_id").withColumns({
        "saved_tokens": F.col("all_shared") - F.col("shared") - (F.col("n_convs") - 1) * F.col("words_before"),
        "branches_off": (F.col("depth") == F.col("top")) & (F.col("depth") > 0), "goes_on": (F.col("end") > F.col("depth")).cast("long")})
    nodes = save_table(nodes.drop("all_shared", "shared", "words_before", "top", "end"), f"{work_path}/nodes")
    branches = nodes.filter("branches_off").groupBy(F.col("parent_x").alias("x"), F.col("parent_y").alias("y")).agg(
        F.count("*").alias("branches"))
    nodes = nodes.join(branches, ["x", "y"], "left").join(end_digests(blocks), ["x", "y"], "left").withColumns({
        "n_children": F.col("goes_on") + F.coalesce("branches", F.lit(0)),
        "ends_sha256": F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256))})
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nodes = save_table(nodes, f"{work_path}/counted")
    own_parent = nodes.filter("not branches_off").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return own_parent.select(columns).union(_with_parents(nodes).select(columns))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Nodes that belong to another conversation than their parent, with ``parent_conv_id``."""
    key = ["parent_x", "parent_y"]
    parents = nodes.filter("branches > 0").select(
        F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("conv_id").alias("parent_conv_id"), "branches")
    branching = nodes.filter("branches_off").drop("branches")
    least = (branching.count() // HOT_PARENTS) + 1
    hot, others = F.broadcast(parents.filter(F.col("branches") >= least)), parents.filter(F.col("branches") < least)
    return branching.join(hot, key).unionByName(branching.join(hot, key, "left_anti").join(others, key))


def end_digests(blocks: DataFrame) -> DataFrame:
    """Columns ``x``, ``y`` (a node's codes) and ``ends_sha256``: the digest of the ids of the conversations
    that end there, in numeric order with commas between them.

    Ids are sorted and joined in ranges of 65,536, and one task reads the few texts of a node in order,
    so no list of ids is ever held.
    """
    columns = _positions(blocks)
    size = len(columns)
    starts = F.col("block") * size
    last = blocks.filter((F.greatest(F.col("n_turns"), F.lit(1)) > starts) & (F.col("n_turns") <= starts + size))
    x, y = _codes(columns, F.col("n_turns") - starts)
    ranges = last.select(x.alias("x"), y.alias("y"), "conv_id").groupBy("x", "y", F.shiftright("conv_id", 16).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, found = None, hashlib.sha256()
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch[c].to_pylist() for c in ("x", "y", "ids"))):
                if (x, y) == node:
                    found.update(b",")
                else:
                    if node:
                        done.append((*node, found.hexdigest()))
                    node, found = (x, y), hashlib.sha256()
                found.update(ids.encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, found.hexdigest())])

    in_order = ranges.repartition("x", "y").sortWithinPartitions("x", "y", "range")
    return in_order.select("x", "y", "ids").mapInArrow(digest, "x long, y long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["x", "y", "ends_sha256"])

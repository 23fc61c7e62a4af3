"""Chat formatting: logged conversations without their earlier snapshots, as training text.

A chat service logs a conversation again and again while it grows.  Every turn
gets a rolling code of all turns up to it.  A conversation is a snapshot if
its last code is also the code of a turn inside a longer conversation; an
anti-join drops those, and one of each group of equal conversations stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def collapse_snapshots(turns: DataFrame) -> DataFrame:
    """The turns of maximal conversations: ``conv_id``, ``position`` (from 1), ``role``, ``text``, ``turns``.

    Two conversations are compared by role and text of their turns in order
    of ``turn`` (equal numbers: by role, then by a code of the text); the numbers
    themselves don't matter.  Null and empty are the
    same text or role.  Exactly repeated rows count once.  Of equal
    conversations the smallest conv_id stays.  Rows without conv_id belong to
    no conversation and are left out.
    """
    turns = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    coded = turns.withColumns({"x": F.xxhash64("role", "text"), "y": F.xxhash64("text", F.lit(1), "role")})
    keys = coded.select("conv_id", "turn", "role", "x", "y").distinct()
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "x", "y")
    numbered = keys.withColumn("position", F.row_number().over(in_order))
    rolling = numbered.select(
        "conv_id", "turn", "role", "x", "y", "position",
        F.bit_xor(F.xxhash64("position", "x", "y")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("a"),
        F.bit_xor(F.xxhash64("y", "position", "x")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("b"),
        F.lead("position").over(in_order).isNull().alias("ends"))
    inner = rolling.filter("not ends").select("position", "a", "b").distinct()
    whole = rolling.filter("ends").groupBy("position", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    kept = whole.join(inner, ["position", "a", "b"], "left_anti").select("conv_id", F.col("position").alias("turns"))
    places = rolling.select("conv_id", F.col("turn").alias("t"), F.col("role").alias("r"), F.col("x").alias("u"), F.col("y").alias("v"), "position")
    texts = coded.dropDuplicates(["conv_id", "turn", "role", "x", "y"]).join(kept, "conv_id")
    same = (texts.conv_id == places.conv_id) & texts.turn.eqNullSafe(places.t) & (texts.role == places.r) & (texts.x == places.u) & (texts.y == places.v)
    return texts.join(places, same).select(texts.conv_id, "position", "role", "text", "turns")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row for each maximal conversation: ``conv_id``, ``n_turns`` and its ``text`` in ChatML.

    Markers that occur inside a turn are broken up with a blank, so a text
    can't open or close a turn.  A turn without role is written as ``user``.
    """
    def plain(text: str):
        return F.replace(F.col(text), F.lit("<|"), F.lit("< |"))

    role = F.when(F.col("role") == "", "user").otherwise(plain("role"))
    turn = F.concat(F.lit(START), role, F.lit("\n"), plain("text"), F.lit(END + "\n"))
    return collapse_snapshots(turns).groupBy("conv_id").agg(
        F.first("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", turn.alias("text")))), lambda t: t["text"]), "").alias("text"))


def chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training texts of all maximal conversations in the table ``conversations``."""
    return format_chats(spark.read.parquet(f"{base_dir}/conversations.parquet"))

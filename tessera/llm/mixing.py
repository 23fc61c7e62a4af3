"""Mix sources to target weights: how often each document enters a training mix.

The documents of a source are laid end to end in a seeded order, as a line of
words.  Long lines are dealt to shards small enough for one task.  Targets become
whole numbers of words by Sainte-Laguë apportionment: a shard has the quotients
``target / 0.5, target / 1.5, ...`` and the highest quotients of all shards win a
word each, so that even a source of a few words gets its share.  Shards of sources
at their limit take all they may and leave the others to compete.  A shard then takes
its words from the start of its line, and starts again if it has won more than the
line holds.  The document in which they end is taken whole or left out, whichever is
nearer, if that moves the shard's words by no more than one in a hundred.  Otherwise it
is cut: a short source would miss its target by far without it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.textcodes import SPACE_PATTERN, WORD_PATTERN

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 1
SHARD_WORDS = 2_000_000
SLACK = 0.01


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """Columns ``source``, ``source_size`` and ``target`` (words) of each source.

    Weights go to the sources by code point, null last, again and again.  No
    target exceeds ``most`` times its source's size; the excess is shared by
    weight among the others until none is above.  In the order of size per
    weight the full sources come first, so one pass finds the level of the rest:
    it is that of the first source in this order that isn't above its limit.
    """
    everywhere = Window.partitionBy()
    ranked = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)),
        ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1).cast("int")))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    taken = F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    level = ranked.withColumn("level", (share * F.sum("source_size").over(everywhere) - taken)
                              / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    level = level.withColumns({"full": F.col("source_size").cast("double") * most, "rank": F.row_number().over(order)})
    common = F.min(F.when(F.col("level") * F.col("weight") <= F.col("full"), F.struct("rank", "level")))
    return level.withColumn("common", common.over(everywhere)["level"]).select(
        "source", "source_size", F.least("full", F.col("common") * F.col("weight")).alias("target"))


def exact_sum(column: str) -> Column:
    """The sum of a column in millionths, which doesn't depend on the order of addition."""
    return F.sum(F.col(column).cast("decimal(30,6)"))


def apportion(parties: DataFrame, seats: str = "seats") -> DataFrame:
    """Add ``quota``: the seats of each party by Sainte-Laguë.

    ``parties`` has a unique, non-null ``party``, its ``votes`` and the number of
    seats, the same in each row.  Every party surely wins the quotients above an upper
    bound; only those between two bounds, about two for each party, are ranked
    for the seats that are left, so the work doesn't grow with the seats.
    """
    everywhere = Window.partitionBy()
    votes, half = exact_sum("votes").over(everywhere), F.count("*").over(everywhere) / 2
    bounded = parties.withColumns({
        "sure": F.when(F.col(seats) > half, F.floor(F.col("votes") * (F.col(seats) - half) / votes + 0.5)).otherwise(0),
        "most": F.floor(F.col("votes") * (F.col(seats) + half) / votes + 0.5) + 1})
    bounded = bounded.withColumn("left", F.col(seats) - F.sum("sure").over(everywhere))
    tried = bounded.select("party", "votes", "left", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))).alias("seat"))
    place = F.row_number().over(Window.orderBy((F.col("votes") / (F.col("seat") - 0.5)).desc(), "party", "seat"))
    won = tried.withColumn("place", place).filter("place <= left").groupBy("party").agg(F.count("*").alias("more"))
    return bounded.join(won, "party", "left").select(
        *parties.columns, (F.col("sure") + F.coalesce("more", F.lit(0))).cast("long").alias("quota"))


def mix_documents(docs: DataFrame, seed: int = 0, keep: tuple[str, ...] = (), block_words: int = BLOCK_WORDS,
                  shard_words: int = SHARD_WORDS, slack: float = SLACK) -> DataFrame:
    """How many words of each document the mix takes.

    Columns: ``doc_id``, ``source``, those of ``keep``, ``size`` (words),
    ``source_size``, ``target`` (words of its source in the mix), ``copies``
    (times the whole text is taken), ``part`` (words taken once more, from the
    text's start) and ``taken`` (words in all).

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Every row counts, also
    repeated ones.  A null or empty text has size 0 and nothing is taken of
    it.  A null source is a source of its own.  The same seed gives the same mix.
    A shard's words may change by the share ``slack`` to end with a whole document.
    """
    sizes = docs.select(
        "doc_id", "source", *keep, F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", F.length("text")).alias("place"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"))
    targets = source_targets(sizes).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"), "source_size", "target",
        F.floor(F.col("source_size") / shard_words + 1).alias("shards"))
    # One key for source and shard: the rows of a large source are spread over tasks before they are laid in order.
    dealt = sizes.join(targets, "name").withColumn(
        "line", F.concat_ws("/", F.pmod(F.shiftright("place", 20), "shards"), "name"))
    lines = dealt.groupBy("line").agg(
        F.sum("size").alias("length"), (F.first("target") * F.sum("size") / F.first("source_size")).alias("votes"),
        (F.first("target") >= F.first("source_size") * MOST_REPEATS).alias("is_full")).filter("length > 0")
    most = F.col("length") * MOST_REPEATS
    parties = lines.filter("not is_full").select(F.col("line").alias("party"), "length", "votes", F.round(
        exact_sum("votes").over(Window.partitionBy()) / block_words).cast("long").alias("seats"))
    won = apportion(parties).select(F.col("party").alias("line"), "length", F.least(F.col("quota") * block_words, most).alias("words")).union(
        lines.filter("is_full").select("line", "length", most.alias("words")))
    in_line = Window.partitionBy("line").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    laid = dealt.withColumn("end", F.sum("size").over(in_line)).join(won, "line", "left")
    rest = F.col("words") % F.col("length")
    part = F.greatest(F.lit(0), F.least("end", rest) - (F.col("end") - F.col("size")))
    nearest = F.when(part * 2 < F.col("size"), F.lit(0)).otherwise(F.col("size"))
    part = F.when(F.abs(nearest - part) <= F.col("words") * slack, nearest).otherwise(part)
    counted = laid.withColumns({
        "copies": F.when(F.col("size") > 0, F.floor(F.col("words") / F.col("length")) + (part == F.col("size")).cast("long")).otherwise(0),
        "part": F.when((F.col("size") > 0) & (part < F.col("size")), part).otherwise(0)})
    return counted.select("doc_id", "source", *keep, "size", "source_size", "target", "copies", "part",
                          (F.col("copies") * F.col("size") + F.col("part")).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of the mix, with the columns of ``docs``: a document taken twice is two rows.

    Where a line of words is cut inside a document, that document's text up to
    the cut enters as a row of its own, with its white space.
    """
    mix = mix_documents(docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("document")), seed, ("document",))
    rows = F.concat(F.array_repeat(F.lit(False), F.col("copies").cast("int")),
                    F.array_repeat(F.lit(True), F.when(F.col("part") > 0, 1).otherwise(0)))
    # Words and the white space between them take turns.
    runs = F.regexp_extract_all("document.text", F.lit(f"{WORD_PATTERN}|{SPACE_PATTERN}"), F.lit(0))
    count = F.col("part") * 2 - F.substring("document.text", 1, 1).rlike(WORD_PATTERN).cast("int")
    text = F.when(F.col("is_cut"), F.array_join(F.slice(runs, 1, count.cast("int")), "")).otherwise(F.col("document.text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("is_cut"), F.length(text)).otherwise(F.col("document.n_chars"))
    return mix.select("document", "part", F.explode(rows).alias("is_cut")).select(
        *(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of each document of the table ``documents``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return mix_documents(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "part")

"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def fold(folds: int) -> Column:
    """The document's fold, from 0: a checksum of doc_id as text."""
    return F.coalesce(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds, F.lit(0)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, train: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents where ``train`` holds: ``text``, ``label`` (0 or 1) and ``half`` (0 or 1).

    The choice is a seeded hash of doc_id.  Rows without doc_id or label are
    no use here; a document labelled twice has the larger label.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & train).groupBy("doc_id").agg(
        F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # The sample's size is bounded by ``rows``, so the texts needn't be shuffled.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", "label", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(2)).alias("half")).checkpoint()

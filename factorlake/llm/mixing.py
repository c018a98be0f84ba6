"""Mix document sources to target weights over the course of a training run.

Each source has a weight schedule: its weight at the start and at the end of
training, with a straight line between. The integral of the schedule is the
source's share of the mix, and its running integral is the demand for the
source's words up to any moment. A document that sits ``x`` words into its
source is due at the moment when that demand reaches ``x``, so inverting the
integral gives every document its training position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir
from .text import WORD

# Parts that each source's running total is taken in, side by side.
SOURCE_PARTS = 4096

# Weights dealt to the sources in turn, and how far a weight moves during training:
# the heaviest sources fade while the others grow.
WEIGHTS = (5.0, 2.0, 1.0)
DRIFT = (-0.5, 0.5, 0.5)


def schedule_by_rank(sources: DataFrame, weights=WEIGHTS, drift=DRIFT) -> DataFrame:
    """Add ``start_weight`` and ``end_weight`` to one row per source, dealing ``weights`` in the order of ``_source``."""
    turn = (F.row_number().over(Window.orderBy("_source")) - 1) % len(weights) + 1
    weight, move = (F.element_at(F.array(*map(F.lit, values)), turn) for values in (weights, drift))
    return sources.select("*", (weight * (1 - move)).alias("start_weight"), (weight * (1 + move)).alias("end_weight"))


def share_out(sources: DataFrame, share: float, repeats: float) -> DataFrame:
    """Add each source's ``target``: ``share`` of all words by weight, none above ``repeats`` times its own words.

    Sources fill up in the order of words per weight. The level at which the
    others stand once the full ones are taken out is the highest level that any
    source sees when its turn comes.
    """
    weight = (F.col("start_weight") + F.col("end_weight")) / 2
    most = F.col("source_size") * F.lit(float(repeats))
    everyone = Window.partitionBy()
    in_turn = Window.orderBy(most / weight, "_source")
    budget = F.sum("source_size").over(everyone) * F.lit(float(share))
    filled = F.coalesce(F.sum(most).over(in_turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (budget - filled) / F.sum(weight).over(in_turn.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("_level", level)
        .withColumn("target", F.least(most, weight * F.max("_level").over(everyone)))
        .drop("_level")
    )


def moment(done: F.Column) -> F.Column:
    """When, from 0 to 1, a source has given the share ``done`` of its target: the inverse of the schedule's integral."""
    start, end = F.col("start_weight"), F.col("end_weight")
    # with weight s + (e - s) t, the share given by t solves (e - s) t^2 / 2 + s t = done (s + e) / 2
    return done * (start + end) / (start + F.sqrt(start * start + (end - start) * (start + end) * done))


def word_count(text: str) -> F.Column:
    """Number of words in a text column; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(documents: DataFrame, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Say how many words the mix takes of every document, and when.

    ``documents`` has ``doc_id``, ``source`` and ``size`` (words). Adds
    ``source_size``, ``target`` (of the source), ``taken`` (words, repeats counted)
    and ``positions`` (training moments from 0 to 1, one for each time the document
    is read; empty if it is left out). Each source is read in a fixed shuffled
    order, over again when its target is larger than the source; the document where
    the target is reached counts in part. Null sources form one source, last in
    order. A source without words gives none, its target being 0. Rows that are equal in every column are documents of their own. Columns
    named like an added one are replaced. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.drop("source_size", "target", "taken", "positions").select(
        "*",
        F.when(F.col("source").isNull(), "z").otherwise(F.concat(F.lit("v"), "source")).alias("_source"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SOURCE_PARTS)).cast("int").alias("_part"),
    )
    parts = documents.groupBy("_source", "_part").agg(F.sum("size").alias("_part_size")).checkpoint()
    sources = share_out(
        schedule_by_rank(parts.groupBy("_source").agg(F.sum("_part_size").alias("source_size"))), share, repeats
    )
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_start", F.coalesce(F.sum("_part_size").over(earlier), F.lit(0))).drop("_part_size")
    before = (
        Window.partitionBy("_source", "_part")
        .orderBy(F.xxhash64(F.lit("order"), "doc_id"), "doc_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    wanted = F.round("target").cast("long")
    read = F.transform(
        F.sequence(F.lit(0), F.lit(repeats - 1)),
        lambda turn: F.struct(
            F.greatest(
                F.lit(0).cast("long"),
                F.least(F.col("size"), wanted - turn * F.col("source_size") - F.col("_before")),
            ).alias("words"),
            moment(
                F.least(
                    F.lit(1.0),
                    F.try_divide(turn * F.col("source_size") + F.col("_before") + F.col("size") / 2, F.col("target")),
                )
            ).alias("moment"),
        ),
    )
    return (
        documents.join(parts.join(sources, "_source"), ["_source", "_part"])
        .withColumn("_before", F.col("_start") + F.coalesce(F.sum("size").over(before), F.lit(0)))
        .withColumn("_read", F.filter(read, lambda turn: turn["words"] > 0))
        .withColumn("taken", F.aggregate("_read", F.lit(0).cast("long"), lambda total, turn: total + turn["words"]))
        .withColumn("positions", F.col("_read.moment"))
        .drop("_source", "_part", "_start", "_before", "_read", "start_weight", "end_weight")
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each reading of a document, range-sorted by its ``position`` in training."""
    return mixed.select("*", F.explode("positions").alias("position")).drop("positions").orderBy("position", "doc_id")


def mix_listing(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, sorted by first training position."""
    ensure_checkpoint_dir(spark)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = mix_sources(documents.select("doc_id", "source", word_count("text").alias("size")).checkpoint())
    position = F.get("positions", F.lit(0)).alias("position")
    return mixed.select("doc_id", "size", "source_size", "target", "taken", position).orderBy("position", "doc_id")

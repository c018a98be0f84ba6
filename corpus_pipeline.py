"""Prepare a folder of documents for training a language model, stage by stage.

Each stage takes the documents that the one before has kept and returns those that
go on. Its result is written as Parquet and read again, so a lost executor costs at
most one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.config import new_run_folder
from factorlake.llm.decontaminate import find_items
from factorlake.llm.language import UNKNOWN, identify, learn
from factorlake.llm.mixing import mix_sources, training_order, word_count
from factorlake.llm.sharding import shard_documents
from factorlake.llm.simhash import near_duplicates


# Benchmark items of fewer words, such as "yes", are no sign that a document holds the benchmark.
LEAST_ITEM_WORDS = 5

# Columns that a stage's operation adds; documents may have columns of the same names.
LANGUAGE_COLUMNS = ("lang_pred", "score")
MIXTURE_COLUMNS = ("size", "source_size", "target", "taken", "positions", "position")


def apart(docs: DataFrame, added: tuple[str, ...], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)`` with the columns of ``docs`` alone, those named like an added one as they were."""
    aside = {name: f"own {name}" for name in docs.columns if name in added}
    changed = change(docs.withColumnsRenamed(aside))
    return changed.select(*[F.col(f"`{aside.get(name, name)}`").alias(name) for name in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a language that the labelled ones teach; text without letters goes."""
    net = learn(docs)
    return apart(docs, LANGUAGE_COLUMNS, lambda rows: identify(rows, net).where(F.col("lang_pred") != UNKNOWN))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates, and all without an id."""
    groups = near_duplicates(docs, shingle=4, most_bits=4)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; very short items do not count."""
    found = find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where(F.col("item_words") >= LEAST_ITEM_WORDS)
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights: documents in training order, once for each time they are read."""
    mix = lambda rows: training_order(mix_sources(rows.withColumn("size", word_count("text"))))
    return apart(docs, MIXTURE_COLUMNS, mix)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard, and its slot there in the order in which ``docs`` was written."""
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    number = F.regexp_extract(file, "part-([0-9]+)", 1).cast("int")
    return shard_documents(docs, 40, order=(number, F.struct(file, row)))


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_copies),
    ("benchmark", without_benchmark),
    ("mixture", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; every stage's result stays in the run's folder."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

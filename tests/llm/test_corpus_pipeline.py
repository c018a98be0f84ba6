"""The pipeline from raw documents to shards. All texts and benchmark items here are made up for the test."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, score string, size string, position string, positions string"
SYLLABLES = ["ba", "ce", "di", "fo", "gu", "la", "me", "ni", "po", "ru"]


def _prose(draw, count):
    return " ".join("".join(draw.choice(SYLLABLES, 3)) for _ in range(count))


def _run(spark, folder, rows, items=(("yes",), ("name the two largest moons of the planet Mars",))):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    items = [(number, text) for number, (text,) in enumerate(items)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_clean_documents_stay(spark, data_dir):
    done = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    kept = done.select("doc_id").distinct().count()
    assert 0.8 * 200 < kept <= 200 and done.where("shard is null or slot is null").count() == 0


def test_odd_rows_clashing_names_and_short_items(spark, tmp_path):
    draw = np.random.default_rng(3)
    own = ("own score", "own size", "own position", "own positions")
    rows = [(key, _prose(draw, 80), "xx", f"s{key % 3}" if key % 5 else None, *own) for key in range(60)]
    copy = (100, rows[7][1], "xx", "s1", *own)
    leak = (101, f"{_prose(draw, 30)} name the two largest moons of the planet Mars {_prose(draw, 30)}", "xx", "s1", *own)
    short = (102, f"{_prose(draw, 60)} yes {_prose(draw, 20)}", None, "s1", *own)
    nameless = (None, _prose(draw, 70), None, "s2", *own)
    empty = [(103, None, "xx", "s1", *own), (104, "", None, None, *own), (105, "12 34", "xx", "s1", *own)]
    done = _run(spark, tmp_path, [*rows, rows[3], copy, leak, short, nameless, *empty]).collect()
    kept = {row.doc_id for row in done}
    assert kept >= {102, None} and not kept & {100, 101, 103, 104, 105}
    assert len(kept - {102, None}) > 50
    assert {(row.score, row["size"], row.position, row.positions) for row in done} == {own}


def test_slots_follow_the_training_order(spark, tmp_path):
    draw = np.random.default_rng(4)
    docs = spark.createDataFrame([(key, _prose(draw, 5)) for key in range(3000)], "doc_id long, text string")
    docs.orderBy("text").write.parquet(f"{tmp_path}/docs")
    written = spark.read.parquet(f"{tmp_path}/docs")
    rows = corpus_pipeline.sharded(spark, written, "").collect()
    for shard in range(40):
        own = sorted((row.slot, row.text) for row in rows if row.shard == shard)
        assert [slot for slot, _ in own] == list(range(len(own)))
        assert [text for _, text in own] == sorted(text for _, text in own)


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    assert _run(spark, tmp_path, []).count() == 0

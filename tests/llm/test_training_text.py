"""Operations on training text, checked against plain versions on small made-up rows.

The rows hold nulls, empty and long texts, repeated rows, and columns whose names
clash with those that an operation adds.
"""

import hashlib
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from factorlake.llm import (
    decontaminate,
    language,
    licenses,
    lines,
    mixing,
    neighbours,
    quality,
    sharding,
    simhash,
    substrings,
)

SCHEMA = "doc_id long, text string, source string, lang string, size string, score string, shard string"
WORDS = [f"{a}{b}" for a in ("ba", "ce", "di", "fo", "gu") for b in ("la", "me", "ni", "po", "ru", "sta")]


def _prose(seed, count):
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


@pytest.fixture(scope="module")
def texts():
    shared = _prose(1, 60)
    return {
        1: shared,
        2: shared,
        3: _prose(2, 30) + "\n" + shared + "\t" + _prose(3, 25),
        4: None,
        5: "",
        6: " \n ",
        7: "one two",
        8: "again " * 70,
        9: shared.replace("bala", "balas", 1),
        10: _prose(4, 5000),
        11: "Ärger über Öl\nLicensed under the Apache License, Version 2.0.\n" + _prose(5, 20),
        12: "A line of some length that many pages share.\nx\n\nx",
        13: "A line of some length that many pages shave!\nown line here that nobody else has",
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(key, text, f"s{key % 3}" if key % 5 else None, "en", "a", "b", "c") for key, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_gapless_and_only_grow_into_the_new_one(documents, nothing):
    rows = sharding.shard_documents(documents.union(documents), 4).collect()
    assert len(rows) == 26
    for shard in {row.shard for row in rows}:
        assert sorted(row.slot for row in rows if row.shard == shard) == list(range(sum(row.shard == shard for row in rows)))
    assert all(row.grown_shard in (row.shard, 4) for row in rows)
    assert sharding.shard_documents(nothing, 4).count() == 0


def test_jump_hash_spreads_keys_and_moves_the_least():
    keys = np.random.default_rng(0).integers(0, 2**63, 20000).astype(np.uint64)
    before, after = sharding.jump_hash(keys, 10), sharding.jump_hash(keys, 11)
    assert np.bincount(before, minlength=10).min() > 1800
    assert set(after[before != after]) == {10} and (before != after).mean() < 0.11


def test_mix_takes_each_source_to_its_target(documents, nothing):
    counted = documents.withColumn("size", mixing.word_count("text"))
    rows = mixing.mix_sources(counted).collect()
    assert sum(row.taken for row in rows) == pytest.approx(1.5 * sum(row.size for row in rows), abs=4)
    assert all(row.taken <= 2 * row.size and all(0 <= at <= 1 for at in row.positions) for row in rows)
    for source in {row.source for row in rows}:
        own = [row for row in rows if row.source == source]
        assert sum(row.taken for row in own) == pytest.approx(own[0].target, abs=1)
        assert own[0].target <= 2 * own[0].source_size + 1e-6
    order = [row.position for row in mixing.training_order(mixing.mix_sources(counted)).collect()]
    assert order == sorted(order)
    assert mixing.mix_sources(nothing.withColumn("size", mixing.word_count("text"))).count() == 0


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[at : at + 4]) for at in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def test_simhash_groups_equal_a_comparison_of_all_pairs(documents, texts, nothing):
    prints = {key: _fingerprint(text) for key, text in texts.items()}
    group = {key: key for key in prints}
    for _ in prints:
        for a in prints:
            near = [group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
            group[a] = min(near)
    found = {row.doc_id: row for row in simhash.near_duplicates(documents).collect()}
    assert {key: row.print % 2**64 for key, row in found.items()} == prints
    assert {key: row.component_id for key, row in found.items()} == group
    assert simhash.near_duplicates(nothing).count() == 0


def test_part_thresholds_use_the_whole_budget_at_least_cost():
    cost, thresholds = simhash.allocate(np.array([[0.0, 5, 9], [0.0, 1, 50], [0.0, 2, 3]]), 2)
    assert (cost, thresholds) == (4.0, [-1, 0, 1])


def test_repeated_passages_go_and_first_ones_stay(documents, texts, nothing):
    seen, wanted = set(), {}
    for key, text in sorted(texts.items()):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        left = " ".join(word for at, word in enumerate(words) if at not in gone)
        wanted[key] = (len(words), len(gone), hashlib.sha256(left.encode()).hexdigest())
    rows = substrings.remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("text", 256)).collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == wanted
    assert substrings.remove_repeats(nothing).count() == 0


def test_near_lines_go_and_first_ones_stay(documents, texts, nothing):
    found = lines.repeated_lines(documents)
    removed = {row.doc_id: row.removed for row in found.collect()}
    assert removed[2] == [0] and removed[12] == [3] and removed[13] == [0]
    assert removed[1] == removed[4] == removed[5] == removed[6] == []
    left = {row.doc_id: row.text for row in lines.drop_lines(documents, found).collect()}
    assert left[13] == "own line here that nobody else has" and left[12] == texts[12].rsplit("\n", 1)[0]
    assert left[4] is None and left[10] == texts[10]
    assert lines.repeated_lines(nothing).count() == 0


def test_licences_are_named_by_their_closest_template(documents, nothing):
    rows = licenses.find_licenses(documents).collect()
    assert [(row.doc_id, row.license, row.score) for row in rows] == [(11, "Apache-2.0", 1.0)]
    assert licenses.find_licenses(nothing).count() == 0


def test_licences_are_found_inside_lines_and_comments(spark):
    texts = dict(licenses.TEMPLATES)
    mit, bsd3 = texts["MIT"], texts["BSD-3-Clause"]
    commented = " * " + "\r\n * ".join(re.findall(r".{1,60}(?:\s|$)", mit))
    rows = [
        (1, "Copyright 2020 Acme. All rights reserved."),
        (2, "some code\r\n *\r\n" + commented + "\r\n *\r\n * more words here"),
        (3, _prose(1, 50) + " " + bsd3 + " " + _prose(2, 50)),
        (4, bsd3[: bsd3.index(" Neither")]),
        (5, "Part one: licensed under the MIT License. Part two: this work is licensed under the GNU General Public License, version 3."),
        (6, "All rights are reserved seats in the first version of this work"),
        (7, "All rights reserved. " * 300),
    ]
    rows += [(100 + at, f"{_prose(at, 9)} {text} {_prose(at, 5)}") for at, (_, text) in enumerate(licenses.TEMPLATES)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    wanted = {
        (1, "LicenseRef-all-rights-reserved"), (2, "MIT"), (3, "BSD-3-Clause"), (4, "BSD-2-Clause"),
        (5, "MIT"), (5, "GPL-3.0-only"), (7, "LicenseRef-all-rights-reserved"),
    }
    wanted |= {(100 + at, name) for at, (name, _) in enumerate(licenses.TEMPLATES)}
    assert {(row.doc_id, row.license) for row in found} == wanted and all(row.score == 1 for row in found)


def test_benchmark_items_are_found_whole_and_changed(spark, documents, texts, nothing):
    long = texts[10].split()
    changed = [*long[100:110], "other", *long[111:130]]
    items = [(1, " ".join(long[1000:1030])), (2, " ".join(changed)), (3, "not there " * 10), (4, None), (5, "")]
    items = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.find_items(documents, items).collect()
    assert {(row.doc_id, row.item_id, row.start_word, row.edits) for row in rows} == {(10, 1, 1000, 0), (10, 2, 100, 1)}
    assert decontaminate.find_items(nothing, items).count() == 0
    assert decontaminate.find_items(documents, items.limit(0)).count() == 0


@pytest.mark.parametrize("size", [15, 60])
def test_items_of_one_length_are_all_found_at_the_edit_limit(spark, size):
    draw = np.random.default_rng(size)
    items, rows = [], []
    for key in range(150):
        words = [f"w{number}" for number in draw.integers(0, 3000, size)]
        items.append((key, " ".join(words)))
        for at in draw.choice(size, size // 5, replace=False):
            words[at] = "changed"
        rows.append((key, " ".join([_prose(key, int(draw.integers(0, 40))), *words, _prose(key + 1, 30)])))
    found = decontaminate.find_items(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(row.doc_id, row.item_id) for row in found.collect()} == {(key, key) for key in range(150)}


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = [(1, "Who wrote it?"), (2, "水在多少度时会沸腾？"), (3, "น้ำเดือดที่กี่องศา"), (4, "yes"), (5, "name the two largest moons of the planet Mars")]
    rows = [
        (1, "They asked: who wrote it? Nobody knew."),
        (2, "我们今天学习物理。水在多少度时会沸腾？答案是一百度。"),
        (3, "ครูถามว่าน้ำเดือดที่กี่องศาและตอบ"),
        (4, "who wrote that? 水在山上 eyes"),
        (5, "Now name the two largest moons of the planet Mars"),
        (6, "are you sure\nyes"),
    ]
    found = decontaminate.find_items(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    pairs = {(row.doc_id, row.item_id, row.edits) for row in found.collect()}
    assert pairs == {(1, 1, 0), (2, 2, 0), (3, 3, 0), (5, 5, 0), (6, 4, 0)}


def test_words_end_where_characters_without_spaces_begin():
    import pyarrow as pa

    for texts in (["ab水cd 火", None, "水", "x 🙂 é한국 水"], ["水水", "a"], ["", None]):
        split = [re.findall(r"[\u2e80-\u9fff]|[^\s\u2e80-\u9fff]+", text or "") for text in texts]
        hashes, first = decontaminate.word_hashes(pa.array(texts, pa.string()))
        apart, _ = decontaminate.word_hashes(pa.array([word for words in split for word in words], pa.string()))
        assert np.diff(first).tolist() == [len(words) for words in split] and hashes.tolist() == apart.tolist()


def test_neighbours_are_exact_on_few_vectors_and_skip_unusable_ones(spark):
    draw = np.random.default_rng(0)
    vectors = [(at, draw.normal(size=8).tolist()) for at in range(60)]
    vectors += [(100 + at, vectors[0][1]) for at in range(15)]  # copies
    odd = [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [None] * 8), (204, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id in (0, 1, 200)"), 10).collect()
    exact = np.array([vector for _, vector in vectors], dtype=np.float32).astype(float)
    ids = np.array([key for key, _ in vectors])
    for query in (0, 1):
        far = np.sqrt(((exact - exact[ids == query]) ** 2).sum(axis=1))
        order = [at for at in np.lexsort((ids, far)) if ids[at] != query][:10]
        rows = sorted((row for row in found if row.query_id == query), key=lambda row: row["rank"])
        assert [row.vec_id for row in rows] == ids[order].tolist()
        assert [row.score for row in rows] == pytest.approx(far[order].tolist())
    assert len(found) == 20
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_in_tiny_and_clustered_tables(spark, monkeypatch):
    draw = np.random.default_rng(4)
    tiny = spark.createDataFrame([(at, draw.normal(size=8).tolist()) for at in range(8)], "vec_id long, embedding array<double>")
    assert neighbours.nearest(tiny, tiny).count() == 8 * 7
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)  # so that the table is large enough for ranges and blocks
    centre = draw.normal(size=8)
    vectors = np.vstack([draw.normal(size=(1000, 8)), centre + draw.normal(0, 1e-6, (500, 8)), centre + draw.normal(0, 0.05, (20, 8))])
    table = spark.createDataFrame([(at, row.tolist()) for at, row in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(row.query_id, row.vec_id) for row in neighbours.nearest(table, table.where("vec_id >= 1490")).collect()}
    true = set()
    for at in range(1490, 1520):
        far = ((vectors - vectors[at]) ** 2).sum(axis=1)
        far[at] = np.inf
        true |= {(at, int(other)) for other in np.argsort(far)[:10]}
    assert len(found) == 300 and len(found & true) >= 0.97 * len(true)


def test_default_search_finds_nine_in_ten(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").orderBy("vec_id").collect()
    exact, ids = np.array([row.embedding for row in rows], dtype=float), np.array([row.vec_id for row in rows])
    found = {(row.query_id, row.vec_id) for row in neighbours.neighbour_listing(spark, f"{data_dir}/sf0.01").collect()}
    true = set()
    for at in np.flatnonzero(ids % 100 == 0):
        far = ((exact - exact[at]) ** 2).sum(axis=1)
        far[at] = np.inf
        true |= {(int(ids[at]), int(other)) for other in ids[np.argsort(far)[:10]]}
    assert len(found & true) >= 0.9 * len(true)


def test_languages_of_unseen_texts(spark, data_dir, documents, nothing):
    folder = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = language.language_listing(spark, folder).where("held_out").join(truth, "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    net = language.learn(documents)
    unknown = language.identify(documents, net).where("lang_pred = 'und'").collect()
    assert {row.doc_id for row in unknown} == {4, 5, 6} and all(row.score == 0 for row in unknown)
    assert language.identify(nothing, language.learn(nothing)).count() == 0


def test_languages_without_latin_letters_are_learned(spark):
    draw = np.random.default_rng(6)
    letters = {"ru": "абвгдежзиклмнопрст", "ko": "가나다라마바사아자차카타파하", "en": "abcdefghiklmnoprst"}
    rows = []
    for at in range(660):
        lang = "en" if at < 600 else ("ru", "ko")[at % 2]
        rows.append((at, " ".join("".join(draw.choice(list(letters[lang]), 5)) for _ in range(30)), lang))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language.learn(labelled, sample_rows=90)
    assert net.languages == ["en", "ko", "ru"]
    found = language.identify(labelled, net)
    assert found.where("doc_id >= 600").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_quality_of_unseen_texts(spark, data_dir, documents, nothing):
    folder = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{folder}/labels.parquet")
    right = quality.quality_listing(spark, folder).where("held_out").join(truth, "doc_id")
    assert right.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93
    field = quality.train(["fine words here.\nand more of them"] * 4 + ["$$$ ### ***\n&&& %%%"] * 4, [1] * 4 + [0] * 4)
    scores = [row.score for row in quality.score_quality(documents, field).collect()]
    assert len(scores) == 13 and all(0 <= score <= 1 for score in scores)
    assert quality.score_quality(nothing, None).count() == 0

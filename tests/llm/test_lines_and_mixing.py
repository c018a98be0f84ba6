"""Near lines and source targets, against plain versions. All texts are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlake.llm import lines, mixing


def _distance(one, other):
    row = list(range(len(other) + 1))
    for at, sign in enumerate(one, 1):
        last, row[0] = row[0], at
        for to, letter in enumerate(other, 1):
            last, row[to] = row[to], min(row[to] + 1, row[to - 1] + 1, last + (sign != letter))
    return row[-1]


def _changed(draw, line, edits):
    signs = list(line)
    for _ in range(edits):
        at = int(draw.integers(0, len(signs)))
        signs[at : at + int(draw.integers(0, 2))] = list("xyé"[: int(draw.integers(0, 3))])
    return "".join(signs)


def _removed(texts, edits, least):
    """The lines that the classes of near lines leave over, by comparing all pairs."""
    placed = [(key, at, line) for key, text in texts.items() for at, line in enumerate(text.split("\n")) if line.strip()]
    first = list(range(len(placed)))

    def root(at):
        while first[at] != at:
            at = first[at]
        return at

    for at, (_, _, line) in enumerate(placed):
        for to, (_, _, other) in enumerate(placed[:at]):
            near = line == other or (min(len(line), len(other)) >= least and _distance(line, other) <= edits)
            if near and root(at) != root(to):
                first[max(root(at), root(to))] = min(root(at), root(to))
    removed = {key: [] for key in texts}
    for at, (key, number, _) in enumerate(placed):
        if root(at) != at:
            removed[key].append(number)
    return removed


def test_classes_of_near_lines_equal_a_comparison_of_all_pairs(spark):
    draw = np.random.default_rng(4)
    centre = "the one line of which there are many variants"
    pool = ["".join(draw.choice(list("ab "), 26)) for _ in range(12)] + [centre] * 6
    texts = {
        key: "\n".join([*(_changed(draw, pool[int(draw.integers(0, len(pool)))], int(draw.integers(0, 4))) for _ in range(5)), "\r", "short", "\t", ""])
        for key in range(40)
    }
    found = lines.repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3))
    assert {row.doc_id: row.removed for row in found.collect()} == _removed(texts, 2, 20)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_band_tells_the_distance_of_any_two_lines(spark, edits):
    draw = np.random.default_rng(edits)
    pairs = [("", ""), ("a", ""), ("", "ab"), ("ab", "ba")]
    for _ in range(300):
        line = "".join(draw.choice(list("abc"), int(draw.integers(1, 90))))
        pairs.append((line, _changed(draw, line, int(draw.integers(0, edits + 3)))))
    signs = lambda name: F.filter(F.split(name, ""), lambda sign: sign != "")
    table = spark.createDataFrame(pairs, "one string, other string").select("one", "other", signs("one").alias("a"), signs("other").alias("b"))
    for row in table.withColumn("near", lines.within_edits(F.col("a"), F.col("b"), edits)).collect():
        assert row.near == (_distance(row.one, row.other) <= edits)


def _targets(sizes, share, repeats):
    """Share by weight; what is above a source's limit goes to the others until none is above."""
    weight = {source: (5, 2, 1)[at % 3] for at, source in enumerate(sorted(sizes, key=lambda source: (source is None, source or "")))}
    target, left = {}, share * sum(sizes.values())
    while True:
        open_ones = {source: left * weight[source] / sum(weight[one] for one in weight if one not in target) for source in weight if source not in target}
        full = [source for source, words in open_ones.items() if words > repeats * sizes[source]]
        if not full:
            return target | open_ones
        for source in full:
            target[source] = repeats * sizes[source]
            left -= target[source]


@pytest.mark.parametrize("sizes", [{"a": 500, "b": 900, "c": 40, None: 700}, {"a": 0, "b": 300, "c": 100}, {"a": 0, None: 0}])
def test_targets_equal_a_plain_sharing_out(spark, sizes):
    rows = [(number, source, size // 10) for source, size in sizes.items() for number in range(10)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    want = _targets(sizes, 1.5, 2) if any(sizes.values()) else dict.fromkeys(sizes, 0)
    assert len(mixed) == len(rows)
    for source, target in want.items():
        own = [row for row in mixed if row.source == source]
        assert all(row.target == pytest.approx(target) for row in own)
        assert sum(row.taken for row in own) == pytest.approx(target, abs=1)

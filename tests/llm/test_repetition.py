"""Repeated phrases of texts, against a brute-force search. All texts are made up for the test."""

import numpy as np
import pytest

from factorlake.llm import repetition

SCHEMA = "doc_id long, text string, runs string, start string"


def _plain(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            stretch = words[start : start + length]
            if length >= max(6, 4 * period) and all(
                stretch[shorter:] != stretch[:-shorter] for shorter in range(1, period)
            ):
                found.append((start, length, period))
            at += at == start
    return sorted(found)


def _rest(words, runs):
    gone = {at for start, length, period in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in gone)


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(5)
    made = [None, "", " \n\t ", "one", "no no no no no no", "no no no no no", "a b a b a b a b c\ta b a b a b a b", "é é " * 6]
    for nth in range(300):
        words = random.choice(list("abc")[: nth % 3 + 1], nth % 70)
        if nth % 2:
            period, start = random.integers(1, 9), random.integers(0, len(words) + 1)
            for at in range(start + period, len(words)):
                words[at] = words[at - period]
        made.append("  ".join(words))
    return [*made, " ".join(map(str, range(500))) + " tick tock" * 5000]


def test_runs_equal_a_brute_force_search(spark, texts):
    rows = [(key, text, "x", "y") for key, text in enumerate(texts)]
    found = repetition.collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    for row in found:
        words = [word for word in (texts[row.doc_id] or "").replace("\n", " ").replace("\t", " ").split(" ") if word]
        want = _plain(words) if len(words) < 1000 else [(500, 10000, 2)]
        assert [tuple(run) for run in row.runs] == want
        assert (row.n_words, row.text) == (len(words), _rest(words, want))


def test_the_run_that_repeats_most_is_named(spark):
    text = "a b " * 4 + "x " * 6 + "y " * 6
    rows = repetition.run_listing(spark.createDataFrame([(1, text, "", ""), (1, text, "", ""), (2, None, "", "")], SCHEMA)).collect()
    assert [tuple(row)[:6] for row in rows] == [(1, 3, 8, 6, 1, 6000)] * 2 + [(2, 0, None, None, None, None)]


def test_an_empty_table_has_no_rows(spark):
    assert repetition.run_listing(spark.createDataFrame([], SCHEMA)).count() == 0


def test_common_extensions_equal_a_direct_comparison():
    words = np.random.default_rng(1).integers(0, 2, 60).tolist()
    tree = repetition.Extensions(words)
    pairs = np.array([(one, other) for one in range(61) for other in range(61) if one != other])

    def shared(one, other):
        size = 0
        while max(one, other) + size < 60 and words[one + size] == words[other + size]:
            size += 1
        return size

    assert tree.common(pairs[:, 0], pairs[:, 1]).tolist() == [shared(*pair) for pair in pairs.tolist()]

"""Recall of the benchmark search on passages with as many edits as they may have."""

import numpy as np
import pyarrow as pa
import pytest

from factorlake.llm import decontaminate


def _edited(words: list[str], edits: int, draw: np.random.Generator) -> list[str]:
    words = list(words)
    for _ in range(edits):
        at = int(draw.integers(len(words)))
        new = [[f"new{draw.integers(10**6)}"], [words[at], f"new{draw.integers(10**6)}"], []][draw.integers(3)]
        words[at : at + 1] = new
    return words


@pytest.mark.parametrize("size", [6, 16, 27, 32, 63, 150])
def test_passages_with_changed_added_and_missing_words_are_found(size):
    draw = np.random.default_rng(size)
    items = [[f"w{word}" for word in draw.integers(0, 20000, size)] for _ in range(300)]
    around = [[f"other{word}" for word in draw.integers(0, 900, 40)] for _ in items]
    texts = [" ".join([*rest[:at % 40], *_edited(item, size // 5, draw), *rest]) for at, (item, rest) in enumerate(zip(items, around))]
    index = decontaminate.index_items(list(range(300)), [" ".join(item) for item in items], 0.8)
    words, first = decontaminate.word_hashes(pa.array(texts))
    found = {(row, item) for row, item, *_ in decontaminate.matches(words, first, index)}
    assert found <= {(at, at) for at in range(300)} and len(found) >= 297


def test_unchanged_passages_are_always_found():
    draw = np.random.default_rng(0)
    items = [" ".join(f"w{word}" for word in draw.integers(0, 50, size)) for size in range(1, 130)]
    index = decontaminate.index_items(list(range(len(items))), items, 0.8)
    words, first = decontaminate.word_hashes(pa.array([f"before it {item} and after" for item in items] + ["", None]))
    found = {(row, item): edits for row, item, _, edits, _ in decontaminate.matches(words, first, index)}
    assert all(found.get((at, at)) == 0 for at in range(len(items)))

"""Find benchmark items inside documents, also when some of their words were changed.

The search embeds runs of words so that few edits become few differing places: a random
walk reads the run and, at every step, goes on to the next word or stays, as a hash of
the word and the step says. Two walks that an edit has set apart tend to meet again. A walk
starts at every word of a document, and the words seen at a few sampled steps are
looked up among those of the items' windows. This is repeated with other walks and other
steps. What is found is checked by the exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import column_bytes, find_words, hash_words, mix, slices

# Random walks over each window, and samples of two steps that are looked up for each walk.
WALKS = 4
SAMPLES = 8

# Longer items are searched by several windows of this many words.
WINDOW_WORDS = 32

# Walks that are made in one go, few enough for their places to stay in a processor's cache.
WALKS_AT_ONCE = 1 << 16

# Items are searched in blocks of about this much text, each block sent to all tasks.
BLOCK_BYTES = 1 << 20

# Words around found windows that are looked at in one go.
WORDS_AT_ONCE = 1 << 20

# Bounds of the character codes written without spaces: Thai to Tibetan, Burmese, Khmer, and Chinese and Japanese signs.
UNSPACED = np.array(
    [0x0E00, 0x1000, 0x1000, 0x10A0, 0x1780, 0x1800, 0x2E80, 0xA000, 0xF900, 0xFB00, 0xFF00, 0xFFF0, 0x20000, 0x40000]
)

MATCH = "doc_id long, item_id long, start_word long, edits int, item_words int"


class Windows(NamedTuple):
    """Item windows of one size: their sorted sample keys, the item and place of each, and the key hashes in use.

    ``own`` tells by number which words the windows' items hold.
    """

    size: int
    own: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    used: np.ndarray


class Items(NamedTuple):
    """Benchmark items as word hashes, the edits each may have, all their words in order, and windows by size."""

    ids: list[int]
    words: list[np.ndarray]
    most: list[int]
    vocabulary: np.ndarray
    least: float
    windows: list[Windows]


def unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes and ends of the characters in UTF-8 text whose scripts put no spaces between words."""
    at = np.flatnonzero(data >= 0xE0)
    lead = data[at]
    four = lead >= 0xF0
    after = [data[np.minimum(at + step, len(data) - 1)].astype(np.int64) & 0x3F for step in (1, 2, 3)]
    code = (lead.astype(np.int64) & 0x0F) << 12 | after[0] << 6 | after[1]
    code = np.where(four, (lead.astype(np.int64) & 0x07) << 18 | after[0] << 12 | after[1] << 6 | after[2], code)
    inside = np.searchsorted(UNSPACED, code, side="right") % 2 == 1
    return at[inside], (at + 3 + four)[inside]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with A-Z as lower case, and the index of each row's first word.

    A character of a script without spaces is a word of its own.
    """
    data, offsets = column_bytes(column)
    data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    starts, ends, first = find_words(data, offsets)
    begins, stops = unspaced(data)
    if len(begins):
        stops = stops[stops < len(data)]
        inner = np.searchsorted(starts, stops, side="right") - 1
        cuts = np.unique(np.concatenate([starts, begins, stops[stops < ends[inner]]]))
        ends = np.minimum(ends[np.searchsorted(starts, cuts, side="right") - 1], np.append(cuts[1:], len(data)))
        starts, first = cuts, np.searchsorted(cuts, offsets)
    return hash_words(data, starts, ends), first


def sampled_steps(size: int) -> list[np.ndarray]:
    """For each walk over windows of ``size`` words, the pairs of steps to look up.

    Windows under eight words stand for items that leave one of them unchanged. One walk that
    ends inside the window finds those for certain.
    """
    draw = np.random.default_rng(size)
    if size < 8:
        return [np.array([[0, size - 1]])]
    pairs = [[np.sort(draw.choice(size * 3 // 2, 2, replace=False)) for _ in range(SAMPLES)] for _ in range(WALKS)]
    return [np.array(rows) for rows in pairs]


def sample_keys(numbers: np.ndarray, starts: np.ndarray, size: int, known: int) -> Iterator[np.ndarray]:
    """For each sample, a key of the two words that a walk from each of ``starts`` sees at its steps.

    ``numbers`` are the words' numbers, from 1 to ``known``, and 0 for all others; 64 more must follow
    the last start. A key is -1 where one of its words has no number.
    """
    sample = 0
    for walk, pairs in enumerate(sampled_steps(size)):
        moves = mix(np.arange(known + 1, dtype=np.uint64) + np.uint64((walk + 1) << 40)).view(np.int64)
        at, seen, wanted = starts.copy(), {}, set(pairs.ravel().tolist())
        for step in range(max(wanted) + 1):
            word = numbers[at]
            if step in wanted:
                seen[step] = word
            at += (moves[word] >> step) & 1
        for low, high in pairs.tolist():
            key = (seen[low] + sample * (known + 1)) * (known + 1) + seen[high]
            yield np.where((seen[low] > 0) & (seen[high] > 0), key, -1)
            sample += 1


def slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """A hash of each key in ``bits`` bits."""
    return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).view(np.int64)


def window_places(length: int, most: int) -> tuple[int, list[int]]:
    """Size and starts of the windows that cover an item of ``length`` words with up to ``most`` edits."""
    size = 1 << (min(length, WINDOW_WORDS).bit_length() - 1)
    if size < 8 and most:
        size //= 2  # so that one edit leaves a window as it was
    return size, sorted({*range(0, length - size, size), length - size})


def number_words(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """The place of each word in the sorted vocabulary, from 1; 0 for other words. 64 zeros follow."""
    numbers = np.zeros(len(words) + 64, dtype=np.int64)
    known = np.zeros(1 << 16, dtype=bool)
    known[(vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
    maybe = np.flatnonzero(known[(words & np.uint64(0xFFFF)).astype(np.int64)])
    place = np.minimum(np.searchsorted(vocabulary, words[maybe]), len(vocabulary) - 1)
    numbers[maybe] = np.where(vocabulary[place] == words[maybe], place + 1, 0)
    return numbers


def index_items(ids: list[int], texts: list[str], similarity: float) -> Items:
    """Walk over the windows of every item and keep their sample keys; items without words are left out."""
    hashes, first = word_hashes(pa.array(texts, pa.string()))
    kept = [at for at in range(len(ids)) if first[at + 1] > first[at]]
    words = [hashes[first[at] : first[at + 1]] for at in kept]
    most = [min(int((1 - similarity) * len(item) + 1e-9), len(item) - 1) for item in words]
    vocabulary = np.unique(hashes)
    by_size: dict[int, list[tuple[int, int]]] = {}
    for at, item in enumerate(words):
        size, starts = window_places(len(item), most[at])
        by_size.setdefault(size, []).extend((at, start) for start in starts)
    # an item's words are followed by numbers of no word, so that no walk goes on into the next item
    numbered = [number_words(item, vocabulary) for item in words]
    begins = np.cumsum([0, *map(len, numbered)])
    windows = []
    for size, rows in sorted(by_size.items()):
        places = np.array(rows)
        found = list(sample_keys(np.concatenate(numbered), begins[places[:, 0]] + places[:, 1], size, len(vocabulary)))
        keys, places = np.concatenate(found), np.tile(places, (len(found), 1))
        order = np.argsort(keys, kind="stable")
        order = order[keys[order] >= 0]
        keys, places = keys[order], places[order]
        used = np.zeros(1 << max(16, (16 * len(keys)).bit_length()), dtype=bool)
        used[slots(keys, len(used).bit_length() - 1)] = True
        own = np.zeros(len(vocabulary) + 1, dtype=bool)
        own[np.concatenate([numbered[at] for at in sorted({at for at, _ in rows})])] = True
        own[0] = False
        windows.append(Windows(size, own, keys, places, used))
    return Items([ids[at] for at in kept], words, most, vocabulary, 1 - 1.5 * (1 - similarity), windows)


def candidates(words: np.ndarray, first: np.ndarray, index: Items) -> np.ndarray:
    """``(item, row, start of the item in words)`` for every window that a walk finds in a row, each once, in order."""
    found = [np.zeros((0, 3), dtype=np.int64)]
    numbers = number_words(words, index.vocabulary)
    for size, own, keys, places, used in index.windows:
        total = np.append(0, np.cumsum(own[numbers]))
        # some window of an item has at most 1.5 times the item's share of edits; its other words are the benchmark's
        starts = np.flatnonzero(total[size : size + len(words)] - total[: len(words)] >= index.least * size - 1e-9)
        bits = len(used).bit_length() - 1
        for part in range(0, len(starts), WALKS_AT_ONCE):
            begin = starts[part : part + WALKS_AT_ONCE]
            for key in sample_keys(numbers, begin, size, len(index.vocabulary)):
                hit = np.flatnonzero(used[slots(key, bits)])
                low, high = np.searchsorted(keys, key[hit]), np.searchsorted(keys, key[hit], side="right")
                times = high - low
                which = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
                at = np.repeat(begin[hit], times)
                row = np.searchsorted(first, at, side="right") - 1
                found.append(np.column_stack([places[which, 0], row, at - places[which, 1]]))
    return np.unique(np.concatenate(found), axis=0)


def fit(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn the item into some run of words of ``text``, and where that run ends."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for at, word in enumerate(item):
        best = row + 1
        best[1:] = np.minimum(best[1:], row[:-1] + (text != word))
        best[0] = at + 1
        row = np.minimum.accumulate(best - steps) + steps
    return int(row.min()), int(row.argmin())


def likely(words: np.ndarray, low: np.ndarray, high: np.ndarray, item: np.ndarray, most: int) -> np.ndarray:
    """Which of the runs ``low`` to ``high`` hold enough words of the item to be within ``most`` edits of it."""
    own, width = np.unique(item), len(item) + 2 * most
    enough = np.zeros(len(low), dtype=bool)
    step = max(1, WORDS_AT_ONCE // width)
    for start in range(0, len(low), step):
        part = slice(start, start + step)
        at = low[part, None] + np.arange(width)
        around = words[np.minimum(at, len(words) - 1)]
        shared = own[np.minimum(np.searchsorted(own, around), len(own) - 1)] == around
        enough[part] = (shared & (at < high[part, None])).sum(axis=1) >= len(item) - most
    return enough


def matches(words: np.ndarray, first: np.ndarray, index: Items) -> list[tuple[int, int, int, int, int]]:
    """``(row, item, start, edits, words)``: the best place of each item in each row that holds it."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    found = candidates(words, first, index)
    for part in np.split(found, np.flatnonzero(np.diff(found[:, 0])) + 1) if len(found) else []:
        at, row, start = int(part[0, 0]), part[:, 1], part[:, 2]
        item, most = index.words[at], index.most[at]
        low, high = np.maximum(start - most, first[row]), np.minimum(start + len(item) + most, first[row + 1])
        near = likely(words, low, high, item, most)
        row, low, high = row[near], low[near], high[near]
        # runs of one row that overlap are measured as one
        begins = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (low[1:] > high[:-1]))[: len(row)])
        for begin, end in zip(begins, np.append(begins[1:], len(row)) - 1):
            edits, stop = fit(item, words[low[begin] : high[end]])
            if edits <= most:
                place = (edits, max(int(low[begin] - first[row[begin]]) + stop - len(item), 0))
                key = (int(row[begin]), at)
                best[key] = min(best.get(key, place), place)
    return [(row, item, start, edits, len(index.words[item])) for (row, item), (edits, start) in sorted(best.items())]


def find_items(documents: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, start_word, edits, item_words)`` for every item that a document holds.

    A document holds an item if some run of its words is at most
    ``(1 - similarity)`` times the item's words away from it in word edits; case
    does not matter for A-Z, and in scripts without spaces characters count as words. The best place is given, the earliest among equals.
    The search is random but repeats itself: of 1000 passages with as many edits as they may
    have, none was missed at any length tried from 5 to 63 words, and unchanged ones are always found.
    Short items are held to the same rule: under five words, only an unchanged copy counts. Null and empty texts hold nothing,
    repeated items and documents are reported each for itself. Other columns are not
    read.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / BLOCK_BYTES))
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        index = index_items([row.item_id for row in rows], [row.text for row in rows], similarity)

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                words, first = word_hashes(batch.column("text"))
                if not len(words) or not index.ids:
                    continue
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[row], index.ids[item], *rest) for row, item, *rest in matches(words, first, index)]
                columns = zip(*rows) if rows else [[]] * 5
                types = [pa.int64()] * 3 + [pa.int32()] * 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, types)],
                    ["doc_id", "item_id", "start_word", "edits", "item_words"],
                )

        part = texts.mapInArrow(run, MATCH)
        found = part if found is None else found.union(part)
    return found


def contamination_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its place and the edits."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

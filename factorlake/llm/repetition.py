"""Find stretches of a text that repeat one phrase over and over, and collapse them to the phrase.

A run is a stretch of consecutive words with a smallest period ``p`` (words ``p`` apart
are equal) that holds the phrase at least four times and cannot be extended on either
side. Every run contains a Lyndon word of length ``p`` that starts at one of its words and
ends where the next smaller, or next greater, suffix begins. So each word gives two
candidates, and each candidate is extended both ways by the longest common extensions
of two places. These come from suffix trees of the words and of their reversal, where
the lowest common ancestor of two leaves is the lowest point of the tour between them.

Trees are built only for stretches in which every word has an equal one shortly before,
because nothing else can belong to a run. Such a stretch takes some 500 bytes of memory a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import column_bytes, find_words, hash_words, mix, slices

# A run holds its phrase this many times at least, and has at least so many words.
LEAST_TIMES = 4
LEAST_WORDS = 6


class Extensions:
    """Longest common prefixes of the suffixes of a sequence, from its suffix tree.

    ``rank`` is each suffix's place in sorted order; the last one is that of the empty suffix.
    """

    def __init__(self, words: list[int]):
        begin, end, inner = _suffix_tree([*words, -1])
        self.rank, tour = _leaf_order(begin, end, inner, len(words) + 1)
        self.lowest = [tour]
        while 2 ** len(self.lowest) <= len(tour):
            last, half = self.lowest[-1], 2 ** (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words the suffixes starting at ``one`` and at ``other`` share; the two must differ."""
        one, other = self.rank[one], self.rank[other]
        low, high = np.minimum(one, other), np.maximum(one, other)
        level = np.frexp(high - low)[1] - 1
        shared = np.zeros(len(low), dtype=np.int64)
        for nth in np.unique(level):
            at = level == nth
            shared[at] = np.minimum(self.lowest[nth][low[at]], self.lowest[nth][high[at] - 2**nth])
        return shared


def _suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[dict[int, int] | None]]:
    """Ukkonen's suffix tree of a sequence whose last word occurs once.

    Node 0 is the root. Each node has the part of the sequence on the edge above it and,
    unless it is a leaf, its children by their first word. Leaves are made in the order of their suffixes.
    """
    size = len(words)
    begin, end, link, inner = [0], [0], [0], [{}]
    node = edge = length = waiting = 0
    for at, word in enumerate(words):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = at
            first = words[edge]
            below = inner[node].get(first)
            if below is None:
                inner[node][first] = len(begin)
                begin.append(at), end.append(size), link.append(0), inner.append(None)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                start = begin[below]
                span = end[below] - start
                if length >= span:
                    node, edge, length = below, edge + span, length - span
                    continue
                if words[start + length] == word:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                split = len(begin)
                inner[node][first] = split
                begin.append(start), end.append(start + length), link.append(0)
                inner.append({words[start + length]: below, word: split + 1})
                begin[below] = start + length
                begin.append(at), end.append(size), link.append(0), inner.append(None)
                if unlinked:
                    link[unlinked] = split
                unlinked = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return begin, end, inner


def _leaf_order(begin: list[int], end: list[int], inner: list[dict[int, int] | None], leaves: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted place of each leaf, and the depths at which a tour of the tree turns between neighbouring leaves."""
    suffix = np.cumsum([children is None for children in inner]) - 1
    depth, order, tour, stack = [0] * len(begin), [], [], [0]
    while stack:
        node = stack.pop()
        if node < 0:
            tour.append(~node)
        elif inner[node] is None:
            order.append(node)
        else:
            above = depth[node]
            for _, child in sorted(inner[node].items(), reverse=True):
                depth[child] = above + end[child] - begin[child]
                stack.append(child)
                stack.append(~above)
            stack.pop()
    rank = np.empty(leaves, dtype=np.int64)
    rank[suffix[order]] = np.arange(leaves)
    return rank, np.array(tour, dtype=np.int32)


def _next_smaller(rank: list[int]) -> list[int]:
    """For each place the next one with a smaller rank; the number of places if there is none."""
    size = len(rank)
    after = [size] * size
    for at in range(size - 2, -1, -1):
        own, other = rank[at], at + 1
        while other < size and rank[other] > own:
            other = after[other]
        after[at] = other
    return after


def runs_of(words: np.ndarray) -> np.ndarray:
    """``(start, length, period)`` of every run in a sequence of numbers, by start and period."""
    size = len(words)
    names = np.unique(words, return_inverse=True)[1]
    ahead, back = Extensions(names.tolist()), Extensions(names[::-1].tolist())
    rank = ahead.rank[:-1]
    ends = np.concatenate([_next_smaller(rank.tolist()), _next_smaller((-rank).tolist())]).astype(np.int64)
    starts = np.tile(np.arange(size), 2)
    starts, period = starts[ends < size], (ends - starts)[ends < size]
    right = period + ahead.common(starts, starts + period)
    left = back.common(size - starts, size - starts - period)
    length = left + right
    run = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
    return np.unique(np.column_stack([starts - left, length, period])[run], axis=0)


def repetitive_stretches(hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """The parts of the rows that can hold runs, each run in one of them; ``first`` is each row's first word.

    Past its first phrase every word of a run has an equal one at most a period before.
    These words make up a stretch of at least three periods, so a word whose
    equal lies further back than a third of its stretch belongs to no run.
    """
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first)).astype(np.uint64)
    keys = mix(hashes + rows * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    again = keys[order[1:]] == keys[order[:-1]]
    gap = np.zeros(len(hashes), dtype=np.int64)
    gap[order[1:][again]] = (order[1:] - order[:-1])[again]
    near = gap > 0
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], near, [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        most = (ends - starts) // (LEAST_TIMES - 1)
        most[ends - starts < LEAST_WORDS - 1] = 0
        kept = near.copy()
        kept[near] = gap[near] <= np.repeat(most, ends - starts)
        if kept.sum() == near.sum():
            break
        near = kept
    starts = np.maximum(starts - most, first[np.searchsorted(first, starts, side="right") - 1])
    merged: list[tuple[int, int]] = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        while merged and merged[-1][1] > start:
            start = min(start, merged.pop()[0])
        merged.append((start, end))
    return merged


def _join(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Each row's kept words, joined by one space."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))[keep]
    starts, ends = starts[keep], ends[keep]
    more = np.append(rows[1:] == rows[:-1], False)[: len(rows)]
    # a word with another one behind it takes along the byte that parts them, as a space
    change = np.zeros(len(data) + 2, dtype=np.int8)
    change[starts] += 1
    change[ends + more] -= 1
    spaced = np.append(data, np.uint8(0x20))
    spaced[ends[more]] = 0x20
    text = spaced[np.cumsum(change[:-1]).astype(bool)]
    sizes = np.bincount(rows, weights=ends - starts + more, minlength=len(first) - 1).astype(np.int64)
    offsets = np.append(0, np.cumsum(sizes))
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def _runs_and_rest(column: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """The runs of each text, its words without the repeated phrases, and how many words it has."""
    data, offsets = column_bytes(column)
    starts, ends, first = find_words(data, offsets)
    hashes = hash_words(data, starts, ends)
    found = [np.zeros((0, 3), dtype=np.int64)]
    for low, high in repetitive_stretches(hashes, first):
        found.append(runs_of(hashes[low:high]) + [low, 0, 0])
    runs = np.concatenate(found)
    surplus = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(surplus, runs[:, 0] + runs[:, 2], 1)
    np.add.at(surplus, runs[:, 0] + runs[:, 1], -1)
    row = np.searchsorted(first, runs[:, 0], side="right") - 1
    fields = [pa.array(runs[:, 0] - first[row]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    listed = pa.ListArray.from_arrays(
        np.searchsorted(row, np.arange(len(first))).astype(np.int32), pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    )
    return listed, _join(data, starts, ends, first, np.cumsum(surplus[:-1]) == 0), np.diff(first)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, text)``: the runs of every text, and the text without their repetitions.

    ``runs`` are structs of ``start`` (word number from 0), ``length`` and ``period``, sorted by start and
    period. In ``text`` only the first phrase of each run stays, words are joined by one space. A null or
    empty text has no words and gives an empty one. Rows with equal ids are documents of their own.
    Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            runs, text, words = _runs_and_rest(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), runs, text], ["doc_id", "n_words", "runs", "text"]
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    )


def run_listing(documents: DataFrame) -> DataFrame:
    """How many runs each document has, the one that repeats most often, and digests of all runs and of the rest.

    The run with the greatest ratio of length to period is named, the earliest and shortest of equal ones.
    """
    most = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))),
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (
        collapse_runs(documents)
        .withColumn("most", most)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "most.start",
            "most.length",
            "most.period",
            F.floor(F.col("most.length") * 1000 / F.col("most.period")).alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("text", 256).alias("collapsed_sha256"),
        )
    )

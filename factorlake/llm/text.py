"""Words of text columns as numpy arrays, for functions that run on Arrow batches.

A word is a run of bytes other than space and the controls ``\\t\\n\\v\\f\\r``.
Words are found for many rows at once, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Text handled at a time inside a task, so that a worker's memory stays level.
SLICE_BYTES = 4 << 20

_GAP = np.zeros(256, dtype=bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches into runs of rows holding about ``most`` bytes of text; a longer row stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = total[start - 1] if start else 0
            stop = max(int(np.searchsorted(total, base + most, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows, end to end, and the offset of each row; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(offsets), dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of every word, and the index of each row's first word (one more at the end)."""
    gap = _GAP[data]
    begins, closes = ~gap, ~gap
    begins[1:] &= gap[:-1]
    closes[:-1] &= gap[1:]
    filled = np.flatnonzero(np.diff(offsets))
    first, last = offsets[filled], offsets[filled + 1] - 1
    begins[first] = ~gap[first]
    closes[last] = ~gap[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight bytes at a time for all words together."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    live, at = np.arange(len(starts)), starts
    while len(live):
        part = eight[at]
        short = left < 8
        part[short] &= (np.uint64(1) << (left[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        hashes[live] = mix(hashes[live] ^ part)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return hashes


def single_spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same rows with each row's words joined by one space."""
    gap = _GAP[data]
    starts, ends, first = find_words(data, offsets)
    keep = ~gap
    last = first[1:][np.diff(first) > 0] - 1
    inner = np.delete(np.arange(len(starts)), last)
    after = ends[inner]
    # two words of one row always have a gap between them
    keep[after] = True
    data = np.where(gap, np.uint8(0x20), data)[keep]
    return data, np.append(0, np.cumsum(keep))[offsets]


def word_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words, built from runs of half the length."""
    total, covered, power, piece, width = None, 0, 0x9E3779B97F4A7C15, hashes, 1
    while size:
        if size & 1:
            if total is None:
                total = piece
            else:
                count = len(piece) - covered
                total = total[: max(count, 0)] * np.uint64(power) + piece[covered:]
            covered += width
        size >>= 1
        if size:
            piece = piece[: max(len(piece) - width, 0)] * np.uint64(power) + piece[width:]
            power = power * power % (1 << 64)
            width *= 2
    return mix(total)


def labelled_parts(
    documents: DataFrame, labels: DataFrame, label: str, chars: int, most: int, evenly: bool = False
) -> list[Row]:
    """``(doc_id, text, label)`` of at most ``most`` labelled documents, for training on the driver.

    The documents are drawn by the hash of their ids, before any text is read, so only the drawn
    ones' texts travel: of each one part of ``chars`` characters, from a place drawn in the same
    way. Drawn documents without text, or missing from ``documents``, are left out. ``evenly`` draws
    about equally many of each label, and all of those that have fewer.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    turn = F.xxhash64("doc_id")
    if evenly:
        # the hash as a share of its range, times the label's rows, is about the row's place within its label
        known = known.join(F.broadcast(known.groupBy("label").agg(F.count("*").alias("rows"))), "label")
        turn = (turn / 2.0**64 + 0.5) * F.col("rows")
    drawn = known.orderBy(turn, "doc_id").limit(most).select("doc_id", "label")
    place = F.pmod(F.xxhash64(F.lit("place"), "doc_id"), F.greatest(F.length("text") - chars, F.lit(1)))
    parts = (
        documents.select("doc_id", F.col("text").cast("string").alias("text"))
        .where("text is not null")
        .join(F.broadcast(drawn), "doc_id")
        .select("doc_id", F.struct(F.substring("text", place.cast("int") + 1, F.lit(chars)).alias("text"), "label").alias("part"))
    )
    rows = parts.groupBy("doc_id").agg(F.min("part").alias("part")).select("doc_id", "part.*").collect()
    return sorted(rows, key=lambda row: row.doc_id)

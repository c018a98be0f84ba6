"""Remove passages that documents share, by super-k-mers.

A window is a fixed number of consecutive words. Its minimiser is the smallest hash
among the short word runs inside it, so equal windows have equal minimisers, and
neighbouring windows mostly share theirs. Neighbours that do (a super-k-mer) travel
as one packed string to the minimiser's bucket, where sorting the windows shows
which of them came earlier elsewhere. A minimiser that occurs once cannot hold a
repeated window; those are counted first and their text stays at home.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir
from .text import SLICE_BYTES, column_bytes, find_words, hash_words, mix, single_spaced, slices, word_runs

# Words in the runs that minimisers are taken from.
RUN = 6

# Super-k-mers of a bucket that are sorted together; fuller buckets are split by document.
BUCKET_ROWS = 1000


class Kmers(NamedTuple):
    """Super-k-mers: row, first word, number of windows, minimiser, and whether it may repeat itself."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    minimiser: np.ndarray
    again: np.ndarray


def super_kmers(words: np.ndarray, first: np.ndarray, window: int) -> Kmers:
    """Cut the windows of all rows into runs that share a minimiser."""
    count, span = len(words) - window + 1, window - RUN + 1
    if count <= 0:
        return Kmers(*[np.zeros(0, dtype=np.int64)] * 3, np.zeros(0, np.uint64), np.zeros(0, bool))
    runs = word_runs(words, RUN)
    low, width = runs, 1
    while width < span:  # the smallest of ever more neighbours
        step = min(width, span - width)
        low = np.minimum(low[: len(low) - step], low[step:])
        width += step
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))[:count]
    whole = np.arange(count) + window <= first[row + 1]
    joined = whole[1:] & whole[:-1] & (low[1:] == low[:-1])
    start = np.flatnonzero(whole & ~np.append(False, joined))
    stop = np.flatnonzero(whole & ~np.append(joined, False))
    close = np.zeros(len(runs), dtype=bool)
    for step in range(1, span):
        close[: len(runs) - step] |= runs[: len(runs) - step] == runs[step:]
    close = np.append(0, np.cumsum(close))
    again = (stop - start >= span) | (close[stop + span] > close[start])
    return Kmers(row[start], start, stop - start + 1, low[start], again)


def _read(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Single-spaced bytes of a column, its word starts, ends and hashes, and each row's first word."""
    data, offsets = single_spaced(*column_bytes(column))
    starts, ends, first = find_words(data, offsets)
    return data, starts, ends, hash_words(data, starts, ends), first


def compressed(texts: DataFrame) -> DataFrame:
    """``(doc_id, packed)``: texts compressed one by one, as they are shuffled twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary())
            packed = pa.array([pack(text.as_py() or b"") for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed], ["doc_id", "packed"])

    return texts.mapInArrow(run, "doc_id long, packed binary")


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Small batches of compressed rows, with their texts."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in slices(batches, "packed", SLICE_BYTES // 3):
        yield batch, pa.array([unpack(packed.as_py()) for packed in batch.column("packed")], pa.binary())


def minimisers(texts: DataFrame, window: int) -> DataFrame:
    """``(doc_id, minimiser, again)`` for every super-k-mer, without its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            *_, hashes, first = _read(batch.column("text"))
            found = super_kmers(hashes, first, window)
            columns = [
                batch.column("doc_id").take(pa.array(found.row)),
                pa.array(found.minimiser.view(np.int64)),
                pa.array(found.again),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "minimiser", "again"])

    return texts.mapInArrow(run, "doc_id long, minimiser long, again boolean")


def packed(marked: DataFrame, window: int) -> DataFrame:
    """``(bucket, split, doc_id, start, words)`` for the super-k-mers of each row whose minimiser is in ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _opened(batches):
            data, starts, ends, hashes, first = _read(texts)
            found = super_kmers(hashes, first, window)
            wanted = batch.column("wanted")
            values = wanted.flatten()
            owner = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
            parts = values.field("parts").to_numpy()
            own = lambda row, value: mix(value ^ mix(row.astype(np.uint64)))
            keys = own(owner, values.field("minimiser").to_numpy().view(np.uint64))
            order = np.argsort(keys)
            have = own(found.row, found.minimiser)
            at = np.searchsorted(keys[order], have)
            hit = np.flatnonzero(np.append(keys[order], np.uint64(0))[at] == have) if len(keys) else at[:0]
            split = parts[order][at[hit]]
            ids = batch.column("doc_id").take(pa.array(found.row[hit]))
            part = mix(ids.to_numpy().view(np.uint64)) % split.astype(np.uint64)
            begin, end = starts[found.start[hit]], ends[found.start[hit] + found.windows[hit] + window - 2]
            text = data.tobytes()
            columns = [
                pa.array(mix(found.minimiser[hit] ^ part).view(np.int64)),
                pa.array(split > 1),
                ids,
                pa.array(found.start[hit] - first[found.row[hit]]),
                pa.array([text[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "split", "doc_id", "start", "words"])

    return marked.mapInArrow(run, "bucket long, split boolean, doc_id long, start long, words binary")


def _sorted_windows(batch: pa.Table, window: int) -> pa.RecordBatch:
    """Sort the windows of whole buckets.

    Gives spans of windows that came earlier in their bucket, and for split buckets
    the first of each window with its hash, to be compared with the other parts.
    """
    *_, hashes, first = _read(pa.concat_arrays(batch.column("words").chunks))
    counts = np.maximum(np.diff(first) - window + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    value = word_runs(hashes, window)[first[row] + nth]
    doc = batch.column("doc_id").to_numpy()[row]
    start = batch.column("start").to_numpy()[row] + nth
    split = batch.column("split").to_numpy()[row]
    key = mix(value ^ batch.column("bucket").to_numpy().view(np.uint64)[row])
    order = np.lexsort((start, doc, key))
    key, value, doc, start, split = key[order], value[order], doc[order], start[order], split[order]
    new = np.append(True, key[1:] != key[:-1])
    lead = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    later = np.flatnonzero((doc != doc[lead]) | (start != start[lead]))
    later = later[np.lexsort((start[later], doc[later]))]
    where, at = doc[later], start[later]
    apart = (where[1:] != where[:-1]) | (at[1:] > at[:-1] + 1)
    begin, end = np.flatnonzero(np.append(True, apart)[: len(at)]), np.flatnonzero(np.append(apart, True)[: len(at)])
    lone = np.flatnonzero(new & split)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([where[begin], doc[lone]])),
            pa.array(np.concatenate([at[begin], start[lone]])),
            pa.array(np.concatenate([at[end], start[lone]])),
            pa.array(np.concatenate([np.zeros(len(begin), np.int64), value[lone].view(np.int64)]), mask=np.arange(len(begin) + len(lone)) < len(begin)),
        ],
        ["doc_id", "start", "stop", "open"],
    )


def repeated_spans(kmers: DataFrame, window: int) -> DataFrame:
    """``(doc_id, start, stop)``: first to last window of every stretch of windows that also start earlier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            buckets = table.column("bucket").to_numpy()
            whole = int(np.searchsorted(buckets, buckets[-1]))  # the last bucket may go on in the next batch
            if whole:
                yield _sorted_windows(table.slice(0, whole), window)
            rest = table.slice(whole)
        if rest is not None:
            yield _sorted_windows(rest, window)

    sorted_kmers = kmers.repartition("bucket").sortWithinPartitions("bucket")
    found = sorted_kmers.mapInArrow(run, "doc_id long, start long, stop long, open long").checkpoint()
    opened = found.where("open is not null").select("open", F.struct("doc_id", "start").alias("place"))
    earliest = opened.groupBy("open").agg(F.min("place").alias("earliest"))
    late = opened.join(earliest, "open").where("place > earliest")
    return (
        found.where("open is null")
        .select("doc_id", "start", "stop")
        .union(late.select("place.doc_id", "place.start", F.col("place.start").alias("stop")))
    )


def cut_spans(marked: DataFrame, window: int) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)``: texts without the words that their ``spans`` of windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _opened(batches):
            data, offsets = single_spaced(*column_bytes(texts))
            starts, _, first = find_words(data, offsets)
            spans = batch.column("spans")
            row = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
            begin, stop = (spans.flatten().field(name).to_numpy() + first[row] for name in ("start", "stop"))
            change = np.zeros(len(starts) + 1, dtype=np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, stop + window, -1)
            gone = np.cumsum(change)[:-1] > 0
            # each word goes with the space after it
            edges = np.append(starts, len(data))
            kept = data[np.repeat(~gone, np.diff(edges))].tobytes()
            ends = np.append(0, np.cumsum(np.diff(edges) * ~gone))[first].tolist()
            removed = np.diff(np.append(0, np.cumsum(gone))[first])
            columns = [
                batch.column("doc_id"),
                pa.array([kept[a:b].rstrip(b" ") for a, b in zip(ends, ends[1:])], pa.binary()).cast(pa.string()),
                pa.array(np.diff(first)),
                pa.array(removed),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    return marked.mapInArrow(run, "doc_id long, text string, n_words long, n_removed long")


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)``: every text without passages that also start earlier.

    A word goes if some window of ``window`` words that covers it also starts in a
    document with a smaller ``doc_id``, or earlier in its own. Windows are judged on
    the input, not on what is left. The kept words are joined by one space. Null texts
    and texts under ``window`` words lose nothing; a null text comes back empty. Rows
    that share a ``doc_id`` and a text count as one document and do not remove each
    other. Windows are told apart by 64-bit hashes within their bucket. Other columns
    are not read. An empty table gives an empty result.
    """
    if window < RUN:
        raise ValueError(f"a window needs {RUN} words or more")
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = minimisers(texts, window)
    # stored, so that the join below can split a hot minimiser
    repeated = (
        found.groupBy("minimiser")
        .agg(F.count("*").alias("rows"), F.max("again").alias("again"))
        .where("rows > 1 or again")
        .select("minimiser", F.ceil(F.col("rows") / BUCKET_ROWS).cast("long").alias("parts"))
        .checkpoint()
    )
    wanted = (
        found.select("doc_id", "minimiser")
        .join(repeated, "minimiser")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("minimiser", "parts")).alias("wanted"))
    )
    small = compressed(texts)
    spans = repeated_spans(packed(small.join(wanted, "doc_id"), window), window)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,stop:bigint>>")
    marked = small.join(spans, "doc_id", "left").withColumn("spans", F.coalesce("spans", none))
    return cut_spans(marked, window)


def repeat_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Words and removed words of every document, with a checksum of the text that is left."""
    left = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

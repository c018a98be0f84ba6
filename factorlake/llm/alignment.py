"""Align the tokens of two tokenizers over a corpus, and count which tokens go together.

Two tokens of a text are linked where their byte ranges overlap. A first pass over the
documents stores their tokens. The distinct pairs of linked tokens get a minimal
perfect hash, so that a dense vector of counts, without keys, can say how many
documents hold each pair. Every task fills one such vector, and a tree of sums brings them
down to one. A last pass aligns the stored tokens again and looks the counts up; the
pair kept at a hash tells whether the key is the one asked for.

One tokenizer is a byte-level BPE, kept in the JSON format of ``tokenizers`` and run by
``tiktoken``, the other a BPE with byte fallback run by ``sentencepiece``. Tokens of neither reach
across a single space between two letters, so longer texts are encoded in parts that end there.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import new_run_folder
from .text import mix, slices

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# Text encoded at a time, and the length from which a text is encoded in parts.
SLICE_BYTES = 1 << 20
PART_CHARS = 1 << 16

# Distinct pairs counted in one pass; more take a pass for each so many.
PASS_PAIRS = 1 << 22

# Count vectors added up by one task.
FAN = 16

PARTING = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")

# How byte-level BPE splits a text before it merges bytes.
BYTE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Vocabulary(NamedTuple):
    """The bytes of all tokens end to end, where each one's begin, and its length."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray


def vocabulary(tokens: list[bytes]) -> Vocabulary:
    size = np.array([len(token) for token in tokens], dtype=np.int64)
    return Vocabulary(np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(size) - size, size)


def load_tokenizers(byte_file: str, piece_file: str) -> tuple:
    """Both tokenizers and the vocabularies of their tokens' bytes.

    They travel to the tasks as they are, so only the driver reads the files.
    """
    from sentencepiece import SentencePieceProcessor
    from tiktoken import Encoding

    with open(byte_file, encoding="utf-8") as file:
        model = json.load(file)["model"]
    with open(piece_file, "rb") as file:
        other = SentencePieceProcessor(model_proto=file.read())
    # byte-level tokens write a byte as its own character if that is printable, else as one of those from U+0100 on
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in printable]
    letter = {chr(byte): byte for byte in printable} | {chr(256 + nth): byte for nth, byte in enumerate(hidden)}
    merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    usual = {*merged, *(model["vocab"][sign] for sign in letter)}  # the others stand for marks, not for text
    if merged != sorted(merged):
        raise ValueError(f"{byte_file}: its tokens are not numbered in the order of its merges")
    ranks = {bytes(map(letter.get, name)): number for name, number in model["vocab"].items() if number in usual}
    one = Encoding("byte-level", pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={})
    spelt = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        spelt[number] = token
    pieces = [
        bytes([int(other.id_to_piece(number)[1:-1], 16)])
        if other.is_byte(number)
        else other.id_to_piece(number).replace("▁", " ").encode()
        for number in range(other.get_piece_size())
    ]
    return one, other, tuple(vocabulary(spelt)), tuple(vocabulary(pieces))


def _parts(text: str) -> list[str]:
    """A text cut at single spaces, which are left out, into parts of ``PART_CHARS`` characters or somewhat more."""
    parts, start = [], 0
    while len(text) - start > PART_CHARS:
        space = PARTING.search(text, start + PART_CHARS)
        if space is None:
            break
        parts.append(text[start : space.start()])
        start = space.end()
    return [*parts, text[start:]]


def _spelt(tokens: np.ndarray, words: Vocabulary) -> np.ndarray:
    """The bytes that tokens stand for."""
    size = words.size[tokens]
    total = np.cumsum(size)
    return words.data[np.repeat(words.start[tokens] - total + size, size) + np.arange(total[-1] if len(total) else 0)]


def encode(texts: list[str | None], tools: tuple) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The tokens of each text by both tokenizers; none for a text that is null or empty or that its tokens do not spell."""
    one, other, *words = tools
    parts = [_parts(text) if text else [] for text in texts]
    flat = [part for text in parts for part in text]
    ones = [one.encode_to_numpy(" " + part, disallowed_special=()).astype(np.int64) for part in flat]
    others = [np.array(found, dtype=np.int64) for found in other.encode(flat, num_threads=1)]
    nothing = np.zeros(0, dtype=np.int64)
    result: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
    at = 0
    for text, own in zip(texts, parts):
        pair = [np.concatenate([nothing, *tokens[at : at + len(own)]]) for tokens in (ones, others)]
        at += len(own)
        if own and any(_spelt(tokens, Vocabulary(*table)).tobytes() != (" " + text).encode() for tokens, table in zip(pair, words)):
            pair = [nothing, nothing]
        for tokens, found in zip(pair, result):
            found.append(tokens)
    return result


class Links(NamedTuple):
    """Linked tokens of many texts in order: the number of each in its list, where both end, and each text's first link."""

    one: np.ndarray
    other: np.ndarray
    shut: np.ndarray
    first: np.ndarray


def link(ones: np.ndarray, others: np.ndarray, sizes: list[np.ndarray], tables: tuple) -> Links:
    """Link the tokens of texts laid end to end; ``sizes`` has the number of tokens of each text by both tokenizers.

    Both lists spell the same bytes. Between two neighbouring ends of tokens lies exactly one pair of overlapping ones.
    """
    ends = [np.cumsum(table[2][tokens]) for tokens, table in zip((ones, others), tables)]
    marks = np.zeros(int(ends[0][-1]) + 1 if len(ends[0]) else 1, dtype=np.uint8)
    marks[ends[0]] |= 1
    marks[ends[1]] |= 2
    cuts = np.flatnonzero(marks)
    one, other = marks[cuts] & 1, marks[cuts] >> 1
    until = np.append(0, ends[0])[np.append(0, np.cumsum(sizes[0]))]
    return Links(
        np.cumsum(one, dtype=np.int64) - one,
        np.cumsum(other, dtype=np.int64) - other,
        (one & other).astype(bool),
        np.searchsorted(cuts, until, side="right") * (until > 0),
    )


def _decimals(most: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of all numbers up to ``most``, at the right of their rows, and how many each has."""
    numbers, width = np.arange(most + 1), len(str(most))
    powers = 10 ** np.arange(width - 1, -1, -1)
    return (48 + numbers[:, None] // powers % 10).astype(np.uint8), np.maximum((numbers[:, None] >= powers).sum(axis=1), 1)


def _written(ones: np.ndarray, others: np.ndarray, links: Links) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2``, and where each group ends in it."""
    shut = np.flatnonzero(links.shut)
    upto = [links.one[shut] + 1, links.other[shut] + 1]  # tokens up to each group's end
    count = [np.diff(np.append(0, tokens)) for tokens in upto]
    total = len(ones) + len(others)
    at_one = np.arange(len(ones)) + np.repeat(np.append(0, upto[1])[:-1], count[0])
    at_other = np.arange(len(others)) + np.repeat(upto[0], count[1])
    tokens = np.zeros(total, dtype=np.int64)
    tokens[at_one], tokens[at_other] = ones, others
    digits, count_digits = _decimals(int(tokens.max(initial=0)))
    width = digits.shape[1]
    ends = upto[0] + upto[1] - 1
    signs = np.full((total, width + 1), ord(","), dtype=np.uint8)
    signs[:, :width] = digits[tokens]
    signs[ends - count[1], width] = ord("|")
    signs[ends, width] = ord(";")
    size = count_digits[tokens]
    used = np.arange(width + 1) >= width - size[:, None]
    return signs[used], np.cumsum(size + 1)[ends]


def _token_dtype(tables: tuple) -> np.dtype:
    return np.dtype("<u2" if max(len(table[2]) for table in tables) <= 1 << 16 else "<u4")


def store_tokens(documents: DataFrame, tools, folder: str) -> DataFrame:
    """Write and read back each document's tokens, as packed numbers, with the size and a digest of its alignment.

    ``row`` tells the rows apart. Documents without tokens have zeros and an empty digest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = tools.value[2:]
        packed = _token_dtype(tables)
        for batch in slices(batches, "text", SLICE_BYTES):
            found = encode(batch.column("text").to_pylist(), tools.value)
            ones, others = (np.concatenate(tokens) for tokens in found)
            sizes = [np.array([len(tokens) for tokens in side]) for side in found]
            links = link(ones, others, sizes, tables)
            text, ends = _written(ones, others, links)
            groups = np.append(0, np.cumsum(links.shut))[links.first]
            starts = np.append(0, ends)[groups]
            written = text.tobytes()
            digests = [
                hashlib.sha256(written[start : end - 1]).hexdigest() if end > start else "" for start, end in zip(starts, starts[1:])
            ]
            columns = [
                batch.column("row"), batch.column("doc_id"),
                *(pa.array([tokens.astype(packed).tobytes() for tokens in side], pa.binary()) for side in found),
                *(pa.array(size, pa.int64()) for size in sizes),
                pa.array(np.diff(groups), pa.int64()), pa.array(np.diff(links.first), pa.int64()), pa.array(digests),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "a", "b", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])

    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")
    )
    texts.mapInArrow(
        run,
        "row long, doc_id long, a binary, b binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string",
    ).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def _aligned(batches: Iterator[pa.RecordBatch], tables: tuple) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Stored tokens aligned again: each batch with its links' keys, their tokens in the first vocabulary, and each row's first link."""
    packed = _token_dtype(tables)
    for batch in slices(batches, "a", SLICE_BYTES):
        sides = [np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=packed).astype(np.int64) for name in ("a", "b")]
        sizes = [batch.column(name).to_numpy() for name in ("n_a", "n_b")]
        links = link(*sides, sizes, tables)
        ones = sides[0][links.one]
        yield batch, ones * len(tables[1][2]) + sides[1][links.other], ones, links.first


def distinct_pairs(tokens: DataFrame, tools) -> DataFrame:
    """``pair`` of every two tokens that are linked anywhere: the first one's number times the second vocabulary's size, plus the second's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = np.zeros(0, dtype=np.int64)
        for _, pairs, _, _ in _aligned(batches, tools.value[2:]):
            fresh = np.setdiff1d(pairs, told)
            told = fresh if len(told) > PASS_PAIRS else np.union1d(told, fresh)  # what is told again does no harm
            yield pa.RecordBatch.from_arrays([pa.array(fresh)], ["pair"])

    return tokens.select("a", "b", "n_a", "n_b").mapInArrow(run, "pair long").distinct()


def perfect_hash(keys: np.ndarray) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray]:
    """A minimal perfect hash of distinct numbers, and the numbers in its order.

    Each level is a field of bits, two for each number that is left. Numbers that have a bit to themselves
    set it and are placed, the others go on to the next level. A number's hash is the count of bits set before its own.
    """
    levels, ordered, placed, left = [], [np.zeros(0, dtype=np.int64)], 0, keys
    while len(left):
        size = 2 * len(left) + 64
        at = _level_hash(left, len(levels), size)
        alone = np.bincount(at, minlength=size)[at] == 1
        order = np.argsort(at[alone])
        ordered.append(left[alone][order])
        bits = np.zeros(size // 64 * 64 + 64, dtype=np.uint8)
        bits[at[alone]] = 1
        words = np.packbits(bits, bitorder="little").view("<u8")
        before = placed + np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
        levels.append((size, words, before))
        placed += int(alone.sum())
        left = left[~alone]
    return levels, np.concatenate(ordered)


def _level_hash(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def hash_of(keys: np.ndarray, levels: list, ordered: np.ndarray) -> np.ndarray:
    """The hash of each key, or -1 for keys that the hash was not made for."""
    found = np.full(len(keys), -1, dtype=np.int64)
    live = np.arange(len(keys))
    for level, (size, words, before) in enumerate(levels):
        at = _level_hash(keys[live], level, size)
        word, bit = words[at >> 6], (at & 63).astype(np.uint64)
        hit = (word >> bit) & np.uint64(1) == 1
        below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        found[live[hit]] = (before[at >> 6] + below)[hit]
        live = live[~hit]
    if len(ordered):
        found[ordered[found] != keys] = -1
    return found


def count_documents(tokens: DataFrame, tools, table) -> np.ndarray:
    """How many documents hold each pair, as one vector by the pairs' hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, ordered = table.value
        counts = np.zeros(len(ordered), dtype=np.int64)
        for batch, pairs, _, first in _aligned(batches, tools.value[2:]):
            kinds = len(tools.value[2][2]) * len(tools.value[3][2])
            once = np.unique(np.repeat(np.arange(batch.num_rows), np.diff(first)) * kinds + pairs) % kinds
            hashes = hash_of(once, levels, ordered)
            np.add.at(counts, hashes[hashes >= 0], 1)
        yield pa.RecordBatch.from_arrays([pa.array([_packed(counts)], pa.binary())], ["counts"])

    def add(vectors: pa.Table) -> pa.Table:
        total = 0
        for counts in vectors.column("counts"):
            total = total + _unpacked(counts.as_py())
        return pa.table({"node": vectors.column("node").slice(0, 1), "counts": pa.array([_packed(total)], pa.binary())})

    vectors = tokens.select("a", "b", "n_a", "n_b").mapInArrow(count, "counts binary")
    vectors = vectors.select(F.spark_partition_id().cast("long").alias("node"), "counts").checkpoint()
    while (nodes := vectors.count()) > 1:
        vectors = vectors.select(F.floor(F.col("node") / FAN).alias("node"), "counts")
        vectors = vectors.groupBy("node").applyInArrow(add, "node long, counts binary")
        if nodes > FAN:
            vectors = vectors.checkpoint()
    rows = vectors.collect()
    return _unpacked(rows[0]["counts"]) if rows else np.zeros(0, dtype=np.int64)


def _packed(counts: np.ndarray) -> bytes:
    return len(counts).to_bytes(8, "little") + pa.compress(counts.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], size * 8, codec="zstd", asbytes=True), dtype=np.int64)


def align_tokens(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Each document's alignment of the tokens of two tokenizers, rated by the whole corpus.

    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), of groups between places where both have a token's
    end, and of links; ``n_best``, the links to a token that goes with the first one in more documents than any other
    (or as many); ``count_sum``, the documents that hold each link's pair, added up; and ``groups_sha256``. A text that
    is null or empty, or that the tokens of either tokenizer do not spell byte by byte, has zeros and an empty digest.
    Rows with equal ids are documents of their own. Other columns are not read.
    """
    spark = documents.sparkSession
    tools = spark.sparkContext.broadcast(load_tokenizers(byte_file, piece_file))
    tokens = store_tokens(documents, tools, new_run_folder(spark, "tokens"))
    pairs = distinct_pairs(tokens, tools).checkpoint()
    passes = max(-(-pairs.count() // PASS_PAIRS), 1)
    best = np.zeros(len(tools.value[2][2]), dtype=np.int64)
    tables = []
    for number in range(passes):
        part = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == number).toArrow()
        levels, ordered = perfect_hash(part.column("pair").to_numpy())
        counts = count_documents(tokens, tools, spark.sparkContext.broadcast((levels, ordered)))
        np.maximum.at(best, ordered // len(tools.value[3][2]), counts)
        tables.append(spark.sparkContext.broadcast((levels, ordered, counts)))
    rated = _rate(tokens, tools, tables[0], best)
    for table in tables[1:]:
        rated = rated.union(_rate(tokens, tools, table, best))
    if passes > 1:
        rated = rated.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
        rated = tokens.drop("a", "b").join(rated, "row")
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _rate(tokens: DataFrame, tools, table, best: np.ndarray) -> DataFrame:
    """Add each row's links to best partners, and the sum of its links' counts, as far as ``table`` has their pairs."""
    kept = [name for name in tokens.columns if name not in ("a", "b")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, ordered, counts = table.value
        for batch, pairs, ones, first in _aligned(batches, tools.value[2:]):
            hashes = hash_of(pairs, levels, ordered)
            count = np.where(hashes >= 0, np.append(counts, 0)[hashes], 0)
            sums = [np.diff(np.append(0, np.cumsum(part))[first]) for part in ((count == best[ones]) & (count > 0), count)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), *(pa.array(part, pa.int64()) for part in sums)], [*kept, "n_best", "count_sum"]
            )

    fields = ", ".join(f"{name} {kind}" for name, kind in tokens.dtypes if name in kept)
    return tokens.mapInArrow(run, f"{fields}, n_best long, count_sum long")


def alignment_listing(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The token alignment of every document; ``tokenizers`` is the folder of both files, by default that of ``TOKENIZER_DIR``."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return align_tokens(documents, f"{tokenizers}/{BYTE_FILE}", f"{tokenizers}/{PIECE_FILE}")

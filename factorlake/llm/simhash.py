"""Find near-duplicate documents by the bits of their SimHash fingerprints.

Fingerprints that differ in at most ``most_bits`` bits are linked, and linked
documents form a group. Pairs are found by the generalised pigeonhole rule: cut
the 64 bits into parts and give part ``i`` a threshold ``t_i``, with the sum of
``t_i + 1`` equal to ``most_bits + 1``. Two linked fingerprints then differ in at
most ``t_i`` bits in at least one part. Bits that tend to agree go to the same
part, and the thresholds are the cheapest ones by the candidate counts that the
fingerprints themselves predict.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir
from .components import connected
from .text import mix, slices

BITS = 64

# Members of a bucket that are compared in one go; larger buckets are compared block by block.
BLOCK_ROWS = 2048

# What writing and sorting one key costs, in comparisons of two fingerprints.
KEY_COST = 50.0


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of one text: a bit is set if it is set in over half the shingles' hashes.

    Letters A-Z count as lower case. A text of fewer words than a shingle is one
    shingle; a null text or one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[start:end], 42) for start, end in zip(starts, ends)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, print)`` for every document, with the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary())
            prints = np.array([fingerprint(text.as_py(), shingle) for text in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, print long"
    )


def _summed(prints: DataFrame, measure) -> np.ndarray:
    """Add up ``measure(fingerprints)``, an array of fixed size, over all fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + measure(batch.column(0).to_numpy().view(np.uint64)).ravel()
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(float))], ["at", "n"])

    rows = prints.select("print").mapInArrow(run, "at long, n double").groupBy("at").agg(F.sum("n")).collect()
    return np.array([n for _, n in sorted(map(tuple, rows))])


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def group_bits(agreement: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits to parts of near-equal size, each next bit to the part it agrees with most."""
    left, groups = set(range(BITS)), []
    for size in (BITS // parts + (part < BITS % parts) for part in range(parts)):
        rest = sorted(left)
        group = [max(rest, key=lambda bit: agreement[bit, rest].sum())]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda bit: agreement[bit, group].sum()))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(costs: np.ndarray, most_bits: int) -> tuple[float, list[int]]:
    """Thresholds, -1 to skip a part, with the least total cost; ``costs[part][threshold + 1]``.

    Dynamic programming over parts and the budget of ``most_bits + 1`` that the
    parts' ``threshold + 1`` add up to.
    """
    best = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for extra in range(min(len(row) - 1, most_bits + 1 - spent) + 1):
                option = (cost + row[extra], [*chosen, extra - 1])
                step[spent + extra] = min(step.get(spent + extra, option), option)
        best = step
    return best.get(most_bits + 1, (np.inf, []))


def plan_parts(prints: DataFrame, most_bits: int) -> list[tuple[list[int], int]]:
    """Choose the parts and their thresholds from statistics of all fingerprints."""

    def together(values: np.ndarray) -> np.ndarray:
        bits = _bits(values).astype(np.float32)
        return np.vstack([bits.T @ bits, np.full((1, BITS), len(values))])

    sums = _summed(prints, together)
    if not len(sums):
        return []
    sums = sums.reshape(BITS + 1, BITS)
    rows = sums[-1, 0]
    share = np.diag(sums[:-1]) / rows
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    agreement = np.abs(sums[:-1] / rows - np.outer(share, share)) / np.outer(spread, spread)
    options = [group_bits(agreement, parts) for parts in range(1, most_bits + 2)]
    masks = np.array([sum(1 << bit for bit in group) for groups in options for group in groups], dtype=np.uint64)

    def distances(values: np.ndarray) -> np.ndarray:
        """Distances of each fingerprint to a few others, part by part."""
        counts = np.zeros((len(masks), BITS + 1))
        for shift in range(1, min(len(values), 33)):
            apart = values ^ np.roll(values, shift)
            for at, mask in enumerate(masks):
                counts[at] += np.bincount(np.bitwise_count(apart & mask), minlength=BITS + 1)
        return counts

    counts = _summed(prints, distances).reshape(len(masks), BITS + 1)
    chance = (counts + 1e-9) / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    best, plan, at = np.inf, [], 0
    for groups in options:
        costs = []
        for group in groups:
            width, row = len(group), [0.0]
            # where no pair was seen, bits are taken to differ half the time
            seen = np.maximum(chance[at, : width + 1], [comb(width, d) / 2.0**width for d in range(width + 1)])
            for most in range(min(most_bits, width) + 1):
                shared = sum(seen[d] * comb(width - d, most - d) for d in range(most + 1))
                row.append(rows * rows / 2 * shared + rows * comb(width, most) * KEY_COST)
            costs.append(row)
            at += 1
        cost, thresholds = allocate(costs, most_bits)
        if cost < best:
            best, plan = cost, [(group, most) for group, most in zip(groups, thresholds) if most >= 0]
    return plan


def part_keys(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """``(key, print, doc_id)``: fingerprints within a part's threshold share a key.

    Two values that differ in at most ``t`` bits are equal once the right ``t`` bits
    are struck out, so there is one key for each choice of ``t`` bits of the part.
    """
    masks = [
        sum(1 << bit for bit in group if bit not in struck)
        for group, most in plan
        for struck in combinations(group, most)
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("print").to_numpy().view(np.uint64)
            for number, mask in enumerate(masks):
                keys = mix((values & np.uint64(mask)) ^ mix(np.full(1, number, dtype=np.uint64)))
                columns = [pa.array(keys.view(np.int64)), batch.column("print"), batch.column("doc_id")]
                yield pa.RecordBatch.from_arrays(columns, ["key", "print", "doc_id"])

    return prints.select("print", "doc_id").mapInArrow(run, "key long, print long, doc_id long")


def _roots(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by as few as hold the same nodes together: each node to its group's smallest."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
    kept = root != np.arange(len(nodes))
    return nodes[root[kept]], nodes[kept]


def _links(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows sorted by key: equal keys and at most ``most_bits`` different bits."""
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    live, step, waiting, held = np.arange(len(keys)), 1, [], 0
    while len(live):
        live = live[live + step < len(keys)]
        live = live[keys[live] == keys[live + step]]
        near = live[np.bitwise_count(prints[live] ^ prints[live + step]) <= most_bits]
        if len(near):
            waiting.append((nodes[near], nodes[near + step]))
            held += len(near)
        if held > 500_000:
            found, waiting, held = _roots(*map(np.concatenate, zip(found, *waiting))), [], 0
        step += 1
    return _roots(*map(np.concatenate, zip(found, *waiting))) if waiting else found


def near_links(keyed: DataFrame, most_bits: int) -> DataFrame:
    """``(a, b)`` links that hold together all fingerprints within ``most_bits`` of each other.

    A bucket of more than ``BLOCK_ROWS`` members is cut into blocks, and each pair
    of blocks is compared as a bucket of its own.
    """
    large = keyed.groupBy("key").count().where(F.col("count") > BLOCK_ROWS)
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    dealt = keyed.join(large.select("key", blocks.alias("blocks")), "key", "left")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other))
    )
    bucket = F.explode(F.when(F.col("blocks").isNull(), F.array("key")).otherwise(pairs)).alias("bucket")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), dtype=np.int64)

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            left, right = _links(rows[0], rows[1].view(np.uint64), rows[2], most_bits)
            return pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["a", "b"])

        for batch in batches:
            rows = np.hstack([rest, np.vstack([column.to_numpy() for column in batch.columns])])
            last = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            rows, rest = rows[:, :last], rows[:, last:]  # the last bucket may go on in the next batch
            yield linked(rows)
        yield linked(rest)

    return (
        dealt.select(bucket, "print", "doc_id")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(run, "a long, b long")
    )


def near_duplicates(documents: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """``(doc_id, print, component_id)`` for every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints which differ in at most ``most_bits`` bits; a document without such
    a neighbour has its own. Texts without words share fingerprint zero and are
    linked like any other. Documents with the same ``doc_id`` keep a row each. Documents
    without an id link no others; they get the group of an equal fingerprint, or none.
    Other columns are not read. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    printed = fingerprints(documents, shingle).checkpoint()
    distinct = printed.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    plan = plan_parts(distinct, most_bits)
    if not plan:
        return printed.withColumn("component_id", F.col("doc_id"))
    groups = connected(near_links(part_keys(distinct, plan), most_bits))
    named = distinct.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "print", F.coalesce("component", "doc_id").alias("component_id")
    )
    return printed.join(named, "print", "left").select("doc_id", "print", "component_id")


def near_duplicate_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near-duplicates."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

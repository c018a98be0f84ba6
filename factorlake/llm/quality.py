"""Score the quality of texts with a linear-chain conditional random field over their lines.

The field labels every line of a text good or bad from measures of the line and of
its two neighbours, and from the label of the line before. A text's quality is the
mean probability of its lines being good, weighted by their length and calibrated
on the training texts. The field is trained in numpy on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .language import held_out
from .text import column_bytes, find_words, hash_words, labelled_parts, slices

# The field learns from at most this many texts, and from at most this many characters of each.
SAMPLE_ROWS = 4000
SAMPLE_CHARS = 4000

# A text is called good from this score on.
GOOD = 0.7


class Field(NamedTuple):
    """Weights of the line measures, the 2 x 2 label changes, and the calibration."""

    weights: np.ndarray
    change: np.ndarray
    scale: np.ndarray


def _kinds() -> np.ndarray:
    """Which bytes are capital letters, digits, marks that prose rarely has, and bars."""
    kinds = np.zeros((4, 256), dtype=np.int32)
    kinds[0, 65:91] = 1
    kinds[1, 48:58] = 1
    kinds[2, [ord(sign) for sign in "!#$%&*+<=>@\\^_`{}~"]] = 1
    kinds[3, ord("|")] = 1
    return kinds


def line_measures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of every line with those of its neighbours, line lengths, and each row's first line.

    A row without text is one empty line.
    """
    breaks = np.flatnonzero(data == 10) + 1
    begins = np.sort(np.concatenate([offsets[:-1], breaks]), kind="stable")
    ends = np.append(begins[1:], len(data))
    # a break at a row's end opens one more empty line of that row, which sorts before the next row's first line
    first = np.append(np.searchsorted(breaks, offsets[:-1], side="right") + np.arange(len(offsets) - 1), len(begins))
    size = ends - begins
    shares = [np.diff(np.append(0, np.cumsum(kind[data]))[np.append(begins, len(data))]) / (size + 1) for kind in _kinds()]
    starts, stops, _ = find_words(data, offsets)
    words = hash_words(data, starts, stops)
    at = np.append(np.searchsorted(starts, begins), len(starts))
    again = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])))
    count = np.diff(at)
    shares.append(np.diff(again[at]) / np.maximum(count, 1))
    own = np.column_stack(
        [*shares, *[share > 0.04 for share in shares], np.log1p(size) / 5, size / (count + 1) / 10]
    ).astype(np.float64)
    edge = np.zeros((len(begins), 2))
    edge[first[:-1], 0] = edge[first[1:] - 1, 1] = 1
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[edge[:, 0] == 1] = after[edge[:, 1] == 1] = 0
    return np.hstack([own, before, after, edge, np.ones((len(own), 1))]), size, first


def marginals(lift: np.ndarray, change: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's label probabilities, and the expected count of each label change, by forward-backward.

    ``lift`` is how much a line's measures speak for label 1. All texts take a step
    at once, the longest ones last.
    """
    emit = np.exp(np.column_stack([-lift, lift]) / 2 - np.abs(lift)[:, None] / 2)
    step = np.exp(change)
    lines = np.diff(first)
    order = first[:-1][np.argsort(-lines, kind="stable")]
    live = np.searchsorted(np.sort(-lines), -np.arange(lines.max(initial=0)), side="left")
    ahead, behind = emit / emit.sum(axis=1, keepdims=True), np.ones_like(emit)
    for nth in range(1, len(live)):
        at = order[: live[nth]] + nth
        ahead[at] = (ahead[at - 1] @ step) * emit[at]
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    for nth in range(len(live) - 1, 0, -1):
        at = order[: live[nth]] + nth
        behind[at - 1] = (emit[at] * behind[at]) @ step.T
        behind[at - 1] /= behind[at - 1].sum(axis=1, keepdims=True)
    chance = ahead * behind
    inner = np.setdiff1d(np.arange(len(lift)), first[:-1])
    pairs = ahead[inner - 1][:, :, None] * step * (emit[inner] * behind[inner])[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return chance / chance.sum(axis=1, keepdims=True), pairs.sum(axis=0)


def _overall(field: Field, measures: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log-odds of the length-weighted mean probability of each row's lines."""
    good = marginals(measures @ field.weights, field.change, first)[0][:, 1]
    mean = np.add.reduceat(good * (size + 1), first[:-1]) / np.add.reduceat(size + 1, first[:-1])
    mean = np.clip(mean, 1e-4, 1 - 1e-4)
    return np.log(mean / (1 - mean))


def train(texts: list[str], labels: list[int], rounds: int = 150) -> Field:
    """Fit the field to texts labelled 0 or 1, taking each line to be like its text; then calibrate."""
    measures, size, first = line_measures(*column_bytes(pa.array(texts, pa.string())))
    labels = np.array(labels)
    lines = np.diff(first)
    truth = np.repeat(labels, lines)
    seen = np.diag([float((lines - 1)[labels == label].sum()) for label in (0, 1)])
    field = Field(np.zeros(measures.shape[1]), np.zeros((2, 2)), np.array([1.0, 0.0]))
    values = np.zeros(measures.shape[1] + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, rounds + 1):
        chance, pairs = marginals(measures @ field.weights, field.change, first)
        slope = np.concatenate([measures.T @ (chance[:, 1] - truth), (pairs - seen).ravel()]) / len(truth) + 1e-4 * values
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        values -= 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        field = Field(values[:-4].copy(), np.clip(values[-4:].reshape(2, 2), -3, 3), field.scale)
    odds = _overall(field, measures, size, first)
    known = np.column_stack([odds, np.ones(len(odds))])
    scale = field.scale
    for _ in range(25):  # logistic regression of the labels on the log-odds, by Newton's method
        chance = 1 / (1 + np.exp(-known @ scale))
        bend = known.T @ (known * (chance * (1 - chance))[:, None]) + np.eye(2)
        scale = scale - np.linalg.solve(bend, known.T @ (chance - labels) + (scale - [1, 0]))
    return field._replace(scale=scale)


def learn(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Field | None:
    """Train on at most ``sample_rows`` documents that ``labels`` calls 0 or 1 in ``quality``; None if there are none."""
    known = labels.where("quality in (0, 1)").join(documents.select("doc_id"), "doc_id", "left_semi")
    rows = labelled_parts(documents, known, "quality", SAMPLE_CHARS, sample_rows)
    return train([row.text for row in rows], [row.label for row in rows]) if rows else None


def score_quality(documents: DataFrame, field: Field | None) -> DataFrame:
    """``(doc_id, score)`` for every document: from 0 to 1, higher for better text, over all its lines.

    A null text scores like an empty one: as one line without words. Without a
    trained field every score is 0.5. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = np.full(batch.num_rows, 0.5)
            if field is not None:
                measures, size, first = line_measures(*column_bytes(batch.column("text")))
                scores = 1 / (1 + np.exp(-field.scale[0] * _overall(field, measures, size, first) - field.scale[1]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, score double")


def quality_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, whether it is good, and whether it was kept from training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    found = score_quality(documents, learn(documents, labels.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))

"""Tell the language of texts with a small convolutional network over their bytes.

Filters of several widths slide over windows of a fixed number of bytes; the
strongest answer of each filter in a window goes to a softmax over the languages.
The network is trained in numpy on a bounded sample of labelled texts. A whole
text is cut into windows, and their predictions are averaged by the letters they
hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .text import column_bytes, labelled_parts, slices

ADDED = (StructField("lang_pred", StringType()), StructField("score", DoubleType()))

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
DEPTH = 8

# Rows that the network learns from at most.
SAMPLE_ROWS = 4000

_UPPER = np.arange(65, 91)


class Network(NamedTuple):
    """Weights: bytes to vectors, filters of the greatest width, and the softmax layer."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def lowered(data: np.ndarray) -> np.ndarray:
    """Lower case for A-Z and for the accented Latin letters of two bytes; runs of other signs count as spaces."""
    data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    data[accented] += ((data[accented] >= 0x80) & (data[accented] <= 0x9E)) * np.uint8(32)
    data[(data < 97) | ((data > 122) & (data < 128))] = 32
    return data


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's bytes cut into windows of ``WINDOW`` bytes, the last one filled with spaces, and each window's row."""
    counts = -(-np.diff(offsets) // WINDOW)
    rows = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[rows] + nth * WINDOW
    at = starts[:, None] + np.arange(WINDOW)
    cut = np.append(data, np.uint8(32))[np.minimum(at, len(data))]
    cut[at >= offsets[rows + 1][:, None]] = 32
    return cut, rows


def _views(net: Network, cut: np.ndarray) -> np.ndarray:
    """The vectors of every ``max(WIDTHS)`` neighbouring bytes, side by side."""
    wide = max(WIDTHS)
    deep = net.vectors[cut]
    shape = (len(cut), cut.shape[1] - wide + 1, wide * DEPTH)
    return np.lib.stride_tricks.as_strided(deep, shape, deep.strides, writeable=False)


def strongest(net: Network, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest answer in each window, and the answers themselves."""
    answers = np.ascontiguousarray(_views(net, cut)).reshape(-1, net.filters.shape[0]) @ net.filters
    answers = answers.reshape(len(cut), -1, net.filters.shape[1])
    return np.maximum(answers.max(axis=1) + net.bias, 0), answers


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def train(texts: list[str], languages: list[str], rounds: int = 6, seed: int = 3) -> Network:
    """Fit the network to labelled texts with Adam; each language counts equally."""
    names = sorted(set(languages))
    draw = np.random.default_rng(seed)
    wide, count = max(WIDTHS), FILTERS * len(WIDTHS)
    # a narrow filter is a wide one whose last weights stay zero
    shape = np.repeat((np.arange(wide)[:, None] < np.array(WIDTHS)).astype(np.float32), DEPTH, axis=0)
    shape = np.repeat(shape, FILTERS, axis=1)
    weights = [
        draw.normal(0, 0.5, (256, DEPTH)),
        draw.normal(0, 0.3, (wide * DEPTH, count)) * shape,
        np.zeros(count),
        draw.normal(0, 0.3, (count, len(names))),
        np.zeros(len(names)),
    ]
    weights = [weight.astype(np.float32) for weight in weights]
    data, offsets = column_bytes(pa.array(texts, pa.string()))
    cut, rows = windows(lowered(data), offsets)
    truth = np.searchsorted(names, languages)[rows]
    worth = len(truth) / len(names) / np.maximum(np.bincount(truth, minlength=len(names)), 1)
    pace = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    step = 0
    for _ in range(rounds):
        for batch in np.array_split(draw.permutation(len(cut)), max(1, len(cut) // 64)):
            net = Network(names, *weights)
            top, answers = strongest(net, cut[batch])
            slope = softmax(top @ net.out + net.out_bias)
            slope[np.arange(len(batch)), truth[batch]] -= 1
            slope *= (worth[truth[batch]] / len(batch))[:, None].astype(np.float32)
            back = (slope @ net.out.T) * (top > 0)
            where = answers.argmax(axis=1)  # only the strongest place of each filter learns
            seen = _views(net, cut[batch])[np.arange(len(batch))[:, None], where]
            spread = np.einsum("bf,kf->bfk", back, net.filters).reshape(len(batch), count, wide, DEPTH)
            read = cut[batch][np.arange(len(batch))[:, None, None], where[:, :, None] + np.arange(wide)]
            vectors = np.zeros_like(net.vectors)
            np.add.at(vectors, read, spread)
            slopes = [vectors, np.einsum("bf,bfk->kf", back, seen) * shape, back.sum(0), top.T @ slope, slope.sum(0)]
            step += 1
            for at, (weight, gradient, (mean, square)) in enumerate(zip(weights, slopes, pace)):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                move = (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
                weights[at] = (weight - 0.01 * move).astype(np.float32)
    return Network(names, *weights)


def predict(net: Network, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and probability for every text; texts without a letter are unknown, with probability 0."""
    data, offsets = column_bytes(column)
    lettered = ((data | 32) >= 97) & ((data | 32) <= 122)
    counts = np.diff(np.append(0, np.cumsum(lettered))[offsets])
    for row in np.flatnonzero(counts == 0):  # letters outside A-Z
        text = column[row].as_py()
        counts[row] = sum(map(str.isalpha, text or ""))
    total = np.zeros((len(column), max(len(net.languages), 1)))
    if net.languages:
        cut, rows = windows(lowered(data), offsets)
        for at in range(0, len(cut), 64):
            part = cut[at : at + 64]
            chance = softmax(strongest(net, part)[0] @ net.out + net.out_bias)
            np.add.at(total, rows[at : at + 64], chance * ((part != 32).sum(axis=1) + 1e-3)[:, None])
    sure = counts > 0 if net.languages else np.zeros(len(column), dtype=bool)
    share = total.max(axis=1) / np.maximum(total.sum(axis=1), 1e-12)
    best = total.argmax(axis=1)
    return [net.languages[which] if known else UNKNOWN for which, known in zip(best, sure)], np.where(sure, share, 0.0)


def learn(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Network:
    """Train on at most ``sample_rows`` rows of ``(doc_id, text, lang)``, on one window of each.

    Texts need a letter of any script. Languages get equal parts of the sample as far
    as they have rows, so rare ones are learned too.
    """
    lettered = labelled.where(F.col("text").rlike(r"\p{L}"))
    rows = labelled_parts(lettered, labelled, "lang", WINDOW, sample_rows, evenly=True)
    if not rows:
        return Network([], *[np.zeros(0)] * 5)
    return train([row.text for row in rows], [row.label for row in rows])


def identify(documents: DataFrame, net: Network) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document, from its whole text.

    ``score`` is the probability of the predicted language. A text that is null or
    has no letter is ``und`` with score 0, and so is every text if the network was
    given no labelled rows. Columns named like an added one are replaced; all others
    pass through.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            languages, scores = predict(net, batch.column("text"))
            columns = [*batch.columns, pa.array(languages, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    texts = documents.drop("lang_pred", "score").withColumn("text", F.col("text").cast("string"))
    return texts.mapInArrow(run, StructType([*texts.schema, *ADDED]))


def held_out(key: str = "doc_id") -> F.Column:
    """Whether a row is kept from training: one in four, by the checksum of its id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def language_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether the document was kept from training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(documents.select("doc_id", "text"), learn(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

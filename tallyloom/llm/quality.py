"""Quality scores from random-indexing word vectors and a small network.

A word's vector has two halves.  The first is its index vector, a few random
signs at places that its hash picks.  The second is its context vector, the
sum of the index vectors of the words next to it in a labelled sample.  A
document is the mean over its words and over marks for their form (letters,
digits or signs, case, length, the same word again), with the mean's length
and the number of words beside it.  A two-layer NumPy network turns that into
a logit, and one temperature, fitted on sample rows that the training did not
see, turns the logit into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.batches import bounded_slices, texts_of

WORDS = 1 << 15
HALF = 32
FORMS = 3 * 3 * 8 + 1
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15
KIND = np.full(256, 3, np.int64)  # 0 white space, 1 letters, 2 digits, 3 signs
KIND[:33] = 0
KIND[48:58] = 2
KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
CAPITAL = np.zeros(256, np.int64)
CAPITAL[65:91] = 1


def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE + 8, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class WordReader:
    """Splits texts into runs of letters, digits or signs; keeps the tables it needs."""

    def __init__(self) -> None:
        self.up, self.down = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """A number below ``WORDS`` and a form for each word of at most ``PIECE`` bytes."""
        data = np.frombuffer(text, np.uint8)
        kind = KIND[data]
        edge = np.flatnonzero(np.concatenate(([True], kind[1:] != kind[:-1], [True]))) if len(data) else np.zeros(1, np.int64)
        start, end = edge[:-1], edge[1:]
        word = kind[start] > 0
        start, end = start[word], end[word]
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)])))
        number = (total[end] - total[start]) * self.down[start]
        number = ((number ^ (number >> np.uint64(29))) * np.uint64(BASE) >> np.uint64(49)).astype(np.int64)
        capitals = np.concatenate(([0], np.cumsum(CAPITAL[data])))
        capitals = capitals[end] - capitals[start]
        length = end - start
        case = np.where(capitals == 0, 0, np.where(capitals == length, 2, 1))
        form = ((kind[start] - 1) * 3 + case) * 8 + np.minimum(length, 8) - 1
        return number, form


def index_vectors() -> np.ndarray:
    """Sparse random signs for every word number and, behind these, every form."""
    draw = np.random.default_rng(7)
    out = np.zeros((WORDS + FORMS, HALF), np.float32)
    for _ in range(4):
        out[np.arange(len(out)), draw.integers(0, HALF, len(out))] += draw.choice([-1, 1], len(out))
    return out


@dataclass
class QualityModel:
    """Word vectors, the network's weights, and the temperature."""

    vectors: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.layers
        return np.maximum((features - self.middle) / self.spread @ first + bias, 0) @ second + last[0]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -40, 40)))


def document_features(reader: WordReader, vectors: np.ndarray, texts: list[str]) -> np.ndarray:
    """Pooled word and form vectors of whole texts; a text without words gives zeros."""
    width = vectors.shape[1]
    sums = np.zeros((len(texts), width))
    forms = np.zeros((len(texts), FORMS))
    count = np.zeros(len(texts))
    for row, text in enumerate(texts):
        data = text.encode("utf-8", "replace")
        for first in range(0, len(data), PIECE):
            number, form = reader.read(data[first:first + PIECE])
            if len(number):
                used, times = np.unique(number, return_counts=True) if len(number) > 2000 else (number, None)
                sums[row] += vectors[used].sum(axis=0) if times is None else times @ vectors[used]
                forms[row] += np.bincount(form, minlength=FORMS)
                forms[row, -1] += np.count_nonzero(number[1:] == number[:-1])
                count[row] += len(number)
    scale = np.maximum(count, 1)[:, None]
    words = sums / scale
    return np.hstack((words, forms / scale @ vectors[WORDS:], np.linalg.norm(words, axis=1)[:, None], forms[:, -1:] / scale, np.log1p(count)[:, None]))


def fit_quality(texts: list[str], labels: list[int], hidden: int = 32, epochs: int = 60) -> QualityModel:
    """Learn word vectors and the network from a labelled sample; without rows every score is one half."""
    reader, index = WordReader(), index_vectors()
    context = np.zeros_like(index)
    for text in texts:
        data = text.encode("utf-8", "replace")
        for first in range(0, len(data), PIECE):
            number, form = reader.read(data[first:first + PIECE])
            for apart in (1, 2):
                for left, right in ((number[:-apart], number[apart:]), (number[apart:], number[:-apart]), (form[:-apart] + WORDS, number[apart:])):
                    if len(left):
                        order = np.argsort(left, kind="stable")
                        words, begin = np.unique(left[order], return_index=True)
                        context[words] += np.add.reduceat(index[right[order]], begin, axis=0)
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1)
    vectors = np.hstack((index, context))
    x = document_features(reader, vectors, texts)
    y = np.array(labels, float)
    draw = np.random.default_rng(11)
    layers = [draw.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
    if not len(x):
        return QualityModel(vectors, np.zeros(x.shape[1]), np.ones(x.shape[1]), layers, 1.0)
    model = QualityModel(vectors, x.mean(axis=0), x.std(axis=0) + 1e-3, layers, 1.0)
    held = np.arange(len(x)) % 5 == 4
    _train(model, x[~held], y[~held], epochs, draw)
    if held.any():
        logit = model.logits(x[held])
        choices = np.geomspace(0.25, 8, 41)
        loss = [np.mean(np.logaddexp(0, -logit / t) * y[held] + np.logaddexp(0, logit / t) * (1 - y[held])) for t in choices]
        model.temperature = float(choices[int(np.argmin(loss))])
    return model


def _train(model: QualityModel, x: np.ndarray, y: np.ndarray, epochs: int, draw, rate: float = 3e-3, decay: float = 1e-3) -> None:
    """Adam on the cross-entropy, in batches of 128."""
    x = (x - model.middle) / model.spread
    speed = [np.zeros_like(w) for w in model.layers]
    size = [np.zeros_like(w) for w in model.layers]
    step = 0
    for _ in range(epochs):
        order = draw.permutation(len(x))
        for first in range(0, len(x), 128):
            rows = order[first:first + 128]
            weight, bias, second, last = model.layers
            inner = np.maximum(x[rows] @ weight + bias, 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ second + last[0], -40, 40))) - y[rows]) / len(rows)
            back = np.outer(error, second) * (inner > 0)
            slopes = [x[rows].T @ back + decay * weight, back.sum(axis=0), inner.T @ error + decay * second, np.array([error.sum()])]
            step += 1
            for i, slope in enumerate(slopes):
                speed[i] = 0.9 * speed[i] + 0.1 * slope
                size[i] = 0.999 * size[i] + 0.001 * slope**2
                model.layers[i] = model.layers[i] - rate * speed[i] / (1 - 0.9**step) / (np.sqrt(size[i] / (1 - 0.999**step)) + 1e-8)


def learn_quality(documents: DataFrame, labels: DataFrame, may_learn: Column, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_documents: int = 5000, sample_bytes: int = 64 << 20) -> QualityModel:
    """Fit a model on a bounded sample of the labelled documents that ``may_learn`` allows.

    The sample holds at most ``sample_documents`` documents and ``sample_bytes``
    of text, in the order of a hash of the id.  Null labels and ids are left
    out; of several labels for one id the smallest counts.
    """
    chosen = (labels.where(may_learn & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_documents))
    texts = (documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
             .join(F.broadcast(chosen), "id"))
    so_far = F.sum(F.octet_length("text")).over(Window.orderBy(F.xxhash64("id"), "id", "text").rowsBetween(Window.unboundedPreceding, 0))
    sample = (texts.withColumn("so_far", so_far).withColumn("row", F.row_number().over(Window.orderBy(F.xxhash64("id"), "id", "text")))
              .where((F.col("so_far") <= sample_bytes) & (F.col("row") <= sample_documents)).select("text", "label").toArrow())
    return fit_quality(sample.column("text").to_pylist(), sample.column("label").to_pylist())


def score_quality(documents: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that a document is of good quality, from its whole text alone.

    All columns stay; an older column named ``score_col`` is replaced.  A null
    text counts as empty and gets the score of a document without words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c.lower() != score_col.lower()]
    schema = documents.select(*kept).schema.add(score_col, "double")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in bounded_slices(batches, text_col):
            found = shared.value.scores(document_features(reader, shared.value.vectors, texts_of(batch, text_col)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=[*batch.schema.names, score_col])

    return documents.select(*kept).mapInArrow(score, schema)

"""Score text quality with random-indexing word vectors and a small calibrated network.

A word's vector sums the random index vectors of its neighbours in the training texts.
Besides its spelling, each word counts by its shape (the kinds of its characters), so new
words still say something. A text is the mean of its words' vectors, joined by its length
and by how much its words repeat. A two-layer network turns that into a logit, and a
temperature fitted on texts it did not learn from turns the logit into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrays import Texts, Words, groups, map_texts, mix

DIMENSIONS, NEIGHBOURS = 64, 2
# Words and shapes share a table of vectors by hash; its size bounds the model.
WORD_ROWS, SHAPE_ROWS = 1 << 15, 1 << 10
_KINDS = np.zeros(256, np.uint64)
for _kind, _signs in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?", b"!", b"'\"-()[]", range(128, 256)], 1):
    _KINDS[list(_signs)] = _kind


def _rows_of(texts: Texts, words: Words) -> np.ndarray:
    """Table rows of each word: one for its spelling, one for its shape."""
    # A shape is the set of kinds in the word and the kinds of its first and last bytes.
    kinds = _KINDS[texts.data]
    seen = np.bitwise_or.reduceat(np.uint64(1) << kinds, words.starts) if len(words) else np.empty(0, np.uint64)
    # reduceat runs up to the next word, so white space adds kind 0 to every shape.
    shape = (seen | np.uint64(1)) * np.uint64(256) + kinds[words.starts] * np.uint64(16) + kinds[words.ends - 1]
    return np.stack([words.keys % np.uint64(WORD_ROWS), WORD_ROWS + mix(shape) % np.uint64(SHAPE_ROWS)]).astype(np.int64)


def _index_vectors() -> np.ndarray:
    """A fixed sparse vector of -1, 0 and 1 for each row of the table."""
    random = np.random.default_rng(7)
    return random.choice(np.array([-1, 0, 1], np.float32), (WORD_ROWS + SHAPE_ROWS, DIMENSIONS), p=[0.05, 0.9, 0.05])


def _mean_vectors(vectors: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean per text of its words' vectors; zero for a text without words.

    Texts are taken one by one, so that only one text's vectors are held at a time.
    """
    out = np.zeros((len(counts), vectors.shape[1]), np.float32)
    ends = np.cumsum(counts)
    for i in np.flatnonzero(counts):
        spelling, shape = rows[:, ends[i] - counts[i]:ends[i]]
        own = vectors[spelling]
        own += vectors[shape]
        out[i] = np.add.reduceat(own, [0])[0]
    return out / np.maximum(counts, 1)[:, None]


@dataclass
class Model:
    """Word vectors, the two layers with the scale of their inputs, and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def score(self, texts: Texts) -> np.ndarray:
        inputs = (features(texts, self.vectors) - self.centre) / self.spread
        return _sigmoid(_logits(self.layers, inputs)[0] / self.temperature)


def features(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    words = texts.words()
    rows, counts = _rows_of(texts, words), np.bincount(words.rows, minlength=len(texts))
    pooled = _mean_vectors(vectors, rows, counts)
    pairs, firsts = words.shingles(2)
    # Share of words and of word pairs that are the first of their kind in the text.
    new = [_first(words.keys, words.rows, len(texts)) / np.maximum(counts, 1),
           _first(pairs, words.rows[firsts], len(texts)) / np.maximum(counts - 1, 1)]
    size = [np.log1p(counts), np.log1p(np.diff(texts.offsets)) - np.log1p(counts), counts < 10]
    return np.column_stack([pooled, *new, *size]).astype(np.float32)


def _first(keys: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    distinct = np.unique(mix(keys + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    return np.bincount(rows[distinct], minlength=n)


def train(parts: list[Texts], labels: np.ndarray, hidden: int = 24, rounds: int = 400, rate: float = 0.01) -> Model:
    """Fit word vectors, network and temperature on labelled texts, given in parts of bounded size.

    Every fifth text is held back from the network and used for the temperature.
    """
    index = _index_vectors()
    total = sum(_word_contexts(texts, index) for texts in parts)
    vectors = total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-6)
    inputs = np.concatenate([features(texts, vectors) for texts in parts])
    centre, spread = inputs.mean(0), inputs.std(0) + 1e-3
    inputs, labels = (inputs - centre) / spread, labels.astype(np.float32)
    learn = np.arange(len(labels)) % 5 != 0 if len(labels) >= 50 else np.ones(len(labels), bool)
    layers = _fit(inputs[learn], labels[learn], hidden, rounds, rate)
    logits, truth = _logits(layers, inputs)[0], labels
    if not learn.all():
        logits, truth = logits[~learn], truth[~learn]
    loss = lambda t: np.mean(np.logaddexp(0, logits / t) - truth * logits / t)
    return Model(vectors, centre, spread, layers, min(np.geomspace(0.5, 10, 60), key=loss))


def _word_contexts(texts: Texts, index: np.ndarray, block: int = 1 << 13) -> np.ndarray:
    """Sum, for every row of the table, of the index vectors found around its words."""
    words = texts.words()
    rows = _rows_of(texts, words)
    total = np.zeros((WORD_ROWS + SHAPE_ROWS, DIMENSIONS), np.float32)
    for at in range(0, len(words), block):
        here = np.arange(at, min(at + block, len(words)))
        around = np.zeros((len(here), DIMENSIONS), np.float32)
        for step in (s for s in range(-NEIGHBOURS, NEIGHBOURS + 1) if s):
            there = np.clip(here + step, 0, len(words) - 1)
            near = index[rows[0][there]] + index[rows[1][there]]
            around += near * ((words.rows[there] == words.rows[here]) & (there != here))[:, None]
        for own in rows:
            order = np.argsort(own[here], kind="stable")
            firsts = np.flatnonzero(np.diff(own[here][order], prepend=-1))
            total[own[here][order][firsts]] += np.add.reduceat(around[order], firsts, axis=0)
    return total


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logits(layers: list[np.ndarray], inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner = np.maximum(inputs @ layers[0] + layers[1], 0)
    return inner @ layers[2] + layers[3], inner


def _fit(inputs: np.ndarray, labels: np.ndarray, hidden: int, rounds: int, rate: float) -> list[np.ndarray]:
    """Adam on the cross-entropy, with a little weight decay."""
    random = np.random.default_rng(11)
    layers = [random.normal(0, 1 / np.sqrt(inputs.shape[1]), (inputs.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, 1 / np.sqrt(hidden), hidden), np.zeros(1)]
    first, second = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    for step in range(1, rounds + 1):
        logits, inner = _logits(layers, inputs)
        error = (_sigmoid(logits) - labels) / len(labels)
        back = np.outer(error, layers[2]) * (inner > 0)
        slopes = [inputs.T @ back, back.sum(0), inner.T @ error, error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            slope = slope + 1e-4 * layers[i] * (layers[i].ndim > 1)
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            layers[i] = layers[i] - rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return layers


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
        usable: Column | None = None, max_rows: int = 4000) -> Model | None:
    """Train on at most `max_rows` labelled documents, drawn evenly by a hash of their ids.

    `usable` says which rows of `labels` may be learnt from. Rows with a NULL label are left
    out. Without any labelled text the result is None.
    """
    drawn = labels.where(F.col(label).isNotNull() & (F.lit(True) if usable is None else usable))
    drawn = drawn.select(key, label).orderBy(F.xxhash64(key), key, label).limit(max_rows)
    # At most `max_rows` ids are broadcast, so documents are read without a shuffle.
    rows = docs.select(key, text).join(F.broadcast(drawn), key).orderBy(F.xxhash64(key), key, label, text).toArrow()
    if not rows.num_rows:
        return None
    parts = [Texts.of(part.column(text)) for batch in rows.to_batches() for part in groups(batch, text)]
    return train(parts, rows.column(label).to_numpy())


def score(docs: DataFrame, model: Model | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `score`, the probability that the whole text is good; 0.5 without a model.

    NULL and empty texts get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        return lambda texts: [pa.array(model.score(Texts.of(texts)).astype(np.float64) if model else [0.5] * len(texts), pa.float64())]

    return map_texts(docs, text, "score double", make, keep)

"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every word ending has a fixed sparse random *index vector*.  A word's vector is the
sum of the index vectors around it over a labelled sample, so words that keep
the same company point the same way.  A document is the mean of its word vectors, with
the length of its mean index vector, which shows repetition.  A two-layer network
turns that into a probability, and a temperature fitted on other rows calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import fold, labelled_sample
from tessera.llm.textcodes import text_bytes, word_codes

TRAINING_ROWS = 6_000
SIZE, BUCKETS, REACH, HIDDEN = 64, 8192, 2, 32
THRESHOLD = 0.3


def _index_vectors() -> np.ndarray:
    random = np.random.default_rng(11)
    out = np.zeros((BUCKETS, SIZE), np.float32)
    for column in range(4):
        out[np.arange(BUCKETS), random.integers(0, SIZE, BUCKETS)] += random.choice([-1.0, 1.0], BUCKETS)
    return out


def _buckets(data: bytes) -> np.ndarray:
    """A number for each word's last three bytes, case and signs included."""
    return (word_codes(data, tail=3) % np.uint64(BUCKETS)).astype(np.int64)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each task: the sums of the index vectors around each word."""
    index, total = _index_vectors(), np.zeros((BUCKETS, SIZE), np.float32)
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            texts = [_buckets(data) for data in text_bytes(batch["text"].slice(at, 256))]
            for step in range(1, REACH + 1):
                near = [w[:-step] * BUCKETS + w[step:] for w in texts] + [w[step:] * BUCKETS + w[:-step] for w in texts]
                pairs, counts = np.unique(np.concatenate(near), return_counts=True)
                if len(pairs):
                    words, heads = np.unique(pairs // BUCKETS, return_index=True)
                    total[words] += np.add.reduceat(index[pairs % BUCKETS] * counts[:, None], heads)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])


def pooled(data: bytes, vectors: np.ndarray) -> np.ndarray:
    """The document's vector: mean word vector, repetition of words and of pairs, and length."""
    out = np.zeros(SIZE + 4)
    words = word_codes(data)
    if len(words):
        found, counts = np.unique(_buckets(data), return_counts=True)
        out[:SIZE] = counts @ vectors[found] / len(words)
        for i, codes in enumerate((words, words[:-1] * np.uint64(3) + words[1:])):
            share = np.unique(codes, return_counts=True)[1] / max(len(codes), 1)
            out[SIZE + i] = np.sqrt((share**2).sum())
            out[SIZE + 2] += len(share) / max(len(codes), 1) / 2
        out[SIZE + 3] = np.log(len(words) + 1)
    return out


@dataclass
class QualityModel:
    """Word vectors, scaling, the network's two layers and its temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.layers
        return np.tanh((rows - self.mean) / self.scale @ first + bias) @ second + last

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows) / self.temperature, -30, 30)))


def _pool(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [pooled(data, vectors).tolist() for data in text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["label"], batch["half"], pa.array(rows, pa.list_(pa.float64()))], ["label", "half", "row"])

    return docs.mapInArrow(pool, "label int, half long, row array<double>")


def train_network(rows: np.ndarray, labels: np.ndarray, steps: int = 3000, seed: int = 3) -> list[np.ndarray]:
    """Two layers by Adam on random batches of scaled rows."""
    random = np.random.default_rng(seed)
    layers = [random.normal(0, rows.shape[1] ** -0.5, (rows.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    first, second = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    for step in range(1, steps + 1):
        some = random.integers(0, len(rows), 256)
        x, y = rows[some], labels[some]
        hidden = np.tanh(x @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - y) / len(y)
        inner = np.outer(error, layers[2]) * (1 - hidden**2)
        gradients = [x.T @ inner + 1e-4 * layers[0], inner.sum(0), hidden.T @ error + 1e-4 * layers[2], error.sum()]
        for i, g in enumerate(gradients):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g**2
            layers[i] = layers[i] - 0.005 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return layers


def fit_quality(sample: DataFrame) -> QualityModel:
    """Word vectors from the whole sample, the network from three quarters of it, the temperature from the rest."""
    parts = sample.coalesce(4).mapInArrow(_contexts, "total binary").collect()
    vectors = sum((np.frombuffer(p[0], np.float32).reshape(BUCKETS, SIZE) for p in parts), np.zeros((BUCKETS, SIZE), np.float32))
    vectors = vectors + _index_vectors()
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
    found = _pool(sample, vectors).toPandas()
    if found["label"].nunique() < 2:
        rate = float(found["label"].mean()) if len(found) else 0.5
        constant = [np.zeros((SIZE + 4, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array(np.log((rate + 0.01) / (1.01 - rate)))]
        return QualityModel(vectors, np.zeros(SIZE + 4), np.ones(SIZE + 4), constant)
    rows, labels = np.stack(found["row"]), found["label"].to_numpy(float)
    order = np.lexsort(rows.T)  # the same order in every run
    rows, labels = rows[order], labels[order]
    mean, scale = rows.mean(0), rows.std(0) + 1e-6
    tuned = np.arange(len(rows)) % 4 == 0
    model = QualityModel(vectors, mean, scale, train_network((rows[~tuned] - mean) / scale, labels[~tuned]))
    logits, truth = model.logits(rows[tuned]), labels[tuned]

    def loss(t: float) -> float:
        return float(np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean())

    model.temperature = min(np.geomspace(0.25, 16, 61), key=loss)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, of each row; a null text scores as an empty one."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([pooled(data, model.vectors) for data in text_bytes(batch["text"])]).reshape(-1, SIZE + 4)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.probability(rows), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document of the table ``documents``; fold 0 of 5 is held out of the fit."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    model = fit_quality(labelled_sample(docs, labels, "quality", fold(5) != 0, TRAINING_ROWS))
    return score_quality(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

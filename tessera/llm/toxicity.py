"""Toxic passages: stretches of text whose words speak for toxicity more than chance explains.

Words get log-odds between toxic and clean documents, with a Dirichlet prior that
keeps rare words near zero.  Words that say nothing cost a little.  A linear scan
over the whole text finds all maximal-scoring segments, that is, every toxic passage.
The chance that clean text of this length has equally good segments follows an
extreme-value law, and its logarithm is mapped to a probability.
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

TRAINING_ROWS = 20_000
# Chosen by cross-validation among the labelled rows that are not held out.
PRIOR_SHARE = 1 / 60
LEAST_ODDS, LEAST_Z = 1.5, 1.5
GAP = 0.1
THRESHOLD = 0.3
_PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,./:;<=>?@[\\]^_`{|}~", b" " * 31)


def _tokens(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words and of their first five bytes, which speak for words never seen."""
    plain = data.lower().translate(_PUNCTUATION)
    return word_codes(plain), word_codes(plain, head=5) + np.uint64(1)


@dataclass
class ToxicityModel:
    """Word scores (sorted by code) and the figures of the extreme-value law and its calibration."""

    codes: np.ndarray
    scores: np.ndarray
    decay: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def word_scores(self, data: bytes) -> np.ndarray:
        words, heads = _tokens(data)
        out = np.full(len(words), -GAP)
        if len(self.codes):
            for codes in (heads, words):
                place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
                known = self.codes[place] == codes
                out[known] = self.scores[place[known]]
            out[1:][words[1:] == words[:-1]] = -GAP  # a word said again at once is no further evidence
        return out

    def passages(self, scores: np.ndarray) -> list[tuple[int, int, float]]:
        """All maximal-scoring segments as (first word, words, score), in order."""
        sums = np.concatenate([[0.0], np.cumsum(scores)])
        found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum at the end, ``lower``
        for i in np.flatnonzero(scores > 0):
            first, end, low, high = int(i), int(i) + 1, float(sums[i]), float(sums[i + 1])
            # A segment joins the nearest one that starts lower, if it ends higher than that one. ``lower`` is the place
            # of that one, so those between are passed over once only and the scan takes linear time.
            lower = len(found) - 1
            while lower >= 0:
                if found[lower][2] < low:
                    if found[lower][3] >= high:
                        break
                    first, low = found[lower][0], found[lower][2]
                    del found[lower + 1:]
                    lower = found.pop()[4]
                else:
                    lower = found[lower][4]
            found.append((first, end, low, high, lower))
        return [(first, end - first, high - low) for first, end, low, high, _ in found]

    def evidence(self, passages: list[tuple[int, int, float]], words: int) -> float:
        """Minus the logarithm of how often clean text of this length has such passages by chance.

        It is taken for the best one, two, ... passages together, and the most telling number counts.
        """
        best = np.sort([p[2] for p in passages])[::-1]
        if not len(best):
            return -float(np.log(max(words, 1)))
        return float((np.cumsum(self.decay * best - np.log(words)) + np.cumsum(np.log(np.arange(1, len(best) + 1)))).max())

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30)))


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, data in zip(batch["label"].to_pylist(), text_bytes(batch["text"])):
            codes = np.unique(np.concatenate(_tokens(data)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes.view(np.int64)), pa.array(np.full(len(codes), label, np.int64))], ["code", "toxic"])


def _chance_decay(scores: np.ndarray, rates: np.ndarray) -> float:
    """The positive root of E[exp(decay * score)] = 1 over words of clean text."""
    low, high = 0.0, 50.0
    for _ in range(60):
        mid = (low + high) / 2
        mean = (1 - rates.sum()) * np.exp(-mid * GAP) + (rates * np.exp(np.minimum(mid * scores, 600))).sum()
        low, high = (mid, high) if mean < 1 else (low, mid)
    return max(low, 1e-3)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method, with a weak pull to zero."""
    design, weights = np.c_[x, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (p - y) + 0.1 * weights
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), gradient)
        weights -= np.clip(step, -2, 2)
    return float(weights[0]), float(weights[1])


def _word_model(sample: DataFrame) -> ToxicityModel:
    """Scores of all words that clearly speak for toxicity.

    The sample has a bounded number of rows, and so the words that reach the model are bounded by its toxic texts.
    """
    counted = sample.mapInArrow(_word_rows, "code long, toxic long").groupBy("code").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).checkpoint()
    n = counted.agg(F.sum("toxic"), F.sum("clean")).first()
    if not n[0] or not n[1]:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0))
    prior = PRIOR_SHARE * (F.col("toxic") + F.col("clean"))
    rest = PRIOR_SHARE * (n[0] + n[1])
    odds = [F.log((F.col(c) + prior) / (total + rest - F.col(c) - prior)) for c, total in (("toxic", n[0]), ("clean", n[1]))]
    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    rows = counted.select("code", (odds[0] - odds[1]).alias("score"), ((F.col("clean") + prior) / (n[1] + rest)).alias("rate"),
                          ((odds[0] - odds[1]) / spread).alias("z")).filter(f"score >= {LEAST_ODDS} and z > {LEAST_Z}").toPandas()
    codes = rows["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    scores, rates = rows["score"].to_numpy(float)[order], rows["rate"].to_numpy(float)[order]
    return ToxicityModel(codes[order], scores, _chance_decay(scores, rates))


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Word scores from a labelled sample; the calibration scores one half by the words of the other."""
    half = _word_model(sample.filter("half = 0"))
    seen = score_toxicity(sample.filter("half = 1").select(F.col("label").alias("doc_id"), "text"), half).select("doc_id", "evidence").toPandas()
    model = _word_model(sample)
    model.slope, model.offset = _logistic(seen["evidence"].to_numpy(), seen["doc_id"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``n_words``, ``evidence``, ``score`` (probability) and ``passages`` of each row.

    ``passages`` lists every toxic passage of the whole text: its first word
    (from 0), its number of words and its score.  A null or empty text has
    none and gets the probability of a text without any toxic word.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            scores = [model.word_scores(data) for data in text_bytes(batch["text"])]
            found = [model.passages(s) for s in scores]
            words = [len(s) for s in scores]
            evidence = np.array([model.evidence(x, n) for x, n in zip(found, words)], float)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(words, pa.int64()), pa.array(evidence), pa.array(model.probability(evidence)),
                pa.array([[dict(zip(("first", "words", "score"), p)) for p in x] for x in found], kind)],
                ["doc_id", "n_words", "evidence", "score", "passages"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words long, evidence double, score double, passages array<struct<first: int, words: int, score: double>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose probability stays below ``threshold``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.word_scores(data) for data in text_bytes(batch["text"])]
            evidence = np.array([model.evidence(model.passages(s), len(s)) for s in scores], float)
            yield batch.filter(pa.array(model.probability(evidence) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents; fold 2 of 4 is held out."""
    return fit_toxicity(labelled_sample(docs, labels, "toxic", fold(4) != 2, rows))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document of the table ``documents``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = train_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages")

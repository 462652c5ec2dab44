"""Document quality by co-training a text view and a metadata view.

Two logistic models see different evidence: one the bytes of the text, the other the
page's metadata and layout. In every round each model labels the unlabelled
documents it is surest about, and the other one learns from them. Both are then
calibrated on labelled documents kept aside and combined to score every document.
Only the sample that the models are fitted on reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .ranks import unit_hash
from .words import hash_words, mix, slices, text_bytes
from .workers import prepare_workers

BYTE_PAIRS = 1024
TEXT_FEATURES = BYTE_PAIRS + 1
#: Byte pairs added to every text's total, so that a few words alone say little.
PRIOR_PAIRS = 60
#: Documents below this score are rejected. Low, because rejecting a clean document costs more than keeping a bad one.
KEPT_FROM = 0.1
#: Byte pairs counted at once; while that is done they take some thirty times their size.
PAIRS_AT_ONCE = 100_000
SOURCE_FEATURES = 64
METADATA = ("source", "lang")
METADATA_FEATURES = SOURCE_FEATURES * len(METADATA) + 3


def _pair_counts(raw: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many byte pairs of each text fall on each hashed place."""
    codes = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(BYTE_PAIRS)).astype(np.int64)
    text = np.repeat(np.arange(len(edges) - 1, dtype=np.int32), np.diff(edges))
    counts = np.zeros((len(edges) - 1, BYTE_PAIRS), np.int64)
    for at in range(0, len(raw) - 1, PAIRS_AT_ONCE):
        some = raw[at:at + PAIRS_AT_ONCE + 1]
        row = text[at:at + len(some) - 1].astype(np.int64)
        places = (row - row[0]) * BYTE_PAIRS + codes[some[:-1].astype(np.int64) * 256 + some[1:]]
        found = counts[row[0]:row[-1] + 1]
        found += np.bincount(places, minlength=found.size).reshape(found.shape)
    return counts


def text_features(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs in each text, and the share of words that repeat the one before."""
    raw, edges = text_bytes(texts)
    counts = _pair_counts(raw, edges)
    words = hash_words(texts)
    again = np.append(0, np.cumsum(np.append(False, words.hashes[1:] == words.hashes[:-1])[:len(words.hashes)]))
    repeated = np.diff(again[words.first]) / (np.diff(words.first) + PRIOR_PAIRS / 6)
    return np.column_stack([np.sqrt(counts / (counts.sum(axis=1, keepdims=True) + PRIOR_PAIRS)), repeated]).astype(np.float32)


def metadata_features(batch: pa.RecordBatch) -> np.ndarray:
    """Hashed source and language, and the layout: length, lines, and bytes per line."""
    texts = batch.column("text")
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    lines = pc.fill_null(pc.count_substring(texts, "\n"), 0).to_numpy(zero_copy_only=False) + 1
    out = np.zeros((len(texts), METADATA_FEATURES), np.float32)
    for k, name in enumerate(METADATA):
        values = batch.column(name).to_pylist()
        slot = np.array([sum(map(ord, f"{v}")) * 31 % SOURCE_FEATURES for v in values], int) + k * SOURCE_FEATURES
        out[np.arange(len(texts)), slot] = 1
    out[:, -3:] = np.log1p(np.stack([size, lines, size / lines], axis=1)) / 10
    return out


@dataclass
class Logistic:
    weights: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 250, rate: float = 0.1) -> Logistic:
    """Full-batch logistic regression by Adam; a single class gives its log odds with one smoothing count."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    w[-1] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    if len(np.unique(y)) < 2:
        return Logistic(w)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        gradient = x.T @ (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - y) / len(y) + penalty * w
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w = w - rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return Logistic(w)


@dataclass
class QualityModel:
    """Calibrated views and the model that combines them."""

    views: list[Logistic]
    calibrations: list[Logistic]
    combined: Logistic

    def score(self, features: list[np.ndarray]) -> np.ndarray:
        """One row per document: the probability of good quality by text, by metadata and by both."""
        logits = np.stack([c.logits(v.logits(x)[:, None]) for v, c, x in zip(self.views, self.calibrations, features)], axis=1)
        return 1 / (1 + np.exp(-np.column_stack([logits, self.combined.logits(logits)])))


def co_train(labelled: list[np.ndarray], y: np.ndarray, unlabelled: list[np.ndarray], rounds: int = 3, share: float = 0.1,
             confidence: float = 0.95) -> QualityModel:
    """Fit both views; every fourth labelled document is kept aside for calibration.

    In each round a view hands on up to ``share`` of the unlabelled documents, the surest first, and only
    those it gives ``confidence`` for their class.
    """
    aside = np.arange(len(y)) % 4 == 3
    data = [[x[~aside], y[~aside]] for x in labelled]
    views = [fit_logistic(*d) for d in data]
    for _ in range(rounds):
        for k, view in enumerate(views):
            p = 1 / (1 + np.exp(-view.logits(unlabelled[k])))
            sure = np.argsort(-np.abs(p - 0.5), kind="stable")[:int(share * len(p))]
            sure = sure[np.abs(p[sure] - 0.5) >= confidence - 0.5]
            other = data[1 - k]
            data[1 - k] = [np.vstack([labelled[1 - k][~aside], unlabelled[1 - k][sure]]), np.append(y[~aside], p[sure] > 0.5)] if len(sure) else other
        views = [fit_logistic(*d) for d in data]
    logits = [v.logits(x[aside])[:, None] for v, x in zip(views, labelled)]
    calibrations = [fit_logistic(z, y[aside]) for z in logits]
    combined = fit_logistic(np.column_stack([c.logits(z) for c, z in zip(calibrations, logits)]), y[aside])
    return QualityModel(views, calibrations, combined)


def _sample(rows: DataFrame, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Both views' features, and the labels, of the ``size`` rows with the smallest seeded hashes."""
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                x = np.hstack([text_features(part.column("text")), metadata_features(part)]).astype(np.float16)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), part.column("quality")], ["x", "quality"])

    got = rows.mapInArrow(run, "x binary, quality double").toPandas()
    x = np.frombuffer(b"".join(got["x"]), np.float16).reshape(len(got), TEXT_FEATURES + METADATA_FEATURES).astype(np.float32)
    return [x[:, :TEXT_FEATURES], x[:, TEXT_FEATURES:]], got["quality"].to_numpy(float)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 4_000) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled and half as many unlabelled rows, chosen by a seeded hash of doc_id."""
    ids = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    chosen = ids.orderBy(unit_hash("doc_id"), "doc_id").limit(sample_rows)
    columns = ["doc_id", "text", *METADATA]
    labelled = docs.select(*columns).join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id")
    others = docs.select("doc_id").join(ids, "doc_id", "left_anti").orderBy(unit_hash("doc_id"), "doc_id").limit(sample_rows // 2)
    unlabelled = docs.select(*columns).join(F.broadcast(others.distinct()), "doc_id").withColumn("quality", F.lit(None).cast("double"))
    x, y = _sample(labelled, sample_rows)
    u, _ = _sample(unlabelled, sample_rows // 2)
    return co_train(x, y, u)


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 4_000) -> DataFrame:
    """Add text_score, metadata_score and score, the probabilities that a document is of good quality.

    ``docs`` has doc_id, text, source and lang; ``labels`` has doc_id and quality (1 good, 0
    bad, others ignored). Null texts count as empty, null metadata as a value of its own.
    Without labels all scores are 0.5, and with one class only they are near its share.
    Every row of ``docs`` is scored, repeated ones alike. Columns of the three names are replaced.
    """
    prepare_workers(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels, sample_rows))
    names = ["text_score", "metadata_score", "score"]
    kept = docs.drop(*names)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                scores = model.value.score([text_features(part.column("text")), metadata_features(part)])
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, scores.T.astype(float))], [*part.schema.names, *names])

    return kept.mapInArrow(run, StructType([*kept.schema, *(StructField(n, DoubleType()) for n in names)]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document, and whether it is kept."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return score_quality(docs, labels).select("doc_id", "text_score", "metadata_score", "score", (F.col("score") >= KEPT_FROM).alias("kept"))

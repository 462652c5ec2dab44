"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word's bytes in both directions and gives every byte position a
probability per language; a document gets the mean over its positions. The state
starts anew at each word (and after ``LONGEST`` bytes of a very long one), so equal words
get equal labels, and each distinct word of a slice of documents is read only once.
The network is trained in numpy by backpropagation through time on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .ranks import unit_hash
from .words import mix, range_hashes, slices, word_spans
from .workers import prepare_workers

LONGEST = 24
HIDDEN = 16
SLICE_BYTES = 4_000_000


@dataclass
class Pieces:
    """Distinct byte pieces as rows of zero-padded bytes, and how texts are made of them."""

    letters: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    text: np.ndarray


def distinct_pieces(texts: pa.Array) -> Pieces:
    spans = word_spans(texts)
    parts = (spans.end - spans.begin + LONGEST - 1) // LONGEST
    word = np.repeat(np.arange(len(parts)), parts)
    begin = spans.begin[word] + LONGEST * (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts))
    end = np.minimum(begin + LONGEST, spans.end[word])
    values = mix(np.arange(256, dtype=np.uint64))
    hashes = np.concatenate([range_hashes(values[spans.raw[lo:hi]], begin[a:b] - lo, end[a:b] - lo)
                             for a, b, lo, hi in _stretches(begin, end)] or [np.empty(0, np.uint64)])
    _, first, piece = np.unique(hashes, return_index=True, return_inverse=True)
    length = (end - begin)[first]
    place = begin[first][:, None] + np.arange(LONGEST)
    padded = np.append(spans.raw, np.zeros(LONGEST, np.uint8))
    letters = np.where(np.arange(LONGEST) < length[:, None], padded[place], 0).astype(np.uint8)
    return Pieces(letters, length, piece, (np.searchsorted(spans.first, word, side="right") - 1))


def _stretches(begin: np.ndarray, end: np.ndarray, size: int = 100_000):
    """Runs of pieces and the bytes they cover, to keep the hashing tables small."""
    for a in range(0, len(begin), size):
        b = min(a + size, len(begin))
        yield a, b, int(begin[a]), int(end[b - 1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedNetwork:
    """Forward and backward gated recurrent layers over bytes with a softmax at every position."""

    def __init__(self, classes: int, hidden: int = HIDDEN, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {}
        for d in "fb":
            self.p[f"x{d}"] = draw.normal(0, 0.3, (256, 3 * hidden))
            self.p[f"u{d}"] = draw.normal(0, hidden**-0.5, (hidden, 3 * hidden))
            self.p[f"o{d}"] = draw.normal(0, hidden**-0.5, (hidden, classes))
        self.p["bias"] = np.zeros(classes)
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _layer(self, d: str, letters: np.ndarray, length: np.ndarray, trace: list | None = None) -> np.ndarray:
        n, steps = letters.shape
        size, h = self.hidden, np.zeros((n, self.hidden), np.float32)
        states = np.zeros((steps, n, size), np.float32)
        for t in range(steps) if d == "f" else reversed(range(steps)):
            own = self.p[f"x{d}"][letters[:, t]]
            gates = h @ self.p[f"u{d}"]
            zr = _sigmoid(own[:, :2 * size] + gates[:, :2 * size])
            z, r = zr[:, :size], zr[:, size:]
            new = np.tanh(own[:, 2 * size:] + r * gates[:, 2 * size:])
            live = (t < length)[:, None]
            if trace is not None:
                trace.append((t, h, z, r, new, gates[:, 2 * size:], live))
            h = np.where(live, new + z * (h - new), h)
            states[t] = h
        return states

    def probabilities(self, letters: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Class probabilities at every position: (positions, rows, classes)."""
        logits = sum(self._layer(d, letters, length) @ self.p[f"o{d}"] for d in "fb") + self.p["bias"]
        e = np.exp(logits - logits.max(axis=2, keepdims=True))
        return e / e.sum(axis=2, keepdims=True)

    def gradients(self, letters: np.ndarray, length: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, through time in both directions."""
        traces = {d: [] for d in "fb"}
        states = {d: self._layer(d, letters, length, traces[d]) for d in "fb"}
        logits = sum(states[d] @ self.p[f"o{d}"] for d in "fb") + self.p["bias"]
        e = np.exp(logits - logits.max(axis=2, keepdims=True))
        error = e / e.sum(axis=2, keepdims=True)
        error[:, np.arange(len(labels)), labels] -= 1
        error *= (np.arange(letters.shape[1])[:, None] < length)[:, :, None] / length.sum()
        grads = {"bias": error.sum(axis=(0, 1))}
        size = self.hidden
        for d in "fb":
            grads[f"o{d}"] = np.einsum("tnh,tnc->hc", states[d], error)
            inputs, recurrent = np.zeros_like(self.p[f"x{d}"]), np.zeros_like(self.p[f"u{d}"])
            later = np.zeros((len(labels), size), np.float32)
            for t, h, z, r, new, gate, live in reversed(traces[d]):
                later = later + error[t] @ self.p[f"o{d}"].T
                now = later * live
                d_new = now * (1 - z) * (1 - new**2)
                d_zr = np.hstack([now * (h - new) * z * (1 - z), d_new * gate * r * (1 - r)])
                np.add.at(inputs, letters[:, t], np.hstack([d_zr, d_new]))
                through = np.hstack([d_zr, d_new * r])
                recurrent += h.T @ through
                later = later * ~live + now * z + through @ self.p[f"u{d}"].T
            grads[f"x{d}"], grads[f"u{d}"] = inputs, recurrent
        return grads


def train_network(letters: np.ndarray, length: np.ndarray, labels: np.ndarray, classes: int, steps: int = 400, batch: int = 512,
                  rate: float = 0.01) -> GatedNetwork:
    """Adam on batches in which every language is equally frequent."""
    network, draw = GatedNetwork(classes), np.random.default_rng(1)
    of_class = [np.flatnonzero(labels == c) for c in range(classes)]
    of_class = [x for x in of_class if len(x)]
    first, second = ({k: np.zeros_like(v) for k, v in network.p.items()} for _ in range(2))
    for step in range(1, steps + 1 if of_class else 1):
        rows = np.concatenate([draw.choice(x, batch // len(of_class) + 1) for x in of_class])
        longest = length[rows].max()
        for k, g in network.gradients(letters[rows, :longest], length[rows], labels[rows]).items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g**2
            network.p[k] = (network.p[k] - rate * (1 - step / (steps + 1)) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def fit_languages(labelled: DataFrame, rows_per_language: int = 300) -> tuple[list[str], GatedNetwork]:
    """Train on about ``rows_per_language`` rows (lang, text) of each language, drawn by a seeded hash of the text."""
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    sample = (labelled.join(counts, "lang").where(unit_hash("text") * F.col("_n") < rows_per_language)
              .select("lang", "text").orderBy("lang", F.xxhash64("text")).toArrow())
    languages = sorted(set(sample.column("lang").to_pylist()))
    pieces = distinct_pieces(sample.column("text").combine_chunks())
    labels = np.searchsorted(languages, sample.column("lang").to_pylist())[pieces.text] if languages else pieces.text
    return languages, train_network(pieces.letters[pieces.piece], pieces.length[pieces.piece], labels, max(len(languages), 1))


def pooled_probabilities(network: GatedNetwork, texts: pa.Array) -> np.ndarray:
    """For each text, the mean class probabilities over all its byte positions; zeros without words."""
    pieces = distinct_pieces(texts)
    sums = np.zeros((len(pieces.length), len(network.p["bias"])), np.float32)
    order = np.argsort(pieces.length, kind="stable")
    for a in range(0, len(order), 4096):
        rows = order[a:a + 4096]
        steps = pieces.length[rows].max()
        p = network.probabilities(pieces.letters[rows, :steps], pieces.length[rows])
        sums[rows] = (p * (np.arange(steps)[:, None] < pieces.length[rows])[:, :, None]).sum(axis=0)
    total = np.stack([np.bincount(pieces.text, weights=sums[pieces.piece, c], minlength=len(texts)) for c in range(sums.shape[1])], axis=1)
    return total / np.maximum(np.bincount(pieces.text, weights=pieces.length[pieces.piece], minlength=len(texts)), 1)[:, None]


def identify_languages(docs: DataFrame, labelled: DataFrame, rows_per_language: int = 300) -> DataFrame:
    """Add lang_pred and score, the pooled probability of that language, to every row of ``docs``.

    Only the text column is read for a prediction. ``labelled`` (lang, text) is what the
    network learns from; rows with a null in either are ignored. A null text, one without a
    letter, or any text when nothing was learned gives ``und`` with score 0. Other columns
    are kept; columns named lang_pred and score are replaced.
    """
    prepare_workers(docs.sparkSession)
    languages, network = fit_languages(labelled.where("lang IS NOT NULL AND text IS NOT NULL"), rows_per_language)
    model = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                p = pooled_probabilities(model.value, part.column("text"))
                best = p.argmax(axis=1)
                known = part.column("_has_letter").to_numpy(zero_copy_only=False) & bool(languages)
                named = [languages[i] if ok else "und" for i, ok in zip(best, known)]
                score = np.clip(np.where(known, p[np.arange(len(p)), best], 0), 0, 1).astype(float)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(named, pa.string()), pa.array(score)],
                                                 [*part.schema.names[:-1], "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.withColumn("_has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(run, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labelled = docs.where(~held_out).select("lang", "text")
    return identify_languages(docs.select("doc_id", "text"), labelled).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

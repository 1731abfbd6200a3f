"""Text quality from compression with dictionaries of good and bad text.

A text that a dictionary of good text shrinks more than one of bad text does
resembles good text.  The difference in compressed size, per byte of text, is
turned into a probability by a logistic curve fitted to labelled texts that
neither dictionary has seen.  Texts are compressed in short parts: over a long
one the compressor would learn the text itself and forget the dictionary.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.llm.texts import text_function
from sparkwell.sources.tables import read_table

#: Different labelled texts of each class that the model is fitted to.
SAMPLE_PER_CLASS = 1500
DICTIONARY_BYTES = 110 * 1024
PART_BYTES = 200
LEVEL = 3
ACCEPT = 0.3


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scorer(self):
        """A function from texts to scores between 0 and 1; higher means good text is likelier."""
        sizes = [_compressed_size(words) for words in (self.good, self.bad)]

        def score(texts: list[str]) -> pa.Array:
            rows = [_features(text.encode(), *sizes) for text in texts]
            return pa.array([_sigmoid(sum(w * x for w, x in zip(self.weights, row))) for row in rows], pa.float64())

        return score


def _parts(raw: bytes) -> list[bytes]:
    return [raw[start : start + PART_BYTES] for start in range(0, len(raw), PART_BYTES)] or [b""]


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    parts = [part for raw in texts for part in _parts(raw)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(parts)[-DICTIONARY_BYTES:]


def _compressed_size(dictionary: bytes):
    """A function from bytes to their compressed size, the whole text in parts."""
    words = zstandard.ZstdCompressionDict(dictionary)
    words.precompute_compress(level=LEVEL)
    compress = zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False).compress
    return lambda raw: sum(len(compress(part)) for part in _parts(raw))


def _features(raw: bytes, good_size, bad_size) -> tuple[float, float, float]:
    """A constant, how much smaller good text's dictionary makes the text, and how far the better one shrinks it."""
    good, bad, whole = good_size(raw), bad_size(raw), len(raw) + 16
    return 1.0, 10 * (bad - good) / whole, min(good, bad) / whole


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``quality`` of the ``SAMPLE_PER_CLASS`` different texts of each class that hash lowest.

    Of copies one document is taken.  Only ids and hashes meet the labels, so no text is shuffled; the ids
    chosen are few enough to broadcast."""
    hashed = docs.where("text is not null").withColumn("hash", F.xxhash64("text"))
    known = hashed.select("doc_id", "hash").join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    once = known.groupBy("hash", "quality").agg(F.min("doc_id").alias("doc_id"))
    bad, good = (once.where(F.col("quality") == q).orderBy("hash").limit(SAMPLE_PER_CLASS) for q in (0, 1))
    return hashed.join(F.broadcast(bad.unionByName(good)), ["doc_id", "hash"]).select("text", "quality")


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit to ``docs`` (doc_id, text) with a ``quality`` (1 good, 0 bad) in ``labels``, by a bounded sample.

    The sample is the ``SAMPLE_PER_CLASS`` texts of each class that hash lowest,
    so it depends neither on how rows are stored nor on copies.  Half of it makes the
    dictionaries, the other half fits the curve.  NULL texts and labels are
    left out; with a class missing, every text scores that of the other.
    """
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    for row in sorted(labelled_sample(docs, labels).distinct().collect()):
        texts[row.quality].append(row.text.encode())
    if not texts[0] or not texts[1]:
        return QualityModel(b"", b"", (30.0 if texts[1] else -30.0 if texts[0] else 0.0, 0.0, 0.0))
    good, bad = (_dictionary(texts[quality][::2]) for quality in (1, 0))
    sizes = _compressed_size(good), _compressed_size(bad)
    held = [(raw, quality) for quality in (0, 1) for raw in texts[quality][1::2] or texts[quality]]
    x = np.array([_features(raw, *sizes) for raw, _ in held])
    return QualityModel(good, bad, tuple(_fit_curve(x, np.array([q for _, q in held]))))


def _fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> list[float]:
    """Logistic regression by Newton steps; both classes weigh the same."""
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + ridge * w * 0.01
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * 0.01 * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w.tolist()


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability that the whole text is good; NULL counts as the empty text."""
    return text_function(model.scorer, "double", pa.float64())(text)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is of the fifth, by the hash of its id, that the model never learns from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs.where(~held_out()), read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))

"""Text quality from how well good and bad examples help to compress a text.

Two zstandard dictionaries are trained, one on text labelled good and one on text labelled
bad.  A text is compressed with each, in blocks, so that it can't serve as its own
dictionary for long.  The normalised difference of the compressed sizes, beside the sizes
themselves, is turned into a probability by logistic calibration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sampling import balanced_sample, window_of
from .tasks import map_batches

BLOCK = 1024
FEATURES = 7


@dataclass(frozen=True)
class QualityModel:
    """Two trained dictionaries and the calibration weights."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = (0.0,) * FEATURES

    def measure(self):
        """A function from a text to its calibration features."""
        if not self.good or not self.bad:  # nothing was learned
            return lambda text: (0.0,) * FEATURES
        good, bad = (zstandard.ZstdCompressor(
            level=3, dict_data=_prepared(d), write_content_size=False, write_dict_id=False)
            for d in (self.good, self.bad))

        def features(text: str | None) -> tuple[float, ...]:
            data = (text or "").encode("utf-8", "replace")
            if not data:
                return (1.0,) + (0.0,) * (FEATURES - 1)
            blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
            a, b = (sum(len(c.compress(x)) for x in blocks) for c in (good, bad))
            trust = len(data) / (len(data) + 50)  # a few bytes say little
            d, a, b = 10 * (a - b) / (a + b), a / len(data), b / len(data)
            return (1.0, *(trust * x for x in (d, a, b, d * d, a * a, a * d)))

        return features


def _prepared(data: bytes) -> zstandard.ZstdCompressionDict:
    ready = zstandard.ZstdCompressionDict(data)
    ready.precompute_compress(level=3)
    return ready


def calibrated(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    """Logistic weights by Newton's method, in steps short enough for separable labels."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - labels) + ridge * weights
        step = np.linalg.solve((features.T * (p * (1 - p))) @ features + ridge * np.eye(len(weights)), slope)
        weights -= step * min(1.0, 3 / max(np.linalg.norm(step), 1e-9))
    return tuple(float(w) for w in weights)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", dictionary_docs: int = 1500, calibration_docs: int = 3000,
                dictionary_bytes: int = 64 << 10) -> QualityModel:
    """Fit on a bounded sample of the labelled rows: windows of about ``dictionary_docs``
    documents of each label train the dictionaries, whole texts of about twice
    ``calibration_docs`` calibrate the score at the labels' own rate.  Only windows and
    measured numbers reach the driver.  Without documents of both labels (an empty table, for
    one) nothing is learned, and every text scores 0.5.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    rates = {r["_label"]: r["n"] for r in known.groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(rates) < 2:
        return QualityModel(b"", b"")
    text = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    chosen = F.broadcast(balanced_sample(known, "_id", "_label", dictionary_docs))
    windows = text.join(chosen, "_id").select("_label", F.explode(F.array(*[
        window_of(F.col("_text"), F.struct(F.lit(i), F.col("_id")), 400) for i in range(4)])).alias("window")).collect()
    if {r["_label"] for r in windows if r.window} != {0, 1}:
        return QualityModel(b"", b"")
    trained = [zstandard.train_dictionary(dictionary_bytes, [r.window.encode() for r in windows
                                                             if r["_label"] == label and r.window]).as_bytes()
               for label in (1, 0)]
    model = QualityModel(*trained)
    chosen = F.broadcast(balanced_sample(known, "_id", "_label", calibration_docs, salt=1))
    rows = _measured(text.join(chosen, "_id").select("_label", "_text"), "_text", model).collect()
    y = np.array([r["_label"] for r in rows], float)
    weights = np.array(calibrated(np.array([r["_features"] for r in rows]), y))
    # The sample is balanced; move the intercept to the rate of the labels.
    weights[0] += np.log(rates[1] / rates[0]) - np.log(max(y.sum(), 1) / max((1 - y).sum(), 1))
    return QualityModel(*trained, tuple(float(w) for w in weights))


def _measured(docs: DataFrame, text_col: str, model: QualityModel) -> DataFrame:
    """The other columns of ``docs`` and _features, from the whole texts."""
    schema = T.StructType([f for f in docs.schema if f.name != text_col]
                          + [T.StructField("_features", T.ArrayType(T.DoubleType()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = model.measure()
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column(text_col)]
            rest = batch.select([n for n in batch.schema.names if n != text_col])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(found, pa.list_(pa.float64()))],
                                             [*rest.schema.names, "_features"])

    return map_batches(docs, scan, schema)


def scored(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the probability that a text is good, for every row.

    Null and empty texts get the score of no evidence: the rate of good labels as calibrated.
    All columns stay; one already named ``score_col`` is replaced.
    """
    measured = _measured(docs.drop(score_col).withColumn("_text", F.col(text_col)), "_text", model)
    total = sum((F.col("_features")[i] * w for i, w in enumerate(model.weights)), F.lit(0.0))
    return measured.withColumn(score_col, 1 / (1 + F.exp(-total))).drop("_features")

"""A text quality score: kernel ridge regression on document statistics, calibrated to a probability.

A text's statistics are standardised and mapped to random Fourier features, whose inner products
approximate a Gaussian kernel.  Each partition adds up its share of the normal equations, so the
fit covers every labelled row and the driver solves one small system.  Isotonic regression over
score bins then turns raw scores into the share of good texts.

A null text counts as empty and has a score too.  Labels are matched by key: a label without a
document, or the other way round, teaches nothing, and a repeated label counts each time.  With no
labels every score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import documents, map_frames, stored, sum_arrays
from tidemark.llm.language_id import in_fold
from tidemark.sources.tables import read_table

FEATURES = 256
WIDTH = 3.0  # of the Gaussian kernel, in standard deviations of the statistics
RIDGE = 1e-3
BINS = 1000
THRESHOLD = 0.3

_GROUPS = {"digits": b"0123456789", "upper": bytes(range(65, 91)), "stops": b".,;:?", "shouts": b"!",
           "symbols": b"#*$%&|<>", "blanks": b" \t\n\r\v\f", "other": b"@=+/\\_{}[]()\"'-"}


def statistics(text: str) -> list[float]:
    """Length, variety, repetition and the shares of kinds of characters."""
    raw = text.encode("utf-8", "replace")
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    size, n = max(len(raw), 1), max(len(words), 1)
    histogram = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    share = histogram[histogram > 0] / size
    counts = Counter(words)
    most = max(counts.values(), default=0)
    return [np.log1p(len(words)), sum(map(len, counts)) / max(len(counts), 1), len(counts) / n, np.log1p(n) * len(counts) / n,
            most / n, 1 - len(set(lines)) / max(len(lines), 1), np.log1p(n / max(len(lines), 1)), -float(share @ np.log(share)),
            *(float(np.sqrt(histogram[list(group)].sum() / size)) for group in _GROUPS.values())]


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without its texts, with their ``statistics``."""
    kept = [f for f in df.schema.fields if f.name not in (text, "statistics")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[f.name for f in kept]].assign(statistics=[statistics(t) for t in batch[text].fillna("")])

    return df.transform(map_frames, run, T.StructType([*kept, T.StructField("statistics", T.ArrayType(T.DoubleType()))]))


def _summed(df: DataFrame, rows: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``rows(statistics, labels)`` over all partitions: ``size`` numbers."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for b in batches:
            for at in range(0, len(b), 4096):
                part = b.iloc[at:at + 4096]
                total += rows(np.stack(part["statistics"]), part["label"].to_numpy(float))
        yield pd.DataFrame({"sums": [total.tolist()]})

    out = np.zeros(size)
    for r in sum_arrays(df.transform(map_frames, run, "sums array<double>"), [], "sums").collect():
        out[r.pos] = r.total
    return out


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    calibrated: np.ndarray  # the probability at each of BINS + 1 raw scores from 0 to 1

    def features(self, x: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(7)
        w = rng.standard_normal((x.shape[1], FEATURES)) / WIDTH
        z = np.clip((x - self.mean) / self.scale, -8, 8) @ w + rng.uniform(0, 2 * np.pi, FEATURES)
        return np.hstack((np.sqrt(2 / FEATURES) * np.cos(z), np.ones((len(x), 1))))

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.features(x) @ self.weights, 0, 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x) * BINS, np.arange(BINS + 1), self.calibrated)


def isotonic(total: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The non-decreasing rates nearest to ``good / total``, weighted by ``total``; bins without rows are interpolated."""
    blocks: list[list[float]] = []  # weight, sum, bins
    used = np.flatnonzero(total)
    for i in used:
        blocks.append([total[i], good[i], 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            n, s, k = blocks.pop()
            blocks[-1] = [blocks[-1][0] + n, blocks[-1][1] + s, blocks[-1][2] + k]
    rates = np.repeat([s / n for n, s, _ in blocks], [int(k) for *_, k in blocks])
    return np.interp(np.arange(len(total)), used, rates) if len(used) else np.full(len(total), 0.5)


def fit(labelled: DataFrame) -> QualityModel:
    """Fit on rows (statistics, label), label being 0 or 1."""
    k = len(statistics(""))
    sums = _summed(labelled, lambda x, y: np.concatenate(([len(x)], x.sum(0), (x * x).sum(0))), 1 + 2 * k)
    n = max(sums[0], 1)
    mean = sums[1:k + 1] / n
    model = QualityModel(mean, np.sqrt(np.maximum(sums[k + 1:] / n - mean**2, 1e-6)), np.zeros(FEATURES + 1), np.full(BINS + 1, 0.5))
    if not sums[0]:
        return model
    d = FEATURES + 1
    upper = np.triu_indices(d)

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.concatenate(((z.T @ z)[upper], z.T @ y))

    sums = _summed(labelled, equations, len(upper[0]) + d)
    gram = np.zeros((d, d))
    gram[upper] = sums[:-d]
    gram = gram + gram.T - np.diag(np.diag(gram))
    model.weights = np.linalg.solve(gram / n + RIDGE / FEATURES * np.eye(d), sums[-d:] / n)

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.rint(model.raw(x) * BINS).astype(int)
        return np.concatenate((np.bincount(at, minlength=BINS + 1), np.bincount(at, y, BINS + 1)))

    counts = _summed(labelled, histogram, 2 * BINS + 2)
    model.calibrated = isotonic(counts[:BINS + 1], counts[BINS + 1:])
    return model


def score(df: DataFrame, model: QualityModel) -> DataFrame:
    """``df`` with ``quality_score`` in place of its ``statistics``."""
    kept = [f for f in df.schema.fields if f.name not in ("statistics", "quality_score")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            scores = model.score(np.stack(b["statistics"])) if len(b) else []
            yield b[[f.name for f in kept]].assign(quality_score=scores)

    return df.transform(map_frames, run, T.StructType([*kept, T.StructField("quality_score", T.DoubleType())]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = documents(spark, tables_dir, "doc_id", "text").withColumn("held_out", in_fold("doc_id", 5, 0))
    described = stored(with_statistics(docs), "statistics")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label")).dropna()
    model = fit(described.where(~F.col("held_out")).join(labels, "doc_id").select("statistics", "label"))
    return score(described, model).select(
        "doc_id", "held_out", F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))

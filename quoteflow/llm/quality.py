"""A quality score for documents from statistics of their whole text.

Random Fourier features turn a linear model over the statistics into one with a Gaussian kernel.
The ridge regression needs only sums over documents, so every task adds up its share of the normal
equations and Spark adds the shares. Isotonic regression on labels that the fit did not see turns
the raw output into a probability.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.common import held_out, stored, table, with_findings

FEATURES = 200
BANDWIDTH = 3.0
RIDGE = 1e-2
#: Raw scores from -0.5 to 1.5 are calibrated in this many steps.
STEPS = 400
LIKELY = 0.3

_BYTES = np.arange(256)
#: Byte groups whose shares are statistics: capitals, small letters, digits, marks that end or join
#: sentences, other marks, line ends, and bytes of characters beyond ASCII.
_SENTENCE = np.isin(_BYTES, list(b".,;:'\"-()"))
_LETTER = (_BYTES >= 65) & (_BYTES <= 90) | (_BYTES >= 97) & (_BYTES <= 122)
GROUPS = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 48) & (_BYTES <= 57),
        _SENTENCE, (_BYTES > 32) & (_BYTES < 127) & ~_SENTENCE & ~_LETTER & ~((_BYTES >= 48) & (_BYTES <= 57)),
        _BYTES == 10, _BYTES > 127,
    ],
    axis=1,
).astype(float)


def statistics(text: str | None) -> list[float]:
    """Twelve statistics of a text; a null text counts as empty."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    words = (text or "").split()
    lines = (text or "").split("\n")
    n = max(1, len(words))
    shares = np.bincount(data, minlength=256) @ GROUPS / max(1, len(data))
    repeats = sum(map(operator.eq, words, words[1:])) / n
    return [
        math.log1p(len(words)), math.log1p(len(data) / n), len(set(words)) / n, repeats,
        len(set(lines)) / len(lines), *np.sqrt(shares).tolist(),
    ]


@dataclass
class QualityModel:
    """Scores statistics: scaled, mapped to random features, weighted, then calibrated."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    levels: np.ndarray

    def mapped(self, x: np.ndarray) -> np.ndarray:
        """The random features and a constant; the same draw in every process."""
        rng = np.random.default_rng(7)
        directions = rng.normal(size=(x.shape[1], FEATURES)) / BANDWIDTH
        shift = rng.uniform(0, 2 * np.pi, FEATURES)
        # Texts far from all that were learnt from are held at a distance that still tells them.
        scaled = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.cos(scaled @ directions + shift) * np.sqrt(2 / FEATURES), np.ones(len(x))])

    def step(self, x: np.ndarray) -> np.ndarray:
        return np.clip((self.mapped(x) @ self.weights + 0.5) * STEPS / 2, 0, STEPS - 1).astype(int)

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.levels[self.step(x)]


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values``; places without weight follow the last one."""
    pools: list[list[float]] = []  # mean, weight, places
    for value, weight in zip(values, weights, strict=True):
        pools.append([value if weight else -np.inf, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            b, a = pools.pop(), pools[-1]
            if b[1]:
                a[0] = (a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]) if a[1] else b[0]
            a[1], a[2] = a[1] + b[1], a[2] + b[2]
    known = [p[0] for p in pools if p[1]]
    first = known[0] if known else 0.5
    return np.concatenate([np.full(p[2], p[0] if p[1] else first) for p in pools])


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on all rows of ``x`` (statistics), ``y`` (0 or 1) and ``part`` (0 to 4; 4 calibrates).

    Null labels don't count. Without any label, every score is 0.5.
    """
    labelled = labelled.where(F.col("y").isNotNull())
    size = len(statistics(""))
    sums = labelled.select(
        *[f(F.col("x")[i]).alias(f"{f.__name__}{i}") for i in range(size) for f in (F.mean, F.stddev_pop)]
    ).first()
    mean = np.array([sums[f"mean{i}"] or 0.0 for i in range(size)])
    scale = np.array([sums[f"stddev_pop{i}"] or 1.0 for i in range(size)])
    model = QualityModel(mean, scale, np.zeros(FEATURES + 1), np.full(STEPS, 0.5))
    upper = np.triu_indices(FEATURES + 2)

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for rows in batches:
            if len(rows):
                z = np.column_stack([model.mapped(np.stack(rows.x)), rows.y])
                total += z.T @ z
        yield pd.DataFrame({"cell": np.arange(len(upper[0])), "value": total[upper]})

    cells = labelled.where("part < 4").select("x", "y").mapInPandas(equations, "cell long, value double")
    summed = cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    full = np.zeros((FEATURES + 2, FEATURES + 2))
    full[upper[0][summed.cell], upper[1][summed.cell]] = summed.value
    full += np.triu(full, 1).T
    penalty = np.diag([RIDGE] * FEATURES + [1e-9])
    model.weights = np.linalg.solve(full[:-1, :-1] + penalty, full[:-1, -1])

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield pd.DataFrame({"step": model.step(np.stack(rows.x)), "y": rows.y})

    found = labelled.where("part = 4").select("x", "y").mapInPandas(steps, "step long, y double")
    bins = found.groupBy("step").agg(F.mean("y").alias("y"), F.count("*").alias("n")).toPandas()
    values, counts = np.zeros(STEPS), np.zeros(STEPS)
    values[bins.step], counts[bins.step] = bins.y, bins.n
    model.levels = isotonic(values, counts)
    return model


def score_quality(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``id``, ``score`` and ``predicted`` for each row of ``id`` and ``x`` (statistics)."""

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            yield pd.Series(model.score(np.stack(x))) if len(x) else pd.Series(dtype=float)

    scored = rows.withColumn("score", F.pandas_udf(scores, "double")("x"))
    return scored.withColumn("predicted", (F.col("score") >= LIKELY).cast("int"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, from labels outside the held-out fifth."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = with_findings(docs, "text", lambda: lambda texts: [[statistics(t) for t in texts]], "x array<double>")
    rows = stored(found.select(F.col("row.doc_id").alias("id"), "x"), "quality")
    labels = table(spark, source_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").cast("double").alias("y"))
    part = F.pmod(F.xxhash64("id"), F.lit(5)).alias("part")
    model = fit_quality(rows.join(labels.where(~held_out("id")), "id").select("x", "y", part))
    return score_quality(rows, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", "predicted"
    )

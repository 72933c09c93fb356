"""Quality scores of texts: kernel ridge regression on document statistics, then calibration.

Random Fourier features stand for a Gaussian kernel. Each partition of the
training rows adds up its part of the normal equations; the driver sums the
parts and solves them. Isotonic regression turns the fitted values into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.texts import read_table, staged, with_text_column

FEATURES = 256
#: Labelled rows that a model is fitted on at most, drawn evenly by a hash of the id.
MAX_TRAINING_ROWS = 200_000
TRAINING_TASKS = 16
CALIBRATION_BINS = 200

_UPPER, _DIGIT, _HIGH = np.zeros(256), np.zeros(256), np.zeros(256)
_UPPER[65:91], _DIGIT[48:58], _HIGH[128:] = 1, 1, 1
_SYMBOL, _STOP, _SHOUT = (np.isin(np.arange(256), list(c)).astype(float) for c in (b"#*$%&|<>@_=+~", b".,;:?", b"!"))
_CLASSES = np.stack([_UPPER, _DIGIT, _HIGH, _SYMBOL, _STOP, _SHOUT], axis=1)


def text_statistics(text: bytes) -> list[float]:
    """Numbers that describe a text's form: length, kinds of characters, lines and repetition."""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    size, n = max(1, len(text)), max(1, len(words))
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES / size
    again = sum(map(bytes.__eq__, words, words[1:])) / n
    return [
        *np.sqrt(kinds).tolist(),
        np.log1p(len(words)),
        len(text) / n,
        len(set(words)) / n ** 0.8,
        len(set(zip(words, words[1:]))) / n,
        again,
        len(set(lines)) / max(1, len(lines)),
        np.log1p(n / max(1, len(lines))),
    ]


@dataclass
class QualityModel:
    """Centre and scale of the statistics, the random waves, the ridge weights and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        rows = np.clip((statistics - self.centre) / self.scale, -6, 6)
        return np.hstack([np.cos(rows @ self.waves + self.shifts) * np.sqrt(2 / len(self.shifts)), np.ones((len(rows), 1))])

    def margin(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.margin(statistics), *self.curve), 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence closest to ``values`` in weighted squares (neighbours that fall are pooled)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            high, low = pools.pop(), pools.pop()
            total = low[1] + high[1]
            pools.append([(low[0] * low[1] + high[0] * high[1]) / total, total, low[2] + high[2]])
    return np.concatenate([np.full(int(n), value) for value, _, n in pools]) if pools else np.zeros(0)


def fit_quality_model(rows: DataFrame, width: float = 3.0, ridge: float = 1e-3, seed: int = 5) -> QualityModel:
    """A model from ``rows`` with ``statistics``, ``label`` (0 or 1) and ``spot``, a hash of the id.

    One row in five is kept for the calibration. Without any labelled row,
    every text scores 0.5.
    """
    known = rows.filter("label IN (0, 1)")
    total = known.count()
    share = min(1.0, MAX_TRAINING_ROWS / max(total, 1))
    draw = F.pmod("spot", F.lit(1_000_003)) / 1_000_003
    known = staged(known.filter(draw <= share).repartition(TRAINING_TASKS, "spot"), "quality-training")
    fold = F.pmod(F.col("spot"), F.lit(5))
    fit, held = known.filter(fold != 0), known.filter(fold == 0)
    size = len(text_statistics(b""))
    moments = fit.select(*[f(F.col("statistics")[i]) for i in range(size) for f in (F.avg, F.stddev_pop)]).first()
    moments = np.array([m or 0.0 for m in moments]).reshape(size, 2)
    random = np.random.default_rng(seed)
    waves = random.normal(0, 1 / width, (size, FEATURES))
    model = QualityModel(moments[:, 0], np.maximum(moments[:, 1], 1e-6), waves, random.uniform(0, 2 * np.pi, FEATURES))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(_matrix(batch.column("statistics")))
            parts += x.T @ np.column_stack([x, batch.column("label").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array([parts.tobytes()])], ["parts"])

    sums = fit.select("statistics", F.col("label").cast("double")).mapInArrow(equations, "parts binary").collect()
    both = sum((np.frombuffer(r.parts).reshape(FEATURES + 1, -1) for r in sums), np.zeros((FEATURES + 1, FEATURES + 2)))
    count = max(both[-1, -2], 1.0)
    model.weights = np.linalg.solve(both[:, :-1] + ridge * count * np.eye(FEATURES + 1) / FEATURES, both[:, -1])

    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = pa.array(model.margin(_matrix(batch.column("statistics"))))
            yield pa.RecordBatch.from_arrays([at, batch.column("label")], ["at", "label"])

    bins = held.select("statistics", F.col("label").cast("double")).mapInArrow(margins, "at double, label double")
    step = F.floor(F.col("at") * CALIBRATION_BINS)
    bins = bins.groupBy(step).agg(F.avg("at").alias("at"), F.avg("label").alias("label"), F.count("*").alias("n"))
    bins = sorted(bins.select("at", "label", "n").collect())
    if bins:
        at, label, n = np.array(bins, float).T
        # A slight slope keeps texts apart that fall on one level of the curve.
        model.curve = (at, 0.98 * isotonic(label, n) + 0.01 + 0.01 * np.tanh(at - 0.5))
    else:
        model.curve = (np.zeros(1), np.full(1, 0.5))
    return model


def score_documents(docs: DataFrame, labels: DataFrame, may_learn: Column | None = None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every row of ``docs``.

    Only the text is an input of the score. ``labels`` has ``doc_id`` and
    ``quality``; ``may_learn``, a condition on ``doc_id``, limits the rows
    that the model is fitted on. Null texts score as empty ones.
    """
    described = with_text_column(docs.select("doc_id", "text"), "statistics", "array<double>", text_statistics)
    described = staged(described, "text-statistics")
    labels = labels.select("doc_id", F.col("quality").alias("label")).filter(F.lit(True) if may_learn is None else may_learn)
    known = described.join(labels, "doc_id").withColumn("spot", F.xxhash64(F.lit("fold"), "doc_id"))
    model = docs.sparkSession.sparkContext.broadcast(fit_quality_model(known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.value.score(_matrix(batch.column("statistics"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    schema = described.select("doc_id", F.lit(0.0).alias("score")).schema
    return described.select("doc_id", "statistics").mapInArrow(score, schema)


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a third of the ids is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    scores = score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

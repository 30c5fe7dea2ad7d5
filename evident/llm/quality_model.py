"""A learned quality score for documents.

A text is described by a few statistics.  Random Fourier features of them stand
for a Gaussian kernel, ridge regression on these features needs only sums over
partitions, and isotonic regression turns its values into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evident.llm.batches import cells, gathered
from evident.llm.storage import saved
from evident.llm.sums import summed

FEATURES = 256
RIDGE = 1e-3
SEED = 7
# Values of the ridge regression are gathered in so many steps for calibration.
STEPS = 2000
# One learning row in so many is left out of the regression and used to calibrate it.
CALIBRATION_ROWS = 4

STATISTICS = (
    "log_words", "word_length", "word_length_spread", "capitals", "digits", "marks", "symbols", "white_space", "high_bytes",
    "different_words", "most_frequent_word", "same_as_previous", "different_lines", "line_length",
)
_BYTES = np.zeros((256, 6))
for _kind, _members in enumerate((
    range(65, 91), range(48, 58), b"!?.,;:'\"()-", b"#*$%&|<>{}[]\\^~_=+@/`", b" \t\n\x0b\x0c\r", range(128, 256),
)):
    _BYTES[list(_members), _kind] = 1


def statistics(text: bytes) -> np.ndarray:
    """The numbers in the order of ``STATISTICS``; zeros for a text without words."""
    words = text.split()
    if not words:
        return np.zeros(len(STATISTICS))
    size, n = len(text), len(words)
    lengths = np.fromiter(map(len, words), np.float64, n)
    counts = Counter(words)
    lines = text.split(b"\n")
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTES / size
    same = sum(map(bytes.__eq__, words, words[1:])) / n
    return np.array([
        np.log1p(n), lengths.mean(), lengths.std(), *shares,
        np.log(len(counts)) / np.log(n + 1), max(counts.values()) / n, same, len(set(lines)) / len(lines), np.log1p(size / len(lines)),
    ])


def described(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every row; a null text counts as empty."""
    schema = pa.schema([("doc_id", pa.int64()), ("statistics", pa.list_(pa.float64()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from gathered(((i, statistics(text or b"").tolist()) for i, text in cells(batches)), schema)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(describe, "doc_id long, statistics array<double>")


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1)


class QualityModel:
    """Scores from 0 to 1, higher for texts like those labelled 1."""

    def __init__(self, features: int = FEATURES, seed: int = SEED):
        draw = np.random.default_rng(seed)
        d = len(STATISTICS)
        self._directions = draw.normal(size=(d, features)) / np.sqrt(d)  # a kernel as wide as points lie apart
        self._phases = draw.uniform(0, 2 * np.pi, features)
        self._mean, self._scale = np.zeros(d), np.ones(d)
        self._weights = np.zeros(features + 1)
        self._values, self._probabilities = np.array([0.0]), np.array([0.5])

    def _expanded(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self._mean) / self._scale, -6, 6)
        waves = np.cos(x @ self._directions + self._phases) * np.sqrt(2 / len(self._phases))
        return np.concatenate([waves, np.ones((len(x), 1))], axis=1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self._expanded(x) @ self._weights, self._values, self._probabilities)

    def fit(self, rows: DataFrame) -> QualityModel:
        """Learn from ``rows``: statistics, label (0 or 1), calibrates (boolean)."""
        d, size = len(STATISTICS), len(self._weights)

        def moments(batches):
            total = np.zeros((3, d))
            for b in batches:
                x = _matrix(b, "statistics")
                total += np.stack([np.full(d, len(x)), x.sum(axis=0), (x * x).sum(axis=0)])
            return total

        n, sums, squares = summed(rows.select("statistics"), moments, (3, d))
        if not n[0]:
            return self
        self._mean = sums / n
        self._scale = np.sqrt(np.maximum(squares / n - self._mean**2, 1e-12))

        def equations(batches):
            total = np.zeros((size, size + 1))
            for b in batches:
                z = self._expanded(_matrix(b, "statistics"))
                total += z.T @ np.column_stack([z, b.column("label").to_numpy()])
            return total

        learning = rows.where("NOT calibrates").select("statistics", "label")
        sums = summed(learning, equations, (size, size + 1))
        ridge = RIDGE * max(sums[-1, size - 1], 1.0) * np.eye(size)
        self._weights = np.linalg.solve(sums[:, :size] + ridge, sums[:, size])

        def steps(batches):
            total = np.zeros((2, STEPS + 1))
            for b in batches:
                value = np.clip(self._expanded(_matrix(b, "statistics")) @ self._weights, -0.5, 1.5)
                at = np.rint((value + 0.5) / 2 * STEPS).astype(int)
                total += [np.bincount(at, minlength=STEPS + 1), np.bincount(at, b.column("label").to_numpy(), STEPS + 1)]
            return total

        counts, ones = summed(rows.where("calibrates").select("statistics", "label"), steps, (2, STEPS + 1))
        self._calibrate(counts, ones)
        return self

    def _calibrate(self, counts: np.ndarray, ones: np.ndarray) -> None:
        """Isotonic regression: neighbours are pooled until their shares of ones rise."""
        pools: list[list[float]] = []  # first and last value, rows, ones
        for at in np.flatnonzero(counts):
            value = at / STEPS * 2 - 0.5
            pools.append([value, value, counts[at], ones[at]])
            while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
                _, last, n, k = pools.pop()
                pools[-1][1:] = [last, pools[-1][2] + n, pools[-1][3] + k]
        if pools:
            self._values = np.array([v for first, last, _, _ in pools for v in (first, last)])
            self._probabilities = np.repeat([(k + 0.5) / (n + 1) for _, _, n, k in pools], 2)
            self._probabilities = np.maximum.accumulate(self._probabilities)


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """A quality score for every row of ``docs``, learned from ``labels``.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1); other
    columns are left out.  Rows for which ``held_out`` (an expression of doc_id)
    holds are never learned from, nor are null labels.  Returns one row per input
    row: doc_id, held_out, score and predicted.  Null and empty texts are scored
    as texts without words; without any label all scores are 0.5.
    """
    texts = saved(described(docs))
    own = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_ROWS)) == 0
    rows = saved(
        texts.where(~held_out).join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id")
        .select("statistics", F.col("quality").cast("double").alias("label"), own.alias("calibrates"))
    )
    model = texts.sparkSession.sparkContext.broadcast(QualityModel().fit(rows))
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(model.value.scores(_matrix(b, "statistics")))], schema=schema)

    return texts.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the whole table ``documents``; a third of the ids is held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return quality_scores(docs, labels, F.crc32(F.col("doc_id").cast("string")) % 3 == 1)

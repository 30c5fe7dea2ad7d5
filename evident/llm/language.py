"""Language identification from character n-grams.

Documents become TF-IDF vectors of hashed n-grams.  A multinomial logistic
regression on them is trained with the follow-the-regularised-leader method,
whose elastic-net penalty leaves most weights at zero.  Its scores are then
scaled by a temperature that makes them fit as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evident.llm.batches import cells, gathered
from evident.llm.sums import summed

BUCKETS = 1 << 15
NGRAMS = (1, 2, 3)
# Code points of a text that are hashed at once.
CHUNK = 1 << 20
FACTOR = np.uint32(0x9E3779B1)
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"

# The classifier is fitted on about this many learning rows of each language, or all if it has fewer; the weights of
# n-grams come from all rows.
FITTED_ROWS = 5_000
# At least so many tasks each train a model on their share of those rows, about so many at most; the models are averaged.
TRAINERS = 8
TRAINER_ROWS = 2_500
PASSES = 3
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.02
# One fitted row in so many is kept for the temperature.
CALIBRATION_ROWS = 5
TEMPERATURES = np.geomspace(0.02, 5, 60)


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket of hashed n-grams occurs in the text."""
    counts = np.zeros(BUCKETS, np.int64)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    for start in range(0, len(codes), CHUNK):
        part = codes[start : start + CHUNK + max(NGRAMS) - 1]
        mixed = np.zeros(len(part), np.uint32)
        for n in range(1, max(NGRAMS) + 1):
            mixed = (mixed[: len(part) - n + 1] ^ part[n - 1 :]) * FACTOR
            mixed ^= mixed >> np.uint32(15)
            if n in NGRAMS:
                # n-grams that start in the overlap are counted with the next chunk.
                counts += np.bincount(mixed[:CHUNK] & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    return counts


class LanguageModel:
    """Probabilities of the languages that it has learned."""

    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages = languages
        self._idf = idf
        self._weights = np.zeros((BUCKETS, len(languages)))
        self._temperature = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and their TF-IDF weights, of length one together."""
        counts = ngram_counts(text)
        at = np.flatnonzero(counts)
        values = np.log1p(counts[at]) * self._idf[at]
        return at, values / max(np.linalg.norm(values), 1e-12)

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        shifted = np.exp((logits - logits.max(axis=-1, keepdims=True)) / self._temperature)
        return shifted / shifted.sum(axis=-1, keepdims=True)

    def logits(self, text: str) -> np.ndarray:
        at, values = self.vector(text)
        return values @ self._weights[at]

    def trained(self, rows: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
        """Weights after some passes of follow-the-regularised-leader over the rows."""
        z, squares = np.zeros((2, *self._weights.shape))
        for _ in range(PASSES):
            for at, values, label in rows:
                weights = _leader(z[at], squares[at])
                logits = values @ weights
                error = np.exp(logits - logits.max())
                error /= error.sum()
                error[label] -= 1
                gradient = values[:, None] * error
                grown = squares[at] + gradient**2
                z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / ALPHA * weights
                squares[at] = grown
        return _leader(z, squares)

    def fit(self, rows: DataFrame, trainers: int = TRAINERS) -> LanguageModel:
        """Learn from ``rows``: text, label (a language's number), calibrates (boolean)."""
        k = len(self.languages)

        def train(batches):
            learned = [(*self.vector(text), label) for text, label in cells(batches)]
            weights = self.trained(learned) if learned else np.zeros((BUCKETS, k))
            return np.append(weights * len(learned), len(learned))

        shares = rows.where("NOT calibrates").select("text", "label").repartition(trainers)
        total = summed(shares, train, (BUCKETS * k + 1,))
        self._weights = total[:-1].reshape(BUCKETS, k) / max(total[-1], 1)

        def losses(batches):
            total = np.zeros(len(TEMPERATURES))
            for text, label in cells(batches):
                logits = self.logits(text)
                scaled = (logits - logits.max())[:, None] / TEMPERATURES
                total += np.log(np.exp(scaled).sum(axis=0)) - scaled[label]
            return total

        loss = summed(rows.where("calibrates").select("text", "label"), losses, (len(TEMPERATURES),))
        if loss.any():
            self._temperature = float(TEMPERATURES[loss.argmin()])
        return self


def _leader(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(squares)) / ALPHA + L2))


def predicted_languages(docs: DataFrame, held_out: Column, fitted_rows: int = FITTED_ROWS) -> DataFrame:
    """The likeliest language of every row of ``docs``.

    ``docs`` has doc_id, text and lang; other columns are left out.  Learns from
    rows with text and lang for which ``held_out`` (an expression of doc_id) does
    not hold, fitted on about ``fitted_rows`` of each language.  Returns one row per input row: doc_id, held_out, lang_pred and
    score.  Texts that are null or have no letter are ``und`` with score 0, as
    are all texts if there is nothing to learn from.
    """
    context = docs.sparkSession.sparkContext
    learning = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & ~held_out).select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in learning.groupBy("lang").count().collect()}  # a row for each language
    languages = sorted(counts)

    def frequencies(batches):
        total = np.zeros(BUCKETS)
        for (text,) in cells(batches):
            total += ngram_counts(text) > 0
        return total

    model = None
    if languages:
        found = summed(learning.select("text"), frequencies, (BUCKETS,))
        draw = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(1_000_000)) / 1_000_000
        names = F.array(*map(F.lit, languages))
        label = (F.array_position(names, F.col("lang")) - 1).cast("int")
        shares = F.array(*(F.lit(fitted_rows / counts[lang]) for lang in languages))
        trainers = max(TRAINERS, sum(min(fitted_rows, n) for n in counts.values()) // TRAINER_ROWS)
        rows = learning.where(draw < F.get(shares, label)).select(
            "text",
            label.alias("label"),
            (F.pmod(F.xxhash64(F.lit(2), "doc_id"), F.lit(CALIBRATION_ROWS)) == 0).alias("calibrates"),
        )
        model = LanguageModel(languages, np.log((1 + sum(counts.values())) / (1 + found))).fit(rows, trainers)
    shared = context.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value

        def rows():
            for doc_id, text in cells(batches):
                if model is None or not text or not LETTER.search(text):
                    yield doc_id, UNKNOWN, 0.0
                else:
                    chances = model.probabilities(model.logits(text))
                    best = int(chances.argmax())
                    yield doc_id, model.languages[best], float(chances[best])

        yield from gathered(rows(), schema)

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the whole table ``documents``; a quarter of the ids is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return predicted_languages(docs, F.crc32(F.col("doc_id").cast("string")) % 4 == 2)

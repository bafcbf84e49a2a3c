"""Grade documents by ordinal regression on rated examples.

A cumulative-link model: hashed text features share one set of weights, and
ordered thresholds cut the score into grades. Each document gets its expected
grade and the probability of the top grade, by which it is selected. The
model is fitted on a bounded sample of rated documents; all are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgrid.llm.blocks import LOWER, TextBlock, find_words, span_hashes, text_blocks

#: Rated documents used for fitting, at most; their features are held by the driver.
SAMPLE_DOCUMENTS = 20_000
FEATURES = 1 << 18
GRADES = 3
EPOCHS, BATCH, RATE, SHRINK = 30, 128, 0.1, 1e-5
#: Features whose documents' mean grade is fewer standard errors from the general mean get no weight.
LEAST_ERRORS = 4.0
#: Documents are kept from this probability of the top grade.
KEEP_FROM = 0.4

LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_features(block: TextBlock) -> list[np.ndarray]:
    """Distinct feature numbers of each text: its words, its runs of other signs, and how much it repeats its words."""
    sides = []
    for mask in (LETTERS, ~LETTERS):
        data = np.where(mask[block.data], LOWER[block.data], 32).astype(np.uint8)
        words = find_words(data, block.offsets)
        hashes = span_hashes(data, words.start, words.end)
        sides.append(((hashes % np.uint64(FEATURES)).astype(np.int32), words.first))
    (words, first), (signs, sign_first) = sides
    features = []
    for i in range(len(first) - 1):
        own = np.unique(words[first[i] : first[i + 1]])
        total = first[i + 1] - first[i]
        repeated = int(10 * (1 - len(own) / total)) if total else 10
        shape = (repeated * 64 + int(total).bit_length()) % FEATURES
        features.append(np.unique(np.concatenate((own, signs[sign_first[i] : sign_first[i + 1]], np.array([shape], np.int32)))))
    return features


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """P(grade > k) = sigmoid(score - thresholds[k]), with thresholds ascending."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, features: list[np.ndarray]) -> np.ndarray:
        """For each text, the probabilities of a grade above 0, above 1 and so on."""
        starts = np.append(0, np.cumsum([len(f) for f in features[:-1]])).astype(np.int64)
        scores = np.add.reduceat(self.weights[np.concatenate(features)], starts)
        return sigmoid(scores[:, None] - self.thresholds)


def telling_features(features: list[np.ndarray], grades: np.ndarray) -> np.ndarray:
    """Marks the features that go with higher or lower grades; the others would only add noise."""
    used = np.concatenate([*features, np.zeros(0, np.int32)])
    off_mean = grades - (grades.mean() if len(grades) else 0)
    total = np.bincount(used, np.repeat(off_mean, [len(f) for f in features]), FEATURES)
    error = np.sqrt(np.bincount(used, minlength=FEATURES) * np.mean(off_mean**2)) if len(grades) else np.ones(FEATURES)
    return np.abs(total) > LEAST_ERRORS * error


def fit(features: list[np.ndarray], grades: np.ndarray) -> OrdinalModel:
    """Maximum likelihood by AdaGrad steps, in an order fixed by the seed."""
    model = OrdinalModel(np.zeros(FEATURES), np.arange(GRADES - 1, dtype=float) - 1)
    seen, seen_thresholds = np.full(FEATURES, 1e-6), np.full(GRADES - 1, 1e-6)
    telling = telling_features(features, grades)
    random = np.random.default_rng(0)
    for _ in range(EPOCHS):
        order = random.permutation(len(features))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            batch, grade = [features[i] for i in rows], grades[rows]
            bounds = np.hstack((np.ones((len(rows), 1)), model.above(batch), np.zeros((len(rows), 1))))
            slopes = bounds * (1 - bounds)
            each = np.arange(len(rows))
            likelihood = np.maximum(bounds[each, grade] - bounds[each, grade + 1], 1e-9)
            pull = (slopes[each, grade] - slopes[each, grade + 1]) / likelihood
            used = np.concatenate(batch)
            step = np.bincount(used, np.repeat(pull, [len(f) for f in batch]), FEATURES) / len(rows) - SHRINK * model.weights
            step *= telling
            seen += step**2
            model.weights += RATE * step / np.sqrt(seen)
            push = np.zeros(GRADES + 1)
            np.add.at(push, grade, -slopes[each, grade] / likelihood)
            np.add.at(push, grade + 1, slopes[each, grade + 1] / likelihood)
            seen_thresholds += (push[1:-1] / len(rows)) ** 2
            model.thresholds = np.maximum.accumulate(model.thresholds + RATE * push[1:-1] / len(rows) / np.sqrt(seen_thresholds))
    return model


def rated_features(docs: DataFrame, ratings: DataFrame, most: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and grades of at most ``most`` rated documents, chosen by a hash of doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            features = pa.array([f.tobytes() for f in text_features(block)], pa.binary())
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), block.rows.column("grade"), features], names=["doc_id", "grade", "features"])

    sample = ratings.where("doc_id is not null and grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(most)
    rated = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = rated.select("doc_id", "text", F.col("grade").cast("int").alias("grade")).mapInArrow(run, "doc_id long, grade int, features binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.grade))
    return [np.frombuffer(r.features, np.int32) for r in rows], np.array([r.grade for r in rows], int)


def grade_documents(docs: DataFrame, ratings: DataFrame, most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The documents' other columns with ``expected_grade``, ``top_probability`` and ``kept``.

    ``ratings`` has (doc_id, grade), grades from 0 to GRADES - 1; rows with a
    null are left out, and without any rating all grades are equally likely to
    the model. Null text is empty. Input columns with the new names are replaced.
    """
    new = ["expected_grade", "top_probability"]
    model = fit(*rated_features(docs, ratings, most))
    passed = [c for c in docs.columns if c not in ("text", "kept", *new)]
    schema = docs.select(*passed).schema
    for name in new:
        schema = schema.add(name, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            above = model.above(text_features(block))
            yield pa.RecordBatch.from_arrays(
                [*(block.rows.column(c) for c in passed), pa.array(above.sum(axis=1)), pa.array(above[:, -1])], names=[*passed, *new]
            )

    return docs.select(*passed, "text").mapInArrow(run, schema).withColumn("kept", F.col("top_probability") >= KEEP_FROM)


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's grade: 2 for good and civil texts, one less for low quality and for toxic language."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return grade_documents(docs, labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade")))

"""Grading how toxic documents are, with cumulative-link ordinal regression.

The model has one weight per text feature and ordered thresholds between the grades:
P(grade <= k) = sigmoid(threshold_k - score).  All thresholds share the weights, so a
few severe examples help to place mild ones.  Features are words and word beginnings,
hashed, each weighing by its share of the text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursestats.llm.words import ascii_words
from coursestats.workspace import stored

MAX_TRAINING_ROWS = 8_000
FEATURES = 1 << 18
GRADES = 4
STEPS = 150
# Word weights kept per task.
CACHED_WORDS = 400_000


def word_features(word: bytes) -> tuple[int, ...]:
    """Hashed positions of the word without outer punctuation, and of its first letters."""
    bare = word.strip(b""".,;:!?"'()[]{}#$%&*|<>""")
    start = bare.decode("utf-8", "ignore")[:6].encode()
    return tuple(zlib.crc32(x) % FEATURES for x in (b"word " + bare, b"start " + start) if bare)


def _text_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = ascii_words(text or "")
            counts: Counter = Counter()
            for word, n in Counter(words).items():
                for place in word_features(word):
                    counts[place] += n
            rows.append((np.fromiter(counts.keys(), "int32"),
                         np.fromiter(counts.values(), "float32") * 100 / max(1, len(words))))
        out = pd.DataFrame(rows, columns=["places", "shares"])
        out["toxic"] = batch["toxic"].to_numpy()
        yield out


@dataclass
class SeverityModel:
    """Feature weights and rising thresholds; grades run from 0 to the number of thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for every score and threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def fit_severity(rows: np.ndarray, places: np.ndarray, shares: np.ndarray, grades: np.ndarray,
                 steps: int = STEPS, decay: float = 1e-4) -> SeverityModel:
    """Maximum likelihood by gradient steps that adapt to each weight (Adam).

    ``rows``, ``places`` and ``shares`` list the non-zero features of all examples.
    Thresholds rise because all but the first are stored as logarithms of the gaps.
    """
    count, top = len(grades), int(GRADES - 1)
    weights, shape = np.zeros(FEATURES), np.array([2.0] + [0.0] * (top - 1))
    means, squares = [np.zeros(FEATURES), np.zeros(top)], [np.zeros(FEATURES), np.zeros(top)]
    for step in range(1, steps + 1):
        gaps = np.exp(shape[1:])
        thresholds = np.concatenate((shape[:1], shape[0] + np.cumsum(gaps)))
        scores = np.bincount(rows, weights[places] * shares, count)
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - thresholds, -50, 50)))
        edges = np.hstack((np.zeros((count, 1)), below, np.ones((count, 1))))
        slopes = edges * (1 - edges)
        at = np.arange(count)
        chance = np.maximum(edges[at, grades + 1] - edges[at, grades], 1e-9)
        upper, lower = slopes[at, grades + 1] / chance, slopes[at, grades] / chance
        by_threshold = np.array([
            (lower[grades == k + 1].sum() - upper[grades == k].sum()) / count for k in range(top)])
        later = np.cumsum(by_threshold[::-1])[::-1]
        # For logistic curves (upper - lower) is exactly this, also where both vanish.
        by_score = (1 - edges[at, grades + 1] - edges[at, grades]) / count
        gradients = [
            np.bincount(places, by_score[rows] * shares, FEATURES) + decay * weights,
            np.concatenate((later[:1], later[1:] * gaps))]
        for i, (value, gradient) in enumerate(zip((weights, shape), gradients)):
            means[i] = 0.9 * means[i] + 0.1 * gradient
            squares[i] = 0.99 * squares[i] + 0.01 * gradient**2
            value -= 0.03 * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(shape[1:])
    return SeverityModel(weights, np.concatenate((shape[:1], shape[0] + np.cumsum(gaps))))


def severity_grades(rows: np.ndarray, places: np.ndarray, shares: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades from yes-or-no labels: 0 for clean texts, 1 to 3 by how much toxic wording they hold.

    Wording counts as toxic when it is at least eight times as frequent in toxic texts.
    """
    flag = toxic[rows] == 1
    inside = np.bincount(places[flag], minlength=FEATURES)
    outside = np.bincount(places[~flag], minlength=FEATURES)
    n_toxic, n_clean = max(1, (toxic == 1).sum()), max(1, (toxic == 0).sum())
    telling = (inside >= 3) & (inside / n_toxic >= 8 * (outside + 0.5) / n_clean)
    density = np.bincount(rows, telling[places] * shares, len(toxic))
    if not (toxic == 1).any():
        return np.zeros(len(toxic), dtype=int)
    limits = np.quantile(density[toxic == 1], np.arange(1, GRADES - 1) / (GRADES - 1))
    return np.where(toxic == 1, 1 + np.searchsorted(limits, density, side="left"), 0)


def telling_features(features: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """``place`` of each feature that toxic and clean examples differ in having.

    The difference must be three standard errors, with three examples at least; the
    many others would only be learnt by heart.
    """
    counts = features.groupBy("place").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("toxic") == 1).alias("inside"))
    share = F.col("n") / (n_toxic + n_clean)
    error = F.sqrt(share * (1 - share) * (1 / max(1, n_toxic) + 1 / max(1, n_clean)))
    difference = F.abs(F.col("inside") / max(1, n_toxic) - (F.col("n") - F.col("inside")) / max(1, n_clean))
    return counts.where((F.col("n") >= 3) & (error > 0) & (difference >= 3 * error)).select("place")


def train_severity(examples: DataFrame) -> SeverityModel:
    """Fit on all rows of (text, toxic), whose number the caller must bound.

    Spark makes the features and finds the telling ones; only those reach the driver.
    """
    described = stored(
        examples.select("text", F.col("toxic").cast("int"))
        .mapInPandas(_text_features, "places array<int>, shares array<float>, toxic int")
        .withColumn("example", F.monotonically_increasing_id()))
    labels = described.select("example", "toxic").orderBy("example").toArrow()
    if not labels.num_rows:
        return SeverityModel(np.zeros(FEATURES), np.array([50.0] * (GRADES - 1)))
    toxic = labels["toxic"].to_numpy()
    features = described.select(
        "example", "toxic", F.inline(F.arrays_zip("places", "shares")).alias("place", "share"))
    telling = telling_features(features, int((toxic == 1).sum()), int((toxic != 1).sum()))
    # At most one row per hashed position, so small enough to send to every task.
    known = (features.join(F.broadcast(telling), "place").select("example", "place", "share")
             .orderBy("example", "place").toArrow())
    rows = np.searchsorted(labels["example"].to_numpy(), known["example"].to_numpy())
    places, shares = known["place"].to_numpy(), known["share"].to_numpy()
    return fit_severity(rows, places, shares, severity_grades(rows, places, shares, toxic))


class _WordScores(dict):
    """Score of a word, worked out when first met."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        score = float(sum(self.weights[place] for place in word_features(word)))
        if len(self) < CACHED_WORDS:
            self[word] = score
        return score


def grade_toxicity(documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """doc_id, severity (expected grade, 0 to 3), grade (the likeliest step) and toxic.

    ``labels`` holds doc_id and toxic (0 or 1); the examples are picked from it by hash.
    A text that is NULL or has no words has severity 0.  Without any toxic example every
    document is graded as clean.  Repeated rows are graded alike.
    """
    picked = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows))
    texts = documents.select("doc_id", "text")
    # Rows that repeat an id are one example.
    model = train_severity(texts.join(F.broadcast(picked), "doc_id")
                           .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")))
    used = np.flatnonzero(model.weights).astype("int32")
    values, thresholds = model.weights[used].astype("float32"), model.thresholds

    def grade(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = np.zeros(FEATURES)
        weights[used] = values
        scores = _WordScores(weights)
        fitted = SeverityModel(weights, thresholds)
        for batch in batches:
            words = [ascii_words(text or "") for text in batch["text"]]
            totals = np.array([100 * sum(map(scores.__getitem__, w)) / max(1, len(w)) for w in words])
            above = fitted.above(totals) * np.array([bool(w) for w in words])[:, None]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "severity": above.sum(axis=1),
                "grade": (above >= 0.5).sum(axis=1).astype("int32"), "toxic": above[:, 0] >= 0.5})

    return texts.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        grade, "doc_id long, severity double, grade int, toxic boolean")

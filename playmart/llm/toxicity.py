"""Toxicity scores from a sparse linear model over word n-grams.

Single words, neighbouring pairs and pairs with one word between are hashed
to ``2 ** BITS`` features; logistic regression is fitted by follow-the-
regularised-leader with a learning rate per feature. Its L1 term leaves few
weights other than zero, which are sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.codes import IN_TERM, LOWER_CODES, Texts, chunks, join_codes

BITS = 20


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every n-gram; feature 0 is present in every text."""
    starts, ends, firsts = texts.words(IN_TERM)
    words = texts.coded(LOWER_CODES).stretch(starts, ends)
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    owners, codes = [owner], [words]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        owners.append(owner[gap:][same])
        codes.append(join_codes(words[:-gap][same] + np.uint64(gap), words[gap:][same]))
    features = np.concatenate(codes) >> np.uint64(64 - BITS)
    every = np.arange(len(firsts) - 1)
    return (np.concatenate([every, *owners]),
            np.concatenate([np.zeros(len(every), np.int64), np.maximum(features.astype(np.int64), 1)]))


def distinct(owner: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort((owner << BITS) | feature)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


class FollowTheLeader:
    """FTRL-proximal logistic regression on sets of features."""

    def __init__(self, rate: float = 0.3, l1: float = 5.0, l2: float = 1.0):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[features], self.n[features]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, features: np.ndarray, label: int) -> None:
        weights, n = self.weights(features), self.n[features]
        step = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        self.z[features] += step - (np.sqrt(n + step * step) - np.sqrt(n)) / self.rate * weights
        self.n[features] += step * step


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                 passes: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Features with a weight other than zero, and their weights.

    The table must be bounded: one task learns from all its rows, in an order
    that depends on their content alone. Rows without a label are skipped.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            owner, feature = distinct(*text_features(Texts(batch.column(1))))
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, feature.astype(np.int32))], ["label", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(label, features) for batch in batches
                for label, features in zip(batch.column(0).to_pylist(),
                                           batch.column(1).to_numpy(zero_copy_only=False), strict=True)]
        rows.sort(key=lambda row: (hash(row[1].tobytes()[:4000:7]), row[0]))
        model = FollowTheLeader()
        for _ in range(passes):
            for label, features in rows:
                model.learn(features, label)
        weights = model.weights()
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept.astype(np.int32)), pa.array(weights[kept])], ["feature", "weight"])

    learned = (labelled.where(F.col(label_col).isNotNull())
               .select(F.col(label_col).cast("int"), F.col(text_col))
               .mapInArrow(extract, "label int, features array<int>")
               .repartition(1).mapInArrow(learn, "feature int, weight double").collect())
    return (np.array([row.feature for row in learned], np.int64), np.array([row.weight for row in learned]))


def toxicity_score(text: Column, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """Probability that a text is toxic, by its words alone.

    Null and empty texts get the score of a text without words.
    """
    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << BITS)
        weights[model[0]] = model[1]
        for column in columns:
            scores = []
            for part in chunks([pa.RecordBatch.from_arrays([column], ["text"])], text=0):
                owner, feature = text_features(Texts(part.column(0)))
                known = weights[feature] != 0
                owner, feature = distinct(owner[known], feature[known])
                scores.append(np.bincount(owner, weights[feature], part.num_rows))
            sums = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return score(text)


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int, id_col: str = "doc_id") -> DataFrame:
    """About ``rows`` labelled documents, chosen by the hash of their id.

    Both tables are cut by the same hash before they are joined, so the text
    of other documents is not shuffled. With fewer labels, all are taken.
    """
    share = min(1.0, rows / max(1, labels.count()))
    chosen = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(share * (1 << 20))
    return documents.where(chosen).join(labels.where(chosen), id_col)

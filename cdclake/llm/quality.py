"""Text quality by a factorisation machine.

A document's features are its hashed words, a few statistics of its
characters and lines, and numeric metadata columns. Every feature has a weight
and a short factor vector; pairs of features interact through the product of
their factors. The sum over all pairs is half the difference between the
squared sum and the sum of squares, so a score takes time linear in the
features.

The machine is trained on at most ``SAMPLE_DOCUMENTS`` labelled documents,
picked by a hash of their ids. Empty and null texts are scored like others;
null metadata counts as 0. Without labelled documents every score is 0.5.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdclake.llm.samples import sample_documents
from cdclake.llm.words import WordMemo, held_alone, words_of

BUCKETS = 2_048
FACTORS = 8
SAMPLE_DOCUMENTS = 6_000
# Documents scored together.
CHUNK = 256

# Bytes counted by the character statistics.
KINDS = np.stack([
    np.isin(np.arange(256), np.frombuffer(chars, np.uint8)) for chars in (
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".,;:?'\"()-",
        b"!#$%&*+/<=>@[\\]^_`{|}~")] + [np.arange(256) > 127]).astype("f4")
STATISTICS = len(KINDS) + 5


class Machine(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of the label per row of ``features``."""
        pairs = (features @ self.factors) ** 2 - features ** 2 @ self.factors ** 2
        return 1 / (1 + np.exp(-(self.bias + features @ self.weights + 0.5 * pairs.sum(axis=1)).astype(float)))


@held_alone
def _buckets() -> WordMemo:
    return WordMemo(lambda word: zlib.crc32(word.lower()) % BUCKETS)


def text_features(text: bytes | None) -> np.ndarray:
    """Hashed words, scaled to length one, then the statistics, each about 0 to 1."""
    words, text = words_of(text), text or b""
    hashed = np.bincount(np.fromiter(map(_buckets().__getitem__, words), np.int64, len(words)), minlength=BUCKETS)
    chars = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n = max(len(words), 1)
    statistics = [
        *(KINDS @ chars / max(len(text), 1)), np.log1p(len(words)) / 10, len(text) / n / 20, len(set(words)) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n, hashed.max() / n,
    ]
    return np.concatenate([hashed / max(np.sqrt((hashed ** 2).sum()), 1), statistics]).astype("f4")


def _features(texts: pd.Series, metadata: pd.DataFrame) -> np.ndarray:
    extra = np.log1p(np.clip(np.nan_to_num(metadata.to_numpy(float), posinf=0, neginf=0), 0, None)) / 10
    return np.concatenate([np.stack([text_features(text) for text in texts]), extra.astype("f4")], axis=1)


def _inputs(text: str, metadata: list[str]) -> Column:
    return F.struct(F.col(text).cast("binary").alias("text"), *(F.col(c).cast("double").alias(f"m{i}") for i, c in enumerate(metadata)))


def train_machine(features: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.02) -> Machine:
    """Log loss by Adagrad over shuffled batches, with a little shrinkage of all weights."""
    rng, size = np.random.default_rng(0), features.shape[1]
    bias, weights, factors = 0.0, np.zeros(size, "f4"), (0.05 * rng.standard_normal((size, FACTORS))).astype("f4")
    seen_b, seen_w, seen_f = 1e-6, np.full(size, 1e-6, "f4"), np.full(factors.shape, 1e-6, "f4")
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // batch)):
            x = features[at]
            error = (Machine(bias, weights, factors).score(x) - labels[at]).astype("f4") / len(at)
            to_w = x.T @ error + 1e-5 * weights
            to_f = x.T @ (error[:, None] * (x @ factors)) - (x ** 2).T @ error[:, None] * factors + 1e-5 * factors
            seen_b, seen_w, seen_f = seen_b + error.sum() ** 2, seen_w + to_w ** 2, seen_f + to_f ** 2
            bias -= 5 * rate * float(error.sum() / np.sqrt(seen_b))
            weights -= 5 * rate * to_w / np.sqrt(seen_w)
            factors -= rate * to_f / np.sqrt(seen_f)
    return Machine(bias, weights, factors)


def fit_quality(labelled: DataFrame, metadata: list[str]) -> Machine:
    """Learn from ``doc_id, text, label`` rows and the ``metadata`` columns; null labels take no part."""

    @F.pandas_udf("array<float>")
    def features(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(list(_features(rows["text"], rows.drop(columns="text"))))

    sample = sample_documents(labelled.where("label is not null"), SAMPLE_DOCUMENTS)
    found = sample.select(features.asNondeterministic()(_inputs("text", metadata)).alias("x"), F.col("label").cast("float").alias("y")).toArrow()
    size = BUCKETS + STATISTICS + len(metadata)
    if not found.num_rows:
        return Machine(0.0, np.zeros(size, "f4"), np.zeros((size, FACTORS), "f4"))
    x = found["x"].combine_chunks().flatten().to_numpy().reshape(-1, size)
    return train_machine(x, found["y"].to_numpy())


def quality_of(machine: Machine, text: str, metadata: list[str]) -> Column:
    """Probability of label 1 for each text."""

    @F.pandas_udf("double")
    def scores(rows: pd.DataFrame) -> pd.Series:
        parts = [rows.iloc[at:at + CHUNK] for at in range(0, len(rows), CHUNK)]
        return pd.Series(np.concatenate([[], *(machine.score(_features(p["text"], p.drop(columns="text"))) for p in parts)]))

    return scores.asNondeterministic()(_inputs(text, metadata))

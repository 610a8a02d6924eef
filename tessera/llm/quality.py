"""Document quality scored by a factorisation machine.

Hashed words, statistics of a text's structure and its metadata are the features; every pair of
them interacts through low-rank factors.  The sum over all pairs equals half the difference between
the square of the factor sums and the sum of the squares, so a text is scored in time linear in its
distinct words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import training_rows
from tessera.llm.word_batches import slices, split_words

BINS = 2048
FACTORS = 8
_SYMBOLS = re.compile(r"[^\w\s]{2,}")


def structure(texts: pa.Array, n_chars: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of a batch: statistics (one row per text), and distinct (text, word bin) pairs."""
    words = split_words(texts)
    vocabulary, codes, counts = words.vocabulary, words.codes, np.diff(words.starts).astype(float)
    traits = np.array([(len(w), not any(map(str.isalnum, w)), bool(_SYMBOLS.search(w)), any(map(str.isdigit, w)), w[:1].isupper(),
                        w[-1:] in ".,;:!?") for w in vocabulary], dtype=float).reshape(-1, 6)
    text_of = words.text_of_word()
    again = np.r_[False, (codes[1:] == codes[:-1]) & (text_of[1:] == text_of[:-1])] if len(codes) else np.zeros(0)
    pairs, times = np.unique(text_of * max(1, len(vocabulary)) + codes, return_counts=True)
    distinct = np.bincount(pairs // max(1, len(vocabulary)), minlength=len(words))
    most = np.zeros(len(words))
    np.maximum.at(most, pairs // max(1, len(vocabulary)), times)
    shares = [words.per_text(traits[codes, i]) / counts for i in range(traits.shape[1])]
    stated = n_chars.fill_null(0).to_numpy(zero_copy_only=False).astype(float)
    x = np.c_[np.log1p(counts), np.log1p(np.maximum(stated, 0)), n_chars.is_null().to_numpy(zero_copy_only=False),
              distinct / counts, most / counts, words.per_text(again.astype(float)) / counts, *shares]
    bins = np.fromiter((zlib.crc32(w.lower().encode("utf-8", "replace")) % BINS for w in vocabulary), dtype=np.int64, count=len(vocabulary))
    hashed = np.unique(pairs // max(1, len(vocabulary)) * BINS + bins[pairs % max(1, len(vocabulary))])
    return x, hashed // BINS, hashed % BINS


@dataclass
class FactorisationMachine:
    """Weights and factors: one row for each statistic, then one for each word bin."""

    mean: np.ndarray
    spread: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def scaled(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip((statistics - self.mean) / self.spread, -4, 4)

    def probability(self, statistics: np.ndarray, text_of: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Scores of texts given as statistics and sorted (text, word bin) pairs."""
        s, n = self.scaled(statistics), len(statistics)
        d = s.shape[1]
        starts = np.searchsorted(text_of, np.arange(n + 1))
        value = 1 / np.sqrt(np.maximum(1, np.diff(starts)))
        both = np.c_[self.linear[d:], self.factors[d:], (self.factors[d:] ** 2).sum(axis=1)]
        sums = np.zeros((n, both.shape[1]))
        for first in range(0, n, 1000):  # a bounded number of texts at a time
            a, b = starts[first], starts[min(n, first + 1000)]
            if a < b:
                running = np.vstack([np.zeros(both.shape[1]), np.cumsum(both[bins[a:b]], axis=0)])
                edges = starts[first:first + 1001] - a
                sums[first:first + 1000] = np.diff(running[edges], axis=0)
        linear = s @ self.linear[:d] + sums[:, 0] * value
        summed = s @ self.factors[:d] + sums[:, 1:-1] * value[:, None]
        squares = s**2 @ (self.factors[:d] ** 2).sum(axis=1) + sums[:, -1] * value**2
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + ((summed**2).sum(axis=1) - squares) / 2, -30, 30)))


def train(statistics: np.ndarray, text_of: np.ndarray, bins: np.ndarray, y: np.ndarray, epochs: int = 12, penalty: float = 1e-4,
          rate: float = 0.02, batch: int = 128) -> FactorisationMachine:
    """Fit by Adam on the log-loss, over small dense batches."""
    n, d = statistics.shape
    rng = np.random.default_rng(0)
    fm = FactorisationMachine(statistics.mean(axis=0), statistics.std(axis=0) + 1e-6, 0.0, np.zeros(d + BINS), rng.normal(0, 0.02, (d + BINS, FACTORS)))
    fm.bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    s, starts = fm.scaled(statistics), np.searchsorted(text_of, np.arange(n + 1))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (np.zeros(1), fm.linear, fm.factors)]
    step = 0
    for _ in range(max(epochs, -(-600 * batch // n))):
        for rows in np.array_split(rng.permutation(n), -(-n // batch)):
            x = np.zeros((len(rows), d + BINS))
            x[:, :d] = s[rows]
            for i, r in enumerate(rows):
                own = bins[starts[r]:starts[r + 1]]
                x[i, d + own] = 1 / np.sqrt(max(1, len(own)))
            summed, squared = x @ fm.factors, x**2
            z = fm.bias + x @ fm.linear + ((summed**2).sum(axis=1) - squared @ (fm.factors**2).sum(axis=1)) / 2
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[rows]) / len(rows)
            slopes = (np.array([error.sum()]), x.T @ error + penalty * fm.linear,
                      x.T @ (summed * error[:, None]) - fm.factors * (squared.T @ error)[:, None] + penalty * fm.factors)
            step += 1
            moves = []
            for (m, v), g in zip(moments, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                moves.append(rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8))
            fm.bias -= float(moves[0][0])
            fm.linear -= moves[1]
            fm.factors -= moves[2]
    return fm


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", folds: int = 5, held_out: int = 0,
                sample: int = 8_000) -> FactorisationMachine:
    """Learn from about ``sample`` labelled documents outside the held-out fold.

    Executors turn texts into at most ``BINS`` word bins and a few statistics each, so what the
    fit holds in memory is bounded by ``sample``.  Without labelled rows every score is 0.5.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, text_of, bins = structure(batch.column("text"), batch.column("n_chars"))
            parts = np.split(bins.astype("<u2"), np.searchsorted(text_of, np.arange(1, len(x)))) if len(x) else []
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), pa.array([p.tobytes() for p in parts], pa.binary()),
                                              batch.column("label")], names=["x", "bins", "label"])

    rows = (training_rows(docs, labels, "quality", id_col, folds, held_out, sample).select("text", F.col("n_chars").cast("long"), "label")
            .mapInArrow(features, "x array<double>, bins binary, label int").collect())
    if not rows:
        width = structure(pa.array([""]), pa.array([0], pa.int64()))[0].shape[1]
        return FactorisationMachine(np.zeros(width), np.ones(width), 0.0, np.zeros(width + BINS), np.zeros((width + BINS, FACTORS)))
    parts = [np.frombuffer(r.bins, dtype="<u2").astype(np.int64) for r in rows]
    return train(np.array([r.x for r in rows]), np.repeat(np.arange(len(rows)), [len(p) for p in parts]), np.concatenate(parts),
                 np.array([r.label for r in rows], dtype=float))


def quality_score(text: Column, n_chars: Column, model: FactorisationMachine) -> Column:
    """Probability, 0 to 1, that a document is of good quality; null and empty texts are scored alike."""
    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lengths in batches:
            parts = [model.probability(*structure(*part)) for part in slices(texts, lengths)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text, n_chars.cast("long"))

"""Quality classifier: a generalised additive model with pairwise interactions.

Each document is described by a few figures of its text. Boosting goes round
the figures one after the other and fits a shallow tree on one figure at a
time, so all trees of a figure add up to one lookup table over its bins. Then
the pairs of figures that explain most of what is left get tables of their own
in the same way. A score is the sum of table entries, turned into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIGURES = ("bytes", "mean word", "longest word", "distinct words", "distinct lines", "mean line", "capitals", "digits",
           "full stops and commas", "other symbols", "white space", "beyond ASCII", "repeated bytes", "capitalised words")

_BYTES = np.arange(256)
# Byte classes, one column each: capitals, small letters, digits, full stop and comma, other symbols, white space, beyond ASCII.
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, [44, 46]), (_BYTES > 32) & (_BYTES < 127) & ~np.isin(_BYTES, [44, 46]) & ~np.array([chr(b).isalnum() for b in _BYTES]),
    np.isin(_BYTES, [9, 10, 11, 12, 13, 32]), _BYTES >= 128], axis=1).astype(float)


def text_figures(text: str | None) -> np.ndarray:
    """The figures of one text; null counts as empty, and an empty text has only zeros."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return np.zeros(len(FIGURES))
    codes = np.frombuffer(data, np.uint8)
    capitals, small, digits, stops, symbols, white, beyond = np.bincount(codes, minlength=256) @ _CLASSES
    words = data.split()
    lines = [line for line in data.splitlines() if line.strip()]
    n, n_words, n_lines = len(data), max(1, len(words)), max(1, len(lines))
    return np.array([
        np.log1p(n), (n - white) / n_words, np.log1p(max(map(len, words), default=0)), len(set(words)) / n_words,
        len(set(lines)) / n_lines, np.log1p(n / n_lines), capitals / max(1.0, capitals + small), digits / n,
        stops / n_words, symbols / n_words, white / n, beyond / n, np.count_nonzero(codes[1:] == codes[:-1]) / n,
        sum(w[:1].isupper() for w in words) / n_words])


def _figures_of(texts: pd.Series) -> np.ndarray:
    return np.stack([text_figures(t) for t in texts]) if len(texts) else np.zeros((0, len(FIGURES)))


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables of the figures and of the chosen pairs."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def bins(self, figures: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, figures[:, j], side="right") for j, e in enumerate(self.edges)]

    def score(self, figures: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of figures."""
        bins = self.bins(figures)
        total = np.full(len(figures), self.base)
        for table, b in zip(self.tables, bins, strict=True):
            total += table[b]
        for i, j, table in self.pairs:
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _shallow_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Newton steps per bin of the best tree of ``depth`` cuts along one figure."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > 1e-9:
            return np.concatenate([_shallow_tree(g[:cut], h[:cut], depth - 1), _shallow_tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1.0))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and Newton steps of the best tree that cuts each of two figures once."""
    a, b = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    if min(g.shape) < 2:
        return 0.0, np.zeros_like(g)

    def four(c: np.ndarray) -> list[np.ndarray]:
        low = c[:-1, :-1]
        return [low, c[:-1, -1:] - low, c[-1:, :-1] - low, c[-1, -1] - c[:-1, -1:] - c[-1:, :-1] + low]

    parts_g, parts_h = four(a), four(b)
    gains = sum(_gain(x, y) for x, y in zip(parts_g, parts_h, strict=True))
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    low_low, low_high, high_low, high_high = [x[i, j] / (y[i, j] + 1.0) for x, y in zip(parts_g, parts_h, strict=True)]
    steps = np.empty_like(g)
    steps[:i + 1, :j + 1], steps[:i + 1, j + 1:] = low_low, low_high
    steps[i + 1:, :j + 1], steps[i + 1:, j + 1:] = high_low, high_high
    return float(gains[i, j] - _gain(g.sum(), h.sum())), steps


def fit_additive_model(figures: np.ndarray, labels: np.ndarray, rounds: int = 120, rate: float = 0.15,
                       max_bins: int = 32, n_pairs: int = 6) -> AdditiveModel:
    """Fit the model to labels 0 and 1. Without rows every score is one half."""
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1.0)
    model = AdditiveModel(float(np.log(base_rate / (1 - base_rate))))
    cuts = np.linspace(0, 1, max_bins + 1)[1:-1]
    model.edges = [np.unique(np.quantile(column, cuts)) if len(figures) else np.empty(0) for column in figures.T]
    bins = model.bins(figures)
    sizes = [len(e) + 1 for e in model.edges]
    model.tables = [np.zeros(n) for n in sizes]
    total = np.full(len(labels), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for table, b, n in zip(model.tables, bins, sizes, strict=True):
            g, h = slopes()
            step = rate * _shallow_tree(np.bincount(b, g, n), np.bincount(b, h, n))
            table += step
            total += step[b]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        g, h = slopes()
        cell, shape = bins[i] * sizes[j] + bins[j], (sizes[i], sizes[j])
        return np.bincount(cell, g, shape[0] * shape[1]).reshape(shape), np.bincount(cell, h, shape[0] * shape[1]).reshape(shape)

    every = [(i, j) for i in range(len(sizes)) for j in range(i)]
    best = sorted(every, key=lambda p: -_quadrants(*grid(*p))[0])[:n_pairs]
    model.pairs = [(i, j, np.zeros((sizes[i], sizes[j]))) for i, j in best]
    for _ in range(rounds // 4):
        for i, j, table in model.pairs:
            step = rate * _quadrants(*grid(i, j))[1]
            table += step
            total += step[bins[i], bins[j]]
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                        text_col: str = "text", max_rows: int = 20_000) -> AdditiveModel:
    """Fit the model to the labelled documents.

    At most ``max_rows`` labelled rows are used, chosen by a hash of the id.
    Only their figures reach Spark's driver, never texts. Rows without an id or
    with another label than 0 and 1 are left out.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows))

    @F.pandas_udf("array<double>")
    def figures(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_figures_of(texts)))

    rows = (docs.join(F.broadcast(chosen), F.col(f"`{id_col}`") == F.col("_id"))
            .select(figures(F.col(f"`{text_col}`")).alias("figures"), "_label").toPandas())
    x = np.stack(rows["figures"]) if len(rows) else np.zeros((0, len(FIGURES)))
    order = np.lexsort([*x.T, rows["_label"]])  # the order of arrival must not change the sums
    return fit_additive_model(x[order], rows["_label"].to_numpy(float)[order])


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """Score of ``text`` from 0 to 1; null scores as the empty text does."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_figures_of(texts)))

    return score(text)


def drop_low_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", least: float = 0.7) -> DataFrame:
    """``docs`` whose text scores at least ``least``, columns unchanged."""
    return docs.where(quality_score(model, F.col(f"`{text_col}`")) >= least)

"""Confidence intervals by resampling counts instead of rows.

Rows that agree in everything a metric looks at are interchangeable, so drawing n rows with replacement is one
multinomial draw over the counts of the few distinct combinations, whatever the number of rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

DRAWS = 10_000


def weighted_f1(counts: np.ndarray, label: np.ndarray, prediction: np.ndarray) -> np.ndarray:
    """The support-weighted F1 of each row of ``counts``, one column per combination of label and prediction."""
    total = np.zeros(len(counts))
    for c in np.unique(label):
        n, p, both = counts @ (label == c), counts @ (prediction == c), counts @ ((label == c) & (prediction == c))
        total += n * 2 * both / np.maximum(n + p, 1)
    return total / counts.sum(axis=1)


def compare_f1(counts: DataFrame, group: str, level: float = 0.95, draws: int = DRAWS) -> DataFrame:
    """Per ``group``, whether ``prediction`` beats ``baseline``: ``n_passengers``, ``f1``, ``baseline_f1``, and ``low`` and ``high``, between
    which their difference lies in a share ``level`` of all resamples.

    ``counts`` has a few rows per group: ``label``, ``prediction``, ``baseline`` and their count ``n``."""

    def compare(keys: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["label", "prediction", "baseline"])  # the same draws whatever the rows' order
        label, prediction, baseline, n = (cells[c].to_numpy() for c in ("label", "prediction", "baseline", "n"))
        drawn = np.random.default_rng(abs(int(keys[0]))).multinomial(n.sum(), n / n.sum(), draws)
        apart = weighted_f1(drawn, label, prediction) - weighted_f1(drawn, label, baseline)
        found = [weighted_f1(n[None], label, guess)[0] for guess in (prediction, baseline)]
        return pd.DataFrame([[keys[0], n.sum(), *found, *np.quantile(apart, [(1 - level) / 2, (1 + level) / 2])]])

    return counts.groupBy(group).applyInPandas(compare, f"{group} long, n_passengers long, f1 double, baseline_f1 double, low double, high double")

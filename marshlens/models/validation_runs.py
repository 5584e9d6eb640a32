"""Repeated validation of Gaussian-process models, to show how far their scores depend on the parameter search.

Each run leaves out one spatial fold after the other, searches the model's parameters on the rest and predicts the fold.
Runs differ only in where the search starts.  Spark deals out the runs of each group, and a task holds the numbers of one
group's stations.  The model is that of `gp`: exact while every station is an inducing point, and linear in the number of
stations beyond.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marshlens.models.gp import JITTER, rbf

SCORES = "habitat string, run int, n_stations long, n_folds int, r2 double, rmse double"
#: The first start, and the range of the random ones: logarithms of length scale, signal and noise.
FIRST_START = np.log([1.0, 1.0, 0.1])
RANGE = np.log([[0.1, 0.01, 1e-4], [10.0, 10.0, 1.0]])
MOST_INDUCING = 512
#: Stations that are projected at a time, and length scales whose matrices a search keeps at hand.
BLOCK = 4096
MOST_KEPT = 8


class Evidence:
    """The bound on a model's likelihood as a function of its parameters.  x, y: standardised rows."""

    def __init__(self, x: np.ndarray, y: np.ndarray, z: np.ndarray):
        self.x, self.y, self.z = x, y, z
        self.kept: dict[float, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def projected(self, length: float, x: np.ndarray) -> np.ndarray:
        lower = np.linalg.cholesky(rbf(self.z, self.z, length) + JITTER * np.eye(len(self.z)))
        return np.linalg.solve(lower, rbf(self.z, x, length))

    def at(self, log_length: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Eigenvalues, eigenvectors and weights at a length scale; the latest ones are kept, as neighbours share them."""
        found = self.kept.pop(log_length, None) or self._at(log_length)
        if len(self.kept) >= MOST_KEPT:
            del self.kept[next(iter(self.kept))]
        self.kept[log_length] = found
        return found

    def _at(self, log_length: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        products, moments = 0.0, 0.0
        for first in range(0, len(self.x), BLOCK):
            phi = self.projected(math.exp(log_length), self.x[first:first + BLOCK])
            products, moments = products + phi @ phi.T, moments + phi @ self.y[first:first + BLOCK]
        values, vectors = np.linalg.eigh(products)
        return np.maximum(values, 0.0), vectors, vectors.T @ moments

    def bound(self, log_length: float, log_scale: np.ndarray, log_noise: np.ndarray) -> np.ndarray:
        """One value for each pair of signal and noise; with the eigenvalues at hand, each costs next to nothing."""
        values, _, weights = self.at(log_length)
        n, c, v = len(self.y), np.exp(log_scale), np.exp(log_noise) + JITTER
        spread = c[:, None] * values + v[:, None]
        fit = (self.y @ self.y - c * (weights ** 2 / spread).sum(axis=1)) / v
        missed = c * (n - values.sum()) / v
        return -0.5 * (n * math.log(2 * math.pi) + (n - len(values)) * np.log(v) + np.log(spread).sum(axis=1) + fit + missed)

    def predict(self, parameters: np.ndarray, x: np.ndarray) -> np.ndarray:
        values, vectors, weights = self.at(float(parameters[0]))
        c, v = math.exp(parameters[1]), math.exp(parameters[2]) + JITTER
        weighted = vectors @ (weights / (c * values + v))
        return np.concatenate([c * self.projected(math.exp(parameters[0]), x[first:first + BLOCK]).T @ weighted
                               for first in range(0, len(x), BLOCK)])


def climb(evidence: Evidence, start: np.ndarray, least_step: float = 0.02) -> tuple[float, np.ndarray]:
    """The highest bound in reach of a start, and its parameters: go to the best neighbour, or halve the step."""
    offsets = np.array([(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1)], dtype=float)
    here, step = np.array(start, dtype=float), 1.0
    best = float(evidence.bound(here[0], here[1:2], here[2:3])[0])
    while step >= least_step:
        found, place = best, here
        for shift in (0.0, -step, step):
            length = float(np.clip(here[0] + shift, *RANGE[:, 0]))
            around = np.clip(here[1:] + step * offsets, RANGE[0, 1:], RANGE[1, 1:])
            values = evidence.bound(length, around[:, 0], around[:, 1])
            if values.max() > found + 1e-9:
                found, place = float(values.max()), np.array([length, *around[values.argmax()]])
        if place is here:
            step /= 2
        best, here = found, place
    return best, here


def fold_scores(x: np.ndarray, y: np.ndarray, fold: np.ndarray, starts: np.random.Generator, least_train: int = 5,
                most_inducing: int = MOST_INDUCING) -> list[tuple[float | None, float]]:
    """R2 (none if the fold's values are all equal) and RMSE of each fold that leaves enough stations to learn from."""
    scores = []
    for left_out in np.unique(fold):
        test = fold == left_out
        random = starts.uniform(*RANGE, size=(2, 3))
        if (~test).sum() < least_train:
            continue
        mean, sd = x[~test].mean(axis=0), x[~test].std(axis=0)
        scaled = (x - mean) / np.where(sd > 0, sd, 1.0)
        middle, width = y[~test].mean(), y[~test].std() or 1.0
        known = scaled[~test]
        # Stations come in a stable order, so evenly spaced ones are the same in each run.
        inducing = known[np.linspace(0, len(known) - 1, min(len(known), most_inducing)).astype(int)]
        evidence = Evidence(known, (y[~test] - middle) / width, inducing)
        _, parameters = max((climb(evidence, start) for start in (FIRST_START, *random)), key=lambda found: found[0])
        errors = evidence.predict(parameters, scaled[test]) * width + middle - y[test]
        spread = ((y[test] - y[test].mean()) ** 2).sum()
        scores.append((1 - (errors ** 2).sum() / spread if spread > 0 else None, math.sqrt((errors ** 2).mean())))
    return scores


def validation_runs(stations: DataFrame, features: dict[str, list[str]], target: str, runs: int = 100) -> DataFrame:
    """Per habitat and run: stations, tested folds, and the mean R2 and RMSE over the folds.

    stations: station_id, habitat, fold, target and features, without missing values among those of its habitat.  A
    habitat in which no fold leaves five stations to learn from has no row.
    """
    names = sorted({name for used in features.values() for name in used})

    def score(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        habitat, run = key
        rows = rows.sort_values("station_id")
        found = fold_scores(rows[features[habitat]].to_numpy(dtype=float), rows[target].to_numpy(dtype=float),
                            rows["fold"].to_numpy(), np.random.default_rng([run, *habitat.encode()]))
        if not found:
            return pd.DataFrame(columns=["habitat", "run", "n_stations", "n_folds", "r2", "rmse"])
        r2 = [r for r, _ in found if r is not None]
        return pd.DataFrame([(habitat, run, len(rows), len(found), float(np.mean(r2)) if r2 else None,
                              float(np.mean([e for _, e in found])))], columns=["habitat", "run", "n_stations", "n_folds", "r2", "rmse"])

    dealt = stations.select("station_id", "habitat", "fold", F.col(target).cast("double"), *(F.col(n).cast("double") for n in names))
    dealt = dealt.withColumn("run", F.explode(F.sequence(F.lit(1), F.lit(runs))))
    # The rows are few and the work on them is not, so the runs are dealt out by number and not by size.
    return dealt.repartition(runs, "habitat", "run").groupBy("habitat", "run").applyInPandas(score, SCORES)

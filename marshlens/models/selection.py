"""Backward elimination of least-squares features from one matrix of moments.

Spark sums the rows up once, into means and covariances of the features and the target.  Everything after that works on
this matrix, which has one row and column per feature, so dropping a feature needs no further pass over the data.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A feature is redundant if the others leave less than this share of its variance.
REDUNDANT = 1e-10


def moments(rows: DataFrame, columns: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, means and population covariances of columns without nulls."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    x = [F.col(c).cast("double") for c in columns]
    found = rows.agg(F.count("*"), *[F.avg(c) for c in x], *[F.covar_pop(x[i], x[j]) for i, j in pairs]).first()
    n, k = found[0], len(columns)
    cov = np.zeros((k, k))
    for (i, j), value in zip(pairs, found[1 + k:]):
        cov[i, j] = cov[j, i] = value or 0.0
    return n, np.array([v or 0.0 for v in found[1:1 + k]]), cov


def two_sided_p(t: float, dof: int) -> float:
    """Chance that Student's t with whole degrees of freedom is at least as far from zero, by its finite series."""
    angle = math.atan(abs(t) / math.sqrt(dof))
    cos2 = math.cos(angle) ** 2
    k = np.arange(2 + dof % 2, dof - 1, 2)
    terms = np.concatenate([[1.0], np.cumprod(cos2 * (k - 1) / k)]).sum() if dof > 1 else 0.0
    if dof % 2:
        inside = 2 / math.pi * (angle + math.sin(angle) * math.cos(angle) * terms)
    else:
        inside = math.sin(angle) * terms
    return float(min(1.0, max(0.0, 1.0 - inside)))


def redundant(cov: np.ndarray) -> list[int]:
    """Columns that are constant or a linear combination of columns before them."""
    left, found = cov.copy(), []
    for i in range(len(cov)):
        if left[i, i] <= REDUNDANT * cov[i, i]:
            found.append(i)
        else:
            left = left - np.outer(left[:, i], left[i]) / left[i, i]
    return found


def backward_elimination(rows: DataFrame, features: list[str], target: str, significance: float = 0.05) -> list[tuple]:
    """(feature, coefficient, std_error, t_value, p_value, status, step) of all features, kept ones first.

    Constant features and those that earlier ones determine are dropped first, without a p-value.  Then the feature with the
    largest p-value goes until all are at most ``significance`` or one is left.  Without more rows than coefficients there is
    no result.
    """
    n, _, cov = moments(rows, [*features, target])
    if n <= len(features) + 1:
        return []
    scale = np.sqrt(np.diag(cov))
    scale[scale == 0] = 1.0
    cov = cov / np.outer(scale, scale)
    dropped = [(i, None) for i in redundant(cov[:-1, :-1])]
    kept = [i for i in range(len(features)) if i not in {i for i, _ in dropped}]
    stats: list[tuple] = []
    while kept:
        inverse, dof = np.linalg.inv(cov[np.ix_(kept, kept)]), n - len(kept) - 1
        beta = inverse @ cov[kept, -1]
        residual = max(0.0, cov[-1, -1] - beta @ cov[kept, -1])
        error = np.sqrt(residual / dof * np.diag(inverse))
        t = [b / e if e else math.copysign(math.inf, b) if b else 0.0 for b, e in zip(beta, error)]
        p = [two_sided_p(x, dof) for x in t]
        unit = scale[-1] / scale[kept]
        stats = list(zip(kept, beta * unit, error * unit, t, p))
        worst = int(np.argmax(p))
        if p[worst] <= significance or len(kept) == 1:
            break
        dropped.append((kept.pop(worst), p[worst]))
    return [(features[i], *map(float, values), "kept", None) for i, *values in stats] + [
        (features[i], None, None, None, p, "dropped", step) for step, (i, p) in enumerate(dropped, 1)]

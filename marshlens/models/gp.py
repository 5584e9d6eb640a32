"""Per-habitat Gaussian-process carbon models (projected process, Titsias 2009).

Kernel: c * exp(-|a - b|^2 / (2 l^2)) plus white noise, on standardised
features and target.  With inducing inputs Z (up to ``m`` training rows per
habitat, picked by a hash of the row key) and L = chol(k(Z, Z) + jitter),
each row maps to phi(x) = L^-1 k(Z, x).  Executors sum

    A = sum phi phi',   b = sum phi y,   y'y,   n

per habitat (``mapInPandas`` partial sums, added up per habitat and length
scale).  Hyperparameters maximise the variational lower bound over a grid; c
and the noise reuse the statistics of each length scale.  Executors search the
grid, so the driver only sees one m x m matrix per habitat.  When Z holds every training row this is the exact GP.

Scoring is ``mapInPandas`` with the parameters broadcast: mean phi' B^-1 b and
variance c + noise - phi'phi + v phi' B^-1 phi, with B = A + v I.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

JITTER = 1e-6
LENGTH_GRID = [0.3, 0.6, 1.0, 2.0, 4.0, 8.0]
SCALE_GRID = [0.1, 0.3, 1.0, 3.0, 10.0]
NOISE_GRID = [1e-4, 1e-3, 1e-2, 0.05, 0.1, 0.3, 1.0]


@dataclass
class GPModel:
    group: str
    features: list[str]
    x_mean: np.ndarray
    x_sd: np.ndarray
    y_mean: float
    y_sd: float
    z: np.ndarray
    length: float
    scale: float
    noise: float
    l_inv: np.ndarray = field(repr=False)
    alpha: np.ndarray = field(repr=False)
    b_inv: np.ndarray = field(repr=False)
    n_train: int = 0
    bound: float = float("nan")

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean and predictive sd (noise included) in target units for raw feature rows ``x``."""
        xs = (x - self.x_mean) / self.x_sd
        kzx = rbf(self.z, xs, self.length)
        phi = math.sqrt(self.scale) * (self.l_inv @ kzx)
        mean = phi.T @ self.alpha
        v = self.noise + JITTER
        var = self.scale + self.noise - np.sum(phi * phi, axis=0) + v * np.sum(phi * (self.b_inv @ phi), axis=0)
        var = np.maximum(var, 0.0)
        return mean * self.y_sd + self.y_mean, np.sqrt(var) * self.y_sd


def rbf(a: np.ndarray, b: np.ndarray, length: float) -> np.ndarray:
    d2 = np.sum(a * a, 1)[:, None] + np.sum(b * b, 1)[None, :] - 2 * a @ b.T
    return np.exp(-np.maximum(d2, 0.0) / (2 * length * length))


def _scalers(rows: DataFrame, group: str, features: list[str], target: str) -> dict:
    aggs = []
    for f in features + [target]:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    out = {}
    for r in rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), *aggs).collect():
        sd = np.array([r[f"s_{f}"] or 0.0 for f in features])
        ysd = r[f"s_{target}"] or 0.0
        out[r[group]] = {
            "n": r["n"],
            "x_mean": np.array([r[f"m_{f}"] for f in features], dtype=float),
            "x_sd": np.where(sd > 0, sd, 1.0),
            "y_mean": float(r[f"m_{target}"]),
            "y_sd": float(ysd) if ysd > 0 else 1.0,
        }
    return out


def _inducing(rows: DataFrame, group: str, key: str, features: list[str], scalers: dict, m: int) -> dict:
    """Up to about ``m`` rows per group with the smallest key hash; all rows when the group is small."""
    h = F.xxhash64(F.col(key).cast("string"))
    fractions = {g: min(1.0, m / s["n"]) for g, s in scalers.items()}
    frac = F.create_map(*itertools.chain.from_iterable((F.lit(g), F.lit(fr)) for g, fr in fractions.items()))
    # A uniform hash below the group's fraction of its range keeps about m rows per group.
    picked = rows.filter(F.pmod(h, F.lit(1_000_003)) < F.try_element_at(frac, F.col(group)) * 1_000_003).select(
        group, *features
    )
    z = {}
    for g, grp in picked.toPandas().groupby(group):
        s = scalers[g]
        z[g] = (grp[features].to_numpy(dtype=float) - s["x_mean"]) / s["x_sd"]
    return z


#: Training rows that one partition sums up, and the most partitions, whose matrices one task adds up.
ROWS_PER_MATRIX = 20_000
MOST_MATRICES = 64
SUMS = "g string, li int, a array<double>, b array<double>, yy double, n long"
SEARCHED = "g string, li int, bound double, scale double, noise double, a array<double>, b array<double>, n long"


def _best_statistics(rows: DataFrame, group: str, features: list[str], target: str, scalers: dict, z: dict,
                     lengths: list[float], fixed: dict) -> list[Row]:
    """Per group: the length scale, signal and noise of the highest bound, with A, b and n at that length scale.

    Each group and length scale is summed and searched in a task of its own, and only the best ones reach the driver.
    """
    spark = rows.sparkSession
    chol_inv = {}
    for g, zg in z.items():
        for li, l in enumerate(lengths):
            k = rbf(zg, zg, l) + JITTER * np.eye(len(zg))
            chol_inv[(g, li)] = np.linalg.inv(np.linalg.cholesky(k))
    params = spark.sparkContext.broadcast({"s": scalers, "z": z, "ci": chol_inv})

    def partial(batches):
        p = params.value
        acc = {}
        for pdf in batches:
            for g, grp in pdf.groupby("_g"):
                s = p["s"][g]
                x = (grp[features].to_numpy(dtype=float) - s["x_mean"]) / s["x_sd"]
                y = (grp[target].to_numpy(dtype=float) - s["y_mean"]) / s["y_sd"]
                for li, l in enumerate(lengths):
                    phi = p["ci"][(g, li)] @ rbf(p["z"][g], x, l)
                    a, b, yy, n = acc.get((g, li), (0.0, 0.0, 0.0, 0))
                    acc[(g, li)] = (a + phi @ phi.T, b + phi @ y, yy + float(y @ y), n + len(y))
        for (g, li), (a, b, yy, n) in acc.items():
            yield pd.DataFrame({"g": [g], "li": [li], "a": [a.ravel()], "b": [b], "yy": [yy], "n": [n]})

    def search(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        g, li = key
        b = reduce(np.add, parts["b"])
        A = reduce(np.add, parts["a"]).reshape(len(b), len(b))
        yy, n = float(parts["yy"].sum()), int(parts["n"].sum())
        pairs = itertools.product(SCALE_GRID, NOISE_GRID)
        if g in fixed:
            pairs = [fixed[g][1:]] if fixed[g][0] == lengths[li] else []
        found = [(_bound(A, b, yy, n, c, noise), c, noise) for c, noise in pairs]
        best = [max(found, key=lambda f: f[0])] if found else []
        return pd.DataFrame([(g, li, *f, A.ravel(), b, n) for f in best],
                            columns=["g", "li", "bound", "scale", "noise", "a", "b", "n"])

    # Each partition gives a matrix per group and length scale, so there are only as many as the rows are worth.
    partitions = min(math.ceil(sum(s["n"] for s in scalers.values()) / ROWS_PER_MATRIX) or 1, MOST_MATRICES)
    parts = rows.select(F.col(group).alias("_g"), *features, target).repartition(partitions).mapInPandas(partial, SUMS)
    # Searches take longer than sums, so each gets a task even if one partition held all rows.
    searched = parts.repartition(len(chol_inv) or 1, "g", "li").groupBy("g", "li").applyInPandas(search, SEARCHED)
    best = searched.groupBy("g").agg(F.max_by(F.struct(*searched.columns), F.struct("bound", -F.col("li"))).alias("r"))
    out = best.select("r.*").collect()
    params.unpersist()
    return out


def _bound(A: np.ndarray, b: np.ndarray, yy: float, n: int, c: float, noise: float) -> float:
    """Variational lower bound on the log marginal likelihood (Titsias 2009)."""
    m = len(b)
    s2 = noise + JITTER
    Ac, bc = c * A, math.sqrt(c) * b
    B = Ac + s2 * np.eye(m)
    try:
        LB = np.linalg.cholesky(B)
    except np.linalg.LinAlgError:
        return -np.inf
    w = np.linalg.solve(LB, bc)
    logdet = (n - m) * math.log(s2) + 2 * np.sum(np.log(np.diag(LB)))
    quad = (yy - w @ w) / s2
    trace = (n * c - np.trace(Ac)) / s2
    return -0.5 * (n * math.log(2 * math.pi) + logdet + quad + trace)


def fit(rows: DataFrame, features: list[str], target: str, group: str = "habitat", key: str = "station_id",
        inducing: int = 512, lengths: list[float] | None = None, fixed: dict | None = None) -> dict[str, GPModel]:
    """One GP per group.  ``fixed`` maps a group to (length, scale, noise) to skip the search."""
    lengths = list(lengths or LENGTH_GRID)
    if fixed:
        lengths = sorted({v[0] for v in fixed.values()})
    scalers = _scalers(rows, group, features, target)
    if not scalers:
        return {}
    z = _inducing(rows, group, key, features, scalers, inducing)
    best = {r["g"]: r for r in _best_statistics(rows, group, features, target, scalers, z, lengths, fixed or {})}
    models = {}
    for g in scalers:
        if g not in best:
            continue
        r, zg = best[g], z[g]
        l, c, noise = lengths[r["li"]], r["scale"], r["noise"]
        A, b = np.array(r["a"]).reshape(len(zg), len(zg)), np.array(r["b"])
        l_inv = np.linalg.inv(np.linalg.cholesky(rbf(zg, zg, l) + JITTER * np.eye(len(zg))))
        v = noise + JITTER
        B = c * A + v * np.eye(len(zg))
        b_inv = np.linalg.inv(B)
        s = scalers[g]
        models[g] = GPModel(
            group=g, features=features, x_mean=s["x_mean"], x_sd=s["x_sd"], y_mean=s["y_mean"], y_sd=s["y_sd"],
            z=zg, length=l, scale=c, noise=noise, l_inv=l_inv, alpha=b_inv @ (math.sqrt(c) * b), b_inv=b_inv,
            n_train=r["n"], bound=r["bound"],
        )
    return models


def predict(rows: DataFrame, models: dict[str, GPModel], group: str = "habitat",
            mean_col: str = "carbon_predicted", sd_col: str = "carbon_uncertainty") -> DataFrame:
    """Rows with the mean and sd of their group's model; rows of groups without a model get NULLs.

    Rows pass through Python in Arrow batches, so callers select only keys,
    the group and the feature columns first.  Parameters are broadcast once.
    """
    spark = rows.sparkSession
    feats = sorted({f for m in models.values() for f in m.features})
    bc = spark.sparkContext.broadcast(models)
    out_schema = T.StructType(
        rows.schema.fields + [T.StructField(mean_col, T.DoubleType()), T.StructField(sd_col, T.DoubleType())]
    )

    def score(batches):
        ms = bc.value
        for pdf in batches:
            mean = np.full(len(pdf), np.nan)
            sd = np.full(len(pdf), np.nan)
            for g, model in ms.items():
                sel = (pdf[group] == g).to_numpy()
                if not sel.any():
                    continue
                x = pdf.loc[sel, model.features].to_numpy(dtype=float)
                ok = ~np.isnan(x).any(axis=1)
                if ok.any():
                    mu, s = model.predict(x[ok])
                    idx = np.flatnonzero(sel)[ok]
                    mean[idx], sd[idx] = mu, s
            pdf[mean_col], pdf[sd_col] = mean, sd
            yield pdf

    if not models:
        return rows.select("*", F.lit(None).cast("double").alias(mean_col), F.lit(None).cast("double").alias(sd_col))
    cast = rows.select(*[F.col(c).cast("double").alias(c) if c in feats else F.col(c) for c in rows.columns])
    return cast.mapInPandas(score, T.StructType(cast.schema.fields + out_schema.fields[-2:]))


def high_uncertainty(scored: DataFrame, group: str = "habitat", sd_col: str = "carbon_uncertainty",
                     flag: str = "high_uncertainty") -> DataFrame:
    """Flag sd above its group's mean + population sd of sd over scored rows (false when unscored)."""
    stats = scored.filter(F.col(sd_col).isNotNull()).groupBy(group).agg(
        (F.avg(sd_col) + F.stddev_pop(sd_col)).alias("_cut")
    )
    return scored.join(F.broadcast(stats), group, "left").withColumn(
        flag, F.coalesce(F.col(sd_col) > F.col("_cut"), F.lit(False))
    ).drop("_cut")


# --------------------------------------------------------------------------- persistence

MODEL_SCHEMA = (
    "group string, features array<string>, x_mean array<double>, x_sd array<double>, y_mean double, y_sd double, "
    "z array<double>, m int, length double, scale double, noise double, l_inv array<double>, alpha array<double>, "
    "b_inv array<double>, n_train long, bound double"
)


def save(spark: SparkSession, models: dict[str, GPModel], path: str) -> None:
    rows = [
        (m.group, m.features, m.x_mean.tolist(), m.x_sd.tolist(), m.y_mean, m.y_sd, m.z.ravel().tolist(), len(m.z),
         m.length, m.scale, m.noise, m.l_inv.ravel().tolist(), m.alpha.tolist(), m.b_inv.ravel().tolist(),
         m.n_train, m.bound)
        for m in models.values()
    ]
    spark.createDataFrame(rows, MODEL_SCHEMA).write.mode("overwrite").parquet(path)


def load(spark: SparkSession, path: str) -> dict[str, GPModel]:
    out = {}
    for r in spark.read.parquet(path).collect():
        m = r["m"]
        d = len(r["features"])
        out[r["group"]] = GPModel(
            group=r["group"], features=list(r["features"]), x_mean=np.array(r["x_mean"]), x_sd=np.array(r["x_sd"]),
            y_mean=r["y_mean"], y_sd=r["y_sd"], z=np.array(r["z"]).reshape(m, d), length=r["length"],
            scale=r["scale"], noise=r["noise"], l_inv=np.array(r["l_inv"]).reshape(m, m), alpha=np.array(r["alpha"]),
            b_inv=np.array(r["b_inv"]).reshape(m, m), n_train=r["n_train"], bound=r["bound"],
        )
    return out


def summary(spark: SparkSession, models: dict[str, GPModel]) -> DataFrame:
    rows = [(m.group, m.features, m.n_train, len(m.z), m.length, m.scale, m.noise, m.bound) for m in models.values()]
    return spark.createDataFrame(
        rows, "habitat string, features array<string>, n_train long, n_inducing int, length_scale double, "
        "signal_variance double, noise_variance double, log_bound double",
    )

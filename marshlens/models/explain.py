"""Exact Shapley values of a GP's mean prediction (Kernel SHAP with every coalition).

Each explained row is paired with all 2^d feature coalitions (d <= 8 here, so
at most 256).  A coalition's value is the model mean averaged over all
background rows, with the coalition's features taken from the row and the rest
from the background row.  The kernel is a product over features, so that
average needs only one sum per inducing row and coalition, which Spark adds up
beforehand.  Shapley values are then a weighted sum over coalitions, computed
as a Spark aggregation:

    phi_i = sum_S v(S) * ( w(|S|-1) if i in S else -w(|S|) ),  w(s) = s! (d-s-1)! / d!
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marshlens.models.gp import GPModel


def _kernels(model: GPModel, x: np.ndarray) -> np.ndarray:
    """Per feature, the kernel factor of every raw row of ``x`` and inducing row: features x rows x inducing rows."""
    scaled = ((x - model.x_mean) / model.x_sd).T
    return np.exp(-((scaled[:, :, None] - model.z.T[:, None, :]) ** 2) / (2 * model.length ** 2))


def background_means(rows: DataFrame, models: dict[str, GPModel], group: str = "habitat") -> dict[str, np.ndarray]:
    """Per group, for each coalition and inducing row, the mean over all rows of the kernel of the features left out."""
    bc = rows.sparkSession.sparkContext.broadcast(models)
    feats = sorted({f for m in models.values() for f in m.features})

    def partial(batches):
        for pdf in batches:
            for g, part in pdf.groupby(group):
                model = bc.value[g]
                factors = _kernels(model, part[model.features].to_numpy(dtype=float))
                for mask in range(1 << len(model.features)):
                    left_out = [i for i in range(len(model.features)) if not mask >> i & 1]
                    total = factors[left_out].prod(axis=0).sum(axis=0)
                    yield pd.DataFrame({"g": [g], "mask": [mask], "total": [total], "n": [len(part)]})

    def added(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"g": part["g"][:1], "mask": part["mask"][:1], "mean": [sum(part["total"]) / part["n"].sum()]})

    sums = rows.filter(F.col(group).isin(list(models))).select(group, *[F.col(f).cast("double") for f in feats]).mapInPandas(
        partial, "g string, mask long, total array<double>, n long")
    means = sums.groupBy("g", "mask").applyInPandas(added, "g string, mask long, mean array<double>")
    out = {g: np.full((1 << len(m.features), len(m.z)), np.nan) for g, m in models.items()}
    for r in means.collect():
        out[r["g"]][r["mask"]] = r["mean"]
    return out


def coalition_values(rows: DataFrame, models: dict[str, GPModel], background: dict[str, np.ndarray],
                     key: str = "station_id", group: str = "habitat") -> DataFrame:
    """(key, group, mask, value) for every explained row and coalition mask; ``background``: see background_means."""
    spark = rows.sparkSession
    dims = {g: len(m.features) for g, m in models.items()}
    n_masks = F.element_at(F.create_map(*[x for g, d in dims.items() for x in (F.lit(g), F.lit(2 ** d))]), F.col(group))
    feats = sorted({f for m in models.values() for f in m.features})
    exploded = rows.filter(F.col(group).isin(list(models))).select(
        key, group, *[F.col(f).cast("double").alias(f) for f in feats],
        F.explode(F.sequence(F.lit(0), n_masks - 1)).alias("mask"),
    )
    bc = spark.sparkContext.broadcast((models, background))

    def values(batches):
        ms, bg = bc.value
        for pdf in batches:
            out = np.full(len(pdf), np.nan)
            for g, model in ms.items():
                sel = (pdf[group] == g).to_numpy()
                if not sel.any():
                    continue
                x = pdf.loc[sel, model.features].to_numpy(dtype=float)
                masks = pdf.loc[sel, "mask"].to_numpy(dtype=np.int64)
                d = len(model.features)
                bits = ((masks[:, None] >> np.arange(d)[None, :]) & 1).astype(bool)
                own = np.ones((len(x), len(model.z)))
                for i, factor in enumerate(_kernels(model, x)):
                    own *= np.where(bits[:, i, None], factor, 1.0)
                weights = np.sqrt(model.scale) * (model.l_inv.T @ model.alpha)
                out[np.flatnonzero(sel)] = (own * bg[g][masks]) @ weights * model.y_sd + model.y_mean
            yield pd.DataFrame({key: pdf[key], group: pdf[group], "mask": pdf["mask"], "value": out})

    schema = T.StructType([
        T.StructField(key, T.StringType()), T.StructField(group, T.StringType()),
        T.StructField("mask", T.LongType()), T.StructField("value", T.DoubleType()),
    ])
    return exploded.mapInPandas(values, schema)


def shapley_values(values: DataFrame, models: dict[str, GPModel], key: str = "station_id",
                   group: str = "habitat") -> DataFrame:
    """(key, group, feature, shap) from coalition values."""
    names = F.create_map(*[x for g, m in models.items() for x in (F.lit(g), F.array(*[F.lit(f) for f in m.features]))])
    d = F.size(F.element_at(names, F.col(group)))
    per = values.select(
        key, group, "mask", "value", d.alias("d"), F.bit_count("mask").alias("s"),
        F.posexplode(F.element_at(names, F.col(group))).alias("i", "feature"),
    )
    inside = F.call_function("shiftright", F.col("mask"), F.col("i")).bitwiseAND(F.lit(1)) == 1

    def weight(s):
        return F.factorial(s) * F.factorial(F.col("d") - s - 1) / F.factorial(F.col("d"))

    coef = F.when(inside, weight(F.col("s") - 1)).otherwise(-weight(F.col("s")))
    return per.groupBy(key, group, "feature").agg(F.sum(F.col("value") * coef).alias("shap"))


def feature_ranking(shap: DataFrame, group: str = "habitat") -> DataFrame:
    """Mean absolute Shapley value per group and feature, ranked within the group (a handful of rows)."""
    from pyspark.sql import Window

    agg = shap.groupBy(group, "feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"), F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(group).orderBy(F.col("mean_abs_shap").desc(), "feature")
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))

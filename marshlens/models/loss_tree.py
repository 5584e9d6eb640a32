"""Three-class land-loss tree: Spark ML training, scoring, persistence and rules.

Training is Spark ML's distributed decision tree (entropy, depth 6, at least
five rows per leaf) with balanced class weights attached as a weight column.
Labels use a fixed order (LOW, MODERATE, HIGH), never frequency indexing, so
a probability vector always means the same classes.  Scoring is a lazy
``transform``; the risk score is computed from the probability vector with
built-in expressions.
"""

from __future__ import annotations


from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marshlens.functions.classify import STATION_BANDS, risk_band, risk_score
from marshlens.operators.fusion import LOSS_LABELS
from marshlens.operators.ground import class_weights

# Default loss features: soil, hydrology medians, flooding, spectra with NDVI lags, storms, marsh indicators.
LOSS_FEATURES = [
    "bulk_density", "percent_organic", "tidal_amplitude_annual_mean", "elevation_m",
    "flood_depth_annual_mean", "salinity_annual_mean", "NDVI", "EVI",
    "percent_flooded", "storm_flag", "NDVI_lag3", "NDVI_lag12",
    "marsh_Fresh", "marsh_Intermediate", "marsh_Brackish", "marsh_Saline",
]


def label_index(c: Column) -> Column:
    """Class number of a severity label; a 0/1 label is its own."""
    name = c.cast("string")
    return F.when(name == "LOW", 0.0).when(name == "MODERATE", 1.0).when(name == "HIGH", 2.0).otherwise(c.try_cast("double"))


def label_name(i: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in LOSS_LABELS]), i.cast("int") + 1)


def weighted(rows: DataFrame, label: str = "loss_severity") -> DataFrame:
    """Rows with a label index and a balanced class weight (weights 0 and 1 for a 0/1 label)."""
    w = class_weights(rows, label).select(label, F.col("weight").alias("_w"))
    return rows.join(F.broadcast(w), label, "inner").withColumn("_label", label_index(F.col(label)))


def assemble(rows: DataFrame, features: list[str], keep_invalid: bool = False) -> DataFrame:
    """Feature vector column ``_features``; with ``keep_invalid`` a missing value becomes NaN instead of failing."""
    cast = rows.select("*", *[F.col(f).cast("double").alias(f"_f_{f}") for f in features])
    return VectorAssembler(
        inputCols=[f"_f_{f}" for f in features], outputCol="_features", handleInvalid="keep" if keep_invalid else "error"
    ).transform(cast)


def complete(features: list[str]) -> Column:
    """True when every feature is present (not NULL, not NaN)."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))
    return cond


def fit(rows: DataFrame, features: list[str], label: str = "loss_severity", seed: int = 42,
        max_depth: int = 6, min_leaf: int = 5, max_bins: int = 64) -> DecisionTreeClassificationModel:
    """Fit the entropy tree on labelled, complete rows."""
    data = assemble(weighted(rows, label), features).select("_features", "_label", "_w")
    tree = DecisionTreeClassifier(
        featuresCol="_features", labelCol="_label", weightCol="_w", impurity="entropy", maxDepth=max_depth,
        minInstancesPerNode=min_leaf, maxBins=max_bins, seed=seed,
    )
    return tree.fit(data)


def score(model: DecisionTreeClassificationModel, rows: DataFrame, features: list[str],
          bands: tuple[float, float] = STATION_BANDS, keep_incomplete: bool = False) -> DataFrame:
    """Rows with predicted class, P(MODERATE), P(HIGH), loss probability and risk band.

    With ``keep_incomplete``, rows missing a feature stay, with NULL scores:
    all rows go through the tree in one pass and the scores of incomplete rows
    are masked, so scoring a whole grid needs no split and no join back.
    """
    out = model.transform(assemble(rows, features, keep_invalid=keep_incomplete))
    ok = complete(features) if keep_incomplete else F.lit(True)
    p = vector_to_array(F.col("probability"))
    scored = out.select(
        *rows.columns,
        F.when(ok, label_name(F.col("prediction"))).alias("loss_predicted"),
        F.when(ok, F.coalesce(F.try_element_at(p, F.lit(1)), F.lit(0.0))).alias("p_low"),
        F.when(ok, F.coalesce(F.try_element_at(p, F.lit(2)), F.lit(0.0))).alias("p_moderate"),
        F.when(ok, F.coalesce(F.try_element_at(p, F.lit(3)), F.lit(0.0))).alias("p_high"),
    )
    return scored.withColumn("loss_probability", risk_score(F.col("p_moderate"), F.col("p_high"))).withColumn(
        "risk_level", risk_band(F.col("loss_probability"), bands)
    )


def score_flag(model: DecisionTreeClassificationModel, rows: DataFrame, features: list[str]) -> DataFrame:
    """Rows with the probability of a 0/1 label, clipped to [0.02, 0.97], and its risk band; NULL if a feature is missing."""
    out = model.transform(assemble(rows, features, keep_invalid=True))
    p = F.coalesce(F.try_element_at(vector_to_array(F.col("probability")), F.lit(2)), F.lit(0.0))
    clipped = F.when(complete(features), F.least(F.greatest(p, F.lit(0.02)), F.lit(0.97)))
    return out.select(*rows.columns, clipped.alias("loss_probability")).withColumn(
        "risk_level", risk_band(F.col("loss_probability")))


# --------------------------------------------------------------------------- persistence


def save(spark: SparkSession, model: DecisionTreeClassificationModel, features: list[str], path: str) -> None:
    """Save the tree and its ordered feature list side by side."""
    model.write().overwrite().save(f"{path}/tree")
    spark.createDataFrame([(i, f) for i, f in enumerate(features)], "position int, feature string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{path}/features")


def load(spark: SparkSession, path: str) -> tuple[DecisionTreeClassificationModel, list[str]]:
    model = DecisionTreeClassificationModel.load(f"{path}/tree")
    feats = [r["feature"] for r in spark.read.parquet(f"{path}/features").orderBy("position").collect()]
    return model, feats


# --------------------------------------------------------------------------- rules


def leaf_rules(spark: SparkSession, path: str, features: list[str]) -> list[tuple[int, str, str]]:
    """(leaf id, path condition as SQL, predicted class) for every leaf of a saved tree.

    Node records are read from the saved model; a tree of depth d has at most
    2^(d+1) - 1 nodes, so the list is bounded by the depth parameter.
    """
    nodes = spark.read.parquet(f"{path}/tree/data").collect()
    by_id = {n["id"]: n for n in nodes}
    out = []

    def walk(node_id: int, conds: list[str]) -> None:
        n = by_id[node_id]
        if n["leftChild"] < 0:
            out.append((node_id, " AND ".join(conds) if conds else "TRUE", LOSS_LABELS[int(n["prediction"])]))
            return
        split = n["split"]
        feat = features[split["featureIndex"]]
        thr = split["leftCategoriesOrThreshold"][0]
        walk(n["leftChild"], conds + [f"`{feat}` <= {thr!r}"])
        walk(n["rightChild"], conds + [f"`{feat}` > {thr!r}"])

    root = [n["id"] for n in nodes if n["id"] == 0] or [min(by_id)]
    walk(root[0], [])
    return out


def decision_rules(spark: SparkSession, path: str, scored: DataFrame) -> DataFrame:
    """One row per leaf: its condition, class and how many rows of ``scored`` it covers."""
    model, feats = load(spark, path)
    rules = leaf_rules(spark, path, feats)
    leaf = None
    for leaf_id, cond, _ in rules:
        leaf = F.when(F.expr(cond), F.lit(leaf_id)) if leaf is None else leaf.when(F.expr(cond), F.lit(leaf_id))
    covered = scored.select(*[F.col(f).cast("double").alias(f) for f in feats]).select(leaf.alias("leaf_id")).groupBy(
        "leaf_id"
    ).agg(F.count(F.lit(1)).alias("rows_covered"))
    table = spark.createDataFrame(rules, "leaf_id int, rule string, loss_class string")
    total = scored.agg(F.count(F.lit(1))).scalar()
    return table.join(covered, "leaf_id", "left").select(
        "leaf_id", "rule", "loss_class",
        F.coalesce("rows_covered", F.lit(0)).alias("rows_covered"),
        F.try_divide(F.coalesce("rows_covered", F.lit(0)), total).alias("coverage"),
    )

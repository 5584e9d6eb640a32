"""Model queries: fused table, land-loss tree, carbon Gaussian processes and their validation.

Models are fitted on stations' latest complete records (one row per station)
and applied lazily to station-months or grid cells.  Fitted models are saved
under the job's output folder with their ordered feature lists; scoring jobs
reload them, so re-scoring needs no retraining.
"""

from __future__ import annotations

import datetime
import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marshlens.functions.classify import HABITAT_GROUPS, PIXEL_BANDS, lookup
from marshlens.models import gp, loss_tree, metrics, selection
from marshlens.models.validation_runs import validation_runs
from marshlens.operators import fusion, ground, profile
from marshlens.operators.cores import site_validation
from marshlens.operators.fusion import complete_cases, latest_record
from marshlens.plans import cores, ground as pg, imagery, storms
from marshlens.operators import imagery as im
from marshlens.operators.raster import carbon_map_agreement
from marshlens.plans.common import CELL_TABLES, STATION_TABLES, kept, materialised, output_dir, table
from marshlens.session import cut_lineage
from marshlens.sources.files import write_table
from marshlens.sources.tables import stream_path
from marshlens.streaming.keyed import read_if_there

CARBON_TARGET = "carbon_stock"
# Carbon features per habitat group: brackish marshes use four, the other groups eight.
CARBON_FEATURES_BRACKISH = ["bulk_density", "percent_organic", "tidal_amplitude_annual_mean", "elevation_m"]
CARBON_FEATURES_OTHER = CARBON_FEATURES_BRACKISH + ["flood_depth_annual_mean", "salinity_annual_mean", "NDVI", "EVI"]
CARBON_FEATURES = {"brackish": CARBON_FEATURES_BRACKISH, "freshwater_intermediate": CARBON_FEATURES_OTHER,
                   "saline": CARBON_FEATURES_OTHER}
SAVED_MODELS = T.StructType([T.StructField("loss_path", T.StringType()), T.StructField("carbon_path", T.StringType())])
# Features prediction cells share with stations (station spectra and elevation).
PIXEL_FEATURES = ["ndvi", "ndwi", "evi", "b8", "b11", "b12"]


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc)


# --------------------------------------------------------------------------- fused data


def _station_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per station with everything but its hydrology.

    It and its longer inputs are stored: in one long chain of joins on the station, each task would sort every source
    at the same time.
    """
    return cut_lineage(fusion.station_profile(
        pg.station_registry_clean(spark, root), pg.accretion_summary(spark, root), pg.latest_marsh(spark, root),
        pg.soil_means(spark, root), cut_lineage(pg.loss_history(spark, root)), cut_lineage(cores.station_carbon(spark, root)),
        storms.storm_exposure(spark, root), pg.loss_severity(spark, root), pg.accretion_outliers_removed(spark, root)))


def station_master_build(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per station from every cleaned ground source, carbon, loss history and storms."""
    return fusion.station_master(
        _station_profile(spark, root), pg.hydro_station_summary(spark, root), pg.flooded_summary(spark, root))


def fused_dataset_build(spark: SparkSession, root: str) -> DataFrame:
    """Station-month table: master, station spectra, yearly hydrology and the loss label."""
    return materialised(spark, root, "fused", STATION_TABLES, lambda: fusion.fused_dataset(
        cut_lineage(station_master_build(spark, root)), imagery.station_month_spectra(spark, root),
        pg.hydro_station_year(spark, root)
    ).withColumn("habitat", lookup(HABITAT_GROUPS, F.col("marsh_type"))))


# Categorical columns of the fused table whose class distributions the profile lists.
PROFILE_CATEGORIES = ["marsh_type", "basin", "habitat", "loss_severity", "year", "month", "storm_year"]


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the fused table: coverage and range of every column, distinct stations, class distributions."""
    return profile.dataset_profile(fused_dataset_build(spark, root), PROFILE_CATEGORIES, key="station_id")


def _feature_rows(spark: SparkSession, root: str) -> DataFrame:
    return materialised(spark, root, "features", STATION_TABLES,
                        lambda: fusion.with_model_features(fused_dataset_build(spark, root)))


def _loss_training_rows(spark: SparkSession, root: str) -> DataFrame:
    latest = fusion.training_rows(latest_record(_feature_rows(spark, root)))
    return complete_cases(latest, loss_tree.LOSS_FEATURES).filter(F.col("loss_severity").isNotNull())


# --------------------------------------------------------------------------- land-loss tree


def _fit_and_save_loss(spark: SparkSession, root: str, path: str | None = None):
    rows = _loss_training_rows(spark, root)
    model = loss_tree.fit(rows, loss_tree.LOSS_FEATURES)
    path = path or output_dir(spark, "loss_model")
    loss_tree.save(spark, model, loss_tree.LOSS_FEATURES, path)
    return model, path, rows


def saved_loss_model(spark: SparkSession, root: str) -> str:
    """Folder of the land-loss tree of these tables; trained when they have changed since the last call."""
    return kept(spark, root, "loss_model", STATION_TABLES, lambda: _fit_and_save_loss(spark, root)[1])


def saved_carbon_models(spark: SparkSession, root: str) -> str:
    """Folder of the carbon models of these tables; trained when they have changed since the last call."""
    return kept(spark, root, "carbon_models", STATION_TABLES, lambda: _fit_and_save_carbon(spark, root)[1])


def loss_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the land-loss tree; one row describing the saved model."""
    model, path, rows = _fit_and_save_loss(spark, root)
    return spark.createDataFrame(
        [(path, loss_tree.LOSS_FEATURES, model.depth, model.numNodes, rows.count(), model.numClasses)],
        "model_path string, features array<string>, depth int, nodes int, training_rows long, classes int",
    )


def loss_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Train on labelled latest records, save, and score every station's complete latest record."""
    model, path, _ = _fit_and_save_loss(spark, root)
    latest = complete_cases(latest_record(_feature_rows(spark, root)), loss_tree.LOSS_FEATURES)
    scored = loss_tree.score(model, latest, loss_tree.LOSS_FEATURES).withColumn("scored_at", F.lit(_now()))
    out = output_dir(spark, "loss_model_scores")
    scored.select("station_id", "loss_predicted", "loss_probability", "risk_level", "scored_at").write.mode(
        "overwrite"
    ).parquet(out)
    return spark.read.parquet(out).select("station_id", "loss_predicted", "loss_probability", "risk_level")


def station_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stations with loss probability, validated carbon, latest NDVI, marsh type and basin (for reports)."""
    scores = loss_model_scores(spark, root)
    latest = latest_record(fused_dataset_build(spark, root)).select("station_id", "lat", "lon", "NDVI", "ever_lost_land")
    carbon = cut_lineage(cores.station_carbon(spark, root).select("station_id", "carbon_stock_validated"))
    return (
        pg.station_registry_clean(spark, root).select("station_id")
        .join(pg.latest_marsh(spark, root), "station_id", "left")
        .join(carbon, "station_id", "left")
        .join(latest, "station_id", "left")
        .join(scores, "station_id", "left")
    )


def loss_rescore(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Score every complete station-month with a saved tree, by default that of these tables."""
    model, feats = loss_tree.load(spark, model_path or saved_loss_model(spark, root))
    rows = complete_cases(_feature_rows(spark, root), feats)
    return loss_tree.score(model, rows, feats).select(
        "station_id", "year", "month", "loss_predicted", "loss_probability", "risk_level",
        F.lit(_now()).alias("scored_at"),
    )


def decision_rules(spark: SparkSession, root: str) -> DataFrame:
    """The saved tree as one row per leaf, with its coverage of the scored latest records."""
    _, path, _ = _fit_and_save_loss(spark, root)
    scored = complete_cases(latest_record(_feature_rows(spark, root)), loss_tree.LOSS_FEATURES)
    return loss_tree.decision_rules(spark, path, scored)


def temporal_holdout(spark: SparkSession, root: str, train_share: float = 0.6, horizon: int = 3) -> DataFrame:
    """Train on the earliest years, test on the next ``horizon`` years: macro AUC, macro F1, test counts."""
    rows = complete_cases(fusion.training_rows(_feature_rows(spark, root)), loss_tree.LOSS_FEATURES).filter(
        F.col("loss_severity").isNotNull())
    years = sorted(r["year"] for r in rows.select("year").distinct().collect())
    schema = "train_years array<int>, test_years array<int>, auc_macro_ovr double, f1_macro double, n_test long, n_high long"
    if len(years) < 4:
        return spark.createDataFrame([], schema)
    cut = int(math.floor(train_share * len(years)))
    train_years, test_years = years[:cut], years[cut:cut + horizon]
    train = rows.filter(F.col("year").isin(train_years))
    test = rows.filter(F.col("year").isin(test_years))
    if test.select("loss_severity").distinct().count() < 2:
        return spark.createDataFrame([], schema)
    model = loss_tree.fit(train, loss_tree.LOSS_FEATURES)
    pred = cut_lineage(loss_tree.score(model, test, loss_tree.LOSS_FEATURES).select(
        "loss_severity", "loss_predicted", *metrics.PROB_COLS.values()))
    auc = metrics.macro_auc(pred).select("auc_macro_ovr").first()[0]
    f1 = metrics.macro_f1(pred).select("f1_macro").first()[0]
    counts = pred.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("loss_severity") == "HIGH").alias("h")).first()
    return spark.createDataFrame([(train_years, test_years, auc, f1, counts["n"], counts["h"])], schema)


def _cv_predictions(spark: SparkSession, root: str, n_blocks: int = 5) -> DataFrame:
    """Out-of-fold loss predictions: each spatial fold scored by a tree trained on the others."""
    folds = pg.spatial_folds(spark, root, n_blocks).select("station_id", "fold")
    # Stored in as few partitions as the rows are worth; every level of every tree reads them all.
    rows = cut_lineage(_loss_training_rows(spark, root).join(folds, "station_id", "inner"))
    parts = []
    for f in range(n_blocks):
        train, test = rows.filter(F.col("fold") != f), rows.filter(F.col("fold") == f)
        if train.select("loss_severity").distinct().count() < 1 or test.isEmpty():
            continue
        model = loss_tree.fit(train, loss_tree.LOSS_FEATURES)
        parts.append(loss_tree.score(model, test, loss_tree.LOSS_FEATURES).select(
            "station_id", "fold", "loss_severity", "loss_predicted", "p_low", "p_moderate", "p_high", "loss_probability"
        ))
    if not parts:
        return spark.createDataFrame([], "station_id string, fold int, loss_severity string, loss_predicted string, "
                                         "p_low double, p_moderate double, p_high double, loss_probability double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loss_cross_validation(spark: SparkSession, root: str, n_blocks: int = 5) -> DataFrame:
    """Spatially blocked validation: F1 per fold, AUC where the fold holds every trained class; mean and spread."""
    pred = cut_lineage(_cv_predictions(spark, root, n_blocks))
    classes = {r["fold"]: set(r["seen"]) for r in pred.groupBy("fold").agg(
        F.collect_set("loss_severity").alias("seen")).collect()}
    per_fold = []
    for f, seen in sorted(classes.items()):
        part = pred.filter(F.col("fold") == f)
        f1 = metrics.macro_f1(part).select("f1_macro").first()[0]
        auc = None
        trained = set().union(*(s for other, s in classes.items() if other != f))
        if len(seen) >= 2 and trained <= seen:
            auc = metrics.macro_auc(part).select("auc_macro_ovr").first()[0]
        per_fold.append((f, f1, auc))
    pred.unpersist()
    table = spark.createDataFrame(per_fold, "fold int, f1 double, auc double")
    return table.agg(
        F.avg("f1").alias("f1_mean"), F.stddev_pop("f1").alias("f1_sd"),
        F.avg("auc").alias("auc_mean"), F.stddev_pop("auc").alias("auc_sd"),
        F.count("auc").alias("n_blocks_with_auc"), F.count(F.lit(1)).alias("n_blocks"),
    )


def macro_auc(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-rest AUC per loss class and their unweighted mean, over out-of-fold predictions."""
    return metrics.macro_auc(_cv_predictions(spark, root))


def macro_f1(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall and F1, and the macro F1, over out-of-fold predictions."""
    return metrics.macro_f1(_cv_predictions(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of P(HIGH) for the HIGH class over out-of-fold predictions."""
    return metrics.roc_curve(_cv_predictions(spark, root))


# --------------------------------------------------------------------------- carbon Gaussian processes


def _carbon_rows(spark: SparkSession, root: str) -> DataFrame:
    latest = fusion.training_rows(latest_record(fused_dataset_build(spark, root))).filter(F.col("habitat").isNotNull())
    return latest.filter(F.col(CARBON_TARGET).isNotNull())


def _complete_for(rows: DataFrame, habitat: str) -> DataFrame:
    return complete_cases(rows.filter(F.col("habitat") == habitat), CARBON_FEATURES[habitat] + [CARBON_TARGET])


def fit_carbon(rows: DataFrame, fixed: dict | None = None, min_rows: int = 5) -> dict:
    models = {}
    for habitat, feats in CARBON_FEATURES.items():
        part = _complete_for(rows, habitat)
        if part.limit(min_rows).count() < min_rows:
            continue
        models.update(gp.fit(part, feats, CARBON_TARGET, group="habitat",
                             fixed={habitat: fixed[habitat]} if fixed and habitat in fixed else None))
    return models


def _fit_and_save_carbon(spark: SparkSession, root: str, path: str | None = None):
    models = fit_carbon(_carbon_rows(spark, root))
    path = path or output_dir(spark, "carbon_model")
    gp.save(spark, models, path)
    return models, path


def carbon_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save one GP per habitat group; one row per fitted model."""
    models, path = _fit_and_save_carbon(spark, root)
    return gp.summary(spark, models).withColumn("model_path", F.lit(path))


def _score_carbon(models: dict, rows: DataFrame) -> DataFrame:
    feats = sorted({f for m in models.values() for f in m.features})
    keep = [c for c in rows.columns if c in set(feats) | {"station_id", "year", "month", "habitat", CARBON_TARGET}]
    scored = gp.predict(rows.select(*keep), models, group="habitat",
                        mean_col="carbon_stock_predicted", sd_col="carbon_stock_uncertainty")
    # Stored once, so the flag's cut-off and join do not run the Python scoring a second time.
    return gp.high_uncertainty(cut_lineage(scored), "habitat", "carbon_stock_uncertainty")


def carbon_rescore(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Score every complete station-month with its habitat's saved model, by default those of these tables."""
    models = gp.load(spark, model_path or saved_carbon_models(spark, root))
    fused = fused_dataset_build(spark, root).filter(F.col("habitat").isin(list(models)))
    parts = [_complete_for(fused, h) for h in models] or [fused.limit(0)]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return _score_carbon(models, rows).select(
        "station_id", "year", "month", "habitat", "carbon_stock_predicted", "carbon_stock_uncertainty",
        "high_uncertainty", F.col("habitat").alias("habitat_model"), F.lit(_now()).alias("scored_at"),
    )


def prediction_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Observed against predicted carbon per training station, with 95% intervals."""
    rows = _carbon_rows(spark, root)
    models = fit_carbon(rows)
    parts = [_complete_for(rows, h) for h in models]
    if not parts:
        return spark.createDataFrame([], "station_id string, habitat string, observed double, predicted double, "
                                         "lower_95 double, upper_95 double, inside boolean")
    train = parts[0]
    for p in parts[1:]:
        train = train.unionByName(p)
    s = _score_carbon(models, train)
    return s.select(
        "station_id", "habitat", F.col(CARBON_TARGET).alias("observed"), F.col("carbon_stock_predicted").alias("predicted"),
        (F.col("carbon_stock_predicted") - 1.96 * F.col("carbon_stock_uncertainty")).alias("lower_95"),
        (F.col("carbon_stock_predicted") + 1.96 * F.col("carbon_stock_uncertainty")).alias("upper_95"),
    ).withColumn("inside", F.col("observed").between(F.col("lower_95"), F.col("upper_95")))


def _carbon_fold_predictions(spark: SparkSession, root: str, n_blocks: int = 5, min_train: int = 5,
                             min_stations: int = 10) -> tuple[DataFrame, DataFrame]:
    """Leave-one-fold-out predictions per habitat, and each habitat's stations with the reason if it has none.

    Folds are spatial bins over the habitat's stations.  Each fold's model, hyperparameters included, is chosen on
    the other folds alone.
    """
    rows = _carbon_rows(spark, root)
    parts, habitats = [], []
    for habitat in CARBON_FEATURES:
        data = _complete_for(rows, habitat)
        stations = data.count()
        few = stations < min_stations
        habitats.append((habitat, stations, f"fewer than {min_stations} complete stations" if few else None))
        if few:
            continue
        folds = ground.spatial_folds(data.select("station_id", "lat", "lon"), n_blocks).select("station_id", "fold")
        data = cut_lineage(data.join(folds, "station_id"))
        for f in range(n_blocks):
            train, test = data.filter(F.col("fold") != f), data.filter(F.col("fold") == f)
            if train.count() < min_train or test.isEmpty():
                continue
            models = gp.fit(train, CARBON_FEATURES[habitat], CARBON_TARGET, group="habitat")
            pred = gp.predict(test.select("station_id", "habitat", "fold", CARBON_TARGET, *CARBON_FEATURES[habitat]),
                              models, group="habitat", mean_col="yhat", sd_col="sd")
            parts.append(pred.select("habitat", "fold", "station_id", F.col(CARBON_TARGET).alias("y"), "yhat"))
    out = spark.createDataFrame([], "habitat string, fold int, station_id string, y double, yhat double")
    for p in parts:
        out = out.unionByName(p)
    return out, spark.createDataFrame(habitats, "habitat string, stations long, skipped string")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """R2 and RMSE of carbon predictions per habitat and validation fold.

    A habitat with too few stations has one row that says so in `skipped`.
    """
    pred, habitats = _carbon_fold_predictions(spark, root)
    return metrics.regression_metrics(pred, ["habitat", "fold"]).join(F.broadcast(habitats), "habitat", "right")


def carbon_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population sd over folds of R2 and RMSE, per habitat; habitats left out say why in `skipped`."""
    return regression_metrics(spark, root).groupBy("habitat", "stations", "skipped").agg(
        F.count("fold").alias("folds"), F.avg("r2").alias("r2_mean"), F.stddev_pop("r2").alias("r2_sd"),
        F.avg("rmse").alias("rmse_mean"), F.stddev_pop("rmse").alias("rmse_sd"),
    )


def carbon_validation_runs(spark: SparkSession, root: str, runs: int = 100) -> DataFrame:
    """Scores of repeated spatially blocked validations of the carbon models, whose parameter searches start elsewhere."""
    spectra = latest_record(imagery.station_month_spectra(spark, root)).select(
        "station_id", F.col("ndvi").alias("NDVI"), F.col("evi").alias("EVI"))
    rows = pg.accretion_outliers_removed(spark, root).select("station_id")
    for part in (spectra, pg.soil_means(spark, root).drop("n_samples"), pg.hydro_station_summary(spark, root).drop("n_years"),
                 pg.station_registry_clean(spark, root), ground.habitat_groups(pg.latest_marsh(spark, root))):
        rows = rows.join(part, "station_id")
    rows = cut_lineage(rows)
    folded = []
    for habitat in CARBON_FEATURES:
        own = _complete_for(rows, habitat)
        folded.append(own.join(ground.spatial_folds(own).select("station_id", "fold"), "station_id"))
    return validation_runs(reduce(DataFrame.unionByName, folded), CARBON_FEATURES, CARBON_TARGET, runs)


# Features of the fallback models: none comes from soil samples, the severity label or a target.
FALLBACK_LOSS_FEATURES = [f for f in loss_tree.LOSS_FEATURES if f not in ("bulk_density", "percent_organic")]
FALLBACK_ACCRETION_FEATURES = ["tidal_amplitude_annual_mean", "elevation_m", "flood_depth_annual_mean",
                               "salinity_annual_mean", "NDVI", "EVI"]


def fallback_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stations scored without severity labels and soil samples: from whether they ever lost land and their accretion."""
    observed = imagery.station_month_spectra(spark, root).select("station_id").distinct().join(
        pg.loss_history(spark, root).select("station_id", "ever_lost_land"), "station_id", "left").join(
        pg.accretion_summary(spark, root).select("station_id", "accretion_median"), "station_id", "left")
    latest = latest_record(_feature_rows(spark, root)).drop("ever_lost_land", "accretion_median", "habitat", "marsh_type")
    habitat = pg.latest_marsh(spark, root).select("station_id", lookup(HABITAT_GROUPS, F.col("marsh_type")).alias("habitat"))
    rows = cut_lineage(observed.join(latest, "station_id", "left").join(habitat, "station_id", "left"))

    labelled = complete_cases(rows, FALLBACK_LOSS_FEATURES).filter(F.col("ever_lost_land").isNotNull())
    if labelled.isEmpty():
        scored = rows.withColumns({"loss_probability": F.lit(None).cast("double"), "risk_level": F.lit(None).cast("string")})
    else:
        tree = loss_tree.fit(labelled, FALLBACK_LOSS_FEATURES, label="ever_lost_land")
        scored = loss_tree.score_flag(tree, rows, FALLBACK_LOSS_FEATURES)
    known = complete_cases(rows, [*FALLBACK_ACCRETION_FEATURES, "accretion_median"]).filter(F.col("habitat").isNotNull())
    models = gp.fit(known, FALLBACK_ACCRETION_FEATURES, "accretion_median", group="habitat")
    scored = scored.select("station_id", "ever_lost_land", "loss_probability", "risk_level", "accretion_median", "habitat",
                           *FALLBACK_ACCRETION_FEATURES)
    return gp.predict(scored, models, mean_col="accretion_predicted", sd_col="accretion_uncertainty").select(
        "station_id", F.col("ever_lost_land").cast("int"), "loss_probability", "risk_level", "accretion_median",
        "accretion_predicted", "accretion_uncertainty")


# --------------------------------------------------------------------------- grid cells


def _latest_spectra(spark: SparkSession, root: str) -> DataFrame:
    """Each station's latest month with all features that cells share with stations."""
    tables = ["station_registry", "scene_pixels"]
    return materialised(spark, root, "latest_spectra", tables, lambda: latest_record(
        complete_cases(imagery.station_month_spectra(spark, root), PIXEL_FEATURES)).select("station_id", *PIXEL_FEATURES))


def _pixel_loss_tree(spark: SparkSession, root: str):
    labelled = pg.loss_severity(spark, root).filter(F.col("loss_severity").isNotNull()).select("station_id", "loss_severity")
    return loss_tree.fit(_latest_spectra(spark, root).join(labelled, "station_id"), PIXEL_FEATURES)


def _cells(spark: SparkSession, root: str) -> DataFrame:
    from marshlens.plans.spatial import typed_cells

    return materialised(spark, root, "cells", CELL_TABLES, lambda: typed_cells(spark, root))


def pixel_loss(spark: SparkSession, root: str) -> DataFrame:
    """Land-loss risk of every grid cell from a tree on the spectral features cells share with stations."""
    model = _pixel_loss_tree(spark, root)
    cells = _cells(spark, root).select("row", "col", "lat", "lon", "marsh_type", *PIXEL_FEATURES)
    # One map-only pass over the grid: cells missing a feature keep NULL scores.
    scored = loss_tree.score(model, cells, PIXEL_FEATURES, bands=PIXEL_BANDS, keep_incomplete=True)
    return scored.select("row", "col", "lat", "lon", "marsh_type", "loss_probability", "risk_level")


def _pixel_carbon_models(spark: SparkSession, root: str, min_stations: int) -> dict:
    """Per-habitat GPs on the spectral features cells share with stations (habitats with enough stations)."""
    carbon = pg.soil_means(spark, root).filter(F.col(CARBON_TARGET).isNotNull()).select("station_id", CARBON_TARGET)
    habitats = ground.habitat_groups(pg.latest_marsh(spark, root)).select("station_id", "habitat")
    stations = _latest_spectra(spark, root).join(carbon, "station_id").join(habitats, "station_id")
    counts = {r["habitat"]: r["n"] for r in stations.groupBy("habitat").agg(F.count(F.lit(1)).alias("n")).collect()}
    eligible = [h for h, n in counts.items() if n >= min_stations]
    return gp.fit(stations.filter(F.col("habitat").isin(eligible)), PIXEL_FEATURES, CARBON_TARGET) if eligible else {}


def _carbon_flagged(cells: DataFrame, models: dict) -> DataFrame:
    """Cells with GP mean, sd and the high-uncertainty flag.

    The GP runs once per cell: its output is stored (lineage cut) before the
    flag, which reads it twice (per-habitat cut-off, then a broadcast join of
    one row per habitat).
    """
    scored = cut_lineage(gp.predict(cells, models, group="habitat"))
    return gp.high_uncertainty(scored, "habitat", "carbon_uncertainty")


def _with_habitat(cells: DataFrame) -> DataFrame:
    return cells.select(
        "row", "col", "lat", "lon", "marsh_type", lookup(HABITAT_GROUPS, F.col("marsh_type")).alias("habitat"),
        *PIXEL_FEATURES,
    )


def _grid_cells(spark: SparkSession, root: str) -> DataFrame:
    return _with_habitat(_cells(spark, root))


def pixel_carbon(spark: SparkSession, root: str, min_stations: int = 5) -> DataFrame:
    """Carbon and uncertainty of every grid cell from per-habitat GPs on the shared spectral features."""
    flagged = _carbon_flagged(_grid_cells(spark, root), _pixel_carbon_models(spark, root, min_stations))
    return flagged.select("row", "col", "marsh_type", "carbon_predicted", "carbon_uncertainty", "high_uncertainty")


def scored_grid(spark: SparkSession, root: str, min_stations: int = 5) -> DataFrame:
    """Every grid cell with loss risk and carbon."""
    return score_cells(spark, root, _cells(spark, root), min_stations)


def score_cells(spark: SparkSession, root: str, typed_cells: DataFrame, min_stations: int = 5) -> DataFrame:
    """Cells with loss risk and carbon, in one chain over the cells (no join of two grids)."""
    tree = _pixel_loss_tree(spark, root)
    cells = loss_tree.score(tree, _with_habitat(typed_cells), PIXEL_FEATURES, bands=PIXEL_BANDS, keep_incomplete=True)
    cells = cells.select("row", "col", "lat", "lon", "marsh_type", "habitat", *PIXEL_FEATURES, "loss_probability",
                         "risk_level")
    flagged = _carbon_flagged(cells, _pixel_carbon_models(spark, root, min_stations))
    return flagged.select("row", "col", "lat", "lon", "marsh_type", "loss_probability", "risk_level",
                          "carbon_predicted", "carbon_uncertainty", "high_uncertainty")


# --------------------------------------------------------------------------- explanation, selection, storage


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Shapley-value ranking of each habitat model's features over all its training stations."""
    from marshlens.models import explain

    rows = _carbon_rows(spark, root)
    models = fit_carbon(rows)
    parts = [_complete_for(rows, h) for h in models]
    if not parts:
        return spark.createDataFrame([], "habitat string, feature string, mean_abs_shap double, rows long, rank int")
    train = parts[0]
    for p in parts[1:]:
        train = train.unionByName(p)
    values = explain.coalition_values(train, models, explain.background_means(train, models))
    return explain.feature_ranking(explain.shapley_values(values, models))


def backward_elimination(spark: SparkSession, root: str, significance: float = 0.05) -> DataFrame:
    """Least squares on the carbon features, dropping the least significant until every p-value is at most ``significance``."""
    rows = complete_cases(_carbon_rows(spark, root), CARBON_FEATURES_OTHER + [CARBON_TARGET])
    return spark.createDataFrame(
        selection.backward_elimination(rows, CARBON_FEATURES_OTHER, CARBON_TARGET, significance),
        "feature string, coefficient double, std_error double, t_value double, p_value double, status string, step int")


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """Save both models with their feature lists, reload them, and compare reloaded scores with the originals."""
    loss_model, loss_path, _ = _fit_and_save_loss(spark, root)
    latest = complete_cases(latest_record(_feature_rows(spark, root)), loss_tree.LOSS_FEATURES)
    reloaded, feats = loss_tree.load(spark, loss_path)
    a = loss_tree.score(loss_model, latest, loss_tree.LOSS_FEATURES).select("station_id", F.col("loss_probability").alias("p1"))
    b = loss_tree.score(reloaded, latest, feats).select("station_id", F.col("loss_probability").alias("p2"))
    loss_diff = a.join(b, "station_id").agg(F.count(F.lit(1)), F.max(F.abs(F.col("p1") - F.col("p2")))).first()
    models, carbon_path = _fit_and_save_carbon(spark, root)
    again = gp.load(spark, carbon_path)
    rows = _carbon_rows(spark, root)
    parts = [_complete_for(rows, h) for h in models]
    carbon_diff = (0, None)
    if parts:
        train = parts[0]
        for p in parts[1:]:
            train = train.unionByName(p)
        s1 = _score_carbon(models, train).select("station_id", F.col("carbon_stock_predicted").alias("c1"))
        s2 = _score_carbon(again, train).select("station_id", F.col("carbon_stock_predicted").alias("c2"))
        carbon_diff = s1.join(s2, "station_id").agg(F.count(F.lit(1)), F.max(F.abs(F.col("c1") - F.col("c2")))).first()
    return spark.createDataFrame(
        [("loss_tree", loss_path, feats, loss_diff[0], loss_diff[1]),
         ("carbon_gp", carbon_path, sorted({f for m in again.values() for f in m.features}), carbon_diff[0], carbon_diff[1])],
        "model string, path string, features array<string>, rows_scored long, max_abs_difference double",
    )


def _observed_features(profile: DataFrame, scenes: DataFrame, hydrology: DataFrame) -> DataFrame:
    """Station-month features of profiled stations from their scene pixels and hydrology rows."""
    yearly = ground.hydro_station_year(hydrology)
    master = fusion.station_master(profile, ground.hydro_station_summary(yearly), ground.flooded_summary(hydrology))
    fused = fusion.fused_dataset(master, im.station_month_spectra(scenes, profile), yearly)
    return fusion.with_model_features(fused.withColumn("habitat", lookup(HABITAT_GROUPS, F.col("marsh_type"))))


def stream_rescore(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Every station-month's latest score; stations are scored anew whenever scene or hydrology rows arrive for them.

    A folder given as ``base`` keeps the models, the observations at stations, the scores and the stream's progress
    between runs: the models are trained on the first run only, and later runs score what has arrived since.  The
    slowly changing ground sources are read once per run.
    """
    from marshlens.streaming import rescore

    base = base or output_dir(spark, "stream_rescore")
    saved = read_if_there(spark, f"{base}/models", SAVED_MODELS).first()
    if saved is None:
        _, loss_path, _ = _fit_and_save_loss(spark, root, f"{base}/loss_model")
        _, carbon_path = _fit_and_save_carbon(spark, root, f"{base}/carbon_model")
        saved = (loss_path, carbon_path)
        spark.createDataFrame([saved], SAVED_MODELS).write.parquet(f"{base}/models")
    arrivals = rescore.arriving_observations(spark, stream_path(root, "scene_pixels"), stream_path(root, "hydro_yearly"),
                                             pg.station_registry_clean(spark, root))
    profile = _station_profile(spark, root)
    rescore.stream_scores(spark, arrivals, profile, _observed_features, *saved, f"{base}/observations", f"{base}/scores",
                          f"{base}/checkpoint")
    return rescore.read_scores(spark, f"{base}/scores")


def station_month_scores(spark: SparkSession, root: str, out: str | None = None, loss_path: str | None = None,
                         carbon_path: str | None = None) -> DataFrame:
    """Loss risk and soil carbon with its 95% interval for every station-month, by saved models.

    Without paths, the models of these tables are taken; they are only trained when the tables have changed.
    """
    from marshlens.streaming.rescore import score_station_months

    tree, feats = loss_tree.load(spark, loss_path or saved_loss_model(spark, root))
    models = gp.load(spark, carbon_path or saved_carbon_models(spark, root))
    keys = ["station_id", "year", "month"]
    marsh = pg.latest_marsh(spark, root).select("station_id", "marsh_type")
    rows = imagery.station_month_spectra(spark, root).select(*keys).join(_feature_rows(spark, root), keys, "left")
    scored = gp.high_uncertainty(cut_lineage(score_station_months(rows, tree, feats, models)), "habitat",
                                 "carbon_stock_uncertainty")
    margin = 1.96 * F.col("carbon_stock_uncertainty")
    mean = F.col("carbon_stock_predicted")
    result = scored.join(marsh, "station_id", "left").select(
        *keys, "marsh_type", "loss_predicted", "loss_probability", "risk_level", mean.alias("carbon_predicted"),
        F.col("carbon_stock_uncertainty").alias("carbon_uncertainty"), (mean - margin).alias("carbon_lower"),
        (mean + margin).alias("carbon_upper"), "high_uncertainty", F.lit(_now()).alias("scored_at"))
    path = out or output_dir(spark, "station_month_scores")
    write_table(result, path)
    return spark.read.schema(result.schema).parquet(path).drop("scored_at")


def carbon_map_validation(spark: SparkSession, root: str, min_stations: int = 5) -> DataFrame:
    """Per marsh type, how the cells' predicted carbon compares with an independent soil-carbon map."""
    cells = _carbon_flagged(_grid_cells(spark, root), _pixel_carbon_models(spark, root, min_stations))
    return carbon_map_agreement(cells, table(spark, root, "carbon_raster"))


def carbon_site_validation(spark: SparkSession, root: str) -> DataFrame:
    """How the carbon models do at the soil sites that were set aside: measured against predicted carbon close by."""
    sites = cores.carbon_label_sets(spark, root).filter(F.col("label_set") == "validation").select(
        F.col("station_id").alias("site"), F.coalesce("carbon_density", "carbon_stock").alias("observed"), "lat", "lon")
    last = F.max_by(F.struct("carbon_predicted", "carbon_lower", "carbon_upper"), F.struct("year", "month"))
    predicted = station_month_scores(spark, root).filter(F.col("carbon_predicted").isNotNull()).groupBy("station_id").agg(
        last.alias("last")).select("station_id", "last.*")
    located = pg.station_registry_clean(spark, root).select("station_id", "lat", "lon")
    return site_validation(sites.filter(F.col("observed").isNotNull()), predicted.join(located, "station_id"))

"""Re-scoring stream: stations are scored anew with the saved models as their observations arrive.

The stream's state is a table of the observations at stations: every clear scene row that shows a station's pixel, and
every hydrology row.  It is keyed by station and holds a tiny part of the scenes.  Each micro-batch adds its rows, reads back
those of the stations that it touches, and works out their features and lags with the same jobs as a batch run, so rows
that arrive years late revise what they should.  No batch reads the scene table or the ground sources.

A batch writes to folders named by its id (overwrite, so a re-run batch replaces itself), and readers take the newest
score of each station-month.  The high-uncertainty flag depends on all scores of a habitat, so it is computed when the
scores are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marshlens.functions.keys import hydro_station, station_key
from marshlens.models import gp, loss_tree
from marshlens.operators.imagery import clear_deliveries, station_pixels
from marshlens.streaming.jobs import HYDRO_SCHEMA, SCENE_SCHEMA

BUCKETS = 256
OBSERVATIONS = T.StructType([
    T.StructField("station_id", T.StringType()), T.StructField("scene", SCENE_SCHEMA),
    T.StructField("hydrology", HYDRO_SCHEMA), T.StructField("batch", T.IntegerType()), T.StructField("bucket", T.IntegerType())])


def _bucket(station_id: Column) -> Column:
    """Sensors of one site share a bucket, whichever part of their id names the station."""
    return F.pmod(F.xxhash64(hydro_station(station_id)), F.lit(BUCKETS)).cast("int")


def arriving_observations(spark: SparkSession, scenes: str, hydrology: str, stations: DataFrame) -> DataFrame:
    """A stream of station_id with a new scene row of its pixel or a new hydrology row of one of its sensors.

    Cloudy scene rows are left out: no feature counts them, and they would be stored and read again with every batch.
    """
    def row_of(schema: T.StructType) -> Column:
        return F.struct(*schema.names)

    clear = clear_deliveries(spark.readStream.schema(SCENE_SCHEMA).parquet(scenes))
    seen = clear.withColumn("scene", row_of(SCENE_SCHEMA)).join(
        station_pixels(stations), ["row", "col"]).select(
        "station_id", "scene", F.lit(None).cast(HYDRO_SCHEMA).alias("hydrology"))
    measured = spark.readStream.schema(HYDRO_SCHEMA).parquet(hydrology).select(
        station_key(F.col("station_id")).alias("station_id"), F.lit(None).cast(SCENE_SCHEMA).alias("scene"),
        row_of(HYDRO_SCHEMA).alias("hydrology"))
    return seen.union(measured)


def stream_scores(spark: SparkSession, arrivals: DataFrame, profile: DataFrame,
                  features: Callable[[DataFrame, DataFrame, DataFrame], DataFrame], loss_path: str, carbon_path: str,
                  observations: str, scores: str, checkpoint: str):
    """Score the station-months of every station with arrivals.

    features: profiled stations, their scene rows and their hydrology rows -> their station-month features.
    """
    tree, feats = loss_tree.load(spark, loss_path)
    models = gp.load(spark, carbon_path)

    def score(batch: DataFrame, batch_id: int) -> None:
        arrived = f"{observations.rstrip('/')}/batch={batch_id}"
        batch.filter(F.col("station_id").isNotNull()).withColumn("bucket", _bucket(F.col("station_id"))).write.mode(
            "overwrite").partitionBy("bucket").parquet(arrived)
        held = spark.read.schema(OBSERVATIONS).parquet(observations).filter(F.col("batch") <= batch_id)
        new = held.filter(F.col("batch") == batch_id)
        # Yearly means go by the part of a sensor's id before the first dash, time flooded by the whole station key.
        touched = new.select(F.explode(F.array("station_id", hydro_station(F.col("station_id")))).alias("station_id")).distinct()
        buckets = [r["bucket"] for r in new.select("bucket").distinct().collect()]  # at most BUCKETS
        held = held.filter(F.col("bucket").isin(buckets))
        rows = features(profile.join(touched, "station_id", "left_semi"),
                        held.filter(F.col("scene").isNotNull()).select("scene.*"),
                        held.filter(F.col("hydrology").isNotNull()).select("hydrology.*"))
        out = score_station_months(rows, tree, feats, models).withColumn("scored_at", F.current_timestamp())
        out.write.mode("overwrite").parquet(f"{scores.rstrip('/')}/batch={batch_id}")

    query = arrivals.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def score_station_months(rows: DataFrame, tree, feats: list[str], models: dict) -> DataFrame:
    """Loss class, risk and carbon of station-months; NULL where a feature or the habitat's model is missing."""
    scored = loss_tree.score(tree, rows, feats, keep_incomplete=True)
    carbon = sorted({f for m in models.values() for f in m.features})
    keys = ["station_id", "year", "month", "habitat", "loss_predicted", "loss_probability", "risk_level"]
    return gp.predict(scored.select(*keys, *carbon), models, mean_col="carbon_stock_predicted",
                      sd_col="carbon_stock_uncertainty").drop(*carbon)


def read_scores(spark: SparkSession, scores: str) -> DataFrame:
    rows = spark.read.parquet(scores)
    latest = rows.groupBy("station_id", "year", "month").agg(
        F.max_by(F.struct(*[c for c in rows.columns if c not in ("station_id", "year", "month", "batch")]), "batch").alias("r")
    ).select("station_id", "year", "month", "r.*")
    return gp.high_uncertainty(latest, "habitat", "carbon_stock_uncertainty")

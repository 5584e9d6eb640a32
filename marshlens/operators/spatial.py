"""Nearest-neighbour joins and land-cover jobs.

Catalyst has no spatial index, so nearest searches are grid-cell equi-joins:
the candidate side is put into square cells whose side equals the search
radius and copied to the 3 x 3 neighbouring cells; each query point then joins
on its own cell and keeps the closest candidate within the radius.  Every
candidate within the radius is seen, so the answer is exact.

* When the candidate side is small (its row count and estimated bytes are
  checked first), the cells are broadcast as arrays and the nearest is picked with higher-order
  functions: the query side is never shuffled.
* Otherwise both sides are shuffled on the cell and AQE splits dense cells; the
  minimum per point is taken before and after a second shuffle on the point.
* Searches of whole grids may allow arrays on the shuffled path too: if no cell is crowded, each point meets its cell's
  candidates as one array, so there are never more rows than points, and none is grouped or sorted again.
* An unbounded search runs the bounded search with a doubling radius on the
  points still unresolved; a point is final once its nearest candidate lies
  within the current radius.  Each level is checkpointed, so lineage stays
  short and a lost executor recomputes one level only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marshlens.functions.classify import LANDCOVER_CLASSES, lookup, marsh_from_ndvi
from marshlens.functions.geo import EARTH_RADIUS_KM, KM_PER_DEGREE, km_per_degree_lon
from marshlens.session import cut_lineage

KM_PER_DEGREE_LAT = math.pi / 180.0 * EARTH_RADIUS_KM
# Largest candidate side that is broadcast as per-cell arrays: rows, and estimated bytes of the 3 x 3 copies.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Most land-cover points in one cell for which those in the 3 x 3 cells around a point are joined as one array.
ARRAY_MAX_CANDIDATES = 1000

METRICS = ("planar_deg", "planar_km", "haversine_km")


def distance(metric: str, lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    from marshlens.functions.geo import haversine_km, planar_deg, planar_km

    if metric == "planar_deg":
        return planar_deg(lat1, lon1, lat2, lon2)
    if metric == "planar_km":
        return planar_km(lat1, lon1, lat2, lon2)
    if metric == "haversine_km":
        return haversine_km(lat1, lon1, lat2, lon2)
    raise ValueError(metric)


def _cell_size(metric: str, radius: float, max_abs_lat: float) -> tuple[float, float]:
    """(lat, lon) cell sides in degrees such that any pair within ``radius`` is in adjacent cells."""
    if metric == "planar_deg":
        return radius, radius
    if metric == "planar_km":
        return radius / KM_PER_DEGREE, radius / KM_PER_DEGREE
    lat_side = radius / KM_PER_DEGREE_LAT
    return lat_side, radius / km_per_degree_lon(max_abs_lat + lat_side)


def _cells(lat: Column, lon: Column, sides: tuple[float, float]) -> tuple[Column, Column]:
    return F.floor(lat / F.lit(sides[0])).alias("_cy"), F.floor(lon / F.lit(sides[1])).alias("_cx")


def _neighbourhood(df: DataFrame, sides: tuple[float, float]) -> DataFrame:
    """Each candidate copied to the 3 x 3 cells around its own."""
    cy, cx = _cells(F.col("_clat"), F.col("_clon"), sides)
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    return (
        df.select("*", cy, cx)
        .select("*", F.explode(offsets).alias("_dy"))
        .select("*", F.explode(offsets).alias("_dx"))
        .select(
            (F.col("_cy") + F.col("_dy")).alias("_cy"),
            (F.col("_cx") + F.col("_dx")).alias("_cx"),
            *[c for c in df.columns],
        )
    )


def _nearest_within(
    points: DataFrame,
    cands: DataFrame,
    fields: list[str],
    metric: str,
    radius: float | None,
    sides: tuple[float, float],
    small: bool,
    arrays: bool = False,
) -> DataFrame:
    """Every point (``_pk``, ``_lat``, ``_lon``, ``_row``) with its nearest candidate in its 3 x 3 cells.

    Adds ``_dist`` and ``_best`` (struct of ``fields``: tie-break then payload),
    both NULL when no candidate lies within ``radius`` (any distance if None).
    A ``small`` candidate side is broadcast; with ``arrays``, a larger one is joined as one array per cell.
    """
    cy, cx = _cells(F.col("_lat"), F.col("_lon"), sides)
    keyed = points.select("_pk", "_lat", "_lon", "_row", cy, cx)
    hood = _neighbourhood(cands, sides)
    within = (lambda d: d <= F.lit(radius)) if radius is not None else (lambda d: d.isNotNull())
    if small or arrays:
        cand_struct = F.struct(F.col("_clat"), F.col("_clon"), *[F.col(c) for c in fields])
        per_cell = hood.groupBy("_cy", "_cx").agg(F.collect_list(cand_struct).alias("_cands"))
        joined = keyed.join(F.broadcast(per_cell) if small else per_cell, ["_cy", "_cx"], "left")
        scored = F.transform(
            F.coalesce(F.col("_cands"), F.array()),
            lambda x: F.struct(
                distance(metric, F.col("_lat"), F.col("_lon"), x["_clat"], x["_clon"]).alias("_dist"),
                F.struct(*[x[c].alias(c) for c in fields]).alias("_best"),
            ),
        )
        best = F.array_min(F.filter(scored, lambda s: within(s["_dist"])))
        return joined.select("_pk", "_lat", "_lon", "_row", best["_dist"].alias("_dist"), best["_best"].alias("_best"))
    joined = keyed.join(hood.select("_cy", "_cx", "_clat", "_clon", *fields), ["_cy", "_cx"], "left")
    dist = distance(metric, F.col("_lat"), F.col("_lon"), F.col("_clat"), F.col("_clon"))
    cand = F.struct(dist.alias("_dist"), F.struct(*[F.col(c) for c in fields]).alias("_best"))
    # Grouping by the point alone, not by the join's cell, leaves AQE free to split a dense cell over several tasks.
    return (
        joined.groupBy("_pk")
        .agg(
            F.any_value("_lat").alias("_lat"), F.any_value("_lon").alias("_lon"), F.any_value("_row").alias("_row"),
            F.min(F.when(within(dist), cand)).alias("_m"),
        )
        .select("_pk", "_lat", "_lon", "_row", F.col("_m._dist").alias("_dist"), F.col("_m._best").alias("_best"))
    )


def nearest(
    left: DataFrame,
    right: DataFrame,
    left_key: list[str],
    left_pos: tuple[str, str],
    right_pos: tuple[str, str],
    payload: list[str],
    order: list[str] | None = None,
    metric: str = "planar_deg",
    max_dist: float | None = None,
    dist_col: str = "dist",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
    array_max_candidates: int = 0,
) -> DataFrame:
    """Left rows with the payload of their nearest right row and its distance.

    ``order`` names right columns that break distance ties (smallest first);
    ``max_dist`` bounds the search (NULL payload beyond it), ``None`` searches
    without bound.  Left rows without a position get NULLs.  ``left_key`` must
    identify left rows.  The left side passes through once: no join back.
    A bounded search that can't broadcast joins each cell's candidates as one
    array if no cell holds more than ``array_max_candidates``.
    """
    order = order or []
    fields = list(dict.fromkeys(order + payload))
    lat_r, lon_r = right_pos
    cands = right.select(F.col(lat_r).alias("_clat"), F.col(lon_r).alias("_clon"), *[F.col(c) for c in fields]).filter(
        F.col("_clat").isNotNull() & F.col("_clon").isNotNull()
    )
    # Among candidates at one position only the smallest tie-break can win.
    cands = cands.groupBy("_clat", "_clon").agg(F.min(F.struct(*[F.col(c) for c in fields])).alias("_v")).select(
        "_clat", "_clon", *[F.col(f"_v.{c}").alias(c) for c in fields]
    )
    lat_l, lon_l = left_pos
    rows = left.select(
        F.struct(*[F.col(c) for c in left_key]).alias("_pk"),
        F.col(lat_l).alias("_lat"), F.col(lon_l).alias("_lon"),
        F.struct(*[F.col(c) for c in left.columns]).alias("_row"),
    )
    located = F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    points = rows.filter(located)
    unplaced = rows.filter(~located).select(
        "_pk", "_lat", "_lon", "_row", F.lit(None).cast("double").alias("_dist"),
        F.lit(None).cast(cands.select(F.struct(*fields).alias("s")).schema["s"].dataType).alias("_best"),
    )
    # Estimated in-memory bytes of one candidate: 8 per number, the text length plus 8 per string, 16 otherwise.
    types = dict(cands.dtypes)
    row_bytes = F.lit(16)
    for c in fields:
        t = types[c]
        if t == "string":
            row_bytes = row_bytes + F.coalesce(F.octet_length(F.col(c)), F.lit(0)) + 8
        else:
            row_bytes = row_bytes + (8 if t in ("double", "float", "int", "bigint", "smallint", "tinyint") else 16)
    sides = cands.select(F.lit(0).alias("side"), F.col("_clat").alias("_lat"), F.col("_clon").alias("_lon"),
                         row_bytes.cast("long").alias("_bytes"))
    if max_dist is None or metric == "haversine_km":
        # Only these searches need the extent of the left side; a bounded planar one reads it once, below.
        sides = sides.unionByName(points.select(
            F.lit(1).alias("side"), "_lat", "_lon", F.lit(0).cast("long").alias("_bytes")))
    stats = (
        sides.agg(
            F.count_if(F.col("side") == 0).alias("n"),
            F.sum("_bytes").alias("bytes"),
            F.min("_lat").alias("lat0"), F.max("_lat").alias("lat1"),
            F.min("_lon").alias("lon0"), F.max("_lon").alias("lon1"),
            F.max(F.abs("_lat")).alias("abs_lat"),
        )
        .first()
    )
    n = stats["n"] or 0
    # Each candidate is copied to the 3 x 3 cells around its own before the per-cell arrays are broadcast.
    small = n <= broadcast_max_rows and 9 * (stats["bytes"] or 0) <= broadcast_max_bytes
    if n == 0:
        found = points.select(
            "*", F.lit(None).cast("double").alias("_dist"), F.lit(None).cast(unplaced.schema["_best"].dataType).alias("_best")
        )
    elif max_dist is not None:
        sides = _cell_size(metric, max_dist, float(stats["abs_lat"] or 0.0))
        per_cell = cands.groupBy(*_cells(F.col("_clat"), F.col("_clon"), sides)).count()
        arrays = not small and array_max_candidates > 0 and per_cell.filter(F.col("count") > array_max_candidates).isEmpty()
        found = _nearest_within(points, cands, fields, metric, max_dist, sides, small, arrays)
    else:
        found = _unbounded(points, cands, fields, metric, stats, small)
    out = found.unionByName(unplaced)
    return out.select(
        *[F.col(f"_row.{c}").alias(c) for c in left.columns],
        *[F.col(f"_best.{c}").alias(c) for c in payload],
        F.col("_dist").alias(dist_col),
    )


def beyond(left: DataFrame, right: DataFrame, radius: float, metric: str = "planar_km") -> DataFrame:
    """Left rows that have no right row within ``radius``; both sides have ``lat`` and ``lon``.

    An anti-join on square cells as wide as the radius: a left row goes at the first right row found close by, and no
    distance is kept.  Left rows without a position, and all of them if ``right`` is empty, stay.
    """
    cands = right.select(F.col("lat").alias("_clat"), F.col("lon").alias("_clon")).filter(
        F.col("_clat").isNotNull() & F.col("_clon").isNotNull()).distinct()
    max_abs_lat = 0.0
    if metric == "haversine_km":
        max_abs_lat = cands.select(F.abs("_clat").alias("y")).union(left.select(F.abs("lat"))).agg(F.max("y")).first()[0] or 0.0
    sides = _cell_size(metric, radius, max_abs_lat)
    hood = _neighbourhood(cands, sides)
    cy, cx = _cells(F.col("lat"), F.col("lon"), sides)
    keyed = left.select("*", cy, cx)
    close = distance(metric, keyed["lat"], keyed["lon"], hood["_clat"], hood["_clon"]) <= radius
    return keyed.join(hood, (keyed["_cy"] == hood["_cy"]) & (keyed["_cx"] == hood["_cx"]) & close, "left_anti").select(*left.columns)


def _unbounded(points, cands, fields, metric, stats, small) -> DataFrame:
    span_deg = max(stats["lat1"] - stats["lat0"], stats["lon1"] - stats["lon0"], 1e-9)
    abs_lat = float(stats["abs_lat"] or 0.0)
    if metric == "planar_deg":
        span = span_deg
    elif metric == "planar_km":
        span = span_deg * KM_PER_DEGREE
    else:
        span = span_deg * KM_PER_DEGREE_LAT
    # Start near the typical candidate spacing, so most points resolve in the first pass.
    radius = max(span / math.sqrt(max(stats["n"], 1)), span * 1e-6)
    remaining = points
    parts = []
    while True:
        sides = _cell_size(metric, radius, abs_lat)
        # Once a cell spans the whole extent, the 3 x 3 cells hold every candidate.
        last = min(sides) >= span_deg
        level = _nearest_within(remaining, cands, fields, metric, None if last else radius, sides, small)
        if last:
            parts.append(level)
            break
        level = cut_lineage(level)
        parts.append(level.filter(F.col("_dist").isNotNull()))
        remaining = level.filter(F.col("_dist").isNull()).select("_pk", "_lat", "_lon", "_row")
        if remaining.isEmpty():
            break
        radius *= 2
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- land cover


def landcover_reclass(points: DataFrame) -> DataFrame:
    """Land-cover points with a marsh class (swamp, water and unmapped codes dropped)."""
    cls = lookup(LANDCOVER_CLASSES, F.col("ccap_class"))
    return points.select("lat", "lon", "ccap_class", cls.alias("marsh_type")).filter(
        F.col("marsh_type").isin("Fresh", "Brackish", "Saline")
    )


def pixel_marsh_type(cells: DataFrame, marsh_points: DataFrame, radius_deg: float = 0.005) -> DataFrame:
    """Cells with the class of the nearest land-cover point within ``radius_deg``, otherwise banded NDVI."""
    near = nearest(
        cells,
        marsh_points.select(
            "lat", "lon", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), F.col("marsh_type").alias("ccap_type")
        ),
        ["row", "col"], ("lat", "lon"), ("lat", "lon"),
        payload=["ccap_type"], order=["p_lat", "p_lon", "ccap_type"],
        metric="planar_deg", max_dist=radius_deg, dist_col="ccap_distance_deg", array_max_candidates=ARRAY_MAX_CANDIDATES,
    )
    return near.select(
        *cells.columns,
        F.coalesce(F.col("ccap_type"), marsh_from_ndvi(F.col("ndvi"), null_label="Unknown")).alias("marsh_type"),
        "ccap_distance_deg",
    )


def refresh_marsh_type(cells: DataFrame, survey: DataFrame, radius_deg: float = 0.001) -> DataFrame:
    """Typed cells with the class of the nearest surveyed marsh point within ``radius_deg``, else their own type."""
    points = landcover_reclass(survey).select(
        "lat", "lon", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), "ccap_class",
        F.col("marsh_type").alias("surveyed"))
    near = nearest(
        cells, points, ["row", "col"], ("lat", "lon"), ("lat", "lon"), payload=["surveyed"],
        order=["p_lat", "p_lon", "ccap_class"], metric="planar_deg", max_dist=radius_deg, dist_col="ccap_distance_deg",
        array_max_candidates=ARRAY_MAX_CANDIDATES)
    return near.select("row", "col", F.col("marsh_type").alias("marsh_type_before"),
                       F.coalesce("surveyed", "marsh_type").alias("marsh_type"), "ccap_distance_deg")


def landcover_change(surveys: DataFrame, before: int, after: int) -> DataFrame:
    """One row per point of either survey with its class in both; of repeated rows the smallest counts, nulls last."""
    row = F.struct(F.col("ccap_class").isNull(), "ccap_class", "lat", "lon")

    def smallest(year: int) -> Column:
        return F.min(F.when(F.col("survey_year") == year, row))

    points = surveys.filter(F.col("survey_year").isin(before, after)).groupBy("point_id").agg(
        smallest(before).alias("old"), smallest(after).alias("new"))
    old, new = F.col("old.ccap_class"), F.col("new.ccap_class")
    return points.select(
        "point_id", F.coalesce("new.lat", "old.lat").alias("lat"), F.coalesce("new.lon", "old.lon").alias("lon"),
        old.alias("class_before"), new.alias("class_after"), lookup(LANDCOVER_CLASSES, old).alias("marsh_before"),
        lookup(LANDCOVER_CLASSES, new).alias("marsh_after"), (old != new).alias("changed"))


def loss_propagation(stations: DataFrame) -> DataFrame:
    """For each station that lost land, the nearest one that had lost land in an earlier year.

    stations: station_id, lat, lon and first_loss_year, none of them null.  The search runs once per year of first
    loss, of which there are as many as mapped years, so each station only meets those that came before it.
    """
    stations = cut_lineage(stations.select("station_id", "lat", "lon", "first_loss_year"))
    years = sorted(r[0] for r in stations.select("first_loss_year").distinct().collect())
    out = stations.filter(F.col("first_loss_year") == F.lit(years[0] if years else None)).select(
        "station_id", "first_loss_year", F.lit(None).cast("string").alias("source_station_id"),
        F.lit(None).cast("double").alias("distance_km"), F.lit(None).cast("int").alias("years_between"))
    for year in years[1:]:
        before = stations.filter(F.col("first_loss_year") < year).select(
            F.col("station_id").alias("source_station_id"), "lat", "lon", F.col("first_loss_year").alias("source_year"))
        found = nearest(
            stations.filter(F.col("first_loss_year") == year), before, ["station_id"], ("lat", "lon"), ("lat", "lon"),
            payload=["source_station_id", "source_year"], order=["source_station_id"], metric="haversine_km",
            max_dist=None, dist_col="distance_km")
        out = out.unionByName(found.select("station_id", "first_loss_year", "source_station_id", "distance_km",
                                           (F.col("first_loss_year") - F.col("source_year")).alias("years_between")))
    return out

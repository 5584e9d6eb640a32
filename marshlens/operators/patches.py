"""Contiguous patches of grid cells, and sites that cover the most cells.

Both work on square blocks of the grid, so a task never holds more than one block however large a patch is.  Cells are
rows with integer ``row`` and ``col``, each at most once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marshlens.functions.geo import KM_PER_DEGREE, PRED_GRID
from marshlens.session import cut_lineage

BLOCK = 256
#: Steps to the neighbours that follow a cell in row order; those before it have it among theirs.
FORWARD = [(0, 1), (1, -1), (1, 0), (1, 1)]


def cell_id(row, col):
    """Number of a cell in row order."""
    return row * PRED_GRID["cols"] + col


def _block_labels(cells: pd.DataFrame) -> pd.DataFrame:
    """Cells of one block with the smallest cell id that they are linked to inside the block."""
    cells = cells.sort_values(["row", "col"], ignore_index=True)
    row, col = cells["row"].to_numpy(), cells["col"].to_numpy()
    at = np.full((BLOCK + 1, BLOCK + 2), -1)
    at[row % BLOCK, col % BLOCK + 1] = np.arange(len(cells))
    links = []
    for down, right in FORWARD:
        other = at[row % BLOCK + down, col % BLOCK + 1 + right]
        links.append(np.stack([np.flatnonzero(other >= 0), other[other >= 0]]))
    a, b = np.concatenate(links, axis=1)
    root = np.arange(len(cells))
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"row": row, "col": col, "label": cell_id(row[root], col[root])})


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a, b: long), root being the smallest node that it is linked to.

    Alternates two steps: each node hands its larger neighbours, then its smaller ones, to the smallest node around it.
    The number of rounds grows with the logarithm of the longest chain, and each round is stored.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = cut_lineage(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b")
        edges = cut_lineage(small.union(lowest).distinct())


def contiguous_patches(cells: DataFrame) -> DataFrame:
    """Cells with ``patch_id``, the id of the first cell of their patch in row order.

    Cells belong together if they share an edge or a corner, directly or through other cells.  Blocks are labelled apart;
    then only the links across block borders are followed, between labels.
    """
    block = [F.floor(F.col(c) / BLOCK).alias(f"_{c}") for c in ("row", "col")]
    places = cells.select(F.col("row").cast("long"), F.col("col").cast("long"))
    labelled = cut_lineage(places.groupBy(*block).applyInPandas(_block_labels, "row long, col long, label long"))
    rim = labelled.filter((F.col("row") % BLOCK).isin(0, BLOCK - 1) | (F.col("col") % BLOCK).isin(0, BLOCK - 1))
    steps = F.explode(F.array(*[F.struct(F.lit(d).alias("down"), F.lit(r).alias("right")) for d, r in FORWARD]))
    following = rim.select("row", "col", F.col("label").alias("a"), steps.alias("s")).select(
        "a", (F.col("row") + F.col("s.down")).alias("row"), (F.col("col") + F.col("s.right")).alias("col"))
    links = following.join(rim, ["row", "col"]).select("a", F.col("label").alias("b"))
    roots = component_roots(links).withColumnRenamed("node", "label")
    patches = labelled.join(roots, "label", "left").select("row", "col", F.coalesce("root", "label").alias("patch_id"))
    return cells.join(patches, ["row", "col"])


# --------------------------------------------------------------------------- coverage


def reach(radius_km: float) -> dict[int, int]:
    """Per number of rows away, how many columns away a cell centre may lie to be within the radius (planar km)."""
    degrees = radius_km / KM_PER_DEGREE
    rows = int(degrees / PRED_GRID["dlat"])
    return {d: int(np.sqrt(degrees**2 - (d * PRED_GRID["dlat"]) ** 2) / PRED_GRID["dlon"]) for d in range(-rows, rows + 1)}


def within_reach(grid: np.ndarray, widths: dict[int, int]) -> np.ndarray:
    """For each place of a 0/1 grid, how many ones lie within reach; places less than a reach from the rim are left out."""
    tall, wide = max(widths), max(widths.values())
    sums = np.pad(np.cumsum(grid, axis=1, dtype=np.int64), ((0, 0), (1, 0)))
    rows, cols = grid.shape[0] - 2 * tall, grid.shape[1] - 2 * wide
    found = np.zeros((rows, cols), np.int64)
    for down, width in widths.items():
        band = sums[tall + down:tall + down + rows]
        found += band[:, wide + width + 1:wide + width + 1 + cols] - band[:, wide - width:wide - width + cols]
    return found


def _with_gain(cells: DataFrame, widths: dict[int, int]) -> DataFrame:
    """Cells with the number of cells within reach; each block also sees the cells around it."""
    tall, wide = max(widths), max(widths.values())

    def count(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        row, col = part["row"].to_numpy() - key[0] * BLOCK, part["col"].to_numpy() - key[1] * BLOCK
        grid = np.zeros((BLOCK + 2 * tall, BLOCK + 2 * wide), np.int8)
        grid[row + tall, col + wide] = 1
        own = (row >= 0) & (row < BLOCK) & (col >= 0) & (col < BLOCK)
        return part.loc[own, ["row", "col"]].assign(gain=within_reach(grid, widths)[row[own], col[own]])

    def blocks(place: str, margin: int):
        first, last = F.floor((F.col(place) - margin) / BLOCK), F.floor((F.col(place) + margin) / BLOCK)
        return F.explode(F.sequence(first, last))

    spread = cells.select("row", "col", blocks("row", tall).alias("_row")).select("*", blocks("col", wide).alias("_col"))
    return spread.groupBy("_row", "_col").applyInPandas(count, "row long, col long, gain long")


def covering_sites(cells: DataFrame, sites: int = 10, radius_km: float = 5.0) -> DataFrame:
    """Up to ``sites`` cells, chosen one after another, that have the most not yet covered cells within the radius.

    Ties go to the smallest row, then column.  A site covers the cells within its radius, so that only counts of cells up
    to two radii away change after a choice.  One site's cells, at most a full circle, are all that leaves the executors.
    """
    spark, widths = cells.sparkSession, reach(radius_km)
    tall, wide = max(widths), max(widths.values())
    left = cut_lineage(_with_gain(cells.select(F.col("row").cast("long"), F.col("col").cast("long")), widths)
                       .withColumn("covered", F.lit(False)))
    total, covered, chosen = left.count(), 0, []
    while len(chosen) < sites and covered < total:
        best = left.agg(F.max(F.struct("gain", -F.col("row"), -F.col("col"))).alias("s")).first()["s"]
        gain, row, col = best[0], -best[1], -best[2]
        covered += gain
        chosen.append((len(chosen) + 1, row, col, gain, covered / total))
        width = F.element_at(F.create_map(*[F.lit(x) for pair in widths.items() for x in pair]),
                             (F.col("row") - row).cast("int"))
        near = F.col("row").between(row - tall, row + tall) & F.col("col").between(col - wide, col + wide)
        inside = near & F.coalesce(F.abs(F.col("col") - col) <= width, F.lit(False))
        new = np.array(left.filter(inside & ~F.col("covered")).select("row", "col").collect()).reshape(-1, 2)
        grid = np.zeros((6 * tall + 1, 6 * wide + 1), np.int8)
        grid[new[:, 0] - row + 3 * tall, new[:, 1] - col + 3 * wide] = 1
        lost = within_reach(grid, widths)
        down, right = np.nonzero(lost)
        changes = spark.createDataFrame(pd.DataFrame({
            "row": down + row - 2 * tall, "col": right + col - 2 * wide, "lost": lost[down, right]}))
        left = cut_lineage(left.join(F.broadcast(changes), ["row", "col"], "left").select(
            "row", "col", (F.col("gain") - F.coalesce("lost", F.lit(0))).alias("gain"), (F.col("covered") | inside).alias("covered")))
    return spark.createDataFrame(chosen, "site_rank int, row long, col long, new_cells long, covered_share double")

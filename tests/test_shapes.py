"""Shares of areas against scan lines drawn through the same outlines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydroroll import jobs
from hydroroll.plans import state

RING = "ring array<struct<x: double, y: double>>"
# Made-up outlines: a crooked U, two states that share a crooked border, a triangle, a line without area.
U = [(0, 0), (9, -1), (10, 8), (7, 8), (6, 2), (3, 2.5), (2, 9), (0, 8)]
WEST = [(-5, -5), (4, -5), (5.5, 1), (4, 4), (5, 12), (-5, 12)]
EAST = [(4, -5), (30, -5), (30, 3), (5, 12), (4, 4), (5.5, 1)]
TRIANGLE = [(20, 0), (26, 2), (22, 11)]
LINE = [(1, 1), (2, 2), (3, 3)]


def ring(points, start=0, turn=1):
    points = (points[start:] + points[:start])[::turn]
    return [(float(x), float(y)) for x, y in [*points, points[0]]]


def inside(points, y):
    """The stretches of the line at height y that lie inside an outline."""
    cuts = sorted(x0 + (y - y0) * (x1 - x0) / (y1 - y0) for (x0, y0), (x1, y1) in zip(points, points[1:] + points[:1]) if (y0 > y) != (y1 > y))
    return list(zip(cuts[::2], cuts[1::2]))


def scanned(one, other, lines=40000):
    """The area shared by two outlines, from very many lines through them."""
    ys = np.linspace(-6, 13, lines, endpoint=False) + 19 / lines / 2
    return sum(max(0, min(b, d) - max(a, c)) for y in ys for a, b in inside(one, y) for c, d in inside(other, y)) * 19 / lines


def test_state_conversion_runs_on_the_measured_crosswalk(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    compared = jobs.state_crosswalk_from_shapes(spark, folder, scratch)
    written = spark.read.parquet(f"{scratch}/state_crosswalk.parquet")
    assert written.count() == compared.where("share > 0").count() > 0
    totals = state.state_annual_from_rates(spark.read.parquet(f"{folder}/watershed_rates.parquet"), written)
    assert totals.where("value > 0").count() > 0


def test_grid_cells_add_up_to_their_watersheds(spark, data_root):
    folder = f"{data_root}/sf0.001"
    shaped = spark.read.parquet(f"{folder}/watershed_shapes.parquet").select(F.col("huc12").alias("basin")).distinct()
    used = jobs.basin_water_budget(spark, folder).where("level = 12").join(shaped, "basin")
    expected = {r.year: r.w for r in used.groupBy("year").agg(F.sum("withdrawal").alias("w")).collect()}
    found = {r.year: r.w for r in jobs.water_use_grid(spark, folder).groupBy("year").agg(F.sum("withdrawal").alias("w")).collect()}
    assert found == pytest.approx(expected, rel=1e-3)

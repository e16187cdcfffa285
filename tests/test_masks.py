"""Pixel flags, masks, morphology and shadow projection."""

import re

import pytest

from oracle import assert_same
from terrapane.operators import masking as MK
from terrapane.plans import scenes

PX = "scene_id string, x int, y int, B2 int, B3 int, B4 int, B8 int, B11 int, B12 int, SCL int"


def test_cloud_threshold_is_strict(spark):
    df = spark.createDataFrame([("s", 0, 0, 30), ("s", 1, 0, 31), ("s", 1, 0, 5)],
                               "scene_id string, x int, y int, probability int")
    got = {r["x"]: (r["probability"], r["clouds"]) for r in MK.cloud_cells(df).collect()}
    assert got == {0: (30, False), 1: (31, True)}


def test_dark_pixels(spark):
    rows = [("s", 0, 0, 1, 1, 1, 1999, 1, 1, 4), ("s", 1, 0, 1, 1, 1, 2000, 1, 1, 4),
            ("s", 2, 0, 1, 1, 1, 1999, 1, 1, 6), ("s", 3, 0, 1, 1, 1, None, 1, 1, 4)]
    df = spark.createDataFrame(rows, PX)
    got = {r["x"]: r["d"] for r in df.select("x", MK.dark_flag().alias("d")).collect()}
    assert got == {0: True, 1: False, 2: False, 3: None}


def raster(spark, n, set_cells):
    rows = [("s", x, y, (x, y) in set_cells) for x in range(n) for y in range(n)]
    return spark.createDataFrame(rows, "scene_id string, x int, y int, s boolean")


@pytest.mark.parametrize("name", [
    "join_cloud_probability", "cloud_flag", "dark_pixels", "valid_mask", "mask_water_class",
    "mask_water_index", "apply_mask", "resample", "erode", "dilate", "project_shadows",
    "shadow_flag", "clear_sky_composite", "annual_composite", "mosaic_latest", "filter_dates",
    "filter_cloud_cover", "union_bounds", "bounds_area", "select_scenes"])
def test_scene_jobs_match_sql(spark, sf, con, name):
    assert_same(getattr(scenes, name)(spark, sf), con, getattr(scenes, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["apply_mask", "dark_pixels", "shadow_flag", "clear_sky_composite",
                                  "mosaic_latest", "erode", "dilate", "select_scenes"])
def test_scene_jobs_match_sql_on_odd_rows(spark, odd, odd_con, name):
    assert_same(getattr(scenes, name)(spark, odd), odd_con, getattr(scenes, f"{name.upper()}_SQL"))


def naive_mask(n, b8, scl, prob, azimuth, preset):
    """The cloud and shadow mask of one square scene, cell by cell with NumPy."""
    import math

    import numpy as np

    def half_away(v):
        return int(math.copysign(math.floor(abs(v) + 0.5), v))

    clouds = prob > preset.cloud_probability
    dark = (b8 < preset.nir_dark * 10000) & (scl != 6)

    def nearest(flags, f):
        out = {}
        for cy in range((n + f - 1) // f):
            for cx in range((n + f - 1) // f):
                cands = [((2 * x + 1 - (2 * f * cx + f)) ** 2 + (2 * y + 1 - (2 * f * cy + f)) ** 2, y, x)
                         for y in range(cy * f, min(n, cy * f + f)) for x in range(cx * f, min(n, cx * f + f))]
                _, y, x = min(cands)
                out[(cx, cy)] = bool(flags[y, x])
        return out

    pf, cf = preset.projection_factor, preset.cleanup_factor
    theta = math.radians(90 - azimuth)
    shaded = set()
    for (cx, cy), c in nearest(clouds, pf).items():
        if c:
            for k in range(preset.projection_steps + 1):
                shaded.add((cx - half_away(k * math.cos(theta)), cy + half_away(k * math.sin(theta))))
    projected = np.array([[(x // pf, y // pf) in shaded for x in range(n)] for y in range(n)])
    raw = clouds | (projected & dark)
    grid = nearest(raw, cf)

    def disc(r):
        return [(dx, dy) for dx in range(-r, r + 1) for dy in range(-r, r + 1) if dx * dx + dy * dy <= r * r]

    kept = {c for c, v in grid.items() if v and all(grid.get((c[0] + dx, c[1] + dy), True)
                                                     for dx, dy in disc(preset.erosion_radius))}
    grown = {(c[0] + dx, c[1] + dy) for c in kept for dx, dy in disc(preset.dilation_radius)}
    mask = np.array([[(x // cf, y // cf) in grown for x in range(n)] for y in range(n)])
    return clouds, dark, projected, mask


def test_cloud_probability_keeps_one_row_per_pixel(spark):
    px = spark.createDataFrame([("a", 0, 0, 1, 1, 1, 1, 1, 1, 4), ("b", 0, 0, 1, 1, 1, 1, 1, 1, 4),
                                ("c", 0, 0, 1, 1, 1, 1, 1, 1, 4)], PX)
    cloud = spark.createDataFrame([("b", 0, 0, 10), ("c", 0, 0, 10), ("c", 0, 0, 40)],
                                  "scene_id string, x int, y int, probability int")
    joined = px.join(MK.cloud_cells(cloud).drop("clouds"), MK.PIXEL)
    got = sorted((r["scene_id"], r["probability"]) for r in joined.collect())
    assert got == [("b", 10), ("c", 40)]


def broadcast_rows(node) -> list[int]:
    """Rows of every broadcast table below a plan's node, as counted while it ran."""
    kind = node.getClass().getSimpleName()
    if kind == "BroadcastExchangeExec":
        return [node.metrics().apply("numOutputRows").value()]
    inner = {"AdaptiveSparkPlanExec": "executedPlan", "BroadcastQueryStageExec": "plan", "ShuffleQueryStageExec": "plan"}
    below = [getattr(node, inner[kind])()] if kind in inner else [node.children().apply(i) for i in range(node.children().size())]
    return [rows for child in below for rows in broadcast_rows(child)]

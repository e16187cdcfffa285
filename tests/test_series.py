"""Series functions, stack labelling, cubes from catalogs and filing of layer files."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrapane.operators import features as FE
from terrapane.operators import series as S
from terrapane.operators import temporal as T
from terrapane.sources import catalog as CA

CUBE = "zone string, tile_id string, band string, period int, x int, y int, value double"


def test_a_series_function_reproduces_gap_filling(spark, sf):
    def linear_fill(periods, values):
        ok = ~np.isnan(values)
        if not ok.any():
            return values
        return np.interp(periods, periods[ok], values[ok])

    from terrapane.sources.tables import read_table
    tiles = read_table(spark, sf, "tile_px").where(F.col("band") == "B8")
    native = T.interpolate_gaps(tiles).select("zone", "tile_id", "band", "period", "x", "y", "value")
    cube = native.join(tiles.select("zone", "tile_id", "band", "period", "x", "y",
                                    F.nanvl("value", F.lit(None).cast("double")).alias("v0")),
                       ["zone", "tile_id", "band", "period", "x", "y"], "left")
    cube = cube.select("zone", "tile_id", "band", "period", "x", "y", F.col("v0").alias("value"))
    got = S.apply_series(cube, linear_fill)
    a = got.select(*native.columns, F.col("value").alias("g"))
    b = native.select(*native.columns[:-1], F.col("value").alias("w"))
    j = a.join(b, native.columns[:-1], "full")
    assert j.where(F.abs(F.col("g") - F.col("w")) > 1e-9).count() == 0
    assert j.where(F.col("g").isNull() != F.col("w").isNull()).count() == 0


def test_a_summary_is_reported_at_the_last_period(spark):
    rows = [("z", "t", "B8", p, 0, 0, float(p - 8080)) for p in (8080, 8081, 8083)]
    got = S.apply_series(spark.createDataFrame(rows, CUBE), lambda p, v: np.nanmax(v),
                         same_length=False).collect()
    assert [(r["period"], r["value"]) for r in got] == [(8083, 3.0)]


def test_stack_layers_take_consecutive_quarters(spark):
    df = spark.createDataFrame([(1, 2, [1.0, 2.0, 3.0])], "x int, y int, values array<double>")
    got = [(r["period"], r["value"]) for r in S.label_periods(df, 8084, skip=(8085,)).collect()]
    assert got == [(8084, 1.0), (8086, 3.0)]


def test_cube_from_ingested_layers_and_their_catalog(spark):
    names = ["B8_S2_SR_2021_Q03_south-0000000000-0000000001.tif", "notes.txt"]
    listing = spark.createDataFrame([(f"/d/{n}", 1, None) for n in names],
                                    "path string, length bigint, modification_time timestamp")
    px = spark.createDataFrame([(f"/d/{names[0]}", 3, 4, 7.0), ("/d/notes.txt", 0, 0, 1.0)],
                               "path string, x int, y int, value double")
    got = S.stack_series(px, CA.build_catalog(listing)).collect()
    assert [tuple(r) for r in got] == [("south", "0000000000-0000000001", "B8", 2021 * 4 + 2, 3, 4, 7.0)]


def test_filing_copies_accepted_files_once(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dst = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "filed")
    names = ["S2_SR_2021_Q03_north_lbpm_SC5_skew.tif", "S2_SR_2021_Q03_north_glcm_SC5_mean.tif",
             "S2_SR_2021_Q04_south_mean_SC3_mean.tif"]
    for n in names[:2]:
        with open(os.path.join(src, n), "wb") as f:
            f.write(b"layer " + n.encode())
    listing = spark.createDataFrame([(os.path.join(src, n), 1, None) for n in names],
                                    "path string, length bigint, modification_time timestamp")
    routed = FE.route_layers(listing)
    first = {r["target"]: r["copied"] for r in FE.file_layers(routed, src, dst).collect()}
    assert first == {"north/lbpm_2021_07_01_2021_09_30/lbpm_sc5_skew.tif": "copied",
                     "south/mean_2021_10_01_2021_12_31/mean_sc3_mean.tif": "missing source"}
    with open(os.path.join(dst, "north/lbpm_2021_07_01_2021_09_30/lbpm_sc5_skew.tif"), "rb") as f:
        assert f.read() == b"layer " + names[0].encode()
    again = {r["target"]: r["copied"] for r in FE.file_layers(routed, src, dst).collect()}
    assert again["north/lbpm_2021_07_01_2021_09_30/lbpm_sc5_skew.tif"] == "copied"


def test_trend_with_a_yearly_cycle_returns_such_a_curve(spark):
    curve = [(p, 3 + 0.5 * p + (2, -1, -2, 1)[p % 4]) for p in range(8080, 8090)]
    rows = [("z", "t", "B8", p, 0, 0, None if p == 8084 else v) for p, v in curve]
    rows += [("z", "t", "B8", p, 1, 0, 1.0) for p in (8080, 8084, 8088, 8092)]
    got = S.apply_series(spark.createDataFrame(rows, CUBE), S.seasonal_trend, result="fitted").collect()
    fitted = {(r["x"], r["period"]): r["fitted"] for r in got}
    assert all(abs(fitted[0, p] - v) < 1e-6 for p, v in curve)
    assert [r["value"] for r in got if (r["x"], r["period"]) == (0, 8084)] == [None]
    assert {v for (x, _), v in fitted.items() if x == 1} == {None}


def test_time_cube_matches_its_statement(spark, sf, con):
    from oracle import assert_same
    from terrapane.plans import temporal
    assert assert_same(temporal.stack_series(spark, sf), con, temporal.STACK_SERIES_SQL) > 0


def test_chosen_statistics_take_own_parameters(spark):
    w = spark.createDataFrame([("z", "B8", 0, 0, 8084, 1.0, 2.0, 4.0, 8.0, 20.0)],
                              "zone string, band string, x int, y int, period int, "
                              "x1 double, x2 double, x3 double, x4 double, x5 double")
    spec = {"median": [], "quantile": [0.25, 0.75], "autocorr": [4], "ratio_beyond_r_sigma": [1.5]}
    got = [(r["param"], round(r["value"], 9)) for r in T.chosen_features(w, spec).collect()]
    assert got == [("", 4.0), ("q_0.25", 2.0), ("q_0.75", 8.0), ("lag_4", -1.625), ("r_1.5", 0.2)]
    for bad in ({"mode": []}, {"autocorr": [5]}, {"median": [1]}):
        with pytest.raises(ValueError):
            T.chosen_features(w, bad)


def test_export_status_counts_parts_and_missing_layers(spark):
    names = ["a/B8_S2_SR_2020_Q01_north.tif", "b/B8_S2_SR_2020_Q01_north-0000000000-0000000001.tif",
             "a/B8_S2_SR_2020_Q01_north_copy.tif", "a/b8_S2_SR_2020_Q01_north.tif"]
    listing = spark.createDataFrame([(n, 10) for n in names], "path string, length bigint")
    listing = listing.withColumn("modification_time", F.lit("2024-01-01").cast("timestamp"))
    got = {r["layer"]: (r["band"], r["files"], r["bytes"], r["newest"])
           for r in CA.export_status(listing, ["north"], ["B8"], 8080, 8080).collect()}
    assert got == {"B8_S2_SR_2020_Q01_north": ("B8", 2, 20, names[0]),
                   "NoDataMask_2020_Q01_north": (None, 0, 0, None)}

"""Tile merging, gap filling, band stacking and 16-bit quantization."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from terrapane.operators import mosaic as M
from terrapane.plans import mosaics

TILE_SCHEMA = "zone string, tile_id string, band string, period int, x int, y int, value double"


def test_larger_value_wins_and_gaps_are_skipped(spark):
    rows = [("z", "a", "B2", 1, 0, 0, 3.0), ("z", "b", "B2", 1, 0, 0, 5.0),
            ("z", "a", "B2", 1, 1, 0, 3.0), ("z", "b", "B2", 1, 1, 0, float("nan")),
            ("z", "a", "B2", 1, 2, 0, None)]
    df = spark.createDataFrame(rows, TILE_SCHEMA)
    got = {r["x"]: r["value"] for r in M.mosaic_max(df).collect()}
    assert got == {0: 5.0, 1: 3.0, 2: None}
    nulls = {r["x"]: r["value"] for r in M.mosaic_max(df, propagate_nulls=True).collect()}
    assert nulls == {0: 5.0, 1: None, 2: None}


def test_mean_fill(spark):
    rows = [("z", "a", "B2", 1, i, 0, v) for i, v in enumerate([2.0, None, 4.0])]
    filled = M.fill_mean(M.mosaic_max(spark.createDataFrame(rows, TILE_SCHEMA)))
    got = [(r["value"], r["filled"]) for r in filled.orderBy("x").collect()]
    assert got == [(2.0, False), (3.0, True), (4.0, False)]


def test_quantize_truncates_and_nulls_overflow(spark):
    df = spark.createDataFrame([(0.12349,), (-0.12349,), (1234.0,), (float("nan"),), (None,)],
                               "v double")
    got = [r[0] for r in df.select(M.quantize_int16("v")).collect()]
    assert got == [1234, -1234, None, None, None]
    wrapped = df.select(M.quantize_int16("v", overflow="wrap")).collect()[2][0]
    assert wrapped == 12340000 % 65536 - 65536 * (12340000 % 65536 >= 32768)
    clipped = df.select(M.quantize_int16("v", overflow="clip")).collect()[2][0]
    assert clipped == 32767


def test_tile_order_does_not_matter(spark, sf):
    from terrapane.sources.tables import read_table
    tiles = read_table(spark, sf, "tile_px")
    a = M.multiband_image(tiles)
    b = M.multiband_image(tiles.orderBy(F.desc("tile_id")).repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_empty_input_fails_clearly(spark, sf):
    from terrapane.sources.tables import read_table
    with pytest.raises(ValueError, match="no input rows"):
        mosaics.require_rows(read_table(spark, sf, "tile_px").where("false"), "mosaics")


@pytest.mark.parametrize("name", ["mosaic_max", "fill_mean", "align_extent", "stack_bands",
                                  "nodata_mask", "quantize_int16", "multiband_mosaics",
                                  "single_band_mosaics", "interpolate_gaps"])
def test_mosaic_jobs_match_sql(spark, sf, con, name):
    assert assert_same(getattr(mosaics, name)(spark, sf), con,
                       getattr(mosaics, f"{name.upper()}_SQL")) > 0


@pytest.mark.parametrize("name", ["mosaic_max", "fill_mean", "multiband_mosaics",
                                  "single_band_mosaics", "stack_bands"])
def test_mosaic_jobs_match_sql_on_odd_rows(spark, odd, odd_con, name):
    assert_same(getattr(mosaics, name)(spark, odd), odd_con, getattr(mosaics, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["label_periods", "vegetation_condition"])
def test_series_jobs_match_sql(spark, sf, con, name):
    assert assert_same(getattr(mosaics, name)(spark, sf), con, getattr(mosaics, f"{name.upper()}_SQL")) > 0


def test_condition_places_each_year_between_the_extremes(spark):
    from terrapane.operators.series import yearly_condition
    # Indexes of 0.2, 0.5 and 0.6 in three first quarters, and one second quarter.
    rows = [("z", b, p, 0, 0, v) for p, red in ((8080, 40.0), (8084, 25.0), (8088, 20.0), (8081, 1.0)) for b, v in (("B4", red), ("B8", 100.0 - red))]
    rows = [(z, b, p, x, y, v if b == "B4" or p == 8081 else {8080: 60.0, 8084: 75.0, 8088: 80.0}[p]) for z, b, p, x, y, v in rows]
    got = {r.period: r for r in yearly_condition(spark.createDataFrame(rows, "zone string, band string, period int, x int, y int, value double")).collect()}
    assert [round(got[p].condition, 6) for p in (8080, 8084, 8088)] == [0, 75, 100] and got[8081].condition is None
    assert got[8084].years == 3


@pytest.mark.parametrize("fill", [lambda tiles: M.fill_mean(M.mosaic_max(tiles)), M.multiband_image])
def test_tiles_are_shuffled_once_to_merge_and_fill_them(spark, sf, fill):
    filled = fill(mosaics._tiles(spark, sf))
    filled.collect()
    plan = filled._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("ReusedExchange") == 1 and plan.count("BroadcastHashJoin") == 1

"""File listings, layer names, routing and feature-stack labelling."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from terrapane.operators import features as FE
from terrapane.plans import catalog
from terrapane.sources import catalog as CA


def listing(spark, names):
    return spark.createDataFrame([(f"/data/{n}", 1, None) for n in names],
                                 "path string, length bigint, modification_time timestamp")


def test_layer_kinds(spark):
    names = ["B2_S2_SR_2021_Q03_south1.tif", "B2_S2_SR_2021_Q03_south-0000000000-0000000001.tif",
             "NoDataMask_2021_Q03_north.tif", "B8_S2_SR_interp_linear_north.tif",
             "S2_SR_2021_Q03_north.tif", "S2_SR_2021_Q03_north_lbpm_SC5_skew.tif",
             "B8A_S2_SR_2021_Q05_north.tif", "notes.txt", "S2_SR_2021_Q03_north.TIF"]
    got = {r["name"]: r for r in CA.build_catalog(listing(spark, names)).collect()}
    assert got["B2_S2_SR_2021_Q03_south1.tif"]["zone"] == "south"
    assert got["B2_S2_SR_2021_Q03_south1.tif"]["tile_id"] == "1"
    assert got["B2_S2_SR_2021_Q03_south1.tif"]["period"] == 2021 * 4 + 2
    assert got["B2_S2_SR_2021_Q03_south-0000000000-0000000001.tif"]["tile_id"] == \
        "0000000000-0000000001"
    assert got["S2_SR_2021_Q03_north_lbpm_SC5_skew.tif"]["scale"] == 5
    assert got["S2_SR_2021_Q03_north_lbpm_SC5_skew.tif"]["output"] == "skew"
    for bad in ("B8A_S2_SR_2021_Q05_north.tif", "notes.txt", "S2_SR_2021_Q03_north.TIF"):
        assert got[bad]["kind"] is None and got[bad]["period"] is None


def test_routing_targets_and_reasons(spark):
    names = ["S2_SR_2021_Q03_north_lbpm_SC5_skew.tif", "S2_SR_2021_Q03_north_glcm_SC5_mean.tif",
             "S2_SR_2021_Q03_north_lbpm_SC5_skew.tif.aux.xml"]
    got = {r["path"].split("/")[-1]: r for r in FE.route_layers(listing(spark, names)).collect()}
    ok = got["S2_SR_2021_Q03_north_lbpm_SC5_skew.tif"]
    assert (ok["status"], ok["target"]) == ("success",
                                            "north/lbpm_2021_07_01_2021_09_30/lbpm_sc5_skew.tif")
    assert got["S2_SR_2021_Q03_north_glcm_SC5_mean.tif"]["reason"] == "Feature not recognized"
    assert got["S2_SR_2021_Q03_north_lbpm_SC5_skew.tif.aux.xml"]["reason"] == \
        "Filename pattern mismatch"


def test_stack_band_nine_of_lbpm_is_scale_five_skew(spark):
    path = "/x/S2_SR_2021_Q03_north_lbpm/stack_SC3-5-7_TRlbpm.vrt"
    df = spark.createDataFrame([(path, 0, 0, [float(k) for k in range(1, 16)])],
                               "path string, x int, y int, values array<double>")
    row = FE.label_feature_bands(df).where(F.col("value") == 9.0).first()
    assert (row["scale"], row["output"]) == (5, "skew")
    assert row["layer"] == "S2_SR_2021_Q03_north_lbpm_SC5_skew"


def test_bad_stacks_are_quarantined(spark):
    rows = [("/x/a_lbpm/stack_SC3-5-7_TRlbpm.vrt", 0, 0, [1.0] * 14),
            ("/x/a_lbpm/stack_TRlbpm.vrt", 0, 0, [1.0] * 15),
            ("/x/a_lbpm/stack_SC3-5-7_lbpm.vrt", 0, 0, [1.0] * 15)]
    df = spark.createDataFrame(rows, "path string, x int, y int, values array<double>")
    reasons = sorted(r["reason"] for r in FE.quarantined_stacks(df).collect())
    assert reasons == ["band count mismatch", "no family", "no scales"]
    assert FE.label_feature_bands(df).count() == 0


@pytest.mark.parametrize("name", ["build_catalog", "distinct_matches", "quarter_dates",
                                  "quarter_calendar", "latest_layers", "file_feature_layers",
                                  "routing_summary", "parse_feature_paths", "label_feature_bands", "feature_matrix",
                                  "feature_correlation", "series_files", "filter_catalog", "format_layer_names"])
def test_catalog_jobs_match_sql(spark, sf, con, name):
    assert_same(getattr(catalog, name)(spark, sf), con, getattr(catalog, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["build_catalog", "file_feature_layers", "label_feature_bands", "feature_matrix",
                                  "feature_correlation", "series_files", "filter_catalog", "format_layer_names"])
def test_catalog_jobs_match_sql_on_odd_rows(spark, odd, odd_con, name):
    assert_same(getattr(catalog, name)(spark, odd), odd_con, getattr(catalog, f"{name.upper()}_SQL"))


def test_layer_names_round_trip_through_the_catalog(spark, sf):
    from terrapane.functions.names import format_layer_name
    from terrapane.sources.tables import read_table
    cat = CA.build_catalog(read_table(spark, sf, "raster_files")).where("kind IS NOT NULL")
    c = {k: F.col(k) for k in ("band", "period", "zone", "tile_id", "feature", "scale", "output")}
    tile_of_south = F.when(F.col("name").rlike(r"_south[12]\.tif$"), F.col("tile_id"))
    rebuilt = (F.when(F.col("kind") == "band_quarter",
                      format_layer_name("band_quarter", band=c["band"], period=c["period"],
                                        zone=c["zone"], tile_id=tile_of_south))
               .when(F.col("kind") == "band_tile", format_layer_name("band_tile", **{
                   k: c[k] for k in ("band", "period", "zone", "tile_id")}))
               .when(F.col("kind") == "nodata_mask", format_layer_name("nodata_mask", period=c["period"],
                                                                       zone=c["zone"]))
               .when(F.col("kind") == "interp_stack", format_layer_name("interp_stack", band=c["band"],
                                                                        zone=c["zone"]))
               .when(F.col("kind") == "mosaic", format_layer_name("mosaic", period=c["period"],
                                                                  zone=c["zone"]))
               .otherwise(format_layer_name("feature_layer", **{
                   k: c[k] for k in ("period", "zone", "feature", "scale", "output")})))
    bad = cat.where(rebuilt != F.col("name"))
    assert cat.count() > 0
    # Scales written with leading zeros parse to the same number but print without them.
    assert bad.where(~F.col("name").rlike("_SC0")).count() == 0


def test_layers_are_ordered_in_time(spark):
    names = ["B2_S2_SR_2021_Q03_north.tif", "B2_S2_SR_2020_Q01_north.tif", "notes.txt"]
    cat = CA.build_catalog(listing(spark, names))
    got = {r["name"]: r["order"] for r in CA.order_layers(cat).collect()}
    assert got == {"B2_S2_SR_2020_Q01_north.tif": 1, "B2_S2_SR_2021_Q03_north.tif": 2, "notes.txt": None}
    assert CA.preview(cat, 2).count() == 2


def test_listing_reads_names_and_sizes_without_contents(spark):
    import os
    import tempfile
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(folder, "north"))
    for name, size in (("north/B2_S2_SR_2021_Q03_north.tif", 10), ("notes.txt", 3)):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"x" * size)
    got = {r["path"].split("/")[-1]: r["length"] for r in CA.list_files(spark, folder).collect()}
    assert got == {"B2_S2_SR_2021_Q03_north.tif": 10, "notes.txt": 3}
    tifs = CA.list_files(spark, folder, "*.tif").collect()
    assert [r["path"].split("/")[-1] for r in tifs] == ["B2_S2_SR_2021_Q03_north.tif"]
    plan = CA.list_files(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan


def test_declared_tiles_join_discovered_ones(spark):
    found = spark.createDataFrame([("south", "0000000000-0000000000")], "zone string, tile_id string")
    declared = spark.createDataFrame([("south", "0000000000-0000000000"), ("north", "0000000000-0000000000")],
                                     "zone string, tile_id string")
    assert CA.union_tiles(found, declared).count() == 2


def test_oversized_scales_and_any_family_text_stop_no_job(spark):
    df = spark.createDataFrame([("/x/a/stack_SC99999999999_TRmean.vrt", 0, 0, [1.0]),
                                ("/x/a/stack_SC3_TRmy_fam.vrt", 0, 0, [1.0])],
                               "path string, x int, y int, values array<double>")
    got = {r["reason"]: r["feature"] for r in FE.parse_feature_paths(df).collect()}
    assert got == {"no scales": "mean", None: "my_fam"}
    assert FE.label_feature_bands(df).count() == 0


def versions(spark, rows):
    """A listing of made-up files: path and hour of modification."""
    return spark.createDataFrame(rows, "path string, hour int").selectExpr(
        "path", "1L as length", "timestamp_seconds(hour * 3600) as modification_time")


def test_series_hold_the_newest_file_of_each_quarter(spark):
    tile = "south-0000000000-0000000000"
    files = versions(spark, [("/a/B2_S2_SR_2021_Q02_north.tif", 5), ("/b/B2_S2_SR_2021_Q02_north.tif", 7), ("/c/B2_S2_SR_2021_Q02_north.tif", 7),
                             ("/a/B2_S2_SR_2020_Q04_north.tif", 1), (f"/a/B8_S2_SR_2020_Q04_{tile}.tif", 1), ("/a/B8A_S2_SR_2020_Q04_north.tif", 1),
                             ("/a/B2_S2_SR_2020_Q04_north-0000000000-0000000000.tif", 1), ("/a/b2_S2_SR_2020_Q03_north.tif", 1)])
    declared = spark.createDataFrame([("north",), ("west",)], "grid string")
    got = {(r.band, r.grid): (r.quarters, r.paths) for r in CA.series_files(files, ("B2", "B8"), declared).collect()}
    assert got == {("B2", "north"): (["2020_Q04", "2021_Q02"], ["/a/B2_S2_SR_2020_Q04_north.tif", "/b/B2_S2_SR_2021_Q02_north.tif"]),
                   ("B8", "north"): ([], []), ("B2", "west"): ([], []), ("B8", "west"): ([], []),
                   ("B2", tile): ([], []), ("B8", tile): (["2020_Q04"], [f"/a/B8_S2_SR_2020_Q04_{tile}.tif"])}


def test_feature_vectors_do_not_depend_on_how_layers_are_split_into_stacks(spark):
    nan = float("nan")
    path = lambda scales, family: f"/x/img_{family}/stack_SC{scales}_TR{family}.vrt"
    whole = [(path("3-5-7", "mean"), 1, 2, [1.0, 2.0, nan, 4.0, 5.0, 6.0]), (path("31-51", "fourier"), 1, 2, [1.0, 2.0, 3.0, 4.0])]
    split = [(path("7-3", "mean"), 1, 2, [5.0, 6.0, 1.0, -2.0]), (path("5-9", "mean"), 1, 2, [nan, 4.0, 8.0, 8.0]), (path("3", "mean"), 1, 2, [nan, 2.0]),
             (path("51", "fourier"), 1, 2, [3.0, 4.0]), (path("31-31", "fourier"), 1, 2, [1.0, 1.0, 0.0, 2.0]), (path("3", "mean"), 1, 2, [1.0])]
    schema = "path string, x int, y int, values array<double>"
    a, b = (FE.feature_matrix(spark.createDataFrame(rows, schema)).collect() for rows in (whole, split))
    assert a == b and len(a) == 1 and len(a[0].features) == 135 and a[0].present == 9
    assert a[0].features[:6] == [1, 2, 3, 4, None, None] and a[0].image == "img"

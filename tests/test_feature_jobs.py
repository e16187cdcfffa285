"""The filed table of all texture families."""

from oracle import assert_same
from terrapane.operators.blocks import OUTPUTS
from terrapane.plans import spatial


def test_spatial_feature_table_holds_every_family(spark, sf, con):
    table = spatial.spatial_feature_table(spark, sf)
    found = {(r.feature, r.output) for r in table.select("feature", "output").distinct().collect()}
    assert {f for f, _ in found} == set(OUTPUTS)
    pixels = con.sql("SELECT count(*) FROM (SELECT DISTINCT zone, period, x, y FROM mosaic_px)").fetchall()[0][0]
    sizes = {r["count"] for r in table.groupBy("feature", "scale", "output").count().collect()}
    assert sizes == {pixels} and table.select("feature", "scale", "output").distinct().count() == 135
    means = (table.where("feature = 'mean'").groupBy("zone", "period", "x", "y", "scale")
             .pivot("output", ["mean", "variance"]).max("value"))
    assert_same(means, con, spatial.FOCAL_MEAN_SQL, rel=1e-3)

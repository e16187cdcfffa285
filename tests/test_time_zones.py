"""Quarters, years and date limits follow UTC in any session."""

import pytest

from oracle import assert_same
from terrapane.functions.periods import period_of, utc_date
from terrapane.plans import scenes


@pytest.fixture(params=["Pacific/Auckland", "America/Los_Angeles"])
def elsewhere(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_quarters_change_at_midnight_utc(elsewhere):
    stamps = ["2021-03-31T23:59:59Z", "2021-04-01T00:00:00Z", "1969-12-31T23:59:59Z", None]
    rows = elsewhere.createDataFrame([(k, t) for k, t in enumerate(stamps)], "k int, t string").selectExpr("k", "cast(t as timestamp) AS t")
    got = {r.k: (r.p, r.d) for r in rows.select("k", period_of("t").alias("p"), utc_date("t").cast("string").alias("d")).collect()}
    assert got == {0: (8084, "2021-03-31"), 1: (8085, "2021-04-01"), 2: (7879, "1969-12-31"), 3: (None, None)}


def test_date_limits_and_composites_do_not_move(elsewhere, sf, con):
    ids = {(r.scene_id, r.product) for r in scenes.filter_dates(elsewhere, sf).select("scene_id", "product").collect()}
    assert ids == set(con.sql(scenes.FILTER_DATES_SQL).select("scene_id, product").fetchall())
    assert_same(scenes.annual_composite(elsewhere, sf), con, scenes.ANNUAL_COMPOSITE_SQL)

"""Rolling statistics, windows and gap filling: hand-worked cases and SQL statements."""

import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from terrapane.functions.series import window_statistics
from terrapane.operators import temporal as T
from terrapane.plans import mosaics, temporal

SERIES = [1.0, 2.0, 4.0, 8.0, 20.0]
EXPECTED = {
    "abs_energy": 485, "absolute_sum_of_changes": 19, "autocorr_lag_1": 0.286458,
    "autocorr_lag_2": -0.180556, "autocorr_lag_3": -0.739583, "kurtosis": -0.346875,
    "large_standard_deviation": 0, "maximum": 20, "mean_abs_change": 4.75, "mean_change": 4.75,
    "mean_second_derivative_central": 1.833333, "median": 4, "minimum": 1,
    "quantile_q_0_05": 1.2, "quantile_q_0_95": 17.6, "ratio_beyond_r_sigma_r_1": 0.2,
    "ratio_beyond_r_sigma_r_2": 0, "skewness": 1.100574, "standard_deviation": 6.928203,
    "ts_complexity_cid_ce": 12.845233, "variance": 48,
}


def stats_of(spark, values):
    df = spark.createDataFrame([tuple(values)], [f"x{i + 1}" for i in range(len(values))])
    cols = window_statistics([F.col(f"x{i + 1}") for i in range(len(values))])
    return df.select(*[c.alias(k) for k, c in cols.items()]).first().asDict()


def test_hand_worked_series(spark):
    got = stats_of(spark, SERIES)
    assert set(got) == set(EXPECTED)
    for k, v in EXPECTED.items():
        assert math.isclose(got[k], v, rel_tol=1e-6, abs_tol=1e-6), (k, got[k], v)


def test_changes_of_a_zigzag(spark):
    got = stats_of(spark, [1.0, 5.0, 2.0, 8.0, 3.0])
    assert math.isclose(got["mean_abs_change"], 4.5)
    assert math.isclose(got["mean_change"], 0.5)


def test_constant_series_has_no_shape(spark):
    got = stats_of(spark, [7.0] * 5)
    assert got["autocorr_lag_1"] is None and got["skewness"] is None and got["kurtosis"] is None
    assert got["variance"] == 0 and got["large_standard_deviation"] == 0


def test_exact_two_sigma_tie_is_not_beyond(spark):
    got = stats_of(spark, [0.0, 0.0, 0.0, 0.0, 5.0])
    assert got["ratio_beyond_r_sigma_r_2"] == 0


def series_rows(spark, periods, value=1.0):
    rows = [("z", "t", "B8", p, 0, 0, value + p) for p in periods]
    return spark.createDataFrame(rows, "zone string, tile_id string, band string, period int, "
                                       "x int, y int, value double")


def test_sixteen_quarters_give_twelve_windows(spark):
    w = T.rolling_windows(T.merged_series(series_rows(spark, range(8080, 8096))))
    assert w.count() == 12
    assert T.rolling_windows(T.merged_series(series_rows(spark, range(8080, 8084)))).count() == 0


def test_a_missing_quarter_breaks_windows(spark):
    periods = [p for p in range(8080, 8090) if p != 8085]
    ends = sorted(r["period"] for r in T.rolling_windows(
        T.merged_series(series_rows(spark, periods))).collect())
    assert ends == [8084]


def test_interpolation_hand_case(spark):
    values = [None, 10.0, None, None, 40.0, None]
    rows = [("z", "t", "B8", 8080 + i, 0, 0, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "zone string, tile_id string, band string, period int, "
                                     "x int, y int, value double")
    got = [r["value"] for r in T.interpolate_gaps(df).orderBy("period").collect()]
    assert got == [10.0, 10.0, 20.0, 30.0, 40.0, 40.0]


def test_interpolation_is_idempotent_and_keeps_observations(spark, sf):
    from terrapane.sources.tables import read_table
    tiles = read_table(spark, sf, "tile_px")
    keys = ["zone", "tile_id", "band", "period", "x", "y"]
    once = T.interpolate_gaps(tiles).cache()
    again = T.interpolate_gaps(once.select(*keys, "value"))
    a = once.select(*keys, F.col("value").alias("v1"))
    b = again.select(*keys, F.col("value").alias("v2"))
    assert a.join(b, keys, "full").where(~F.col("v1").eqNullSafe(F.col("v2"))).count() == 0
    observed = (tiles.where(~F.isnan("value")).groupBy(*keys)
                .agg(F.max("value").alias("v0")).where(F.col("v0").isNotNull()))
    assert observed.join(a, keys).where(F.col("v0") != F.col("v1")).count() == 0


@pytest.mark.parametrize("name", [
    "rolling_windows", "abs_energy", "absolute_sum_of_changes", "autocorr", "kurtosis",
    "large_standard_deviation", "maximum", "mean_abs_change", "mean_change",
    "mean_second_derivative_central", "median", "minimum", "quantile", "ratio_beyond_r_sigma",
    "skewness", "standard_deviation", "ts_complexity_cid_ce", "variance", "temporal_layer_paths",
    "temporal_feature_table"])
def test_temporal_jobs_match_sql(spark, sf, con, name):
    sql = getattr(temporal, "ROLLING_WINDOWS_RESULT_SQL" if name == "rolling_windows"
                  else f"{name.upper()}_SQL")
    assert assert_same(getattr(temporal, name)(spark, sf), con, sql) > 0


def test_interpolation_matches_sql_on_odd_rows(spark, odd, odd_con):
    assert_same(mosaics.interpolate_gaps(spark, odd), odd_con, mosaics.INTERPOLATE_GAPS_SQL)


def test_statistics_plan_has_no_python(spark, sf):
    plan = temporal.rolling_statistics(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filed_table_holds_every_statistic(spark, sf):
    from terrapane.functions.series import feature_columns
    wide = temporal.rolling_statistics(spark, sf)
    filed = temporal.temporal_feature_table(spark, sf)
    assert filed.count() == wide.count() * len(feature_columns())
    long = T.features_long(wide).select("zone", "band", "x", "y", "period", "feature", "param", "value")
    mine = filed.select("zone", "band", "x", "y", "period", "feature", "param", "value")
    assert long.exceptAll(mine).count() == 0


def test_statistic_specs_are_checked_when_built():
    from terrapane.functions.series import select_statistics
    got = [c[0] for c in select_statistics({"median": [], "autocorr": [2], "quantile": None})]
    assert got == ["autocorr_lag_2", "median", "quantile_q_0_05", "quantile_q_0_95"]
    with pytest.raises(ValueError, match="unknown statistic"):
        select_statistics({"medain": []})
    with pytest.raises(ValueError, match="no output"):
        select_statistics({"autocorr": [4]})
    assert len(select_statistics()) == 21


@pytest.mark.parametrize("value", [0.0035, 0.0017])
def test_equal_values_have_no_shape_despite_rounding(spark, value):
    from terrapane.functions.series import window_statistics
    xs = [F.lit(value) for _ in range(5)]
    stats = window_statistics(xs)
    names = ["kurtosis", "skewness", "autocorr_lag_1", "large_standard_deviation", "variance"]
    row = spark.range(1).select(*[stats[n].alias(n) for n in names]).first()
    assert tuple(row) == (None, None, None, 0, 0.0)

"""Cloud estimates for scenes without cloud probability.  All pixels are made up for the tests."""

import math

import pytest

from terrapane.operators.cloudestimate import BIN_WIDTH, estimate_clouds
from terrapane.operators.masking import cloud_cells
from terrapane.plans import scenes
from terrapane.sources.tables import read_table

PX = "scene_id string, x int, y int, B2 int, B3 int, B4 int, B8 int, B11 int, B12 int, SCL int"
CLOUD = "scene_id string, x int, y int, probability int"


def bright(scene, x, scl=9):
    return (scene, x, 0, *[6000] * 6, scl)


def dim(scene, x, scl=4):
    return (scene, x, 0, *[500] * 6, scl)


@pytest.fixture(scope="module")
def world(spark):
    """Ten scenes of five cloudy and five clear pixels, and one scene without cloud probability."""
    px = [row(f"s{k}", x + (5 if row is dim else 0)) for k in range(10) for row in (bright, dim) for x in range(5)]
    cloud = [(r[0], r[1], 0, 90 if r[3] > 1000 else 3) for r in px]
    px += [bright("bare", 0), dim("bare", 1), ("bare", 2, 0, *[None] * 6, None), ("bare", 3, 0, 6000, *[None] * 5, None)]
    return px, cloud


def estimates(spark, px, cloud):
    rows = estimate_clouds(spark.createDataFrame(px, PX), spark.createDataFrame(cloud, CLOUD)).collect()
    assert all(0 <= r.score <= 1 and r.cloudy == (r.score > 0.5) for r in rows)
    return {(r.scene_id, r.x): r for r in rows}


def test_scene_without_probability_is_estimated_from_the_others(spark, world):
    got = estimates(spark, *world)
    assert len(got) == 104
    assert [got["bare", x].cloudy for x in (0, 1, 3)] == [True, False, True]
    assert math.isclose(got["bare", 2].score, 0.5)
    assert not got["bare", 0].covered and got["s0", 0].covered


def test_own_probabilities_do_not_reach_a_scene(spark, world):
    px, cloud = world
    turned = [(s, x, y, 100 - p if s == "s3" else p) for s, x, y, p in cloud]
    before, after = estimates(spark, px, cloud), estimates(spark, px, turned)
    none = estimates(spark, px, [c for c in cloud if c[0] != "s3"])
    for x in range(10):
        assert before["s3", x].score == after["s3", x].score == none["s3", x].score


def test_repeated_rows_change_nothing(spark, world):
    px, cloud = world
    assert estimates(spark, px + px[::3], cloud + [(s, x, y, 0) for s, x, y, _ in cloud]) == estimates(spark, px, cloud)


def test_nothing_to_learn_from(spark):
    only = [bright("s", 0), dim("s", 1), ("s", 2, 0, -5, 10 ** 6, *[0] * 4, 99)]
    for cloud in ([], [("s", 0, 0, 90), ("s", 1, 0, 1)]):
        assert {r.score for r in estimates(spark, only, cloud).values()} == {0.5}
    assert estimates(spark, [], []) == {}


def brute_force(px, cloud, fold):
    """Scores by direct counting over the rows of the other folds."""
    def features(r):
        return [None if v is None else max(0, min(31, v // BIN_WIDTH)) for v in r[3:9]] + [r[9]]

    out = {}
    known = {(s, x): p > 30 for s, x, _, p in cloud}
    for r in px:
        others = [(features(o), known[o[0], o[1]]) for o in px if (o[0], o[1]) in known and fold[o[0]] != fold[r[0]]]
        odds = (sum(c for _, c in others) + 1) / (sum(not c for _, c in others) + 1)
        votes = []
        for k, v in enumerate(features(r)):
            same = [c for f, c in others if f[k] == v]
            votes.append(0.0 if v is None else math.log((sum(same) + 1) / (len(same) - sum(same) + 1) / odds))
        out[r[0], r[1]] = 1 / (1 + math.exp(-(sum(votes[:6]) / 6 + votes[6] + math.log(odds))))
    return out


def test_matches_direct_counting(spark):
    px = [(f"s{k % 7}", k, 0, *[(k * (b + 3) * 97) % 9000 if (k + b) % 11 else None for b in range(6)], k % 12)
          for k in range(120)]
    cloud = [(r[0], r[1], 0, (r[1] * 37) % 100) for r in px if r[1] % 4]
    fold = {r.s: r.f for r in spark.createDataFrame([(f"s{k}",) for k in range(7)], "s string")
            .selectExpr("s", "pmod(xxhash64(s), 64) AS f").collect()}
    got, want = estimates(spark, px, cloud), brute_force(px, cloud, fold)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k].score, want[k], rel_tol=1e-9) for k in want)


def test_agrees_with_known_probability(spark, sf):
    got = scenes.estimate_clouds(spark, sf)
    known = cloud_cells(read_table(spark, sf, "cloud_px"))
    both = got.join(known, ["scene_id", "x", "y"]).selectExpr("avg(if(cloudy = clouds, 1, 0))").first()[0]
    assert both >= 0.9
    assert got.count() == read_table(spark, sf, "scene_px").select("scene_id", "x", "y").distinct().count()

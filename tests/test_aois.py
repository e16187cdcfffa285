"""Areas of interest: GeoJSON parsing, boxes, strips and the footprint test."""

import json
import math

import pytest

from oracle import assert_same
from terrapane.functions.geometry import box_area
from terrapane.plans import aois
from terrapane.sources import geojson as G

# Made-up areas for the tests: small squares and a polygon with a hole.
SQUARE = [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]
HOLED = [[[10, 10], [16, 10], [16, 16], [10, 16], [10, 10]],
         [[12, 12], [14, 12], [14, 14], [12, 14], [12, 12]]]


def files(spark, docs):
    return spark.createDataFrame([(k, v) for k, v in docs.items()], "path string, content string")


def feature(geom):
    return {"type": "Feature", "properties": {}, "geometry": geom}


DOCS = {
    "collection": json.dumps({"type": "FeatureCollection", "features": [
        feature({"type": "MultiPolygon", "coordinates": [HOLED]}),
        feature({"type": "Polygon", "coordinates": SQUARE})]}),
    "feature": json.dumps(feature({"type": "Polygon", "coordinates": SQUARE})),
    "bare": json.dumps({"type": "Polygon", "coordinates": SQUARE}),
    "empty": json.dumps({"type": "FeatureCollection", "features": []}),
    "point": json.dumps(feature({"type": "Point", "coordinates": [1, 1]})),
    "truncated": json.dumps(feature({"type": "Polygon", "coordinates": SQUARE}))[:-7],
}


def test_accepted_and_rejected_files(spark):
    parsed = {r["path"]: r for r in G.parse_aois(files(spark, DOCS)).collect()}
    assert {p for p, r in parsed.items() if r["reason"] is None} == {"collection", "feature"}
    coll = parsed["collection"]
    assert coll["polygons"][0] == [[[float(v) for v in p] for p in ring] for ring in SQUARE]
    assert len(coll["polygons"]) == 2
    assert (coll["minx"], coll["miny"], coll["maxx"], coll["maxy"]) == (0, 0, 16, 16)
    for p in ("bare", "empty", "point", "truncated"):
        assert parsed[p]["reason"] is not None and parsed[p]["polygons"] is None


def test_box_geojson_round_trip(spark):
    out = G.load_aois(files(spark, DOCS)).select("path", G.box_geojson().alias("j")).collect()
    for r in out:
        doc = json.loads(r["j"])
        ring = doc["features"][0]["geometry"]["coordinates"][0]
        assert ring[0] == ring[-1] and len(ring) == 5


def test_box_area_of_a_degree_at_the_equator(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 1.0)], "a double, b double, c double, d double")
    area = df.select(box_area("a", "b", "c", "d")).first()[0]
    assert math.isclose(area, 1.2308e10, rel_tol=1e-3)


def scenes_df(spark, boxes):
    return spark.createDataFrame([(k, "S2_SR", *b) for k, b in boxes.items()],
                                 "scene_id string, product string, minx double, miny double, "
                                 "maxx double, maxy double")


def test_footprints_meet_polygons_not_holes(spark):
    boxes = {"inside": (0.5, 0.5, 1.0, 1.0), "touching": (2.0, 2.0, 3.0, 3.0),
             "apart": (3.0, 3.0, 4.0, 4.0), "in_hole": (12.5, 12.5, 13.5, 13.5),
             "over_hole_edge": (13.5, 13.5, 14.5, 14.5), "around": (-1.0, -1.0, 20.0, 20.0)}
    areas = G.load_aois(files(spark, {"collection": DOCS["collection"]}))
    got = {r["scene_id"] for r in aois.scenes_meeting_areas(scenes_df(spark, boxes), areas).collect()}
    assert got == {"inside", "touching", "over_hole_edge", "around"}


@pytest.mark.parametrize("name", ["load_aois", "split_aoi", "tile_bounds"])
def test_aoi_jobs_match_sql(spark, sf, con, name):
    assert_same(getattr(aois, name)(spark, sf), con, getattr(aois, f"{name.upper()}_SQL"))


def test_aoi_jobs_on_odd_files(spark, odd, odd_con):
    assert_same(aois.split_aoi(spark, odd), odd_con, aois.SPLIT_AOI_SQL)


def brute_inside(lon, lat, rings, buffer_m):
    """Point in polygon (even-odd) or within ``buffer_m`` of an edge, point by point."""
    from math import cos, radians, sqrt, sin
    s = sin(radians(lat))
    w = sqrt(1 - 0.00669437999014 * s * s)
    mx = 6378137.0 / w * cos(radians(lat)) * 3.141592653589793 / 180
    my = 6378137.0 * (1 - 0.00669437999014) / w ** 3 * 3.141592653589793 / 180
    odd = False
    near = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
            if (y1 > lat) != (y2 > lat) and lon <= x1 + (lat - y1) * (x2 - x1) / (y2 - y1):
                odd = not odd
            ax, ay, bx, by = (x1 - lon) * mx, (y1 - lat) * my, (x2 - lon) * mx, (y2 - lat) * my
            vx, vy = bx - ax, by - ay
            t = max(0.0, min(1.0, -(ax * vx + ay * vy) / (vx * vx + vy * vy)))
            if sqrt((ax + t * vx) ** 2 + (ay + t * vy) ** 2) <= buffer_m:
                near = True
    return odd or near


def test_clip_matches_a_point_by_point_test(spark):
    from terrapane.operators.clip import clip_to_areas
    # A made-up scene of 40 x 30 pixels over a made-up polygon with a hole.
    outer = [[34.0, -14.0], [34.02, -14.0], [34.03, -14.015], [34.0, -14.02], [34.0, -14.0]]
    hole = [[34.008, -14.006], [34.012, -14.006], [34.012, -14.01], [34.008, -14.01],
            [34.008, -14.006]]
    doc = json.dumps(feature({"type": "Polygon", "coordinates": [outer, hole]}))
    areas = G.load_aois(files(spark, {"area": doc}))
    minx, miny, maxx, maxy = 33.995, -14.025, 34.035, -13.995
    nx, ny = 40, 30
    px = spark.createDataFrame([("s", x, y, 1, 1, 1, 1, 1, 1, 4) for x in range(nx) for y in range(ny)],
                               "scene_id string, x int, y int, B2 int, B3 int, B4 int, B8 int, "
                               "B11 int, B12 int, SCL int")
    zones = spark.createDataFrame([("s", "z")], "scene_id string, zone string")
    grids = spark.createDataFrame([("z", minx, maxy, (maxx - minx) / nx, (maxy - miny) / ny)],
                                  "zone string, x0 double, y0 double, dx double, dy double")
    for buffer_m in (100.0, 300.0):
        got = {(r["x"], r["y"]): r["inside"] for r in clip_to_areas(px, zones, areas, grids, buffer_m).collect()}
        dlon, dlat = (maxx - minx) / nx, (maxy - miny) / ny
        want = {(x, y): brute_inside(minx + (x + 0.5) * dlon, maxy - (y + 0.5) * dlat,
                                     [outer, hole], buffer_m) for x in range(nx) for y in range(ny)}
        assert got == want
        assert 0 < sum(want.values()) < len(want)


def box_meets_polygon(box, rings):
    """Exact box-polygon test, point by point and edge by edge."""
    x0, y0, x1, y1 = box

    def inside(px, py):
        odd = False
        for ring in rings:
            for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
                if (ay > py) != (by > py) and px < ax + (py - ay) * (bx - ax) / (by - ay):
                    odd = not odd
        return odd

    def on_segment(px, py, a, b):
        cross = (b[0] - a[0]) * (py - a[1]) - (b[1] - a[1]) * (px - a[0])
        return abs(cross) < 1e-12 and min(a[0], b[0]) <= px <= max(a[0], b[0]) \
            and min(a[1], b[1]) <= py <= max(a[1], b[1])

    def segments_meet(p, q, a, b):
        def orient(u, v, w):
            val = (v[0] - u[0]) * (w[1] - u[1]) - (v[1] - u[1]) * (w[0] - u[0])
            return 0 if abs(val) < 1e-15 else (1 if val > 0 else -1)
        o1, o2, o3, o4 = orient(p, q, a), orient(p, q, b), orient(a, b, p), orient(a, b, q)
        if o1 != o2 and o3 != o4:
            return True
        return (on_segment(a[0], a[1], p, q) or on_segment(b[0], b[1], p, q)
                or on_segment(p[0], p[1], a, b) or on_segment(q[0], q[1], a, b))

    corners = [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
    sides = list(zip(corners, corners[1:] + corners[:1]))
    if any(inside(cx, cy) for cx, cy in corners):
        return True
    for ring in rings:
        for a, b in zip(ring[:-1], ring[1:]):
            if x0 <= a[0] <= x1 and y0 <= a[1] <= y1:
                return True
            if any(segments_meet(p, q, a, b) for p, q in sides):
                return True
    return False


def test_filter_bounds_matches_an_exact_point_and_edge_test(spark, sf):
    from terrapane.sources.tables import read_table
    areas = G.load_aois(read_table(spark, sf, "aoi_files")).collect()
    scenes = read_table(spark, sf, "scenes").select(
        "scene_id", "product", "minx", "miny", "maxx", "maxy").distinct().collect()
    want = set()
    for s in scenes:
        box = (s["minx"], s["miny"], s["maxx"], s["maxy"])
        for a in areas:
            if any(box_meets_polygon(box, poly) for poly in a["polygons"]):
                want.add((s["scene_id"], s["product"], a["path"]))
    got = {tuple(r) for r in aois.filter_bounds(spark, sf).collect()}
    assert got == want and len(want) > 0


def test_strips_tile_their_box(spark):
    import numpy as np

    from terrapane.plans.aois import STRIP_AREA_LIMIT
    rng = np.random.default_rng(9)
    boxes = []
    for k in range(200):
        x0, y0 = rng.uniform(-60, 60), rng.uniform(-70, 70)
        boxes.append((f"a{k}", float(x0), float(y0), float(x0 + rng.uniform(0.01, 6)),
                      float(min(y0 + rng.uniform(0.01, 6), 89.0))))
    df = spark.createDataFrame(boxes, "path string, minx double, miny double, maxx double, maxy double")
    strips = aois.cut_strips(df, STRIP_AREA_LIMIT).toPandas()
    whole = {r["path"]: r["area"] for r in df.select(
        "path", box_area("minx", "miny", "maxx", "maxy").alias("area")).collect()}
    for path, x0, y0, x1, y1 in boxes:
        s = strips[strips["path"] == path].sort_values("strip")
        assert list(s["strip"]) == list(range(len(s)))
        assert math.isclose(s["miny"].iloc[0], y0) and math.isclose(s["maxy"].iloc[-1], y1)
        assert np.allclose(s["maxy"].to_numpy()[:-1], s["miny"].to_numpy()[1:])
        assert (s["minx"] == x0).all() and (s["maxx"] == x1).all()
        area = whole[path]
        assert len(s) == (1 if area <= STRIP_AREA_LIMIT else math.floor(area / STRIP_AREA_LIMIT) + 1)


@pytest.mark.parametrize("box,area,strips", [
    ((33.4727, -10.5816, 34.2738, -9.5793), 9.7345e9, 1),
    ((34.2485, -15.3036, 35.9184, -13.4809), 3.6319e10, 2),
    ((34.2485, -17.1263, 35.9184, -13.4809), 7.2331e10, 3)])
def test_box_areas_and_strip_counts(spark, box, area, strips):
    df = spark.createDataFrame([("a", *box)], "path string, minx double, miny double, maxx double, maxy double")
    got = df.select(box_area("minx", "miny", "maxx", "maxy")).first()[0]
    assert math.isclose(got, area, rel_tol=1e-4)
    assert aois.cut_strips(df, aois.STRIP_AREA_LIMIT).count() == strips


def test_text_after_the_json_value_is_rejected(spark):
    from terrapane.sources.geojson import parse_aois
    good = '{"type":"Feature","geometry":{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}}'
    # The damaged texts are made up for the test.
    texts = {"good": f" {good}\n", "junk": good + " junk", "twice": good + good, "list": f"{good},{good}",
             "closed": good + "] junk", "cut": good[:-1], "empty": "", "null": None}
    files = spark.createDataFrame(list(texts.items()), "path string, content string")
    got = {r["path"]: r["reason"] for r in parse_aois(files).collect()}
    assert got == {k: None if k == "good" else "unparseable JSON" for k in texts}


@pytest.fixture
def unit_grid(spark):
    """A made-up zone whose pixel (x, y) has its centre at longitude x and latitude -y."""
    return spark.createDataFrame([("z", -0.5, 0.5, 1.0, 1.0)], "zone string, x0 double, y0 double, dx double, dy double")


def test_pixels_on_edges_holes_and_shared_borders_belong_to_an_area(spark, unit_grid):
    from terrapane.operators.areas import pixels_in_areas
    ring = lambda x0, y0, x1, y1: [[x0, -y0], [x1, -y0], [x1, -y1], [x0, -y1], [x0, -y0]]
    docs = {"holed": {"type": "Polygon", "coordinates": [ring(2, 2, 150, 140), ring(70, 70, 72, 73)]},
            "pair": {"type": "MultiPolygon", "coordinates": [[ring(10, 5, 20, 9)], [ring(20, 5, 30, 9)], [ring(19, 5, 21, 9)]]},
            "tip": {"type": "Polygon", "coordinates": [[[5, -5], [8, -9], [2, -9], [5, -5]]]},
            "far": {"type": "Polygon", "coordinates": [ring(900, 2, 910, 20)]}}
    areas = G.load_aois(files(spark, {k: json.dumps(feature(g)) for k, g in docs.items()}))
    px = spark.range(160 * 150).selectExpr("'z' as zone", "cast(id % 160 as int) as x", "cast(id div 160 as int) as y")
    got = {}
    for r in pixels_in_areas(px, areas, unit_grid).collect():
        assert (r.x, r.y) not in got.setdefault(r.path, set())
        got[r.path].add((r.x, r.y))
    assert got == {
        "holed": {(x, y) for x in range(2, 151) for y in range(2, 141) if not (x == 71 and y in (71, 72))},
        "pair": {(x, y) for x in range(10, 31) for y in range(5, 10)},
        "tip": {(x, y) for y in range(5, 10) for x in range(2, 9) if abs(x - 5) <= (y - 5) * 0.75}}


def test_tiles_inside_an_area_have_no_mask(spark, unit_grid):
    from terrapane.operators.areas import area_tiles, pixel_extents
    doc = feature({"type": "Polygon", "coordinates": [[[10, -10], [300, -10], [300, -300], [10, -300], [10, -10]]]})
    px = spark.createDataFrame([("z", 0, 0), ("z", 400, 400)], "zone string, x int, y int")
    tiles = area_tiles(G.load_aois(files(spark, {"a": json.dumps(doc)})), pixel_extents(px, unit_grid)).collect()
    assert {(t.tx, t.ty) for t in tiles if t["mask"] is None} == {(x, y) for x in (1, 2, 3) for y in (1, 2, 3)}
    assert len(tiles) == 25


def test_vegetation_by_area_matches_a_point_by_point_statement(spark, sf, con):
    assert assert_same(aois.aoi_vegetation(spark, sf), con, aois.AOI_VEGETATION_SQL) > 10

"""Texture features: hand-worked windows, SQL statements and naive NumPy evaluations."""

import math

import numpy as np
import pytest

from oracle import assert_same
from terrapane.operators import blocks as B
from terrapane.operators import focal as FO
from terrapane.plans import spatial

MOSAIC = "zone string, period int, x int, y int, B2 float, B3 float, B4 float, B8 float"


def image(spark, values, holes=(), nans=()):
    """A one-layer mosaic whose visible bands all equal ``values[y][x]``."""
    rows = []
    for y, row in enumerate(values):
        for x, v in enumerate(row):
            if (x, y) in holes:
                continue
            v = float("nan") if (x, y) in nans else float(v)
            rows.append(("z", 1, x, y, v, v, v, v * 2 + 1))
    return spark.createDataFrame(rows, MOSAIC)


def test_three_by_three_window(spark):
    df = image(spark, [[1, 2, 3], [4, 5, 6], [7, 8, 9]])
    got = FO.focal_features(df, ("mean", "lac"), (3,)).where("x = 1 AND y = 1").first()
    assert math.isclose(got["mean_mean"], 5.0)
    assert math.isclose(got["mean_variance"], 6.666667, rel_tol=1e-6)
    assert math.isclose(got["lac_lac"], 1.0)


def rand_image(seed=7, n=13, holes=4, nans=3):
    rng = np.random.default_rng(seed)
    vals = rng.integers(200, 3800, size=(n, n)).astype(float)
    cells = [(int(x), int(y)) for x, y in rng.integers(0, n, size=(holes + nans, 2))]
    return vals, set(cells[:holes]), set(cells[holes:])


def naive(vals, holes, nans, family, scale):
    """Direct per-pixel evaluation of the definitions, pixel by pixel."""
    n = vals.shape[0]
    g = vals.copy()
    for x, y in holes | nans:
        g[y, x] = np.nan
    g8 = np.floor(255 * np.clip(g, 0, 4000) / 4000)
    r = scale // 2

    def at(a, x, y):
        return a[y, x] if 0 <= x < n and 0 <= y < n else np.nan

    out = {}
    for y in range(n):
        for x in range(n):
            if (x, y) in holes:
                continue
            cells = [(i, j) for j in range(y - r, y + r + 1) for i in range(x - r, x + r + 1)
                     if 0 <= i < n and 0 <= j < n]
            if family == "hog":
                hist = np.zeros(9)
                seen = False
                for i, j in cells:
                    gx = at(g, i + 1, j) - at(g, i - 1, j)
                    gy = at(g, i, j - 1) - at(g, i, j + 1)
                    if np.isnan(gx) or np.isnan(gy):
                        continue
                    seen = True
                    ang = math.degrees(math.atan2(gy, gx)) % 180.0
                    hist[min(int(ang // 20), 8)] += math.hypot(gx, gy)
                if not seen:
                    out[(x, y)] = None
                    continue
                norm = np.sqrt((hist ** 2).sum())
                h = hist / norm if norm > 0 else hist
                out[(x, y)] = (h.max(), h.mean(), h.var())
            elif family == "lbpm":
                codes = []
                for i, j in cells:
                    c = at(g, i, j)
                    ring = [at(g, i + dx, j + dy) for dx, dy in FO.RING]
                    if np.isnan(c) or any(np.isnan(v) for v in ring):
                        continue
                    bits = [1 if v >= c else 0 for v in ring]
                    changes = sum(abs(bits[k] - bits[k - 1]) for k in range(8))
                    codes.append(sum(bits) if changes <= 2 else 9)
                if not codes:
                    out[(x, y)] = None
                    continue
                codes = np.array(codes, float)
                share = np.bincount(codes.astype(int), minlength=10).max() / len(codes)
                out[(x, y)] = (share, codes.mean(), codes.var())
            elif family == "pantex":
                best = None
                for dx, dy in FO.PANTEX_VECTORS:
                    d = [(at(g8, i, j) - at(g8, i + dx, j + dy)) ** 2 for i, j in cells
                         if (i + dx, j + dy) in cells]
                    d = [v for v in d if not np.isnan(v)]
                    if d:
                        best = np.mean(d) if best is None else min(best, np.mean(d))
                out[(x, y)] = (best,)
    return out


@pytest.mark.parametrize("family,cols", [("hog", ("hog_max", "hog_mean", "hog_variance")),
                                         ("lbpm", ("lbpm_max", "lbpm_mean", "lbpm_variance")),
                                         ("pantex", ("pantex_min",))])
@pytest.mark.parametrize("scale", [3, 5])
def test_native_families_match_naive_numpy(spark, family, cols, scale):
    vals, holes, nans = rand_image()
    df = image(spark, vals.tolist(), holes, nans)
    got = {(r["x"], r["y"]): tuple(r[c] for c in cols)
           for r in FO.focal_features(df, (family,), (scale,)).collect()}
    want = naive(vals, holes, nans, family, scale)
    assert set(got) == set(want)
    for k, w in want.items():
        if w is None or w[0] is None:
            assert all(v is None for v in got[k]), (k, got[k])
            continue
        for a, b in zip(got[k], w):
            assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9), (k, got[k], w)


def test_block_kernels_do_not_depend_on_block_size(spark):
    vals, holes, nans = rand_image(seed=3, n=40, holes=10, nans=5)
    df = image(spark, vals.tolist(), holes, nans)
    fams = {"gabor": (3, 5), "sfs": (7,), "orb": (9,), "fourier": (7,)}
    small = B.block_features_long(df, fams, block=16).toPandas()
    large = B.block_features_long(df, fams, block=64).toPandas()
    keys = ["zone", "period", "x", "y", "feature", "scale", "output"]
    m = small.merge(large, on=keys, suffixes=("_s", "_l"))
    assert len(m) == len(small) == len(large) > 0
    assert np.allclose(m["value_s"], m["value_l"], rtol=1e-7, atol=1e-6, equal_nan=True)


def test_sfs_on_a_flat_image_runs_to_the_window_edge(spark):
    df = image(spark, [[1000.0] * 21 for _ in range(21)])
    got = B.block_features(df, "sfs", (11,), block=32).where("x = 10 AND y = 10").first()
    assert got["min_line_length"] == 11
    assert got["max_line_length"] >= 11 and got["max_ratio_of_orthogonal_angles"] >= 1.0


@pytest.mark.parametrize("name", ["focal_mean", "focal_ndvi", "lacunarity", "pantex"])
def test_native_families_match_sql(spark, sf, con, name):
    assert assert_same(getattr(spatial, name)(spark, sf), con,
                       getattr(spatial, f"{name.upper()}_SQL")) > 0


@pytest.mark.parametrize("name", ["focal_mean", "lacunarity"])
def test_native_families_match_sql_on_odd_rows(spark, odd, odd_con, name):
    assert_same(getattr(spatial, name)(spark, odd), odd_con, getattr(spatial, f"{name.upper()}_SQL"))


def test_native_plan_stays_in_the_jvm(spark, sf):
    plan = spatial.lacunarity(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan


def test_fourier_matches_a_direct_spectrum(spark):
    vals, holes, nans = rand_image(seed=11, n=15, holes=3, nans=2)
    df = image(spark, vals.tolist(), holes, nans)
    got = {(r["x"], r["y"]): (r["mean"], r["variance"])
           for r in B.block_features(df, "fourier", (7,), block=8).collect()}
    g = vals.copy()
    for x, y in holes | nans:
        g[y, x] = np.nan
    n, r = g.shape[0], 3
    f = np.fft.fftfreq(7) * 7
    ring = np.rint(np.sqrt(f[:, None] ** 2 + f[None, :] ** 2)).astype(int)
    for (x, y), (mean, var) in got.items():
        win = np.zeros((7, 7))
        known = np.zeros((7, 7), bool)
        for j in range(7):
            for i in range(7):
                xx, yy = x - r + i, y - r + j
                if 0 <= xx < n and 0 <= yy < n and not np.isnan(g[yy, xx]):
                    win[j, i], known[j, i] = g[yy, xx], True
        win = np.where(known, win - win[known].mean(), 0.0)
        logp = np.log1p(np.abs(np.fft.fft2(win)) ** 2)
        prof = np.array([logp[ring == k].mean() for k in range(1, r + 1)])
        assert math.isclose(mean, prof.mean(), rel_tol=1e-9)
        assert math.isclose(var, prof.var(), rel_tol=1e-7, abs_tol=1e-9)


def test_feature_spec_selects_families_and_sizes(spark):
    df = image(spark, [[float((x * 7 + y * 3) % 11) * 300 for x in range(12)] for y in range(12)])
    long = spatial.spatial_long(df, {"mean": (3,), "orb": (5,)})
    got = {(r["feature"], r["scale"]) for r in long.select("feature", "scale").distinct().collect()}
    assert got == {("mean", 3), ("orb", 5)}
    assert long.count() == 144 * (2 + 5)
    with pytest.raises(ValueError, match="unknown texture families"):
        spatial.spatial_long(df, {"glcm": (3,)})


def same_blocks(spark, family, scale, vals, holes, nans, want, rel=1e-7):
    """Compare a block family with ``want(x, y)``: its expected outputs by name, or None for nulls."""
    rows = B.block_features(image(spark, vals.tolist(), holes, nans), family, (scale,), block=16).collect()
    assert len(rows) == vals.size - len(holes)
    for row in rows:
        expected = want(row["x"], row["y"])
        for name in B.OUTPUTS[family] if expected is None else expected:
            got, value = row[name], expected and expected[name]
            assert got is None if value is None else math.isclose(got, value, rel_tol=rel, abs_tol=1e-6), (row, name, value)


def gray(vals, gaps):
    """Brightness steps 0..255 of a cell, NaN in gaps and outside the image."""
    n = len(vals)
    return lambda x, y: (math.floor(255 * min(vals[y][x], 4000) / 4000)
                         if 0 <= x < n and 0 <= y < n and (x, y) not in gaps else math.nan)


def test_line_lengths_match_a_walk(spark):
    vals, holes, nans = rand_image(seed=5, n=17)
    vals = 1000 + vals % 900
    at, r = gray(vals, holes | nans), 4

    def want(x, y):
        centre = at(x, y)
        if math.isnan(centre):
            return None
        lengths, weighted = [], []
        for d in range(8):
            seen = []
            for sign in (1, -1):
                for k in range(1, 99):
                    dx, dy = round(sign * k * math.cos(math.pi * d / 8)), -round(sign * k * math.sin(math.pi * d / 8))
                    step = abs(at(x + dx, y + dy) - centre)
                    if max(abs(dx), abs(dy)) > r or not step < 40:
                        break
                    seen.append(step)
            lengths.append(1 + len(seen))
            weighted.append(lengths[-1] / (1 + sum(seen) / max(len(seen), 1)))
        ratios = [max(a, b) / min(a, b) for a, b in zip(lengths[:4], lengths[4:])]
        return {"max_line_length": max(lengths), "min_line_length": min(lengths), "mean": np.mean(lengths),
                "w_mean": np.mean(weighted), "std": np.std(lengths), "max_ratio_of_orthogonal_angles": max(ratios)}

    same_blocks(spark, "sfs", 2 * r + 1, vals, holes, nans, want)


def test_corner_scores_match_a_plain_evaluation(spark):
    vals, holes, nans = rand_image(seed=9, n=21)
    at, n = gray(vals, holes | nans), len(vals)
    cells = [(x, y) for y in range(n) for x in range(n)]

    def is_corner(x, y):
        ring = [at(x + dx, y + dy) - at(x, y) for dx, dy in B.FAST_CIRCLE]
        if any(map(math.isnan, ring)):
            return False
        signs = "".join("b" if v > 20 else "d" if v < -20 else "." for v in ring) * 2
        return "b" * 9 in signs or "d" * 9 in signs

    def strength(x, y):
        a = b = c = 0.0
        for j in range(y - 1, y + 2):
            for i in range(x - 1, x + 2):
                gx, gy = (at(i + 1, j) - at(i - 1, j)) / 2, (at(i, j + 1) - at(i, j - 1)) / 2
                inside = 0 <= i < n and 0 <= j < n
                a += gx * gx if inside and not math.isnan(gx) else 0
                b += gy * gy if inside and not math.isnan(gy) else 0
                c += gx * gy if inside and not math.isnan(gx * gy) else 0
        return a * b - c * c - 0.04 * (a + b) ** 2

    corners = {p: strength(*p) for p in cells if is_corner(*p)}
    assert len(corners) > 5
    kept = {(x, y): v for (x, y), v in corners.items()
            if v >= max(corners.get((i, j), -math.inf) for i in range(x - 1, x + 2) for j in range(y - 1, y + 2))}

    def want(x, y):
        near = [kept.get((i, j), 0.0) for i, j in cells
                if abs(i - x) <= 3 and abs(j - y) <= 3 and not math.isnan(at(i, j))]
        return {"max": max(near), "mean": np.mean(near), "variance": np.var(near)}

    same_blocks(spark, "orb", 7, vals, holes, nans, want)


def test_filter_responses_match_a_plain_correlation(spark):
    vals, holes, nans = rand_image(seed=13, n=12)
    n, h = len(vals), B.GABOR_HALF
    known = vals.copy()
    for x, y in holes | nans:
        known[y, x] = 0.0
    wide = np.pad(known, h, mode="edge")
    answers = [np.array([[abs((wide[y:y + 2 * h + 1, x:x + 2 * h + 1] * kernel).sum()) for x in range(n)]
                         for y in range(n)]) for kernel in B.gabor_bank()]

    def want(x, y):
        near = [(i, j) for j in range(max(y - 1, 0), min(y + 2, n)) for i in range(max(x - 1, 0), min(x + 2, n))
                if (i, j) not in holes]
        means = [np.mean([a[j, i] for i, j in near]) for a in answers]
        return {"mean": np.mean(means), "variance": np.var(means),
                **{f"filter_{k + 1}": v for k, v in enumerate(means)}}

    same_blocks(spark, "gabor", 3, vals, holes, nans, want, rel=1e-6)


def test_windows_without_a_value_give_nulls(spark):
    df = image(spark, [[1.0] * 9 for _ in range(9)], nans={(x, y) for x in range(9) for y in range(9)})
    for family in ("sfs", "orb", "fourier"):
        for row in B.block_features(df, family, (3,), block=16).collect():
            assert all(row[o] is None for o in B.OUTPUTS[family])


@pytest.mark.parametrize("family", FO.NATIVE_FAMILIES)
def test_blocks_give_the_same_values_as_native_plans(spark, family):
    vals, holes, nans = rand_image(seed=21, n=19, holes=6, nans=4)
    vals[8:, 8:] = 700.0
    df = image(spark, vals.tolist(), holes, nans)
    got = {(r.x, r.y, r.scale): r for r in B.block_features(df, family, (3, 5), block=8).collect()}
    want = FO.focal_features(df, (family,), (3, 5)).collect()
    assert len(got) == len(want) == 2 * (vals.size - len(holes))
    for w in want:
        for o in FO.OUTPUTS[family]:
            a, b = got[w.x, w.y, w.scale][o], w[f"{family}_{o}"]
            # A window of nearly equal values has no stable skewness.
            assert a is b is None or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6) or o in ("skew", "kurtosis") and got[w.x, w.y, w.scale]["variance"] < 1e-9, (w, o, a, b)


def test_feature_table_shuffles_the_pixels_once_and_spreads_a_layer(spark):
    # With broadcasts of the input's size ruled out, one layer must still use many tasks.
    df = image(spark, [[float((x * 7 + y * 3) % 11) * 300 for x in range(60)] for y in range(60)])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        vectors = B.texture_vectors(df, {"mean": (3,), "hog": (3,), "sfs": (5,)}, block=8)
        plan = vectors._jdf.queryExecution().executedPlan().toString()
        tasks = vectors.selectExpr("spark_partition_id() as task").distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The other exchange adds up the bounds of the layers.
    assert plan.count("Exchange hashpartitioning(zone") == 2 and plan.count("bx#") and tasks > 4


def test_filed_features_equal_the_computed_ones(spark):
    import tempfile
    vals, holes, nans = rand_image(seed=2, n=9)
    df = image(spark, vals.tolist(), holes, nans)
    spec = {"mean": (3, 5), "orb": (5,), "lac": (3,)}
    filed = spatial.write_spatial_features(df, tempfile.mkdtemp(prefix="run-", dir="/tmp"), spec)
    rows = lambda frame: sorted(map(str, frame.select("zone", "period", "x", "y", "feature", "scale", "output", "value").collect()))
    assert rows(filed) == rows(spatial.spatial_long(df, spec)) and filed.count() == (vals.size - len(holes)) * 10


def test_spectra_hold_only_what_the_rings_average():
    from terrapane.operators.blocks import _ring_matrix
    u, v, weights = _ring_matrix(31)
    assert (u[0], v[0]) == (0, 0) and not weights[:, 0].any()
    assert (weights[:, 1:] > 0).sum(0).tolist() == [1] * (len(u) - 1) and len(u) < 0.85 * 16 * 31
    assert abs(weights.sum(1) - 1).max() < 1e-12

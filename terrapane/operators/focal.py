"""Windowed (focal) texture features computed with native window functions.

Every family here is a sum over a square window of a per-pixel quantity,
possibly after looking at a few neighbours.  Such a sum is separable: sum
along the row first, then along the column.  The plan is therefore

1. a column pass (partitioned by layer and ``x``, ordered by ``y``) that
   fetches the vertical neighbours a family needs;
2. a row pass (partitioned by layer and ``y``, ordered by ``x``) that
   fetches the horizontal neighbours, forms the per-pixel quantities and
   sums them along the row for every window size;
3. a second column pass that sums those row sums along the column.

That is two or three shuffles for every family and window size together,
each window partition is a single raster row or column, and everything
stays inside whole-stage code generation: no Python, no exploded offsets.

Windows are centred squares of side ``scale``, cut at the raster edge.
Missing cells are skipped.  To keep row and column positions aligned, each
layer is first completed to its bounding rectangle with empty cells; the
union with the generated cells keeps the column partitioning, so this adds
no shuffle.

Definitions, with ``g`` the mean of the visible bands (``NULL`` if one is
missing) and ``g8`` its fixed-range quantization to 0..255:

* ``mean``: mean and population variance of ``g`` in the window.
* ``ndvi``: the same for ``(B8 - B4) / (B8 + B4)``.
* ``lac``: gliding-box lacunarity: ``M = max - min + 1`` of ``g8`` over each
  2x2 box inside the window, ``n * sum(M^2) / sum(M)^2``.
* ``pantex``: least mean squared ``g8`` difference over pairs ``(p, p+v)``
  inside the window, among ten displacement vectors ``v``.
* ``hog``: histogram of oriented gradients: central differences, unsigned
  orientation in nine 20-degree bins weighted by magnitude, summed over the
  window and L2-normalised; max, mean, variance, skewness and kurtosis of
  the nine bins.
* ``lbpm``: rotation-invariant uniform local binary patterns of the eight
  neighbours (codes 0..9); ``max`` is the largest code share in the window,
  the rest are the moments of the codes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrapane.functions.columns import nan_to_null

LAYER = ("zone", "period")
SCALES = (3, 5, 7)
NATIVE_FAMILIES = ("mean", "ndvi", "lac", "pantex", "hog", "lbpm")
#: Reflectance range mapped onto the 256 grey levels of ``g8``.
GRAY_RANGE = (0.0, 4000.0)
#: Displacement vectors (dx, dy) of the built-up index; y grows south.
PANTEX_VECTORS = ((1, 0), (2, 0), (0, 1), (0, 2), (1, 1), (1, -1), (2, 1), (2, -1), (1, 2), (1, -2))
HOG_BINS = 9
LBP_CODES = 10
#: Eight neighbours in circular order, starting east and turning north (dx, dy).
RING = ((1, 0), (1, -1), (0, -1), (-1, -1), (-1, 0), (-1, 1), (0, 1), (1, 1))

OUTPUTS = {
    "mean": ("mean", "variance"),
    "ndvi": ("mean", "variance"),
    "lac": ("lac",),
    "pantex": ("min",),
    "hog": ("max", "mean", "variance", "skew", "kurtosis"),
    "lbpm": ("max", "mean", "variance", "skew", "kurtosis"),
}


def gray(b2: Column, b3: Column, b4: Column) -> Column:
    """Mean of the visible bands; NULL if one is missing."""
    return (b2.cast("double") + b3.cast("double") + b4.cast("double")) / 3.0


def gray8(g: Column, lo: float = GRAY_RANGE[0], hi: float = GRAY_RANGE[1]) -> Column:
    """``g`` clipped to ``[lo, hi]`` and mapped to integers 0..255; NULL stays NULL.

    (``greatest`` and ``least`` skip NULLs, so the guard is needed.)
    """
    clipped = F.least(F.greatest(g, F.lit(lo)), F.lit(hi))
    return F.when(g.isNotNull(), F.floor(255.0 * (clipped - lo) / (hi - lo)).cast("int"))


def ndvi(nir: Column, red: Column) -> Column:
    """(NIR - red) / (NIR + red); NULL on a missing band or a zero sum."""
    nir, red = nir.cast("double"), red.cast("double")
    return F.try_divide(nir - red, nir + red)


def pixel_layers(mosaic: DataFrame, layer: Sequence[str] = LAYER) -> DataFrame:
    """Mosaic rows as (layer, x, y, g, nd) with NaN read as NULL."""
    b = {c: nan_to_null(F.col(c).cast("double")) for c in ("B2", "B3", "B4", "B8")}
    return mosaic.select(*layer, "x", "y", gray(b["B2"], b["B3"], b["B4"]).alias("g"),
                         ndvi(b["B8"], b["B4"]).alias("nd"))


def complete_layers(pixels: DataFrame, by: str, layer: Sequence[str] = LAYER) -> DataFrame:
    """Pixels completed to each layer's bounding rectangle, clustered by ``layer + [by]``.

    Generated cells carry NULL values and ``present = false``.  Grid seeds
    (one per raster line) are shuffled, not grid cells; cells are generated
    after the shuffle, and the union keeps the shared partitioning, so the
    merge below needs no exchange of its own.
    """
    other = "y" if by == "x" else "x"
    keys = [*layer, by]
    ext = (pixels.groupBy(*layer).agg(
        F.min(by).alias("lo"), F.max(by).alias("hi"),
        F.min(other).alias("olo"), F.max(other).alias("ohi")))
    seeds = ext.select(*layer, F.explode(F.sequence("lo", "hi")).alias(by), "olo", "ohi")
    grid = (seeds.repartition(*keys)
            .select(*keys, F.explode(F.sequence("olo", "ohi")).alias(other),
                    F.lit(None).cast("double").alias("g"), F.lit(None).cast("double").alias("nd"),
                    F.lit(False).alias("present")))
    px = pixels.select(*keys, other, "g", "nd", F.lit(True).alias("present")).repartition(*keys)
    both = px.unionByName(grid)
    return both.groupBy(*keys, other).agg(F.max("g").alias("g"), F.max("nd").alias("nd"),
                                          F.max("present").alias("present"))


@dataclass(frozen=True)
class Summed:
    """A per-pixel quantity summed over a window, with its frame per radius.

    ``x`` and ``y`` map a radius ``r`` to the (lo, hi) offsets of the cells
    whose quantity counts for the window; most windows are ``(-r, r)``.
    """

    name: str
    value: Column
    x: object
    y: object


def _sym(r: int) -> tuple[int, int]:
    return (-r, r)


def _box(r: int) -> tuple[int, int]:
    return (-r, r - 1)


def _vector_frames(dx: int, dy: int):
    fx = (lambda r: (-r, r - dx)) if dx >= 0 else (lambda r: (-r - dx, r))
    fy = (lambda r: (-r, r - dy)) if dy >= 0 else (lambda r: (-r - dy, r))
    return fx, fy


def _vname(dx: int, dy: int) -> str:
    return f"{dx}_{'m' if dy < 0 else ''}{abs(dy)}"


def _count(c: Column) -> Column:
    return F.when(c.isNotNull(), F.lit(1))


def _hog_bin(gx: Column, gy: Column) -> Column:
    """Unsigned orientation bin (0..8) of a gradient; y points north."""
    deg = F.degrees(F.atan2(gy, gx))
    unsigned = F.when(deg < 0, deg + 180.0).otherwise(deg)
    return F.least(F.floor(unsigned / (180.0 / HOG_BINS)).cast("int"), F.lit(HOG_BINS - 1))


def _lbp_code(center: Column, ring: Sequence[Column]) -> Column:
    """Rotation-invariant uniform code from the eight neighbour bits: the number
    of set bits if the circular pattern has at most two transitions, else 9.
    NULL when the centre or a neighbour is missing."""
    ones = ring[0]
    for b in ring[1:]:
        ones = ones + b
    changes = F.abs(ring[-1] - ring[0])
    for a, b in zip(ring, ring[1:]):
        changes = changes + F.abs(b - a)
    known = center.isNotNull()
    for b in ring:
        known = known & b.isNotNull()
    return F.when(known, F.when(changes <= 2, ones).otherwise(F.lit(LBP_CODES - 1)))


def _needs_vertical(families: Sequence[str]) -> bool:
    """Whether a family looks at vertical neighbours (a column pass first)."""
    return any(f in families for f in ("lac", "pantex", "hog", "lbpm"))


def _dy_name(dy: int) -> str:
    return f"g8_dy{'m' if dy < 0 else ''}{abs(dy)}"


def _vertical_columns(families: Sequence[str]) -> dict[str, Column]:
    """Values of vertical neighbours, fetched in the column pass."""
    w = Window.partitionBy(*LAYER, "x").orderBy("y")
    cols: dict[str, Column] = {}
    if "hog" in families or "lbpm" in families:
        cols["g_n"] = F.lag("g", 1).over(w)
        cols["g_s"] = F.lead("g", 1).over(w)
    dys = set()
    if "lac" in families:
        dys.add(1)
    if "pantex" in families:
        dys.update(dy for _, dy in PANTEX_VECTORS if dy != 0)
    for dy in sorted(dys):
        shifted = F.lead("g8", dy) if dy > 0 else F.lag("g8", -dy)
        cols[_dy_name(dy)] = shifted.over(w)
    return cols


def _horizontal_columns(families: Sequence[str]) -> dict[str, Column]:
    """Values of horizontal neighbours, fetched in the row pass."""
    w = Window.partitionBy(*LAYER, "y").orderBy("x")

    def at(c: str, dx: int) -> Column:
        return F.col(c) if dx == 0 else (F.lead(c, dx) if dx > 0 else F.lag(c, -dx)).over(w)

    cols: dict[str, Column] = {}
    if "hog" in families:
        cols["g_e"], cols["g_w"] = at("g", 1), at("g", -1)
    if "lbpm" in families:
        row_of = {-1: "g_n", 0: "g", 1: "g_s"}
        for k, (dx, dy) in enumerate(RING):
            cols[f"ring{k}"] = at(row_of[dy], dx)
    if "lac" in families:
        cols["lac_e"], cols["lac_se"] = at("g8", 1), at(_dy_name(1), 1)
    if "pantex" in families:
        for dx, dy in PANTEX_VECTORS:
            cols[f"pv{_vname(dx, dy)}"] = at("g8" if dy == 0 else _dy_name(dy), dx)
    return cols


def _quantities(families: Sequence[str]) -> tuple[dict[str, Column], list[Summed]]:
    """Helper columns, then the per-pixel quantities to sum (from named columns only)."""
    g, nd, g8 = F.col("g"), F.col("nd"), F.col("g8")
    helpers: dict[str, Column] = {}
    out: list[Summed] = []
    if "mean" in families:
        out += [Summed("mean_n", _count(g), _sym, _sym), Summed("mean_s", g, _sym, _sym),
                Summed("mean_q", g * g, _sym, _sym)]
    if "ndvi" in families:
        out += [Summed("ndvi_n", _count(nd), _sym, _sym), Summed("ndvi_s", nd, _sym, _sym),
                Summed("ndvi_q", nd * nd, _sym, _sym)]
    if "lac" in families:
        cells = [g8, F.col("lac_e"), F.col(_dy_name(1)), F.col("lac_se")]
        helpers["lac_m"] = (F.greatest(*cells) - F.least(*cells) + 1).cast("double")
        helpers["lac_ok"] = F.lit(True)
        for c in cells:
            helpers["lac_ok"] = helpers["lac_ok"] & c.isNotNull()
        m = F.when(F.col("lac_ok"), F.col("lac_m"))
        out += [Summed("lac_n", _count(m), _box, _box), Summed("lac_s", m, _box, _box),
                Summed("lac_q", m * m, _box, _box)]
    if "pantex" in families:
        for dx, dy in PANTEX_VECTORS:
            v = _vname(dx, dy)
            helpers[f"pd{v}"] = (g8 - F.col(f"pv{v}")).cast("double")
            d = F.col(f"pd{v}")
            fx, fy = _vector_frames(dx, dy)
            out += [Summed(f"pantex_n{v}", _count(d), fx, fy), Summed(f"pantex_s{v}", d * d, fx, fy)]
    if "hog" in families:
        helpers["hog_gx"] = F.col("g_e") - F.col("g_w")
        helpers["hog_gy"] = F.col("g_n") - F.col("g_s")
        gx, gy = F.col("hog_gx"), F.col("hog_gy")
        helpers["hog_mag"] = F.sqrt(gx * gx + gy * gy)
        helpers["hog_bin"] = _hog_bin(gx, gy)
        mag, b = F.col("hog_mag"), F.col("hog_bin")
        out += [Summed(f"hog_h{k}", F.when(b == k, mag).when(mag.isNotNull(), F.lit(0.0)), _sym, _sym)
                for k in range(HOG_BINS)]
    if "lbpm" in families:
        for k in range(len(RING)):
            helpers[f"lbp_b{k}"] = F.when(F.col(f"ring{k}") >= g, 1).when(F.col(f"ring{k}").isNotNull(), 0)
        code = F.col("lbp_code")
        out += [Summed(f"lbpm_c{k}", F.when(code == k, 1).when(code.isNotNull(), 0), _sym, _sym)
                for k in range(LBP_CODES)]
        out += [Summed(f"lbpm_k{p}", F.pow(code, p), _sym, _sym) for p in (1, 2, 3, 4)]
    return helpers, out


def _prepare(families: Sequence[str], r: int) -> dict[str, Column]:
    """Intermediate columns at radius ``r`` that the final statistics share."""
    def s(name: str) -> Column:
        return F.col(f"{name}__{r}")

    cols: dict[str, Column] = {}
    if "hog" in families:
        h = [s(f"hog_h{k}") for k in range(HOG_BINS)]
        norm = F.sqrt(sum([x * x for x in h[1:]], h[0] * h[0]))
        cols[f"hog_norm__{r}"] = F.when(h[0].isNotNull(), norm)
    if "lbpm" in families:
        c = [s(f"lbpm_c{k}") for k in range(LBP_CODES)]
        cols[f"lbpm_n__{r}"] = F.when(sum(c[1:], c[0]) > 0, sum(c[1:], c[0]))
    return cols


def _unit(families: Sequence[str], r: int) -> dict[str, Column]:
    """Normalised histogram bins and code means at radius ``r``."""
    def s(name: str) -> Column:
        return F.col(f"{name}__{r}")

    cols: dict[str, Column] = {}
    if "hog" in families:
        norm = s("hog_norm")
        for k in range(HOG_BINS):
            cols[f"hog_u{k}__{r}"] = F.when(norm > 0, s(f"hog_h{k}") / norm).when(
                norm.isNotNull(), F.lit(0.0))
    if "lbpm" in families:
        n = s("lbpm_n")
        for k in range(LBP_CODES):
            cols[f"lbpm_p{k}__{r}"] = s(f"lbpm_c{k}") / n
        for p in (1, 2, 3, 4):
            cols[f"lbpm_e{p}__{r}"] = s(f"lbpm_k{p}") / n
    return cols


def _central(families: Sequence[str], r: int) -> dict[str, Column]:
    """Mean of the normalised histogram bins at radius ``r``."""
    cols: dict[str, Column] = {}
    if "hog" in families:
        u = [F.col(f"hog_u{k}__{r}") for k in range(HOG_BINS)]
        cols[f"hog_mu__{r}"] = sum(u[1:], u[0]) / HOG_BINS
    return cols


def _spread(families: Sequence[str], r: int) -> dict[str, Column]:
    """Central moments 2, 3 and 4 of the histogram bins at radius ``r``."""
    cols: dict[str, Column] = {}
    if "hog" in families:
        mu = F.col(f"hog_mu__{r}")
        dev = [F.col(f"hog_u{k}__{r}") - mu for k in range(HOG_BINS)]
        for p in (2, 3, 4):
            terms = [F.pow(d, p) for d in dev]
            cols[f"hog_m{p}__{r}"] = sum(terms[1:], terms[0]) / HOG_BINS
    return cols


def _finish(families: Sequence[str], r: int) -> dict[str, Column]:
    """Output columns of each family at radius ``r``."""
    def s(name: str) -> Column:
        return F.col(f"{name}__{r}")

    out: dict[str, Column] = {}
    for fam in ("mean", "ndvi"):
        if fam in families:
            n = s(f"{fam}_n")
            mu = s(f"{fam}_s") / n
            out[f"{fam}.mean"] = mu
            out[f"{fam}.variance"] = F.when(n > 0, F.greatest(s(f"{fam}_q") / n - mu * mu,
                                                               F.lit(0.0)))
    if "lac" in families:
        n, sm, sq = s("lac_n"), s("lac_s"), s("lac_q")
        out["lac.lac"] = F.when(n > 0, n * sq / (sm * sm))
    if "pantex" in families:
        contrasts = [F.when(s(f"pantex_n{_vname(dx, dy)}") > 0,
                            s(f"pantex_s{_vname(dx, dy)}") / s(f"pantex_n{_vname(dx, dy)}"))
                     for dx, dy in PANTEX_VECTORS]
        out["pantex.min"] = F.least(*contrasts)
    if "hog" in families:
        m2 = s("hog_m2")
        pos = F.when(m2 > 1e-12, m2)
        out["hog.max"] = F.greatest(*[s(f"hog_u{k}") for k in range(HOG_BINS)])
        out["hog.mean"] = s("hog_mu")
        out["hog.variance"] = m2
        out["hog.skew"] = s("hog_m3") / F.pow(pos, 1.5)
        out["hog.kurtosis"] = s("hog_m4") / (pos * pos) - 3.0
    if "lbpm" in families:
        k1, k2, k3, k4 = (s(f"lbpm_e{p}") for p in (1, 2, 3, 4))
        var = k2 - k1 * k1
        m3 = k3 - 3 * k1 * k2 + 2 * k1 * k1 * k1
        m4 = k4 - 4 * k1 * k3 + 6 * k1 * k1 * k2 - 3 * k1 * k1 * k1 * k1
        pos = F.when(var > 1e-12, var)
        out["lbpm.max"] = F.greatest(*[s(f"lbpm_p{k}") for k in range(LBP_CODES)])
        out["lbpm.mean"] = k1
        out["lbpm.variance"] = F.when(var.isNotNull(), F.greatest(var, F.lit(0.0)))
        out["lbpm.skew"] = m3 / F.pow(pos, 1.5)
        out["lbpm.kurtosis"] = m4 / (pos * pos) - 3.0
    return out


def focal_features(mosaic: DataFrame, families: Sequence[str] = NATIVE_FAMILIES,
                   scales: Sequence[int] = SCALES) -> DataFrame:
    """Native texture families at several window sizes.

    Returns one row per mosaic pixel and scale: ``zone, period, x, y, scale``
    and a column ``{family}_{output}`` per requested output.  Each step is a
    projection of named columns, which keeps the generated code small.
    """
    unknown = [f for f in families if f not in OUTPUTS]
    if unknown:
        raise ValueError(f"not a native texture family: {unknown}")
    if any(s % 2 == 0 or s < 3 for s in scales):
        raise ValueError("window sizes must be odd and at least 3")
    vertical = _needs_vertical(families)
    cells = complete_layers(pixel_layers(mosaic), "x" if vertical else "y")
    cells = cells.withColumn("g8", gray8(F.col("g")))
    if vertical:
        cells = cells.withColumns(_vertical_columns(families))
    horizontal = _horizontal_columns(families)
    if horizontal:
        cells = cells.withColumns(horizontal)
    helpers, qs = _quantities(families)
    if helpers:
        cells = cells.withColumns(helpers)
    if "lbpm" in families:
        cells = cells.withColumn("lbp_code", _lbp_code(
            F.col("g"), [F.col(f"lbp_b{k}") for k in range(len(RING))]).cast("double"))

    keys = [*LAYER, "x", "y", "present"]
    radii = [s // 2 for s in scales]
    per_pixel = cells.select(*keys, *[q.value.alias(q.name) for q in qs])
    row = Window.partitionBy(*LAYER, "y").orderBy("x")
    rows = per_pixel.select(*keys, *[
        F.sum(q.name).over(row.rowsBetween(*q.x(r))).alias(f"{q.name}__{r}")
        for q in qs for r in radii])
    col = Window.partitionBy(*LAYER, "x").orderBy("y")
    sums = rows.select(*keys, *[
        F.sum(f"{q.name}__{r}").over(col.rowsBetween(*q.y(r))).alias(f"{q.name}__{r}")
        for q in qs for r in radii]).where("present")
    for step in (_prepare, _unit, _central, _spread):
        extra = {k: v for r in radii for k, v in step(families, r).items()}
        if extra:
            sums = sums.withColumns(extra)

    per_scale = []
    for s, r in zip(scales, radii):
        fin = _finish(families, r)
        per_scale.append(F.struct(F.lit(s).alias("scale"),
                                  *[fin[f"{fam}.{o}"].cast("double").alias(f"{fam}_{o}")
                                    for fam in families for o in OUTPUTS[fam]]))
    exploded = sums.select(*LAYER, "x", "y", F.explode(F.array(*per_scale)).alias("f"))
    return exploded.select(*LAYER, "x", "y", "f.*")


def output_columns(families: Sequence[str]) -> list[str]:
    return [f"{fam}_{o}" for fam in families for o in OUTPUTS[fam]]

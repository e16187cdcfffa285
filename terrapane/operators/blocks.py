"""Texture families as array kernels, run per raster block with a halo.

Gabor filtering, local Fourier spectra, line growing (structural features)
and corner detection look at whole neighbourhoods in ways that are not sums
of per-pixel quantities.  The other six families are such sums, and
:mod:`terrapane.operators.focal` defines them and computes one or a few of
them natively; here they share the blocks of the first four, so that all ten
cost one shuffle of the pixels.  The kernels run on square blocks:

1. every pixel is copied to each block whose halo holds it (a block of side
   ``block`` plus ``halo`` cells on each side; at most four copies while the
   halo is smaller than the block);
2. one shuffle groups the copies by (zone, period, block), and
   a grouped kernel builds the dense array and computes every requested
   family at once;
3. each task emits only the interior pixels of its block.

The halo is the window radius plus the kernel's own reach, so results do not
depend on the block size.  A group holds at most ``(block + 2 * halo)^2``
pixels, whatever the size of the raster, so no task ever holds a layer.
Windows are cut at the raster edge; missing cells are skipped.

Definitions (with ``g`` the mean of the visible bands and ``g8`` its
0..255 quantization over a fixed range):

* ``gabor``: 14 zero-mean 15x15 real Gabor kernels (7 orientations, k*pi/7,
  at wavelengths 3 and 6 pixels, envelope 0.56 x wavelength).  Missing cells
  count as 0 and the raster edge is replicated.  ``filter_k`` is the window
  mean of the response magnitude; ``mean`` and ``variance`` run across the 14.
* ``fourier``: the window of ``g`` minus its mean (absent cells 0), its 2-D
  power spectrum, ``log(1 + power)`` averaged over integer frequency rings
  1..r; ``mean`` and ``variance`` of that radial profile.  Each window's
  transform is its western neighbour's, less the column that leaves, plus the
  one that enters.
* ``sfs``: eight lines through the pixel, 22.5 degrees apart, grown both ways
  while ``|g8 - g8(centre)| < 40`` and inside the window.  Statistics of the
  eight lengths (centre included); ``w_mean`` averages
  ``length / (1 + mean absolute deviation along the line)``;
  ``max_ratio_of_orthogonal_angles`` is the largest longer/shorter ratio of
  perpendicular lines.
* ``orb``: FAST-9 corners of ``g8`` (threshold 20) scored by the Harris
  response (k = 0.04, 3x3 structure tensor of central differences), kept
  where no neighbouring corner in the 3x3 block scores higher; the score map
  (zero off keypoints) is described by max, mean, variance, skewness and
  kurtosis over the window.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from terrapane.operators import focal as FO
from terrapane.operators.focal import LAYER, pixel_layers

OUTPUTS = FO.OUTPUTS | {
    "gabor": ("mean", "variance", *[f"filter_{k}" for k in range(1, 15)]),
    "fourier": ("mean", "variance"),
    "sfs": ("max_line_length", "min_line_length", "mean", "w_mean", "std",
            "max_ratio_of_orthogonal_angles"),
    "orb": ("max", "mean", "variance", "skew", "kurtosis"),
}
#: How far beyond the window each family's kernel reaches, in cells.
REACH = {"gabor": 7, "fourier": 0, "sfs": 0, "orb": 4,
         "mean": 0, "ndvi": 0, "lac": 0, "pantex": 0, "hog": 1, "lbpm": 1}
DEFAULT_BLOCK = 256

GABOR_WAVELENGTHS = (3.0, 6.0)
GABOR_ORIENTATIONS = 7
GABOR_HALF = 7
SFS_DIRECTIONS = 8
SFS_THRESHOLD = 40
FAST_THRESHOLD = 20
FAST_ARC = 9
HARRIS_K = 0.04
#: Bresenham circle of radius 3 (dx, dy), in circular order.
FAST_CIRCLE = ((0, -3), (1, -3), (2, -2), (3, -1), (3, 0), (3, 1), (2, 2), (1, 3),
               (0, 3), (-1, 3), (-2, 2), (-3, 1), (-3, 0), (-3, -1), (-2, -2), (-1, -3))

_KEY = [StructField("zone", StringType()), StructField("period", IntegerType()),
        StructField("x", IntegerType()), StructField("y", IntegerType()),
        StructField("scale", IntegerType())]


def halo_for(families: dict[str, Sequence[int]]) -> int:
    return max(max(scales) // 2 + REACH[f] for f, scales in families.items())


def wide_schema(family: str) -> StructType:
    return StructType(_KEY + [StructField(o, DoubleType()) for o in OUTPUTS[family]])


def block_copies(mosaic: DataFrame, block: int, halo: int) -> DataFrame:
    """Pixels with ``g`` copied to every block whose halo holds them, with layer bounds."""
    if halo >= block:
        raise ValueError("the halo must be smaller than the block")
    px = pixel_layers(mosaic)
    bounds = (px.groupBy(*LAYER).agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")))
    # One row per layer: sent to all tasks, so the pixels are not first gathered by layer.
    px = px.join(F.broadcast(bounds), list(LAYER))

    def span(c: str):
        lo = F.floor((F.col(c) - halo) / block).cast("int")
        hi = F.floor((F.col(c) + halo) / block).cast("int")
        return F.sequence(lo, hi)

    return (px.select("*", F.explode(span("x")).alias("bx"))
            .select("*", F.explode(span("y")).alias("by")))


class Block:
    """Dense arrays of one block with its halo."""

    def __init__(self, pdf: pd.DataFrame, block: int, halo: int):
        self.bx, self.by = int(pdf["bx"].iloc[0]), int(pdf["by"].iloc[0])
        self.block, self.halo = block, halo
        self.ox, self.oy = self.bx * block - halo, self.by * block - halo
        n = block + 2 * halo
        self.n = n
        self.x0, self.x1 = int(pdf["x0"].iloc[0]), int(pdf["x1"].iloc[0])
        self.y0, self.y1 = int(pdf["y0"].iloc[0]), int(pdf["y1"].iloc[0])
        g = np.full((n, n), np.nan)
        ix = pdf["x"].to_numpy() - self.ox
        iy = pdf["y"].to_numpy() - self.oy
        g[iy, ix] = pdf["g"].to_numpy(dtype=float, na_value=np.nan)
        self.g = g
        self.nd = np.full((n, n), np.nan)
        self.nd[iy, ix] = pdf["nd"].to_numpy(dtype=float, na_value=np.nan)
        self.known = ~np.isnan(g)
        present = np.zeros((n, n), bool)
        present[iy, ix] = True
        self.present = present
        xs = np.arange(n) + self.ox
        ys = np.arange(n) + self.oy
        self.inside = (((ys >= self.y0) & (ys <= self.y1))[:, None]
                       & ((xs >= self.x0) & (xs <= self.x1))[None, :])
        g8 = np.full((n, n), np.nan)
        lo, hi = 0.0, 4000.0
        g8[self.known] = np.floor(255.0 * (np.clip(g[self.known], lo, hi) - lo) / (hi - lo))
        self.g8 = g8

    def interior(self) -> tuple[np.ndarray, np.ndarray]:
        """Array indices (iy, ix) of the present pixels of the block's interior."""
        h, b = self.halo, self.block
        mask = np.zeros_like(self.present)
        mask[h:h + b, h:h + b] = self.present[h:h + b, h:h + b]
        return np.nonzero(mask)


def _window_sum(a: np.ndarray, r: int) -> np.ndarray:
    """Sum of ``a`` over the (2r+1)^2 window around each cell (zero outside the array).

    Shifted adds along each axis rather than an integral image: every cell
    sums the same neighbours in the same order whatever the array size, so
    results do not depend on the block size, and a window of zeros sums to
    exactly zero next to large values.
    """
    rows = np.zeros_like(a, dtype=float)
    p = np.pad(a.astype(float), ((0, 0), (r, r)))
    for k in range(2 * r + 1):
        rows += p[:, k:k + a.shape[1]]
    out = np.zeros_like(rows)
    p = np.pad(rows, ((r, r), (0, 0)))
    for k in range(2 * r + 1):
        out += p[k:k + a.shape[0], :]
    return out


def _window_max(a: np.ndarray, r: int) -> np.ndarray:
    """Maximum of ``a`` over the (2r+1)^2 window (``-inf`` outside the array)."""
    out = np.full_like(a, -np.inf)
    p = np.pad(a, ((0, 0), (r, r)), constant_values=-np.inf)
    for k in range(2 * r + 1):
        np.maximum(out, p[:, k:k + a.shape[1]], out=out)
    rows = out
    out = np.full_like(a, -np.inf)
    p = np.pad(rows, ((r, r), (0, 0)), constant_values=-np.inf)
    for k in range(2 * r + 1):
        np.maximum(out, p[k:k + a.shape[0], :], out=out)
    return out


def _shift(a: np.ndarray, dx: int, dy: int, fill=np.nan) -> np.ndarray:
    """``out[y, x] = a[y + dy, x + dx]``, ``fill`` beyond the array."""
    out = np.full_like(a, fill)
    n0, n1 = a.shape
    ys, yd = (slice(dy, n0), slice(0, n0 - dy)) if dy >= 0 else (slice(0, n0 + dy), slice(-dy, n0))
    xs, xd = (slice(dx, n1), slice(0, n1 - dx)) if dx >= 0 else (slice(0, n1 + dx), slice(-dx, n1))
    out[yd, xd] = a[ys, xs]
    return out


def _moments(values: np.ndarray, axis: int = -1) -> dict[str, np.ndarray]:
    mu = values.mean(axis)
    d = values - np.expand_dims(mu, axis)
    m2 = (d ** 2).mean(axis)
    m3 = (d ** 3).mean(axis)
    m4 = (d ** 4).mean(axis)
    with np.errstate(invalid="ignore", divide="ignore"):
        pos = np.where(m2 > 1e-12, m2, np.nan)
        return {"max": values.max(axis), "mean": mu, "variance": m2,
                "skew": m3 / pos ** 1.5, "kurtosis": m4 / pos ** 2 - 3.0}


def gabor_bank() -> list[np.ndarray]:
    """The 14 zero-mean kernels: wavelength 3 at seven orientations, then wavelength 6."""
    yy, xx = np.mgrid[-GABOR_HALF:GABOR_HALF + 1, -GABOR_HALF:GABOR_HALF + 1].astype(float)
    bank = []
    for lam in GABOR_WAVELENGTHS:
        sigma = 0.56 * lam
        for k in range(GABOR_ORIENTATIONS):
            th = k * np.pi / GABOR_ORIENTATIONS
            xr = xx * np.cos(th) + yy * np.sin(th)
            yr = -xx * np.sin(th) + yy * np.cos(th)
            ker = np.exp(-(xr ** 2 + yr ** 2) / (2 * sigma ** 2)) * np.cos(2 * np.pi * xr / lam)
            bank.append(ker - ker.mean())
    return bank


def _gabor(b: Block, scales: Sequence[int], iy, ix) -> dict[int, dict[str, np.ndarray]]:
    # Edge replication: each cell outside the raster takes the value of the
    # nearest raster cell; missing cells inside count as zero.
    cy = np.clip(np.arange(b.n) + b.oy, b.y0, b.y1) - b.oy
    cx = np.clip(np.arange(b.n) + b.ox, b.x0, b.x1) - b.ox
    img = np.nan_to_num(b.g[np.ix_(cy, cx)], nan=0.0)
    h = GABOR_HALF
    size = b.n + 2 * h
    spec = np.fft.rfft2(img, s=(size, size))
    valid = b.present.astype(float)
    out: dict[int, dict[str, np.ndarray]] = {s: {} for s in scales}
    filt = {s: [] for s in scales}
    count = {s: np.maximum(_window_sum(valid, s // 2), 1) for s in scales}
    for ker in gabor_bank():
        kspec = np.fft.rfft2(ker[::-1, ::-1], s=(size, size))
        full = np.fft.irfft2(spec * kspec, s=(size, size))
        resp = np.abs(full[h:h + b.n, h:h + b.n])
        for s in scales:
            filt[s].append((_window_sum(resp * valid, s // 2) / count[s])[iy, ix])
    for s in scales:
        stack = np.stack(filt[s], axis=-1)
        m = _moments(stack)
        out[s] = {"mean": m["mean"], "variance": m["variance"],
                  **{f"filter_{k + 1}": stack[:, k] for k in range(stack.shape[1])}}
    return out


def _ring_matrix(s: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places (row, column) in a half spectrum that lie on rings 1..s//2, and their averaging weights by ring.

    The first place is the constant part, which is on no ring and weighs nothing.

    The power spectrum of a real window is symmetric, so the half spectrum
    holds every value: rows other than the first stand for two cells of the
    full spectrum (``s`` is odd, so there is no Nyquist row).  With those
    weights the ring means equal those over the full spectrum.
    """
    fu = np.fft.rfftfreq(s) * s
    fv = np.fft.fftfreq(s) * s
    rad = np.rint(np.sqrt(fu[:, None] ** 2 + fv[None, :] ** 2)).astype(int).ravel()
    weight = np.where(fu[:, None] == 0, 1.0, 2.0).repeat(s, 1).ravel()
    rings = np.arange(1, s // 2 + 1)
    m = (rad[:, None] == rings[None, :]) * weight[:, None]
    used = np.append(0, np.flatnonzero(m.any(1)))
    return used // s, used % s, (m[used] / m.sum(0)).T.copy()


#: Window rows at a time, which bounds the memory.
STRIP = 64
#: Windows along a row between two transforms computed afresh, which keeps rounding errors from adding up.
RESTART = 32


def _sliding_spectra(cells: np.ndarray, s: int, width: int, u: np.ndarray, v: np.ndarray):
    """Half spectra of the ``s`` x ``s`` windows of ``cells`` at rows ``u`` and columns ``v``, one column of windows at a time.

    Yields arrays (places, window rows) for ``width`` columns: moving a
    window by one column swaps one column's transform and turns the phases.
    """
    rows = sliding_window_view(cells, s, axis=0)
    columns = np.ascontiguousarray(np.fft.rfft(rows, axis=-1).transpose(1, 2, 0))
    turn = np.exp(2j * np.pi * v / s)[:, None].repeat(len(rows), 1)
    for x in range(width):
        if x % RESTART == 0:
            spectrum = np.fft.fft(columns[x:x + s], axis=0)[v, u]
        else:
            spectrum += np.take(columns[x + s - 1] - columns[x - 1], u, 0)
            spectrum *= turn
        yield spectrum


def _fourier(b: Block, scales: Sequence[int], iy, ix) -> dict[int, dict[str, np.ndarray]]:
    out = {s: {o: np.full(len(iy), np.nan) for o in OUTPUTS["fourier"]} for s in scales}
    if not len(iy) or not b.known.any():
        return out
    # Less a common level, which no window's result depends on, sums stay small.
    cells = np.where(b.known, b.g - b.g[b.known].mean(), 0.0)
    order = np.lexsort((iy, ix))
    for s in scales:
        r, (u, v, ring) = s // 2, _ring_matrix(s)
        for y0 in range(int(iy.min()), int(iy.max()) + 1, STRIP):
            x0, x1, y1 = int(ix.min()), int(ix.max()) + 1, min(y0 + STRIP, int(iy.max()) + 1)
            part = np.s_[y0 - r:y1 + r, x0 - r:x1 + r]
            known = b.known[part]
            gaps = not known.all()
            spectra = _sliding_spectra(cells[part], s, x1 - x0, u, v)
            masks = _sliding_spectra(known.astype(float), s, x1 - x0, u, v) if gaps else None
            mine = order[(iy[order] >= y0) & (iy[order] < y1)]
            cut = np.searchsorted(ix[mine], np.arange(x0, x1 + 1))
            for x, spectrum in enumerate(spectra):
                mask = next(masks) if gaps else None
                here = mine[cut[x]:cut[x + 1]]
                at = iy[here] - y0
                own = spectrum.take(at, 1)
                if gaps:
                    flat = mask.take(at, 1)
                    count = np.rint(flat[0].real)
                    flat *= own[0].real / np.maximum(count, 1)
                    own -= flat
                    seen = count > 0
                else:
                    seen = np.ones(len(here), bool)
                squares = own.view(float)
                squares *= squares
                power = squares[:, ::2] + squares[:, 1::2]
                profile = ring @ np.log1p(power, out=power)
                out[s]["mean"][here] = np.where(seen, profile.mean(0), np.nan)
                out[s]["variance"][here] = np.where(seen, profile.var(0), np.nan)
    return out


def _sfs(b: Block, scales: Sequence[int], iy, ix) -> dict[int, dict[str, np.ndarray]]:
    g8 = b.g8
    centre = g8[iy, ix]
    radii = [s // 2 for s in scales]
    rmax = max(radii)
    steps = {r: np.zeros((SFS_DIRECTIONS, len(iy))) for r in radii}
    devs = {r: np.zeros((SFS_DIRECTIONS, len(iy))) for r in radii}
    cells, here = g8.ravel(), iy * b.n + ix
    for d in range(SFS_DIRECTIONS):
        th = np.pi * d / SFS_DIRECTIONS
        for sign in (1, -1):
            # Only the lines that still grow are followed.
            alive = np.flatnonzero(~np.isnan(centre))
            k = 0
            while True:
                k += 1
                dx = int(np.rint(sign * k * np.cos(th)))
                dy = -int(np.rint(sign * k * np.sin(th)))
                reach = max(abs(dx), abs(dy))
                if reach > rmax or not len(alive):
                    break
                diff = np.abs(cells[here[alive] + (dy * b.n + dx)] - centre[alive])
                grows = diff < SFS_THRESHOLD
                alive, diff = alive[grows], diff[grows]
                for r in radii:
                    if reach <= r:
                        steps[r][d, alive] += 1
                        devs[r][d, alive] += diff
    out = {}
    for s, r in zip(scales, radii):
        ln = np.ascontiguousarray(steps[r].T) + 1
        dev = np.ascontiguousarray(devs[r].T) / np.maximum(ln - 1, 1)
        half = SFS_DIRECTIONS // 2
        pair_max = np.maximum(ln[:, :half], ln[:, half:])
        pair_min = np.minimum(ln[:, :half], ln[:, half:])
        stats = {"max_line_length": ln.max(1), "min_line_length": ln.min(1),
                 "mean": ln.mean(1), "w_mean": (ln / (1.0 + dev)).mean(1), "std": ln.std(1),
                 "max_ratio_of_orthogonal_angles": (pair_max / pair_min).max(1)}
        out[s] = {k: np.where(np.isnan(centre), np.nan, v) for k, v in stats.items()}
    return out


def _orb(b: Block, scales: Sequence[int], iy, ix) -> dict[int, dict[str, np.ndarray]]:
    g8 = b.g8
    with np.errstate(invalid="ignore"):
        ring = np.stack([_shift(g8, dx, dy) for dx, dy in FAST_CIRCLE])
        brighter = ring > g8 + FAST_THRESHOLD
        darker = ring < g8 - FAST_THRESHOLD
    n = len(FAST_CIRCLE)
    corner = np.zeros(g8.shape, bool)
    for flags in (brighter, darker):
        for start in range(n):
            run = np.ones(g8.shape, bool)
            for j in range(FAST_ARC):
                run &= flags[(start + j) % n]
            corner |= run
    corner &= ~np.isnan(ring).any(0) & b.known
    gx = (_shift(g8, 1, 0) - _shift(g8, -1, 0)) / 2.0
    gy = (_shift(g8, 0, 1) - _shift(g8, 0, -1)) / 2.0
    sxx = _window_sum(np.nan_to_num(gx * gx), 1)
    syy = _window_sum(np.nan_to_num(gy * gy), 1)
    sxy = _window_sum(np.nan_to_num(gx * gy), 1)
    harris = sxx * syy - sxy * sxy - HARRIS_K * (sxx + syy) ** 2
    score = np.where(corner, harris, -np.inf)
    best = _window_max(score, 1)
    kept = corner & (score >= best)
    smap = np.where(kept, harris, 0.0)
    valid = b.present & b.known
    smap = np.where(valid, smap, 0.0)
    w = valid.astype(float)
    out = {}
    for s in scales:
        r = s // 2
        cnt = _window_sum(w, r)[iy, ix]
        p = [_window_sum(smap ** k * w, r)[iy, ix] / np.maximum(cnt, 1) for k in (1, 2, 3, 4)]
        mu = p[0]
        var = p[1] - mu ** 2
        m3 = p[2] - 3 * mu * p[1] + 2 * mu ** 3
        m4 = p[3] - 4 * mu * p[2] + 6 * mu ** 2 * p[1] - 3 * mu ** 4
        mx = _window_max(np.where(valid, smap, -np.inf), r)[iy, ix]
        with np.errstate(invalid="ignore", divide="ignore"):
            pos = np.where(var > 1e-12 * np.maximum(1.0, mu ** 2), var, np.nan)
            stats = {"max": mx, "mean": mu, "variance": np.maximum(var, 0.0),
                     "skew": m3 / pos ** 1.5, "kurtosis": m4 / pos ** 2 - 3.0}
        out[s] = {k: np.where(cnt > 0, v, np.nan) for k, v in stats.items()}
    return out


def _frame_sum(a: np.ndarray, x: tuple[int, int], y: tuple[int, int]) -> np.ndarray:
    """Sum of ``a`` over the cells at offsets ``x`` and ``y`` (first, last) from each cell."""
    rows = sum(_shift(a, k, 0, 0.0) for k in range(x[0], x[1] + 1))
    return sum(_shift(rows, 0, k, 0.0) for k in range(y[0], y[1] + 1))


def _counted(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(1 or 0, value or 0) of each cell, for cells that are known or NaN."""
    known = ~np.isnan(a)
    return known.astype(float), np.where(known, a, 0.0)


def _level(values: np.ndarray, scales: Sequence[int], iy, ix) -> dict[int, dict[str, np.ndarray]]:
    known, v = _counted(values)
    out = {}
    for s in scales:
        n, total, squares = (_window_sum(a, s // 2)[iy, ix] for a in (known, v, v * v))
        n = np.where(n > 0, n, np.nan)
        out[s] = {"mean": total / n, "variance": np.maximum(squares / n - (total / n) ** 2, 0.0)}
    return out


def _lac(b: Block, scales: Sequence[int], iy, ix) -> dict[int, dict[str, np.ndarray]]:
    corners = np.stack([b.g8, _shift(b.g8, 1, 0), _shift(b.g8, 0, 1), _shift(b.g8, 1, 1)])
    known, m = _counted(corners.max(0) - corners.min(0) + 1)
    out = {}
    for s in scales:
        frame = (-(s // 2), s // 2 - 1)
        n, total, squares = (_frame_sum(a, frame, frame)[iy, ix] for a in (known, m, m * m))
        out[s] = {"lac": n * squares / np.where(n > 0, total, np.nan) ** 2}
    return out


def _pantex(b: Block, scales: Sequence[int], iy, ix) -> dict[int, dict[str, np.ndarray]]:
    least = {s: np.full(len(iy), np.inf) for s in scales}
    for dx, dy in FO.PANTEX_VECTORS:
        known, d = _counted(b.g8 - _shift(b.g8, dx, dy))
        for s in scales:
            r = s // 2
            x, y = ((-r - min(v, 0), r - max(v, 0)) for v in (dx, dy))
            n = _frame_sum(known, x, y)[iy, ix]
            contrast = _frame_sum(d * d, x, y)[iy, ix] / np.maximum(n, 1)
            least[s] = np.where(n > 0, np.minimum(least[s], contrast), least[s])
    return {s: {"min": np.where(np.isfinite(v), v, np.nan)} for s, v in least.items()}


def _hog(b: Block, scales: Sequence[int], iy, ix) -> dict[int, dict[str, np.ndarray]]:
    gx, gy = _shift(b.g, 1, 0) - _shift(b.g, -1, 0), _shift(b.g, 0, -1) - _shift(b.g, 0, 1)
    known, size = _counted(np.sqrt(gx * gx + gy * gy))
    angle = np.degrees(np.arctan2(gy, gx))
    angle = np.where(angle < 0, angle + 180.0, angle)
    place = np.minimum(np.floor(np.nan_to_num(angle) / (180.0 / FO.HOG_BINS)), FO.HOG_BINS - 1)
    out = {}
    for s in scales:
        bins = np.stack([_window_sum(np.where(place == k, size, 0.0), s // 2)[iy, ix] for k in range(FO.HOG_BINS)], 1)
        norm = np.sqrt((bins ** 2).sum(1, keepdims=True))
        seen = _window_sum(known, s // 2)[iy, ix] > 0
        out[s] = {k: np.where(seen, v, np.nan) for k, v in _moments(bins / np.where(norm > 0, norm, 1.0)).items()}
    return out


def _lbpm(b: Block, scales: Sequence[int], iy, ix) -> dict[int, dict[str, np.ndarray]]:
    ring = np.stack([_shift(b.g, dx, dy) for dx, dy in FO.RING])
    with np.errstate(invalid="ignore"):
        bits = (ring >= b.g).astype(int)
    changes = (bits != np.roll(bits, 1, 0)).sum(0)
    code = np.where(changes <= 2, bits.sum(0), FO.LBP_CODES - 1)
    known = b.known & ~np.isnan(ring).any(0)
    out = {}
    for s in scales:
        counts = np.stack([_window_sum((known & (code == k)).astype(float), s // 2)[iy, ix] for k in range(FO.LBP_CODES)], 1)
        n = counts.sum(1, keepdims=True)
        share = counts / np.where(n > 0, n, np.nan)
        codes = np.arange(FO.LBP_CODES)
        mean = share @ codes
        away = codes - mean[:, None]
        m2, m3, m4 = ((share * away ** p).sum(1) for p in (2, 3, 4))
        pos = np.where(m2 > 1e-12, m2, np.nan)
        out[s] = {"max": share.max(1), "mean": mean, "variance": m2, "skew": m3 / pos ** 1.5, "kurtosis": m4 / pos ** 2 - 3.0}
    return out


KERNELS = {"gabor": _gabor, "fourier": _fourier, "sfs": _sfs, "orb": _orb,
           "mean": lambda b, *more: _level(b.g, *more), "ndvi": lambda b, *more: _level(b.nd, *more),
           "lac": _lac, "pantex": _pantex, "hog": _hog, "lbpm": _lbpm}


def _compute(pdf: pd.DataFrame, families: dict[str, Sequence[int]], block: int, halo: int):
    b = Block(pdf, block, halo)
    iy, ix = b.interior()
    xs = (ix + b.ox).astype("int32")
    ys = (iy + b.oy).astype("int32")
    zone, period = pdf["zone"].iloc[0], int(pdf["period"].iloc[0])
    for fam, scales in families.items():
        res = KERNELS[fam](b, scales, iy, ix)
        for s in scales:
            yield fam, s, zone, period, xs, ys, res[s]


def _grouped(mosaic: DataFrame, families: dict[str, Sequence[int]], block: int) -> tuple:
    unknown = [f for f in families if f not in KERNELS]
    if unknown:
        raise ValueError(f"not a block texture family: {unknown}")
    halo = halo_for(families)
    keys = [*LAYER, "bx", "by"]
    # A stated number of partitions is kept: Spark would merge them by their bytes, but blocks cost time, not space.
    tasks = int(mosaic.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return block_copies(mosaic, block, halo).repartition(tasks, *keys).groupBy(*keys), halo


def block_features(mosaic: DataFrame, family: str, scales: Sequence[int],
                   block: int = DEFAULT_BLOCK) -> DataFrame:
    """One family in wide form: one row per pixel and scale, a column per output."""
    grouped, halo = _grouped(mosaic, {family: scales}, block)
    outputs = OUTPUTS[family]

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        frames = []
        for _, s, zone, period, xs, ys, res in _compute(pdf, {family: scales}, block, halo):
            frames.append(pd.DataFrame({"zone": zone, "period": np.int32(period), "x": xs, "y": ys,
                                        "scale": np.int32(s),
                                        **{o: np.asarray(res[o], float) for o in outputs}}))
        return pd.concat(frames) if frames else pd.DataFrame(columns=wide_schema(family).names)

    return grouped.applyInPandas(kernel, wide_schema(family))


def texture_vectors(mosaic: DataFrame, families: dict[str, Sequence[int]], block: int = DEFAULT_BLOCK) -> DataFrame:
    """Several families from one shuffle of the pixels: one row per pixel and family.

    ``values`` holds the family's outputs by window size, then by output, in
    the order of :func:`layer_labels`.
    """
    grouped, halo = _grouped(mosaic, families, block)

    def kernel(table: pa.Table) -> pa.Table:
        results: dict[str, list[np.ndarray]] = {f: [] for f in families}
        for fam, _, zone, period, xs, ys, res in _compute(table.to_pandas(), families, block, halo):
            results[fam] += [np.asarray(res[o], float) for o in OUTPUTS[fam]]
        n = len(xs)
        parts = []
        for fam, layers in results.items():
            flat = np.stack(layers, 1).ravel()
            starts = pa.array(np.arange(0, len(flat) + 1, len(layers), dtype=np.int32))
            values = pa.ListArray.from_arrays(starts, pa.array(flat, mask=np.isnan(flat)))
            parts.append(pa.table({"zone": pa.repeat(zone, n), "period": pa.repeat(np.int32(period), n), "x": xs, "y": ys,
                                   "feature": pa.repeat(fam, n), "values": values}))
        return pa.concat_tables(parts)

    return grouped.applyInArrow(kernel, "zone string, period int, x int, y int, feature string, values array<double>")


def layer_labels(vectors: DataFrame, families: dict[str, Sequence[int]]) -> DataFrame:
    """The vectors of :func:`texture_vectors` as one row per layer, with its scale and output."""
    labels = F.create_map(*[c for f, scales in families.items() for c in (F.lit(f), F.array(*[
        F.struct(F.lit(s).alias("scale"), F.lit(o).alias("output")) for s in scales for o in OUTPUTS[f]]))])
    layers = F.zip_with(F.element_at(labels, F.col("feature")), "values", lambda label, v: F.struct(
        label["scale"].alias("scale"), label["output"].alias("output"), v.alias("value")))
    return vectors.select("zone", "period", "x", "y", "feature", F.inline(layers))


def block_features_long(mosaic: DataFrame, families: dict[str, Sequence[int]],
                        block: int = DEFAULT_BLOCK) -> DataFrame:
    """Several families in long form from one shuffle: one row per pixel, family, scale, output."""
    return layer_labels(texture_vectors(mosaic, families, block), families)

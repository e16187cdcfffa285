"""Gradient-boosted trees on dense features, and isotonic calibration, in numpy.

Training takes a bounded sample that fits on one machine.  A fitted model is
a few flat arrays (feature, threshold and leaf value per node of equally
deep trees), so scoring is a handful of array steps per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Trees of one depth in heap order: node k has the children 2k + 1 and 2k + 2."""
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row."""
        out = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - inner]
        return out


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: dict[int, int] | None = None, trees: int = 80,
              depth: int = 3, rate: float = 0.15, bins: int = 48, least: int = 20, l2: float = 2.0) -> Trees:
    """Fit boosted trees for a 0/1 target with logistic loss.

    ``monotone`` maps a feature to +1 (the score may only rise with it) or -1
    (only fall): splits that break this are not taken, and later splits stay
    on their side of the split's middle value.
    """
    if not len(y):
        return Trees(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 0.0)
    monotone = monotone or {}
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], 1)
    share = np.clip(y.mean(), 1e-4, 1 - 1e-4)
    base = float(np.log(share / (1 - share)))
    raw, inner = np.full(len(y), base), (1 << depth) - 1
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-raw))
        grad, hess = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        bound = {0: (-np.inf, np.inf)}
        node = np.zeros(len(y), np.int64)
        for k in range(inner):
            lo, hi = bound[k]
            rows = np.flatnonzero(node == k)
            best = _best_split(binned[rows], grad[rows], hess[rows], edges, monotone, least, l2, lo, hi)
            bound[2 * k + 1] = bound[2 * k + 2] = (lo, hi)
            if best:
                _, f, b, middle = best
                feature[k], threshold[k] = f, edges[f][b]
                if monotone.get(f):
                    low, high = (lo, middle), (middle, hi)
                    bound[2 * k + 1], bound[2 * k + 2] = (low, high) if monotone[f] > 0 else (high, low)
                node[rows] = 2 * k + 1 + (binned[rows, f] > b)
            else:
                node[rows] = 2 * k + 1
        g = np.bincount(node - inner, grad, inner + 1)
        h = np.bincount(node - inner, hess, inner + 1)
        limits = np.array([bound[k] for k in range(inner, 2 * inner + 1)])
        leaf = rate * np.clip(g / (h + l2), limits[:, 0], limits[:, 1])
        raw += leaf[node - inner]
        features.append(feature), thresholds.append(threshold), leaves.append(leaf)
    return Trees(np.array(features), np.array(thresholds), np.array(leaves), base)


def _best_split(binned, grad, hess, edges, monotone, least, l2, lo, hi):
    """Gain, feature, bin and middle value of the best split, or None."""
    best, total_g, total_h = None, grad.sum(), hess.sum()
    whole = total_g ** 2 / (total_h + l2)
    for f, edge in enumerate(edges):
        if len(binned) < 2 * least or not len(edge):
            continue
        n = len(edge) + 1
        g = np.cumsum(np.bincount(binned[:, f], grad, n))[:-1]
        h = np.cumsum(np.bincount(binned[:, f], hess, n))[:-1]
        count = np.cumsum(np.bincount(binned[:, f], minlength=n))[:-1]
        left = np.clip(g / (h + l2), lo, hi)
        right = np.clip((total_g - g) / (total_h - h + l2), lo, hi)
        gain = g ** 2 / (h + l2) + (total_g - g) ** 2 / (total_h - h + l2) - whole
        bad = (count < least) | (len(binned) - count < least) | ((right - left) * monotone.get(f, 0) < 0)
        gain[bad] = -1
        b = int(np.argmax(gain))
        if gain[b] > (best[0] if best else 1e-6):
            best = (gain[b], f, b, (left[b] + right[b]) / 2)
    return best


@dataclass
class Isotonic:
    """A rising step curve from raw scores to probabilities, linear between its points."""
    x: np.ndarray
    y: np.ndarray

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return np.interp(raw, self.x, self.y)


def fit_isotonic(raw: np.ndarray, y: np.ndarray) -> Isotonic:
    """Rising curve closest to the 0/1 targets in squares (pool adjacent violators).

    Each pooled share is drawn towards the overall share by one row, so that no score is exactly 0 or 1.
    """
    order = np.argsort(raw, kind="stable")
    pools: list[list[float]] = []
    for r, t in zip(raw[order], y[order]):
        pools.append([float(t), 1.0, float(r), float(r)])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            s, n, _, z = pools.pop()
            pools[-1] = [pools[-1][0] + s, pools[-1][1] + n, pools[-1][2], z]
    if not pools:
        return Isotonic(np.zeros(1), np.full(1, 0.5))
    mean = float(np.mean(y))
    share = [(s + mean) / (n + 1) for s, n, _, _ in pools]
    share = np.maximum.accumulate(share)
    return Isotonic(np.array([v for p in pools for v in p[2:]]), np.repeat(share, 2))

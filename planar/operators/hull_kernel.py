"""Exact convex hull of a small in-memory point set (Andrew's monotone chain).

Used inside Spark tasks on the candidates that survive the distributed
prefilter.  Turns are decided exactly on the stored doubles: a floating-point
cross product decides when it is clearly away from zero, and exact rational
arithmetic decides the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

_EPS = 2.0 ** -50


def orientation(ax: float, ay: float, bx: float, by: float, cx: float, cy: float) -> int:
    """Sign of the cross product (b - a) x (c - a): 1 left turn, -1 right turn, 0 collinear."""
    return turn(ax, ay, bx, by, ax, ay, cx, cy)


def turn(ax: float, ay: float, bx: float, by: float, cx: float, cy: float, dx: float, dy: float) -> int:
    """Sign of the cross product (b - a) x (d - c)."""
    l = (bx - ax) * (dy - cy)
    r = (by - ay) * (dx - cx)
    det = l - r
    bound = 2 * _EPS * (abs(l) + abs(r))
    if det > bound:
        return 1
    if -det > bound:
        return -1
    ax, ay, bx, by, cx, cy, dx, dy = map(Fraction, (ax, ay, bx, by, cx, cy, dx, dy))
    exact = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
    return (exact > 0) - (exact < 0)


def within_of_line(*columns: np.ndarray) -> np.ndarray:
    """Whether each point is within delta of the line through a and b, for columns ``ax, ay, bx, by, x, y, delta``.

    Where a and b are one, so is the line: such rows are true.
    """
    ax, ay, bx, by, x, y, delta = columns
    dx, dy = bx - ax, by - ay
    l, r = dx * (y - ay), dy * (x - ax)
    cross, error = np.abs(l - r), 4 * _EPS * (np.abs(l) + np.abs(r))
    limit = delta * np.hypot(dx, dy)
    slack = error + 16 * _EPS * limit
    within = cross < limit
    for i in np.flatnonzero(~(np.abs(cross - limit) > slack)):
        ax, ay, bx, by, x, y, delta = (Fraction(float(c[i])) for c in columns)
        dx, dy = bx - ax, by - ay
        within[i] = (dx * (y - ay) - dy * (x - ax)) ** 2 <= delta**2 * (dx**2 + dy**2)
    return within


def unique_points(xs: np.ndarray, ys: np.ndarray) -> list[tuple[float, float]]:
    """Distinct points sorted by x, then y (with -0.0 folded into 0.0)."""
    if len(xs) == 0:
        return []
    xs = np.asarray(xs, dtype=float) + 0.0
    ys = np.asarray(ys, dtype=float) + 0.0
    order = np.lexsort((ys, xs))
    xs, ys = xs[order], ys[order]
    keep = np.ones(len(xs), dtype=bool)
    keep[1:] = (xs[1:] != xs[:-1]) | (ys[1:] != ys[:-1])
    return list(zip(xs[keep].tolist(), ys[keep].tolist()))


def hull_ccw(points: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """True corners counter-clockwise, starting at the least (x, y); input sorted and distinct."""
    if len(points) <= 2:
        return list(points)
    lower: list[tuple[float, float]] = []
    for p in points:
        while len(lower) >= 2 and orientation(*lower[-2], *lower[-1], *p) <= 0:
            lower.pop()
        lower.append(p)
    upper: list[tuple[float, float]] = []
    for p in reversed(points):
        while len(upper) >= 2 and orientation(*upper[-2], *upper[-1], *p) <= 0:
            upper.pop()
        upper.append(p)
    ring = lower[:-1] + upper[:-1]
    return ring if len(ring) > 1 else lower[:1]


def opposite_pairs(ring: list[tuple[float, float]]) -> Iterator[tuple[tuple[float, float], tuple[float, float]]]:
    """Corner pairs that two parallel lines can touch, from a counter-clockwise ring.

    Walks the edges, while the corner farthest from the edge walks ahead of them.
    """
    n, j = len(ring), 1
    for i in range(n if n > 1 else 0):
        start, end = ring[i], ring[(i + 1) % n]
        yield start, ring[j]
        while (side := turn(*start, *end, *ring[j], *ring[(j + 1) % n])) > 0:
            j = (j + 1) % n
            yield start, ring[j]
        yield end, ring[j]
        if side == 0:
            yield start, ring[(j + 1) % n]
            yield end, ring[(j + 1) % n]


def hull_clockwise(xs, ys) -> list[tuple[float, float]]:
    """True corners clockwise from the lowest (least y, then least x) corner."""
    ccw = hull_ccw(unique_points(xs, ys))
    if len(ccw) <= 1:
        return ccw
    start = min(range(len(ccw)), key=lambda i: (ccw[i][1], ccw[i][0]))
    rotated = ccw[start:] + ccw[:start]
    return [rotated[0]] + rotated[1:][::-1]


def on_boundary(hull: list[tuple[float, float]], px: float, py: float) -> bool:
    """Whether a point lies on the closed boundary of a hull given as its ring of corners."""
    n = len(hull)
    if n == 0:
        return False
    if n == 1:
        return hull[0] == (px, py)
    edges = [(hull[i], hull[(i + 1) % n]) for i in range(n if n > 2 else 1)]
    for (ax, ay), (bx, by) in edges:
        if min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
            if orientation(ax, ay, bx, by, px, py) == 0:
                return True
    return False

"""Sums of distances from points to groups of points, every pair counted but few visited.

Seen from afar, a box of points acts like a few weighted places in it: the distance to a far point is
so smooth across the box that it can be interpolated between Chebyshev places. That gives the sums of
one point to seven digits or more, and means over many points to nine or more (``DIGITS``). The weights of those places are sums over the points, one column per group. So a tree of
boxes answers for most pairs at once, and only points of boxes near each other are compared one by one.
The work grows with the number of points times its logarithm, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

#: Points of the smallest boxes. Fewer would leave more boxes to see from afar, more would leave more pairs to visit.
LEAF_POINTS = 512
#: Two boxes are far apart if their half diagonals add up to at most this share of the way between their centres.
FAR = 0.6
#: Accuracy of the interpolation, as a natural logarithm. A cube gets 8 places on each axis.
DIGITS = 13.0
#: Distances held at a time; so few stay in a processor's cache.
HELD = 1 << 15


def _merged(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of a table, and which of them each of its columns is.

    Labellings of the same points mostly agree within a box, so its columns are few.
    """
    seen: dict[bytes, int] = {}
    which = np.array([seen.setdefault(column.tobytes(), len(seen)) for column in np.ascontiguousarray(table.T)], int)
    return table[:, np.unique(which, return_index=True)[1]], which


@dataclass
class Masses:
    """Weighted places: ``weights`` has a row per place and a column for each of the groups ``columns``."""

    at: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @cached_property
    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        return _merged(self.weights)


@dataclass
class Box:
    """A tight box of points, with what they amount to from afar.

    ``places`` are its Chebyshev places by axis, if they are fewer than what they stand for. A smallest
    box has its ``points`` and their ``rows``.
    """

    lo: np.ndarray
    hi: np.ndarray
    seen: Masses
    places: list[np.ndarray] | None = None
    points: Masses | None = None
    rows: np.ndarray | None = None
    inner: list[Box] = field(default_factory=list)


def is_far(lo_a: np.ndarray, hi_a: np.ndarray, lo_b: np.ndarray, hi_b: np.ndarray) -> bool:
    apart = np.linalg.norm((lo_a + hi_a - lo_b - hi_b) / 2)
    return bool(np.linalg.norm(hi_a - lo_a) + np.linalg.norm(hi_b - lo_b) <= 2 * FAR * apart)


def _axis_places(lo: np.ndarray, hi: np.ndarray) -> list[np.ndarray]:
    """Chebyshev places on each axis of a box, its ends included; fewer on its short axes."""
    size, places = hi - lo, []
    for start, end, length in zip(lo, hi, size):
        if length == 0:
            places.append(np.array([start]))
            continue
        n = 1 + int(np.ceil(DIGITS / np.log(4 * np.linalg.norm(size) / length) - 0.1))
        axis = start + length * (1 - np.cos(np.pi * np.arange(n) / (n - 1))) / 2
        axis[-1] = end
        places.append(axis)
    return places


def _grid(places: list[np.ndarray]) -> np.ndarray:
    return np.stack(np.meshgrid(*places, indexing="ij"), axis=-1).reshape(-1, len(places))


def _shares(places: list[np.ndarray], at: np.ndarray) -> np.ndarray:
    """How much each place of the grid counts at each point: barycentric interpolation, axis by axis."""
    shares = np.ones((len(at), 1))
    for i, axis in enumerate(places):
        sign = (-1.0) ** np.arange(len(axis))
        sign[[0, -1]] /= 2
        gap = at[:, i, None] - axis
        hit = gap == 0
        part = sign / np.where(hit, 1, gap)
        part[hit.any(axis=1)] = 0
        part[hit] = 1
        part /= part.sum(axis=1, keepdims=True)
        shares = (shares[:, :, None] * part[:, None, :]).reshape(len(at), -1)
    return shares


def _united(parts: list[Masses]) -> Masses:
    columns = np.unique(np.concatenate([p.columns for p in parts]))
    weights = np.zeros((sum(len(p.at) for p in parts), len(columns)))
    start = 0
    for p in parts:
        weights[start : start + len(p.at), np.searchsorted(columns, p.columns)] = p.weights
        start += len(p.at)
    return Masses(np.concatenate([p.at for p in parts]), columns, weights)


def _from_afar(lo: np.ndarray, hi: np.ndarray, masses: Masses) -> tuple[Masses, list[np.ndarray] | None]:
    """The same masses moved to the Chebyshev places of their box, and those, if they are fewer."""
    places = _axis_places(lo, hi)
    if np.prod([float(len(p)) for p in places]) >= len(masses.at):
        return masses, None
    different, which = masses.merged
    return Masses(_grid(places), masses.columns, (_shares(places, masses.at).T @ different)[:, which]), places


def _as_masses(at: np.ndarray, groups: np.ndarray, count: np.ndarray) -> Masses:
    """Points that each belong to one group per column of ``groups``."""
    columns, place = np.unique(groups, return_inverse=True)
    weights = np.zeros((len(at), len(columns)))
    weights[np.arange(len(at))[:, None], place.reshape(groups.shape)] = count[:, None]
    return Masses(at, columns, weights)


def grow(at: np.ndarray, groups: np.ndarray, count: np.ndarray, rows: np.ndarray | None = None) -> Box:
    """Halve the points across the longest side of their box until ``LEAF_POINTS`` are left at most."""
    rows = np.arange(len(at)) if rows is None else rows
    mine = at[rows]
    lo, hi = mine.min(axis=0), mine.max(axis=0)
    if len(rows) <= LEAF_POINTS:
        points = _as_masses(mine, groups[rows], count[rows])
        return Box(lo, hi, *_from_afar(lo, hi, points), points, rows)
    order = np.argpartition(mine[:, (hi - lo).argmax()], len(rows) // 2)
    inner = [grow(at, groups, count, rows[half]) for half in np.split(order, [len(rows) // 2])]
    return Box(lo, hi, *_from_afar(lo, hi, _united([b.seen for b in inner])), inner=inner)


def _add_sums(sums: np.ndarray, at: np.ndarray, masses: Masses) -> None:
    """Add to ``sums`` (a row per place of ``at``, a column per group) the distances to some masses."""
    middle = at.mean(axis=0)
    a, b = at - middle, masses.at - middle
    a_squares, b_squares = (a * a).sum(axis=1), (b * b).sum(axis=1)
    left = np.column_stack([a, a_squares, np.ones(len(a))])
    right = np.vstack([-2 * b.T, np.ones(len(b)), b_squares])
    # The product cancels digits where points almost meet, so those distances are taken from the differences.
    too_close = (a_squares.max() + b_squares.max()) * 1e-5
    different, which = masses.merged
    step = max(1, HELD // len(b))
    for start in range(0, len(a), step):
        squares = left[start : start + step] @ right
        if squares.min() <= too_close:
            i, j = np.nonzero(squares <= too_close)
            squares[i, j] = ((at[start + i] - masses.at[j]) ** 2).sum(axis=1)
        sums[start : start + step, masses.columns] += (np.sqrt(squares, out=squares) @ different)[:, which]


class FarField:
    """Sums of distances to far masses anywhere in a box, from those at its Chebyshev places."""

    def __init__(self, places: list[np.ndarray], masses: list[Masses], n_groups: int):
        self.places = places
        grid = _grid(places)
        sums = np.zeros((len(grid), n_groups))
        for m in masses:
            _add_sums(sums, grid, m)
        self.sums, self.which = _merged(sums)

    def at(self, points: np.ndarray) -> np.ndarray:
        return (_shares(self.places, points) @ self.sums)[:, self.which]


def distance_sums(box: Box, sources: list[Box], n_groups: int, fields: tuple[FarField, ...] = ()) -> Iterator[tuple[Box, np.ndarray]]:
    """The smallest boxes inside ``box``, each with the sums of distances from its points to every group of the sources."""
    far, near, left = [], [], list(sources)
    while left:
        source = left.pop()
        if is_far(source.lo, source.hi, box.lo, box.hi):
            far.append(source)
        elif source.inner and (not box.inner or np.linalg.norm(source.hi - source.lo) >= np.linalg.norm(box.hi - box.lo)):
            left.extend(source.inner)
        else:
            near.append(source)
    if far and box.places:
        fields, far = (*fields, FarField(box.places, [source.seen for source in far], n_groups)), []
    if box.inner:
        for inner in box.inner:
            yield from distance_sums(inner, near + far, n_groups, fields)
        return
    points, sums = box.points.at, np.zeros((len(box.points.at), n_groups))
    for f in fields:
        sums += f.at(points)
    for masses in [source.seen for source in far] + [source.points or source.seen for source in near]:
        _add_sums(sums, points, masses)
    yield box, sums


def seen_from(box: Box, lo: np.ndarray, hi: np.ndarray) -> Iterator[Masses]:
    """What points anywhere between ``lo`` and ``hi`` need to know of a box: near parts in detail, far ones in few places."""
    middle = (box.lo + box.hi) / 2
    gap = np.linalg.norm(np.maximum(0, np.maximum(lo - middle, middle - hi)))
    if np.linalg.norm(box.hi - box.lo) <= 2 * FAR * gap:
        yield box.seen
    elif box.inner:
        for inner in box.inner:
            yield from seen_from(inner, lo, hi)
    else:
        yield box.points


def alone(masses: Masses) -> Box:
    """Masses whose points are not at hand, as a box."""
    return Box(masses.at.min(axis=0), masses.at.max(axis=0), masses)

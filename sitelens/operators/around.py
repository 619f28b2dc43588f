"""What lies around many places at once: sums over the sites within a radius, and nearest distances.

NumPy code for one block of places and sites.  Both are cut into leaves, small
groups of neighbours with a centre and a reach.  A leaf of sites that lies within
the radius of a whole leaf of places, or of none of it, is settled in one step; so is
a single site.  Only sites near the edge of the radius are compared with every place.
Most leaves of sites are settled before, for an area of several leaves of places at once.

Distances are chords, straight lines through the sphere, which grow with the distance
along the surface and keep the triangle inequality.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import copy

import numpy as np

from sitelens.functions.geo import EARTH_RADIUS_KM

DIAMETER_KM = 2 * EARTH_RADIUS_KM
SLACK_KM = 1e-6  # more than the error of any chord
SITES_PER_LEAF = 32
LEAST_PLACES, MOST_PLACES, PLACE_LEAVES = 16, 128, 64  # each leaf of places has a fixed cost, so large blocks get larger leaves
LEAVES_PER_AREA = 16
POINTS_PER_LOOK = 64
MANY_PLACES = 1000  # with fewer, cutting the sites into leaves takes longer than looking at each


def sphere_points(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Cartesian coordinates (km) of points given in degrees, one row each."""
    phi, lam = np.radians(lat), np.radians(lon)
    return EARTH_RADIUS_KM * np.column_stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)])


def chord_limit(km: float) -> float:
    """Chords below this have a surface distance that is at most ``km`` when rounded to 2 places."""
    beyond = (math.floor(km * 100 + 1e-6) + 0.5) / 100 - 5e-10  # distances are rounded from 9 places
    return math.inf if beyond >= math.pi * EARTH_RADIUS_KM else DIAMETER_KM * math.sin(beyond / DIAMETER_KM)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of every point of ``a`` to every point of ``b``."""
    return np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b) - 2 * (a @ b.T)


class Leaves:
    """Points in an order (``order``) that puts neighbours together, cut into leaves of at most ``size``."""

    def __init__(self, points: np.ndarray, size: int):
        parts, uncut = [], [np.arange(len(points))]
        while uncut:
            part = uncut.pop()
            if len(part) <= size:
                parts.append(part)
                continue
            own = points[part]
            half = len(part) // 2
            order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], half)
            uncut += [part[order[:half]], part[order[half:]]]
        self.order = np.concatenate(parts)
        self.points = points[self.order]
        self.sizes = np.array([len(p) for p in parts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.centres = np.add.reduceat(self.points, self.starts) / self.sizes[:, None]
        self.reach = np.maximum.reduceat(_lengths(self.points - np.repeat(self.centres, self.sizes, axis=0)), self.starts)

    def __iter__(self) -> Iterator[tuple[slice, np.ndarray, float]]:
        """Of each leaf the range of its points, its centre and its reach."""
        for start, size, centre, reach in zip(self.starts, self.sizes, self.centres, self.reach):
            yield slice(start, start + size), centre, reach

    def areas(self) -> Iterator[tuple[list[tuple[slice, np.ndarray, float]], np.ndarray, float]]:
        """Successive leaves, which are neighbours, with the centre and the reach of them all."""
        leaves = list(self)
        for i in range(0, len(leaves), LEAVES_PER_AREA):
            some = leaves[i:i + LEAVES_PER_AREA]
            points = self.points[some[0][0].start:some[-1][0].stop]
            centre = points.mean(axis=0)
            yield some, centre, _lengths(points - centre).max()

    def only(self, chosen: np.ndarray) -> tuple[Leaves, np.ndarray]:
        """The chosen leaves, and the places of their points among all."""
        rows = np.flatnonzero(np.repeat(chosen, self.sizes))
        some = copy(self)
        some.order, some.points = self.order[rows], self.points[rows]
        some.sizes, some.centres, some.reach = self.sizes[chosen], self.centres[chosen], self.reach[chosen]
        some.starts = np.cumsum(some.sizes) - some.sizes
        return some, rows


def place_leaves(points: np.ndarray) -> Leaves:
    return Leaves(points, min(MOST_PLACES, max(LEAST_PLACES, len(points) // PLACE_LEAVES)))


def site_leaves(points: np.ndarray, places: Leaves) -> Leaves:
    return Leaves(points, SITES_PER_LEAF if len(places.points) >= MANY_PLACES else len(points))


def _covered(sites: Leaves, centre: np.ndarray, reach: float, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Leaves of sites within ``limit`` of everything in ``reach`` of ``centre``, and those of which that is open."""
    d = _lengths(sites.centres - centre)
    whole = d + sites.reach + reach < limit - SLACK_KM
    return whole, ~whole & (d - sites.reach - reach < limit + SLACK_KM)


def sums_within(places: Leaves, sites: Leaves, km: float, values: np.ndarray) -> np.ndarray:
    """Per place the sums of ``values`` (a row per site) over the sites within ``km``; both in their leaves' order."""
    limit = chord_limit(km)
    totals = np.add.reduceat(values, sites.starts)
    out = np.empty((len(places.points), values.shape[1]))
    for leaves, centre, reach in places.areas():
        whole, partly = _covered(sites, centre, reach, limit)
        common = whole @ totals
        around, rows = sites.only(partly)
        some_values, some_totals = values[rows], totals[partly]
        for own, centre, reach in leaves:
            whole, partly = _covered(around, centre, reach, limit)
            out[own] = common + whole @ some_totals
            if not partly.any():
                continue
            near = np.flatnonzero(np.repeat(partly, around.sizes))
            offsets = around.points[near] - centre
            d = _lengths(offsets)
            inside = d + reach < limit - SLACK_KM
            out[own] += inside @ some_values[near]
            edge = ~inside & (d - reach < limit + SLACK_KM)
            if edge.any():
                within = squared_distances(places.points[own] - centre, offsets[edge]) < limit * limit
                out[own] += within @ some_values[near[edge]]
    return out


def _may_be_nearest(sites: Leaves, centre: np.ndarray, reach: float) -> np.ndarray:
    """Leaves with the nearest site of any place in ``reach`` of ``centre``, and few others."""
    d = _lengths(sites.centres - centre)
    return d - sites.reach <= (d + sites.reach).min() + 2 * reach + SLACK_KM


def nearest_within_block(places: Leaves, sites: Leaves) -> np.ndarray:
    """Per place, in leaf order, the distance to the nearest site in km, rounded half up to 2 places."""
    chords = np.empty(len(places.points))
    for leaves, centre, reach in places.areas():
        around, _ = sites.only(_may_be_nearest(sites, centre, reach))
        for own, centre, reach in leaves:
            near = around.points[np.repeat(_may_be_nearest(around, centre, reach), around.sizes)] - centre
            d = _lengths(near)
            near = near[d <= d.min() + 2 * reach + SLACK_KM]
            mine = places.points[own] - centre
            chords[own] = _lengths(mine - near[squared_distances(mine, near).argmin(axis=1)])
    km = DIAMETER_KM * np.arcsin(np.minimum(chords / DIAMETER_KM, 1.0))
    return np.floor((np.rint(km * 1e9) + 5e6) / 1e7) / 100


def groups_needed(
    points: np.ndarray, centres: np.ndarray, reach: np.ndarray, km: float | None, kinds: np.ndarray
) -> np.ndarray:
    """Numbers of the groups of sites with any within ``km`` of a point, or with the nearest one of a kind.

    The sites are known by groups only: their centres, how far their sites are from these, and for each kind whether they have one.
    """
    limit = -math.inf if km is None else chord_limit(km)
    needed = np.zeros(len(centres), dtype=bool)
    leaves = Leaves(points, POINTS_PER_LOOK)
    for own, centre, spread in leaves:
        d = _lengths(centres - centre)
        near = d - reach - spread < limit + SLACK_KM
        for kind in kinds:
            near |= kind & (d - reach <= (d + reach).min(where=kind, initial=math.inf) + 2 * spread + SLACK_KM)
        if needed[near].all():
            continue
        near = np.flatnonzero(near)
        d = np.linalg.norm(leaves.points[own][:, None] - centres[near], axis=2)
        least, most = d - reach[near], d + reach[near]
        found = least < limit + SLACK_KM
        for kind in kinds[:, near]:
            found |= kind & (least <= most.min(axis=1, where=kind, initial=math.inf, keepdims=True) + SLACK_KM)
        needed[near[found.any(axis=0)]] = True
    return np.flatnonzero(needed)

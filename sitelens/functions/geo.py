"""Great-circle distance and 3-D grid cells on the sphere.

Distances are in km on a sphere of radius 6371 km (haversine formula).
Grid cells are cubes in 3-D Cartesian space: a chord is never longer than
its arc, so two points within ``r`` km along the surface always lie in the
same or adjacent cubes of edge ``>= r``.  This holds at the poles and across
the 180th meridian without special cases.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitelens.functions.numeric import round_half_up

EARTH_RADIUS_KM = 6371.0
# Half the circumference: no two points on the sphere are further apart.
MAX_SURFACE_KM = 3.141592653589793 * EARTH_RADIUS_KM
_OFFSET = 1 << 20  # cell indices are packed as three 21-bit fields
MIN_CELL_KM = 0.01


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km; NULL when any coordinate is NULL."""
    half_dlat = F.radians(lat2 - lat1) / 2
    half_dlon = F.radians(lon2 - lon1) / 2
    s_lat = F.sin(half_dlat)
    s_lon = F.sin(half_dlon)
    h = s_lat * s_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * s_lon * s_lon
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def rounded_to_cents(km: Column) -> Column:
    """As ``round_half_up`` to 2 places, with decimal arithmetic only for values near a tie."""
    hundredths = km * 100
    near_tie = F.abs(hundredths - F.floor(hundredths) - 0.5) < 1e-5
    return F.when(near_tie | F.isnan(km), round_half_up(km, 2)).otherwise(F.floor(hundredths + 0.5) / 100)


def chord_km(km: float) -> float:
    """Length of the straight line between two points that are ``km`` apart along the surface."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(km, MAX_SURFACE_KM) / (2 * EARTH_RADIUS_KM))


def surface_km(squared_chord: Column) -> Column:
    """Distance along the surface of two points, from the square of the straight line between them."""
    return F.asin(F.least(F.sqrt(squared_chord) / (2 * EARTH_RADIUS_KM), F.lit(1.0))) * (2 * EARTH_RADIUS_KM)


def is_place(lat: Column, lon: Column) -> Column:
    """Whether both coordinates are given, finite numbers."""
    return (F.abs(lat) < math.inf) & (F.abs(lon) < math.inf)


def rounded_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle km rounded half away from zero to 2 places (the published distance)."""
    return rounded_to_cents(great_circle_km(lat1, lon1, lat2, lon2))


def sphere_xyz(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates (km) of a point given in degrees."""
    phi = F.radians(lat)
    lam = F.radians(lon)
    r = F.lit(EARTH_RADIUS_KM)
    return (r * F.cos(phi) * F.cos(lam), r * F.cos(phi) * F.sin(lam), r * F.sin(phi))


def cell_index(coord: Column, edge_km: float) -> Column:
    return F.floor(coord / F.lit(float(edge_km))).cast("long")


def pack_cell(ix: Column, iy: Column, iz: Column) -> Column:
    """One 63-bit key for a cube, from its three integer indices."""
    off = F.lit(_OFFSET)
    return (ix + off) * F.lit(1 << 42) + (iy + off) * F.lit(1 << 21) + (iz + off)


def check_edge(edge_km: float) -> None:
    if not edge_km >= MIN_CELL_KM:
        raise ValueError(f"grid cell edge must be at least {MIN_CELL_KM} km, got {edge_km}")


NEIGHBOUR_OFFSETS = tuple(itertools.product((-1, 0, 1), repeat=3))


# The same offsets as one SQL array literal: a single expression to build,
# where 27 structs of literals would each be assembled column by column.
_OFFSETS_SQL = "array({})".format(
    ", ".join(f"named_struct('dx', {dx}, 'dy', {dy}, 'dz', {dz})" for dx, dy, dz in NEIGHBOUR_OFFSETS)
)


def neighbour_offsets() -> Column:
    """Literal array of the 27 (dx, dy, dz) offsets of a cube's neighbourhood, itself included."""
    return F.expr(_OFFSETS_SQL)


def neighbour_cells(ix: Column, iy: Column, iz: Column) -> Column:
    """Array of the 27 packed keys of a cube and its neighbours (one small lambda, not 27 copies)."""
    return F.transform(neighbour_offsets(), lambda o: pack_cell(ix + o["dx"], iy + o["dy"], iz + o["dz"]))

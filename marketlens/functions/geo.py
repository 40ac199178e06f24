"""Distance and spatial bucketing expressions.

Distances use the spherical law of cosines on a 6371 km sphere, as the
proximity search of the marketplace does. For a proximity join over all
users, points are mapped to 3-D coordinates on that sphere and bucketed into
cubes whose side equals the search radius: two points within the radius along
the surface are also within it in a straight line (a chord is never longer
than its arc), so they sit in the same or in neighbouring cubes. That makes
the search an equi-join on the cube, with no special case at the poles or at
the date line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km; the acos argument is clamped to [-1, 1].

    Callers must drop NULL coordinates first: ``least``/``greatest`` skip
    NULLs, so the clamp would otherwise turn a missing position into 0 km.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    cos_angle = (F.cos(p1) * F.cos(p2) * F.cos(F.radians(lon2) - F.radians(lon1))
                 + F.sin(p1) * F.sin(p2))
    return F.lit(EARTH_RADIUS_KM) * F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cos_angle)))


def trig_columns(lat: Column, lon: Column, prefix: str) -> dict[str, Column]:
    """Per-point terms of the distance formula, computed once per row instead of per pair."""
    phi = F.radians(lat)
    return {f"{prefix}_sin": F.sin(phi), f"{prefix}_cos": F.cos(phi), f"{prefix}_lam": F.radians(lon)}


def distance_from_terms(a: str, b: str) -> Column:
    """Distance in km from two points' precomputed ``trig_columns`` (same clamp as ``distance_km``)."""
    cos_angle = (F.col(f"{a}_cos") * F.col(f"{b}_cos") * F.cos(F.col(f"{b}_lam") - F.col(f"{a}_lam"))
                 + F.col(f"{a}_sin") * F.col(f"{b}_sin"))
    return F.lit(EARTH_RADIUS_KM) * F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cos_angle)))


def cube_cell(lat: Column, lon: Column, side_km: Column | float) -> Column:
    """Integer cube (x, y, z) holding the point on the 6371 km sphere."""
    side = side_km if isinstance(side_km, Column) else F.lit(float(side_km))
    phi, lam = F.radians(lat), F.radians(lon)
    x = F.lit(EARTH_RADIUS_KM) * F.cos(phi) * F.cos(lam)
    y = F.lit(EARTH_RADIUS_KM) * F.cos(phi) * F.sin(lam)
    z = F.lit(EARTH_RADIUS_KM) * F.sin(phi)
    return F.struct(F.floor(x / side).alias("cx"), F.floor(y / side).alias("cy"),
                    F.floor(z / side).alias("cz"))


def neighbour_steps() -> Column:
    """Steps from a cube to itself and the 26 around it, as a constant array of structs ``dx``, ``dy``, ``dz``."""
    steps = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                     for dx, dy, dz in steps])

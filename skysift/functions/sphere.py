"""Spherical geometry for sky coordinates, given as ``ra`` and ``decl`` in degrees."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, least, lit, radians, sin, sqrt

ARCSEC_PER_RADIAN = 3600 * 180 / math.pi
# Separations this close to a boundary are treated as on it, to allow for floating-point error.
BOUND_TOLERANCE_ARCSEC = 1e-9
AXES = ("unit_x", "unit_y", "unit_z")


def valid_position() -> Column:
    """Check that ``ra`` and ``decl`` are in range; null, NaN and sentinel values do not pass."""
    return col("ra").between(0, 360) & col("decl").between(-90, 90)


def unit_vector() -> dict[str, Column]:
    """Convert the position to a unit vector, avoiding RA wraparound and polar singularities."""
    ra = radians(col("ra") % 360)
    decl = col("decl")
    cos_decl = _cos_declination(decl)
    return dict(zip(AXES, (cos_decl * cos(ra), cos_decl * sin(ra), sin(radians(decl)))))


def _cos_declination(decl: Column) -> Column:
    """Compute ``cos(decl)`` so that it is exactly 0 at the poles, where ``ra`` is undefined."""
    return sin(radians(90 - F.abs(decl)))


def chord_length(arcsec: float) -> float:
    """Return the Euclidean distance between two unit vectors that are ``arcsec`` apart."""
    return 2 * math.sin(min(arcsec / ARCSEC_PER_RADIAN, math.pi) / 2)


def separation_arcsec(ra1: Column, decl1: Column, ra2: Column, decl2: Column) -> Column:
    """Compute great-circle distance by the haversine formula, which is accurate at small angles."""
    delta_ra = F.abs(ra2 % 360 - ra1 % 360)
    ra_term = sin(radians(least(delta_ra, 360 - delta_ra)) / 2)
    decl_term = sin(radians(decl2 - decl1) / 2)
    haversine = (
        decl_term**2 + _cos_declination(decl1) * _cos_declination(decl2) * ra_term**2
    )
    return atan2(sqrt(haversine), sqrt(F.abs(1 - haversine))) * (2 * ARCSEC_PER_RADIAN)


@dataclass(frozen=True)
class Cone:
    """A cone search region, excluding its boundary."""

    ra: float
    decl: float
    radius_deg: float

    def __post_init__(self):
        if not (0 <= self.ra <= 360 and -90 <= self.decl <= 90 and self.radius_deg > 0):
            raise ValueError(f"{self} needs a centre on the sky and a positive radius")

    def distance_arcsec(self) -> Column:
        """Return each row's angular separation from the cone centre."""
        centre = lit(float(self.ra)), lit(float(self.decl))
        return separation_arcsec(*centre, col("ra"), col("decl"))

    def contains(self) -> Column:
        """Check if a row is in the cone. The bounding box is pushed down to skip row groups."""
        within_radius = (
            self.distance_arcsec() < self.radius_deg * 3600 - BOUND_TOLERANCE_ARCSEC
        )
        return valid_position() & self._box() & within_radius

    def _box(self) -> Column:
        padded_radius = self.radius_deg + 1e-9
        decl_filter = col("decl").between(
            self.decl - padded_radius, self.decl + padded_radius
        )
        if abs(self.decl) + padded_radius >= 90:
            return decl_filter
        sin_half_width = math.sin(math.radians(padded_radius)) / math.cos(
            math.radians(self.decl)
        )
        half_width = math.degrees(math.asin(min(1.0, sin_half_width)))
        west = (self.ra - half_width) % 360
        east = (self.ra + half_width) % 360
        ra = col("ra")
        return decl_filter & (
            ra.between(west, east) if west < east else (ra >= west) | (ra <= east)
        )

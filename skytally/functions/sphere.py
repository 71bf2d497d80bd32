"""Spherical Earth geometry as column expressions.

Positions are unit vectors wherever possible, which avoids special cases at the poles and the antimeridian.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8


def distance_m(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Return the haversine distance in metres between two positions given as column names; exactly 0 if equal."""
    sin_half_dlat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    sin_half_dlon = F.sin(F.radians(F.col(lon_b) - F.col(lon_a)) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))


def distance_from_previous_m() -> Column:
    return distance_m("prev_longitude", "prev_latitude", "longitude", "latitude")


def chord_length(arc_length_m: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(arc_length_m / EARTH_RADIUS_M / 2)


@dataclass(frozen=True, eq=False)
class Vector:
    """A 3D vector stored in the columns ``<prefix>x``, ``<prefix>y`` and ``<prefix>z``."""

    x: Column
    y: Column
    z: Column

    @staticmethod
    def at(
        longitude: Column | str = "longitude", latitude: Column | str = "latitude"
    ) -> Vector:
        """Return the unit vector for a longitude and latitude."""
        lon = F.radians(longitude)
        lat = F.radians(latitude)
        return Vector(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))

    @staticmethod
    def named(prefix: str = "") -> Vector:
        return Vector(*(F.col(prefix + axis) for axis in "xyz"))

    @staticmethod
    def of(struct: Column) -> Vector:
        """Build a vector from a struct's x, y and z fields."""
        return Vector(*(struct[axis] for axis in "xyz"))

    def columns(self, prefix: str = "") -> list[Column]:
        return [value.alias(prefix + axis) for axis, value in zip("xyz", self)]

    def __iter__(self) -> Iterator[Column]:
        return iter((self.x, self.y, self.z))

    def __add__(self, other: Vector) -> Vector:
        return Vector(*(a + b for a, b in zip(self, other)))

    def __sub__(self, other: Vector) -> Vector:
        return Vector(*(a - b for a, b in zip(self, other)))

    def __mul__(self, factor: Column | float) -> Vector:
        return Vector(*(value * factor for value in self))

    def dot(self, other: Vector) -> Column:
        return self.x * other.x + self.y * other.y + self.z * other.z

    def cross(self, other: Vector) -> Vector:
        return Vector(
            self.y * other.z - self.z * other.y,
            self.z * other.x - self.x * other.z,
            self.x * other.y - self.y * other.x,
        )

    def length(self) -> Column:
        return F.sqrt(self.dot(self))

    def unit(self) -> Vector:
        """Normalize the vector to unit length. A zero vector yields null components."""
        return self * F.try_divide(F.lit(1.0), self.length())

    def longitude(self) -> Column:
        return F.degrees(F.atan2(self.y, self.x))

    def latitude(self) -> Column:
        return F.degrees(F.atan2(self.z, F.sqrt(self.x * self.x + self.y * self.y)))

"""Zone boundaries as closed rings of great-circle edges, decomposed into strips for point-in-polygon tests.

Meridians through the vertices split any zone, convex or concave, into disjoint *strips*, each bounded by one
lower and one upper edge. A point is in the zone if it is in any strip. Testing a strip takes a bounding box
check and two dot products, which Spark compiles like any other predicate.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np

# Points within this distance of an edge, in radians (six micrometres), are on the boundary and count as inside.
EDGE_TOLERANCE = 1e-12

# A strip is a bounding box in degrees plus the northward normals of its two edges (zero for a missing edge).
STRIP_FIELDS = (
    "west",
    "east",
    "south",
    "north",
    *(f"{edge}_{axis}" for edge in ("lower", "upper") for axis in "xyz"),
)

_IN_STRIP_SQL_TEMPLATE = """(
    longitude >= {west} AND longitude <= {east} AND latitude >= {south} AND latitude <= {north}
    AND {lower_x} * x + {lower_y} * y + {lower_z} * z >= -{tolerance}
    AND {upper_x} * x + {upper_y} * y + {upper_z} * z <= {tolerance}
)"""

_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:e[+-]?\d+)?"
POLYGON_PATTERN = r"(?i)^\s*polygon\s*\(\s*\(([^()]*)\)\s*\)\s*$"
VERTEX_PATTERN = rf"(?i)^\s*({_NUMBER_PATTERN})\s+({_NUMBER_PATTERN})\s*$"
_POLYGON = re.compile(POLYGON_PATTERN, re.ASCII)
_CORNER = re.compile(VERTEX_PATTERN, re.ASCII)
_BLOCK_SIZE = 256


class InvalidRingError(ValueError):
    """Raised when WKT does not describe a valid zone. The message is a short reason code."""


def unit_vectors(longitude: np.ndarray, latitude: np.ndarray) -> np.ndarray:
    lon = np.radians(longitude)
    lat = np.radians(latitude)
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


def in_strip_sql(strip: Mapping[str, str]) -> str:
    """Build a SQL predicate testing whether unit vector (x, y, z) is in a strip whose fields are SQL expressions."""
    return _IN_STRIP_SQL_TEMPLATE.format(tolerance=EDGE_TOLERANCE, **strip)


def _balanced_or_sql(conditions: Sequence[str]) -> str:
    """Combine conditions with OR as a balanced tree to keep the expression shallow."""
    mid = len(conditions) // 2
    return (
        f"({_balanced_or_sql(conditions[:mid])} OR {_balanced_or_sql(conditions[mid:])})"
        if mid
        else conditions[0]
    )


class Ring:
    """A zone boundary. The interior is the smaller side of the ring, regardless of winding order."""

    def __init__(self, longitudes: np.ndarray, latitudes: np.ndarray):
        self._longitudes = longitudes
        self.starts = unit_vectors(longitudes, latitudes)
        self.ends = np.roll(self.starts, -1, axis=0)
        # Taking the cross product with the difference vector is numerically stable for short edges.
        normals = np.cross(self.starts, self.ends - self.starts)
        self._normals = normals / np.maximum(
            np.linalg.norm(normals, axis=1, keepdims=True), 1e-300
        )

    @staticmethod
    def from_wkt(wkt: str | None) -> Ring:
        """Parse ``POLYGON((lon lat, ...))``, or raise :class:`InvalidRingError`."""
        if wkt is None:
            raise InvalidRingError("missing")
        polygon_match = _POLYGON.fullmatch(wkt)
        vertex_matches = (
            [_CORNER.fullmatch(pair) for pair in polygon_match[1].split(",")]
            if polygon_match
            else [None]
        )
        if not all(vertex_matches):
            raise InvalidRingError("not_one_ring")
        coords = np.array([pair.groups() for pair in vertex_matches], dtype=float)
        if (np.abs(coords) > (180, 90)).any():
            raise InvalidRingError("out_of_range")
        if (coords[0] != coords[-1]).any():
            raise InvalidRingError("open_ring")
        vertices = coords[:-1][
            np.linalg.norm(np.diff(unit_vectors(*coords.T), axis=0), axis=1)
            > EDGE_TOLERANCE
        ]
        if len(set(map(tuple, vertices.tolist()))) < 3:
            raise InvalidRingError("too_few_corners")
        ring = Ring(*vertices.T)
        if ring._crosses_itself():
            raise InvalidRingError("self_crossing")
        return ring

    def strips(self) -> np.ndarray:
        """Decompose the zone, including its boundary, into disjoint strips as rows of ``STRIP_FIELDS``."""
        west, east, lower, upper = self._gaps()
        mid_lon = (west + east) / 2
        mid_lat = (
            _latitude_at_meridian(lower, mid_lon, -90)
            + _latitude_at_meridian(upper, mid_lon, 90)
        ) / 2
        inside = self._holds(unit_vectors(mid_lon, mid_lat))
        west, east, lower, upper = (
            west[inside],
            east[inside],
            lower[inside],
            upper[inside],
        )

        # Adjacent strips share their bounding meridians, so exclude those and emit them as zero-width strips.
        south = _extreme_latitude(lower, west, east, -90)
        north = _extreme_latitude(upper, west, east, 90)
        interior_strips = np.column_stack(
            [
                np.nextafter(west, east),
                np.nextafter(east, west),
                south,
                north,
                lower,
                upper,
            ]
        )
        sides = [
            np.column_stack(
                [
                    lon,
                    _latitude_at_meridian(lower, lon, -90),
                    _latitude_at_meridian(upper, lon, 90),
                ]
            )
            for lon in (west, east)
        ]
        strips = np.vstack(
            [interior_strips, *_iter_boundary_strips(np.vstack(sides).tolist())]
        )
        strips[:, 2:4] += np.degrees([-EDGE_TOLERANCE, EDGE_TOLERANCE])
        return strips

    def holds_sql(self) -> str:
        """Build a SQL predicate testing whether the point with unit vector (x, y, z) is in the zone.

        The predicate starts with the zone's bounding box, which can be pushed down to skip Parquet row groups.
        """
        strips = self.strips()
        if not len(strips):
            return "false"
        (west, _, south, _), (_, east, _, north) = strips[:, :4].min(axis=0), strips[
            :, :4
        ].max(axis=0)
        literals = ([f"{value}D" for value in strip] for strip in strips)
        in_any_strip = _balanced_or_sql(
            [in_strip_sql(dict(zip(STRIP_FIELDS, strip))) for strip in literals]
        )
        return f"longitude BETWEEN {west}D AND {east}D AND latitude BETWEEN {south}D AND {north}D AND {in_any_strip}"

    def _gaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return (west, east, lower normal, upper normal) for the gaps between vertically adjacent edges.

        Uses a west-to-east sweep line. Between consecutive vertex meridians the south-to-north edge order is fixed,
        and a gap stays open while its two edges remain adjacent. The poles bound the outermost gaps.
        """
        endpoint_lons = np.array([self._longitudes, np.roll(self._longitudes, -1)])
        west = endpoint_lons.min(axis=0)
        east = endpoint_lons.max(axis=0)
        non_meridional = np.abs(self._normals[:, 2]) > 1e-9
        crosses_antimeridian = east - west > 180
        non_meridional &= west != east
        pole_idx = len(non_meridional)
        sweep_lons = np.unique([-180.0, 180.0, *self._longitudes]).tolist()
        gaps, open_gaps = [], {}
        for left, right in pairwise(sweep_lons):
            mid_lon = (left + right) / 2
            active_edges = np.flatnonzero(
                non_meridional
                & (((west <= left) & (right <= east)) != crosses_antimeridian)
            )
            meridian = [
                math.cos(math.radians(mid_lon)),
                math.sin(math.radians(mid_lon)),
            ]
            sorted_edges = active_edges[
                np.argsort(
                    -self._normals[active_edges, :2]
                    @ meridian
                    / self._normals[active_edges, 2]
                )
            ]
            current_gaps = {
                pair: open_gaps.pop(pair, left)
                for pair in pairwise([pole_idx, *sorted_edges.tolist(), pole_idx])
            }
            gaps += [(start_lon, left, *pair) for pair, start_lon in open_gaps.items()]
            open_gaps = current_gaps
        gaps += [(start_lon, 180.0, *pair) for pair, start_lon in open_gaps.items()]
        normals = np.vstack(
            [self._normals * np.sign(self._normals[:, 2:]), np.zeros(3)]
        )
        start_lon, end_lon, lower, upper = map(np.array, zip(*gaps))
        return start_lon, end_lon, normals[lower], normals[upper]

    def _holds(self, points: np.ndarray) -> np.ndarray:
        """Return a mask of the points inside the zone, i.e. those for which the ring's opposite side is larger.

        That side's area is the signed sum of the triangles formed by each edge and the point's antipode.
        """
        plane_normals = np.cross(self.starts, self.ends)
        endpoint_sums = self.starts + self.ends
        cosines = (self.starts * self.ends).sum(axis=1)
        blocks = np.split(points, range(_BLOCK_SIZE, len(points), _BLOCK_SIZE))
        half_areas = [
            np.arctan2(
                block @ plane_normals.T, 1 + cosines - block @ endpoint_sums.T
            ).sum(axis=1)
            for block in blocks
        ]
        return np.abs(np.concatenate(half_areas)) > np.pi

    def _crosses_itself(self) -> bool:
        """Check for self-intersection: two edges that each have their endpoints on opposite sides of the other."""
        for offset in range(0, len(self.starts), _BLOCK_SIZE):
            block = slice(offset, offset + _BLOCK_SIZE)
            other_starts_left = self._normals[block] @ self.starts.T > EDGE_TOLERANCE
            other_ends_right = self._normals[block] @ self.ends.T < -EDGE_TOLERANCE
            starts_right = self.starts[block] @ self._normals.T < -EDGE_TOLERANCE
            ends_left = self.ends[block] @ self._normals.T > EDGE_TOLERANCE
            if (other_starts_left & other_ends_right & starts_right & ends_left).any():
                return True
        return False


def _latitude_at_meridian(
    normals: np.ndarray, longitude: np.ndarray, pole_lat: float
) -> np.ndarray:
    """Return the latitude at which each edge intersects a meridian, or ``pole_lat`` for a missing edge."""
    x, y, z = normals.T
    projection = x * np.cos(np.radians(longitude)) + y * np.sin(np.radians(longitude))
    return np.where(z > 0, np.degrees(np.arctan2(-projection, z)), pole_lat)


def _extreme_latitude(
    normals: np.ndarray, west: np.ndarray, east: np.ndarray, pole_lat: float
) -> np.ndarray:
    """Return the latitude closest to ``pole_lat`` that each edge reaches between two meridians."""
    sign = np.sign(pole_lat)
    extremum_lon = np.clip(
        np.degrees(np.arctan2(-sign * normals[:, 1], -sign * normals[:, 0])), west, east
    )
    return sign * np.max(
        [
            sign * _latitude_at_meridian(normals, lon, pole_lat)
            for lon in (west, extremum_lon, east)
        ],
        axis=0,
    )


def _iter_boundary_strips(sides: Sequence[Sequence[float]]) -> Iterator[list[float]]:
    """Merge overlapping strip sides (longitude, south, north) into disjoint zero-width strips."""
    spans = defaultdict(list)
    for longitude, south, north in sorted(sides, key=lambda side: side[1]):
        for meridian in (-180.0, 180.0) if abs(longitude) == 180 else (longitude,):
            merged = spans[meridian]
            if merged and south - merged[-1][1] <= math.degrees(2 * EDGE_TOLERANCE):
                merged[-1][1] = max(merged[-1][1], north)
            else:
                merged.append([south, north])
    return (
        [meridian, meridian, *span, *[0.0] * 6]
        for meridian, merged in spans.items()
        for span in merged
    )

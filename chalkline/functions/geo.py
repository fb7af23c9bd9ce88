"""Coordinates and distances on the WGS-84 ellipsoid.

Points are represented as unit vectors (x, y, z) at their reduced latitude. This way trigonometry is
computed once per location, and the poles and the antimeridian need no special handling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions import ColumnOrName, arrays, as_column

# WGS-84 ellipsoid parameters.
EQUATORIAL_RADIUS_M = 6_378_137.0
FLATTENING = 1 / 298.257223563
POLAR_RADIUS_M = EQUATORIAL_RADIUS_M * (1 - FLATTENING)

# Geotag verification statuses. Dashboards depend on these exact values.
VERIFIED = "verified"
NOT_VERIFIED = "not verified"
NO_ENTITY_LOCATION = "gps location not found for school"
NO_ANSWER_LOCATION = "gps location not found for question"

_DEGREES_PATTERN = r" *-?[0-9]+(?:\.[0-9]+)? *"


def point(location: ColumnOrName) -> Column:
    """Parse 'latitude,longitude' into a unit vector, or null if malformed or out of range."""
    return arrays.bind(degrees(location), point_at)


def degrees(location: ColumnOrName) -> Column:
    """Parse 'latitude,longitude' into a struct of degrees, or null if malformed."""
    location = as_column(location)
    coordinates = F.struct(
        F.substring_index(location, ",", 1).try_cast("double").alias("latitude"),
        F.substring_index(location, ",", -1).try_cast("double").alias("longitude"),
    )
    return F.when(
        location.rlike(rf"\A{_DEGREES_PATTERN},{_DEGREES_PATTERN}\z"), coordinates
    )


def point_at(position: ColumnOrName) -> Column:
    """Convert a struct returned by `degrees` to a unit vector, or null if out of range."""
    latitude, longitude = (
        as_column(position)[name] for name in ("latitude", "longitude")
    )
    reduced_latitude = F.atan(F.tan(F.radians(latitude)) * (1 - FLATTENING))
    axis_distance = F.cos(reduced_latitude)
    longitude_rad = F.radians(longitude)
    vector = F.struct(
        (axis_distance * F.cos(longitude_rad)).alias("x"),
        (axis_distance * F.sin(longitude_rad)).alias("y"),
        F.sin(reduced_latitude).alias("z"),
    )
    return F.when((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180), vector)


def distance_m(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Compute the geodesic distance between two points in metres using Lambert's formula.

    The error at 200 m is under a millimetre, compared with a metre for a spherical model.
    """
    start, end = as_column(start), as_column(end)
    dx, dy, dz = ((start[axis] - end[axis]) ** 2 for axis in "xyz")
    sx, sy, sz = ((start[axis] + end[axis]) ** 2 for axis in "xyz")
    diff_sq, sum_sq = dx + dy + dz, sx + sy + sz
    angle = F.atan2(F.sqrt(diff_sq), F.sqrt(sum_sq)) * 2
    sine = F.sqrt(diff_sq * sum_sq) / 2
    correction = (angle - sine) * _safe_divide(sz, sum_sq) + (
        angle + sine
    ) * _safe_divide(dz, diff_sq)
    return (angle - correction * (FLATTENING / 2)) * EQUATORIAL_RADIUS_M


def to_ecef_m(position: ColumnOrName) -> list[Column]:
    """Convert a point to Earth-centred, Earth-fixed (ECEF) x, y and z columns in metres."""
    position = as_column(position)
    radii = {"x": EQUATORIAL_RADIUS_M, "y": EQUATORIAL_RADIUS_M, "z": POLAR_RADIUS_M}
    return [(position[axis] * radius).alias(axis) for axis, radius in radii.items()]


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

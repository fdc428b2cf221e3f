"""Geospatial column expressions. A point is a struct of ``lat`` and ``lon`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from tiffin.functions import ColumnOrName, as_column
from tiffin.functions.measures import clamp

EARTH_RADIUS_KM = 6371.0


def _get_lat_lon(point: ColumnOrName) -> tuple[Column, Column]:
    point = as_column(point)
    return point["lat"].cast("double"), point["lon"].cast("double")


def is_valid_point(point: ColumnOrName) -> Column:
    """Check that the coordinates are non-null, in range and not (0, 0), which means no GPS fix."""
    lat, lon = _get_lat_lon(point)
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0))


def valid_point_or_null(point: ColumnOrName) -> Column:
    """Return the point if it is valid, otherwise null."""
    return when(is_valid_point(point), as_column(point))


def distance_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    (lat1, lon1), (lat2, lon2) = _get_lat_lon(start), _get_lat_lon(end)
    lat_term = sin(radians(lat2 - lat1) / 2) ** 2
    lon_term = sin(radians(lon2 - lon1) / 2) ** 2
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamp(haversine, 0.0, 1.0)))


def cartesian_km(point: ColumnOrName) -> dict[str, Column]:
    """Convert a point to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``.

    These have no discontinuities at the poles or the antimeridian.
    """
    lat, lon = (radians(angle) for angle in _get_lat_lon(point))
    return {
        "x": EARTH_RADIUS_KM * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_KM * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_KM * sin(lat),
    }

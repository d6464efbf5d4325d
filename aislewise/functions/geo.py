"""Geospatial distance expressions for customer locations."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions.numeric import clamp

EARTH_RADIUS_KM = 6371.0088


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether a latitude and longitude in degrees are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


class Circle(NamedTuple):
    """A circular geofence with its center in degrees and its radius in kilometers."""

    latitude: float
    longitude: float
    radius_km: float

    def distance_km(
        self, lat_col: str = "latitude", lon_col: str = "longitude"
    ) -> Column:
        """Return the great-circle distance from the center, or null for null or out-of-range coordinates."""
        lat, lon = F.col(lat_col), F.col(lon_col)
        sin_lat = F.sin(F.radians(lat - self.latitude) / 2)
        sin_lon = F.sin(F.radians(lon - self.longitude) / 2)
        haversine = (
            sin_lat * sin_lat
            + math.cos(math.radians(self.latitude))
            * F.cos(F.radians(lat))
            * sin_lon
            * sin_lon
        )
        return F.when(
            is_valid_coordinate(lat, lon),
            2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamp(haversine, high=1.0))),
        )

    def contains(self, lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
        """Check whether a point is strictly inside the circle; false for null or out-of-range coordinates."""
        return F.coalesce(
            self.distance_km(lat_col, lon_col) < self.radius_km, F.lit(False)
        )

"""Great-circle distance as a column expression (runs inside generated code)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in metres used for all distances.
EARTH_RADIUS_M = 6371008.7714


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres between two points given in degrees.

    ``least(1, ...)`` keeps rounding from pushing the argument of ``asin`` past
    one for antipodal points.  Null inputs give null.
    """
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    root = F.sqrt(a)
    return F.when(root.isNotNull(), 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), root)))

"""Service-area geometry as native Column expressions.

The service area is the box lon [-74.05, -73.7], lat [40.5, 41.0], divided
into a grid of 250 columns by 400 rows.  Single-precision coordinates are
widened to double before any arithmetic, as the stored values are floats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventloom.functions.numbers import col_of

# Bounding box of the service area, in degrees.
LON_EAST = -73.7
LON_WEST = -74.05
LAT_NORTH = 41.0
LAT_SOUTH = 40.5

# Grid: cell width and height in degrees, and the number of columns and rows.
DELTA_LON = 0.0014
DELTA_LAT = 0.00125
NUMBER_OF_GRID_X = 250
NUMBER_OF_GRID_Y = 400

# Kilometres per degree in the distance formula.
DEG_LEN = 110.25


def in_service_area(lon, lat) -> Column:
    """Both coordinates inside the box, bounds included; NaN fails."""
    lon, lat = col_of(lon).cast("double"), col_of(lat).cast("double")
    return (~F.isnan(lon) & ~F.isnan(lat)
            & lon.between(F.lit(LON_WEST), F.lit(LON_EAST))
            & lat.between(F.lit(LAT_SOUTH), F.lit(LAT_NORTH)))


def grid_x(lon) -> Column:
    lon = col_of(lon).cast("double")
    return F.floor((F.lit(abs(LON_WEST)) - F.abs(lon)) / F.lit(DELTA_LON))


def grid_y(lat) -> Column:
    lat = col_of(lat).cast("double")
    return F.floor((F.lit(LAT_NORTH) - lat) / F.lit(DELTA_LAT))


def on_grid(lon, lat) -> Column:
    """True when the position is a number that maps to one of the grid's cells."""
    lon_d, lat_d = col_of(lon).cast("double"), col_of(lat).cast("double")
    ok = lon_d.isNotNull() & lat_d.isNotNull() & ~F.isnan(lon_d) & ~F.isnan(lat_d)
    x, y = grid_x(lon), grid_y(lat)
    return ok & F.coalesce(x.between(0, NUMBER_OF_GRID_X - 1) & y.between(0, NUMBER_OF_GRID_Y - 1), F.lit(False))


def grid_cell(lon, lat) -> Column:
    """Cell id ``x + 250 * y``, or null off the grid or for NaN."""
    return F.when(on_grid(lon, lat), (grid_x(lon) + F.lit(NUMBER_OF_GRID_X) * grid_y(lat)).cast("int"))


def cell_centre_lon(x) -> Column:
    return -(F.lit(abs(LON_WEST)) - F.lit(DELTA_LON) * col_of(x) - F.lit(DELTA_LON / 2))


def cell_centre_lat(y) -> Column:
    return F.lit(LAT_NORTH) - F.lit(DELTA_LAT) * col_of(y) - F.lit(DELTA_LAT / 2)


def _float_diff(a, b) -> Column:
    """Single-precision difference ``a - b``, widened to double."""
    return (col_of(a).cast("float") - col_of(b).cast("float")).cast("double")


def euclidean_distance(lon1, lat1, lon2, lat2) -> Column:
    """Approximate distance in km from (lon1, lat1) to (lon2, lat2).

    The cosine receives latitude ``lat2`` in degrees, as if it were radians;
    results match the established formula, fault included.
    """
    dlat = _float_diff(lat1, lat2)
    dlon = _float_diff(lon1, lon2)
    return F.lit(DEG_LEN) * F.sqrt(dlat * dlat + F.pow(dlon * F.cos(col_of(lat2).cast("double")), 2))


def direction_angle(start_lon, start_lat, end_lon, end_lat) -> Column:
    """Integer direction from start to end: ``trunc(degrees(atan2(dlat, dlon *
    cos(start_lat)))) + 179``, the cosine again taking degrees as radians.

    A zero horizontal component counts as +0, so a ride that does not move
    gives 179.
    """
    dlat = _float_diff(end_lat, start_lat)
    dlon = _float_diff(end_lon, start_lon)
    x = dlon * F.cos(col_of(start_lat).cast("double"))
    x = F.when(x == 0, F.lit(0.0)).otherwise(x)
    y = F.when(dlat == 0, F.lit(0.0)).otherwise(dlat)
    return (F.degrees(F.atan2(y, x)).cast("int") + F.lit(179)).cast("int")

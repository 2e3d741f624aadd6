"""Geospatial jobs over ride events: cleansing, grid density, route traffic,
proximity to named points and direction histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions import geo


def cleanse_rides(rides: DataFrame) -> DataFrame:
    """Keep ride events that both start and end inside the service area."""
    return rides.where(geo.in_service_area("start_lon", "start_lat") & geo.in_service_area("end_lon", "end_lat"))


def grid_cell_density(rides: DataFrame) -> DataFrame:
    """Ride starts per grid cell with the cell's centre."""
    starts = rides.where(F.col("is_start") & geo.on_grid("start_lon", "start_lat"))
    cells = starts.select(geo.grid_x("start_lon").alias("x"), geo.grid_y("start_lat").alias("y"))
    return (cells.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))
            .select((F.col("x") + geo.NUMBER_OF_GRID_X * F.col("y")).cast("int").alias("cell"),
                    geo.cell_centre_lon(F.col("x")).alias("centre_lon"),
                    geo.cell_centre_lat(F.col("y")).alias("centre_lat"), "n"))


def route_cells(segments: DataFrame, xs: str = "xs", ys: str = "ys", xe: str = "xe", ye: str = "ye") -> DataFrame:
    """One row (x, y) per cell whose open square meets the segment between the
    two cell centres, for every row of ``segments`` (other columns are kept).

    Computed column by column: within column ``x`` the segment spans an open
    interval of heights, and the crossed rows are those whose open interval
    overlaps it.  All arithmetic is on integers in doubled coordinates, so
    exact corner and edge touches are decided exactly.  Two flat explodes
    (columns, then rows within a column) keep the work in generated code.
    """
    keep = [c for c in segments.columns if c not in (xs, ys, xe, ye)]
    d = segments.select(
        *keep, F.col(xs).alias("_xs"), F.col(ys).alias("_ys"), F.col(xe).alias("_xe"), F.col(ye).alias("_ye"))
    # Orient left to right.
    d = d.select(*keep,
                 F.least("_xs", "_xe").alias("_ax"), F.when(F.col("_xs") <= F.col("_xe"), F.col("_ys"))
                 .otherwise(F.col("_ye")).alias("_ay"),
                 F.greatest("_xs", "_xe").alias("_bx"), F.when(F.col("_xs") <= F.col("_xe"), F.col("_ye"))
                 .otherwise(F.col("_ys")).alias("_by"))
    cols = d.select(*keep, "_ax", "_ay", "_bx", "_by",
                    F.explode(F.sequence(F.col("_ax").cast("bigint"), F.col("_bx").cast("bigint"))).alias("x"))
    ax, ay, bx, by, x = (F.col(c) for c in ("_ax", "_ay", "_bx", "_by", "x"))
    dx2, dy2 = 2 * (bx - ax), 2 * (by - ay)

    def height_num(big_x):
        # Height at doubled abscissa big_x, times 2 * dx2 (an integer).
        return (2 * ay + 1) * dx2 + dy2 * (big_x - (2 * ax + 1))

    xl = F.greatest(2 * x, 2 * ax + 1)
    xr = F.least(2 * x + 2, 2 * bx + 1)
    den = 2 * dx2
    lo = F.least(height_num(xl), height_num(xr))
    hi = F.greatest(height_num(xl), height_num(xr))
    y_lo = F.when(dx2 == 0, F.least(ay, by)).when(dy2 == 0, ay).otherwise(F.floor(lo / den))
    y_hi = F.when(dx2 == 0, F.greatest(ay, by)).when(dy2 == 0, ay).otherwise(-F.floor(-hi / den) - 1)
    return (cols.select(*keep, "x", F.explode(F.sequence(y_lo.cast("bigint"), y_hi.cast("bigint"))).alias("y")))


def route_cell_traffic(rides: DataFrame) -> DataFrame:
    """Rides per grid cell crossed by the straight path from start cell to end cell."""
    starts = rides.where(F.col("is_start") & geo.on_grid("start_lon", "start_lat")
                         & geo.on_grid("end_lon", "end_lat"))
    ends = starts.select(geo.grid_x("start_lon").alias("xs"), geo.grid_y("start_lat").alias("ys"),
                         geo.grid_x("end_lon").alias("xe"), geo.grid_y("end_lat").alias("ye"))
    crossed = route_cells(ends)
    return (crossed.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))
            .select((F.col("x") + geo.NUMBER_OF_GRID_X * F.col("y")).cast("int").alias("cell"), "n"))


def rides_near_points(rides: DataFrame, points: DataFrame, radius_km: float = 1.0,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of ride events and named points closer than ``radius_km``.

    START events are placed at their start, END events at their end.  ``keep`` names
    further ride columns to return.
    """
    # Rides and points are matched on cells, an equi-join instead of all pairs.  The
    # distance is at least DEG_LEN * |dlat|, which gives the height of a latitude band, and
    # at least DEG_LEN * |dlon * cos(latitude)|, which gives the width of the cells in a
    # band from its smallest cosine.  Each point is copied to its cell and those around.
    height = radius_km / geo.DEG_LEN * 1.01

    def band_of(lat):
        lat = F.col(lat).cast("float").cast("double")
        return F.when(~F.isnan(lat), F.floor(lat / F.lit(height)))

    def cell_of(lon):
        low, high = F.cos(F.col("band") * F.lit(height)), F.cos((F.col("band") + 1) * F.lit(height))
        narrowest = F.least(F.abs(low), F.abs(high))
        lon = F.col(lon).cast("float").cast("double")
        # Where the cosine changes its sign, longitude puts no bound on the distance.
        return F.when((low * high > 0) & (narrowest > 1e-6), F.floor(lon * narrowest / F.lit(height))).otherwise(F.lit(0))

    pos = rides.select(
        "ride_id", "is_start", *keep,
        F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon")).alias("r_lon"),
        F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat")).alias("r_lat"))
    pos = pos.where(~F.isnan("r_lon")).withColumn("band", band_of("r_lat")).withColumn("cell", cell_of("r_lon"))
    near = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    pts = (points.select("point_id", F.col("lon").alias("p_lon"), F.col("lat").alias("p_lat"))
           .where(~F.isnan("p_lon")).withColumn("band", F.explode(F.transform(near, lambda i: band_of("p_lat") + i)))
           .withColumn("cell", F.explode(F.transform(near, lambda i: cell_of("p_lon") + i))))
    d = geo.euclidean_distance("p_lon", "p_lat", "r_lon", "r_lat")
    return (pos.join(pts, ["band", "cell"]).withColumn("distance", d)
            .where(~F.isnan("distance") & (F.col("distance") < F.lit(radius_km)))
            .select("ride_id", "is_start", "point_id", "distance", *keep))


def place_demand(rides: DataFrame, points: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Distinct rides that start (``pickups``) and end (``dropoffs``) near each named point, per hour."""
    at = F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))
    pairs = rides_near_points(rides.withColumn("event_time", at), points, radius_km, ("event_time",))
    once = pairs.groupBy("point_id", F.window("event_time", "1 hour"), "ride_id").agg(
        F.max(F.col("is_start").cast("long")).alias("started"), F.max((~F.col("is_start")).cast("long")).alias("ended"))
    demand = once.groupBy("point_id", "window").agg(F.sum("started").alias("pickups"), F.sum("ended").alias("dropoffs"))
    return demand.join(points.select("point_id", "name"), "point_id").select(
        "point_id", "name", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "pickups", "dropoffs")


def ride_heading_histogram(rides: DataFrame) -> DataFrame:
    """Number of START rows per integer direction angle from start to end."""
    coords = ["start_lon", "start_lat", "end_lon", "end_lat"]
    ok = F.col("is_start")
    for c in coords:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return (rides.where(ok)
            .select(geo.direction_angle(*coords).alias("angle"))
            .groupBy("angle").agg(F.count(F.lit(1)).alias("n")))


def start_cells(df: DataFrame) -> DataFrame:
    """Attach the start position's grid cell, dropping off-grid and NaN positions."""
    return (df.where(geo.on_grid("start_lon", "start_lat"))
            .withColumn("cell", geo.grid_cell("start_lon", "start_lat")))

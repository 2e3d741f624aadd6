"""How long a ride will take, judged at its pickup from the rides that have ended at its destination.

Events are taken in any order: an estimate waits until event time has passed its
pickup by ``delay_seconds``, so that every earlier arrival has been seen.  What was
learned from ended rides is one row of sums per destination cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions import geo
from eventloom.functions.numbers import exact, from_exact
from eventloom.operators.keyed import CHUNK_ROWS, running_aggregates, time_chunk

# Rows that wait have a ride_id, sums of ended rides have only a cell, and the latest event time has neither.
STATE = ("cell int, at bigint, ride_id bigint, is_start boolean, distance double, "
         "rides bigint, driven bigint, distances decimal(38,0)")


def _events(rides: DataFrame) -> DataFrame:
    """Ride events between cells of the grid, with what an ended ride adds to the sums of its destination."""
    inside = rides.where(geo.on_grid("start_lon", "start_lat") & geo.on_grid("end_lon", "end_lat"))
    at = F.unix_micros(F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time")))
    ended = ~F.col("is_start")
    events = inside.select(
        geo.grid_cell("end_lon", "end_lat").alias("cell"), at.alias("at"), "ride_id", "is_start",
        geo.euclidean_distance("start_lon", "start_lat", "end_lon", "end_lat").alias("distance"),
        F.when(ended, at - F.unix_micros("start_time")).alias("driven"))
    return events.withColumn("rides", F.when(ended, 1).cast("long")).withColumn(
        "distances", F.when(ended, exact("distance")))


def _estimates(rows: DataFrame, chunk_rows: int) -> DataFrame:
    """An estimate for each START row, from the ended rides before it among ``rows``."""
    # At equal times a start comes before an end.
    rows = rows.withColumn("second", F.floor(F.col("at") / 1_000_000)).withColumn(
        "place", 2 * F.col("at") + F.when(F.col("is_start"), 0).otherwise(1))
    chunk = time_chunk(rows, "cell", "second", "place", chunk_rows)
    sums = {"earlier_rides": ("sum", "rides"), "time": ("sum", "driven"), "length": ("sum", "distances")}
    known = running_aggregates(rows, "cell", "place", chunk, sums).where("is_start")
    pace = (F.col("time") / F.lit(1e6)) / from_exact("length")
    return known.select("ride_id", F.timestamp_micros("at").alias("start_time"), "cell",
                        F.coalesce("earlier_rides", F.lit(0)).alias("earlier_rides"),
                        F.when(F.col("length") > 0, F.col("distance") * pace).alias("estimate_seconds"))


def next_estimates(rides: DataFrame, held: DataFrame, delay_seconds: int,
                   chunk_rows: int = CHUNK_ROWS) -> tuple[DataFrame, DataFrame]:
    """The estimates that are due after the events ``rides``, and the state after them; ``held`` is that before.

    Copies of an event count once.  Events more than ``delay_seconds`` behind the
    latest one of an earlier call come too late and are left out.
    """
    new = _events(rides)
    before = held.where("cell is null").agg(F.max("at")).first()[0]
    latest = new.agg(F.max("at")).first()[0]
    latest = max((t for t in (before, latest) if t is not None), default=None)
    if before is not None:
        new = new.where(F.col("at") > before - delay_seconds * 1_000_000)
    passed = F.lit(None if latest is None else latest - delay_seconds * 1_000_000).cast("long")
    events = held.where("ride_id is not null").unionByName(new).dropDuplicates(["ride_id", "is_start"])
    due = held.where("cell is not null and ride_id is null").unionByName(events.where(F.col("at") <= passed))
    learned = due.where("rides is not null").groupBy("cell").agg(
        F.max("at").alias("at"), *[F.sum(c).alias(c) for c in ("rides", "driven", "distances")])
    clock = held.sparkSession.createDataFrame([(latest,)], "at bigint").where("at is not null")
    after = events.where(F.col("at") > passed)
    for more in (learned, clock):
        after = after.unionByName(more, allowMissingColumns=True)
    return _estimates(due, chunk_rows), after


def last_estimates(held: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The estimates that still wait in the state when no more events will come."""
    return _estimates(held.where("cell is not null"), chunk_rows)

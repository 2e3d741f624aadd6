"""Taxi jobs: hourly tips, enrichment, long rides, cleansing and grid jobs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.numbers import exact_avg, exact_sum
from eventloom.operators import arrivals, fleet
from eventloom.operators import geo as geo_ops
from eventloom.operators import joins, ordering, windows
from eventloom.session import new_work_dir
from eventloom.sources.replay import TableStream, disorder_seconds, spread_seconds
from eventloom.sources.tables import SCHEMAS, read_stream_table, read_table
from eventloom.streaming.carried import CarriedState
from eventloom.streaming.runner import run_available


def _delivered(rows: DataFrame, work: str) -> None:
    """Append the rows of a stream to the job's output, from where its last run stopped."""
    run_available(rows.writeStream.format("parquet").option("path", os.path.join(work, "out"))
                  .option("checkpointLocation", os.path.join(work, "checkpoint")).outputMode("append"))


def _hourly_job(spark: SparkSession, base_dir: str, name: str, finish: Callable[[DataFrame], DataFrame],
                files_per_batch: int | None = None) -> DataFrame:
    """Hourly tip totals of the fares stream, finished by ``finish``; each hour is delivered once."""
    work = new_work_dir(spark, name)
    fares = TableStream(spark, base_dir, "taxi_fares", F.col("start_time"), os.path.join(work, "end"), files_per_batch)

    def start():
        totals = windows.hourly_tip_totals(fares.read().select("driver_id", "start_time", "tip"), delay=fares.delay)
        _delivered(finish(totals), work)
    fares.run(start, {"start_time": {"driver_id": -1}})
    return spark.read.parquet(os.path.join(work, "out"))


def hourly_tips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total tips per driver per hour of ride start time, over the fares stream."""
    return _hourly_job(spark, base_dir, "hourly_tips", windows.flatten_tip_totals)


def hourly_top_driver(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """For each hour, the driver who earned the most tips (ties to the smallest id).

    The flagship job: per-driver hourly sums over the fares stream, then one
    winner per hour.  Fares may arrive in any order.
    """
    return _hourly_job(spark, base_dir, "hourly_top_driver", windows.top_driver_per_hour, files_per_batch)


def _rides(spark, base_dir):
    return read_table(spark, base_dir, "taxi_rides")


def _fares(spark, base_dir):
    return read_table(spark, base_dir, "taxi_fares")


def _paired_streams(spark: SparkSession, base_dir: str, work: str, files_per_batch: int | None):
    """The rides and fares streams, and a function that pairs them (see ``joins.enrich_on_streams``)."""
    rides, fares = (TableStream(spark, base_dir, name, F.col("start_time"), os.path.join(work, name), files_per_batch)
                    for name in ("taxi_rides", "taxi_fares"))
    starts = _rides(spark, base_dir).where(F.col("is_start"))
    apart = spread_seconds(starts, _fares(spark, base_dir), "ride_id", "start_time")
    return rides, fares, lambda events: joins.enrich_on_streams(events, fares.read(), rides.delay, fares.delay, apart)


def rides_fares_enrichment(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Each distinct START row paired with each distinct fare of its ride, over both streams.

    How far a fare may lie from its ride is measured on the tables first, so rows wait
    in the state only as long as a partner can come.
    """
    work = new_work_dir(spark, "rides_fares_enrichment")
    rides, _, paired = _paired_streams(spark, base_dir, work, files_per_batch)
    _delivered(paired(rides.read()), work)
    return spark.read.parquet(os.path.join(work, "out"))


def driver_hour_earnings(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Rides, tips and fares per driver and hour, from the cleansed rides stream joined with the fares stream.

    Each driver's hour is delivered once, after event time has passed it.
    """
    work = new_work_dir(spark, "driver_hour_earnings")
    rides, fares, paired = _paired_streams(spark, base_dir, work, files_per_batch)

    def start():
        _delivered(joins.driver_hours(paired(geo_ops.cleanse_rides(rides.read()))), work)
    if files_per_batch:
        start()
    inside = {"start_lon": -73.9, "start_lat": 40.7, "end_lon": -73.9, "end_lat": 40.7}
    rides.stage_end("start_time", {"ride_id": -1, "is_start": True, **inside})
    fares.stage_end("start_time", {"ride_id": -2})
    start()
    return spark.read.parquet(os.path.join(work, "out"))


def trip_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """A trip record for every ride: complete ones in the trips table, the others in the review table."""
    path = os.path.join(new_work_dir(spark, "trip_ledger"), "ledger")
    trips = joins.trip_ledger(_rides(spark, base_dir), _fares(spark, base_dir))
    trips.withColumn("table", F.when(F.col("complete"), "trips").otherwise("review")).write.partitionBy("table").parquet(path)
    return spark.read.schema(trips.schema).parquet(path).select(trips.columns)


def long_ride_alerts(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Rides without an END event within two hours of their start, over the rides stream.

    An alert is delivered once, when event time has passed the two hours.
    """
    work = new_work_dir(spark, "long_ride_alerts")
    time = F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))
    rides = TableStream(spark, base_dir, "taxi_rides", time, os.path.join(work, "end"), files_per_batch)
    rides.run(lambda: _delivered(joins.long_rides_on_stream(rides.read(), "2 hours", rides.delay), work),
              {"start_time": {"ride_id": -1, "is_start": True}, "end_time": {"ride_id": -2, "is_start": False}})
    return spark.read.parquet(os.path.join(work, "out"))


def arrival_estimates(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """At each pickup, how long the ride will take by the pace of rides that ended earlier at its destination.

    Each estimate is delivered once, when event time has passed the pickup.
    """
    work = new_work_dir(spark, "arrival_estimates")
    time = F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))
    delay = disorder_seconds(_rides(spark, base_dir), time)
    estimates = CarriedState(os.path.join(work, "estimates"), arrivals.STATE,
                             lambda rides, held: arrivals.next_estimates(rides, held, delay))
    run_available(read_stream_table(spark, base_dir, "taxi_rides", files_per_batch).writeStream.foreachBatch(estimates)
                  .option("checkpointLocation", os.path.join(work, "checkpoint")))
    return estimates.read(spark).unionByName(arrivals.last_estimates(estimates.state(spark)))


def ride_cleansing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ride events that start and end inside the service area, filtered as a stream.

    The rides table is read as a stream and every kept event is delivered to a
    Parquet output; the result is what the output holds.
    """
    work = new_work_dir(spark, "ride_cleansing")
    out = os.path.join(work, "out")
    kept = geo_ops.cleanse_rides(read_stream_table(spark, base_dir, "taxi_rides"))
    run_available(kept.writeStream.format("parquet").option("path", out)
                  .option("checkpointLocation", os.path.join(work, "checkpoint")).outputMode("append"))
    return spark.read.schema(SCHEMAS["taxi_rides"]).parquet(out)


def order_event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ride events numbered in event-time order, START before END at equal times."""
    return ordering.order_event_log(_rides(spark, base_dir))


def grid_cell_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ride starts per grid cell."""
    return geo_ops.grid_cell_density(_rides(spark, base_dir))


def route_cell_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides per grid cell crossed by the straight start-to-end path."""
    return geo_ops.route_cell_traffic(_rides(spark, base_dir))


def rides_near_point(spark: SparkSession, base_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Ride events paired with the named points within ``radius_km``."""
    return geo_ops.rides_near_points(_rides(spark, base_dir), read_table(spark, base_dir, "geo_points"),
                                     radius_km)


def place_demand(spark: SparkSession, base_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Per named place and hour, how many rides start and how many end within ``radius_km``."""
    return geo_ops.place_demand(_rides(spark, base_dir), read_table(spark, base_dir, "geo_points"), radius_km)


def ride_heading_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides per integer direction angle."""
    return geo_ops.ride_heading_histogram(_rides(spark, base_dir))


def ride_count_per_driver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rides each driver started."""
    starts = _rides(spark, base_dir).where(F.col("is_start"))
    return starts.groupBy("driver_id").agg(F.count_distinct("ride_id").alias("rides"))


def tips_by_pickup_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides and exact tip totals per pickup grid cell over the enriched pairs."""
    pairs = geo_ops.start_cells(joins.enrich_rides_with_fares(_rides(spark, base_dir), _fares(spark, base_dir)))
    return (pairs.groupBy("cell")
            .agg(F.count_distinct("ride_id").alias("rides"),
                 F.coalesce(exact_sum("tip"), F.lit(0.0)).alias("tips")))


def long_rides_by_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-ride alerts per pickup grid cell."""
    alerts = joins.long_rides(_rides(spark, base_dir), "2 hours", keep=("start_lon", "start_lat"))
    return geo_ops.start_cells(alerts).groupBy("cell").agg(F.count(F.lit(1)).alias("alerts"))


def driver_stints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches in which a driver drove on without a break of 30 minutes; over two hours is a fatigue risk."""
    return fleet.driver_stints(_rides(spark, base_dir))


def fleet_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour, the most rides under way at once, when that was first, and the mean, to size the fleet."""
    return fleet.fleet_occupancy(_rides(spark, base_dir))


def rides_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rides started in each hour of start time."""
    starts = _rides(spark, base_dir).where(F.col("is_start")).select("ride_id", "start_time")
    return windows.tumbling_aggregate(starts, [], "start_time", "1 hour",
                                      [F.count_distinct("ride_id").alias("rides")]) \
        .select("window_start", "window_end", "rides")


def payment_type_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour and normalised payment type: fares, exact tip total and mean tip.

    Payment types are trimmed and upper-cased; null, empty and unrecognised
    values are reported as UNKNOWN.  A null tip counts as missing.
    """
    fares = _fares(spark, base_dir)
    kind = F.upper(F.trim(F.col("payment_type")))
    fares = fares.withColumn("payment", F.when(kind.isin("CARD", "CASH"), kind).otherwise(F.lit("UNKNOWN")))
    return windows.tumbling_aggregate(
        fares, ["payment"], "start_time", "1 hour",
        [F.count(F.lit(1)).alias("fares"),
         F.coalesce(exact_sum("tip"), F.lit(0.0)).alias("tips"),
         exact_avg("tip").alias("mean_tip")]
    ).select("window_start", "window_end", "payment", "fares", "tips", "mean_tip")

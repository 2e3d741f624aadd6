"""How rides lie in time: a driver's stretches of work and the number of rides under way.

Both take finished rides with start_time and end_time, times in microseconds inside.
A ride is under way from its start up to, but not at, its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.operators.keyed import running_aggregates, time_chunk, with_previous

SECOND = 1_000_000
HOUR = 3600 * SECOND
MINUTE = 60 * SECOND


def finished_rides(rides: DataFrame) -> DataFrame:
    """Each ride with an END row once, if it ends after its start: ride_id, driver_id, started, ended."""
    ends = rides.where(~F.col("is_start") & (F.col("end_time") > F.col("start_time"))).dropDuplicates(["ride_id"])
    return ends.select("ride_id", "driver_id", F.unix_micros("start_time").alias("started"),
                       F.unix_micros("end_time").alias("ended"))


def driver_stints(rides: DataFrame, pause_seconds: int = 1800, limit_seconds: int = 7200,
                  chunk_rows: int = 1 << 16) -> DataFrame:
    """Stretches in which a driver had no break of ``pause_seconds`` or more between rides.

    ``driving_seconds`` counts overlapping rides once and shorter breaks not at
    all; ``too_long`` marks more than ``limit_seconds`` of it.  A driver's rides are
    scanned in chunks of at most ``chunk_rows`` start times.
    """
    starts = (finished_rides(rides).groupBy("driver_id", "started")
              .agg(F.max("ended").alias("ended"), F.count(F.lit(1)).alias("rides"))
              .withColumn("second", F.floor(F.col("started") / SECOND)))
    chunk = time_chunk(starts, "driver_id", "second", "started", chunk_rows)
    busy = running_aggregates(starts, "driver_id", "started", chunk, {"busy_until": ("max", "ended")})
    busy = with_previous(busy, "driver_id", "started", chunk, ["busy_until"])
    before = F.col("prev_busy_until")
    opens = before.isNull() | (F.col("started") - before >= pause_seconds * SECOND)
    driven = F.greatest(F.col("ended") - F.greatest(F.col("started"), before), F.lit(0))
    marked = busy.withColumn("opened", F.when(opens, F.col("started"))).withColumn("driven", driven)
    stints = (running_aggregates(marked, "driver_id", "started", chunk, {"stint": ("max", "opened")})
              .groupBy("driver_id", "stint")
              .agg(F.max("ended").alias("ended"), F.sum("rides").alias("rides"), F.sum("driven").alias("driven")))
    return stints.select("driver_id", F.timestamp_micros("stint").alias("stint_start"),
                         F.timestamp_micros("ended").alias("stint_end"), "rides",
                         (F.col("driven") / SECOND).alias("driving_seconds"),
                         (F.col("driven") > limit_seconds * SECOND).alias("too_long"))


def fleet_occupancy(rides: DataFrame) -> DataFrame:
    """Per hour with a ride under way: the most rides at one moment, the first such moment, and the mean.

    Starts and ends are added up per moment first.  Minutes are then scanned
    within their hour and hours one after the other, so that no task sees all moments.
    """
    def hour_of(time):
        return time - F.pmod(time, F.lit(HOUR))

    started, ended = F.col("started"), F.col("ended")
    # The openings of the two hours change nothing, but give every hour its first moment.
    changes = F.array(*[F.struct(t.alias("moment"), F.lit(n).cast("long").alias("change")) for t, n in
                        ((started, 1), (ended, -1), (hour_of(started), 0), (hour_of(ended), 0))])
    moments = (finished_rides(rides).select(F.inline(changes)).groupBy("moment").agg(F.sum("change").alias("change"))
               .withColumn("hour", hour_of(F.col("moment"))))
    within = running_aggregates(moments, "hour", "moment", F.floor(F.col("moment") / MINUTE), {"more": ("sum", "change")})
    left = (F.col("hour") + HOUR - F.col("moment")).cast("decimal(20,0)")
    hours = within.groupBy("hour").agg(
        F.max(F.struct("more", (-F.col("moment")).alias("earliest"))).alias("top"), F.sum("change").alias("change"),
        F.sum(F.col("change") * left).alias("time"))
    in_order = Window.orderBy("hour")
    carried = F.coalesce(F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = hours.select("hour", "top", "time", "change", carried.alias("carried"), F.lead("hour").over(in_order).alias("next"))
    # Hours in which no ride starts or ends, but some are under way, follow the hour before them.
    after = F.col("carried") + F.col("change")
    quiet = hours.where((after > 0) & (F.col("next") > F.col("hour") + HOUR)).select(
        F.explode(F.sequence(F.col("hour") + HOUR, F.col("next") - HOUR, F.lit(HOUR))).alias("hour"), after.alias("peak"))
    quiet = quiet.select("hour", "peak", F.col("hour").alias("moment"), F.col("peak").cast("double").alias("mean_rides"))
    busy = hours.select("hour", (F.col("carried") + F.col("top.more")).alias("peak"), (-F.col("top.earliest")).alias("moment"),
                        ((F.col("time") + F.col("carried") * F.lit(HOUR)).cast("double") / HOUR).alias("mean_rides"))
    return busy.where(F.col("peak") > 0).unionByName(quiet).select(
        F.timestamp_micros("hour").alias("window_start"), F.timestamp_micros(F.col("hour") + HOUR).alias("window_end"),
        "peak", F.timestamp_micros("moment").alias("peak_time"), "mean_rides")

"""Sensor jobs over ``sensor_readings`` (typed readings in arrival order)
and ``sensor_lines`` (raw comma-separated lines from a topic)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators import (alerts, lateness, parsing, routing, running, state, udfs, windows)
from eventloom.session import new_work_dir
from eventloom.sources.tables import read_table


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


def _parsed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsing.valid_readings(parsing.parse_lines(read_table(spark, base_dir, "sensor_lines")))


# --- projections, filters and routing ----------------------------------------

def reading_projection(spark, base_dir):
    """Each reading as (seq, id, temperature, timestamp) paired with a count of one."""
    return routing.project_with_one(_readings(spark, base_dir))


def prefix_filter(spark, base_dir, prefix: str = "sensor_1"):
    """Readings whose id starts with the prefix (so 'sensor_1' also keeps 'sensor_10')."""
    return routing.id_prefix_filter(_readings(spark, base_dir), prefix).select("seq", "id", "timestamp",
                                                                              "temperature")


def table_select_filter(spark, base_dir, sensor_id: str = "sensor_1"):
    """id and temperature of one sensor through the DataFrame API."""
    return routing.select_sensor(_readings(spark, base_dir), sensor_id)


def sql_select_filter(spark, base_dir, sensor_id: str = "sensor_1"):
    """The same select-and-filter as SQL text over a view named ``sensor``."""
    return routing.select_sensor_sql(spark, _readings(spark, base_dir), "sensor", sensor_id)


def threshold_routing(spark, base_dir, threshold: float = 30.0):
    """Readings above the threshold go to the main output 'high', the rest to the side output 'low'.

    Both outputs are written in one pass (``route=high`` and ``route=low``);
    the result is the union of what they hold, with the route as a column.
    """
    out = os.path.join(new_work_dir(spark, "threshold_routing"), "outputs")
    routed = routing.route_by_threshold(_readings(spark, base_dir), threshold)
    routing.deliver_routes(routed, out)
    return routing.read_routes(spark, out, routed.schema).select("seq", "id", "timestamp", "temperature", "route")


def union_readings(spark, base_dir):
    """Typed readings and valid parsed topic lines as one stream of readings, duplicates kept."""
    return routing.union_readings(_readings(spark, base_dir), _parsed_lines(spark, base_dir))


def processing_time_column(spark, base_dir):
    """Each reading with the wall-clock time at which the job handled it."""
    return _readings(spark, base_dir).withColumn("proc_time", F.current_timestamp())


# --- aggregates -------------------------------------------------------------

def group_count(spark, base_dir):
    """Count of readings per sensor id."""
    return running.group_count(_readings(spark, base_dir))


def running_min(spark, base_dir):
    """Rolling minimum per sensor, other fields held from the sensor's first reading."""
    return running.running_min(_readings(spark, base_dir))


def running_min_latest(spark, base_dir):
    """Rolling minimum per sensor with the newest arrival's own timestamp."""
    return running.running_min_latest(_readings(spark, base_dir))


def retract_changelog(spark, base_dir):
    """The per-sensor count as insert/retract changes."""
    return running.retract_changelog(_readings(spark, base_dir))


def over_rows_count_avg(spark, base_dir):
    """Count and average over the current and two preceding readings in event-time order."""
    return state.over_rows_count_avg(_readings(spark, base_dir))


def top2_per_sensor(spark, base_dir):
    """The two highest temperatures per sensor, ranked."""
    return state.top_k_per_key(_readings(spark, base_dir), 2)


def keyed_state_profile(spark, base_dir):
    """Per sensor: rows, last temperature, recent temperatures, minimum, last timestamp."""
    return state.keyed_state_profile(_readings(spark, base_dir))


def event_time_followup(spark, base_dir):
    """Distinct per-sensor timers one minute after each reading."""
    return state.event_time_followups(_readings(spark, base_dir), 60)


# --- alerts -----------------------------------------------------------------

def jump_alert(spark, base_dir):
    """Jumps of more than 10 degrees between a sensor's consecutive readings."""
    return alerts.jump_alerts(_readings(spark, base_dir), 10.0, from_zero=False)


def jump_alert_from_zero(spark, base_dir):
    """As jump_alert, with the first reading compared against 0.0."""
    return alerts.jump_alerts(_readings(spark, base_dir), 10.0, from_zero=True)


def rising_alert(spark, base_dir):
    """Rises not followed by a fall within 10 seconds of event time."""
    return alerts.rising_alerts(_readings(spark, base_dir), 10)


def sensor_gap_report(spark, base_dir, limit_seconds: float = 60):
    """Valid lines that arrive over a minute after their sensor's previous one, to find silent sensors."""
    parsed = parsing.parse_lines(read_table(spark, base_dir, "sensor_lines"))
    return alerts.arrival_gaps(parsed.where("p.reason is null").select("msg_offset", "p.id", "arrival_ts"), limit_seconds)


# --- windows ----------------------------------------------------------------

def tumbling_min_latest(spark, base_dir):
    """Per sensor and 15 s window: minimum temperature and the last arrival's timestamp."""
    return windows.tumbling_min_latest(_readings(spark, base_dir), "15 seconds")


def tumbling_count_avg(spark, base_dir):
    """Per sensor and 10 s window: count and average, as SQL over a view (same rows as the
    DataFrame form ``windows.tumbling_count_avg``)."""
    _readings(spark, base_dir).createOrReplaceTempView("sensor")
    return windows.tumbling_count_avg_sql(spark, "sensor", "10 seconds")


def sliding_time_window(spark, base_dir):
    """Per sensor: count and minimum over 15 s windows sliding every 3 s."""
    return windows.sliding_count_min(_readings(spark, base_dir), "15 seconds", "3 seconds")


def session_window(spark, base_dir):
    """Per sensor: sessions closed by a 10 s gap, with count and minimum."""
    return windows.session_windows(_readings(spark, base_dir), 10)


def window_min_by(spark, base_dir):
    """Per sensor and 15 s window: the whole reading with the minimum temperature."""
    return windows.window_min_by(_readings(spark, base_dir), "15 seconds")


def count_window(spark, base_dir):
    """Per sensor: one result per two consecutive arrivals."""
    return windows.count_windows(_readings(spark, base_dir), 2)


def sliding_count_window(spark, base_dir):
    """Per sensor: at every second arrival, the last five arrivals."""
    return windows.sliding_count_windows(_readings(spark, base_dir), 5, 2)


# --- event time and late data -------------------------------------------------

def event_time_watermark(spark, base_dir):
    """Event time and the 3 s bounded-delay watermark after each arrival."""
    return lateness.watermark_per_row(_readings(spark, base_dir), 3)


def allowed_lateness_updates(spark, base_dir):
    """15 s minimum windows with a 3 s watermark delay and 60 s allowed lateness.

    Readings are tagged once; those that come too late for their window go to the
    job's late output, ``late`` beside the tagged rows.
    """
    work = new_work_dir(spark, "allowed_lateness_updates")
    tagged = lateness.classify_lateness(_readings(spark, base_dir), 15, 3, 60)
    tagged.write.parquet(os.path.join(work, "tagged"))
    tagged = spark.read.schema(tagged.schema).parquet(os.path.join(work, "tagged"))
    lateness.dropped_rows(tagged).write.parquet(os.path.join(work, "late"))
    return lateness.window_firings(tagged, 3)


def late_data_side_output(spark, base_dir):
    """Readings whose window had expired (beyond the allowed lateness) on arrival."""
    return lateness.late_side_output(_readings(spark, base_dir), 15, 3, 60)


# --- user functions ---------------------------------------------------------

def udf_scalar_hash(spark, base_dir, factor: int = 23):
    """Scaled 32-bit string hash of every id, through a user function registered for SQL."""
    udfs.register_hash_udf(spark, "hash_code", factor)
    _readings(spark, base_dir).createOrReplaceTempView("readings")
    return spark.sql("SELECT seq, id, timestamp, hash_code(id) AS hash FROM readings")


def udaf_avg(spark, base_dir):
    """Average temperature per sensor, by a user aggregate function that keeps a sum and a count."""
    udfs.register_average(spark, "avg_temp")
    _readings(spark, base_dir).createOrReplaceTempView("readings")
    return spark.sql("SELECT id, avg_temp(sum(s.total), sum(s.rest), sum(s.n)) AS avg_temp "
                     "FROM (SELECT id, avg_temp_state(temperature) AS s FROM readings) GROUP BY id")


def udtf_lateral_split(spark, base_dir):
    """Every reading joined laterally with the pieces of its id split on '_'."""
    return udfs.split_pieces(_readings(spark, base_dir))


def flat_aggregate_udf(spark, base_dir):
    """A table-aggregate user function (top two temperatures) applied per sensor."""
    return udfs.top2_table_aggregate(_readings(spark, base_dir))


def rich_map_lifecycle(spark, base_dir):
    """Label each reading through a per-task resource opened and closed around the task."""
    return udfs.map_with_lifecycle(_readings(spark, base_dir), "temperature")

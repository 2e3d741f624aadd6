"""Event time, watermarks and late data in batch.

A watermark is a running maximum of event time over *all* keys in arrival
order, minus a delay.  It is computed as a parallel prefix scan: the arrival
order is cut into chunks, each chunk's maximum is taken, a running maximum
runs over the small per-chunk table, and the rows of each chunk are finished
inside their chunk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.numbers import nan_as_null
from eventloom.functions.text import space_tokens
from eventloom.operators import keyed


def running_max_in_order(df: DataFrame, order: str, value: str, chunk_width: int = keyed.SEQ_CHUNK,
                         upto: str = "max_upto", before: str = "max_before") -> DataFrame:
    """Add the maximum of ``value`` over rows with order at most (``upto``) and
    strictly before (``before``) each row; ``order`` must be unique."""
    d = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_width)))
    per_chunk = d.groupBy("_chunk").agg(F.max(value).alias("_cmax"))
    carry = per_chunk.select(
        "_chunk",
        F.max("_cmax").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    inner = Window.partitionBy("_chunk").orderBy(order)
    return (d.join(carry, "_chunk")
            .withColumn(before, F.greatest(F.col("_carry"),
                                           F.max(value).over(inner.rowsBetween(Window.unboundedPreceding, -1))))
            .withColumn(upto, F.greatest(F.col("_carry"), F.max(value).over(inner.rowsBetween(
                Window.unboundedPreceding, 0))))
            .drop("_chunk", "_carry"))


def watermark_per_row(readings: DataFrame, delay_seconds: int = 3,
                      chunk_width: int = keyed.SEQ_CHUNK) -> DataFrame:
    """Event time and the watermark after each arrival (largest time so far minus delay)."""
    d = running_max_in_order(readings.select("seq", "id", "timestamp"), "seq", "timestamp", chunk_width)
    return d.select("seq", "id", F.timestamp_seconds("timestamp").alias("event_time"),
                    F.timestamp_seconds(F.col("max_upto") - delay_seconds).alias("watermark"))


def classify_lateness(readings: DataFrame, size_seconds: int = 15, delay_seconds: int = 3,
                      lateness_seconds: int = 60, chunk_width: int = keyed.SEQ_CHUNK) -> DataFrame:
    """Tag each reading with its window and lateness class.

    ``wm`` is the watermark before the row arrives (largest earlier timestamp
    minus delay).  With window end ``e``: ``on_time`` if ``wm < e``,
    ``late`` (admitted, updates the window) if ``e <= wm < e + lateness``,
    else ``dropped`` (goes to the late output only).
    """
    d = running_max_in_order(readings, "seq", "timestamp", chunk_width)
    d = (d.withColumn("wm", F.col("max_before") - delay_seconds)
         .withColumn("w_start", F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(size_seconds)))
         .withColumn("w_end", F.col("w_start") + size_seconds))
    cls = (F.when(F.col("wm").isNull() | (F.col("wm") < F.col("w_end")), F.lit("on_time"))
           .when(F.col("wm") < F.col("w_end") + lateness_seconds, F.lit("late"))
           .otherwise(F.lit("dropped")))
    return d.withColumn("lateness", cls)


def allowed_lateness_firings(readings: DataFrame, size_seconds: int = 15, delay_seconds: int = 3,
                             lateness_seconds: int = 60, chunk_width: int = keyed.SEQ_CHUNK) -> DataFrame:
    """Every firing of the per-id minimum windows with allowed lateness (see ``window_firings``)."""
    return window_firings(classify_lateness(readings, size_seconds, delay_seconds, lateness_seconds, chunk_width),
                          delay_seconds)


def first_to_reach(ends: DataFrame, records: DataFrame, stretch_seconds: int = 86_400) -> DataFrame:
    """``(w_end, fired_by)``: the first of ``records`` whose watermark reaches each window end.

    ``records`` are the rows ``(seq, wm)`` that raised the watermark, so a later
    one is also a higher one.  Times are cut into stretches; an end that no
    record of its stretch reaches is reached by the first of the next ones.
    """
    times = ends.select(F.col("w_end").alias("t"), F.lit(None).cast("long").alias("seq")).unionByName(
        records.select(F.col("wm").alias("t"), "seq")).withColumn("stretch", F.floor(F.col("t") / stretch_seconds))
    later = Window.orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    first = times.groupBy("stretch").agg(F.min("seq").alias("first")).select(
        "stretch", F.min("first").over(later).alias("next"))
    from_end = Window.partitionBy("stretch").orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, 0)
    reached = times.withColumn("here", F.min("seq").over(from_end)).where(F.col("seq").isNull())
    return reached.join(first, "stretch").select(F.col("t").alias("w_end"), F.coalesce("here", "next").alias("fired_by"))


def window_firings(classified: DataFrame, delay_seconds: int = 3) -> DataFrame:
    """Firings of per-id minimum windows, from the rows of ``classify_lateness``.

    A window holding on-time rows fires once when the watermark first reaches
    its end (``fired_by`` = the arriving row that moved it there, 0 when only
    the end of input closes it).  Each admitted late row fires its window again
    at once with all rows admitted so far.
    """
    c = classified.withColumn("_t", nan_as_null("temperature"))
    on_time = (c.where(F.col("lateness") == "on_time")
               .groupBy("id", "w_start", "w_end")
               .agg(F.min("_t").alias("ot_min"), F.max_by("timestamp", "seq").alias("ot_last")))
    records = (c.where(F.col("max_before").isNull() | (F.col("timestamp") > F.col("max_before")))
               .select("seq", (F.col("timestamp") - delay_seconds).alias("wm")).where("wm is not null"))
    passes = first_to_reach(on_time.select("w_end").where("w_end is not null").distinct(), records)
    on_time_firings = (on_time.join(passes, "w_end", "left")
                       .select("id", "w_start", "w_end", F.coalesce("fired_by", F.lit(0)).alias("fired_by"),
                               F.col("ot_min").alias("min_temperature"),
                               F.col("ot_last").alias("last_timestamp")))
    late = c.where(F.col("lateness") == "late").select("id", "w_start", "w_end", "seq", "timestamp", "_t")
    so_far = Window.partitionBy("id", "w_start").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    late_firings = (late.withColumn("_lmin", F.min("_t").over(so_far))
                    .join(on_time.select("id", "w_start", "ot_min"), ["id", "w_start"], "left")
                    .select("id", "w_start", "w_end", F.col("seq").alias("fired_by"),
                            F.least("ot_min", "_lmin").alias("min_temperature"),
                            F.col("timestamp").alias("last_timestamp")))
    return window_times(on_time_firings.unionByName(late_firings))


WINDOW_STATE = ("id string, w_start bigint, w_end bigint, low double, last struct<seq: bigint, timestamp: bigint>, "
                "on_time boolean, fired boolean")


def next_firings(readings: DataFrame, held: DataFrame, size_seconds: int = 15, delay_seconds: int = 3,
                 lateness_seconds: int = 60, keep: Callable[[DataFrame], DataFrame] = lambda df: df
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``allowed_lateness_firings`` for the next readings in seq order: firings, new state, expired readings.

    ``held`` is the state after the readings before (``WINDOW_STATE``): every window that can
    still change, and one row without a window whose ``last`` carries the newest seq and
    the largest timestamp.  The watermark moves after every reading, so the firings do
    not depend on how the readings are cut.

    All three results read the classified readings and the open windows, some of them
    several times; ``keep`` may store these two once they are computed.
    """
    spark = readings.sparkSession
    clock = held.where("w_start is null").select("last.seq", "id", "last.timestamp", F.lit(None).cast("double").alias("temperature"),
                                                 F.lit(True).alias("_clock"))
    rows = readings.select("seq", "id", "timestamp", "temperature", F.lit(False).alias("_clock")).unionByName(clock)
    tagged = keep(classify_lateness(rows, size_seconds, delay_seconds, lateness_seconds).withColumn("_t", nan_as_null("temperature")))
    now = tagged.agg(F.max("seq").alias("seq"), F.max("timestamp").alias("timestamp")).first()
    tagged = tagged.where(~F.col("_clock"))
    window, last = ["id", "w_start", "w_end"], F.struct("seq", "timestamp").alias("last")
    on_time = tagged.where("lateness = 'on_time'").select(*window, F.col("_t").alias("low"), last, F.lit(True).alias("on_time"),
                                                          F.lit(False).alias("fired"))
    open_ = held.where("w_start is not null").unionByName(on_time).groupBy(*window).agg(
        F.min("low").alias("low"), F.max("last").alias("last"), F.max("on_time").alias("on_time"), F.max("fired").alias("fired"))
    records = (tagged.where(F.col("max_before").isNull() | (F.col("timestamp") > F.col("max_before")))
               .select("seq", (F.col("timestamp") - delay_seconds).alias("wm")))
    ends = held.where("w_start is not null and not fired").select("w_end").unionByName(on_time.select("w_end")).distinct()
    passes = first_to_reach(ends, records)
    open_ = keep(open_.join(passes, "w_end", "left"))
    firings = open_.where("not fired and fired_by is not null").select(
        *window, "fired_by", F.col("low").alias("min_temperature"), F.col("last.timestamp").alias("last_timestamp"))
    late = tagged.where("lateness = 'late'").select(*window, "seq", "timestamp", "_t")
    so_far = Window.partitionBy("id", "w_start").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    again = late.withColumn("_low", F.min("_t").over(so_far)).join(open_.select("id", "w_start", "low"), ["id", "w_start"], "left")
    firings = firings.unionByName(again.select(*window, F.col("seq").alias("fired_by"), F.least("low", "_low").alias("min_temperature"),
                                               F.col("timestamp").alias("last_timestamp")))
    after = open_.select(*window, "low", "last", "on_time", (F.col("fired") | F.col("fired_by").isNotNull()).alias("fired"))
    after = after.unionByName(late.select(*window, F.col("_t").alias("low"), last, F.lit(False).alias("on_time"),
                                          F.lit(True).alias("fired")))
    after = after.groupBy(*window).agg(F.min("low").alias("low"), F.max(F.when(F.col("on_time"), F.col("last"))).alias("last"),
                                       F.max("on_time").alias("on_time"), F.max("fired").alias("fired"))
    if now.seq is not None:
        after = after.where(F.col("w_end") + lateness_seconds > now.timestamp - delay_seconds).unionByName(
            spark.createDataFrame([(None, None, None, None, (now.seq, now.timestamp), False, False)], WINDOW_STATE))
    return window_times(firings), after, dropped_rows(tagged)


def last_firings(held: DataFrame) -> DataFrame:
    """The firings of windows that only the end of input closes, from the state of ``next_firings``."""
    return window_times(held.where("w_start is not null and on_time and not fired").select(
        "id", "w_start", "w_end", F.lit(0).cast("long").alias("fired_by"), F.col("low").alias("min_temperature"),
        F.col("last.timestamp").alias("last_timestamp")))


def window_times(firings: DataFrame) -> DataFrame:
    return firings.select("id", F.timestamp_seconds("w_start").alias("window_start"),
                          F.timestamp_seconds("w_end").alias("window_end"), "fired_by", "min_temperature", "last_timestamp")


def late_side_output(readings: DataFrame, size_seconds: int = 15, delay_seconds: int = 3,
                     lateness_seconds: int = 60, chunk_width: int = keyed.SEQ_CHUNK) -> DataFrame:
    """Readings whose window had already expired when they arrived."""
    return dropped_rows(classify_lateness(readings, size_seconds, delay_seconds, lateness_seconds, chunk_width))


def dropped_rows(classified: DataFrame) -> DataFrame:
    """The rows of ``classify_lateness`` that no window takes."""
    return classified.where(F.col("lateness") == "dropped").select("seq", "id", "timestamp", "temperature")


def parse_timed_words(lines: DataFrame) -> DataFrame:
    """``<epoch ms> <word>`` lines to (msg_offset, event_ms, word); invalid lines are skipped."""
    toks = lines.select("msg_offset", space_tokens("value").alias("t"))
    first = F.get(F.col("t"), 0)
    ms = F.when(first.rlike("^[+-]?[0-9]+$"), first.try_cast("bigint"))
    return (toks.where(F.size("t") >= 2)
            .select("msg_offset", ms.alias("event_ms"), F.get(F.col("t"), 1).alias("word"))
            .where(F.col("event_ms").isNotNull()))


def tumbling_word_count(lines: DataFrame, size_ms: int = 5000, chunk_width: int = keyed.SEQ_CHUNK) -> DataFrame:
    """Count each word per event-time window with a zero-delay watermark.

    A row is dropped as late when an earlier-arriving valid row already has event
    time at or after the end of the row's window.
    """
    words = parse_timed_words(lines)
    d = running_max_in_order(words, "msg_offset", "event_ms", chunk_width)
    d = d.withColumn("w_start", F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(size_ms)))
    kept = d.where(F.col("max_before").isNull() | (F.col("max_before") < F.col("w_start") + size_ms))
    return (kept.groupBy("word", "w_start").agg(F.count(F.lit(1)).alias("n"))
            .select("word", F.timestamp_millis("w_start").alias("window_start"),
                    F.timestamp_millis(F.col("w_start") + size_ms).alias("window_end"), "n"))

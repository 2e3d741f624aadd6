"""Streaming jobs.

Each job replays its stored input as a stream of arrival-ordered slices
(:mod:`eventloom.sources.replay`), runs the streaming query with a
checkpoint, is stopped after every slice and resumed from its checkpoint for
the next, and returns what its sink holds at the end.
Work folders are created under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.numbers import nan_as_null
from eventloom.functions.text import double_text, reading_record, space_tokens, word_tokens
from eventloom.operators import alerts, lateness, parsing, rollup, windows
from eventloom.plans import taxi
from eventloom.session import new_work_dir
from eventloom.sinks import files, jdbc, keyed_store, topics
from eventloom.sources.replay import Replay
from eventloom.sources.tables import SCHEMAS, read_table
from eventloom.streaming import carried
from eventloom.streaming.first_deliveries import FirstDeliveries
from eventloom.streaming.runner import run_available

def _readings_replay(spark, base_dir, work, rows_per_slice: int | None = None) -> Replay:
    readings = read_table(spark, base_dir, "sensor_readings")
    return Replay(spark, readings, os.path.join(work, "source"), "seq", SCHEMAS["sensor_readings"], rows_per_slice)


# --- ingestion -----------------------------------------------------------------

def event_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay readings in arrival order and land an append-only copy with event time."""
    work = new_work_dir(spark, "event_replay")
    rp = _readings_replay(spark, base_dir, work)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "checkpoint")

    def start():
        s = windows.event_time(rp.stream())
        run_available(s.writeStream.format("parquet").option("path", out)
                      .option("checkpointLocation", ckpt).outputMode("append"))
    rp.run_by_slice(start)
    return spark.read.parquet(out).select("seq", "id", "timestamp", "temperature", "event_time")


def deduplicated_readings(spark: SparkSession, base_dir: str, rows_per_slice: int | None = None) -> DataFrame:
    """Each sensor reading once, as first delivered; repeats go to a log beside the clean table."""
    work = new_work_dir(spark, "deduplicated_readings")
    return _carried_job(spark, base_dir, work, FirstDeliveries(os.path.join(work, "readings")), rows_per_slice).read(spark)


def ingest_topic_batch(out_dir: str):
    """``foreachBatch`` body: parse lines, write valid readings and quarantined lines of the batch.

    It returns the valid readings as they are stored.
    """
    def write(batch: DataFrame, batch_id: int) -> DataFrame:
        parsed = parsing.parse_lines(batch)
        rows = parsed.select(
            "msg_offset", "arrival_ts", F.col("p.id").alias("id"), F.col("p.timestamp").alias("timestamp"),
            F.col("p.temperature").alias("temperature"),
            F.when(F.col("p.reason").isNotNull(), F.col("value")).alias("value"),
            F.col("p.reason").alias("reason"),
            F.when(F.col("p.reason").isNull(), "valid").otherwise("quarantine").alias("status"))
        out = os.path.join(out_dir, f"batch_id={batch_id}")
        rows.write.mode("overwrite").partitionBy("status").parquet(out)
        return batch.sparkSession.read.schema(rows.schema).parquet(out).where("status = 'valid'")
    return write


def sensor_topic_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream topic lines into the typed readings table and a quarantine, surviving a restart."""
    work = new_work_dir(spark, "sensor_topic_ingest")
    lines = read_table(spark, base_dir, "sensor_lines")
    rp = Replay(spark, lines, os.path.join(work, "topic"), "msg_offset", SCHEMAS["sensor_lines"])
    out, ckpt = os.path.join(work, "tables"), os.path.join(work, "checkpoint")

    def start():
        run_available(rp.stream().writeStream.foreachBatch(ingest_topic_batch(out))
                      .option("checkpointLocation", ckpt))
    rp.run_by_slice(start)
    return (spark.read.parquet(out).where(F.col("status") == "valid")
            .select("msg_offset", "id", "timestamp", "temperature"))


# --- sensor state on streams ---------------------------------------------------

def checkpoint_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor count and minimum kept in streaming state across a stop and restart."""
    work = new_work_dir(spark, "checkpoint_resume")
    rp = _readings_replay(spark, base_dir, work)
    store = keyed_store.FileStore(os.path.join(work, "store"))
    ckpt = os.path.join(work, "checkpoint")

    def start():
        agg = (rp.stream().groupBy("id")
               .agg(F.count(F.lit(1)).alias("readings"), F.min(nan_as_null("temperature")).alias("min_temperature"))
               .withColumn("order", F.lit(0)))
        run_available(agg.writeStream.outputMode("update").foreachBatch(store.write_batch)
                      .option("checkpointLocation", ckpt))
    rp.run_by_slice(start)
    return store.read_latest(spark, "id", "order").select("id", "readings", "min_temperature")


def sensor_topic_jump_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse topic lines and alert on jumps above 10 degrees per sensor, on a stream."""
    work = new_work_dir(spark, "sensor_topic_jump_alerts")
    lines = read_table(spark, base_dir, "sensor_lines")
    rp = Replay(spark, lines, os.path.join(work, "topic"), "msg_offset", SCHEMAS["sensor_lines"])
    jumps = carried.jump_alerts(os.path.join(work, "alerts"), 10.0)

    def start():
        parsed = parsing.parse_lines(rp.stream())
        run_available(parsing.valid_readings(parsed).writeStream.foreachBatch(jumps)
                      .option("checkpointLocation", os.path.join(work, "ckpt_alerts")))
        run_available(parsing.quarantined_lines(parsed).writeStream.format("parquet")
                      .option("path", os.path.join(work, "quarantine"))
                      .option("checkpointLocation", os.path.join(work, "ckpt_quarantine")))
    rp.run_by_slice(start)
    return jumps.read(spark).select("msg_offset", "id", "previous", "current")


def sensor_alert_feed(spark: SparkSession, base_dir: str, rows_per_slice: int | None = None) -> DataFrame:
    """One table of alerts from the topic lines: temperature jumps, and rises that hold for 10 seconds.

    Invalid lines are quarantined beside the alerts.
    """
    work = new_work_dir(spark, "sensor_alert_feed")
    lines = read_table(spark, base_dir, "sensor_lines")
    rp = Replay(spark, lines, os.path.join(work, "topic"), "msg_offset", SCHEMAS["sensor_lines"], rows_per_slice)
    feed, ingest = carried.alert_feed(os.path.join(work, "alerts")), ingest_topic_batch(os.path.join(work, "lines"))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        # The feed reads its lines several times, so they are parsed once and stored.
        feed(ingest(batch, batch_id).select("msg_offset", "id", "arrival_ts", "temperature"), batch_id)

    rp.run_by_slice(lambda: run_available(rp.stream().writeStream.foreachBatch(deliver)
                                          .option("checkpointLocation", os.path.join(work, "checkpoint"))))
    return feed.read(spark).unionByName(alerts.ended_timers(feed.state(spark)))


def top2_changelog(spark: SparkSession, base_dir: str, rows_per_slice: int | None = None) -> DataFrame:
    """Each sensor's two highest temperatures as withdrawn and inserted results, on a stream."""
    work = new_work_dir(spark, "top2_changelog")
    return _carried_job(spark, base_dir, work, carried.top2_changelog(os.path.join(work, "changes")), rows_per_slice).read(spark)


def stream_allowed_lateness(spark: SparkSession, base_dir: str, rows_per_slice: int | None = None) -> DataFrame:
    """15 s minimum windows that fire as the watermark passes and again for late readings, on a stream.

    Readings that come too late for their window go to the job's side output.
    """
    work = new_work_dir(spark, "stream_allowed_lateness")
    firings = _carried_job(spark, base_dir, work, carried.window_firings(os.path.join(work, "firings")), rows_per_slice)
    return firings.read(spark).unionByName(lateness.last_firings(firings.state(spark)))


def _carried_job(spark, base_dir, work, sink, rows_per_slice: int | None):
    """Run the readings stream through a sink that carries state, with a stop and restart between slices."""
    rp = _readings_replay(spark, base_dir, work, rows_per_slice)
    rp.run_by_slice(lambda: run_available(rp.stream().writeStream.foreachBatch(sink)
                                          .option("checkpointLocation", os.path.join(work, "checkpoint"))))
    return sink


# --- words on streams ------------------------------------------------------------

def _text_replay(spark, base_dir, work) -> Replay:
    text = read_table(spark, base_dir, "text_lines")
    return Replay(spark, text, os.path.join(work, "source"), "line_id", SCHEMAS["text_lines"])


def streaming_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count per exact word, one output per non-empty space-separated token."""
    work = new_work_dir(spark, "streaming_word_count")
    rp = _text_replay(spark, base_dir, work)
    counts = carried.running_counts(os.path.join(work, "counts"))

    def start():
        tokens = (rp.stream().select("line_id", F.filter(space_tokens("line"), lambda t: t != "").alias("t"))
                  .select("line_id", F.posexplode("t").alias("pos", "word"))
                  .select("line_id", (F.col("pos") + 1).cast("int").alias("position"), "word"))
        run_available(tokens.writeStream.foreachBatch(counts)
                      .option("checkpointLocation", os.path.join(work, "checkpoint")))
    rp.run_by_slice(start)
    return counts.read(spark).select("line_id", "position", "word", "count")


def running_word_count_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count per lower-cased word, each update also written as a '(word,count)' text line."""
    work = new_work_dir(spark, "running_word_count_text")
    rp = _text_replay(spark, base_dir, work)
    counts, text_out = carried.running_counts(os.path.join(work, "counts")), os.path.join(work, "text")

    def write(batch: DataFrame, batch_id: int) -> None:
        files.write_text(counts(batch, batch_id).select(F.concat(F.lit("("), "word", F.lit(","), F.col("count").cast("string"),
                                               F.lit(")")).alias("value")),
                         os.path.join(text_out, f"batch_id={batch_id}"), mode="overwrite")

    def start():
        tokens = (rp.stream().select("line_id", F.posexplode(word_tokens("line")).alias("pos", "word"))
                  .select("line_id", (F.col("pos") + 1).cast("int").alias("position"), "word"))
        run_available(tokens.writeStream.foreachBatch(write)
                      .option("checkpointLocation", os.path.join(work, "checkpoint")))
    rp.run_by_slice(start)
    return counts.read(spark).select("line_id", "position", "word", "count")


# --- taxi jobs on streams --------------------------------------------------------

def stream_hourly_top_driver(spark: SparkSession, base_dir: str, files_per_batch: int = 16) -> DataFrame:
    """Hourly top-tipped driver over the fares stream in several micro-batches, with a stop before its end.

    Each hour is delivered once.  Fares may arrive in any order.
    """
    return taxi.hourly_top_driver(spark, base_dir, files_per_batch)


def stream_rides_fares_enrichment(spark: SparkSession, base_dir: str, files_per_batch: int = 16) -> DataFrame:
    """START rides paired with their fares over both streams in several micro-batches."""
    return taxi.rides_fares_enrichment(spark, base_dir, files_per_batch)


def stream_long_ride_alerts(spark: SparkSession, base_dir: str, files_per_batch: int = 16) -> DataFrame:
    """Long-ride alerts over the rides stream in several micro-batches, with a stop before its end."""
    return taxi.long_ride_alerts(spark, base_dir, files_per_batch)


# --- sinks fed by streams ---------------------------------------------------------

def rolling_file_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings as 'SensorReading(id,timestamp,temperature)' lines in rolling part files."""
    work = new_work_dir(spark, "rolling_file_sink")
    rp = _readings_replay(spark, base_dir, work)
    out = os.path.join(work, "out")

    def start():
        lines = rp.stream().select(reading_record("id", "timestamp", "temperature").alias("value"))
        run_available(files.rolling_text_writer(lines, out, os.path.join(work, "checkpoint")))
    rp.run_by_slice(start)
    return spark.read.text(out)


def _foreach_batch_job(spark, base_dir, name, sink) -> str:
    work = new_work_dir(spark, name)
    rp = _readings_replay(spark, base_dir, work)

    def start():
        run_available(rp.stream().writeStream.foreachBatch(sink)
                      .option("checkpointLocation", os.path.join(work, "checkpoint")))
    rp.run_by_slice(start)
    return work


def latest_temp_jdbc_upsert(spark: SparkSession, base_dir: str, url: str | None = None) -> DataFrame:
    """Keep table sensor_temp (id, temp) at the temperature of each sensor's latest arrival.

    Without ``url`` an embedded Derby database in the job's work folder is
    used; it is visible to this process only.
    """
    work = new_work_dir(spark, "latest_temp_jdbc_upsert")
    url = url or jdbc.embedded_url(os.path.join(work, "db"))
    sink = jdbc.JdbcUpsert(url, "sensor_temp", "id", "temp", "seq")
    sink.create(spark)

    def upsert(batch, batch_id):
        sink(batch.withColumnRenamed("temperature", "temp"), batch_id)
    rp = _readings_replay(spark, base_dir, work)

    def start():
        run_available(rp.stream().writeStream.foreachBatch(upsert)
                      .option("checkpointLocation", os.path.join(work, "checkpoint")))
    rp.run_by_slice(start)
    return sink.read(spark).select(F.col("id").cast("string").alias("id"), F.col("temp").cast("double"))


def _hash_job(spark, base_dir, name, field, value) -> DataFrame:
    work = new_work_dir(spark, name)
    sink = keyed_store.HashSink(keyed_store.FileStore(os.path.join(work, "store")), "sensor_temp", field, value)
    rp = _readings_replay(spark, base_dir, work)

    def start():
        run_available(rp.stream().writeStream.foreachBatch(sink)
                      .option("checkpointLocation", os.path.join(work, "checkpoint")))
    rp.run_by_slice(start)
    return sink.read(spark)


def sensor_hash_reversed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hash sensor_temp with the temperature text as field and the sensor id as value."""
    return _hash_job(spark, base_dir, "sensor_hash_reversed", double_text("temperature"), F.col("id"))


def sensor_hash_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hash sensor_temp with the sensor id as field and its latest temperature text as value."""
    return _hash_job(spark, base_dir, "sensor_hash_by_id", F.col("id"), double_text("temperature"))


def reading_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One index document {id, temperature, ts} per reading, all values as text."""
    work = new_work_dir(spark, "reading_documents")
    store = keyed_store.FileStore(os.path.join(work, "index"))
    doc = F.struct(F.col("id"), double_text("temperature").alias("temperature"),
                   F.col("timestamp").cast("string").alias("ts"))
    sink = keyed_store.DocumentAppendSink(store, "sensor", doc)
    rp = _readings_replay(spark, base_dir, work)

    def start():
        run_available(rp.stream().writeStream.foreachBatch(sink)
                      .option("checkpointLocation", os.path.join(work, "checkpoint")))
    rp.run_by_slice(start)
    docs = store.read_all(spark)
    parsed = F.from_json("doc", "id string, temperature string, ts string")
    return docs.select("seq", parsed.alias("d")).select("seq", "d.id", "d.temperature", "d.ts")


def sensor_count_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count per sensor upserted into index sensor-agg with the id as document id."""
    work = new_work_dir(spark, "sensor_count_upsert")
    store = keyed_store.FileStore(os.path.join(work, "index"))
    sink = keyed_store.DocumentUpsertSink(store, "sensor-agg", "id", F.struct("id", "count"))
    rp = _readings_replay(spark, base_dir, work)

    def start():
        counts = rp.stream().groupBy("id").agg(F.count(F.lit(1)).alias("count"))
        run_available(counts.writeStream.outputMode("update").foreachBatch(sink)
                      .option("checkpointLocation", os.path.join(work, "checkpoint")))
    rp.run_by_slice(start)
    return sink.read(spark).select("id", "count", "doc")


def sensor_hour_rollup(spark: SparkSession, base_dir: str, rows_per_slice: int | None = None) -> DataFrame:
    """Hourly summaries per sensor that late readings still update, rolled up per sensor, per hour and over all."""
    work = new_work_dir(spark, "sensor_hour_rollup")
    rp = _readings_replay(spark, base_dir, work, rows_per_slice)
    rollup.register_mean(spark)
    summaries = carried.hour_summaries(os.path.join(work, "summaries"))

    def start():
        run_available(rp.stream().writeStream.foreachBatch(summaries)
                      .option("checkpointLocation", os.path.join(work, "checkpoint")))
    rp.run_by_slice(start)
    return rollup.roll_up(summaries.state(spark))


# --- batch sinks -----------------------------------------------------------------

def csv_table_output(spark: SparkSession, base_dir: str, sensor_id: str = "sensor_1") -> DataFrame:
    """Append one sensor's (id, temperature) rows to a declared CSV table and read it back."""
    work = new_work_dir(spark, "csv_table_output")
    path = os.path.join(work, "output_table")
    rows = read_table(spark, base_dir, "sensor_readings").where(F.col("id") == sensor_id)
    files.append_csv_table(rows.select("id", "temperature"), path)
    return files.read_csv_table(spark, path)


def topic_lines_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish each valid parsed line as a 'SensorReading(...)' message; quarantine the rest."""
    work = new_work_dir(spark, "topic_lines_sink")
    parsed = parsing.parse_lines(read_table(spark, base_dir, "sensor_lines"))
    parsing.quarantined_lines(parsed).write.mode("append").parquet(os.path.join(work, "quarantine"))
    topics.write_topic_folder(topics.record_messages(parsing.valid_readings(parsed)), os.path.join(work, "topic"))
    return topics.read_topic_folder(spark, os.path.join(work, "topic"))


def topic_select_filter_csv(spark: SparkSession, base_dir: str, sensor_id: str = "sensor_1") -> DataFrame:
    """Topic-to-topic: a SQL query over a declared table of readings feeds a declared table of 'id,temperature'.

    The lines are replayed as a stream; invalid ones are skipped.
    """
    work = new_work_dir(spark, "topic_select_filter_csv")
    lines = read_table(spark, base_dir, "sensor_lines")
    rp = Replay(spark, lines, os.path.join(work, "input"), "msg_offset", SCHEMAS["sensor_lines"])
    readings = topics.TopicTable("sensor_input", "id STRING, timestamp BIGINT, temperature DOUBLE")
    chosen = topics.TopicTable("sensor_output", "id STRING, temperature DOUBLE")
    out = os.path.join(work, "topic")

    def start():
        readings.register(parsing.valid_lines(rp.stream()))
        rows = spark.sql("SELECT msg_offset, id, temperature FROM sensor_input WHERE id = :id", {"id": sensor_id})
        run_available(chosen.messages(rows).writeStream.format("parquet").option("path", out)
                      .option("checkpointLocation", os.path.join(work, "checkpoint")).outputMode("append"))
    rp.run_by_slice(start)
    return topics.read_topic_folder(spark, out)

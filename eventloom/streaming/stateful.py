"""Keyed state on streams: one output per input row, in arrival order.

Spark's ``update`` mode emits a key once per micro-batch, so operators that
must answer every input row keep their per-key state in
``applyInPandasWithState``.  Within a micro-batch a key's rows are gathered,
sorted by the arrival column and folded together with the stored state; the
state itself is O(1) per key (a count or a last value).  Micro-batches must
arrive in arrival order (see :mod:`eventloom.sources.replay`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout


def _gather(pdfs: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = list(pdfs)
    pdf = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    return pdf.sort_values(order, kind="stable").reset_index(drop=True)


def running_min(readings: DataFrame, hold_first: bool = True) -> DataFrame:
    """Rolling minimum temperature per id, one row per reading in seq order.

    With ``hold_first`` the timestamp is the id's first reading's, otherwise
    the reading's own.  State: the minimum so far and the first timestamp.
    """
    name = "temperature" if hold_first else "min_temperature"

    def fold(k, pdfs, state):
        pdf = _gather(pdfs, ["seq"])
        temps = pdf["temperature"].to_numpy(dtype="float64")
        before = state.get[0] if state.exists else None
        first_ts = state.get[1] if state.exists else int(pdf["timestamp"].iloc[0])
        seeded = np.concatenate([[np.nan if before is None else before], temps])
        mins = np.fmin.accumulate(seeded)[1:]
        last = mins[-1]
        state.update((None if np.isnan(last) else float(last), first_ts))
        ts = np.full(len(pdf), first_ts, dtype="int64") if hold_first else pdf["timestamp"].to_numpy()
        yield pd.DataFrame({"seq": pdf["seq"], "id": pdf["id"], "timestamp": ts,
                            name: np.where(np.isnan(mins), None, mins)})

    return readings.groupBy("id").applyInPandasWithState(
        fold, f"seq bigint, id string, timestamp bigint, {name} double",
        "min double, first_ts bigint", "append", GroupStateTimeout.NoTimeout)


def changelog(readings: DataFrame) -> DataFrame:
    """The per-id count as retract/insert rows, one or two per reading."""
    def fold(k, pdfs, state):
        pdf = _gather(pdfs, ["seq"])
        before = state.get[0] if state.exists else 0
        counts = before + np.arange(1, len(pdf) + 1, dtype="int64")
        state.update((int(counts[-1]),))
        ins = pd.DataFrame({"seq": pdf["seq"], "flag": True, "id": pdf["id"], "count": counts})
        ret = ins[counts > 1].assign(flag=False, count=lambda x: x["count"] - 1)
        yield pd.concat([ret, ins], ignore_index=True)

    return readings.groupBy("id").applyInPandasWithState(
        fold, "seq bigint, flag boolean, id string, count bigint", "n bigint", "append",
        GroupStateTimeout.NoTimeout)


def count_windows(readings: DataFrame, n: int = 2) -> DataFrame:
    """Per id, one result per ``n`` consecutive readings; an incomplete window
    waits in state (its seqs and temperatures) and is never emitted."""
    def fold(k, pdfs, state):
        pdf = _gather(pdfs, ["seq"])
        done = state.get[0] if state.exists else 0
        seqs = (list(state.get[1]) if state.exists else []) + [int(v) for v in pdf["seq"]]
        temps = (list(state.get[2]) if state.exists else []) + [None if pd.isna(v) else float(v)
                                                                  for v in pdf["temperature"]]
        full = len(seqs) // n
        out = []
        for i in range(full):
            ws, wt = seqs[i * n:(i + 1) * n], [t for t in temps[i * n:(i + 1) * n] if t is not None]
            out.append((pdf["id"].iloc[0], done + i + 1, ws[0], ws[-1], n, math.fsum(wt) if wt else None))
        state.update((done + full, seqs[full * n:], temps[full * n:]))
        yield pd.DataFrame(out, columns=["id", "window_no", "first_seq", "last_seq", "readings",
                                         "temperature_sum"])

    return readings.groupBy("id").applyInPandasWithState(
        fold, "id string, window_no bigint, first_seq bigint, last_seq bigint, readings bigint, "
              "temperature_sum double",
        "done bigint, seqs array<bigint>, temps array<double>", "append", GroupStateTimeout.NoTimeout)


def rising_alerts(readings: DataFrame, interval_seconds: int = 10, delay: str = "2 hours") -> DataFrame:
    """Rising-temperature alerts on a stream, with event-time timers.

    Per sensor the state holds the previous temperature (starting at 0.0), the
    pending timer's arming time, and the usable rows that arrived but lie
    beyond the watermark.  Rows are folded in (timestamp, seq) order once the
    watermark has passed them, so rows up to ``delay`` out of order are handled
    exactly as in batch; a pending timer fires when a later row reaches its due
    time or when the watermark passes it.  The state's timeout is set to the
    next moment something can happen (a due timer or the oldest buffered row).
    """
    def fold(key, pdfs, state):
        if state.exists:
            prev, pending, b_ts, b_seq, b_t = state.get
            buffered = list(zip(b_ts, b_seq, b_t))
        else:
            prev, pending, buffered = 0.0, None, []
        if not state.hasTimedOut:
            for pdf in pdfs:
                pdf = pdf[pdf["temperature"].notna()]
                buffered.extend(zip(pdf["timestamp"].astype("int64"), pdf["seq"].astype("int64"),
                                    pdf["temperature"].astype("float64")))
        wm = state.getCurrentWatermarkMs() // 1000
        buffered.sort()
        ready = [r for r in buffered if r[0] <= wm]
        later = [r for r in buffered if r[0] > wm]
        fired = []
        for ts, _, t in ready:
            if pending is not None and pending + interval_seconds <= ts:
                fired.append(pending)
                pending = None
            if t > prev and pending is None:
                pending = int(ts)
            elif t < prev:
                pending = None
            prev = float(t)
        if pending is not None and pending + interval_seconds <= wm:
            fired.append(pending)
            pending = None
        if pending is None and not later:
            state.update((prev, None, [], [], []))
        else:
            state.update((prev, pending, [int(r[0]) for r in later], [int(r[1]) for r in later],
                          [float(r[2]) for r in later]))
            candidates = ([pending + interval_seconds] if pending is not None else []) + [r[0] for r in later[:1]]
            wake = min(candidates)
            state.setTimeoutTimestamp(max(int(wake) * 1000, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"id": [key[0]] * len(fired),
                            "armed_at": pd.to_datetime(fired, unit="s", utc=True),
                            "alert_at": pd.to_datetime([a + interval_seconds for a in fired], unit="s", utc=True)})

    timed = (readings.select("seq", "id", "timestamp", "temperature")
             .withColumn("event_time", F.timestamp_seconds("timestamp")).withWatermark("event_time", delay))
    return timed.groupBy("id").applyInPandasWithState(
        fold, "id string, armed_at timestamp, alert_at timestamp",
        "prev double, pending bigint, ts array<bigint>, seqs array<bigint>, temps array<double>",
        "append", GroupStateTimeout.EventTimeTimeout)


def _exact_mean(values: list[float]):
    from fractions import Fraction
    vals = [v for v in values if v is not None and v == v]
    return float(sum(map(Fraction, vals)) / len(vals)) if vals else None


def sliding_count_windows(readings: DataFrame, size: int = 5, slide: int = 2) -> DataFrame:
    """Per id in seq order, at every ``slide``-th reading aggregate the last ``size``.

    State: the number of readings so far and the last ``size - 1`` of them.
    """
    def fold(k, pdfs, state):
        pdf = _gather(pdfs, ["seq"])
        count = state.get[0] if state.exists else 0
        temps = list(state.get[1]) if state.exists else []
        out = []
        for seq, t in zip(pdf["seq"].astype("int64"), pdf["temperature"]):
            count += 1
            temps = (temps + [None if pd.isna(t) else float(t)])[-size:]
            if count % slide == 0:
                usable = [v for v in temps if v is not None and v == v]
                out.append((pdf["id"].iloc[0], count, int(seq), len(temps), math.fsum(usable) if usable else None))
        state.update((count, temps[-(size - 1):] if size > 1 else []))
        yield pd.DataFrame(out, columns=["id", "row_no", "last_seq", "cnt", "temperature_sum"])

    return readings.groupBy("id").applyInPandasWithState(
        fold, "id string, row_no bigint, last_seq bigint, cnt bigint, temperature_sum double",
        "n bigint, temps array<double>", "append", GroupStateTimeout.NoTimeout)


def over_rows_count_avg(readings: DataFrame, preceding: int = 2, delay: str = "2 hours") -> DataFrame:
    """Count and exact average over each reading and the ``preceding`` readings
    before it in (timestamp, seq) order, on a stream.

    Rows are buffered until the watermark passes them and then folded in
    event-time order, so rows up to ``delay`` out of order are placed exactly.
    State: the temperatures of the last ``preceding`` folded rows and the
    buffered rows.
    """
    def fold(key, pdfs, state):
        if state.exists:
            tail, b_ts, b_seq, b_t = state.get
            tail, buffered = list(tail), list(zip(b_ts, b_seq, b_t))
        else:
            tail, buffered = [], []
        if not state.hasTimedOut:
            for pdf in pdfs:
                buffered.extend(zip(pdf["timestamp"].astype("int64"), pdf["seq"].astype("int64"),
                                    [None if pd.isna(t) else float(t) for t in pdf["temperature"]]))
        wm = state.getCurrentWatermarkMs() // 1000
        buffered.sort(key=lambda r: (r[0], r[1]))
        ready = [r for r in buffered if r[0] <= wm]
        later = [r for r in buffered if r[0] > wm]
        out = []
        for ts, seq, t in ready:
            frame = (tail + [t])[-(preceding + 1):]
            out.append((key[0], int(seq), int(ts), len(frame), _exact_mean(frame)))
            tail = frame[-preceding:] if preceding else []
        state.update((tail, [int(r[0]) for r in later], [int(r[1]) for r in later], [r[2] for r in later]))
        if later:
            state.setTimeoutTimestamp(max(int(later[0][0]) * 1000, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(out, columns=["id", "seq", "timestamp", "cnt", "avg_temp"])

    timed = (readings.select("seq", "id", "timestamp", "temperature")
             .withColumn("event_time", F.timestamp_seconds("timestamp")).withWatermark("event_time", delay))
    return timed.groupBy("id").applyInPandasWithState(
        fold, "id string, seq bigint, timestamp bigint, cnt bigint, avg_temp double",
        "tail array<double>, ts array<bigint>, seqs array<bigint>, temps array<double>",
        "append", GroupStateTimeout.EventTimeTimeout)


def keyed_state_profile(readings: DataFrame, recent: int = 5) -> DataFrame:
    """Per sensor, a profile kept in value, list and reduced state, emitted
    (updated) whenever the sensor receives readings: number of rows, last
    temperature, the last ``recent`` usable temperatures, minimum, and the last
    arrival's timestamp."""
    def fold(k, pdfs, state):
        pdf = _gather(pdfs, ["seq"])
        if state.exists:
            n, last_t, tail, low, last_ts = state.get
            tail = list(tail)
        else:
            n, last_t, tail, low, last_ts = 0, None, [], None, None
        temps = [None if (pd.isna(t) or t != t) else float(t) for t in pdf["temperature"]]
        usable = [t for t in temps if t is not None]
        n += len(pdf)
        last_t = temps[-1]
        tail = (tail + usable)[-recent:]
        low = min([v for v in [low] + usable if v is not None], default=None)
        last_ts = int(pdf["timestamp"].iloc[-1])
        state.update((n, last_t, tail, low, last_ts))
        yield pd.DataFrame([(k[0], n, last_t, tail, low, last_ts)],
                           columns=["id", "readings", "last_temperature", "recent", "min_temperature",
                                    "last_timestamp"])

    return readings.groupBy("id").applyInPandasWithState(
        fold, "id string, readings bigint, last_temperature double, recent array<double>, "
              "min_temperature double, last_timestamp bigint",
        "n bigint, last double, tail array<double>, low double, last_ts bigint", "update",
        GroupStateTimeout.NoTimeout)


def followup_timers(readings: DataFrame, delay_seconds: int = 60, watermark_delay: str = "2 hours") -> DataFrame:
    """Each reading asks for a per-sensor timer at its time + ``delay_seconds``;
    every distinct (sensor, due time) is emitted once.  Requests are
    de-duplicated in state that the watermark clears."""
    due = (readings.select("id", F.timestamp_seconds(F.col("timestamp") + delay_seconds).alias("due_time"))
           .withWatermark("due_time", watermark_delay))
    return due.dropDuplicatesWithinWatermark(["id", "due_time"])


def session_windows(readings: DataFrame, gap_seconds: int = 10, delay: str = "2 hours") -> DataFrame:
    """Per sensor, sessions of readings each less than ``gap_seconds`` after the
    one before, emitted once the watermark shows no further reading can join.

    State: the open session (first and last second, rows, minimum) and the
    rows beyond the watermark.  Readings exactly one gap apart start a new
    session.
    """
    def fold(key, pdfs, state):
        if state.exists:
            first, last, n, low, b_ts, b_t = state.get
            buffered = list(zip(b_ts, b_t))
        else:
            first = last = n = low = None
            buffered = []
        if not state.hasTimedOut:
            for pdf in pdfs:
                buffered.extend(zip(pdf["timestamp"].astype("int64"),
                                    [None if (pd.isna(t) or t != t) else float(t) for t in pdf["temperature"]]))
        wm = state.getCurrentWatermarkMs() // 1000
        buffered.sort(key=lambda r: r[0])
        ready = [r for r in buffered if r[0] <= wm]
        later = [r for r in buffered if r[0] > wm]
        out = []
        for ts, t in ready:
            if last is not None and ts - last >= gap_seconds:
                out.append((key[0], first, last + gap_seconds, n, low))
                first = last = n = low = None
            if first is None:
                first, n, low = int(ts), 0, None
            last, n = int(ts), n + 1
            if t is not None:
                low = t if low is None else min(low, t)
        if last is not None and wm >= last + gap_seconds:
            out.append((key[0], first, last + gap_seconds, n, low))
            first = last = n = low = None
        state.update((first, last, n, low, [int(r[0]) for r in later], [r[1] for r in later]))
        wake = ([last + gap_seconds] if last is not None else []) + [r[0] for r in later[:1]]
        if wake:
            state.setTimeoutTimestamp(max(int(min(wake)) * 1000, state.getCurrentWatermarkMs() + 1))
        frame = pd.DataFrame(out, columns=["id", "s", "e", "cnt", "min_temperature"])
        yield pd.DataFrame({"id": frame["id"], "session_start": pd.to_datetime(frame["s"], unit="s", utc=True),
                            "session_end": pd.to_datetime(frame["e"], unit="s", utc=True),
                            "cnt": frame["cnt"].astype("int64"), "min_temperature": frame["min_temperature"]})

    timed = (readings.select("seq", "id", "timestamp", "temperature")
             .withColumn("event_time", F.timestamp_seconds("timestamp")).withWatermark("event_time", delay))
    return timed.groupBy("id").applyInPandasWithState(
        fold, "id string, session_start timestamp, session_end timestamp, cnt bigint, min_temperature double",
        "first bigint, last bigint, n bigint, low double, ts array<bigint>, temps array<double>",
        "append", GroupStateTimeout.EventTimeTimeout)

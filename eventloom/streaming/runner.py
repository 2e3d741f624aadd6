"""Running streaming queries over the input available now."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it has
    processed everything present at start, then stop it.

    The writer must carry a ``checkpointLocation``; a later call with the same
    checkpoint resumes after the last committed micro-batch.
    """
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    finally:
        if query.isActive:
            query.stop()
    return query

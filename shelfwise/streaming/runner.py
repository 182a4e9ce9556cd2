"""Running a stream over the files available now, optionally stopping early."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, max_batches: int | None = None) -> StreamingQuery:
    """Start ``writer`` on every file available now and wait for it to finish.

    With ``max_batches`` the query is stopped once that many micro-batches
    have completed, as an operator stopping the job would; started again, it
    resumes from its checkpoint.
    """
    query = writer.trigger(availableNow=True).start()
    if max_batches is None:
        query.awaitTermination()
        return query
    while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < max_batches):
        query.awaitTermination(0.2)
    query.stop()
    return query

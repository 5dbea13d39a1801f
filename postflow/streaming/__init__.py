"""Structured Streaming jobs: the topic and the landing folder as live sources.

Every job keeps a checkpoint, so a restart resumes after the last committed
micro-batch.  Single-output appends use Spark's file sink, exactly-once through
its own commit log; the ``foreachBatch`` sinks commit each epoch's output as a
fresh attempt and readers take the first committed attempt of an epoch, so a
retried batch adds nothing.  Sink errors are never caught: a failed write fails
the query and no batch counts as done without its rows.
"""

__all__ = [
]

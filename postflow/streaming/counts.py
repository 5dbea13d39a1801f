"""Live counts of posts per hour and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postflow.operators.records import message_records, split_good_bad
from postflow.sinks.tables import read_epochs, write_epoch
from postflow.streaming.jobs import StreamRun

#: Messages so far of one post in one hour and category.
POST_COUNTS = T.StructType().add("hour", "timestamp").add("category", "string").add("index", "integer").add("messages", "long")


def count_posts_by_hour(messages: DataFrame, root: str, run: StreamRun) -> StreamingQuery:
    """Keep the number of good messages per UTC hour of message time, category and post.

    Spark keeps the totals as the stream's state and hands on those that a micro-batch
    changed.  They are written as they stand, not as differences, so a repeated micro-batch
    writes what it wrote before.  Messages count however late they come, so the state
    grows with the number of hours, categories and posts; for many of them, set the
    session's state store to RocksDB.
    """
    good, _ = split_good_bad(message_records(messages))
    micros = F.unix_micros("timestamp")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000))).alias("hour")
    totals = good.groupBy(hour, "category", "index").agg(F.count("*").alias("messages"))

    def write(changed: DataFrame, epoch_id: int) -> None:
        write_epoch(changed, root, epoch_id)

    return run.run(totals.writeStream.outputMode("update").foreachBatch(write))


def read_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """``hour, category, messages, posts`` as of the last finished micro-batch.

    A total never falls, so the greatest one written for a post is its present one.
    """
    latest = read_epochs(spark, root, POST_COUNTS).groupBy("hour", "category", "index").agg(F.max("messages").alias("messages"))
    return latest.groupBy("hour", "category").agg(F.sum("messages").alias("messages"), F.count("*").alias("posts"))

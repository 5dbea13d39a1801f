"""What each post looked like over time, from the messages of the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.operators.cleaning import clean_posts
from postflow.operators.records import message_records, split_good_bad
from postflow.plans.topic import MESSAGE_ORDER
from postflow.schemas import SERVING_VALUE_COLUMNS
from postflow.workspace import work_root

#: Stretch of message time within which one task follows a post.
BLOCK_HOURS = 24


def version_history(messages: DataFrame, block_hours: float = BLOCK_HOURS) -> DataFrame:
    """One row per version of a post: its cleaned columns, ``valid_from``, ``valid_to`` and ``messages``.

    A post's good messages are taken in order of time, then partition, then offset; one whose
    cleaned content differs from the one before starts the next version.

    A post can have a large share of all messages, so its time line is cut into blocks.  Each
    block finds where its content changes by itself.  One row per block then tells, over all
    blocks of a post, whether the first content of a block continues that of the block before,
    and how many messages and versions came earlier.
    """
    work_root(messages.sparkSession)
    good, _ = split_good_bad(message_records(messages))
    cleaned = clean_posts(good, keep=tuple(MESSAGE_ORDER))
    content = F.to_json(F.struct(*SERVING_VALUE_COLUMNS), {"ignoreNullFields": "false"})
    block = F.floor(F.unix_micros("timestamp") / F.lit(block_hours * 3_600_000_000)).alias("block")
    rows = cleaned.select("*", block, F.sha2(content, 256).alias("digest"))

    within = Window.partitionBy("site_index", "block")
    ordered = within.orderBy(*MESSAGE_ORDER)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = rows.select(
        "*",
        F.row_number().over(ordered).alias("place"),
        F.lag("digest").over(ordered).alias("before"),
        F.count("*").over(whole).alias("n"),
        F.last("digest").over(whole).alias("last"),
    )
    # The first message of each block, which may continue the block before, and every change after it.
    starts = numbered.where("before is null or before != digest").drop("before", "partition", "offset").checkpoint()

    first = F.col("place") == 1
    blocks = starts.groupBy("site_index", "block").agg(
        F.max("n").alias("n"),
        F.max("last").alias("last"),
        F.max(F.when(first, F.col("digest"))).alias("opens"),
        F.max(F.when(first, F.col("timestamp"))).alias("opened"),
        F.sum(F.when(first, 0).otherwise(1)).alias("changes"),
        F.min(F.when(~first, F.struct("place", "timestamp"))).alias("change"),
    )
    line = Window.partitionBy("site_index").orderBy("block")
    earlier = line.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("site_index").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("continues", F.coalesce(F.lag("last").over(line) == F.col("opens"), F.lit(False)))
    blocks = blocks.withColumn("sent", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    begun = F.when(~F.col("continues"), F.struct(F.lit(1).alias("place"), F.col("opened").alias("timestamp"))).otherwise(F.col("change"))
    begun = F.when(begun.isNotNull(), F.struct((F.col("sent") + begun["place"]).alias("place"), begun["timestamp"].alias("timestamp")))
    new = F.col("changes") + F.when(F.col("continues"), 0).otherwise(1)
    blocks = blocks.select(
        "site_index", "block", "continues", "sent",
        F.coalesce(F.sum(new).over(earlier), F.lit(0)).alias("versions"),
        F.sum("n").over(Window.partitionBy("site_index")).alias("total"),
        F.last(begun, ignorenulls=True).over(later).alias("next_block"),
    )

    own = within.orderBy("place")
    known = starts.join(blocks, ["site_index", "block"]).where("place > 1 or not continues")
    following = F.coalesce(
        F.lead(F.struct((F.col("sent") + F.col("place")).alias("place"), "timestamp")).over(own), F.col("next_block")
    )
    known = known.withColumns({"following": following, "nth": F.row_number().over(own)})
    return known.select(
        F.col("site_index").cast("int").alias("site_index"),
        (F.col("versions") + F.col("nth")).cast("long").alias("version"),
        *SERVING_VALUE_COLUMNS,
        F.col("timestamp").alias("valid_from"),
        F.col("following.timestamp").alias("valid_to"),
        (F.coalesce("following.place", F.col("total") + 1) - F.col("sent") - F.col("place")).cast("long").alias("messages"),
    )

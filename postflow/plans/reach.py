"""How many posts carried a tag over any span of days, from one small summary per tag and day.

A summary is a theta sketch of the posts' keys.  Summaries can be united and intersected, so
new messages only add summaries, and no question reads the messages again.  Up to about
``2 ** SIZE`` posts the numbers are exact; beyond, they are off by about 2 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.text import split_tags, utc_date
from postflow.operators.records import message_records, split_good_bad
from postflow.sinks.tables import read_epochs, write_epoch

#: Power of two of the keys that a summary keeps.
SIZE = 12
SUMMARIES = T.StructType().add("tag", "string").add("day", "date").add("posts", "binary")


def add_summaries(messages: DataFrame, root: str, batch: int | str) -> None:
    """Summarise the good messages of a batch per tag and UTC day, and add that to the table at ``root``.

    Adding a batch again changes nothing.
    """
    good, _ = split_good_bad(message_records(messages))
    tags = good.select(F.explode(F.array_distinct(split_tags(F.col("tag_list")))).alias("tag"), utc_date(F.col("timestamp")).alias("day"), "index")
    write_epoch(tags.where("tag <> ''").groupBy("tag", "day").agg(F.theta_sketch_agg("index", SIZE).alias("posts")), root, batch)


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One summary per tag and day: ``tag, day, posts``."""
    return read_epochs(spark, root, SUMMARIES).groupBy("tag", "day").agg(F.theta_union_agg("posts", SIZE).alias("posts"))


def tag_reach(summaries: DataFrame) -> DataFrame:
    """Per tag and day with a message: the posts that carried the tag in the days up to then.

    ``reach_1``, ``reach_7`` and ``reach_28`` are for so many days that end with ``day``;
    ``both_weeks`` counts posts of the last 7 days that also carried it in the 7 days before.
    A tag has one row per day, so its window stays short however many messages it has.
    """
    by_day = Window.partitionBy("tag").orderBy(F.unix_date("day"))
    over = lambda first, last: F.theta_union_agg("posts", SIZE).over(by_day.rangeBetween(first, last))
    spans = summaries.select("tag", "day", "posts", over(-6, 0).alias("week"), over(-13, -7).alias("week_before"), over(-27, 0).alias("weeks"))
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    both = F.coalesce(size(F.theta_intersection("week", "week_before")), F.lit(0.0))
    return spans.select("tag", "day", size("posts").alias("reach_1"), size("week").alias("reach_7"), size("weeks").alias("reach_28"), both.alias("both_weeks"))

"""How often each layer of the system holds a post, to find where posts get lost or multiply."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.plans.landing import good_records
from postflow.plans.requests import accepted_requests
from postflow.plans.topic import good_messages


def trace_posts(
    posts: DataFrame, requests: DataFrame, messages: DataFrame, files: DataFrame, serving: DataFrame, stream: DataFrame
) -> DataFrame:
    """One row per post key found in any layer, with its rows in each; 0 or false where it is missing.

    Only records that a layer accepts count, with every repeat.  The layers' keys are
    counted in one grouping, which combines in each task, so there are no joins.
    """
    layers = {
        "in_source": posts.select("index"),
        "requests": accepted_requests(requests).select("index"),
        "messages": good_messages(messages).select("index"),
        "landed": good_records(files, keep=()).select("index"),
        "in_serving": serving.select("site_index"),
        "streamed": stream.select("site_index"),
    }
    keys = [rows.toDF("key").select(F.col("key").cast("long").alias("site_index"), F.lit(name).alias("layer")) for name, rows in layers.items()]
    found = reduce(DataFrame.unionByName, keys).where("site_index is not null")
    counts = {name: F.count_if(F.col("layer") == name) for name in layers}
    return found.groupBy("site_index").agg(*[(n > 0 if name.startswith("in_") else n).alias(name) for name, n in counts.items()])

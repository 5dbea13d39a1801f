"""Bringing an external keyed table up to date by sending it only what changed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.plans.landing import as_serving, clean_landed
from postflow.schemas import SERVING_COLUMNS, SERVING_VALUE_COLUMNS


def serving_changes(serving: DataFrame, files: DataFrame) -> DataFrame:
    """The rows by which all landed days change the table ``serving``, with ``op``: 'insert' or 'update'.

    Only posts that were landed can change.  Their rows are compared with the table's by a
    digest of all columns but ``written_at``, so the table's texts are not shuffled.
    """
    digest = F.sha2(F.to_json(F.struct(*SERVING_VALUE_COLUMNS), {"ignoreNullFields": "false"}), 256)
    held = serving.select("site_index", digest.alias("held"))
    landed = as_serving(clean_landed(files)).withColumn("digest", digest)
    both = landed.join(held, "site_index", "left").where("held is null or held != digest")
    return both.select(*SERVING_COLUMNS, F.when(F.col("held").isNull(), "insert").otherwise("update").alias("op"))


def send_rows(rows: DataFrame, connector: str, options: Mapping[str, str], mode: str = "append") -> None:
    """Write ``rows`` through the Spark connector named ``connector``.

    The connector must replace rows by key, as those of keyed stores do on append.  Its writer
    commits once all tasks have written, or aborts; a failure is raised.
    """
    rows.write.format(connector).options(**options).mode(mode).save()

"""Archiving records as JSON files partitioned by their landing date."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Keep microseconds and the UTC offset of timestamps in the JSON text.
LANDED_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
    "encoding": "UTF-8",
}


def land_by_date(df: DataFrame, root: str, date_col: str = "ingest_date") -> None:
    """Append ``df`` as JSON Lines under ``<root>/<date_col>=YYYY-MM-DD/``."""
    df.write.mode("append").options(**LANDED_JSON_OPTIONS).partitionBy(date_col).json(root)


def read_landed_messages(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Records landed by ``land_by_date`` or the landing stream, typed by ``schema``.

    A root nothing was landed under gives no rows.
    """
    try:
        return spark.read.schema(schema).options(**LANDED_JSON_OPTIONS).json(root)
    except AnalysisException:
        return spark.createDataFrame([], schema)

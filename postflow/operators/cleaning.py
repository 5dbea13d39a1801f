"""The batch cleaning: drop three fields, rename the key, split tags into a set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import split_tags, tags_to_set
from postflow.schemas import CLEANED_COLUMNS, DROPPED_FIELDS, KEY_RENAME


def drop_columns(df: DataFrame, names=DROPPED_FIELDS) -> DataFrame:
    """Drop the named columns; absent names are ignored."""
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping=None) -> DataFrame:
    """Rename columns; absent names are ignored."""
    mapping = KEY_RENAME if mapping is None else mapping
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def clean_posts(df: DataFrame, keep: tuple[str, ...] = (), as_set: bool = True) -> DataFrame:
    """The eight cleaned columns of a post, after the ``keep`` columns.

    ``tags`` is ``tag_list`` split at every comma, untrimmed; with ``as_set``
    it is made distinct and sorted by code point, as the keyed table stores it.
    """
    tags = split_tags(F.col("tag_list"))
    if as_set:
        tags = tags_to_set(tags)
    out = rename_columns(drop_columns(df)).withColumn("tags", tags)
    return out.select(*keep, *CLEANED_COLUMNS)

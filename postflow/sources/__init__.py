"""Readers: project tables, landing folders, the post topic and JDBC tables."""

from postflow.sources.jdbc import scan_jdbc
from postflow.sources.landing import (
    landing_file_stream,
    read_landing_folder,
    scan_json,
    select_landing_day,
    select_landing_prefix,
)
from postflow.sources.tables import read_table, stream_table
from postflow.sources.topic import TopicSource, read_topic, stream_topic

__all__ = [
    "scan_jdbc",
    "landing_file_stream",
    "read_landing_folder",
    "scan_json",
    "select_landing_day",
    "select_landing_prefix",
    "read_table",
    "stream_table",
    "TopicSource",
    "read_topic",
    "stream_topic",
]

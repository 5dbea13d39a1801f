"""Writers: versioned tables, per-epoch appends, the topic, landing folders, JDBC."""

from postflow.sinks.jdbc import append_jdbc
from postflow.sinks.landing import LANDED_JSON_OPTIONS, land_by_date, read_landed_messages
from postflow.sinks.tables import (
    AppliedLog,
    CommitLog,
    PartitionedVersions,
    VersionedTable,
    batch_unit,
    read_epochs,
    read_parquet_or_empty,
    write_epoch,
)

__all__ = [
    "append_jdbc",
    "LANDED_JSON_OPTIONS",
    "land_by_date",
    "read_landed_messages",
    "AppliedLog",
    "CommitLog",
    "PartitionedVersions",
    "VersionedTable",
    "batch_unit",
    "read_epochs",
    "read_parquet_or_empty",
    "write_epoch",
]

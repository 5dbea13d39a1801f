"""DataFrame -> DataFrame building blocks of the ingest and cleaning jobs.

They compose with ``DataFrame.transform`` and are shared by batch and stream
jobs.  None of them shuffles unless its meaning needs a grouping: the parsers
and cleaners are narrow, the per-key operators use one aggregation that
combines map-side first, so a key that holds a large share of the rows is
reduced within each task before it is shuffled.
"""

from postflow.operators.cleaning import clean_posts, drop_columns, rename_columns
from postflow.operators.compare import diff_keyed
from postflow.operators.latest import earliest_per_key, latest_per_key
from postflow.operators.dedup import dedup_keep_null_keys, distinct_rows
from postflow.operators.records import (
    landed_records,
    message_records,
    quarantine,
    split_good_bad,
)
from postflow.operators.upsert import upsert_by_key
from postflow.operators.selection import (
    page,
    preview,
    ranked_top,
    sample_fraction,
    sample_with_replacement,
)

__all__ = [
    "clean_posts",
    "drop_columns",
    "rename_columns",
    "diff_keyed",
    "earliest_per_key",
    "latest_per_key",
    "dedup_keep_null_keys",
    "distinct_rows",
    "landed_records",
    "message_records",
    "quarantine",
    "split_good_bad",
    "page",
    "preview",
    "ranked_top",
    "sample_fraction",
    "sample_with_replacement",
    "upsert_by_key",
]

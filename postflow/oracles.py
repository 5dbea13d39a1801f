"""SQL statements of what some jobs return, written for DuckDB over the same tables.

Each statement lives beside the job it states; this module only gathers them
by job name, so that tests can run every one against its job.  The tables are
views named after their files: ``landed_files``, ``posts``, ``post_requests``, ``serving_posts``,
``stream_posts``, ``stream_writes``, ``stream_commits`` and ``topic_messages``.
"""

from postflow.plans import landing_sql, posts, serving, stream_table, topic

BY_QUERY: dict[str, str] = {
    "parse_landed_json": landing_sql.PARSE_LANDED_JSON_SQL,
    "quarantine_landed_records": landing_sql.QUARANTINE_SQL,
    "split_tags": landing_sql.SPLIT_TAGS_SQL,
    "tags_to_set": landing_sql.TAGS_TO_SET_SQL,
    "dedup_landed_by_unique_id": landing_sql.DEDUP_BY_UNIQUE_ID_SQL,
    "dedup_landed_by_index": landing_sql.DEDUP_BY_INDEX_SQL,
    "clean_landed_day": landing_sql.CLEAN_DAY_SQL,
    "clean_landed_prefix": landing_sql.CLEAN_PREFIX_SQL,
    "write_daily_tables": landing_sql.WRITE_DAILY_TABLES_SQL,
    "merge_day_into_serving": landing_sql.MERGE_DAY_SQL,
    "backfill_serving_all_days": landing_sql.BACKFILL_SQL,
    "catch_up_missed_days": landing_sql.CATCH_UP_SQL,
    "landed_quality_by_day": landing_sql.LANDED_QUALITY_SQL,
    "relanded_files_report": landing_sql.RELANDED_FILES_SQL,
    "planned_landed_cleaning": landing_sql.PLANNED_CLEANING_SQL,
    "compact_landing_day": landing_sql.COMPACT_DAY_SQL,
    "read_serving_table": serving.READ_SERVING_TABLE_SQL,
    "preview_serving": serving.PREVIEW_SERVING_SQL,
    "preview_serving_narrow": serving.PREVIEW_SERVING_NARROW_SQL,
    "select_serving_narrow": serving.SELECT_SERVING_NARROW_SQL,
    "page_serving_rows": serving.PAGE_SERVING_ROWS_SQL,
    "sort_by_category": serving.SORT_BY_CATEGORY_SQL,
    "sort_by_media_type": serving.SORT_BY_MEDIA_TYPE_SQL,
    "related_tags": serving.RELATED_TAGS_SQL,
    "read_source_table": posts.READ_SOURCE_TABLE_SQL,
    "page_source_rows": posts.PAGE_SOURCE_ROWS_SQL,
    "sample_source_with_replacement": posts.SAMPLE_WITH_REPLACEMENT_SQL,
    "dedup_posts_by_unique_id": posts.DEDUP_BY_UNIQUE_ID_SQL,
    "duplicate_unique_id_report": posts.DUPLICATE_UNIQUE_IDS_SQL,
    "strip_braces_text": posts.STRIP_BRACES_SQL,
    "classify_media_type": posts.CLASSIFY_MEDIA_SQL,
    "load_source_to_serving": posts.LOAD_TO_SERVING_SQL,
    "source_serving_diff": posts.SOURCE_SERVING_DIFF_SQL,
    "dedup_stream_table": stream_table.DEDUP_STREAM_TABLE_SQL,
    "latest_per_key_stream_table": stream_table.LATEST_STREAM_ROWS_SQL,
    "reconcile_batch_stream": stream_table.RECONCILE_SQL,
    "combined_serving_view": stream_table.COMBINED_VIEW_SQL,
    "stream_table_repeats_by_day": stream_table.REPEATS_BY_DAY_SQL,
    "compact_stream_table": stream_table.COMMITTED_ROWS_SQL,
    "serving_table_with_pending_deltas": stream_table.SERVING_WITH_PENDING_SQL,
    "read_topic_from_time": topic.READ_FROM_TIME_SQL,
    "topic_offset_ranges": topic.OFFSET_RANGES_SQL,
    "late_message_report": topic.LATE_MESSAGES_SQL,
    "repeated_payloads_report": topic.REPEATED_PAYLOADS_SQL,
}

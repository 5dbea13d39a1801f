"""What the landing-archive jobs return, as DuckDB SQL over a ``landed_files`` view.

``LANDED_RECORDS`` states the permissive reading of landed files: lines split at
``\\n``, empty lines skipped, a top-level array read element by element, and a
record's integer fields taken only from JSON integers within 32 bits.  The job
statements build on it.
"""

from __future__ import annotations

from postflow.schemas import POST_FIELDS

_INTS = ("index", "downloaded")


def _int_value(field: str) -> str:
    p = f"'$.{field}'"
    return (
        f"CASE WHEN json_type(rec, {p}) IN ('BIGINT', 'UBIGINT')"
        f" AND TRY_CAST(json_extract(rec, {p}) AS HUGEINT) BETWEEN -2147483648 AND 2147483647"
        f" THEN CAST(json_extract(rec, {p}) AS INTEGER) END"
    )


def _int_mistyped(field: str) -> str:
    p = f"'$.{field}'"
    return f"(coalesce(json_type(rec, {p}), 'NULL') <> 'NULL' AND ({_int_value(field)}) IS NULL)"


def _text_value(field: str) -> str:
    p = f"'$.{field}'"
    return (
        f"CASE WHEN json_type(rec, {p}) = 'VARCHAR' THEN json_extract_string(rec, {p})"
        f" WHEN coalesce(json_type(rec, {p}), 'NULL') = 'NULL' THEN NULL"
        f" ELSE CAST(json_extract(rec, {p}) AS VARCHAR) END"
    )


def _field(field: str) -> str:
    value = _int_value(field) if field in _INTS else _text_value(field)
    return f"CASE WHEN is_object THEN {value} END AS {field}"


_IS_ARRAY = "CASE WHEN json_valid(line) THEN json_type(line) = 'ARRAY' ELSE false END"

LANDED_RECORDS = f"""
lines AS (
  SELECT * FROM (
    SELECT path, ingest_date, landed_at, content, size_bytes,
           unnest(string_split(content, chr(10))) AS line,
           unnest(range(CAST(len(string_split(content, chr(10))) AS BIGINT))) AS line_no
    FROM landed_files) l
  WHERE line <> ''),
elements AS (
  SELECT *,
         unnest(CASE WHEN {_IS_ARRAY} THEN CAST(json_extract(line, '$[*]') AS VARCHAR[]) ELSE [line] END) AS rec,
         unnest(range(CAST(CASE WHEN {_IS_ARRAY} THEN json_array_length(line) ELSE 1 END AS BIGINT))) AS element_no
  FROM lines),
judged AS (
  SELECT *, CASE WHEN rec IS NOT NULL AND json_valid(rec) THEN json_type(rec) = 'OBJECT' ELSE false END AS is_object
  FROM elements),
records AS (
  SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY line_no, element_no) - 1 AS INTEGER) AS pos,
         ingest_date, landed_at, content, {", ".join(_field(f) for f in POST_FIELDS)},
         CASE WHEN is_object THEN {_int_mistyped("index")} OR {_int_mistyped("downloaded")} ELSE true END AS corrupt
  FROM judged),
good AS (SELECT * FROM records WHERE NOT corrupt AND index IS NOT NULL)
"""

_FIELDS = ", ".join(POST_FIELDS)
_TAG_SET = "list_sort(list_distinct(string_split(tag_list, ',')))"
_CLEANED = (
    f"category, index AS site_index, title, description, follower_count, is_image_or_video, image_src, "
    f"{_TAG_SET} AS tags"
)
_SERVING = (
    f"CAST(index AS BIGINT) AS site_index, category, title, description, follower_count, is_image_or_video, "
    f"image_src, {_TAG_SET} AS tags, landed_at AS written_at"
)
_LATEST = "QUALIFY row_number() OVER (PARTITION BY index ORDER BY landed_at DESC, path DESC, pos DESC) = 1"
_EARLIEST_BY = "row_number() OVER (PARTITION BY {key} ORDER BY landed_at, path, pos) = 1"

PARSE_LANDED_JSON_SQL = f"WITH {LANDED_RECORDS} SELECT path, pos, {_FIELDS}, corrupt FROM records"

QUARANTINE_SQL = f"""WITH {LANDED_RECORDS}
SELECT path, pos, ingest_date, CASE WHEN corrupt THEN 'corrupt' ELSE 'null_key' END AS reason, content
FROM records WHERE corrupt OR index IS NULL"""

SPLIT_TAGS_SQL = f"WITH {LANDED_RECORDS} SELECT path, pos, string_split(tag_list, ',') AS tags FROM records"

TAGS_TO_SET_SQL = f"WITH {LANDED_RECORDS} SELECT path, pos, {_TAG_SET} AS tags FROM records"

DEDUP_BY_UNIQUE_ID_SQL = f"""WITH {LANDED_RECORDS}
SELECT path, pos, {_FIELDS} FROM good
QUALIFY unique_id IS NULL OR {_EARLIEST_BY.format(key="unique_id")}"""

DEDUP_BY_INDEX_SQL = f"""WITH {LANDED_RECORDS}
SELECT index, path, pos, {", ".join(f for f in POST_FIELDS if f != "index")} FROM good
QUALIFY {_EARLIEST_BY.format(key="index")}"""

CLEAN_DAY_SQL = f"""WITH {LANDED_RECORDS}
SELECT {_CLEANED} FROM good WHERE ingest_date = DATE '2025-03-14' {_LATEST}"""

CLEAN_PREFIX_SQL = f"""WITH {LANDED_RECORDS}
SELECT {_CLEANED} FROM good WHERE strftime(ingest_date, '%Y-%m-%d') LIKE '2025-03-1%' {_LATEST}"""

WRITE_DAILY_TABLES_SQL = f"""WITH {LANDED_RECORDS}
SELECT ingest_date, {_CLEANED} FROM good
QUALIFY row_number() OVER (PARTITION BY ingest_date, index ORDER BY landed_at DESC, path DESC, pos DESC) = 1"""


def _merged(day_filter: str, order: str = "landed_at DESC, path DESC, pos DESC") -> str:
    return f"""WITH {LANDED_RECORDS},
updates AS (
  SELECT {_SERVING} FROM good WHERE {day_filter}
  QUALIFY row_number() OVER (PARTITION BY index ORDER BY {order}) = 1)
SELECT * FROM updates
UNION ALL
SELECT site_index, category, title, description, follower_count, is_image_or_video, image_src, tags, written_at
FROM serving_posts WHERE site_index NOT IN (SELECT site_index FROM updates)"""


MERGE_DAY_SQL = _merged("ingest_date = DATE '2025-03-14'")
BACKFILL_SQL = _merged("true")
CATCH_UP_SQL = _merged("ingest_date >= DATE '2025-03-20'", "ingest_date DESC, landed_at DESC, path DESC, pos DESC")

LANDED_QUALITY_SQL = f"""WITH {LANDED_RECORDS},
per_day AS (
  SELECT ingest_date, count(*) AS records,
         count(*) FILTER (WHERE NOT corrupt AND index IS NOT NULL) AS good,
         count(*) FILTER (WHERE corrupt) AS corrupt,
         count(*) FILTER (WHERE NOT corrupt AND index IS NULL) AS null_key
  FROM records GROUP BY ingest_date),
files AS (
  SELECT ingest_date, count(*) AS files, sum(size_bytes) AS bytes, count(*) FILTER (WHERE content = '') AS empty_files
  FROM landed_files GROUP BY ingest_date)
SELECT f.ingest_date, f.files, CAST(f.bytes AS BIGINT) AS bytes, f.empty_files, coalesce(r.records, 0) AS records,
       coalesce(r.good, 0) AS good, coalesce(r.corrupt, 0) AS corrupt, coalesce(r.null_key, 0) AS null_key
FROM files f LEFT JOIN per_day r USING (ingest_date)"""

RELANDED_FILES_SQL = """
SELECT (list(path ORDER BY landed_at, path))[1] AS first_path, count(*) AS copies,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       list_sort(list(DISTINCT ingest_date)) AS days
FROM landed_files WHERE content <> ''
GROUP BY content HAVING count(*) > 1
"""

PLANNED_CLEANING_SQL = rf"""WITH {LANDED_RECORDS},
kept AS (
  SELECT * FROM good WHERE ingest_date = DATE '2025-03-14'
  QUALIFY unique_id IS NULL OR {_EARLIEST_BY.format(key="unique_id")}),
shaped AS (
  SELECT path, pos, category, index AS site_index,
         regexp_replace(title, '\{{[^{{}}]*\}}', '', 'g') AS title,
         regexp_replace(description, '\{{[^{{}}]*\}}', '', 'g') AS description,
         follower_count, is_image_or_video,
         CASE WHEN is_image_or_video IS NULL THEN NULL
              WHEN contains(is_image_or_video, 'video') THEN 'video' ELSE 'image' END AS media_type,
         image_src, string_split(tag_list, ',') AS tags
  FROM kept)
SELECT path, pos,
       CAST(row_number() OVER (ORDER BY category ASC NULLS LAST, media_type ASC NULLS LAST, site_index, path, pos) AS INTEGER) AS rank,
       category, site_index, title, description, follower_count, is_image_or_video, media_type, image_src, tags
FROM shaped"""

COMPACT_DAY_SQL = """
SELECT path, ingest_date, landed_at, content FROM landed_files WHERE ingest_date = DATE '2025-03-14'
"""

STREAM_LANDING_FOLDER_SQL = f"WITH {LANDED_RECORDS} SELECT path, pos, {_CLEANED} FROM good"

"""postflow: ingest, clean and serve feeds of JSON post records with Spark.

Posts arrive as JSON through an HTTP API, travel through a message topic, are
archived one file per message in per-day landing folders, cleaned into a keyed
serving table and streamed into an append-only table.  Every stage here is a
Spark DataFrame job: batch jobs read the landing archive or the topic, stream
jobs use Structured Streaming, and the serving queries are plain projections,
sorts and limits that Catalyst plans.

Layout:

* ``schemas``     - the record, message and table schemas, each declared once.
* ``functions``   - column expressions: JSON decoding and validation, tags,
                    braces, media class, UTC dates, landing ids.
* ``sources``     - readers for tables, landing folders, topics and JDBC.
* ``sinks``       - versioned tables, topic publishing, landing, JDBC append.
* ``operators``   - DataFrame -> DataFrame building blocks (parse, quarantine,
                    clean, latest-per-key, dedup, paging, sampling, diffs).
* ``plans``       - the batch jobs and reports built from the operators.
* ``streaming``   - the Structured Streaming jobs.
* ``queries``     - every job as a function of ``(spark, tables_dir)``.
* ``oracles``     - DuckDB SQL statements of job results, gathered by job name.

Run a job from the command line with ``python -m postflow <job> <tables_dir>``.
"""

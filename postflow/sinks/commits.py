"""Commit files that appear whole and only once, in any file system that Spark reaches."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class StaleWrite(RuntimeError):
    """Another writer committed first; read the table again and repeat the change."""


def publish_once(spark: SparkSession, path: str, rows: Iterable[dict]) -> bool:
    """Write ``rows`` as JSON lines to the new file ``path``; False, and no change, if there is one already.

    The text goes to a hidden file first, which is then renamed without replacing anything,
    as Spark commits the batches of a stream.  Of several writers exactly one succeeds
    where the file system renames atomically, as HDFS does.
    """
    jvm, context = spark.sparkContext._jvm, spark.sparkContext
    hadoop, conf = jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
    files = hadoop.Path(path).getFileSystem(conf)
    target = files.makeQualified(hadoop.Path(path))
    draft = hadoop.Path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
    out = files.create(draft, False)
    try:
        out.write(bytearray("\n".join(json.dumps(row) for row in rows).encode()))
    finally:
        out.close()
    options = context._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        hadoop.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, options)
        return True
    except Py4JJavaError as error:
        files.delete(draft, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise

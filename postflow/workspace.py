"""Where jobs keep their tables, checkpoints and stream state.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(the same folder ``DataFrame.checkpoint()`` uses), so written tables and stream
checkpoints survive the loss of any executor.  Only a local-mode session with
no such folder gets a fresh temporary one, set as its checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get(_CONF_KEY, None) or spark.sparkContext.getConf().get(_CONF_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{_CONF_KEY} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="postflow-")
        spark.conf.set(_CONF_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/postflow/{job}/{stamp}-{uuid.uuid4().hex[:12]}"

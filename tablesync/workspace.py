"""Where jobs keep the tables, staging files, cursors and stream checkpoints they write.

On a cluster this must be a folder every executor can reach, so it is taken from the session's
``spark.checkpoint.dir`` setting (or the SparkContext checkpoint directory). Each job run gets a
fresh sub-folder of its own; nothing outside it is ever removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and written tables.

    A session in local mode with no such folder gets a fresh temporary one (everything runs on
    this machine then); on a cluster the setting is required, as no machine-local folder is
    reachable from every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablesync-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "tablesync needs a shared folder for the tables it writes: "
            "set spark.checkpoint.dir on the session"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tablesync/{job}-{uuid.uuid4().hex[:12]}"

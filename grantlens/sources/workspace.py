"""Where jobs write their tables.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a fresh scratch folder of its own, which is then also set as the
checkpoint folder. Every run writes below a new, uniquely named sub-folder, so nothing is ever
overwritten or deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; jobs write there"
        )
    root = tempfile.mkdtemp(prefix="grantlens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"

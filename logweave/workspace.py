"""Where jobs put what they write: checkpoints, result tables and text exports.

Jobs never pick a machine-local folder on a cluster.  They take the shared
folder that the session names in ``spark.checkpoint.dir`` and create a fresh,
uniquely named sub-folder per run below it, so two runs never collide and a
job only ever writes into folders it created itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with the setting absent, a private temporary folder is
    created and registered, which is what a single machine needs.  On a
    cluster the setting is required, because task outputs must land on storage
    every executor can reach.
    """
    root = spark.conf.get(_ROOT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{_ROOT_CONF} is not set; point it at a shared folder (HDFS, S3, ...)"
            )
        root = tempfile.mkdtemp(prefix="logweave-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, job: str) -> str:
    """A new, uniquely named folder path for one run of ``job``.

    The folder does not exist yet; the first write below it creates it.
    """
    return f"{shared_root(spark)}/logweave/{job}/{uuid.uuid4().hex}"

"""Spark session and shared storage helpers.

Jobs that store intermediate or final tables write under the shared folder
the cluster names in ``spark.checkpoint.dir``.  On a local master with no
such setting a fresh folder is created for the session, so tests and
single-machine runs work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIR_KEY = "featurelab.localCheckpointDir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "featurelab") -> SparkSession:
    """A local session tuned for small inputs: AQE on, UI off, Arrow on."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: ``spark.checkpoint.dir``.

    When it is unset and the master is local, a fresh folder is made once per
    session and registered as the checkpoint folder.  On a cluster an unset
    folder is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = spark.conf.get(_LOCAL_DIR_KEY, None)
    if not root:
        root = tempfile.mkdtemp(prefix="featurelab-")
        spark.conf.set(_LOCAL_DIR_KEY, root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def shared_store(spark: SparkSession, name: str) -> str:
    """A folder for results that later sessions reuse: under the folder set in ``spark.checkpoint.dir`` itself.

    Spark makes a new folder inside it for every session, which
    ``checkpoint_root`` returns; stores must not go there.
    """
    root = checkpoint_root(spark)
    return os.path.join(spark.conf.get("spark.checkpoint.dir", None) or os.path.dirname(root.rstrip("/")), "featurelab-stores", name)


def scratch_path(spark: SparkSession, job: str) -> str:
    """A new, unused location under the shared folder for one run of a job."""
    return os.path.join(checkpoint_root(spark), "featurelab", job, uuid.uuid4().hex)


def stored(df, job: str, **options):
    """Write ``df`` under the shared folder and return it read back; ``options`` go to the Parquet writer.

    Used to cut lineage of tables that several later steps reuse.
    """
    path = scratch_path(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)

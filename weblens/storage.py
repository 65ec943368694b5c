"""Where jobs keep intermediate and output data.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can
reach (HDFS, object storage).  Jobs that need scratch or output space take a
fresh subfolder of it for each run.  Only when the session has no checkpoint
folder is one set, under its warehouse directory, which executors share too.
"""

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set under the warehouse directory when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    fallback = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    log.warning("spark.checkpoint.dir is unset; using %s", fallback)
    sc.setCheckpointDir(fallback)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty subfolder of the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/weblens/{purpose}-{uuid.uuid4().hex}"


def run_suffix() -> str:
    """A short unique suffix for catalog objects created by one run."""
    return uuid.uuid4().hex[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reaches."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)

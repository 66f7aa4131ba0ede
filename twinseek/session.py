"""Spark session settings and the shared folders a job writes to.

Jobs never pick a machine-local folder on a cluster: lineage cuts and job
outputs go below the checkpoint folder that the cluster names in
``spark.checkpoint.dir`` (or that was set on the SparkContext). Only a
``local[...]`` master without such a setting gets a scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every twinseek session wants: adaptive execution (runtime join
# choice, partition coalescing and skew splitting), UTC wall-clock times,
# Arrow batches for pandas UDFs, no web UI, and the state of streams on disk
# instead of in executor memory.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Settings for sessions on one machine; on a cluster, executors must reach the driver by its own address.
LOCAL_CONF = {
    "spark.driver.host": "127.0.0.1",
    "spark.driver.bindAddress": "127.0.0.1",
    "spark.sql.shuffle.partitions": "8",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "twinseek",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with twinseek's defaults."""
    local = master.startswith("local[") or master == "local"
    if local:
        os.environ.setdefault("SPARK_LOCAL_IP", "127.0.0.1")
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = DEFAULT_CONF | (LOCAL_CONF if local else {})
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads the SparkContext setting, then ``spark.checkpoint.dir``. When neither
    is set and the master is local, a scratch folder is made and set; on a
    cluster an unset folder is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="twinseek-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's written outputs.

    ``twinseek.output.dir`` names the root when set; otherwise outputs go
    below the checkpoint folder, which is shared by the cluster.
    """
    root = spark.conf.get("twinseek.output.dir", None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/outputs"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make ``twinseek`` importable in the Python workers of this session.

    The package folder is zipped once and added with ``addPyFile``, which
    distributes it to every executor; nothing needs installing on the cluster.
    """
    import shutil

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="twinseek-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "twinseek"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="twinseek")
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))

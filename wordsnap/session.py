"""Spark session defaults and the shared work folder.

Jobs that write side tables (quarantine, staged merges, stream checkpoints) put them under the
folder named by ``spark.checkpoint.dir``. On a cluster that setting must name a shared file system;
only a local-mode session without it gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for: adaptive execution re-plans joins and coalesces
# shuffle partitions at run time, and splits skewed join partitions (hot app keys, hot files).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

_local_workspace: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "wordsnap",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Run a block under the session settings ``conf``, and give the session its own back afterwards."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def workspace(spark: SparkSession) -> str:
    """The folder for this session's side tables, taken from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job's side tables")
    key = sc.applicationId
    if key not in _local_workspace:
        _local_workspace[key] = tempfile.mkdtemp(prefix="wordsnap-")
        sc.setCheckpointDir(_local_workspace[key])
    return _local_workspace[key]


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the workspace for one run of ``job``."""
    return f"{workspace(spark)}/wordsnap/{job}/{uuid.uuid4().hex}"

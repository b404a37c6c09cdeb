"""Session settings and the shared work folder.

Jobs that cut lineage or keep streaming checkpoints write under the folder
the cluster names in ``spark.checkpoint.dir``. It must be shared storage
(HDFS, S3, ...), since executors can be lost at any time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at runtime and splits skewed shuffle partitions; all day
# and hour parts are computed in explicit zones, so the session zone is UTC;
# a JSON object that repeats a key keeps the key's last value, as common JSON
# parsers do, instead of the message being rejected as unparsable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shoplens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables, from ``spark.checkpoint.dir``.

    An unset folder is an error: a machine-local one would not survive the
    loss of an executor.
    """
    if configured := spark.conf.get("spark.checkpoint.dir", None):
        return configured.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"

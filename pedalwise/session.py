"""Session helpers: recommended settings and the shared work folder.

Intermediate tables (exports, staged deliveries, resumable job state) are
written under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir``. Only when that is unset, as on a laptop, is a fresh
local folder created and set as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "pedalwise", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; master and shuffle partitions stay as the cluster sets them."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.master(master) if master else builder
    conf = {**RECOMMENDED_CONF, **(extra or {})}
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; in local mode a fresh local folder when it is unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="pedalwise-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created yet)."""
    return f"{checkpoint_dir(spark)}/pedalwise/{purpose}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, read from a table written for this job, so that what follows does not derive them again.

    Spark also knows the size of a stored table before it plans: a small one is broadcast to the
    rows it is joined with, and a large one is not.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_dir(spark: SparkSession) -> str:
    """The folder of the published tables, the same in every session with the same settings.

    ``spark.pedalwise.store.dir`` names it. Without that it lies in ``spark.checkpoint.dir``, and
    only where that is unset too, as on a laptop, in the session's own folder.
    """
    lasting = spark.conf.get("spark.pedalwise.store.dir", None)
    return lasting.rstrip("/") if lasting else f"{(spark.conf.get('spark.checkpoint.dir', None) or checkpoint_dir(spark)).rstrip('/')}/pedalwise/tables"

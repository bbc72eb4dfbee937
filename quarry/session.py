"""Session helpers: the settings every job relies on and its shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings a job session should carry. Timestamps are parsed as explicit UTC
#: instants by the library, so the zone only affects how results are displayed.
RECOMMENDED_CONF = {
    # Re-plan from runtime sizes: coalesce small shuffle partitions, split skewed join
    # partitions (a hot user, customer or order), and turn joins into broadcasts only
    # when a side is measured under the threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Stream state (first record per show id, running per-movie totals) never expires;
    # RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "quarry", conf: dict | None = None, *, shuffle_partitions: int = 8192, stream_partitions: int = 200
) -> SparkSession:
    """Session for the command-line entry points; the master comes from spark-submit.

    Batch shuffles start with ``shuffle_partitions``, which Spark merges where they turn out
    small but never splits for an aggregate. The default suits shuffles up to some 4 TB;
    for larger ones allow a partition per 500 MB. A stream keeps the ``stream_partitions``
    of its first start for good. Entries of ``conf`` win.
    """
    sizes = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle_partitions),
        "spark.sql.shuffle.partitions": str(stream_partitions),
    }
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **sizes, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_local(master: str) -> bool:
    """Whether a session with this master runs in one process, on one machine's disk."""
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is
    set, a local session uses a ``_quarry_checkpoints`` folder under its warehouse
    directory; on a cluster that is an error, since executors would each write to a disk of
    their own.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not is_local(spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_quarry_checkpoints"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a fresh shared folder and read it back, so it is computed once."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def scratch_database(spark: SparkSession, name: str = "quarry_scratch") -> str:
    """A catalog database stored under the checkpoint root, created on first use."""
    if not spark.catalog.databaseExists(name):
        location = scratch_path(spark, f"db-{name}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def scratch_table_name(spark: SparkSession, stem: str) -> str:
    """A fresh ``database.table`` name in the scratch database."""
    return f"{scratch_database(spark)}.{stem}_{uuid.uuid4().hex[:8]}"

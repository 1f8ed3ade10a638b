"""Session helpers: a tuned builder and the shared folders jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins from runtime sizes
# (broadcasting a side only when its measured size is below the threshold)
# and splits skewed shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

WAREHOUSE_ROOT_CONF = "starloom.warehouse.root"

#: Stored bytes of a table or a shuffle that one task takes.
TASK_BYTES = "16m"


def build_session(master: str | None = None, app_name: str = "starloom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the warehouse defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def bound_tasks(spark: SparkSession) -> None:
    """Deal stored and shuffled rows to tasks in small portions, unless the session sets a size.

    Spark's own portions of 64 to 128 MB are compressed; unpacked into a hash table
    of orders or customers they take gigabytes of one task's memory.  With small
    ones the number of tasks grows with the tables instead.
    """
    for size in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        if spark.conf.get(size, None) is None:
            spark.conf.set(size, TASK_BYTES)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``SparkContext.setCheckpointDir`` or from the
    ``spark.checkpoint.dir`` setting.  Where neither is set, a folder in the
    SQL warehouse is used, which a cluster shares for its managed tables.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the bronze, silver and gold tables.

    ``starloom.warehouse.root`` wins when set; otherwise the tables live in
    a ``starloom`` folder under the session's SQL warehouse directory, the
    location a cluster already shares for managed tables.
    """
    try:
        root = spark.conf.get(WAREHOUSE_ROOT_CONF)
    except Exception:
        root = None
    if not root:
        base = spark.conf.get("spark.sql.warehouse.dir")
        root = base.rstrip("/") + "/starloom"
    return root


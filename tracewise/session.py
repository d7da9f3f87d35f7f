"""Session settings and the shared working folder.

``build_session`` gives a session with adaptive execution, skew-join
splitting and UTC time; jobs that write intermediate tables ask
``work_dir`` for a fresh folder under the cluster's ``spark.checkpoint.dir``
so every executor sees the same files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows of the input for each shuffle partition.
ROWS_PER_TASK = 250_000
# Compressed size up to which small shuffle partitions are joined.
TASK_SIZE = "16m"
# Settings every job in this library is tuned for.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tracewise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Raises when neither is set: a machine-local default would break on a
    cluster, so the caller must name a shared location.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext`` checkpoints use the shared folder; return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tracewise/{label}-{uuid.uuid4().hex[:12]}"


def partitions_for(*tables: DataFrame) -> int:
    """How many shuffle partitions keep a task's share of these tables small; the session's number at least."""
    rows = sum(table.count() for table in tables)
    return max(int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


@contextmanager
def sized_shuffles(*tables: DataFrame) -> Iterator[None]:
    """Jobs that run inside shuffle into as many partitions as these tables need.

    With a fixed number the rows that a task sorts and groups, and the memory
    for them, would grow with the tables.  Adaptive execution may still join
    small partitions, up to TASK_SIZE.
    """
    conf = tables[0].sparkSession.conf
    wanted = {"spark.sql.shuffle.partitions": str(partitions_for(*tables)),
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_SIZE}
    before = {name: conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            conf.set(name, value)

"""Session settings the jobs rely on: checkpoint folder, table folder, sizing.

On a cluster the checkpoint folder must be shared storage named by
``spark.checkpoint.dir``; the jobs read it from the session and never invent a
machine-local one there. Only a local-mode session without that setting (a
developer's laptop, a unit test) gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Setting that names the folder where jobs store their tables.
WAREHOUSE_CONF = "spark.factorlake.warehouse"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="factorlake-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage visible to all executors"
        )
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Folder for stored tables: ``spark.factorlake.warehouse``, else under the checkpoint folder."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/tables"


def lasting_folder(spark: SparkSession, inputs: str) -> str:
    """The folder of the tables kept for one folder of inputs, the same in every run."""
    inputs = inputs.rstrip("/")
    label = re.sub(r"[^A-Za-z0-9.]+", "_", inputs.rsplit("/", 1)[-1])
    return f"{warehouse_root(spark)}/{label}-{hashlib.sha256(inputs.encode()).hexdigest()[:12]}"


def new_run_folder(spark: SparkSession, prefix: str = "run") -> str:
    """A fresh folder name for one job run's tables (nothing is created until written)."""
    return f"{warehouse_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def recommended_settings() -> dict[str, str]:
    """Settings the jobs are tuned for; applied by the caller when building a session."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "factorlake") -> SparkSession:
    """A local-mode session with the recommended settings (for development and tests)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in recommended_settings().items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ship_by_value(module) -> None:
    """Serialise functions of ``module`` by value for Python workers.

    Executors then need only pyarrow/pandas, not this package installed: the
    per-batch helpers travel inside the task closure.
    """
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:  # already registered
        pass

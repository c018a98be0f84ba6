"""Join helpers for a large table meeting a small, per-key bounded one.

Rebalancing pairs every account of a run with that run's few targets. The
join key (the snapshot) has very few values, so a shuffle join on it would put
all accounts of a run into one task. The targets side is bounded by
``n`` rows per snapshot, but the number of snapshots is data; so the side is
materialised once (a reliable checkpoint, which also cuts its lineage), its
rows are counted, and it is broadcast only under a row limit. Above the limit
the join salts the big side and replicates the small side over the salts, so
every run still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir

# Broadcast limit on the small side, in rows (each row is a few short columns).
DEFAULT_BROADCAST_ROWS = 2_000_000


def materialize_small(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` into the session's checkpoint folder and count its rows."""
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return stored, stored.count()


def salt_count(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def repartition_evenly(df: DataFrame, on: list[str], rows: int, most: int) -> DataFrame:
    """``df`` partitioned on ``on`` so that a task gets about ``most`` of its ``rows`` rows at most.

    Few rows are left to Spark, which joins small partitions. With many, the number of
    partitions grows with the rows, so that a task's memory does not.
    """
    if rows <= most * df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*on)
    return df.repartition(max(-(-rows // most), salt_count(df.sparkSession)), *on)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    small_rows: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salt_on: str | None = None,
) -> DataFrame:
    """Join ``big`` to a small side on low-cardinality keys ``on``.

    ``small_rows`` is the checked row count of ``small``. Within the limit the
    small side is broadcast (no shuffle of ``big``). Beyond it, rows of
    ``big`` get a salt from ``salt_on`` (a high-cardinality column) and the
    small side is copied once per salt, so a hot key is spread over
    ``spark.sql.shuffle.partitions`` tasks.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if small_rows is not None and small_rows <= broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    if salt_on is None:
        return big.join(small, on, how)
    k = salt_count(big.sparkSession)
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_on)), F.lit(k)).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    return salted_big.join(salted_small, on + ["_salt"], how).drop("_salt")

"""Stored tables of the strategy: universe history, rankings, holdings, plans.

Plain Parquet folders that last from run to run. Histories are partitioned by
``snapshot_id`` and written with dynamic partition overwrite, so rewriting a
snapshot replaces exactly that snapshot's folder and leaves the others alone; a
job stopped half-way and run again converges to the same stored rows. Reads always
apply the declared schema, so a partition column comes back as a string, not a number.

Derived tables that hold only the latest result are replaced whole. Each table has
two folders: a new version is written to the one that is not in use, and a marker with
the version's number then puts it in use. A job stopped while writing leaves the
old version in place, and a plan may read the table that it replaces. A version
stays readable until the next but one is written.

Writers assume one writer per table. A history's snapshots must not be overwritten by a
plan that reads them (callers write a result, then read it back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..config import ensure_checkpoint_dir

SMALL_CAPS = "small_caps"
UNIVERSE_HISTORY = "universe"
FUNDAMENTALS = "fundamentals"
RANKINGS = "rankings"
RANKING_HISTORY = "ranking_history"
HOLDINGS = "holdings"
TRADE_PLAN = "trade_plan"
PLAN_HISTORY = "plan_history"
REJECTED_REPLIES = "rejected_replies"

TABLE_SCHEMAS = {
    SMALL_CAPS: schemas.UNIVERSE,
    UNIVERSE_HISTORY: schemas.ENRICHED_UNIVERSE,
    FUNDAMENTALS: schemas.FUNDAMENTALS,
    RANKINGS: schemas.RANKINGS,
    RANKING_HISTORY: schemas.RANKINGS,
    HOLDINGS: schemas.HOLDINGS,
    TRADE_PLAN: schemas.TRADE_PLAN,
    PLAN_HISTORY: schemas.TRADE_PLAN,
    REJECTED_REPLIES: schemas.REJECTED_REPLIES,
}

# Tables emptied by a reset; the universe history is kept.
DERIVED_TABLES = (RANKINGS, HOLDINGS, TRADE_PLAN)


# Tables partitioned by snapshot.
HISTORIES = (SMALL_CAPS, UNIVERSE_HISTORY, FUNDAMENTALS, RANKING_HISTORY, HOLDINGS, PLAN_HISTORY)


class Warehouse:
    """A folder of stored tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _located(self, path: str):
        """A path and its file system, as Hadoop objects."""
        located = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return located, located.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def version(self, table: str) -> int:
        """Number of the version in use: how often the table has been replaced."""
        markers, files = self._located(f"{self.root}/{table}/_versions")
        return max((int(one.getPath().getName()) for one in files.listStatus(markers)), default=0) if files.exists(markers) else 0

    def path(self, table: str) -> str:
        """Folder of the version in use."""
        return f"{self.root}/{table}/{self.version(table) % 2}"

    def exists(self, table: str) -> bool:
        path, files = self._located(self.path(table))
        return files.exists(path)

    def write_snapshots(
        self, df: DataFrame, table: str, schema: T.StructType | None = None, replaced: list[str] | None = None
    ) -> None:
        """Write rows partitioned by snapshot, replacing the snapshots present in ``df`` and those in ``replaced``.

        A ``replaced`` snapshot without new rows is left empty.
        """
        schema = schema or TABLE_SCHEMAS[table]
        if replaced and self.exists(table):
            ensure_checkpoint_dir(self.spark)
            df = df.checkpoint()
            filled = {row[0] for row in df.where(F.col("snapshot_id").isin(replaced)).select("snapshot_id").distinct().collect()}
            empty = self.spark.createDataFrame([], schema).drop("snapshot_id")
            for snapshot in sorted(set(replaced) - filled):
                empty.write.mode("overwrite").parquet(f"{self.path(table)}/snapshot_id={snapshot}")
        (
            df.select(*schemas.columns(schema))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_id")
            .parquet(self.path(table))
        )

    def replace(self, df: DataFrame, table: str, schema: T.StructType | None = None) -> None:
        """Replace a whole table; until its new version is complete, the old one stays in use."""
        schema = schema or TABLE_SCHEMAS.get(table)
        out = df.select(*schemas.columns(schema)) if schema is not None else df
        number = self.version(table) + 1
        out.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{self.root}/{table}/{number % 2}", partitionBy="snapshot_id" if table in HISTORIES else None
        )
        marker, files = self._located(f"{self.root}/{table}/_versions/{number}")
        files.mkdirs(marker)

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a stored table back with its declared schema (empty if never written)."""
        schema = schema or TABLE_SCHEMAS[table]
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path(table))
        return df.select(*schemas.columns(schema))

    def reset_derived_tables(self, tables=DERIVED_TABLES) -> None:
        """Empty the rankings, holdings and trade plan; the universe history stays."""
        for table in tables:
            empty = self.spark.createDataFrame([], TABLE_SCHEMAS[table])
            self.replace(empty, table)

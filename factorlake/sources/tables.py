"""Typed scans of the raw input tables.

Each raw table lives as ``<root>/<name>.parquet`` (a file or a folder of part
files). Scans use the declared schema and leave projection and filters to
Catalyst, so only the columns a job touches are read and snapshot filters reach
the Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.scalars import pad_code


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table under ``root`` with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(root, name))


class Inputs:
    """Lazy handles on the raw tables of one table folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def listings(self) -> DataFrame:
        return read_table(self.spark, self.root, "listings")

    @property
    def statement_pages(self) -> DataFrame:
        return read_table(self.spark, self.root, "statement_pages")

    @property
    def account_replies(self) -> DataFrame:
        return read_table(self.spark, self.root, "account_replies")

    @property
    def position_rows(self) -> DataFrame:
        return read_table(self.spark, self.root, "position_rows")

    @property
    def quote_replies(self) -> DataFrame:
        return read_table(self.spark, self.root, "quote_replies")

    @property
    def listing_sectors(self) -> DataFrame:
        return read_table(self.spark, self.root, "listing_sectors")

    @property
    def execution_replies(self) -> DataFrame:
        return read_table(self.spark, self.root, "execution_replies")


def distinct_listing(listings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Listing rows with padded codes, one row per snapshot and padded code.

    Repeated rows of a snapshot and code are identical copies. Should two raw
    spellings of one code (``5930`` and ``005930``) meet in a snapshot, the row
    with the greatest close price wins, then the greatest remaining fields, so
    the choice never depends on partitioning. ``max`` over a struct aggregates
    partially on the map side, so a snapshot file appended twice is collapsed
    before the shuffle. Pass ``columns`` to carry only what the caller needs;
    the struct is opaque to column pruning, so the scan reads exactly those.
    """
    wanted = columns or schemas.columns(schemas.LISTINGS)
    cols = [c for c in wanted if c not in ("snapshot_id", "code")]
    order = ["close_price"] + [c for c in cols if c != "close_price"]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("r")
    return (
        listings.withColumn("code", pad_code("code"))
        .groupBy("snapshot_id", "code")
        .agg(best)
        .select("snapshot_id", "code", *[F.col("r." + c).alias(c) for c in cols])
    )


def scan_snapshot(listings: DataFrame, snapshot_id: str | None = None) -> DataFrame:
    """Listing rows of one snapshot (default: the newest), padded and de-duplicated.

    The snapshot filter is a literal comparison, so it is pushed into the
    Parquet scan. Without an explicit stamp the newest one is found by a
    scalar subquery, which Catalyst also turns into a runtime filter.
    """
    if snapshot_id is None:
        latest = listings.agg(F.max("snapshot_id").alias("snapshot_id"))
        rows = listings.join(latest, "snapshot_id", "left_semi")
    else:
        rows = listings.where(F.col("snapshot_id") == F.lit(snapshot_id))
    return distinct_listing(rows).select(*schemas.columns(schemas.LISTINGS))

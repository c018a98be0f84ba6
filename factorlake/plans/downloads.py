"""A lasting history of small-cap universes, fed by listing files as they are downloaded.

A listing file has no run stamp of its own; the minute of its download becomes one. The
history remembers the files that it has taken in, so a file read again adds nothing,
and the files may arrive over any number of runs and in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.scalars import pad_code, snapshot_stamp
from ..operators.universe import build_universe
from ..sources.warehouse import Warehouse
from ..streaming.jobs import merge_latest, replace_snapshots

# The files taken in, their listing rows, and the universes drawn from them.
FILES = "downloaded_files"
ROWS = "downloaded_listings"
UNIVERSES = "downloaded_universes"

FILE_SCHEMA = schemas.struct(("downloaded_at", schemas.TS))


def collect_downloads(tables: Warehouse, downloads: DataFrame) -> DataFrame:
    """Add the universes of newly downloaded listing files to the history; return the whole history.

    ``downloads`` holds listing rows without a stamp; rows with equal ``downloaded_at`` are one
    file. Files of one minute form one snapshot, in which the row downloaded last counts for each code, so such a
    snapshot is drawn again when another of its files arrives. All other snapshots stay as
    they are. The files are noted down last: a run that stops before leaves them to
    the next one, which stores the same rows.
    """
    taken = tables.read(FILES, FILE_SCHEMA)
    fresh = downloads.where("downloaded_at is not null").join(taken, "downloaded_at", "left_anti")
    stamped = fresh.withColumn("snapshot_id", snapshot_stamp("downloaded_at")).withColumn("code", pad_code("code"))
    snapshots = merge_latest(tables, ROWS, stamped, ["snapshot_id", "code"], ["downloaded_at"], schemas.LISTINGS)
    if snapshots:
        rows = tables.read(ROWS, schemas.LISTINGS).where(F.col("snapshot_id").isin(snapshots))
        replace_snapshots(tables, UNIVERSES, build_universe(rows), schemas.UNIVERSE, snapshots)
        tables.replace(taken.union(fresh.select("downloaded_at").distinct()), FILES, FILE_SCHEMA)
    return tables.read(UNIVERSES, schemas.UNIVERSE)

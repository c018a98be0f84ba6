"""The history of downloaded listing files: stamps, repeats, order of arrival. All stocks are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from factorlake import schemas
from factorlake.plans.downloads import collect_downloads
from factorlake.sources.warehouse import Warehouse

MORNING = dt.datetime(2024, 1, 2, 9, 30, 5)
FILES = {
    "first": (MORNING, [("5930", 100, 10), ("000660", 50, 20)]),
    "same minute": (MORNING.replace(second=40), [("005930", 120, 90), ("000010", 5, 15)]),
    "next day": (MORNING.replace(day=3), [("005930", 130, 95)]),
}


@pytest.fixture(scope="module")
def files(spark):
    empty = spark.createDataFrame([], schemas.LISTINGS).drop("snapshot_id")

    def rows(*names):
        made = [(code, "x", price, 7, cap, 9, "KOSPI", FILES[name][0]) for name in names for code, price, cap in FILES[name][1]]
        columns = "code string, name string, close_price long, volume long, market_cap long, listed_shares long, market string, downloaded_at timestamp_ntz"
        return empty.unionByName(spark.createDataFrame(made, columns), allowMissingColumns=True)

    return rows


def _stored(frame):
    return sorted((row.snapshot_id, row.code, row.price) for row in frame.collect())


def test_any_order_of_arrival_gives_one_history(spark, files, tmp_path):
    # three stocks are eligible on the first day, of which the smallest is kept; the last price of the minute counts
    want = [("202401020930", "000010", 5), ("202401030930", "005930", 130)]
    for number, order in enumerate(itertools.permutations(FILES)):
        tables = Warehouse(spark, f"{tmp_path}/{number}")
        for name in order:
            found = collect_downloads(tables, files(name))
        assert _stored(found) == want
    assert _stored(collect_downloads(Warehouse(spark, f"{tmp_path}/once"), files(*FILES))) == want


def test_a_file_read_again_adds_nothing_and_old_snapshots_are_not_written(spark, files, tmp_path):
    tables = Warehouse(spark, str(tmp_path))
    collect_downloads(tables, files("first"))
    written = lambda frame: {row[0] for row in frame.select(F.col("_metadata.file_path")).collect()}
    path = tables.path("downloaded_universes")
    before = written(spark.read.parquet(path))
    again = files("first").withColumn("close_price", F.lit(1).cast("long"))
    assert _stored(collect_downloads(tables, again)) == [("202401020930", "005930", 100)]
    assert written(spark.read.parquet(path)) == before
    collect_downloads(tables, files("first", "next day"))
    assert before < written(spark.read.parquet(path))


def test_no_files_give_an_empty_history(spark, files, tmp_path):
    assert collect_downloads(Warehouse(spark, str(tmp_path)), files()).count() == 0

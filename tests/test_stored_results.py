"""Listing files of any layout, and stored snapshots that are replaced by nothing."""

import os

import pytest
from pyspark.sql import functions as F

from factorlake.sources.listing_csv import REQUIRED_HEADERS, read_listing_csv
from factorlake.sources.statement_html import read_text_table
from factorlake.sources.warehouse import Warehouse

VALUES = {"종목코드": "005930", "종목명": '" 삼성\n전자"', "종가": "100", "거래량": "7", "시가총액": "900", "상장주식수": "9", "시장구분": "KOSPI"}


def _listing(folder, names):
    path = os.path.join(folder, "snapshot_id=202401020900")
    os.makedirs(path)
    lines = [",".join(names), ",".join(VALUES.get(name, "x") for name in names)]
    with open(os.path.join(path, "a.csv"), "w", encoding="euc-kr") as out:
        out.write("\n".join(lines) + "\n")


def test_unknown_first_column_many_columns_and_breaks_in_names(spark, scratch):
    _listing(scratch, [f"extra{at}" for at in range(80)] + list(VALUES))
    (row,) = read_listing_csv(spark, scratch).collect()
    assert (row.snapshot_id, row.code, row.name, row.market_cap) == ("202401020900", "005930", " 삼성\n전자", 900)


@pytest.mark.parametrize("missing", REQUIRED_HEADERS)
def test_missing_required_column_fails(spark, scratch, missing):
    _listing(scratch, [name for name in VALUES if name != missing])
    with pytest.raises(ValueError, match="miss required columns"):
        read_listing_csv(spark, scratch)


def test_empty_file_fails_and_is_named(spark, scratch):
    _listing(scratch, list(VALUES))
    other = os.path.join(scratch, "snapshot_id=202402020900")
    os.makedirs(other)
    open(os.path.join(other, "empty.csv"), "w").close()
    with pytest.raises(ValueError, match="snapshot_id=202402020900/empty.csv"):
        read_listing_csv(spark, scratch)


def test_a_table_stays_while_its_next_version_fails(spark, scratch):
    stored = Warehouse(spark, scratch)
    schema = spark.createDataFrame([], "code string").schema
    rows = lambda: [row.code for row in stored.read("codes", schema).collect()]
    assert rows() == []
    for codes in (["a"], ["b"], ["c"]):
        stored.replace(spark.createDataFrame([(code,) for code in codes], schema), "codes", schema)
        assert rows() == codes
    broken = spark.range(4, numPartitions=4).select(F.when(F.col("id") < 3, "x").otherwise(F.raise_error(F.lit("stop"))).alias("code"))
    with pytest.raises(Exception, match="stop"):
        stored.replace(broken, "codes", schema)
    assert rows() == ["c"]
    stored.replace(stored.read("codes", schema).union(stored.read("codes", schema)), "codes", schema)
    assert rows() == ["c", "c"]


def test_empty_result_replaces_the_old_snapshot(spark, scratch):
    stored = Warehouse(spark, scratch)
    schema = "snapshot_id string, code string"
    schema = spark.createDataFrame([], schema).schema
    stored.write_snapshots(spark.createDataFrame([("1", "a"), ("2", "b")], schema), "codes", schema)
    stored.write_snapshots(spark.createDataFrame([], schema), "codes", schema, replaced=["1"])
    assert [tuple(row) for row in stored.read("codes", schema).select("snapshot_id", "code").collect()] == [("2", "b")]


def test_odd_markup_does_not_lose_the_tables_around_it():
    table = "<table><tr><td>1</td></tr></table>"
    assert read_text_table(f"{table}<![foo[x]]>", 0) == (1, [["1"]])


def test_hidden_elements_without_end_tags_hide_only_themselves():
    hidden = '<{0} style="display:none">'
    cell = "<table><tr>" + hidden.format("td") + "a<td>b<tr><td>c</table>"
    row = "<table><tr><td>b" + hidden.format("tr") + "<td>x<tr><td>c</table>"
    words = "<table><tr><td>" + hidden.format("p") + "x<p>b<tr><td>c</table>"
    assert [read_text_table(html, 0)[1] for html in (cell, row, words)] == [[["b"], ["c"]]] * 3

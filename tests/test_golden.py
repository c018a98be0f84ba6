"""Hand-worked cases of the small-cap cut, the ranking, the plan and the scalars.

The listings, figures, balances and positions below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorlake import schemas
from factorlake.functions import scalars
from factorlake.operators import accounts, rebalance
from factorlake.operators.ranking import rank_stocks
from factorlake.operators.universe import build_universe

T0 = dt.datetime(2024, 1, 2, 15, 30)


def _listing_row(snap, code, cap, volume=100, market="KOSPI"):
    return (snap, code, f"n{code}", 1000, 0, 0.0, 1000, 1000, 1000, volume, 0, cap, 10, market, "", T0)


def test_small_cap_cut_sizes(spark):
    sizes = {0: 0, 1: 1, 4: 1, 5: 2, 9: 2, 10: 3, 15: 4, 100: 21}
    rows = []
    for n in sizes:
        snap = f"2024010{n:03d}"
        rows += [_listing_row(snap, f"{i:06d}", 1000 + i) for i in range(n)]
        # Untraded and KONEX rows never count as eligible.
        rows.append(_listing_row(snap, "900001", 1, volume=0))
        rows.append(_listing_row(snap, "900002", 2, market="KONEX"))
    listings = spark.createDataFrame(rows, schemas.LISTINGS)
    got = {r.snapshot_id: r["count"] for r in build_universe(listings).groupBy("snapshot_id").count().collect()}
    for n, kept in sizes.items():
        assert got.get(f"2024010{n:03d}", 0) == kept


FIGURES = [
    ("000001", 1000, 100, 500, 200, 1000),
    ("000002", 1000, 100, 250, 250, 500),
    ("000003", 1000, 200, 2000, 500, 4000),
    ("000004", 1000, -50, 1000, 100, 250),
    ("000005", 1000, 0, 0, 0, 0),
    ("000006", 1000, 125, 400, 125, 400),
]


def _enriched(spark):
    return spark.createDataFrame(
        [("s1", c, f"n{c}", p, e, b, cf, sp) for c, p, e, b, cf, sp in FIGURES],
        "snapshot_id string, code string, name string, price bigint, eps bigint, bps bigint, cfps bigint, sps bigint",
    )


@pytest.mark.parametrize(
    "division,expected",
    [
        ("real", {
            "000003": (1, 1, 1, 1, 1),
            "000001": (3.5, 3, 3, 2, 2),
            "000002": (3.5, 5, 2, 3, 3),
            "000006": (2, 4, 4, 4, 4),
        }),
        ("truncate", {
            "000001": (3.5, 2.5, 3, 1, 1),
            "000006": (2, 2.5, 4, 2.5, 2),
            "000002": (3.5, 4, 2, 2.5, 3),
        }),
    ],
)
def test_ranking(spark, division, expected):
    got = {
        r.code: (r.rank_per, r.rank_pbr, r.rank_pcr, r.rank_psr, r.rank_total)
        for r in rank_stocks(_enriched(spark), division).collect()
    }
    assert got == expected


def test_rebalance(spark):
    rankings = rank_stocks(_enriched(spark), "real")
    quotes = accounts.load_quotes(spark.createDataFrame(
        [("s1", "000003", T0, "x", "-1000"), ("s1", "000001", T0, "x", "+3000"),
         ("s1", "000002", T0, "x", "2500"), ("s1", "000006", T0, "x", "0")],
        schemas.QUOTE_REPLIES,
    ))
    replies = spark.createDataFrame(
        [(1, "s1", "1", T0, "10003".zfill(15), "30000".zfill(15), "0004"),
         (2, "s1", "2", T0, "8000".zfill(15), "0".zfill(15), "0000")],
        schemas.ACCOUNT_REPLIES,
    )

    def line(code, qty, price):
        return (1, "A" + code, "n ", "00", "", str(qty).zfill(15), str(price).zfill(12), str(price).zfill(12))

    lines = spark.createDataFrame(
        [line("000001", 5, 3000), line("000002", 4, 2500), line("000006", 2, 1000), line("000004", 3, 1000)],
        schemas.POSITION_ROWS,
    )
    targets = rebalance.quoted_targets(rankings, quotes, n=4)
    holdings = accounts.load_holdings(replies, lines)
    balances = accounts.load_balances(replies, n=4)
    plan = rebalance.plan_rebalance(targets, holdings, balances)
    got = sorted(
        (r.account_id, r.code, r.price, r.quota, r.target_qty, r.held_qty, r.buy_qty, r.sell_qty)
        for r in plan.collect()
    )
    assert got == sorted([
        ("1", "000003", 1000, 10000, 10, 0, 10, 0),
        ("1", "000001", 3000, 10000, 3, 5, 0, 2),
        ("1", "000002", 2500, 10000, 4, 4, 0, 0),
        ("1", "000004", 1000, 0, 0, 3, 0, 3),
        ("2", "000003", 1000, 2000, 2, 0, 2, 0),
        ("2", "000001", 3000, 2000, 0, 0, 0, 0),
        ("2", "000002", 2500, 2000, 0, 0, 0, 0),
    ])


def test_scalars(spark):
    df = spark.createDataFrame(
        [("123", "A000123", "1,234", "+000123"), ("1234567", "A0001A0", "-1,234.7", "-000123"),
         ("12A3", "A000001", "", ""), ("1", "A000001", "N/A", None), ("1", "A000001", "NaN", None),
         ("1", "A000001", None, None)],
        "code string, broker string, metric string, quote string",
    )
    got = [
        tuple(r)
        for r in df.select(
            scalars.pad_code("code"), scalars.strip_code_prefix("broker"),
            scalars.parse_metric("metric"), scalars.parse_signed_price("quote"),
        ).collect()
    ]
    assert got == [
        ("000123", "000123", 1234, 123),
        ("1234567", "0001A0", -1234, 123),
        ("0012A3", "000001", 0, None),
        ("000001", "000001", 0, None),
        ("000001", "000001", 0, None),
        ("000001", "000001", 0, None),
    ]
    stamp = spark.range(1).select(scalars.snapshot_stamp(F.lit(dt.datetime(2024, 1, 2, 15, 30, 59)))).first()[0]
    assert stamp == "202401021530"
    ranks = spark.createDataFrame([(v,) for v in (10, 20, 20, 30, 30, 30)], "v int").select(
        scalars.average_rank("v", []).alias("r")
    )
    assert sorted(r.r for r in ranks.collect()) == [1, 2.5, 2.5, 5, 5, 5]


def test_plan_edge_cases(spark):
    """Negative equity gets quota 0, a bad balance is left out, a name with an apostrophe survives."""
    rankings = rank_stocks(_enriched(spark), "real").withColumn(
        "name", F.when(F.col("code") == "000003", F.lit("O'Neil Holdings")).otherwise(F.col("name"))
    )
    quotes = accounts.load_quotes(spark.createDataFrame(
        [("s1", c, T0, "x", "1000") for c in ("000001", "000002", "000003", "000006")], schemas.QUOTE_REPLIES
    ))
    replies = spark.createDataFrame(
        [(1, "s1", "neg", T0, "-" + "5000".zfill(14), "1000".zfill(15), "0000"),
         (2, "s1", "bad", T0, "N/A", "1000".zfill(15), "0000")],
        schemas.ACCOUNT_REPLIES,
    )
    lines = spark.createDataFrame([], schemas.POSITION_ROWS)
    targets = rebalance.quoted_targets(rankings, quotes, n=4)
    plan = rebalance.plan_rebalance(
        targets, accounts.load_holdings(replies, lines), accounts.load_balances(replies, n=4)
    ).collect()
    assert {r.account_id for r in plan} == {"neg"}
    assert all(r.quota == 0 and r.target_qty == 0 and r.buy_qty == 0 for r in plan)
    assert "O'Neil Holdings" in {r.name for r in plan}
    # A snapshot without ranked stocks gets no plan rows at all.
    empty = rebalance.quoted_targets(rankings.where("false"), quotes, n=4)
    assert rebalance.plan_rebalance(
        empty, accounts.load_holdings(replies, lines), accounts.load_balances(replies, n=4)
    ).count() == 0


def test_rankings_of_a_snapshot_ignore_other_snapshots(spark):
    one = _enriched(spark)
    other = one.withColumn("snapshot_id", F.lit("s2")).withColumn("eps", F.col("eps") * 3 + 7)
    alone = sorted(map(tuple, rank_stocks(one).collect()))
    together = sorted(map(tuple, rank_stocks(one.unionByName(other)).where("snapshot_id = 's1'").collect()))
    assert alone == together

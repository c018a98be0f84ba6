"""Properties of the ranking and the rebalance plan that must hold on any input."""

from __future__ import annotations

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from factorlake.functions.scalars import average_rank
from factorlake.operators.ranking import rank_stocks
from factorlake.plans import queries
from factorlake.plans.strategy import Strategy

values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float)), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=st.lists(values, min_size=1, max_size=3))
def test_average_rank_equals_pandas_rank(spark, groups):
    rows = [(g, i, v) for g, vs in enumerate(groups) for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "g int, i int, v double")
    got = {(r.g, r.i): r.rk for r in df.select("g", "i", average_rank("v", ["g"]).alias("rk")).collect()}
    for g, vs in enumerate(groups):
        expected = pd.Series(vs, dtype="float64").rank(method="average")
        ranks = []
        for i, e in enumerate(expected):
            assert (got[(g, i)] is None) == pd.isna(e)
            if not pd.isna(e):
                assert got[(g, i)] == e
                ranks.append(got[(g, i)])
        m = len(ranks)
        assert sum(ranks) == m * (m + 1) / 2


def test_ranking_is_one_shuffle(spark):
    enriched = spark.createDataFrame(
        [("s1", "000001", "a", 100, 10, 20, 30, 40), ("s1", "000002", "b", 50, 5, 5, 5, 5)],
        "snapshot_id string, code string, name string, price bigint, eps bigint, bps bigint, cfps bigint, sps bigint",
    )
    plan = rank_stocks(enriched)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.fixture(scope="module", params=["small", "odd"])
def plan_rows(spark, request):
    folder = request.getfixturevalue(request.param)
    s = Strategy(spark, folder)
    plan = s.plan().toPandas()
    balances = s.balances.toPandas()
    targets, _ = s.quoted_targets
    return plan, balances, targets.toPandas()


def test_plan_rows_close_the_gap(plan_rows):
    plan, _, targets = plan_rows
    keyed = plan.merge(targets[["snapshot_id", "code"]], on=["snapshot_id", "code"], how="left", indicator=True)
    is_target = keyed["_merge"] == "both"
    t = keyed[is_target]
    assert ((t["held_qty"] + t["buy_qty"] - t["sell_qty"]) == t["target_qty"]).all()
    exits = keyed[~is_target]
    assert (exits["target_qty"] == 0).all() and (exits["sell_qty"] == exits["held_qty"]).all()
    assert not ((plan["buy_qty"] > 0) & (plan["sell_qty"] > 0)).any()
    assert (plan[["buy_qty", "sell_qty", "target_qty"]] >= 0).all().all()


def test_plan_keys_are_unique(plan_rows):
    plan, _, _ = plan_rows
    assert not plan.duplicated(["snapshot_id", "account_id", "code"]).any()


def test_targets_cost_no_more_than_equity(plan_rows):
    plan, balances, _ = plan_rows
    cost = (plan["target_qty"] * plan["price"]).groupby([plan["snapshot_id"], plan["account_id"]]).sum()
    equity = balances.set_index(["snapshot_id", "account_id"])["equity"]
    for key, spent in cost.items():
        assert spent <= max(equity[key], 0)


def test_plan_does_not_depend_on_partitioning(spark, small):
    base = sorted(map(tuple, queries.plan_rebalance_every_run(spark, small).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(map(tuple, queries.plan_rebalance_every_run(spark, small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other

"""Replayed losses against SQL, to nine digits since sums of fractions depend on their order, and by hand."""

from __future__ import annotations

import pytest

from compare import duckdb_rows
from factorlake.operators.risk import portfolio_value_at_risk
from factorlake.plans import queries, reference_sql


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_losses_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    found = queries.portfolio_value_at_risk(spark, root)
    names, rows = duckdb_rows(root, reference_sql.PORTFOLIO_VALUE_AT_RISK)
    expected = {(row["snapshot_id"], row["account_id"]): row for row in (dict(zip(names, values)) for values in rows)}
    collected = found.collect()
    assert len(collected) == len(expected) > 0
    for row in collected:
        wanted = expected[row.snapshot_id, row.account_id]
        for name in found.columns:
            same = wanted[name] if not isinstance(wanted[name], float) else pytest.approx(wanted[name], rel=1e-9, abs=1e-4)
            assert row[name] == same, name


def test_tail_of_many_periods_and_codes_that_come_and_go(spark):
    # prices are made up: A falls by 1 % in the second period, 2 % in the third and so on; B is listed only now and then
    runs = [f"2024{month:02d}010900" for month in range(1, 13)] + [f"2025{month:02d}010900" for month in range(1, 12)]
    price, rows = 1_000_000.0, []
    for at, run in enumerate(runs):
        price *= 1 - at / 100 if at > 1 else 1
        rows.append((run, "00000A", price))
        if at in (3, 4, 9):
            rows.append((run, "00000B", 100.0 if at == 3 else 50.0))
    listings = spark.createDataFrame(rows, "snapshot_id string, code string, close_price double")
    held = [(runs[-1], "one", "00000A", 10, 100), (runs[-1], "two", "00000B", 1, 100), (runs[-1], "gone", "00000C", 2, 7),
            (runs[0], "one", "00000A", 10, 100), (runs[5], "two", "00000B", 1, 100)]
    holdings = spark.createDataFrame(held, "snapshot_id string, account_id string, code string, held_qty long, price long")
    found = {(row.snapshot_id, row.account_id): row for row in portfolio_value_at_risk(holdings, holdings, listings).collect()}
    assert len(found) == 5
    one, two, gone = (found[runs[-1], name] for name in ("one", "two", "gone"))
    assert (one.value, one.scenarios, one.worst_snapshot_id) == (1000, 22, runs[22])
    assert (one.worst_loss, one.value_at_risk, one.expected_shortfall) == pytest.approx((220, 210, 215))
    assert (two.worst_loss, two.value_at_risk, two.expected_shortfall, two.worst_snapshot_id) == (50, 0, 25, runs[4])
    assert (gone.value, gone.worst_loss, gone.worst_snapshot_id) == (14, 0, runs[1])
    first = found[runs[0], "one"]
    assert (first.value, first.scenarios, first.value_at_risk, first.worst_loss, first.worst_snapshot_id) == (1000, 0, None, None, None)
    assert found[runs[5], "two"].value_at_risk == 50

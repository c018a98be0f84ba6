"""Stocks that every account trades, and tables too large for few tasks, on rows made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from factorlake.operators import accounts, risk

RUN = "202401020900"
PLAN = "snapshot_id string, account_id string, code string, buy_qty long, sell_qty long"


def _allowed(orders: dict[str, int], available: int) -> dict[str, int]:
    """Whole shares by proportion, then one more for each of those that lost most."""
    total = sum(orders.values())
    if total <= available:
        return orders
    allowed = {account: available * qty // total for account, qty in orders.items()}
    by_loss = sorted(orders, key=lambda account: (-(available * orders[account] % total), account))
    for account in by_loss[: available - sum(allowed.values())]:
        allowed[account] += 1
    return allowed


def _tasks(df) -> int:
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def _replies(spark):
    """500 accounts' replies at one run, and ten position lines of each."""
    ids = spark.range(500)
    replies = ids.selectExpr(
        "id as reply_id", f"'{RUN}' as snapshot_id", "cast(id as string) as account_id", "timestamp_ntz'2024-01-02 10:00:00' as received_at",
        "'000000000000100' as deposit_d2", "'000000000000050' as total_eval", "'0001' as position_count",
    )
    lines = spark.range(5000).selectExpr(
        "id % 500 as reply_id", "concat('A00000', id div 500) as raw_code", "'one' as name", "'00' as credit_type", "'' as loan_date",
        "'000000000000005' as raw_qty", "'000000000010' as raw_price", "'000000000009' as raw_avg_price",
    )
    return replies, lines


def test_lines_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(accounts, "LINES_AT_ONCE", 10)
    assert _tasks(accounts.chosen_lines(*_replies(spark))) > 20


def test_replayed_losses_are_dealt_to_more_tasks_as_they_grow(spark, small, monkeypatch):
    replies, lines, listings = [spark.read.parquet(f"{small}/{name}.parquet") for name in ("account_replies", "position_rows", "listings")]
    monkeypatch.setattr(risk, "LOSSES_AT_ONCE", 50)
    assert _tasks(risk.portfolio_value_at_risk(accounts.load_holdings(replies, lines), replies, listings)) > 20

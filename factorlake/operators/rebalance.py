"""Equal-weight rebalance plans for many accounts and runs at once.

Per run snapshot S and valid account A with quota q:

* each top-``n`` target of S with a tradable quote gets a row: target shares
  ``q div price``, shares held, and the buy or sell that closes the gap;
* each held code outside the top ``n`` (halted targets count as inside) gets
  an exit row that sells the whole holding at the holding's own price;
* a snapshot without ranked stocks gets no rows at all.

Plan shape: targets (at most ``n`` per snapshot) are materialised and counted,
then paired with the valid accounts by a broadcast (or salted) join on the
snapshot; the pairs meet the holdings in one full outer join on (snapshot,
account, code), which yields target rows and exit rows in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import buy_qty, sell_qty, target_shares
from .joins import join_small, materialize_small
from .ranking import DEFAULT_TOP_N, top_targets

PLAN_COLUMNS = [
    "snapshot_id", "account_id", "code", "name", "price", "quota", "target_qty", "held_qty",
    "buy_qty", "sell_qty",
]


def quoted_targets(rankings: DataFrame, quotes: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top-``n`` targets per snapshot with the latest quote; a missing quote counts as halted."""
    t = top_targets(rankings, n)
    q = quotes.select("snapshot_id", "code", F.col("price").alias("quote_price"), F.col("halted").alias("q_halted"))
    return t.join(q, ["snapshot_id", "code"], "left").select(
        "snapshot_id", "code", "name", "rank_total", "position", "quote_price",
        F.coalesce("q_halted", F.lit(True)).alias("halted"),
    )


def plan_rebalance(
    targets: DataFrame,
    holdings: DataFrame,
    balances: DataFrame,
    target_rows: int | None = None,
) -> DataFrame:
    """Trade plan rows for every valid account at every snapshot that has targets.

    ``targets`` comes from :func:`quoted_targets` (ideally materialised with
    :func:`factorlake.operators.joins.materialize_small`, whose row count is
    passed as ``target_rows`` to allow the broadcast). ``holdings`` carries
    (snapshot_id, account_id, code, name, held_qty, price); ``balances`` carries
    (snapshot_id, account_id, quota, valid).
    """
    valid = balances.where("valid").select("snapshot_id", "account_id", "quota")
    pairs = join_small(
        valid,
        targets.select(
            "snapshot_id", "code", F.col("name").alias("t_name"), "quote_price", "halted"
        ),
        ["snapshot_id"],
        small_rows=target_rows,
        salt_on="account_id",
    ).withColumn("is_target", F.lit(True))
    # Holdings only matter for valid accounts at snapshots that have targets.
    target_runs = targets.select("snapshot_id").distinct()
    held = join_small(
        holdings.select(
            "snapshot_id", "account_id", "code", F.col("name").alias("h_name"),
            "held_qty", F.col("price").alias("h_price"),
        ),
        target_runs,
        ["snapshot_id"],
        how="left_semi",
        small_rows=target_rows,
        salt_on="account_id",
    ).join(valid.select("snapshot_id", "account_id"), ["snapshot_id", "account_id"], "left_semi")
    both = pairs.join(held, ["snapshot_id", "account_id", "code"], "full_outer")
    zero = F.lit(0).cast("bigint")
    held_qty = F.coalesce(F.col("held_qty"), zero)
    target_qty = target_shares("quota", "quote_price")
    is_target = F.col("is_target").isNotNull()
    rows = both.where(~is_target | ~F.col("halted"))
    return rows.select(
        "snapshot_id",
        "account_id",
        "code",
        F.when(is_target, F.col("t_name")).otherwise(F.col("h_name")).alias("name"),
        F.when(is_target, F.col("quote_price")).otherwise(F.col("h_price")).cast("bigint").alias("price"),
        F.when(is_target, F.col("quota")).otherwise(zero).cast("bigint").alias("quota"),
        F.when(is_target, target_qty).otherwise(zero).cast("bigint").alias("target_qty"),
        held_qty.alias("held_qty"),
        F.when(is_target, buy_qty(target_qty, held_qty)).otherwise(zero).alias("buy_qty"),
        F.when(is_target, sell_qty(target_qty, held_qty)).otherwise(held_qty).alias("sell_qty"),
    )


def exit_orders(plan: DataFrame, targets: DataFrame, target_rows: int | None = None) -> DataFrame:
    """Plan rows that sell a holding outside the targets in full.

    ``target_rows`` is the checked size of ``targets``; under the broadcast
    limit the plan is not shuffled, above it the anti-join shuffles on
    (snapshot, code) and AQE splits a widely held code.
    """
    exits = join_small(
        plan, targets.select("snapshot_id", "code"), ["snapshot_id", "code"], "left_anti", target_rows
    )
    return exits.select("snapshot_id", "account_id", "code", "name", "price", "held_qty", "sell_qty")


def halted_targets(targets: DataFrame, quotes: DataFrame, holdings: DataFrame, quote_runs: DataFrame) -> DataFrame:
    """Targets at quoted runs that cannot trade: zero, unparsable or missing quote, with holders."""
    q = quotes.select("snapshot_id", "code", "price", F.lit(True).alias("quoted"))
    t = targets.select("snapshot_id", "code", "name").join(
        quote_runs, "snapshot_id", "left_semi"
    ).join(q, ["snapshot_id", "code"], "left")
    reason = (
        F.when(F.col("quoted").isNull(), F.lit("no_quote"))
        .when(F.col("price").isNull(), F.lit("unparsable"))
        .when(F.col("price") == 0, F.lit("zero"))
    )
    halted = t.select("snapshot_id", "code", "name", reason.alias("reason")).where(F.col("reason").isNotNull())
    holders = (
        holdings.join(halted.select("snapshot_id", "code"), ["snapshot_id", "code"], "left_semi")
        .groupBy("snapshot_id", "code")
        .agg(F.count("*").alias("holders"))
    )
    return halted.join(holders, ["snapshot_id", "code"], "left").select(
        "snapshot_id", "code", "name", "reason",
        F.coalesce("holders", F.lit(0).cast("bigint")).alias("holders"),
    )


def order_totals_by_code(plan: DataFrame) -> DataFrame:
    """Per run and code: plan rows, shares bought and sold, net shares and net order value."""
    return plan.groupBy("snapshot_id", "code").agg(
        F.count("*").alias("accounts"),
        F.sum("buy_qty").cast("bigint").alias("buy_qty"),
        F.sum("sell_qty").cast("bigint").alias("sell_qty"),
        F.sum(F.col("buy_qty") - F.col("sell_qty")).cast("bigint").alias("net_qty"),
        F.sum((F.col("buy_qty") - F.col("sell_qty")) * F.col("price")).cast("bigint").alias("net_value"),
    )


def plan_cash_use(
    plan: DataFrame, balances: DataFrame, targets: DataFrame, target_rows: int | None = None
) -> DataFrame:
    """Per valid account at a ranked run: cost of buys, proceeds of sells and cash left."""
    runs = targets.select("snapshot_id").distinct()
    valid = join_small(
        balances.where("valid").select("snapshot_id", "account_id", "deposit"),
        runs, ["snapshot_id"], "left_semi", target_rows, salt_on="account_id",
    )
    sums = plan.groupBy("snapshot_id", "account_id").agg(
        F.sum(F.col("buy_qty") * F.col("price")).cast("bigint").alias("buy_cost"),
        F.sum(F.col("sell_qty") * F.col("price")).cast("bigint").alias("sell_proceeds"),
    )
    zero = F.lit(0).cast("bigint")
    return valid.join(sums, ["snapshot_id", "account_id"], "left").select(
        "snapshot_id", "account_id", "deposit",
        F.coalesce("buy_cost", zero).alias("buy_cost"),
        F.coalesce("sell_proceeds", zero).alias("sell_proceeds"),
    ).withColumn("cash_after", F.col("deposit") - F.col("buy_cost") + F.col("sell_proceeds"))


def plan_summary_by_snapshot(plan: DataFrame, targets: DataFrame, target_rows: int | None = None) -> DataFrame:
    """Per run: accounts, plan rows, target and exit rows, and values bought and sold."""
    marked = join_small(
        plan,
        targets.select("snapshot_id", "code").withColumn("is_target", F.lit(True)),
        ["snapshot_id", "code"],
        "left",
        target_rows,
    )
    return marked.groupBy("snapshot_id").agg(
        F.count_distinct("account_id").alias("accounts"),
        F.count("*").alias("rows"),
        F.count_if(F.col("is_target").isNotNull()).alias("target_rows"),
        F.count_if(F.col("is_target").isNull()).alias("exit_rows"),
        F.sum(F.col("buy_qty") * F.col("price")).cast("bigint").alias("buy_value"),
        F.sum(F.col("sell_qty") * F.col("price")).cast("bigint").alias("sell_value"),
    )


def quote_vs_close_gap(targets: DataFrame, universe: DataFrame) -> DataFrame:
    """Targets with a tradable quote: the quote against the ranking price."""
    t = targets.where(~F.col("halted")).select("snapshot_id", "code", "quote_price")
    return t.join(universe.select("snapshot_id", "code", "price"), ["snapshot_id", "code"]).select(
        "snapshot_id", "code",
        F.col("price").alias("close_price"),
        F.col("quote_price"),
        (F.col("quote_price") / F.col("price") - F.lit(1.0)).alias("gap"),
    )


def plan_execution_check(plan: DataFrame, balances: DataFrame, holdings: DataFrame) -> DataFrame:
    """Planned target shares at one run against shares held at the account's next run."""
    from pyspark.sql import Window

    runs = balances.select("snapshot_id").distinct()
    w = Window.orderBy("snapshot_id")
    nxt = runs.withColumn("next_snapshot_id", F.lead("snapshot_id").over(w)).where(
        F.col("next_snapshot_id").isNotNull()
    )
    present = (
        balances.where("valid").select("snapshot_id", "account_id")
        .unionByName(holdings.select("snapshot_id", "account_id"))
        .distinct()
        .select(F.col("snapshot_id").alias("next_snapshot_id"), "account_id")
    )
    calendar, rows = materialize_small(nxt)  # one row a run, so the plan need not be shuffled to meet it
    p = join_small(plan, calendar, ["snapshot_id"], small_rows=rows, salt_on="account_id").join(present, ["next_snapshot_id", "account_id"], "left_semi")
    nh = holdings.select(
        F.col("snapshot_id").alias("next_snapshot_id"), "account_id", "code",
        F.col("held_qty").alias("next_held"),
    )
    return p.join(nh, ["next_snapshot_id", "account_id", "code"], "left").select(
        "snapshot_id", "account_id", "code", "next_snapshot_id",
        F.col("target_qty").alias("planned_qty"),
        F.coalesce("next_held", F.lit(0).cast("bigint")).alias("next_held_qty"),
    ).withColumn("gap", F.col("next_held_qty") - F.col("planned_qty"))

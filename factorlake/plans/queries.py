"""End-to-end jobs: each reads a table folder and returns its result DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds ``listings.parquet``,
``statement_pages.parquet``, ``account_replies.parquet``,
``position_rows.parquet`` and ``quote_replies.parquet``. Jobs that store
tables keep them in one folder for each ``root`` under the session's warehouse (see
:mod:`factorlake.config`) and return the stored rows read back. The tables and the
progress of streams last from run to run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import lasting_folder
from ..operators import accounts, ranking, rebalance, risk, statements, universe
from ..operators.joins import materialize_small
from ..sources.tables import Inputs, scan_snapshot as _scan_snapshot
from ..sources.warehouse import (
    FUNDAMENTALS,
    HOLDINGS,
    PLAN_HISTORY,
    RANKING_HISTORY,
    RANKINGS,
    REJECTED_REPLIES,
    SMALL_CAPS,
    TRADE_PLAN,
    UNIVERSE_HISTORY,
    Warehouse,
)
from .strategy import Strategy


def stored_tables(spark: SparkSession, root: str) -> Warehouse:
    """The tables that the jobs keep for the inputs in ``root``."""
    return Warehouse(spark, lasting_folder(spark, root))


# --- universe --------------------------------------------------------------

def build_universe(spark: SparkSession, root: str) -> DataFrame:
    """Small-cap universe per snapshot, stored as a history partitioned by snapshot."""
    s = Strategy(spark, root)
    wh = stored_tables(spark, root)
    wh.write_snapshots(s.universe, SMALL_CAPS)
    return wh.read(SMALL_CAPS)


def eligible_listing(spark: SparkSession, root: str) -> DataFrame:
    return universe.eligible_listing(Inputs(spark, root).listings)


def universe_size(spark: SparkSession, root: str) -> DataFrame:
    return universe.universe_size(Inputs(spark, root).listings)


def scan_snapshot(spark: SparkSession, root: str, snapshot_id: str | None = None) -> DataFrame:
    return _scan_snapshot(Inputs(spark, root).listings, snapshot_id)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return universe.latest_snapshot(Inputs(spark, root).listings)


def listing_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return universe.listing_quality_report(Inputs(spark, root).listings)


def universe_churn(spark: SparkSession, root: str) -> DataFrame:
    return universe.universe_churn(Inputs(spark, root).listings)


def universe_tenure(spark: SparkSession, root: str) -> DataFrame:
    return universe.universe_tenure(Inputs(spark, root).listings)


def market_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return universe.market_breakdown(Inputs(spark, root).listings)


def name_changes(spark: SparkSession, root: str) -> DataFrame:
    return universe.name_changes(Inputs(spark, root).listings)


def price_returns(spark: SparkSession, root: str) -> DataFrame:
    return universe.price_returns(Inputs(spark, root).listings)


def approx_small_cap_cut(spark: SparkSession, root: str) -> DataFrame:
    return universe.approx_small_cap_cut(Inputs(spark, root).listings)


# --- statements ------------------------------------------------------------

def collect_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    return Strategy(spark, root).fundamentals


def store_enriched_universe(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write each snapshot's enriched universe into the history; return the history read back."""
    s = Strategy(spark, root)
    wh = warehouse or stored_tables(spark, root)
    wh.write_snapshots(s.enriched, UNIVERSE_HISTORY)
    return wh.read(UNIVERSE_HISTORY)


def extract_statement_table(spark: SparkSession, root: str) -> DataFrame:
    return statements.extract_statement_table(Inputs(spark, root).statement_pages)


def classify_statement_pages(spark: SparkSession, root: str) -> DataFrame:
    return statements.classify_statement_pages(Inputs(spark, root).statement_pages)


def per_share_figures(spark: SparkSession, root: str) -> DataFrame:
    return statements.per_share_figures(Inputs(spark, root).statement_pages)


def incomplete_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    s = Strategy(spark, root)
    return statements.incomplete_fundamentals(s.universe, s.fundamentals)


def page_refetch_changes(spark: SparkSession, root: str) -> DataFrame:
    return statements.page_refetch_changes(Inputs(spark, root).statement_pages)


def fundamentals_history(spark: SparkSession, root: str) -> DataFrame:
    return statements.fundamentals_history(Inputs(spark, root).statement_pages)


def late_pages(spark: SparkSession, root: str) -> DataFrame:
    return statements.late_pages(Inputs(spark, root).statement_pages)


# --- ranking ---------------------------------------------------------------

def _rank_and_store(spark: SparkSession, root: str, division: str, table: str) -> DataFrame:
    s = Strategy(spark, root, division=division)
    wh = stored_tables(spark, root)
    wh.replace(s.rankings, table, schemas.RANKINGS)
    return wh.read(table, schemas.RANKINGS)


def rank_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Rank every snapshot's universe and replace the stored rankings table."""
    return _rank_and_store(spark, root, "real", RANKINGS)


def rank_stocks_truncated(spark: SparkSession, root: str) -> DataFrame:
    return _rank_and_store(spark, root, "truncate", "truncated_rankings")


def value_ratios(spark: SparkSession, root: str) -> DataFrame:
    return Strategy(spark, root).ratios


def value_ratios_truncated(spark: SparkSession, root: str) -> DataFrame:
    return Strategy(spark, root, division="truncate").ratios


def factor_ranks(spark: SparkSession, root: str) -> DataFrame:
    return ranking.factor_ranks(Strategy(spark, root).ratios)


def top_targets(spark: SparkSession, root: str) -> DataFrame:
    return Strategy(spark, root).targets


def factor_rank_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How much the four value factors agree: per snapshot, Spearman correlation of each pair."""
    return ranking.factor_rank_correlation(Strategy(spark, root).rankings)


def target_turnover(spark: SparkSession, root: str) -> DataFrame:
    s = Strategy(spark, root)
    return ranking.target_turnover(s.targets, s.rankings)


def target_streaks(spark: SparkSession, root: str) -> DataFrame:
    s = Strategy(spark, root)
    return ranking.target_streaks(s.targets, s.rankings)


def ranking_funnel(spark: SparkSession, root: str) -> DataFrame:
    s = Strategy(spark, root)
    return ranking.ranking_funnel(s.enriched, s.ratios, s.rankings)


def targets_by_market(spark: SparkSession, root: str) -> DataFrame:
    s = Strategy(spark, root)
    return ranking.targets_by_market(s.targets, s.universe)


def approx_ratio_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ranking.approx_ratio_quantiles(Strategy(spark, root).ratios)


# --- returns and backtests -------------------------------------------------


def dividend_yield_factor(spark: SparkSession, root: str) -> DataFrame:
    s = Strategy(spark, root)
    return ranking.dividend_yield_factor(statements.universe_with_dividends(s.universe, s.pages))


def restatement_impact(spark: SparkSession, root: str) -> DataFrame:
    """Stocks whose rank owes something to figures that were published after the run."""
    s = Strategy(spark, root)
    revised, _ = materialize_small(s.enriched)
    run, _ = materialize_small(statements.first_published(revised, s.pages))
    return ranking.restatement_impact(run, revised)


def sector_breakdown(spark: SparkSession, root: str) -> DataFrame:
    s = Strategy(spark, root)
    return ranking.sector_breakdown(s.targets, s.universe, s.inputs.listing_sectors)


# --- accounts --------------------------------------------------------------

def load_balances(spark: SparkSession, root: str) -> DataFrame:
    return Strategy(spark, root).balances


def load_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Holdings of every run's latest replies, stored partitioned by snapshot."""
    s = Strategy(spark, root)
    wh = stored_tables(spark, root)
    wh.write_snapshots(s.holdings, HOLDINGS)
    return wh.read(HOLDINGS)


def load_quotes(spark: SparkSession, root: str) -> DataFrame:
    return Strategy(spark, root).quotes.drop("raw_price")


def rejected_balance_replies(spark: SparkSession, root: str) -> DataFrame:
    """Chosen replies whose balance does not parse, written as a quarantine table."""
    wh = stored_tables(spark, root)
    wh.replace(accounts.rejected_balance_replies(Inputs(spark, root).account_replies), REJECTED_REPLIES)
    return wh.read(REJECTED_REPLIES)


def superseded_replies(spark: SparkSession, root: str) -> DataFrame:
    return accounts.superseded_replies(Inputs(spark, root).account_replies)


def orphan_positions(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return accounts.orphan_positions(inp.account_replies, inp.position_rows)


def account_summaries(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_summaries(Strategy(spark, root).balances)


def account_flags(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return accounts.account_flags(inp.account_replies, inp.position_rows)


def position_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return accounts.position_reconciliation(inp.account_replies, inp.position_rows)


def holdings_concentration(spark: SparkSession, root: str) -> DataFrame:
    return accounts.holdings_concentration(Strategy(spark, root).holdings)


def portfolio_value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """What every account's holdings would lose if past market periods came again."""
    s = Strategy(spark, root)
    return risk.portfolio_value_at_risk(s.holdings, s.replies, s.listings)


def most_held_codes(spark: SparkSession, root: str) -> DataFrame:
    return accounts.most_held_codes(Strategy(spark, root).holdings)


def code_exposure(spark: SparkSession, root: str) -> DataFrame:
    s = Strategy(spark, root)
    return accounts.code_exposure(s.holdings, s.listings)


def unlisted_holdings(spark: SparkSession, root: str) -> DataFrame:
    s = Strategy(spark, root)
    return accounts.unlisted_holdings(s.holdings, s.listings)


def margin_lots(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return accounts.margin_lots(inp.account_replies, inp.position_rows)


def unrealized_gains(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return accounts.unrealized_gains(inp.account_replies, inp.position_rows)


def account_equity_changes(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_equity_changes(Strategy(spark, root).balances)


def holding_changes(spark: SparkSession, root: str) -> DataFrame:
    s = Strategy(spark, root)
    return accounts.holding_changes(s.balances, s.holdings)


def approx_equity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return accounts.approx_equity_quantiles(Strategy(spark, root).balances)


def approx_distinct_holders(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return accounts.approx_distinct_holders(inp.account_replies, inp.position_rows)


# --- rebalance -------------------------------------------------------------

def plan_rebalance(spark: SparkSession, root: str) -> DataFrame:
    """Plan for the newest listing snapshot: stores holdings, quarantine and the trade plan."""
    inp = Inputs(spark, root)
    latest = inp.listings.agg(F.max("snapshot_id")).first()[0]
    if latest is None:
        return spark.createDataFrame([], schemas.TRADE_PLAN)
    s = Strategy(spark, root, snapshot=latest)
    wh = stored_tables(spark, root)
    wh.write_snapshots(s.holdings, HOLDINGS, replaced=[latest])
    s.holdings = wh.read(HOLDINGS).where(F.col("snapshot_id") == latest)  # the plan reads them back rather than computing them again
    wh.replace(accounts.rejected_balance_replies(s.replies), REJECTED_REPLIES)
    wh.replace(s.plan(), TRADE_PLAN)
    return wh.read(TRADE_PLAN)


def plan_rebalance_every_run(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Plans for every run with replies, stored partitioned by snapshot."""
    s = Strategy(spark, root)
    wh = warehouse or stored_tables(spark, root)
    wh.write_snapshots(s.plan(), PLAN_HISTORY)
    return wh.read(PLAN_HISTORY)


def _every_run(spark: SparkSession, root: str):
    s = Strategy(spark, root)
    targets, rows = s.quoted_targets
    return s, targets, s.plan(targets, rows)


def exit_orders(spark: SparkSession, root: str) -> DataFrame:
    s, targets, plan = _every_run(spark, root)
    return rebalance.exit_orders(plan, targets, s.quoted_targets[1])


def halted_targets(spark: SparkSession, root: str) -> DataFrame:
    s = Strategy(spark, root)
    quote_runs = s.quote_replies.select("snapshot_id").distinct()
    quotes = s.quotes.select("snapshot_id", "code", "price")
    return rebalance.halted_targets(s.targets, quotes, s.holdings, quote_runs)


def order_totals_by_code(spark: SparkSession, root: str) -> DataFrame:
    _, _, plan = _every_run(spark, root)
    return rebalance.order_totals_by_code(plan)


def plan_cash_use(spark: SparkSession, root: str) -> DataFrame:
    s, targets, plan = _every_run(spark, root)
    return rebalance.plan_cash_use(plan, s.balances, targets, s.quoted_targets[1])


def plan_summary_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    s, targets, plan = _every_run(spark, root)
    return rebalance.plan_summary_by_snapshot(plan, targets, s.quoted_targets[1])


def quote_vs_close_gap(spark: SparkSession, root: str) -> DataFrame:
    s = Strategy(spark, root)
    quote_runs = s.quote_replies.select("snapshot_id").distinct()
    targets = rebalance.quoted_targets(s.rankings, s.quotes, s.n).join(quote_runs, "snapshot_id", "left_semi")
    return rebalance.quote_vs_close_gap(targets, s.universe)


def plan_execution_check(spark: SparkSession, root: str) -> DataFrame:
    s, _, plan = _every_run(spark, root)
    return rebalance.plan_execution_check(plan, s.balances, s.holdings)


# --- maintenance -----------------------------------------------------------

def reset_derived_tables(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Bring the universe history up to date, empty the tables derived from it, and count what each table holds."""
    wh = warehouse or stored_tables(spark, root)
    store_enriched_universe(spark, root, wh)
    wh.reset_derived_tables()
    counts = [
        wh.read(t).agg(F.count("*").alias("rows")).select(F.lit(t).alias("table"), "rows")
        for t in (UNIVERSE_HISTORY, RANKINGS, HOLDINGS, TRADE_PLAN)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def rerun_snapshot(
    spark: SparkSession, root: str, snapshot_id: str | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recompute one snapshot end to end, replacing only its stored partitions.

    Without a stamp the newest listing snapshot is rerun. Returns that
    snapshot's rankings as stored. A stamp that no listing has returns no rows and
    changes nothing.
    """
    inp = Inputs(spark, root)
    if snapshot_id is None:
        snapshot_id = inp.listings.agg(F.max("snapshot_id")).first()[0]
    wh = warehouse or stored_tables(spark, root)
    s = Strategy(spark, root, snapshot=snapshot_id or "")
    if s.listings.isEmpty():
        return spark.createDataFrame([], schemas.RANKINGS)
    only = F.col("snapshot_id") == F.lit(snapshot_id)
    # each step reads what the one before has stored, so pages are parsed once
    wh.write_snapshots(s.fundamentals, FUNDAMENTALS, replaced=[snapshot_id])
    s.fundamentals = wh.read(FUNDAMENTALS).where(only)
    wh.write_snapshots(s.enriched, UNIVERSE_HISTORY, replaced=[snapshot_id])
    s.enriched = wh.read(UNIVERSE_HISTORY).where(only)
    wh.write_snapshots(s.rankings, RANKING_HISTORY, replaced=[snapshot_id])
    s.rankings = wh.read(RANKING_HISTORY).where(only)
    wh.write_snapshots(s.plan(), PLAN_HISTORY, replaced=[snapshot_id])
    return s.rankings


def cheapest_small_caps(spark: SparkSession, root: str) -> DataFrame:
    """Which 20 small caps are cheapest in the newest snapshot: its top targets by total rank."""
    latest = Inputs(spark, root).listings.agg(F.max("snapshot_id")).first()[0]
    return Strategy(spark, root, snapshot=latest or "").targets


# --- streams ---------------------------------------------------------------

"""Declared schemas of the raw inputs and of the stored tables.

Raw tables are read with these schemas rather than inferred ones, so a file
whose columns drift fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS, B, I = (
    T.StringType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampNTZType(),
    T.BooleanType(),
    T.IntegerType(),
)


def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


LISTINGS = struct(
    ("snapshot_id", S),
    ("code", S),
    ("name", S),
    ("close_price", L),
    ("change", L),
    ("change_rate", D),
    ("open_price", L),
    ("high_price", L),
    ("low_price", L),
    ("volume", L),
    ("trade_value", L),
    ("market_cap", L),
    ("listed_shares", L),
    ("market", S),
    ("section", S),
    ("downloaded_at", TS),
)

STATEMENT_PAGES = struct(
    ("snapshot_id", S),
    ("code", S),
    ("fetched_at", TS),
    ("html", S),
)

ACCOUNT_REPLIES = struct(
    ("reply_id", L),
    ("snapshot_id", S),
    ("account_id", S),
    ("received_at", TS),
    ("deposit_d2", S),
    ("total_eval", S),
    ("position_count", S),
)

POSITION_ROWS = struct(
    ("reply_id", L),
    ("raw_code", S),
    ("name", S),
    ("credit_type", S),
    ("loan_date", S),
    ("raw_qty", S),
    ("raw_price", S),
    ("raw_avg_price", S),
)

QUOTE_REPLIES = struct(
    ("snapshot_id", S),
    ("code", S),
    ("received_at", TS),
    ("name", S),
    ("raw_price", S),
)

LISTING_SECTORS = struct(
    ("snapshot_id", S),
    ("code", S),
    ("sector", S),
    ("downloaded_at", TS),
)

EXECUTION_REPLIES = struct(
    ("order_id", L),
    ("fill_no", L),
    ("snapshot_id", S),
    ("account_id", S),
    ("code", S),
    ("side", S),
    ("filled_qty", L),
    ("fill_price", L),
    ("executed_at", TS),
)

RAW_TABLES = {
    "listings": LISTINGS,
    "statement_pages": STATEMENT_PAGES,
    "account_replies": ACCOUNT_REPLIES,
    "position_rows": POSITION_ROWS,
    "quote_replies": QUOTE_REPLIES,
    "listing_sectors": LISTING_SECTORS,
    "execution_replies": EXECUTION_REPLIES,
}

# Stored tables -------------------------------------------------------------

UNIVERSE = struct(
    ("snapshot_id", S),
    ("code", S),
    ("name", S),
    ("price", L),
    ("market_cap", L),
    ("market", S),
    ("shares", L),
)

FUNDAMENTALS = struct(
    ("snapshot_id", S),
    ("code", S),
    ("eps", L),
    ("bps", L),
    ("cfps", L),
    ("sps", L),
    ("status", S),
    ("incomplete", B),
)

ENRICHED_UNIVERSE = struct(
    *[(f.name, f.dataType) for f in UNIVERSE.fields],
    ("eps", L),
    ("bps", L),
    ("cfps", L),
    ("sps", L),
)

RANKINGS = struct(
    ("snapshot_id", S),
    ("code", S),
    ("name", S),
    ("per", D),
    ("rank_per", D),
    ("pbr", D),
    ("rank_pbr", D),
    ("pcr", D),
    ("rank_pcr", D),
    ("psr", D),
    ("rank_psr", D),
    ("rank_total", D),
)

HOLDINGS = struct(
    ("snapshot_id", S),
    ("account_id", S),
    ("code", S),
    ("name", S),
    ("held_qty", L),
    ("price", L),
)

CURRENT_HOLDINGS = struct(
    ("snapshot_id", S),
    ("account_id", S),
    ("code", S),
    ("held_qty", L),
    ("bought_qty", L),
    ("sold_qty", L),
    ("current_qty", L),
)

TRADE_PLAN = struct(
    ("snapshot_id", S),
    ("account_id", S),
    ("code", S),
    ("name", S),
    ("price", L),
    ("quota", L),
    ("target_qty", L),
    ("held_qty", L),
    ("buy_qty", L),
    ("sell_qty", L),
)

BALANCES = struct(
    ("snapshot_id", S),
    ("account_id", S),
    ("reply_id", L),
    ("deposit", L),
    ("valuation", L),
    ("positions", L),
    ("equity", L),
    ("quota", L),
    ("valid", B),
)

QUOTES = struct(
    ("snapshot_id", S),
    ("code", S),
    ("received_at", TS),
    ("name", S),
    ("price", L),
    ("halted", B),
)

REJECTED_REPLIES = struct(
    ("snapshot_id", S),
    ("account_id", S),
    ("reply_id", L),
    ("deposit_d2", S),
    ("total_eval", S),
    ("reason", S),
)


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]

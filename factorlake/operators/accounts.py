"""Broker replies: balances, holdings and quotes, and the account reports built on them.

Balance replies are keyed by (snapshot, account); an account asked twice at a
run keeps its latest reply (greatest arrival time, then greatest reply id).
Position lines belong to replies by ``reply_id``. Lines are joined to the
chosen replies once (a shuffle on ``reply_id``); every later aggregation
groups by keys that include ``reply_id`` or by (snapshot, account, code), and
the one code held by a large share of accounts is absorbed by partial
aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalars import (
    equal_weight_quota,
    pad_code,
    parse_broker_int,
    parse_padded_int,
    parse_signed_price,
    snapshot_start,
    strip_code_prefix,
)
from .joins import repartition_evenly

DEFAULT_TOP_N = 20
LINE_COLUMNS = [
    "reply_id", "raw_code", "name", "credit_type", "loan_date", "raw_qty", "raw_price", "raw_avg_price",
]
MARGIN_CREDIT_TYPE = "03"

# Position lines that one task keeps in memory.
LINES_AT_ONCE = 250_000


def choose_replies(replies: DataFrame) -> DataFrame:
    """The reply kept per snapshot and account, and how many replies were stored.

    ``max`` over a struct ordered by (received_at, reply_id) picks the latest
    reply in one partial aggregate; superseded replies never cross the shuffle.
    """
    latest = F.max(
        F.struct("received_at", "reply_id", "deposit_d2", "total_eval", "position_count")
    ).alias("r")
    return replies.groupBy("snapshot_id", "account_id").agg(latest, F.count("*").alias("replies")).select(
        "snapshot_id", "account_id", "r.reply_id", "r.received_at", "r.deposit_d2", "r.total_eval",
        "r.position_count", "replies",
    )


def with_balance(chosen: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Parse the balance text of chosen replies; quota and equity only for valid balances."""
    deposit = parse_broker_int("deposit_d2")
    valuation = parse_broker_int("total_eval")
    valid = deposit.isNotNull() & valuation.isNotNull()
    equity = F.when(valid, deposit + valuation)
    return chosen.select(
        "*",
        deposit.alias("deposit"),
        valuation.alias("valuation"),
        parse_broker_int("position_count").alias("positions"),
        equity.alias("equity"),
        F.when(valid, equal_weight_quota(equity, n)).alias("quota"),
        valid.alias("valid"),
    )


def load_balances(replies: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Latest balance per snapshot and account: deposit, valuation, equity, quota, validity."""
    return with_balance(choose_replies(replies), n).select(
        "snapshot_id", "account_id", "reply_id", "deposit", "valuation", "positions", "equity",
        "quota", "valid",
    )


def rejected_balance_replies(replies: DataFrame) -> DataFrame:
    """Chosen replies whose deposit or valuation text does not parse, with the failing side."""
    b = with_balance(choose_replies(replies)).where(~F.col("valid"))
    reason = (
        F.when(F.col("deposit").isNull() & F.col("valuation").isNull(), F.lit("both"))
        .when(F.col("deposit").isNull(), F.lit("deposit"))
        .otherwise(F.lit("valuation"))
    )
    return b.select(
        "snapshot_id", "account_id", "reply_id", "deposit_d2", "total_eval", reason.alias("reason")
    )


def superseded_replies(replies: DataFrame) -> DataFrame:
    """Replies replaced by a later one for the same account and run, with the delay."""
    chosen = choose_replies(replies).select(
        "snapshot_id", "account_id",
        F.col("reply_id").alias("chosen_reply_id"),
        F.col("received_at").alias("chosen_at"),
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("received_at"), F.col("chosen_at"))
    return (
        replies.select("snapshot_id", "account_id", "reply_id", "received_at")
        .join(chosen, ["snapshot_id", "account_id"])
        .where(F.col("reply_id") != F.col("chosen_reply_id"))
        .select(
            "snapshot_id", "account_id", "reply_id", "received_at", "chosen_reply_id",
            F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        )
    )


def chosen_lines(replies: DataFrame, lines: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Distinct position lines of each chosen reply, typed, with the reply's balance fields.

    Lines are hash-partitioned on ``reply_id`` once, into partitions of a
    bounded size, and the chosen replies meet them there. The
    de-duplication here and every later aggregation whose keys include
    ``reply_id`` reuse it, so the lines, the largest table, cross the network
    once. A reply holds a bounded number of
    lines, so no partition is hot even when one code is held everywhere.
    """
    chosen = with_balance(choose_replies(replies), n).select(
        "reply_id", "snapshot_id", "account_id", "valid", "quota", "received_at"
    )
    distinct = (
        repartition_evenly(lines.select(*LINE_COLUMNS), ["reply_id"], lines.count(), LINES_AT_ONCE)
        .join(chosen, "reply_id")
        .groupBy("reply_id", "snapshot_id", "account_id", "valid", "quota", *LINE_COLUMNS[1:])
        .agg(F.count("*").alias("copies"))
    )
    return distinct.select(
        "*",
        strip_code_prefix("raw_code").alias("code"),
        parse_padded_int("raw_qty").alias("qty"),
        parse_padded_int("raw_price").alias("line_price"),
        parse_padded_int("raw_avg_price").alias("avg_price"),
    )


def holdings_detail(replies: DataFrame, lines: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Holdings per snapshot, account and code, with the account's validity and quota."""
    return chosen_lines(replies, lines, n).groupBy(
        "reply_id", "snapshot_id", "account_id", "valid", "quota", "code"
    ).agg(
        F.max(F.trim("name")).alias("name"),
        F.sum("qty").cast("bigint").alias("held_qty"),
        F.max("line_price").alias("price"),
    )


def load_holdings(replies: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed holdings of each account's latest reply per snapshot; cash and margin lines add up."""
    return holdings_detail(replies, lines).select(
        "snapshot_id", "account_id", "code", "name", "held_qty", "price"
    )


def load_quotes(quotes: DataFrame) -> DataFrame:
    """Latest quote per snapshot and code; ``halted`` when the price is 0 or unreadable."""
    latest = F.max(F.struct("received_at", "name", "raw_price")).alias("q")
    price = parse_signed_price("q.raw_price")
    return quotes.groupBy("snapshot_id", "code").agg(latest).select(
        "snapshot_id",
        "code",
        F.col("q.received_at").alias("received_at"),
        F.trim("q.name").alias("name"),
        price.alias("price"),
        F.coalesce(price == 0, F.lit(True)).alias("halted"),
        F.col("q.raw_price").alias("raw_price"),
    )


def account_summaries(balances: DataFrame) -> DataFrame:
    """One report line per valid balance: total equity, position count and per-stock amount."""
    line = F.concat(
        F.lit("총 평가잔고: "), F.col("equity").cast("string"),
        F.lit("원, 주식수: "), F.col("positions").cast("string"),
        F.lit(", 주식별 투입금액: "), F.col("quota").cast("string"),
    )
    return balances.where("valid").select("snapshot_id", "account_id", line.alias("line"))


def account_flags(replies: DataFrame, lines: DataFrame, hours: int = 24) -> DataFrame:
    """Per balance row: no holdings, negative equity, invalid balance, late reply, replies stored."""
    chosen = with_balance(choose_replies(replies))
    with_lines = chosen.join(
        lines.select("reply_id").distinct().withColumn("has_lines", F.lit(True)), "reply_id", "left"
    )
    late = F.col("received_at") > snapshot_start("snapshot_id") + F.expr(f"INTERVAL {int(hours)} HOURS")
    return with_lines.select(
        "snapshot_id",
        "account_id",
        F.col("has_lines").isNull().alias("no_holdings"),
        F.coalesce(F.col("equity") < 0, F.lit(False)).alias("negative_equity"),
        (~F.col("valid")).alias("invalid_balance"),
        late.alias("late"),
        F.col("replies").cast("bigint").alias("replies"),
    )


def position_reconciliation(replies: DataFrame, lines: DataFrame) -> DataFrame:
    """Chosen replies whose reported position count or valuation disagrees with their lines."""
    chosen = with_balance(choose_replies(replies))
    per_reply = chosen_lines(replies, lines).groupBy("reply_id").agg(
        F.count("*").alias("line_count"),
        F.sum(F.col("qty") * F.col("line_price")).cast("bigint").alias("line_value"),
    )
    zero = F.lit(0).cast("bigint")
    joined = chosen.join(per_reply, "reply_id", "left").select(
        "snapshot_id", "account_id", "reply_id",
        F.col("positions").alias("reported_count"),
        F.coalesce("line_count", zero).alias("line_count"),
        F.col("valuation").alias("reported_value"),
        F.coalesce("line_value", zero).alias("line_value"),
    )
    return joined.where(
        (F.col("reported_count") != F.col("line_count"))
        | (F.col("reported_value") != F.col("line_value"))
    )


def orphan_positions(replies: DataFrame, lines: DataFrame) -> DataFrame:
    """Per raw code, position lines whose reply is missing from the balance replies."""
    orphans = lines.join(replies.select("reply_id"), "reply_id", "left_anti")
    return orphans.groupBy("raw_code").agg(
        F.count("*").alias("lines"),
        F.count_distinct("reply_id").alias("replies"),
        F.sum(parse_padded_int("raw_qty")).cast("bigint").alias("shares"),
    )


def holdings_concentration(holdings: DataFrame) -> DataFrame:
    """Per account and run: positions, total value, largest holding and its share."""
    value = (F.col("held_qty") * F.col("price")).cast("bigint")
    h = holdings.withColumn("value", value)
    top = F.min(F.struct(F.coalesce(-F.col("value"), F.lit(2**62)).alias("neg"), F.col("code"), F.col("value"))).alias("top")
    agg = h.groupBy("snapshot_id", "account_id").agg(
        F.count("*").alias("positions"), F.sum("value").cast("bigint").alias("total_value"), top
    )
    return agg.select(
        "snapshot_id", "account_id", "positions", "total_value",
        F.col("top.code").alias("top_code"),
        F.when(F.col("total_value") != 0, F.col("top.value") / F.col("total_value")).alias("top_share"),
    )


def code_holdings(holdings: DataFrame) -> DataFrame:
    """Per snapshot and code: accounts holding it, shares and value held."""
    return holdings.groupBy("snapshot_id", "code").agg(
        F.count("*").alias("holders"),
        F.sum("held_qty").cast("bigint").alias("shares"),
        F.sum(F.col("held_qty") * F.col("price")).cast("bigint").alias("value"),
    )


def most_held_codes(holdings: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per run, the ``n`` codes held by the most accounts (ties by code), numbered 1..n."""
    w = Window.partitionBy("snapshot_id").orderBy(F.col("holders").desc(), F.col("code"))
    return (
        code_holdings(holdings)
        .withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= n)
    )


def listed_codes(listings: DataFrame) -> DataFrame:
    """Distinct (snapshot, padded code) pairs of the listing history."""
    return listings.select("snapshot_id", pad_code("code").alias("code")).distinct()


def code_exposure(holdings: DataFrame, listings: DataFrame) -> DataFrame:
    """Per run and code: holders, shares, value, and whether the code is listed then."""
    listed = listed_codes(listings).withColumn("listed", F.lit(True))
    return code_holdings(holdings).join(listed, ["snapshot_id", "code"], "left").select(
        "snapshot_id", "code", "holders", "shares", "value",
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )


def unlisted_holdings(holdings: DataFrame, listings: DataFrame) -> DataFrame:
    """Per run, held codes absent from that snapshot's listing, with accounts and shares.

    Holdings are summed before they meet the listing, so a code that everyone holds is one row there.
    """
    held = holdings.groupBy("snapshot_id", "code").agg(
        F.max("name").alias("name"),
        F.count("*").alias("accounts"),
        F.sum("held_qty").cast("bigint").alias("held_qty"),
    )
    return held.join(listed_codes(listings), ["snapshot_id", "code"], "left_anti")


def margin_lots(replies: DataFrame, lines: DataFrame) -> DataFrame:
    """Per account and run: margin-loan lines, shares, value, oldest loan and its age."""
    margin = chosen_lines(replies, lines).where(F.col("credit_type") == MARGIN_CREDIT_TYPE)
    loan = F.to_date(
        F.try_to_timestamp(
            F.when(F.col("loan_date").rlike("^[0-9]{8}$"), F.col("loan_date")), F.lit("yyyyMMdd")
        )
    )
    agg = margin.groupBy("snapshot_id", "account_id").agg(
        F.count("*").alias("margin_lines"),
        F.sum("qty").cast("bigint").alias("margin_qty"),
        F.sum(F.col("qty") * F.col("line_price")).cast("bigint").alias("margin_value"),
        F.min(loan).alias("oldest_loan"),
    )
    run_date = F.to_date(F.substring("snapshot_id", 1, 8), "yyyyMMdd")
    return agg.withColumn("loan_days", F.datediff(run_date, F.col("oldest_loan")).cast("int"))


def unrealized_gains(replies: DataFrame, lines: DataFrame) -> DataFrame:
    """Per account and run: cost, market value and unrealized gain of the latest reply's lines."""
    agg = chosen_lines(replies, lines).groupBy("snapshot_id", "account_id").agg(
        F.count("*").alias("lines"),
        F.sum(F.col("qty") * F.col("avg_price")).cast("bigint").alias("cost"),
        F.sum(F.col("qty") * F.col("line_price")).cast("bigint").alias("value"),
    )
    return agg.select(
        "*",
        (F.col("value") - F.col("cost")).alias("gain"),
    ).withColumn(
        "gain_rate", F.when(F.col("cost") != 0, F.col("gain") / F.col("cost"))
    )


def account_equity_changes(balances: DataFrame) -> DataFrame:
    """Per account, equity change from its previous valid run to each later one."""
    w = Window.partitionBy("account_id").orderBy("snapshot_id")
    v = balances.where("valid").select("snapshot_id", "account_id", "equity")
    return (
        v.withColumn("prev_snapshot_id", F.lag("snapshot_id").over(w))
        .withColumn("prev_equity", F.lag("equity").over(w))
        .where(F.col("prev_snapshot_id").isNotNull())
        .select(
            "snapshot_id", "account_id", "prev_snapshot_id", "equity", "prev_equity",
            (F.col("equity") - F.col("prev_equity")).alias("change"),
        )
        .withColumn(
            "change_rate",
            F.when(F.col("prev_equity") > 0, F.col("change") / F.col("prev_equity")),
        )
    )


def holding_changes(balances: DataFrame, holdings: DataFrame) -> DataFrame:
    """Per account, codes added, removed, kept and resized between consecutive balance runs."""
    w = Window.partitionBy("account_id").orderBy("snapshot_id")
    runs = (
        balances.select("snapshot_id", "account_id")
        .withColumn("prev_snapshot_id", F.lag("snapshot_id").over(w))
        .where(F.col("prev_snapshot_id").isNotNull())
    )
    now = holdings.select("snapshot_id", "account_id", "code", F.col("held_qty").alias("now_qty"))
    before = holdings.select(
        F.col("snapshot_id").alias("prev_snapshot_id"), "account_id", "code",
        F.col("held_qty").alias("was_qty"),
    ).join(runs, ["prev_snapshot_id", "account_id"]).drop("prev_snapshot_id")
    now_in_runs = now.join(runs.select("snapshot_id", "account_id"), ["snapshot_id", "account_id"], "left_semi")
    both = now_in_runs.withColumn("is_now", F.lit(True)).join(
        before.withColumn("was", F.lit(True)), ["snapshot_id", "account_id", "code"], "full_outer"
    )
    counts = both.groupBy("snapshot_id", "account_id").agg(
        F.count_if(F.col("is_now").isNotNull() & F.col("was").isNull()).alias("added"),
        F.count_if(F.col("is_now").isNull() & F.col("was").isNotNull()).alias("removed"),
        F.count_if(F.col("is_now").isNotNull() & F.col("was").isNotNull()).alias("kept"),
        F.count_if(
            F.col("is_now").isNotNull() & F.col("was").isNotNull()
            & ~F.col("now_qty").eqNullSafe(F.col("was_qty"))
        ).alias("qty_changed"),
    )
    zero = F.lit(0).cast("bigint")
    return runs.join(counts, ["snapshot_id", "account_id"], "left").select(
        "snapshot_id", "account_id", "prev_snapshot_id",
        *[F.coalesce(c, zero).alias(c) for c in ("added", "removed", "kept", "qty_changed")],
    )


def approx_equity_quantiles(balances: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run: exact account count and approximate equity quartiles and 90th percentile."""
    levels = F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75, 0.9)])
    agg = balances.where("valid").groupBy("snapshot_id").agg(
        F.count("*").alias("accounts"),
        F.percentile_approx("equity", levels, F.lit(accuracy)).alias("q"),
    )
    return agg.select(
        "snapshot_id", "accounts",
        *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("q25", "q50", "q75", "q90"))],
    )


def approx_distinct_holders(replies: DataFrame, lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per run and raw code, an estimate of the distinct accounts with a position line.

    A mergeable HyperLogLog sketch per group: tasks build partial sketches and
    only those cross the shuffle, so the popular code costs no more than any
    other. Small groups stay in the sketch's exact coupon mode.
    """
    joined = lines.select("reply_id", "raw_code").join(
        replies.select("reply_id", "snapshot_id", "account_id"), "reply_id"
    )
    return joined.groupBy("snapshot_id", "raw_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_k)).cast("bigint").alias("holders")
    )

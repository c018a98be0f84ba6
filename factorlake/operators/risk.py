"""What present holdings could lose, judged by replaying past market periods on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import distinct_listing
from .joins import join_small, materialize_small, repartition_evenly
from .universe import snapshot_calendar

# One scenario in this many may lose more than the value at risk.
TAIL = 20

# Losses this close, as a share of the portfolio, count as equal.
SAME_LOSS = 1e-9

# Losses that one task keeps in memory.
LOSSES_AT_ONCE = 1_000_000


def price_moves(listings: DataFrame) -> DataFrame:
    """Per code, ``moves``: its return in every period between neighbouring snapshots, from the first on.

    A period counts as 0 where the code is not listed at both ends or starts at no price above 0. The list
    ends with the last period that has a return.
    """
    by_code = Window.partitionBy("code").orderBy("idx")
    before = F.when(F.lag("idx").over(by_code) == F.col("idx") - 1, F.lag("close_price").over(by_code))
    return (
        distinct_listing(listings, ["snapshot_id", "code", "close_price"])
        .join(snapshot_calendar(listings).select("snapshot_id", "idx"), "snapshot_id")
        .withColumn("before", before)
        .where("before > 0 and close_price is not null")
        .select(
            "code", "idx", (F.col("close_price") / F.col("before") - F.lit(1.0)).alias("move"),
            (F.col("idx") - F.lag("idx", 1, 1).over(by_code) - 1).cast("int").alias("gap"),
        )
        .groupBy("code")
        .agg(F.array_sort(F.collect_list(F.struct("idx", "gap", "move"))).alias("known"))
        .select(
            "code",
            F.flatten(
                F.transform("known", lambda x: F.concat(F.array_repeat(F.lit(0.0), x["gap"]), F.array(x["move"])))
            ).alias("moves"),
        )
    )


def past_periods(runs: DataFrame, listings: DataFrame) -> DataFrame:
    """``(snapshot_id, scenarios)``: how many market periods had ended at each run; one row per run or listing."""
    ended = snapshot_calendar(listings).select("snapshot_id", F.col("prev_snapshot_id").isNotNull().cast("int").alias("ended"))
    both = runs.select("snapshot_id").distinct().withColumn("ended", F.lit(0)).unionByName(ended)
    upto = Window.orderBy("snapshot_id")
    return both.groupBy("snapshot_id").agg(F.max("ended").alias("ended")).select(
        "snapshot_id", F.sum("ended").over(upto).alias("scenarios")
    )


def portfolio_value_at_risk(holdings: DataFrame, runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Per run and account, the losses its holdings would make if past market periods came again.

    ``runs`` holds the ``snapshot_id`` of every run in ``holdings``, once for each account or more. Only periods that
    had ended at a run count for it. Holdings are shuffled once, on the account; the periods are unfolded after
    that, and their losses are summed where they are, in partitions small enough to stay in memory.
    """
    periods, period_rows = materialize_small(past_periods(runs, listings))
    moves, _ = materialize_small(price_moves(listings))
    figures = moves.agg(F.sum(F.size("moves"))).first()[0] or 0
    held = holdings.select("snapshot_id", "account_id", "code", (F.col("held_qty") * F.col("price")).alias("worth"))
    held = repartition_evenly(held, ["snapshot_id", "account_id"], runs.count() * period_rows, LOSSES_AT_ONCE)
    held = join_small(held, periods, ["snapshot_id"], small_rows=period_rows)
    held = join_small(held, moves, ["code"], "left", small_rows=figures, salt_on="account_id")
    known = F.coalesce("moves", F.array().cast("array<double>"))
    missing = F.greatest(F.col("scenarios") - F.size(known), F.lit(0)).cast("int")
    replayed = F.slice(F.concat(known, F.array_repeat(F.lit(0.0), missing)), F.lit(1), F.col("scenarios").cast("int"))
    account = ["snapshot_id", "account_id", "scenarios"]
    losses = (
        held.select(*account, "worth", F.posexplode_outer(replayed).alias("period", "move"))
        .groupBy(*account, "period")
        .agg(F.sum("worth").alias("value"), (F.lit(0.0) - F.sum(F.col("worth") * F.col("move"))).alias("loss"))
        .groupBy(*account)
        .agg(
            F.max("value").alias("value"),
            F.collect_list(F.when(F.col("period").isNotNull(), F.struct("period", "loss"))).alias("losses"),
        )
        .withColumn("greatest", F.sort_array(F.transform("losses", lambda x: x["loss"]), asc=False))
        .withColumn("tail", F.floor(F.col("scenarios") / TAIL).cast("int") + 1)
        .withColumn("worst_loss", F.get("greatest", F.lit(0)))
    )
    near_worst = F.filter("losses", lambda x: x["loss"] >= F.col("worst_loss") - F.lit(SAME_LOSS) * F.col("value"))
    shortfall = F.aggregate(F.slice("greatest", F.lit(1), F.col("tail")), F.lit(0.0), lambda total, x: total + x)
    # the period's number is that of the first snapshot with one more ended period
    ends = periods.groupBy("scenarios").agg(F.min("snapshot_id").alias("worst_snapshot_id")).where("scenarios > 0")
    ends = ends.select((F.col("scenarios") - 1).cast("int").alias("worst_period"), "worst_snapshot_id")
    found = losses.select(
        "snapshot_id", "account_id", "value", "scenarios",
        F.get("greatest", F.col("tail") - 1).alias("value_at_risk"),
        F.when(F.col("scenarios") > 0, shortfall / F.col("tail")).alias("expected_shortfall"),
        "worst_loss",
        F.array_min(F.transform(near_worst, lambda x: x["period"])).alias("worst_period"),
    )
    return join_small(found, ends, ["worst_period"], "left", small_rows=period_rows, salt_on="account_id").drop("worst_period")

"""Small-cap universe selection over exchange listings.

Every operator works per snapshot: a snapshot's result depends only on its
own listing rows. The one window partition is a snapshot's distinct stocks
(one exchange, a few thousand rows) after the de-duplicating aggregate, which
is the step that scales with the raw row count and runs distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalars import fraction_cut
from ..sources.tables import distinct_listing

DEFAULT_FRACTION = 0.2
EXCLUDED_MARKETS = ("KONEX",)

UNIVERSE_COLUMNS = ["snapshot_id", "code", "name", "price", "market_cap", "market", "shares"]


def is_traded(volume="volume"):
    """Volume 0 means untraded; a missing volume stays in."""
    return ~F.col(volume).eqNullSafe(0)


def outside_markets(markets=EXCLUDED_MARKETS, market="market"):
    """Excludes the given market segments; a missing market stays in."""
    return ~F.coalesce(F.col(market).isin(*markets), F.lit(False))


def classify_listing(
    listings: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    markets=EXCLUDED_MARKETS,
    columns: list[str] | None = None,
) -> DataFrame:
    """Distinct listing rows with eligibility, cap position and universe membership.

    Adds ``eligible`` (traded and outside ``markets``), ``position`` (0-based
    rank of an eligible stock by market cap ascending, nulls last, ties by
    code; null when not eligible), ``n`` (eligible stocks of the snapshot) and
    ``in_universe`` (``position <= floor(fraction * n)``). One shuffle on the
    snapshot serves both windows.
    """
    needed = {"name", "close_price", "market_cap", "market", "listed_shares", "volume"}
    cols = ["snapshot_id", "code"] + sorted(needed | set(columns or []))
    rows = distinct_listing(listings, cols).withColumn(
        "eligible", is_traded() & outside_markets(markets)
    )
    by_snapshot = Window.partitionBy("snapshot_id")
    by_cap = by_snapshot.orderBy(
        F.col("eligible").desc(), F.col("market_cap").asc_nulls_last(), F.col("code")
    )
    return (
        rows.withColumn("n", F.sum(F.col("eligible").cast("bigint")).over(by_snapshot))
        .withColumn(
            "position",
            F.when(F.col("eligible"), (F.row_number().over(by_cap) - 1).cast("bigint")),
        )
        .withColumn(
            "in_universe",
            F.coalesce(F.col("position") <= fraction_cut("n", fraction), F.lit(False)),
        )
    )


def eligible_listing(listings: DataFrame, markets=EXCLUDED_MARKETS) -> DataFrame:
    """Traded stocks outside the excluded markets, numbered by ascending market cap."""
    return classify_listing(listings, markets=markets).where("eligible").select(
        "snapshot_id",
        "code",
        "name",
        F.col("close_price").alias("price"),
        "market_cap",
        "market",
        F.col("listed_shares").alias("shares"),
        "volume",
        "position",
    )


def universe_from_classified(classified: DataFrame) -> DataFrame:
    return classified.where("in_universe").select(
        "snapshot_id",
        "code",
        "name",
        F.col("close_price").alias("price"),
        "market_cap",
        "market",
        F.col("listed_shares").alias("shares"),
    )


def build_universe(listings: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Per snapshot, the first ``floor(fraction * n) + 1`` eligible stocks by market cap."""
    return universe_from_classified(classify_listing(listings, fraction))


def universe_size(listings: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Per snapshot: listed, untraded, KONEX, eligible and kept stocks, and the largest kept cap."""
    c = classify_listing(listings, fraction)
    untraded = F.col("volume").eqNullSafe(0)
    return c.groupBy("snapshot_id").agg(
        F.count("*").alias("listed"),
        F.count_if(untraded).alias("untraded"),
        F.count_if(~untraded & ~outside_markets()).alias("konex"),
        F.count_if("eligible").alias("eligible"),
        F.count_if("in_universe").alias("kept"),
        F.max(F.when(F.col("in_universe"), F.col("market_cap"))).alias("max_kept_cap"),
    )


def market_breakdown(listings: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Per snapshot and market (null its own group): listed, eligible, universe, total cap."""
    c = classify_listing(listings, fraction)
    return c.groupBy("snapshot_id", "market").agg(
        F.count("*").alias("listed"),
        F.count_if("eligible").alias("eligible"),
        F.count_if("in_universe").alias("universe"),
        F.sum("market_cap").alias("total_cap"),
    )


def listing_quality_report(listings: DataFrame) -> DataFrame:
    """Per snapshot: raw rows, repeats, unpadded and letter codes, and null counts."""
    from ..functions.scalars import pad_code

    padded = pad_code("code")
    return listings.groupBy("snapshot_id").agg(
        F.count("*").alias("rows"),
        (F.count("*") - F.count_distinct(padded)).alias("repeated"),
        F.count_if(F.length("code") < 6).alias("unpadded"),
        F.count_distinct(F.when(padded.rlike("[^0-9]"), padded)).alias("letter_codes"),
        F.count_if(F.col("volume").isNull()).alias("null_volume"),
        F.count_if(F.col("market_cap").isNull()).alias("null_market_cap"),
        F.count_if(F.col("market").isNull()).alias("null_market"),
    )


def latest_snapshot(listings: DataFrame) -> DataFrame:
    """The newest stamp of the whole history and its number of distinct stocks.

    The newest stamp comes from a global ``max`` (partial per task, one row to
    combine); the stock count then only scans that snapshot.
    """
    from ..functions.scalars import pad_code

    latest = listings.agg(F.max("snapshot_id").alias("snapshot_id"))
    return (
        listings.join(latest, "snapshot_id", "left_semi")
        .groupBy("snapshot_id")
        .agg(F.count_distinct(pad_code("code")).alias("stocks"))
        .unionByName(
            # A history without rows still answers with one (null) row.
            latest.where(F.col("snapshot_id").isNull()).select(
                "snapshot_id", F.lit(0).cast("bigint").alias("stocks")
            )
        )
    )


def snapshot_calendar(stamps: DataFrame) -> DataFrame:
    """Distinct snapshot stamps with their order index and predecessor.

    The input is reduced to distinct stamps first (one row per run), so the
    single-partition ordering window runs over the run calendar, never over
    data rows.
    """
    w = Window.orderBy("snapshot_id")
    return (
        stamps.select("snapshot_id")
        .distinct()
        .withColumn("idx", F.row_number().over(w).cast("bigint"))
        .withColumn("prev_snapshot_id", F.lag("snapshot_id").over(w))
    )


def set_changes(current: DataFrame, calendar: DataFrame, key: str = "code") -> DataFrame:
    """Entered, left and stayed counts of a keyed set between consecutive calendar entries.

    ``current`` holds (snapshot_id, key) members. The previous snapshot's
    members are moved forward one calendar step and full-outer-joined on
    (snapshot_id, key): one shuffle, no per-snapshot collection.
    """
    nxt = calendar.select(
        F.col("prev_snapshot_id").alias("snapshot_id"), F.col("snapshot_id").alias("next_id")
    ).where(F.col("snapshot_id").isNotNull())
    prev = (
        current.join(nxt, "snapshot_id")
        .select(F.col("next_id").alias("snapshot_id"), key)
        .withColumn("was", F.lit(True))
    )
    cur = current.select("snapshot_id", key).withColumn("now", F.lit(True))
    both = cur.join(prev, ["snapshot_id", key], "full_outer")
    counts = both.groupBy("snapshot_id").agg(
        F.count_if(F.col("now").isNotNull()).alias("size"),
        F.count_if(F.col("now").isNotNull() & F.col("was").isNull()).alias("entered"),
        F.count_if(F.col("now").isNull() & F.col("was").isNotNull()).alias("left"),
        F.count_if(F.col("now").isNotNull() & F.col("was").isNotNull()).alias("stayed"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        calendar.where(F.col("prev_snapshot_id").isNotNull())
        .select("snapshot_id", "prev_snapshot_id")
        .join(counts, "snapshot_id", "left")
        .select(
            "snapshot_id",
            "prev_snapshot_id",
            *[F.coalesce(F.col(c), zero).alias(c) for c in ("size", "entered", "left", "stayed")],
        )
    )


def universe_churn(listings: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Stocks entering, leaving and staying in the universe between consecutive snapshots."""
    universe = build_universe(listings, fraction)
    return set_changes(universe, snapshot_calendar(listings))


def universe_tenure(listings: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Per stock: snapshots in the universe, first and last, and separate spells.

    Spells are islands of consecutive calendar indexes: ``idx - row_number``
    is constant along a run, so distinct values count the runs. The window is
    per code, whose rows are bounded by the number of runs.
    """
    universe = build_universe(listings, fraction).select("snapshot_id", "code")
    cal = snapshot_calendar(listings).select("snapshot_id", "idx")
    w = Window.partitionBy("code").orderBy("idx")
    return (
        universe.join(cal, "snapshot_id")
        .withColumn("island", F.col("idx") - F.row_number().over(w))
        .groupBy("code")
        .agg(
            F.count("*").alias("snapshots"),
            F.min("snapshot_id").alias("first_snapshot"),
            F.max("snapshot_id").alias("last_snapshot"),
            F.count_distinct("island").alias("spells"),
        )
    )


def name_changes(listings: DataFrame) -> DataFrame:
    """Stocks whose listed name differs from the previous snapshot where they were listed."""
    rows = distinct_listing(listings, ["snapshot_id", "code", "name"])
    w = Window.partitionBy("code").orderBy("snapshot_id")
    return (
        rows.withColumn("prev_snapshot_id", F.lag("snapshot_id").over(w))
        .withColumn("old_name", F.lag("name").over(w))
        .where(F.col("prev_snapshot_id").isNotNull() & ~F.col("name").eqNullSafe(F.col("old_name")))
        .select("snapshot_id", "code", "prev_snapshot_id", "old_name", F.col("name").alias("new_name"))
    )


def price_returns(listings: DataFrame) -> DataFrame:
    """Close-to-close return of every listed stock since its previous listed snapshot."""
    rows = distinct_listing(listings, ["snapshot_id", "code", "close_price"])
    w = Window.partitionBy("code").orderBy("snapshot_id")
    return (
        rows.withColumn("prev_snapshot_id", F.lag("snapshot_id").over(w))
        .withColumn("prev_close", F.lag("close_price").over(w))
        .where(F.col("prev_snapshot_id").isNotNull())
        .select(
            "snapshot_id",
            "code",
            "prev_snapshot_id",
            F.col("close_price").alias("close"),
            "prev_close",
            F.when(
                F.col("prev_close") != 0,
                F.col("close_price") / F.col("prev_close") - F.lit(1.0),
            ).alias("ret"),
        )
    )


def approx_small_cap_cut(
    listings: DataFrame, fraction: float = DEFAULT_FRACTION, accuracy: int = 10000
) -> DataFrame:
    """Per snapshot, an approximate ``fraction`` quantile of eligible market caps, without a sort.

    ``percentile_approx`` keeps a mergeable quantile summary per partition and
    combines them, so no snapshot is ever sorted whole. With the default
    accuracy the reported rank is within 1/accuracy of n.
    """
    elig = (
        distinct_listing(listings, ["snapshot_id", "code", "volume", "market", "market_cap"])
        .where(is_traded() & outside_markets() & F.col("market_cap").isNotNull())
    )
    return elig.groupBy("snapshot_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx("market_cap", F.lit(fraction), F.lit(accuracy)).cast("bigint").alias("threshold"),
    )

"""Value-factor ranking: PER, PBR, PCR and PSR average ranks and their composite.

Every rank is taken within a snapshot, so the whole ranking needs one shuffle
on ``snapshot_id``; the five ordered windows then run as sorts inside that
partitioning. Factor ranks are taken *before* stocks invalid on another factor
are dropped, as the strategy requires: a stock with a loss still occupies its
book-value rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalars import (
    FACTORS,
    FIGURES,
    average_rank,
    pad_code,
    positive_or_null,
    value_ratio,
    value_ratio_truncated,
)

DEFAULT_TOP_N = 20

RANK_COLUMNS = [
    "snapshot_id", "code", "name",
    "per", "rank_per", "pbr", "rank_pbr", "pcr", "rank_pcr", "psr", "rank_psr", "rank_total",
]


def value_ratios(enriched: DataFrame, division: str = "real") -> DataFrame:
    """PER, PBR, PCR and PSR per universe stock; null where not positive.

    ``division="real"`` divides as real numbers; ``"truncate"`` takes the
    integer quotient truncated toward zero (ratios below 1 become 0 and so
    drop out). Each ratio is judged alone.
    """
    if division not in ("real", "truncate"):
        raise ValueError(f"division must be 'real' or 'truncate', not {division!r}")
    ratio = value_ratio if division == "real" else value_ratio_truncated
    return enriched.select(
        "snapshot_id",
        "code",
        "name",
        "price",
        *[positive_or_null(ratio("price", fig)).alias(fac) for fac, fig in zip(FACTORS, FIGURES)],
    )


def rank_stocks(enriched: DataFrame, division: str = "real") -> DataFrame:
    """Per snapshot: factor average ranks, stocks valid on all four, rank of the rank sum."""
    ratios = value_ratios(enriched, division)
    ranked = ratios.select(
        "snapshot_id", "code", "name", *FACTORS,
        *[average_rank(fac, ["snapshot_id"]).alias(f"rank_{fac}") for fac in FACTORS],
    )
    kept = ranked.dropna(subset=[f"rank_{fac}" for fac in FACTORS])
    total = sum((F.col(f"rank_{fac}") for fac in FACTORS), F.lit(0.0))
    return kept.withColumn("_sum", total).select(
        *RANK_COLUMNS[:-1], average_rank("_sum", ["snapshot_id"]).alias("rank_total")
    )


def dividend_yield_factor(enriched: DataFrame) -> DataFrame:
    """Stocks that pay a dividend, ranked by yield, and the rank of all five factor ranks' sum where all are valid.

    The four other ranks are taken among all of the universe's stocks, as without the fifth factor.
    """
    by_snapshot = ["snapshot_id"]
    ratios = value_ratios(enriched).join(enriched.select("snapshot_id", "code", "dps"), ["snapshot_id", "code"])
    payout = positive_or_null(value_ratio("price", "dps"))
    ranked = ratios.withColumn("_payout", payout).select(
        "*", average_rank("_payout", by_snapshot).alias("rank_yield"), *[average_rank(fac, by_snapshot).alias(f"rank_{fac}") for fac in FACTORS]
    )
    total = sum((F.col(f"rank_{fac}") for fac in FACTORS), F.col("rank_yield"))
    return ranked.where("rank_yield is not null").withColumn("_sum", total).select(
        "snapshot_id", "code", "name", "price", "dps",
        (F.col("dps") / F.col("price")).alias("dividend_yield"),
        "rank_yield",
        average_rank("_sum", by_snapshot).alias("rank_total"),
    )


def restatement_impact(run: DataFrame, revised: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Stocks whose total rank is another with the figures that the run itself could read (``run``) than with later ones.

    ``run`` also says in ``own_change`` whether a stock's own figures changed; it may move for others' changes alone.
    """
    keys = ["snapshot_id", "code"]

    def ranks(enriched: DataFrame, name: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("snapshot_id").orderBy("rank_total", "code"))
        return rank_stocks(enriched).select(*keys, F.col("rank_total").alias(f"{name}_rank"), (place <= n).alias(f"{name}_target"))

    both = ranks(run, "run").join(ranks(revised, "revised"), keys, "full_outer")
    return both.where("not run_rank <=> revised_rank").join(run.select(*keys, "own_change"), keys).select(
        *keys, "run_rank", "revised_rank",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("run_target", "revised_target")],
        "own_change",
    )


def factor_ranks(ratios: DataFrame) -> DataFrame:
    """Long form: one row per snapshot, stock and factor with a valid ratio, its rank and peers.

    The unpivot lets each (snapshot, factor) rank in its own window partition,
    four times the parallelism of the wide form.
    """
    long = ratios.select(
        "snapshot_id",
        "code",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("ratio")) for f in FACTORS])
        ).alias("x"),
    ).select("snapshot_id", "code", "x.factor", "x.ratio").where(F.col("ratio").isNotNull())
    part = ["snapshot_id", "factor"]
    return long.select(
        "snapshot_id", "code", "factor", "ratio",
        average_rank("ratio", part).alias("rank"),
        F.count("*").over(Window.partitionBy(*part)).alias("valid"),
    )


def top_targets(rankings: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per snapshot, the ``n`` best total ranks, ties broken by code, numbered 1..n.

    ``row_number() <= n`` over a per-snapshot window is planned as a
    WindowGroupLimit, so each task keeps at most ``n`` rows per snapshot
    before the shuffle.
    """
    w = Window.partitionBy("snapshot_id").orderBy("rank_total", "code")
    return (
        rankings.select("snapshot_id", "code", "name", "rank_total")
        .withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= n)
    )


def ranking_funnel(enriched: DataFrame, ratios: DataFrame, rankings: DataFrame) -> DataFrame:
    """Per snapshot with a universe: stocks through each stage of the ranking."""
    valid = ratios.groupBy("snapshot_id").agg(
        F.count("*").alias("universe"),
        *[F.count(fac).alias(f"valid_{fac}") for fac in FACTORS],
    )
    ranked = rankings.groupBy("snapshot_id").agg(
        F.count("*").alias("ranked"),
        F.count_if(F.col("rank_total") != F.floor("rank_total")).alias("half_ranks"),
    )
    zero = F.lit(0).cast("bigint")
    return valid.join(ranked, "snapshot_id", "left").select(
        "snapshot_id", "universe", *[f"valid_{fac}" for fac in FACTORS],
        F.coalesce("ranked", zero).alias("ranked"),
        F.coalesce("half_ranks", zero).alias("half_ranks"),
    )


def targets_by_market(targets: DataFrame, universe: DataFrame) -> DataFrame:
    """Per snapshot and market: number of targets and their total market cap."""
    return (
        targets.select("snapshot_id", "code")
        .join(universe.select("snapshot_id", "code", "market", "market_cap"), ["snapshot_id", "code"])
        .groupBy("snapshot_id", "market")
        .agg(F.count("*").alias("targets"), F.sum("market_cap").alias("total_cap"))
    )


def sector_breakdown(targets: DataFrame, universe: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per snapshot and industry sector: universe stocks, targets, market cap and shares of the whole.

    Stocks without a sector, or with a blank one, form the null sector.
    """
    keys = ["snapshot_id", "code"]
    name = F.trim("sector")
    named = sectors.groupBy("snapshot_id", pad_code("code").alias("code")).agg(
        F.min(F.when(name != "", name)).alias("sector")
    )
    counts = (
        universe.select(*keys, "market_cap")
        .join(named, keys, "left")
        .join(targets.select(*keys, F.lit(True).alias("is_target")), keys, "left")
        .groupBy("snapshot_id", "sector")
        .agg(
            F.count("*").alias("universe"),
            F.count("is_target").alias("targets"),
            F.sum("market_cap").alias("universe_cap"),
        )
    )
    whole = Window.partitionBy("snapshot_id")
    return counts.select(
        "*",
        (F.col("universe") / F.sum("universe").over(whole)).alias("universe_share"),
        F.try_divide(F.col("targets"), F.sum("targets").over(whole)).alias("target_share"),
    )


def target_streaks(targets: DataFrame, rankings: DataFrame) -> DataFrame:
    """Per stock, maximal runs of consecutive ranked snapshots spent among the targets."""
    from .universe import snapshot_calendar

    cal = snapshot_calendar(rankings).select("snapshot_id", "idx")
    w = Window.partitionBy("code").orderBy("idx")
    return (
        targets.select("snapshot_id", "code")
        .join(cal, "snapshot_id")
        .withColumn("island", F.col("idx") - F.row_number().over(w))
        .groupBy("code", "island")
        .agg(
            F.min("snapshot_id").alias("first_snapshot_id"),
            F.max("snapshot_id").alias("last_snapshot_id"),
            F.count("*").alias("length"),
        )
        .drop("island")
    )


def target_turnover(targets: DataFrame, rankings: DataFrame) -> DataFrame:
    """Top targets entering, leaving and staying between consecutive ranked snapshots."""
    from .universe import set_changes, snapshot_calendar

    changes = set_changes(targets.select("snapshot_id", "code"), snapshot_calendar(rankings))
    return changes.select(
        "snapshot_id", "prev_snapshot_id", F.col("size").alias("targets"), "entered", "left", "stayed"
    )


def approx_ratio_quantiles(ratios: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per snapshot and factor: exact count and approximate quartiles of the valid ratios."""
    long = ratios.select(
        "snapshot_id",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("ratio")) for f in FACTORS])
        ).alias("x"),
    ).select("snapshot_id", "x.factor", "x.ratio").where(F.col("ratio").isNotNull())
    q = F.percentile_approx("ratio", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(accuracy))
    return long.groupBy("snapshot_id", "factor").agg(F.count("*").alias("count"), q.alias("q")).select(
        "snapshot_id", "factor", "count",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
    )


FACTOR_PAIRS = [(a, b) for i, a in enumerate(FACTORS) for b in FACTORS[i + 1:]]


def factor_rank_correlation(rankings: DataFrame) -> DataFrame:
    """Per snapshot and factor pair: Spearman correlation over the stocks ranked on all four.

    Each ratio is re-ranked (average rank) among the ranked stocks only, then
    the Pearson correlation of the two rank columns is taken. ``corr`` is a
    partial aggregate, so the six pairs cost one window pass and one small
    shuffle. Null where fewer than two stocks or a constant rank column.
    """
    reranked = rankings.select(
        "snapshot_id", *[average_rank(fac, ["snapshot_id"]).alias(f"r_{fac}") for fac in FACTORS]
    )
    pairs = F.explode(
        F.array(*[
            F.struct(
                F.lit(a).alias("factor_a"), F.lit(b).alias("factor_b"),
                F.col(f"r_{a}").alias("ra"), F.col(f"r_{b}").alias("rb"),
            )
            for a, b in FACTOR_PAIRS
        ])
    ).alias("p")
    long = reranked.select("snapshot_id", pairs).select("snapshot_id", "p.*")
    out = long.groupBy("snapshot_id", "factor_a", "factor_b").agg(
        F.count("*").alias("stocks"), F.corr("ra", "rb").alias("_c")
    )
    return out.select(
        "snapshot_id", "factor_a", "factor_b", "stocks",
        F.when((F.col("stocks") >= 2) & ~F.isnan("_c"), F.col("_c")).alias("correlation"),
    )

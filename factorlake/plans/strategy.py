"""The strategy's stages over one table folder, built once and shared by the jobs.

``Strategy`` wires sources to operators lazily: asking for ``rankings`` builds
the universe, reads the universe's pages, attaches figures and ranks, all as
one logical plan that Catalyst optimises end to end. Stages that many later
steps reuse and that are small (targets) are materialised with a reliable
checkpoint so they are computed once and their size is known.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts, ranking, rebalance, statements, universe
from ..operators.joins import materialize_small
from ..sources.tables import Inputs


class Strategy:
    """Lazy stages of the screening and rebalancing strategy.

    ``fraction`` is the small-cap cut, ``n`` the number of targets and
    ``division`` the ratio arithmetic (``"real"`` or ``"truncate"``).
    ``snapshot`` restricts every stage to one run stamp (pushed into the scans).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fraction: float = universe.DEFAULT_FRACTION,
        n: int = ranking.DEFAULT_TOP_N,
        division: str = "real",
        snapshot: str | None = None,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, root)
        self.fraction = fraction
        self.n = n
        self.division = division
        self.snapshot = snapshot

    def _only(self, df: DataFrame) -> DataFrame:
        if self.snapshot is None:
            return df
        return df.where(F.col("snapshot_id") == F.lit(self.snapshot))

    # raw tables ------------------------------------------------------------
    @property
    def listings(self) -> DataFrame:
        return self._only(self.inputs.listings)

    @property
    def pages(self) -> DataFrame:
        return self._only(self.inputs.statement_pages)

    @property
    def replies(self) -> DataFrame:
        return self._only(self.inputs.account_replies)

    @property
    def lines(self) -> DataFrame:
        return self.inputs.position_rows

    @property
    def quote_replies(self) -> DataFrame:
        return self._only(self.inputs.quote_replies)

    # screening -------------------------------------------------------------
    @cached_property
    def universe(self) -> DataFrame:
        return universe.build_universe(self.listings, self.fraction)

    @cached_property
    def fundamentals(self) -> DataFrame:
        return statements.collect_fundamentals(self.universe, self.pages)

    @cached_property
    def enriched(self) -> DataFrame:
        return statements.enrich_universe(self.universe, self.fundamentals)

    @cached_property
    def ratios(self) -> DataFrame:
        return ranking.value_ratios(self.enriched, self.division)

    @cached_property
    def rankings(self) -> DataFrame:
        return ranking.rank_stocks(self.enriched, self.division)

    @cached_property
    def targets(self) -> DataFrame:
        return ranking.top_targets(self.rankings, self.n)

    # accounts --------------------------------------------------------------
    @cached_property
    def balances(self) -> DataFrame:
        return accounts.load_balances(self.replies, self.n)

    @cached_property
    def holdings_detail(self) -> DataFrame:
        return accounts.holdings_detail(self.replies, self.lines, self.n)

    @cached_property
    def holdings(self) -> DataFrame:
        return self.holdings_detail.select(
            "snapshot_id", "account_id", "code", "name", "held_qty", "price"
        )

    @cached_property
    def quotes(self) -> DataFrame:
        return accounts.load_quotes(self.quote_replies)

    # rebalance -------------------------------------------------------------
    @cached_property
    def quoted_targets(self) -> tuple[DataFrame, int]:
        """Targets with quotes at every run that has account replies, checkpointed and counted."""
        runs = self.replies.select("snapshot_id").distinct()
        t = rebalance.quoted_targets(self.rankings, self.quotes, self.n).join(
            runs, "snapshot_id", "left_semi"
        )
        return materialize_small(t)

    def plan(self, targets: DataFrame | None = None, target_rows: int | None = None) -> DataFrame:
        if targets is None:
            targets, target_rows = self.quoted_targets
        return rebalance.plan_rebalance(targets, self.holdings, self.balances, target_rows)

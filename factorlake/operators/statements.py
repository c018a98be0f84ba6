"""Per-share figures (EPS, BPS, CFPS, SPS) from stored statement pages.

Pipeline per page fetch:

1. flag error pages and strip the currency marker (Spark expressions);
2. read the fourth text-bearing table into body rows (``mapInArrow`` helper);
3. find each figure's row by its label, take the fifth value cell, parse it,
   and derive the readability status (Spark higher-order functions on the
   row array, so no explode and no extra shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scalars import (
    ERROR_PAGE_MARKER,
    EXPAND_LINK_TEXT,
    FIGURES,
    WON_UNIT,
    flag_incomplete,
    parse_metric,
    read_metric,
    strip_unit,
)
from ..config import ship_by_value
from ..sources import statement_html
from ..sources.statement_html import extract_batches

TABLE_INDEX = 3  # the fourth text-bearing table holds the figures
MIN_BODY_ROWS = 23  # tables with fewer body rows lack the cash-flow and sales rows
VALUE_OFFSET = 5  # the value is the fifth cell after the label cell
STATUS_OK = "ok"
STATUS_NO_PAGE = "no_page"

LABELS = {"eps": "EPS", "bps": "BPS", "cfps": "CFPS", "sps": "SPS"}

# The dividend's row has no link to expand.
DIVIDEND_LABEL = "DPS"

PAGE_KEYS = ["snapshot_id", "code", "fetched_at"]

# Columns that a page's table is read into.
PAGE_COLUMNS = ("error_page", "text_tables", "header", "rows")

# Mark of a period whose figures are estimates.
ESTIMATE = "(E)"


def distinct_fetches(pages: DataFrame) -> DataFrame:
    """One row per stored fetch (snapshot, code, fetch time); stored copies are identical."""
    return pages.groupBy(*PAGE_KEYS).agg(F.max("html").alias("html"))


def latest_fetches(pages: DataFrame) -> DataFrame:
    """The latest fetch per snapshot and code, with its page.

    ``max_by`` is a partial aggregate: each task keeps only its newest page per
    key before the shuffle, so refetches and stored copies do not all travel.
    It orders by the fetch time alone: rows equal in (snapshot, code, fetch
    time) are stored copies of one page, so any of them is the same page, and
    the page text crosses the shuffle once rather than also as a sort key.
    """
    return pages.groupBy("snapshot_id", "code").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("html", "fetched_at").alias("html"),
    )


def fetch_counts(pages: DataFrame) -> DataFrame:
    """Number of distinct fetches stored per snapshot and code, from the key columns only.

    Kept apart from :func:`latest_fetches` so that counting distinct fetch
    times never adds a shuffle that carries the pages themselves.
    """
    return pages.groupBy("snapshot_id", "code").agg(
        F.count_distinct("fetched_at").alias("fetches")
    )


def read_statement_tables(fetches: DataFrame, table_index: int = TABLE_INDEX) -> DataFrame:
    """Add ``error_page``, ``text_tables``, and ``header`` and ``rows`` (last header row and body rows of the figures table).

    The page is cleaned with Spark expressions first and handed to the Python
    helper in Arrow batches; only the key columns come back with the rows.
    """
    prepared = fetches.select(
        *[c for c in fetches.columns if c != "html"],
        F.col("html").contains(ERROR_PAGE_MARKER).alias("error_page"),
        strip_unit("html", WON_UNIT).alias("html"),
    )
    ship_by_value(statement_html)
    out_fields = [f for f in prepared.schema.fields if f.name != "html"] + [
        T.StructField("text_tables", T.IntegerType(), True),
        T.StructField("header", T.ArrayType(T.StringType()), True),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType())), True),
    ]
    return prepared.mapInArrow(
        lambda it: extract_batches(it, table_index), T.StructType(out_fields)
    )


def _figure_row(label: str):
    wanted = F.lit(label + EXPAND_LINK_TEXT)
    return F.get(F.filter("rows", lambda r: F.get(r, 0) == wanted), 0)


def _page_status(layout_ok):
    """How far a page can be read, from its parsed columns."""
    return (
        F.when(F.col("error_page"), F.lit("error_page"))
        .when(F.col("rows").isNull(), F.lit("no_table"))
        .when(F.size("rows") < MIN_BODY_ROWS, F.lit("short_table"))
        .when(~layout_ok, F.lit("bad_layout"))
        .otherwise(F.lit(STATUS_OK))
    )


def page_figures(parsed: DataFrame) -> DataFrame:
    """Status, body row count, value column count, the four figures and the dividend (``dps``) of parsed pages."""
    figure_rows = {f: _figure_row(LABELS[f]) for f in FIGURES}
    df = parsed.select("*", *[r.alias(f"_{f}_row") for f, r in figure_rows.items()])
    layout_ok = F.lit(True)
    for f in FIGURES:
        layout_ok = layout_ok & F.coalesce(F.size(f"_{f}_row") > VALUE_OFFSET, F.lit(False))
    body = F.size("rows")
    df = df.withColumn("status", _page_status(layout_ok))
    readable = F.col("status").isin(STATUS_OK, "bad_layout")
    figures = [
        F.when(readable, parse_metric(F.get(f"_{f}_row", VALUE_OFFSET)))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias(f)
        for f in FIGURES
    ]
    dividend_row = F.get(F.filter("rows", lambda r: F.get(r, 0) == DIVIDEND_LABEL), 0)
    dividend = F.when(readable, parse_metric(F.get(dividend_row, VALUE_OFFSET))).otherwise(F.lit(0)).cast("bigint")
    parsed_ok = ~F.col("status").isin("error_page", "no_table")
    return df.select(
        *[c for c in parsed.columns if c not in PAGE_COLUMNS],
        "status",
        F.when(parsed_ok, body).cast("int").alias("body_rows"),
        F.when(parsed_ok, F.size("_eps_row") - 1).cast("int").alias("value_cols"),
        *figures,
        dividend.alias("dps"),
    ).withColumn("incomplete", flag_incomplete(*FIGURES))


def extract_statement_table(pages: DataFrame, table_index: int = TABLE_INDEX) -> DataFrame:
    """Numbered body rows of the figures table of every non-error stored fetch.

    A page without that table gives one marker row (row_index null, row_count 0).
    """
    fetches = distinct_fetches(pages.where(~F.col("html").contains(ERROR_PAGE_MARKER)))
    parsed = read_statement_tables(fetches, table_index)
    item = T.StructType(
        [T.StructField("i", T.IntegerType()), T.StructField("cells", T.ArrayType(T.StringType()))]
    )
    items = F.when(
        F.col("rows").isNull(),
        F.array(F.lit(None).cast(item)),
    ).otherwise(
        F.transform("rows", lambda r, i: F.struct(i.cast("int").alias("i"), r.alias("cells")))
    )
    return parsed.select(
        *PAGE_KEYS,
        F.coalesce(F.size("rows"), F.lit(0)).cast("int").alias("row_count"),
        F.explode(items).alias("item"),
    ).select(
        *PAGE_KEYS,
        F.col("item.i").alias("row_index"),
        "row_count",
        F.col("item.cells").alias("cells"),
    )


def classify_statement_pages(pages: DataFrame) -> DataFrame:
    """Status, body rows and value columns of every distinct stored fetch."""
    figures = page_figures(read_statement_tables(distinct_fetches(pages)))
    return figures.select(*PAGE_KEYS, "status", "body_rows", "value_cols")


def per_share_figures(pages: DataFrame) -> DataFrame:
    """Figures and status of the latest fetch of every stored (snapshot, code)."""
    figures = page_figures(read_statement_tables(latest_fetches(pages)))
    return figures.join(fetch_counts(pages), ["snapshot_id", "code"]).select(
        "snapshot_id", "code", "fetched_at", "fetches", *FIGURES, "status", "incomplete"
    )


def collect_fundamentals(universe: DataFrame, pages: DataFrame) -> DataFrame:
    """Figures for every universe stock from its latest stored page.

    Pages are semi-joined to the universe before parsing, so only universe
    stocks' pages reach the Python helper. A stock without a page gets zeros
    and status ``no_page``.
    """
    keys = universe.select("snapshot_id", "code")
    wanted = pages.join(keys, ["snapshot_id", "code"], "left_semi")
    figures = page_figures(read_statement_tables(latest_fetches(wanted)))
    joined = keys.join(
        figures.select("snapshot_id", "code", *FIGURES, "status"), ["snapshot_id", "code"], "left"
    )
    return joined.select(
        "snapshot_id",
        "code",
        *[F.coalesce(F.col(f), F.lit(0)).cast("bigint").alias(f) for f in FIGURES],
        F.coalesce(F.col("status"), F.lit(STATUS_NO_PAGE)).alias("status"),
    ).withColumn("incomplete", flag_incomplete(*FIGURES))


def enrich_universe(universe: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Universe rows with their four figures (0 where unread)."""
    return universe.join(
        fundamentals.select("snapshot_id", "code", *FIGURES), ["snapshot_id", "code"], "left"
    ).select(
        *universe.columns,
        *[F.coalesce(F.col(f), F.lit(0)).cast("bigint").alias(f) for f in FIGURES],
    )


def fundamentals_history(pages: DataFrame) -> DataFrame:
    """Every figure of every fiscal period that any stored page names: its latest and its first published value.

    The last header row names the periods of the value columns; of two columns with one name the
    first counts. Blank and unreadable cells are no values, a written 0 is one. ``estimate`` says
    whether the latest value's page marked the period as an estimate, ``fetches`` how many distinct fetches
    have a value. Pages fetched at one time are ranked by snapshot, the greatest first.

    Pages are parsed where they lie, stored copies included, so that only figures are shuffled.
    """
    parsed = read_statement_tables(pages.select(*PAGE_KEYS, "html")).where(
        _page_status(F.lit(True)).isin(STATUS_OK, "bad_layout")
    )
    rows = F.array(*[F.struct(F.lit(f).alias("figure"), _figure_row(LABELS[f]).alias("cells")) for f in FIGURES])
    names = F.transform("header", lambda name: F.trim(F.replace(name, F.lit(ESTIMATE), F.lit(""))))
    figures = (
        parsed.select(*PAGE_KEYS, "header", names.alias("periods"), F.explode(rows).alias("row"))
        .where("row.cells is not null")
        .select(*PAGE_KEYS, "header", "periods", "row.figure", "row.cells", F.posexplode("periods").alias("at", "period"))
        .where("at > 0 and period <> '' and at = array_position(slice(periods, 2, size(periods)), period)")
        .select(
            *PAGE_KEYS, "figure", "period",
            F.contains(F.get("header", "at"), F.lit(ESTIMATE)).alias("estimate"),
            read_metric(F.get("cells", "at")).alias("value"),
        )
        .where("value is not null")
    )
    age = -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("fetched_at"))
    return figures.groupBy("code", "period", "figure").agg(
        F.max_by(F.struct("value", "estimate", "fetched_at"), F.struct("fetched_at", "snapshot_id")).alias("latest"),
        F.max_by("value", F.struct(age, "snapshot_id")).alias("first_value"),
        F.count_distinct("snapshot_id", "fetched_at").alias("fetches"),
    ).select("code", "period", "figure", "latest.*", "first_value", "fetches").select(
        "code", "period", "figure", "value", "estimate", "fetched_at", "first_value", "fetches"
    )


def universe_with_dividends(universe: DataFrame, pages: DataFrame) -> DataFrame:
    """Universe rows with their four figures and the dividend per share, 0 where unread."""
    keys = ["snapshot_id", "code"]
    read = page_figures(read_statement_tables(latest_fetches(pages.join(universe.select(*keys), keys, "left_semi"))))
    names = [*FIGURES, "dps"]
    return universe.join(read.select(*keys, *names), keys, "left").fillna(0, names)


def first_published(enriched: DataFrame, pages: DataFrame) -> DataFrame:
    """``enriched`` with the figures of each stock's first page fetch in the snapshot, and whether they changed later.

    Only pages that were fetched again are parsed.
    """
    keys = ["snapshot_id", "code"]
    times = pages.join(enriched.select(*keys), keys, "left_semi").groupBy(*keys).agg(
        F.min("fetched_at").alias("fetched_at"), F.max("fetched_at").alias("last")
    )
    first = pages.join(times.where("fetched_at < last").drop("last"), PAGE_KEYS)
    read = page_figures(read_statement_tables(distinct_fetches(first))).select(*keys, *[F.col(f).alias(f"_{f}") for f in FIGURES])
    changed = F.lit(False)
    for f in FIGURES:
        changed = changed | (F.coalesce(f"_{f}", f) != F.col(f))
    return enriched.join(read, keys, "left").select(
        *[c for c in enriched.columns if c not in FIGURES],
        *[F.coalesce(f"_{f}", f).alias(f) for f in FIGURES],
        changed.alias("own_change"),
    )


def page_refetch_changes(pages: DataFrame) -> DataFrame:
    """Stocks refetched within a snapshot whose figures or status changed from first to last fetch.

    The refetched keys are found from the key columns alone; only the first
    and last fetch of those keys carry their pages into the pairing, so pages
    fetched once (most of them) never cross a shuffle. Stored copies of one
    fetch are identical, so ordering by fetch time alone is enough.
    """
    keys = ["snapshot_id", "code"]
    times = pages.groupBy(*keys).agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    ).where(F.col("first_fetched_at") < F.col("last_fetched_at"))
    ends = pages.select(*keys, "fetched_at", "html").join(times, keys).where(
        (F.col("fetched_at") == F.col("first_fetched_at")) | (F.col("fetched_at") == F.col("last_fetched_at"))
    )
    keyed = ends.groupBy(*keys, "first_fetched_at", "last_fetched_at").agg(
        F.min_by("html", "fetched_at").alias("first_html"),
        F.max_by("html", "fetched_at").alias("last_html"),
    )
    both = keyed.select(
        "snapshot_id", "code", "first_fetched_at", "last_fetched_at",
        F.array(
            F.struct(F.lit("first").alias("which"), F.col("first_html").alias("html")),
            F.struct(F.lit("last").alias("which"), F.col("last_html").alias("html")),
        ).alias("pair"),
    ).select("snapshot_id", "code", "first_fetched_at", "last_fetched_at", F.inline("pair"))
    figs = page_figures(read_statement_tables(both))
    cols = list(FIGURES) + ["status"]
    first = figs.where(F.col("which") == "first").select(
        "snapshot_id", "code", "first_fetched_at", "last_fetched_at",
        *[F.col(c).alias(f"first_{c}") for c in cols],
    )
    last = figs.where(F.col("which") == "last").select(
        "snapshot_id", "code", *[F.col(c).alias(f"last_{c}") for c in cols]
    )
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col(f"first_{c}").eqNullSafe(F.col(f"last_{c}"))
    return first.join(last, ["snapshot_id", "code"]).where(changed).select(
        "snapshot_id", "code", "first_fetched_at", "last_fetched_at",
        "first_eps", "last_eps", "first_bps", "last_bps", "first_cfps", "last_cfps",
        "first_sps", "last_sps", "first_status", "last_status",
    )


def late_pages(pages: DataFrame, hours: int = 24) -> DataFrame:
    """Per snapshot, distinct fetches and those made more than ``hours`` after the run start."""
    from ..functions.scalars import snapshot_start

    fetches = pages.select("snapshot_id", "code", "fetched_at").distinct()
    late = F.col("fetched_at") > snapshot_start("snapshot_id") + F.expr(f"INTERVAL {int(hours)} HOURS")
    return fetches.groupBy("snapshot_id").agg(
        F.count("*").alias("fetches"),
        F.count_if(late).alias("late"),
        F.max("fetched_at").alias("last_fetch"),
    )


def incomplete_fundamentals(universe: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Universe stocks with a zero figure: status and the names of the missing figures."""
    missing = F.filter(
        F.array(*[F.when(F.col(f) == 0, F.lit(f)) for f in FIGURES]), lambda x: x.isNotNull()
    )
    return (
        fundamentals.where("incomplete")
        .join(universe.select("snapshot_id", "code", "name"), ["snapshot_id", "code"])
        .select("snapshot_id", "code", "name", "status", missing.alias("missing"))
    )

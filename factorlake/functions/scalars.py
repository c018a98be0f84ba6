"""Column expressions shared by every job.

All functions take and return ``pyspark.sql.Column`` objects built from
built-in Spark functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label of the expand link that follows each per-share row label on a statement page.
EXPAND_LINK_TEXT = "계산에 참여한 계정 펼치기"
# Currency marker removed from statement pages before the tables are read.
WON_UNIT = "(원)"
# Marker of a statement page that redirected to the site's error page.
ERROR_PAGE_MARKER = "error2.htm"

# Per-share figures read from a statement page, in report order.
FIGURES = ("eps", "bps", "cfps", "sps")
# Value ratios, each the price divided by the figure at the same position.
FACTORS = ("per", "pbr", "pcr", "psr")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c, width: int = 6) -> Column:
    """Left-pad a stock code with zeros to ``width``; longer codes stay whole."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.lit(width), F.length(c)), "0")


def strip_code_prefix(c) -> Column:
    """Turn a broker code such as ``A0001A0`` into the listing code ``0001A0``.

    Only a single leading ``A`` is removed.
    """
    return F.regexp_replace(_col(c), "^A", "")


def strip_unit(c, unit: str = WON_UNIT) -> Column:
    """Remove every occurrence of the currency marker from page text."""
    return F.replace(_col(c), F.lit(unit), F.lit(""))


def snapshot_stamp(ts) -> Column:
    """Minute-resolution run stamp ``yyyyMMddHHmm`` of a timestamp."""
    return F.date_format(_col(ts), "yyyyMMddHHmm")


def snapshot_start(snapshot_id) -> Column:
    """The run start encoded in a stamp, on the same (zone-less) clock as arrival times."""
    return F.to_timestamp_ntz(_col(snapshot_id), F.lit("yyyyMMddHHmm"))


def read_metric(c) -> Column:
    """Read a statement figure: drop thousands commas, truncate toward zero, null when unreadable."""
    return F.regexp_replace(F.trim(_col(c)), ",", "").try_cast("decimal(38,10)").try_cast("bigint")


def parse_metric(c) -> Column:
    """Read a statement figure as :func:`read_metric` does, but as 0 when unreadable."""
    return F.coalesce(read_metric(c), F.lit(0).cast("bigint"))


def parse_broker_int(c) -> Column:
    """Read broker number text: optional ``-``, decimal digits, surrounding spaces ignored.

    Any other text (empty, ``N/A``, ``***``) gives null rather than a guess.
    """
    digits = F.regexp_extract(_col(c), r"^\s*(-?[0-9]+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_signed_price(c) -> Column:
    """Absolute integer value of a quote with an optional ``+``/``-`` direction sign."""
    digits = F.regexp_extract(_col(c), r"^\s*[+-]?([0-9]+)\s*$", 1)
    return F.when(digits != "", F.abs(digits.try_cast("bigint")))


def parse_padded_int(c) -> Column:
    """Read a zero-padded broker quantity or price as an integer (null when unreadable)."""
    return F.trim(_col(c)).try_cast("bigint")


def value_ratio(price, figure) -> Column:
    """Price over a per-share figure by real division; null for a zero figure."""
    return F.try_divide(_col(price).cast("double"), _col(figure).cast("double"))


def int_div(a, b) -> Column:
    """Exact integer division truncated toward zero; null when ``b`` is 0 or null."""
    b = _col(b).cast("bigint")
    return F.call_function("div", _col(a).cast("bigint"), F.when(b != 0, b))


def value_ratio_truncated(price, figure) -> Column:
    """Price over a per-share figure by integer division truncated toward zero, as double."""
    return int_div(price, figure).cast("double")


def positive_or_null(c) -> Column:
    """Keep a ratio only when it is a positive, real number."""
    c = _col(c)
    return F.when((c > 0) & ~F.isnan(c), c)


def equal_weight_quota(equity, n: int = 20) -> Column:
    """Whole won per target: equity over ``n``, never negative."""
    return int_div(F.greatest(_col(equity), F.lit(0)), F.lit(n))


def target_shares(quota, price) -> Column:
    """Whole shares that the quota buys at ``price``; null for a zero price."""
    return int_div(quota, price)


def buy_qty(target, held) -> Column:
    return F.greatest(_col(target) - _col(held), F.lit(0)).cast("bigint")


def sell_qty(target, held) -> Column:
    return F.greatest(_col(held) - _col(target), F.lit(0)).cast("bigint")


def flag_incomplete(*figures) -> Column:
    """True when any per-share figure is 0 (unread or reported as 0)."""
    return F.array_contains(F.array(*[_col(f) for f in figures]), 0)


def average_rank(order_col, partition_cols) -> Column:
    """Ascending average rank of ``order_col`` within ``partition_cols``.

    Ties share the mean of their positions (10, 20, 20 -> 1, 2.5, 2.5). With the
    default RANGE frame, ``count`` over the ordered window is the position of the
    last tied row and ``rank`` that of the first, so their mean is the average
    rank. Rows whose value is null sort last and get a null rank.
    """
    from pyspark.sql import Window

    c = _col(order_col)
    w = Window.partitionBy(*partition_cols).orderBy(c.asc_nulls_last())
    return F.when(c.isNotNull(), (F.rank().over(w) + F.count(c).over(w)) / F.lit(2.0))


def fraction_cut(n, fraction) -> Column:
    """Last kept 0-based position of the small-cap cut: ``floor(fraction * n)``, exact decimals."""
    frac = F.lit(Decimal(str(fraction)))
    return F.floor(_col(n).cast("decimal(20,0)") * frac).cast("bigint")

"""Sketch-based estimates stay within their stated error of exact answers.

Exact answers come from DuckDB over the same tables (the inputs of each
estimate), then are compared with the Spark estimate one group at a time.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from compare import duckdb_rows
from factorlake.plans import queries, reference_sql

FOLDERS = ["small", "odd"]


def _folder(request, name):
    return request.getfixturevalue(name)


def _groups(cols, rows, keys, value):
    ki = [cols.index(k) for k in keys]
    vi = cols.index(value)
    out = defaultdict(list)
    for r in rows:
        if r[vi] is not None:
            out[tuple(r[i] for i in ki)].append(r[vi])
    return {k: sorted(v) for k, v in out.items()}


def _rank_window(values, v):
    """Ascending 1-based ranks that value ``v`` occupies in sorted ``values``."""
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo, hi


@pytest.mark.parametrize("which", FOLDERS)
def test_small_cap_cut_rank_within_one_percent(spark, request, which):
    folder = _folder(request, which)
    cols, rows = duckdb_rows(folder, reference_sql.ELIGIBLE_LISTING)
    exact = _groups(cols, rows, ["snapshot_id"], "market_cap")
    got = {r.snapshot_id: r for r in queries.approx_small_cap_cut(spark, folder).collect()}
    assert set(got) == {k[0] for k, v in exact.items() if v}
    for (snap,), caps in exact.items():
        n = len(caps)
        row = got[snap]
        assert row.n == n
        assert row.threshold in caps
        lo, hi = _rank_window(caps, row.threshold)
        want = math.floor(0.2 * n) + 1
        slack = max(1, math.ceil(0.01 * n))
        assert lo - slack <= want <= hi + slack


@pytest.mark.parametrize("which", FOLDERS)
def test_ratio_quartiles_rank_within_one_percent(spark, request, which):
    folder = _folder(request, which)
    cols, rows = duckdb_rows(folder, reference_sql.VALUE_RATIOS)
    got = {(r.snapshot_id, r.factor): r for r in queries.approx_ratio_quantiles(spark, folder).collect()}
    expected_keys = set()
    for factor in ("per", "pbr", "pcr", "psr"):
        exact = _groups(cols, rows, ["snapshot_id"], factor)
        for (snap,), values in exact.items():
            expected_keys.add((snap, factor))
            row = got[(snap, factor)]
            n = len(values)
            assert row["count"] == n
            slack = max(1, math.ceil(0.01 * n))
            for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
                assert any(math.isclose(q, v, rel_tol=1e-12) for v in values)
                lo, hi = _rank_window(values, q)
                want = math.ceil(p * n)
                assert lo - slack <= want <= hi + slack
    assert set(got) == expected_keys


@pytest.mark.parametrize("which", FOLDERS)
def test_equity_quantiles_within_one_percent(spark, request, which):
    folder = _folder(request, which)
    cols, rows = duckdb_rows(folder, reference_sql.LOAD_BALANCES)
    valid = [r for r in rows if r[cols.index("valid")]]
    exact = _groups(cols, valid, ["snapshot_id"], "equity")
    got = {r.snapshot_id: r for r in queries.approx_equity_quantiles(spark, folder).collect()}
    assert set(got) == {k[0] for k in exact}
    for (snap,), equities in exact.items():
        row = got[snap]
        n = len(equities)
        assert row.accounts == n
        levels = [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75), (0.9, row.q90)]
        assert [v for _, v in levels] == sorted(v for _, v in levels)
        for p, v in levels:
            assert v in equities
            not_greater = sum(1 for x in equities if x <= v)
            assert math.floor((p - 0.01) * n) <= not_greater <= math.ceil((p + 0.01) * n)


@pytest.mark.parametrize("which", FOLDERS)
def test_distinct_holders_within_five_percent(spark, request, which):
    folder = _folder(request, which)
    replies = pq.read_table(f"{folder}/account_replies.parquet", columns=["reply_id", "snapshot_id", "account_id"]).to_pandas()
    lines = pq.read_table(f"{folder}/position_rows.parquet", columns=["reply_id", "raw_code"]).to_pandas()
    joined = lines.merge(replies, on="reply_id", how="inner")
    exact = joined.groupby(["snapshot_id", "raw_code"], dropna=False)["account_id"].nunique()
    got = {(r.snapshot_id, r.raw_code): r.holders for r in queries.approx_distinct_holders(spark, folder).collect()}
    assert len(got) == len(exact)
    for (snap, code), count in exact.items():
        est = got[(snap, None if code != code else code)]
        if count <= 100:
            assert est == count
        else:
            assert abs(est - count) <= 0.05 * count

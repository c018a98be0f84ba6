"""Jobs that store tables: resets keep the history, reruns replace only their snapshot."""

from __future__ import annotations

from compare import diff_rows, duckdb_rows
from factorlake import schemas
from factorlake.plans import queries, reference_sql
from factorlake.plans.strategy import Strategy
from factorlake.sources.warehouse import HOLDINGS, RANKING_HISTORY, RANKINGS, SMALL_CAPS, TRADE_PLAN, Warehouse


def _count(folder: str, sql: str) -> int:
    return duckdb_rows(folder, f"SELECT count(*) FROM ({sql})")[1][0][0]


def test_reset_keeps_universe_history_and_empties_the_rest(spark, odd, scratch):
    wh = Warehouse(spark, scratch)
    s = Strategy(spark, odd)
    derived = {RANKINGS: s.rankings, HOLDINGS: s.holdings, TRADE_PLAN: s.plan()}
    for table, rows in derived.items():
        wh.replace(rows, table)
        assert wh.read(table).count() > 0
    got = {r.table: r.rows for r in queries.reset_derived_tables(spark, odd, wh).collect()}
    assert got == {"universe": _count(odd, reference_sql.STORE_ENRICHED_UNIVERSE)} | dict.fromkeys(derived, 0)
    # the emptied tables can be filled again
    wh.write_snapshots(s.holdings, HOLDINGS)
    assert wh.read(HOLDINGS).count() == s.holdings.count()


def test_jobs_run_twice_leave_one_result(spark, small):
    for job, table in ((queries.build_universe, SMALL_CAPS), (queries.rank_stocks, RANKINGS), (queries.plan_rebalance, TRADE_PLAN)):
        first = sorted(map(tuple, job(spark, small).collect()))
        assert first and sorted(map(tuple, job(spark, small).collect())) == first
        assert sorted(map(tuple, queries.stored_tables(spark, small).read(table).collect())) == first


def test_rerun_of_an_unlisted_snapshot_changes_nothing(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    old = spark.createDataFrame([("209901010900", "000001", "old", *[1.0] * 9)], schemas.RANKINGS)
    wh.write_snapshots(old, RANKING_HISTORY)
    assert queries.rerun_snapshot(spark, small, "209901010900", wh).count() == 0
    assert wh.read(RANKING_HISTORY).collect() == old.collect()


def test_rerun_replaces_only_its_snapshot(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    queries.store_enriched_universe(spark, small, warehouse=wh)
    before = {
        (r.snapshot_id, r.code): tuple(r)
        for r in wh.read("universe").collect()
    }
    snaps = sorted({k[0] for k in before})
    target = snaps[0]
    ranked = queries.rerun_snapshot(spark, small, snapshot_id=target, warehouse=wh)
    only = f"SELECT * FROM ({reference_sql.RANK_STOCKS}) WHERE snapshot_id = '{target}'"
    assert diff_rows(ranked, small, only) is None
    first = sorted(map(tuple, ranked.collect()))
    schema = ranked.schema
    # Running it again gives the same stored rows.
    again = queries.rerun_snapshot(spark, small, snapshot_id=target, warehouse=wh)
    assert sorted(map(tuple, again.collect())) == first
    after = {(r.snapshot_id, r.code): tuple(r) for r in wh.read("universe").collect()}
    assert after == before
    # Only the rerun snapshot has rankings stored.
    stored = {r.snapshot_id for r in wh.read("ranking_history", schema).collect()}
    assert stored <= {target}

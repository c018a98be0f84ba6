"""The statement table reader on pages built here, with the awkward cases spelled out.

All pages below are made up for the test; they only mimic the layout of a
stored investment-figures page.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from factorlake.operators.statements import extract_statement_table, fundamentals_history
from factorlake.sources.statement_html import PAGES_AT_ONCE, extract_batches

T0 = dt.datetime(2024, 1, 2, 9, 0)


def _filler(i: int) -> str:
    return f"<table><tr><td>filler {i}</td></tr></table>"


FIGURES_TABLE = """
<table>
  <thead><tr><th>항목</th><th colspan="2">2023</th></tr></thead>
  <tbody>
    <tr><th><span>EPS</span><a href="#">계산에 참여한 계정 펼치기</a></th><td>1,234</td><td>&nbsp;</td></tr>
    <tr><td rowspan="2">BPS</td><td>  5 000 </td><td>-</td></tr>
    <tr><td>N/A</td><td><div style="display:none">hidden</div>7</td></tr>
  </tbody>
</table>"""

PAGES = [
    # Three text tables, an empty one that does not count, then the figures table.
    ("202401020900", "000001", T0,
     "<html><body>" + _filler(0) + "<table><tr><td> </td></tr></table>" + _filler(1) + _filler(2)
     + FIGURES_TABLE + "</body></html>"),
    # The same fetch stored twice.
    ("202401020900", "000001", T0,
     "<html><body>" + _filler(0) + "<table><tr><td> </td></tr></table>" + _filler(1) + _filler(2)
     + FIGURES_TABLE + "</body></html>"),
    # An error page is skipped.
    ("202401020900", "000002", T0, '<html><script>location.href="/error2.htm"</script></html>'),
    # Too few tables: one marker row.
    ("202401020900", "000003", T0, "<html>" + _filler(0) + _filler(1) + "</html>"),
]


def test_extract_statement_table_rows(spark):
    pages = spark.createDataFrame(PAGES, "snapshot_id string, code string, fetched_at timestamp, html string")
    got = sorted(
        (r.code, r.row_index, r.row_count, None if r.cells is None else tuple(r.cells))
        for r in extract_statement_table(pages).collect()
    )
    assert got == [
        ("000001", 0, 3, ("EPS계산에 참여한 계정 펼치기", "1,234", "")),
        ("000001", 1, 3, ("BPS", "5 000", "-")),
        ("000001", 2, 3, ("BPS", "N/A", "7")),
        ("000003", None, 0, None),
    ]


def test_a_large_batch_is_read_in_parts():
    pages = [f"{_filler(0)}{_filler(1)}{_filler(2)}{_filler(i)}" for i in range(2 * PAGES_AT_ONCE + 1)]
    batch = pa.RecordBatch.from_pydict({"code": list(range(len(pages))), "html": pages, "error_page": [False] * len(pages)})
    parts = list(extract_batches(iter([batch, batch.slice(0, 0)])))
    assert [part.num_rows for part in parts] == [PAGES_AT_ONCE, PAGES_AT_ONCE, 1]
    rows = [(r["code"], r["rows"]) for part in parts for r in part.to_pylist()]
    assert rows == [(i, [[f"filler {i}"]]) for i in range(len(pages))]


def _history_page(header: list[str], eps: list[str]) -> str:
    """A readable page with one figure row and 22 others."""
    rows = "".join(f"<tr><td>{i}</td></tr>" for i in range(22))
    names = "".join(f"<th>{name}</th>" for name in ["IFRS", *header])
    cells = "".join(f"<td>{cell}</td>" for cell in eps)
    label = "EPS(원)계산에 참여한 계정 펼치기"
    return f"{_filler(0)}{_filler(1)}{_filler(2)}<table><tr>{names}</tr><tr><th>{label}</th>{cells}</tr>{rows}</table>"


def test_history_keeps_the_latest_and_the_first_value_of_each_period(spark):
    later = T0.replace(day=5)
    pages = [
        ("a", "000001", T0, _history_page(["2022/12", "2023/12(E)", "2024/12(E)"], ["1,000", "-5.9", ""])),
        ("a", "000001", T0, _history_page(["2022/12", "2023/12(E)", "2024/12(E)"], ["1,000", "-5.9", ""])),
        ("b", "000001", T0, _history_page(["2022/12", "2023/12"], ["2,000", "N/A"])),
        ("b", "000001", later, _history_page(["2023/12", "2023/12", "2024/12(E)"], ["0", "77", "-"])),
        ("b", "000002", later, "error2.htm"),
    ]
    pages = spark.createDataFrame(pages, "snapshot_id string, code string, fetched_at timestamp_ntz, html string")
    assert sorted(map(tuple, fundamentals_history(pages).collect())) == [
        ("000001", "2022/12", "eps", 2000, False, T0, 2000, 2),
        ("000001", "2023/12", "eps", 0, False, later, -5, 2),
    ]

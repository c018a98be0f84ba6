"""SQL statements of what each job returns, for cross-checking the Spark jobs in DuckDB.

Each statement is a complete query over the raw tables registered as views
under their own names (``listings``, ``statement_pages``, ``account_replies``,
``position_rows``, ``quote_replies``). Shared steps are common table
expressions written once below and prefixed to the statements that need them.

The statement-page steps read the figures table with string and list
functions. They follow the same page rules as the Spark jobs for pages made of
plain, non-nested tables without spans or hidden elements, which is the shape
of the stored pages; the Spark jobs' own HTML reader covers the general case
and is tested separately.
"""

from __future__ import annotations

# Listing rows, padded codes, one row per snapshot and code.
DISTINCT_LISTING = """
dl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END AS code),
           row_number() OVER (
             PARTITION BY snapshot_id, CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END
             ORDER BY close_price DESC, name DESC) AS rn
    FROM listings) WHERE rn = 1
)"""

ELIGIBLE = DISTINCT_LISTING + """,
el AS (
  SELECT *, count(*) OVER (PARTITION BY snapshot_id) AS n,
         row_number() OVER (PARTITION BY snapshot_id ORDER BY market_cap ASC NULLS LAST, code) - 1 AS position
  FROM dl
  WHERE (volume IS NULL OR volume <> 0) AND (market IS NULL OR market <> 'KONEX')
),
uni AS (
  SELECT snapshot_id, code, name, close_price AS price, market_cap, market, listed_shares AS shares
  FROM el WHERE position <= (n * 2) // 10
)"""

BUILD_UNIVERSE = "WITH " + ELIGIBLE + "\nSELECT * FROM uni"

ELIGIBLE_LISTING = "WITH " + ELIGIBLE + """
SELECT snapshot_id, code, name, close_price AS price, market_cap, market, listed_shares AS shares,
       volume, position
FROM el"""

UNIVERSE_SIZE = "WITH " + ELIGIBLE + """
SELECT d.snapshot_id,
       count(*) AS listed,
       count(*) FILTER (WHERE volume = 0) AS untraded,
       count(*) FILTER (WHERE market = 'KONEX' AND (volume IS NULL OR volume <> 0)) AS konex,
       count(*) - count(*) FILTER (WHERE volume = 0)
         - count(*) FILTER (WHERE market = 'KONEX' AND (volume IS NULL OR volume <> 0)) AS eligible,
       coalesce(max(k.kept), 0) AS kept,
       max(k.max_kept_cap) AS max_kept_cap
FROM dl d
LEFT JOIN (SELECT snapshot_id, count(*) AS kept, max(market_cap) AS max_kept_cap FROM uni GROUP BY 1) k
  USING (snapshot_id)
GROUP BY d.snapshot_id"""

SCAN_SNAPSHOT = "WITH " + DISTINCT_LISTING + """
SELECT * FROM dl WHERE snapshot_id = (SELECT max(snapshot_id) FROM listings)"""

LATEST_SNAPSHOT = "WITH " + DISTINCT_LISTING + """
SELECT (SELECT max(snapshot_id) FROM listings) AS snapshot_id,
       (SELECT count(*) FROM dl WHERE snapshot_id = (SELECT max(snapshot_id) FROM listings)) AS stocks"""

LISTING_QUALITY_REPORT = """
SELECT snapshot_id,
       count(*) AS rows,
       count(*) - count(DISTINCT CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END) AS repeated,
       count(*) FILTER (WHERE length(code) < 6) AS unpadded,
       count(DISTINCT CASE WHEN regexp_matches(code, '[^0-9]')
                           THEN CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END END)
         AS letter_codes,
       count(*) FILTER (WHERE volume IS NULL) AS null_volume,
       count(*) FILTER (WHERE market_cap IS NULL) AS null_market_cap,
       count(*) FILTER (WHERE market IS NULL) AS null_market
FROM listings GROUP BY snapshot_id"""

SNAPSHOTS = """
snaps AS (
  SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS prev_snapshot_id,
         row_number() OVER (ORDER BY snapshot_id) AS idx
  FROM (SELECT DISTINCT snapshot_id FROM listings)
)"""

UNIVERSE_CHURN = "WITH " + ELIGIBLE + "," + SNAPSHOTS + """
SELECT s.snapshot_id, s.prev_snapshot_id,
       (SELECT count(*) FROM uni u WHERE u.snapshot_id = s.snapshot_id) AS size,
       (SELECT count(*) FROM uni u WHERE u.snapshot_id = s.snapshot_id
          AND u.code NOT IN (SELECT code FROM uni p WHERE p.snapshot_id = s.prev_snapshot_id)) AS entered,
       (SELECT count(*) FROM uni p WHERE p.snapshot_id = s.prev_snapshot_id
          AND p.code NOT IN (SELECT code FROM uni u WHERE u.snapshot_id = s.snapshot_id)) AS "left",
       (SELECT count(*) FROM uni u WHERE u.snapshot_id = s.snapshot_id
          AND u.code IN (SELECT code FROM uni p WHERE p.snapshot_id = s.prev_snapshot_id)) AS stayed
FROM snaps s WHERE s.prev_snapshot_id IS NOT NULL"""

UNIVERSE_TENURE = "WITH " + ELIGIBLE + "," + SNAPSHOTS + """,
m AS (SELECT u.code, u.snapshot_id, s.idx FROM uni u JOIN snaps s USING (snapshot_id)),
starts AS (
  SELECT code, count(*) AS spells FROM m
  WHERE NOT EXISTS (SELECT 1 FROM m m2 WHERE m2.code = m.code AND m2.idx = m.idx - 1)
  GROUP BY code)
SELECT code, count(*) AS snapshots, min(snapshot_id) AS first_snapshot, max(snapshot_id) AS last_snapshot,
       max(spells) AS spells
FROM m JOIN starts USING (code) GROUP BY code"""

MARKET_BREAKDOWN = "WITH " + ELIGIBLE + """
SELECT d.snapshot_id, d.market, count(*) AS listed,
       count(e.code) AS eligible, count(u.code) AS universe, sum(d.market_cap) AS total_cap
FROM dl d
LEFT JOIN el e ON e.snapshot_id = d.snapshot_id AND e.code = d.code
LEFT JOIN uni u ON u.snapshot_id = d.snapshot_id AND u.code = d.code
GROUP BY d.snapshot_id, d.market"""

NAME_CHANGES = "WITH " + DISTINCT_LISTING + """
SELECT * FROM (
  SELECT snapshot_id, code,
         lag(snapshot_id) OVER (PARTITION BY code ORDER BY snapshot_id) AS prev_snapshot_id,
         lag(name) OVER (PARTITION BY code ORDER BY snapshot_id) AS old_name,
         name AS new_name
  FROM dl)
WHERE prev_snapshot_id IS NOT NULL AND old_name IS DISTINCT FROM new_name"""

PRICE_RETURNS = "WITH " + DISTINCT_LISTING + """
SELECT snapshot_id, code, prev_snapshot_id, close, prev_close,
       CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS ret
FROM (
  SELECT snapshot_id, code, close_price AS close,
         lag(snapshot_id) OVER (PARTITION BY code ORDER BY snapshot_id) AS prev_snapshot_id,
         lag(close_price) OVER (PARTITION BY code ORDER BY snapshot_id) AS prev_close
  FROM dl)
WHERE prev_snapshot_id IS NOT NULL"""

# --- broker replies ---------------------------------------------------------

CHOSEN_REPLIES = r"""
ch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id, account_id
                                 ORDER BY received_at DESC, reply_id DESC) AS rn,
           count(*) OVER (PARTITION BY snapshot_id, account_id) AS replies
    FROM account_replies) WHERE rn = 1
),
bal AS (
  SELECT snapshot_id, account_id, reply_id, received_at, deposit_d2, total_eval, replies,
         TRY_CAST(nullif(regexp_extract(deposit_d2, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS deposit,
         TRY_CAST(nullif(regexp_extract(total_eval, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS valuation,
         TRY_CAST(nullif(regexp_extract(position_count, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS positions
  FROM ch
),
bal2 AS (
  SELECT *, deposit IS NOT NULL AND valuation IS NOT NULL AS valid,
         CASE WHEN deposit IS NOT NULL AND valuation IS NOT NULL THEN deposit + valuation END AS equity
  FROM bal
),
balances AS (
  SELECT snapshot_id, account_id, reply_id, deposit, valuation, positions, equity,
         CASE WHEN valid THEN greatest(equity, 0) // 20 END AS quota, valid, received_at, replies
  FROM bal2
)"""

LINES = CHOSEN_REPLIES + """,
lines AS (
  SELECT DISTINCT b.snapshot_id, b.account_id, p.reply_id, p.raw_code, p.name, p.credit_type, p.loan_date,
         p.raw_qty, p.raw_price, p.raw_avg_price
  FROM position_rows p JOIN balances b ON b.reply_id = p.reply_id
),
typed AS (
  SELECT *, CASE WHEN starts_with(raw_code, 'A') THEN substr(raw_code, 2) ELSE raw_code END AS code,
         TRY_CAST(raw_qty AS BIGINT) AS qty, TRY_CAST(raw_price AS BIGINT) AS price,
         TRY_CAST(raw_avg_price AS BIGINT) AS avg_price
  FROM lines
),
holdings AS (
  SELECT snapshot_id, account_id, code, max(trim(name)) AS name, sum(qty)::BIGINT AS held_qty,
         max(price) AS price
  FROM typed GROUP BY snapshot_id, account_id, code
)"""

LOAD_BALANCES = "WITH " + CHOSEN_REPLIES + """
SELECT snapshot_id, account_id, reply_id, deposit, valuation, positions, equity, quota, valid FROM balances"""

REJECTED_BALANCE_REPLIES = "WITH " + CHOSEN_REPLIES + """
SELECT snapshot_id, account_id, reply_id, deposit_d2, total_eval,
       CASE WHEN deposit IS NULL AND valuation IS NULL THEN 'both'
            WHEN deposit IS NULL THEN 'deposit' ELSE 'valuation' END AS reason
FROM bal2 WHERE NOT valid"""

SUPERSEDED_REPLIES = "WITH " + CHOSEN_REPLIES + """
SELECT r.snapshot_id, r.account_id, r.reply_id, r.received_at, c.reply_id AS chosen_reply_id,
       floor(date_diff('microsecond', r.received_at, c.received_at) / 1000000)::BIGINT AS delay_seconds
FROM account_replies r JOIN ch c USING (snapshot_id, account_id)
WHERE r.reply_id <> c.reply_id"""

ORPHAN_POSITIONS = """
SELECT raw_code, count(*) AS lines, count(DISTINCT reply_id) AS replies,
       sum(TRY_CAST(raw_qty AS BIGINT))::BIGINT AS shares
FROM position_rows WHERE reply_id NOT IN (SELECT reply_id FROM account_replies)
GROUP BY raw_code"""

ACCOUNT_SUMMARIES = "WITH " + CHOSEN_REPLIES + """
SELECT snapshot_id, account_id,
       '총 평가잔고: ' || equity || '원, 주식수: ' || positions || ', 주식별 투입금액: ' || quota AS line
FROM balances WHERE valid"""

ACCOUNT_FLAGS = "WITH " + CHOSEN_REPLIES + """
SELECT snapshot_id, account_id,
       reply_id NOT IN (SELECT reply_id FROM position_rows) AS no_holdings,
       coalesce(equity < 0, false) AS negative_equity,
       NOT valid AS invalid_balance,
       received_at > strptime(snapshot_id, '%Y%m%d%H%M') + INTERVAL 24 HOUR AS late,
       replies
FROM balances"""

POSITION_RECONCILIATION = "WITH " + LINES + """
SELECT * FROM (
  SELECT b.snapshot_id, b.account_id, b.reply_id, b.positions AS reported_count,
         coalesce(l.n, 0) AS line_count, b.valuation AS reported_value, coalesce(l.v, 0) AS line_value
  FROM balances b
  LEFT JOIN (SELECT reply_id, count(*) AS n, sum(qty * price)::BIGINT AS v FROM typed GROUP BY reply_id) l
    USING (reply_id))
WHERE reported_count <> line_count OR reported_value <> line_value"""

LOAD_HOLDINGS = "WITH " + LINES + "\nSELECT * FROM holdings"

STREAM_FILLS_INTO_HOLDINGS = "WITH " + LINES + """,
moved AS (
  SELECT e.snapshot_id, e.account_id, e.code,
         sum(filled_qty) FILTER (WHERE side = '매수') AS bought, sum(filled_qty) FILTER (WHERE side = '매도') AS sold
  FROM (SELECT DISTINCT ON (order_id, fill_no) * FROM execution_replies) e
  LEFT JOIN ch ON ch.snapshot_id = e.snapshot_id AND ch.account_id = e.account_id
  WHERE ch.received_at IS NULL OR e.executed_at > ch.received_at
  GROUP BY ALL
)
SELECT snapshot_id, account_id, code, coalesce(held_qty, 0) AS held_qty,
       coalesce(bought, 0)::BIGINT AS bought_qty, coalesce(sold, 0)::BIGINT AS sold_qty,
       (coalesce(held_qty, 0) + coalesce(bought, 0) - coalesce(sold, 0))::BIGINT AS current_qty
FROM holdings FULL JOIN moved USING (snapshot_id, account_id, code)"""

HOLDINGS_CONCENTRATION = "WITH " + LINES + """
SELECT snapshot_id, account_id, count(*) AS positions, sum(held_qty * price)::BIGINT AS total_value,
       arg_min(code, (-(held_qty * price), code)) AS top_code,
       CASE WHEN sum(held_qty * price) <> 0 THEN max(held_qty * price) / sum(held_qty * price) END AS top_share
FROM holdings GROUP BY snapshot_id, account_id"""

MOST_HELD_CODES = "WITH " + LINES + """
SELECT * FROM (
  SELECT snapshot_id, code, count(*) AS holders, sum(held_qty)::BIGINT AS shares,
         sum(held_qty * price)::BIGINT AS value,
         row_number() OVER (PARTITION BY snapshot_id ORDER BY count(*) DESC, code) AS position
  FROM holdings GROUP BY snapshot_id, code)
WHERE position <= 20"""

CODE_EXPOSURE = "WITH " + LINES + """
SELECT h.snapshot_id, h.code, count(*) AS holders, sum(held_qty)::BIGINT AS shares,
       sum(held_qty * price)::BIGINT AS value,
       EXISTS (SELECT 1 FROM listings l WHERE l.snapshot_id = h.snapshot_id
                 AND CASE WHEN length(l.code) >= 6 THEN l.code ELSE lpad(l.code, 6, '0') END = h.code) AS listed
FROM holdings h GROUP BY h.snapshot_id, h.code"""

UNLISTED_HOLDINGS = "WITH " + LINES + """
SELECT snapshot_id, code, max(name) AS name, count(*) AS accounts, sum(held_qty)::BIGINT AS held_qty
FROM holdings h
WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.snapshot_id = h.snapshot_id
                    AND CASE WHEN length(l.code) >= 6 THEN l.code ELSE lpad(l.code, 6, '0') END = h.code)
GROUP BY snapshot_id, code"""

MARGIN_LOTS = "WITH " + LINES + """
SELECT snapshot_id, account_id, count(*) AS margin_lines, sum(qty)::BIGINT AS margin_qty,
       sum(qty * price)::BIGINT AS margin_value,
       min(TRY_CAST(try_strptime(loan_date, '%Y%m%d') AS DATE)) AS oldest_loan,
       date_diff('day', min(TRY_CAST(try_strptime(loan_date, '%Y%m%d') AS DATE)),
                 CAST(strptime(substr(snapshot_id, 1, 8), '%Y%m%d') AS DATE))::INTEGER AS loan_days
FROM typed WHERE credit_type = '03'
GROUP BY snapshot_id, account_id"""

UNREALIZED_GAINS = "WITH " + LINES + """
SELECT snapshot_id, account_id, count(*) AS lines, sum(qty * avg_price)::BIGINT AS cost,
       sum(qty * price)::BIGINT AS value,
       (sum(qty * price) - sum(qty * avg_price))::BIGINT AS gain,
       CASE WHEN sum(qty * avg_price) <> 0
            THEN (sum(qty * price) - sum(qty * avg_price)) / sum(qty * avg_price) END AS gain_rate
FROM typed GROUP BY snapshot_id, account_id"""

ACCOUNT_EQUITY_CHANGES = "WITH " + CHOSEN_REPLIES + """
SELECT snapshot_id, account_id, prev_snapshot_id, equity, prev_equity, equity - prev_equity AS change,
       CASE WHEN prev_equity > 0 THEN (equity - prev_equity) / prev_equity END AS change_rate
FROM (
  SELECT snapshot_id, account_id, equity,
         lag(snapshot_id) OVER (PARTITION BY account_id ORDER BY snapshot_id) AS prev_snapshot_id,
         lag(equity) OVER (PARTITION BY account_id ORDER BY snapshot_id) AS prev_equity
  FROM balances WHERE valid)
WHERE prev_snapshot_id IS NOT NULL"""

HOLDING_CHANGES = "WITH " + LINES + """,
runs AS (
  SELECT * FROM (
    SELECT snapshot_id, account_id,
           lag(snapshot_id) OVER (PARTITION BY account_id ORDER BY snapshot_id) AS prev_snapshot_id
    FROM balances)
  WHERE prev_snapshot_id IS NOT NULL
)
SELECT r.snapshot_id, r.account_id, r.prev_snapshot_id,
  (SELECT count(*) FROM holdings h WHERE h.snapshot_id = r.snapshot_id AND h.account_id = r.account_id
     AND NOT EXISTS (SELECT 1 FROM holdings p WHERE p.snapshot_id = r.prev_snapshot_id
                       AND p.account_id = r.account_id AND p.code = h.code)) AS added,
  (SELECT count(*) FROM holdings p WHERE p.snapshot_id = r.prev_snapshot_id AND p.account_id = r.account_id
     AND NOT EXISTS (SELECT 1 FROM holdings h WHERE h.snapshot_id = r.snapshot_id
                       AND h.account_id = r.account_id AND h.code = p.code)) AS removed,
  (SELECT count(*) FROM holdings h JOIN holdings p
     ON p.account_id = h.account_id AND p.code = h.code
     WHERE h.snapshot_id = r.snapshot_id AND p.snapshot_id = r.prev_snapshot_id
       AND h.account_id = r.account_id) AS kept,
  (SELECT count(*) FROM holdings h JOIN holdings p
     ON p.account_id = h.account_id AND p.code = h.code
     WHERE h.snapshot_id = r.snapshot_id AND p.snapshot_id = r.prev_snapshot_id
       AND h.account_id = r.account_id AND h.held_qty IS DISTINCT FROM p.held_qty) AS qty_changed
FROM runs r"""

LOAD_QUOTES = r"""
SELECT snapshot_id, code, received_at, trim(name) AS name, price, coalesce(price = 0, true) AS halted
FROM (
  SELECT *, abs(TRY_CAST(nullif(regexp_extract(raw_price, '^\s*[+-]?([0-9]+)\s*$', 1), '') AS BIGINT)) AS price,
         row_number() OVER (PARTITION BY snapshot_id, code ORDER BY received_at DESC, name DESC, raw_price DESC) AS rn
  FROM quote_replies)
WHERE rn = 1"""

LATE_PAGES = """
SELECT snapshot_id, count(*) AS fetches,
       count(*) FILTER (WHERE fetched_at > strptime(snapshot_id, '%Y%m%d%H%M') + INTERVAL 24 HOUR) AS late,
       max(fetched_at) AS last_fetch
FROM (SELECT DISTINCT snapshot_id, code, fetched_at FROM statement_pages)
GROUP BY snapshot_id"""


# --- statement pages --------------------------------------------------------

EXPAND = "계산에 참여한 계정 펼치기"

_ENTITIES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&amp;", "&")]


def _cell_text(expr: str) -> str:
    text = f"regexp_replace({expr}, '<[^>]*>', '', 'g')"
    for ent, ch in _ENTITIES:
        text = f"replace({text}, '{ent}', '{ch}')"
    return f"trim(regexp_replace({text}, '\\s+', ' ', 'g'))"


# Cell texts of a table row ``r``.
_ROW_CELLS = (
    "list_transform(regexp_extract_all(r, '(?s)<t[dh](?:\\s[^>]*)?>(.*?)</t[dh]>', 1), "
    f"lambda c: {_cell_text('c')})"
)


def page_figures_cte(source: str, name: str) -> str:
    """CTEs reading the figures table of every page in ``source`` into ``name``.

    ``source`` has (snapshot_id, code, fetched_at, html) plus any extra columns,
    which are carried through.
    """
    def figure(lab: str) -> str:
        return f"list_filter(body, lambda r: r[1] = '{lab}{EXPAND}')[1]"

    def value(f: str) -> str:
        return (
            f"coalesce(TRY_CAST(trunc(TRY_CAST(replace(trim({f}_row[6]), ',', '') AS DECIMAL(38,10)))"
            " AS BIGINT), 0)"
        )

    return f"""
{name}_t AS (
  SELECT *, contains(html, 'error2.htm') AS error_page,
         list_filter(
           list_transform(string_split(replace(html, '(원)', ''), '<table')[2:],
                          lambda t: '<table' || split_part(t, '</table>', 1)),
           lambda t: regexp_replace(regexp_replace(t, '<[^>]*>', '', 'g'), '\\s', '', 'g') <> ''
         ) AS tables
  FROM {source}
),
{name}_r AS (
  SELECT *,
    CASE WHEN len(tables) < 4 THEN NULL
         WHEN contains(tables[4], '<thead')
           THEN list_transform(string_split(split_part(tables[4], '</thead>', 2), '<tr')[2:], lambda r: {_ROW_CELLS})
         ELSE list_transform(string_split(tables[4], '<tr')[2:], lambda r: {_ROW_CELLS}) END AS all_rows,
    contains(coalesce(tables[4], ''), '<thead') AS has_thead,
    list_transform(string_split(coalesce(tables[4], ''), '<tr')[2:], lambda r: contains(r, '<td')) AS has_td
  FROM {name}_t
),
{name}_b AS (
  SELECT *,
    CASE WHEN all_rows IS NULL THEN NULL
         WHEN has_thead THEN all_rows
         WHEN list_position(has_td, true) IS NULL THEN []
         ELSE all_rows[list_position(has_td, true):] END AS body
  FROM {name}_r
),
{name}_f AS (
  SELECT *, {figure('EPS')} AS eps_row, {figure('BPS')} AS bps_row,
         {figure('CFPS')} AS cfps_row, {figure('SPS')} AS sps_row
  FROM {name}_b
),
{name}_s AS (
  SELECT *,
    CASE WHEN error_page THEN 'error_page'
         WHEN body IS NULL THEN 'no_table'
         WHEN len(body) < 23 THEN 'short_table'
         WHEN coalesce(len(eps_row), 0) < 6 OR coalesce(len(bps_row), 0) < 6
           OR coalesce(len(cfps_row), 0) < 6 OR coalesce(len(sps_row), 0) < 6 THEN 'bad_layout'
         ELSE 'ok' END AS status
  FROM {name}_f
),
{name} AS (
  SELECT * EXCLUDE (html, tables, all_rows, has_thead, has_td, body, eps_row, bps_row, cfps_row, sps_row,
                    error_page, eps_v, bps_v, cfps_v, sps_v),
         CASE WHEN status IN ('ok', 'bad_layout') THEN eps_v ELSE 0 END AS eps,
         CASE WHEN status IN ('ok', 'bad_layout') THEN bps_v ELSE 0 END AS bps,
         CASE WHEN status IN ('ok', 'bad_layout') THEN cfps_v ELSE 0 END AS cfps,
         CASE WHEN status IN ('ok', 'bad_layout') THEN sps_v ELSE 0 END AS sps
  FROM (
    SELECT *,
      CASE WHEN status NOT IN ('error_page', 'no_table') THEN len(body) END::INTEGER AS body_rows,
      CASE WHEN status NOT IN ('error_page', 'no_table') THEN len(eps_row) - 1 END::INTEGER AS value_cols,
      {value('eps')} AS eps_v, {value('bps')} AS bps_v, {value('cfps')} AS cfps_v, {value('sps')} AS sps_v
    FROM {name}_s)
)"""


LATEST_PAGES = """
lp AS (
  SELECT snapshot_id, code, max(fetched_at) AS fetched_at, arg_max(html, fetched_at) AS html,
         count(DISTINCT fetched_at) AS fetches
  FROM statement_pages GROUP BY snapshot_id, code
)"""

CLASSIFY_STATEMENT_PAGES = (
    "WITH dp AS (SELECT DISTINCT snapshot_id, code, fetched_at, html FROM statement_pages),"
    + page_figures_cte("dp", "cf")
    + "\nSELECT snapshot_id, code, fetched_at, status, body_rows, value_cols FROM cf"
)

FUNDAMENTALS_HISTORY = (
    "WITH hp AS (SELECT DISTINCT snapshot_id, code, fetched_at, html FROM statement_pages),"
    + page_figures_cte("hp", "hf")
    + f""",
heads AS (
  SELECT snapshot_id, code, fetched_at,
         unnest([{{'figure': 'eps', 'cells': eps_row}}, {{'figure': 'bps', 'cells': bps_row}},
                 {{'figure': 'cfps', 'cells': cfps_row}}, {{'figure': 'sps', 'cells': sps_row}}], recursive := true),
         CASE WHEN has_thead
              THEN list_transform(string_split(split_part(tables[4], '</thead>', 1), '<tr')[2:], lambda r: {_ROW_CELLS})[-1]
              ELSE all_rows[list_position(has_td, true) - 1] END AS header
  FROM hf_s WHERE status IN ('ok', 'bad_layout')
),
columns AS (
  SELECT *, unnest(range(2, len(header) + 1)) AS nth FROM heads WHERE cells IS NOT NULL
),
named AS (
  SELECT *, trim(replace(header[nth], '(E)', '')) AS period, contains(header[nth], '(E)') AS estimate,
         CAST(trunc(TRY_CAST(replace(trim(cells[nth]), ',', '') AS DECIMAL(38,10))) AS BIGINT) AS value
  FROM columns
),
published AS (
  SELECT * FROM named WHERE period <> ''
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, code, fetched_at, figure, period ORDER BY nth) = 1
)
SELECT code, period, figure,
       arg_max(value, (fetched_at, snapshot_id)) AS value,
       arg_max(estimate, (fetched_at, snapshot_id)) AS estimate,
       max(fetched_at) AS fetched_at,
       arg_max(value, (-epoch_us(fetched_at), snapshot_id)) AS first_value,
       count(DISTINCT (snapshot_id, fetched_at)) AS fetches
FROM published WHERE value IS NOT NULL GROUP BY code, period, figure"""
)

PER_SHARE_FIGURES = (
    "WITH " + LATEST_PAGES + "," + page_figures_cte("lp", "psf")
    + """
SELECT snapshot_id, code, fetched_at, fetches, eps, bps, cfps, sps, status,
       (eps = 0 OR bps = 0 OR cfps = 0 OR sps = 0) AS incomplete
FROM psf"""
)

FUNDAMENTALS = "WITH " + ELIGIBLE + "," + LATEST_PAGES + "," + page_figures_cte("lp", "psf") + """,
fund AS (
  SELECT u.snapshot_id, u.code, coalesce(p.eps, 0) AS eps, coalesce(p.bps, 0) AS bps,
         coalesce(p.cfps, 0) AS cfps, coalesce(p.sps, 0) AS sps, coalesce(p.status, 'no_page') AS status,
         (coalesce(p.eps, 0) = 0 OR coalesce(p.bps, 0) = 0 OR coalesce(p.cfps, 0) = 0
          OR coalesce(p.sps, 0) = 0) AS incomplete
  FROM uni u LEFT JOIN psf p USING (snapshot_id, code)
),
enr AS (
  SELECT u.*, f.eps, f.bps, f.cfps, f.sps FROM uni u JOIN fund f USING (snapshot_id, code)
)"""

COLLECT_FUNDAMENTALS = FUNDAMENTALS + "\nSELECT * FROM fund"

STORE_ENRICHED_UNIVERSE = FUNDAMENTALS + "\nSELECT * FROM enr"

INCOMPLETE_FUNDAMENTALS = FUNDAMENTALS + """
SELECT f.snapshot_id, f.code, u.name, f.status,
       list_filter(['eps', 'bps', 'cfps', 'sps'],
                   lambda x: (x = 'eps' AND f.eps = 0) OR (x = 'bps' AND f.bps = 0)
                     OR (x = 'cfps' AND f.cfps = 0) OR (x = 'sps' AND f.sps = 0)) AS missing
FROM fund f JOIN uni u USING (snapshot_id, code) WHERE f.incomplete"""

FIGURE_CHANGES = FUNDAMENTALS + """
SELECT * FROM (
  SELECT snapshot_id, code, lag(snapshot_id) OVER w AS prev_snapshot_id,
         eps - lag(eps) OVER w AS d_eps, bps - lag(bps) OVER w AS d_bps,
         cfps - lag(cfps) OVER w AS d_cfps, sps - lag(sps) OVER w AS d_sps
  FROM enr WINDOW w AS (PARTITION BY code ORDER BY snapshot_id))
WHERE prev_snapshot_id IS NOT NULL"""


def _ratios(division: str) -> str:
    def ratio(fig: str) -> str:
        q = f"price / {fig}" if division == "real" else f"CAST(price // {fig} AS DOUBLE)"
        return f"CASE WHEN {fig} <> 0 AND {q} > 0 THEN {q} END"

    return f""",
ratios AS (
  SELECT snapshot_id, code, name, price, {ratio('eps')} AS per, {ratio('bps')} AS pbr,
         {ratio('cfps')} AS pcr, {ratio('sps')} AS psr
  FROM enr
)"""


RANK_STEPS = """,
r_per AS (SELECT snapshot_id, code, (rank() OVER w + count(*) OVER w) / 2 AS rank_per FROM ratios
          WHERE per IS NOT NULL WINDOW w AS (PARTITION BY snapshot_id ORDER BY per)),
r_pbr AS (SELECT snapshot_id, code, (rank() OVER w + count(*) OVER w) / 2 AS rank_pbr FROM ratios
          WHERE pbr IS NOT NULL WINDOW w AS (PARTITION BY snapshot_id ORDER BY pbr)),
r_pcr AS (SELECT snapshot_id, code, (rank() OVER w + count(*) OVER w) / 2 AS rank_pcr FROM ratios
          WHERE pcr IS NOT NULL WINDOW w AS (PARTITION BY snapshot_id ORDER BY pcr)),
r_psr AS (SELECT snapshot_id, code, (rank() OVER w + count(*) OVER w) / 2 AS rank_psr FROM ratios
          WHERE psr IS NOT NULL WINDOW w AS (PARTITION BY snapshot_id ORDER BY psr)),
summed AS (
  SELECT r.snapshot_id, r.code, r.name, r.per, a.rank_per, r.pbr, b.rank_pbr, r.pcr, c.rank_pcr,
         r.psr, d.rank_psr, a.rank_per + b.rank_pbr + c.rank_pcr + d.rank_psr AS s
  FROM ratios r
  JOIN r_per a USING (snapshot_id, code) JOIN r_pbr b USING (snapshot_id, code)
  JOIN r_pcr c USING (snapshot_id, code) JOIN r_psr d USING (snapshot_id, code)
),
ranked AS (
  SELECT * EXCLUDE (s), (rank() OVER w + count(*) OVER w) / 2 AS rank_total
  FROM summed WINDOW w AS (PARTITION BY snapshot_id ORDER BY s)
),
tops AS (
  SELECT * FROM (
    SELECT snapshot_id, code, name, rank_total,
           row_number() OVER (PARTITION BY snapshot_id ORDER BY rank_total, code)::INTEGER AS position
    FROM ranked)
  WHERE position <= 20
)"""

RANKED = FUNDAMENTALS + _ratios("real") + RANK_STEPS
RANKED_TRUNCATED = FUNDAMENTALS + _ratios("truncate") + RANK_STEPS

# The newest listing snapshot's top targets.
CHEAPEST_SMALL_CAPS = RANKED + """
SELECT * FROM tops WHERE snapshot_id = (SELECT max(snapshot_id) FROM listings)"""

# Spearman correlation of each factor pair over the stocks ranked on all four.
FACTOR_RANK_CORRELATION = RANKED + """,
rr AS (
  SELECT snapshot_id,
         (rank() OVER (PARTITION BY snapshot_id ORDER BY per)
          + count(*) OVER (PARTITION BY snapshot_id ORDER BY per)) / 2 AS r_per,
         (rank() OVER (PARTITION BY snapshot_id ORDER BY pbr)
          + count(*) OVER (PARTITION BY snapshot_id ORDER BY pbr)) / 2 AS r_pbr,
         (rank() OVER (PARTITION BY snapshot_id ORDER BY pcr)
          + count(*) OVER (PARTITION BY snapshot_id ORDER BY pcr)) / 2 AS r_pcr,
         (rank() OVER (PARTITION BY snapshot_id ORDER BY psr)
          + count(*) OVER (PARTITION BY snapshot_id ORDER BY psr)) / 2 AS r_psr
  FROM ranked),
pairs AS (
  SELECT snapshot_id, 'per' AS factor_a, 'pbr' AS factor_b, r_per AS ra, r_pbr AS rb FROM rr
  UNION ALL SELECT snapshot_id, 'per', 'pcr', r_per, r_pcr FROM rr
  UNION ALL SELECT snapshot_id, 'per', 'psr', r_per, r_psr FROM rr
  UNION ALL SELECT snapshot_id, 'pbr', 'pcr', r_pbr, r_pcr FROM rr
  UNION ALL SELECT snapshot_id, 'pbr', 'psr', r_pbr, r_psr FROM rr
  UNION ALL SELECT snapshot_id, 'pcr', 'psr', r_pcr, r_psr FROM rr)
SELECT snapshot_id, factor_a, factor_b, count(*) AS stocks,
       CASE WHEN count(*) >= 2 AND NOT isnan(corr(ra, rb)) THEN corr(ra, rb) END AS correlation
FROM pairs GROUP BY ALL"""

# Universe size and ranked count per snapshot for the fractions 0.1, 0.2 and 0.3 (exact decimals).
SCREEN_PARAMETER_SWEEP = "WITH " + ELIGIBLE + "," + LATEST_PAGES + "," + page_figures_cte("lp", "psf") + """,
fr AS (SELECT f FROM (VALUES (0.1), (0.2), (0.3)) t(f)),
cut AS (
  SELECT e.snapshot_id, fr.f, e.close_price AS price,
         coalesce(p.eps, 0) AS eps, coalesce(p.bps, 0) AS bps, coalesce(p.cfps, 0) AS cfps,
         coalesce(p.sps, 0) AS sps
  FROM el e CROSS JOIN fr LEFT JOIN psf p USING (snapshot_id, code)
  WHERE e.position <= floor(e.n * fr.f)
),
cnt AS (
  SELECT snapshot_id, f, count(*) FILTER (
    WHERE eps <> 0 AND price / eps > 0 AND bps <> 0 AND price / bps > 0
      AND cfps <> 0 AND price / cfps > 0 AND sps <> 0 AND price / sps > 0) AS ranked
  FROM cut GROUP BY ALL
)
SELECT g.snapshot_id, CAST(fr.f AS DOUBLE) AS fraction, least(floor(g.n * fr.f) + 1, g.n)::BIGINT AS universe,
       coalesce(c.ranked, 0)::BIGINT AS ranked
FROM (SELECT DISTINCT snapshot_id, n FROM el) g CROSS JOIN fr
LEFT JOIN cnt c ON c.snapshot_id = g.snapshot_id AND c.f = fr.f"""

VALUE_RATIOS = FUNDAMENTALS + _ratios("real") + "\nSELECT * FROM ratios"
VALUE_RATIOS_TRUNCATED = FUNDAMENTALS + _ratios("truncate") + "\nSELECT * FROM ratios"
RANK_STOCKS = RANKED + "\nSELECT * FROM ranked"
RANK_STOCKS_TRUNCATED = RANKED_TRUNCATED + "\nSELECT * FROM ranked"
TOP_TARGETS = RANKED + "\nSELECT * FROM tops"

DIVIDEND_YIELD_FACTOR = FUNDAMENTALS + _ratios("real") + """,
dividends AS (
  SELECT u.snapshot_id, u.code, u.price,
         CASE WHEN p.status IN ('ok', 'bad_layout')
              THEN coalesce(TRY_CAST(trunc(TRY_CAST(replace(trim(list_filter(p.body, lambda r: r[1] = 'DPS')[1][6]), ',', '')
                                                   AS DECIMAL(38,10))) AS BIGINT), 0) ELSE 0 END AS dps
  FROM uni u JOIN psf_s p USING (snapshot_id, code)
),
all_ranks AS (
  SELECT r.snapshot_id, r.code, r.name, d.price, d.dps,
         CASE WHEN d.price / nullif(d.dps, 0) > 0 THEN d.price / d.dps END AS payout,
         CASE WHEN per IS NOT NULL THEN (rank() OVER (PARTITION BY snapshot_id ORDER BY per NULLS LAST)
           + count(per) OVER (PARTITION BY snapshot_id ORDER BY per NULLS LAST)) / 2 END
         + CASE WHEN pbr IS NOT NULL THEN (rank() OVER (PARTITION BY snapshot_id ORDER BY pbr NULLS LAST)
           + count(pbr) OVER (PARTITION BY snapshot_id ORDER BY pbr NULLS LAST)) / 2 END
         + CASE WHEN pcr IS NOT NULL THEN (rank() OVER (PARTITION BY snapshot_id ORDER BY pcr NULLS LAST)
           + count(pcr) OVER (PARTITION BY snapshot_id ORDER BY pcr NULLS LAST)) / 2 END
         + CASE WHEN psr IS NOT NULL THEN (rank() OVER (PARTITION BY snapshot_id ORDER BY psr NULLS LAST)
           + count(psr) OVER (PARTITION BY snapshot_id ORDER BY psr NULLS LAST)) / 2 END AS four
  FROM ratios r LEFT JOIN dividends d USING (snapshot_id, code)
),
payers AS (
  SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS rank_yield FROM all_ranks WHERE payout IS NOT NULL
  WINDOW w AS (PARTITION BY snapshot_id ORDER BY payout)
)
SELECT snapshot_id, code, name, price, dps, dps / price AS dividend_yield, rank_yield,
       CASE WHEN four IS NOT NULL
            THEN (rank() OVER (PARTITION BY snapshot_id ORDER BY four + rank_yield NULLS LAST)
                  + count(four) OVER (PARTITION BY snapshot_id ORDER BY four + rank_yield NULLS LAST)) / 2 END AS rank_total
FROM payers"""

_RANKED_WITH_FIGURES = RANKED + """
SELECT e.snapshot_id, e.code, e.eps, e.bps, e.cfps, e.sps, r.rank_total, t.code IS NOT NULL AS target
FROM enr e LEFT JOIN ranked r USING (snapshot_id, code) LEFT JOIN tops t USING (snapshot_id, code)"""

RESTATEMENT_IMPACT = f"""
SELECT snapshot_id, code, a.rank_total AS run_rank, b.rank_total AS revised_rank,
       a.target AS run_target, b.target AS revised_target,
       (a.eps, a.bps, a.cfps, a.sps) IS DISTINCT FROM (b.eps, b.bps, b.cfps, b.sps) AS own_change
FROM ({_RANKED_WITH_FIGURES.replace('arg_max(html, fetched_at)', 'arg_min(html, fetched_at)')}) a
JOIN ({_RANKED_WITH_FIGURES}) b USING (snapshot_id, code)
WHERE a.rank_total IS DISTINCT FROM b.rank_total"""

FACTOR_RANKS = RANKED + """
SELECT snapshot_id, code, 'per' AS factor, per AS ratio, rank_per AS rank,
       count(*) OVER (PARTITION BY snapshot_id) AS valid FROM ratios JOIN r_per USING (snapshot_id, code)
UNION ALL
SELECT snapshot_id, code, 'pbr', pbr, rank_pbr, count(*) OVER (PARTITION BY snapshot_id)
FROM ratios JOIN r_pbr USING (snapshot_id, code)
UNION ALL
SELECT snapshot_id, code, 'pcr', pcr, rank_pcr, count(*) OVER (PARTITION BY snapshot_id)
FROM ratios JOIN r_pcr USING (snapshot_id, code)
UNION ALL
SELECT snapshot_id, code, 'psr', psr, rank_psr, count(*) OVER (PARTITION BY snapshot_id)
FROM ratios JOIN r_psr USING (snapshot_id, code)"""

PAGE_STATUS_SUMMARY = RANKED + """
SELECT f.snapshot_id, f.status, count(*) AS stocks, count(r.code) AS ranked
FROM fund f LEFT JOIN ranked r USING (snapshot_id, code)
GROUP BY f.snapshot_id, f.status"""

RANKING_FUNNEL = RANKED + """
SELECT snapshot_id, count(*) AS universe, count(per) AS valid_per, count(pbr) AS valid_pbr,
       count(pcr) AS valid_pcr, count(psr) AS valid_psr,
       coalesce(max(k.ranked), 0) AS ranked, coalesce(max(k.half_ranks), 0) AS half_ranks
FROM ratios
LEFT JOIN (SELECT snapshot_id, count(*) AS ranked,
                  count(*) FILTER (WHERE rank_total <> floor(rank_total)) AS half_ranks
           FROM ranked GROUP BY 1) k USING (snapshot_id)
GROUP BY snapshot_id"""

TARGETS_BY_MARKET = RANKED + """
SELECT t.snapshot_id, u.market, count(*) AS targets, sum(u.market_cap) AS total_cap
FROM tops t JOIN uni u USING (snapshot_id, code) GROUP BY t.snapshot_id, u.market"""

RANKED_RUNS = """,
rsnaps AS (
  SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS prev_snapshot_id,
         row_number() OVER (ORDER BY snapshot_id) AS idx
  FROM (SELECT DISTINCT snapshot_id FROM ranked)
)"""

TARGET_TURNOVER = RANKED + RANKED_RUNS + """
SELECT s.snapshot_id, s.prev_snapshot_id,
       (SELECT count(*) FROM tops u WHERE u.snapshot_id = s.snapshot_id) AS targets,
       (SELECT count(*) FROM tops u WHERE u.snapshot_id = s.snapshot_id
          AND u.code NOT IN (SELECT code FROM tops p WHERE p.snapshot_id = s.prev_snapshot_id)) AS entered,
       (SELECT count(*) FROM tops p WHERE p.snapshot_id = s.prev_snapshot_id
          AND p.code NOT IN (SELECT code FROM tops u WHERE u.snapshot_id = s.snapshot_id)) AS "left",
       (SELECT count(*) FROM tops u WHERE u.snapshot_id = s.snapshot_id
          AND u.code IN (SELECT code FROM tops p WHERE p.snapshot_id = s.prev_snapshot_id)) AS stayed
FROM rsnaps s WHERE s.prev_snapshot_id IS NOT NULL"""

TARGET_STREAKS = RANKED + RANKED_RUNS + """,
m AS (SELECT t.code, t.snapshot_id, s.idx FROM tops t JOIN rsnaps s USING (snapshot_id)),
g AS (SELECT *, idx - row_number() OVER (PARTITION BY code ORDER BY idx) AS grp FROM m)
SELECT code, min(snapshot_id) AS first_snapshot_id, max(snapshot_id) AS last_snapshot_id, count(*) AS length
FROM g GROUP BY code, grp"""

QUOTES = """,
quotes AS (
  SELECT snapshot_id, code, price, coalesce(price = 0, true) AS halted FROM (
    SELECT *, abs(TRY_CAST(nullif(regexp_extract(raw_price, '^\\s*[+-]?([0-9]+)\\s*$', 1), '') AS BIGINT))
                AS price,
           row_number() OVER (PARTITION BY snapshot_id, code ORDER BY received_at DESC, raw_price DESC) AS rn
    FROM quote_replies)
  WHERE rn = 1
)"""

PLAN_STEPS = ",\n" + LINES.strip() + QUOTES + """,
runs AS (SELECT DISTINCT snapshot_id FROM account_replies),
tq AS (
  SELECT t.snapshot_id, t.code, t.name, q.price, coalesce(q.halted, true) AS halted
  FROM tops t LEFT JOIN quotes q USING (snapshot_id, code)
  WHERE t.snapshot_id IN (SELECT snapshot_id FROM runs)
),
vb AS (SELECT snapshot_id, account_id, quota, deposit FROM balances WHERE valid),
target_rows AS (
  SELECT b.snapshot_id, b.account_id, t.code, t.name, t.price, b.quota,
         b.quota // t.price AS target_qty, coalesce(h.held_qty, 0) AS held_qty
  FROM vb b JOIN tq t USING (snapshot_id)
  LEFT JOIN holdings h ON h.snapshot_id = b.snapshot_id AND h.account_id = b.account_id AND h.code = t.code
  WHERE NOT t.halted
),
exit_rows AS (
  SELECT h.snapshot_id, h.account_id, h.code, h.name, h.price, 0::BIGINT AS quota, 0::BIGINT AS target_qty,
         h.held_qty
  FROM holdings h JOIN vb b USING (snapshot_id, account_id)
  WHERE h.snapshot_id IN (SELECT snapshot_id FROM tq)
    AND NOT EXISTS (SELECT 1 FROM tq t WHERE t.snapshot_id = h.snapshot_id AND t.code = h.code)
),
plan AS (
  SELECT *, greatest(target_qty - held_qty, 0) AS buy_qty, greatest(held_qty - target_qty, 0) AS sell_qty
  FROM target_rows
  UNION ALL
  SELECT *, 0::BIGINT AS buy_qty, held_qty AS sell_qty FROM exit_rows
)"""

PLANNED = RANKED + PLAN_STEPS

PLAN_REBALANCE_EVERY_RUN = PLANNED + "\nSELECT * FROM plan"

PLAN_REBALANCE = PLANNED + "\nSELECT * FROM plan WHERE snapshot_id = (SELECT max(snapshot_id) FROM listings)"

EXIT_ORDERS = PLANNED + """
SELECT snapshot_id, account_id, code, name, price, held_qty, sell_qty FROM plan p
WHERE NOT EXISTS (SELECT 1 FROM tops t WHERE t.snapshot_id = p.snapshot_id AND t.code = p.code)"""

ORDER_TOTALS_BY_CODE = PLANNED + """
SELECT snapshot_id, code, count(*) AS accounts, sum(buy_qty)::BIGINT AS buy_qty,
       sum(sell_qty)::BIGINT AS sell_qty, sum(buy_qty - sell_qty)::BIGINT AS net_qty,
       sum((buy_qty - sell_qty) * price)::BIGINT AS net_value
FROM plan GROUP BY snapshot_id, code"""

PLAN_CASH_USE = PLANNED + """
SELECT b.snapshot_id, b.account_id, b.deposit,
       coalesce(sum(p.buy_qty * p.price), 0)::BIGINT AS buy_cost,
       coalesce(sum(p.sell_qty * p.price), 0)::BIGINT AS sell_proceeds,
       (b.deposit - coalesce(sum(p.buy_qty * p.price), 0) + coalesce(sum(p.sell_qty * p.price), 0))::BIGINT
         AS cash_after
FROM vb b LEFT JOIN plan p USING (snapshot_id, account_id)
WHERE b.snapshot_id IN (SELECT snapshot_id FROM tq)
GROUP BY b.snapshot_id, b.account_id, b.deposit"""

PLAN_SUMMARY_BY_SNAPSHOT = PLANNED + """
SELECT p.snapshot_id, count(DISTINCT account_id) AS accounts, count(*) AS rows,
       count(*) FILTER (WHERE t.code IS NOT NULL) AS target_rows,
       count(*) FILTER (WHERE t.code IS NULL) AS exit_rows,
       sum(buy_qty * p.price)::BIGINT AS buy_value, sum(sell_qty * p.price)::BIGINT AS sell_value
FROM plan p LEFT JOIN tops t USING (snapshot_id, code)
GROUP BY p.snapshot_id"""

HALTED_TARGETS = PLANNED + """,
qall AS (
  SELECT snapshot_id, code, price FROM (
    SELECT *, abs(TRY_CAST(nullif(regexp_extract(raw_price, '^\\s*[+-]?([0-9]+)\\s*$', 1), '') AS BIGINT))
                AS price,
           row_number() OVER (PARTITION BY snapshot_id, code ORDER BY received_at DESC, raw_price DESC) AS rn
    FROM quote_replies) WHERE rn = 1
)
SELECT * FROM (
  SELECT t.snapshot_id, t.code, t.name,
         CASE WHEN q.code IS NULL THEN 'no_quote' WHEN q.price IS NULL THEN 'unparsable'
              WHEN q.price = 0 THEN 'zero' END AS reason,
         (SELECT count(*) FROM holdings h WHERE h.snapshot_id = t.snapshot_id AND h.code = t.code) AS holders
  FROM tops t LEFT JOIN qall q USING (snapshot_id, code)
  WHERE t.snapshot_id IN (SELECT DISTINCT snapshot_id FROM quote_replies))
WHERE reason IS NOT NULL"""

QUOTE_VS_CLOSE_GAP = PLANNED + """
SELECT t.snapshot_id, t.code, u.price AS close_price, q.price AS quote_price, q.price / u.price - 1 AS gap
FROM tops t JOIN uni u USING (snapshot_id, code) JOIN quotes q USING (snapshot_id, code)
WHERE t.snapshot_id IN (SELECT DISTINCT snapshot_id FROM quote_replies) AND NOT q.halted"""

PLAN_EXECUTION_CHECK = PLANNED + """,
bruns AS (SELECT snapshot_id, lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_snapshot_id
          FROM (SELECT DISTINCT snapshot_id FROM balances)),
present AS (SELECT snapshot_id, account_id FROM balances WHERE valid
            UNION SELECT snapshot_id, account_id FROM holdings)
SELECT p.snapshot_id, p.account_id, p.code, r.next_snapshot_id, p.target_qty AS planned_qty,
       coalesce(h.held_qty, 0) AS next_held_qty, coalesce(h.held_qty, 0) - p.target_qty AS gap
FROM plan p JOIN bruns r USING (snapshot_id)
JOIN present a ON a.snapshot_id = r.next_snapshot_id AND a.account_id = p.account_id
LEFT JOIN holdings h ON h.snapshot_id = r.next_snapshot_id AND h.account_id = p.account_id AND h.code = p.code"""

RETURNS = """,
lsnaps AS (SELECT snapshot_id, lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_id
           FROM (SELECT DISTINCT snapshot_id FROM listings)),
rets AS (
  SELECT r.*, u.price, d.close_price / u.price - 1 AS ret,
         count(*) OVER (PARTITION BY r.snapshot_id) AS m
  FROM ranked r JOIN uni u USING (snapshot_id, code) JOIN lsnaps s USING (snapshot_id)
  LEFT JOIN dl d ON d.snapshot_id = s.next_id AND d.code = r.code
  WHERE s.next_id IS NOT NULL
)"""

FORWARD_RETURN_BY_RANK_BUCKET = RANKED + RETURNS + """
SELECT snapshot_id, least(5, 1 + floor(5 * (rank_total - 1) / m))::INTEGER AS bucket,
       count(ret) AS stocks, avg(ret) AS mean_return
FROM rets GROUP BY 1, 2"""

RANK_RETURN_CORRELATION = RANKED + RETURNS + """,
rr AS (
  SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS ret_rank FROM rets WHERE ret IS NOT NULL
  WINDOW w AS (PARTITION BY snapshot_id ORDER BY ret)
),
long AS (
  SELECT snapshot_id, ret_rank, 'rank_total' AS score, rank_total AS x FROM rr
  UNION ALL SELECT snapshot_id, ret_rank, 'rank_per', rank_per FROM rr
  UNION ALL SELECT snapshot_id, ret_rank, 'rank_pbr', rank_pbr FROM rr
  UNION ALL SELECT snapshot_id, ret_rank, 'rank_pcr', rank_pcr FROM rr
  UNION ALL SELECT snapshot_id, ret_rank, 'rank_psr', rank_psr FROM rr
)
SELECT snapshot_id, score, count(*) AS stocks,
       CASE WHEN count(*) >= 3 AND stddev_pop(x) > 0 AND stddev_pop(ret_rank) > 0 THEN corr(x, ret_rank) END
         AS correlation
FROM long GROUP BY snapshot_id, score"""

BACKTEST_EQUAL_WEIGHT = RANKED + """,
lsnaps AS (SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS prev_id
           FROM (SELECT DISTINCT snapshot_id FROM listings)),
growth AS (
  SELECT s.snapshot_id, avg(coalesce(d.close_price / u.price, 1.0)) AS factor, count(*) AS held
  FROM lsnaps s JOIN tops t ON t.snapshot_id = s.prev_id
  JOIN uni u ON u.snapshot_id = t.snapshot_id AND u.code = t.code
  LEFT JOIN dl d ON d.snapshot_id = s.snapshot_id AND d.code = t.code
  GROUP BY s.snapshot_id
),
series AS (
  SELECT s.snapshot_id, s.snapshot_id = (SELECT min(snapshot_id) FROM tops) AS is_first,
         CASE WHEN s.snapshot_id = (SELECT min(snapshot_id) FROM tops) THEN 1.0
              ELSE coalesce(g.factor, 1.0) END AS f,
         CASE WHEN s.snapshot_id = (SELECT min(snapshot_id) FROM tops) THEN 0
              ELSE coalesce(g.held, 0) END AS targets
  FROM lsnaps s LEFT JOIN growth g USING (snapshot_id)
  WHERE s.snapshot_id >= (SELECT min(snapshot_id) FROM tops)
)
SELECT snapshot_id, exp(sum(ln(f)) OVER (ORDER BY snapshot_id)) AS value,
       CASE WHEN NOT is_first THEN f - 1 END AS period_return, targets::BIGINT AS targets
FROM series"""

PAGE_REFETCH_CHANGES = (
    """WITH ends AS (
  SELECT snapshot_id, code, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
         arg_min(html, fetched_at) AS first_html, arg_max(html, fetched_at) AS last_html
  FROM statement_pages GROUP BY snapshot_id, code HAVING count(DISTINCT fetched_at) >= 2
),
fa AS (SELECT snapshot_id, code, first_fetched_at AS fetched_at, first_html AS html FROM ends),
la AS (SELECT snapshot_id, code, last_fetched_at AS fetched_at, last_html AS html FROM ends),"""
    + page_figures_cte("fa", "pa")
    + ","
    + page_figures_cte("la", "pb")
    + """
SELECT a.snapshot_id, a.code, a.fetched_at AS first_fetched_at, b.fetched_at AS last_fetched_at,
       a.eps AS first_eps, b.eps AS last_eps, a.bps AS first_bps, b.bps AS last_bps,
       a.cfps AS first_cfps, b.cfps AS last_cfps, a.sps AS first_sps, b.sps AS last_sps,
       a.status AS first_status, b.status AS last_status
FROM pa a JOIN pb b USING (snapshot_id, code)
WHERE a.eps <> b.eps OR a.bps <> b.bps OR a.cfps <> b.cfps OR a.sps <> b.sps OR a.status <> b.status"""
)

STREAM_STATEMENT_PAGES = (
    "WITH " + LATEST_PAGES + "," + page_figures_cte("lp", "psf")
    + """
SELECT snapshot_id, code, fetched_at, eps, bps, cfps, sps, status,
       (eps = 0 OR bps = 0 OR cfps = 0 OR sps = 0) AS incomplete
FROM psf"""
)


SECTOR_BREAKDOWN = RANKED + """,
sec AS (
  SELECT snapshot_id, CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END AS code,
         min(nullif(trim(sector), '')) AS sector
  FROM listing_sectors GROUP BY ALL
),
counted AS (
  SELECT u.snapshot_id, s.sector, count(*) AS universe, count(t.code) AS targets,
         sum(u.market_cap)::BIGINT AS universe_cap
  FROM uni u LEFT JOIN sec s USING (snapshot_id, code) LEFT JOIN tops t USING (snapshot_id, code)
  GROUP BY u.snapshot_id, s.sector
)
SELECT *, universe / sum(universe) OVER w AS universe_share, targets / nullif(sum(targets) OVER w, 0) AS target_share
FROM counted WINDOW w AS (PARTITION BY snapshot_id)"""

DISTINCT_FILLS = """,
fills AS (
  SELECT DISTINCT ON (order_id, fill_no) * FROM execution_replies
)"""

REALIZED_GAINS = "WITH " + LINES + DISTINCT_FILLS + """,
sold AS (
  SELECT snapshot_id, account_id, code, sum(filled_qty)::BIGINT AS sold_qty,
         sum(filled_qty * fill_price)::BIGINT AS proceeds
  FROM fills WHERE side = '매도' GROUP BY ALL
),
held AS (
  SELECT snapshot_id, account_id, code, sum(qty) AS qty, sum(qty * avg_price) / nullif(sum(qty), 0) AS avg_cost
  FROM typed GROUP BY ALL
)
SELECT snapshot_id, account_id, code, sold_qty, proceeds, avg_cost, proceeds - sold_qty * avg_cost AS gain,
       sold_qty > coalesce(qty, 0) AS oversold
FROM sold LEFT JOIN held USING (snapshot_id, account_id, code)"""

TRADE_CAPACITY = PLANNED + """,
wanted AS (
  SELECT snapshot_id, code, sum(buy_qty + sell_qty)::BIGINT AS order_qty,
         sum((buy_qty + sell_qty) * price)::BIGINT AS order_value
  FROM plan WHERE buy_qty + sell_qty > 0 GROUP BY ALL
)
SELECT w.*, d.volume, CASE WHEN d.volume > 0 THEN order_qty / d.volume END AS volume_share,
       CASE WHEN d.volume > 0 THEN (order_qty * 10 + d.volume - 1) // d.volume END AS days
FROM wanted w LEFT JOIN dl d USING (snapshot_id, code)"""

ALLOCATE_SCARCE_VOLUME = PLANNED + """,
wanted AS (
  SELECT snapshot_id, account_id, code, CASE WHEN buy_qty > 0 THEN 'buy' ELSE 'sell' END AS side,
         buy_qty + sell_qty AS order_qty
  FROM plan WHERE buy_qty + sell_qty > 0
),
shares AS (
  SELECT w.*, sum(order_qty) OVER (PARTITION BY w.snapshot_id, w.code)::HUGEINT AS total,
         (greatest(coalesce(d.volume, 0), 0) // 10)::HUGEINT AS available
  FROM wanted w LEFT JOIN dl d USING (snapshot_id, code)
),
ranked_shares AS (
  SELECT *, available * order_qty // total AS whole,
         available - sum(available * order_qty // total) OVER (PARTITION BY snapshot_id, code) AS spare,
         row_number() OVER (PARTITION BY snapshot_id, code ORDER BY available * order_qty % total DESC, account_id) AS turn
  FROM shares
)
SELECT snapshot_id, account_id, code, side, order_qty,
       CASE WHEN total <= available THEN order_qty
            ELSE whole + CASE WHEN turn <= spare THEN 1 ELSE 0 END END::BIGINT AS allowed_qty
FROM ranked_shares"""

ORDER_FILL_REPORT = PLANNED + DISTINCT_FILLS + """,
wanted AS (
  SELECT snapshot_id, account_id, code, price, '매수' AS side, buy_qty AS planned FROM plan WHERE buy_qty > 0
  UNION ALL
  SELECT snapshot_id, account_id, code, price, '매도', sell_qty FROM plan WHERE sell_qty > 0
),
per_order AS (
  SELECT w.snapshot_id, w.account_id, w.planned, w.planned * w.price AS planned_value,
         coalesce(sum(f.filled_qty), 0) AS qty, coalesce(sum(f.filled_qty * f.fill_price), 0) AS filled_value,
         coalesce(sum(f.filled_qty * (f.fill_price - w.price) * CASE WHEN w.side = '매도' THEN -1 ELSE 1 END), 0)
           AS slippage, 0 AS unplanned
  FROM wanted w LEFT JOIN fills f USING (snapshot_id, account_id, code, side)
  GROUP BY w.snapshot_id, w.account_id, w.code, w.side, w.planned, w.price
  UNION ALL
  SELECT snapshot_id, account_id, NULL, 0, 0, 0, 0, 1
  FROM fills f ANTI JOIN wanted w USING (snapshot_id, account_id, code, side)
)
SELECT snapshot_id, account_id, count(planned) AS orders, count(*) FILTER (qty >= planned) AS filled,
       count(*) FILTER (qty > 0 AND qty < planned) AS partial, count(*) FILTER (qty = 0 AND planned > 0) AS unfilled,
       sum(planned_value)::BIGINT AS planned_value, sum(filled_value)::BIGINT AS filled_value,
       sum(slippage)::BIGINT AS slippage, sum(unplanned)::BIGINT AS unplanned_fills
FROM per_order GROUP BY snapshot_id, account_id"""

MIX_STEPS = RANKED + """,
scores AS (
  SELECT r.snapshot_id, r.code, r.price, m.mix,
         CASE WHEN m.mix LIKE '%per%' THEN a.rank_per ELSE 0 END + CASE WHEN m.mix LIKE '%pbr%' THEN b.rank_pbr ELSE 0 END
         + CASE WHEN m.mix LIKE '%pcr%' THEN c.rank_pcr ELSE 0 END
         + CASE WHEN m.mix LIKE '%psr%' THEN d.rank_psr ELSE 0 END AS score
  FROM ratios r LEFT JOIN r_per a USING (snapshot_id, code) LEFT JOIN r_pbr b USING (snapshot_id, code)
  LEFT JOIN r_pcr c USING (snapshot_id, code) LEFT JOIN r_psr d USING (snapshot_id, code),
  (VALUES ('per'), ('pbr'), ('pcr'), ('psr'), ('per+pbr'), ('per+pcr'), ('per+psr'), ('pbr+pcr'), ('pbr+psr'),
          ('pcr+psr'), ('per+pbr+pcr'), ('per+pbr+psr'), ('per+pcr+psr'), ('pbr+pcr+psr'),
          ('per+pbr+pcr+psr')) m(mix)
),
chosen AS (
  SELECT * FROM scores WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mix, snapshot_id ORDER BY score, code) <= 20
),
following AS (
  SELECT snapshot_id, lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_id
  FROM (SELECT DISTINCT snapshot_id FROM listings)
),
growth AS (
  SELECT c.mix, f.next_id AS snapshot_id, avg(coalesce(d.close_price / c.price, 1)) AS factor
  FROM chosen c JOIN following f USING (snapshot_id) LEFT JOIN dl d ON d.snapshot_id = f.next_id AND d.code = c.code
  WHERE f.next_id IS NOT NULL GROUP BY ALL
),
steps AS (
  SELECT s.mix, f.snapshot_id, CASE WHEN f.snapshot_id > s.start THEN coalesce(g.factor, 1) END AS factor
  FROM (SELECT mix, min(snapshot_id) AS start FROM chosen GROUP BY mix) s
  JOIN following f ON f.snapshot_id >= s.start LEFT JOIN growth g ON g.mix = s.mix AND g.snapshot_id = f.snapshot_id
)"""

FACTOR_MIX_BACKTEST = MIX_STEPS + """
SELECT mix, count(*) AS snapshots, coalesce(product(factor), 1) AS final_value, avg(factor - 1) AS mean_return,
       min(factor - 1) AS worst_return
FROM steps GROUP BY mix"""

WALK_FORWARD_BACKTEST = MIX_STEPS + """,
worths AS (
  SELECT m.mix, f.snapshot_id, coalesce(product(s.factor) OVER (PARTITION BY m.mix ORDER BY f.snapshot_id), 1) AS worth
  FROM (SELECT DISTINCT mix FROM scores) m JOIN following f ON true
  LEFT JOIN steps s ON s.mix = m.mix AND s.snapshot_id = f.snapshot_id
),
ahead AS (
  SELECT *, lead(worth) OVER (PARTITION BY mix ORDER BY snapshot_id) / nullif(worth, 0) AS growth,
         max(worth) OVER (PARTITION BY snapshot_id) AS best,
         max(worth) FILTER (mix = 'per+pbr+pcr+psr') OVER (PARTITION BY snapshot_id) AS fixed_value
  FROM worths WHERE snapshot_id >= (SELECT min(snapshot_id) FROM steps)
),
held_mix AS (
  SELECT * FROM ahead WHERE worth >= best * (1 - 1e-9)
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY length(mix) DESC, mix) = 1
)
SELECT snapshot_id, mix AS chosen, fixed_value, best AS hindsight_value,
       coalesce(product(growth) OVER (ORDER BY snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS value
FROM held_mix"""

PORTFOLIO_VALUE_AT_RISK = "WITH " + LINES + "," + DISTINCT_LISTING + """,
periods AS (
  SELECT snapshot_id AS later, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS earlier
  FROM (SELECT DISTINCT snapshot_id FROM listings) QUALIFY earlier IS NOT NULL
),
gains AS (
  SELECT h.snapshot_id, h.account_id, p.later, sum(h.held_qty * h.price * (b.close_price / a.close_price - 1)) AS gain
  FROM holdings h JOIN periods p ON p.later <= h.snapshot_id
  JOIN dl a ON a.snapshot_id = p.earlier AND a.code = h.code AND a.close_price > 0
  JOIN dl b ON b.snapshot_id = p.later AND b.code = h.code
  GROUP BY ALL
),
losses AS (
  SELECT h.*, p.later, 0 - coalesce(g.gain, 0) AS loss,
         row_number() OVER (PARTITION BY h.snapshot_id, h.account_id ORDER BY loss DESC) AS place,
         max(loss) OVER (PARTITION BY h.snapshot_id, h.account_id) AS worst,
         count(p.later) OVER (PARTITION BY h.snapshot_id, h.account_id) AS n
  FROM (SELECT snapshot_id, account_id, sum(held_qty * price)::BIGINT AS value FROM holdings GROUP BY ALL) h
  LEFT JOIN periods p ON p.later <= h.snapshot_id
  LEFT JOIN gains g ON g.snapshot_id = h.snapshot_id AND g.account_id = h.account_id AND g.later = p.later
)
SELECT snapshot_id, account_id, value, n AS scenarios,
       max(loss) FILTER (n > 0 AND place = n // 20 + 1) AS value_at_risk,
       avg(loss) FILTER (n > 0 AND place <= n // 20 + 1) AS expected_shortfall,
       max(loss) FILTER (n > 0) AS worst_loss,
       min(later) FILTER (loss >= worst - 1e-9 * value) AS worst_snapshot_id
FROM losses GROUP BY snapshot_id, account_id, value, n"""

STRATEGY_VS_MARKET = BACKTEST_EQUAL_WEIGHT.replace("SELECT snapshot_id, exp(", ", strategy AS (SELECT snapshot_id, exp(", 1) + """),
held AS (
  SELECT 'universe' AS portfolio, snapshot_id, code, price, 1 AS weight FROM uni WHERE price > 0
  UNION ALL
  SELECT 'market', snapshot_id, code, close_price, market_cap FROM dl WHERE market_cap > 0 AND close_price > 0
),
steps AS (
  SELECT s.snapshot_id,
         sum(h.weight * coalesce(d.close_price / h.price, 1)) FILTER (portfolio = 'universe')
           / sum(h.weight) FILTER (portfolio = 'universe') AS u,
         sum(h.weight * coalesce(d.close_price / h.price, 1)) FILTER (portfolio = 'market')
           / sum(h.weight) FILTER (portfolio = 'market') AS m
  FROM lsnaps s JOIN held h ON h.snapshot_id = s.prev_id
  LEFT JOIN dl d ON d.snapshot_id = s.snapshot_id AND d.code = h.code
  GROUP BY s.snapshot_id
),
valued AS (
  SELECT snapshot_id, value AS strategy,
         product(CASE WHEN period_return IS NULL THEN 1 ELSE coalesce(u, 1) END) OVER w AS universe,
         product(CASE WHEN period_return IS NULL THEN 1 ELSE coalesce(m, 1) END) OVER w AS market
  FROM strategy LEFT JOIN steps USING (snapshot_id) WINDOW w AS (ORDER BY snapshot_id)
)
SELECT *, strategy / lag(strategy) OVER w - universe / lag(universe) OVER w AS over_universe,
       strategy / lag(strategy) OVER w - market / lag(market) OVER w AS over_market
FROM valued WINDOW w AS (ORDER BY snapshot_id)"""


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB statement of its result."""
    return {
        "build_universe": BUILD_UNIVERSE,
        "walk_forward_backtest": WALK_FORWARD_BACKTEST,
        "screen_parameter_sweep": SCREEN_PARAMETER_SWEEP,
        "cheapest_small_caps": CHEAPEST_SMALL_CAPS,
        "factor_rank_correlation": FACTOR_RANK_CORRELATION,
        "eligible_listing": ELIGIBLE_LISTING,
        "universe_size": UNIVERSE_SIZE,
        "scan_snapshot": SCAN_SNAPSHOT,
        "latest_snapshot": LATEST_SNAPSHOT,
        "listing_quality_report": LISTING_QUALITY_REPORT,
        "universe_churn": UNIVERSE_CHURN,
        "universe_tenure": UNIVERSE_TENURE,
        "market_breakdown": MARKET_BREAKDOWN,
        "name_changes": NAME_CHANGES,
        "price_returns": PRICE_RETURNS,
        "load_balances": LOAD_BALANCES,
        "rejected_balance_replies": REJECTED_BALANCE_REPLIES,
        "superseded_replies": SUPERSEDED_REPLIES,
        "orphan_positions": ORPHAN_POSITIONS,
        "account_summaries": ACCOUNT_SUMMARIES,
        "account_flags": ACCOUNT_FLAGS,
        "position_reconciliation": POSITION_RECONCILIATION,
        "load_holdings": LOAD_HOLDINGS,
        "holdings_concentration": HOLDINGS_CONCENTRATION,
        "most_held_codes": MOST_HELD_CODES,
        "code_exposure": CODE_EXPOSURE,
        "unlisted_holdings": UNLISTED_HOLDINGS,
        "margin_lots": MARGIN_LOTS,
        "unrealized_gains": UNREALIZED_GAINS,
        "account_equity_changes": ACCOUNT_EQUITY_CHANGES,
        "holding_changes": HOLDING_CHANGES,
        "load_quotes": LOAD_QUOTES,
        "late_pages": LATE_PAGES,
        "classify_statement_pages": CLASSIFY_STATEMENT_PAGES,
        "per_share_figures": PER_SHARE_FIGURES,
        "collect_fundamentals": COLLECT_FUNDAMENTALS,
        "store_enriched_universe": STORE_ENRICHED_UNIVERSE,
        "incomplete_fundamentals": INCOMPLETE_FUNDAMENTALS,
        "figure_changes": FIGURE_CHANGES,
        "value_ratios": VALUE_RATIOS,
        "value_ratios_truncated": VALUE_RATIOS_TRUNCATED,
        "rank_stocks": RANK_STOCKS,
        "rank_stocks_truncated": RANK_STOCKS_TRUNCATED,
        "top_targets": TOP_TARGETS,
        "factor_ranks": FACTOR_RANKS,
        "page_status_summary": PAGE_STATUS_SUMMARY,
        "ranking_funnel": RANKING_FUNNEL,
        "targets_by_market": TARGETS_BY_MARKET,
        "target_turnover": TARGET_TURNOVER,
        "target_streaks": TARGET_STREAKS,
        "plan_rebalance_every_run": PLAN_REBALANCE_EVERY_RUN,
        "plan_rebalance": PLAN_REBALANCE,
        "exit_orders": EXIT_ORDERS,
        "order_totals_by_code": ORDER_TOTALS_BY_CODE,
        "plan_cash_use": PLAN_CASH_USE,
        "plan_summary_by_snapshot": PLAN_SUMMARY_BY_SNAPSHOT,
        "halted_targets": HALTED_TARGETS,
        "quote_vs_close_gap": QUOTE_VS_CLOSE_GAP,
        "plan_execution_check": PLAN_EXECUTION_CHECK,
        "forward_return_by_rank_bucket": FORWARD_RETURN_BY_RANK_BUCKET,
        "rank_return_correlation": RANK_RETURN_CORRELATION,
        "backtest_equal_weight": BACKTEST_EQUAL_WEIGHT,
        "page_refetch_changes": PAGE_REFETCH_CHANGES,
        "fundamentals_history": FUNDAMENTALS_HISTORY,
        "sector_breakdown": SECTOR_BREAKDOWN,
        "dividend_yield_factor": DIVIDEND_YIELD_FACTOR,
        "restatement_impact": RESTATEMENT_IMPACT,
        "allocate_scarce_volume": ALLOCATE_SCARCE_VOLUME,
        "realized_gains": REALIZED_GAINS,
        "trade_capacity": TRADE_CAPACITY,
        "order_fill_report": ORDER_FILL_REPORT,
        "factor_mix_backtest": FACTOR_MIX_BACKTEST,
        "strategy_vs_market": STRATEGY_VS_MARKET,
    }

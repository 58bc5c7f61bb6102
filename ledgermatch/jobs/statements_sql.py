"""Reference SQL (DuckDB dialect) for the statement and replay jobs."""

from ledgermatch.jobs.matching_sql import NORMALISED_VIEWS
from ledgermatch.jobs.runs_sql import WATERFALL_LEGS

_TAKEN = "SELECT {0}_row_id FROM match_ledger WHERE {0}_view_id = {1} AND {0}_row_id IS NOT NULL"

MONTH_END_STATEMENT = f"""
WITH {NORMALISED_VIEWS},
r AS (SELECT DISTINCT true AS pay, row_id, currency, txn_date, amount, row_id NOT IN ({_TAKEN.format('original', 301)}) AS open FROM s
      UNION ALL SELECT DISTINCT false, row_id, currency, txn_date, amount, row_id NOT IN ({_TAKEN.format('target', 302)}) FROM t),
p AS (SELECT * FROM r WHERE currency IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL),
m AS (SELECT CAST(last_day(make_date(2026, CAST(n AS INTEGER), 1)) AS DATE) AS month_end FROM range(1, 13) t(n)),
f AS (SELECT currency, month_end, coalesce(sum(amount) FILTER (pay), 0) AS book, coalesce(sum(amount) FILTER (NOT pay), 0) AS bank,
             coalesce(sum(amount) FILTER (pay AND open), 0) AS open_p, coalesce(sum(amount) FILTER (NOT pay AND open), 0) AS open_b,
             coalesce(sum(CASE WHEN pay THEN amount ELSE -amount END) FILTER (NOT open), 0) AS matched
      FROM (SELECT DISTINCT currency FROM p) c CROSS JOIN m LEFT JOIN p USING (currency) WHERE txn_date <= month_end GROUP BY ALL)
SELECT currency, month_end, CAST(coalesce(book, 0) AS DECIMAL(38,5)) AS book_balance, CAST(coalesce(bank, 0) AS DECIMAL(38,5)) AS bank_balance,
       CAST(coalesce(open_p, 0) AS DECIMAL(38,5)) AS open_payments, CAST(coalesce(open_b, 0) AS DECIMAL(38,5)) AS open_bank_lines,
       CAST(coalesce(matched, 0) AS DECIMAL(38,5)) AS matched_difference
FROM (SELECT DISTINCT currency FROM p) c CROSS JOIN m LEFT JOIN f USING (currency, month_end)
"""

INVOICE_STATUS = f"""
WITH {NORMALISED_VIEWS},
r AS (SELECT DISTINCT true AS pay, row_id, currency, amount, regexp_extract(memo, 'inv-([0-9]+)', 1) AS invoice FROM s
      UNION ALL SELECT DISTINCT false, row_id, currency, amount, regexp_extract(narrative, 'inv-([0-9]+)', 1) FROM t),
g AS (SELECT invoice, currency, count(*) FILTER (pay) AS payment_rows, count(*) FILTER (NOT pay) AS bank_rows,
             CAST(coalesce(sum(amount) FILTER (pay), 0) AS DECIMAL(38,5)) AS paid,
             CAST(coalesce(sum(amount) FILTER (NOT pay), 0) AS DECIMAL(38,5)) AS received,
             list(amount) FILTER (pay AND amount IS NOT NULL) AS amounts
      FROM r WHERE invoice <> '' GROUP BY invoice, currency)
SELECT invoice, currency, payment_rows, bank_rows, paid, received,
       CASE WHEN bank_rows = 0 THEN 'not_at_bank' WHEN payment_rows = 0 THEN 'not_in_books' WHEN paid = received THEN 'settled'
            WHEN len(list_filter(amounts, lambda a: a = paid - received)) > 1 THEN 'entered_twice' ELSE 'different' END AS status
FROM g
"""

REPLAYED_MATCHES = f"""
WITH legs AS (
  SELECT true AS old, CASE WHEN original_view_id = 301 THEN original_row_id END AS s, CASE WHEN target_view_id = 302 THEN target_row_id END AS t,
         recon_reference AS ref, reconciliation_rule_id AS rule FROM match_ledger
  UNION ALL SELECT false, original_row_id, target_row_id, CAST(recon_reference AS VARCHAR), reconciliation_rule_id FROM ({WATERFALL_LEGS})),
m AS (SELECT old, coalesce(list_sort(list(DISTINCT s) FILTER (s IS NOT NULL)), []) AS ss,
             coalesce(list_sort(list(DISTINCT t) FILTER (t IS NOT NULL)), []) AS ts, min(rule) AS rule
      FROM legs WHERE s IS NOT NULL OR t IS NOT NULL GROUP BY old, ref),
u AS (SELECT ss, ts, CAST(min(rule) FILTER (old) AS BIGINT) AS old_rule_id, CAST(min(rule) FILTER (NOT old) AS BIGINT) AS new_rule_id,
             bool_or(old) AS o, bool_or(NOT old) AS n FROM m GROUP BY ss, ts),
x AS (SELECT ss, ts, NOT o AS seek_old, 's' AS side, unnest(ss) AS id FROM u WHERE o <> n
      UNION ALL SELECT ss, ts, NOT o, 't', unnest(ts) FROM u WHERE o <> n),
have AS (SELECT DISTINCT old, 's' AS side, s AS id FROM legs WHERE s IS NOT NULL UNION SELECT DISTINCT old, 't', t FROM legs WHERE t IS NOT NULL),
moved AS (SELECT DISTINCT ss, ts FROM x JOIN have ON have.old = x.seek_old AND have.side = x.side AND have.id = x.id)
SELECT ss AS source_row_ids, ts AS target_row_ids, old_rule_id, new_rule_id,
       CASE WHEN o AND n THEN 'same' WHEN (ss, ts) IN (SELECT (ss, ts) FROM moved) THEN 'regrouped' WHEN o THEN 'lost' ELSE 'gained' END AS outcome
FROM u
"""

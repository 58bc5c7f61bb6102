"""Reference SQL (DuckDB dialect) for the ledger, audit, preparation and catalog jobs.

Views are named after the tables (``payments``, ``bank_lines``, ``match_ledger`` and the
catalog tables).  The as-of day is 2026-12-31.
"""

from ledgermatch.jobs.matching_sql import NORMALISED_VIEWS
from ledgermatch.rules import KNOWN_TYPES, OPERATOR_WORDS

# A reference read as a 64-bit integer; anything else is NULL.
_REF = "TRY_CAST(NULLIF(regexp_extract(recon_reference, '^\\s*([+-]?\\d+)\\s*$', 1), '') AS BIGINT)"

TAKEN_IDS = """
SELECT DISTINCT 'source' AS side, original_view_id AS view_id, original_row_id AS row_id
FROM match_ledger WHERE original_row_id IS NOT NULL
UNION
SELECT DISTINCT 'target', target_view_id, target_row_id FROM match_ledger WHERE target_row_id IS NOT NULL
"""

LEDGER_MAX_REFERENCE = f"SELECT CAST(coalesce(max({_REF}), 0) AS BIGINT) AS max_reference FROM match_ledger"

OPEN_PAYMENTS = """
SELECT * FROM payments p
WHERE NOT EXISTS (SELECT 1 FROM match_ledger l WHERE l.original_view_id = 301 AND l.original_row_id = p.row_id)
"""

OPEN_BANK_LINES = """
SELECT * FROM bank_lines b
WHERE NOT EXISTS (SELECT 1 FROM match_ledger l WHERE l.target_view_id = 302 AND l.target_row_id = b.row_id)
"""

LEDGER_TARGET_VIEW_ENTRIES = "SELECT * FROM match_ledger WHERE target_view_id = 302"

LEDGER_RULES = "SELECT DISTINCT reconciliation_rule_id FROM match_ledger WHERE reconciliation_rule_id IS NOT NULL"

LEDGER_RUN_TIMES = "SELECT DISTINCT reconciled_date FROM match_ledger WHERE reconciled_date IS NOT NULL"

RULE_801_MAX_TARGET_REFERENCE = (
    f"SELECT CAST(max({_REF}) AS BIGINT) AS max_reference FROM match_ledger "
    "WHERE reconciliation_rule_id = 801 AND target_row_id IS NOT NULL"
)

USER_RULE_SUMMARY = (
    f"SELECT reconciliation_rule_id, CAST(max({_REF}) AS BIGINT) AS max_reference, count(*) AS row_count "
    "FROM match_ledger WHERE reconciliation_user_id LIKE 'u%' GROUP BY reconciliation_rule_id"
)

USER_MATCHED_PAIRS = """
SELECT s.original_row_id AS source_row_id, t.target_row_id AS target_row_id, s.recon_reference
FROM match_ledger s JOIN match_ledger t ON s.recon_reference = t.recon_reference
WHERE s.original_row_id IS NOT NULL AND s.reconciliation_user_id LIKE 'u%' AND t.target_row_id IS NOT NULL
"""

DUPLICATE_LEGS = """
SELECT original_row_id, original_view_id, target_row_id, target_view_id, recon_reference, count(*) AS copies
FROM match_ledger GROUP BY ALL HAVING count(*) >= 2
"""

UNBALANCED_REFERENCES = """
SELECT recon_reference, count(original_row_id) AS source_legs, count(target_row_id) AS target_legs
FROM match_ledger GROUP BY recon_reference
HAVING (count(original_row_id) = 0) <> (count(target_row_id) = 0)
"""

ROWS_MATCHED_TWICE = """
WITH legs AS (
  SELECT 'source' AS side, original_view_id AS view_id, original_row_id AS row_id, recon_reference
  FROM match_ledger WHERE original_row_id IS NOT NULL
  UNION ALL
  SELECT 'target', target_view_id, target_row_id, recon_reference FROM match_ledger WHERE target_row_id IS NOT NULL)
SELECT side, view_id, row_id, count(DISTINCT recon_reference) AS "references"
FROM legs GROUP BY side, view_id, row_id HAVING count(DISTINCT recon_reference) >= 2
"""

_AMOUNT_TEXT = (
    "TRY_CAST(NULLIF(regexp_extract(amount, '^\\s*([+-]?(?:\\d+\\.?\\d{0,5}|\\.\\d{1,5}))\\s*$', 1), '') "
    "AS DECIMAL(38,5))"
)

REFERENCE_TOTALS = f"""
WITH pay AS (SELECT DISTINCT row_id, {_AMOUNT_TEXT} AS amount FROM payments),
bank AS (SELECT DISTINCT row_id, CAST(amt AS DECIMAL(38,5)) AS amount FROM bank_lines),
s AS (SELECT recon_reference, sum(pay.amount) AS total FROM
        (SELECT DISTINCT recon_reference, original_row_id FROM match_ledger
         WHERE tenant_id = 11 AND original_view_id = 301 AND original_row_id IS NOT NULL) l
        LEFT JOIN pay ON pay.row_id = l.original_row_id GROUP BY recon_reference),
t AS (SELECT recon_reference, sum(bank.amount) AS total FROM
        (SELECT DISTINCT recon_reference, target_row_id FROM match_ledger
         WHERE tenant_id = 11 AND target_view_id = 302 AND target_row_id IS NOT NULL) l
        LEFT JOIN bank ON bank.row_id = l.target_row_id GROUP BY recon_reference)
SELECT coalesce(s.recon_reference, t.recon_reference) AS recon_reference,
       CAST(s.total AS DECIMAL(38,5)) AS source_total, CAST(t.total AS DECIMAL(38,5)) AS target_total,
       CAST(s.total - t.total AS DECIMAL(38,5)) AS difference
FROM s FULL JOIN t ON s.recon_reference = t.recon_reference
"""

OPEN_ITEMS_PER_CURRENCY = f"""
SELECT CAST(301 AS BIGINT) AS view_id, lower(currency_code) AS currency, count(*) AS open_rows,
       CAST(sum({_AMOUNT_TEXT}) AS DECIMAL(38,5)) AS open_amount
FROM ({OPEN_PAYMENTS}) GROUP BY lower(currency_code)
UNION ALL
SELECT CAST(302 AS BIGINT), lower(ccy), count(*), CAST(sum(CAST(amt AS DECIMAL(38,5))) AS DECIMAL(38,5))
FROM ({OPEN_BANK_LINES}) GROUP BY lower(ccy)
"""

PAYMENT_RULE_COLUMNS = f"""
WITH {NORMALISED_VIEWS}
SELECT row_id, provider AS payer_name, currency AS currency_code, amount, txn_date AS value_date FROM s
"""

LOWER_PAYER_NAMES = "SELECT row_id, lower(payer_name) AS payer_name FROM payments"

BATCH_NUMBERS = """
SELECT row_id,
       CASE WHEN regexp_matches(batch_no, '^\\s*[+-]?\\d*(\\.\\d*)?\\s*$') AND regexp_matches(batch_no, '\\d')
            THEN TRY_CAST(regexp_extract(batch_no, '^\\s*([+-]?)', 1)
                          || CASE WHEN regexp_extract(batch_no, '^\\s*[+-]?(\\d*)', 1) = '' THEN '0'
                                  ELSE regexp_extract(batch_no, '^\\s*[+-]?(\\d*)', 1) END AS INTEGER)
       END AS batch_no
FROM payments
"""

FX_RATES = "SELECT row_id, CAST(fx_rate AS FLOAT) AS fx_rate FROM bank_lines"

PAYMENT_AMOUNTS = f"SELECT row_id, {_AMOUNT_TEXT} AS amount FROM payments"

TRANSACTION_DATES = f"""
WITH {NORMALISED_VIEWS}
SELECT 'source' AS side, row_id, txn_date FROM s UNION ALL SELECT 'target', row_id, txn_date FROM t
"""

EUR_PAYMENTS = "SELECT row_id FROM payments WHERE lower(currency_code) = 'eur'"

INVOICE_BANK_LINES = "SELECT row_id FROM bank_lines WHERE contains(lower(narrative), 'inv-')"

UNIQUE_PAYMENT_KEYS = f"""
WITH {NORMALISED_VIEWS}
SELECT min(row_id) AS row_id, provider, currency, txn_date, amount FROM s
WHERE provider IS NOT NULL AND currency IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL
GROUP BY provider, currency, txn_date, amount HAVING count(*) = 1
"""

REPEATED_BANK_KEYS = f"""
WITH {NORMALISED_VIEWS},
k AS (SELECT provider, currency, txn_date FROM t
      WHERE provider IS NOT NULL AND currency IS NOT NULL AND txn_date IS NOT NULL
      GROUP BY ALL HAVING count(*) >= 2)
SELECT t.row_id, t.provider, t.currency, t.txn_date, t.amount FROM t JOIN k USING (provider, currency, txn_date)
"""

BANK_GROUP_TOTALS = f"""
WITH {NORMALISED_VIEWS}
SELECT provider, currency, txn_date, CAST(sum(amount) AS DECIMAL(38,5)) AS total_amount, count(*) AS row_count,
       min(row_id) AS min_row_id
FROM t WHERE provider IS NOT NULL AND currency IS NOT NULL AND txn_date IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

HEAVIEST_KEYS = f"""
WITH {NORMALISED_VIEWS},
c AS (SELECT 'source' AS side, provider, currency, txn_date, count(*) AS row_count FROM s
      WHERE provider IS NOT NULL AND currency IS NOT NULL AND txn_date IS NOT NULL GROUP BY ALL
      UNION ALL
      SELECT 'target', provider, currency, txn_date, count(*) FROM t
      WHERE provider IS NOT NULL AND currency IS NOT NULL AND txn_date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY side ORDER BY row_count DESC, provider, currency, txn_date)
                     AS INTEGER) AS rank FROM c)
SELECT side, rank, provider, currency, txn_date, row_count FROM r WHERE rank <= 20
"""

INVALID_PAYMENT_VALUES = f"""
SELECT row_id, 'amount' AS column_name, amount AS raw_value FROM payments
WHERE amount IS NOT NULL AND {_AMOUNT_TEXT} IS NULL
UNION ALL
SELECT row_id, 'value_date', value_date FROM payments
WHERE value_date IS NOT NULL
  AND TRY_CAST(NULLIF(regexp_extract(value_date, '^(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})', 1), '') AS DATE) IS NULL
UNION ALL
SELECT p.row_id, 'batch_no', p.batch_no FROM payments p JOIN ({BATCH_NUMBERS}) b ON b.row_id = p.row_id
WHERE p.batch_no IS NOT NULL AND b.batch_no IS NULL
"""

# Effective on 2026-12-31: enabled, started, not ended.
_EFFECTIVE = (
    "coalesce(enabled_flag, false) AND start_date IS NOT NULL AND start_date <= DATE '2026-12-31' "
    "AND (end_date IS NULL OR DATE '2026-12-31' <= end_date)"
)

EFFECTIVE_CATALOG_ROWS = f"""
SELECT 'tenant_modules' AS table_name, tenant_id AS id FROM tenant_modules WHERE {_EFFECTIVE}
UNION ALL SELECT 'rule_groups', id FROM rule_groups WHERE {_EFFECTIVE}
UNION ALL SELECT 'match_rules', id FROM match_rules WHERE {_EFFECTIVE}
UNION ALL SELECT 'data_views', id FROM data_views WHERE {_EFFECTIVE}
"""

GROUP_TENANTS = """
SELECT rule_group_id, min(tenant_id) AS tenant_id, coalesce(min(tenant_id) <> 0, false) AS usable
FROM group_members GROUP BY rule_group_id
"""

ENTITLED_TENANTS = f"""
SELECT DISTINCT tenant_id FROM tenant_modules
WHERE {_EFFECTIVE} AND upper(modules) = 'RECON' AND contract_num IS NOT NULL AND contract_num <> 0
"""

GROUP_VALIDITY = f"""
SELECT id, CAST(sum(CASE WHEN {_EFFECTIVE} THEN 1 ELSE 0 END) AS BIGINT) AS effective_rows,
       id <> 0 AND sum(CASE WHEN {_EFFECTIVE} THEN 1 ELSE 0 END) = 1 AS valid
FROM rule_groups GROUP BY id
"""

ORDERED_GROUP_RULES = f"""
SELECT rule_group_id, rule_id, priority,
       CAST(row_number() OVER (PARTITION BY rule_group_id ORDER BY priority, rule_id) AS INTEGER) AS position
FROM (SELECT rule_group_id, rule_id, min(priority) AS priority FROM group_members
      WHERE coalesce(enabled_flag, false) AND rule_id IN (SELECT id FROM match_rules WHERE {_EFFECTIVE})
      GROUP BY rule_group_id, rule_id)
"""

RULE_VIEW_NAMES = f"""
WITH v AS (SELECT id, lower(data_view_name) AS name FROM data_views WHERE {_EFFECTIVE})
SELECT r.id AS rule_id, s.name AS source_view, t.name AS target_view
FROM match_rules r LEFT JOIN v s ON s.id = r.source_data_view_id LEFT JOIN v t ON t.id = r.target_data_view_id
WHERE {_EFFECTIVE.replace('enabled_flag', 'r.enabled_flag').replace('start_date', 'r.start_date').replace('end_date', 'r.end_date')}
"""

_KIND = (
    "CASE WHEN coalesce(trim(operator), '') <> '' OR coalesce(trim(s_tolerance_type), '') <> '' "
    "OR coalesce(trim(t_tolerance_type), '') <> '' THEN 'compare' ELSE 'filter' END"
)

RULE_CONDITIONS = f"""
SELECT rule_id, id AS condition_id,
       CAST(row_number() OVER (PARTITION BY rule_id ORDER BY id) AS INTEGER) AS position,
       {_KIND} AS kind,
       CASE WHEN {_KIND} = 'compare' AND upper(trim(operator)) <> '' THEN upper(trim(operator)) END AS operator,
       coalesce(s_many, false) AS s_many, coalesce(t_many, false) AS t_many
FROM rule_conditions WHERE rule_id IN (SELECT id FROM match_rules WHERE {_EFFECTIVE})
"""

_TYPE = "CASE WHEN col_data_type IS NULL THEN 'VARCHAR' ELSE upper(trim(col_data_type)) END"

TEMPLATE_COLUMNS = f"""
SELECT c.id AS column_id, l.column_alias AS column_name, {_TYPE} AS data_type,
       CASE {_TYPE} WHEN 'DATE' THEN l.date_format WHEN 'TIME' THEN l.time_format
                    WHEN 'DECIMAL' THEN l.amount_format END AS format
FROM view_columns c LEFT JOIN template_lines l ON l.id = TRY_CAST(trim(c.ref_dv_column) AS BIGINT)
WHERE lower(trim(c.ref_dv_type)) = 'file template'
"""

DERIVED_COLUMNS = f"""
SELECT id AS column_id, column_name, {_TYPE} AS data_type,
       CASE {_TYPE} WHEN 'DATE' THEN 'yyyy-MM-dd' WHEN 'DECIMAL' THEN '' END AS format
FROM view_columns WHERE lower(trim(ref_dv_type)) = 'data view'
"""

PAYMENTS_VIEW_ROWS = "SELECT * FROM payments"

REPEATED_ROW_IDS = """
SELECT 'payments' AS table_name, row_id, count(*) AS copies,
       count(DISTINCT (row_id, payer_name, currency_code, amount, value_date, memo, batch_no, loaded_at)) = 1 AS identical
FROM payments GROUP BY row_id HAVING count(*) >= 2
UNION ALL
SELECT 'bank_lines', row_id, count(*),
       count(DISTINCT (row_id, counterparty, ccy, amt, booking_date, narrative, end_to_end_ref, fx_rate, loaded_at)) = 1
FROM bank_lines GROUP BY row_id HAVING count(*) >= 2
"""

OPEN_VIEWS = NORMALISED_VIEWS.replace("FROM payments)", f"FROM ({OPEN_PAYMENTS}))").replace(
    "FROM bank_lines)", f"FROM ({OPEN_BANK_LINES}))"
)

OPEN_PAIR_PREVIEW = f"""
WITH {OPEN_VIEWS},
s1 AS (SELECT provider, currency, amount, min(row_id) AS id FROM s
       WHERE provider IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL
       GROUP BY ALL HAVING count(*) = 1),
t1 AS (SELECT provider, currency, amount, min(row_id) AS id FROM t
       WHERE provider IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL
       GROUP BY ALL HAVING count(*) = 1)
SELECT s1.id AS source_row_id, t1.id AS target_row_id, s1.provider AS s_provider, s1.currency AS s_currency,
       s1.amount AS s_amount, t1.provider AS t_provider, t1.currency AS t_currency, t1.amount AS t_amount
FROM s1 JOIN t1 ON s1.provider = t1.provider AND s1.currency = t1.currency AND s1.amount = t1.amount
"""

_KEY4_PRESENT = "provider IS NOT NULL AND currency IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL"

NUMBERED_EXACT_PAIRS = f"""
WITH {NORMALISED_VIEWS},
s1 AS (SELECT provider, currency, txn_date, amount, min(row_id) AS id FROM s WHERE {_KEY4_PRESENT}
       GROUP BY ALL HAVING count(*) = 1),
t1 AS (SELECT provider, currency, txn_date, amount, min(row_id) AS id FROM t WHERE {_KEY4_PRESENT}
       GROUP BY ALL HAVING count(*) = 1)
SELECT s1.id AS source_row_id, t1.id AS target_row_id,
       CAST(row_number() OVER (ORDER BY s1.id, t1.id) + ({LEDGER_MAX_REFERENCE}) AS BIGINT) AS recon_reference
FROM s1 JOIN t1 USING (provider, currency, txn_date, amount)
"""

EXACT_RULE_STAGES = f"""
WITH {NORMALISED_VIEWS},
so AS (SELECT * FROM s WHERE row_id NOT IN
       (SELECT original_row_id FROM match_ledger WHERE original_view_id = 301 AND original_row_id IS NOT NULL)),
tt AS (SELECT * FROM t WHERE row_id NOT IN
       (SELECT target_row_id FROM match_ledger WHERE target_view_id = 302 AND target_row_id IS NOT NULL)),
s1 AS (SELECT provider, currency, txn_date, amount, min(row_id) AS id FROM so WHERE {_KEY4_PRESENT}
       GROUP BY ALL HAVING count(*) = 1),
t1 AS (SELECT provider, currency, txn_date, amount, min(row_id) AS id FROM tt WHERE {_KEY4_PRESENT}
       GROUP BY ALL HAVING count(*) = 1),
m AS (SELECT s1.id AS sid, t1.id AS tid FROM s1 JOIN t1 USING (provider, currency, txn_date, amount))
SELECT 'source' AS side, 'read' AS stage, count(*) AS row_count FROM s
UNION ALL SELECT 'source', 'excluded', (SELECT count(*) FROM s) - (SELECT count(*) FROM so)
UNION ALL SELECT 'source', 'open', count(*) FROM so
UNION ALL SELECT 'source', 'filtered', count(*) FROM so
UNION ALL SELECT 'source', 'candidates', count(*) FROM s1
UNION ALL SELECT 'source', 'matched', count(DISTINCT sid) FROM m
UNION ALL SELECT 'target', 'read', count(*) FROM t
UNION ALL SELECT 'target', 'excluded', (SELECT count(*) FROM t) - (SELECT count(*) FROM tt)
UNION ALL SELECT 'target', 'open', count(*) FROM tt
UNION ALL SELECT 'target', 'filtered', count(*) FROM tt
UNION ALL SELECT 'target', 'candidates', count(*) FROM t1
UNION ALL SELECT 'target', 'matched', count(DISTINCT tid) FROM m
"""

RULE_YIELD = f"""
WITH pay AS (SELECT DISTINCT row_id, {_AMOUNT_TEXT} AS amount FROM payments),
bank AS (SELECT DISTINCT row_id, CAST(amt AS DECIMAL(38,5)) AS amount FROM bank_lines),
l AS (SELECT * FROM match_ledger WHERE tenant_id = 11),
m AS (SELECT reconciliation_rule_id, count(DISTINCT recon_reference) AS matches FROM l
      WHERE original_view_id = 301 OR target_view_id = 302 GROUP BY 1),
s AS (SELECT reconciliation_rule_id, count(*) AS legs, sum(pay.amount) AS amount FROM
        (SELECT DISTINCT reconciliation_rule_id, recon_reference, original_row_id FROM l
         WHERE original_view_id = 301 AND original_row_id IS NOT NULL) x
        LEFT JOIN pay ON pay.row_id = x.original_row_id GROUP BY 1),
t AS (SELECT reconciliation_rule_id, count(*) AS legs, sum(bank.amount) AS amount FROM
        (SELECT DISTINCT reconciliation_rule_id, recon_reference, target_row_id FROM l
         WHERE target_view_id = 302 AND target_row_id IS NOT NULL) x
        LEFT JOIN bank ON bank.row_id = x.target_row_id GROUP BY 1)
SELECT m.reconciliation_rule_id, m.matches, coalesce(s.legs, 0) AS source_legs, coalesce(t.legs, 0) AS target_legs,
       CAST(s.amount AS DECIMAL(38,5)) AS source_amount, CAST(t.amount AS DECIMAL(38,5)) AS target_amount
FROM m LEFT JOIN s USING (reconciliation_rule_id) LEFT JOIN t USING (reconciliation_rule_id)
"""

_AGE = """CASE WHEN d IS NULL THEN 'undated' WHEN DATE '2026-12-31' - d < 0 THEN 'future'
     WHEN DATE '2026-12-31' - d <= 7 THEN '0-7' WHEN DATE '2026-12-31' - d <= 30 THEN '8-30'
     WHEN DATE '2026-12-31' - d <= 90 THEN '31-90' ELSE 'over 90' END"""

OPEN_ITEMS_BY_AGE = f"""
WITH p AS (SELECT TRY_CAST(NULLIF(regexp_extract(value_date, '^(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})', 1), '') AS DATE) AS d,
                  {_AMOUNT_TEXT} AS a FROM ({OPEN_PAYMENTS})),
b AS (SELECT CAST(timezone('UTC', booking_date) AS DATE) AS d, CAST(amt AS DECIMAL(38,5)) AS a FROM ({OPEN_BANK_LINES}))
SELECT CAST(301 AS BIGINT) AS view_id, {_AGE} AS age_band, count(*) AS open_rows,
       CAST(sum(a) AS DECIMAL(38,5)) AS open_amount FROM p GROUP BY 2
UNION ALL
SELECT CAST(302 AS BIGINT), {_AGE}, count(*), CAST(sum(a) AS DECIMAL(38,5)) FROM b GROUP BY 2
"""

LEDGER_WITHOUT_TRIAL_USER = (
    "SELECT * FROM match_ledger WHERE NOT coalesce(reconciliation_user_id LIKE 'trial-%', false)"
)

LEDGER_WITHOUT_JOB = (
    "SELECT * FROM match_ledger WHERE NOT coalesce(recon_job_reference = 'job-20260930-03', false)"
)

_LEG = "original_row_id, original_view_id, target_row_id, target_view_id, recon_reference"

REPAIRED_LEDGER = f"""
WITH f AS (SELECT * FROM match_ledger QUALIFY row_number() OVER (PARTITION BY {_LEG} ORDER BY id) = 1)
SELECT * FROM f QUALIFY count(original_row_id) OVER (PARTITION BY recon_reference) > 0
                    AND count(target_row_id) OVER (PARTITION BY recon_reference) > 0
"""

# Every condition with its kind and with the columns that its ids name.
_CONDITIONS = f"""
cols AS (SELECT column_id, column_name, data_type FROM ({TEMPLATE_COLUMNS})
         UNION ALL SELECT column_id, column_name, data_type FROM ({DERIVED_COLUMNS})),
c AS (SELECT r.*, {_KIND} = 'compare' AS compares, s.column_name AS s_name, s.data_type AS s_type,
             t.column_name AS t_name, t.data_type AS t_type
      FROM rule_conditions r LEFT JOIN cols s ON s.column_id = r.s_column_id LEFT JOIN cols t ON t.column_id = r.t_column_id)
"""

_WORDS = ", ".join(f"'{w}'" for w in sorted(OPERATOR_WORDS))
_TYPES = ", ".join(f"'{t}'" for t in KNOWN_TYPES)

_MEMBER_PROBLEMS = f"""
m AS (SELECT o.rule_group_id, o.rule_id, upper(trim(r.rule_type)) AS kind, r.source_data_view_id AS s, r.target_data_view_id AS t
      FROM ({ORDERED_GROUP_RULES}) o JOIN match_rules r ON r.id = o.rule_id),
live AS (SELECT id FROM data_views WHERE {_EFFECTIVE}),
measured AS (SELECT *, rule_id IN (SELECT rule_id FROM c WHERE s_many) AS s_many,
                    rule_id IN (SELECT rule_id FROM c WHERE t_many) AS t_many,
                    kind IN ('MANY_TO_ONE', 'MANY_TO_MANY') AS s_side, kind IN ('ONE_TO_MANY', 'MANY_TO_MANY') AS t_side,
                    kind IN ('ONE_TO_ONE', 'ONE_TO_MANY', 'MANY_TO_ONE', 'MANY_TO_MANY') AS known FROM m),
problems AS (
  SELECT rule_group_id, rule_id, 'unknown_type' AS problem FROM m WHERE rule_id IN
    (SELECT rule_id FROM c WHERE s_column_id IS NOT NULL AND coalesce(s_type, 'VARCHAR') NOT IN ({_TYPES})
     OR t_column_id IS NOT NULL AND coalesce(t_type, 'VARCHAR') NOT IN ({_TYPES}))
  UNION ALL SELECT rule_group_id, rule_id, 'unknown_operator' FROM m WHERE rule_id IN
    (SELECT rule_id FROM c WHERE compares AND trim(operator) <> '' AND upper(trim(operator)) NOT IN ({_WORDS}))
  UNION ALL SELECT rule_group_id, rule_id, 'no_key' FROM m WHERE rule_id NOT IN (SELECT rule_id FROM c WHERE compares)
  UNION ALL SELECT rule_group_id, rule_id, 'missing_measure' FROM measured WHERE s_side AND NOT s_many OR t_side AND NOT t_many
  UNION ALL SELECT rule_group_id, rule_id, 'measure_on_one_side' FROM measured
            WHERE known AND (NOT s_side AND s_many OR NOT t_side AND t_many)
  UNION ALL SELECT rule_group_id, rule_id, 'inactive_view' FROM m WHERE s NOT IN (FROM live) OR t NOT IN (FROM live)
  UNION ALL SELECT rule_group_id, rule_id, 'bad_rule_type' FROM measured WHERE NOT known)
"""

RULE_PROBLEMS = f"WITH {_CONDITIONS}, {_MEMBER_PROBLEMS} SELECT * FROM problems"

GROUP_REFUSALS = f"""
WITH {_CONDITIONS}, {_MEMBER_PROBLEMS},
g AS (SELECT id FROM rule_groups UNION SELECT rule_group_id FROM group_members),
usable AS (SELECT rule_group_id AS id, tenant_id FROM ({GROUP_TENANTS}) WHERE usable)
SELECT id AS rule_group_id, CAST(NULL AS BIGINT) AS rule_id, 'no_tenant' AS reason FROM g WHERE id NOT IN (SELECT id FROM usable)
UNION SELECT id, NULL, 'tenant_not_entitled' FROM usable WHERE tenant_id NOT IN ({ENTITLED_TENANTS})
UNION SELECT id, NULL, 'invalid_group' FROM g WHERE id NOT IN (SELECT id FROM ({GROUP_VALIDITY}) WHERE valid)
UNION SELECT rule_group_id, rule_id, problem FROM problems
UNION SELECT rule_group_id, rule_id, 'several_measures' FROM m WHERE rule_id IN
  (SELECT rule_id FROM c GROUP BY rule_id HAVING count(DISTINCT s_column_id) FILTER (s_many) > 1
                                              OR count(DISTINCT t_column_id) FILTER (t_many) > 1)
UNION SELECT rule_group_id, rule_id, 'unresolved_column' FROM m WHERE rule_id IN
  (SELECT rule_id FROM c WHERE (compares OR s_operator IS NOT NULL) AND s_name IS NULL
                            OR (compares OR t_operator IS NOT NULL) AND t_name IS NULL)
UNION SELECT rule_group_id, rule_id, 'null_filter_value' FROM m WHERE rule_id IN
  (SELECT rule_id FROM c WHERE NOT compares AND (s_operator IS NOT NULL AND s_value IS NULL OR t_operator IS NOT NULL AND t_value IS NULL))
"""

# Group 7001's conditions in run order.
GROUP_CONDITIONS = f"""
WITH {_CONDITIONS}
SELECT o.position AS rule_position, o.rule_id, upper(trim(r.rule_type)) AS rule_type, k.position, k.condition_id, k.kind, k.operator,
       c.s_name AS s_column, c.s_type, c.t_name AS t_column, c.t_type
FROM ({ORDERED_GROUP_RULES}) o JOIN match_rules r ON r.id = o.rule_id JOIN ({RULE_CONDITIONS}) k ON k.rule_id = o.rule_id
JOIN c ON c.id = k.condition_id WHERE o.rule_group_id = 7001
"""

STORED_LEDGER = "SELECT * FROM match_ledger"

"""Reference SQL (DuckDB dialect) for the jobs on open items, by brute force over all pairs of a key."""

from ledgermatch.jobs.matching_sql import NORMALISED_VIEWS
from ledgermatch.jobs.reports_sql import OPEN_VIEWS

_PARTY = "provider, currency"
_DAY = f"{_PARTY}, txn_date"
_VALUES = f"{_DAY}, amount"


def _present(keys: str, row: str = "") -> str:
    return " AND ".join(f"{row}{k.strip()} IS NOT NULL" for k in keys.split(","))


SPLIT_PAYMENTS = f"""
WITH {OPEN_VIEWS},
p AS (SELECT DISTINCT row_id, {_VALUES} FROM s WHERE {_present(_VALUES)}),
b AS (SELECT DISTINCT row_id, {_VALUES} FROM t WHERE {_present(_VALUES)}),
two AS (SELECT x.provider, x.currency, x.txn_date, [x.row_id, y.row_id] AS members, y.row_id AS last_id,
               x.amount + y.amount AS total
        FROM p x JOIN p y USING ({_DAY}) WHERE x.row_id < y.row_id),
sets AS (
  SELECT b.row_id AS line, members FROM b JOIN two USING ({_DAY}) WHERE total = b.amount
  UNION ALL
  SELECT b.row_id, list_append(members, z.row_id) FROM b JOIN two USING ({_DAY}) JOIN p z USING ({_DAY})
  WHERE z.row_id > last_id AND total + z.amount = b.amount),
uses AS (SELECT line, unnest(members) AS member FROM sets),
spoilt AS (SELECT line FROM sets GROUP BY line HAVING count(*) > 1
           UNION SELECT line FROM uses WHERE member IN (SELECT member FROM uses GROUP BY member HAVING count(*) > 1))
SELECT member AS source_row_id, line AS target_row_id FROM uses WHERE line NOT IN (SELECT line FROM spoilt)
"""

NEAREST_LINES = f"""
WITH {OPEN_VIEWS},
p AS (SELECT DISTINCT row_id, {_VALUES} FROM s WHERE {_present(_PARTY + ', amount')}),
b AS (SELECT DISTINCT row_id, {_VALUES} FROM t WHERE {_present(_PARTY + ', amount')}),
r AS (SELECT p.row_id AS source_row_id, b.row_id AS target_row_id,
             CAST(b.amount - p.amount AS DECIMAL(38,5)) AS amount_difference,
             CAST(b.txn_date - p.txn_date AS INTEGER) AS days_apart
      FROM p JOIN b USING ({_PARTY})),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY source_row_id ORDER BY abs(amount_difference),
                     abs(days_apart) NULLS LAST, target_row_id) AS INTEGER) AS rank FROM r)
SELECT source_row_id, rank, target_row_id, amount_difference, days_apart FROM n WHERE rank <= 3
"""


def _reasons(own: str, other: str, view_id: int) -> str:
    def there(keys: str) -> str:
        return f"({keys}) IN (SELECT ({keys}) FROM {other} WHERE {_present(keys)})"

    return f"""
SELECT DISTINCT CAST({view_id} AS BIGINT) AS view_id, row_id, CASE
  WHEN NOT ({_present(_VALUES)}) THEN 'missing_value'
  WHEN ({_VALUES}) IN (SELECT ({_VALUES}) FROM {own} GROUP BY {_VALUES} HAVING count(*) > 1) THEN 'repeated'
  WHEN ({_VALUES}) IN (SELECT ({_VALUES}) FROM {other} GROUP BY {_VALUES} HAVING count(*) = 1) THEN 'matchable'
  WHEN {there(_VALUES)} THEN 'repeated_there'
  WHEN {there('provider, currency, amount')} THEN 'other_date'
  WHEN {there('currency, txn_date, amount')} THEN 'other_provider'
  WHEN {there(_DAY)} THEN 'other_amount'
  ELSE 'no_counterpart' END AS reason
FROM {own}"""


OPEN_REASONS = f"WITH {OPEN_VIEWS} {_reasons('s', 't', 301)} UNION ALL {_reasons('t', 's', 302)}"

_RENAMED_OPEN = OPEN_VIEWS.replace("\ns AS", "\nopen_s AS").replace("\nt AS", "\nopen_t AS")

LEARNED_NAME_PAIRS = f"""
WITH {NORMALISED_VIEWS}, {_RENAMED_OPEN},
s1 AS (SELECT currency, txn_date, amount, min(provider) AS payer FROM s
       WHERE {_present('currency, txn_date, amount')} GROUP BY ALL HAVING count(*) = 1),
t1 AS (SELECT currency, txn_date, amount, min(provider) AS bank_name FROM t
       WHERE {_present('currency, txn_date, amount')} GROUP BY ALL HAVING count(*) = 1),
evidence AS (SELECT bank_name, payer, count(*) AS pairs FROM s1 JOIN t1 USING (currency, txn_date, amount)
             WHERE bank_name IS NOT NULL AND payer IS NOT NULL GROUP BY ALL HAVING count(*) >= 2),
learned AS (SELECT bank_name, payer FROM evidence
            QUALIFY row_number() OVER (PARTITION BY bank_name ORDER BY pairs DESC, payer) = 1),
named AS (SELECT o.row_id, coalesce(l.payer, o.provider) AS provider, o.currency, o.txn_date, o.amount, o.provider AS bank_name
          FROM open_t o LEFT JOIN learned l ON l.bank_name = o.provider),
a AS (SELECT {_VALUES}, min(row_id) AS id FROM open_s WHERE {_present(_VALUES)} GROUP BY {_VALUES} HAVING count(*) = 1),
b AS (SELECT {_VALUES}, min(row_id) AS id, min(bank_name) AS bank_name FROM named
      WHERE {_present(_VALUES)} GROUP BY {_VALUES} HAVING count(*) = 1)
SELECT a.id AS source_row_id, b.id AS target_row_id, provider, bank_name FROM a JOIN b USING ({_VALUES})
"""

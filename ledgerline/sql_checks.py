"""Plain SQL statements of what the jobs return, for checking them.

Each constant is a standalone DuckDB query over the input tables registered as
views under their own names (``ledger_raw``, ``ledger_files``,
``category_master``, ``report_requests``).  They restate the rules directly,
row at a time and with global windows, which is fine for small test data and
independent of how the Spark jobs are planned.  Tests compare every job with
its statement.
"""

from __future__ import annotations

# Unicode white space at either end of a value (RE2 syntax).
_WS = r"[\s\x{0b}\x{85}\p{Z}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _amount(x: str) -> str:
    cut = f"regexp_extract({x}, '^([+-]?[0-9]+(\\.[0-9]{{1,3}})?)', 1)"
    return f"CAST(TRY_CAST({cut} AS DECIMAL(38,3)) AS DECIMAL(38,2))"


# Distinct lines with their three checks.
_CHECKED = f"""
lines AS (SELECT DISTINCT * FROM ledger_raw),
checked AS (
  SELECT *,
    (date IS NULL OR NOT regexp_full_match(date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
       OR TRY_CAST(date AS DATE) IS NULL) AS date_bad,
    (amount IS NOT NULL AND (NOT regexp_full_match(amount, '[+-]?[0-9]+(\\.[0-9]+)?')
       OR {_amount('amount')} IS NULL OR abs({_amount('amount')}) >= 10000000000)) AS amount_bad,
    (type IS NULL OR lower({_trim('type')}) NOT IN ('credit', 'debit')) AS type_bad
  FROM lines
)"""

_ACCEPTANCE = f"""
{_CHECKED},
heads AS (
  SELECT src_file, received_at,
    list_sort(list_filter(['amount', 'category', 'date', 'description', 'type'],
      lambda r: NOT list_contains(list_transform(string_split(header, ','), lambda x: lower({_trim('x')})), r))) AS missing_columns
  FROM ledger_files
),
stats AS (
  SELECT src_file, count(*) AS lines,
    count(*) FILTER (WHERE date_bad OR amount_bad OR type_bad) AS bad_lines
  FROM checked GROUP BY src_file
),
acceptance AS (
  SELECT h.src_file, h.received_at, coalesce(s.lines, 0) AS lines, coalesce(s.bad_lines, 0) AS bad_lines,
    h.missing_columns, (len(h.missing_columns) = 0 AND coalesce(s.bad_lines, 0) = 0) AS accepted
  FROM heads h LEFT JOIN stats s USING (src_file)
)"""

_SOUND = f"""SELECT c.src_file, c.src_line, CAST(c.date AS DATE) AS date,
    {_trim('c.description')} AS description,
    CASE WHEN coalesce({_trim('c.category')}, '') = '' THEN 'Unknown' ELSE {_trim('c.category')} END AS category,
    TRY_CAST({_amount("c.amount")} AS DECIMAL(12,2)) AS amount,
    lower({_trim('c.type')}) AS type,
    a.received_at
  FROM checked c JOIN acceptance a ON a.src_file = c.src_file"""

_CLEAN = f"""
{_ACCEPTANCE},
clean AS ({_SOUND} AND a.accepted)"""

# Checked lines and file verdicts; clean values of every line without a fault, whatever its file's verdict.
CHECKED_LINES = _ACCEPTANCE
SOUND_LINES = f"{_SOUND} AND NOT (c.date_bad OR c.amount_bad OR c.type_bad)"

_STAR = f"""
{_CLEAN},
dim_category AS (
  SELECT CAST(row_number() OVER (ORDER BY n.category_name) AS INTEGER) AS category_id,
    n.category_name, coalesce(m.category_type, 'expense') AS category_type
  FROM (SELECT DISTINCT category AS category_name FROM clean) n
  LEFT JOIN category_master m USING (category_name)
),
dim_date AS (
  SELECT DISTINCT date AS date_id, year(date) AS year, month(date) AS month,
    strftime(date, '%B') AS month_name, quarter(date) AS quarter, day(date) AS day,
    strftime(date, '%A') AS weekday
  FROM clean
),
fact AS (
  SELECT row_number() OVER (ORDER BY c.received_at, c.src_file, c.src_line) AS transaction_id,
    c.date AS date_id, d.category_id, c.description, abs(c.amount) AS amount, c.type AS transaction_type
  FROM clean c JOIN dim_category d ON d.category_name = c.category
),
named AS (
  SELECT f.transaction_id, f.date_id, d.category_name, d.category_type, f.description, f.amount, f.transaction_type
  FROM fact f JOIN dim_category d USING (category_id)
)"""


def _rupee(x: str) -> str:
    return f"CASE WHEN {x} IS NOT NULL THEN '₹' || format('{{:,.0f}}', CAST({x} AS DOUBLE)) END"


_INCOME = "sum(CASE WHEN transaction_type = 'credit' THEN amount ELSE 0 END)"
_EXPENSES = "sum(CASE WHEN transaction_type = 'debit' THEN amount ELSE 0 END)"

HEADER_CHECK_SQL = f"""
WITH h AS (
  SELECT src_file, list_transform(string_split(header, ','), lambda x: lower({_trim('x')})) AS columns FROM ledger_files
)
SELECT src_file, columns,
  list_sort(list_filter(['amount', 'category', 'date', 'description', 'type'], lambda r: NOT list_contains(columns, r))) AS missing,
  list_filter(columns, lambda x: NOT list_contains(['amount', 'category', 'date', 'description', 'type'], x)) AS extra,
  len(list_filter(['amount', 'category', 'date', 'description', 'type'], lambda r: NOT list_contains(columns, r))) = 0 AS ok
FROM h"""

FILE_ACCEPTANCE_SQL = f"""WITH {_ACCEPTANCE}
SELECT src_file, lines, bad_lines, missing_columns, accepted FROM acceptance"""

LEDGER_EXTRACT_SQL = f"""WITH {_CLEAN}
SELECT src_file, src_line, date, description, category, amount, type FROM clean"""

ROW_VIOLATIONS_SQL = f"""WITH {_CHECKED}
SELECT src_file, src_line, 'date' AS field, date AS value FROM checked WHERE date_bad
UNION ALL SELECT src_file, src_line, 'amount', amount FROM checked WHERE amount_bad
UNION ALL SELECT src_file, src_line, 'type', type FROM checked WHERE type_bad"""

INVALID_TYPES_SQL = f"""WITH {_CHECKED}
SELECT src_file, src_line, date, description, type FROM checked WHERE type_bad"""

REJECTED_LINES_SQL = f"""WITH {_ACCEPTANCE}
SELECT c.src_file, c.src_line, c.date, c.description, c.category, c.amount, c.type,
  list_filter([CASE WHEN amount_bad THEN 'amount' END, CASE WHEN date_bad THEN 'date' END,
               CASE WHEN type_bad THEN 'type' END], lambda x: x IS NOT NULL) AS faults,
  a.missing_columns
FROM checked c JOIN acceptance a ON a.src_file = c.src_file AND NOT a.accepted"""

NULL_PROFILE_SQL = f"""WITH {_ACCEPTANCE},
acc AS (SELECT c.* FROM checked c JOIN acceptance a ON a.src_file = c.src_file AND a.accepted),
p AS (
  SELECT 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS null_count FROM acc
  UNION ALL SELECT 'description', count(*) FILTER (WHERE description IS NULL) FROM acc
  UNION ALL SELECT 'category', count(*) FILTER (WHERE category IS NULL) FROM acc
  UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL) FROM acc
  UNION ALL SELECT 'type', count(*) FILTER (WHERE type IS NULL) FROM acc
  UNION ALL SELECT 'note', count(*) FILTER (WHERE note IS NULL) FROM acc
)
SELECT column_name, null_count FROM p WHERE null_count > 0"""

TYPE_COUNTS_SQL = f"""WITH {_CLEAN}
SELECT type, count(*) AS row_count FROM clean GROUP BY type"""

REPEATED_LINES_SQL = """
SELECT src_file, src_line, count(*) AS copies FROM ledger_raw GROUP BY src_file, src_line HAVING count(*) > 1"""

REPEATED_ENTRIES_SQL = f"""WITH {_CLEAN}
SELECT src_file, min(src_line) AS first_line, date, description, category, amount, type, count(*) AS lines
FROM clean GROUP BY src_file, date, description, category, amount, type HAVING count(*) >= 2"""

MONTH_ARRIVALS_SQL = f"""WITH {_CLEAN}
SELECT strftime(date, '%Y-%m') AS ym, count(*) AS row_count, count(DISTINCT src_file) AS files,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM clean GROUP BY 1 ORDER BY 1"""

CATEGORY_CLASSIFICATION_SQL = f"""WITH {_STAR}
SELECT category_name, category_type FROM dim_category"""

DIM_CATEGORY_SQL = f"""WITH {_STAR}
SELECT category_id, category_name, category_type FROM dim_category"""

DIM_DATE_SQL = f"""WITH {_STAR}
SELECT * FROM dim_date"""

TRANSACTION_IDS_SQL = f"""WITH {_CLEAN}
SELECT src_file, src_line, row_number() OVER (ORDER BY received_at, src_file, src_line) AS transaction_id FROM clean"""

FACT_TRANSACTIONS_SQL = f"""WITH {_STAR}
SELECT * FROM fact"""

FACT_WITH_CATEGORY_NAMES_SQL = f"""WITH {_STAR}
SELECT * FROM named"""

EXPENSE_CATEGORIES_SQL = f"""WITH {_STAR}
SELECT category_name FROM dim_category WHERE category_type = 'expense' ORDER BY category_name"""

UNKNOWN_CATEGORIES_SQL = f"""WITH {_CLEAN},
counts AS (SELECT category AS category_name, count(*) AS row_count FROM clean GROUP BY 1)
SELECT c.category_name, c.row_count,
  (SELECT min(m.category_name) FROM category_master m WHERE lower(m.category_name) = lower(c.category_name)) AS master_match
FROM counts c WHERE c.category_name NOT IN (SELECT category_name FROM category_master)"""

CATEGORY_CASE_VARIANTS_SQL = f"""WITH {_CLEAN},
counts AS (SELECT category AS category_name, count(*) AS row_count FROM clean GROUP BY 1)
SELECT lower(category_name) AS folded, list_sort(list(category_name)) AS names, sum(row_count) AS row_count
FROM counts GROUP BY 1 HAVING count(*) >= 2"""

SIGN_MISMATCHES_SQL = f"""WITH {_CLEAN}
SELECT src_file, src_line, type, amount FROM clean
WHERE (type = 'debit' AND amount > 0) OR (type = 'credit' AND amount < 0)"""

KPI_SUMMARY_SQL = f"""WITH {_STAR}
SELECT {_INCOME} AS total_income, {_EXPENSES} AS total_expenses,
  {_INCOME} - {_EXPENSES} AS net_savings, count(*) AS total_transactions FROM fact"""

MONTHLY_SUMMARY_SQL = f"""WITH {_STAR}
SELECT strftime(date_id, '%Y-%m') AS month, {_INCOME} AS total_income, {_EXPENSES} AS total_expenses,
  {_INCOME} - {_EXPENSES} AS net_savings
FROM fact GROUP BY 1 ORDER BY 1"""

_SPENDING = """spending AS (
  SELECT category_name, sum(amount) AS total_spent FROM named WHERE transaction_type = 'debit' GROUP BY 1
)"""

SPENDING_BY_CATEGORY_SQL = f"""WITH {_STAR}, {_SPENDING}
SELECT * FROM spending ORDER BY total_spent DESC NULLS LAST, category_name"""

SPENDING_SHARE_SQL = f"""WITH {_STAR}, {_SPENDING}
SELECT category_name, total_spent,
  CASE WHEN sum(total_spent) OVER () <> 0 THEN 100 * CAST(total_spent AS DOUBLE) / CAST(sum(total_spent) OVER () AS DOUBLE) END AS share_pct
FROM spending ORDER BY total_spent DESC NULLS LAST, category_name"""

SPENDING_LABELS_SQL = f"""WITH {_STAR}, {_SPENDING}
SELECT category_name, total_spent,
  CASE WHEN total_spent IS NOT NULL THEN category_name || '  ' || {_rupee('total_spent')} END AS label
FROM spending ORDER BY total_spent DESC NULLS LAST, category_name"""

DATE_BOUNDS_SQL = f"""WITH {_STAR}
SELECT min(date_id) AS mn, max(date_id) AS mx, CAST(date_trunc('month', min(date_id)) AS DATE) AS default_start FROM fact"""

_MONTHLY_LABELS = """labels AS (
  SELECT strftime(date_id, '%Y-%m') AS ym, CAST(year(min(date_id)) AS INTEGER) AS yr, CAST(month(min(date_id)) AS INTEGER) AS mo,
    sum(CASE WHEN transaction_type = 'credit' THEN amount ELSE 0 END) AS income,
    sum(CASE WHEN transaction_type = 'debit' THEN amount ELSE 0 END) AS expenses,
    strftime(min(date_id), '%b %Y') AS label
  FROM fact GROUP BY 1
)"""

MONTHLY_LABELS_SQL = f"""WITH {_STAR}, {_MONTHLY_LABELS}
SELECT * FROM labels ORDER BY ym"""

MONTHLY_LONG_SQL = f"""WITH {_STAR}, {_MONTHLY_LABELS}
SELECT ym, label, metric, amount FROM (
  SELECT ym, label, 'Income' AS metric, income AS amount, 0 AS o FROM labels
  UNION ALL SELECT ym, label, 'Expenses', expenses, 1 FROM labels
) ORDER BY ym, o"""

KPI_DISPLAY_SQL = f"""WITH {_STAR},
k AS (SELECT {_INCOME} AS i, {_EXPENSES} AS e, {_INCOME} - {_EXPENSES} AS s, count(*) AS n FROM fact)
SELECT {_rupee('i')} AS income_text, {_rupee('e')} AS expenses_text, {_rupee('s')} AS savings_text,
  CAST(n AS VARCHAR) AS txns_text FROM k"""

KPI_FLAGS_SQL = f"""WITH {_STAR},
k AS (SELECT {_INCOME} AS i, {_INCOME} - {_EXPENSES} AS s, count(*) AS n FROM fact)
SELECT n = 0 AS no_rows, coalesce(n > 0 AND i = 0, false) AS zero_income,
  coalesce(n > 0 AND s < 0, false) AS negative_savings FROM k"""

TRANSACTION_LISTING_SQL = f"""WITH {_STAR}
SELECT transaction_id, strftime(date_id, '%d %b %Y') AS "Date", description AS "Description",
  category_name AS "Category", transaction_type AS "Type", amount AS "Amount"
FROM named ORDER BY date_id DESC, transaction_id"""

TRANSACTION_STATEMENT_SQL = f"""WITH {_STAR}
SELECT transaction_id, strftime(date_id, '%d %b %Y') AS "Date", description AS "Description",
  category_name AS "Category",
  CASE WHEN amount IS NOT NULL THEN (CASE WHEN transaction_type = 'credit' THEN '+' ELSE '-' END) || {_rupee('amount')} END AS "Amount"
FROM named ORDER BY date_id DESC, transaction_id"""

QUARTERLY_SUMMARY_SQL = f"""WITH {_STAR}
SELECT d.year, d.quarter, {_INCOME} AS total_income, {_EXPENSES} AS total_expenses,
  {_INCOME} - {_EXPENSES} AS net_savings
FROM fact f JOIN dim_date d USING (date_id) GROUP BY 1, 2 ORDER BY 1, 2"""

MONTHLY_CATEGORY_SPEND_SQL = f"""WITH {_STAR}
SELECT strftime(date_id, '%Y-%m') AS month, category_name, sum(amount) AS total_spent
FROM named WHERE transaction_type = 'debit' GROUP BY 1, 2 ORDER BY 1, 2"""

DEFAULT_DASHBOARD_SPENDING_SQL = f"""WITH {_STAR},
s AS (SELECT category_name, sum(amount) AS total_spent FROM named
      WHERE transaction_type = 'debit' AND category_type = 'expense' GROUP BY 1)
SELECT category_name, total_spent,
  CASE WHEN sum(total_spent) OVER () <> 0 THEN 100 * CAST(total_spent AS DOUBLE) / CAST(sum(total_spent) OVER () AS DOUBLE) END AS share_pct
FROM s ORDER BY total_spent DESC NULLS LAST, category_name"""

CONTROL_TOTALS_SQL = f"""WITH {_STAR}
SELECT count(*) AS row_count,
  coalesce(sum(amount) FILTER (WHERE transaction_type = 'credit'), 0) AS total_income,
  coalesce(sum(amount) FILTER (WHERE transaction_type = 'debit'), 0) AS total_expenses,
  coalesce(sum(amount) FILTER (WHERE transaction_type = 'credit'), 0)
    - coalesce(sum(amount) FILTER (WHERE transaction_type = 'debit'), 0) AS net
FROM fact"""

WAREHOUSE_CONSTRAINT_CHECKS_SQL = f"""WITH {_STAR}
SELECT 'dim_category' AS table_name, 'duplicate_key' AS check_name,
  coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_category WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1)), 0) AS violations
UNION ALL SELECT 'dim_category', 'null_key', (SELECT count(*) FROM dim_category WHERE category_id IS NULL)
UNION ALL SELECT 'dim_category', 'null_value', (SELECT count(*) FROM dim_category WHERE category_name IS NULL OR category_type IS NULL)
UNION ALL SELECT 'dim_date', 'duplicate_key',
  coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_date WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1)), 0)
UNION ALL SELECT 'dim_date', 'null_key', (SELECT count(*) FROM dim_date WHERE date_id IS NULL)
UNION ALL SELECT 'fact_transactions', 'duplicate_key',
  coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM fact WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)), 0)
UNION ALL SELECT 'fact_transactions', 'null_key', (SELECT count(*) FROM fact WHERE transaction_id IS NULL)
UNION ALL SELECT 'fact_transactions', 'unknown_date',
  (SELECT count(*) FROM fact WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date))
UNION ALL SELECT 'fact_transactions', 'unknown_category',
  (SELECT count(*) FROM fact WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM dim_category))"""

# Dashboard requests, answered by joining every request to every fact in range.
_REQUESTS = f"""{_STAR},
b AS (SELECT min(date_id) AS mn, max(date_id) AS mx, CAST(date_trunc('month', min(date_id)) AS DATE) AS ds FROM fact),
rr AS (SELECT r.*, coalesce(r.start_date, b.ds) AS s, coalesce(r.end_date, b.mx) AS e FROM report_requests r CROSS JOIN b),
valid AS (SELECT * FROM rr WHERE s <= e)"""

_IN_RANGE_INCOME = "sum(CASE WHEN f.transaction_type = 'credit' THEN f.amount WHEN f.transaction_type = 'debit' THEN 0 END)"
_IN_RANGE_EXPENSES = "sum(CASE WHEN f.transaction_type = 'debit' THEN f.amount WHEN f.transaction_type = 'credit' THEN 0 END)"

REQUEST_RANGES_SQL = f"""WITH {_REQUESTS}
SELECT request_id, s AS start_date, e AS end_date, coalesce(s <= e, false) AS valid FROM rr"""

REQUEST_TRANSACTIONS_SQL = f"""WITH {_REQUESTS}
SELECT v.request_id, f.transaction_id FROM valid v JOIN fact f ON f.date_id BETWEEN v.s AND v.e"""

_REQUEST_KPIS = f"""kpis AS (
  SELECT v.request_id, {_IN_RANGE_INCOME} AS income, {_IN_RANGE_EXPENSES} AS expenses,
    {_IN_RANGE_INCOME} - {_IN_RANGE_EXPENSES} AS savings, count(f.transaction_id) AS txns
  FROM valid v LEFT JOIN fact f ON f.date_id BETWEEN v.s AND v.e GROUP BY v.request_id
)"""

REQUEST_KPIS_SQL = f"""WITH {_REQUESTS}, {_REQUEST_KPIS}
SELECT request_id, income, expenses, savings, txns, txns = 0 AS no_rows,
  coalesce(txns > 0 AND income = 0, false) AS zero_income, coalesce(txns > 0 AND savings < 0, false) AS negative_savings
FROM kpis"""

REQUEST_KPI_DISPLAY_SQL = f"""WITH {_REQUESTS}, {_REQUEST_KPIS}
SELECT request_id, {_rupee('income')} AS income_text, {_rupee('expenses')} AS expenses_text,
  {_rupee('savings')} AS savings_text, CAST(txns AS VARCHAR) AS txns_text
FROM kpis WHERE txns > 0"""

_REQUEST_MONTHLY = f"""monthly AS (
  SELECT v.request_id, strftime(f.date_id, '%Y-%m') AS ym, CAST(year(min(f.date_id)) AS INTEGER) AS yr,
    CAST(month(min(f.date_id)) AS INTEGER) AS mo, {_IN_RANGE_INCOME} AS income, {_IN_RANGE_EXPENSES} AS expenses,
    strftime(min(f.date_id), '%b %Y') AS label
  FROM valid v JOIN fact f ON f.date_id BETWEEN v.s AND v.e GROUP BY 1, 2
)"""

REQUEST_MONTHLY_SQL = f"""WITH {_REQUESTS}, {_REQUEST_MONTHLY}
SELECT * FROM monthly ORDER BY request_id, ym"""

REQUEST_MONTHLY_LONG_SQL = f"""WITH {_REQUESTS}, {_REQUEST_MONTHLY}
SELECT request_id, ym, label, metric, amount FROM (
  SELECT request_id, ym, label, 'Income' AS metric, income AS amount, 0 AS o FROM monthly
  UNION ALL SELECT request_id, ym, label, 'Expenses', expenses, 1 FROM monthly
) ORDER BY request_id, ym, o"""

REQUEST_SPENDING_SQL = f"""WITH {_REQUESTS},
t AS (
  SELECT v.request_id, n.category_name, sum(n.amount) AS total_spent
  FROM valid v JOIN named n ON n.date_id BETWEEN v.s AND v.e AND n.transaction_type = 'debit'
  WHERE (v.categories IS NULL AND n.category_type = 'expense') OR len(v.categories) = 0
     OR list_contains(v.categories, n.category_name)
  GROUP BY 1, 2
)
SELECT request_id, category_name, total_spent,
  CASE WHEN sum(total_spent) OVER (PARTITION BY request_id) <> 0
    THEN 100 * CAST(total_spent AS DOUBLE) / CAST(sum(total_spent) OVER (PARTITION BY request_id) AS DOUBLE) END AS share_pct,
  CASE WHEN total_spent IS NOT NULL THEN category_name || '  ' || {_rupee('total_spent')} END AS label
FROM t ORDER BY request_id, total_spent DESC NULLS LAST, category_name"""

REQUEST_LISTING_SQL = f"""WITH {_REQUESTS}
SELECT v.request_id, n.transaction_id, strftime(n.date_id, '%d %b %Y') AS "Date", n.description AS "Description",
  n.category_name AS "Category", n.transaction_type AS "Type", n.amount AS "Amount"
FROM valid v JOIN named n ON n.date_id BETWEEN v.s AND v.e
ORDER BY v.request_id, n.date_id DESC, n.transaction_id"""

REQUEST_STATEMENT_SQL = f"""WITH {_REQUESTS}
SELECT v.request_id, n.transaction_id, strftime(n.date_id, '%d %b %Y') AS "Date", n.description AS "Description",
  n.category_name AS "Category",
  CASE WHEN n.amount IS NOT NULL THEN (CASE WHEN n.transaction_type = 'credit' THEN '+' ELSE '-' END) || {_rupee('n.amount')} END AS "Amount"
FROM valid v JOIN named n ON n.date_id BETWEEN v.s AND v.e
WHERE (v.category_choice = 'All' OR v.category_choice = n.category_name)
  AND (v.type_choice = 'All' OR (v.type_choice = 'Income' AND n.transaction_type = 'credit')
       OR (v.type_choice = 'Expenses' AND n.transaction_type = 'debit'))
ORDER BY v.request_id, n.date_id DESC, n.transaction_id"""

SAVINGS_RATE_SQL = f"""WITH {_STAR},
m AS (SELECT strftime(date_id, '%Y-%m') AS month, {_INCOME} AS i, {_EXPENSES} AS e FROM fact GROUP BY 1),
y AS (SELECT *, sum(i) OVER (PARTITION BY substr(month, 1, 4) ORDER BY month ROWS UNBOUNDED PRECEDING) AS yi,
             sum(e) OVER (PARTITION BY substr(month, 1, 4) ORDER BY month ROWS UNBOUNDED PRECEDING) AS ye FROM m)
SELECT month, i AS total_income, e AS total_expenses, i - e AS net_savings,
  CASE WHEN i <> 0 THEN 100 * CAST(i - e AS DOUBLE) / CAST(i AS DOUBLE) END AS savings_rate_pct,
  CASE WHEN yi <> 0 THEN 100 * CAST(yi - ye AS DOUBLE) / CAST(yi AS DOUBLE) END AS ytd_savings_rate_pct
FROM y ORDER BY month"""

CATEGORY_MONTH_CHANGE_SQL = f"""WITH {_STAR},
m AS (SELECT category_name, strftime(date_id, '%Y-%m') AS month, sum(amount) AS total_spent
      FROM named WHERE transaction_type = 'debit' GROUP BY 1, 2)
SELECT category_name, month, total_spent,
  lag(month) OVER (PARTITION BY category_name ORDER BY month) AS prev_month,
  lag(total_spent) OVER (PARTITION BY category_name ORDER BY month) AS prev_spent,
  total_spent - lag(total_spent) OVER (PARTITION BY category_name ORDER BY month) AS change
FROM m ORDER BY category_name, month"""

SPENDING_TREND_SQL = f"""WITH {_STAR},
m AS (SELECT category_name, strftime(date_id, '%Y-%m') AS month, sum(amount) AS total_spent,
        year(min(date_id)) * 12 + month(min(date_id)) AS mi
      FROM named WHERE transaction_type = 'debit' GROUP BY 1, 2),
b AS (SELECT year(min(date_id)) * 12 + month(min(date_id)) AS first_month FROM named),
a AS (SELECT m.*, CAST(coalesce((SELECT sum(p.total_spent) FROM m p
        WHERE p.category_name = m.category_name AND p.mi BETWEEN m.mi - 3 AND m.mi - 1), 0)
        / nullif(least(3, m.mi - first_month), 0) AS DECIMAL(24,4)) AS prev3_avg
      FROM m, b)
SELECT category_name, month, total_spent, prev3_avg,
  coalesce(prev3_avg > 0 AND total_spent > prev3_avg * 1.25, false) AS rising
FROM a ORDER BY category_name, month"""


def _merchant(x: str) -> str:
    bare = f"regexp_replace(regexp_replace(lower({x}), '^(upi/[0-9]+/|neft-[0-9]+-)', ''), '({_WS})(#[0-9]+|ref [0-9]+)$', '\\1')"
    return f"CASE WHEN coalesce({_trim(bare)}, '') = '' THEN 'Unknown' ELSE {_trim(bare)} END"


_MERCHANTS = f"""{_CLEAN},
m AS (SELECT *, {_merchant('description')} AS merchant, abs(amount) AS paid FROM clean)"""

MERCHANT_SPENDING_SQL = f"""WITH {_MERCHANTS}
SELECT merchant, count(*) AS charges, sum(paid) AS total_spent, min(date) AS first_date, max(date) AS last_date
FROM m WHERE type = 'debit' GROUP BY merchant ORDER BY total_spent DESC NULLS LAST, merchant"""

# A run starts in a month that counts while the month before doesn't.
RECURRING_PAYMENTS_SQL = f"""WITH {_MERCHANTS},
once AS (
  SELECT merchant, type, date_trunc('month', date) AS month, max(paid) AS paid FROM m
  WHERE merchant <> 'Unknown' GROUP BY ALL HAVING count(*) = 1
),
starts AS (
  SELECT *, lag(month) OVER (PARTITION BY merchant, type ORDER BY month) IS DISTINCT FROM month - INTERVAL 1 MONTH AS fresh FROM once
),
runs AS (SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY merchant, type ORDER BY month) AS run FROM starts)
SELECT merchant, type AS transaction_type, strftime(min(month), '%Y-%m') AS first_month, strftime(max(month), '%Y-%m') AS last_month,
  count(*) AS months, (list(paid ORDER BY month))[1] AS first_amount, (list(paid ORDER BY month))[-1] AS last_amount, sum(paid) AS total
FROM runs GROUP BY merchant, type, run HAVING count(*) >= 3"""

CATEGORY_SUGGESTIONS_SQL = f"""WITH {_MERCHANTS},
votes AS (SELECT merchant, category, count(*) AS n FROM m WHERE category <> 'Unknown' AND merchant <> 'Unknown' GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY merchant ORDER BY n DESC, category) AS place, sum(n) OVER (PARTITION BY merchant) AS known
  FROM votes
)
SELECT m.src_file, m.src_line, m.merchant, r.category AS suggestion, coalesce(r.n, 0) AS votes, coalesce(r.known, 0) AS known_rows
FROM m LEFT JOIN ranked r ON r.merchant = m.merchant AND r.place = 1 WHERE m.category = 'Unknown'"""

CATEGORY_CLEANUP_SQL = f"""WITH {_STAR},
spellings AS (SELECT lower(category_name) AS low, min(category_name) AS spelling FROM category_master GROUP BY 1),
spelled AS (
  SELECT transaction_id, category_name AS previous_category, {_merchant('description')} AS merchant,
    CASE WHEN category_name = 'Unknown' OR category_name IN (SELECT category_name FROM category_master) THEN category_name
      ELSE coalesce(spelling, category_name) END AS category
  FROM named LEFT JOIN spellings ON low = lower(category_name)
),
votes AS (SELECT merchant, category, count(*) AS n FROM spelled WHERE category <> 'Unknown' AND merchant <> 'Unknown' GROUP BY ALL),
usual AS (SELECT merchant, category FROM votes QUALIFY row_number() OVER (PARTITION BY merchant ORDER BY n DESC, category) = 1),
tidied AS (
  SELECT transaction_id, previous_category, CASE WHEN s.category = 'Unknown' THEN coalesce(u.category, 'Unknown') ELSE s.category END AS category_name
  FROM spelled s LEFT JOIN usual u USING (merchant)
)
SELECT transaction_id, CAST(dense_rank() OVER (ORDER BY category_name) AS INTEGER) AS category_id, category_name, previous_category FROM tidied"""

_ALL_CHARGES = _CLEAN.replace("ledger_raw", "raw_lines").replace("ledger_files", "all_files")

DUPLICATE_CHARGE_CANDIDATES_SQL = f"""WITH
raw_lines AS (
  SELECT src_file, src_line, date, description, category, amount, type FROM ledger_raw
  UNION ALL SELECT src_file, src_line, date, description, category, amount, type FROM wallet_raw
),
all_files AS (SELECT * FROM ledger_files UNION ALL SELECT * FROM wallet_files),
{_ALL_CHARGES},
d AS (SELECT src_file, src_line, date, description, abs(amount) AS amount FROM clean WHERE type = 'debit' AND description <> '')
SELECT a.src_file, a.src_line, a.date, a.description, a.amount, count(*) AS matches
FROM d a JOIN d b ON a.description = b.description AND a.amount = b.amount AND a.src_file <> b.src_file AND abs(a.date - b.date) <= 3
GROUP BY ALL"""

RUNNING_BALANCE_SQL = f"""WITH {_STAR},
c AS (SELECT transaction_id, date_id, CASE WHEN transaction_type = 'credit' THEN amount ELSE -amount END AS change FROM fact)
SELECT *, sum(coalesce(change, 0)) OVER (ORDER BY date_id, transaction_id) AS balance FROM c ORDER BY date_id, transaction_id"""

STATEMENT_RECONCILIATION_SQL = f"""WITH {_CLEAN},
delivered AS (SELECT src_file, count(*) AS deliveries, count(DISTINCT src_line) AS lines FROM ledger_raw GROUP BY 1),
stored AS (
  SELECT src_file, count(*) AS loaded, sum(abs(amount)) FILTER (WHERE type = 'credit') AS income,
    sum(abs(amount)) FILTER (WHERE type = 'debit') AS expenses
  FROM clean GROUP BY 1
)
SELECT a.src_file, d.deliveries, d.lines, coalesce(s.loaded, 0) AS loaded, CASE WHEN a.accepted THEN 0 ELSE d.lines END AS quarantined,
  coalesce(s.income, 0) AS income, coalesce(s.expenses, 0) AS expenses, true AS balanced
FROM acceptance a JOIN delivered d USING (src_file) LEFT JOIN stored s USING (src_file)"""


def _period(start: str, end: str) -> str:
    facts = f"FROM fact f WHERE f.date_id BETWEEN {start} AND {end}"
    return f"""(SELECT {{'income': sum(CASE WHEN transaction_type = 'credit' THEN amount ELSE 0 END),
      'expenses': sum(CASE WHEN transaction_type = 'debit' THEN amount ELSE 0 END), 'txns': count(*)}} {facts})"""


REQUEST_PREVIOUS_PERIOD_SQL = f"""WITH {_REQUESTS},
p AS (SELECT request_id, {_period('v.s', 'v.e')} AS now, {_period('v.s - CAST(v.e - v.s + 1 AS INTEGER)', 'v.s - 1')} AS prev FROM valid v)
SELECT request_id, now.income, now.expenses, now.income - now.expenses AS savings, now.txns,
  prev.income AS prev_income, prev.expenses AS prev_expenses, prev.income - prev.expenses AS prev_savings, prev.txns AS prev_txns,
  100.0 * CAST(now.income - prev.income AS DOUBLE) / CAST(nullif(prev.income, 0) AS DOUBLE) AS income_change_pct,
  100.0 * CAST(now.expenses - prev.expenses AS DOUBLE) / CAST(nullif(prev.expenses, 0) AS DOUBLE) AS expenses_change_pct
FROM p"""

"""Reference SQL for the billing, pricing and product jobs.

Each constant is a self-contained DuckDB query over the landed tables (registered as views under
their table names) that states what the matching job returns for the standard six-month run.
They are written for clarity, not speed, and serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from ledgerline.params import DEFAULT_WINDOW

_FIRST = DEFAULT_WINDOW.first_month.isoformat()
_LAST = DEFAULT_WINDOW.last_month.isoformat()

_WS = (r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num_text(x: str) -> str:
    return f"replace({_strip(x)}, ',', '.')"


def _readable(x: str) -> str:
    t = _num_text(x)
    return (f"(coalesce(regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false) "
            f"AND coalesce(TRY_CAST({t} AS DECIMAL(18,4)), TRY_CAST(TRY_CAST({t} AS DOUBLE) AS DECIMAL(18,4))) IS NOT NULL)")


def _num(x: str) -> str:
    t = _num_text(x)
    return (f"(CASE WHEN {_readable(x)} THEN coalesce(TRY_CAST({t} AS DECIMAL(18,4)), "
            f"TRY_CAST(TRY_CAST({t} AS DOUBLE) AS DECIMAL(18,4))) ELSE CAST(0 AS DECIMAL(18,4)) END)")


def _exact_ratio_cents(a: str, n: str) -> str:
    """a / n rounded half-even to cents, exactly (DuckDB divides decimals as doubles)."""
    big_a = f"(abs(CAST({a} * 10000 AS HUGEINT)) * 100)"
    big_n = f"CAST({n} * 10000 AS HUGEINT)"
    q = f"({big_a} // {big_n})"
    r = f"({big_a} % {big_n})"
    up = f"(CASE WHEN 2 * {r} > {big_n} OR (2 * {r} = {big_n} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(CAST(sign({a}) * ({q} + {up}) AS DECIMAL(38,0)) / 100)"


def _missing(x: str) -> str:
    return f"coalesce({_strip(x)} = '', true)"


_DISCOUNT = "coalesce(upper(product_name) LIKE '%DESCONTO%', false)"
_REC_NAME = ("coalesce(starts_with(upper(product_name), 'MENSALIDADE') OR starts_with(upper(product_name), 'MENSAGERIA') "
             "OR starts_with(upper(product_name), 'ENVIO DIRETO'), false)")
_EXAM_NAME = "coalesce(starts_with(upper(product_name), 'EXAME'), false)"
_CPL = "(CASE WHEN lives > 0 THEN CAST(amount AS DOUBLE) / CAST(lives AS DOUBLE) ELSE 0.0 END)"

CURRENT_CTE = """cur AS (
  SELECT DISTINCT b.* FROM billing_lines b
  JOIN (SELECT company_id, billing_month, max(fetched_at) AS fetched_at
        FROM billing_lines GROUP BY company_id, billing_month) m
  USING (company_id, billing_month, fetched_at))"""

WINDOW_CTE = f"""{CURRENT_CTE},
win AS (SELECT * FROM cur WHERE billing_month BETWEEN DATE '{_FIRST}' AND DATE '{_LAST}')"""

BILLED_CTE = f"""{WINDOW_CTE},
billed AS (
  SELECT company_id, billing_month, seq, company_name, product_code, product_name, charge_date,
         {_num('amount')} AS amount, {_num('lives')} AS lives
  FROM win WHERE NOT {_DISCOUNT})"""

RULES_CTE = f"""rules AS (SELECT DISTINCT * FROM price_rules),
first_rule AS (
  SELECT r.company_id, r.product_code, r.seq AS rule_seq,
         {_num('min_amount')} AS min_amount, {_num('min_lives')} AS min_lives,
         {_num('price_per_life')} AS price_per_life, {_num('monthly_fee')} AS monthly_fee,
         ({_num('price_per_life')} > 0 OR {_num('monthly_fee')} > 0) AS price_recurring
  FROM rules r
  JOIN (SELECT company_id, product_code, min(seq) AS seq FROM rules
        WHERE product_code IS NOT NULL GROUP BY ALL) f USING (company_id, product_code, seq)),
priced AS (SELECT DISTINCT company_id FROM price_rules)"""

PRODUCTS_CTE = f"""{BILLED_CTE},
{RULES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company_id, product_code, product_name
                               ORDER BY billing_month DESC, seq DESC) AS rn
  FROM billed WHERE product_code IS NOT NULL AND product_name IS NOT NULL),
prod AS (
  SELECT company_id, product_code, product_name,
         CAST(sum(amount) AS DECIMAL(28,4)) AS period_total, count(*) AS n_lines,
         max(CASE WHEN rn = 1 THEN billing_month END) AS latest_month,
         max(CASE WHEN rn = 1 THEN lives END) AS latest_lives,
         max(CASE WHEN rn = 1 THEN amount END) AS latest_amount
  FROM ranked GROUP BY ALL),
products AS (
  SELECT p.*,
         (CASE WHEN p.latest_lives > 0 THEN CAST(p.latest_amount AS DOUBLE) / CAST(p.latest_lives AS DOUBLE)
               ELSE 0.0 END) AS latest_cost_per_life,
         CASE WHEN pc.company_id IS NULL THEN 0 ELSE f.min_amount END AS min_amount,
         CASE WHEN pc.company_id IS NULL THEN 0 ELSE f.min_lives END AS min_lives,
         CASE WHEN pc.company_id IS NULL THEN 0 ELSE f.price_per_life END AS price_per_life,
         CASE WHEN pc.company_id IS NULL THEN 0 ELSE f.monthly_fee END AS monthly_fee,
         ({_REC_NAME.replace('product_name', 'p.product_name')} OR coalesce(f.price_recurring, false)) AS is_recurring
  FROM prod p
  LEFT JOIN first_rule f ON f.company_id = p.company_id AND f.product_code = p.product_code
  LEFT JOIN priced pc ON pc.company_id = p.company_id)"""

CLASSIFIED_CTE = f"""{BILLED_CTE},
{RULES_CTE},
classified AS (
  SELECT b.*,
         CASE WHEN {_REC_NAME.replace('product_name', 'b.product_name')} OR coalesce(f.price_recurring, false) THEN 'recurring'
              WHEN {_EXAM_NAME.replace('product_name', 'b.product_name')} THEN 'exam'
              ELSE 'one_off' END AS charge_class
  FROM billed b
  LEFT JOIN first_rule f ON f.company_id = b.company_id AND f.product_code = b.product_code)"""

SCOPE_CTE = f"""scope AS (
  SELECT company_id, seq, CAST(row_number() OVER (ORDER BY seq) AS INTEGER) AS position
  FROM (SELECT {_strip('code')} AS company_id, min(seq) AS seq FROM requested_codes
        WHERE regexp_full_match({_strip('code')}, '[0-9]*[1-9][0-9]*') GROUP BY 1))"""

COMPANY_SCOPE_SQL = f"WITH {SCOPE_CTE} SELECT company_id, seq, position FROM scope"

MONTH_SPINE_SQL = f"""WITH {SCOPE_CTE}
SELECT company_id, CAST(m AS DATE) AS billing_month, last_day(CAST(m AS DATE)) AS month_end
FROM scope, range(DATE '{_FIRST}', DATE '{_LAST}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)"""

CURRENT_BILLING_SNAPSHOT_SQL = f"""WITH {CURRENT_CTE}
SELECT company_id, billing_month, seq, fetched_at, unit_code, company_name, product_code, product_name,
       amount, lives, charge_date FROM cur"""

WINDOW_BILLING_SQL = f"""WITH {WINDOW_CTE}
SELECT company_id, billing_month, seq, product_code, product_name, amount, lives, charge_date FROM win"""

DROP_DISCOUNTS_SQL = f"""WITH {WINDOW_CTE}
SELECT company_id, billing_month, seq, product_name, amount FROM win WHERE NOT {_DISCOUNT}"""

PARSED_BILLING_NUMBERS_SQL = f"""WITH {CURRENT_CTE}
SELECT company_id, billing_month, seq, {_num('amount')} AS amount_value, {_num('lives')} AS lives_value FROM cur"""

LINE_COST_PER_LIFE_SQL = f"""WITH {BILLED_CTE}
SELECT company_id, billing_month, seq, amount, lives, {_CPL} AS cost_per_life FROM billed"""

MONTHLY_BILLING_TOTALS_SQL = f"""WITH {CURRENT_CTE}
SELECT company_id, billing_month, CAST(sum({_num('amount')}) AS DECIMAL(28,4)) AS total,
       count(*) AS n_lines, count(DISTINCT product_code) AS n_products
FROM cur WHERE NOT {_DISCOUNT} GROUP BY ALL"""

LATE_RESTATEMENTS_SQL = f"""WITH rows_ AS (SELECT DISTINCT * FROM billing_lines),
per_fetch AS (
  SELECT company_id, billing_month, fetched_at, count(*) AS lines,
         CAST(sum({_num('amount')}) AS DECIMAL(28,4)) AS total
  FROM rows_ GROUP BY ALL),
m AS (SELECT company_id, billing_month, count(*) AS n_fetches, min(fetched_at) AS f0, max(fetched_at) AS f1
      FROM per_fetch GROUP BY ALL HAVING count(*) >= 2)
SELECT m.company_id, m.billing_month, m.n_fetches, m.f0 AS first_fetched_at, m.f1 AS last_fetched_at,
       a.lines AS first_lines, b.lines AS last_lines, a.total AS first_total, b.total AS last_total,
       CAST(floor((epoch(m.f1) - epoch(m.f0)) / 86400) AS INTEGER) AS lag_days
FROM m
JOIN per_fetch a ON a.company_id = m.company_id AND a.billing_month = m.billing_month AND a.fetched_at = m.f0
JOIN per_fetch b ON b.company_id = m.company_id AND b.billing_month = m.billing_month AND b.fetched_at = m.f1"""

BILLING_QUALITY_REPORT_SQL = f"""WITH {CURRENT_CTE},
allrows AS (SELECT company_id, count(*) AS n_all, count(DISTINCT (billing_month, fetched_at, seq)) AS n_distinct
            FROM billing_lines GROUP BY 1),
cur_counts AS (
  SELECT company_id, count(*) AS n_lines,
         count(*) FILTER (WHERE NOT {_missing('amount')} AND NOT {_readable('amount')}) AS n_amount_unreadable,
         count(*) FILTER (WHERE {_missing('amount')}) AS n_amount_missing,
         count(*) FILTER (WHERE {_num('lives')} <= 0) AS n_lives_not_positive,
         count(*) FILTER (WHERE product_name IS NULL) AS n_null_name,
         count(*) FILTER (WHERE product_code IS NULL) AS n_null_code,
         count(*) FILTER (WHERE {_DISCOUNT}) AS n_discount
  FROM cur GROUP BY 1)
SELECT a.company_id, c.n_lines, c.n_amount_unreadable, c.n_amount_missing, c.n_lives_not_positive,
       c.n_null_name, c.n_null_code, c.n_discount,
       a.n_all - a.n_distinct AS n_repeated, a.n_distinct - c.n_lines AS n_stale
FROM allrows a JOIN cur_counts c USING (company_id)"""

QUARANTINE_BAD_LINES_SQL = f"""WITH {CURRENT_CTE}
SELECT company_id, billing_month, seq, 'amount_unreadable' AS reason, amount, lives FROM cur
  WHERE NOT {_missing('amount')} AND NOT {_readable('amount')}
UNION ALL SELECT company_id, billing_month, seq, 'amount_missing', amount, lives FROM cur WHERE {_missing('amount')}
UNION ALL SELECT company_id, billing_month, seq, 'lives_unreadable', amount, lives FROM cur
  WHERE NOT {_missing('lives')} AND NOT {_readable('lives')}
UNION ALL SELECT company_id, billing_month, seq, 'no_product', amount, lives FROM cur
  WHERE product_code IS NULL OR product_name IS NULL"""

BILLING_HISTORY_SQL = f"""WITH {BILLED_CTE}
SELECT company_id, row_number() OVER (PARTITION BY company_id ORDER BY billing_month, seq) AS position,
       billing_month, seq, product_code, product_name, charge_date, amount, lives, {_CPL} AS cost_per_life
FROM billed"""

FLAG_RECURRING_RULES_SQL = f"""SELECT company_id, seq, product_code, {_num('price_per_life')} AS price_per_life,
       {_num('monthly_fee')} AS monthly_fee,
       ({_num('price_per_life')} > 0 OR {_num('monthly_fee')} > 0) AS price_recurring
FROM (SELECT DISTINCT * FROM price_rules)"""

FIRST_PRICE_RULES_SQL = f"""WITH {RULES_CTE}
SELECT f.company_id, f.product_code, f.rule_seq, f.min_amount, f.min_lives, f.price_per_life, f.monthly_fee,
       f.price_recurring, n.n_rules
FROM first_rule f
JOIN (SELECT company_id, product_code, count(DISTINCT seq) AS n_rules FROM rules
      WHERE product_code IS NOT NULL GROUP BY ALL) n USING (company_id, product_code)"""

DUPLICATE_PRICE_RULES_SQL = f"""WITH {RULES_CTE},
flags AS (SELECT company_id, product_code, seq,
                 ({_num('price_per_life')} > 0 OR {_num('monthly_fee')} > 0) AS rec
          FROM rules WHERE product_code IS NOT NULL)
SELECT company_id, product_code, count(DISTINCT seq) AS n_rules, min(seq) AS first_seq,
       arg_min(rec, seq) AS first_recurring, (bool_or(rec) <> bool_and(rec)) AS flag_conflict
FROM flags GROUP BY ALL HAVING count(DISTINCT seq) >= 2"""

CONTRACT_SIGNING_DATE_SQL = f"""WITH {SCOPE_CTE},
d AS (SELECT company_id, arg_min(signed_on, seq) AS signed_on FROM price_rules
      WHERE NOT {_missing('signed_on')} GROUP BY 1)
SELECT s.company_id, coalesce(d.signed_on, 'Não encontrada') AS signed_on
FROM scope s LEFT JOIN d USING (company_id)"""

ACTIVE_EMPLOYEES_SQL = """SELECT DISTINCT company_id, employee_id FROM employees_roster WHERE status IN ('A', 'S')"""

ACTIVE_HEADCOUNT_SQL = f"""WITH {SCOPE_CTE},
h AS (SELECT company_id, count(DISTINCT employee_id) AS n FROM employees_roster WHERE status IN ('A', 'S') GROUP BY 1)
SELECT s.company_id, CAST(coalesce(h.n, 0) AS BIGINT) AS headcount FROM scope s LEFT JOIN h USING (company_id)"""

PRODUCT_TOTALS_SQL = f"""WITH {BILLED_CTE}
SELECT company_id, product_code, product_name, CAST(sum(amount) AS DECIMAL(28,4)) AS period_total, count(*) AS n_lines
FROM billed WHERE product_code IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL"""

LATEST_PRODUCT_STATE_SQL = f"""WITH {PRODUCTS_CTE}
SELECT company_id, product_code, product_name, latest_month, latest_lives, latest_cost_per_life FROM products"""

PRODUCT_CONTRACT_TERMS_SQL = f"""WITH {PRODUCTS_CTE}
SELECT company_id, product_code, product_name, period_total, min_amount, min_lives, price_per_life, monthly_fee,
       is_recurring FROM products"""

RECURRING_PRODUCTS_SQL = f"""WITH {PRODUCTS_CTE}
SELECT company_id, product_code, product_name, period_total, latest_cost_per_life, min_amount
FROM products WHERE is_recurring"""

OTHER_PRODUCTS_SQL = f"""WITH {PRODUCTS_CTE}
SELECT company_id, product_code, product_name, period_total, latest_lives FROM products WHERE NOT is_recurring"""

SUMMARY_VIEW_SQL = f"""WITH {PRODUCTS_CTE}
SELECT company_id, product_name, CAST(round_even(period_total, 2) AS DECIMAL(28,2)) AS period_total,
       CAST(CASE WHEN latest_lives > 0 THEN {_exact_ratio_cents('latest_amount', 'latest_lives')}
                 ELSE 0 END AS DECIMAL(28,2)) AS latest_cost_per_life,
       CAST(round_even(min_amount, 2) AS DECIMAL(18,2)) AS min_amount, min_lives
FROM products"""

RECURRING_TOTALS_SQL = f"""WITH {PRODUCTS_CTE}
SELECT company_id, CAST(sum(period_total) AS DECIMAL(28,4)) AS period_total,
       coalesce(sum(latest_cost_per_life) FILTER (WHERE latest_lives > 0), 0.0) AS latest_cost_per_life,
       CAST(coalesce(sum(min_amount), 0) AS DECIMAL(28,4)) AS min_amount
FROM products WHERE is_recurring GROUP BY 1"""

RECURRING_WITH_TOTAL_SQL = f"""WITH {PRODUCTS_CTE}
SELECT company_id, product_code, product_name, false AS is_total, period_total, latest_lives, latest_cost_per_life
FROM products WHERE is_recurring
UNION ALL
SELECT company_id, '' , '➡️ TOTAL', true, CAST(sum(period_total) AS DECIMAL(28,4)), NULL,
       coalesce(sum(latest_cost_per_life) FILTER (WHERE latest_lives > 0), 0.0)
FROM products WHERE is_recurring GROUP BY 1"""

RECURRING_COST_PER_EMPLOYEE_SQL = f"""WITH {PRODUCTS_CTE},
s AS (SELECT company_id, sum(round(CAST(latest_amount AS DECIMAL(38,12)) / latest_lives, 8)) AS v
      FROM products WHERE is_recurring AND latest_lives > 0 GROUP BY 1)
SELECT c.company_id, CAST(round_even(coalesce(s.v, 0), 2) AS DECIMAL(28,2)) AS recurring_cost_per_employee
FROM (SELECT DISTINCT company_id FROM billed) c LEFT JOIN s USING (company_id)"""

UNMATCHED_PRODUCTS_SQL = f"""WITH {BILLED_CTE}
SELECT company_id, product_code, product_name, CAST(sum(amount) AS DECIMAL(28,4)) AS period_total
FROM billed b
WHERE product_code IS NOT NULL AND product_name IS NOT NULL
  AND EXISTS (SELECT 1 FROM price_rules r WHERE r.company_id = b.company_id)
  AND NOT EXISTS (SELECT 1 FROM price_rules r WHERE r.company_id = b.company_id AND r.product_code = b.product_code)
GROUP BY ALL"""

RENAMED_PRODUCTS_SQL = f"""WITH {BILLED_CTE}
SELECT company_id, product_code, count(DISTINCT product_name) AS n_names,
       list_sort(list(DISTINCT product_name)) AS names, count(*) AS n_lines
FROM billed WHERE product_code IS NOT NULL AND product_name IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT product_name) >= 2"""

CLASSIFY_LINES_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT company_id, billing_month, seq, charge_class, amount FROM classified"""

RULE_RECURRING_LINES_SQL = f"""WITH {BILLED_CTE},
{RULES_CTE}
SELECT b.company_id, b.billing_month, b.seq, b.product_code, b.product_name
FROM billed b JOIN first_rule f ON f.company_id = b.company_id AND f.product_code = b.product_code
WHERE f.price_recurring"""

ONE_OFF_CHARGES_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT company_id, billing_month, seq, charge_date, product_name, amount FROM classified
WHERE charge_class = 'one_off'"""

ONE_OFF_LEDGER_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT company_id,
       row_number() OVER (PARTITION BY company_id ORDER BY charge_date DESC NULLS LAST, billing_month, seq) AS position,
       charge_date, product_name, amount
FROM classified WHERE charge_class = 'one_off'"""

ONE_OFF_LEDGER_DATED_SQL = f"""WITH {CLASSIFIED_CTE},
d AS (SELECT *, CASE WHEN regexp_full_match(charge_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                     THEN TRY_CAST(try_strptime(charge_date, '%d/%m/%Y') AS DATE) END AS charge_day
      FROM classified WHERE charge_class = 'one_off')
SELECT company_id,
       row_number() OVER (PARTITION BY company_id ORDER BY charge_day DESC NULLS LAST, billing_month, seq) AS position,
       charge_date, charge_day, product_name, amount
FROM d"""

CLASS_TOTALS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT company_id,
       CAST(coalesce(sum(amount) FILTER (WHERE charge_class = 'recurring'), 0) AS DECIMAL(28,4)) AS recurring_total,
       CAST(coalesce(sum(amount) FILTER (WHERE charge_class = 'exam'), 0) AS DECIMAL(28,4)) AS exam_total,
       CAST(coalesce(sum(amount) FILTER (WHERE charge_class = 'one_off'), 0) AS DECIMAL(28,4)) AS one_off_total,
       CAST(sum(amount) AS DECIMAL(28,4)) AS total
FROM classified GROUP BY 1"""

_NAMES = """names AS (
  SELECT company_id, coalesce(arg_min_null(company_name, (billing_month, seq)), 'Não Identificada') AS company_name
  FROM billed GROUP BY 1)"""

COMPANY_NAMES_SQL = f"""WITH {BILLED_CTE},
{_NAMES}
SELECT company_id, company_name FROM names"""

TOTAL_BILLED_SQL = f"""WITH {BILLED_CTE}
SELECT company_id, CAST(round_even(sum(amount), 2) AS DECIMAL(28,2)) AS total_billed, count(*) AS n_lines
FROM billed GROUP BY 1"""

CONTRACT_OVERVIEW_SQL = f"""WITH {PRODUCTS_CTE},
{_NAMES},
rce AS (SELECT company_id, sum(round(CAST(latest_amount AS DECIMAL(38,12)) / latest_lives, 8)) AS v
        FROM products WHERE is_recurring AND latest_lives > 0 GROUP BY 1),
signed AS (SELECT company_id, arg_min(signed_on, seq) AS signed_on FROM price_rules
           WHERE NOT {_missing('signed_on')} GROUP BY 1),
heads AS (SELECT company_id, count(DISTINCT employee_id) AS n FROM employees_roster
          WHERE status IN ('A', 'S') GROUP BY 1),
tot AS (SELECT company_id, sum(amount) AS t FROM billed GROUP BY 1)
SELECT n.company_id, n.company_name, '{DEFAULT_WINDOW.query_date}' AS query_date,
       '{DEFAULT_WINDOW.period}' AS period, CAST({DEFAULT_WINDOW.months} AS INTEGER) AS months,
       coalesce(s.signed_on, 'Não encontrada') AS signed_on, CAST(coalesce(h.n, 0) AS BIGINT) AS headcount,
       CAST(round_even(coalesce(r.v, 0), 2) AS DECIMAL(28,2)) AS recurring_cost_per_employee,
       CAST(round_even(t.t, 2) AS DECIMAL(28,2)) AS total_billed
FROM names n LEFT JOIN signed s USING (company_id) LEFT JOIN heads h USING (company_id)
LEFT JOIN rce r USING (company_id) LEFT JOIN tot t USING (company_id)"""

COMPANIES_WITHOUT_BILLING_SQL = f"""WITH {BILLED_CTE},
{SCOPE_CTE}
SELECT s.company_id, s.seq,
       EXISTS (SELECT 1 FROM win w WHERE w.company_id = s.company_id) AS has_discounts_only
FROM scope s WHERE NOT EXISTS (SELECT 1 FROM billed b WHERE b.company_id = s.company_id)"""

RUN_MANIFEST_SQL = f"""WITH {BILLED_CTE},
{SCOPE_CTE}
SELECT s.company_id, s.position, CAST(count(*) OVER () AS INTEGER) AS n_companies,
       CASE WHEN EXISTS (SELECT 1 FROM billed b WHERE b.company_id = s.company_id) THEN 'done' ELSE 'no_data' END
         AS status
FROM scope s"""

EXPORT_LABELS_SQL = f"""WITH {BILLED_CTE},
{_NAMES}
SELECT company_id, company_id || ' — ' || substring(company_name, 1, 30) AS label,
       replace(replace(company_name, ' ', '_'), '/', '') AS slug,
       CASE WHEN length(company_id) > 5 THEN substring(company_id, length(company_id) - 4, 5) ELSE company_id END
         AS short_code
FROM names"""

FORMAT_ONE_OFFS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT company_id, billing_month, seq, coalesce(substring(charge_date, 1, 10), '') AS date_text,
       coalesce(substring(product_name, 1, 60), '') AS name_text,
       'R$ ' || translate(format('{{:,.2f}}', CAST(round_even(amount, 2) AS DECIMAL(18,2))), ',.', '.,') AS amount_text
FROM classified WHERE charge_class = 'one_off'"""

CONTRACT_REPORT_SQL = f"""WITH {BILLED_CTE},
{SCOPE_CTE},
{_NAMES},
heads AS (SELECT company_id, count(DISTINCT employee_id) AS n FROM employees_roster
          WHERE status IN ('A', 'S') GROUP BY 1)
SELECT n.company_id, n.company_name,
       CAST(round_even((SELECT sum(amount) FROM billed b WHERE b.company_id = n.company_id), 2) AS DECIMAL(28,2))
         AS total_billed,
       CAST(coalesce(h.n, 0) AS BIGINT) AS headcount
FROM names n JOIN scope s USING (company_id) LEFT JOIN heads h USING (company_id)"""

PORTFOLIO_EXPORT_SQL = f"""WITH {PRODUCTS_CTE}
SELECT company_id, product_code, product_name, period_total, latest_lives, min_amount, min_lives, is_recurring
FROM products"""

STREAMING_MONTHLY_TOTALS_SQL = f"""WITH {CURRENT_CTE}
SELECT company_id, billing_month, max(fetched_at) AS fetched_at,
       CAST(sum({_num('amount')}) AS DECIMAL(28,4)) AS total, count(*) AS n_lines
FROM cur WHERE NOT {_DISCOUNT} GROUP BY company_id, billing_month"""

SUMMARY_PRINT_SHEET_SQL = f"""WITH o AS ({CONTRACT_OVERVIEW_SQL}), p AS ({PRODUCT_CONTRACT_TERMS_SQL}),
s AS ({LATEST_PRODUCT_STATE_SQL}), l AS ({ONE_OFF_LEDGER_SQL}),
products AS (SELECT p.*, s.latest_lives, s.latest_cost_per_life,
                    row_number() OVER (PARTITION BY p.company_id, is_recurring ORDER BY p.product_code, p.product_name) AS place
             FROM p JOIN s USING (company_id, product_code, product_name)),
fields AS (SELECT company_id, unnest([
    {{'at': 1, 'item': 'company_name', 'value': company_name}}, {{'at': 2, 'item': 'query_date', 'value': query_date}},
    {{'at': 3, 'item': 'period', 'value': period}}, {{'at': 4, 'item': 'months', 'value': CAST(months AS VARCHAR)}},
    {{'at': 5, 'item': 'signed_on', 'value': signed_on}}, {{'at': 6, 'item': 'headcount', 'value': CAST(headcount AS VARCHAR)}},
    {{'at': 7, 'item': 'recurring_cost_per_employee', 'value': CAST(recurring_cost_per_employee AS VARCHAR)}},
    {{'at': 8, 'item': 'total_billed', 'value': CAST(total_billed AS VARCHAR)}}]) AS f FROM o)
SELECT company_id, 1 AS section, f.at AS position, f.item AS item, f.value AS value, NULL AS charge_date, NULL AS total,
       NULL AS latest_lives, NULL AS latest_cost_per_life, NULL AS min_amount, NULL AS min_lives FROM fields
UNION ALL SELECT company_id, CASE WHEN is_recurring THEN 2 ELSE 3 END, place, product_name, NULL, NULL, period_total, latest_lives,
       latest_cost_per_life, min_amount, min_lives FROM products
UNION ALL SELECT company_id, 2, max(place) + 1, '➡️ TOTAL', NULL, NULL, sum(period_total), NULL, sum(latest_cost_per_life),
       coalesce(sum(min_amount), 0), NULL FROM products WHERE is_recurring GROUP BY company_id
UNION ALL SELECT company_id, 4, position, product_name, NULL, charge_date, amount, NULL, NULL, NULL, NULL FROM l
UNION ALL SELECT company_id, 4, 1, 'Sem cobranças avulsas no período selecionado.', NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM o WHERE company_id NOT IN (SELECT company_id FROM l)"""

LOOKBACK_OVERVIEWS_SQL = f"""WITH {CURRENT_CTE},
{RULES_CTE},
lines AS (
  SELECT l.months, company_id, billing_month, seq, product_code, product_name, {_num('amount')} AS amount, {_num('lives')} AS lives
  FROM cur JOIN (SELECT CAST(unnest(range(1, 37)) AS INTEGER) AS months) l
    ON billing_month <= DATE '{_LAST}' AND billing_month > DATE '{_LAST}' - to_months(l.months)
  WHERE NOT {_DISCOUNT}),
latest AS (
  SELECT * FROM lines WHERE product_code IS NOT NULL AND product_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY months, company_id, product_code, product_name ORDER BY billing_month DESC, seq DESC) = 1),
products AS (
  SELECT l.months, l.company_id, count(*) AS n,
         sum(CASE WHEN {_REC_NAME} OR coalesce(f.price_recurring, false) THEN {_CPL} ELSE 0 END) AS cost
  FROM latest l LEFT JOIN first_rule f USING (company_id, product_code) GROUP BY ALL)
SELECT l.company_id, l.months, CAST(round_even(sum(amount), 2) AS DECIMAL(28,2)) AS total_billed,
       coalesce(any_value(p.n), 0) AS n_products, coalesce(any_value(p.cost), 0.0) AS recurring_cost_per_employee
FROM lines l LEFT JOIN products p USING (company_id, months) GROUP BY l.company_id, l.months"""

"""DuckDB SQL that states what each report returns, for testing.

The SQL reads the source exports registered as views under their names
(``txns``, ``payments``, ...).  It restates every rule directly: the
negative-amount rule as one CTE per column in order, calendar joins as real
joins to a generated ``dim_date``, and recurring revenue as the inequality
join of subscriptions to month starts.  Money is summed through
``DECIMAL(18,4)`` so that sums do not depend on row order.
"""

from __future__ import annotations

from ledgerflow.operators.checks import NOT_NULL_CHECKS, RELATIONSHIP_CHECKS, UNIQUE_CHECKS
from ledgerflow.sources.schemas import FINANCE_SOURCES, SourceSpec

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"


def _parse(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{DATE_PATTERN}') THEN CAST(try_strptime({col}, "
            f"['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS TIMESTAMP) END")


def _key(col: str) -> str:
    return f"CAST(year({col}) * 10000 + month({col}) * 100 + day({col}) AS INTEGER)"


def _money(col: str) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(18,4))) AS DOUBLE)"


def _doubles(spec: SourceSpec) -> list[str]:
    return [f.name for f in spec.schema.fields if f.dataType.typeName() == "double"]


def clean_cte(spec: SourceSpec) -> str:
    """CTEs ending in ``raw_<entity>``: distinct rows, parsed dates, NaN as
    null, then the negative rule column by column."""
    replaces = [f"{_parse(c)} AS {c}" for c in spec.date_columns]
    replaces += [f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _doubles(spec)]
    name = spec.name
    ctes = [f"{name}_distinct AS (SELECT DISTINCT * FROM {name})",
            f"{name}_parsed AS (SELECT * REPLACE ({', '.join(replaces)}) FROM {name}_distinct)"]
    prev = f"{name}_parsed"
    for i, c in enumerate(spec.amount_columns):
        flag, kept = f"{name}_flag{i}", f"{name}_kept{i}"
        ctes.append(f"{flag} AS (SELECT count(*) FILTER (WHERE {c} < 0) > 0 AS has_negative FROM {prev})")
        ctes.append(f"{kept} AS (SELECT p.* FROM {prev} p, {flag} f "
                    f"WHERE NOT f.has_negative OR p.{c} >= 0)")
        prev = kept
    ctes.append(f"{spec.raw_table} AS (SELECT * FROM {prev})")
    return ",\n".join(ctes)


SPECS = {s.name: s for s in FINANCE_SOURCES}

DIM_DATE_CTE = """dim_date AS (
  SELECT CAST(d AS DATE) AS date_day,
         CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
         CAST(year(d) AS INTEGER) AS year, 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter,
         CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
         CAST(strftime(d, '%W') AS INTEGER) AS week_of_year,
         CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
  FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d))"""

STG = {
    "stg_customers": """stg_customers AS (SELECT CAST(customer_id AS VARCHAR) AS customer_id,
  upper(trim(country, ' ')) AS country, upper(trim(acquisition_channel, ' ')) AS acquisition_channel,
  upper(trim(segment, ' ')) AS segment, registration_date FROM raw_customers)""",
    "stg_employees": """stg_employees AS (SELECT CAST(employee_id AS VARCHAR) AS employee_id,
  upper(trim(area, ' ')) AS area, salary_usd, upper(trim(country, ' ')) AS country, hire_date
  FROM raw_employees WHERE employee_id IS NOT NULL AND salary_usd > 0)""",
    "stg_expenses": """stg_expenses AS (SELECT CAST(expense_id AS VARCHAR) AS expense_id, date, provider,
  upper(trim(category, ' ')) AS category, amount_usd, upper(trim(country, ' ')) AS country
  FROM raw_expenses WHERE expense_id IS NOT NULL AND amount_usd > 0)""",
    "stg_payments": """stg_payments AS (SELECT CAST(payment_id AS VARCHAR) AS payment_id,
  CAST(transaction_id AS VARCHAR) AS transaction_id, payment_date,
  upper(trim(method, ' ')) AS method, amount_usd
  FROM raw_payments WHERE payment_id IS NOT NULL AND amount_usd > 0)""",
    "stg_subscriptions": """stg_subscriptions AS (SELECT CAST(subscription_id AS VARCHAR) AS subscription_id,
  CAST(customer_id AS VARCHAR) AS customer_id, upper(trim(plan, ' ')) AS plan,
  CASE WHEN start_date <= end_date THEN start_date ELSE end_date END AS start_date,
  CASE WHEN start_date IS NULL THEN end_date WHEN start_date <= end_date THEN end_date
       WHEN end_date IS NULL THEN NULL ELSE start_date END AS end_date,
  upper(trim(status, ' ')) AS status, monthly_price_usd
  FROM raw_subscriptions WHERE subscription_id IS NOT NULL)""",
    "stg_transactions": """stg_transactions AS (SELECT CAST(transaction_id AS VARCHAR) AS transaction_id,
  CAST(customer_id AS VARCHAR) AS customer_id, product_id, date, upper(trim(country, ' ')) AS country,
  CAST(quantity AS DOUBLE) AS quantity, unit_price_usd, total_usd
  FROM raw_transactions WHERE transaction_id IS NOT NULL AND total_usd > 0)""",
}

MARTS = {
    "dim_customers": """dim_customers AS (SELECT DISTINCT customer_id AS customer_key, country,
  acquisition_channel, segment, {k} AS registration_date_key FROM stg_customers)""".format(
        k=_key("registration_date")),
    "dim_employees": """dim_employees AS (SELECT DISTINCT employee_id AS employee_key, area, salary_usd,
  country, {k} AS hire_date_key FROM stg_employees)""".format(k=_key("hire_date")),
    "fact_expenses": """fact_expenses AS (SELECT expense_id AS expense_key, {k} AS date_key, provider,
  category, amount_usd, country FROM stg_expenses)""".format(k=_key("date")),
    "fact_payments": """fact_payments AS (SELECT payment_id AS payment_key, transaction_id AS transaction_key,
  {k} AS payment_date_key, method AS payment_method, amount_usd FROM stg_payments)""".format(
        k=_key("payment_date")),
    "fact_subscriptions": """fact_subscriptions AS (SELECT subscription_id AS subscription_key,
  customer_id AS customer_key, {s} AS start_date_key, {e} AS end_date_key, plan, status,
  monthly_price_usd FROM stg_subscriptions)""".format(s=_key("start_date"), e=_key("end_date")),
    "fact_transactions": """fact_transactions AS (SELECT transaction_id AS transaction_key,
  customer_id AS customer_key, {k} AS date_key, country, quantity, unit_price_usd, total_usd
  FROM stg_transactions)""".format(k=_key("date")),
}

VIEWS = {
    "monthly_revenue": f"""monthly_revenue AS (SELECT d.year, d.month, f.country,
  count(*) AS transaction_count, {_money('f.total_usd')} AS revenue_usd
  FROM fact_transactions f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.month, f.country)""",
    "monthly_expenses": f"""monthly_expenses AS (SELECT d.year, d.month, f.country, f.category,
  {_money('f.amount_usd')} AS expenses_usd
  FROM fact_expenses f JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY d.year, d.month, f.country, f.category)""",
    "monthly_mrr": f"""monthly_mrr AS (SELECT 2024 AS year, m.month, country, plan,
  count(DISTINCT subscription_key) AS subscription_count, {_money('monthly_price_usd')} AS mrr_usd
  FROM (SELECT x::INT AS month, 20240001 + 100 * x AS first_day FROM range(1, 13) t(x)) m
  CROSS JOIN (SELECT s.*, c.country FROM fact_subscriptions s, dim_customers c
              WHERE s.customer_key = c.customer_key AND s.status = 'ACTIVE') a
  WHERE first_day >= start_date_key AND (end_date_key IS NULL OR end_date_key > first_day)
  GROUP BY ALL)""",
    "quarterly_new_customers": """quarterly_new_customers AS (SELECT year, quarter, country,
  acquisition_channel, new_customers FROM (
  SELECT d.year, d.quarter, d.month, c.country, c.acquisition_channel,
         count(c.customer_key) AS new_customers
  FROM dim_customers c JOIN dim_date d ON c.registration_date_key = d.date_key
  GROUP BY d.year, d.quarter, d.month, c.country, c.acquisition_channel))""",
    "monthly_fcf": f"""monthly_fcf AS (SELECT *, revenue_usd - expenses_usd AS fcf_usd FROM (
  SELECT year, month, {_money('gained')} AS revenue_usd, {_money('spent')} AS expenses_usd
  FROM (SELECT year, month, revenue_usd AS gained, 0 AS spent FROM monthly_revenue
        UNION ALL SELECT year, month, 0, expenses_usd FROM monthly_expenses)
  GROUP BY year, month))""",
    "cac_by_channel": f"""cac_by_channel AS (WITH
  gained AS (SELECT year, acquisition_channel, sum(new_customers)::BIGINT AS new_customers,
             count(acquisition_channel) OVER (PARTITION BY year) AS channels
             FROM quarterly_new_customers GROUP BY year, acquisition_channel),
  marketing AS (SELECT year, {_money('expenses_usd')} AS budget FROM monthly_expenses
                WHERE category = 'MARKETING' GROUP BY year)
  SELECT year, acquisition_channel, new_customers,
    round(100 * (budget / nullif(channels, 0)) / nullif(new_customers, 0)) / 100 AS cac_usd
  FROM gained JOIN marketing USING (year))""",
}

# Which CTE each object needs, so a query carries only its own inputs.
NEEDS = {
    "stg_customers": ["customers"], "stg_employees": ["employees"], "stg_expenses": ["expenses"],
    "stg_payments": ["payments"], "stg_subscriptions": ["subscriptions"],
    "stg_transactions": ["txns"],
    "dim_customers": ["stg_customers"], "dim_employees": ["stg_employees"],
    "fact_expenses": ["stg_expenses"], "fact_payments": ["stg_payments"],
    "fact_subscriptions": ["stg_subscriptions"], "fact_transactions": ["stg_transactions"],
    "monthly_revenue": ["fact_transactions", "dim_date"],
    "monthly_expenses": ["fact_expenses", "dim_date"],
    "monthly_mrr": ["fact_subscriptions", "dim_customers", "dim_date"],
    "quarterly_new_customers": ["dim_customers", "dim_date"],
    "monthly_fcf": ["monthly_revenue", "monthly_expenses"],
    "cac_by_channel": ["monthly_expenses", "quarterly_new_customers"],
}


def _ctes(*names: str) -> str:
    """The WITH clause holding ``names`` and everything they depend on."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in NEEDS.get(n, []):
            visit(dep)
        if n not in order:
            order.append(n)

    for n in names:
        visit(n)
    parts = []
    for n in order:
        if n in SPECS:
            parts.append(clean_cte(SPECS[n]))
        elif n == "dim_date":
            parts.append(DIM_DATE_CTE)
        else:
            parts.append({**STG, **MARTS, **VIEWS}[n])
    return "WITH " + ",\n".join(parts) + "\n"


def _select_all(name: str) -> str:
    return _ctes(name) + f"SELECT * FROM {name}"


LOST_RECURRING_REVENUE_SQL = f"""SELECT d.year, d.month, plan, count(DISTINCT subscription_key) AS subscription_count,
  {_money('monthly_price_usd')} AS churned_mrr_usd
  FROM fact_subscriptions JOIN dim_date d ON end_date_key = date_key GROUP BY ALL"""

SALES_AND_PAYMENTS_SQL = f"""SELECT CAST(first_key // 10000 AS INTEGER) AS year, CAST(first_key // 100 % 100 AS INTEGER) AS month,
  count(*) AS sale_count, {_money('sold')} AS revenue_usd, {_money('paid')} AS paid_usd,
  count(*) FILTER (WHERE sold - paid >= 0.005) AS unpaid_sales,
  COALESCE(CAST(sum(sold - paid) FILTER (WHERE sold > paid) AS DOUBLE), 0) AS unpaid_usd,
  count(*) FILTER (WHERE paid - sold >= 0.005) AS overpaid_sales,
  COALESCE(CAST(sum(paid - sold) FILTER (WHERE paid > sold) AS DOUBLE), 0) AS overpaid_usd
  FROM (SELECT min(date_key) AS first_key, sum(CAST(total_usd AS DECIMAL(18,4))) AS sold,
          COALESCE((SELECT sum(CAST(p.amount_usd AS DECIMAL(18,4))) FROM fact_payments p
                    WHERE p.transaction_key = t.transaction_key), 0) AS paid
        FROM fact_transactions t JOIN dim_date USING (date_key) GROUP BY t.transaction_key)
  GROUP BY 1, 2"""

COHORT_REVENUE_SQL = f"""SELECT registered, channel, CAST(date_trunc('month', d.date_day) AS DATE) AS sale_month,
  any_value(size) AS cohort_customers, count(DISTINCT m.customer_key) AS buyers, {_money('f.total_usd')} AS revenue_usd
  FROM (SELECT *, count(*) OVER (PARTITION BY registered, channel) AS size FROM (
          SELECT DISTINCT CAST(date_trunc('month', date_day) AS DATE) AS registered, acquisition_channel AS channel, customer_key
          FROM dim_customers JOIN dim_date ON registration_date_key = date_key WHERE customer_key IS NOT NULL)) m
  JOIN fact_transactions f ON f.customer_key = m.customer_key JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY 1, 2, 3"""

SALARIES_AND_PAYROLL_SQL = f"""SELECT year, month,
  (SELECT count(DISTINCT employee_key) FROM dim_employees WHERE hire_date_key <= last_key) AS headcount,
  COALESCE((SELECT {_money('salary_usd')} FROM dim_employees WHERE hire_date_key <= last_key), 0) AS salaries_usd,
  COALESCE((SELECT {_money('expenses_usd')} FROM monthly_expenses e
            WHERE e.year = m.year AND e.month = m.month AND category = 'PAYROLL'), 0) AS payroll_expenses_usd
  FROM (SELECT year, month, max(date_key) AS last_key FROM dim_date GROUP BY year, month) m"""


def reference_queries() -> dict[str, str]:
    q = {name: _select_all(name) for name in list(STG) + list(MARTS) + list(VIEWS)}
    q["dedup_transactions"] = "SELECT DISTINCT * FROM txns"
    q["drop_negative_amounts"] = _drop_negative_sql()
    q["coerce_dates"] = (f"SELECT subscription_id, customer_id, plan, {_parse('start_date')} AS start_date, "
                         f"{_parse('end_date')} AS end_date, status, monthly_price_usd FROM subscriptions")
    q["new_customers_by_quarter"] = _ctes("quarterly_new_customers") + (
        "SELECT year, quarter, country, acquisition_channel, CAST(sum(new_customers) AS BIGINT) "
        "AS new_customers FROM quarterly_new_customers GROUP BY 1, 2, 3, 4")
    q["mrr_for_month"] = _ctes("monthly_mrr") + (
        f"SELECT '2024-08' AS period, {_money('mrr_usd')} AS mrr_total_usd "
        "FROM monthly_mrr WHERE year = 2024 AND month = 8")
    q["new_customers_in_quarter"] = _ctes("quarterly_new_customers") + (
        "SELECT 'Q1' AS quarter, CAST(sum(new_customers) AS BIGINT) AS new_customers "
        "FROM quarterly_new_customers WHERE year = 2024 AND quarter = 'Q1'")
    q["category_spend_in_period"] = _ctes("monthly_expenses") + (
        f"SELECT 'MARKETING' AS category, {_money('expenses_usd')} AS expenses_usd FROM monthly_expenses "
        "WHERE year = 2024 AND month <= 6 AND category = 'MARKETING'")
    q["fcf_for_month"] = _ctes("monthly_fcf") + (
        "SELECT printf('%04d-%02d', year, month) AS period, revenue_usd, expenses_usd, fcf_usd "
        "FROM monthly_fcf WHERE year = 2024 AND month = 12")
    q["top_revenue_country"] = _ctes("monthly_revenue") + (
        f"SELECT country, CAST(2024 AS INTEGER) AS year, {_money('revenue_usd')} AS revenue_usd "
        "FROM monthly_revenue WHERE year = 2024 GROUP BY country "
        "ORDER BY revenue_usd DESC, country ASC NULLS LAST LIMIT 1")
    q["average_cac"] = _ctes("cac_by_channel") + (
        "SELECT CAST(year AS INTEGER) AS year, round(avg(cac_usd), 0) AS avg_cac_usd "
        "FROM cac_by_channel WHERE year = 2024 GROUP BY year")
    q["transactions_with_customer"] = _ctes("fact_transactions", "dim_customers") + (
        "SELECT f.transaction_key, f.customer_key, c.country, c.segment, f.total_usd "
        "FROM fact_transactions f JOIN dim_customers c ON f.customer_key = c.customer_key")
    q["revenue_by_segment"] = _ctes("fact_transactions", "dim_customers", "dim_date") + (
        f"SELECT d.year, d.month, c.segment, count(*) AS transaction_count, "
        f"{_money('f.total_usd')} AS revenue_usd FROM fact_transactions f "
        "JOIN dim_customers c ON f.customer_key = c.customer_key "
        "JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1, 2, 3")
    q["fx_current_rate"] = _fx_sales() + (
        "SELECT s.transaction_key, s.customer_key, s.date_key, s.total_local_currency, "
        "c.code AS currency, c.usd_conv_rate, s.total_local_currency * c.usd_conv_rate "
        "AS total_usd_equivalent, s.country FROM sales s JOIN currencies c ON s.currency_key = c.currency_key")
    q["fx_historical_rate"] = _fx_sales() + (
        "SELECT s.transaction_key, s.date_key, s.total_local_currency, r.usd_conv_rate, "
        "s.total_local_currency * r.usd_conv_rate AS total_usd FROM sales s "
        "JOIN daily_rates r ON s.currency_key = r.currency_key AND s.date_key = r.date_key")
    q["usd_monthly_revenue"] = _fx_sales() + (
        "SELECT d.year, d.month, c.code AS currency, count(*) AS transaction_count, "
        "sum(s.total_local_currency * r.usd_conv_rate) AS revenue_usd FROM sales s "
        "JOIN daily_rates r ON s.currency_key = r.currency_key AND s.date_key = r.date_key "
        "JOIN dim_date d ON s.date_key = d.date_key JOIN currencies c ON s.currency_key = c.currency_key "
        "GROUP BY 1, 2, 3")
    q["expense_category_share"] = _ctes("monthly_expenses") + (
        f"SELECT category, total_usd, row_count, round_even(total_usd / sum(total_usd) OVER () * 100 * 100, 0)"
        f" / 100 AS pct FROM (SELECT category, {_money('expenses_usd')} AS total_usd, count(expenses_usd) "
        "AS row_count FROM monthly_expenses WHERE category IS NOT NULL GROUP BY category)")
    q["mrr_plan_share"] = _ctes("monthly_mrr") + (
        "SELECT plan, mrr_total_usd, subscription_months, "
        "round_even(mrr_total_usd / sum(mrr_total_usd) OVER () * 100 * 100, 0) / 100 AS pct "
        f"FROM (SELECT plan, COALESCE({_money('mrr_usd')}, 0.0) AS mrr_total_usd, "
        "CAST(sum(subscription_count) AS BIGINT) AS subscription_months FROM monthly_mrr "
        "WHERE plan IS NOT NULL GROUP BY plan)")
    q["monthly_series"] = _ctes("monthly_revenue", "monthly_expenses", "monthly_mrr") + SERIES_SQL
    q["churned_mrr"] = _ctes("fact_subscriptions", "dim_date") + LOST_RECURRING_REVENUE_SQL
    q["payments_coverage"] = _ctes("fact_transactions", "fact_payments", "dim_date") + SALES_AND_PAYMENTS_SQL
    q["cohort_revenue"] = _ctes("fact_transactions", "dim_customers", "dim_date") + COHORT_REVENUE_SQL
    q["headcount_cost"] = _ctes("dim_employees", "monthly_expenses") + SALARIES_AND_PAYROLL_SQL
    q["supplier_concentration"] = _ctes("fact_expenses") + SPEND_PER_SUPPLIER_SQL
    q["receivables_aging"] = _ctes("fact_transactions", "fact_payments") + OPEN_RECEIVABLES_SQL
    q["currency_effect"] = _fx_sales() + MOVED_RATES_SQL
    q["cac_payback"] = _ctes("fact_transactions", "dim_customers", "dim_date", "cac_by_channel") + PAYBACK_SQL
    q["monthly_mrr_open_ended"] = _open_ended_mrr_sql()
    q["null_profile"] = _null_profile_sql()
    q["read_source_files"] = _source_sizes_sql()
    q["check_unique"] = _unique_checks_sql()
    q["check_not_null"] = _not_null_checks_sql()
    q["check_relationships"] = _relationship_checks_sql()
    return q


SERIES_SQL = f"""SELECT 'revenue' AS series, make_date(year, month, 1) AS period,
  COALESCE({_money('revenue_usd')}, 0.0) AS value FROM monthly_revenue GROUP BY year, month
UNION ALL SELECT 'expenses', make_date(year, month, 1), COALESCE({_money('expenses_usd')}, 0.0)
  FROM monthly_expenses GROUP BY year, month
UNION ALL SELECT 'mrr', make_date(year, month, 1), COALESCE({_money('mrr_usd')}, 0.0)
  FROM monthly_mrr GROUP BY year, month"""


def _drop_negative_sql() -> str:
    spec = SPECS["txns"]
    ctes = ["d AS (SELECT DISTINCT * FROM txns)"]
    prev = "d"
    for i, c in enumerate(spec.amount_columns):
        ctes.append(f"f{i} AS (SELECT count(*) FILTER (WHERE {c} < 0) > 0 AS has_negative FROM {prev})")
        ctes.append(f"k{i} AS (SELECT p.* FROM {prev} p, f{i} WHERE NOT f{i}.has_negative "
                    f"OR (p.{c} >= 0 AND NOT isnan(p.{c})))")
        prev = f"k{i}"
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {prev}"


def _fx_sales() -> str:
    base = _ctes("txns", "dim_date").rstrip("\n")
    return base + f""",
sales AS (SELECT CAST(transaction_id AS VARCHAR) AS transaction_key,
  CAST(customer_id AS VARCHAR) AS customer_key, {_key('date')} AS date_key, currency_key,
  total_local_currency, upper(trim(country, ' ')) AS country
  FROM raw_transactions WHERE transaction_id IS NOT NULL AND total_usd > 0)
"""


STG_SUBSCRIPTIONS_OPEN_ENDED = """stg_subscriptions AS (SELECT CAST(subscription_id AS VARCHAR) AS subscription_id,
  CAST(customer_id AS VARCHAR) AS customer_id, upper(trim(plan, ' ')) AS plan,
  CASE WHEN end_date IS NULL THEN start_date WHEN start_date <= end_date THEN start_date
       ELSE end_date END AS start_date,
  CASE WHEN start_date IS NULL THEN end_date WHEN start_date <= end_date THEN end_date
       WHEN end_date IS NULL THEN NULL ELSE start_date END AS end_date,
  upper(trim(status, ' ')) AS status, monthly_price_usd
  FROM raw_subscriptions WHERE subscription_id IS NOT NULL)"""


def _open_ended_mrr_sql() -> str:
    return _ctes("monthly_mrr").replace(STG["stg_subscriptions"], STG_SUBSCRIPTIONS_OPEN_ENDED) + \
        "SELECT * FROM monthly_mrr"


def _null_profile_sql() -> str:
    parts = []
    for spec in FINANCE_SOURCES:
        for f in spec.schema.fields:
            cond = f"{f.name} IS NULL"
            if f.dataType.typeName() == "double":
                cond += f" OR isnan({f.name})"
            parts.append(f"SELECT '{spec.name}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) FILTER (WHERE {cond}) AS null_count FROM {spec.name}")
    return "\nUNION ALL ".join(parts)


def _source_sizes_sql() -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{s.name}' AS table_name, count(*) AS row_count, "
        f"CAST({len(s.schema.fields)} AS INTEGER) AS column_count FROM {s.name}"
        for s in FINANCE_SOURCES)


def _check_ctes() -> str:
    return _ctes("txns", "payments", "expenses", "customers", "employees", "subscriptions",
                 "dim_customers", "dim_employees", "dim_date", "fact_expenses", "fact_payments",
                 "fact_subscriptions", "fact_transactions")


def _unique_checks_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'unique' AS check_name, "
             f"count(*) AS failures FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
             f"GROUP BY {c} HAVING count(*) > 1)" for t, c in UNIQUE_CHECKS]
    return _check_ctes() + "SELECT *, failures = 0 AS passed FROM (" + "\nUNION ALL ".join(parts) + ")"


def _not_null_checks_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, "
             f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {t}"
             for t, cols in NOT_NULL_CHECKS for c in cols]
    return _check_ctes() + "SELECT *, failures = 0 AS passed FROM (" + "\nUNION ALL ".join(parts) + ")"


def _relationship_checks_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'relationships' AS check_name, "
             f"count(*) AS failures FROM {t} x WHERE x.{c} IS NOT NULL AND NOT EXISTS "
             f"(SELECT 1 FROM {p} y WHERE y.{pc} = x.{c})"
             for t, c, p, pc in RELATIONSHIP_CHECKS]
    return _check_ctes() + "SELECT *, failures = 0 AS passed FROM (" + "\nUNION ALL ".join(parts) + ")"


SPEND_PER_SUPPLIER_SQL = f"""SELECT year, category, provider, spend, 100 * spend / sum(spend) OVER (PARTITION BY year, category),
  100 * spend / sum(spend) OVER (PARTITION BY year)
FROM (SELECT date_key // 10000 AS year, category, provider, {_money('amount_usd')} AS spend
      FROM fact_expenses WHERE date_key // 10000 = 2024 GROUP BY ALL)"""

OPEN_RECEIVABLES_SQL = f"""SELECT customer, count(*), sum(owed), coalesce(sum(owed) FILTER (days <= 30), 0), coalesce(sum(owed) FILTER (days BETWEEN 31 AND 60), 0),
  coalesce(sum(owed) FILTER (days BETWEEN 61 AND 90), 0), coalesce(sum(owed) FILTER (days > 90), 0)
FROM (SELECT customer, sold - coalesce((SELECT {_money('amount_usd')} FROM fact_payments p
          WHERE p.transaction_key = s.transaction_key AND coalesce(payment_date_key, 0) <= 20241231), 0) AS owed,
        DATE '2024-12-31' - strptime(first_day::VARCHAR, '%Y%m%d')::DATE AS days
      FROM (SELECT transaction_key, min(customer_key) AS customer, min(date_key) AS first_day, {_money('total_usd')} AS sold
            FROM fact_transactions WHERE date_key <= 20241231 GROUP BY transaction_key) s)
WHERE owed >= 0.005 GROUP BY customer"""


MOVED_RATES_SQL = """SELECT year, month, currency, count(*), sum(amount * rate), sum(amount * opening), sum(amount * rate) / nullif(sum(amount * opening), 0)
FROM (SELECT s.date_key // 10000 AS year, s.date_key // 100 % 100 AS month, c.code AS currency, s.total_local_currency AS amount,
        (SELECT arg_max(usd_conv_rate, (r.date_key, r.conv_rate_key)) FROM daily_rates r
         WHERE r.currency_key = s.currency_key AND r.date_key <= s.date_key) AS rate,
        (SELECT arg_max(usd_conv_rate, (r.date_key, r.conv_rate_key)) FROM daily_rates r
         WHERE r.currency_key = s.currency_key AND r.date_key < 20240101) AS opening
      FROM sales s JOIN currencies c USING (currency_key)
      WHERE s.date_key // 10000 = 2024 AND NOT isnan(s.total_local_currency))
WHERE rate IS NOT NULL AND opening IS NOT NULL GROUP BY ALL"""

PAYBACK_SQL = f"""SELECT channel, n, brought, cac_usd, brought >= cac_usd
FROM (SELECT channel, n, sum(earned / members) OVER (PARTITION BY channel ORDER BY n) AS brought
      FROM (SELECT channel, n, count(*) AS members, coalesce({_money('spent')}, 0) AS earned
            FROM (SELECT g.*, n, (SELECT sum(total_usd) FROM fact_transactions f WHERE f.customer_key = g.customer_key
                                  AND f.date_key // 100 = 202400 + g.registered + n) AS spent
                  FROM (SELECT DISTINCT registration_date_key // 100 % 100 AS registered, acquisition_channel AS channel, customer_key
                        FROM dim_customers WHERE registration_date_key // 10000 = 2024 AND customer_key IS NOT NULL) g, range(12) months(n)
                  WHERE registered + n <= 12)
            GROUP BY channel, n))
LEFT JOIN (SELECT * FROM cac_by_channel WHERE year = 2024) ON channel IS NOT DISTINCT FROM acquisition_channel"""

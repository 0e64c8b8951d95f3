"""Declared schemas and cleaning rules of the finance sources.

Each raw export is described once here: its columns and types as they
arrive, which text columns hold dates, which numeric columns hold amounts
(in the order the cleaning rule visits them), and the name of the raw table
it becomes.  Everything downstream reads these declarations instead of
repeating column lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class SourceSpec:
    name: str
    raw_table: str
    schema: T.StructType
    date_columns: tuple[str, ...]
    amount_columns: tuple[str, ...]
    id_column: str
    monthly: bool = False  # stored by month of the first date column, otherwise by year


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()

TRANSACTIONS = SourceSpec(
    name="txns",
    raw_table="raw_transactions",
    schema=_schema(
        ("transaction_id", L), ("customer_id", L), ("product_id", S), ("date", S),
        ("country", S), ("quantity", L), ("unit_price_usd", D), ("total_usd", D),
        ("currency_key", I), ("total_local_currency", D),
    ),
    date_columns=("date",),
    amount_columns=("total_usd", "unit_price_usd", "quantity"),
    id_column="transaction_id",
    monthly=True,
)

PAYMENTS = SourceSpec(
    name="payments",
    raw_table="raw_payments",
    schema=_schema(
        ("payment_id", L), ("transaction_id", L), ("payment_date", S), ("method", S),
        ("amount_usd", D),
    ),
    date_columns=("payment_date",),
    amount_columns=("amount_usd",),
    id_column="payment_id",
    monthly=True,
)

EXPENSES = SourceSpec(
    name="expenses",
    raw_table="raw_expenses",
    schema=_schema(
        ("expense_id", L), ("date", S), ("provider", S), ("category", S),
        ("amount_usd", D), ("country", S),
    ),
    date_columns=("date",),
    amount_columns=("amount_usd",),
    id_column="expense_id",
    monthly=True,
)

CUSTOMERS = SourceSpec(
    name="customers",
    raw_table="raw_customers",
    schema=_schema(
        ("customer_id", L), ("country", S), ("acquisition_channel", S), ("segment", S),
        ("registration_date", S),
    ),
    date_columns=("registration_date",),
    amount_columns=(),
    id_column="customer_id",
)

EMPLOYEES = SourceSpec(
    name="employees",
    raw_table="raw_employees",
    schema=_schema(
        ("employee_id", L), ("area", S), ("salary_usd", D), ("country", S), ("hire_date", S),
    ),
    date_columns=("hire_date",),
    amount_columns=("salary_usd",),
    id_column="employee_id",
)

SUBSCRIPTIONS = SourceSpec(
    name="subscriptions",
    raw_table="raw_subscriptions",
    schema=_schema(
        ("subscription_id", L), ("customer_id", L), ("plan", S), ("start_date", S),
        ("end_date", S), ("status", S), ("monthly_price_usd", D),
    ),
    date_columns=("start_date", "end_date"),
    amount_columns=("monthly_price_usd",),
    id_column="subscription_id",
)

# The six finance exports, in the order jobs process and report them.
FINANCE_SOURCES: tuple[SourceSpec, ...] = (
    TRANSACTIONS, PAYMENTS, EXPENSES, CUSTOMERS, EMPLOYEES, SUBSCRIPTIONS,
)
SOURCES_BY_NAME = {spec.name: spec for spec in FINANCE_SOURCES}

# Reference tables for currency conversion; small and fixed in size.
CURRENCIES_SCHEMA = _schema(
    ("currency_key", I), ("code", S), ("currency_name", S), ("country", S),
    ("usd_conv_rate", D), ("last_updated_at", T.DateType()),
)
DAILY_RATES_SCHEMA = _schema(
    ("conv_rate_key", I), ("currency_key", I), ("date_key", I), ("usd_conv_rate", D),
)
REFERENCE_SCHEMAS = {"currencies": CURRENCIES_SCHEMA, "daily_rates": DAILY_RATES_SCHEMA}

"""The finance model: every layer from sources to KPI views, built lazily.

``FinanceModel`` holds the six cleaned raw tables and derives staging
tables, the star schema and the KPI views from them on first use.  Nothing
runs until an output is written or collected, so Catalyst plans each output
from the scan up, pruning columns and pushing filters to the files.  The
same model is built either from the source exports (cleaning on the way)
or from raw tables already written by the ingest job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import analysis, kpis, marts, staging
from ledgerflow.operators.cleaning import clean_source
from ledgerflow.operators.marts import CALENDAR_END, CALENDAR_START
from ledgerflow.session import new_work_dir
from ledgerflow.sources.readers import read_source, read_sources
from ledgerflow.sources.schemas import FINANCE_SOURCES

# Names of the staging, mart and view objects, in build order.
STAGING_TABLES = ("stg_customers", "stg_employees", "stg_expenses", "stg_payments",
                  "stg_subscriptions", "stg_transactions")
MART_TABLES = ("dim_date", "dim_customers", "dim_employees", "fact_expenses", "fact_payments",
               "fact_subscriptions", "fact_transactions")
KPI_VIEWS = ("monthly_revenue", "monthly_expenses", "monthly_mrr", "quarterly_new_customers",
             "monthly_fcf", "cac_by_channel")
# The views that the analysis reads, and the marts that each is computed from.
ANALYSED_VIEWS = {"monthly_revenue": ("fact_transactions",), "monthly_expenses": ("fact_expenses",),
                  "monthly_mrr": ("fact_subscriptions", "dim_customers")}


def materialize(frames: dict[str, DataFrame], max_parallel: int = 4) -> dict[str, DataFrame]:
    """Compute several DataFrames once each and read them back as Parquet tables.

    They are written to the cluster's shared folder, so the data survives the
    loss of an executor, from a few threads so that independent jobs run side
    by side.  Reports that read one layer many times read the stored columns
    they need instead of re-deriving the layer in every branch of a large plan.
    """
    spark = next(iter(frames.values())).sparkSession
    folder = new_work_dir(spark, "layers")

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(frames)))) as pool:
        futures = {name: pool.submit(store, name, df) for name, df in frames.items()}
        return {name: fut.result() for name, fut in futures.items()}


class FinanceModel:
    """Lazy layers of the warehouse over one set of raw tables."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame],
                 start: date = CALENDAR_START, end: date = CALENDAR_END,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.raw = raw
        self.start = start
        self.end = end
        self._tables = dict(tables or {})

    @classmethod
    def from_sources(cls, spark: SparkSession, data_dir: str, **kw) -> "FinanceModel":
        """Read the six exports and clean each one."""
        sources = read_sources(spark, data_dir)
        raw = {spec.raw_table: clean_source(sources[spec.name], spec) for spec in FINANCE_SOURCES}
        return cls(spark, raw, **kw)

    @classmethod
    def from_source(cls, spark: SparkSession, data_dir: str, names: tuple[str, ...], **kw) -> "FinanceModel":
        """Read and clean only the named exports (for jobs that need few)."""
        specs = [s for s in FINANCE_SOURCES if s.name in names]
        raw = {s.raw_table: clean_source(read_source(spark, data_dir, s.name), s) for s in specs}
        return cls(spark, raw, **kw)

    # ------------------------------------------------------------ staging
    def _get(self, name: str, build):
        if name not in self._tables:
            self._tables[name] = build()
        return self._tables[name]

    @property
    def stg_customers(self) -> DataFrame:
        return self._get("stg_customers", lambda: staging.stg_customers(self.raw["raw_customers"]))

    @property
    def stg_employees(self) -> DataFrame:
        return self._get("stg_employees", lambda: staging.stg_employees(self.raw["raw_employees"]))

    @property
    def stg_expenses(self) -> DataFrame:
        return self._get("stg_expenses", lambda: staging.stg_expenses(self.raw["raw_expenses"]))

    @property
    def stg_payments(self) -> DataFrame:
        return self._get("stg_payments", lambda: staging.stg_payments(self.raw["raw_payments"]))

    @property
    def stg_subscriptions(self) -> DataFrame:
        return self._get("stg_subscriptions",
                         lambda: staging.stg_subscriptions(self.raw["raw_subscriptions"]))

    @property
    def stg_transactions(self) -> DataFrame:
        return self._get("stg_transactions",
                         lambda: staging.stg_transactions(self.raw["raw_transactions"]))

    # ------------------------------------------------------------ marts
    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: marts.dim_date(self.spark, self.start, self.end))

    @property
    def dim_customers(self) -> DataFrame:
        return self._get("dim_customers", lambda: marts.dim_customers(self.stg_customers))

    @property
    def dim_employees(self) -> DataFrame:
        return self._get("dim_employees", lambda: marts.dim_employees(self.stg_employees))

    @property
    def fact_expenses(self) -> DataFrame:
        return self._get("fact_expenses", lambda: marts.fact_expenses(self.stg_expenses))

    @property
    def fact_payments(self) -> DataFrame:
        return self._get("fact_payments", lambda: marts.fact_payments(self.stg_payments))

    @property
    def fact_subscriptions(self) -> DataFrame:
        return self._get("fact_subscriptions", lambda: marts.fact_subscriptions(self.stg_subscriptions))

    @property
    def fact_transactions(self) -> DataFrame:
        return self._get("fact_transactions", lambda: marts.fact_transactions(self.stg_transactions))

    # ------------------------------------------------------------ views
    @property
    def monthly_revenue(self) -> DataFrame:
        return self._get("monthly_revenue",
                         lambda: kpis.monthly_revenue(self.fact_transactions, self.start, self.end))

    @property
    def monthly_expenses(self) -> DataFrame:
        return self._get("monthly_expenses",
                         lambda: kpis.monthly_expenses(self.fact_expenses, self.start, self.end))

    @property
    def monthly_mrr(self) -> DataFrame:
        return self._get("monthly_mrr", lambda: kpis.monthly_mrr(
            self.fact_subscriptions, self.dim_customers, self.start, self.end))

    @property
    def quarterly_new_customers(self) -> DataFrame:
        return self._get("quarterly_new_customers",
                         lambda: kpis.quarterly_new_customers(self.dim_customers, self.start, self.end))

    @property
    def monthly_fcf(self) -> DataFrame:
        return self._get("monthly_fcf",
                         lambda: kpis.monthly_fcf(self.monthly_revenue, self.monthly_expenses))

    @property
    def cac_by_channel(self) -> DataFrame:
        return self._get("cac_by_channel",
                         lambda: kpis.cac_by_channel(self.monthly_expenses, self.quarterly_new_customers))

    def table(self, name: str) -> DataFrame:
        """Any layer by name (raw, staging, mart or view)."""
        if name in self.raw:
            return self.raw[name]
        return getattr(self, name)

    def materialized_raw(self) -> "FinanceModel":
        """The same model over stored copies of the cleaned raw tables."""
        return FinanceModel(self.spark, materialize(self.raw), self.start, self.end)

    def materialized(self, names: tuple[str, ...] | list[str]) -> "FinanceModel":
        """The same model with the named layers stored once and read back."""
        stored = materialize({n: self.table(n) for n in names})
        return FinanceModel(self.spark, self.raw, self.start, self.end, tables={**self._tables, **stored})

    def check_tables(self) -> dict[str, DataFrame]:
        """The raw and mart tables the declared checks read."""
        out = dict(self.raw)
        for name in MART_TABLES:
            out[name] = self.table(name)
        return out


class Analysis:
    """The analysis step over the three KPI views it reads."""

    def __init__(self, monthly_revenue: DataFrame, monthly_expenses: DataFrame, monthly_mrr: DataFrame):
        self.monthly_revenue = monthly_revenue
        self.monthly_expenses = monthly_expenses
        self.monthly_mrr = monthly_mrr

    @classmethod
    def of(cls, model: FinanceModel, stored: bool = False) -> "Analysis":
        """The analysis of a model's views; ``stored`` computes the three views
        once (they are small aggregates) for reports that read them often."""
        views = cls(model.monthly_revenue, model.monthly_expenses, model.monthly_mrr)
        return views.stored() if stored else views

    def stored(self) -> "Analysis":
        """The same analysis over copies of its three small views, stored once."""
        views = materialize({"revenue": self.monthly_revenue, "expenses": self.monthly_expenses, "mrr": self.monthly_mrr}, max_parallel=3)
        return Analysis(views["revenue"], views["expenses"], views["mrr"])

    @classmethod
    def from_views(cls, spark: SparkSession) -> "Analysis":
        """Read the published views whole, by name; a missing view raises
        ``RuntimeError`` naming it."""
        views = []
        for name in ("monthly_revenue", "monthly_expenses", "monthly_mrr"):
            try:
                views.append(spark.table(name))
            except AnalysisException as exc:
                raise RuntimeError(f"view '{name}' is not published; build the warehouse first") from exc
        return cls(*views)

    @cached_property
    def series(self) -> DataFrame:
        return analysis.monthly_series(self.monthly_revenue, self.monthly_expenses, self.monthly_mrr)

    @cached_property
    def trends(self) -> DataFrame:
        return analysis.trend_stats(self.series, ["series"])

    @cached_property
    def forecasts(self) -> DataFrame:
        return analysis.linear_forecast(self.series, ["series"])

    @cached_property
    def margin(self) -> DataFrame:
        return analysis.projected_margin(self.forecasts)

    @cached_property
    def category_share(self) -> DataFrame:
        return analysis.expense_category_share(self.monthly_expenses)

    @cached_property
    def plan_share(self) -> DataFrame:
        return analysis.mrr_plan_share(self.monthly_mrr)

    @cached_property
    def digest(self) -> DataFrame:
        return analysis.financial_digest(
            self.monthly_expenses, self.monthly_revenue, self.monthly_mrr,
            self.category_share, self.plan_share, self.trends, self.margin)

    @cached_property
    def outlook(self) -> DataFrame:
        return analysis.outlook_rows(self.forecasts, self.trends)


import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.functions.labels import normalize_label
from ledgerflow.operators import kpis, marts
from ledgerflow.operators.staging import repair_date_range


def test_labels_trim_spaces_only_and_upper_case(spark):
    df = spark.createDataFrame([(" perú ",), ("Perú",), ("Peru ",), (None,)], "c string")
    got = [r.n for r in df.select(normalize_label("c").alias("n")).collect()]
    assert got == ["PERÚ", "PERÚ", "PERU ", None]


def test_repair_date_range(spark):
    d = dt.datetime
    rows = [(d(2024, 4, 10), d(2024, 2, 10)), (d(2024, 2, 1), None), (None, d(2024, 3, 1))]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    s, e = repair_date_range(F.col("s"), F.col("e"))
    got = [(r.s, r.e) for r in df.select(s.alias("s"), e.alias("e")).collect()]
    assert got == [(d(2024, 2, 10), d(2024, 4, 10)), (None, None), (d(2024, 3, 1), d(2024, 3, 1))]
    s, e = repair_date_range(F.col("s"), F.col("e"), open_ended=True)
    assert df.select(s.alias("s"), e.alias("e")).collect()[1] == (d(2024, 2, 1), None)


def test_dim_date_2024(spark):
    cal = marts.dim_date(spark)
    rows = {r.date_day: r for r in cal.collect()}
    assert len(rows) == 366
    assert sum(r.is_weekend for r in rows.values()) == 104
    assert rows[dt.date(2024, 1, 1)].week_of_year == 1
    assert rows[dt.date(2024, 12, 31)].week_of_year == 53
    assert rows[dt.date(2024, 5, 15)].quarter == "Q2"
    assert rows[dt.date(2024, 5, 15)].date_key == 20240515


def _subs(spark, rows):
    schema = ("subscription_key string, customer_key string, start_date_key int, end_date_key int, "
              "plan string, status string, monthly_price_usd double")
    return spark.createDataFrame(rows, schema)


def test_mrr_snapshot_on_first_of_month(spark):
    subs = _subs(spark, [
        ("1", "c", 20240101, 20240301, "P", "ACTIVE", 10.0),
        ("2", "c", 20240115, 20240302, "P", "ACTIVE", 20.0),
        ("3", "c", 20240202, 20240228, "P", "ACTIVE", 40.0),
        ("4", "c", 20240210, 20240410, "P", "ACTIVE", 5.0),
        ("5", "c", 20240101, 20241231, "P", "CANCELLED", 80.0),
    ])
    customers = spark.createDataFrame([("c", "X")], "customer_key string, country string")
    got = {r.month: r.mrr_usd for r in kpis.monthly_mrr(subs, customers).collect()}
    assert got == {1: 10.0, 2: 30.0, 3: 25.0, 4: 5.0}


def test_mrr_expansion_equals_inequality_join(spark, sf001):
    from ledgerflow.plans.model import FinanceModel
    model = FinanceModel.from_source(spark, sf001, ("subscriptions", "customers"))
    subs = model.fact_subscriptions.filter(F.col("status") == "ACTIVE")
    months = model.dim_date.filter(F.col("day") == 1).select("date_key")
    brute = (subs.join(months, (subs.start_date_key <= months.date_key) &
                       (subs.end_date_key.isNull() | (subs.end_date_key > months.date_key)))
             .groupBy("subscription_key").count())
    fast = kpis.subscription_months(subs).groupBy("subscription_key").count()
    assert sorted(brute.collect()) == sorted(fast.collect())


def test_quarterly_rows_are_per_month(spark):
    dim = spark.createDataFrame(
        [("1", "X", "ADS", "S", 20240105), ("2", "X", "ADS", "S", 20240210)],
        "customer_key string, country string, acquisition_channel string, segment string, "
        "registration_date_key int")
    rows = kpis.quarterly_new_customers(dim).collect()
    assert len(rows) == 2 and all(r.new_customers == 1 and r.quarter == "Q1" for r in rows)


def test_fcf_one_sided_months(spark):
    rev = spark.createDataFrame([(2024, 1, "X", 1, 100.0)],
                                "year int, month int, country string, transaction_count long, revenue_usd double")
    exp = spark.createDataFrame([(2024, 3, "X", "C", 30.0)],
                                "year int, month int, country string, category string, expenses_usd double")
    got = {r.month: r.fcf_usd for r in kpis.monthly_fcf(rev, exp).collect()}
    assert got == {1: 100.0, 3: -30.0}


def test_cac_is_spend_split_over_channels_then_customers(spark):
    from ledgerflow.operators.questions import average_cac
    exp = spark.createDataFrame([(2024, 1, "X", "MARKETING", 1200.0)],
                                "year int, month int, country string, category string, expenses_usd double")
    q = spark.createDataFrame([(2024, "Q1", "X", "A", 3), (2024, "Q1", "X", "B", 2), (2024, "Q2", "X", None, 4)],
                              "year int, quarter string, country string, acquisition_channel string, new_customers long")
    cac = kpis.cac_by_channel(exp, q)
    got = {r.acquisition_channel: r.cac_usd for r in cac.collect()}
    assert got == {"A": 200.0, "B": 300.0, None: 150.0}
    assert average_cac(cac.filter(F.col("acquisition_channel").isNotNull())).first().avg_cac_usd == 250.0

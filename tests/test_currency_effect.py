"""Hand-worked rates that move within the year, and amounts too large to sum."""

import pytest

from ledgerflow.functions.money import money_sum
from ledgerflow.operators.fx import currency_effect


def test_revenue_from_moved_rates(spark):
    sales = spark.createDataFrame([
        (1, 20240106, 600.0), (1, 20240106, 400.0),  # a Saturday takes Friday's rate
        (1, 20240103, 100.0),  # before the year's first rate the opening rate holds
        (1, 20240201, float("nan")), (1, 20240201, None), (1, None, 5.0), (1, 20250101, 5.0), (None, 20240106, 5.0),
        (2, 20240106, 5.0),  # no opening rate
        (3, 20240106, 5.0),  # not among the currencies
        (4, 20240401, 10.0), (4, 20240401, -10.0),
    ], "currency_key int, date_key int, total_local_currency double")
    rates = spark.createDataFrame([
        (1, 1, 20231229, 0.05), (2, 1, 20231201, 9.0), (3, 1, 20240105, 0.01), (4, 1, 20240105, 0.055), (5, 1, 20240108, 7.0),
        (6, 2, 20240102, 1.0), (7, 3, 20231229, 1.0), (8, 4, 20231229, 2.0),
    ], "conv_rate_key int, currency_key int, date_key int, usd_conv_rate double")
    codes = spark.createDataFrame([(1, "MXN"), (2, "EUR"), (4, "PEN")], "currency_key int, code string")
    got = {(r.year, r.month, r.currency): tuple(r)[3:] for r in currency_effect(sales, rates, codes).collect()}
    assert got == {(2024, 1, "MXN"): (3, 60.0, 55.0, pytest.approx(60 / 55)), (2024, 4, "PEN"): (2, 0.0, 0.0, None)}


def test_amounts_too_large_are_errors(spark):
    def total(*amounts):
        return spark.createDataFrame([(a,) for a in amounts], "usd double").agg(money_sum("usd")).first()[0]

    assert total(9e19, 0.5, None, float("nan"), float("inf")) == 9e19
    assert total(None, float("nan")) is None
    with pytest.raises(Exception, match="too large to sum"):
        total(1.0, -1e20)

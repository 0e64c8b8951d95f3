import datetime as dt

import numpy as np
import pytest

from ledgerflow.operators import analysis


def series_df(spark, values, key="s", months=None):
    months = months or list(range(1, len(values) + 1))
    rows = [(key, dt.date(2024, m, 1), float(v)) for m, v in zip(months, values)]
    return spark.createDataFrame(rows, "series string, period date, value double")


def trend(spark, values, months=None):
    rows = analysis.trend_stats(series_df(spark, values, months=months)).collect()
    return rows[0] if rows else None


def test_trend_example(spark):
    r = trend(spark, [100, 200, 600])
    assert (r.mean_usd, r.change_pct, r.volatility_pct, r.n_periods) == (300.0, 500.0, 70.7, 3)
    assert (r.max_usd, r.min_usd) == (600.0, 100.0)


def test_trend_zero_rules(spark):
    r = trend(spark, [100, 150])
    assert r.change_pct == 50.0 and r.volatility_pct is None
    r = trend(spark, [0, 100, 200, 300])
    assert r.change_pct == 0.0 and r.volatility_pct is None
    r = trend(spark, [100, 50, 0, 0])
    assert r.change_pct == -100.0 and r.volatility_pct == 35.4
    assert trend(spark, [42]) is None


def forecast(spark, values, months=None):
    rows = analysis.linear_forecast(series_df(spark, values, months=months)).orderBy("period").collect()
    return [(r.period, r.forecast_usd) for r in rows]


def test_forecast_examples(spark):
    assert [v for _, v in forecast(spark, [100, 200, 600])] == [800.0, 1050.0, 1300.0]
    assert [v for _, v in forecast(spark, [300, 200, 100])] == [0.0, 0.0, 0.0]
    assert forecast(spark, [100, 150]) == []


def test_forecast_positions_close_gaps(spark):
    got = forecast(spark, [100, 200, 300], months=[1, 2, 6])
    assert got == [(dt.date(2024, 7, 1), 400.0), (dt.date(2024, 8, 1), 500.0), (dt.date(2024, 9, 1), 600.0)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_forecast_matches_polyfit(spark, seed):
    rng = np.random.default_rng(seed)
    values = list(np.round(rng.uniform(1000, 90000, size=11), 2))
    coef = np.polyfit(np.arange(11), values, 1)
    expected = np.maximum(np.poly1d(coef)(np.arange(11, 14)), 0).round(2)
    got = [v for _, v in forecast(spark, values)]
    assert np.allclose(got, expected, atol=0.011)


def test_keyed_series_are_independent(spark):
    a = series_df(spark, [100, 200, 600], key="a")
    b = series_df(spark, [300, 200, 100], key="b")
    both = analysis.linear_forecast(a.unionByName(b)).collect()
    assert {(r.series, r.forecast_usd) for r in both} == {
        ("a", 800.0), ("a", 1050.0), ("a", 1300.0), ("b", 0.0)}


def test_margin_rules(spark):
    rows = [("revenue", dt.date(2025, 1, 1), 0.0), ("expenses", dt.date(2025, 1, 1), 50.0),
            ("revenue", dt.date(2025, 2, 1), 100.0), ("mrr", dt.date(2025, 2, 1), 7.0)]
    fc = spark.createDataFrame(rows, "series string, period date, forecast_usd double")
    got = {r.period.month: r for r in analysis.projected_margin(fc).collect()}
    assert (got[1].margin_usd, got[1].margin_pct) == (-50.0, 0.0)
    assert (got[2].margin_usd, got[2].margin_pct, got[2].mrr_forecast) == (None, None, 7.0)


def test_outlook_and_digest_agree(spark, sf001):
    from ledgerflow import jobs
    outlook = jobs.analysis_outlook(spark, sf001).collect()
    digest = jobs.analysis_digest(spark, sf001).collect()
    trend_rows = {(r.item, r.metric): r.value for r in digest if r.section == "trend"}
    for r in outlook:
        assert trend_rows[(r.series, "mean_usd")] == r.mean_usd
        assert trend_rows[(r.series, "n_periods")] == r.n_periods
    sections = {r.section for r in digest}
    assert sections == {"rows", "expense_category", "mrr_plan", "trend", "margin"}

"""Trend statistics and forecasts of the real monthly series, against a
plain pandas/NumPy computation of the same definitions."""

import numpy as np
import pandas as pd
import pytest

from ledgerflow import jobs


def brute_trend(values):
    s = pd.Series(values, dtype=float)
    change = 0.0 if s.iloc[0] == 0 else (s.iloc[-1] - s.iloc[0]) / s.iloc[0] * 100
    steps = s.pct_change().dropna()
    vol = steps.std() * 100
    return (round(s.mean(), 2), round(s.max(), 2), round(s.min(), 2), round(change, 1),
            None if not np.isfinite(vol) else round(vol, 1), len(s))


def test_trends_and_forecasts_match_brute_force(spark, sf001):
    series = jobs.series_per_month(spark, sf001).toPandas().sort_values(["series", "period"])
    trends = {r.series: r for r in jobs.series_trends(spark, sf001).collect()}
    forecasts = jobs.series_forecasts(spark, sf001).toPandas()
    for name, group in series.groupby("series"):
        values = group["value"].tolist()
        t = trends[name]
        expected = brute_trend(values)
        got = (t.mean_usd, t.max_usd, t.min_usd, t.change_pct, t.volatility_pct, t.n_periods)
        assert np.allclose([x for x in got if x is not None], [x for x in expected if x is not None],
                           atol=0.011)
        coef = np.polyfit(np.arange(len(values)), values, 1)
        want = np.maximum(np.poly1d(coef)(np.arange(len(values), len(values) + 3)), 0).round(2)
        mine = forecasts[forecasts.series == name].sort_values("period").forecast_usd.to_numpy()
        assert np.allclose(mine, want, atol=0.011)


def test_country_trends_equal_single_series_rule(spark, sf001):
    rev = jobs.revenue_per_month(spark, sf001).toPandas()
    rev = rev[rev.country.notna()]
    trends = {r.country: r for r in jobs.revenue_trend_per_country(spark, sf001).collect()}
    for country, group in rev.groupby("country"):
        monthly = group.groupby(["year", "month"]).revenue_usd.sum().sort_index().tolist()
        if len(monthly) < 2:
            assert country not in trends
            continue
        expected = brute_trend(monthly)
        t = trends[country]
        assert t.n_periods == expected[5]
        assert abs(t.mean_usd - expected[0]) <= 0.011


@pytest.mark.parametrize("view, amount, key, forecast, trend", [
    (jobs.revenue_per_month, "revenue_usd", "country", jobs.revenue_forecast_per_country, jobs.revenue_trend_per_country),
    (jobs.recurring_revenue_per_month, "mrr_usd", "plan", jobs.recurring_revenue_forecast_per_plan, None),
    (jobs.expenses_per_month, "expenses_usd", "category", jobs.spend_forecast_per_category, jobs.spend_trend_per_category),
])
def test_forecasts_and_trends_of_each_group(spark, sf0001, view, amount, key, forecast, trend):
    groups = {}
    for r in view(spark, sf0001).collect():
        if r[key] is not None:
            months = groups.setdefault(r[key], {})
            months[r.year, r.month] = months.get((r.year, r.month), 0.0) + (r[amount] or 0.0)
    series = {k: [v for _, v in sorted(months.items())] for k, months in groups.items() if len(months) > 2}  # fewer give no forecast
    found = {}
    for r in sorted(forecast(spark, sf0001).collect(), key=lambda r: r.period):
        found.setdefault(r[key], []).append(r.forecast_usd)
    assert series and found.keys() == series.keys()
    for name, values in series.items():
        line = np.poly1d(np.polyfit(np.arange(len(values)), values, 1))
        assert np.allclose(found[name], np.maximum(line(len(values) + np.arange(3)), 0), atol=0.011), name
    if trend:
        trends = {r[key]: r for r in trend(spark, sf0001).collect()}
        for name, values in series.items():
            t, expected = trends[name], brute_trend(values)
            assert np.allclose((t.mean_usd, t.max_usd, t.min_usd, t.n_periods), (*expected[:3], expected[5]), atol=0.011), name


def test_approximate_mrr_within_five_percent(spark, sf001):
    exact = {(r.year, r.month, r.country, r.plan): r for r in
             jobs.recurring_revenue_per_month(spark, sf001).collect()}
    approx = {(r.year, r.month, r.country, r.plan): r for r in
              jobs.recurring_revenue_approximate(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a.mrr_usd == e.mrr_usd
        assert abs(a.subscription_count - e.subscription_count) <= 0.05 * e.subscription_count

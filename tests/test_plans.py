"""Plan shape: no Python in the hot path, no nested-loop joins, pushed scans."""

from ledgerflow import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python_udfs(spark, sf0001):
    for job in (jobs.revenue_per_month, jobs.recurring_revenue_per_month, jobs.analysis_outlook,
                jobs.source_cleaning_audit, jobs.sales_at_daily_rate):
        text = plan_text(job(spark, sf0001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_mrr_has_no_nested_loop_join(spark, sf0001):
    text = plan_text(jobs.recurring_revenue_per_month(spark, sf0001))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_rate_tables_join_by_broadcast(spark, sf0001):
    text = plan_text(jobs.sales_at_daily_rate(spark, sf0001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_calendar_join_is_a_range_filter(spark, sf0001):
    text = plan_text(jobs.revenue_per_month(spark, sf0001))
    assert "Join" not in text

"""Company finance analytics on Spark.

Reads raw finance exports (sales, payments, expenses, customers, employees,
subscriptions), cleans them, builds a checked star schema and publishes KPI
views (revenue, expenses, recurring revenue, new customers, free cash flow,
acquisition cost), then derives trends, straight-line forecasts and a
projected margin.  Every operator is a ``DataFrame -> DataFrame`` function
made of Spark's built-in expressions, so Catalyst plans each output whole.
"""

__all__ = ["session", "jobs"]

"""The cleaning audit and the anomaly report against plain pandas versions
of the same rules, on the data set with nulls, repeats and repeated keys."""

import os

import numpy as np
import pandas as pd
import pytest

from ledgerflow import jobs
from ledgerflow.sources.schemas import FINANCE_SOURCES


def odd_dir():
    root = os.environ["TEST_DATA_DIR"].rstrip("/")
    for candidate in (f"{root}/odd", os.path.join(os.path.dirname(root), "odd")):
        if os.path.isdir(candidate):
            return candidate
    return f"{root}/sf0.001"


def brute_audit(pdf, spec):
    rows = {("null_columns", None): int((pdf.isna().sum() > 0).sum())}
    distinct = pdf.drop_duplicates()
    rows[("duplicates", None)] = len(pdf) - len(distinct)
    kept = distinct
    for c in spec.amount_columns:
        values = pd.to_numeric(kept[c], errors="coerce")
        negatives = int((values < 0).sum())
        rows[("negatives", c)] = negatives
        if negatives:
            kept = kept[values >= 0]
    rows[("rows_out", None)] = len(kept)
    return rows


def test_cleaning_audit_matches_pandas(spark):
    data = odd_dir()
    got = {}
    for r in jobs.source_cleaning_audit(spark, data).collect():
        got.setdefault(r.table_name, {})[(r.rule, r.column_name)] = r.affected_rows
    for spec in FINANCE_SOURCES:
        pdf = pd.read_parquet(f"{data}/{spec.name}.parquet")
        assert got[spec.name] == brute_audit(pdf, spec), spec.name


@pytest.mark.parametrize("data_set", ["sf0.01"])
def test_expense_anomalies_match_pandas(spark, data_root, data_set):
    data = f"{data_root}/{data_set}"
    facts = jobs.expense_facts(spark, data).toPandas()
    facts = facts[facts.category.notna() & facts.date_key.notna()]
    stats = facts.groupby("category").amount_usd.agg(["mean", "std"])
    joined = facts.join(stats, on="category")
    z = (joined.amount_usd - joined["mean"]) / joined["std"]
    expected_expenses = set(joined[z > 3.0].expense_key)
    months = facts.assign(ym=(facts.date_key // 100)).groupby(["category", "ym"]).amount_usd.sum()
    mstats = months.groupby("category").agg(["mean", "std"])
    mz = (months - mstats["mean"].reindex(months.index.get_level_values(0)).to_numpy()) / \
        mstats["std"].reindex(months.index.get_level_values(0)).to_numpy()
    expected_months = {(c, int(ym)) for (c, ym), v in mz.items() if np.isfinite(v) and abs(v) > 2.0}
    got = jobs.unusual_expenses(spark, data).collect()
    got_expenses = {r.expense_key for r in got if r.kind == "expense"}
    got_months = {(r.category, r.period.year * 100 + r.period.month) for r in got if r.kind == "month"}
    assert got_expenses == expected_expenses
    assert got_months == expected_months

import math

from pyspark.sql import types as T

from ledgerflow.functions.dates import parse_date_text
from ledgerflow.operators import cleaning


def amounts_df(spark, rows, cols=("total_usd",)):
    schema = T.StructType([T.StructField("id", T.LongType())] +
                          [T.StructField(c, T.DoubleType()) for c in cols])
    return spark.createDataFrame(rows, schema)


def kept_ids(df):
    return sorted(r.id for r in df.collect())


def test_no_negative_keeps_nulls_and_zero(spark):
    df = amounts_df(spark, [(1, 5.0), (2, None), (3, 0.0)])
    assert kept_ids(cleaning.drop_negative_amounts(df, ["total_usd"])) == [1, 2, 3]


def test_negative_drops_negative_and_null_keeps_zero(spark):
    df = amounts_df(spark, [(1, 5.0), (2, None), (3, 0.0), (4, -1.0)])
    assert kept_ids(cleaning.drop_negative_amounts(df, ["total_usd"])) == [1, 3]


def test_later_column_sees_only_rows_kept_so_far(spark):
    # The only negative quantity sits on a row the total rule already dropped,
    # so the quantity rule finds nothing and its null survives.
    df = amounts_df(spark, [(1, -1.0, -1.0), (2, 5.0, None)], ("total_usd", "quantity"))
    rule = cleaning.negative_rule(df, ["total_usd", "quantity"])
    summary = rule.summary.first()
    assert summary["total_usd__negatives"] == 1 and summary["quantity__negatives"] == 0
    assert kept_ids(cleaning.drop_negative_amounts(df, ["total_usd", "quantity"])) == [2]


def test_nan_dropped_only_when_column_has_negative(spark):
    df = amounts_df(spark, [(1, float("nan")), (2, 3.0)])
    assert kept_ids(cleaning.drop_negative_amounts(df, ["total_usd"])) == [1, 2]
    df = amounts_df(spark, [(1, float("nan")), (2, 3.0), (3, -2.0)])
    assert kept_ids(cleaning.drop_negative_amounts(df, ["total_usd"])) == [2]


def test_rule_matches_brute_force(spark):
    import itertools
    import random
    rng = random.Random(7)
    values = [None, -1.0, 0.0, 2.0]
    rows = [(i, rng.choice(values), rng.choice(values), rng.choice(values)) for i in range(60)]
    cols = ["a", "b", "c"]
    df = amounts_df(spark, rows, cols)
    kept = list(rows)
    for j in range(3):
        if any(r[j + 1] is not None and r[j + 1] < 0 for r in kept):
            kept = [r for r in kept if r[j + 1] is not None and r[j + 1] >= 0]
    assert kept_ids(cleaning.drop_negative_amounts(df, cols)) == sorted(r[0] for r in kept)
    del itertools


def test_dedup_treats_nulls_and_nans_as_equal(spark):
    df = amounts_df(spark, [(1, None), (1, None), (2, float("nan")), (2, float("nan")), (2, 1.0)])
    out = cleaning.dedup_rows(df).collect()
    assert len(out) == 3
    assert sum(1 for r in out if r.total_usd is not None and math.isnan(r.total_usd)) == 1


def test_date_text_rules(spark):
    # Deliberately malformed date text, made up for the test.
    texts = ["2024-03-05", "2024-03-05 10:11:12", "", "N/A", "unknown", "not a date",
             "0000-00-00", "31/12/2024", "2024-02-30", "2024-13-01", None, "2024-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r.p for r in df.select(parse_date_text("d").alias("p")).collect()]
    assert str(got[0]) == "2024-03-05 00:00:00"
    assert str(got[1]) == "2024-03-05 10:11:12"
    assert got[2:11] == [None] * 9
    assert str(got[11]) == "2024-02-29 00:00:00"


def test_null_profile_counts_nan_as_missing(spark):
    df = amounts_df(spark, [(1, float("nan")), (None, None), (3, 2.0)])
    rows = {r.column_name: r.null_count for r in cleaning.null_counts(df, "t").collect()}
    assert rows == {"id": 1, "total_usd": 2}


def test_cleaning_audit_rows(spark, sf0001):
    from ledgerflow.sources.readers import read_sources
    from ledgerflow.sources.schemas import FINANCE_SOURCES
    sources = read_sources(spark, sf0001)
    audit = cleaning.cleaning_audit(sources, FINANCE_SOURCES).collect()
    assert len(audit) == 25
    by = {(r.table_name, r.rule, r.column_name): r.affected_rows for r in audit}
    for spec in FINANCE_SOURCES:
        n_in = sources[spec.name].count()
        deduped = sources[spec.name].dropDuplicates().count()
        assert by[(spec.name, "duplicates", None)] == n_in - deduped
        assert by[(spec.name, "rows_out", None)] == cleaning.clean_source(sources[spec.name], spec).count()


def test_audit_negatives_match_rule_on_distinct_rows(spark, sf0001):
    from ledgerflow.sources.readers import read_source
    from ledgerflow.sources.schemas import TRANSACTIONS
    sales = read_source(spark, sf0001, "txns")
    audit = cleaning.cleaning_audit_for(sales, TRANSACTIONS).collect()
    got = {r.column_name: r.affected_rows for r in audit if r.rule == "negatives"}
    distinct = cleaning.nan_to_null(cleaning.dedup_rows(sales))
    summary = cleaning.negative_rule(distinct, TRANSACTIONS.amount_columns).summary.first()
    assert got == {c: summary[f"{c}__negatives"] for c in TRANSACTIONS.amount_columns}

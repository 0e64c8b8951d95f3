import os

import pyarrow.parquet as pq

from ledgerflow import jobs
from ledgerflow.streaming import streams
from tests.helpers import canonical


def split_into_files(src, out_dir, parts):
    """Write a source table as several files, in row order, to arrive as a stream."""
    table = pq.read_table(src)
    os.makedirs(out_dir)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{out_dir}/part-{i:03d}.parquet")


def test_stream_dedup_equals_batch_across_batches(spark, scratch, sf0001):
    split_into_files(f"{sf0001}/txns.parquet", f"{scratch}/in", 5)
    out = streams.stream_dedup_transactions(spark, f"{scratch}/in", f"{scratch}/out",
                                            f"{scratch}/ckpt", max_files_per_trigger=1)
    expected = canonical(jobs.deduplicated_transactions(spark, sf0001).collect())
    assert canonical(out.collect()) == expected
    again = streams.stream_dedup_transactions(spark, f"{scratch}/in", f"{scratch}/out",
                                              f"{scratch}/ckpt", max_files_per_trigger=1)
    assert canonical(again.collect()) == expected


def test_stream_revenue_equals_batch_and_restart_counts_once(spark, scratch, sf001):
    split_into_files(f"{sf001}/txns.parquet", f"{scratch}/in", 4)
    kw = dict(max_files_per_trigger=1)
    got = streams.stream_monthly_revenue(spark, f"{scratch}/in", f"{scratch}/state", f"{scratch}/ckpt", **kw)
    expected = canonical(jobs.revenue_per_month(spark, sf001).collect())
    assert canonical(got.collect()) == expected
    rerun = streams.stream_monthly_revenue(spark, f"{scratch}/in", f"{scratch}/state", f"{scratch}/ckpt", **kw)
    assert canonical(rerun.collect()) == expected


def test_stream_expenses_equals_batch(spark, scratch, sf001):
    split_into_files(f"{sf001}/expenses.parquet", f"{scratch}/in", 3)
    got = streams.stream_monthly_expenses(spark, f"{scratch}/in", f"{scratch}/state", f"{scratch}/ckpt",
                                          max_files_per_trigger=1)
    assert canonical(got.collect()) == canonical(jobs.expenses_per_month(spark, sf001).collect())


def test_streams_resume_when_more_files_arrive(spark, scratch, sf001):
    import shutil
    split_into_files(f"{sf001}/txns.parquet", f"{scratch}/all", 4)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    parts = sorted(os.listdir(f"{scratch}/all"))
    for name in parts[:2]:
        shutil.copy(f"{scratch}/all/{name}", landing)
    kw = dict(max_files_per_trigger=1)
    streams.stream_dedup_transactions(spark, landing, f"{scratch}/dedup", f"{scratch}/ck1", **kw)
    streams.stream_monthly_revenue(spark, landing, f"{scratch}/state", f"{scratch}/ck2", **kw)
    for name in parts[2:]:
        shutil.copy(f"{scratch}/all/{name}", landing)
    dedup = streams.stream_dedup_transactions(spark, landing, f"{scratch}/dedup", f"{scratch}/ck1", **kw)
    revenue = streams.stream_monthly_revenue(spark, landing, f"{scratch}/state", f"{scratch}/ck2", **kw)
    assert canonical(dedup.collect()) == canonical(jobs.deduplicated_transactions(spark, sf001).collect())
    assert canonical(revenue.collect()) == canonical(jobs.revenue_per_month(spark, sf001).collect())

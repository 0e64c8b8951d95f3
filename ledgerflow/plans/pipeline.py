"""End-to-end jobs: ingest, warehouse build, analysis, and all three in order.

Each step writes its tables anew and puts them in force together when all are
done, so a rerun after a stop at any point converges to the tables of one
uninterrupted run and writes no row twice.  A step that fails raises, and later
steps never run on the stale output of an earlier run: each step reads only what
the step before it wrote in the same call.

A warehouse may also be fed by deliveries; each adds its rows and rewrites only
the periods in which earlier rows change (see ``add_delivery``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_date_text
from ledgerflow.operators import checks, pseudonyms, reconcile, unify
from ledgerflow.operators.cleaning import (amount_patterns, clean_source, cleaning_audit_with_output, coerce_dates, dedup_in_ranges, kept_with,
                                           nan_to_null, negative_rule)
from ledgerflow.plans.model import ANALYSED_VIEWS, KPI_VIEWS, MART_TABLES, STAGING_TABLES, Analysis, FinanceModel, materialize
from ledgerflow.session import new_work_dir
from ledgerflow.sources.readers import path_exists, read_sources
from ledgerflow.sources.schemas import FINANCE_SOURCES, SourceSpec
from ledgerflow.sources.sinks import PERIOD, Draft, by_period, read_table, write_tables


def _row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each table, as one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ ingest

@dataclass
class IngestResult:
    row_counts: DataFrame
    audit: DataFrame


def period_of(spec: SourceSpec, day: Column) -> Column:
    """The period that a row of a source is stored in: its month as yyyyMM or its year, and 0 without a date."""
    period = F.year(day) * 100 + F.month(day) if spec.monthly else F.year(day)
    return F.coalesce(period, F.lit(0)).cast("int")


def ingest_raw_tables(spark: SparkSession, source_dir: str, raw_dir: str,
                      fmt: str = "parquet", multi_line: bool = True) -> IngestResult:
    """Read the six exports (Parquet or CSV), clean each, and replace the six
    raw tables.

    All six sources are checked first, so a missing one stops the job with
    an error naming it before any raw table is replaced.  The cleaning audit
    is written beside the raw tables; it reads them back instead of
    deduplicating each source a second time.  ``multi_line`` may be
    switched off for CSV exports without line breaks in quoted fields.
    """
    sources = read_sources(spark, source_dir, fmt, multi_line)
    if fmt == "csv":
        sources = materialize(sources)  # cleaning and audit read them several times, the text is parsed once
    draft = Draft(spark, raw_dir)
    draft.write({spec.raw_table: clean_source(sources[spec.name], spec, in_ranges=True).withColumn(PERIOD, period_of(spec, F.col(spec.date_columns[0])))
                 for spec in FINANCE_SOURCES})
    written = {s.raw_table: draft.read(s.raw_table) for s in FINANCE_SOURCES}
    audit = [cleaning_audit_with_output(sources[s.name], written[s.raw_table], s) for s in FINANCE_SOURCES]
    draft.write({"cleaning_audit": reduce(DataFrame.unionByName, audit)})
    draft.publish()
    return IngestResult(_row_counts(spark, written), draft.read("cleaning_audit"))


# ------------------------------------------------------------------ warehouse

@dataclass
class Changes:
    """The periods of a raw table that change, and those of them in which earlier rows go or return; the others only gain rows."""

    periods: list[int]
    rewritten: list[int]


@dataclass
class WarehouseResult:
    row_counts: DataFrame
    checks: DataFrame
    failed_checks: list
    model: FinanceModel


def warehouse_build(spark: SparkSession, raw_dir: str, warehouse_dir: str,
                    mode: str = "strict") -> WarehouseResult:
    """Build staging and mart tables from the raw tables, run the declared
    checks, then publish the six KPI views as temporary views.

    Each layer reads the layer below as written, so marts are built from the
    stored staging tables and views from the stored marts.  The check
    results are always stored (``quality_checks``); in ``strict`` mode a
    failed check then raises, and an earlier warehouse stays in force with its
    views, in ``report`` mode the build goes on.  Views are computed on read.
    """
    _require_mode(mode)
    raw_tables = Draft(spark, raw_dir)
    raw = {s.raw_table: raw_tables.read(s.raw_table) for s in FINANCE_SOURCES}
    draft = Draft(spark, warehouse_dir)
    _build_layers(draft, raw)
    draft.write({"dim_date": FinanceModel(spark, raw).dim_date})
    return _checked(draft, raw, mode)


def _require_mode(mode: str) -> None:
    if mode not in ("strict", "report"):
        raise ValueError(f"unknown gate mode: {mode}")


def _layers_of(raw_table: str) -> tuple[str, str]:
    """The staging and the mart table that come from a raw table."""
    subject = raw_table.removeprefix("raw_")
    return f"stg_{subject}", next(t for t in MART_TABLES if t.split("_", 1)[1] == subject)


def _build_layers(draft: Draft, raw: dict[str, DataFrame], changes: dict[str, Changes] | None = None) -> None:
    """Derive the staging and mart tables of the given raw tables, or only what the given changes of each concern.

    Staging tables and facts have a row for each row below that they keep, so
    new rows are added to them.  A dimension drops repeated rows and is built
    anew in the periods that change.  No row leaves its period on the way.
    """
    names = {table: _layers_of(table) for table in raw}
    only = None
    if changes is not None:
        only = {layer: changes[table].periods if layer.startswith("dim_") else changes[table].rewritten for table, layers in names.items() for layer in layers}

    def below(table: str, staged: str, mart: str) -> DataFrame:
        if changes is None:
            return draft.read(staged)
        return draft.read(staged).where(F.col(PERIOD).isin(changes[table].periods)) if mart.startswith("dim_") else draft.read_new(staged)

    model = FinanceModel(draft.spark, raw)
    draft.write({staged: model.table(staged) for staged, _ in names.values()}, only)
    model = FinanceModel(draft.spark, {}, tables={staged: below(table, staged, mart) for table, (staged, mart) in names.items()})
    # A dimension drops repeated rows, which deals them out anew.
    draft.write({mart: by_period(model.table(mart)) if mart.startswith("dim_") else model.table(mart) for _, mart in names.values()}, only)


def _checked(draft: Draft, raw: dict[str, DataFrame], mode: str, state: str = "") -> WarehouseResult:
    """Run the checks over a draft of the warehouse, put it in force and publish its views.

    The results are stored with the names of the files that were checked.  A
    check is run again only if a table that it reads has other files now.
    """
    built = {name: draft.read(name) for name in STAGING_TABLES + MART_TABLES}
    model = FinanceModel(draft.spark, raw, tables=built)
    tables = model.check_tables()
    files = {name: draft.files_of(name) for name in tables if name in draft.tables}
    checked = draft.tables.get("quality_checks", {}).get("checked", {})
    gate = checks.quality_gate(draft.spark, tables, mode="report", earlier=draft.read("quality_checks") if checked else None,
                               unchanged={name for name in files if files[name] == checked.get(name)})
    draft.write({"quality_checks": gate.results})
    draft.tables["quality_checks"]["checked"] = files
    if mode == "strict" and gate.failed:
        draft.publish(only=["quality_checks"])
        listing = ", ".join(f"{t}.{c} {k} ({n})" for t, c, k, n in gate.failed)
        raise checks.QualityGateError(
            f"{len(gate.failed)} data checks failed, views not published: {listing}")
    draft.publish(state)
    publish_views(model)
    objects = built | {view: draft.spark.table(view) for view in KPI_VIEWS}
    return WarehouseResult(_row_counts(draft.spark, objects), draft.read("quality_checks"), gate.failed, model)


def publish_views(model: FinanceModel) -> None:
    """Make the six KPI views of a model readable by name in its session."""
    for view in KPI_VIEWS:
        model.table(view).createOrReplaceTempView(view)


def stored_model(spark: SparkSession, warehouse_dir: str, state: str | None = None) -> FinanceModel:
    """The marts and views of a stored warehouse, as it is or as it was in an earlier state.

    A missing warehouse or table raises ``FileNotFoundError`` naming it, an
    unknown state ``KeyError``.
    """
    return _marts_of(_stored(spark, warehouse_dir, state))


def _stored(spark: SparkSession, warehouse_dir: str, state: str | None) -> Draft:
    if not path_exists(spark, warehouse_dir):
        raise FileNotFoundError(f"warehouse not found: {warehouse_dir}")
    return Draft(spark, warehouse_dir, state)


def _marts_of(draft: Draft) -> FinanceModel:
    return FinanceModel(draft.spark, {}, tables={name: draft.read(name) for name in MART_TABLES})


def publish_stored_views(spark: SparkSession, warehouse_dir: str) -> None:
    """Publish the KPI views over a warehouse that an earlier run has stored."""
    publish_views(stored_model(spark, warehouse_dir))


# ------------------------------------------------------------------ analysis

@dataclass
class OutlookResult:
    outlook: DataFrame
    margin: DataFrame
    digest: DataFrame


def financial_outlook(spark: SparkSession, out_dir: str) -> OutlookResult:
    """Read the three published KPI views whole and write the outlook, the
    projected margin and the digest."""
    return write_analysis(spark, Analysis.from_views(spark).stored(), out_dir)


def write_analysis(spark: SparkSession, step: Analysis, out_dir: str) -> OutlookResult:
    write_tables({"financial_outlook": step.outlook, "projected_margin": step.margin,
                  "financial_digest": step.digest}, out_dir)
    return OutlookResult(read_table(spark, out_dir, "financial_outlook"),
                         read_table(spark, out_dir, "projected_margin"),
                         read_table(spark, out_dir, "financial_digest"))


def full_refresh(spark: SparkSession, source_dir: str, work_dir: str,
                 mode: str = "report", fmt: str = "parquet", multi_line: bool = True) -> OutlookResult:
    """Ingest, warehouse build and analysis in order, each on the previous
    step's output.  Any error propagates and stops the later steps."""
    raw_dir = f"{work_dir}/raw"
    ingest_raw_tables(spark, source_dir, raw_dir, fmt, multi_line)
    warehouse_build(spark, raw_dir, f"{work_dir}/warehouse", mode=mode)
    return financial_outlook(spark, f"{work_dir}/analysis")


# ------------------------------------------------------------------ deliveries

def _filtered_columns(patterns: DataFrame | None, spec: SourceSpec) -> tuple[bool, ...]:
    """Which amount columns the negative-amount rule filters, from the amount patterns of all rows."""
    if patterns is None or not spec.amount_columns:
        return (False,) * len(spec.amount_columns)
    found = negative_rule(patterns, spec.amount_columns, weight="_rows").summary.first()
    return tuple(bool(found[f"{c}__flag"]) for c in spec.amount_columns)


def _not_in(rows: DataFrame, stored: DataFrame, id_column: str) -> DataFrame:
    """The distinct rows that ``stored`` lacks, nulls being equal.

    A row is known by its id and a 64-bit hash of all its values, so only these
    two are moved of the stored rows, which may be many more than the others.
    """
    key = ["_id", "_hash"]

    def keyed(df: DataFrame) -> DataFrame:
        # The hash passes over nulls, so where they stand is hashed as well.
        values = [value for c in rows.columns for value in (F.col(c), F.col(c).isNull())]
        return df.withColumns({"_id": F.coalesce(id_column, F.lit(0)), "_hash": F.xxhash64(*values)})

    # The size of stored files says little about that of hashes, so these are never broadcast.
    return keyed(rows).join(keyed(stored).select(*key).hint("merge"), key, "left_anti").distinct().drop(*key)


def _with_period(rows: DataFrame, spec: SourceSpec) -> DataFrame:
    """Source rows with their period; the day is a column on the way, so that its text is parsed once."""
    return rows.withColumn("_day", parse_date_text(spec.date_columns[0])).withColumn(PERIOD, period_of(spec, F.col("_day"))).drop("_day")


def _receive(draft: Draft, delivered: DataFrame, spec: SourceSpec) -> Changes:
    """Add delivered rows of one source to the draft; returns what changes in its raw table."""
    received, amounts, columns = f"received_{spec.name}", f"amounts_{spec.name}", list(spec.amount_columns)
    rows = delivered.select(*spec.schema.names)
    patterns = None
    if received in draft.tables:
        # Equal rows have equal dates, so only the delivered periods can hold them already.
        touched = [r[0] for r in _with_period(rows, spec).select(PERIOD).distinct().collect()]
        stored = draft.read(received).where(F.col(PERIOD).isin(touched))
        rows = by_period(_with_period(_not_in(rows, stored, spec.id_column), spec))
        patterns = draft.read(amounts)
    else:
        rows = _with_period(dedup_in_ranges(rows, spec), spec)
    before = _filtered_columns(patterns, spec)
    draft.write({received: rows}, {received: []})

    new = amount_patterns(draft.read_new(received), columns, (PERIOD,)).withColumnRenamed(PERIOD, "in_period")
    changed = {r[0] for r in new.select("in_period").distinct().collect()}
    if not changed and patterns is not None:
        return Changes([], [])
    merged = new if patterns is None else new.unionByName(patterns)
    draft.write({amounts: merged.groupBy("in_period", *columns).agg(F.sum("_rows").alias("_rows"))})
    after = _filtered_columns(draft.read(amounts), spec)
    kept, rewritten = draft.read_new(received), []
    if patterns is not None and before != after:
        was, now = (F.coalesce(kept_with(columns, flags), F.lit(False)) for flags in (before, after))
        rewritten = [r[0] for r in draft.read(amounts).where(was != now).select("in_period").distinct().collect()]
        again = F.col(PERIOD).isin(rewritten)
        kept = kept.where(~again).unionByName(draft.read(received).where(again))
    kept = kept.where(kept_with(columns, after))
    draft.write({spec.raw_table: nan_to_null(coerce_dates(kept, spec.date_columns))}, {spec.raw_table: rewritten})
    return Changes(sorted(changed | set(rewritten)), rewritten)


def _view_copies(draft: Draft) -> dict[str, str]:
    """The tables that hold copies of the views which the analysis reads, named after the files that each view is computed from."""
    return {view: f"{view}_{draft.files_of(*marts)}" for view, marts in ANALYSED_VIEWS.items()}


def _copy_views(draft: Draft) -> None:
    """Store the views that the analysis reads, which are small, unless an earlier copy is of the same marts."""
    model = _marts_of(draft)
    draft.write({copy: model.table(view) for view, copy in _view_copies(draft).items() if copy not in draft.tables})


def _analysis_of(draft: Draft) -> Analysis:
    """The analysis of a warehouse; it reads the stored copies of the views, so the facts are not read again."""
    copies = _view_copies(draft).values()
    if all(copy in draft.tables for copy in copies):
        return Analysis(*(draft.read(copy) for copy in copies))
    return Analysis.of(_marts_of(draft), stored=True)


def add_delivery(spark: SparkSession, sources: dict[str, DataFrame], work_dir: str, delivery: str,
                 mode: str = "report") -> OutlookResult:
    """Add a delivery of rows of the six sources to the warehouse in ``work_dir``.

    The first delivery builds the warehouse.  Afterwards all tables, views and
    the analysis are as if every delivery had come at once, and earlier source
    files are never read again.  Only what changes is written: a delivery's new
    rows are added to the raw and staging tables and the facts, and dimensions
    get new files for the periods of these rows.

    One new negative amount can remove earlier rows or let dropped ones return.
    Counts of the kinds of amounts per period, to which each delivery adds its
    own, tell whether the rule has changed and which periods must be written anew.

    ``delivery`` names the resulting state, to which ``restore_delivery`` can
    return.  Adding the same rows again changes nothing, and a run that was
    stopped is simply repeated.
    """
    _require_mode(mode)
    draft = Draft(spark, f"{work_dir}/warehouse")
    with ThreadPoolExecutor(max_workers=4) as pool:
        found = dict(zip((s.raw_table for s in FINANCE_SOURCES), pool.map(lambda s: _receive(draft, sources[s.name], s), FINANCE_SOURCES)))
    raw = {table: draft.read(table) for table in found}
    changed = {table: changes for table, changes in found.items() if changes.periods or _layers_of(table)[0] not in draft.tables}
    if changed:
        _build_layers(draft, {table: draft.read_new(table) for table in changed}, changed)
        if "dim_date" not in draft.tables:
            draft.write({"dim_date": FinanceModel(spark, raw).dim_date})
        _copy_views(draft)
        _checked(draft, raw, mode, delivery)
    else:
        draft.publish(delivery)
        publish_stored_views(spark, draft.root)
    return write_analysis(spark, _analysis_of(draft), f"{work_dir}/analysis")


def restore_delivery(spark: SparkSession, work_dir: str, delivery: str) -> OutlookResult:
    """Put the warehouse back to its state after ``delivery``, without reading any source.

    All tables change at once, and later states can still be read or restored.
    A delivery that the warehouse doesn't know raises ``KeyError`` naming it and
    changes nothing.
    """
    draft = Draft(spark, f"{work_dir}/warehouse", delivery)
    draft.publish()
    publish_stored_views(spark, draft.root)
    return write_analysis(spark, _analysis_of(draft), f"{work_dir}/analysis")


def digest_after(spark: SparkSession, work_dir: str, delivery: str | None = None) -> DataFrame:
    """The digest of the warehouse as it was after ``delivery``, or as it is."""
    return _analysis_of(_stored(spark, f"{work_dir}/warehouse", delivery)).digest


def restated_since(spark: SparkSession, work_dir: str, delivery: str) -> DataFrame:
    """The reported figures that later deliveries have changed since ``delivery``, with their old and new amounts."""
    then, now = (stored_model(spark, f"{work_dir}/warehouse", state) for state in (delivery, None))
    return reconcile.restated_figures(*({view: model.table(view) for view in reconcile.RESTATED} for model in (then, now)))


def quarantine_orphan_rows(spark: SparkSession, model: FinanceModel, out_dir: str) -> DataFrame:
    """Write the fact rows that fail a reference check aside and return them."""
    tables = {n: model.table(n) for n in
              ("dim_date", "dim_customers", "fact_expenses", "fact_payments",
               "fact_subscriptions", "fact_transactions")}
    write_tables({"orphan_fact_rows": checks.orphan_fact_rows(tables)}, out_dir)
    return read_table(spark, out_dir, "orphan_fact_rows")


# ------------------------------------------------------------------ derived warehouses

def unify_labels(spark: SparkSession, warehouse_dir: str, out_dir: str) -> DataFrame:
    """Build a warehouse in ``out_dir`` in which every label value has one spelling; returns the spellings.

    Starts from the staging tables of a stored warehouse, which stays as it is,
    and publishes the six KPI views over the new marts.  No row is lost, so total
    revenue and expenses stay the same.  Unifying the result again changes nothing.
    """
    stored, draft = Draft(spark, warehouse_dir), Draft(spark, out_dir)
    staged = {name: stored.read(name) for name in STAGING_TABLES}
    draft.write({"label_spellings": unify.label_spellings(staged)})
    spellings = draft.read("label_spellings")
    draft.write({name: unify.with_unified_labels(df, unify.LABELS[name], spellings) for name, df in staged.items()})
    model = FinanceModel(spark, {}, tables={name: draft.read(name) for name in STAGING_TABLES})
    draft.write({name: model.table(name) for name in MART_TABLES})
    draft.publish()
    publish_stored_views(spark, out_dir)
    return spellings


def pseudonymized_copy(spark: SparkSession, warehouse_dir: str, copy_dir: str, secret: str) -> DataFrame:
    """Write a copy of a stored star schema for outside analysts, with pseudonyms for all ids; returns its id counts.

    The same ``secret`` gives the same pseudonyms in every run.  It is stored
    nowhere.  The six KPI views are published over the copy and have the same
    rows as those over the originals.
    """
    model = stored_model(spark, warehouse_dir)
    write_tables({name: pseudonyms.pseudonymized(model.table(name), pseudonyms.ID_COLUMNS[name], secret) if name in pseudonyms.ID_COLUMNS
                  else model.table(name) for name in MART_TABLES}, copy_dir)
    publish_stored_views(spark, copy_dir)
    return pseudonyms.id_counts({name: pseudonyms.as_bytes(read_table(spark, copy_dir, name), ids) for name, ids in pseudonyms.ID_COLUMNS.items()})


# ------------------------------------------------------------------ runnable forms

def ingest_raw_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a fresh folder under the shared folder; rows written per table."""
    return ingest_raw_tables(spark, data_dir, new_work_dir(spark, "raw")).row_counts


def warehouse_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest then build the warehouse (checks in report mode); objects built."""
    work = new_work_dir(spark, "warehouse")
    ingest_raw_tables(spark, data_dir, f"{work}/raw")
    return warehouse_build(spark, f"{work}/raw", f"{work}/warehouse", mode="report").row_counts


def stored_warehouse_outlook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, then run the analysis alone on it in a new session."""
    work = new_work_dir(spark, "stored-warehouse")
    ingest_raw_tables(spark, data_dir, f"{work}/raw")
    warehouse_build(spark, f"{work}/raw", f"{work}/warehouse", mode="report")
    later = spark.newSession()
    publish_stored_views(later, f"{work}/warehouse")
    financial_outlook(later, f"{work}/analysis")
    return read_table(spark, f"{work}/analysis", "financial_outlook")


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_refresh(spark, data_dir, new_work_dir(spark, "refresh")).outlook


def quarantine_orphan_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model = FinanceModel.from_source(
        spark, data_dir, ("txns", "payments", "expenses", "customers", "subscriptions"))
    model = model.materialized(("dim_customers", "fact_expenses", "fact_payments", "fact_subscriptions", "fact_transactions"))
    return quarantine_orphan_rows(spark, model, new_work_dir(spark, "quarantine"))


def unify_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the sources, then build a warehouse with unified labels; every spelling and what it became."""
    work = new_work_dir(spark, "unified-labels")
    model = FinanceModel.from_sources(spark, data_dir)
    write_tables({name: model.table(name) for name in STAGING_TABLES}, f"{work}/warehouse")
    return unify_labels(spark, f"{work}/warehouse", f"{work}/unified")


def pseudonymized_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and copy it under a new random secret, which nobody keeps; id counts of the copy."""
    work = new_work_dir(spark, "pseudonyms")
    model = FinanceModel.from_sources(spark, data_dir)
    write_tables({name: model.table(name) for name in MART_TABLES}, f"{work}/warehouse")
    return pseudonymized_copy(spark, f"{work}/warehouse", f"{work}/copy", token_hex(32))

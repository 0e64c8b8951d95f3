"""Cleaning of raw finance exports.

The rules, applied to each source in this order:

1. ``dedup_rows``: rows equal in every column collapse to one (nulls equal,
   NaN equal to NaN).
2. ``coerce_dates``: date text becomes a timestamp without time zone; text
   that is not a real day becomes null and the row stays.
3. ``nan_to_null``: NaN amounts become null.
4. ``drop_negative_amounts``: for each amount column in turn, over the rows
   kept so far, if any value is negative then every row whose value is
   negative or missing is dropped; if none is negative nothing is dropped.
   Whether a missing amount survives therefore depends on other rows.

Rule 4 needs a whole-table fact (is there a negative?) before it can filter.
That fact comes from one global aggregate, planned as a scalar subquery, so
it runs as a partial aggregate on every partition and reaches the filter
without passing rows through the Spark driver or joining the table to anything.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.dates import parse_date_text
from ledgerflow.sources.schemas import SourceSpec


def dedup_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one; values are unchanged."""
    return df.dropDuplicates()


def dedup_in_ranges(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """The same rows as ``dedup_rows``, with those of neighbouring dates and ids side by side.

    Equal rows have equal dates and ids, so one shuffle by ranges of both is
    enough to drop the repeats and to store the rows by period.  Rows in this
    order also take less space.
    """
    return df.repartitionByRange(spec.date_columns[0], spec.id_column).dropDuplicates()


def coerce_dates(df: DataFrame, date_columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Parse the named date columns in place (see ``parse_date_text``)."""
    return df.withColumns({c: parse_date_text(c) for c in date_columns})


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN in any floating-point column becomes null."""
    doubles = [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    ]
    return df.withColumns(
        {c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in doubles}
    )


def _non_negative(name: str) -> Column:
    """True for a value >= 0; null for null; false for NaN (which Spark
    otherwise orders above every number)."""
    return (F.col(name) >= 0) & ~F.isnan(F.col(name))


def kept_with(columns: list[str] | tuple[str, ...], flags: tuple[bool, ...]) -> Column:
    """The rule's row test where it is known which columns it filters."""
    cond = F.lit(True)
    for name, flagged in zip(columns, flags):
        if flagged:
            cond = cond & _non_negative(name)
    return cond


@dataclass
class NegativeRule:
    """The outcome of the negative-amount rule for one table.

    ``summary`` is a one-row DataFrame with, per amount column ``c``, the
    boolean ``<c>__flag`` (the column had a negative when its turn came and
    was filtered) and ``<c>__negatives`` (how many negatives it found then).
    """

    columns: list[str]
    summary: DataFrame

    def keep_condition(self) -> Column:
        """Row predicate of the rule.  The flags arrive as one struct-valued
        scalar subquery, referenced once per column, so the aggregate runs
        once however many amount columns there are."""
        flags = self.summary.select(
            F.struct(*[F.col(f"{c}__flag") for c in self.columns]).alias("flags")).scalar()
        cond = F.lit(True)
        for c in self.columns:
            cond = cond & (~flags.getField(f"{c}__flag") | _non_negative(c))
        return cond


def negative_rule(df: DataFrame, amount_columns: list[str] | tuple[str, ...],
                  weight: str | None = None) -> NegativeRule:
    """Work out which amount columns the rule filters, in one aggregate.

    For column ``i`` the rows it sees depend on which earlier columns were
    filtered, so negatives are counted once per combination of earlier
    outcomes (1, 2, 4, ... counts; 7 for three columns) and the combination
    that actually happened is picked afterwards.  ``weight`` names a column
    holding a row multiplicity, for input that is already aggregated.
    """
    columns = list(amount_columns)
    if not columns:
        raise ValueError("negative_rule needs at least one amount column")
    aggs = []
    for i, c in enumerate(columns):
        for flags in product((False, True), repeat=i):
            cond = (F.col(c) < 0) & kept_with(columns[:i], flags)
            tag = "".join("1" if f else "0" for f in flags)
            if weight is None:
                aggs.append(F.count_if(cond).alias(f"n{i}_{tag}"))
            else:
                aggs.append(
                    F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0))
                    .cast("long").alias(f"n{i}_{tag}")
                )
    counts = df.agg(*aggs)
    outputs = []
    flag_cols: list[Column] = []
    for i, c in enumerate(columns):
        chosen = None
        for flags in product((False, True), repeat=i):
            tag = "".join("1" if f else "0" for f in flags)
            match = F.lit(True)
            for fc, fv in zip(flag_cols, flags):
                match = match & (fc == F.lit(fv))
            value = F.when(match, F.col(f"n{i}_{tag}"))
            chosen = value if chosen is None else F.coalesce(chosen, value)
        negatives = chosen
        flag = negatives > 0
        flag_cols.append(flag)
        outputs += [flag.alias(f"{c}__flag"), negatives.alias(f"{c}__negatives")]
    return NegativeRule(columns, counts.select(*outputs))


def drop_negative_amounts(df: DataFrame, amount_columns: list[str] | tuple[str, ...],
                          flags_from: DataFrame | None = None) -> DataFrame:
    """Apply the negative-amount rule; all columns are returned unchanged.

    Whether a column is filtered depends only on whether some kept row has a
    negative there, and exact repeats never change whether such a row
    exists.  So ``flags_from`` may be the table *before* deduplication: the
    flags then come from a plain scan with a partial aggregate, and the
    deduplication shuffle runs once, for the output only.
    """
    if not amount_columns:
        return df
    rule = negative_rule(flags_from if flags_from is not None else df, amount_columns)
    return df.filter(rule.keep_condition())


def clean_source(df: DataFrame, spec: SourceSpec, distinct: bool = False, in_ranges: bool = False) -> DataFrame:
    """All cleaning rules for one source, in order.

    The negative-amount filter is a row predicate, so it commutes with
    deduplication and is applied before the shuffle, where it also shrinks
    the data that moves.  ``distinct`` states that no row of ``df`` repeats,
    which spares the shuffle.  ``in_ranges`` is for rows that are stored by
    period, see ``dedup_in_ranges``.
    """
    kept = drop_negative_amounts(df, spec.amount_columns)
    if not distinct:
        kept = dedup_in_ranges(kept, spec) if in_ranges else dedup_rows(kept)
    return nan_to_null(coerce_dates(kept, spec.date_columns))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, null_count)`` for every column, zeros included.

    NaN in a floating-point column counts as missing; empty text does not.
    """
    aggs = []
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(F.col(f.name))
        aggs.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*aggs)
    stacked = wide.unpivot([], [f.name for f in df.schema.fields], "column_name", "null_count")
    return stacked.select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("null_count").cast("long").alias("null_count"),
    )


def null_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """Missing values per column of every source, before any cleaning."""
    parts = [null_counts(df, name) for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _missing(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def amount_patterns(distinct: DataFrame, amount_columns: tuple[str, ...] | list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct rows folded into amount classes: per amount column the value
    -1.0 (negative), 0.0 (zero or positive) or null (missing or NaN), with
    ``_rows`` rows per pattern.  At most 3^k rows for k amount columns, and
    the negative-amount rule gives the same flags, counts and kept rows on
    this table (weighted by ``_rows``) as on the rows themselves.  Pattern
    tables of separate rows add up; ``by`` keeps further columns apart."""
    dtypes = dict((f.name, f.dataType) for f in distinct.schema.fields)
    classes = [
        F.when(_missing(c, dtypes[c]), F.lit(None).cast("double"))
        .when(F.col(c) < 0, F.lit(-1.0)).otherwise(F.lit(0.0)).alias(c)
        for c in amount_columns
    ]
    return distinct.groupBy(*by, *classes).agg(F.count(F.lit(1)).alias("_rows"))


def rule_over_patterns(patterns: DataFrame, amount_columns: tuple[str, ...] | list[str]) -> DataFrame:
    """The negative-amount rule evaluated on a pattern table.

    Adds ``<c>__negatives`` and ``<c>__flag`` per amount column and ``_keep``
    per pattern.  The pattern table holds at most 3^k rows, so the rule runs
    as a chain of unpartitioned window sums over it, one column at a time,
    each seeing only the patterns kept by the columns before it.
    """
    whole = Window.partitionBy()
    out = patterns
    keep = F.lit(True)
    for c in amount_columns:
        negatives = F.sum(F.when(keep & (F.col(c) < 0), F.col("_rows")).otherwise(0)).over(whole)
        out = out.withColumn(f"{c}__negatives", negatives.cast("long"))
        out = out.withColumn(f"{c}__flag", F.col(f"{c}__negatives") > 0)
        keep = keep & (~F.col(f"{c}__flag") | _non_negative(c))
    return out.withColumn("_keep", F.coalesce(keep, F.lit(False)))


def cleaning_audit_for(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Audit rows of one source.

    ``null_columns``: columns with any missing value before cleaning;
    ``duplicates``: rows removed as exact repeats; ``negatives`` (one row per
    amount column): negatives found when that column's turn came;
    ``rows_out``: rows kept.

    One query: the source is scanned once for row and null counts, and
    deduplicated once into the small pattern table of ``amount_patterns``.
    """
    patterns = amount_patterns(dedup_rows(df), spec.amount_columns)
    return _audit_from_patterns(df, spec, patterns)


def cleaning_audit_with_output(df: DataFrame, cleaned: DataFrame, spec: SourceSpec) -> DataFrame:
    """The same audit rows, for a source whose cleaned table is already stored.

    Whether a distinct row survives the negative-amount rule depends only on
    its amount classes, so the distinct rows split into those stored in
    ``cleaned`` (read back with no deduplication) and those the rule dropped
    (deduplicated on their own, usually a small share).  Their pattern tables
    add up to the pattern table of all distinct rows, which spares a second
    full deduplication of the source.
    """
    amounts = list(spec.amount_columns)
    if not amounts:
        return _audit_from_patterns(df, spec, amount_patterns(cleaned, amounts))
    keep = negative_rule(df, amounts).keep_condition()
    dropped = dedup_rows(df.filter(~F.coalesce(keep, F.lit(False))))
    parts = amount_patterns(cleaned, amounts).unionByName(amount_patterns(dropped, amounts))
    patterns = parts.groupBy(*amounts).agg(F.sum("_rows").alias("_rows"))
    return _audit_from_patterns(df, spec, patterns)


def _audit_from_patterns(df: DataFrame, spec: SourceSpec, patterns: DataFrame) -> DataFrame:
    """Audit rows from the source (row and null counts) and the pattern
    table of its distinct rows; the two one-row summaries are stacked and
    summed, with no join."""
    name = spec.name
    fields = df.schema.fields
    amounts = list(spec.amount_columns)
    zero = F.lit(0).cast("long")
    has_nulls = sum((F.when(F.count_if(_missing(f.name, f.dataType)) > 0, 1).otherwise(0)
                     for f in fields), F.lit(0))
    from_scan = df.agg(
        F.count(F.lit(1)).alias("n_in"), has_nulls.cast("long").alias("null_columns"),
        zero.alias("n_distinct"), zero.alias("rows_out"), *[zero.alias(c) for c in amounts])
    ruled = rule_over_patterns(patterns, amounts)
    from_patterns = ruled.agg(
        zero.alias("n_in"), zero.alias("null_columns"),
        F.sum("_rows").cast("long").alias("n_distinct"),
        F.sum(F.when(F.col("_keep"), F.col("_rows")).otherwise(0)).cast("long").alias("rows_out"),
        *[F.max(f"{c}__negatives").cast("long").alias(c) for c in amounts])
    totals = from_scan.unionByName(from_patterns).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ["n_in", "null_columns", "n_distinct", "rows_out"] + amounts])
    rows = [
        F.struct(F.lit("null_columns").alias("rule"), F.lit(None).cast("string").alias("column_name"),
                 F.col("null_columns").alias("n")),
        F.struct(F.lit("duplicates").alias("rule"), F.lit(None).cast("string").alias("column_name"),
                 (F.col("n_in") - F.col("n_distinct")).alias("n")),
        *[F.struct(F.lit("negatives").alias("rule"), F.lit(c).alias("column_name"), F.col(c).alias("n"))
          for c in amounts],
        F.struct(F.lit("rows_out").alias("rule"), F.lit(None).cast("string").alias("column_name"),
                 F.col("rows_out").alias("n")),
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select(
        F.lit(name).alias("table_name"), F.col("r.rule").alias("rule"),
        F.col("r.column_name").alias("column_name"), F.col("r.n").cast("long").alias("affected_rows"))


def cleaning_audit(sources: dict[str, DataFrame], specs) -> DataFrame:
    """Audit rows of every source (see ``cleaning_audit_for``)."""
    parts = [cleaning_audit_for(sources[spec.name], spec) for spec in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

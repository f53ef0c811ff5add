"""Data-quality profiles. Each profile is one aggregation over one scan: all
per-column counts are computed together, then unpivoted to one row per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.dates import year_of
from wattlake.functions.numbers import coerce_numeric
from wattlake.schemas import CERTIFICATE_DATE_COLUMNS, CERTIFICATE_NUMBER_PREFIXES


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _unpivot_counts(agg: DataFrame, labels: Sequence[tuple], label_schema: Sequence[str],
                    value_name: str) -> DataFrame:
    """Turn a one-row aggregate with columns c0..cn into rows (labels..., value)."""
    entries = [F.struct(*[F.lit(v).alias(n) for n, v in zip(label_schema, lab)],
                        F.col(f"c{i}").alias(value_name))
               for i, lab in enumerate(labels)]
    return agg.select(F.inline(F.array(*entries)))


def column_summary(df: DataFrame) -> DataFrame:
    """Name, Spark type, 1-based position and non-null count of every column."""
    fields = df.schema.fields
    agg = df.agg(*[F.count(_q(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    labels = [(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(fields)]
    out = _unpivot_counts(agg, labels, ("column_name", "data_type", "position"), "non_null")
    return out.select("column_name", "data_type", "non_null",
                      F.col("position").cast("int"))


def null_profile(df: DataFrame) -> DataFrame:
    """Missing count and percentage (0-100) of every column; an empty string is not missing."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_q(f.name).isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("missing"))
               for i, f in enumerate(fields)]
    out = agg.select("_rows", F.inline(F.array(*entries)))
    return out.select("column_name", "missing",
                      F.try_divide(F.col("missing") * F.lit(100.0), F.col("_rows")).alias("missing_pct"))


def well_filled_columns(df: DataFrame, max_pct: float = 30.0) -> DataFrame:
    """Profile rows of columns whose missing share is strictly under ``max_pct``.
    A report only: no column is dropped from any table."""
    return null_profile(df).filter(F.col("missing_pct") < F.lit(float(max_pct)))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-null value, largest first, then by value."""
    return (df.filter(_q(col).isNotNull())
            .groupBy(_q(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("value").asc()))


def validation_rules(df: DataFrame, date_columns=CERTIFICATE_DATE_COLUMNS,
                     number_prefixes=CERTIFICATE_NUMBER_PREFIXES, key: str = "n_dpe"):
    """(column, rule, failing-row condition) for a certificate table's declared types."""
    rules = []
    for c in date_columns:
        if c in df.columns:
            rules.append((c, "date", _q(c).isNotNull() & year_of(_q(c)).isNull()))
    for c in df.columns:
        if c.startswith(tuple(number_prefixes)):
            rules.append((c, "number", _q(c).isNotNull() & coerce_numeric(_q(c)).isNull()))
    if key in df.columns:
        rules.append((key, "key", _q(key).isNull() | (_q(key) == F.lit(""))))
    return rules


def validation_report(df: DataFrame, table_name: str) -> DataFrame:
    """Rows breaking each type rule, per column; only rules with failures are reported.

    Each row is unpivoted into one (column, rule, text) entry per checked
    column, so a single small expression checks every column and the
    aggregation state is one counter per (column, rule), however wide the table.
    """
    rules = validation_rules(df)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                                 _q(c).cast("string").alias("v")) for c, r, _ in rules])
    v = F.col("v")
    failing = (F.when(F.col("rule") == "date", v.isNotNull() & year_of(v).isNull())
               .when(F.col("rule") == "number", v.isNotNull() & coerce_numeric(v).isNull())
               .otherwise(v.isNull() | (v == F.lit(""))))
    return (df.select(F.inline(entries)).filter(failing)
            .groupBy("column_name", "rule").agg(F.count(F.lit(1)).alias("failing_rows"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "rule", "failing_rows"))


def approx_distinct_by(df: DataFrame, keys: Sequence[str], value: Column,
                       rsd: float = 0.01, name: str = "approx_distinct") -> DataFrame:
    """HyperLogLog++ distinct count of ``value`` per group (relative error ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(name))

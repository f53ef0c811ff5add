"""Exact ranks, medians and quantiles per group, for groups of any size.

Spark's exact ``percentile`` and ``median`` merge every distinct value of a
group into one buffer, and a window over a group sorts it in one task. Here
equal values are folded into one row with their number, those rows are
range-partitioned by (group, value), so that a large group spreads over many
partitions, and each partition's rows are counted on from the partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.session import materialize


def ordered_values(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Each distinct value of each group, once: the ``groups`` columns, ``value``,
    ``copies`` (rows that hold it), ``before`` (rows of the group with a smaller
    value) and ``total`` (rows of the group). Null values are skipped; a null
    group is a group."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folded = (df.where(F.col(value).isNotNull()).groupBy(*groups, value)
              .agg(F.count(F.lit(1)).alias("copies")))
    # Sampled range bounds could change if the rows were computed again.
    placed = materialize(folded.repartitionByRange(parts, *groups, value)
                         .withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part", *groups).agg(F.sum("copies").alias("_held"))
               .select(F.col("_part").alias("_at"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
                       F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_earlier"),
                       F.sum("_held").over(Window.partitionBy(*groups)).alias("total")))
    within = (Window.partitionBy("_part", *groups).orderBy(value)
              .rowsBetween(Window.unboundedPreceding, -1))
    same = reduce(Column.__and__, (F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)),
                  F.col("_part") == F.col("_at"))
    return (placed.withColumn("_within", F.coalesce(F.sum("copies").over(within), F.lit(0)))
            .join(offsets, same)
            .select(*groups, value, "copies", (F.col("_earlier") + F.col("_within")).alias("before"), "total"))


def _value_at(rank: Column, value: str) -> Column:
    """Aggregate over ``ordered_values``: the value at a 1-based rank of its group."""
    return F.max(F.when((F.col("before") < rank) & (rank <= F.col("before") + F.col("copies")), F.col(value)))


def exact_median(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Per group ``n``, ``mean`` and ``median`` of a numeric column, the median of an
    even count being the mean of the two middle values; nulls are skipped."""
    total = F.col("total")
    low, high = F.floor((total + 1) / 2), F.floor(total / 2) + 1
    return ordered_values(df, groups, value).groupBy(*groups).agg(
        F.sum("copies").alias("n"), (F.sum(F.col(value) * F.col("copies")) / F.sum("copies")).alias("mean"),
        ((_value_at(low, value) + _value_at(high, value)) / 2).alias("median"))


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float]) -> DataFrame:
    """Per group and entry of ``qs``: ``quantile`` and ``value``, the one at rank
    ceil(quantile * n), at least 1."""
    found = ordered_values(df, groups, value).groupBy(*groups).agg(*[
        _value_at(F.greatest(F.lit(1), F.ceil(F.lit(q) * F.col("total") - 1e-9)), value).alias(f"_q{i}")
        for i, q in enumerate(qs)])
    return found.select(*groups, F.inline(F.array(*[
        F.struct(F.lit(float(q)).alias("quantile"), F.col(f"_q{i}").alias("value")) for i, q in enumerate(qs)])))

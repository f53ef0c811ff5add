"""Certificate feed checks and the merge of feed records into the certificate table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.sources.pages import page_parse_status


def preceding_max(df: DataFrame, part: Sequence[str], order: str, value: str,
                  bucket_size: int = 4096, name: str = "preceding_max") -> DataFrame:
    """For each row, the largest ``value`` among rows of its partition with a
    strictly smaller ``order``, computed without gathering a partition in one task.

    Rows are first reduced to one per (partition, order) value. A window over
    fixed-size buckets of ``order`` values gives the maximum of all earlier
    buckets; a window inside each bucket (at most ``bucket_size`` rows) gives
    the earlier values of the same bucket.
    """
    per_key = df.groupBy(*part, order).agg(F.max(value).alias("_v"))
    bucketed = per_key.withColumn("_b", F.floor(F.col(order) / F.lit(bucket_size)))
    per_bucket = bucketed.groupBy(*part, "_b").agg(F.max("_v").alias("_bv"))
    before_bucket = per_bucket.withColumn(
        "_prev_b", F.max("_bv").over(Window.partitionBy(*part).orderBy("_b")
                                     .rowsBetween(Window.unboundedPreceding, -1)))
    within = bucketed.withColumn(
        "_prev_in", F.max("_v").over(Window.partitionBy(*part, "_b").orderBy(order)
                                     .rowsBetween(Window.unboundedPreceding, -1)))
    per_order = (within.join(before_bucket.select(*part, "_b", "_prev_b"), [*part, "_b"])
                 .select(*part, order, F.greatest("_prev_in", "_prev_b").alias(name)))
    return df.join(per_order, [*part, order], "left")


def feed_completeness(pages: DataFrame) -> DataFrame:
    """Per feed dataset: distinct pages, highest page, missing pages, re-fetched,
    unparseable and late rows, and whether the feed never reached its end."""
    status = page_parse_status(pages)
    late = preceding_max(status, ["dataset"], "page_no", "fetched_at", name="_prev_fetch")
    return (late.groupBy("dataset").agg(
        F.countDistinct("page_no").alias("pages"),
        F.max("page_no").alias("max_page"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(~F.col("parseable")).alias("unparseable_rows"),
        F.count_if(F.col("fetched_at") < F.col("_prev_fetch")).alias("late_rows"),
        F.bool_or(F.col("parseable") & F.col("ended")).alias("_ended"))
        .select("dataset", "pages", "max_page",
                (F.col("max_page") - F.col("pages")).alias("missing_pages"),
                (F.col("_rows") - F.col("pages")).alias("refetched_rows"),
                "unparseable_rows", "late_rows",
                (~F.coalesce(F.col("_ended"), F.lit(False))).alias("unended")))


def merge_latest(base: DataFrame, updates: DataFrame, key: str, columns: Sequence[str],
                 update_order: Sequence[Column], base_order: Sequence[Column] | None = None
                 ) -> DataFrame:
    """Upsert by ``key``: for each key the row ranked highest by its order
    (``update_order`` for updates, ``base_order`` for base rows; a missing value
    ranks lowest), an update winning a tie. Rows with a null key are dropped.

    One aggregation with ``max_by`` over a struct: combined map-side, so a key
    repeated many times never gathers its rows in one task.
    """
    n = len(update_order)
    base_order = list(base_order or [])
    base_order += [F.lit(None)] * (n - len(base_order))
    rec = F.struct(*[F.col(c) for c in columns])
    both = (base.select(*columns, *[o.alias(f"_o{i}") for i, o in enumerate(base_order)],
                        F.lit(0).alias("_src"))
            .unionByName(updates.select(*columns, *[o.alias(f"_o{i}") for i, o in enumerate(update_order)],
                                        F.lit(1).alias("_src"))))
    rank = F.struct(*[F.col(f"_o{i}") for i in range(n)], F.col("_src"))
    merged = (both.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.max_by(rec, rank).alias("_r")))
    return merged.select(*[F.col(f"_r.{c}").alias(c) for c in columns])


def version_history(base: DataFrame, updates: DataFrame, unversioned: Sequence[str], key: str = "n_dpe",
                    line: str = "i") -> DataFrame:
    """Every version of each ``key``, with ``version``, ``valid_from``, ``valid_to`` and ``is_current``.

    A key's ``base`` rows come first, in the order of ``line`` (rows equal in it are
    copies), then its ``updates`` by fetch, page and position. A row opens a version if
    it differs from the row before it in any column but those in ``unversioned``. The
    first version has no ``valid_from`` where it comes from ``base``. Rows without a key
    are dropped.
    """
    columns = base.columns
    order = ["fetched_at", "page_id", "record_pos"]
    first = base.dropDuplicates([line]).select(
        *columns, F.lit(None).cast("timestamp").alias("fetched_at"), F.col(line).alias("page_id"), F.lit(0).alias("record_pos"))
    both = first.withColumn("_feed", F.lit(0)).unionByName(updates.select(*columns, *order).withColumn("_feed", F.lit(1)))
    in_order = Window.partitionBy(key).orderBy("_feed", *order)
    state = F.struct(*[c for c in columns if c not in unversioned])
    opened = (both.where(F.col(key).isNotNull()).withColumn("_state", state)
              .withColumn("_opens", ~F.col("_state").eqNullSafe(F.lag("_state").over(in_order))).where("_opens"))
    return opened.select(
        key, F.row_number().over(in_order).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_order).alias("valid_to"), F.lead(key).over(in_order).isNull().alias("is_current"),
        *[c for c in columns if c != key])

"""Mix document sources to target weights with a low-discrepancy schedule.

The mix is laid out in slots of equal word counts. Slot ``n`` takes the point
``frac((n + 1/2) * golden ratio)``; the point falls into one source's interval
of the cumulative target shares, so each source's slots are spread evenly over
the whole schedule. Each source's documents are shuffled by a hash, laid end to
end and cut into blocks of the slot's length; the r-th slot of a source takes
its r-th block. A source whose target exceeds its size is passed through again.

Everything is joins, windows and aggregations. Running positions are computed
in two levels (per bucket, then inside it), with about the square root of the
rows in each, so no source is gathered into one task however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.session import materialize, read_table

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
GRID = 1024


def _root(n: int) -> int:
    return max(1, int(max(n, 1) ** 0.5 + 0.999999))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   max_passes: int = 2) -> DataFrame:
    """Target words of each source.

    ``sizes`` has one row per source: ``source`` (a null source is one of its
    own) and ``source_size``. Sources in code-point order, null last, weigh
    ``weights``, repeating, and share ``share`` times all words. No target
    exceeds ``max_passes`` times its source; the excess goes to the others by
    weight. Adds ``source_no``, ``target`` and the interval ``share_from`` to
    ``share_to`` of the cumulative shares. The windows hold one row per source.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn("source_no", F.row_number().over(by_name))
    ranked = ranked.select(
        "*",
        F.element_at(F.array(*map(F.lit, weights)),
                     (F.col("source_no") - 1) % len(weights) + 1).alias("weight"),
        (F.col("source_size") * max_passes).alias("most"))
    # Sources fill up in the order of most / weight. The level reached by sharing
    # what the earlier ones leave is highest where the filled-up sources end.
    filling = (Window.partitionBy(F.lit(0)).orderBy(F.col("most") / F.col("weight"), "source_no")
               .rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("most").over(filling), F.lit(0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(filling), F.lit(0))
    levelled = ranked.withColumn("level", left / open_weight)
    aimed = levelled.withColumn("target", F.least(
        F.col("most").cast("double"), F.col("weight") * F.max("level").over(every)))
    up_to = F.sum("target").over(by_name.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("target").over(every)
    return (aimed.withColumn("share_to", F.when(total > 0, up_to / total).otherwise(0.0))
            .withColumn("share_from", F.coalesce(F.lag("share_to").over(by_name), F.lit(0.0)))
            .select("source", "source_no", "source_size", "target", "share_from", "share_to"))


def slot_schedule(spark: SparkSession, targets: DataFrame, n_slots: int) -> DataFrame:
    """``slot``, ``source_no`` and ``block``: the source each slot takes from, and
    the slot's rank among that source's slots."""
    point = (F.col("id") + 0.5) * GOLDEN
    slots = (spark.range(n_slots)
             .select(F.col("id").alias("slot"), (point - F.floor(point)).alias("at"))
             .withColumn("cell", F.floor(F.col("at") * GRID))
             .withColumn("chunk", F.floor(F.col("slot") / _root(n_slots))))
    # The cumulative shares, cut at a grid, so that the lookup is an equality join.
    cells = targets.where("share_to > share_from").select(
        "source_no", "share_from", "share_to",
        F.explode(F.sequence(F.floor(F.col("share_from") * GRID),
                             F.least(F.floor(F.col("share_to") * GRID), F.lit(GRID - 1)))).alias("cell"))
    drawn = (slots.join(cells, "cell").where("at >= share_from AND at < share_to")
             .select("slot", "source_no", "chunk"))
    before = (Window.partitionBy("source_no").orderBy("chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    counts = drawn.groupBy("source_no", "chunk").agg(F.count("*").alias("n"))
    counts = counts.select("source_no", "chunk",
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("source_no", "chunk").orderBy("slot")
    return drawn.join(counts, ["source_no", "chunk"]).select(
        "slot", "source_no", (F.col("earlier") + F.row_number().over(within) - 1).alias("block"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                max_passes: int = 2, seed: int = 0) -> DataFrame:
    """The mix as placements: which words of which document each slot holds.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored. Sizes are counts of words (runs without ASCII white space); a null
    text has none. Returns ``doc_id, size, source, source_size, target,
    row_no, slot, pass, first_word, words``. A document that the mix does not
    take, and one without words, has one row with null ``slot`` and 0 ``words``.
    A source takes the blocks that have a slot, up to its target; its last block may be
    short. Rows that repeat a ``doc_id`` are placed
    each on its own and told apart by ``row_no``. Null sources form a source of
    their own; an empty table gives no rows. The result depends only on the rows and ``seed``.
    """
    sized = materialize(docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("order")))
    n_docs, n_words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    n_buckets = _root(n_docs)
    sized = sized.withColumn("bucket", F.pmod("order", F.lit(n_buckets)))

    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")),
                             weights, share, max_passes)
    before = (Window.partitionBy("source_no").orderBy("bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    same = lambda a, b, *names: _all(a[n].eqNullSafe(b[n]) for n in names)
    starts = (buckets.join(targets, same(buckets, targets, "source")).select(
        buckets["source"].alias("source_"), F.col("bucket").alias("bucket_"), "source_no", "source_size",
        "target", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("bucket_start")))
    ordered = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.join(starts, sized["source"].eqNullSafe(F.col("source_"))
                         & (sized["bucket"] == F.col("bucket_")))
              .withColumn("row_no", F.row_number().over(ordered))
              .withColumn("start", F.col("bucket_start")
                          + F.coalesce(F.sum("size").over(earlier), F.lit(0))))

    budget = int(n_words * share)
    block = _root(budget) // 8 + 1
    n_slots = budget // block + 1
    # The source of smallest share meets its slots late, so the schedule runs on for it.
    smallest = targets.agg(F.min(F.when(F.col("share_to") > F.col("share_from"),
                                        F.col("share_to") - F.col("share_from")))).first()[0] or 1
    schedule = slot_schedule(docs.sparkSession, targets, n_slots + min(n_slots, int(4 / smallest)) + 4)
    begin = F.col("pass") * F.col("source_size") + F.col("start")
    spans = (placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))))
             .withColumn("begin", begin)
             .withColumn("end", F.least(F.col("begin") + F.col("size"), F.round("target").cast("long")))
             .where("pass = 0 OR end > begin")
             .withColumn("block", F.explode_outer(F.when(
                 F.col("end") > F.col("begin"),
                 F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("end") - 1) / block))))))
    first = F.greatest("begin", F.col("block") * block)
    last = F.least("end", (F.col("block") + 1) * block)
    # A block without a slot is no part of the mix.
    return spans.join(schedule, ["source_no", "block"], "left").select(
        "doc_id", "size", "source", "source_size", "target", F.struct("bucket", "row_no").alias("row_no"),
        "slot", "pass", F.when(F.col("slot").isNotNull(), first - F.col("begin")).alias("first_word"),
        F.when(F.col("slot").isNotNull(), last - first).otherwise(0).alias("words"))


def _all(conditions) -> Column:
    result = F.lit(True)
    for c in conditions:
        result = result & c
    return result


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, whole, with the columns of ``docs``, in the order of the schedule.

    A document appears once for each pass over its source that takes it, where the
    pass first takes words of it, so some appear twice and some not at all. Documents
    without words come first. Rows that repeat a ``doc_id`` get the places of the one
    taken most often.
    """
    placements = mix_sources(docs, **options)
    places = (placements.where("words > 0 OR size = 0").groupBy("doc_id", "row_no", "pass")
              .agg(F.coalesce(F.min("slot"), F.lit(-1)).alias("slot"))
              .groupBy("doc_id", "row_no").agg(F.sort_array(F.collect_list("slot")).alias("slots"))
              .groupBy(F.col("doc_id").alias("taken_id")).agg(F.max(F.struct(F.size("slots"), "slots"))["slots"].alias("slots")))
    whole = docs.select(F.struct("*").alias("doc"))
    joined = whole.join(places, F.col("doc.doc_id").eqNullSafe(F.col("taken_id")))
    return joined.select("doc", F.explode("slots").alias("slot")).orderBy("slot").select("doc.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's target."""
    placements = mix_sources(read_table(spark, folder, "documents"))
    return (placements.groupBy("doc_id", "row_no", "size", "source", "source_size", "target")
            .agg(F.sum("words").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))

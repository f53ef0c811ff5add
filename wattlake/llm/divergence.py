"""Audit how far the sources of a corpus differ in their words.

Every (lang, source) group is a smoothed distribution over the words that its language
keeps. Two groups are compared by the triangular discrimination of their distributions,
summed over all words: those both use, those one uses and those neither does. A group's
most telling words are those it uses more than its language.

Words get dense ids in blocks of bounded size, and a group's counts become sorted
arrays of (id, count), one for each block. Every unordered pair of groups is one task
a block: a galloping intersection finds the shared words, the others are priced from
their number, and the sum counts for both directions. All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.llm.galloping import intersect
from wattlake.session import materialize, read_table

# Terms are runs of ASCII letters, in lower case, and all characters beyond ASCII.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
BLOCK = 50_000

# A task holds this many counts before it sends them on. One number counts documents
# in the bits from the 40th up and occurrences below.
MOST_HELD, ONE_DOCUMENT, COUNT = 2_000_000, 1 << 40, (1 << 40) - 1


def share(count, whole, div):
    """1 + floor(10**9 * count / whole), three digits at a time, so that 64 bits hold every
    step for counts below 9 * 10**15. ``div`` is the whole-number division of the operands."""
    result = 0
    for _ in range(3):
        count = count * 1000
        result = result * 1000 + div(count, whole)
        count = count % whole
    return result + 1


def _column_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def difference(p, q, div):
    """floor((p - q)**2 / (p + q)) of two shares, alike in both directions."""
    return div((p - q) * (p - q), p + q)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each group's terms, added up in the task until they are many."""
    counts, held = {}, 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            words = [None, *terms]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(words)), pa.array([source] * len(words)),
                pa.array(words, pa.binary()).cast(pa.string()),
                pa.array([0, *(n & COUNT for n in terms.values())], pa.int64()),
                pa.array([0, *(n >> 40 for n in terms.values())], pa.int64())],
                ["lang", "source", "term", "count", "docs"])
        counts.clear()

    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("lang", "source", "text")]
        for lang, source, text in zip(*columns):
            terms = counts.setdefault((lang or "", source or ""), {})
            held -= len(terms)
            for term, n in Counter((text or "").encode().translate(LETTERS).split()).items():
                terms[term] = terms.get(term, 0) + ONE_DOCUMENT + n
            held += len(terms)
            if held > MOST_HELD:
                yield from rows()
                held = 0
    yield from rows()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` and ``docs`` (how many documents hold it).

    Every group also has a row with a null term. Null values of ``text``, ``lang`` and
    ``source`` are empty texts; a repeated row is one more document.
    """
    rows = docs.select("lang", "source", "text").mapInArrow(
        _count_batches, "lang string, source string, term string, count bigint, docs bigint")
    return rows.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _kept_terms(counts: DataFrame, least: int, block: int) -> DataFrame:
    """The terms each language keeps, with their count there, ``block`` and ``id`` in it."""
    kept = materialize(counts.where("term IS NOT NULL").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("lang_count")).where(F.col("docs") >= least).drop("docs"))
    placed = kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(kept.count() // block + 1)))
    return placed.withColumn("id", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")))


def _pair_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The difference of each row's two groups, summed over the row's block of terms."""
    div = np.floor_divide
    for batch in batches:
        values = []
        for row in range(batch.num_rows):
            get = lambda name: batch.column(name)[row]
            terms, block = get("terms").as_py(), get("block_terms").as_py()
            ids, shares, absent = [], [], []
            for side in ("", "_2"):
                held = get("held" + side).values
                held = held if held is not None else pa.array([], pa.struct([("id", pa.int32()), ("count", pa.int64())]))
                whole = np.int64(get("words" + side).as_py() + 2 * terms)
                ids.append(held.field("id").to_numpy(zero_copy_only=False))
                shares.append(share(held.field("count").to_numpy(zero_copy_only=False) + 2, whole, div))
                absent.append(share(np.int64(2), whole, div))
            both = intersect(*ids)
            total = difference(shares[0][both[0]], shares[1][both[1]], div).sum()
            for side in (0, 1):
                alone = np.delete(shares[side], both[side])
                total += difference(alone, absent[1 - side], div).sum()
            neither = block - len(ids[0]) - len(ids[1]) + len(both[0])
            values.append(int(total + neither * difference(*absent, div)))
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("source"), batch.column("source_2"),
                                          pa.array(values, pa.int64())], ["lang", "source", "source_2", "value"])


def source_divergence(docs: DataFrame, least: int = 10, top: int = 10, block: int = BLOCK) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every group of ``docs``.

    Part ``pair`` holds every other source of the language, the most different first;
    part ``term`` the ``top`` terms that the group uses more than its language. A
    language keeps the terms of at least ``least`` documents; where it keeps none, its
    sources differ by 0. Equal values are in order of their item. Null values of
    ``text``, ``lang`` and ``source`` are empty texts, repeated rows count each, other
    columns don't matter, and an empty table gives an empty table.
    """
    counts = materialize(term_counts(docs))
    kept = materialize(_kept_terms(counts, least, block))
    held = materialize(counts.drop("docs").join(kept, ["lang", "term"]))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_words"))
    groups = materialize(counts.select("lang", "source").distinct()
                         .join(held.groupBy("lang", "source").agg(F.sum("count").alias("words")), ["lang", "source"], "left")
                         .join(langs, "lang", "left").na.fill(0, ["words", "terms", "lang_words"]))

    arrays = held.groupBy("lang", "source", "block").agg(
        F.sort_array(F.collect_list(F.struct("id", "count"))).alias("held"))
    other = lambda table, *names: table.withColumnsRenamed({n: f"{n}_2" for n in names})
    pairs = (groups.drop("lang_words").join(other(groups.select("lang", "source", "words"), "source", "words"), "lang")
             .where("source < source_2"))
    blocks = kept.groupBy("lang", "block").agg(F.count("*").alias("block_terms"))
    tasks = (pairs.join(blocks, "lang").join(arrays, ["lang", "source", "block"], "left")
             .join(other(arrays, "source", "held"), ["lang", "source_2", "block"], "left"))
    priced = tasks.mapInArrow(_pair_values, "lang string, source string, source_2 string, value bigint")
    values = pairs.join(priced.groupBy("lang", "source", "source_2").agg(F.sum("value").alias("value")),
                        ["lang", "source", "source_2"], "left").na.fill(0, ["value"])
    both = F.explode(F.array(F.struct(F.col("source").alias("source"), F.col("source_2").alias("item")),
                             F.struct(F.col("source_2").alias("source"), F.col("source").alias("item"))))
    between = values.select("lang", both.alias("g"), "value").select(
        "lang", "g.source", F.lit("pair").alias("part"), "g.item", "value")

    p = share(F.col("count") + 2, F.col("words") + 2 * F.col("terms"), _column_div)
    q = share(F.col("lang_count") + 2, F.col("lang_words") + 2 * F.col("terms"), _column_div)
    telling = held.join(groups, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q")).where(
        "p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                        difference(F.col("p"), F.col("q"), _column_div).alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return between.select("*", rank).union(telling.select("*", rank).where(F.col("rank") <= top))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of ``documents`` differ, language by language."""
    return source_divergence(read_table(spark, folder, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS n, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                       '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
  FROM documents),
w AS (SELECT n, lang, source, unnest(words) AS term FROM d),
k AS (SELECT lang, term, count(*)::HUGEINT AS c FROM w GROUP BY ALL HAVING count(DISTINCT n) >= 10),
l AS (SELECT lang, count(*)::HUGEINT AS v, sum(c)::HUGEINT AS n FROM k GROUP BY lang),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT g.lang, g.source, k.term, k.c AS lang_c, coalesce(x.c, 0)::HUGEINT AS c
  FROM g JOIN k USING (lang)
  LEFT JOIN (SELECT lang, source, term, count(*) AS c FROM w GROUP BY ALL) x
    ON x.lang = g.lang AND x.source = g.source AND x.term = k.term),
s AS (SELECT lang, source, sum(c)::HUGEINT AS n FROM c GROUP BY ALL),
p AS (SELECT c.lang, c.source, c.term, c.c, 1 + (1000000000 * (c.c + 2)) // (s.n + 2 * l.v) AS p,
    1 + (1000000000 * (c.lang_c + 2)) // (l.n + 2 * l.v) AS q
  FROM c JOIN s USING (lang, source) JOIN l ON l.lang = c.lang),
f AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
    coalesce((SELECT sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p)) FROM p x JOIN p y USING (lang, term)
              WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0)::BIGINT AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source != b.source
  UNION ALL
  SELECT lang, source, 'term', term, (((p - q) * (p - q)) // (p + q))::BIGINT FROM p WHERE c > 0 AND p > q)
SELECT * FROM (
  SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank FROM f)
WHERE part = 'pair' OR rank <= 10"""

"""Jobs over the landed certificate feed: parsing, flattening, completeness
checks and the merge of feed records into the certificate table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from wattlake.operators.feed import feed_completeness, merge_latest, version_history
from wattlake.plans import tables as T
from wattlake.schemas import FEED_FIELDS
from wattlake.session import materialize, path_exists, scratch_path
from wattlake.sources.pages import (
    check_pages,
    flatten_pages,
    page_parse_failures,
    parse_pages,
    record_columns,
)

log = logging.getLogger(__name__)

RECORD_COLUMNS = record_columns()


def parse_certificate_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per certificate record of every page that parses, with its page."""
    checked = materialize(check_pages(T.feed_pages(spark, root)))
    for row in checked.where("problem IS NOT NULL").groupBy("problem").count().orderBy("problem").collect():
        log.warning("%d times in the feed pages: %s", row["count"], row["problem"])
    return checked.where("record_pos IS NOT NULL").select(*RECORD_COLUMNS, "dataset", "page_no", "page_id")


def feed_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages whose body is not a JSON object with a results array; their
    records cannot be ingested and the pages should be fetched again."""
    return page_parse_failures(T.feed_pages(spark, root)).select(
        "page_id", "dataset", "page_no", "fetched_at")


FEED_PARSE_FAILURES_SQL = """
SELECT page_id, dataset, page_no, fetched_at FROM (
  SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM dpe_feed_pages) t
WHERE NOT coalesce(json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY', false)"""


def flatten_nested_records(spark: SparkSession, root: str) -> DataFrame:
    """Leaves of every parseable page body as dotted field paths and text values."""
    return flatten_pages(T.feed_pages(spark, root))


def feed_completeness_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing, repeated, unparseable and late pages of each feed dataset."""
    return feed_completeness(T.feed_pages(spark, root))


def feed_records(pages: DataFrame) -> DataFrame:
    """Records of all page fetches with their fetch time, page id and position."""
    return parse_pages(pages)


# A new certificate table has at least this many key buckets, more with more rows.
KEY_BUCKETS = 16
BUCKET_ROWS = 500_000
CERTIFICATE_COLUMNS = [*RECORD_COLUMNS, "fetched_at", "page_id"]


def key_bucket(col: str = "n_dpe", buckets: int = KEY_BUCKETS):
    """Hash bucket of the certificate number: the partition folder of a row."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int").alias("key_bucket")


def buckets_for(rows: int) -> int:
    """Key buckets of a new table: a power of two that leaves at most ``BUCKET_ROWS`` rows
    in one on average, so that a small merge rewrites a small part of a large table."""
    buckets = KEY_BUCKETS
    while buckets * BUCKET_ROWS < rows:
        buckets *= 2
    return buckets


BUCKETS_FILE = "_key_buckets"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _record_buckets(spark: SparkSession, target: str, buckets: int) -> None:
    """Keep the table's bucket count beside its data (Spark skips ``_`` files)."""
    fs, path = _fs_path(spark, f"{target.rstrip('/')}/{BUCKETS_FILE}")
    out = fs.create(path, True)
    out.write(bytearray(str(buckets).encode("ascii")))
    out.close()


def table_buckets(spark: SparkSession, target: str, default: int = KEY_BUCKETS) -> int:
    """The bucket count a certificate table was written with."""
    fs, path = _fs_path(spark, f"{target.rstrip('/')}/{BUCKETS_FILE}")
    if not fs.exists(path):
        return default
    stream = fs.open(path)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream))
    value = int(reader.readLine().strip())
    reader.close()
    return value


def write_certificate_table(df: DataFrame, target: str, buckets: int | None = None) -> None:
    """Write a certificate table partitioned by key bucket (rows without a number dropped).
    Without ``buckets`` their number follows from the number of rows."""
    buckets = buckets or buckets_for(df.count())
    (df.filter(F.col("n_dpe").isNotNull()).select(*CERTIFICATE_COLUMNS, key_bucket("n_dpe", buckets))
     .hint("rebalance", "key_bucket").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("key_bucket").parquet(target))
    _record_buckets(df.sparkSession, target, buckets)


def upsert_into(spark: SparkSession, target: str, updates: DataFrame,
                buckets: int | None = None) -> DataFrame:
    """Merge feed records into the certificate table stored at ``target``, in place.

    The table is partitioned by a hash bucket of the certificate number, so a
    merge reads and rewrites only the buckets its records touch (partition
    pruning, then a dynamic partition overwrite); other buckets are left as
    they are. The merged buckets are checkpointed to reliable storage before
    they are overwritten, so the overwrite never reads the files it replaces.
    Merging the same records again changes nothing; a missing table is
    created. An existing table keeps the bucket count it was written with; that of a
    new one follows from its rows unless ``buckets`` gives it.
    """
    exists = path_exists(spark, target)
    records = updates.filter(F.col("n_dpe").isNotNull()).select(
        *CERTIFICATE_COLUMNS, "record_pos").persist(StorageLevel.MEMORY_AND_DISK)
    if exists:
        buckets = table_buckets(spark, target, buckets or KEY_BUCKETS)
    buckets = buckets or buckets_for(records.count())
    keyed = records.withColumn("key_bucket", key_bucket("n_dpe", buckets))
    touched = [r[0] for r in keyed.select("key_bucket").distinct().collect()]
    if not touched:
        records.unpersist()
        if not exists:
            return keyed.select(*CERTIFICATE_COLUMNS)
        return spark.read.parquet(target).select(*CERTIFICATE_COLUMNS)
    columns = [*CERTIFICATE_COLUMNS, "key_bucket"]
    if exists:
        current = spark.read.parquet(target).filter(F.col("key_bucket").isin(touched))
    else:
        current = keyed.select(*columns).limit(0)
    order = [F.col("fetched_at"), F.col("page_id"), F.col("record_pos")]
    merged = merge_latest(current.select(*columns), keyed, "n_dpe", columns, order,
                          [F.col("fetched_at"), F.col("page_id")])
    staged = materialize(merged)
    # A bucket is written by one task, or by a few if it is large.
    (staged.hint("rebalance", "key_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("key_bucket").parquet(target))
    if not exists:
        _record_buckets(spark, target, buckets)
    records.unpersist()
    return spark.read.parquet(target).select(*CERTIFICATE_COLUMNS)


def initial_certificate_table(spark: SparkSession, root: str) -> DataFrame:
    """Existing-home certificates restricted to the feed fields, without fetch info."""
    base = T.existing_certificates(spark, root)
    return base.select(*RECORD_COLUMNS, F.lit(None).cast("timestamp").alias("fetched_at"),
                       F.lit(None).cast("bigint").alias("page_id"))


def upsert_certificates_from_feed(spark: SparkSession, root: str,
                                  target: str | None = None) -> DataFrame:
    """Certificate table after merging the feed into it by certificate number."""
    target = target or scratch_path(spark, "certificates")
    write_certificate_table(initial_certificate_table(spark, root), target)
    pages = T.feed_pages(spark, root)
    return upsert_into(spark, target, feed_records(pages))


def certificate_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each certificate, with the time in which it was the current one."""
    return version_history(T.existing_certificates(spark, root).select(*RECORD_COLUMNS),
                           parse_pages(T.feed_pages(spark, root)), ["i", "id"])


CERTIFICATE_VERSION_HISTORY_SQL = f"""
WITH r AS (
  SELECT page_id, fetched_at, unnest(json_extract(doc, '$.results[*]')) AS r, generate_subscripts(json_extract(doc, '$.results[*]'), 1) AS pos
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM dpe_feed_pages) WHERE json_type(doc) = 'OBJECT'),
e AS (
  SELECT 0 AS feed, NULL::TIMESTAMP AS t, i AS a, 0 AS b, {", ".join(RECORD_COLUMNS)}
  FROM (SELECT DISTINCT ON (i) * FROM dpe_existing)
  UNION ALL SELECT 1, fetched_at::TIMESTAMP, page_id, pos, {", ".join(
      f"""(r ->> '$."{f}"'){"::BIGINT" if f == "_i" else ""}""" for f in FEED_FIELDS)} FROM r),
o AS (
  SELECT *, row({", ".join(c for c in RECORD_COLUMNS if c not in ("i", "id"))}) AS v FROM e WHERE n_dpe IS NOT NULL),
c AS (SELECT *, lag(v) OVER w IS DISTINCT FROM v OR row_number() OVER w = 1 AS opens FROM o
  WINDOW w AS (PARTITION BY n_dpe ORDER BY feed, t, a, b))
SELECT {", ".join(RECORD_COLUMNS)}, row_number() OVER w AS version, t AS valid_from, lead(t) OVER w AS valid_to,
  lead(n_dpe) OVER w IS NULL AS is_current
FROM c WHERE opens WINDOW w AS (PARTITION BY n_dpe ORDER BY feed, t, a, b)"""


FEED_COMPLETENESS_SQL = """
WITH j AS (
  SELECT dataset, page_no, fetched_at,
    CASE WHEN json_valid(body) THEN body END::JSON AS doc
  FROM dpe_feed_pages
),
s AS (
  SELECT dataset, page_no, fetched_at,
    coalesce(json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY', false)
      AS parseable,
    coalesce(json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY'
             AND coalesce(json_type(doc, '$.next'), 'NULL') = 'NULL', false) AS ended
  FROM j
),
late AS (
  SELECT a.dataset, count(*) AS late_rows FROM s a
  WHERE EXISTS (SELECT 1 FROM s b WHERE b.dataset = a.dataset AND b.page_no < a.page_no
                AND b.fetched_at > a.fetched_at)
  GROUP BY a.dataset
)
SELECT s.dataset, count(DISTINCT page_no) AS pages, max(page_no) AS max_page,
  max(page_no) - count(DISTINCT page_no) AS missing_pages,
  count(*) - count(DISTINCT page_no) AS refetched_rows,
  count(*) FILTER (WHERE NOT parseable) AS unparseable_rows,
  coalesce(max(late.late_rows), 0) AS late_rows,
  NOT bool_or(ended) AS unended
FROM s LEFT JOIN late USING (dataset)
GROUP BY s.dataset"""

"""Feed pages: parsing against a plain-Python reading of the same bodies,
flattening, and the certificate upsert."""

from __future__ import annotations

import json
import tracemalloc
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wattlake.operators.feed import preceding_max
from wattlake.plans import feed as P
from wattlake.plans import tables as T

PAGE_SCHEMA = "page_id bigint, dataset string, page_no int, fetched_at timestamp, body string"

# Made-up page bodies for the test: numbers with trailing zeros, a missing
# field, an undeclared field, a nested object, a truncated body and an array body.
BODIES = [
    '{"total": 3, "results": [{"N°DPE": "A1", "Surface_habitable_logement": 1.50, '
    '"_i": 7, "extra": "x"}, {"N°DPE": "A2", "Conso_5_usages_é_primaire": "12,5", '
    '"_i": "8", "nested": {"a": {"b": 1}}, "list": [1, 2.0]}], "next": "/p2"}',
    '{"total": 3, "results": [{"N°DPE": "A1", "Surface_habitable_logement": 2, "_i": 9}], '
    '"next": null}',
    '{"total": 3, "results": [{"N°DPE": "A3"',
    '[1, 2, 3]',
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i + 1, "existing", i + 1, datetime(2024, 1, 1 + i), b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


# Made-up bodies that no column can hold as written: a number beyond 64 bits, half a
# surrogate pair, nesting without end, a value that JSON lacks, an entry that is no object.
BAD_BODIES = [
    '{"results": [{"N°DPE": "B1", "_i": 99999999999999999999, "Date_établissement_DPE": "2022-01-02"}]}',
    '{"results": [{"N°DPE": "B2 \\ud800", "_i": 1, "Date_établissement_DPE": "2019-01-02"}], "\\udfff": 1}',
    '{"results": [{"N°DPE": ' + "[" * 50_000 + "]" * 50_000 + '}]}',
    '{"results": [{"N°DPE": ' + "[" * 300 + "]" * 300 + '}]}',
    '{"results": [{"N°DPE": NaN}]}',
    '{"results": ["B6", {"N°DPE": "B7", "Date_établissement_DPE": "2023-01-02"}]}',
]


@pytest.fixture(scope="module")
def bad_pages(spark):
    rows = [(i + 1, "existing", i + 1, datetime(2024, 1, 1), b) for i, b in enumerate(BAD_BODIES)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_a_later_fetch_wins_even_with_the_same_body(spark, tmp_path):
    body = BODIES[1]
    rows = [(n, "existing", 2, datetime(2024, 1, day), body) for n, day in ((1, 1), (2, 5), (3, 3))]
    merged = P.upsert_into(spark, str(tmp_path / "certs"), P.feed_records(spark.createDataFrame(rows, PAGE_SCHEMA)))
    assert [(r.n_dpe, r.page_id) for r in merged.collect()] == [("A1", 2)]


def _python_records(body):
    try:
        obj = json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return []
    if not isinstance(obj, dict) or not isinstance(obj.get("results"), list):
        return []
    return [r for r in obj["results"] if isinstance(r, dict)]


def test_preceding_max_across_buckets(spark):
    rows = [("d", p, v) for p, v in [(1, 5), (2, 3), (3, 9), (5, 1), (9, 2), (9, 8), (12, 4)]]
    df = spark.createDataFrame(rows, "ds string, p int, v int")
    out = preceding_max(df, ["ds"], "p", "v", bucket_size=4)
    got = sorted((r["p"], r["v"], r["preceding_max"]) for r in out.collect())
    assert got == [(1, 5, None), (2, 3, 5), (3, 9, 5), (5, 1, 9), (9, 2, 9), (9, 8, 9), (12, 4, 9)]


def test_upsert_is_idempotent_and_newest_wins(spark, sf, tmp_path):
    target = str(tmp_path / "certs")
    first = P.upsert_certificates_from_feed(spark, sf, target).toPandas()
    assert first["n_dpe"].is_unique
    assert first["n_dpe"].notna().all()
    again = P.upsert_into(spark, target, P.feed_records(T.feed_pages(spark, sf))).toPandas()
    key = ["n_dpe"]
    assert first.sort_values(key).reset_index(drop=True).equals(
        again.sort_values(key).reset_index(drop=True))
    # A newer fetch of one record replaces it.
    one = (P.feed_records(T.feed_pages(spark, sf)).filter(F.col("n_dpe").isNotNull())
           .orderBy("n_dpe", "page_id", "record_pos").limit(1))
    newer = one.withColumn("fetched_at", F.lit(datetime(2030, 1, 1))).withColumn(
        "etiquette_dpe", F.lit("Z"))
    n = one.first()["n_dpe"]
    merged = P.upsert_into(spark, target, newer)
    assert merged.filter(F.col("n_dpe") == n).first()["etiquette_dpe"] == "Z"
    assert merged.count() == len(first)
    # An older fetch does not.
    older = one.withColumn("fetched_at", F.lit(datetime(2000, 1, 1))).withColumn(
        "etiquette_dpe", F.lit("Y"))
    merged = P.upsert_into(spark, target, older)
    assert merged.filter(F.col("n_dpe") == n).first()["etiquette_dpe"] == "Z"


def test_small_merge_rewrites_one_bucket(spark, sf, tmp_path):
    import os
    target = str(tmp_path / "certs")
    P.upsert_certificates_from_feed(spark, sf, target)

    def files():
        out = {}
        for d in sorted(os.listdir(target)):
            if d.startswith("key_bucket="):
                out[d] = sorted(f for f in os.listdir(os.path.join(target, d)) if f.endswith(".parquet"))
        return out

    before = files()
    one = (P.feed_records(T.feed_pages(spark, sf)).filter(F.col("n_dpe").isNotNull())
           .orderBy("n_dpe", "page_id", "record_pos").limit(1))
    P.upsert_into(spark, target, one.withColumn("fetched_at", F.lit(datetime(2031, 1, 1))))
    after = files()
    changed = [d for d in before if before[d] != after.get(d)]
    assert len(changed) == 1


def test_merge_keeps_the_table_bucket_count(spark, sf, tmp_path):
    target = str(tmp_path / "certs")
    P.write_certificate_table(P.initial_certificate_table(spark, sf), target, buckets=5)
    assert P.table_buckets(spark, target) == 5
    merged = P.upsert_into(spark, target, P.feed_records(T.feed_pages(spark, sf)), buckets=64)
    assert merged.select("n_dpe").distinct().count() == merged.count()
    import os
    assert len([d for d in os.listdir(target) if d.startswith("key_bucket=")]) <= 5


def test_buckets_of_a_new_table_follow_its_rows(spark, sf, tmp_path, monkeypatch):
    assert [P.buckets_for(n) for n in (0, 8_000_000, 8_000_001, 10 ** 9)] == [16, 16, 32, 2048]
    monkeypatch.setattr(P, "BUCKET_ROWS", 10)
    records = P.feed_records(T.feed_pages(spark, sf)).persist()
    target = str(tmp_path / "certs")
    whole = P.upsert_into(spark, target, records)
    buckets = P.table_buckets(spark, target)
    assert buckets == P.buckets_for(records.filter("n_dpe IS NOT NULL").count()) > 16
    files = {f for f in whole.inputFiles()}
    # One bucket, one file; a merge of one record leaves the files of all other buckets.
    assert len(files) == len({f.rsplit("/", 1)[0] for f in files})
    one = records.filter("n_dpe IS NOT NULL").limit(1)
    after = set(P.upsert_into(spark, target, one).inputFiles())
    assert len(after - files) == len(files - after) == 1
    records.unpersist()


class _Captured:
    """Stands for a table of pages and gives back the function that would run in its tasks."""

    schema = StructType([StructField("page_id", LongType()), StructField("body", StringType())])

    def select(self, *columns):
        return self

    def mapInPandas(self, function, schema):
        return function


def _peak_mb(function, pages: pd.DataFrame) -> float:
    """The most memory that ``function`` holds at once while it goes through ``pages``."""
    tracemalloc.start()
    try:
        for _ in function(iter([pages])):
            pass
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def _made_up_pages(n: int, records: int) -> pd.DataFrame:
    """Made-up feed pages for the test."""
    body = json.dumps({"results": [{"N°DPE": f"P{i}", "_i": i} for i in range(records)]})
    return pd.DataFrame({"page_id": range(n), "body": [body] * n})

"""Run functions over a text column in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlake.session import scratch_path

Rows = Callable[[list], list[pa.Array]]


def slices(column: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most_bytes`` bytes; a larger row is a range of its own."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    first, held = 0, 0
    for i, size in enumerate(sizes):
        if i > first and held + size > most_bytes:
            yield first, i
            first, held = i, 0
        held += size + 64
    if first < len(sizes):
        yield first, len(sizes)


def map_texts(docs: DataFrame, column: str, added: str, start: Callable[[], Rows],
              most_bytes: int = 1 << 20) -> DataFrame:
    """``docs`` with the columns of the DDL schema ``added``.

    ``start`` runs once for each task and returns the function that turns a list
    of values of ``column`` (null as ``None``) into one Arrow array for each
    added column. It gets about ``most_bytes`` at a time, however large Spark's
    batches are. An existing column with an added column's name is replaced.
    """
    new = StructType.fromDDL(added)
    docs = docs.drop(*new.names)
    kept = docs.columns
    at = kept.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = start()
        for batch in batches:
            for first, end in slices(batch.column(at), most_bytes):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*part.columns, *rows(part.column(at).to_pylist())],
                                                 [*kept, *new.names])

    return docs.mapInArrow(run, StructType(docs.schema.fields + new.fields))


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    This cuts its lineage, tells Spark its true size, which decides how later joins run,
    and removes the files of the shuffles behind it, which nothing needs any more.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, label)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(name: str, docs: DataFrame) -> str:
    """``name``, with as many underscores as it takes to differ from all columns."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, each: int) -> pd.DataFrame:
    """A training sample: up to ``each`` texts for either value (0 and 1) of ``label``.

    Ids are taken in the order of a hash before any text is read; equal texts
    count once. ``stands_for`` is the number of labelled ids per sampled text.
    """
    usable = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("label")))
    chosen = [usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each)
              for value in (0, 1)]
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    rows = (docs.select("doc_id", "text").where("text IS NOT NULL")
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .select("label", "text").toPandas().drop_duplicates("text").sort_values(["label", "text"]))
    held = rows.groupby("label")["text"].transform("size")
    return rows.assign(stands_for=rows["label"].map(counts) / held).rename(columns={"label": label})

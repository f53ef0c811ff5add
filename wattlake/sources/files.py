"""File readers: headed CSV (text, typed, sharded), JSON and Parquet.

CSV is read and written with one dialect everywhere: ``"`` quotes, doubled
inside values, and no whitespace trimming. A null is written as an empty
unquoted field and an empty string as ``""``; the reader keeps them apart
(its null marker is a NUL character, which text never holds, so only an
unquoted empty field reads as null). Text therefore round-trips byte for byte.
``FAILFAST`` stops a job on a malformed line instead of silently loading a
row of nulls.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_NULL = "\u0000"


def _csv_reader(spark: SparkSession, sep: str, mode: str, multi_line: bool):
    return (spark.read.options(**CSV_DIALECT).option("nullValue", CSV_READ_NULL)
            .option("sep", sep).option("mode", mode)
            .option("multiLine", str(multi_line).lower()))


def read_csv_text(spark: SparkSession, path: str, sep: str = ";", mode: str = "FAILFAST",
                  multi_line: bool = True) -> DataFrame:
    """Headed CSV with every column as text, names from the header."""
    return _csv_reader(spark, sep, mode, multi_line).csv(path)


def lines_are_rows(spark: SparkSession, path: str) -> bool:
    """Whether no text of a CSV file holds a line break, so that many tasks can read parts of
    it (``multi_line=False``). The line on which such a text begins has an odd number of quotes."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.where((quotes % 2 == 1) | line.contains("\r")).isEmpty()


def read_csv_with_schema(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
                         mode: str = "FAILFAST", base_path: str | None = None) -> DataFrame:
    """Headed CSV conformed to a declared schema (no inference pass)."""
    reader = _csv_reader(spark, sep, mode, True).schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.csv(path)


def infer_csv_schema(spark: SparkSession, path: str, sep: str = ";",
                     text_cols: Iterable[str] = (), sampling_ratio: float = 1.0) -> T.StructType:
    """Types inferred from (a sample of) the data, with ``text_cols`` kept as text,
    so codes such as 01004 never lose their leading zero."""
    inferred = (_csv_reader(spark, sep, "FAILFAST", True).option("inferSchema", "true")
                .option("samplingRatio", str(sampling_ratio)).csv(path).schema)
    keep = set(text_cols)
    return T.StructType([T.StructField(f.name, T.StringType() if f.name in keep else f.dataType, True)
                         for f in inferred.fields])


def read_csv_typed(spark: SparkSession, path: str, sep: str = ";", text_cols: Iterable[str] = (),
                   sampling_ratio: float = 1.0) -> DataFrame:
    """Headed CSV with inferred numeric types, except ``text_cols`` which stay text.

    Inference reads the data (or a ``sampling_ratio`` sample) once; the load
    then uses the fixed schema. On a large input pass a sample ratio, or use
    ``read_csv_with_schema`` with a declared schema.
    """
    schema = infer_csv_schema(spark, path, sep, text_cols, sampling_ratio)
    return read_csv_with_schema(spark, path, schema, sep)


def read_csv_shards(spark: SparkSession, directory: str, sep: str = ";",
                    pattern: str = "*.csv.gz") -> DataFrame:
    """Every shard of a directory (for example one gzip file per department) as
    one table of text columns. Gzip files cannot be split, so parallelism comes
    from the number of shards."""
    return (_csv_reader(spark, sep, "FAILFAST", True).option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").csv(directory))


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines with types inferred: whole numbers bigint, decimals double, strings text."""
    return spark.read.option("mode", "FAILFAST").json(path)


def read_json_declared(spark: SparkSession, path: str, schema: T.StructType,
                       multi_line: bool = True) -> DataFrame:
    """JSON conformed to a declared schema: undeclared keys dropped, missing keys
    null. A truncated or corrupt file fails the job rather than loading nulls."""
    return (spark.read.schema(schema).option("multiLine", str(multi_line).lower())
            .option("mode", "FAILFAST").json(path))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table or partitioned directory; ``key=value`` folders become columns."""
    return spark.read.parquet(path)

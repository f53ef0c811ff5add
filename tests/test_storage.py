"""Round trips through the file and warehouse writers, and write modes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as PT
from wattlake.plans import tables as T
from wattlake.sources import files

ROW_SCHEMA = "annee int, code string, txt string, x double"
# Made-up rows for the test: a leading-zero code, Corsican code, spaces, an
# empty string, a null, a quote and a separator inside text.
ROWS = [(2021, "01004", " lead and trail ", 1.5), (2022, "2A004", "", None),
        (2023, "00100", None, 2.0), (2020, "75056", 'quote " and ; sep', 3.25),
        (2021, "01004", " lead and trail ", 1.5)]


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(ROWS, ROW_SCHEMA)


def test_json_declared_fails_on_truncated(spark, tmp_path):
    path = tmp_path / "bad.json"
    # A deliberately truncated, made-up file.
    path.write_text('[{"a": "1"}, {"a": ')
    with pytest.raises(Exception):
        files.read_json_declared(spark, str(path), PT.StructType([PT.StructField("a", PT.StringType())])).collect()
